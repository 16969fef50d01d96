"""The current corpus: what a directory scan of the file system would deliver now.

``uploads`` lists every upload of every file; a path's *current* upload is its
row with the latest ``uploaded_at`` (then the largest ``upload_id``).
``page_lines`` holds the scanned lines of all uploads, with about one line in a
hundred delivered twice.  The corpus keeps, once per ``line_id``, the lines of
current uploads of paths whose base name does not mark a hidden file.

Plan shape (per scan of ``page_lines``):

* current uploads: one partial/final hash aggregate over ``uploads`` (one row
  per path); Spark's adaptive execution turns the join into a broadcast when
  that result is small and keeps a shuffle join (with skew splitting) when not;
* the join runs before de-duplication, so superseded uploads never reach the
  shuffle;
* de-duplication is one hash exchange on ``line_id`` - uniform by
  construction, whatever the size of a single page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, is_hidden

LINE_COLUMNS = ("line_id", "upload_id", "path", "byte_offset", "text", "read_at")


def current_uploads(uploads: DataFrame, skip_hidden: bool = True) -> DataFrame:
    """One row per path: path, upload_id, uploaded_at of its current upload.

    Repeated listing rows are harmless: copies agree, so the arg-max is the same.
    """
    u = uploads
    if skip_hidden:
        u = u.where(~is_hidden("path"))
    best = F.max_by(F.struct("upload_id", "uploaded_at"), F.struct("uploaded_at", "upload_id"))
    return (
        u.groupBy("path")
        .agg(best.alias("_cur"))
        .select("path", F.col("_cur.upload_id").alias("upload_id"), F.col("_cur.uploaded_at").alias("uploaded_at"))
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies of a line are identical, so any one is kept."""
    return lines.dropDuplicates(["line_id"])


def current_lines(lines: DataFrame, uploads: DataFrame, skip_hidden: bool = True) -> DataFrame:
    """Lines of current uploads, *not yet* de-duplicated (copies still present).

    Jobs that reduce each line to a few values first (keyword hits) de-duplicate
    those compact rows instead of the raw text; see :func:`once_per_line`.
    """
    cur = current_uploads(uploads, skip_hidden).select("upload_id")
    return lines.join(cur, "upload_id", "left_semi")


def corpus(lines: DataFrame, uploads: DataFrame, skip_hidden: bool = True) -> DataFrame:
    """The current corpus: kept lines once each, all six columns as stored."""
    return dedupe_lines(current_lines(lines, uploads, skip_hidden)).select(*LINE_COLUMNS)


def once_per_line(df: DataFrame) -> DataFrame:
    """De-duplicate per-line derived rows by ``line_id`` (the rows of copies agree)."""
    return df.dropDuplicates(["line_id"])


def lines_by_stretch(lines: DataFrame, *columns: str, stretch: int = 1 << 20) -> DataFrame:
    """Lines once per ``line_id`` (upload_id, _stretch, line_id and ``columns``), neighbours in one task.

    Lines are dealt by upload and stretch of ``stretch`` bytes.  What a page
    repeats is then merged before it is shuffled again, and a huge page still
    spreads over many tasks.
    """
    dealt = lines.select("upload_id", F.floor(F.col("byte_offset") / stretch).alias("_stretch"), "line_id", *columns)
    return dealt.repartition("upload_id", "_stretch").dropDuplicates(["upload_id", "_stretch", "line_id"])


def docs_by_path(df: DataFrame) -> DataFrame:
    """Rename ``path`` to ``doc_id``: the dominance job identifies a page by its full path."""
    return df.withColumnRenamed("path", "doc_id")


def docs_by_name(df: DataFrame) -> DataFrame:
    """The ranking job identifies a page by its base name, so same-named files merge."""
    return df.withColumn("doc_id", base_name("path")).drop("path")


def orphan_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines (once each) whose upload is missing from the listing."""
    listed = uploads.select("upload_id")
    return dedupe_lines(lines.join(listed, "upload_id", "left_anti")).select(
        "line_id", "upload_id", "path", "byte_offset"
    )
