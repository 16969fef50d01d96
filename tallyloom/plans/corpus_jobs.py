"""Jobs that keep the corpus itself healthy: snapshots, de-duplication, quarantine and copies.

They answer "what would a directory scan see now, and what is wrong with it":
repeated deliveries, lines of unlisted uploads, hidden files, empty files,
out-of-order listings, same-named paths and identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, is_hidden
from tallyloom.operators.families import components
from tallyloom.operators.positions import content_fingerprints, line_hashes
from tallyloom.operators.strings import join_sorted
from tallyloom.plans.common import CORPUS_SQL, current_corpus, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import (
    LINE_COLUMNS, current_uploads, dedupe_lines as _dedupe, once_per_line, orphan_lines as _orphans,
)
from tallyloom.sources.storage import fresh_path, materialize
from tallyloom.sources.tables import Tables


SNAPSHOT_COLUMNS = ("line_id", "path", "upload_id", "byte_offset", "text", "read_at")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what is there) and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def corpus_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the current corpus (all six line columns) as a table and return it read back."""
    snap = current_corpus(spark, tables_dir).select(*SNAPSHOT_COLUMNS)
    return write_table(snap, path or fresh_path(spark, "corpus_snapshot"))


CORPUS_SNAPSHOT_SQL = with_sql(CORPUS_SQL) + "SELECT line_id, path, upload_id, byte_offset, text, read_at FROM kept"


def dedupe_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every scanned line once per line_id (all uploads) and return the table."""
    lines = _dedupe(Tables(spark, tables_dir).page_lines).select(*LINE_COLUMNS)
    return write_table(lines, path or fresh_path(spark, "dedupe_lines"))


DEDUPE_LINES_SQL = "SELECT DISTINCT line_id, upload_id, path, byte_offset, text, read_at FROM page_lines"


def orphan_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write lines whose upload is missing from the listing to a quarantine table and return it."""
    t = Tables(spark, tables_dir)
    return write_table(_orphans(t.page_lines, t.uploads), path or fresh_path(spark, "orphan_lines"))


ORPHAN_LINES_SQL = (
    "SELECT DISTINCT line_id, upload_id, path, byte_offset FROM page_lines "
    "WHERE upload_id NOT IN (SELECT upload_id FROM uploads)"
)

_CUR_ALL_SQL = r"""
curall AS (
  SELECT upload_id, path, uploaded_at FROM (
    SELECT upload_id, path, uploaded_at,
           row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM (SELECT DISTINCT upload_id, path, uploaded_at FROM uploads))
  WHERE rn = 1)"""


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, upload_id, n_lines) for current uploads whose base name marks a hidden file."""
    t = Tables(spark, tables_dir)
    hidden = current_uploads(t.uploads, skip_hidden=False).where(is_hidden("path"))
    lines = t.page_lines.select("upload_id", "line_id").join(hidden, "upload_id", "left_semi")
    n = lines.distinct().groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    return hidden.join(n, "upload_id", "left").select(
        "path", "upload_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


SKIPPED_FILES_SQL = with_sql(_CUR_ALL_SQL) + r"""
SELECT c.path, c.upload_id, count(DISTINCT l.line_id)::BIGINT AS n_lines
FROM curall c LEFT JOIN page_lines l USING (upload_id)
WHERE left(regexp_extract(c.path, '[^/]*$'), 1) IN ('_', '.') GROUP BY c.path, c.upload_id"""


def empty_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, upload_id, uploaded_at) for current uploads with no scanned line."""
    t = Tables(spark, tables_dir)
    cur = current_uploads(t.uploads)
    return cur.join(t.page_lines.select("upload_id").distinct(), "upload_id", "left_anti").select(
        "path", "upload_id", "uploaded_at")


EMPTY_UPLOADS_SQL = with_sql(CORPUS_SQL) + (
    "SELECT path, upload_id, uploaded_at FROM cur WHERE upload_id NOT IN (SELECT upload_id FROM page_lines)")


def same_name_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(base_name, n_paths, paths) for base names held by two or more current paths with lines."""
    t = Tables(spark, tables_dir)
    cur = current_uploads(t.uploads).join(t.page_lines.select("upload_id").distinct(), "upload_id", "left_semi")
    named = cur.select(base_name("path").alias("base_name"), "path")
    counts = named.groupBy("base_name").agg(F.count(F.lit(1)).alias("n_paths")).where(F.col("n_paths") >= 2)
    shared = named.join(counts.select("base_name"), "base_name", "left_semi")
    return counts.join(join_sorted(shared, ["base_name"], "path", ", ", "paths"), "base_name")


SAME_NAME_PATHS_SQL = with_sql(CORPUS_SQL) + r"""
SELECT regexp_extract(path, '[^/]*$') AS base_name, count(*) AS n_paths, string_agg(path, ', ' ORDER BY path) AS paths
FROM cur WHERE upload_id IN (SELECT upload_id FROM page_lines) GROUP BY 1 HAVING count(*) >= 2"""


def upload_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, n_uploads, current_upload_id, current_uploaded_at, out_of_order) per listed path.

    A listing is out of order when, taken by upload_id, some upload time goes
    backwards; that holds exactly when some adjacent pair goes backwards.
    """
    u = Tables(spark, tables_dir).uploads.select("upload_id", "path", "uploaded_at").dropDuplicates(["upload_id"])
    w = Window.partitionBy("path").orderBy("upload_id")
    back = u.withColumn("_back", F.lag("uploaded_at").over(w) > F.col("uploaded_at"))
    agg = back.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.max_by(F.struct("upload_id", "uploaded_at"), F.struct("uploaded_at", "upload_id")).alias("_c"),
        F.coalesce(F.max("_back"), F.lit(False)).alias("out_of_order"),
    )
    return agg.select("path", "n_uploads", F.col("_c.upload_id").alias("current_upload_id"),
                      F.col("_c.uploaded_at").alias("current_uploaded_at"), "out_of_order")


UPLOAD_VERSIONS_SQL = r"""
WITH u AS (SELECT DISTINCT upload_id, path, uploaded_at FROM uploads)
SELECT path, count(*) AS n_uploads, arg_max(upload_id, (uploaded_at, upload_id)) AS current_upload_id,
       max(uploaded_at) AS current_uploaded_at,
       EXISTS (SELECT 1 FROM u a JOIN u b ON a.path = b.path AND a.upload_id > b.upload_id
               AND a.uploaded_at < b.uploaded_at WHERE a.path = u.path) AS out_of_order
FROM u GROUP BY path"""


def page_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, n_lines, fp1, fp2) per current page.

    Lines are hashed where they are read; repeated deliveries are then removed
    from the hashed rows, so the text itself is never shuffled.
    """
    lines = lines_of_current_uploads(spark, tables_dir)
    hashed = once_per_line(lines.select("line_id", "path", "byte_offset", *line_hashes("text")))
    return content_fingerprints(hashed)


def exact_duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(paths, n_paths, n_lines) for groups of current pages with identical content line for line.

    Content is compared by a 128-bit fingerprint of (position, text) pairs;
    positions come from byte_offset order (see ``content_fingerprints``).
    """
    # one row per page, read three times below: computed once
    fp = materialize(page_fingerprints(spark, tables_dir))
    key = ["n_lines", "fp1", "fp2"]
    sizes = fp.groupBy(*key).agg(F.count(F.lit(1)).alias("n_paths")).where(F.col("n_paths") >= 2)
    members = fp.join(sizes.select(*key), key, "left_semi")
    return join_sorted(members, key, "path", ", ", "paths").join(sizes, key).select(
        "paths", "n_paths", F.col("n_lines").cast("bigint").alias("n_lines"))


_CONTENT_SQL = r"""
content AS (SELECT path, count(*) AS n_lines,
                   list(coalesce('+' || text, '-') ORDER BY byte_offset) AS body FROM kept GROUP BY path)"""

EXACT_DUPLICATE_PAGES_SQL = with_sql(CORPUS_SQL, _CONTENT_SQL) + r"""
SELECT string_agg(path, ', ' ORDER BY path) AS paths, count(*) AS n_paths, any_value(n_lines) AS n_lines
FROM content GROUP BY body HAVING count(*) >= 2"""


def copy_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, family, family_size): pages linked by equal base names or identical content, transitively."""
    fp = page_fingerprints(spark, tables_dir)
    by_name = fp.select(F.col("path").alias("doc"), F.concat(F.lit("n:"), base_name("path")).alias("key"))
    by_body = fp.select(F.col("path").alias("doc"), F.concat_ws(
        ":", F.lit("c"), F.col("n_lines").cast("string"), F.col("fp1").cast("string"),
        F.col("fp2").cast("string")).alias("key"))
    labels = components(by_name.unionByName(by_body), "doc", "key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "label").select(F.col("doc").alias("path"), F.col("label").alias("family"),
                                              "family_size")


COPY_FAMILIES_SQL = "WITH RECURSIVE " + with_sql(CORPUS_SQL, _CONTENT_SQL)[len("WITH "):].rstrip("\n") + r""",
edges AS (SELECT a.path AS x, b.path AS y FROM content a JOIN content b
          ON regexp_extract(a.path, '[^/]*$') = regexp_extract(b.path, '[^/]*$') OR a.body = b.body),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
fam AS (SELECT x AS path, min(y) AS family FROM reach GROUP BY x)
SELECT path, family, count(*) OVER (PARTITION BY family) AS family_size FROM fam"""
