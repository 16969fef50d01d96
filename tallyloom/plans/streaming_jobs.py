"""Reports kept current while pages, lines and listings stream in.

Every job reads its tables with Structured Streaming, processes what is
available in micro-batches and stops; calling it again with the same ``out``
folder continues from the checkpoint there, so a stopped job neither loses nor
recounts lines.  Without ``out`` a fresh folder below the shared checkpoint
folder is used.

Common shape:

* ``page_lines`` is de-duplicated on ``line_id`` by the stream itself
  (``dropDuplicates`` keeps the seen ids in the checkpointed state store), so
  a line delivered twice, in one micro-batch or in two, counts once;
* each line is reduced where it is read (tokens, or one count per keyword)
  and summed per upload by a streaming aggregation in update mode; the state
  store holds the running totals;
* each micro-batch upserts the changed totals into a table in buckets of uploads
  (see :mod:`tallyloom.streaming.state`), of which it rewrites only those it has
  lines for, and derives the report from it and the
  listing as it is now.  Totals are kept per upload, not per path, so a
  re-upload replaces a page's contribution as soon as it is listed, and lines
  that arrive before their listing count once it appears.

The word count has too many totals for that and keeps tables of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, is_hidden, keyword_hits, keyword_mention
from tallyloom.operators.counts import count_by_label, count_page_words, line_keyword_counts
from tallyloom.operators.ranking import dominant_keyword, ranking_signature
from tallyloom.plans import corpus_jobs, reports, staged_jobs
from tallyloom.plans.common import KEYWORDS_SQL, keywords, with_sql
from tallyloom.plans.reports import _ranking_groups
from tallyloom.plans.staged_jobs import classify_lines
from tallyloom.sources.corpus import LINE_COLUMNS, current_uploads
from tallyloom.sources.storage import fresh_path
from tallyloom.sources.tables import Tables
from tallyloom.streaming.sources import run_available_now, table_stream
from tallyloom.streaming.state import AppendedTable, BucketedTable, VersionedTable, finished_versions


def lines_once(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """``page_lines`` as a stream, each ``line_id`` once however often and whenever it is delivered."""
    return table_stream(spark, tables_dir, "page_lines", max_files).dropDuplicates(["line_id"])


def _current_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_uploads(Tables(spark, tables_dir).uploads).select("upload_id")


class _Refreshing:
    """A per-upload state table plus a report derived from it after every micro-batch."""

    def __init__(self, spark, out, state_schema, key, report_schema, derive):
        self.spark = spark
        self.state = BucketedTable(spark, f"{out}/state", state_schema, key, bucket_by="upload_id")
        self.report = VersionedTable(spark, f"{out}/report", report_schema)
        self.derive = derive
        self.checkpoint = f"{out}/_checkpoint"

    def batch(self, changed: DataFrame, batch_id: int) -> None:
        # the changed rows are read twice by the upsert: keep them rather than rerun the batch
        changed = changed.persist()
        try:
            self.report.write(self.derive(self.state.upsert(changed, batch_id)), batch_id)
        finally:
            changed.unpersist()

    def run(self, stream: DataFrame, name: str) -> DataFrame:
        run_available_now(stream, self.checkpoint, self.batch, "update", name)
        # A listing may arrive after the last line; derive once more from the listing as it is now.
        done = finished_versions(self.spark, self.state.root)
        if done:
            self.report.write(self.derive(self.state.latest()), done[-1])
        return self.report.latest()


def streaming_word_count(spark: SparkSession, tables_dir: str, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """(word, n): the word count over the current corpus, kept current as lines and uploads arrive.

    Pages hold too many different words for totals in the state store.  Each
    micro-batch adds the counts of its new lines to a table, and their ids to
    another, by which later ones know lines delivered again.
    """
    out = out or fresh_path(spark, "streaming_word_count")
    seen = AppendedTable(spark, f"{out}/seen", "line_id bigint")
    counts = AppendedTable(spark, f"{out}/counts", "upload_id bigint, word string, n bigint")
    report = VersionedTable(spark, f"{out}/report", "word string, n bigint")

    def refresh(version: int) -> None:
        current = counts.rows().join(_current_ids(spark, tables_dir), "upload_id", "left_semi")
        report.write(current.groupBy("word").agg(F.sum("n").alias("n")), version)

    def batch(lines: DataFrame, batch_id: int) -> None:
        before = seen.rows(below=batch_id)
        new = lines if before is None else lines.join(before, "line_id", "left_anti")
        counts.write(count_page_words(new).select("upload_id", "word", "n"), batch_id)
        seen.write(lines.select("line_id"), batch_id)
        refresh(batch_id)

    lines = table_stream(spark, tables_dir, "page_lines", max_files).select("line_id", "upload_id", "byte_offset", "text")
    run_available_now(lines, f"{out}/_checkpoint", batch, "append", "streaming_word_count")
    done = finished_versions(spark, counts.root)
    if done:  # a listing may have arrived after the last line
        refresh(done[-1])
    return report.latest()


def upload_keyword_counts(spark: SparkSession, tables_dir: str, words: list[str],
                          max_files: int | None = None) -> DataFrame:
    """Streaming (path, upload_id, counts): per-upload totals of each keyword, aligned with ``words``."""
    lines = lines_once(spark, tables_dir, max_files)
    per_line = lines.where(keyword_mention("text", words)).select(
        "path", "upload_id", *[c.alias(f"_c{i}") for i, c in enumerate(line_keyword_counts("text", words))])
    return per_line.groupBy("path", "upload_id").agg(
        F.array(*[F.sum(f"_c{i}").cast("bigint") for i in range(len(words))]).alias("counts"))


_COUNTS_STATE = "path string, upload_id bigint, counts array<bigint>"


def _current_profiles(spark, tables_dir, state: DataFrame) -> DataFrame:
    return state.join(_current_ids(spark, tables_dir), "upload_id", "left_semi")


def streaming_dominance_report(spark: SparkSession, tables_dir: str, list_id: int = 1, out: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """(word, n_docs): the dominance report, recounted from per-page totals as lines arrive.

    A page's winner is taken from its total counts after every micro-batch,
    so it may change as more of its lines arrive; it is never voted per batch.
    """
    words = keywords(spark, tables_dir, list_id)
    out = out or fresh_path(spark, "streaming_dominance_report")

    def derive(state: DataFrame) -> DataFrame:
        prof = _current_profiles(spark, tables_dir, state).select(F.col("path").alias("doc_id"), "counts")
        return count_by_label(dominant_keyword(prof, words), "word")

    job = _Refreshing(spark, out, _COUNTS_STATE, ["path", "upload_id"], "word string, n_docs bigint", derive)
    return job.run(upload_keyword_counts(spark, tables_dir, words, max_files), "streaming_dominance_report")


def streaming_same_ranking_report(spark: SparkSession, tables_dir: str, list_id: int = 1, out: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """(ranking, docs): same-ranking groups of base names, a name moving groups as its counts change."""
    words = keywords(spark, tables_dir, list_id)
    out = out or fresh_path(spark, "streaming_same_ranking_report")

    def derive(state: DataFrame) -> DataFrame:
        cur = _current_profiles(spark, tables_dir, state).select(base_name("path").alias("doc_id"), "counts")
        by_name = cur.groupBy("doc_id").agg(
            F.array(*[F.sum(F.col("counts")[i]).cast("bigint") for i in range(len(words))]).alias("counts"))
        return _ranking_groups(ranking_signature(by_name, words, as_array=True))

    job = _Refreshing(spark, out, _COUNTS_STATE, ["path", "upload_id"], "ranking string, docs string", derive)
    return job.run(upload_keyword_counts(spark, tables_dir, words, max_files), "streaming_same_ranking_report")


def windowed_keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = 1, out: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """(window_start, word, n): keyword occurrences per UTC day of ``read_at``, late lines included.

    Every listed upload counts, superseded ones too; lines of unlisted uploads
    and hidden files do not.  No watermark drops a late line: the state holds
    one row per day, upload and keyword with a hit, which stays small.
    """
    words = keywords(spark, tables_dir, list_id)
    out = out or fresh_path(spark, "windowed_keyword_counts")
    lines = lines_once(spark, tables_dir, max_files)
    per_line = lines.where(keyword_mention("text", words)).select(
        "upload_id", "read_at", F.arrays_zip(F.array(*[F.lit(w) for w in words]).alias("word"),
                                             F.array(*line_keyword_counts("text", words)).alias("n")).alias("_z"))
    hits = per_line.select("upload_id", "read_at", F.explode("_z").alias("_h")).where(F.col("_h.n") > 0)
    counts = hits.groupBy(F.window("read_at", "1 day").start.alias("window_start"), "upload_id",
                          F.col("_h.word").alias("word")).agg(F.sum("_h.n").cast("bigint").alias("n"))

    def derive(state: DataFrame) -> DataFrame:
        listed = Tables(spark, tables_dir).uploads.where(~is_hidden("path")).select("upload_id")
        kept = state.join(listed, "upload_id", "left_semi")
        return kept.groupBy("window_start", "word").agg(F.sum("n").cast("bigint").alias("n"))

    job = _Refreshing(spark, out, "window_start timestamp, upload_id bigint, word string, n bigint",
                      ["window_start", "upload_id", "word"], "window_start timestamp, word string, n bigint", derive)
    return job.run(counts, "windowed_keyword_counts")


_PAIRS = "staged_line_id bigint, run_id bigint, part_file string, line_no bigint, key string, value string"
_QUARANTINE = "staged_line_id bigint, line string"


def streaming_staged_ingest(spark: SparkSession, tables_dir: str, out: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """(staged_line_id, run_id, part_file, line_no, key, value): staged lines parsed as they are written.

    Parsing is stateless, so each output is a Parquet file sink: its commit
    log makes every micro-batch land exactly once, and a restart resumes after
    the last committed one.  Non-blank lines without a TAB go to
    ``<out>/quarantine`` with their raw text; blank lines are skipped.
    """
    out = out or fresh_path(spark, "streaming_staged_ingest")
    c = classify_lines(table_stream(spark, tables_dir, "staged_output", max_files))
    good = c.where(F.col("reason").isNull() | ~F.col("reason").isin("blank", "no_tab")).select(
        "staged_line_id", "run_id", "part_file", "line_no", "key", "value")
    bad = c.where(F.col("reason") == "no_tab").select("staged_line_id", "line")
    for df, name in ((good, "pairs"), (bad, "quarantine")):
        q = (df.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoint_{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return spark.read.schema(_PAIRS).parquet(f"{out}/pairs")


def staged_ingest_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """(staged_line_id, line): the lines :func:`streaming_staged_ingest` set aside under ``out``."""
    return spark.read.schema(_QUARANTINE).parquet(f"{out}/quarantine")


_ALERTS = "upload_id bigint, path string, word string"


def keyword_alerts(spark: SparkSession, tables_dir: str, out: str | None = None, max_files: int | None = None,
                   list_id: int = 1, threshold: int = 5) -> DataFrame:
    """(upload_id, path, word): one alert per upload and keyword, written once its lines hold the keyword ``threshold`` times.

    An alert doesn't wait for the upload to be listed.  The count of each
    upload and keyword is kept in the state store until the alert is out, and
    then only that it is.  State, progress and the alerts written are committed
    together, so a restart neither repeats nor loses one.
    """
    out = out or fresh_path(spark, "keyword_alerts")
    words = keywords(spark, tables_dir, list_id)
    lines = table_stream(spark, tables_dir, "page_lines", max_files).where(~is_hidden("path")).where(keyword_mention("text", words))
    hits = lines.select("line_id", "upload_id", "path", keyword_hits("text", words).alias("hits")).dropDuplicates(["line_id"])

    def alert(key, frames, state):
        before = state.get[0] if state.exists else 0
        if before < threshold:
            n = before + sum(len(f) for f in frames)
            state.update((min(n, threshold),))
            if n >= threshold:
                yield pd.DataFrame([key], columns=["upload_id", "path", "word"])

    alerts = hits.select("upload_id", "path", F.explode("hits").alias("word")).groupBy("upload_id", "path", "word").applyInPandasWithState(
        alert, _ALERTS, "n int", "append", "NoTimeout")
    q = (alerts.writeStream.format("parquet").outputMode("append").option("path", f"{out}/alerts")
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(_ALERTS).parquet(f"{out}/alerts")


_UPLOADS = "upload_id bigint, path string, uploaded_at timestamp"
_LINES = "line_id bigint, upload_id bigint, path string, byte_offset bigint, text string, read_at timestamp"
_SNAPSHOT = "line_id bigint, path string, upload_id bigint, byte_offset bigint, text string, read_at timestamp"


def incremental_snapshot_refresh(spark: SparkSession, tables_dir: str, out: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """The corpus snapshot (one row per kept line_id), merged micro-batch by micro-batch.

    Lines and listing rows arrive as one stream (each id once).  Each
    micro-batch keeps three versioned tables: the listing, the snapshot, and
    the lines still waiting for their upload to be listed.  A new current
    upload of a path removes the older upload's rows and brings in its own,
    including those that waited; a late listing with an earlier time changes
    nothing; lines of listed uploads that are not current are dropped, since
    an upload once beaten by another of its path never becomes current again.
    """
    out = out or fresh_path(spark, "incremental_snapshot_refresh")
    nulls = {"byte_offset": "bigint", "text": "string", "read_at": "timestamp", "uploaded_at": "timestamp"}
    lines = table_stream(spark, tables_dir, "page_lines", max_files).select(
        F.lit("line").alias("kind"), F.col("line_id").alias("id"), "upload_id", "path", "byte_offset", "text",
        "read_at", F.lit(None).cast("timestamp").alias("uploaded_at"))
    ups = table_stream(spark, tables_dir, "uploads", max_files).select(
        F.lit("upload").alias("kind"), F.col("upload_id").alias("id"), "upload_id", "path",
        *[F.lit(None).cast(nulls[c]).alias(c) for c in ("byte_offset", "text", "read_at")], "uploaded_at")
    events = lines.unionByName(ups).dropDuplicates(["kind", "id"])

    listing = VersionedTable(spark, f"{out}/uploads", _UPLOADS)
    waiting = VersionedTable(spark, f"{out}/waiting", _LINES)
    snapshot = VersionedTable(spark, f"{out}/snapshot", _SNAPSHOT)

    def batch(ev: DataFrame, batch_id: int) -> None:
        ev = ev.persist()
        try:
            new_ups = ev.where(F.col("kind") == "upload").select("upload_id", "path", "uploaded_at")
            new_lines = ev.where(F.col("kind") == "line").withColumnRenamed("id", "line_id").select(*LINE_COLUMNS)
            listed = listing.before(batch_id).unionByName(new_ups).dropDuplicates(["upload_id"])
            listing.write(listed, batch_id)
            listed = listing.latest()
            cur = current_uploads(listed).select("upload_id")
            candidates = waiting.before(batch_id).unionByName(new_lines)
            kept = snapshot.before(batch_id).join(cur, "upload_id", "left_semi").unionByName(
                candidates.join(cur, "upload_id", "left_semi").select(*_snapshot_cols()))
            waiting.write(candidates.join(listed.select("upload_id"), "upload_id", "left_anti"), batch_id)
            snapshot.write(kept, batch_id)
        finally:
            ev.unpersist()

    run_available_now(events, f"{out}/_checkpoint", batch, "append", "incremental_snapshot_refresh")
    return snapshot.latest()


def _snapshot_cols() -> list[str]:
    return [c.split()[0] for c in _SNAPSHOT.split(", ")]


# Reference SQL (DuckDB) for the final tables, over the tables as they are at the end of the stream.
STREAMING_WORD_COUNT_SQL = reports.WORD_COUNT_SQL
STREAMING_DOMINANCE_REPORT_SQL = reports.DOMINANCE_REPORT_SQL
STREAMING_SAME_RANKING_REPORT_SQL = reports.SAME_RANKING_REPORT_SQL
STREAMING_STAGED_INGEST_SQL = staged_jobs.READ_KEY_VALUE_SQL
INCREMENTAL_SNAPSHOT_REFRESH_SQL = corpus_jobs.CORPUS_SNAPSHOT_SQL

KEYWORD_ALERTS_SQL = with_sql(KEYWORDS_SQL, r"""
l AS (SELECT DISTINCT line_id, upload_id, path, text FROM page_lines WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')),
t AS (SELECT upload_id, path, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l)
""") + "SELECT upload_id, path, word FROM t JOIN kw USING (word) GROUP BY ALL HAVING count(*) >= 5"

WINDOWED_KEYWORD_COUNTS_SQL = with_sql(KEYWORDS_SQL, r"""
listed AS (SELECT DISTINCT upload_id FROM uploads WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')),
l AS (SELECT DISTINCT line_id, text, read_at FROM page_lines WHERE upload_id IN (SELECT upload_id FROM listed)),
t AS (SELECT date_trunc('day', read_at) AS window_start, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
      FROM l)""") + "SELECT window_start, word, count(*) AS n FROM t JOIN kw USING (word) GROUP BY ALL"
