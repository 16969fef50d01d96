"""Jobs over the upload history: upserted per-page tables and changes between versions.

The upsert jobs keep a table current as uploads arrive without rebuilding it:
a batch of listing rows names the paths that may have a new current upload;
only those paths are recounted (from the lines of their new current upload)
and their rows replaced.  Current versions are chosen by (uploaded_at,
upload_id), so applying a batch twice, or batches in another order, leaves
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import is_hidden
from tallyloom.operators.counts import keyword_profile, sparse_counts
from tallyloom.operators.ranking import dominant_keyword
from tallyloom.plans.common import CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, keywords, with_sql
from tallyloom.sources.corpus import current_uploads
from tallyloom.sources.storage import discard, fresh_path, materialize
from tallyloom.sources.tables import Tables
from tallyloom.streaming.state import VersionedTable, finished_versions

VERSION_COLUMNS = "path string, upload_id bigint, uploaded_at timestamp, n_lines bigint"
COUNT_COLUMNS = "doc_id string, word string, n bigint, upload_id bigint"
LABEL_COLUMNS = "doc_id string, word string, upload_id bigint"


def merge_versions(versions: DataFrame, batch: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New versions, and the (path, upload_id) to recount.

    A path is recounted when its current upload changed, or when lines of that
    upload arrived since it was counted.
    """
    rows = batch.where(~is_hidden("path")).select("path", "upload_id", "uploaded_at")
    current = current_uploads(versions.select(rows.columns).unionByName(rows), skip_hidden=False)
    arrived = lines.select("upload_id", "line_id").distinct().groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"))
    counted = versions.select("path", "upload_id", F.col("n_lines").alias("_counted"))
    merged = current.join(arrived, "upload_id", "left").join(counted, ["path", "upload_id"], "left")
    # Lines that a later batch no longer brings stay counted.
    changed = merged.where(F.col("_counted").isNull() | (F.col("n_lines") > F.col("_counted"))).select("path", "upload_id")
    merged = merged.select("path", "upload_id", "uploaded_at", F.greatest("n_lines", "_counted", F.lit(0)).alias("n_lines"))
    return merged, changed


def upsert_counts(counts: DataFrame, changed: DataFrame, lines: DataFrame, words) -> DataFrame:
    """Replace the rows of ``changed`` paths by counts over the lines of their new current upload."""
    new_lines = lines.join(changed.select("upload_id"), "upload_id", "left_semi").withColumnRenamed("path", "doc_id")
    prof = keyword_profile(new_lines, words)
    fresh = sparse_counts(prof, words).join(changed.withColumnRenamed("path", "doc_id"), "doc_id")
    kept = counts.join(changed.select(F.col("path").alias("doc_id")), "doc_id", "left_anti")
    return kept.unionByName(fresh.select("doc_id", "word", "n", "upload_id"))


def upsert_labels(labels: DataFrame, changed: DataFrame, lines: DataFrame, words) -> DataFrame:
    """Replace the winners of ``changed`` paths; a new version without a keyword deletes the row."""
    new_lines = lines.join(changed.select("upload_id"), "upload_id", "left_semi").withColumnRenamed("path", "doc_id")
    fresh = dominant_keyword(keyword_profile(new_lines, words), words).join(
        changed.withColumnRenamed("path", "doc_id"), "doc_id")
    kept = labels.join(changed.select(F.col("path").alias("doc_id")), "doc_id", "left_anti")
    return kept.unionByName(fresh.select("doc_id", "word", "upload_id"))


def _apply(spark, tables_dir, state_dir, kind, list_id):
    t = Tables(spark, tables_dir)
    words = keywords(spark, tables_dir, list_id)
    state_dir = state_dir or fresh_path(spark, f"upsert_{kind}")
    table = VersionedTable(spark, f"{state_dir}/table", COUNT_COLUMNS if kind == "counts" else LABEL_COLUMNS)
    versions = VersionedTable(spark, f"{state_dir}/versions", VERSION_COLUMNS)
    # The versions are written last, so a run that broke off is repeated from the state before it.
    number = max([0, *finished_versions(spark, versions.root)]) + 1
    merged, changed = merge_versions(versions.before(number), t.uploads, t.page_lines)
    merged, changed = materialize(merged), materialize(changed)
    step = upsert_counts if kind == "counts" else upsert_labels
    table.write(step(table.before(number), changed, t.page_lines, words), number)
    versions.write(merged, number)
    discard(merged, changed)
    return table.latest()


def upsert_keyword_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          list_id: int = 1) -> DataFrame:
    """(doc_id, word, n, upload_id) after merging the listing into the per-page table kept in ``state_dir`` (a fresh one by default)."""
    return _apply(spark, tables_dir, state_dir, "counts", list_id)


UPSERT_KEYWORD_COUNTS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL) + r"""
SELECT t.doc_id, t.word, count(*) AS n, any_value(k.upload_id) AS upload_id
FROM tok t JOIN kw USING (word) JOIN kept k USING (line_id) GROUP BY t.doc_id, t.word"""


def upsert_dominant_labels(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           list_id: int = 1) -> DataFrame:
    """(doc_id, word, upload_id) after merging the listing into the winner table kept in ``state_dir`` (a fresh one by default)."""
    return _apply(spark, tables_dir, state_dir, "labels", list_id)


UPSERT_DOMINANT_LABELS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL) + r""",
cnt AS (SELECT t.doc_id, t.word, kw.prio, count(*) AS n, any_value(k.upload_id) AS upload_id
        FROM tok t JOIN kw USING (word) JOIN kept k USING (line_id) GROUP BY t.doc_id, t.word, kw.prio)
SELECT doc_id, arg_max(word, (n, -prio)) AS word, any_value(upload_id) AS upload_id FROM cnt GROUP BY doc_id"""


def dominance_changes(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(path, prev_upload_id, prev_word, upload_id, word) where the winner changed between versions."""
    t = Tables(spark, tables_dir)
    words = keywords(spark, tables_dir, list_id)
    u = t.uploads.where(~is_hidden("path")).select("upload_id", "path", "uploaded_at").dropDuplicates(["upload_id"])
    w = Window.partitionBy("path").orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    top2 = u.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    pairs = top2.groupBy("path").agg(
        F.max(F.when(F.col("_r") == 1, F.col("upload_id"))).alias("upload_id"),
        F.max(F.when(F.col("_r") == 2, F.col("upload_id"))).alias("prev_upload_id"),
    ).where(F.col("prev_upload_id").isNotNull())
    ids = top2.select("upload_id")
    lines = t.page_lines.join(ids, "upload_id", "left_semi").select(
        "line_id", F.col("upload_id").alias("doc_id"), "text")
    dom = dominant_keyword(keyword_profile(lines, words), words)
    cur = dom.select(F.col("doc_id").alias("upload_id"), "word")
    prev = dom.select(F.col("doc_id").alias("prev_upload_id"), F.col("word").alias("prev_word"))
    j = pairs.join(cur, "upload_id", "left").join(prev, "prev_upload_id", "left")
    return j.where(~F.col("word").eqNullSafe(F.col("prev_word"))).select(
        "path", "prev_upload_id", "prev_word", "upload_id", "word")


DOMINANCE_CHANGES_SQL = with_sql(KEYWORDS_SQL) + r""",
u AS (SELECT DISTINCT upload_id, path, uploaded_at FROM uploads
      WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) AS rn FROM u),
pairs AS (SELECT path, max(upload_id) FILTER (WHERE rn = 1) AS upload_id,
                 max(upload_id) FILTER (WHERE rn = 2) AS prev_upload_id FROM r WHERE rn <= 2 GROUP BY path
          HAVING count(*) = 2),
l AS (SELECT DISTINCT line_id, upload_id, text FROM page_lines),
tk AS (SELECT upload_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l),
cnt AS (SELECT upload_id, word, prio, count(*) AS n FROM tk JOIN kw USING (word) GROUP BY ALL),
dom AS (SELECT upload_id, arg_max(word, (n, -prio)) AS word FROM cnt GROUP BY upload_id)
SELECT p.path, p.prev_upload_id, d2.word AS prev_word, p.upload_id, d1.word
FROM pairs p LEFT JOIN dom d1 ON d1.upload_id = p.upload_id LEFT JOIN dom d2 ON d2.upload_id = p.prev_upload_id
WHERE d1.word IS DISTINCT FROM d2.word"""
