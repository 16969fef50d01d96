"""Jobs that write results and read them back: key/value text, staged tables, sorted and per-ranking output.

Each takes an explicit output location; when none is given a fresh folder
below the cluster's shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.counts import count_by_label
from tallyloom.operators.positions import positions
from tallyloom.plans import keyword_tables, reports
from tallyloom.plans.common import CORPUS_SQL, KEYWORDS_SQL, RANKS_SQL, TOKENS_SQL, with_sql
from tallyloom.sources.keyvalue import read_key_value_files, write_key_value as _write_kv
from tallyloom.sources.storage import fresh_path, materialize


def write_key_value(spark: SparkSession, tables_dir: str, path: str | None = None, list_id: int = 1) -> DataFrame:
    """Write the dominance report as ``word TAB n_docs`` lines and return the raw lines read back.

    Fails if ``path`` exists; refuses the whole result before writing if a row
    could not be read back.
    """
    path = path or fresh_path(spark, "write_key_value")
    _write_kv(reports.dominance_report(spark, tables_dir, list_id), "word", "n_docs", path)
    return spark.read.text(path).withColumnRenamed("value", "text")


WRITE_KEY_VALUE_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + (
    "SELECT concat(word, chr(9), count(*)) AS text FROM rnk WHERE pos = 1 GROUP BY word")


def overwrite_output(spark: SparkSession, tables_dir: str, path: str | None = None, list_id: int = 1) -> DataFrame:
    """Write ranking signatures to ``path``, rerun the same-ranking report onto it, read back (key, value)."""
    path = path or fresh_path(spark, "overwrite_output")
    _write_kv(keyword_tables.ranking_signature(spark, tables_dir, list_id), "doc_id", "ranking", path, mode="overwrite")
    _write_kv(reports.same_ranking_report(spark, tables_dir, list_id), "ranking", "docs", path, mode="overwrite")
    return read_key_value_files(spark, path)


OVERWRITE_OUTPUT_SQL = reports.SAME_RANKING_REPORT_SQL.replace(
    "SELECT ranking, string_agg(doc_id, ', ' ORDER BY doc_id) AS docs FROM bsig GROUP BY ranking",
    "SELECT ranking AS key, string_agg(doc_id, ', ' ORDER BY doc_id) AS value FROM bsig GROUP BY ranking")


def stage_results(spark: SparkSession, tables_dir: str, path: str | None = None, list_id: int = 1) -> DataFrame:
    """Save per-document winners as a table at ``path``; build the dominance report from that copy.

    A failure while writing the stage raises, so no report is built from a
    partial stage.
    """
    path = path or fresh_path(spark, "stage_results")
    keyword_tables.dominant_keyword(spark, tables_dir, list_id).write.mode("overwrite").parquet(path)
    return count_by_label(spark.read.parquet(path), "word")


STAGE_RESULTS_SQL = reports.DOMINANCE_REPORT_SQL


def sort_by_key(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """(word, n, pos): the word count with each word's position in UTF-8 byte order.

    Writes one text file of ``word TAB n`` lines in that order to ``path``.
    Positions come from a range-partitioned numbering, not from a single task.
    """
    # Materialized once in the shared checkpoint folder: both the file and
    # the positions read it, and a lost executor does not recount the corpus.
    counts = materialize(reports.word_count(spark, tables_dir))
    path = path or fresh_path(spark, "sort_by_key")
    _write_kv(counts, "word", "n", path, mode="overwrite", single_file=True, sort=True)
    ranked = positions(counts.withColumn("_all", F.lit(0)), "_all", "word")
    return ranked.select("word", "n", "pos")


SORT_BY_KEY_SQL = reports.WORD_COUNT_SQL.replace(
    "SELECT word, count(*) AS n FROM ntok GROUP BY word",
    "SELECT word, count(*) AS n, row_number() OVER (ORDER BY word) AS pos FROM ntok GROUP BY word")


def ranking_export(spark: SparkSession, tables_dir: str, path: str | None = None, list_id: int = 1) -> DataFrame:
    """Write ranking signatures into one folder per ranking value and return (ranking, doc_id) read back.

    No repartition by ranking: each task writes its own file per ranking it
    holds, so a ranking shared by a third of all pages is still written in parallel.
    """
    path = path or fresh_path(spark, "ranking_export")
    sig = keyword_tables.ranking_signature(spark, tables_dir, list_id)
    sig.write.mode("overwrite").partitionBy("ranking").parquet(path)
    return spark.read.schema("doc_id string, ranking string").parquet(path).select("ranking", "doc_id")


RANKING_EXPORT_SQL = keyword_tables.RANKING_SIGNATURE_SQL.replace(
    "SELECT doc_id, string_agg(word, '-' ORDER BY pos) AS ranking",
    "SELECT string_agg(word, '-' ORDER BY pos) AS ranking, doc_id")
