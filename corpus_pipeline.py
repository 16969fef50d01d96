"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on; the last returns pieces of sequences.  A stage's result has
to be saved before the next stage begins: that one deletes the tables which its
predecessor worked on.

All stages keep rows with nulls in any column and tell rows apart that share a
doc_id or have none; an empty table passes through as one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.line_overlap import remove_shared_lines
from tallyloom.llm.mixing import mix_sources, take
from tallyloom.llm.near_duplicates import near_duplicates
from tallyloom.llm.packing import pack
from tallyloom.llm.quality import judge, measure
from tallyloom.llm.queries import tokenizer_file
from tallyloom.sources.storage import discard, discard_paths, materialize, materialized_paths
from tallyloom.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Rows that Spark hands to Python at a time: whole texts are long, and both sides hold a batch in memory.
BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_worked_on: set[str] = set()


def stage(work: Stage) -> Stage:
    """``work``, with the tables of the stage before deleted first.

    The session keeps BATCH_ROWS, since the result is computed only when it is saved; :func:`run` sets it back.
    """

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        _tidy(spark)
        spark.conf.set(*BATCH_ROWS)
        before = materialized_paths()
        result = work(spark, docs, tables_dir)
        _worked_on.update(materialized_paths() - before)
        return result

    return run_stage


def _tidy(spark: SparkSession) -> None:
    discard_paths(spark, _worked_on)
    _worked_on.clear()


@stage
def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the thresholds of their language and source."""
    return judge(materialize(measure(docs.select(*COLUMNS)))).where("kept").select(*COLUMNS)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows, saved with a number each as doc_id, so that repeated rows and those without doc_id count as well.

    ``own_id`` keeps the doc_id they came with.
    """
    return materialize(docs.select(*COLUMNS).withColumns({"own_id": F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}))


@stage
def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier row holds; one of which nothing is left goes."""
    left = remove_shared_lines(numbered(docs)).where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return left.withColumns({"doc_id": F.col("own_id"), "n_chars": F.length("text").cast("long")}).select(*COLUMNS)


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates."""
    rows = numbered(docs)
    # Saved, so that a short list is broadcast and the texts stay where they lie.
    gone = materialize(near_duplicates(rows).where("not kept").select("doc_id"))
    return rows.join(gone, "doc_id", "left_anti").withColumn("doc_id", F.col("own_id")).select(*COLUMNS)


@stage
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = numbered(docs)
    return take(rows, mix_sources(rows)).withColumn("doc_id", F.col("own_id")).select(*COLUMNS)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens, each document beside related ones."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is saved before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    rows_before = spark.conf.get(BATCH_ROWS[0])
    try:
        for _, work in STAGES:
            result = materialize(work(spark, docs, tables_dir))
            discard(docs)
            docs = result
    finally:
        spark.conf.set(BATCH_ROWS[0], rows_before)
    _tidy(spark)
    return docs
