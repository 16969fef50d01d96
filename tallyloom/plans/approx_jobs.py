"""Approximate corpus statistics that stay cheap at any size.

* vocabulary size: a HyperLogLog sketch of 2**16 registers, relative
  standard deviation 0.4%; distinct counts ignore repeated deliveries, so no
  de-duplication shuffle is needed;
* per-directory vocabulary: the same sketch per group;
* document length quantiles: ``percentile_approx`` with rank error 1/10000;
* top words: a frequent-items sketch with a fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import directory, normalize, tokens
from tallyloom.plans.common import current_corpus, lines_of_current_uploads
from tallyloom.sources.corpus import current_uploads
from tallyloom.sources.tables import Tables

HLL_BITS = 16
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_words): estimated number of distinct normalized tokens."""
    lines = lines_of_current_uploads(spark, tables_dir)
    words = lines.select(F.explode(tokens(normalize("text"))).alias("word"))
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_BITS)).cast("double").alias("n_words"))


def approx_distinct_words_per_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dir, n_words): estimated distinct normalized tokens of each directory with a token."""
    lines = lines_of_current_uploads(spark, tables_dir)
    words = lines.select(directory("path").alias("dir"), F.explode(tokens(normalize("text"))).alias("word"))
    return words.groupBy("dir").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_BITS)).cast("double").alias("n_words"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens) per document with a kept line; lines counted once as compact rows."""
    lines = lines_of_current_uploads(spark, tables_dir)
    per_line = lines.select("line_id", "upload_id", F.size(tokens("text")).alias("n"))
    once = per_line.groupBy("line_id", "upload_id").agg(F.max("n").alias("n"))
    per_upload = once.groupBy("upload_id").agg(F.sum("n").cast("bigint").alias("n_tokens"))
    paths = current_uploads(Tables(spark, tables_dir).uploads).select("upload_id", F.col("path").alias("doc_id"))
    return per_upload.join(paths, "upload_id").select("doc_id", "n_tokens")


def approx_document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(p, n_tokens) for p in 0.5, 0.9, 0.99, 0.999."""
    lengths = document_lengths(spark, tables_dir)
    q = lengths.agg(F.percentile_approx("n_tokens", list(QUANTILES), 10000).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"),
                                           F.col("q").alias("n_tokens"))).alias("_z")).select(
        F.col("_z.p").cast("double").alias("p"), F.col("_z.n_tokens").cast("bigint").alias("n_tokens"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100, counters: int = 10000) -> DataFrame:
    """(word, n_est): the ``k`` words with the largest estimated counts.

    With 10000 counters an estimate is off by well under a thousandth of all
    tokens, however many distinct words there are.
    """
    words = current_corpus(spark, tables_dir).select(F.explode(tokens(normalize("text"))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(counters)})").alias("_top"))
    return top.select(F.inline("_top")).toDF("word", "n_est")
