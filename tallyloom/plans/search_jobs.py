"""Finding pages by words: a saved search index with BM25 scores, and misspelled words counted with the right ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import normalize_py, split_py
from tallyloom.operators.counts import count_page_words
from tallyloom.plans import reports
from tallyloom.plans.common import CORPUS_SQL, NORMALIZE_SQL, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import current_uploads
from tallyloom.sources.storage import discard, fresh_path, materialize
from tallyloom.sources.tables import Tables

POSTINGS = "word string, doc_id string, n bigint, len bigint"


def save_search_index(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Save what a search needs below ``path``: a row per word and page, sorted by word, and the number and mean length of pages."""
    # By page, since repeated paths compress well when the postings are shuffled.
    counts = materialize(count_page_words(lines_of_current_uploads(spark, tables_dir)).drop("first_offset").sortWithinPartitions("upload_id"))
    paths = current_uploads(Tables(spark, tables_dir).uploads).select("upload_id", F.col("path").alias("doc_id"))
    pages = materialize(counts.groupBy("upload_id").agg(F.sum("n").alias("len")).join(paths, "upload_id"))
    postings = counts.join(pages, "upload_id").select("word", "doc_id", "n", "len")
    postings.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.mode("overwrite").parquet(f"{path}/postings")
    pages.agg(F.count(F.lit(1)).alias("pages"), F.avg("len").alias("mean_len")).write.mode("overwrite").parquet(f"{path}/totals")
    discard(counts, pages)


def _scored(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """(word, doc_id, score) of the postings of ``words``; file and row-group statistics skip all others."""
    found = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(F.col("word").isin(list(words)))
    holders = F.broadcast(found.groupBy("word").agg(F.count(F.lit(1)).alias("df")))  # a row per word of the search
    totals = F.broadcast(spark.read.parquet(f"{path}/totals"))  # one row
    rarity = F.log(1 + (F.col("pages") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = 2.2 * F.col("n") / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("len") / F.col("mean_len")))
    return found.join(holders, "word").join(totals, how="cross").select("word", "doc_id", (rarity * weight).alias("score"))


def search_pages(spark: SparkSession, index: str, query: str, k: int = 10) -> DataFrame:
    """(doc_id, score): the ``k`` pages that match the words of ``query`` best, answered from a saved index alone."""
    words = sorted(set(split_py(normalize_py(query))))
    return _scored(spark, index, words).groupBy("doc_id").agg(F.sum("score").alias("score")).orderBy(F.desc("score"), "doc_id").limit(k)


def page_search(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """(list_id, doc_id, score): every keyword list as a search, with all pages that hold any of its words.

    The index is saved at ``index``; :func:`search_pages` answers further searches from it.
    """
    index = index or fresh_path(spark, "search_index")
    save_search_index(spark, tables_dir, index)
    lists = Tables(spark, tables_dir).keyword_lists.select("list_id", "keywords").collect()  # configuration
    asked = sorted({(r.list_id, w) for r in lists for entry in r.keywords or [] for w in split_py(normalize_py(entry))})
    searches = spark.createDataFrame(asked, "list_id bigint, word string")
    scored = _scored(spark, index, sorted({w for _, w in asked}))
    return scored.join(F.broadcast(searches), "word").groupBy("list_id", "doc_id").agg(F.sum("score").alias("score"))


PAGE_SEARCH_SQL = with_sql(CORPUS_SQL, r"""
t AS (SELECT path AS doc_id, unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word FROM kept),
c AS (SELECT doc_id, word, count(*) AS n FROM t GROUP BY ALL),
d AS (SELECT doc_id, sum(n) AS len FROM c GROUP BY ALL),
a AS (SELECT count(*) AS pages, avg(len) AS mean_len FROM d),
f AS (SELECT word, count(*) AS df FROM c GROUP BY ALL),
e AS (SELECT list_id, unnest(keywords) AS entry FROM keyword_lists),
q AS (SELECT DISTINCT list_id, unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("entry") + r""", '[^ \t\n\r\f]+')) AS word FROM e)
""") + """SELECT list_id, doc_id, sum(ln(1 + (pages - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len / mean_len))) AS score
FROM q JOIN c USING (word) JOIN f USING (word) JOIN d USING (doc_id) CROSS JOIN a GROUP BY list_id, doc_id"""


def spelling_variants(spark: SparkSession, tables_dir: str, min_ratio: int = 10, min_length: int = 5) -> DataFrame:
    """(variant, word, n_variant, n_word): rare words of the word count that are one slip away from a frequent one."""
    counts = materialize(reports.word_count(spark, tables_dir).where(F.length("word") >= min_length))
    return one_slip_apart(counts, min_ratio)


def one_slip_apart(counts: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Pairs of words in ``counts`` (word, n) where one slip turns one into the other and one is ``min_ratio`` times as frequent.

    A slip inserts, removes or replaces one character or swaps two neighbours.
    Each word is filed under all it becomes by leaving out, masking or sorting
    characters at one place.  Words one slip apart, and only those, share such
    a key, so no two words are compared.
    """
    variants = counts.select(F.explode(_slip_keys(F.col("word"), leaves_out=True)).alias("key"), F.col("word").alias("variant"), F.col("n").alias("n_variant"))
    frequent = counts.where(F.col("n") >= min_ratio).select(
        F.explode(_slip_keys(F.col("word"), leaves_out=False)).alias("key"), "word", F.col("n").alias("n_word"))
    pairs = variants.join(frequent, "key").where((F.col("n_word") >= min_ratio * F.col("n_variant")) & (F.col("variant") != F.col("word")))
    return pairs.select("variant", "word", "n_variant", "n_word").distinct()


def _slip_keys(word: Column, leaves_out: bool) -> Column:
    """Keys that start with the kind of slip: = replaced, ~ swapped, + the variant has one more character, - one less."""
    places = F.sequence(F.lit(1), F.length(word))

    def head(i):
        return word.substr(F.lit(1), i - 1)

    def tail(i):
        return word.substr(i, F.length(word))

    shorter = F.transform(places, lambda i: F.concat(F.lit("+" if leaves_out else "-"), head(i), tail(i + 1)))
    whole = F.array(F.concat(F.lit("-" if leaves_out else "+"), word))
    masked = F.transform(places, lambda i: F.concat(F.lit("="), head(i), F.lit("\t"), tail(i + 1)))
    pair = F.transform(places, lambda i: F.concat(
        F.lit("~"), head(i), F.lit("\t"), F.array_join(F.sort_array(F.split(word.substr(i, F.lit(2)), "")), ""), tail(i + 2)))
    return F.array_distinct(F.concat(shorter, whole, masked, pair))
