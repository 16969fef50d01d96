"""Words and where they stand: an index of pages, keyword contexts, recurring phrases, words typical of a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import keyword_mention, normalize, tokens
from tallyloom.operators.counts import count_page_words
from tallyloom.plans import keyword_tables
from tallyloom.plans.common import (
    CORPUS_SQL, KEYWORDS_SQL, NORMALIZE_SQL, RANKS_SQL, TOKENS_SQL, current_corpus, keywords,
    lines_of_current_uploads, with_sql,
)
from tallyloom.sources.corpus import current_uploads, once_per_line
from tallyloom.sources.storage import discard, fresh_path, materialize
from tallyloom.sources.tables import Tables

# 95% of a chi-square distribution with one degree of freedom lies below this value.
MIN_SCORE = 3.84


def inverted_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """(word, doc_id, n, first_offset): every page a word occurs on, saved as a table at ``path``.

    The table is range-partitioned and sorted by word, so file and row-group
    statistics let ``where(word = ...)`` skip nearly all of it.  The page is
    part of the range, so a word found on every page spans several files.
    """
    path = path or fresh_path(spark, "inverted_index")
    # Saved, since sampling the bounds of the ranges reads them once more.
    counts = materialize(count_page_words(lines_of_current_uploads(spark, tables_dir)))
    pages = current_uploads(Tables(spark, tables_dir).uploads).select("upload_id", F.col("path").alias("doc_id"))
    index = counts.join(pages, "upload_id").select("word", "doc_id", "n", "first_offset")
    index = index.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id")
    index.write.mode("overwrite").parquet(path)
    discard(counts)
    return spark.read.schema(index.schema).parquet(path)


INVERTED_INDEX_SQL = with_sql(CORPUS_SQL, r"""
t AS (SELECT path AS doc_id, byte_offset,
             unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word FROM kept)"""
) + "SELECT word, doc_id, count(*) AS n, min(byte_offset) AS first_offset FROM t GROUP BY word, doc_id"


def keyword_contexts(spark: SparkSession, tables_dir: str, list_id: int = 1, width: int = 5) -> DataFrame:
    """(doc_id, line_id, pos, word, before, after): each keyword occurrence with up to ``width`` tokens on each side.

    Contexts are cut out where the line is read, so whole lines are neither
    shuffled nor copied once per occurrence.
    """
    words = keywords(spark, tables_dir, list_id)
    lines = lines_of_current_uploads(spark, tables_dir).where(keyword_mention("text", words)).select(
        F.col("path").alias("doc_id"), "line_id", tokens("text").alias("_t"))

    def around(i: Column) -> Column:
        start = F.greatest(i - width, F.lit(1))
        return F.struct(
            i.cast("bigint").alias("pos"), F.element_at("_t", i).alias("word"),
            F.array_join(F.slice("_t", start, i - start), " ").alias("before"),
            F.array_join(F.slice("_t", i + 1, F.lit(width)), " ").alias("after"))

    places = F.filter(F.transform("_t", lambda t, i: F.when(t.isin(words), i + 1)), lambda i: i.isNotNull())
    hits = lines.withColumn("_at", places).where(F.size("_at") > 0).select(
        "doc_id", "line_id", F.transform("_at", around).alias("_hits"))
    return once_per_line(hits).select("doc_id", "line_id", F.inline("_hits"))


KEYWORD_CONTEXTS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, r"""
l AS (SELECT path AS doc_id, line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM kept),
o AS (SELECT doc_id, line_id, t, unnest(t) AS word, generate_subscripts(t, 1) AS pos FROM l)""") + r"""
SELECT doc_id, line_id, pos, word, array_to_string(t[greatest(pos - 5, 1):pos - 1], ' ') AS before,
       array_to_string(t[pos + 1:pos + 5], ' ') AS after
FROM o WHERE word IN (SELECT word FROM kw)"""


def recurring_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first, second, n, n_first, n_second, lift) of neighbouring words found together at least twice.

    ``lift`` says how many times more often the two meet than by chance.  The
    corpus is read once: totals come from the saved counts of distinct pairs.
    """
    t = current_corpus(spark, tables_dir).select(tokens(normalize("text")).alias("_t")).where(F.size("_t") > 1)
    pairs = t.select(F.explode(F.arrays_zip(
        F.slice("_t", F.lit(1), F.size("_t") - 1).alias("first"),
        F.slice("_t", F.lit(2), F.size("_t") - 1).alias("second"))).alias("_p"))
    counts = materialize(pairs.groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.groupBy("first").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("n_second"))
    lift = F.col("n").cast("double") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.where("n >= 2").join(firsts, "first").join(seconds, "second").select(
        "first", "second", "n", "n_first", "n_second", lift.alias("lift"))


RECURRING_PHRASES_SQL = with_sql(CORPUS_SQL, r"""
l AS (SELECT regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+') AS t FROM kept),
p AS (SELECT unnest(t[1:len(t) - 1]) AS first, unnest(t[2:]) AS second FROM l WHERE len(t) > 1),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY first)::BIGINT AS n_first, sum(n) OVER (PARTITION BY second)::BIGINT AS n_second,
             sum(n) OVER ()::DOUBLE AS total FROM c)""") + r"""
SELECT first, second, n, n_first, n_second, n * total / (n_first::DOUBLE * n_second) AS lift FROM w WHERE n >= 2"""


def characteristic_words(spark: SparkSession, tables_dir: str, list_id: int = 1,
                         min_score: float = MIN_SCORE) -> DataFrame:
    """(keyword, word, n_in, n_out, score): words over-represented on the pages a keyword dominates.

    ``score`` is the log-likelihood ratio of the word's share on those pages
    against its share on the pages that other keywords dominate.
    """
    topics = keyword_tables.dominant_keyword(spark, tables_dir, list_id).select(
        F.col("doc_id").alias("path"), F.col("word").alias("keyword"))
    t = Tables(spark, tables_dir)
    pages = current_uploads(t.uploads).join(topics, "path").select("upload_id", "keyword")
    # Lines get their page's keyword before they are taken apart, so words are counted per keyword, never per page.
    lines = once_per_line(t.page_lines.join(pages, "upload_id").select("line_id", "keyword", "text"))
    words = lines.select("keyword", F.explode(tokens(normalize("text"))).alias("word"))
    counts = materialize(words.groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("n_in")))
    total = counts.agg(F.sum("n_in")).first()[0] or 0
    sizes = counts.groupBy("keyword").agg(F.sum("n_in").alias("t_in"))
    # A word's window holds at most one row per keyword of the list.
    everywhere = F.sum("n_in").over(Window.partitionBy("word"))
    c = counts.withColumn("_all", everywhere).withColumn("n_out", F.col("_all") - F.col("n_in")).join(sizes, "keyword")
    c = c.withColumn("t_out", F.lit(total) - F.col("t_in")).where("n_in * t_out > n_out * t_in")
    share = F.col("_all") / F.lit(float(total or 1))

    def term(n: str, t: str) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col(t) * share))).otherwise(F.lit(0.0))

    scored = c.withColumn("score", 2 * (term("n_in", "t_in") + term("n_out", "t_out")))
    return scored.where(F.col("score") >= min_score).select("keyword", "word", "n_in", "n_out", "score")


CHARACTERISTIC_WORDS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, r"""
c AS (SELECT r.word AS keyword, t.word, count(*) AS n_in
      FROM ntok t JOIN rnk r ON r.doc_id = t.doc_id AND r.pos = 1 GROUP BY ALL),
s AS (SELECT keyword, word, n_in, (sum(n_in) OVER (PARTITION BY word) - n_in)::BIGINT AS n_out,
             sum(n_in) OVER (PARTITION BY keyword)::DOUBLE AS t_in, sum(n_in) OVER ()::DOUBLE AS t FROM c),
g AS (SELECT *, t - t_in AS t_out, (n_in + n_out) / t AS p FROM s WHERE n_in * (t - t_in) > n_out * t_in),
x AS (SELECT keyword, word, n_in, n_out, 2 * (n_in * ln(n_in / (t_in * p))
             + CASE WHEN n_out = 0 THEN 0 ELSE n_out * ln(n_out / (t_out * p)) END) AS score FROM g)""") + (
    f"SELECT keyword, word, n_in, n_out, score FROM x WHERE score >= {MIN_SCORE}")
