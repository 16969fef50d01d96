"""Line- and token-level tables of the current corpus, and the word statistics built on them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.keywords import REFERENCE_KEYWORDS
from tallyloom.functions.text import base_name, directory, is_blank, keyword_hits, normalize, tokens
from tallyloom.operators.counts import count_page_words, count_tokens as _count_tokens, tokenize as _tokenize
from tallyloom.plans.common import CORPUS_SQL, NORMALIZE_SQL, TOKENS_SQL, current_corpus, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import current_uploads, once_per_line
from tallyloom.sources.storage import materialize
from tallyloom.sources.tables import Tables


# More than any 64-bit number.
_PLACES = Decimal(10**19)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(text): one row per kept line, exactly as stored (NULL and empty lines included)."""
    return current_corpus(spark, tables_dir).select("text")


READ_LINES_SQL = with_sql(CORPUS_SQL) + "SELECT text FROM kept"


def read_lines_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text) with the full path of each line's file as document identity."""
    return current_corpus(spark, tables_dir).select(F.col("path").alias("doc_id"), "text")


READ_LINES_BY_PATH_SQL = with_sql(CORPUS_SQL) + "SELECT path AS doc_id, text FROM kept"


def read_lines_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, text) with the base name of each line's file (same-named files share it)."""
    return current_corpus(spark, tables_dir).select(base_name("path").alias("doc_id"), "text")


READ_LINES_BY_NAME_SQL = with_sql(CORPUS_SQL) + "SELECT regexp_extract(path, '[^/]*$') AS doc_id, text FROM kept"


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, doc_id, text): each kept line lower-cased with the punctuation set turned into spaces."""
    return current_corpus(spark, tables_dir).select("line_id", F.col("path").alias("doc_id"),
                                                    normalize("text").alias("text"))


NORMALIZE_TEXT_SQL = with_sql(CORPUS_SQL) + (
    "SELECT line_id, path AS doc_id, " + NORMALIZE_SQL.format("text") + " AS text FROM kept")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, word): one row per raw token occurrence."""
    c = current_corpus(spark, tables_dir).select(F.col("path").alias("doc_id"), "text")
    return _tokenize(c)


TOKENIZE_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + "SELECT doc_id, word FROM tok"


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over raw, unnormalized tokens."""
    return _count_tokens(_tokenize(current_corpus(spark, tables_dir).select("text"), keep=()))


COUNT_TOKENS_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + "SELECT word, count(*) AS n FROM tok GROUP BY word"


def _normalized_tokens(spark, tables_dir, keep=("path",)):
    c = current_corpus(spark, tables_dir)
    return c.select(*keep, F.explode(tokens(normalize("text"))).alias("word"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(word, n, rank): the ``k`` most frequent normalized words, ties by UTF-8 bytes of the word."""
    counts = _count_tokens(_normalized_tokens(spark, tables_dir, keep=()))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is bounded.
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select("word", "n", F.row_number().over(w).cast("bigint").alias("rank"))


TOP_WORDS_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + r"""
SELECT word, n, rank FROM (
  SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank FROM ntok GROUP BY word)
WHERE rank <= 100"""


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_docs, n): documents containing each normalized word, and its total count."""
    per_doc = count_page_words(lines_of_current_uploads(spark, tables_dir))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("n"))


DOCUMENT_FREQUENCY_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + (
    "SELECT word, count(DISTINCT doc_id) AS n_docs, count(*) AS n FROM ntok GROUP BY word")


def word_count_by_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dir, word, n): the word count split by directory."""
    c = current_corpus(spark, tables_dir)
    t = c.select(directory("path").alias("dir"), F.explode(tokens(normalize("text"))).alias("word"))
    return t.groupBy("dir", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_BY_DIRECTORY_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + (
    "SELECT regexp_extract(doc_id, '^(.*)/[^/]*$', 1) AS dir, word, count(*) AS n FROM ntok GROUP BY ALL")


def vocabulary_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, first_read_at, first_path): when and where each normalized word was first read.

    A minimum is unaffected by repeated deliveries, so lines are not de-duplicated.
    Time and place of the path in sorted order make one number, whose minimum
    needs memory per word, where that of a time and a string would sort all tokens.
    """
    t = Tables(spark, tables_dir)
    # Saved once: the places of a second evaluation could differ.
    pages = materialize(current_uploads(t.uploads).select("upload_id", "path").orderBy("path").withColumn(
        "_place", F.monotonically_increasing_id()))
    when = F.unix_micros("read_at").cast("decimal(19,0)") * F.lit(_PLACES) + F.col("_place").cast("decimal(19,0)")
    words = t.page_lines.join(pages, "upload_id").select(
        when.cast("decimal(38,0)").alias("_when"), F.explode(tokens(normalize("text"))).alias("word"))
    first = words.groupBy("word").agg(F.min("_when").alias("_when")).withColumn(
        "_place", F.pmod("_when", F.lit(_PLACES)).cast("bigint"))
    return first.join(pages, "_place").select(
        "word", F.timestamp_micros(F.floor((F.col("_when") - F.col("_place")) / F.lit(_PLACES)).cast("bigint")).alias("first_read_at"),
        F.col("path").alias("first_path"))


VOCABULARY_FIRST_SEEN_SQL = with_sql(CORPUS_SQL) + r""",
t AS (SELECT path, read_at, unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word
      FROM kept)
SELECT word, min(read_at) AS first_read_at, arg_min(path, (read_at, path)) AS first_path FROM t GROUP BY word"""


def document_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: line, blank, NULL, length, token, word and keyword counts.

    Line statistics are computed where lines are read, de-duplicated as compact
    rows by line_id and summed per upload; distinct words need no
    de-duplication.  Text is never shuffled.
    """
    lines = lines_of_current_uploads(spark, tables_dir)
    kw = list(REFERENCE_KEYWORDS)
    st = once_per_line(lines.select(
        "line_id", "upload_id",
        F.when(F.col("text").isNotNull() & is_blank("text"), 1).otherwise(0).alias("blank"),
        F.when(F.col("text").isNull(), 1).otherwise(0).alias("null"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
        F.size(tokens("text")).alias("ntok"),
        F.size(keyword_hits("text", kw)).alias("nkw"),
    ))
    per_doc = st.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("blank").cast("bigint").alias("n_blank"),
        F.sum("null").cast("bigint").alias("n_null"), F.max("chars").cast("bigint").alias("max_chars"),
        F.sum("ntok").cast("bigint").alias("n_tokens"), F.sum("nkw").cast("bigint").alias("n_keyword"))
    words = lines.select("upload_id", F.explode(tokens(normalize("text"))).alias("word")).distinct()
    n_words = words.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_words"))
    paths = current_uploads(Tables(spark, tables_dir).uploads).select("upload_id", F.col("path").alias("doc_id"))
    return (
        per_doc.join(n_words, "upload_id", "left").join(paths, "upload_id")
        .select("doc_id", "n_lines", "n_blank", "n_null", "max_chars", "n_tokens",
                F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"), "n_keyword")
    )


DOCUMENT_PROFILE_SQL = with_sql(CORPUS_SQL) + r""",
nw AS (SELECT path, count(DISTINCT w) AS n_words FROM (
         SELECT path, unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS w
         FROM kept) GROUP BY path),
st AS (SELECT path, count(*) AS n_lines,
              count(*) FILTER (WHERE text IS NOT NULL AND regexp_full_match(text, '[ \t\f]*')) AS n_blank,
              count(*) FILTER (WHERE text IS NULL) AS n_null,
              coalesce(max(length(text)), 0)::BIGINT AS max_chars,
              coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\r\f]+'))), 0)::BIGINT AS n_tokens,
              coalesce(sum(len(list_filter(regexp_extract_all(text, '[^ \t\n\r\f]+'),
                   lambda x: x IN ('agriculture', 'politics', 'education', 'sports')))), 0)::BIGINT AS n_keyword
       FROM kept GROUP BY path)
SELECT st.path AS doc_id, n_lines, n_blank, n_null, max_chars, n_tokens, coalesce(n_words, 0)::BIGINT AS n_words,
       n_keyword
FROM st LEFT JOIN nw USING (path)"""
