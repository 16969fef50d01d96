"""The three corpus reports and their variants.

* word count: how often each normalized word occurs;
* dominance report: on how many pages each keyword is the most frequent one;
* same-ranking report: which pages rank the keywords in the same order.

Each function takes a folder of corpus tables and returns a lazy DataFrame.
:mod:`tallyloom.cli` runs them as jobs that write text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import directory, normalize
from tallyloom.operators.counts import collect_by_label, count_by_label, count_tokens, keyword_profile, tokenize
from tallyloom.operators.ranking import dominant_keyword, dominant_keyword_strict, ranking_signature
from tallyloom.operators.strings import join_sorted
from tallyloom.plans.common import (
    CORPUS_SQL, KEYWORDS_SQL, NORMALIZE_SQL, RANKS_SQL, TOKENS_SQL, current_corpus, keywords,
    lines_of_current_uploads, with_sql,
)
from tallyloom.sources.corpus import docs_by_name, docs_by_path


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over normalized tokens of the current corpus; no stop words or limit."""
    text = current_corpus(spark, tables_dir).select(normalize("text").alias("text"))
    return count_tokens(tokenize(text, keep=()))


WORD_COUNT_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + "SELECT word, count(*) AS n FROM ntok GROUP BY word"


def _path_profile(spark, tables_dir, list_id, normalized=False, all_docs=False):
    words = keywords(spark, tables_dir, list_id, normalized)
    lines = docs_by_path(lines_of_current_uploads(spark, tables_dir))
    return words, keyword_profile(lines, words, normalized=normalized, all_docs=all_docs)


def _name_profile(spark, tables_dir, list_id, normalized=False, all_docs=False):
    words = keywords(spark, tables_dir, list_id, normalized)
    lines = docs_by_name(lines_of_current_uploads(spark, tables_dir))
    return words, keyword_profile(lines, words, normalized=normalized, all_docs=all_docs)


def dominance_report(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(word, n_docs): pages (full paths) on which each keyword is the most frequent."""
    words, prof = _path_profile(spark, tables_dir, list_id)
    return count_by_label(dominant_keyword(prof, words), "word")


DOMINANCE_REPORT_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + (
    "SELECT word, count(*) AS n_docs FROM rnk WHERE pos = 1 GROUP BY word"
)


def dominance_report_strict(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(word, n_docs) counting only pages where the keyword beats every other keyword."""
    words, prof = _path_profile(spark, tables_dir, list_id)
    return count_by_label(dominant_keyword_strict(prof, words), "word")


DOMINANCE_REPORT_STRICT_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + (
    "SELECT word, count(*) AS n_docs FROM rnk WHERE pos = 1 AND n > next_n GROUP BY word"
)


def dominance_report_normalized(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """Dominance report on normalized text and normalized keywords."""
    words, prof = _path_profile(spark, tables_dir, list_id, normalized=True)
    return count_by_label(dominant_keyword(prof, words), "word")


_NORM_KW_SQL = r"""
kw AS (
  SELECT """ + NORMALIZE_SQL.format("unnest(keywords)") + r""" AS word, generate_subscripts(keywords, 1) AS prio
  FROM keyword_lists WHERE list_id = 1)"""

_NORM_RANKS_SQL = r"""
cnt AS (SELECT doc_id, word, prio, count(*) AS n FROM ntok JOIN kw USING (word) GROUP BY ALL),
rnk AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS pos FROM cnt)"""

DOMINANCE_REPORT_NORMALIZED_SQL = with_sql(CORPUS_SQL, _NORM_KW_SQL, TOKENS_SQL, _NORM_RANKS_SQL) + (
    "SELECT word, count(*) AS n_docs FROM rnk WHERE pos = 1 GROUP BY word"
)


def dominance_report_by_name(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """Dominance report with pages identified by base name, so same-named files merge."""
    words, prof = _name_profile(spark, tables_dir, list_id)
    return count_by_label(dominant_keyword(prof, words), "word")


_NAME_TOK_SQL = r"""
btok AS (SELECT regexp_extract(path, '[^/]*$') AS doc_id,
                unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM kept),
bcnt AS (SELECT doc_id, word, prio, count(*) AS n FROM btok JOIN kw USING (word) GROUP BY ALL),
brnk AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS pos FROM bcnt),
bsig AS (SELECT doc_id, string_agg(word, '-' ORDER BY pos) AS ranking FROM brnk GROUP BY doc_id)"""

DOMINANCE_REPORT_BY_NAME_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, _NAME_TOK_SQL) + (
    "SELECT word, count(*) AS n_docs FROM brnk WHERE pos = 1 GROUP BY word"
)


def dominance_by_directory(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(dir, word, n_docs): the dominance report split by each page's directory."""
    words, prof = _path_profile(spark, tables_dir, list_id)
    dom = dominant_keyword(prof, words).withColumn("dir", directory("doc_id"))
    return dom.groupBy("dir", "word").agg(F.count(F.lit(1)).alias("n_docs"))


DOMINANCE_BY_DIRECTORY_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + (
    "SELECT regexp_extract(doc_id, '^(.*)/[^/]*$', 1) AS dir, word, count(*) AS n_docs "
    "FROM rnk WHERE pos = 1 GROUP BY ALL"
)


def _ranking_groups(sig: DataFrame) -> DataFrame:
    """Group base names by ranking array, then render the ranking string last."""
    grouped = join_sorted(sig, ["ranking"], "doc_id", ", ", "docs")
    return grouped.select(F.array_join("ranking", "-").alias("ranking"), "docs")


def same_ranking_report(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(ranking, docs): base names grouped by the order their counts put the keywords in."""
    words, prof = _name_profile(spark, tables_dir, list_id)
    return _ranking_groups(ranking_signature(prof, words, as_array=True))


SAME_RANKING_REPORT_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, _NAME_TOK_SQL) + (
    "SELECT ranking, string_agg(doc_id, ', ' ORDER BY doc_id) AS docs FROM bsig GROUP BY ranking"
)


def same_ranking_report_full(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(ranking, docs) over the ranking of every keyword, absent ones last in list order."""
    words, prof = _name_profile(spark, tables_dir, list_id, all_docs=True)
    return _ranking_groups(ranking_signature(prof, words, full=True, as_array=True))


SAME_RANKING_REPORT_FULL_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, _NAME_TOK_SQL) + r""",
bdocs AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS doc_id FROM kept),
bdense AS (SELECT d.doc_id, k.word, k.prio, coalesce(c.n, 0) AS n FROM bdocs d CROSS JOIN kw k
           LEFT JOIN bcnt c ON c.doc_id = d.doc_id AND c.word = k.word),
bfull AS (SELECT doc_id, string_agg(word, '-' ORDER BY n DESC, prio) AS ranking FROM bdense GROUP BY doc_id)
SELECT ranking, string_agg(doc_id, ', ' ORDER BY doc_id) AS docs FROM bfull GROUP BY ranking"""


def same_ranking_report_normalized(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """Same-ranking report on normalized text and normalized keywords."""
    words, prof = _name_profile(spark, tables_dir, list_id, normalized=True)
    return _ranking_groups(ranking_signature(prof, words, as_array=True))


SAME_RANKING_REPORT_NORMALIZED_SQL = with_sql(CORPUS_SQL, _NORM_KW_SQL) + r""",
btok AS (SELECT regexp_extract(path, '[^/]*$') AS doc_id,
                unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word
         FROM kept),
bcnt AS (SELECT doc_id, word, prio, count(*) AS n FROM btok JOIN kw USING (word) GROUP BY ALL),
brnk AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS pos FROM bcnt),
bsig AS (SELECT doc_id, string_agg(word, '-' ORDER BY pos) AS ranking FROM brnk GROUP BY doc_id)
SELECT ranking, string_agg(doc_id, ', ' ORDER BY doc_id) AS docs FROM bsig GROUP BY ranking"""


def collect_dominant_by_keyword(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(word, docs): the full paths each keyword dominates, sorted and joined by comma and space."""
    words, prof = _path_profile(spark, tables_dir, list_id)
    return collect_by_label(dominant_keyword(prof, words), "word", "doc_id")


COLLECT_DOMINANT_BY_KEYWORD_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + (
    "SELECT word, string_agg(doc_id, ', ' ORDER BY doc_id) AS docs FROM rnk WHERE pos = 1 GROUP BY word"
)


def count_rankings(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(ranking, n_docs): how many pages (full paths) share each ranking signature."""
    words, prof = _path_profile(spark, tables_dir, list_id)
    sig = ranking_signature(prof, words, as_array=True)
    return count_by_label(sig, "ranking").select(F.array_join("ranking", "-").alias("ranking"), "n_docs")


COUNT_RANKINGS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + r""",
sig AS (SELECT doc_id, string_agg(word, '-' ORDER BY pos) AS ranking FROM rnk GROUP BY doc_id)
SELECT ranking, count(*) AS n_docs FROM sig GROUP BY ranking"""
