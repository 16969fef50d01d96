"""Jobs over the keyword lists themselves: validation and the dominance report for every list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keywords import list_validation
from tallyloom.functions.text import tokens
from tallyloom.plans.common import CORPUS_SQL, TOKENS_SQL, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import docs_by_path, once_per_line
from tallyloom.sources.tables import Tables


def keyword_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, valid, reason, normalized_valid) for every keyword list."""
    return list_validation(Tables(spark, tables_dir).keyword_lists)


_REASON_SQL = r"""
CASE WHEN {kw} IS NULL THEN 'null_list'
     WHEN len({kw}) = 0 THEN 'empty_list'
     WHEN list_count({kw}) < len({kw}) THEN 'null_entry'
     WHEN len(list_distinct({kw})) < len({kw}) THEN 'repeated_entry'
     WHEN len(list_filter({kw}, lambda x: NOT regexp_full_match(x, '[^ \t\n\r\f]+'))) > 0 THEN 'not_one_token' END"""

_NORM_KW = r"""list_transform(keywords, lambda x: regexp_replace(lower(x), '[_|$#<>^=\[\]*/\\,;.\-:()?!"'']', ' ', 'g'))"""

KEYWORD_LIST_VALIDATION_SQL = r"""
SELECT list_id, (""" + _REASON_SQL.format(kw="keywords") + r""") IS NULL AS valid,
       """ + _REASON_SQL.format(kw="keywords") + r""" AS reason,
       (""" + _REASON_SQL.format(kw=_NORM_KW) + r""") IS NULL AS normalized_valid
FROM keyword_lists"""


def valid_list_entries(lists: DataFrame) -> DataFrame:
    """(list_id, word, prio) for every entry of every valid list."""
    v = list_validation(lists).where("valid").select("list_id")
    return lists.join(v, "list_id", "left_semi").select(
        "list_id", F.posexplode("keywords").alias("_p", "word")).select(
        "list_id", "word", (F.col("_p") + 1).alias("prio"))


def dominance_all_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, word, n_docs): the dominance report of every valid keyword list in one job."""
    report, _ = dominance_all_lists_with_skipped(spark, tables_dir)
    return report


def dominance_all_lists_with_skipped(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The all-lists report and (list_id, reason) of the lists skipped as invalid.

    Tokens are joined to the keyword table before they are counted, and Spark
    chooses the join by that table's size.
    """
    t = Tables(spark, tables_dir)
    lists = t.keyword_lists
    kw = valid_list_entries(lists)
    skipped = list_validation(lists).where(~F.col("valid")).select("list_id", "reason")
    lines = docs_by_path(lines_of_current_uploads(spark, tables_dir))
    tok = once_per_line(lines.select("line_id", "doc_id", tokens("text").alias("_t"))).select(
        "doc_id", F.explode("_t").alias("word")).join(kw.select("word").distinct(), "word", "left_semi")
    counts = tok.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_list = counts.join(kw, "word")
    dom = per_list.groupBy("list_id", "doc_id").agg(
        F.max_by("word", F.struct(F.col("n"), -F.col("prio"))).alias("word"))
    return dom.groupBy("list_id", "word").agg(F.count(F.lit(1)).alias("n_docs")), skipped


DOMINANCE_ALL_LISTS_SQL = with_sql(CORPUS_SQL, TOKENS_SQL) + r""",
val AS (""" + KEYWORD_LIST_VALIDATION_SQL + r"""),
kw AS (SELECT list_id, unnest(keywords) AS word, generate_subscripts(keywords, 1) AS prio
       FROM keyword_lists WHERE list_id IN (SELECT list_id FROM val WHERE valid)),
cnt AS (SELECT list_id, doc_id, word, prio, count(*) AS n FROM tok JOIN kw USING (word) GROUP BY ALL),
dom AS (SELECT list_id, doc_id, arg_max(word, (n, -prio)) AS word FROM cnt GROUP BY list_id, doc_id)
SELECT list_id, word, count(*) AS n_docs FROM dom GROUP BY ALL"""
