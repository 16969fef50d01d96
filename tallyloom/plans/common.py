"""Shared inputs of the corpus jobs and the SQL fragments their reference queries build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.keywords import read_keyword_list
from tallyloom.sources.corpus import corpus, current_lines
from tallyloom.sources.tables import Tables


def lines_of_current_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-upload lines with repeated deliveries still present (see ``once_per_line``)."""
    t = Tables(spark, tables_dir)
    return current_lines(t.page_lines, t.uploads)


def current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return corpus(t.page_lines, t.uploads)


def keywords(spark: SparkSession, tables_dir: str, list_id: int = 1, normalized: bool = False) -> list[str]:
    return read_keyword_list(spark, Tables(spark, tables_dir).keyword_lists, list_id, normalized)


# Reference SQL (DuckDB) over the tables registered as views under their own
# names.  CORPUS_SQL defines ``cur`` (current uploads) and ``kept`` (the
# corpus); KEYWORDS_SQL defines ``kw`` (list 1 with its tie order); TOKENS_SQL
# defines ``tok`` (raw tokens by path) and ``ntok`` (normalized tokens).
CORPUS_SQL = r"""
cur AS (
  SELECT upload_id, path, uploaded_at FROM (
    SELECT upload_id, path, uploaded_at,
           row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) AS rn
    FROM (SELECT DISTINCT upload_id, path, uploaded_at FROM uploads)
    WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.'))
  WHERE rn = 1),
kept AS (
  SELECT DISTINCT line_id, upload_id, path, byte_offset, text, read_at
  FROM page_lines WHERE upload_id IN (SELECT upload_id FROM cur))"""

KEYWORDS_SQL = r"""
kw AS (
  SELECT unnest(keywords) AS word, generate_subscripts(keywords, 1) AS prio
  FROM keyword_lists WHERE list_id = 1)"""

NORMALIZE_SQL = r"""regexp_replace(lower({0}), '[_|$#<>^=\[\]*/\\,;.\-:()?!"'']', ' ', 'g')"""

TOKENS_SQL = r"""
tok AS (SELECT line_id, path AS doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM kept),
ntok AS (SELECT line_id, path AS doc_id,
                unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word
         FROM kept)"""

# Per-document keyword counts and ranks by full path (``cnt``, ``rnk``).
RANKS_SQL = r"""
cnt AS (SELECT doc_id, word, prio, count(*) AS n FROM tok JOIN kw USING (word) GROUP BY ALL),
rnk AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS pos,
               lead(n, 1, 0) OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS next_n FROM cnt)"""


def with_sql(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"
