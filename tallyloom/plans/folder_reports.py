"""The three reports over whole text files, each known by the percent-encoded URI a file scan lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import base_name, decode_uri, is_hidden, normalize
from tallyloom.operators.counts import count_by_label, count_tokens, keyword_profile, tokenize
from tallyloom.operators.ranking import dominant_keyword, ranking_signature
from tallyloom.plans.common import keywords
from tallyloom.plans.reports import _ranking_groups
from tallyloom.sources.tables import read_table


def text_folder_reports(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(report, key, value): word count, dominance and same-ranking reports over the table ``text_files``.

    A page is a file's decoded path, or its base name in the same-ranking
    report.  Line ends only separate words, so their kind changes nothing.
    ``python -m tallyloom`` runs each report on a real folder and writes it as text.
    """
    words = keywords(spark, tables_dir, list_id)
    files = read_table(spark, tables_dir, "text_files").select(
        decode_uri("file_uri").alias("doc_id"), F.regexp_replace("content", "\\A\uFEFF", "").alias("text"))
    files = files.where(~is_hidden("doc_id"))
    named = files.withColumn("doc_id", base_name("doc_id"))
    counts = count_tokens(tokenize(files.select(normalize("text").alias("text")), keep=()))
    winners = dominant_keyword(keyword_profile(files, words, line_key=None), words)
    rankings = ranking_signature(keyword_profile(named, words, line_key=None), words, as_array=True)
    parts = (("word_count", counts), ("dominance_report", count_by_label(winners, "word")),
             ("same_ranking_report", _ranking_groups(rankings)))
    rows = [df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("key"),
                      F.col(df.columns[1]).cast("string").alias("value")) for name, df in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


TEXT_FOLDER_REPORTS_SQL = r"""
WITH kw AS (SELECT unnest(keywords) AS word, generate_subscripts(keywords, 1) AS prio FROM keyword_lists WHERE list_id = 1),
f AS (SELECT url_decode(replace(file_uri, '+', '%2B')) AS path, ltrim(content, chr(65279)) AS text FROM text_files),
v AS (SELECT * FROM f WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')),
n AS (SELECT unnest(regexp_extract_all(regexp_replace(lower(text), '[_|$#<>^=\[\]*/\\,;.\-:()?!"'']', ' ', 'g'),
                                       '[^ \t\n\r\f]+')) AS word FROM v),
t AS (SELECT path, regexp_extract(path, '[^/]*$') AS name, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM v),
p AS (SELECT path, word, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, prio) AS pos
      FROM t JOIN kw USING (word) GROUP BY path, word, prio),
b AS (SELECT name, word, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, prio) AS pos
      FROM t JOIN kw USING (word) GROUP BY name, word, prio),
r AS (SELECT name, string_agg(word, '-' ORDER BY pos) AS ranking FROM b GROUP BY name)
SELECT 'word_count' AS report, word AS key, count(*)::VARCHAR AS value FROM n GROUP BY word
UNION ALL SELECT 'dominance_report', word, count(*)::VARCHAR FROM p WHERE pos = 1 GROUP BY word
UNION ALL SELECT 'same_ranking_report', ranking, string_agg(name, ', ' ORDER BY name) FROM r GROUP BY ranking"""
