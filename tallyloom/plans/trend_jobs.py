"""How keyword use changes over time: past states of the dominance report, and days on which a keyword flares up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import is_hidden, keyword_hits, tokens
from tallyloom.operators.counts import count_by_label, keyword_profile
from tallyloom.operators.ranking import dominant_keyword
from tallyloom.plans.common import CORPUS_SQL, KEYWORDS_SQL, keywords, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import current_uploads, once_per_line
from tallyloom.sources.tables import Tables

DAY_MICROS = 86_400_000_000


def utc_day(time: str | Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int")


def utc_month(time: str | Column) -> Column:
    return F.trunc(F.date_from_unix_date(utc_day(time)), "month")


def dominance_report_as_of(spark: SparkSession, tables_dir: str, time: dt.datetime, list_id: int = 1) -> DataFrame:
    """(word, n_docs): the dominance report over the uploads listed before ``time``."""
    words, t = keywords(spark, tables_dir, list_id), Tables(spark, tables_dir)
    then = current_uploads(t.uploads.where(F.col("uploaded_at") < F.lit(time))).select("upload_id")
    lines = t.page_lines.join(then, "upload_id", "left_semi").withColumnRenamed("path", "doc_id")
    return count_by_label(dominant_keyword(keyword_profile(lines, words), words), "word")


def dominance_history(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(month, word, n_docs): the dominance report as it stood at the end of each UTC month.

    Each upload is counted once, whatever the number of months: it adds its
    page to a keyword in the month it is listed and takes it away in the month
    of the upload that replaces it.  The report of a month is the sum of all
    changes up to then.
    """
    words, t = keywords(spark, tables_dir, list_id), Tables(spark, tables_dir)
    winners = dominant_keyword(keyword_profile(t.page_lines, words, doc="upload_id"), words, doc="upload_id")
    versions = Window.partitionBy("path").orderBy("uploaded_at", "upload_id")
    listed = t.uploads.where(~is_hidden("path")).select("upload_id", "path", "uploaded_at").distinct().select(
        "upload_id", utc_month("uploaded_at").alias("first"), utc_month(F.lead("uploaded_at").over(versions)).alias("replaced"))
    change = F.explode(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("n")),
                               F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("n")))).alias("c")
    changes = winners.join(listed, "upload_id").select("word", change).select("word", "c.month", "c.n").where("month is not null")
    span = t.uploads.agg(utc_month(F.min("uploaded_at")).alias("a"), utc_month(F.max("uploaded_at")).alias("b")).where("a is not null")
    months = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    # One row per keyword and month from here on.
    monthly = changes.groupBy("word", "month").agg(F.sum("n").alias("n"))
    every = monthly.select("word").distinct().join(months, how="cross").join(monthly, ["word", "month"], "left")
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("word").orderBy("month"))
    return every.select("month", "word", so_far.cast("bigint").alias("n_docs")).where("n_docs > 0")


DOMINANCE_HISTORY_SQL = with_sql(KEYWORDS_SQL, r"""
u AS (SELECT DISTINCT upload_id, path, uploaded_at AT TIME ZONE 'UTC' AS since FROM uploads),
months AS (SELECT unnest(generate_series(date_trunc('month', min(since)), date_trunc('month', max(since)), INTERVAL 1 MONTH)) AS month FROM u),
cur AS (SELECT month, upload_id FROM (
  SELECT month, upload_id, row_number() OVER (PARTITION BY month, path ORDER BY since DESC, upload_id DESC) AS rn
  FROM months JOIN u ON since < month + INTERVAL 1 MONTH
  WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')) WHERE rn = 1),
l AS (SELECT DISTINCT line_id, upload_id, text FROM page_lines),
tok AS (SELECT upload_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l),
cnt AS (SELECT upload_id, word, prio, count(*) AS n FROM tok JOIN kw USING (word) GROUP BY ALL),
top AS (SELECT upload_id, word FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY n DESC, prio) AS pos FROM cnt) WHERE pos = 1)
""") + "SELECT CAST(month AS DATE) AS month, word, count(*) AS n_docs FROM cur JOIN top USING (upload_id) GROUP BY ALL"


def keyword_bursts(spark: SparkSession, tables_dir: str, list_id: int = 1, days: int = 28, least: int = 5) -> DataFrame:
    """(word, day, n, expected): UTC days of reading on which a keyword is used far more than in the ``days`` before.

    The share of the keyword among all tokens of those days, applied to the
    tokens of the day, gives the number expected.  A burst is at least ``least``
    occurrences and more than three standard deviations (the square root of
    the number expected) above it.  Lines are reduced to their day, token count
    and keywords where they are read.
    """
    words = keywords(spark, tables_dir, list_id)
    lines = once_per_line(lines_of_current_uploads(spark, tables_dir).select(
        "line_id", utc_day("read_at").alias("day"), F.size(tokens("text")).alias("t"), keyword_hits("text", words).alias("hits")))
    # A line gives one row without a word, which carries its tokens, and one per keyword occurrence.
    items = lines.select("day", "t", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("hits", F.array()))).alias("at", "word"))
    daily = items.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("at") == 0, F.col("t"))).alias("t"))
    before = Window.orderBy("day").rangeBetween(-days, -1)
    totals = daily.where("word is null").select("day", "t", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"))
    used = daily.where("word is not null").select(
        "day", "word", "n", F.coalesce(F.sum("n").over(before.partitionBy("word")), F.lit(0)).alias("n_before"))
    expected = F.col("t") * (F.col("n_before") + 1) / (F.col("t_before") + 1)
    bursts = used.join(totals, "day").withColumn("expected", expected)
    return bursts.where((F.col("n") >= least) & (F.col("n") > F.col("expected") + 3 * F.sqrt("expected"))).select(
        "word", F.date_from_unix_date("day").alias("day"), "n", "expected")


KEYWORD_BURSTS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, r"""
l AS (SELECT CAST(read_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM kept),
t AS (SELECT day, count(*) AS t FROM l GROUP BY day),
k AS (SELECT day, word, count(*) AS n FROM l JOIN kw USING (word) GROUP BY ALL),
b AS (SELECT k.word, k.day, k.n, t.t * (1 + coalesce((SELECT sum(n) FROM k p WHERE p.word = k.word AND p.day BETWEEN k.day - 28 AND k.day - 1), 0))
        / (1.0 + coalesce((SELECT sum(p.t) FROM t p WHERE p.day BETWEEN k.day - 28 AND k.day - 1), 0)) AS expected
      FROM k JOIN t USING (day))
""") + "SELECT word, day, n, expected FROM b WHERE n >= 5 AND n > expected + 3 * sqrt(expected)"
