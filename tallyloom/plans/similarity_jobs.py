"""Pages with nearly the same vocabulary: copies and lightly edited versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import normalize, tokens
from tallyloom.operators.similarity import near_duplicates
from tallyloom.plans.common import CORPUS_SQL, NORMALIZE_SQL, lines_of_current_uploads, with_sql
from tallyloom.sources.corpus import current_uploads
from tallyloom.sources.tables import Tables

MIN_WORDS = 20
THRESHOLD = 0.85


def word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, word): distinct normalized tokens of each current page, the page named by its upload_id.

    Each current page has exactly one upload, so the numeric id stands for the
    path while sets are built and compared (cheaper to hash and shuffle than
    the path).  Sets ignore repeated deliveries, so lines are not
    de-duplicated first.
    """
    lines = lines_of_current_uploads(spark, tables_dir)
    return lines.select(F.col("upload_id").alias("doc"), F.explode(tokens(normalize("text"))).alias("word")).distinct()


def near_duplicate_pages(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD,
                         min_words: int = MIN_WORDS) -> DataFrame:
    """(a, b, similarity) for page pairs (a before b in UTF-8 bytes) with Jaccard similarity >= threshold.

    Pages with fewer than ``min_words`` distinct normalized tokens are left out.
    """
    pairs = near_duplicates(word_sets(spark, tables_dir), threshold, min_words)
    paths = current_uploads(Tables(spark, tables_dir).uploads).select("upload_id", "path")
    pa = paths.select(F.col("upload_id").alias("a"), F.col("path").alias("pa"))
    pb = paths.select(F.col("upload_id").alias("b"), F.col("path").alias("pb"))
    return pairs.join(pa, "a").join(pb, "b").select(
        F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"), "similarity")


NEAR_DUPLICATE_PAGES_SQL = with_sql(CORPUS_SQL) + r""",
ws AS (SELECT DISTINCT path AS doc,
              unnest(regexp_extract_all(""" + NORMALIZE_SQL.format("text") + r""", '[^ \t\n\r\f]+')) AS word FROM kept),
sz AS (SELECT doc, count(*) AS n FROM ws GROUP BY doc HAVING count(*) >= 20),
w AS (SELECT * FROM ws WHERE doc IN (SELECT doc FROM sz)),
inter AS (SELECT x.doc AS a, y.doc AS b, count(*) AS i FROM w x JOIN w y ON x.word = y.word AND x.doc < y.doc
          GROUP BY ALL)
SELECT a, b, i / (sa.n + sb.n - i) AS similarity
FROM inter JOIN sz sa ON sa.doc = a JOIN sz sb ON sb.doc = b WHERE i / (sa.n + sb.n - i) >= 0.85"""
