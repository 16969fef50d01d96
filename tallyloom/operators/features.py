"""Feature vectors for Spark ML built from token rows, without gathering a page's tokens.

``HashingTF`` needs each document's tokens as one array, which puts a page
holding a tenth of the corpus into one row.  Here the counts are summed per
(document, hashed index) first - a partial aggregate on every partition, so
the large page is spread over all tasks - and only then gathered per
document: a row holds at most ``num_features`` (index, count) pairs however
long the page is.
"""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sparse(size: int):
    @F.udf(returnType=VectorUDT())
    def to_vector(entries):
        entries = entries or []
        return SparseVector(size, [e[0] for e in entries], [float(e[1]) for e in entries])

    return to_vector


def hashed_term_counts(tokens: DataFrame, num_features: int = 1 << 18, doc: str = "doc_id",
                       word: str = "word") -> DataFrame:
    """(doc_id, features): term counts of each document in ``num_features`` hashed slots."""
    idx = F.pmod(F.xxhash64(F.col(word)), F.lit(num_features)).cast("int")
    per = tokens.groupBy(F.col(doc).alias(doc), idx.alias("_i")).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per.groupBy(doc).agg(F.sort_array(F.collect_list(F.struct("_i", "_n"))).alias("_e"))
    return grouped.select(doc, _sparse(num_features)("_e").alias("features"))


def empty_features(docs: DataFrame, num_features: int = 1 << 18, doc: str = "doc_id") -> DataFrame:
    """(doc_id, features) with an all-zero vector for each document."""
    return docs.select(doc, _sparse(num_features)(F.array().cast("array<struct<_i:int,_n:bigint>>")).alias(
        "features"))
