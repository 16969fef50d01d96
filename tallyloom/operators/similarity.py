"""Near-duplicate documents by MinHash and banded locality-sensitive hashing.

Two hash aggregates over the distinct (document, word) rows give, per
document, its set size and a 128-bit set fingerprint, and per (document,
band) the band's MinHash minima; their map-side partial steps keep a huge
document from landing in one task.  Minima are taken per band rather than as
one wide row per document so that each aggregate has a handful of columns and
stays in generated code.  Each word's string is hashed once; the seeded
hashes are hashes of that 64-bit value.

Documents with identical sets (byte-identical copies, mostly) are collapsed
to one representative by the fingerprint, so a family of k copies enters the
band buckets once instead of producing k^2 candidates in every band.
Representatives sharing any band of ``rows_per_band`` minima become
candidates, and every candidate pair is verified with its exact Jaccard
similarity (a join on words), so no pair below the threshold is returned and
the reported similarity is exact.  Pairs are then expanded from
representatives to every member, and members of one family pair with
similarity 1.

The sets, the per-document summaries and the candidates are each read
several times, so each is written once as a table in the shared folder rather than
recomputed from the text on every use.

Band shape: 160 hashes in 20 bands of 8.  A pair becomes a candidate with
probability 1 - (1 - J^8)^20: above 0.998 at J = 0.85 and 0.99998 at
J = 0.9, but only 0.075 at J = 0.5, 0.0013 at J = 0.3 and 2e-7 at J = 0.1.
Wider bands would let the many loosely related pairs of a large corpus
(which all fail verification) grow with the square of the page count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.storage import materialize

def set_summaries(sets: DataFrame) -> DataFrame:
    """(doc, n, f1, f2) from distinct (doc, word) rows: set size and an order-free 128-bit fingerprint."""
    h = sets.select("doc", F.xxhash64("word").alias("_h"))
    return h.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor("_h").alias("f1"),
        F.bit_xor(F.xxhash64(F.lit(-1), "_h")).alias("f2"),
    )


def band_buckets(sets: DataFrame, bands: int = 20, rows_per_band: int = 8) -> DataFrame:
    """(doc, band, bucket): a hash of the ``rows_per_band`` MinHash minima of each band of each document."""
    h = sets.select("doc", F.xxhash64("word").alias("_h"))
    x = h.select("doc", "_h", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    seed = F.col("band") * F.lit(rows_per_band)
    mins = x.groupBy("doc", "band").agg(
        *[F.min(F.xxhash64(seed + F.lit(j), "_h")).alias(f"m{j}") for j in range(rows_per_band)])
    return mins.select("doc", "band", F.xxhash64(*[F.col(f"m{j}") for j in range(rows_per_band)]).alias("bucket"))


def lsh_candidates(buckets: DataFrame) -> DataFrame:
    """(a, b) with a < b: documents that share the bucket of at least one band."""
    left = buckets.withColumnRenamed("doc", "a")
    right = buckets.withColumnRenamed("doc", "b")
    return left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """(a, b, similarity): |A and B| / |A or B| for each given pair; ``sizes`` is (doc, n)."""
    s = sets.select(F.col("doc").alias("d"), F.col("word").alias("w"))
    inter = (
        pairs.join(s.withColumnRenamed("d", "a"), "a")
        .join(s.withColumnRenamed("d", "b"), ["b", "w"])
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("i"))
    )
    j = (
        pairs.join(inter, ["a", "b"], "left")
        .join(sizes.select(F.col("doc").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("doc").alias("b"), F.col("n").alias("nb")), "b")
    )
    i = F.coalesce(F.col("i"), F.lit(0))
    return j.select("a", "b", (i / (F.col("na") + F.col("nb") - i)).cast("double").alias("similarity"))


def near_duplicates(sets: DataFrame, threshold: float = 0.85, min_size: int = 1, bands: int = 20,
                    rows_per_band: int = 8, doc: str = "doc", word: str = "word") -> DataFrame:
    """(a, b, similarity) for pairs (a < b) of documents with at least ``min_size`` distinct words
    whose exact Jaccard similarity is at least ``threshold``.  ``sets`` holds distinct (doc, word) rows.
    """
    s = materialize(sets.select(F.col(doc).alias("doc"), F.col(word).alias("word")))
    summ = materialize(set_summaries(s).where(F.col("n") >= min_size))
    key = ["n", "f1", "f2"]
    members = summ.select("doc", *key).join(
        summ.groupBy(*key).agg(F.min("doc").alias("rep")), key).select("doc", "rep")
    reps = members.where(F.col("doc") == F.col("rep")).select("doc")
    cand = materialize(lsh_candidates(band_buckets(s.join(reps, "doc", "left_semi"), bands, rows_per_band)))
    cand_docs = cand.select(F.col("a").alias("doc")).unionByName(cand.select(F.col("b").alias("doc")))
    cand_sets = s.join(cand_docs.distinct(), "doc", "left_semi")
    between = exact_jaccard(cand, cand_sets, summ.select("doc", "n")).where(F.col("similarity") >= F.lit(threshold))
    ma = members.select(F.col("doc").alias("x"), F.col("rep").alias("a"))
    mb = members.select(F.col("doc").alias("y"), F.col("rep").alias("b"))
    expanded = between.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity")
    copies = ma.join(mb, ma["a"] == mb["b"]).where(F.col("x") < F.col("y")).select(
        F.col("x").alias("a"), F.col("y").alias("b"), F.lit(1.0).alias("similarity"))
    return expanded.unionByName(copies)
