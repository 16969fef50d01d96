"""Ranking keywords inside each document.

All functions take a keyword *profile* (one row per document with a
``counts`` array aligned with the keyword list, or for long lists the sorted
array ``found``, see :func:`tallyloom.operators.counts.keyword_profile`) and
rank inside the row with array expressions, so no window or extra shuffle is
needed.  Counts are
always exact document totals; ranking happens only after they are merged.

Order: count descending, then list position; the keyword listed first wins a tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.counts import with_counts


def _entry(i: int, w: str) -> Column:
    n = F.col("counts")[i]
    return F.struct((-n).alias("neg"), F.lit(i + 1).alias("prio"), F.lit(w).alias("word"), n.alias("n"))


def ranked(profile: DataFrame, words: Sequence[str]) -> Column:
    """Sorted array of struct(neg, prio, word, n) of the keywords present.

    Sorting the structs orders by count descending, then list position.
    """
    if "found" in profile.columns:
        return F.col("found")
    return F.sort_array(F.array_compact(F.array(*[F.when(F.col("counts")[i] > 0, _entry(i, w)) for i, w in enumerate(words)])))


def dominant_keyword(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, word): the most frequent keyword, ties to the earliest listed."""
    return profile.select(doc, F.get(ranked(profile, words), F.lit(0))["word"].alias("word")).where("word is not null")


def dominant_keyword_strict(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, word) only where the top count beats every other keyword's count."""
    first, second = (F.get("_r", F.lit(i)) for i in (0, 1))
    alone = second.isNull() | (second["neg"] > first["neg"])
    return profile.select(doc, ranked(profile, words).alias("_r")).where((F.size("_r") > 0) & alone).select(doc, first["word"].alias("word"))


def rank_keywords(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, word, n, pos) for present keywords, pos 1..k without gaps."""
    return profile.select(doc, F.posexplode(ranked(profile, words)).alias("_p", "_e")).select(
        doc, F.col("_e.word").alias("word"), F.col("_e.n").alias("n"), (F.col("_p") + 1).cast("bigint").alias("pos")
    )


def ranking_signature(profile: DataFrame, words: Sequence[str], doc: str = "doc_id", full: bool = False,
                      as_array: bool = False, sep: str = "-") -> DataFrame:
    """(doc_id, ranking): the ordered keywords joined by ``-`` (or the array itself).

    ``full`` ranks every keyword, absent ones last in list order.  Keywords may
    contain ``-``; callers that group on the ranking should use ``as_array``.
    """
    ranking = ranked(profile, words)["word"]
    if full:
        ranking = F.concat(ranking, F.array_except(F.array(*[F.lit(w) for w in words]), ranking))
    q = profile.select(doc, ranking.alias("ranking"))
    if not full:
        q = q.where(F.size("ranking") > 0)
    if not as_array:
        q = q.withColumn("ranking", F.array_join("ranking", sep))
    return q


def tied_documents(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, n, tied, winner) where two or more keywords share the top count (at least 1)."""
    first = F.get("_r", F.lit(0))
    tied = F.filter("_r", lambda e: e["neg"] == first["neg"])["word"]
    return profile.select(doc, ranked(profile, words).alias("_r")).where(F.size(tied) > 1).select(
        doc, first["n"].cast("bigint").alias("n"), F.array_join(tied, "-").alias("tied"), first["word"].alias("winner"))


def keyword_precedence(profile: DataFrame, words: Sequence[str]) -> DataFrame:
    """(a, b, n_docs, n_ties) for every ordered pair of distinct keywords.

    One global aggregate of 2 * k * (k - 1) conditional counts; pairs with no
    document still get a row.
    """
    words = list(words)
    pairs = [(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]
    c = F.col("counts")
    aggs = []
    for i, j in pairs:
        aggs.append(F.count_if(c[i] > c[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.count_if((c[i] == c[j]) & (c[i] >= 1)).alias(f"t_{i}_{j}"))
    totals = with_counts(profile, words).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(words[i]).alias("a"), F.lit(words[j]).alias("b"),
                 F.col(f"g_{i}_{j}").cast("bigint").alias("n_docs"), F.col(f"t_{i}_{j}").cast("bigint").alias("n_ties"))
        for i, j in pairs
    ])
    return totals.select(F.explode(rows).alias("_r")).select("_r.*")
