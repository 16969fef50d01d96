"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a string of symbols; a symbol names the axis
nearest to the vector after a random rotation.  Sorted strings turn every
prefix into one range.  A query finds its longest matching prefix in each
tree, then all trees climb together, one symbol at a time, until they hold
enough candidates, which are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """``trees`` of strings of ``symbols``; a climb ends with ``candidates`` found by all trees of a block together."""

    trees: int = 64
    symbols: int = 3
    candidates: int = 4000
    block_rows: int = 16_384
    query_rows: int = 4096


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, forest: Forest = Forest()) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, as far as the forest finds them.

    Both tables have vec_id and embedding; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score, best first and ties by vec_id.
    A query never finds its own vec_id.  Rows without an id and vectors that
    are null, zero or hold null or non-finite components take no part; a
    repeated vec_id counts once.  Vectors are compared with those of the same
    length only.  Rows are dealt to blocks, each with a forest of its own, and
    sets of queries visit every block, so no task grows with the table.
    """
    rows, asked = _valid(vectors), _valid(queries)
    blocks = max(1, -(-rows.count() // forest.block_rows))
    parts = max(1, -(-asked.count() // forest.query_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    length = F.size("embedding").alias("length")
    held = rows.select("*", length, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    sent = asked.select("*", length, part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["length", "block", "part"]

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found, wanted = (x.drop_duplicates("vec_id").sort_values("vec_id") for x in (found, wanted))
        if found.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(found["vec_id"].to_numpy(), np.stack(found["embedding"].to_numpy()).astype(float),
                       wanted["vec_id"].to_numpy(), np.stack(wanted["embedding"].to_numpy()).astype(float), k, forest)

    best = held.groupBy(keys).cogroup(sent.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _valid(vectors: DataFrame) -> DataFrame:
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    return vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), x.cast("array<double>"))


def _search(ids, rows, query_ids, queries, k: int, forest: Forest) -> pd.DataFrame:
    # One more component gives all rows the same length, so the nearest direction has the largest inner product.
    norms = np.linalg.norm(rows, axis=1)
    lifted = np.c_[rows, np.sqrt(np.maximum(norms.max() ** 2 - norms**2, 0))].astype(np.float32)
    asked = np.c_[queries, np.zeros(len(queries))].astype(np.float32)
    base = 2 * lifted.shape[1]
    random = np.random.default_rng(lifted.shape[1])
    orders, lows, highs = [], [], []
    for _ in range(forest.trees):
        turns = [np.linalg.qr(random.standard_normal((lifted.shape[1],) * 2))[0].astype(np.float32) for _ in range(forest.symbols)]
        strings, wanted = _strings(lifted, turns, base), _strings(asked, turns, base)
        order = np.argsort(strings, kind="stable")
        widths = base ** np.arange(forest.symbols + 1, dtype=np.int64)  # of the ranges of ever shorter prefixes
        floor = wanted[:, None] // widths * widths
        orders.append(order)
        lows.append(np.searchsorted(strings[order], floor))
        highs.append(np.searchsorted(strings[order], floor + widths))
    low, high = np.stack(lows, axis=2), np.stack(highs, axis=2)
    enough = (high - low).sum(axis=2) >= min(forest.candidates, forest.trees * len(ids))
    level = np.where(enough.any(axis=1), enough.argmax(axis=1), forest.symbols)
    out = []
    for q, up in enumerate(level):
        near = np.zeros(len(ids), dtype=bool)
        for tree, order in enumerate(orders):
            near[order[low[q, up, tree] : high[q, up, tree]]] = True
        near &= ids != query_ids[q]
        at = np.flatnonzero(near)
        scores = rows[at] @ queries[q]
        if len(at) > k:
            bound = np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[scores >= bound], scores[scores >= bound]
        top = np.lexsort((ids[at], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at[top]], "score": scores[top]}))
    return pd.concat(out, ignore_index=True)


def _strings(x: np.ndarray, turns: list[np.ndarray], base: int) -> np.ndarray:
    out = np.zeros(len(x), dtype=np.int64)
    for turn in turns:
        y = x @ turn
        axis = np.abs(y).argmax(axis=1)
        out = out * base + 2 * axis + (y[np.arange(len(x)), axis] > 0)
    return out
