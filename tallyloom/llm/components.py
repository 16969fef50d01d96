"""Connected components of a graph whose edges, nodes and hubs can all be large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.storage import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (src, dst); a component is named by its smallest node.

    Each pass hooks every node to its smallest neighbour, follows those links
    twice, and contracts the graph, so that chains shrink geometrically.  All
    state stays in tables; the hub of a large star costs one partial minimum
    per task.  Loops and repeated edges are harmless, null ends are ignored,
    and no edges give an empty table.
    """
    left = materialize(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).where("src != dst"))
    nodes = left.select(F.col("src").alias("node")).union(left.select("dst")).distinct()
    labels = materialize(nodes.select("node", F.col("node").alias("component")))
    while not left.isEmpty():
        both = left.union(left.select("dst", "src"))
        hooks = materialize(both.groupBy(F.col("src").alias("a")).agg(F.least(F.min("dst"), "a").alias("b")))
        twice = _follow(hooks, hooks, "b")
        parents = materialize(_follow(twice, twice, "b"))
        next_labels = materialize(_follow(labels, parents, "component"))
        contracted = _follow(_follow(left, parents, "src"), parents, "dst").where("src != dst").distinct()
        next_left = materialize(contracted)
        discard(left, labels, hooks, parents)
        left, labels = next_left, next_labels
    return labels


def _follow(table: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    p = parents.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    joined = table.join(p, F.col(column) == F.col("_a"), "left")
    return joined.withColumn(column, F.coalesce("_b", column)).select(table.columns)
