"""Groups of linked sets from buckets that may hold a large family, without listing all pairs of a bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.groups import group_starts, whole_groups
from tallyloom.llm.shingles import SKETCH
from tallyloom.sources.storage import discard, materialize

GROUP = ("key", "a", "b")


def link_sets(filed: DataFrame, sets: DataFrame, percent: int, block: int = 20_000) -> DataFrame:
    """(node, component) of sets with a Jaccard similarity of at least ``percent`` to another, over any chain of links.

    ``filed`` (key, doc, most) files each set under keys; all similar pairs
    must meet under a key where neither is larger than the other's ``most``.
    ``sets`` has a row per doc: doc, size, unshared (elements that no other
    set holds), elements (the others), sketch (their parity sketch) and rank
    (low for sets in the middle of their family).

    Within a bucket each member looks for partners in the order of rank,
    among sets that it isn't connected with yet and that the sketches don't
    rule out.  It names only the first few; these are compared in full, what
    they connect becomes one component, and the search is repeated with room
    for more names until no list was cut short.  So no link is lost, while a
    family of copies costs about one comparison per member.  Buckets of more
    than ``block`` members are dealt to a task per pair of blocks.
    """
    members = filed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    dealt = filed.join(members, "key").withColumns({"own": F.pmod(F.hash("doc"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    traits = sets.select("doc", "size", "unshared", "sketch", "rank")
    dealt = materialize(dealt.select(
        "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "doc", "most").join(traits, "doc"))
    components = connected_components(dealt.select(F.lit(0).alias("src"), F.lit(0).alias("dst")).limit(0))
    names, cut_short = 1, True
    while cut_short:
        named = dealt.join(components.withColumnRenamed("node", "doc"), "doc", "left")
        named = named.withColumn("component", F.coalesce("component", "doc"))
        found = materialize(named.repartition(*GROUP).sortWithinPartitions(*GROUP, "rank", "doc").mapInArrow(
            _seeker(percent, names), "src long, dst long, src_component long, dst_component long, more boolean"))
        cut_short = not found.where("more").isEmpty()
        components = _merged(components, _confirmed(found.drop("more").distinct(), sets, percent))
        discard(found)
        names *= 16
    discard(dealt)
    return components


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a = sets.select(F.col("doc").alias("src"), F.col("size").alias("a_size"), F.col("elements").alias("a"))
    b = sets.select(F.col("doc").alias("dst"), F.col("size").alias("b_size"), F.col("elements").alias("b"))
    both = pairs.join(a, "src").join(b, "dst").withColumn("common", F.size(F.array_intersect("a", "b")))
    return both.where(100 * F.col("common") >= percent * (F.col("a_size") + F.col("b_size") - F.col("common")))


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after those that ``links`` connect have become one; only their names enter the graph."""
    names = connected_components(links.select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct())
    if names.isEmpty():
        discard(names)
        return components
    renamed = components.join(names.select(F.col("node").alias("component"), F.col("component").alias("_name")), "component", "left")
    renamed = renamed.select("node", F.coalesce("_name", "component").alias("component"))
    # A document without links so far has no row yet; it is named by itself.
    following = materialize(renamed.union(names.join(components.select("node"), "node", "left_anti").select("node", "component")))
    discard(components, names)
    return following


def _seeker(percent: int, names: int):
    """For mapInArrow: each member names its first ``names`` possible partners among those before it in its group."""

    def run(batches):
        for rows in whole_groups(batches, GROUP):
            doc, component, size, most, unshared, own = (
                rows[c].to_numpy() for c in ("doc", "component", "size", "most", "unshared", "own"))
            one_block = rows["a"].to_numpy() == rows["b"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, SKETCH)
            heads = group_starts(rows, GROUP)
            first = np.repeat(heads, np.diff(np.r_[heads, rows.num_rows]))
            left, seeking, partners = np.full(rows.num_rows, names), np.arange(rows.num_rows), []
            more = np.zeros(rows.num_rows, dtype=bool)
            # All groups at once: every member still seeking looks at the next one of its group.
            for step in range(rows.num_rows):
                seeking = seeking[first[seeking] + step < seeking]
                more[seeking[left[seeking] == 0]] = True
                seeking = seeking[left[seeking] > 0]
                if not len(seeking):
                    break
                there = first[seeking] + step
                may = (component[seeking] != component[there]) & (size[seeking] <= most[there]) & (size[there] <= most[seeking])
                may &= one_block[seeking] | (own[seeking] != own[there])
                x, y = seeking[may], there[may]
                differ = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64) + unshared[x] + unshared[y]
                near = (100 + percent) * differ <= (100 - percent) * (size[x] + size[y])
                x, y = x[near], y[near]
                left[x] -= 1
                partners.append((x, y))
            x, y = (np.concatenate(side) for side in zip(*partners)) if partners else (np.zeros(0, int),) * 2
            swap = doc[x] > doc[y]
            x, y, seeker = np.where(swap, y, x), np.where(swap, x, y), x
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (doc[x], doc[y], component[x], component[y], more[seeker])],
                ["src", "dst", "src_component", "dst_component", "more"])

    return run
