"""What conversations share from their start: a trie of turns with its members, leaves and the words it saves.

Conversations are sorted by their turns and cut into shards of neighbours.
Each shard numbers its distinct turns and inserts its sequences, middle ones
first, into a ternary search tree, so that the tree stays balanced.  One pass
over its nodes, children before parents, sums up the subtrees.  Only prefixes
of a shard's first or last sequence can reach into other shards; those
boundary nodes are merged at the end.
"""

from __future__ import annotations

import os.path
from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.groups import group_starts, whole_groups
from tallyloom.sources.storage import discard, materialize

CODE = 40  # characters that stand for one turn: a hash of role and text, and the words of the text
NODES = ("key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ended long")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 1_000_000) -> DataFrame:
    """A row per distinct sequence of first turns (role and text) of the conversations in ``turns``.

    ``turns`` (conv_id, turn, role, text) is ordered by turn, nulls first; ties
    come in an order that depends on role and text alone.  A null role or text
    counts as empty, and rows without conv_id are left out.  Conversations named in ``conversations``
    (conv_id) belong to the root even if they have no turns.  Other columns are
    ignored, repeated rows are turns of their own, and without conversations
    there are no nodes.

    Returns conv_id (the smallest member), depth (turns of the sequence; 0 for
    the root), parent_conv_id, n_convs (members: conversations that start
    with the sequence), n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (over the subtree, words of each node's last text times its
    members but one) and ends_sha256 (of the comma-joined ids, in ascending
    order, of the members that end here).  A task holds the turns of a
    conversation, and about ``shard_turns`` turns of a shard, as short codes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(words), 8, "0"))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", code.alias("code")).alias("turn"))
    paths = coded.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t.code), "").alias("path"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        paths = named.join(paths, "conv_id", "full").withColumn("path", F.coalesce("path", F.lit("")))
    # Equal conversations count as one sequence, known by its smallest conv_id.
    paths = materialize(paths.withColumn("same", F.md5("path")))
    sequences = paths.groupBy("same").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    distinct = paths.join(sequences.drop("same"), "conv_id")
    shards = materialize(distinct.select("path", "conv_id", "n").repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _cut(shard_turns), "path string, conv_id long, n long, shard long"))
    shared = _shared_turns(shards)
    nodes = materialize(shards.join(shared, "shard").repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(_nodes, NODES))
    ends = materialize(_ends(paths.join(sequences.withColumnRenamed("conv_id", "ended").drop("n"), "same")))
    discard(shards)
    return _merged(nodes, ends)


def _cut(shard_turns: int):
    """For mapInArrow: numbers shards of neighbouring sequences, each within one partition."""

    def run(batches):
        before = 0
        for batch in batches:
            turns = before + np.cumsum([len(p) // CODE + 1 for p in batch["path"].to_pylist()], dtype=np.int64)
            shard = (TaskContext.get().partitionId() << 32) + turns // shard_turns
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])
            before = turns[-1] if len(turns) else before

    return run


def _shared_turns(shards: DataFrame) -> DataFrame:
    """Per shard, how many first turns its first and last sequence have in common with the shard before and the one after."""

    @F.pandas_udf("int")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        # -1 without a neighbour: then not even the root is shared.
        return pd.Series([-1 if x is None or y is None else len(os.path.commonprefix([x, y])) // CODE for x, y in zip(a, b)], dtype="int32")

    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")
    edges = edges.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    return edges.select("shard", common("previous", "first").alias("before"), common("last", "next").alias("after"))


def _nodes(batches):
    for rows in whole_groups(batches, ("shard",)):
        starts = [*group_starts(rows, ("shard",)).tolist(), rows.num_rows]
        for start, end in zip(starts, starts[1:]):
            shard = rows.slice(start, end - start)
            columns = _trie(shard["path"].to_pylist(), shard["conv_id"].to_pylist(), shard["n"].to_pylist(),
                            shard["before"][0].as_py(), shard["after"][0].as_py())
            names = [part.split()[0] for part in NODES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if "key" in name else pa.int64()) for name, c in zip(names, columns)], names)


def _trie(paths: list[str], conversations: list[int], counts: list[int], before: int, after: int) -> tuple[list, ...]:
    """Columns of the nodes of one shard of sorted distinct sequences.

    Prefixes of the first sequence with up to ``before`` turns began in an
    earlier shard, those of the last with up to ``after`` go on in the next.
    """
    codes, ids = np.unique(np.frombuffer("".join(paths).encode(), dtype=f"S{CODE}"), return_inverse=True)
    words = [0, *(int(c[-8:], 16) for c in codes)]
    ids, ends = (ids + 1).tolist(), np.cumsum([len(p) // CODE for p in paths]).tolist()
    # Node 0 is the root. A node's turn, the nodes beside it with smaller and greater turns, its first child, parent and depth.
    turn, smaller, greater, child, parent, depth = [0], [0], [0], [0], [0], [0]
    members, smallest, ended = [0], [None], [None]

    def insert(number: int) -> int:
        node = 0
        for wanted in ids[ends[number - 1] if number else 0 : ends[number]]:
            top, side, at = node, child, child[node]
            link = node
            while at and turn[at] != wanted:
                link, side = at, smaller if wanted < turn[at] else greater
                at = side[at]
            if not at:
                at = len(turn)
                side[link] = at
                for column, value in ((turn, wanted), (smaller, 0), (greater, 0), (child, 0), (parent, top),
                                      (depth, depth[top] + 1), (members, 0), (smallest, None), (ended, None)):
                    column.append(value)
            node = at
        return node

    first, last, waiting = 0, 0, [(0, len(paths))]
    while waiting:
        low, high = waiting.pop()
        if low == high:
            continue
        middle = (low + high) // 2
        node = insert(middle)
        members[node], smallest[node], ended[node] = counts[middle], conversations[middle], conversations[middle]
        first, last = node if middle == 0 else first, node if middle == len(paths) - 1 else last
        waiting += [(low, middle), (middle + 1, high)]

    n = len(turn)
    earlier, shared = [False] * n, [False] * n
    for node, turns, marked in ((first, before, (earlier, shared)), (last, after, (shared,))):
        while True:
            for column in marked:
                column[node] = column[node] or depth[node] <= turns
            if not node:
                break
            node = parent[node]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # children were made after their parents
        if not child[node] and not (node == last and shared[node] and depth[node] <= after):
            leaves[node] = 1
        saved[node] += (members[node] - (not earlier[node])) * words[turn[node]]
        if node:
            up = parent[node]
            children[up] += not earlier[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])

    keys: list[str | None] = [None] * n
    for sequence, node in ((paths[0], first), (paths[-1], last)):
        prefixes = [md5(b"")]
        for at in range(0, depth[node] * CODE, CODE):
            prefixes.append(prefixes[-1].copy())
            prefixes[-1].update(sequence[at : at + CODE].encode())
        while True:
            if shared[node]:
                keys[node] = prefixes[depth[node]].hexdigest()
            if not node:
                break
            node = parent[node]
    above = [None, *parent[1:]]
    return (keys, [None if p is None else keys[p] for p in above], smallest, depth,
            [None if p is None or keys[p] else smallest[p] for p in above], members, children, leaves, saved, ended)


def _merged(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """All nodes, with those known by a key in several shards made one."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = nodes.where("key is null").drop("key")
    boundary = materialize(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ended").alias("ended")))
    parents = boundary.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    every = whole.unionByName(boundary.drop("key"))
    below = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    every = every.where("parent_key is null").drop("parent_key").unionByName(below.drop("parent_key", "_parent"))
    known, open_ = every.where("ended is not null").join(ends, "ended"), every.where("ended is null")
    return known.unionByName(open_.withColumn("ends_sha256", F.lit(sha256(b"").hexdigest()))).drop("ended")


def _ends(members: DataFrame) -> DataFrame:
    """(ended, ends_sha256): a hash of the ids of equal conversations, joined in order.

    Ids are joined in runs by the tasks of a global sort, so that a sequence
    that a third of all conversations share reaches its last task as a few
    long strings.
    """

    def joined(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ended = batch["ended"].to_numpy()
            starts = np.flatnonzero(np.r_[True, ended[1:] != ended[:-1]])
            ids = [str(c) for c in batch["conv_id"].to_pylist()]
            ends = [*starts[1:].tolist(), len(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ended[starts]), batch["conv_id"].take(pa.array(starts)), pa.array([",".join(ids[a:b]) for a, b in zip(starts, ends)])],
                ["ended", "first", "ids"])

    def hashed(batches):
        open_, digest = None, None
        for batch in batches:
            done = []
            for ended, ids in zip(batch["ended"].to_pylist(), batch["ids"].to_pylist()):
                if ended == open_:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((open_, digest.hexdigest()))
                open_, digest = ended, sha256(ids.encode())
            yield _hashes(done)
        yield _hashes([(open_, digest.hexdigest())] if digest else [])

    runs = members.select("ended", "conv_id").orderBy("ended", "conv_id").mapInArrow(joined, "ended long, first long, ids string")
    return runs.repartition("ended").sortWithinPartitions("ended", "first").mapInArrow(hashed, "ended long, ends_sha256 string")


def _hashes(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["ended", "ends_sha256"])
