"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.running import running_total
from tallyloom.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size (words), source_size, target, times, draw.

    Sources, ordered by code point with null last, get ``weights`` in turn and
    share as many words as all documents have.  No source repeats its
    documents more than ``most_repeats`` times; what it can't fill goes to the
    others by weight.  Each source's documents are shuffled (by ``seed``) and
    queue up, once per repeat; a document's virtual time is the words of its
    source up to its middle, divided by the source's target.  The mix takes
    documents by that time until the budget is used up, so a source misses
    its target by about half a document at most.  ``draw`` is a document's lot
    in the shuffle: smaller ones come first, then smaller doc_ids.  Null and blank texts have
    size 0 and are taken 0 times.  Repeated rows and rows without doc_id queue
    up like others.  Other columns are ignored; one row is held on the driver
    per source.
    """
    sized = materialize(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _draw(seed).alias("draw")))
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s))
    targets = share([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most_repeats)
    before = [sum(totals[s] for s in names[:i]) for i in range(len(names))]
    shares = docs.sparkSession.createDataFrame(
        [(s, i, totals[s], t, b) for i, (s, t, b) in enumerate(zip(names, targets, before))],
        "name string, turn int, source_size long, target double, source_before long")
    rows = sized.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    queue = running_total(rows, ["turn", "draw", "doc_id", "size"], "size")
    queue = queue.withColumn("place", F.col("before") - F.col("source_before"))

    def finish(repeat):
        return (repeat * F.col("source_size") + F.col("place") + F.col("size") / 2) / F.col("target")

    def ticket(repeat):
        return F.struct(finish(repeat).alias("finish"), "turn", "place", F.lit(repeat).alias("repeat") if isinstance(repeat, int) else repeat)

    waiting = queue.where("size > 0 and target > 0").select(
        "size", "turn", "place", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("repeat"))
    waiting = waiting.select("size", finish(F.col("repeat")).alias("finish"), "turn", "place", "repeat")
    served = running_total(waiting, ["finish", "turn", "place", "repeat"], "size", out="used")
    last = served.where(F.col("used") + F.col("size") <= sum(totals.values())).agg(
        F.max(F.struct("finish", "turn", "place", "repeat")).alias("last")).first()["last"]
    times = F.lit(0)
    if last is not None:
        end = F.struct(F.lit(last["finish"]).alias("finish"), F.lit(last["turn"]).alias("turn"),
                       F.lit(last["place"]).cast("long").alias("place"), F.lit(last["repeat"]).alias("repeat"))
        for repeat in range(most_repeats):
            times = times + F.when(ticket(repeat) <= end, 1).otherwise(0)
        times = F.when((F.col("size") > 0) & (F.col("target") > 0), times).otherwise(0)
    return queue.select("doc_id", "source", "size", "source_size", "target", times.cast("int").alias("times"), "draw")


def take(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as ``mix``, the result of :func:`mix_sources` for them and ``seed``, takes them.

    Each doc_id must be there once.  A source's queue is served in order, so
    the last document served in each repeat tells all that were; texts are
    compared with these few instead of being joined with a row per document.
    """
    lot = F.struct("draw", "doc_id")
    served = mix.where("times > 0").select("source", lot.alias("lot"), F.explode(F.sequence(F.lit(1), "times")).alias("repeat"))
    last = served.groupBy("source", "repeat").agg(F.max("lot").alias("_last")).withColumnRenamed("source", "_source")
    own = F.struct(_draw(seed).alias("draw"), F.col("doc_id").cast("long").alias("doc_id"))
    in_time = F.col("source").cast("string").eqNullSafe(F.col("_source")) & (own <= F.col("_last"))
    return docs.where(F.rlike("text", F.lit(WORD))).join(F.broadcast(last), in_time).select(*docs.columns)


def _draw(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def share(sizes: list[int], weights: list[float], most_repeats: int) -> list[float]:
    """Split the sum of ``sizes`` by weight; what exceeds ``most_repeats`` times a size goes to the rest by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets
