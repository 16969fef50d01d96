"""Remove passages that an earlier document already holds, line by line.

A passage is a run of whole lines.  From each line, the shortest run that is
long enough to count is looked up, once onwards and once backwards.  Any longer
passage that two documents share is made up of such runs, so it is found
wherever it stands, however often, and whatever its single lines do elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import mix, powers
from tallyloom.sources.storage import materialize


def remove_shared_lines(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """``docs`` without the runs of lines that an earlier document (a smaller doc_id) holds too, and two more
    columns: ``n_lines`` before and ``n_removed``.

    A run counts from ``least_chars`` characters on, so short stock phrases
    stay; blank lines are all alike and add none.  The first document with a
    run always keeps it.  Null and empty texts and rows without doc_id stay as
    they are; repeated rows are treated alike.  Each line leads to two rows at
    most, however many documents share it.
    """
    lines = F.split("text", "\n")

    def unless_blank(value):
        return F.transform(lines, lambda s: F.when(F.rlike(s, F.lit(r"[^\x20\x09-\x0D]")), value(s)).otherwise(0))

    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("print"),
        unless_blank(F.xxhash64).alias("lines"), unless_blank(F.length).alias("chars"))

    def runs(batches):
        for batch in batches:
            hashes, chars = batch["lines"].flatten().to_numpy().view(np.uint64), batch["chars"].flatten().to_numpy()
            sizes = batch["lines"].value_lengths().to_numpy().astype(np.int64)
            owner, begin, end, run, length = _shortest_runs(hashes, chars, sizes, least_chars)
            shift = (np.cumsum(sizes) - sizes)[owner]
            yield pa.RecordBatch.from_arrays([
                batch["doc"].take(pa.array(owner)), batch["print"].take(pa.array(owner)), pa.array(run.view(np.int64)), pa.array(length),
                pa.array((begin - shift).astype(np.int32)), pa.array((end - shift).astype(np.int32))],
                ["doc", "print", "run", "length", "begin", "end"])

    held = materialize(rows.mapInArrow(runs, "doc long, print long, run long, length long, begin int, end int"))
    first = held.groupBy("run", "length").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last")).where("earlier != last")
    later = held.join(first, ["run", "length"]).where("doc != earlier")
    found = later.groupBy("doc", "print").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("runs"))

    def unite(batches):
        for batch in batches:
            blocks = [_united(b.values.to_numpy(), e.values.to_numpy()) for b, e in zip(batch["begin"], batch["end"])]
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["print"], *[pa.array([x[k] for x in blocks], pa.list_(pa.int32())) for k in (0, 1)]], batch.schema.names)

    gone = found.select("doc", "print", F.col("runs.begin").alias("begin"), F.col("runs.end").alias("end")).mapInArrow(
        unite, "doc long, print long, begin array<int>, end array<int>")
    gone = gone.select(F.col("doc").alias("_doc"), F.col("print").alias("_print"), F.arrays_zip("begin", "end").alias("_gone"))
    joined = docs.join(gone, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_print")), "left")
    left = F.filter(lines, lambda s, i: ~F.exists("_gone", lambda g: (i >= g["begin"]) & (i < g["end"])))
    kept = F.when(F.col("_gone").isNull(), lines).otherwise(left)
    sizes = F.coalesce(F.size(lines), F.lit(0)), F.coalesce(F.size(lines) - F.size(kept), F.lit(0))
    joined = joined.withColumns({"_lines": F.when(F.col("text").isNotNull(), sizes[0]).otherwise(0),
                                 "_removed": F.when(F.col("text").isNotNull(), sizes[1]).otherwise(0)})
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*columns, F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"))


def _shortest_runs(hashes: np.ndarray, chars: np.ndarray, sizes: np.ndarray, least: int):
    """(document, begin, end, hash, characters) of the shortest runs with ``least`` characters from each line on, and up to each line."""
    stops = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.r_[0, np.cumsum(chars, dtype=np.int64)]
    line = np.arange(len(hashes))
    onwards = np.searchsorted(total, total[:-1] + least, side="left")
    back = np.searchsorted(total, total[1:] - least, side="right") - 1
    ahead = onwards <= stops[owner]
    behind = (back >= (stops - sizes)[owner]) & (onwards[back] != line + 1)  # not the same run again
    begin, end = np.r_[line[ahead], back[behind]], np.r_[onwards[ahead], line[behind] + 1]
    # A sum of hashes times powers, divided by the first power, is the same wherever the run stands.
    power = powers(len(hashes) + 1)
    inverse = np.full(len(power), pow(int(powers(2)[1]), -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes + np.uint64(1)) * power[:-1], dtype=np.uint64)]
    return np.r_[owner[ahead], owner[behind]], begin, end, mix((sums[end] - sums[begin]) * inverse[begin]), total[end] - total[begin]


def _united(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges, sorted by their begin, with those that touch or overlap made one."""
    reach = np.maximum.accumulate(end)
    heads = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]])
    return begin[heads], reach[np.r_[heads[1:] - 1, len(end) - 1]]
