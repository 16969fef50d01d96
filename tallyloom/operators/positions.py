"""Line positions and content fingerprints that never gather a document in one task.

A page can hold a large share of all lines, so ``row_number()`` over a window
partitioned by document is not an option.  Instead rows are range-partitioned
by (document, order) - the sampled bounds split a huge document over many
partitions - and numbered inside each partition; a small table of per-chunk
counts turns local numbers into positions within the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.storage import materialize


def positions(df: DataFrame, group: str, order: str, out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` ordered by ``order``.

    (group, order) must be unique.  Cost: one range exchange and one saved copy of ``df`` plus a
    per-chunk table of at most (partitions x groups-per-partition) rows.
    """
    # Saved once: range bounds are sampled, so a second evaluation could cut the partitions elsewhere.
    r = materialize(
        df.repartitionByRange(F.col(group), F.col(order))
        .sortWithinPartitions(group, order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    chunks = r.groupBy(group, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    # At most one row per partition a group spans: bounded by the partition count.
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (
        r.join(chunks.select(group, "_pid", "_first", "_base"), [group, "_pid"])
        .withColumn(out, (F.col("_base") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_base")
    )


def line_hashes(text: str = "text") -> list:
    """Two independent 64-bit hashes of a line's text (``_h1``, ``_h2``); NULL hashes apart from every string."""
    t = F.col(text)
    return [F.xxhash64(t.isNull(), t).alias("_h1"), F.xxhash64(F.lit("second"), t.isNull(), t).alias("_h2")]


def content_fingerprints(lines: DataFrame, doc: str = "path", order: str = "byte_offset",
                         text: str = "text") -> DataFrame:
    """(doc, n_lines, fp1, fp2): an order-sensitive 128-bit fingerprint of each document's lines.

    Each line contributes hashes of (position, text); XOR is order-free and
    cannot overflow, and positions are unique, so equal documents get equal
    fingerprints.  ``lines`` may carry ``_h1`` and ``_h2`` from
    :func:`line_hashes` instead of the text, so that callers can hash before
    they shuffle.
    """
    h = lines if "_h1" in lines.columns else lines.select(doc, order, *line_hashes(text))
    p = positions(h.select(doc, order, "_h1", "_h2"), doc, order)
    return p.groupBy(doc).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("pos", "_h1")).alias("fp1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "pos", "_h2")).alias("fp2"),
    )
