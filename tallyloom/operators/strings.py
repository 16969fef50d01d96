"""Joining the members of a group into one sorted string without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_sorted(df: DataFrame, keys: Sequence[str], member: str | Column, sep: str = ", ",
                out: str = "docs") -> DataFrame:
    """One row per key: the distinct members sorted by UTF-8 bytes and joined by ``sep``.

    The rows are range-partitioned by (keys, member), so a key holding a third
    of all members spans many partitions.  Each partition sorts and joins its
    slice of every key (a bounded chunk), and the final step only concatenates
    the chunks of a key in partition order, which is member order.
    """
    keys = list(keys)
    m = F.col(member) if isinstance(member, str) else member
    rows = df.select(*keys, m.cast("string").alias("_m")).where(F.col("_m").isNotNull())
    chunks = (
        rows.repartitionByRange(*[F.col(k) for k in keys], F.col("_m"))
        .withColumn("_part", F.spark_partition_id())
        .groupBy(*keys, "_part")
        .agg(F.array_join(F.sort_array(F.collect_set("_m")), sep).alias("_chunk"))
    )
    return chunks.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_part", "_chunk"))), lambda c: c["_chunk"]),
            sep,
        ).alias(out)
    )
