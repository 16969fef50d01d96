"""Running totals over a whole table in a given order, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyloom.sources.storage import materialize


def running_total(df: DataFrame, order: list[Column | str], value: str, out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before a row in ``order``.

    The table is range-sorted once and saved with totals inside each
    partition; only one row per partition is then summed up on its own.
    """

    def within(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, part = 0, TaskContext.get().partitionId()
        for frame in frames:
            ends = frame[value].cumsum() + total
            yield frame.assign(**{out: ends - frame[value], "_part": part})
            total = int(ends.iloc[-1]) if len(ends) else total

    schema = StructType([*df.schema.fields, StructField(out, LongType()), StructField("_part", IntegerType())])
    local = materialize(df.orderBy(*order).mapInPandas(within, schema))
    parts = local.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    return local.join(parts, "_part").withColumn(out, F.col(out) + F.col("_base")).drop("_part", "_base")
