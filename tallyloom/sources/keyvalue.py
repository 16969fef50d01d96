"""Key/value text files: key, one TAB, value per line, no header, quoting or escaping.

This is the format two-stage jobs hand results over in.  Writing refuses
values that could not be read back (NULLs, a TAB inside a key, a line break in
either field); reading splits at the first TAB only, so keys may hold spaces.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.storage import discard, materialize


class UnwritableResult(ValueError):
    """Raised before anything is written when a row cannot round-trip."""


def _bad_rows(key: Column, value: Column) -> Column:
    return (
        key.isNull() | value.isNull() | key.contains("\t")
        | key.contains("\n") | key.contains("\r") | value.contains("\n") | value.contains("\r")
    )


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``text`` column of ``key TAB value`` lines (numbers in decimal)."""
    return df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("text"))


def check_writable(df: DataFrame, key: str, value: str) -> None:
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    bad = df.where(_bad_rows(k, v)).limit(1).count()
    if bad:
        raise UnwritableResult(
            f"refusing to write {key}/{value}: a NULL, a TAB in a key or a line break would not read back"
        )


def write_key_value(df: DataFrame, key: str, value: str, path: str, *, mode: str = "errorifexists",
                    single_file: bool = False, sort: bool = False) -> None:
    """Write ``key TAB value`` text part files to ``path``.

    ``mode='errorifexists'`` (default) fails if the path exists; ``'overwrite'``
    replaces every earlier file there.  ``single_file`` writes one part file,
    ordered by the UTF-8 bytes of the key when ``sort`` is set; all tasks sort
    a range of keys each and join its lines to blocks, which one task writes.
    The result is computed once and checked first, so a refused one writes
    nothing.
    """
    out = df = materialize(df.select(key, value))
    check_writable(df, key, value)
    lines = key_value_lines(out.orderBy(F.col(key)) if sort else out, key, value)
    if single_file:
        blocks = lines.mapInArrow(_blocks, "part int, block int, text string")
        lines = blocks.repartition(1).sortWithinPartitions("part", "block").select("text")
    lines.write.mode(mode).text(path)
    discard(df)


def _blocks(batches):
    for i, batch in enumerate(b for b in batches if b.num_rows):
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "block": i, "text": "\n".join(batch["text"].to_pylist())}],
            pa.schema([("part", pa.int32()), ("block", pa.int32()), ("text", pa.string())]))


def write_key_value_folders(df: DataFrame, folder: str, key: str, value: str, path: str) -> None:
    """Replace ``path`` by one sub-folder of ``key TAB value`` text per value of the column ``folder``.

    Part files are in key order, within and among themselves, and a folder with many keys spans several.
    """
    check_writable(df, key, value)
    lines = df.repartitionByRange(folder, key).sortWithinPartitions(folder, key).select(
        folder, F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("text"))
    lines.write.mode("overwrite").partitionBy(folder).text(path)


def parse_key_value(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split raw lines at the first TAB into ``key`` and ``value``.

    Adds ``kv_status``: ``blank`` (empty or only white space), ``no_tab`` or
    ``ok``.  Further TABs stay in the value; nothing is trimmed.
    """
    l = F.col(line)
    pos = F.instr(l, "\t")
    status = (
        F.when(l.isNull() | l.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(pos == 0, F.lit("no_tab"))
        .otherwise(F.lit("ok"))
    )
    return lines.select(
        "*",
        F.when(pos > 0, F.substring_index(l, "\t", 1)).alias("key"),
        F.when(pos > 0, l.substr(pos + 1, F.length(l))).alias("value"),
        status.alias("kv_status"),
    )


def read_key_value_files(spark: SparkSession, path: str) -> DataFrame:
    """Read key/value text files back as (key, value); a non-blank line without TAB is an error."""
    raw = parse_key_value(spark.read.text(path).withColumnRenamed("value", "line"), "line")
    checked = raw.where(F.col("kv_status") != "blank").withColumn(
        "key",
        F.when(F.col("kv_status") == "ok", F.col("key")).otherwise(
            F.raise_error(F.concat(F.lit("key/value line without a TAB: "), F.col("line")))
        ),
    )
    return checked.select("key", "value")
