"""The corpus tables read as streams, and the loop that drives a streaming job.

A table folder may hold each table as one Parquet file or as a folder that
new part files are added to; either way the file source picks up files it has
not read yet, and the query's checkpoint remembers which ones it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_table, stream_glob


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<name>`` as a stream of rows; the schema is taken from the table as it is now."""
    schema = read_table(spark, tables_dir, name).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_glob(tables_dir, name))


def run_available_now(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
                      output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records read files, state and finished micro-batches; a
    later call with the same checkpoint continues where this one stopped.
    Errors inside a micro-batch stop the query and are raised here.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
