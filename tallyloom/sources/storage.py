"""Where jobs put the tables and files they write when the caller names no path.

The shared folder is the cluster's ``spark.checkpoint.dir``: every executor
can reach it and it survives the loss of any one machine.  Each call gets a
fresh sub-folder, so reruns never read a half-written result of another run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local-mode
    session without one - a single machine, as in tests - gets a fresh
    temporary folder, set once for the session.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-checkpoints-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder."""
    return f"{checkpoint_dir(spark)}/tallyloom/{name}-{uuid.uuid4().hex}"


_made: set[str] = set()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    Cuts lineage like a reliable checkpoint, and survives the loss of any
    executor; Parquet is columnar and compressed, so it writes and reads
    faster than serialized checkpoint blocks.  :func:`discard` removes the
    table once nothing reads it any more.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _made.add(path)
    table._stage_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` wrote in this process; other DataFrames are left alone."""
    for table in tables:
        discard_paths(table.sparkSession, {getattr(table, "_stage_path", None)})


def materialized_paths() -> frozenset[str]:
    """Where the tables lie that :func:`materialize` wrote in this process and nobody has discarded."""
    return frozenset(_made)


def discard_paths(spark: SparkSession, paths: set[str | None] | frozenset[str]) -> None:
    """Delete those of :func:`materialized_paths` that are in ``paths``."""
    for path in _made & set(paths):
        _made.remove(path)
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
