"""Keyed tables that a streaming job keeps current, one version per micro-batch.

Structured Streaming keeps running totals in its state store and, in update
mode, hands each micro-batch only the keys whose totals changed.  A
table of this module turns those rows into one that readers can query:
micro-batch ``N`` writes version ``v=N``, the previous version with the
changed keys replaced.  Rows carry totals, never increments, and version ``N``
is computed only from versions below ``N``, so a micro-batch that is replayed
after a failure writes the same version again - the table never counts a
batch twice.  Readers take the newest version that finished writing (it has a
``_SUCCESS`` marker), so a half-written version is never read.

A :class:`VersionedTable` is written whole each time, which suits small
results.  An :class:`AppendedTable` only adds rows, such as the counts of new
lines, and its readers sum them.  A :class:`BucketedTable` keeps its rows in buckets, and a
micro-batch writes only the buckets that hold changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    """A table at ``root`` with a fixed schema, rewritten once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def before(self, version: int) -> DataFrame:
        """The newest finished version older than ``version`` (empty if none)."""
        older = [v for v in finished_versions(self.spark, self.root) if v < version]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(older[-1]))

    def latest(self) -> DataFrame:
        done = finished_versions(self.spark, self.root)
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(done[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]).write.mode(
            "overwrite").parquet(self._path(version))


class AppendedTable:
    """A table at ``root`` with a fixed schema; ``v=N`` holds what micro-batch N added, and all finished versions count."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def rows(self, below: int | None = None) -> DataFrame | None:
        """What the micro-batches before ``below`` (default: all) added; None if there were none."""
        done = [v for v in finished_versions(self.spark, self.root) if below is None or v < below]
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/v={v:012d}" for v in done]) if done else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version:012d}")


class BucketedTable:
    """A table at ``root`` with a fixed schema and key; ``v=N/bucket=B`` holds bucket B as micro-batch N left it.

    Rows are dealt to ``buckets`` by a hash of the key column ``bucket_by``.
    Choose one that few values of a micro-batch share, such as the upload that
    its lines belong to, and never change it or ``buckets`` for a table that exists.
    The newest finished version of each bucket counts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], bucket_by: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.bucket = F.pmod(F.xxhash64(bucket_by), F.lit(buckets)).cast("int")
        self._written: set[int] = set()

    def _folders(self, below: int | None = None) -> dict[int, list[tuple[int, str]]]:
        """Per bucket its (version, folder) pairs in finished versions, oldest first."""
        fs, pattern = _fs(self.spark, f"{self.root}/v=*/bucket=*")
        done = set(finished_versions(self.spark, self.root))
        found: dict[int, list[tuple[int, str]]] = {}
        for status in fs.globStatus(pattern) or []:
            path = status.getPath()
            version = int(path.getParent().getName()[2:])
            if version in done and (below is None or version < below):
                found.setdefault(int(path.getName().split("=")[1]), []).append((version, path.toString()))
        return {bucket: sorted(folders) for bucket, folders in found.items()}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def latest(self) -> DataFrame:
        return self._read([folders[-1][1] for folders in self._folders().values()])

    def upsert(self, changed: DataFrame, version: int) -> DataFrame:
        """Write version ``version`` of the buckets that hold keys of ``changed``, with these keys' rows replaced.

        Versions before the last one are no longer needed once this micro-batch
        begins; those that this object wrote are deleted.
        """
        before = self._folders(below=version)
        self._delete_outdated(before)
        touched = [r[0] for r in changed.select(self.bucket).distinct().collect()]  # at most one row per bucket
        held = self._read([before[b][-1][1] for b in touched if b in before])
        kept = held.join(changed.select(*self.key).distinct(), self.key, "left_anti").select(*held.columns)
        rows = kept.unionByName(changed.select(*held.columns)).withColumn("bucket", self.bucket)
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version:012d}")
        self._written.add(version)
        return self.latest()

    def _delete_outdated(self, folders: dict[int, list[tuple[int, str]]]) -> None:
        for older in folders.values():
            for version, folder in older[:-1]:
                if version in self._written:
                    fs, path = _fs(self.spark, folder)
                    fs.delete(path, True)
