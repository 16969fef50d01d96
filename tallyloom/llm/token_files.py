"""Token ids in ORC files, in document order.

ORC stores the ids of a stripe with integer run-length encoding, and keeps row
indexes and a Bloom filter on ``doc_id``, so readers take stripes in parallel
and skip those without a wanted document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.buffers import slices
from tallyloom.llm.tokens import encoder

ENCODE_BYTES = 2 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, stripe_bytes: int = 64 << 20) -> None:
    """Encode whole texts and write them under ``path`` (which must not exist) in ascending ``doc_id`` order.

    ``tokenizer`` is a tokenizers file that every executor can open; ``end_id``
    follows each document.  Null texts count as empty and a null doc_id sorts
    first; repeated rows are all written.  Columns other than doc_id and text
    are ignored.  An empty table gives readable files without rows.
    """

    def run(batches):
        start = 0
        for batch in batches:
            for part in slices(batch, limit=ENCODE_BYTES):
                ids, begins = encoder(tokenizer).encode(part["text"], end_id)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(begins[:-1] + start), pa.array(np.diff(begins)),
                    pa.ListArray.from_arrays(begins.astype(np.int32), ids.view(np.int32)),
                ], ["doc_id", "start_in_file", "n_tokens", "ids"])
                start += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id", "text")
    rows = ordered.mapInArrow(run, "doc_id long, start_in_file long, n_tokens long, ids array<int>")
    (rows.write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.create.index", "true").option("orc.row.index.stride", 1000)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids; filters on doc_id reach the stripes."""
    schema = "doc_id long, start_in_file long, n_tokens long, ids array<int>"
    # Files are numbered by partition, hence in document order.
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    rows = spark.read.schema(schema).orc(path).withColumn("_file", number)
    totals = spark.read.schema(schema).orc(path).groupBy(number.alias("_file")).agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_file", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    # One small row per file: broadcast, so that no ids are shuffled.
    return rows.join(F.broadcast(bases), "_file").select(
        "doc_id", (F.col("start_in_file") + F.col("_base")).alias("start"), "n_tokens", "ids")
