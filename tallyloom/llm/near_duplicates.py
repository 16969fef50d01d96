"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets.

A signature has ``chunks * chunk_size`` positions, each the lowest 16 bits of
one minimum hash.  If two signatures differ in at most
``chunks * (errors + 1) - 1`` positions, some chunk differs in at most
``errors`` of them (pigeonhole).  So each document is filed under every chunk
with every choice of ``errors`` positions left out, and all pairs within that
distance meet under some key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import mix
from tallyloom.llm.linking import link_sets
from tallyloom.llm.shingles import distinct_shingles, parity_sketches, parts, set_prints
from tallyloom.sources.storage import discard, materialize


@dataclass(frozen=True)
class Signatures:
    """``words`` per shingle; positions per signature and what may differ in a chunk."""

    words: int = 5
    chunks: int = 8
    chunk_size: int = 6
    errors: int = 1


def near_duplicates(docs: DataFrame, similarity_percent: int = 80, signatures: Signatures = Signatures()) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity_percent``.

    Returns a row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is the document itself).  Words are
    runs without ASCII white space, A-Z lower-cased; a text with fewer words
    than a shingle is one shingle.  Null, empty and blank texts have no
    shingles and link with nothing.  A row without doc_id is never linked and
    is kept; its component_id is null.
    """
    prints = materialize(_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), signatures))
    same_set = ["fp1", "fp2", "n_shingles"]
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    # Equal sets count as one from here on, so thousands of copies cost what one document does.
    sets = materialize(filled.groupBy(same_set).agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys")))
    linked = _link_sets(docs, sets, similarity_percent, signatures)
    names = sets.drop("keys").join(linked.withColumnRenamed("node", "doc"), "doc", "left")
    names = names.select(*same_set, F.coalesce("component", "doc").alias("component_id"))
    out = prints.drop("keys").join(names, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _link_sets(docs: DataFrame, sets: DataFrame, percent: int, signatures: Signatures) -> DataFrame:
    """(node, component) of sets that have a link; only sets that share a key with another are read in full."""
    filed = sets.select(F.explode("keys").alias("key"), "doc", F.floor(F.col("n_shingles") * 100 / percent).cast("int").alias("most"))
    shared = filed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = materialize(filed.join(shared, "key"))
    # A document in many large buckets lies in the middle of a family.  Saved, so that a short list is broadcast to the texts.
    central = materialize(buckets.groupBy("doc").agg((-F.sum("members")).alias("rank")))
    text = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    content = materialize(_shingle_sets(text.join(central, "doc"), signatures.words).dropDuplicates(["doc"]))
    components = link_sets(buckets.select("key", "doc", "most"), content, percent)
    discard(buckets, central, content)
    return components


def _fingerprints(docs: DataFrame, s: Signatures) -> DataFrame:
    """doc_id, n_shingles, a 128-bit print of the set, and the keys under which it is filed."""
    factors = np.random.default_rng(7).integers(1, 2**63, s.chunks * s.chunk_size, dtype=np.uint64) | np.uint64(1)
    kept = list(combinations(range(s.chunk_size), s.chunk_size - s.errors))

    def run(batches):
        for part in parts(batches):
            hashes, doc = distinct_shingles(part, s.words)
            sizes = np.bincount(doc, minlength=part.num_rows)
            full = np.flatnonzero(sizes)
            fp = set_prints(hashes, sizes)
            keys = np.zeros((len(full), s.chunks * len(kept)), dtype=np.uint64)
            if len(full):
                heads = np.cumsum(sizes[full]) - sizes[full]
                signature = np.stack([np.minimum.reduceat(hashes * f, heads) for f in factors], axis=1)
                signature = mix(signature) & np.uint64(0xFFFF)
                for k, (chunk, places) in enumerate((c, p) for c in range(s.chunks) for p in kept):
                    key = np.full(len(full), k, dtype=np.uint64)
                    for place in places:
                        key = mix(key * np.uint64(0x10001) + signature[:, chunk * s.chunk_size + place] + np.uint64(1))
                    keys[:, k] = key
            ends = np.cumsum(np.where(sizes > 0, keys.shape[1], 0))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(fp[0].view(np.int64)), pa.array(fp[1].view(np.int64)),
                pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), keys.ravel().view(np.int64)),
            ], ["doc_id", "n_shingles", "fp1", "fp2", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, fp1 long, fp2 long, keys array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The distinct shingles of documents (doc, text, rank) as 32-bit hashes, with their sketches."""

    def run(batches):
        for part in parts(batches):
            hashes, doc = distinct_shingles(part, words)
            sizes = np.bincount(doc, minlength=part.num_rows)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                part["doc"], part["rank"], pa.array(sizes.astype(np.int32)), pa.array(np.zeros(part.num_rows, dtype=np.int32)),
                pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), short.view(np.int32)),
                parity_sketches(short, doc, part.num_rows),
            ], ["doc", "rank", "size", "unshared", "elements", "sketch"])

    return docs.mapInArrow(run, "doc long, rank long, size int, unshared int, elements array<int>, sketch binary")
