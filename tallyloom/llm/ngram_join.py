"""Documents joined on the Jaccard similarity of their word n-grams, by rare-first prefix filtering.

Put the n-grams of each set in one global order, rarest first.  Two sets that
share enough of them must share one among the first few of both (the prefix).
N-grams that only one document holds come first and match nothing, so a
document with many of its own leaves at once.  Pairs that meet under a prefix
n-gram still have to pass a length filter, a positional filter (what is left
of both sets from there on) and a suffix filter (sketches that bound in how
many n-grams the rest differs) before their sets are compared, once per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import mix
from tallyloom.llm.linking import link_sets
from tallyloom.llm.shingles import distinct_shingles, parity_sketches, parts, set_prints
from tallyloom.sources.storage import discard, materialize

PACKED = "part int, sets array<long>, sizes array<int>, counts array<int>, ngrams array<long>"
_LEVEL_BITS = 55  # below them an n-gram's hash, above them how frequent it is


def join_on_ngrams(docs: DataFrame, similarity_percent: int = 90, words: int = 3, part_ngrams: int = 2_000_000) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity_percent`` of their ``words``-grams.

    Returns a row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, n_shingles (distinct n-grams) and component_id (the
    smallest doc_id reachable over links, itself included).  Words are runs
    without ASCII white space, A-Z lower-cased; a text with fewer words than an
    n-gram is one n-gram.  Null, empty and blank texts have none and link with
    nothing.  Repeated rows link with each other.  A row without doc_id is
    never linked and has no component_id.

    N-grams are counted in parts of about ``part_ngrams``, each by one task.
    Sets and n-grams are told apart by 64- and 55-bit hashes.
    """
    percent = similarity_percent
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = materialize(docs.mapInArrow(_prints(words), "doc_id long, n_shingles long, set_id long"))
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    names = materialize(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc")))
    count = prints.agg(F.sum("n_shingles")).first()[0] or 0
    n_parts = 1 + count // part_ngrams
    found = (
        docs.where("doc_id is not null").mapInArrow(_dealt(words, n_parts), PACKED)
        .groupBy("part").applyInArrow(_shared_ngrams(n_parts), PACKED)
        .groupBy("part").applyInArrow(
            _candidates(percent), "set_id long, size int, unshared int, prefix int, elements array<long>, sketch binary"))
    sets = materialize(found.join(names, "set_id").withColumn("rank", F.col("unshared")))
    rest = F.col("size") - F.col("unshared") - F.col("place")
    filed = sets.select("doc", "size", "unshared", F.posexplode(F.slice("elements", 1, F.col("prefix"))).alias("place", "key"))
    filed = filed.select("key", "doc", (F.floor(rest * (100 + percent) / percent) - F.col("size")).cast("int").alias("most"))
    components = link_sets(filed, sets, percent)
    named = names.join(components.withColumnRenamed("node", "doc"), "doc", "left").select("set_id", F.coalesce("component", "doc").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    discard(sets)
    return prints.join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _prints(words: int):
    def run(batches):
        for part in parts(batches):
            hashes, doc = distinct_shingles(part, words)
            sizes = np.bincount(doc, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(_set_ids(hashes, sizes))], ["doc_id", "n_shingles", "set_id"])

    return run


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    a, b = set_prints(hashes, sizes)
    return (a ^ (b << np.uint64(1))).view(np.int64)


def _dealt(words: int, n_parts: int):
    """For mapInArrow: n-grams dealt to parts by their hash."""

    def run(batches):
        for batch in parts(batches):
            hashes, doc = distinct_shingles(batch, words)
            sizes = np.bincount(doc, minlength=batch.num_rows)
            part = (hashes >> np.uint64(32)) % np.uint64(n_parts)
            low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield from _packed(part, doc, low, _set_ids(hashes, sizes), sizes).to_batches()

    return run


def _packed(part: np.ndarray, owner: np.ndarray, ngrams: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """A row per part with its n-grams, set by set; ``owner`` tells the place of each n-gram's set in ``ids`` and ``sizes``."""
    order = np.argsort((part.astype(np.uint64) << np.uint64(32)) | owner.astype(np.uint64))
    part, owner = part[order], owner[order]
    runs = _starts(part, owner)
    rows = _starts(part[runs])
    per_run, per_ngram = np.r_[rows, len(runs)].astype(np.int32), np.r_[runs[rows], len(part)].astype(np.int32)
    return pa.table({
        "part": pa.array(part[runs[rows]].astype(np.int32)),
        "sets": pa.ListArray.from_arrays(per_run, pa.array(ids[owner[runs]])),
        "sizes": pa.ListArray.from_arrays(per_run, pa.array(sizes[owner[runs]].astype(np.int32))),
        "counts": pa.ListArray.from_arrays(per_run, pa.array(np.diff(np.r_[runs, len(part)]).astype(np.int32))),
        "ngrams": pa.ListArray.from_arrays(per_ngram, pa.array(ngrams[order]))})


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(n-grams, place of each one's set, ids of the sets, their sizes); equal sets count as one."""
    flat = {c: np.concatenate([x.flatten().to_numpy() for x in rows[c].chunks]) for c in ("sets", "sizes", "counts", "ngrams")}
    ids, at, owner = np.unique(flat["sets"], return_index=True, return_inverse=True)
    return flat["ngrams"], np.repeat(owner, flat["counts"]), ids, flat["sizes"][at]


def _shared_ngrams(n_parts: int):
    """For applyInArrow: the n-grams of one part that several sets hold, rare ones with small numbers, dealt to parts by set."""

    def run(rows: pa.Table) -> pa.Table:
        ngrams, owner, ids, sizes = _unpacked(rows)
        keys = np.unique((ngrams.astype(np.uint64) << np.uint64(32)) | owner.astype(np.uint64))
        ngram, owner = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        holders = np.diff(np.r_[_starts(ngram), len(ngram)])
        holders = np.repeat(holders, holders)
        level = np.floor(8 * np.log2(holders)).astype(np.int64)
        value = (level << _LEVEL_BITS) | (rows["part"][0].as_py() << 32) | ngram
        several = holders > 1
        owner = owner[several]
        return _packed(mix(ids.view(np.uint64))[owner] % np.uint64(n_parts), owner, value[several], ids, sizes)

    return run


def _candidates(percent: int):
    """For applyInArrow: the sets of one part that may have a partner, with their shared n-grams, rarest first.

    Of a prefix, only n-grams that other documents hold as well can match; a
    set whose prefix has none of them is left out.
    """

    def run(rows: pa.Table) -> pa.Table:
        ngrams, owner, ids, sizes = _unpacked(rows)
        unshared = sizes - np.bincount(owner, minlength=len(ids))
        prefix = sizes * (100 - percent) // 100 + 1 - unshared
        keep = prefix > 0
        ngrams, owner = ngrams[keep[owner]], (np.cumsum(keep) - 1)[owner[keep[owner]]]
        order = np.lexsort((ngrams, owner))
        ngrams, owner, sets = ngrams[order], owner[order], np.count_nonzero(keep)
        ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=sets))].astype(np.int32)
        return pa.table({
            "set_id": ids[keep], "size": sizes[keep], "unshared": unshared[keep].astype(np.int32), "prefix": prefix[keep].astype(np.int32),
            "elements": pa.ListArray.from_arrays(ends, pa.array(ngrams)), "sketch": parity_sketches(ngrams, owner, sets)})

    return run
