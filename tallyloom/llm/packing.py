"""Pack documents into training sequences beside documents with related content.

Documents are dealt to shards of bounded size by their content, so related ones
meet.  Each shard holds a BM25 index over token ids, with the document
frequencies of the whole table.  A seed document opens a sequence; the index
returns unused neighbours, best first, as long as there are any, which fill the
window greedily, and the one that no longer fits is cut at the window's end.
So only the last sequence of a shard has padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import slices
from tallyloom.llm.token_files import ENCODE_BYTES
from tallyloom.llm.tokens import encoder
from tallyloom.sources.storage import materialize

DIMENSIONS = 128  # of the vectors by which documents are dealt to shards
SAMPLED = 32  # documents per shard from which the shards are laid out
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Bm25:
    """Saturation and length weights, how many terms of a seed are looked up at a time, how many neighbours are ranked at a time."""

    k1: float = 1.2
    b: float = 0.75
    terms: int = 8
    neighbours: int = 32


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, shard_docs: int = 2048,
         bm25: Bm25 = Bm25()) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens; returns a row per piece.

    ``ids`` are little-endian unsigned 32-bit numbers; ``start`` counts the
    document's ids before the piece, ``offset`` those of the sequence before
    it.  Each document ends with ``end_id``; null and empty texts hold that
    id only.  Repeated rows are packed as often as they occur; a null doc_id
    is kept.  Columns other than doc_id and text are ignored.
    """

    def cut(batches):
        for batch in batches:
            for part in slices(batch, limit=ENCODE_BYTES):
                ids, begins = encoder(tokenizer).encode(part["text"], end_id)
                sizes = np.diff(begins)
                pieces = -(-sizes // window)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                ends = begins[doc] + np.minimum(start + window, sizes[doc])
                at = np.r_[0, ends].astype(np.int32) * 4
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(sizes[doc]), binary],
                    ["doc_id", "start", "doc_tokens", "ids"])

    def fill(key, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start"], ignore_index=True)
        ids = [np.frombuffer(x, dtype="<u4") for x in frame["ids"]]
        at = pd.DataFrame(_sequences(ids, window, bm25, terms), columns=["piece", "begin", "length", "sequence", "offset"])
        source = frame.iloc[at["piece"]].reset_index(drop=True)
        return pd.DataFrame({
            "doc_id": source["doc_id"], "start": source["start"] + at["begin"], "length": at["length"],
            "doc_tokens": source["doc_tokens"], "sequence_id": (int(key[0]) << 32) + at["sequence"], "offset": at["offset"],
            "ids": [ids[p][b : b + n].tobytes() for p, b, n in zip(at["piece"], at["begin"], at["length"])]})

    columns = "doc_id long, start long, doc_tokens long, ids binary"
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns))
    short = pieces.where(F.length("ids") < 4 * window)  # whole windows need no neighbours
    terms = _count_terms(short)
    layout = _lay_out(short, terms, shard_docs)

    def deal(batches):
        for part in (x for batch in batches for x in slices(batch, "ids")):
            ids, sizes = _ids(part)
            turn = part["shard"].to_numpy()
            shard = np.where(sizes < window, layout.shards(_vectors(ids, sizes, terms), turn), turn % layout.first[-1])
            yield part.set_column(part.num_columns - 1, "shard", pa.array(shard))

    turns = pieces.withColumn("shard", F.xxhash64(F.monotonically_increasing_id()))
    return turns.mapInArrow(deal, f"{columns}, shard long").groupBy("shard").applyInPandas(fill, PIECES)


@dataclass(frozen=True)
class Terms:
    """Of all documents to be matched: their number, mean length, and the inverse document frequency of each token id."""

    docs: int
    mean_length: float
    idf: np.ndarray


@dataclass(frozen=True)
class Layout:
    """A binary tree of cuts through the vectors' space; leaf i holds the shards from first[i] up to first[i + 1]."""

    directions: np.ndarray
    cuts: np.ndarray
    first: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, self.directions[node]) > self.cuts[node])
        return node - len(self.cuts)

    def shards(self, vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The shard of each vector; those of a leaf with several shards take turns."""
        leaf = self.leaves(vectors)
        return self.first[leaf] + turn % (self.first[leaf + 1] - self.first[leaf])


def _ids(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a batch in a row, and how many each piece has."""
    return np.frombuffer(b"".join(part["ids"].to_pylist()), dtype="<u4"), pc.binary_length(part["ids"]).to_numpy().astype(np.int64) // 4


def _distinct_terms(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of each distinct term of each document, in this order."""
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = np.sort((owner << np.uint64(32)) | ids.astype(np.uint64))
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.r_[heads, len(keys)])
    return (keys[heads] >> np.uint64(32)).astype(np.int64), (keys[heads] & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def _count_terms(pieces: DataFrame) -> Terms:
    def count(batches):
        holders, docs, tokens = np.zeros(0, dtype=np.int64), 0, 0
        for part in (x for batch in batches for x in slices(batch, "ids")):
            ids, sizes = _ids(part)
            more = np.bincount(_distinct_terms(ids, sizes)[1], minlength=len(holders))
            more[: len(holders)] += holders
            holders, docs, tokens = more, docs + len(sizes), tokens + len(ids)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, held]), pa.array(np.r_[docs, tokens, holders[held]])], ["term", "n"])

    total = pieces.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(total["term"], total["n"]))
    docs, tokens = int(n.pop(-2, 0)), int(n.pop(-1, 0))
    holders = np.zeros(max(n, default=0) + 1)
    holders[list(n)] = list(n.values())
    return Terms(docs, tokens / max(docs, 1), np.log1p((docs - holders + 0.5) / (holders + 0.5)).astype(np.float32))


def _vectors(ids: np.ndarray, sizes: np.ndarray, terms: Terms) -> np.ndarray:
    """A unit vector per document; the more rare terms two share, the closer they are.

    Each term adds its weight to one coordinate, with a sign, both drawn once.
    """
    rng = np.random.default_rng(11)
    place, sign = rng.integers(0, DIMENSIONS, len(terms.idf)), rng.choice([-1.0, 1.0], len(terms.idf))
    doc, term, counts = _distinct_terms(ids, sizes)
    known = term < len(terms.idf)  # whole windows may hold other terms; they are not matched
    doc, term, counts = doc[known], term[known], counts[known]
    weight = sign[term] * terms.idf[term] * counts / (counts + 1)
    out = np.bincount(doc * DIMENSIONS + place[term], weight, minlength=len(sizes) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _lay_out(pieces: DataFrame, terms: Terms, shard_docs: int) -> Layout:
    """Halve a sample again and again, so that like documents stay on one side, until a leaf stands for one shard.

    Documents that no cut can part, such as thousands of copies, make a large
    leaf; it is given as many shards as its share of the sample.  The driver
    holds a few bytes per document of the table.
    """
    depth = max(0, -(-terms.docs // shard_docs) - 1).bit_length()
    nodes = 2**depth - 1
    directions, cuts = np.zeros((nodes, DIMENSIONS), dtype=np.float32), np.full(nodes, np.inf, dtype=np.float32)
    if not depth:
        return Layout(directions, cuts, np.array([0, 1]))

    def sample(batches):
        for part in (x for batch in batches for x in slices(batch, "ids")):
            x = _vectors(*_ids(part), terms).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary())], ["v"])

    some = pieces.select("ids").sample(min(1.0, SAMPLED * 2**depth / terms.docs), seed=3)
    rows = some.mapInArrow(sample, "v binary").toArrow()["v"].to_pylist()
    x = np.frombuffer(b"".join(rows), dtype=np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
    groups = [np.arange(len(x))]
    for node in range(nodes):
        own = x[groups[node]]
        if len(own):
            side = own @ (own[0] - own[np.argmin(own @ own[0])])
            for _ in range(5):
                high = side > _middle(side)
                if not high.any():
                    break
                directions[node] = own[high].mean(axis=0) - own[~high].mean(axis=0)
                side = own @ directions[node]
            cuts[node] = _middle(side)
        high = own @ directions[node] > cuts[node]
        groups += [groups[node][~high], groups[node][high]]
    share = np.array([len(g) for g in groups[nodes:]]) * 2**depth / max(len(x), 1)
    return Layout(directions, cuts, np.r_[0, np.cumsum(np.maximum(1, np.rint(share))).astype(np.int64)])


def _middle(values: np.ndarray) -> float:
    """Between two different values, next to the median; infinite if all are equal."""
    high = values > np.median(values)
    high = high if high.any() else values == values.max()
    return np.inf if high.all() else (values[high].min() + values[~high].max()) / 2


def _sequences(ids: list[np.ndarray], window: int, bm25: Bm25, terms: Terms):
    """Yield (piece, first id taken, ids taken, sequence, offset) for every part of every sequence."""
    sizes = np.array([len(x) for x in ids])
    number = 0
    for piece in np.flatnonzero(sizes == window):
        yield piece, 0, window, number, 0
        number += 1
    short = np.flatnonzero(sizes < window)
    if not len(short):
        return
    related = _neighbours([ids[i] for i in short], bm25, terms)
    left, begin = sizes[short].copy(), np.zeros(len(short), dtype=np.int64)
    order = np.argsort(-left, kind="stable")
    opened = 0
    while opened < len(order):
        seed = order[opened]
        if not left[seed]:
            opened += 1
            continue
        offset = 0
        tail = opened
        waiting, fits, spare = [seed], True, -1
        ranked = related(seed, left)
        while offset < window:
            if not waiting:
                if spare >= 0:  # the nearest neighbour that didn't fit whole is cut
                    waiting, fits, spare = [spare], True, -1
                else:
                    waiting, fits = list(next(ranked, ())[::-1]), False
                if not waiting:  # nothing related is left
                    while tail < len(order) and not left[order[tail]]:
                        tail += 1
                    if tail == len(order):
                        break
                    waiting, fits = [order[tail]], True
            doc = waiting.pop()
            if not left[doc]:
                continue
            if not fits and left[doc] > window - offset:
                spare = doc if spare < 0 else spare
                continue
            taken = min(left[doc], window - offset)
            yield short[doc], begin[doc], taken, number, offset
            offset += taken
            begin[doc] += taken
            left[doc] -= taken
        number += 1


def _neighbours(docs: list[np.ndarray], bm25: Bm25, terms: Terms):
    """A function from a document and the tokens left of each to groups of unused documents, best match first.

    The rarest terms of a document are looked up first; when they lead to
    nobody unused any more, the next ones follow, until none is left.
    """
    n = len(docs)
    lengths = np.array([len(x) for x in docs])
    doc, term, counts = _distinct_terms(np.concatenate(docs), lengths)
    holders = np.bincount(term)
    weight = terms.idf[term] * counts * (bm25.k1 + 1) / (
        counts + bm25.k1 * (1 - bm25.b + bm25.b * lengths[doc] / terms.mean_length))
    of_doc = np.searchsorted(doc, np.arange(n + 1))
    by_term = np.argsort(term, kind="stable")
    posted, scores = doc[by_term], weight[by_term]
    first = np.r_[0, np.cumsum(holders)]
    # A term that no other document holds finds nobody.
    asked = np.where(holders[term] > 1, weight, 0)

    def related(seed: int, left: np.ndarray):
        own = slice(of_doc[seed], of_doc[seed + 1])
        order = np.argsort(-asked[own], kind="stable")[: np.count_nonzero(asked[own])]
        total = np.zeros(n)
        for at in range(0, len(order), bm25.terms):
            for t in term[own][order[at : at + bm25.terms]]:
                total[posted[first[t] : first[t + 1]]] += scores[first[t] : first[t + 1]]
            while True:
                total[left == 0] = 0
                best = np.argpartition(-total, min(bm25.neighbours, n - 1))[: bm25.neighbours]
                best = best[total[best] > 0]
                if not len(best):
                    break
                yield best[np.argsort(-total[best], kind="stable")]

    return related
