"""Distinct word shingles of whole texts as hashes, many documents at a time, and sketches that bound how sets differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyloom.llm.buffers import mix, slices, text_bytes, word_hashes

DOC_BITS = 14
SKETCH = 16  # 64-bit words in the parity sketch of a set


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of bounded size, with at most ``2**DOC_BITS`` texts each."""
    for batch in batches:
        for part in slices(batch):
            for at in range(0, part.num_rows, 1 << DOC_BITS):
                yield part.slice(at, 1 << DOC_BITS)


def distinct_shingles(part: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each distinct shingle, index of its text), ordered by text; a text with too few words is one shingle."""
    data, starts = text_bytes(part["text"])
    hashes, doc = word_hashes(data, starts)
    counts = np.bincount(doc, minlength=part.num_rows)
    shingles = hashes.copy()
    ahead = np.arange(len(doc)) + words - 1
    whole = ahead < len(doc)
    whole[whole] = doc[ahead[whole]] == doc[whole]
    for step in range(1, words):
        # A text with too few words contributes all of them, as one shingle at its first word.
        there = np.arange(len(doc)) + step < len(doc)
        there[there] = doc[step:] == doc[:len(doc) - step]
        at = np.flatnonzero(there)
        shingles[at] = mix(shingles[at] * np.uint64(3) + hashes[at + step])
    first = np.r_[True, doc[1:] != doc[:-1]] if len(doc) else np.zeros(0, dtype=bool)
    use = whole | (first & (counts[doc] < words))
    shift = np.uint64(64 - DOC_BITS)
    keys = np.sort((doc[use].astype(np.uint64) << shift) | (shingles[use] >> np.uint64(DOC_BITS)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return mix(keys & np.uint64((1 << int(shift)) - 1)), (keys >> shift).astype(np.int64)


def set_prints(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit prints of each set of hashes (shape 2 x sets); zero for empty sets."""
    prints = np.zeros((2, len(sizes)), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        heads = np.cumsum(sizes[full]) - sizes[full]
        prints[0, full] = np.add.reduceat(hashes, heads)
        prints[1, full] = np.bitwise_xor.reduceat(mix(hashes), heads)
    return prints


def parity_sketches(hashes: np.ndarray, owner: np.ndarray, sets: int) -> pa.Array:
    """A sketch per set: each element flips one bit.

    Elements that two sets share cancel out in the exclusive or of their
    sketches, so its bits never outnumber the elements in which the sets differ.
    """
    sketch = np.zeros(sets * SKETCH, dtype=np.uint64)
    at = hashes.astype(np.uint64)
    np.bitwise_xor.at(sketch, owner * SKETCH + ((at >> np.uint64(6)) % np.uint64(SKETCH)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * SKETCH), sets, [None, pa.py_buffer(sketch)]).cast(pa.binary())
