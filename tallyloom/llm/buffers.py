"""Whole texts as flat byte buffers, so that numpy can work on many documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES):
    """Cut a record batch into parts with at most ``limit`` bytes of text, or a single longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in a row, where each text starts, with the end at last); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The multiplier's powers 0 .. n-1, modulo 2**64."""
    out = np.full(max(n, 1), _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string; none may be empty."""
    lengths = np.diff(starts)
    place = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    values = _BYTE_VALUES[data] * powers(int(lengths.max(initial=0)))[place]
    return mix(np.add.reduceat(values, starts[:-1])) if len(lengths) else np.zeros(0, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word, index of its text); words are runs without ASCII white space."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[starts[:-1][starts[:-1] < len(data)]] = inside[starts[:-1][starts[:-1] < len(data)]]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    heads = np.searchsorted(at, begins)
    lengths = np.diff(np.append(heads, len(at)))
    place = np.arange(len(at)) - np.repeat(heads, lengths)
    letters = _LOWER[data[at]] if lower else data[at]
    values = _BYTE_VALUES[letters] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, heads)), np.searchsorted(starts, begins, side="right") - 1
