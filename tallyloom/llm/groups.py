"""Sorted rows taken group by group inside a task, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 100_000


def whole_groups(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[pa.Table]:
    """Tables of about CHUNK_ROWS rows, sorted by ``columns``, that never part a group of rows alike in them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < CHUNK_ROWS:
            continue
        rows = pa.Table.from_batches(held)
        last = int(group_starts(rows, columns)[-1])
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last).combine_chunks().to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for column in columns:
        values = rows[column].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
