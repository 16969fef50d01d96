"""Remove every byte of a long string that also occurs elsewhere in the corpus.

Each window of ``length`` bytes is filed under its rarest-looking short string
(the one with the smallest hash), so equal windows meet, and neighbouring
windows with the same one travel together as one stretch.  Stretches that
occur twice are repeated throughout.  Only those that share their short string
but differ somewhere need a suffix sort: suffixes are compared through prefix
polynomial hashes, whose binary search finds the common extension in a few
steps, and sorted neighbours with a common extension of ``length`` bytes are
repeats, which is then verified on the bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import _BYTE_VALUES, _MULTIPLIER, mix, powers, slices, text_bytes
from tallyloom.sources.storage import discard, materialize

SHORT = 50
SEGMENT = 2 << 20
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
_PLACE = np.uint64((1 << 28) - 1)


def remove_repeats(docs: DataFrame, length: int = 400, crowd: int = 5000, group_bytes: int = 8 << 20) -> DataFrame:
    """The bytes of each text outside strings of ``length`` bytes that also start anywhere else.

    Returns a row per row of ``docs`` (doc_id, text; others are ignored):
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes, which may cut a character.  Null texts count as empty.
    Matches never cross documents; repeated rows are repeats of each other.
    More than ``crowd`` different stretches around one short string are
    settled by counting the hashes of their windows, which spreads them over
    all tasks, with the same result.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"id": F.coalesce("doc_id", F.lit(-(2**63))), "h": F.xxhash64("text")})
    stretches = materialize(keyed.where(F.octet_length("text") >= length).mapInArrow(
        lambda batches: _stretches(batches, length), "id long, h long, first long, n long, place long, short long, whole long"))
    # Copies of a stretch are counted before they are dealt out, so a passage in a third of all texts is one row per task.
    kinds = materialize(stretches.groupBy("short", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "h", "first", "n", "place")).alias("one")))
    twice = kinds.where("copies > 1").select("short", "whole")
    repeated = stretches.join(twice, ["short", "whole"]).select(
        "id", "h", F.col("first").alias("begin"), (F.col("first") + F.col("n") - 1 + length).alias("end"))
    # One of each kind of stretch is enough for the others to compare with.
    shared = kinds.groupBy("short").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    open_ = kinds.join(shared, "short").select("short", "copies", "held", "one.*")
    wanted = open_.groupBy("id", "h").agg(F.collect_list(F.struct(
        "short", "first", "n", "place", (F.col("copies") == 1).alias("open"), (F.col("held") > crowd).alias("crowded"))).alias("wanted"))
    cut = materialize(keyed.select("id", "h", "text").join(wanted, ["id", "h"]).mapInArrow(
        lambda batches: _contents(batches, length),
        "id long, h long, short long, first long, n long, place long, open boolean, crowded boolean, content binary"))
    size = cut.where("not crowded").agg(F.sum(F.length("content"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    few = cut.where("not crowded").withColumn("part", F.pmod(F.xxhash64("short"), F.lit(groups)))
    sorted_ = few.groupBy("part").applyInPandas(lambda f: _resolve(f, length), "id long, h long, begin long, end long")
    windows = cut.where("crowded").mapInArrow(
        lambda batches: _windows(batches, length), "id long, h long, begin long, open boolean, a long, b long")
    often = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("starts")).where("starts > 1")
    counted = windows.where("open").join(often, ["a", "b"]).select("id", "h", "begin", (F.col("begin") + length).alias("end"))
    spans = repeated.union(sorted_).union(counted).groupBy("id", "h").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    spans = materialize(spans)
    discard(stretches, kinds, cut)
    return keyed.join(spans, ["id", "h"], "left").select("doc_id", "text", "spans").mapInArrow(
        _remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


class _Hashes:
    """Polynomial hashes of any substring of a buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.prefix = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(n)[:-1], out=self.prefix[1:])
        back = np.full(n, _INVERSE, dtype=np.uint64)
        back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)

    def of(self, start, size):
        return (self.prefix[start + size] - self.prefix[start]) * self.back[start]


def _stretches(batches, length: int):
    """Runs of windows with the same smallest short string."""
    for batch in batches:
        for part in slices(batch, limit=SEGMENT):
            data, starts = text_bytes(part["text"])
            # A longer text is cut into segments that overlap by all but one byte of a window.
            for low in range(0, max(1, len(data) - length + 1), 2 * SEGMENT if len(starts) > 2 else SEGMENT):
                piece = data if len(starts) > 2 else data[low : low + SEGMENT + length - 1]
                doc, first, n, place, short, whole = _runs(piece, starts if len(starts) > 2 else np.array([0, len(piece)]), length)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(doc)), part["h"].take(pa.array(doc)), pa.array(first + low), pa.array(n),
                     pa.array(place), pa.array(short.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["id", "h", "first", "n", "place", "short", "whole"])


def _runs(data: np.ndarray, starts: np.ndarray, length: int):
    hashes = _Hashes(data)
    at = np.arange(len(data) - SHORT + 1)
    short = mix(hashes.of(at, SHORT))
    low = _window_minimum((short & ~_PLACE) | at.astype(np.uint64), length - SHORT + 1)
    doc = np.searchsorted(starts, np.arange(len(low)), side="right") - 1
    valid = np.arange(len(low)) + length <= starts[doc + 1]
    anchor = (low & _PLACE).astype(np.int64)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])]
    heads = np.flatnonzero(new)
    sizes = np.diff(np.r_[heads, len(low)])
    use = valid[heads]
    heads, sizes = heads[use], sizes[use]
    place = anchor[heads] - heads
    whole = mix(mix(hashes.of(heads, sizes - 1 + length)) + (place * 1024 + sizes).astype(np.uint64))
    return doc[heads], heads - starts[doc[heads]], sizes, place, short[anchor[heads]], whole


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(x)] = x
    square = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _contents(batches, length: int):
    for batch in batches:
        for part in slices(batch):
            rows = []
            for i, h, text, wanted in zip(*(part[c].to_pylist() for c in ("id", "h", "text", "wanted"))):
                data = text.encode()
                for w in wanted:
                    rows.append((i, h, w["short"], w["first"], w["n"], w["place"], w["open"], w["crowded"],
                                 data[w["first"] : w["first"] + w["n"] - 1 + length]))
            names = ["id", "h", "short", "first", "n", "place", "open", "crowded", "content"]
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def _windows(batches, length: int):
    """Two independent hashes of every window of crowded stretches."""
    for batch in batches:
        for part in slices(batch, "content"):
            frame = part.to_pandas()
            data = np.frombuffer(b"".join(frame["content"]), dtype=np.uint8)
            sizes = frame["n"].to_numpy()
            bases = np.r_[0, np.cumsum(frame["content"].map(len))][:-1].astype(np.int64)
            row = np.repeat(np.arange(len(frame)), sizes)
            step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = bases[row] + step
            hashes, half = _Hashes(data), length // 2
            a = mix(hashes.of(start, length))
            b = mix(mix(hashes.of(start, half)) * np.uint64(3) + hashes.of(start + half, length - half))
            yield pa.RecordBatch.from_arrays(
                [pa.array(frame["id"].to_numpy()[row]), pa.array(frame["h"].to_numpy()[row]), pa.array(frame["first"].to_numpy()[row] + step),
                 pa.array(frame["open"].to_numpy()[row]), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                ["id", "h", "begin", "open", "a", "b"])


def _resolve(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of open stretches that other stretches around the same short string repeat.

    Equal windows hold the short string at the same offset, so suffixes are
    sorted among those that start equally far before it.  Each open stretch
    asks about one start at a time, from the last one backwards: if its best
    match has c < ``length`` bytes in common, the next ``length - c`` starts
    can't be repeated; if it is a repeat, its extension to the left settles
    all starts within.
    """
    frame = frame.sort_values(["short", "id", "h", "first"], ignore_index=True)
    data = np.frombuffer(b"".join(frame["content"]), dtype=np.uint8)
    bases = np.r_[0, np.cumsum(frame["content"].map(len))][:-1].astype(np.int64)
    place, n = frame["place"].to_numpy(), frame["n"].to_numpy()
    nearest = place - n + 1
    hashes = _Hashes(data)
    group = np.r_[0, np.cumsum(np.diff(frame["short"].to_numpy()) != 0)] if len(frame) else np.zeros(0, dtype=np.int64)
    first = np.searchsorted(group, np.arange(group[-1] + 2)) if len(group) else np.zeros(1, dtype=np.int64)
    ask = np.where(frame["open"].to_numpy(), nearest, place + 1)
    found = []
    while (active := np.flatnonzero(ask <= place)).size:
        classes = np.unique(group[active] * 1024 + ask[active])
        own, offset = classes // 1024, classes % 1024
        sizes = first[own + 1] - first[own]
        member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[own], sizes)
        offset = np.repeat(offset, sizes)
        kind = np.repeat(np.arange(len(classes)), sizes)
        there = offset <= place[member]
        member, offset, kind = member[there], offset[there], kind[there]
        start = bases[member] + place[member] - offset
        # A stretch that ends earlier still has part of the suffix.
        size = length - np.maximum(nearest[member] - offset, 0)
        order = _merge_sort(start, size, kind, hashes, data)
        member, offset, start, size = member[order], offset[order], start[order], size[order]
        same = kind[1:] == kind[:-1]
        common = np.zeros(len(start), dtype=np.int64)
        if same.any():
            at = np.flatnonzero(same)
            common[at + 1] = _common(hashes, start[at], start[at + 1], np.minimum(size[at], size[at + 1]))
        after = np.r_[common[1:], 0]
        best, other = np.maximum(common, after), np.where(common >= after, np.arange(len(start)) - 1, np.arange(len(start)) + 1)
        asked = np.flatnonzero(ask[member] == offset)
        hit = asked[best[asked] >= length]
        miss = asked[best[asked] < length]
        ask[member[miss]] = offset[miss] + length - best[miss]
        if len(hit):
            pair = other[hit]
            for i, j in zip(start[hit], start[pair]):
                if not np.array_equal(data[i : i + length], data[j : j + length]):
                    raise ArithmeticError("two different strings have the same polynomial hash")
            room = np.minimum(place[member[hit]] - offset[hit], place[member[pair]] - offset[hit])
            left = _common_before(hashes, start[hit], start[pair], room)
            begin = frame["first"].to_numpy()[member[hit]] + place[member[hit]] - offset[hit]
            found.append(np.stack([member[hit], begin - left, begin + length], axis=1))
            ask[member[hit]] = offset[hit] + left + 1
    spans = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return pd.DataFrame({"id": frame["id"].to_numpy()[spans[:, 0]], "h": frame["h"].to_numpy()[spans[:, 0]],
                         "begin": spans[:, 1], "end": spans[:, 2]})


def _common(hashes: _Hashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Common extension to the right, at most ``most`` bytes."""
    low, high = np.zeros(len(a), dtype=np.int64), most.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        equal = hashes.of(a, mid) == hashes.of(b, mid)
        low, high = np.where(equal, mid, low), np.where(equal, high, mid - 1)
    return low


def _common_before(hashes: _Hashes, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Common extension to the left, at most ``room`` bytes."""
    low, high = np.zeros(len(a), dtype=np.int64), room.copy()
    while (low < high).any():
        mid = (low + high + 1) // 2
        equal = hashes.of(a - mid, mid) == hashes.of(b - mid, mid)
        low, high = np.where(equal, mid, low), np.where(equal, high, mid - 1)
    return low


def _merge_sort(start: np.ndarray, size: np.ndarray, kind: np.ndarray, hashes: _Hashes, data: np.ndarray) -> np.ndarray:
    """Order the suffixes (``size`` bytes from ``start``) of each kind (kinds are sorted already) by odd-even merging, all kinds at once."""
    order = np.arange(len(start))
    heads = np.searchsorted(kind, kind)
    at = np.arange(len(start)) - heads
    sizes = np.searchsorted(kind, kind, side="right") - heads
    most = int(sizes.max()) if len(sizes) else 0
    run = 1
    while run < most:
        gap = run
        while gap:
            shift = gap % run
            low = np.flatnonzero((at >= shift) & ((at - shift) // gap % 2 == 0) & (at + gap < sizes) & (at // (2 * run) == (at + gap) // (2 * run)))
            a, b = start[order[low]], start[order[low + gap]]
            first, second = size[order[low]], size[order[low + gap]]
            same = _common(hashes, a, b, np.minimum(first, second))
            differ = data[np.minimum(a + same, len(data) - 1)] > data[np.minimum(b + same, len(data) - 1)]
            wrong = np.where(same < np.minimum(first, second), differ, first > second)
            x, y = low[wrong], low[wrong] + gap
            order[x], order[y] = order[y], order[x]
            gap //= 2
        run *= 2
    return order


def _remaining(batches):
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
            data = text.encode()
            kept, runs, end = [], 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans or ()):
                if span[0] > end or not runs:
                    kept.append(data[end : span[0]])
                    runs += 1
                end = max(end, span[1])
            kept = b"".join([*kept, data[end:]])
            rows.append((doc_id, len(data), len(data) - len(kept), runs, kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)
