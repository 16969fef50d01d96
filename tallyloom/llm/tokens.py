"""Token ids of whole texts, encoding each distinct word once per batch.

Both kinds of tokenizer used here split a text at white space before they look
for merges, so the ids of a text are those of its pieces, cut before a space or
line feed that follows a character which is surely not white space.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyloom.llm.buffers import string_hashes, text_bytes

CACHED_PIECES = 2_000_000
_JOINED = 64
_HELD = 256


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Ids of a column of texts; keeps the ids of up to ``CACHED_PIECES`` pieces, known by 64-bit hashes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        suffix = tokenizer.model.end_of_word_suffix or ""
        #: Bytes that each id stands for; byte-level vocabularies write a byte as one character.
        self.widths = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
        for token, number in tokenizer.get_vocab().items():
            self.widths[number] = len(token.removesuffix(suffix))
        #: White space at the start of a piece that no id stands for.
        self.dropped = 2 - int(self.widths[tokenizer.encode(" a", add_special_tokens=False).ids].sum())
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the pieces whose ids are kept, in order, and the number of each; ends[i] is where the ids of piece i start.
        self.known = np.zeros(0, dtype=np.uint64)
        self.number = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, each followed by ``end_id``; where each text starts, the end at last)."""
        data, starts = text_bytes(texts)
        cuts = _cuts(data, starts)
        pieces = _encoded(data, cuts)
        order = self._numbers(pieces.dictionary)[pieces.indices.to_numpy()] if len(cuts) > 1 else np.zeros(0, int)
        ends = self.ends
        lengths = ends[order + 1] - ends[order]
        first = np.searchsorted(cuts[:-1], starts)
        before = np.r_[0, np.cumsum(lengths)]
        begins = before[first] + np.arange(len(starts))
        out = np.full(begins[-1], end_id, dtype=np.uint32)
        # A piece's place is moved by the end ids of the texts before its own.
        place = before[:-1] + np.repeat(np.arange(len(starts) - 1), np.diff(first))
        within = np.arange(before[-1]) - np.repeat(before[:-1], lengths)
        out[np.repeat(place, lengths) + within] = self.ids[np.repeat(ends[order], lengths) + within]
        return out, begins

    def _numbers(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The number of each piece among those whose ids are kept."""
        if len(self.known) + len(pieces) > CACHED_PIECES:
            self._forget()
        data, starts = text_bytes(pieces)
        hashes = string_hashes(data, starts)
        place = np.searchsorted(self.known, hashes)
        found = np.full(len(pieces), -1)
        there = np.flatnonzero(place < len(self.known))
        there = there[self.known[place[there]] == hashes[there]]
        found[there] = self.number[place[there]]
        missing = np.flatnonzero(found < 0)
        if len(missing):
            # Pieces between a space or line feed and a sure non-space can be encoded many at a time.
            first, last = data[starts[missing]], data[starts[missing + 1] - 1]
            inner = np.isin(first, (10, 32)) & (last > 32) & (last < 127)
            for some, many in ((missing[inner], _JOINED), (missing[~inner], 1)):
                found[some] = len(self.ends) - 1 + np.arange(len(some))
                self._add(pieces.take(pa.array(some)), many)
            missing = missing[np.argsort(hashes[missing])]
            self.number = np.insert(self.number, place[missing], found[missing])
            self.known = np.insert(self.known, place[missing], hashes[missing])
        return found

    def _add(self, pieces: pa.LargeStringArray, many: int) -> None:
        """Encode pieces, ``many`` as one text, and keep their ids in order."""
        data, starts = text_bytes(pieces)
        cuts = np.r_[np.arange(0, len(pieces), many), len(pieces)]
        raw, at = data.tobytes(), starts[cuts].tolist()
        texts = [raw[a:b].decode() for a, b in zip(at, at[1:])]
        ids, counts = [], []
        # An encoding takes far more memory than its ids, so only a few are held at a time.
        encodings = (x for at in range(0, len(texts), _HELD)
                     for x in self.tokenizer.encode_batch_fast(texts[at : at + _HELD], add_special_tokens=False))
        for i, found in enumerate(encodings):
            own = np.array(found.ids, dtype=np.uint32)
            if many == 1:
                ids.append(own)
                counts.append([len(own)])
                continue
            # Ids are dealt to pieces by the bytes they stand for.
            first, last = cuts[i], cuts[i + 1]
            ends = np.cumsum(np.diff(starts[first : last + 1]) - self.dropped)
            reached = np.r_[0, np.cumsum(self.widths[own])]
            stops = np.searchsorted(reached, ends)
            if reached[-1] == ends[-1] and (reached[stops] == ends).all():
                ids.append(own)
                counts.append(np.diff(np.r_[0, stops]))
            else:  # a piece changes its length when it is normalized
                alone = self.tokenizer.encode_batch_fast(pieces[first:last].to_pylist(), add_special_tokens=False)
                ids += [np.array(x.ids, dtype=np.uint32) for x in alone]
                counts.append([len(x.ids) for x in alone])
        if not ids:
            return
        base, new = self.ends[-1], np.concatenate(ids)
        if base + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(new), dtype=np.uint32)])
        self.ids[base : base + len(new)] = new
        self.ends = np.r_[self.ends, base + np.cumsum(np.concatenate(counts))]


def pieces_of(data: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """(all pieces of the texts as a dictionary array, index of each piece's text)."""
    cuts = _cuts(data, starts)
    return _encoded(data, cuts), np.searchsorted(starts, cuts[:-1], side="right") - 1


def _encoded(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start, and the end: at each text, and before spaces and line feeds after a sure non-space."""
    gap = (data == 32) | (data == 10)
    sure = (data > 32) & (data != 127)
    # The last bytes of white space outside ASCII follow one of these; characters that share them are left uncut.
    sure[1:] &= data[:-1] != 0xC2
    for lead in (0xE1, 0xE2, 0xE3):
        sure[2:] &= data[:-2] != lead
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = gap[1:] & sure[:-1]
    cut[starts] = True
    cut[len(data)] = True
    return np.flatnonzero(cut).astype(np.int64)
