"""Words grouped with the frequent word that they are a spelling variant of.

Near words are found by scanning sorted vocabulary with an edit matrix of which
only the band around the diagonal is kept.  Neighbours in a sorted list share a
prefix, so a row is computed once for all of them, and once it exceeds one edit
the whole range of words with that prefix is skipped.  One edit leaves the
first or the last half of a word as it is, so only words that begin alike, or
that do so when read backwards, are scanned together.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.buffers import slices
from tallyloom.llm.groups import group_starts, whole_groups
from tallyloom.sources.storage import discard, materialize

_RUN = re.compile("[a-zÀ-ÿ]+")
_HELD_WORDS = 500_000
ASKED_AT_ONCE = 1000
GROUP = ("stem", "block")


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of words in the whole texts of ``docs`` with at least ``min_length`` letters and ``min_count`` occurrences.

    Words are longest runs of A-Z, a-z and the code points U+00C0 to U+00FF,
    with A-Z lower-cased.  Null and empty texts have none; repeated rows count
    as often as they occur; columns other than text are ignored.
    """

    def run(batches):
        held: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in pc.ascii_lower(part["text"]).to_pylist():
                    held.update(_RUN.findall(text or ""))
                if len(held) > _HELD_WORDS:
                    yield _counted(held, min_length)
                    held.clear()
        yield _counted(held, min_length)

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _counted(held: Counter[str], min_length: int) -> pa.RecordBatch:
    words = [w for w in held if len(w) >= min_length]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word of ``words`` (word, n) the frequent word that it is a variant of.

    Two words are near if one inserted, deleted or replaced code point turns
    one into the other.  Returns word, n, n_near (near words), form (the most
    frequent near word, ties to the smaller in code-point order, if it is at
    least ``ratio`` times as frequent as the word), form_n, and root (the end
    of the chain of forms; the word itself without a form).  Null words are
    left out; words are taken to be distinct, so an empty table gives an empty
    result.  ``ratio`` must exceed 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could run in circles")
    words = materialize(words.select("word", F.col("n").cast("long")).where("word is not null"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")))
    roots = _chain_ends(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _chain_ends(links: DataFrame) -> DataFrame:
    """(word, root) with every chain followed to its end, twice as far in each pass."""
    links = materialize(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = materialize(links.join(onward, "root", "left"))
        discard(links)
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            return links


def near_words(words: DataFrame, block: int = 20_000) -> DataFrame:
    """(word, other, other_n) for every ordered pair of near words in ``words`` (word, n).

    Words are scanned with those that share the first half, forwards and
    backwards.  A list of more than ``block`` words is dealt to several tasks,
    each of which looks up all words of the list in its own block.
    """
    length = F.length("word")
    half = F.explode(F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int"))))
    filed = words.select("word", "n", half.alias("half")).select(
        "n", "half", F.explode(F.array(F.struct(F.lit(">").alias("way"), "word"), F.struct(F.lit("<").alias("way"), F.reverse("word").alias("word")))).alias("w"))
    filed = filed.select("n", "half", "w.way", "w.word", F.concat("w.way", F.substring("w.word", F.lit(1), F.col("half"))).alias("stem"))
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("stem")) / block).cast("int")
    dealt = filed.withColumn("blocks", blocks).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("listed", F.pmod(F.hash("word"), "blocks") == F.col("block")).drop("blocks", "way")
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP, "word").mapInArrow(_scan, "word string, other string, other_n long")


def _scan(batches):
    for rows in whole_groups(batches, GROUP):
        starts = group_starts(rows, GROUP)
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, rows.num_rows]))
        stems, words, counts = (rows[c].to_pylist() for c in ("stem", "word", "n"))
        listed, halves = rows["listed"].to_numpy(), np.array([len(s) - 1 for s in stems])
        found = []
        # Words of one half differ in length by two letters at most, so they fit a matrix of letters.
        for half in np.unique(halves):
            asked = np.flatnonzero(halves == half)
            at = asked[listed[asked]]
            for x, y in _near_pairs(_letters(words, asked, half), group[asked], _letters(words, at, half), group[at], half):
                for i, j in zip(asked[x].tolist(), at[y].tolist()):
                    word, other, backwards = words[i], words[j], stems[i][0] == "<"
                    # Each pair is taken from one list: that of its shorter word's half, and forwards if both ways have it.
                    if min(len(word), len(other)) // 2 == half and not (backwards and word[len(word) - half:] == other[len(other) - half:]):
                        found.append((word[::-1], other[::-1], counts[j]) if backwards else (word, other, counts[j]))
        columns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "other", "other_n"])


def _letters(words: list[str], at: np.ndarray, half: int) -> np.ndarray:
    """A row of code points per word, with at least two zeros at its end."""
    width = 2 * int(half) + 4
    return np.array([words[i] for i in at], dtype=f"U{width}").view(np.uint32).reshape(-1, width)


def _near_pairs(asked: np.ndarray, asked_group: np.ndarray, listed: np.ndarray, listed_group: np.ndarray, half: int):
    """Yield (words asked for, listed words exactly one edit away), for words of the same group, which share ``half`` letters.

    ``listed`` is sorted within each group.  For the words asked for, a row
    holds the distances between a listed prefix of d letters and their own
    first d - 1, d and d + 1.  It is computed once for all listed words with
    that prefix, which are left out together once it exceeds one edit.
    """
    differs = listed[1:] != listed[:-1]
    shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), listed.shape[1])] if len(listed) else np.zeros(0, int)
    shared[1:][listed_group[1:] != listed_group[:-1]] = 0
    lengths = np.count_nonzero(asked, axis=1)
    begin, end = (np.searchsorted(listed_group, asked_group, side) for side in ("left", "right"))
    prefixes = [np.r_[np.flatnonzero(shared <= depth), len(listed)] for depth in range(half, listed.shape[1])]
    for first in range(0, len(asked), ASKED_AT_ONCE):
        word = np.arange(first, min(first + ASKED_AT_ONCE, len(asked)))
        low, high = begin[word], end[word]
        less, same, more = (np.full(len(word), d, dtype=np.int8) for d in (1, 0, 1))
        for depth, starts in enumerate(prefixes, half):
            a = np.searchsorted(starts, low)
            n = np.searchsorted(starts, high) - a
            at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            word, less, same, more = (np.repeat(c, n) for c in (word, less, same, more))
            low, high = starts[at], starts[at + 1]
            if not len(word):
                break
            letter = listed[low, depth]
            ended = np.flatnonzero(letter == 0)
            over = lengths[word[ended]] - depth
            distance = np.select([over == -1, over == 0, over == 1], [less[ended], same[ended], more[ended]], 2)
            yield word[ended[distance == 1]], low[ended[distance == 1]]
            less = np.minimum(less + (letter != asked[word, depth - 1]), same + 1)
            same = np.minimum(np.minimum(same + (letter != asked[word, depth]), more + 1), less + 1)
            more = np.minimum(more + (letter != asked[word, min(depth + 1, asked.shape[1] - 1)]), same + 1)
            near = (letter != 0) & ((less <= 1) | (same <= 1) | (more <= 1))
            word, low, high, less, same, more = (c[near] for c in (word, low, high, less, same, more))
