"""Toxicity scores by weak supervision.

Voters are word stems: a short list of insults, and stems found in labelled
documents.  A generative model estimates how often each voter fires on toxic
and on other documents, and how strongly voters repeat each other.  Its
posterior labels train a linear classifier over word stems, which scores all
texts.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.buffers import slices, text_bytes
from tallyloom.llm.tokens import pieces_of

INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown",
           "imbecile", "bastard", "jerk", "filth", "vermin")
STEM_LENGTHS = (3, 4, 5, 6, 8)
_WORDS = re.compile(r"[^\W\d_]+")


def stems(word: str) -> set[str]:
    """A lower-case word's beginnings, and the whole word marked by a final blank."""
    return {word[:n] for n in STEM_LENGTHS if len(word) >= n} | {word + " "}


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, features: int = 600) -> dict[str, float]:
    """Weights of word stems, with the intercept under the empty string.

    ``labels`` has doc_id and toxic (0 or 1; null rows are ignored).  At most
    ``sample_rows`` of its rows, picked by a hash of doc_id, are fitted on the
    driver, from the distinct words of their texts.  Without a toxic row the
    listed insults alone vote.
    """
    rows = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), "toxic")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    found = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.concat_ws(" ", words).alias("words")).join(rows, "doc_id")
    seen = sorted(found.collect(), key=lambda r: (r["doc_id"], r["toxic"], r["words"]))
    holders = _holders([r["words"] for r in seen])
    toxic = np.array([r["toxic"] == 1 for r in seen], dtype=bool)
    voters = _voters(holders, toxic)
    votes = _matrix(holders, voters, len(seen))
    posterior = label_model(votes, toxic)
    return _classifier(holders, voters, posterior, features)


def _holders(texts: list[str], slots: int = 1 << 22) -> dict[str, array]:
    """The rows of each stem; most stems occur once, can't be judged, and are left out before they take memory."""
    counts = np.zeros(slots, dtype=np.int32)
    for text in texts:
        counts[list({hash(s) % slots for s in set().union(*map(stems, text.split()))})] += 1
    holders: dict[str, array] = defaultdict(lambda: array("i"))
    often = (counts > 1).tobytes()
    for i, text in enumerate(texts):
        for stem in set().union(*map(stems, text.split())):
            if often[hash(stem) % slots]:
                holders[stem].append(i)
    return dict(holders)


def _voters(holders: dict[str, array], toxic: np.ndarray, cover: int = 3) -> list[str]:
    """Listed insults, then stems that fire almost only on toxic rows, until each such row has ``cover`` of them."""
    chosen = [w + " " for w in INSULTS]
    need = np.where(toxic, cover, 0)
    for stem in chosen:
        need[np.asarray(holders.get(stem, ()), dtype=int)] -= 1
    rates = {s: (int(toxic[np.asarray(h)].sum()), len(h)) for s, h in holders.items() if len(h) >= 2}
    good = {s: np.array(holders[s]) for s, (hits, n) in rates.items() if hits >= 2 and hits >= 0.95 * n}
    while good:
        gains = {s: int((need[h] > 0).sum()) for s, h in good.items()}
        good = {s: good[s] for s, g in gains.items() if g >= 2}
        if not good:
            break
        best = max(good, key=lambda s: (gains[s], -len(s), s))
        chosen.append(best)
        need[good.pop(best)] -= 1
    return chosen


def _matrix(holders: dict[str, array], columns: Iterable[str], rows: int) -> np.ndarray:
    columns = list(columns)
    out = np.zeros((rows, len(columns)), dtype=np.float32)
    for j, stem in enumerate(columns):
        out[np.asarray(holders.get(stem, ()), dtype=int), j] = 1
    return out


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each row is toxic, from which voters fire on it.

    Expectation maximization over each voter's rates on both classes, begun
    at ``start``.  Correlations between voters within a class are estimated
    in every round, and voters that repeat each other share one vote.
    """
    p = np.clip(start.astype(float), 0.02, 0.98)
    prior = np.clip(p.mean(), 0.02, 0.5) if len(p) else 0.5
    silent = ~votes.any(axis=1)
    for _ in range(rounds if len(votes) else 0):
        hit = (p @ votes + 0.5) / (p.sum() + 5)
        miss = ((1 - p) @ votes + 0.05) / ((1 - p).sum() + 5)
        expected = np.outer(p, hit) + np.outer(1 - p, miss)
        residual = votes - expected
        scale = np.sqrt((residual**2).sum(axis=0)) + 1e-6
        repeats = np.clip((residual.T @ residual) / np.outer(scale, scale), 0, 1)
        shared = np.where(repeats > 0.5, repeats, 0)
        np.fill_diagonal(shared, 1)
        share = 1 / shared.sum(axis=1)
        fired = np.log(hit / miss) * share
        # A voter that doesn't fire abstains: stems of one language say nothing about texts in another.
        odds = np.log(prior / (1 - prior)) + votes @ fired
        p = np.where(silent, 0.01, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return p


def _classifier(holders, voters: list[str], target: np.ndarray, features: int, rounds: int = 400) -> dict[str, float]:
    """Logistic regression on the posterior labels over voters and the stems that go with them most."""
    if not len(target):
        return {"": -3.0} | {w: 5.0 for w in voters}
    gain = {s: target[np.asarray(h)].sum() - len(h) * target.mean() for s, h in holders.items() if len(h) >= 3}
    more = sorted(gain, key=lambda s: (-abs(gain[s]), s))[:features]
    columns = list(dict.fromkeys([*voters, *more]))
    x = _matrix(holders, columns, len(target))
    is_voter = np.isin(np.arange(len(columns)), np.arange(len(voters)))
    # Stems that no voter backs are held closer to zero.
    ridge = np.where(is_voter, 2e-4, 2e-2).astype(np.float32)
    w = np.where(is_voter, 5.0, 0.0).astype(np.float32)
    b, rate = -3.0, 4.0 / max(1.0, float((x**2).sum(axis=1).mean()) * 0.25)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - target
        w -= rate * (x.T @ error / len(target) + ridge * w)
        b -= rate * float(error.mean())
    for j, stem in enumerate(voters):
        if stem not in holders:  # listed insults that the sample lacks keep the voters' usual weight
            w[j] = max(5.0, float(np.median(w[: len(voters)])))
    return {"": b} | {s: float(v) for s, v in zip(columns, w) if abs(v) > 1e-3}


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """doc_id and score, from 0 to 1, of every whole text; null and empty texts get the score of no words."""
    intercept = weights.get("", 0.0)
    names = {s: i for i, s in enumerate(s for s in weights if s)}
    values = np.array([weights[s] for s in names])

    def run(batches):
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            for part in slices(batch):
                words, doc = pieces_of(*text_bytes(part["text"]))
                if len(known) > 500_000:
                    known.clear()
                firing: list[tuple[int, ...]] = []
                for piece in words.dictionary.to_pylist():
                    hits = known.get(piece)
                    if hits is None:
                        found = set().union(*map(stems, _WORDS.findall(piece.lower())))
                        hits = known[piece] = tuple(names[s] for s in found if s in names)
                    firing.append(hits)
                counts = np.array([len(h) for h in firing], dtype=np.int64)
                use = np.flatnonzero(counts[words.indices.to_numpy()]) if len(counts) else np.zeros(0, dtype=np.int64)
                pairs = {(int(d), f) for d, w in zip(doc[use], words.indices.to_numpy()[use] if len(use) else ()) for f in firing[w]}
                total = np.full(part.num_rows, intercept)
                for d, f in sorted(pairs):
                    total[d] += values[f]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
