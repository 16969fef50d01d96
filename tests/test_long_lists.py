"""Keyword jobs with thousands of keywords give what a plain count gives."""

import random
from collections import Counter, defaultdict

import pytest

from tallyloom.functions.text import FEW_WORDS
from tallyloom.operators.counts import dense_counts, keyword_profile, sparse_counts
from tallyloom.operators.ranking import (
    dominant_keyword, dominant_keyword_strict, rank_keywords, ranking_signature, tied_documents,
)


@pytest.mark.parametrize("size", [5, FEW_WORDS, 5000])
@pytest.mark.parametrize("normalized", [False, True])
def test_any_length_of_list(spark, size, normalized):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(size)]
    rows = [(i, f"page{i % 7}", " ".join(rng.choice(["W", "w", "W-w"]) + str(rng.randint(0, min(size, 40))) for _ in range(rng.randint(0, 12))))
            for i in range(120)]
    rows += rows[:20] + [(500, "page8", None), (501, "page8", "nothing here")]
    lines = spark.createDataFrame(rows, "line_id long, doc_id string, text string")
    counts = defaultdict(Counter)
    for _, doc, text in set(rows):
        for token in ((text or "").lower().replace("-", " ") if normalized else text or "").split():
            counts[doc][token] += token in words
    order = {d: sorted((w for w in c if c[w]), key=lambda w: (-c[w], int(w[1:]))) for d, c in counts.items()}
    order = {d: r for d, r in order.items() if r}
    profile = keyword_profile(lines, words, normalized=normalized)
    assert {tuple(r) for r in dominant_keyword(profile, words).collect()} == {(d, r[0]) for d, r in order.items()}
    alone = {(d, r[0]) for d, r in order.items() if len(r) == 1 or counts[d][r[0]] > counts[d][r[1]]}
    assert {tuple(r) for r in dominant_keyword_strict(profile, words).collect()} == alone
    assert {r.doc_id for r in tied_documents(profile, words).collect()} == set(order) - {d for d, _ in alone}
    assert {(r.doc_id, r.ranking) for r in ranking_signature(profile, words).collect()} == {(d, "-".join(r)) for d, r in order.items()}
    assert {(r.doc_id, r.word, r.n) for r in sparse_counts(profile, words).collect()} == {(d, w, counts[d][w]) for d, r in order.items() for w in r}
    assert rank_keywords(profile, words).count() == sum(map(len, order.values()))
    every = keyword_profile(lines, words, normalized=normalized, all_docs=True)
    assert dense_counts(every, words).count() == 8 * size
    full = {r.doc_id: r.ranking for r in ranking_signature(every, words, full=True, as_array=True).collect()}
    assert full["page8"] == words and all(full[d][: len(r)] == r and len(full[d]) == size for d, r in order.items())
