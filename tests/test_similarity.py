"""Near-duplicate pages against brute-force Jaccard similarity over every pair."""

import itertools
import random

import pytest

from corpus_builder import BASE, write_corpus
from tallyloom.plans import similarity_jobs


def _base_words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def edited(tmp_path_factory):
    # Made-up pages: an original, lightly and heavily edited versions, exact copies
    # in two directories, unrelated pages, a page below the size floor and a hidden file.
    rng = random.Random(7)
    orig = _base_words(rng, 200)
    docs = {"data/states/Original": " ".join(orig)}
    docs["data/states_v2/Original"] = " ".join(orig)
    for name, keep in (("Light", 190), ("Medium", 182), ("Heavy", 150)):
        words = orig[:keep] + _base_words(rng, 200 - keep)
        docs[f"data/archive/2025/{name}"] = "\n".join(" ".join(words[i:i + 20]) for i in range(0, 200, 20))
    for i in range(6):
        docs[f"data/incoming batch/Other {i}"] = " ".join(_base_words(rng, 120))
    docs["data/states/Tiny"] = " ".join(orig[:10])
    docs["data/states/Tiny copy"] = " ".join(orig[:10])
    docs["data/states/.Original.crc"] = " ".join(orig)
    return write_corpus(str(tmp_path_factory.mktemp("edited")), docs, copies=(0,)), docs


def _brute_force(docs):
    sets = {f"{BASE}/{p}": set(t.split()) for p, t in docs.items() if not p.rsplit("/", 1)[-1].startswith((".", "_"))}
    sets = {p: s for p, s in sets.items() if len(s) >= 20}
    out = {}
    for a, b in itertools.combinations(sorted(sets, key=lambda s: s.encode()), 2):
        out[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    return out


def test_near_duplicates_match_brute_force(spark, edited):
    folder, docs = edited
    truth = _brute_force(docs)
    got = {(r.a, r.b): r.similarity for r in similarity_jobs.near_duplicate_pages(spark, folder).collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got, pair
        if j < 0.8:
            assert pair not in got, pair
    for pair, s in got.items():
        assert s == pytest.approx(truth[pair], abs=1e-12)
        assert pair[0].encode() < pair[1].encode()
    # the exact copy pair, both light edits and no tiny or hidden page
    assert (f"{BASE}/data/states/Original", f"{BASE}/data/states_v2/Original") in got
    assert not any("Tiny" in a or "Tiny" in b or ".crc" in a or ".crc" in b for a, b in got)


def test_near_duplicates_schema(spark, edited):
    folder, _ = edited
    df = similarity_jobs.near_duplicate_pages(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a", "string"), ("b", "string"), ("similarity", "double")]
