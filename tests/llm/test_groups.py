"""N-gram joins, spelling forms and conversation tries against plain computations over small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallyloom.llm.conversation_trie import conversation_trie
from tallyloom.llm.linking import link_sets
from tallyloom.llm.spelling import count_words, spelling_forms


def edited(text: str, seed: int, words: int) -> str:
    rng, split = random.Random(seed), text.split()
    for at in rng.sample(range(len(split)), words):
        split[at] = f"new{seed}x{at}"
    return " ".join(split)


def smallest_reachable(nodes, linked):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.mark.parametrize("block", [20_000, 7])
def test_crowded_buckets_lose_no_link(spark, block):
    # Elements 0 to 99 belong to all; each set lacks some of them, so that only some pairs are similar enough.
    rng = random.Random(3)
    sets = [sorted(rng.sample(range(100), 100 - i % 12)) for i in range(60)]
    rows = [(i, len(s), 0, s, bytes(128), 0) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "doc long, size int, unshared int, elements array<int>, sketch binary, rank int")
    filed = table.selectExpr("1L as key", "doc", "1000 as most")
    got = {r.node: r.component for r in link_sets(filed, table, 92, block).collect()}
    names = smallest_reachable(range(60), lambda a, b: 100 * len({*sets[a]} & {*sets[b]}) >= 92 * len({*sets[a]} | {*sets[b]}))
    sizes = Counter(names.values())
    assert got == {i: n for i, n in names.items() if sizes[n] > 1}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_forms(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 8))): rng.choice([1, 2, 5, 9, 30, 200]) for _ in range(400)} | {"z" * 300: 50, "z" * 301: 3}
    table = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_forms(table).collect()}
    assert got == {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert spelling_forms(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(table, ratio=1)


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("Étude ÉTUDE_école1école" * 3,), ("x " * 10 + "École",)], "text string")
    got = {r.word: r.n for r in count_words(docs, 5, 1).collect()}
    want = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) if len(w) >= 5)
    assert got == want


@pytest.mark.parametrize("shard_turns", [1_000_000, 12])
def test_conversation_trie(spark, shard_turns):
    # Made-up chat turns.
    rng = random.Random(2)
    said = {c: [(rng.choice(["user", None]), rng.choice(["hi", "hi there you", None, ""])) for _ in range(rng.randint(1, 6))] for c in range(80)}
    said[500] = [("user", "again")] * 300
    rows = [(c, None if i == 0 else i, r, t, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, depth string")
    said |= {900: [], 7: said[7]}
    members = defaultdict(list)
    for c, all_turns in said.items():
        path = tuple((r or "", t or "") for r, t in all_turns)
        for d in range(len(path) + 1):
            members[path[:d]].append((c, d == len(path)))
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    parents = {p[:-1] for p in members if p}
    want = set()
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, last in own if last))
        want.add((min(own)[0], len(path), min(members[path[:-1]])[0] if path else None, len(own), sum(len(q) == len(path) + 1 for q in below[path]),
                  sum(q not in parents for q in below[path]), sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below[path] if q),
                  sha256(ends.encode()).hexdigest()))
    got = conversation_trie(turns, spark.createDataFrame([(900,), (7,), (None,)], "conv_id long"), shard_turns)
    rows = [tuple(r) for r in got.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(members) and set(rows) == want
    assert conversation_trie(turns.limit(0)).count() == 0
