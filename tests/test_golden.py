"""Hand-worked results on small corpora built by the tests (all texts are made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpus_builder import BASE, T0, write_corpus
from tallyloom.functions.keywords import InvalidKeywordList, check_keywords
from tallyloom.functions.text import normalize, tokens
from tallyloom.operators.counts import keyword_profile
from tallyloom.operators.ranking import dominant_keyword, ranking_signature
from tallyloom.plans import corpus_jobs, io_jobs, keyword_tables, reports, text_tables

GOLDEN = {
    "data/states/Alpha": "education education education politics\npolitics sports\n",
    "data/states/Bravo": "sports politics education\neducation politics education",
    "data/states/Charlie": "sports education politics agriculture\n",
    "data/states/Delta": "Education, EDUCATION. (education) sports\n",
    "data/states/Echo": "nothing relevant here\n",
    "data/states/Foxtrot": "",
    "data/states/Golf": "education\tpolitics\r\n\r\npolitics  education\r\n",
    "data/states/_SUCCESS": "sports sports sports\n",
    "data/states/.Golf.crc": "politics politics\n",
}


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_corpus(str(tmp_path_factory.mktemp("golden")), GOLDEN, copies=(0, 3))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count(spark, golden):
    assert rows(reports.word_count(spark, golden)) == [
        ("agriculture", 1), ("education", 12), ("here", 1), ("nothing", 1), ("politics", 7),
        ("relevant", 1), ("sports", 4)]


def test_dominance_report(spark, golden):
    assert rows(reports.dominance_report(spark, golden)) == [
        ("agriculture", 1), ("education", 2), ("politics", 1), ("sports", 1)]


def test_dominance_report_normalized(spark, golden):
    assert rows(reports.dominance_report_normalized(spark, golden)) == [
        ("agriculture", 1), ("education", 3), ("politics", 1)]


def test_dominance_report_strict(spark, golden):
    # Charlie (four-way tie) and Golf (two-way tie) have no strict winner.
    assert rows(reports.dominance_report_strict(spark, golden)) == [("education", 2), ("sports", 1)]


def test_same_ranking_report(spark, golden):
    assert rows(reports.same_ranking_report(spark, golden)) == [
        ("agriculture-politics-education-sports", "Charlie"),
        ("education-politics-sports", "Alpha, Bravo"),
        ("politics-education", "Golf"), ("sports", "Delta")]


def test_same_ranking_report_normalized(spark, golden):
    assert rows(reports.same_ranking_report_normalized(spark, golden)) == [
        ("agriculture-politics-education-sports", "Charlie"),
        ("education-politics-sports", "Alpha, Bravo"),
        ("education-sports", "Delta"), ("politics-education", "Golf")]


def test_same_ranking_report_full(spark, golden):
    got = dict(rows(reports.same_ranking_report_full(spark, golden)))
    assert got["agriculture-politics-education-sports"] == "Charlie, Echo"
    assert got["politics-education-agriculture-sports"] == "Golf"
    assert got["sports-agriculture-politics-education"] == "Delta"
    assert "Foxtrot" not in ", ".join(got.values())


def test_hidden_files_skipped(spark, golden):
    paths = {r.doc_id for r in text_tables.read_lines_by_path(spark, golden).collect()}
    assert not any(p.endswith("_SUCCESS") or p.endswith(".crc") for p in paths)
    skipped = rows(corpus_jobs.skipped_files(spark, golden))
    assert [(p.rsplit("/", 1)[1], n) for p, _, n in skipped] == [(".Golf.crc", 1), ("_SUCCESS", 1)]


def test_copies_count_once(spark, golden):
    lines = text_tables.read_lines(spark, golden).count()
    assert lines == 10


def test_empty_upload(spark, golden):
    assert [r.path for r in corpus_jobs.empty_uploads(spark, golden).collect()] == [f"{BASE}/data/states/Foxtrot"]


def test_split_invariance(spark):
    # One document whose lines land in different partitions: politics wins
    # neither line but wins the document.
    df = spark.createDataFrame(
        [(1, "Hotel", "education education education politics politics"),
         (2, "Hotel", "sports sports sports politics politics")],
        "line_id long, doc_id string, text string").repartition(2)
    words = ["agriculture", "politics", "education", "sports"]
    prof = keyword_profile(df, words)
    assert rows(dominant_keyword(prof, words)) == [("Hotel", "politics")]
    assert rows(ranking_signature(prof, words)) == [("Hotel", "politics-education-sports")]


TOKEN_CASES = [
    ("Don't re-use U.S.", ["Don't", "re-use", "U.S."], ["don", "t", "re", "use", "u", "s"]),
    ("3.14 R&D a@b.c", ["3.14", "R&D", "a@b.c"], ["3", "14", "r&d", "a@b", "c"]),
    ('<a href="/wiki/Sports">sports</a>', ["<a", 'href="/wiki/Sports">sports</a>'],
     ["a", "href", "wiki", "sports", "sports", "a"]),
    ("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", ["!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"], ["%&", "+", "@", "`{", "}~"]),
    ("a\u000bb c d\fe", ["a\u000bb", "c d", "e"], ["a\u000bb", "c d", "e"]),
    ("İ ΟΔΟΣ É", ["İ", "ΟΔΟΣ", "É"],
     ["i̇", "οδος", "é"]),
    ("  ", [], []),
    ("", [], []),
    (None, [], []),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TOKEN_CASES)], "id long, text string")
    got = {r.id: (r.raw, r.norm) for r in df.select("id", tokens("text").alias("raw"),
                                                     tokens(normalize("text")).alias("norm")).collect()}
    for i, (_, raw, norm) in enumerate(TOKEN_CASES):
        assert list(got[i][0]) == raw, i
        assert list(got[i][1]) == norm, i


def test_keyword_list_checks():
    assert check_keywords(["a", "b"]) is None
    assert check_keywords(None) == "null_list"
    assert check_keywords([]) == "empty_list"
    assert check_keywords(["a", None]) == "null_entry"
    assert check_keywords(["a", "a"]) == "repeated_entry"
    assert check_keywords(["a b"]) == "not_one_token"
    assert check_keywords(["sports", "Sports"]) is None
    assert check_keywords(["sports", "Sports"], normalized=True) == "repeated_entry"
    assert check_keywords(["education,", "x"], normalized=True) == "not_one_token"


def test_invalid_list_is_refused(spark, tmp_path):
    folder = write_corpus(str(tmp_path), {"d/A": "x\n"}, keyword_lists={1: ["higher education", "politics"]})
    with pytest.raises(InvalidKeywordList):
        reports.dominance_report(spark, folder)


def test_latest_upload_wins(spark, tmp_path):
    folder = str(tmp_path)
    write_corpus(folder, {"d/A": "sports\n", "d/B": "politics\n"})
    # Re-list A later with no lines: the current A is empty, so only B counts.
    write_corpus(folder, {"d/A": "sports\n", "d/B": "politics\n"},
                 extra_uploads=[("d/A", 900, T0 + dt.timedelta(days=30))])
    assert rows(reports.dominance_report(spark, folder)) == [("politics", 1)]


def test_key_value_round_trip(spark, scratch_dir):
    from tallyloom.sources.keyvalue import UnwritableResult, read_key_value_files, write_key_value

    df = spark.createDataFrame([('a"b', "x, y"), ("New York", "z"), ("Z", "1"), ("é", "2")], "key string, value string")
    path = os.path.join(scratch_dir, "kv")
    write_key_value(df, "key", "value", path, single_file=True, sort=True)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert [ln.split("\t")[0] for ln in fh.read().splitlines()] == ["New York", "Z", 'a"b', "é"]
    assert rows(read_key_value_files(spark, path)) == rows(df)
    with pytest.raises(Exception):
        write_key_value(df, "key", "value", path)
    bad = spark.createDataFrame([("a\tb", "1")], "key string, value string")
    with pytest.raises(UnwritableResult):
        write_key_value(bad, "key", "value", os.path.join(scratch_dir, "bad"))
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))


def test_sort_by_key_positions(spark, golden, scratch_dir):
    path = os.path.join(scratch_dir, "sorted")
    got = io_jobs.sort_by_key(spark, golden, path).orderBy("pos").collect()
    words = [r.word for r in got]
    assert words == sorted(words, key=lambda w: w.encode())
    assert [r.pos for r in got] == list(range(1, len(got) + 1))


def test_keyword_counts_laws(spark, golden):
    dense = rows(keyword_tables.keyword_counts_dense(spark, golden))
    sparse = rows(keyword_tables.keyword_counts(spark, golden))
    assert [r for r in dense if r[2] > 0] == sparse
    assert len(dense) == 4 * 6


def test_exact_duplicates_and_families(spark, tmp_path):
    folder = write_corpus(str(tmp_path), {
        "a/Ohio": "one\ntwo\n", "b/Ohio": "one\nthree\n", "c/Iowa": "one\ntwo\n", "d/Utah": "two\none\n"})
    dup = rows(corpus_jobs.exact_duplicate_pages(spark, folder))
    assert dup == [(f"{BASE}/a/Ohio, {BASE}/c/Iowa", 2, 2)]
    fam = {r.path.rsplit("/", 2)[1]: (r.family.rsplit("/", 2)[1], r.family_size)
           for r in corpus_jobs.copy_families(spark, folder).collect()}
    assert fam == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_components_on_a_long_chain(spark):
    from tallyloom.operators.families import components
    # a chain d00 - d01 - ... - d59 linked by consecutive shared keys, plus a separate pair
    edges = [(f"d{i:02d}", f"k{i}") for i in range(60)] + [(f"d{i + 1:02d}", f"k{i}") for i in range(59)]
    edges += [("x1", "kx"), ("x2", "kx")]
    got = dict(components(spark.createDataFrame(edges, "doc string, key string")).collect())
    assert all(got[f"d{i:02d}"] == "d00" for i in range(60))
    assert got["x1"] == got["x2"] == "x1"


def test_keyword_cooccurrence(spark, golden):
    # pages and lines holding both keywords of each pair; Delta's variants do not match raw tokens
    assert rows(keyword_tables.keyword_cooccurrence(spark, golden)) == [
        ("agriculture", "education", 1, 1), ("agriculture", "politics", 1, 1), ("agriculture", "sports", 1, 1),
        ("education", "sports", 3, 2), ("politics", "education", 4, 6), ("politics", "sports", 3, 3)]
