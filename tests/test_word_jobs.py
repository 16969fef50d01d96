"""Index, contexts, phrases, staged outputs and run comparison on small made-up corpora, worked out by hand."""

import datetime as dt
import glob
import os
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_builder import T0, write_corpus
from oracle import spark_rows
from tallyloom.functions.keywords import InvalidKeywordList
from tallyloom.plans import folder_reports, staged_jobs, word_jobs

A, B = (f"hdfs://master.corpus.test:9000/data/states/{n}" for n in ("Alpha", "Bravo"))


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    docs = {
        "data/states/Alpha": ["Red fox, red FOX", None, "", "a b sports c d e f g sports"],
        "data/states/Bravo": ["politics red"],
        "data/states/_SUCCESS": ["red fox"],
    }
    return write_corpus(str(tmp_path_factory.mktemp("words")), docs, copies=(0, 3))


def test_inverted_index(spark, corpus, tmp_path):
    path = str(tmp_path / "index")
    for _ in range(2):  # a rerun replaces the index
        index = word_jobs.inverted_index(spark, corpus, path)
    assert spark_rows(index.where("word = 'red'")) == [("red", A, 2, 0), ("red", B, 1, 0)]
    assert spark_rows(index.where("word = 'sports'").select("n")) == [(2,)]


def test_keyword_contexts(spark, corpus):
    got = spark_rows(word_jobs.keyword_contexts(spark, corpus, width=2))
    assert got == [
        (A, 3, 3, "sports", "a b", "c d"), (A, 3, 9, "sports", "f g", ""), (B, 4, 1, "politics", "", "red")]


def test_recurring_phrases(spark, corpus):
    # 12 pairs: three in Alpha's first line, eight in its last, one in Bravo
    assert spark_rows(word_jobs.recurring_phrases(spark, corpus)) == [("red", "fox", 2, 2, 2, 6.0)]


def test_characteristic_words(spark, corpus, tmp_path):
    got = {(r.keyword, r.word): (r.n_in, r.n_out) for r in word_jobs.characteristic_words(
        spark, corpus, min_score=0.0).collect()}
    assert got[("politics", "red")] == (1, 2) and got[("sports", "fox")] == (2, 0)
    assert ("sports", "red") not in got
    bad = write_corpus(str(tmp_path), {"data/a": "sports"}, keyword_lists={1: ["sports", "sports"]})
    for job in (word_jobs.characteristic_words, word_jobs.keyword_contexts):
        with pytest.raises(InvalidKeywordList):
            job(spark, bad)


def _staged(folder):
    day = dt.timedelta(days=1)
    runs = [(1, "dominant", "/out/a", T0, T0, True), (2, "dominant", "/out/a", T0, T0 + day, True),
            (3, "dominant", "/out/a", T0, T0 + 2 * day, False), (4, "ranking", "/out/b c", T0, T0, True)]
    lines = [(1, "p1\tsports"), (1, "p2\tpolitics"), (2, "p1\tsports"), (2, "p2\tsports"), (2, "p2\tsports"),
             (2, "no tab"), (2, " \t "), (3, "p9\tsports"), (4, "n2\tx-y"), (4, "n1\tx-y"), (4, "\tempty")]
    staged = [(i, run, "part-r-00000", i, line) for i, (run, line) in enumerate(lines)]
    return write_corpus(folder, {"data/a": "x"}, runs=runs, staged=staged)


def _texts(out):
    found = {}
    for f in sorted(glob.glob(os.path.join(out, "*", "part-*"))):
        with open(f, encoding="utf-8") as h:
            found.setdefault(unquote(os.path.basename(os.path.dirname(f))), []).extend(h.read().splitlines())
    return found


def test_staged_reports_write_text_and_quarantine(spark, tmp_path):
    folder, out = _staged(str(tmp_path / "t")), str(tmp_path / "out")
    for _ in range(2):  # a rerun replaces the output
        assert spark_rows(staged_jobs.staged_dominance_report(spark, folder, out)) == [("/out/a", "sports", 2)]
    assert _texts(out) == {"output_path=/out/a": ["sports\t2"]}
    assert spark_rows(spark.read.parquet(out + ".quarantine").select("staged_line_id", "reason")) == [(5, "no_tab")]
    staged_jobs.staged_ranking_report(spark, folder, out)
    assert _texts(out) == {"output_path=/out/b c": ["x-y\tn1, n2"]}
    assert spark_rows(spark.read.parquet(out + ".quarantine").select("line", "reason")) == [("\tempty", "empty_key")]


def test_report_diff(spark, tmp_path):
    folder = _staged(str(tmp_path))
    changed = [("/out/a", "dominant", 1, 2, "p2", "politics", 1, 0), ("/out/a", "dominant", 1, 2, "p2", "sports", 0, 2)]
    assert spark_rows(staged_jobs.report_diff(spark, folder)) == changed
    assert spark_rows(staged_jobs.compare_runs(spark, folder, 1, 2)) == changed
    assert staged_jobs.compare_runs(spark, folder, 2, 2).count() == 0


def test_text_folder_reports(spark, tmp_path):
    folder = write_corpus(str(tmp_path), {"data/a": "x"})
    files = {"h:/in/a%2Bb": "\ufeffsports\r\nSports", "h:/in/a+b": "politics\rpolitics", "h:/in/x%2520y%zz": "sports",
             "h:/in/_SUCCESS": "sports", "h:/in/empty": "", "h:/in/null": None}
    pq.write_table(pa.table({"file_id": list(range(len(files))), "file_uri": list(files),
                             "content": pa.array(list(files.values()), pa.string())}), f"{folder}/text_files.parquet")
    assert spark_rows(folder_reports.text_folder_reports(spark, folder)) == [
        ("dominance_report", "politics", "1"), ("dominance_report", "sports", "1"),
        ("same_ranking_report", "politics-sports", "a+b"), ("same_ranking_report", "sports", "x%20y%zz"),
        ("word_count", "politics", "2"), ("word_count", "sports", "3")]
