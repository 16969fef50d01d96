"""Words counted per page: what is held in memory and shuffled stays small, and the counts stay exact."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_builder import BASE, T0, write_corpus
from tallyloom.operators.counts import count_page_words
from tallyloom.plans import search_jobs, streaming_jobs, text_tables, word_jobs


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    docs = {"d/b": "red fox\nsports red", "d/a": "red\npolitics fox", "d/c": "red sports"}
    return write_corpus(str(tmp_path_factory.mktemp("pages")), docs, copies=(0, 3))


@pytest.fixture
def saved(monkeypatch):
    """The tables that jobs save on their way."""
    tables = []
    for jobs in (word_jobs, search_jobs):
        save = getattr(jobs, "materialize", None)
        if save:
            monkeypatch.setattr(jobs, "materialize", lambda df, save=save: tables.append(df) or save(df))
    return tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def grouped_by(df) -> list[set[str]]:
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", plan(df))]


def test_a_page_of_several_stretches_counts_once(spark):
    lines = [(i, 7, i * 600_000, "Red, red fox") for i in range(5)]
    got = count_page_words(spark.createDataFrame([*lines, lines[2]], "line_id long, upload_id long, byte_offset long, text string"))
    assert sorted(map(tuple, got.collect())) == [(7, "fox", 5, 0), (7, "red", 10, 0)]


def test_document_frequency_does_not_group_by_path(spark, corpus):
    df = text_tables.document_frequency(spark, corpus)
    assert {"word", "path"} not in grouped_by(df)
    assert {tuple(r) for r in df.collect()} == {("red", 3, 4), ("fox", 2, 2), ("sports", 2, 2), ("politics", 1, 1)}


def test_first_seen_is_found_without_sorting_tokens(spark, tmp_path):
    folder = write_corpus(str(tmp_path), {"d/b": "red fox", "d/a": "fox red", "d/c": "new"})
    _same_time(folder)
    df = text_tables.vocabulary_first_seen(spark, folder)
    assert "SortAggregate" not in plan(df)
    assert {(r.word, r.first_path) for r in df.collect()} == {("red", f"{BASE}/d/a"), ("fox", f"{BASE}/d/a"), ("new", f"{BASE}/d/c")}


def _same_time(folder):
    """All lines read at one time, before 1970."""
    path = os.path.join(folder, "page_lines.parquet")
    lines = pq.read_table(path)
    at = pa.array([T0 - dt.timedelta(days=30_000, microseconds=1)] * len(lines), lines.schema.field("read_at").type)
    pq.write_table(lines.set_column(lines.schema.get_field_index("read_at"), "read_at", at), path)


def test_saved_counts_hold_no_paths(spark, corpus, saved):
    word_jobs.inverted_index(spark, corpus)
    assert [t.columns for t in saved] == [["upload_id", "word", "n", "first_offset"]]
    search_jobs.page_search(spark, corpus)
    assert saved[1].columns == ["upload_id", "word", "n"]


def test_characteristic_words_are_counted_per_keyword_at_once(spark, corpus, saved):
    word_jobs.characteristic_words(spark, corpus, min_score=0.0)
    assert {"keyword", "word"} in grouped_by(saved[0]) and {"path", "word"} not in grouped_by(saved[0])


def test_streamed_word_count_keeps_no_totals_in_the_state_store(spark, corpus, tmp_path):
    got = streaming_jobs.streaming_word_count(spark, corpus, str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {("red", 4), ("fox", 2), ("sports", 2), ("politics", 1)}
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()
