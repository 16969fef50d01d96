"""Invariants of the reports on generated corpora, and plan checks on the real tables."""

import os
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import sf_dir
from corpus_builder import BASE, write_corpus
from tallyloom.functions.keywords import REFERENCE_KEYWORDS
from tallyloom.functions.text import normalize_py, split_py
from tallyloom.plans import keyword_tables, reports

# Made-up vocabulary: the keywords, case and punctuation variants of them, and filler words.
WORDS = list(REFERENCE_KEYWORDS) + ["Sports,", "(education)", "POLITICS.", "agri-culture", "the", "a", "vote",
                                    "field", "école", "αθλητισμός"]
SEPS = [" ", "  ", "\t", "\f", " \u000b "]

line = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), max_size=8).map(
    lambda ws: "".join(w + s for w, s in ws))
page = st.lists(line, max_size=5)
corpus = st.dictionaries(st.sampled_from([f"data/{d}/{n}" for d in ("states", "states_v2") for n in "ABCDEF"]),
                         page, min_size=1, max_size=8)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write(docs):
    return write_corpus(tempfile.mkdtemp(prefix="tallyloom-prop-"), docs)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=corpus)
def test_report_invariants(spark, docs):
    folder = _write(docs)
    texts = {p: [t for t in lines] for p, lines in docs.items()}
    n_tokens = sum(len(split_py(normalize_py(t))) for lines in texts.values() for t in lines)
    wc = _rows(reports.word_count(spark, folder))
    assert sum(n for _, n in wc) == n_tokens

    kw = list(REFERENCE_KEYWORDS)
    counts = {f"{BASE}/{p}": Counter(w for t in lines for w in split_py(t) if w in kw) for p, lines in texts.items()}
    with_kw = {p for p, c in counts.items() if c}
    dom = _rows(reports.dominance_report(spark, folder))
    assert sum(n for _, n in dom) == len(with_kw)

    winners = dict(_rows(keyword_tables.dominant_keyword(spark, folder)))
    sig = dict(_rows(keyword_tables.ranking_signature(spark, folder)))
    full = dict(_rows(keyword_tables.ranking_signature_full(spark, folder)))
    strict = dict(_rows(keyword_tables.dominant_keyword_strict(spark, folder)))
    assert set(winners) == set(sig) == with_kw
    for d, w in winners.items():
        c = counts[d]
        assert w == max(kw, key=lambda k: (c[k], -kw.index(k)))
        assert sig[d].split("-")[0] == w
        assert full[d].startswith(sig[d])
    assert all(winners[d] == w for d, w in strict.items())

    dense = _rows(keyword_tables.keyword_counts_dense(spark, folder))
    sparse = _rows(keyword_tables.keyword_counts(spark, folder))
    assert len(dense) == len({d for d, _, _ in dense}) * len(kw)
    assert [r for r in dense if r[2] > 0] == sparse

    groups = _rows(reports.same_ranking_report(spark, folder))
    names = [n for _, docs_ in groups for n in docs_.split(", ")]
    by_name = Counter()
    for p, c in counts.items():
        by_name[p.rsplit("/", 1)[1]] += sum(c.values())
    assert sorted(names) == sorted(n for n, c in by_name.items() if c)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=corpus)
def test_split_and_partition_independence(spark, docs):
    # the same tokens as one line per page, or one line per token; a page without lines stays so
    whole = _write({p: [" ".join(lines)] if lines else [] for p, lines in docs.items()})
    split = _write({p: ([w for t in lines for w in split_py(t)] or [""]) if lines else [] for p, lines in docs.items()})
    jobs = (reports.word_count, reports.dominance_report, reports.same_ranking_report,
            keyword_tables.ranking_signature_full)
    want = [_rows(j(spark, whole)) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert [_rows(j(spark, split)) for j in jobs] == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [reports.word_count, reports.dominance_report, reports.same_ranking_report,
                                 reports.dominance_report_normalized, reports.same_ranking_report_normalized,
                                 keyword_tables.keyword_counts_dense])
def test_reports_stay_in_the_jvm(spark, job):
    df = job(spark, sf_dir("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "WholeStageCodegen" in plan or "*(" in plan or "AdaptiveSparkPlan" in plan


def test_scans_read_only_needed_columns(spark):
    df = reports.dominance_report(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the scan of page_lines reads the upload, line id, path and text, never read_at or byte_offset
    scans = [s for s in plan.split("\n") if "page_lines" in s and "ReadSchema" in s]
    assert scans and all("read_at" not in s and "byte_offset" not in s for s in scans)
    assert os.path.isdir(sf_dir("sf0.01"))
