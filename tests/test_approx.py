"""Approximate jobs against exact brute-force answers, within their stated error bounds."""

from pyspark.sql import functions as F

from conftest import sf_dir
from corpus_builder import write_corpus
from tallyloom.plans import approx_jobs, reports, text_tables


def test_vocabulary_size_within_two_percent(spark):
    folder = sf_dir("sf0.01")
    exact = reports.word_count(spark, folder).count()
    est = approx_jobs.approx_vocabulary_size(spark, folder).first().n_words
    assert abs(est - exact) <= 0.02 * exact


def test_directory_vocabulary_within_three_percent(spark):
    folder = sf_dir("sf0.01")
    exact = {r.dir: r.n for r in text_tables.word_count_by_directory(spark, folder)
             .groupBy("dir").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r.dir: r.n_words for r in approx_jobs.approx_distinct_words_per_directory(spark, folder).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.03 * n, d


def test_length_quantiles_rank_error(spark):
    folder = sf_dir("sf0.01")
    lengths = sorted(r.n_tokens for r in approx_jobs.document_lengths(spark, folder).collect())
    d = len(lengths)
    for r in approx_jobs.approx_document_length_quantiles(spark, folder).collect():
        lo = sum(1 for x in lengths if x < r.n_tokens)
        hi = sum(1 for x in lengths if x <= r.n_tokens)
        target = r.p * d
        assert lo - 0.01 * d <= target <= hi + 0.01 * d, (r.p, r.n_tokens)


def test_top_words_bounds(spark):
    folder = sf_dir("sf0.01")
    exact = {r.word: r.n for r in reports.word_count(spark, folder).collect()}
    n_total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c_k = ranked[99]
    got = {r.word: r.n_est for r in approx_jobs.approx_top_words(spark, folder).collect()}
    assert len(got) <= 100
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * n_total
        assert exact[w] >= c_k - 0.002 * n_total
    for w, n in exact.items():
        if n > c_k + 0.002 * n_total:
            assert w in got


def test_top_words_of_a_skewed_corpus(spark, tmp_path):
    # Made up: one word holds a third of all tokens, and there are more distinct words than counters.
    lines = ["hot " * 5 + " ".join(f"w{(10 * i + j) % 7000}" for j in range(10)) for i in range(1400)]
    folder = write_corpus(str(tmp_path), {"data/states/Alpha": lines[:700], "data/states/Bravo": lines[700:]})
    top = approx_jobs.approx_top_words(spark, folder, k=1, counters=1000).collect()
    assert [r.word for r in top] == ["hot"]
    assert abs(top[0].n_est - 7000) <= 0.005 * 21000
