"""Search, misspellings and trends beyond what reference SQL covers."""

import datetime as dt
import random

from conftest import sf_dir
from tallyloom.plans.reports import dominance_report
from tallyloom.plans.search_jobs import one_slip_apart, page_search, search_pages
from tallyloom.plans.trend_jobs import dominance_history, dominance_report_as_of


def one_slip(a: str, b: str) -> bool:
    swaps = (a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1))
    if len(a) == len(b):
        return a != b and (sum(x != y for x, y in zip(a, b)) == 1 or b in swaps)
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_words_one_slip_apart(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))): rng.choice([1, 3, 30, 500]) for _ in range(350)}
    words |= {"cafés": 1, "cafés": 40, "cafes": 400}
    got = {tuple(r) for r in one_slip_apart(spark.createDataFrame([*words.items()], "word string, n bigint")).collect()}
    assert got == {(a, b, n, m) for a, n in words.items() for b, m in words.items() if m >= 10 * n and one_slip(a, b)}


def test_searches_answered_from_the_saved_index(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    every = page_search(spark, folder, scratch_dir).where("list_id = 1").orderBy("score", ascending=False).limit(5).collect()
    best = search_pages(spark, scratch_dir, "Sports, AGRICULTURE education politics sports", 5).collect()
    assert [round(r.score, 9) for r in best] == [round(r.score, 9) for r in every]
    assert search_pages(spark, scratch_dir, "...").count() == 0


def test_history_ends_with_the_report_of_today(spark):
    folder = sf_dir("sf0.01")
    history = dominance_history(spark, folder).collect()
    last = max(r.month for r in history)
    assert {(r.word, r.n_docs) for r in history if r.month == last} == {tuple(r) for r in dominance_report(spark, folder).collect()}
    middle = sorted({r.month for r in history})[3]
    then = dt.datetime(middle.year, middle.month, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=32)
    as_of = dominance_report_as_of(spark, folder, then.replace(day=1))
    assert {(r.word, r.n_docs) for r in history if r.month == middle} == {tuple(r) for r in as_of.collect()}
