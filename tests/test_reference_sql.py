"""Every job that has reference SQL beside its code must return exactly what the SQL returns."""

import importlib
import inspect
import os

import pytest

from conftest import data_root, sf_dir
from oracle import assert_same

MODULES = ["reports", "keyword_tables", "text_tables", "corpus_jobs", "staged_jobs", "io_jobs", "list_jobs",
           "history_jobs", "approx_jobs", "similarity_jobs", "streaming_jobs", "word_jobs", "folder_reports", "trend_jobs", "search_jobs"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"tallyloom.plans.{m}")
        except ImportError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{m}.{name}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql(spark, fn, sql):
    folder = sf_dir("sf0.01")
    got = assert_same(fn(spark, folder), folder, sql)
    assert len(got) > 0


@pytest.mark.parametrize("fn,sql", _pairs())
def test_odd_tables(spark, fn, sql):
    """Nulls, repeated rows and repeated keys: same answer as the SQL."""
    folder = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    assert_same(fn(spark, folder), folder, sql)
