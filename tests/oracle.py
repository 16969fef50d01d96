"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("uploads", "page_lines", "keyword_lists", "staged_runs", "staged_output", "page_topics", "text_files")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row)


def rows(seq):
    return sorted((tuple(_norm(v) for v in r) for r in seq), key=_key)


def sql_rows(folder: str, sql: str):
    return rows(duck(folder).execute(sql).fetchall())


def spark_rows(df):
    return rows([tuple(r) for r in df.collect()])


def assert_same(df, folder: str, sql: str, columns=None, rel=1e-9):
    got = spark_rows(df)
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = rows(res.fetchall())
    if columns is not None:
        assert list(df.columns) == list(columns)
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        if g != w:
            assert len(g) == len(w)
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (g, w)
                else:
                    assert a == b, (g, w)
    return got
