"""Multiset comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = ("fund_positions", "position_refetch", "fund_daily", "feature_rows", "score_rows")


def duck(data_dir: str, sql: str, tables=PROJECT_TABLES):
    con = duckdb.connect()
    for t in tables:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if v is None:
        return ("null",)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(_norm(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False, tables=PROJECT_TABLES):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    dcols, want = duck(data_dir, sql, tables)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, bad[:5]
