"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def close(a, b, rel=1e-7, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(df, base_dir: str, sql: str, key: list[str] | None = None, rel=1e-7, abs_tol=1e-7):
    cols, expected = sql_rows(base_dir, sql)
    got_cols = df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if key:
        idx = [cols.index(k) for k in key]
        got.sort(key=lambda r: _key([r[i] for i in idx]))
        expected.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        got.sort(key=_key)
        expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(close(x, y, rel, abs_tol) for x, y in zip(g, e)), f"row differs:\n{g}\n{e}"
