"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(records, places):
    out = [tuple(_norm(v, places) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, data_dir: str, places: int = 6, ordered: bool = False):
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    con = duck(data_dir)
    expected = con.sql(sql)
    exp_cols = list(expected.columns)
    exp_rows = expected.fetchall()
    got = df.collect()
    assert list(df.columns) == exp_cols, (df.columns, exp_cols)
    got_rows = [tuple(r) for r in got]
    if ordered:
        a = [tuple(_norm(v, places) for v in r) for r in got_rows]
        b = [tuple(_norm(v, places) for v in r) for r in exp_rows]
    else:
        a, b = rows(got_rows, places), rows(exp_rows, places)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(u, tuple) and isinstance(v, tuple):
            if not _close(u, v):
                return False
        elif u != v:
            return False
    return True


def assert_equal_frames(got, expected):
    """Same rows in any order; floating-point sums may differ in their last digits."""
    assert got.columns == expected.columns
    a, b = (rows([tuple(r) for r in df.collect()], 3) for df in (got, expected))
    assert len(a) == len(b)
    for x, y in zip(a, b, strict=True):
        assert all(math.isclose(u, v, rel_tol=1e-9, abs_tol=0.0011) if isinstance(u, float) and isinstance(v, float) else u == v for u, v in zip(x, y, strict=True)), (x, y)
