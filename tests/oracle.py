"""Helpers shared by the tests: the data folder and order-free row comparison with DuckDB."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(base_dir: str, sql: str, tables: list[str] | None = None) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(base_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(_norm(float(v) if hasattr(v, "as_tuple") else v) for v in r) for r in out), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
