"""Comparison helpers: rows as sorted, float-tolerant tuples."""

from __future__ import annotations

import math

import duckdb

from hapstats.reference_sql import LANDED, reference_sql


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_equal(left, right) -> bool:
    """Bag equality of row lists, floats equal to a relative 1e-9."""
    if len(left) != len(right):
        return False
    def key(r):
        return repr(tuple(_norm(x) for x in r))

    for a, b in zip(sorted(left, key=key), sorted(right, key=key)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(data_dir: str, name: str):
    """Columns and rows of the reference SQL of ``name`` over the tables in ``data_dir``."""
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    return list(rel.columns), rel.fetchall()
