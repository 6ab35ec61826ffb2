"""Comparing Spark results with plain-SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from claimweave.schemas import TABLE_SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``root``."""
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _sort_key(row):
    # floats are ordered coarsely so that tiny summation differences do not
    # change the pairing of rows
    out = []
    for tag, v in row:
        if tag == "f":
            out.append((tag, round(v, 2) if not math.isnan(v) else 0))
        else:
            out.append((tag, v))
    return out


def _close(a, b, rel, abs_):
    if a[0] != b[0]:
        # integers and floats compare by value
        if {a[0], b[0]} <= {"i", "f"}:
            return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, con, sql, rel=1e-9, abs_=1e-6):
    """Both results hold the same rows, as multisets, column by column."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert got_cols == want_cols, f"columns differ: {got_cols} != {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"rows differ:\n{g}\n{w}"
