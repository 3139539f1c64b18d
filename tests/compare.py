"""Comparison of Spark results with DuckDB SQL stating the expected result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value, places: int = 6):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        v = float(value)
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(normal(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v, places)) for k, v in value.items()))
    return value


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b, strict=True))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(
    df, tables_dir: str, sql: str, places: int = 6, abs_tol: float = 2e-6
) -> None:
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = Counter(tuple(normal(v, places) for v in r) for r in s_rows)
    right = Counter(tuple(normal(v, places) for v in r) for r in d_rows)
    if left == right:
        return
    assert sum(left.values()) == sum(right.values()), (
        f"row counts differ: spark {sum(left.values())} vs sql {sum(right.values())}"
    )
    only_left = sorted((left - right).elements(), key=repr)
    only_right = sorted((right - left).elements(), key=repr)
    unmatched = []
    pool = list(only_right)
    for row in only_left:
        for i, other in enumerate(pool):
            if close(row, other, abs_tol=abs_tol):
                pool.pop(i)
                break
        else:
            unmatched.append(row)
    assert not unmatched, (
        f"{len(unmatched)} rows differ; first spark rows: {unmatched[:3]}; sql rows: {pool[:3]}"
    )
