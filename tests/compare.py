"""Helpers to compare a Spark result with a DuckDB reference query as multisets of rows.

Results are kept as plain Python rows (not pandas frames) so NULL and NaN
stay distinct.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = [
    "exposures", "growth_daily", "activations", "subscriptions", "visits", "deliveries",
    "delivery_updates", "basket_attributes", "study_units",
]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_result(data_dir: str, sql: str) -> Result:
    cur = duckdb_connection(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def spark_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal, float, int)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(type(v)), v if not isinstance(v, tuple) else repr(v))
                 for v in row)


def _close(a, b, rel, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(abs_tol, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(actual: Result, expected: Result, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, numbers compared with a relative tolerance."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs reference {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual.rows), key=_sort_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected.rows), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = all(_close(x, y, rel) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n  spark     {ra}\n  reference {re_}"
