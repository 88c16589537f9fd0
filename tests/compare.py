"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("taxi_trips", "trip_requests", "eta_requests")


def data_dir(name: str) -> str:
    """A folder of the test tables, under the root named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _plain(v):
    """A value as DuckDB returns it: structs as tuples, instants as UTC times."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v, digits: int = 4):
    """Orders rows by what they hold exactly, and numbers with fractions coarsely."""
    if isinstance(v, tuple):
        return ("tuple", [_sort_key(x) for x in v])
    if isinstance(v, float) and math.isfinite(v):
        return ("float", [round(v, digits) + 0.0])
    return (type(v).__name__, [str(v)])


def _close(x, y, tolerance: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tolerance) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance)
    return x == y


def _sorted_rows(rows) -> list[tuple]:
    rows = [_plain(tuple(r)) for r in rows]
    return sorted(rows, key=lambda r: sorted((isinstance(v, float), k, _sort_key(v)) for k, v in enumerate(r)))


def assert_same_rows(spark_rows, duck_rows, tolerance: float = 1e-6) -> None:
    """The rows are equal in any order; floating-point numbers may differ by ``tolerance``."""
    a, b = _sorted_rows(spark_rows), _sorted_rows(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tolerance), f"rows differ:\n spark  {x}\n duckdb {y}"
