"""Comparing a DataFrame with rows from a reference SQL engine (used by the test suites)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

SOURCE_TABLES = ["hourly_taps", "slot_profile", "station_registry", "line_directory", "punctuality_daily",
                 "punctuality_monthly", "archive_links", "line_stations", "tap_files"]


def duckdb_connection(base_dir: str, tables=SOURCE_TABLES):
    """An in-process DuckDB connection with one view per source table (UTC session)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        # Spark hands back naive local times, DuckDB zone-aware ones: compare both in UTC.
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalized_rows(rows, digits: int = 4) -> list[tuple]:
    """Rows as tuples sorted on a coarse key (floats rounded to ``digits``), NaN as None,
    timestamps in naive UTC."""
    def key(row):
        return tuple((v is None, str(type(v)), round(v, digits) if isinstance(v, float) else
                      (v if v is not None else 0)) for v in row)
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> list[tuple]:
    """Collect a (small) result for comparison; timestamps come back in the session zone (UTC)."""
    return [tuple(r) for r in df.collect()]


def mismatch(left, right, rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 3) -> str | None:
    """None when both row sets are equal (floats within tolerance), else a short description."""
    a, b = normalized_rows(left), normalized_rows(right)
    if len(a) != len(b):
        return f"{len(a)} vs {len(b)} rows; left sample {a[:limit]}; right sample {b[:limit]}"
    diffs = [(x, y) for x, y in zip(a, b)
             if len(x) != len(y) or not all(_close(u, v, rel, abs_tol) for u, v in zip(x, y))]
    if not diffs:
        return None
    return f"{len(diffs)} differing rows, e.g. {diffs[:limit]}"
