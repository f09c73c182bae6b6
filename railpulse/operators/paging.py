"""Paged reads of a mart in a standard order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.enrich import ENRICHED_SQL_CHAIN
from railpulse.operators.filters import filter_by
from railpulse.sqltext import with_ctes

MAX_PAGE_SIZE = 10_000

# Standard orders of the served tables; each ends in the table's key so pages never overlap.
# Entries are column names, with " desc" for descending; nulls sort last either way.
STANDARD_ORDERS = {
    "load": ["line_code", "station_id", "hour", "dow"],
    "punctuality": ["travel_date desc", "punct_rank", "line_code"],
    "trend": ["travel_date desc", "line_code", "station_id"],
    "features": ["travel_date desc", "hour desc", "is_saturated desc", "line_code", "station_id"],
    "stations": ["station_id"],
    "profile": ["station_id", "slot", "line_code", "day_type", "station_name", "pct"],
    "monthly_punctuality": ["month desc", "line_letter", "line_name", "on_time_pct", "on_time_ratio"],
}


def sort_columns(order: list) -> list:
    """Turn order entries ("col" or "col desc", or Columns) into sort Columns with nulls last."""
    out = []
    for item in order:
        if isinstance(item, str):
            name, _, direction = item.partition(" ")
            c = F.col(name)
            out.append(c.desc_nulls_last() if direction.strip().lower() == "desc" else c.asc_nulls_last())
        else:
            out.append(item)
    return out


class PageRequestError(ValueError):
    """Raised for a page below 1 or a size outside 1..MAX_PAGE_SIZE."""


def check_page_request(page, size) -> None:
    if not isinstance(page, int) or isinstance(page, bool) or page < 1:
        raise PageRequestError(f"page must be a whole number >= 1, got {page!r}")
    if not isinstance(size, int) or isinstance(size, bool) or not 1 <= size <= MAX_PAGE_SIZE:
        raise PageRequestError(f"size must be a whole number in 1..{MAX_PAGE_SIZE}, got {size!r}")


def filter_equal(df: DataFrame, **equals) -> DataFrame:
    """Optional equality filters given as column=value; a None value means no filter."""
    return filter_by(df, **equals)


def page(df: DataFrame, order: list, page_no: int = 1, size: int = 100) -> DataFrame:
    """Rows ``(page_no - 1) * size + 1`` to ``page_no * size`` of ``df`` in ``order``.

    Planned as a top-k with offset: each task keeps only its best
    ``page_no * size`` rows, so no full sort of the table runs.
    """
    check_page_request(page_no, size)
    return df.orderBy(*sort_columns(order)).offset((page_no - 1) * size).limit(size)


def browse(df: DataFrame, table: str, page_no: int = 1, size: int = 100, **equals) -> DataFrame:
    """A page of a served table in its standard order, after optional equality filters."""
    return page(filter_by(df, **equals), STANDARD_ORDERS[table], page_no, size)


def page_info(spark: SparkSession, df: DataFrame, page_no: int = 1, size: int = 100) -> DataFrame:
    """One row: total rows, page, size and page count (0 pages when empty)."""
    check_page_request(page_no, size)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    n_pages = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.ceil(F.col("total") / F.lit(size)))
    return total.select("total", F.lit(page_no).cast("int").alias("page"), F.lit(size).cast("int").alias("size"),
                        n_pages.cast("long").alias("n_pages"))


_LOAD_MART = """load AS (
SELECT line_code, station_id, station_name, hour, dow, day_name, avg(n_taps) AS n_avg,
       max(n_taps) AS n_max, min(n_taps) AS n_min, count(*) AS n_obs
FROM enriched GROUP BY line_code, station_id, station_name, hour, dow, day_name)"""

# DuckDB reference SQL of the first load-mart page (no line filter, 100 rows) and its metadata.
MART_PAGE_SQL = with_ctes(ENRICHED_SQL_CHAIN + [_LOAD_MART], """
SELECT * FROM load ORDER BY line_code, station_id, hour, dow LIMIT 100 OFFSET 0""")

MART_PAGE_INFO_SQL = with_ctes(ENRICHED_SQL_CHAIN + [_LOAD_MART], """
SELECT count(*) AS total, 1 AS page, 100 AS size,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE ceil(count(*) / 100) END AS BIGINT) AS n_pages FROM load""")
