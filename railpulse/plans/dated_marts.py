"""The four marts of the dated model, built from the enriched tap table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import is_holiday
from railpulse.functions.labels import SATURATION_TAPS, is_saturated
from railpulse.operators.enrich import ENRICHED_SQL_CHAIN
from railpulse.sqltext import with_ctes


LOAD_KEYS = ["line_code", "station_id", "station_name", "hour", "dow", "day_name"]


def load_mart(enriched: DataFrame, keys: list[str] = LOAD_KEYS, measure: str = "n_taps",
              prefix: str = "n") -> DataFrame:
    """Mean, max, min and count of the measure by line, station, hour and weekday.

    ``keys`` and ``measure`` make the same mart over other grains, e.g. the
    profile share by line, station and slot (``measure='pct', prefix='pct'``).
    """
    m = F.col(measure)
    return enriched.groupBy(*keys).agg(
        F.avg(m).alias(f"{prefix}_avg"), F.max(m).alias(f"{prefix}_max"),
        F.min(m).alias(f"{prefix}_min"), F.count(F.lit(1)).alias(f"{prefix}_obs"))


def punctuality_mart(enriched: DataFrame) -> DataFrame:
    """Daily punctuality per line that carried taps, ranked from the least punctual line of the day.

    The enriched rows are first reduced to one row per (date, line), so a
    day's delays are counted once however many tap rows the line had.  The
    daily rank then runs on that small table.  Tap rows are grouped by the letter
    too, as Spark sorts all rows to take the maximum of a text; the few rows
    left give the largest letter.
    """
    figures = ["on_time_pct", "n_delays", "delay_min"]
    per_letter = (enriched.where(F.col("on_time_pct").isNotNull()).groupBy("travel_date", "line_code", "line_letter")
                  .agg(*[F.max(c).alias(c) for c in figures]))
    per_day = per_letter.groupBy("travel_date", "line_code").agg(*[F.max(c).alias(c) for c in ["line_letter", *figures]])
    w = Window.partitionBy("travel_date").orderBy(F.asc("on_time_pct"))
    return per_day.withColumn("punct_rank", F.rank().over(w))


def trend_mart(enriched: DataFrame) -> DataFrame:
    """Daily taps and mean week-over-week change per station and line."""
    keys = ["travel_date", "dow", "day_name", "is_vacation", "line_code", "station_id"]
    return enriched.groupBy(*keys).agg(F.sum("n_taps").alias("n_day"), F.avg("change_pct").alias("change_avg"))


def feature_mart(enriched: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """One saturation-feature row per enriched row, labelled saturated above ``threshold`` taps."""
    return enriched.select(
        "travel_date", "hour", "line_code", "station_id", "station_name", "n_taps", "on_time_pct",
        "dow", "day_name", "is_vacation", is_holiday("travel_date").alias("is_holiday"), "load_rank",
        is_saturated("n_taps", threshold).alias("is_saturated"))


def all_marts(enriched: DataFrame) -> dict[str, DataFrame]:
    """The four marts by name."""
    return {"load_mart": load_mart(enriched), "punctuality_mart": punctuality_mart(enriched),
            "trend_mart": trend_mart(enriched), "feature_mart": feature_mart(enriched)}


_LOAD_MART_BODY = """
SELECT line_code, station_id, station_name, hour, dow, day_name, avg(n_taps) AS n_avg,
       max(n_taps) AS n_max, min(n_taps) AS n_min, count(*) AS n_obs
FROM enriched GROUP BY line_code, station_id, station_name, hour, dow, day_name"""

_PUNCTUALITY_MART_BODY = """
SELECT travel_date, line_code, line_letter, on_time_pct, n_delays, delay_min,
       CAST(rank() OVER (PARTITION BY travel_date ORDER BY on_time_pct ASC) AS INTEGER) AS punct_rank
FROM (SELECT DISTINCT travel_date, line_code, line_letter, on_time_pct, n_delays, delay_min
      FROM enriched WHERE on_time_pct IS NOT NULL)"""

_TREND_MART_BODY = """
SELECT travel_date, dow, day_name, is_vacation, line_code, station_id,
       CAST(sum(n_taps) AS BIGINT) AS n_day, avg(change_pct) AS change_avg
FROM enriched GROUP BY travel_date, dow, day_name, is_vacation, line_code, station_id"""

_FEATURE_MART_BODY = """
SELECT travel_date, hour, line_code, station_id, station_name, n_taps, on_time_pct, dow, day_name,
       is_vacation, CASE WHEN dayofyear(travel_date) IN (1, 365) THEN 1 ELSE 0 END AS is_holiday,
       load_rank, CASE WHEN n_taps > 5000 THEN 1 ELSE 0 END AS is_saturated
FROM enriched"""

# DuckDB reference SQL of the four marts over the source tables.
LOAD_MART_SQL = with_ctes(ENRICHED_SQL_CHAIN, _LOAD_MART_BODY)
PUNCTUALITY_MART_SQL = with_ctes(ENRICHED_SQL_CHAIN, _PUNCTUALITY_MART_BODY)
TREND_MART_SQL = with_ctes(ENRICHED_SQL_CHAIN, _TREND_MART_BODY)
FEATURE_MART_SQL = with_ctes(ENRICHED_SQL_CHAIN, _FEATURE_MART_BODY)

# DuckDB reference SQL of the first 100-row page of each mart in its standard order.
PUNCTUALITY_MART_PAGE_SQL = with_ctes(ENRICHED_SQL_CHAIN, f"""
SELECT * FROM ({_PUNCTUALITY_MART_BODY}) ORDER BY travel_date DESC, punct_rank, line_code LIMIT 100""")
TREND_MART_PAGE_SQL = with_ctes(ENRICHED_SQL_CHAIN, f"""
SELECT * FROM ({_TREND_MART_BODY}) ORDER BY travel_date DESC, line_code, station_id LIMIT 100""")
FEATURE_MART_PAGE_SQL = with_ctes(ENRICHED_SQL_CHAIN, f"""
SELECT * FROM ({_FEATURE_MART_BODY})
ORDER BY travel_date DESC, hour DESC, is_saturated DESC, line_code, station_id LIMIT 100""")
