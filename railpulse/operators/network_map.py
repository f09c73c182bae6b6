"""Taps against the network map: which lines serve a station, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parse import trimmed
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.sqltext import with_ctes

PAIR = ["line_code", "station_id"]


def service_periods(network: DataFrame) -> DataFrame:
    """One row per (line, station) with its distinct periods of service; one without an end lasts for ever."""
    period = F.struct(F.col("served_from").alias("first"), F.coalesce("served_to", F.make_date(F.lit(9999), F.lit(12), F.lit(31))).alias("last"))
    return (network.select(trimmed("line_code").alias("line_code"), "station_id", period.alias("period"))
            .dropna(subset=PAIR).groupBy(*PAIR).agg(F.collect_set("period").alias("periods")))


def check_map(taps: DataFrame, network: DataFrame) -> DataFrame:
    """``off_map``: taps on days when the line doesn't serve the station; ``no_taps``: mapped pairs without taps.

    Taps are counted per pair and day first.  A pair's periods come as one array,
    so repeated or overlapping ones can't multiply rows.
    """
    days = taps.groupBy(*PAIR, "travel_date").agg(F.count("*").alias("n"))
    periods = service_periods(network)
    served = F.exists("periods", lambda p: F.col("travel_date").between(p["first"], p["last"]))
    off_map = (days.join(periods, PAIR, "left").where(~F.coalesce(served, F.lit(False))).groupBy(*PAIR)
               .agg(F.sum("n").alias("n_rows"), F.min("travel_date").alias("first_date"), F.max("travel_date").alias("last_date"))
               .select(F.lit("off_map").alias("finding"), *PAIR, "n_rows", "first_date", "last_date"))
    none = F.lit(None).cast("date")
    no_taps = (periods.join(days.select(*PAIR), PAIR, "left_anti")
               .select(F.lit("no_taps").alias("finding"), *PAIR, F.lit(0).cast("bigint").alias("n_rows"), none.alias("first_date"), none.alias("last_date")))
    return off_map.union(no_taps)


# DuckDB reference SQL of the findings.
CHECK_NETWORK_MAP_SQL = with_ctes([CURRENT_TAPS_SQL_CTE], """
SELECT 'off_map' AS finding, line_code, station_id, count(*) AS n_rows, min(travel_date) AS first_date, max(travel_date) AS last_date
FROM current_taps t
WHERE NOT EXISTS (SELECT 1 FROM line_stations m WHERE trim(m.line_code) = t.line_code AND m.station_id = t.station_id
                  AND t.travel_date >= m.served_from AND (m.served_to IS NULL OR t.travel_date <= m.served_to))
GROUP BY line_code, station_id
UNION ALL
SELECT DISTINCT 'no_taps', trim(m.line_code), m.station_id, 0, CAST(NULL AS DATE), CAST(NULL AS DATE) FROM line_stations m
WHERE NOT EXISTS (SELECT 1 FROM current_taps t WHERE trim(m.line_code) = t.line_code AND m.station_id = t.station_id)""")
