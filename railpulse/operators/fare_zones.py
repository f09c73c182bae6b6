"""Taps by fare zone, each station counted in the zone that it had on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.stations import STATIONS_SQL_CTE
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.sqltext import with_ctes


def zone_periods(versions: DataFrame) -> DataFrame:
    """``station_id, fare_zone, valid_from, valid_to``: the days on which each station version is the latest one.

    A version counts from its own day on, as it is known before that day ends; of
    several on a day the last one counts.  The latest period has no end.
    """
    per_day = (versions.groupBy("station_id", F.to_date("updated_at").alias("valid_from"))
               .agg(F.max_by(F.struct("fare_zone"), "updated_at").alias("v")))
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return per_day.select("station_id", "v.fare_zone", "valid_from", F.date_sub(following, 1).alias("valid_to"))


def zone_load(taps: DataFrame, versions: DataFrame) -> DataFrame:
    """Taps and stations per day and fare zone; stations without a zone, or not yet known, share the null zone."""
    daily = taps.groupBy("travel_date", "station_id").agg(F.sum("n_taps").alias("n")).alias("t")
    valid = (F.col("t.station_id") == F.col("z.station_id")) & (F.col("travel_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("travel_date") <= F.col("valid_to")))
    return (daily.join(zone_periods(versions).alias("z"), valid, "left").groupBy("travel_date", "fare_zone")
            .agg(F.sum("n").alias("n_total"), F.count("*").alias("n_stations")))


# DuckDB reference SQL of the load per zone.
FARE_ZONE_LOAD_SQL = with_ctes([CURRENT_TAPS_SQL_CTE, STATIONS_SQL_CTE], """
SELECT travel_date, fare_zone, CAST(sum(n_taps) AS BIGINT) AS n_total, count(DISTINCT station_id) AS n_stations FROM (
  SELECT t.travel_date, t.station_id, t.n_taps,
         (SELECT v.fare_zone FROM registry_versions v
          WHERE v.station_id = t.station_id AND v.updated_at < CAST(t.travel_date + INTERVAL 1 DAY AS TIMESTAMP)
          ORDER BY v.updated_at DESC LIMIT 1) AS fare_zone
  FROM current_taps t)
GROUP BY travel_date, fare_zone""")
