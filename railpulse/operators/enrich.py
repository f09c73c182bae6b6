"""The enriched tap table: current taps with stations, lines, punctuality, calendar and window measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import day_name, day_of_week, is_vacation
from railpulse.operators.joins import fit_broadcast
from railpulse.operators.punctuality import DAILY_PUNCTUALITY_SQL_CTE
from railpulse.operators.stations import STATIONS_SQL_CTE
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.operators.windows import change_pct, value_ranks
from railpulse.sqltext import with_ctes

ENRICHED_COLUMNS = ["travel_date", "hour", "line_code", "station_id", "n_taps", "station_name", "town",
                    "fare_zone", "line_letter", "on_time_pct", "n_delays", "delay_min", "dow", "day_name",
                    "is_vacation", "load_rank", "n_prev", "change_pct", "seq"]


def add_series_measures(taps: DataFrame, prev_rows: int = 7, partitions: int | None = None) -> DataFrame:
    """``n_prev`` (the count ``prev_rows`` rows earlier per station and hour, by date then line),
    ``change_pct`` and ``seq`` (row number per line and station by date and hour).

    Both windows are partitioned by keys that include ``station_id``, so one
    hash shuffle on the station serves both; each series is bounded by the
    covered span (dates x lines x hours), never by the network's size.
    ``partitions`` fixes their number, so that a table bucketed on the station
    into as many buckets gets one file for each.
    """
    by_station = taps.repartition(partitions, "station_id") if partitions else taps.repartition("station_id")
    w_prev = Window.partitionBy("station_id", "hour").orderBy("travel_date", "line_code")
    # Station first, as the rows of a station lie together by then and the second sort is short.
    w_seq = Window.partitionBy("station_id", "line_code").orderBy("travel_date", "hour")
    out = (by_station.withColumn("n_prev", F.lag("n_taps", prev_rows).over(w_prev))
           .withColumn("seq", F.row_number().over(w_seq)))
    return out.withColumn("change_pct", change_pct("n_taps", "n_prev"))


def enrich(taps: DataFrame, stations: DataFrame, lines: DataFrame, punctuality: DataFrame,
           series: bool = True, partitions: int | None = None) -> DataFrame:
    """Build the enriched table from current taps and the three dimensions.

    ``stations`` is the current-station dimension, ``lines`` the line
    directory and ``punctuality`` the latest daily publication per date and
    line letter.  The shuffle by station also serves the station join and is the
    last one.  Lines and punctuality are attached after it, so that it and the
    sorts of the series carry narrow rows; only where they are too large to
    broadcast, and need shuffles of their own, do they come before.
    Without ``series`` the columns ``n_prev``, ``change_pct`` and ``seq`` are left
    out, and with them that shuffle.
    """
    narrow = taps.select("travel_date", "hour", "line_code", "station_id", "n_taps")
    # The rank table reads the same deduplicated rows as the series windows, so the
    # deduplication's shuffle output serves both branches.
    ranks = value_ranks(narrow, ["line_code", "hour"], "n_taps", "load_rank")
    # Each count is there once, so it is hashed and the taps need no sort.
    ranked = narrow.join(ranks.hint("shuffle_hash"), ["line_code", "hour", "n_taps"], "left")

    st = stations.select("station_id", "station_name", "town", "fare_zone")
    ln = lines.select("line_code", "line_letter")
    pu = punctuality.select(F.col("service_date").alias("travel_date"), "line_letter", "on_time_pct",
                            "n_delays", "delay_min")
    small = fit_broadcast([st, ln, pu])
    st, ln, pu = (F.broadcast(df) if fits else df for df, fits in zip([st, ln, pu], small))

    def with_days(rows: DataFrame) -> DataFrame:
        return rows.join(ln, "line_code", "left").join(pu, ["travel_date", "line_letter"], "left")

    days_last = all(small[1:])
    joined = ranked if days_last else with_days(ranked)
    if series:
        joined = add_series_measures(joined, partitions=partitions)
    joined = (with_days(joined) if days_last else joined).join(st, "station_id", "left")
    dow = day_of_week("travel_date")
    return joined.select(
        "travel_date", "hour", "line_code", "station_id", "n_taps", "station_name", "town", "fare_zone",
        "line_letter", "on_time_pct", "n_delays", "delay_min",
        dow.alias("dow"), day_name(dow).alias("day_name"), is_vacation("travel_date").alias("is_vacation"),
        "load_rank", *(["n_prev", "change_pct", "seq"] if series else []),
    )


ENRICHED_SQL_CTE = """
series AS (
  SELECT *,
         lag(n_taps, 7) OVER (PARTITION BY station_id, hour ORDER BY travel_date, line_code) AS n_prev,
         row_number() OVER (PARTITION BY line_code, station_id ORDER BY travel_date, hour) AS seq,
         rank() OVER (PARTITION BY line_code, hour ORDER BY n_taps DESC) AS load_rank
  FROM current_taps
), enriched AS (
  SELECT s.travel_date, s.hour, s.line_code, s.station_id, s.n_taps,
         st.station_name, st.town, st.fare_zone, l.line_letter,
         p.on_time_pct, p.n_delays, p.delay_min,
         CAST(dayofweek(s.travel_date) + 1 AS INTEGER) AS dow,
         ['Dimanche','Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi'][dayofweek(s.travel_date) + 1] AS day_name,
         CASE WHEN month(s.travel_date) IN (2, 4, 7, 8)
                OR (month(s.travel_date) = 12 AND day(s.travel_date) >= 20) THEN 1 ELSE 0 END AS is_vacation,
         CAST(s.load_rank AS INTEGER) AS load_rank, s.n_prev,
         CASE WHEN s.n_prev IS NOT NULL AND s.n_prev <> 0
              THEN (s.n_taps - s.n_prev) / s.n_prev * 100.0 ELSE 0.0 END AS change_pct,
         CAST(s.seq AS INTEGER) AS seq
  FROM series s
  LEFT JOIN current_stations st ON s.station_id = st.station_id
  LEFT JOIN line_directory l ON s.line_code = l.line_code
  LEFT JOIN daily_punctuality p ON p.service_date = s.travel_date AND p.line_letter = l.line_letter
)"""

# DuckDB reference SQL: the CTE chain ending in ``enriched``, and the enriched rows themselves.
ENRICHED_SQL_CHAIN = [CURRENT_TAPS_SQL_CTE, STATIONS_SQL_CTE, DAILY_PUNCTUALITY_SQL_CTE, ENRICHED_SQL_CTE]
ENRICHED_SQL = with_ctes(ENRICHED_SQL_CHAIN, "SELECT * FROM enriched")
