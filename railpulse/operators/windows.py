"""Window measures over tap series.

Every series window is partitioned by station (and line or hour): a series
holds at most one row per hour of the covered span, so window partitions stay
bounded however much the network grows.  Ranks over coarse groups (line and
hour) are computed on the distinct values instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import hour_index
from railpulse.functions.labels import SATURATION_TAPS, is_saturated, trend_class
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.sqltext import with_ctes


def value_ranks(df: DataFrame, by: list[str], value: str, name: str, descending: bool = True,
                dense: bool = False) -> DataFrame:
    """One row per distinct (``by``, ``value``) with the value's ``rank()`` (or ``dense_rank()``).

    The rows are reduced to distinct values with their multiplicity (a partial
    aggregate, so little crosses the shuffle), and the rank is a running sum of
    multiplicities over those distinct values.  A window over the rows of a
    coarse group such as (line, hour) would send the whole group, possibly a
    large share of the table, through a single task.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_mult"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    if dense:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(order))
    else:
        before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rank = F.coalesce(F.sum("_mult").over(before), F.lit(0)) + 1
    return counts.select(*by, value, rank.cast("int").alias(name))


def rank_by_value(df: DataFrame, by: list[str], value: str, name: str, descending: bool = True,
                  dense: bool = False) -> DataFrame:
    """Add the rank of ``value`` within ``by`` by joining back the distinct-value ranks.

    Rows with a null ``value`` get a null rank (a null key never matches).
    """
    return df.join(value_ranks(df, by, value, name, descending, dense), [*by, value], "left")


def change_pct(n, prev):
    """(n - prev) / prev * 100, or 0 when prev is null or 0."""
    n, prev = F.col(n), F.col(prev)
    return F.when(prev.isNotNull() & (prev != 0), (n - prev) / prev * 100).otherwise(F.lit(0.0))


def shift(df: DataFrame, partition: list[str], order: list[str], value: str, offset: int, name: str) -> DataFrame:
    """``value`` ``offset`` rows later (positive) or earlier (negative) in the series; null past the ends."""
    w = Window.partitionBy(*partition).orderBy(*order)
    moved = F.lead(value, offset).over(w) if offset >= 0 else F.lag(value, -offset).over(w)
    return df.withColumn(name, moved)


def week_over_week(taps: DataFrame) -> DataFrame:
    """Each count against the same station, line and hour exactly seven days earlier."""
    w = (Window.partitionBy("station_id", "line_code", "hour")
         .orderBy(F.unix_date("travel_date")).rangeBetween(-7, -7))
    prev = F.max("n_taps").over(w)
    out = taps.select("travel_date", "hour", "line_code", "station_id", "n_taps", prev.alias("n_prev_week"))
    out = out.withColumn("change_pct", change_pct("n_taps", "n_prev_week"))
    return out.withColumn("trend_class", trend_class("change_pct"))


def moving_average(taps: DataFrame, hours: int = 3) -> DataFrame:
    """Trailing mean over the last ``hours`` hours of a station and line; absent hours are not counted."""
    w = (Window.partitionBy("station_id", "line_code")
         .orderBy(hour_index("travel_date", "hour")).rangeBetween(-(hours - 1), 0))
    return taps.select("travel_date", "hour", "line_code", "station_id", "n_taps",
                       F.avg("n_taps").over(w).alias(f"n_avg_{hours}h"))


def next_saturated(threshold: int = SATURATION_TAPS) -> Column:
    """Saturation in the following hour of the same station and line (null when absent)."""
    w = (Window.partitionBy("station_id", "line_code")
         .orderBy(hour_index("travel_date", "hour")).rangeBetween(1, 1))
    nxt = F.max("n_taps").over(w)
    return F.when(nxt.isNotNull(), is_saturated(nxt, threshold)).cast("int")


def next_hour_label(taps: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """Saturation now and in the following hour of the same station and line (null when absent)."""
    return taps.select("travel_date", "hour", "line_code", "station_id", "n_taps",
                       is_saturated("n_taps", threshold).alias("is_saturated"),
                       next_saturated(threshold).alias("next_saturated"))


def neighbour_values(taps: DataFrame) -> DataFrame:
    """Previous, next and thirtieth-next counts of each station and line series (rows, not hours)."""
    w = Window.partitionBy("station_id", "line_code").orderBy("travel_date", "hour")
    return taps.select("travel_date", "hour", "line_code", "station_id", "n_taps",
                       F.lag("n_taps", 1).over(w).alias("n_prev_row"),
                       F.lead("n_taps", 1).over(w).alias("n_next_row"),
                       F.lead("n_taps", 30).over(w).alias("n_next_30"))


def hour_gaps(taps: DataFrame) -> DataFrame:
    """Consecutive rows of a station and line series more than one hour apart."""
    idx = hour_index("travel_date", "hour")
    w = Window.partitionBy("station_id", "line_code").orderBy("_idx")
    s = (taps.select("station_id", "line_code", "travel_date", "hour", idx.alias("_idx"))
         .withColumn("_prev_idx", F.lag("_idx").over(w))
         .withColumn("before_date", F.lag("travel_date").over(w))
         .withColumn("before_hour", F.lag("hour").over(w)))
    return (s.where(F.col("_idx") - F.col("_prev_idx") > 1)
            .select("station_id", "line_code", "before_date", "before_hour",
                    F.col("travel_date").alias("after_date"), F.col("hour").alias("after_hour"),
                    (F.col("_idx") - F.col("_prev_idx") - 1).cast("long").alias("missing_hours")))


def saturation_episodes(taps: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """Runs of consecutive saturated hours of each station and line.

    Saturated rows are numbered along their series; within a run the hour
    index minus that number is constant, so each run becomes one group of a
    plain aggregate (gaps and islands).  A missing hour ends a run.
    """
    idx = hour_index("travel_date", "hour")
    hot = taps.where(F.col("n_taps") > threshold).withColumn("_idx", idx)
    w = Window.partitionBy("station_id", "line_code").orderBy("_idx")
    runs = hot.withColumn("_run", F.col("_idx") - F.row_number().over(w))
    first = F.struct("_idx", "travel_date", "hour")
    return (runs.groupBy("station_id", "line_code", "_run")
            .agg(F.min(first).alias("_start"), F.max(first).alias("_end"),
                 F.count(F.lit(1)).alias("n_hours"), F.max("n_taps").alias("n_peak"))
            .select("station_id", "line_code",
                    F.col("_start.travel_date").alias("start_date"), F.col("_start.hour").alias("start_hour"),
                    F.col("_end.travel_date").alias("end_date"), F.col("_end.hour").alias("end_hour"),
                    "n_hours", "n_peak"))


def first_per_group(df: DataFrame, partition: list[str], order: list, k: int, name: str,
                    ties: bool = False) -> DataFrame:
    """Rows numbered 1..k within each group (``rank`` keeps ties when ``ties``).

    The filter right after the ranking lets Spark plan a per-partition group
    limit before the shuffle, so only k rows per group per task move.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)


# ---- DuckDB reference SQL over the current taps --------------------------------------------------

_TAPS = [CURRENT_TAPS_SQL_CTE]
_HOUR_INDEX = "(datediff('day', DATE '1970-01-01', travel_date) * 24 + hour)"
_WOW_BODY = """
SELECT c.travel_date, c.hour, c.line_code, c.station_id, c.n_taps, p.n_taps AS n_prev_week,
       CASE WHEN p.n_taps IS NOT NULL AND p.n_taps <> 0 THEN (c.n_taps - p.n_taps) / p.n_taps * 100
            ELSE 0.0 END AS change_pct
FROM current_taps c LEFT JOIN current_taps p
  ON p.station_id = c.station_id AND p.line_code = c.line_code AND p.hour = c.hour
 AND p.travel_date = c.travel_date - INTERVAL 7 DAY"""

WEEK_OVER_WEEK_CHANGE_SQL = with_ctes(_TAPS, f"""
SELECT *, CASE WHEN change_pct < -10 THEN 'sharp drop' WHEN change_pct < 0 THEN 'slight drop'
               WHEN change_pct = 0 THEN 'stable' ELSE 'rise' END AS trend_class
FROM ({_WOW_BODY})""")

VARIATION_ALERTS_SQL = with_ctes(_TAPS, f"""
SELECT *, CASE WHEN change_pct > 20 THEN 'event' ELSE 'disruption' END AS alert
FROM ({_WOW_BODY}) WHERE change_pct > 20 OR change_pct < -20""")

MOVING_AVERAGE_3H_SQL = with_ctes(_TAPS, f"""
SELECT c.travel_date, c.hour, c.line_code, c.station_id, c.n_taps, avg(p.n_taps) AS n_avg_3h
FROM (SELECT *, {_HOUR_INDEX} AS hidx FROM current_taps) c
JOIN (SELECT *, {_HOUR_INDEX} AS hidx FROM current_taps) p
  ON p.station_id = c.station_id AND p.line_code = c.line_code AND p.hidx BETWEEN c.hidx - 2 AND c.hidx
GROUP BY ALL""")

NEXT_HOUR_SATURATION_SQL = with_ctes(_TAPS, f"""
SELECT c.travel_date, c.hour, c.line_code, c.station_id, c.n_taps,
       CASE WHEN c.n_taps > 5000 THEN 1 ELSE 0 END AS is_saturated,
       CASE WHEN n.n_taps IS NULL THEN NULL WHEN n.n_taps > 5000 THEN 1 ELSE 0 END AS next_saturated
FROM (SELECT *, {_HOUR_INDEX} AS hidx FROM current_taps) c
LEFT JOIN (SELECT *, {_HOUR_INDEX} AS hidx FROM current_taps) n
  ON n.station_id = c.station_id AND n.line_code = c.line_code AND n.hidx = c.hidx + 1""")

NEIGHBOUR_VALUES_SQL = with_ctes(_TAPS, """
SELECT travel_date, hour, line_code, station_id, n_taps,
       lag(n_taps, 1) OVER w AS n_prev_row, lead(n_taps, 1) OVER w AS n_next_row,
       lead(n_taps, 30) OVER w AS n_next_30
FROM current_taps WINDOW w AS (PARTITION BY station_id, line_code ORDER BY travel_date, hour)""")

HOUR_GAPS_SQL = with_ctes(_TAPS, f"""
SELECT station_id, line_code, before_date, before_hour, travel_date AS after_date, hour AS after_hour,
       hidx - prev_idx - 1 AS missing_hours
FROM (SELECT station_id, line_code, travel_date, hour, {_HOUR_INDEX} AS hidx,
             lag({_HOUR_INDEX}) OVER w AS prev_idx, lag(travel_date) OVER w AS before_date,
             lag(hour) OVER w AS before_hour
      FROM current_taps WINDOW w AS (PARTITION BY station_id, line_code ORDER BY travel_date, hour))
WHERE hidx - prev_idx > 1""")

FIRST_OBSERVATIONS_PER_STATION_SQL = with_ctes(_TAPS, """
SELECT station_id, obs_no, travel_date, hour, line_code, n_taps FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY travel_date, hour, line_code) AS INTEGER)
           AS obs_no FROM current_taps) WHERE obs_no <= 10""")

SATURATION_EPISODES_SQL = with_ctes(_TAPS, f"""
SELECT station_id, line_code,
       arg_min(travel_date, hidx) AS start_date, arg_min(hour, hidx) AS start_hour,
       arg_max(travel_date, hidx) AS end_date, arg_max(hour, hidx) AS end_hour,
       count(*) AS n_hours, max(n_taps) AS n_peak
FROM (SELECT *, hidx - row_number() OVER (PARTITION BY station_id, line_code ORDER BY hidx) AS run
      FROM (SELECT *, {_HOUR_INDEX} AS hidx FROM current_taps WHERE n_taps > 5000))
GROUP BY station_id, line_code, run""")
