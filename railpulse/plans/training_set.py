"""Features known at each hour, with the next hour's saturation as label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import day_of_week, hour_index, is_vacation
from railpulse.functions.labels import SATURATION_TAPS, is_saturated
from railpulse.functions.parse import upper_trimmed
from railpulse.operators.joins import bounded_broadcasts
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.sqltext import with_ctes

WEEK_HOURS = 7 * 24


def published_rates(hours: DataFrame, lines: DataFrame, publications: DataFrame) -> DataFrame:
    """The newest rate known at the end of each hour: ``hours`` (line_code, travel_date, hour) with ``on_time_pct``.

    Of a line's publications out by then, the one for the latest service date
    counts, then the latest published; a rate outside 0-100 counts as null.
    Publications and hours are put on one time line per line letter, on which a
    running maximum carries what is known forward, so that no hour meets more
    than its own place in the line.  The hours are those of the calendar, however
    many stations there are.
    """
    letters = lines.select("line_code", upper_trimmed("line_letter").alias("letter"))
    asked = (hours.join(letters, "line_code").select("letter", hour_index("travel_date", "hour").alias("at"), F.lit(None).alias("known")).distinct())
    # A publication is first known in the hour whose end isn't before it.
    at = F.ceil(F.unix_micros("published_at") / F.lit(3_600_000_000)) - 1
    rate = F.when(F.col("on_time_pct").between(0, 100), F.col("on_time_pct"))
    news = (publications.select(upper_trimmed("line_letter").alias("letter"), at.alias("at"), F.struct("service_date", "published_at", rate.alias("rate")).alias("known"))
            .groupBy("letter", "at").agg(F.max("known").alias("known")))
    so_far = Window.partitionBy("letter").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    line = news.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    known = line.withColumn("known", F.max("known").over(so_far)).where("asked").select("letter", "at", F.col("known.rate").alias("on_time_pct"))
    return letters.join(known, "letter").select("line_code", "at", "on_time_pct")


def next_hour_training_set(taps: DataFrame, lines: DataFrame, publications: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """One row per current tap row: what was known when its hour ended, and whether the next hour is saturated.

    Later taps and later publications change only ``next_saturated``, which is
    null where the next hour has no row (yet): those are the rows to score.
    """
    # The counts an hour earlier, an hour later and a week before that later hour come from one sorted series.
    series = Window.partitionBy("station_id", "line_code").orderBy(hour_index("travel_date", "hour"))
    at = lambda offset: F.max("n_taps").over(series.rangeBetween(offset, offset))
    rows = (taps.select("travel_date", "hour", "line_code", "station_id", "n_taps", at(-1).alias("n_prev_hour"),
                        at(1 - WEEK_HOURS).alias("n_week_before"), at(1).alias("n_next"))
            .withColumn("at", hour_index("travel_date", "hour")))
    rates, = bounded_broadcasts([published_rates(taps.select("line_code", "travel_date", "hour").distinct(), lines, publications)])
    return rows.join(rates, ["line_code", "at"], "left").select(
        "travel_date", "hour", "line_code", "station_id", "n_taps", day_of_week("travel_date").alias("dow"),
        is_vacation("travel_date").alias("is_vacation"), "n_prev_hour", "n_week_before", "on_time_pct",
        F.when(F.col("n_next").isNotNull(), is_saturated("n_next", threshold)).cast("int").alias("next_saturated"))


# DuckDB reference SQL of the training set.
NEXT_HOUR_TRAINING_SET_SQL = with_ctes([CURRENT_TAPS_SQL_CTE], """
, taps AS (SELECT *, CAST(travel_date AS TIMESTAMP) + to_hours(hour) AS t FROM current_taps),
hours AS (SELECT DISTINCT line_code, t FROM taps),
rates AS (
  SELECT h.line_code, h.t, (SELECT CASE WHEN p.on_time_pct BETWEEN 0 AND 100 THEN p.on_time_pct END
    FROM punctuality_daily p WHERE upper(trim(p.line_letter)) = upper(trim(l.line_letter))
     AND CAST(p.published_at AS TIMESTAMP) <= h.t + INTERVAL 1 HOUR
    ORDER BY p.service_date DESC, p.published_at DESC,
             CASE WHEN p.on_time_pct BETWEEN 0 AND 100 THEN p.on_time_pct END DESC NULLS LAST LIMIT 1) AS on_time_pct
  FROM hours h JOIN line_directory l ON l.line_code = h.line_code)
SELECT c.travel_date, c.hour, c.line_code, c.station_id, c.n_taps, CAST(dayofweek(c.travel_date) + 1 AS INTEGER) AS dow,
       CASE WHEN month(c.travel_date) IN (2, 4, 7, 8) OR (month(c.travel_date) = 12 AND day(c.travel_date) >= 20) THEN 1 ELSE 0 END AS is_vacation,
       p.n_taps AS n_prev_hour, w.n_taps AS n_week_before, r.on_time_pct,
       CASE WHEN n.n_taps IS NOT NULL THEN CASE WHEN n.n_taps > 5000 THEN 1 ELSE 0 END END AS next_saturated
FROM taps c
LEFT JOIN taps p ON p.station_id = c.station_id AND p.line_code = c.line_code AND p.t = c.t - INTERVAL 1 HOUR
LEFT JOIN taps n ON n.station_id = c.station_id AND n.line_code = c.line_code AND n.t = c.t + INTERVAL 1 HOUR
LEFT JOIN taps w ON w.station_id = c.station_id AND w.line_code = c.line_code AND w.t = c.t + INTERVAL 1 HOUR - INTERVAL 7 DAY
LEFT JOIN rates r ON r.line_code = c.line_code AND r.t = c.t""").replace(")\n, taps AS", "), taps AS")
