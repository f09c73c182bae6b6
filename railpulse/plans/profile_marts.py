"""The profile-model marts: slot shares by line, station, slot and day type, and monthly punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.labels import is_saturated, share_to_count
from railpulse.operators.joins import bounded_broadcast
from railpulse.operators.profile import CLEAN_PROFILE_SQL_CTE, CONFORM_PROFILE_SQL_CTE
from railpulse.operators.punctuality import MONTHLY_PUNCTUALITY_SQL_CTE
from railpulse.operators.windows import rank_by_value
from railpulse.sqltext import with_ctes


def comparable(mean: str):
    """A mean for ordering: equal means differ in their last digits when rows are added up in another order."""
    return F.round(mean, 9)


def ranked_load_mart(profile: DataFrame) -> DataFrame:
    """Mean share by line, station, slot and day type, numbered within the line from the highest mean.

    The numbering is the rank of the mean among the line's distinct means plus
    the place among equal means, so no task sorts all rows of a line.
    """
    keys = ["line_code", "station_id", "station_name", "slot", "day_type"]
    agg = profile.groupBy(*keys).agg(F.avg("pct").alias("pct_avg"))
    agg = agg.withColumn("_mean", comparable("pct_avg"))
    among_equals = F.row_number().over(
        Window.partitionBy("line_code", "_mean").orderBy("station_id", "slot", "day_type", "station_name"))
    ranked = rank_by_value(agg, ["line_code"], "_mean", "_rank")
    return ranked.select(*keys, "pct_avg", (F.col("_rank") + among_equals - 1).alias("row_in_line"))


def monthly_punctuality_mart(monthly: DataFrame, keys: list[str] = ("month", "line_letter", "line_name"),
                             ranked: bool = True) -> DataFrame:
    """Mean rate by month, line and line name, numbered from the worst over the whole table.

    The numbering is global, so it runs in one partition; it is applied to
    the month x line aggregate only, whose size is bounded by the calendar and
    the line count, never to raw rows.
    """
    agg = monthly.groupBy(*keys).agg(F.avg("on_time_pct").alias("on_time_avg"))
    if not ranked:
        return agg
    w = Window.orderBy(comparable("on_time_avg").asc(), *[F.asc_nulls_last(k) for k in keys])
    return agg.withColumn("worst_order", F.row_number().over(w))


def station_totals(profile: DataFrame, measure: str = "pct") -> DataFrame:
    """Total of the measure (the share, or the pseudo-count ``n``), row count and day-type count
    per line and station."""
    return profile.groupBy("line_code", "station_id").agg(
        F.sum(measure).alias(f"{measure}_sum"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("day_type").alias("n_day_types"))


def line_mean_punctuality(monthly: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line code's mean monthly rate over all months of its letter (aggregated before any join)."""
    per_letter = monthly.groupBy("line_letter").agg(F.avg("on_time_pct").alias("line_on_time"))
    return lines.select("line_code", "line_letter").join(per_letter, "line_letter", "inner") \
        .select("line_code", "line_on_time")


def profile_feature_mart(profile: DataFrame, monthly: DataFrame, lines: DataFrame,
                         threshold: float = 5.0) -> DataFrame:
    """Distinct profile rows with their line's mean monthly rate (0 when unknown), saturated above 5%."""
    means = line_mean_punctuality(monthly, lines)
    rows = profile.select("line_code", "station_id", "station_name", "slot", "day_type", "pct").distinct()
    joined = rows.join(bounded_broadcast(means), "line_code", "left")
    return joined.select("line_code", "station_id", "station_name", "slot", "day_type", "pct",
                         F.coalesce("line_on_time", F.lit(0.0)).alias("line_on_time"),
                         is_saturated("pct", threshold).alias("is_saturated"))


def top_load_mart(profile: DataFrame, limit: int = 10000) -> DataFrame:
    """The ``limit`` line, station and slot groups with the highest mean share over all day types."""
    keys = ["line_code", "station_id", "station_name", "slot"]
    agg = profile.groupBy(*keys).agg(F.avg("pct").alias("pct_avg"), F.count(F.lit(1)).alias("n_rows"))
    return agg.orderBy(comparable("pct_avg").desc(), *keys).limit(limit)


def slot_feature_mart(profile: DataFrame, threshold: float = 7.0, positive_only: bool = True,
                      inclusive: bool = False) -> DataFrame:
    """Rows labelled saturated above ``threshold`` percent (at it, when ``inclusive``).

    By default only rows with a positive share are kept; ``positive_only=False``
    labels every row.
    """
    rows = profile.where(F.col("pct") > 0) if positive_only else profile
    return rows.select(
        "line_code", "station_id", "station_name", "day_type", "slot", "pct",
        is_saturated("pct", threshold, inclusive).alias("is_saturated"))


def slot_load_mart(conformed: DataFrame, scale: int = 100) -> DataFrame:
    """Every conformed row with a pseudo-count and a dense rank of its share within its line."""
    with_n = conformed.withColumn("n", share_to_count("pct", scale))
    return rank_by_value(with_n, ["line_code"], "pct", "line_rank", descending=True, dense=True) \
        .select("line_code", "station_id", "station_name", "day_type", "slot", "pct", "n", "line_rank")


def ranked_punctuality(monthly: DataFrame) -> DataFrame:
    """Each monthly row with a dense rank of its rate within the month, least punctual first."""
    w = Window.partitionBy("month").orderBy(F.asc("on_time_pct"))
    return monthly.withColumn("month_rank", F.dense_rank().over(w)) \
        .select("month", "line_letter", "line_name", "on_time_pct", "month_rank")


def day_type_mart(slot_load: DataFrame) -> DataFrame:
    """Total pseudo-count, row count and distinct stations by day type and line."""
    return slot_load.groupBy("day_type", "line_code").agg(
        F.sum("n").alias("n_sum"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"))


_RANKED_LOAD_MART_BODY = """
SELECT *, CAST(row_number() OVER (PARTITION BY line_code ORDER BY round(pct_avg, 9) DESC, station_id, slot, day_type,
                                  station_name) AS INTEGER) AS row_in_line
FROM (SELECT line_code, station_id, station_name, slot, day_type, avg(pct) AS pct_avg
      FROM clean_profile GROUP BY ALL)"""

_MONTHLY_PUNCTUALITY_MART_BODY = """
SELECT *, CAST(row_number() OVER (ORDER BY on_time_avg ASC, month ASC, line_letter ASC,
                                  line_name ASC NULLS LAST) AS INTEGER) AS worst_order
FROM (SELECT month, line_letter, line_name, avg(on_time_pct) AS on_time_avg FROM monthly_punct GROUP BY ALL)"""

_STATION_TOTALS_BODY = """
SELECT line_code, station_id, sum(pct) AS pct_sum, count(*) AS n_rows, count(DISTINCT day_type) AS n_day_types
FROM clean_profile GROUP BY line_code, station_id"""

_PROFILE_FEATURE_MART_BODY = """
SELECT p.line_code, p.station_id, p.station_name, p.slot, p.day_type, p.pct,
       coalesce(m.line_on_time, 0.0) AS line_on_time, CASE WHEN p.pct > 5 THEN 1 ELSE 0 END AS is_saturated
FROM (SELECT DISTINCT line_code, station_id, station_name, slot, day_type, pct FROM clean_profile) p
LEFT JOIN (SELECT l.line_code, avg(m.on_time_pct) AS line_on_time
           FROM line_directory l JOIN monthly_punct m ON m.line_letter = l.line_letter
           GROUP BY l.line_code) m ON p.line_code = m.line_code"""

_TOP_LOAD_MART_BODY = """
SELECT line_code, station_id, station_name, slot, avg(pct) AS pct_avg, count(*) AS n_rows
FROM clean_profile GROUP BY ALL
ORDER BY round(pct_avg, 9) DESC, line_code, station_id, station_name, slot LIMIT 10000"""

_SLOT_FEATURE_MART_BODY = """
SELECT line_code, station_id, station_name, day_type, slot, pct,
       CASE WHEN pct > 7 THEN 1 ELSE 0 END AS is_saturated
FROM clean_profile WHERE pct > 0"""

_SLOT_LOAD_SQL_CTE = """
slot_load AS (
  SELECT line_code, station_id, station_name, day_type, slot, pct,
         CAST(round_even(pct * 100, 0) AS BIGINT) AS n,
         CAST(dense_rank() OVER (PARTITION BY line_code ORDER BY pct DESC) AS INTEGER) AS line_rank
  FROM conformed_profile
)"""

_SLOT_LOAD_MART_BODY = "SELECT * FROM slot_load"

_RANKED_PUNCTUALITY_BODY = """
SELECT month, line_letter, line_name, on_time_pct,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY on_time_pct ASC) AS INTEGER) AS month_rank
FROM monthly_punct"""

_DAY_TYPE_MART_BODY = """
SELECT day_type, line_code, CAST(sum(n) AS BIGINT) AS n_sum, count(*) AS n_rows,
       count(DISTINCT station_id) AS n_stations
FROM slot_load GROUP BY day_type, line_code"""

# DuckDB reference SQL of the profile marts over the source tables.
RANKED_LOAD_MART_SQL = with_ctes([CLEAN_PROFILE_SQL_CTE], _RANKED_LOAD_MART_BODY)
MONTHLY_PUNCTUALITY_MART_SQL = with_ctes([MONTHLY_PUNCTUALITY_SQL_CTE], _MONTHLY_PUNCTUALITY_MART_BODY)
STATION_TOTALS_SQL = with_ctes([CLEAN_PROFILE_SQL_CTE], _STATION_TOTALS_BODY)
PROFILE_FEATURE_MART_SQL = with_ctes([CLEAN_PROFILE_SQL_CTE, MONTHLY_PUNCTUALITY_SQL_CTE], _PROFILE_FEATURE_MART_BODY)
TOP_LOAD_MART_SQL = with_ctes([CLEAN_PROFILE_SQL_CTE], _TOP_LOAD_MART_BODY)
SLOT_FEATURE_MART_SQL = with_ctes([CLEAN_PROFILE_SQL_CTE], _SLOT_FEATURE_MART_BODY)
SLOT_LOAD_MART_SQL = with_ctes([CONFORM_PROFILE_SQL_CTE, _SLOT_LOAD_SQL_CTE], _SLOT_LOAD_MART_BODY)
RANKED_PUNCTUALITY_SQL = with_ctes([MONTHLY_PUNCTUALITY_SQL_CTE], _RANKED_PUNCTUALITY_BODY)
DAY_TYPE_MART_SQL = with_ctes([CONFORM_PROFILE_SQL_CTE, _SLOT_LOAD_SQL_CTE], _DAY_TYPE_MART_BODY)
SLOT_LOAD_SQL_CHAIN = [CONFORM_PROFILE_SQL_CTE, _SLOT_LOAD_SQL_CTE]
