"""Reports over the cleaned sources and the marts: KPIs, breakdowns, top lists and listings.

Each report is a Spark aggregate; only its small result leaves the cluster.
Top lists sort on a total order (ties broken by keys) before cutting, so
results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import day_type, hour_slot, weekday_order
from railpulse.functions.labels import (PUNCTUALITY_TARGET, band, period_of_day, punctuality_band,
                                        round_half_even, slot_hour)
from railpulse.operators.enrich import ENRICHED_SQL_CHAIN
from railpulse.operators.joins import bounded_broadcast, with_punctuality
from railpulse.operators.profile import CLEAN_PROFILE_SQL_CTE
from railpulse.operators.punctuality import (DAILY_PUNCTUALITY_SQL_CTE, MONTHLY_PARSED_SQL,
                                             MONTHLY_PUNCTUALITY_SQL_CTE)
from railpulse.operators.stations import STATIONS_SQL_CTE
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.plans.dated_marts import (_FEATURE_MART_BODY, _LOAD_MART_BODY, _PUNCTUALITY_MART_BODY,
                                         _TREND_MART_BODY)
from railpulse.plans.profile_marts import (SLOT_LOAD_SQL_CHAIN, _DAY_TYPE_MART_BODY, _SLOT_FEATURE_MART_BODY,
                                           comparable)
from railpulse.sqltext import with_ctes


# ---- profile model ---------------------------------------------------------------------------

def line_stats(profile: DataFrame) -> DataFrame:
    """Count, mean, max and min share per line."""
    return profile.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("pct").alias("pct_avg"),
        F.max("pct").alias("pct_max"), F.min("pct").alias("pct_min"))


def network_coverage(profile: DataFrame) -> DataFrame:
    """Distinct stations, lines and slots (zeros for empty input)."""
    return profile.agg(F.count_distinct("station_id").alias("n_stations"),
                       F.count_distinct("line_code").alias("n_lines"),
                       F.count_distinct("slot").alias("n_slots"))


def line_day_detail(profile: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` line and day-type pairs with the highest mean share, with peak and station count."""
    agg = profile.groupBy("line_code", "day_type").agg(
        F.avg("pct").alias("pct_avg"), F.max("pct").alias("pct_max"),
        F.count_distinct("station_id").alias("n_stations"))
    return agg.orderBy(comparable("pct_avg").desc(), "line_code", "day_type").limit(k)


def saturated_stations(profile: DataFrame, threshold: float = 7.0) -> DataFrame:
    """Stations above the share threshold somewhere; 'first' is the smallest (line, day type, slot)."""
    where = F.struct("line_code", "day_type", "slot")
    return (profile.where(F.col("pct") > threshold)
            .groupBy("station_id", "station_name")
            .agg(F.avg("pct").alias("pct_avg"), F.max("pct").alias("pct_max"),
                 F.count(F.lit(1)).alias("n_rows"), F.min(where).alias("_first"))
            .select("station_id", "station_name", "pct_avg", "pct_max", "n_rows",
                    F.col("_first.line_code").alias("first_line"),
                    F.col("_first.day_type").alias("first_day_type")))


def hourly_profile(profile: DataFrame, slot: str = "slot", measure: str = "pct") -> DataFrame:
    """Mean of the measure per hour slot (or per hour, with ``slot='hour', measure='n_taps'``)."""
    return profile.groupBy(slot).agg(F.avg(measure).alias(f"{measure}_avg" if measure != "pct" else "pct_avg"))


def top_by_mean(df: DataFrame, key: str, measure: str, k: int = 10, labels: DataFrame | None = None,
                label_col: str | None = None) -> DataFrame:
    """The ``k`` keys with the highest mean measure, ties broken by key; optional labels joined after the cut."""
    top = df.groupBy(key).agg(F.avg(measure).alias(f"{measure}_avg")).orderBy(F.desc(f"{measure}_avg"), key).limit(k)
    if labels is None:
        return top
    named = top.join(bounded_broadcast(labels.select(key, label_col)), key, "left")
    return named.withColumn(label_col, F.coalesce(F.col(label_col), F.col(key).cast("string")))


def period_of_day_load(profile: DataFrame) -> DataFrame:
    """Share total and row count by line, day type and period of day (null period for ND slots)."""
    period = period_of_day(slot_hour("slot"))
    return (profile.withColumn("period", period)
            .groupBy("line_code", "day_type", "period")
            .agg(F.sum("pct").alias("pct_sum"), F.count(F.lit(1)).alias("n_rows")))


def top_stations(profile: DataFrame, stations: DataFrame, k: int = 50) -> DataFrame:
    """Registered stations with the highest mean share; unregistered profile rows are left out."""
    per_station = profile.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("pct").alias("pct_avg"), F.max("pct").alias("pct_max"))
    names = stations.select("station_id", "station_name")
    joined = per_station.join(names, "station_id", "inner")
    return (joined.orderBy(comparable("pct_avg").desc(), "station_id").limit(k)
            .select("station_id", "station_name", "n_rows", "pct_avg", "pct_max"))


def saturation_peaks(slot_features: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` saturated rows with the highest share, sorted before the cut."""
    return (slot_features.where(F.col("is_saturated") == 1)
            .orderBy(F.desc("pct"), "line_code", "station_id", "day_type", "slot", "station_name").limit(k)
            .select("line_code", "station_id", "station_name", "day_type", "slot", "pct"))


def day_type_summary(day_types: DataFrame) -> DataFrame:
    """Per day type: pseudo-count total over lines, mean rows per line and number of lines."""
    return day_types.groupBy("day_type").agg(
        F.sum("n_sum").alias("n_total"), F.avg("n_rows").alias("rows_avg"), F.count(F.lit(1)).alias("n_lines"))


# ---- monthly punctuality -----------------------------------------------------------------------

def punctuality_kpis(monthly: DataFrame) -> DataFrame:
    """Mean rate with its band, distinct lines and months, and row count (null mean when empty)."""
    agg = monthly.agg(F.avg("on_time_pct").alias("on_time_avg"),
                      F.count_distinct("line_letter").alias("n_lines"),
                      F.count_distinct("month").alias("n_months"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select("on_time_avg", punctuality_band("on_time_avg").alias("band"), "n_lines", "n_months", "n_rows")


def punctuality_by_line(monthly: DataFrame) -> DataFrame:
    """Mean rate, month count and band per line letter."""
    agg = monthly.groupBy("line_letter").agg(F.avg("on_time_pct").alias("on_time_avg"),
                                             F.count(F.lit(1)).alias("n_months"))
    return agg.withColumn("band", punctuality_band("on_time_avg"))


def punctuality_trend(monthly: DataFrame) -> DataFrame:
    """Mean rate and reporting lines per month."""
    return monthly.groupBy("month").agg(F.avg("on_time_pct").alias("on_time_avg"),
                                        F.count(F.lit(1)).alias("n_lines"))


def worst_month_per_line(monthly: DataFrame) -> DataFrame:
    """Each line's least punctual month by the rate rounded to 1 decimal, the earliest month on ties."""
    rounded = monthly.withColumn("on_time_pct", round_half_even("on_time_pct", 1))
    # Rows of one month that differ only in line name are ordered by name, nulls last.
    named_last = F.struct(F.col("line_name").isNull().alias("_no_name"), F.col("line_name").alias("_name"))
    order = F.struct("on_time_pct", "month", named_last)
    worst = rounded.groupBy("line_letter").agg(F.min_by(F.struct("month", "line_name", "on_time_pct"), order).alias("w"))
    return worst.select("line_letter", "w.month", "w.line_name", "w.on_time_pct")


def best_first_rank(monthly_loose: DataFrame) -> DataFrame:
    """Rank within the month from the most punctual; a null rate gets no rank and does not count."""
    rated = monthly_loose.where(F.col("on_time_pct").isNotNull())
    w = Window.partitionBy("month").orderBy(F.desc("on_time_pct"))
    ranked = rated.withColumn("best_rank", F.rank().over(w))
    unrated = monthly_loose.where(F.col("on_time_pct").isNull()).withColumn("best_rank", F.lit(None).cast("int"))
    return ranked.unionByName(unrated).select("month", "line_letter", "line_name", "on_time_pct", "best_rank")


# ---- dated model -------------------------------------------------------------------------------

def trend_kpis(trend: DataFrame) -> DataFrame:
    """Total taps, days, mean distinct stations per day and mean change, in one aggregate pipeline."""
    per_day = trend.groupBy("travel_date").agg(
        F.sum("n_day").alias("_taps"), F.count_distinct("station_id").alias("_stations"),
        F.sum("change_avg").alias("_change_sum"), F.count("change_avg").alias("_change_n"))
    return per_day.agg(
        F.coalesce(F.sum("_taps"), F.lit(0)).cast("long").alias("n_total"),
        F.count("travel_date").alias("n_days"),
        F.avg("_stations").alias("stations_per_day"),
        F.try_divide(F.sum("_change_sum"), F.sum("_change_n")).alias("change_avg"))


def weekday_profile(trend: DataFrame) -> DataFrame:
    """Mean daily taps per weekday with its Monday-first display order."""
    agg = trend.groupBy("dow", "day_name").agg(F.avg("n_day").alias("n_avg"))
    return agg.withColumn("weekday_order", weekday_order("day_name"))


def label_balance(features: DataFrame, warn_share: float = 20.0) -> DataFrame:
    """Saturated and normal counts, saturated share (0 when empty) and a warning above ``warn_share``."""
    agg = features.agg(F.count_if(F.col("is_saturated") == 1).alias("n_saturated"),
                       F.count_if(F.col("is_saturated") == 0).alias("n_normal"),
                       F.count(F.lit(1)).alias("n_total"))
    share = F.coalesce(F.try_divide(F.col("n_saturated") * 100.0, F.col("n_total")), F.lit(0.0))
    return agg.withColumn("saturated_share", share) \
        .withColumn("imbalance_warning", F.col("saturated_share") > warn_share)


def saturations_by_line(features: DataFrame) -> DataFrame:
    """Saturated rows per line; lines without any are absent."""
    return features.where(F.col("is_saturated") == 1).groupBy("line_code").agg(F.count(F.lit(1)).alias("n_saturated"))


def saturation_rate_by_hour(features: DataFrame) -> DataFrame:
    """100 x mean saturation label, and row count, per hour."""
    return features.groupBy("hour").agg((F.avg("is_saturated") * 100).alias("saturated_pct"),
                                         F.count(F.lit(1)).alias("n_rows"))


def peak_load(load: DataFrame) -> DataFrame:
    """Largest hourly maximum over stations by line, hour and weekday."""
    return load.groupBy("line_code", "hour", "dow").agg(F.max("n_max").alias("n_peak"))


def vacation_impact(trend: DataFrame) -> DataFrame:
    """Mean daily taps and row count by vacation flag and weekday."""
    return trend.groupBy("is_vacation", "dow").agg(F.avg("n_day").alias("n_avg"), F.count(F.lit(1)).alias("n_rows"))


def load_totals(enriched: DataFrame) -> DataFrame:
    """Sum, mean and max of hourly taps by hour, station and line."""
    return enriched.groupBy("hour", "station_id", "line_code").agg(
        F.sum("n_taps").alias("n_sum"), F.avg("n_taps").alias("n_avg"), F.max("n_taps").alias("n_max"))


def line_health(features: DataFrame) -> DataFrame:
    """Per line: mean rate of its rows and distinct stations with a saturated row."""
    saturated_station = F.when(F.col("is_saturated") == 1, F.col("station_id"))
    return features.groupBy("line_code").agg(F.avg("on_time_pct").alias("on_time_avg"),
                                             F.count_distinct(saturated_station).alias("n_saturated_stations"))


def top_lines_by_load(enriched: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines with the highest mean hourly taps, named from the directory (code when unlisted)."""
    per_line = enriched.groupBy("line_code").agg(F.avg("n_taps").alias("n_avg"))
    top = per_line.orderBy(F.desc("n_avg"), "line_code").limit(k)
    named = top.join(bounded_broadcast(lines.select("line_code", "line_name")), "line_code", "left")
    return named.select("line_code", F.coalesce("line_name", "line_code").alias("line_name"), "n_avg")


def chronic_lines(features: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lines with the highest share of saturated rows (share rounded half to even)."""
    agg = features.groupBy("line_code").agg(F.sum("is_saturated").cast("long").alias("n_saturated"),
                                            F.count(F.lit(1)).alias("n_rows"))
    share = round_half_even(F.col("n_saturated") / F.col("n_rows") * 100, 1)
    return agg.withColumn("saturated_pct", share).orderBy(F.desc("saturated_pct"), "line_code").limit(k)


def recent_saturations(features: DataFrame, k: int = 10000) -> DataFrame:
    """The ``k`` most recent saturated rows (date and hour descending, then line and station)."""
    return (features.where(F.col("is_saturated") == 1)
            .orderBy(F.desc("travel_date"), F.desc("hour"), "line_code", "station_id").limit(k)
            .select("travel_date", "hour", "line_code", "station_id", "station_name", "n_taps"))


def labelled_station_listing(load: DataFrame, lines: DataFrame, k: int = 50000) -> DataFrame:
    """Readable load-mart listing, busiest first, capped at ``k`` rows (sort happens before the cut)."""
    top = load.orderBy(F.desc("n_avg"), "line_code", "station_id", "hour", "dow").limit(k)
    names = bounded_broadcast(lines.select("line_code", F.col("line_name").alias("_line_name")))
    labelled = top.join(names, "line_code", "left")
    return labelled.select(
        F.coalesce("_line_name", "line_code", F.lit("N/A")).alias("line_label"),
        F.coalesce("station_name", F.col("station_id").cast("string")).alias("station_label"),
        "hour", "day_name", round_half_even("n_avg", 0).alias("n_avg"), "n_max", "line_code", "station_id", "dow")


def lines_below_target(punct: DataFrame, target: float = PUNCTUALITY_TARGET) -> DataFrame:
    """Line-days with a rate under ``target`` (exactly the target is on target)."""
    return (punct.where(F.col("on_time_pct") < target)
            .select("travel_date", "line_code", "line_letter", "on_time_pct", "n_delays"))


def station_load_bands(taps: DataFrame, low: float = 1000, high: float = 5000) -> DataFrame:
    """Mean hourly taps per station and line, banded below ``low`` / above ``high``."""
    agg = taps.groupBy("station_id", "line_code").agg(F.avg("n_taps").alias("n_avg"))
    return agg.withColumn("band", band("n_avg", low, high))


def problem_lines(enriched: DataFrame, k: int = 3) -> DataFrame:
    """For each day's ``k`` least punctual lines, the distinct stations whose load rank is within ``k``.

    Both figures are per (date, line), so one aggregate over the enriched rows
    yields the day's rate of each line and its count of busy stations; the
    daily ranking then runs on that (date, line) table, which is bounded by
    the calendar times the line count.
    """
    busy_station = F.when(F.col("load_rank") <= k, F.col("station_id"))
    per_line_day = (enriched.groupBy("travel_date", "line_code")
                    .agg(F.max("on_time_pct").alias("on_time_pct"),
                         F.count_distinct(busy_station).alias("n_top_stations"))
                    .where(F.col("on_time_pct").isNotNull()))
    w = Window.partitionBy("travel_date").orderBy(F.asc("on_time_pct"))
    ranked = per_line_day.withColumn("punct_rank", F.rank().over(w)).where(F.col("punct_rank") <= k)
    return ranked.select("travel_date", "line_code", "punct_rank", "on_time_pct", "n_top_stations")


def busiest_stations(taps: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` stations by total taps on each line at each hour, ties kept, with current names."""
    totals = taps.groupBy("line_code", "hour", "station_id").agg(F.sum("n_taps").alias("n_total"))
    w = Window.partitionBy("line_code", "hour").orderBy(F.desc("n_total"))
    top = totals.withColumn("station_rank", F.rank().over(w)).where(F.col("station_rank") <= k)
    names = bounded_broadcast(stations.select("station_id", "station_name"))
    return top.join(names, "station_id", "left").select(
        "line_code", "hour", "station_id", "station_name", "n_total", "station_rank")


# ---- DuckDB reference SQL ----------------------------------------------------------------------

_PROFILE = [CLEAN_PROFILE_SQL_CTE]
_MONTHLY = [MONTHLY_PUNCTUALITY_SQL_CTE]
_FEATURES = ENRICHED_SQL_CHAIN + [f"features AS ({_FEATURE_MART_BODY})"]
_TREND = ENRICHED_SQL_CHAIN + [f"trend AS ({_TREND_MART_BODY})"]
_LOAD = ENRICHED_SQL_CHAIN + [f"load AS ({_LOAD_MART_BODY})"]
_PUNCT = ENRICHED_SQL_CHAIN + [f"punct AS ({_PUNCTUALITY_MART_BODY})"]
_BAND = "CASE WHEN {0} >= 95 THEN 'good' WHEN {0} >= 80 THEN 'watch' WHEN {0} IS NOT NULL THEN 'critical' END"

LINE_STATS_SQL = with_ctes(_PROFILE, """
SELECT line_code, count(*) AS n_rows, avg(pct) AS pct_avg, max(pct) AS pct_max, min(pct) AS pct_min
FROM clean_profile GROUP BY line_code""")

NETWORK_COVERAGE_SQL = with_ctes(_PROFILE, """
SELECT count(DISTINCT station_id) AS n_stations, count(DISTINCT line_code) AS n_lines,
       count(DISTINCT slot) AS n_slots FROM clean_profile""")

LINE_DAY_DETAIL_SQL = with_ctes(_PROFILE, """
SELECT line_code, day_type, avg(pct) AS pct_avg, max(pct) AS pct_max, count(DISTINCT station_id) AS n_stations
FROM clean_profile GROUP BY line_code, day_type ORDER BY pct_avg DESC, line_code, day_type LIMIT 30""")

SATURATED_STATIONS_SQL = with_ctes(_PROFILE, """
SELECT station_id, station_name, avg(pct) AS pct_avg, max(pct) AS pct_max, count(*) AS n_rows,
       min({'l': line_code, 'd': day_type, 's': slot}).l AS first_line,
       min({'l': line_code, 'd': day_type, 's': slot}).d AS first_day_type
FROM clean_profile WHERE pct > 7 GROUP BY station_id, station_name""")

HOURLY_PROFILE_SQL = with_ctes(_PROFILE, "SELECT slot, avg(pct) AS pct_avg FROM clean_profile GROUP BY slot")

PERIOD_OF_DAY_LOAD_SQL = with_ctes(_PROFILE, """
SELECT line_code, day_type,
       CASE WHEN h IN (7, 8, 17, 18) THEN 'peak' WHEN h IN (23, 0, 1, 2, 3, 4, 5) THEN 'off_peak'
            WHEN h IS NOT NULL THEN 'normal' END AS period,
       sum(pct) AS pct_sum, count(*) AS n_rows
FROM (SELECT *, CASE WHEN regexp_matches(slot, '^([0-9]{1,2})H-([0-9]{1,2})H$')
                      AND CAST(regexp_extract(slot, '^([0-9]{1,2})H', 1) AS INTEGER) <= 23
                      AND CAST(regexp_extract(slot, '-([0-9]{1,2})H$', 1) AS INTEGER) <= 23
                     THEN CAST(regexp_extract(slot, '^([0-9]{1,2})H', 1) AS INTEGER) END AS h
      FROM clean_profile)
GROUP BY 1, 2, 3""")

TOP_STATIONS_SQL = with_ctes(_PROFILE + [STATIONS_SQL_CTE], """
SELECT p.station_id, s.station_name, p.n_rows, p.pct_avg, p.pct_max
FROM (SELECT station_id, count(*) AS n_rows, avg(pct) AS pct_avg, max(pct) AS pct_max
      FROM clean_profile GROUP BY station_id) p
JOIN current_stations s ON p.station_id = s.station_id
ORDER BY p.pct_avg DESC, p.station_id LIMIT 50""")

SATURATION_PEAKS_SQL = with_ctes(_PROFILE, f"""
SELECT line_code, station_id, station_name, day_type, slot, pct FROM ({_SLOT_FEATURE_MART_BODY})
WHERE is_saturated = 1 ORDER BY pct DESC, line_code, station_id, day_type, slot, station_name LIMIT 100""")

DAY_TYPE_SUMMARY_SQL = with_ctes(SLOT_LOAD_SQL_CHAIN, f"""
SELECT day_type, CAST(sum(n_sum) AS BIGINT) AS n_total, avg(n_rows) AS rows_avg, count(*) AS n_lines
FROM ({_DAY_TYPE_MART_BODY}) GROUP BY day_type""")

PUNCTUALITY_KPIS_SQL = with_ctes(_MONTHLY, f"""
SELECT on_time_avg, {_BAND.format("on_time_avg")} AS band, n_lines, n_months, n_rows
FROM (SELECT avg(on_time_pct) AS on_time_avg, count(DISTINCT line_letter) AS n_lines,
             count(DISTINCT month) AS n_months, count(*) AS n_rows FROM monthly_punct)""")

PUNCTUALITY_BY_LINE_SQL = with_ctes(_MONTHLY, f"""
SELECT line_letter, on_time_avg, n_months, {_BAND.format("on_time_avg")} AS band
FROM (SELECT line_letter, avg(on_time_pct) AS on_time_avg, count(*) AS n_months
      FROM monthly_punct GROUP BY line_letter)""")

PUNCTUALITY_TREND_SQL = with_ctes(_MONTHLY, """
SELECT month, avg(on_time_pct) AS on_time_avg, count(*) AS n_lines FROM monthly_punct GROUP BY month""")

WORST_MONTH_PER_LINE_SQL = with_ctes(_MONTHLY, """
SELECT line_letter, month, line_name, on_time_pct FROM (
  SELECT line_letter, month, line_name, round_even(on_time_pct, 1) AS on_time_pct,
         row_number() OVER (PARTITION BY line_letter
                            ORDER BY round_even(on_time_pct, 1), month, line_name ASC NULLS LAST) AS rn
  FROM monthly_punct) WHERE rn = 1""")

BEST_FIRST_PUNCTUALITY_RANK_SQL = with_ctes([f"monthly_parsed AS ({MONTHLY_PARSED_SQL})"], """
SELECT month, line_letter, line_name, on_time_pct,
       CASE WHEN on_time_pct IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY month, on_time_pct IS NULL ORDER BY on_time_pct DESC) AS INTEGER) END AS best_rank
FROM (SELECT DISTINCT * FROM monthly_parsed WHERE month IS NOT NULL AND line_letter IS NOT NULL)""")

TREND_KPIS_SQL = with_ctes(_TREND, """
SELECT CAST(coalesce(sum(n_day), 0) AS BIGINT) AS n_total, count(DISTINCT travel_date) AS n_days,
       (SELECT avg(n) FROM (SELECT count(DISTINCT station_id) AS n FROM trend GROUP BY travel_date))
         AS stations_per_day,
       avg(change_avg) AS change_avg
FROM trend""")

WEEKDAY_PROFILE_SQL = with_ctes(_TREND, """
SELECT dow, day_name, avg(n_day) AS n_avg,
       CAST(list_position(['Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi','Dimanche'], day_name)
            AS INTEGER) AS weekday_order
FROM trend GROUP BY dow, day_name""")

LABEL_BALANCE_SQL = with_ctes(_FEATURES, """
SELECT n_saturated, n_normal, n_total,
       CASE WHEN n_total = 0 THEN 0.0 ELSE n_saturated * 100.0 / n_total END AS saturated_share,
       CASE WHEN n_total = 0 THEN 0.0 ELSE n_saturated * 100.0 / n_total END > 20 AS imbalance_warning
FROM (SELECT count(*) FILTER (WHERE is_saturated = 1) AS n_saturated,
             count(*) FILTER (WHERE is_saturated = 0) AS n_normal, count(*) AS n_total FROM features)""")

SATURATIONS_BY_LINE_SQL = with_ctes(_FEATURES, """
SELECT line_code, count(*) AS n_saturated FROM features WHERE is_saturated = 1 GROUP BY line_code""")

SATURATION_RATE_BY_HOUR_SQL = with_ctes(_FEATURES, """
SELECT hour, avg(is_saturated) * 100 AS saturated_pct, count(*) AS n_rows FROM features GROUP BY hour""")

PEAK_LOAD_SQL = with_ctes(_LOAD, "SELECT line_code, hour, dow, max(n_max) AS n_peak FROM load GROUP BY ALL")

VACATION_IMPACT_SQL = with_ctes(_TREND, """
SELECT is_vacation, dow, avg(n_day) AS n_avg, count(*) AS n_rows FROM trend GROUP BY is_vacation, dow""")

LOAD_TOTALS_SQL = with_ctes(ENRICHED_SQL_CHAIN, """
SELECT hour, station_id, line_code, CAST(sum(n_taps) AS BIGINT) AS n_sum, avg(n_taps) AS n_avg,
       max(n_taps) AS n_max FROM enriched GROUP BY hour, station_id, line_code""")

LINE_HEALTH_SQL = with_ctes(_FEATURES, """
SELECT line_code, avg(on_time_pct) AS on_time_avg,
       count(DISTINCT CASE WHEN is_saturated = 1 THEN station_id END) AS n_saturated_stations
FROM features GROUP BY line_code""")

TOP_LINES_BY_LOAD_SQL = with_ctes(ENRICHED_SQL_CHAIN, """
SELECT e.line_code, coalesce(l.line_name, e.line_code) AS line_name, e.n_avg
FROM (SELECT line_code, avg(n_taps) AS n_avg FROM enriched GROUP BY line_code) e
LEFT JOIN line_directory l ON e.line_code = l.line_code
ORDER BY e.n_avg DESC, e.line_code LIMIT 10""")

CHRONIC_LINES_SQL = with_ctes(_FEATURES, """
SELECT line_code, n_saturated, n_rows, round_even(n_saturated / n_rows * 100, 1) AS saturated_pct
FROM (SELECT line_code, CAST(sum(is_saturated) AS BIGINT) AS n_saturated, count(*) AS n_rows
      FROM features GROUP BY line_code)
ORDER BY saturated_pct DESC, line_code LIMIT 15""")

RECENT_SATURATIONS_SQL = with_ctes(_FEATURES, """
SELECT travel_date, hour, line_code, station_id, station_name, n_taps FROM features WHERE is_saturated = 1
ORDER BY travel_date DESC, hour DESC, line_code, station_id LIMIT 10000""")

LABELLED_STATION_LISTING_SQL = with_ctes(_LOAD, """
SELECT coalesce(l.line_name, m.line_code, 'N/A') AS line_label,
       coalesce(m.station_name, CAST(m.station_id AS VARCHAR)) AS station_label,
       m.hour, m.day_name, round_even(m.n_avg, 0) AS n_avg, m.n_max, m.line_code, m.station_id, m.dow
FROM load m LEFT JOIN line_directory l ON m.line_code = l.line_code
ORDER BY m.n_avg DESC, m.line_code, m.station_id, m.hour, m.dow LIMIT 50000""")

LINES_BELOW_TARGET_SQL = with_ctes(_PUNCT, """
SELECT travel_date, line_code, line_letter, on_time_pct, n_delays FROM punct WHERE on_time_pct < 95""")

STATION_LOAD_BANDS_SQL = with_ctes([CURRENT_TAPS_SQL_CTE], """
SELECT station_id, line_code, n_avg,
       CASE WHEN n_avg < 1000 THEN 'low' WHEN n_avg > 5000 THEN 'high' ELSE 'medium' END AS band
FROM (SELECT station_id, line_code, avg(n_taps) AS n_avg FROM current_taps GROUP BY ALL)""")

PROBLEM_LINES_SQL = with_ctes(_PUNCT, """
SELECT p.travel_date, p.line_code, p.punct_rank, p.on_time_pct,
       (SELECT count(DISTINCT e.station_id) FROM enriched e
        WHERE e.travel_date = p.travel_date AND e.line_code = p.line_code AND e.load_rank <= 3)
         AS n_top_stations
FROM punct p WHERE p.punct_rank <= 3""")

BUSIEST_STATIONS_PER_LINE_HOUR_SQL = with_ctes([CURRENT_TAPS_SQL_CTE, STATIONS_SQL_CTE], """
SELECT t.line_code, t.hour, t.station_id, s.station_name, t.n_total, t.station_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY line_code, hour ORDER BY n_total DESC) AS INTEGER) AS station_rank
  FROM (SELECT line_code, hour, station_id, CAST(sum(n_taps) AS BIGINT) AS n_total
        FROM current_taps GROUP BY ALL)) t
LEFT JOIN current_stations s ON t.station_id = s.station_id
WHERE t.station_rank <= 3""")


# ---- approximate figures for very large inputs -------------------------------------------------

def approx_network_coverage(taps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations and station-days per line (HyperLogLog++ sketches).

    With a relative standard deviation of 1%, an estimate falls outside 5% of
    the true count only at five standard deviations.  Sketches merge map-side,
    so no distinct set of ids or days ever crosses the shuffle.  ``taps`` may
    hold repeated and restated rows, which don't change a distinct count.
    """
    station_day = F.xxhash64("station_id", "travel_date")
    return taps.groupBy("line_code").agg(
        F.approx_count_distinct("station_id", rsd).alias("n_stations"),
        F.approx_count_distinct(station_day, rsd).alias("n_station_days"))


def approx_hourly_load_quantiles(taps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 95th percentile of taps per line and hour.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n_rows / accuracy`` of the target, i.e. well inside 1% at the default.
    """
    q = F.percentile_approx("n_taps", [0.5, 0.95], accuracy)
    return (taps.groupBy("line_code", "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("line_code", "hour", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def load_punctuality_correlation(enriched: DataFrame) -> DataFrame:
    """Per line, the Pearson correlation between a day's taps and its on-time rate.

    One aggregate over the enriched rows gives each line-day's total taps and
    its rate (the same on every row of the line-day); the correlation is a
    second aggregate over those line-days.  Negative values mean busier days
    run later.  Lines need at least two days with a rate.
    """
    daily = (enriched.groupBy("travel_date", "line_code")
             .agg(F.sum("n_taps").alias("n_taps_day"), F.max("on_time_pct").alias("on_time_pct"))
             .where(F.col("on_time_pct").isNotNull()))
    return daily.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("n_taps_day").alias("n_taps_avg"),
        F.avg("on_time_pct").alias("on_time_avg"),
        F.corr(F.col("n_taps_day").cast("double"), F.col("on_time_pct")).alias("correlation")) \
        .where(F.col("n_days") >= 2)


LOAD_PUNCTUALITY_CORRELATION_SQL = with_ctes(_TREND + [f"punct AS ({_PUNCTUALITY_MART_BODY})"], """
SELECT t.line_code, count(*) AS n_days, avg(t.n) AS n_taps_avg, avg(p.on_time_pct) AS on_time_avg,
       corr(CAST(t.n AS DOUBLE), p.on_time_pct) AS correlation
FROM (SELECT travel_date, line_code, sum(n_day) AS n FROM trend GROUP BY ALL) t
JOIN punct p ON p.travel_date = t.travel_date AND p.line_code = t.line_code
GROUP BY t.line_code HAVING count(*) >= 2""")


def profile_drift(taps: DataFrame, profile: DataFrame) -> DataFrame:
    """Published slot shares against the shares observed in the taps.

    Taps are reduced to totals per (line, station, day type, slot), the day
    type following the calendar (Sundays and holidays, Saturdays and other
    days, in or out of vacations); the observed share is a slot's part of its
    (line, station, day type) total.  The published share is the mean profile
    share of the same key.  Both sides are aggregates, joined with a full
    outer join so slots present on one side only are kept (their other share
    is null).  ``drift`` is observed minus published, in percentage points.
    """
    keys = ["line_code", "station_id", "day_type", "slot"]
    observed = (taps.select("line_code", "station_id", day_type("travel_date").alias("day_type"),
                            hour_slot("hour").alias("slot"), "n_taps")
                .groupBy(*keys).agg(F.sum("n_taps").alias("n_taps")))
    w = Window.partitionBy("line_code", "station_id", "day_type")
    observed = observed.withColumn(
        "observed_pct", F.try_divide(F.col("n_taps") * 100.0, F.sum("n_taps").over(w)))
    published = profile.groupBy(*keys).agg(F.avg("pct").alias("profile_pct"))
    joined = observed.join(published, keys, "full_outer")
    return joined.select(*keys, "n_taps", "profile_pct", "observed_pct",
                         (F.col("observed_pct") - F.col("profile_pct")).alias("drift"))


_DRIFT_CTES = """
observed AS (
  SELECT line_code, station_id, day_type, slot, CAST(sum(n_taps) AS BIGINT) AS n_taps FROM (
    SELECT line_code, station_id, n_taps,
           CAST(hour AS VARCHAR) || 'H-' || CAST((hour + 1) % 24 AS VARCHAR) || 'H' AS slot,
           CASE WHEN dayofweek(travel_date) = 0 OR dayofyear(travel_date) IN (1, 365) THEN 'DIJFP'
                WHEN dayofweek(travel_date) = 6 THEN
                     CASE WHEN month(travel_date) IN (2, 4, 7, 8)
                            OR (month(travel_date) = 12 AND day(travel_date) >= 20) THEN 'SAVS' ELSE 'SAHV' END
                ELSE CASE WHEN month(travel_date) IN (2, 4, 7, 8)
                            OR (month(travel_date) = 12 AND day(travel_date) >= 20) THEN 'JOVS' ELSE 'JOHV' END
           END AS day_type
    FROM current_taps)
  GROUP BY ALL
), observed_share AS (
  SELECT *, CASE WHEN sum(n_taps) OVER (PARTITION BY line_code, station_id, day_type) = 0 THEN NULL
                 ELSE n_taps * 100.0 / sum(n_taps) OVER (PARTITION BY line_code, station_id, day_type) END
              AS observed_pct
  FROM observed
), published AS (
  SELECT line_code, station_id, day_type, slot, avg(pct) AS profile_pct FROM clean_profile GROUP BY ALL
)"""

PROFILE_DRIFT_SQL = with_ctes(_PROFILE + [CURRENT_TAPS_SQL_CTE, _DRIFT_CTES], """
SELECT coalesce(o.line_code, p.line_code) AS line_code, coalesce(o.station_id, p.station_id) AS station_id,
       coalesce(o.day_type, p.day_type) AS day_type, coalesce(o.slot, p.slot) AS slot,
       o.n_taps, p.profile_pct, o.observed_pct, o.observed_pct - p.profile_pct AS drift
FROM observed_share o FULL OUTER JOIN published p
  ON o.line_code = p.line_code AND o.station_id = p.station_id AND o.day_type = p.day_type AND o.slot = p.slot""")


def line_day_punctuality(taps: DataFrame, daily: DataFrame, monthly: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line and service day: total taps, the day's published rate and its month's rate.

    Taps are reduced to one row per (date, line) first; the daily figures join
    on (date, line letter) and the monthly ones on (first day of the month,
    line letter), so a day without a daily report still carries a rate.
    ``on_time_pct`` is the daily rate when present, else the monthly one.
    """
    per_day = taps.groupBy("travel_date", "line_code").agg(F.sum("n_taps").alias("n_taps"))
    with_daily = with_punctuality(per_day, daily.select("service_date", "line_letter",
                                                        F.col("on_time_pct").alias("daily_pct")), lines)
    monthly_rate = monthly.groupBy("month", "line_letter").agg(F.avg("on_time_pct").alias("monthly_pct"))
    both = with_punctuality(with_daily, monthly_rate, lines, grain="month")
    return both.select("travel_date", "line_code", "n_taps", "daily_pct", "monthly_pct",
                       F.coalesce("daily_pct", "monthly_pct").alias("on_time_pct"))


LINE_DAY_PUNCTUALITY_SQL = with_ctes([CURRENT_TAPS_SQL_CTE, DAILY_PUNCTUALITY_SQL_CTE, MONTHLY_PUNCTUALITY_SQL_CTE], """
SELECT t.travel_date, t.line_code, t.n_taps, d.on_time_pct AS daily_pct, m.monthly_pct,
       coalesce(d.on_time_pct, m.monthly_pct) AS on_time_pct
FROM (SELECT travel_date, line_code, CAST(sum(n_taps) AS BIGINT) AS n_taps FROM current_taps GROUP BY ALL) t
LEFT JOIN line_directory l ON l.line_code = t.line_code
LEFT JOIN daily_punctuality d ON d.service_date = t.travel_date AND d.line_letter = l.line_letter
LEFT JOIN (SELECT month, line_letter, avg(on_time_pct) AS monthly_pct FROM monthly_punct GROUP BY ALL) m
  ON m.month = date_trunc('month', t.travel_date) AND m.line_letter = l.line_letter""")
