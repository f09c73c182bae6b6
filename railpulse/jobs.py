"""Runnable jobs: each takes a session and the folder holding the source tables.

Jobs that keep a table (ingestion, enrichment, the marts, exports, the tap
stream) write it to a lasting place that later sessions find and return the rows
read back; a new run replaces the table's current version.
All other jobs return their result DataFrame lazily.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions.labels import variation_alert
from railpulse.operators import paging, quality, reach, windows
from railpulse.operators.fare_zones import zone_load
from railpulse.operators.feed_files import trace_files, traced_quarantine
from railpulse.operators.joins import decode_codes
from railpulse.operators.network_map import check_map
from railpulse.operators.profile import FEED_HEADER_RULES, distinct_stations, normalize_headers
from railpulse.operators.stations import clean_registry, resolve_station_names
from railpulse.operators.taps import current_taps_by_day, good_taps, quarantined_taps
from railpulse.operators.windows import (first_per_group, hour_gaps, moving_average, neighbour_values,
                                         next_hour_label, week_over_week)
from railpulse.plans import (dated_marts, forecast, hourly_forecast, inputs, pages, priorities, profile_marts,
                             refresh, reports, training_set)
from railpulse.session import run_folder, table_folder
from railpulse.sources import files
from railpulse.sources.tables import read_source, read_sources
from railpulse.streaming import taps_stream

TAP_COLUMNS = ["travel_date", "hour", "line_code", "station_id", "n_taps", "received_at"]

log = logging.getLogger(__name__)


def _replaced(spark: SparkSession, base_dir: str, name: str, rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Replace the stored table ``name`` (or the contents of ``out_dir``) and return the rows written."""
    if out_dir is None:
        return refresh.replace_table(spark, table_folder(spark, base_dir, name), name, rows)
    files.write_parquet(rows, out_dir)
    return spark.read.parquet(out_dir)


# ---- ingestion -------------------------------------------------------------------------------

def ingest_hourly_taps(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate taps, quarantine bad rows, keep the current count per key, write by day."""
    raw = quality.read_checked(spark, base_dir, "hourly_taps")
    root = out_dir or table_folder(spark, base_dir, "hourly_taps")
    rows = current_taps_by_day(good_taps(raw))
    version, _ = refresh.publish(spark, root, {"quarantine": quarantined_taps(raw), "taps": rows},
                                 partition_by={"taps": files.DAY_FOLDERS})
    return refresh.read_published(spark, root, "taps", version).select(*TAP_COLUMNS)


def ingest_slot_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the slot-profile export (six kept columns, parsed shares) and write the raw profile table."""
    return _replaced(spark, base_dir, "slot_profile", inputs.profile(spark, base_dir), out_dir)


def ingest_station_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep every station version with trimmed attributes and write the raw station table."""
    rows = clean_registry(quality.read_checked(spark, base_dir, "station_registry"))
    return _replaced(spark, base_dir, "station_registry", rows, out_dir)


def ingest_monthly_punctuality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse monthly punctuality strictly (month, line letter and rate required) and write it."""
    return _replaced(spark, base_dir, "punctuality_monthly", inputs.monthly_punctuality(spark, base_dir), out_dir)


def ingest_daily_punctuality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest publication per service date and line letter and write it."""
    return _replaced(spark, base_dir, "punctuality_daily", inputs.daily_punctuality(spark, base_dir), out_dir)


def station_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge registry versions into the stored station dimension (under ``out_dir``, if given) and return it."""
    return refresh.merge_stations(spark, out_dir or table_folder(spark, base_dir, "stations"),
                                  quality.read_checked(spark, base_dir, "station_registry"))


def conform_slot_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every slot-profile row with defaults in place of missing or unreadable values."""
    return inputs.conformed_profile(spark, base_dir)


def distinct_profile_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (station id, trimmed name) pairs used by the slot profile."""
    return distinct_stations(read_source(spark, base_dir, "slot_profile"))


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which required columns each source has, read from the schemas only."""
    tables = read_sources(spark, base_dir, schemas.SOURCES, declared=False)
    return quality.check_required_columns(spark, tables)


# ---- enrichment and dated marts --------------------------------------------------------------

def enrich_hourly_taps(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       database: str = "railpulse") -> DataFrame:
    """Build the enriched table and save it as an external catalog table.

    The catalog entry moves to the new version of the table; later sessions read
    the same version with ``refresh.read_published``.
    """
    root = (out_dir or table_folder(spark, base_dir, "enriched_taps")).rstrip("/")
    n, version = refresh.shuffle_partitions(spark), refresh.new_version()
    files.save_table(inputs.enriched(spark, base_dir, partitions=n), database, "enriched_taps",
                     f"{root}/version={version}/enriched_taps", bucket_by=("station_id", n), database_location=f"{root}_catalog")
    refresh.commit(spark, root, version)
    return files.read_table(spark, database, "enriched_taps")


def load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crowding mart: mean, max, min and count of hourly taps by line, station, hour and weekday."""
    return _replaced(spark, base_dir, "load_mart", inputs.load_mart(spark, base_dir))


def punctuality_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily punctuality per line that carried taps, ranked from the least punctual line of the day."""
    return _replaced(spark, base_dir, "punctuality_mart", inputs.punctuality_mart(spark, base_dir))


def trend_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily taps and mean week-over-week change per station and line."""
    return _replaced(spark, base_dir, "trend_mart", inputs.trend_mart(spark, base_dir))


def feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """One saturation-feature row per enriched tap row, labelled saturated above 5,000 taps."""
    mart = _replaced(spark, base_dir, "feature_mart", inputs.feature_mart(spark, base_dir))
    log.info("feature mart written, %.2f %% of its rows saturated", refresh.saturated_share(mart))
    return mart


# ---- profile marts ---------------------------------------------------------------------------

def ranked_load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean profile share by line, station, slot and day type, numbered within each line."""
    return _replaced(spark, base_dir, "ranked_load_mart", profile_marts.ranked_load_mart(inputs.profile(spark, base_dir)))


def monthly_punctuality_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly rate by month, line and line name, numbered from the worst overall."""
    mart = profile_marts.monthly_punctuality_mart(inputs.monthly_punctuality(spark, base_dir))
    return _replaced(spark, base_dir, "monthly_punctuality_mart", mart)


def station_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total profile share, row count and day-type count per line and station."""
    return _replaced(spark, base_dir, "station_totals", profile_marts.station_totals(inputs.profile(spark, base_dir)))


def profile_feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct profile rows with their line's mean monthly rate, saturated above 5%."""
    mart = profile_marts.profile_feature_mart(inputs.profile(spark, base_dir), inputs.monthly_punctuality(spark, base_dir),
                                              inputs.lines(spark, base_dir))
    return _replaced(spark, base_dir, "profile_feature_mart", mart)


def top_load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10,000 line, station and slot groups with the highest mean share."""
    return _replaced(spark, base_dir, "top_load_mart", profile_marts.top_load_mart(inputs.profile(spark, base_dir)))


def slot_feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows with a positive share, saturated above 7%."""
    return _replaced(spark, base_dir, "slot_feature_mart", inputs.slot_feature_mart(spark, base_dir))


def slot_load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed profile rows with a pseudo-count and a dense rank of the share within the line."""
    return profile_marts.slot_load_mart(inputs.conformed_profile(spark, base_dir))


def ranked_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows with a dense rank of the rate within the month, least punctual first."""
    return profile_marts.ranked_punctuality(inputs.monthly_punctuality(spark, base_dir))


def day_type_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-count total, rows and distinct stations by day type and line."""
    return profile_marts.day_type_mart(slot_load_mart(spark, base_dir))


# ---- profile reports -------------------------------------------------------------------------

def line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, max and min profile share per line."""
    return reports.line_stats(inputs.profile(spark, base_dir))


def network_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stations, lines and slots of the profile."""
    return reports.network_coverage(inputs.profile(spark, base_dir))


def line_day_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 line and day-type pairs with the highest mean share."""
    return reports.line_day_detail(inputs.profile(spark, base_dir))


def saturated_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations above 7% somewhere, with where the smallest (line, day type, slot) occurrence is."""
    return reports.saturated_stations(inputs.profile(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean profile share per hour slot."""
    return reports.hourly_profile(inputs.profile(spark, base_dir))


def period_of_day_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile share by line, day type and period of day (peak, off-peak, normal)."""
    return reports.period_of_day_load(inputs.profile(spark, base_dir))


def top_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 registered stations with the highest mean profile share."""
    return reports.top_stations(inputs.profile(spark, base_dir), inputs.stations(spark, base_dir))


def saturation_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 saturated profile rows with the highest share."""
    return reports.saturation_peaks(inputs.slot_feature_mart(spark, base_dir))


def day_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day type: pseudo-count total, mean rows per line and number of lines."""
    return reports.day_type_summary(day_type_mart(spark, base_dir))


def decode_profile_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows with readable line and day-type labels."""
    return decode_codes(read_source(spark, base_dir, "slot_profile"), inputs.lines(spark, base_dir))


# ---- punctuality reports ---------------------------------------------------------------------

def punctuality_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network headline: mean monthly rate with its band, lines, months and rows."""
    return reports.punctuality_kpis(inputs.monthly_punctuality(spark, base_dir))


def punctuality_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly rate per line with its band."""
    return reports.punctuality_by_line(inputs.monthly_punctuality(spark, base_dir))


def punctuality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network mean rate per month."""
    return reports.punctuality_trend(inputs.monthly_punctuality(spark, base_dir))


def worst_month_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's least punctual month (rate rounded to one decimal, earliest on ties)."""
    return reports.worst_month_per_line(inputs.monthly_punctuality(spark, base_dir))


def best_first_punctuality_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines ranked within each month from the most punctual; unrated lines unranked."""
    return reports.best_first_rank(inputs.monthly_punctuality(spark, base_dir, strict=False))


def punctuality_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily punctuality, or the monthly figures when the daily table is empty or all zero."""
    daily = inputs.daily_punctuality(spark, base_dir).select(
        F.col("service_date").alias("period"), "line_letter", "on_time_pct", F.lit("daily").alias("source"))
    monthly = inputs.monthly_punctuality(spark, base_dir).select(
        F.col("month").alias("period"), "line_letter", "on_time_pct", F.lit("monthly").alias("source"))
    chosen, _ = quality.with_fallback(daily, monthly, "on_time_pct")
    return chosen


# ---- dated reports ---------------------------------------------------------------------------

def trend_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend headline: total taps, days, mean stations per day and mean change."""
    return reports.trend_kpis(inputs.trend_mart(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily taps per station and line for each weekday, Monday first."""
    return reports.weekday_profile(inputs.trend_mart(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saturated and normal rows of the feature mart, their share and an imbalance warning."""
    return reports.label_balance(inputs.feature_mart(spark, base_dir))


def saturations_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saturated hourly rows per line."""
    return reports.saturations_by_line(inputs.feature_mart(spark, base_dir))


def saturation_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of saturated rows per hour of day."""
    return reports.saturation_rate_by_hour(inputs.feature_mart(spark, base_dir))


def peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest hourly tap count by line, hour and weekday."""
    return reports.peak_load(inputs.load_mart(spark, base_dir))


def vacation_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily taps per station and line by vacation flag and weekday."""
    return reports.vacation_impact(inputs.trend_mart(spark, base_dir))


def load_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, mean and peak hourly taps by hour, station and line."""
    return reports.load_totals(inputs.enriched(spark, base_dir, series=False))


def line_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: mean punctuality of its tap rows and distinct stations ever saturated."""
    return reports.line_health(inputs.feature_mart(spark, base_dir))


def top_lines_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten lines with the highest mean hourly taps, with names."""
    return reports.top_lines_by_load(inputs.enriched(spark, base_dir, series=False), inputs.lines(spark, base_dir))


def chronic_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 lines with the highest share of saturated hourly rows."""
    return reports.chronic_lines(inputs.feature_mart(spark, base_dir))


def recent_saturations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10,000 most recent saturated hourly rows."""
    return reports.recent_saturations(inputs.feature_mart(spark, base_dir))


def labelled_station_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable load-mart listing, busiest first, capped at 50,000 rows."""
    return reports.labelled_station_listing(inputs.load_mart(spark, base_dir), inputs.lines(spark, base_dir))


def lines_below_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-days under the 95% punctuality target."""
    return reports.lines_below_target(inputs.punctuality_mart(spark, base_dir))


def problem_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day's three least punctual lines, how many stations rank among the three busiest."""
    return reports.problem_lines(inputs.enriched(spark, base_dir, series=False))


def station_load_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hourly taps per station and line, banded low / medium / high."""
    return reports.station_load_bands(inputs.taps(spark, base_dir))


def busiest_stations_per_line_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three stations by total taps on each line at each hour, ties kept, with names."""
    return reports.busiest_stations(inputs.taps(spark, base_dir), inputs.stations(spark, base_dir))


def resolve_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A display name for every tapped station: profile alias, else registry name, else the id."""
    aliases = distinct_stations(read_source(spark, base_dir, "slot_profile"))
    return resolve_station_names(inputs.taps(spark, base_dir), aliases, inputs.stations(spark, base_dir))


# ---- series windows --------------------------------------------------------------------------

def first_observations_per_station(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The first ten hourly observations of each station, by date, hour and line."""
    ranked = first_per_group(inputs.taps(spark, base_dir), ["station_id"],
                             ["travel_date", "hour", "line_code"], k, "obs_no")
    return ranked.select("station_id", "obs_no", "travel_date", "hour", "line_code", "n_taps")


def week_over_week_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hourly count against the same hour seven days earlier, with a trend class."""
    return week_over_week(inputs.taps(spark, base_dir))


def variation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts more than 20% above (event) or below (disruption) the week before."""
    wow = week_over_week(inputs.taps(spark, base_dir)).withColumn("alert", variation_alert("change_pct"))
    return wow.where(F.col("alert").isNotNull()).select(
        "travel_date", "hour", "line_code", "station_id", "n_taps", "n_prev_week", "change_pct", "alert")


def moving_average_3h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing three-hour mean of taps per station and line."""
    return moving_average(inputs.taps(spark, base_dir), 3)


def next_hour_saturation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saturation now and in the following hour per station and line."""
    return next_hour_label(inputs.taps(spark, base_dir))


def neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous, next and thirtieth-next counts of each station and line series."""
    return neighbour_values(inputs.taps(spark, base_dir))


def gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing hours in each station and line series."""
    return hour_gaps(inputs.taps(spark, base_dir))


def saturation_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive saturated hours per station and line."""
    return windows.saturation_episodes(inputs.taps(spark, base_dir))


def profile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published slot shares against the shares observed in the current taps."""
    return reports.profile_drift(inputs.taps(spark, base_dir), inputs.profile(spark, base_dir))


def line_day_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and service day: total taps with the day's and the month's punctuality."""
    return reports.line_day_punctuality(inputs.taps(spark, base_dir), inputs.daily_punctuality(spark, base_dir),
                                        inputs.monthly_punctuality(spark, base_dir), inputs.lines(spark, base_dir))


def load_punctuality_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, correlation between a day's taps and its on-time rate."""
    return reports.load_punctuality_correlation(inputs.enriched(spark, base_dir, series=False))


def action_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly hours in which crowded stations meet unpunctual lines, most urgent first."""
    return priorities.action_priorities(inputs.enriched(spark, base_dir, series=False))


def late_travellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated late travellers per month and line, with the published share of late trains."""
    return priorities.late_travellers(inputs.enriched(spark, base_dir, series=False), inputs.monthly_punctuality(spark, base_dir))


def fare_zone_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily taps per fare zone, each station in the zone that it had on the day."""
    versions = clean_registry(quality.read_checked(spark, base_dir, "station_registry"))
    return zone_load(inputs.taps(spark, base_dir), versions)


def station_reach_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many stations were in use per week, month and year, from stored daily summaries."""
    daily = _replaced(spark, base_dir, "daily_stations", reach.daily_stations(inputs.taps(spark, base_dir)))
    return reach.stations_by_period(daily)


# ---- quality ---------------------------------------------------------------------------------

def trace_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feed file delivered: rows, bad, current and replayed ones; bad rows are stored with their file."""
    raw, tap_files = quality.read_checked(spark, base_dir, "hourly_taps"), read_source(spark, base_dir, "tap_files")
    _replaced(spark, base_dir, "traced_quarantine", traced_quarantine(raw, tap_files))
    return trace_files(raw, tap_files)


def check_network_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taps on lines that don't serve the station that day, and mapped stops without taps."""
    return check_map(inputs.taps(spark, base_dir), read_source(spark, base_dir, "line_stations"))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations with several registry rows and tap stations missing from the registry."""
    return quality.key_violations(inputs.taps(spark, base_dir), read_source(spark, base_dir, "station_registry"))


def feed_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late arrivals, restatements and copies of the tap feed per service day and line."""
    return quality.feed_latency_report(good_taps(read_source(spark, base_dir, "hourly_taps")))


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and column list of every source table."""
    return quality.table_summary(read_sources(spark, base_dir, schemas.SOURCES, declared=False))


def validate_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each of six data-quality rules across the raw sources."""
    src = read_sources(spark, base_dir, ["hourly_taps", "slot_profile", "line_directory", "punctuality_daily"])
    return quality.validate_rules(src["hourly_taps"], src["slot_profile"], src["line_directory"],
                                  src["punctuality_daily"])


def join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the enrichment joins matched."""
    return quality.join_coverage(inputs.enriched(spark, base_dir, series=False))


def audit_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sanity figures of the enriched table."""
    return quality.audit_enrichment(inputs.enriched(spark, base_dir))


# ---- serving ---------------------------------------------------------------------------------

def mart_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
              size: int = 100) -> DataFrame:
    """One page of the load mart in its standard order, optionally for one line."""
    rows = paging.filter_equal(inputs.load_mart(spark, base_dir), line_code=line)
    return paging.page(rows, paging.STANDARD_ORDERS["load"], page_no, size)


def mart_page_info(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                   size: int = 100) -> DataFrame:
    """Paging metadata (total, page, size, page count) for a load-mart page request."""
    rows = paging.filter_equal(inputs.load_mart(spark, base_dir), line_code=line)
    return paging.page_info(spark, rows, page_no, size)


def punctuality_mart_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                          size: int = 100) -> DataFrame:
    """A page of the punctuality mart, newest day first, least punctual line first within the day."""
    return paging.browse(inputs.punctuality_mart(spark, base_dir), "punctuality", page_no, size, line_code=line)


def trend_mart_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                    size: int = 100) -> DataFrame:
    """A page of the trend mart, newest day first, then by line and station."""
    return paging.browse(inputs.trend_mart(spark, base_dir), "trend", page_no, size, line_code=line)


def feature_mart_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                      size: int = 100) -> DataFrame:
    """A page of the feature mart, newest hour first and saturated rows first within it."""
    return paging.browse(inputs.feature_mart(spark, base_dir), "features", page_no, size, line_code=line)


def station_page(spark: SparkSession, base_dir: str, page_no: int = 1, size: int = 100) -> DataFrame:
    """A page of the current stations, by id."""
    rows = inputs.stations(spark, base_dir).select("station_id", "station_name", "town", "fare_zone", "accessibility", "geopoint")
    return paging.browse(rows, "stations", page_no, size)


def slot_profile_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                      size: int = 100) -> DataFrame:
    """A page of the clean slot profile, by station and slot."""
    return paging.browse(inputs.profile(spark, base_dir), "profile", page_no, size, line_code=line)


def monthly_punctuality_page(spark: SparkSession, base_dir: str, line: str | None = None, page_no: int = 1,
                             size: int = 100) -> DataFrame:
    """A page of the monthly punctuality rows, newest month first, optionally for one line letter."""
    return paging.browse(inputs.monthly_punctuality(spark, base_dir), "monthly_punctuality", page_no, size, line_letter=line)


def publish_mart_pages(spark: SparkSession, base_dir: str, size: int = 5000) -> DataFrame:
    """Store the four dated marts as numbered pages, which ``pages.read_page`` reads one by one; returns their list."""
    paging.check_page_request(1, size)
    folder = run_folder(spark, "enriched_for_pages")
    # Read once for each mart and then of no use: only the marts' columns, packed tightly.
    rows = inputs.enriched(spark, base_dir).drop("town", "fare_zone", "n_prev", "seq")
    rows.write.option("compression", "zstd").parquet(folder)
    return pages.publish_pages(spark, table_folder(spark, base_dir, "mart_pages"), dated_marts.all_marts(spark.read.parquet(folder)), size)


PUNCTUALITY_MART_SCHEMA = "travel_date date, line_code string, line_letter string, on_time_pct double, " \
                          "n_delays bigint, delay_min double, punct_rank int"


def export_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None, with_csv: bool = True) -> DataFrame:
    """Export the punctuality mart as JSON records (and CSV), returning the records read back."""
    root, version = out_dir or table_folder(spark, base_dir, "punctuality_export"), refresh.new_version()
    folder = f"{root.rstrip('/')}/version={version}"
    files.export_records(inputs.punctuality_mart(spark, base_dir), f"{folder}/json", f"{folder}/csv" if with_csv else None)
    refresh.commit(spark, root, version)
    return spark.read.schema(PUNCTUALITY_MART_SCHEMA).json(f"{folder}/json")


# ---- streaming -------------------------------------------------------------------------------

def _stream_taps(spark: SparkSession, base_dir: str) -> taps_stream.TapStreamSink:
    """Bring the stored stream tables up to date: only files that arrived since the last call are read.

    When a file that was read has been written anew, its old rows no longer
    hold: new stream tables start from all files there are.
    """
    # A glob matches the table whether it is stored as one file or as a folder of part files.
    source = f"{base_dir.rstrip('/')}/hourly_taps.parquet*"
    root = taps_stream.current_folder(spark, source, table_folder(spark, base_dir, "tap_stream"))
    return taps_stream.run_tap_stream(spark, source, f"{root}/out", f"{root}/checkpoint")


def stream_hourly_taps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream newly arrived tap files into the current-count table and return its rows."""
    return taps_stream.read_current_taps(spark, _stream_taps(spark, base_dir))


def stream_live_station_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream newly arrived tap files and return the live daily totals per station and line."""
    return taps_stream.read_daily_totals(spark, _stream_taps(spark, base_dir))


def stream_saturation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream newly arrived tap files and return the open saturation alerts."""
    return taps_stream.read_alerts(spark, _stream_taps(spark, base_dir))


# ---- approximate figures, model and refresh entry points -------------------------------------

def approx_network_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct stations and station-days per line."""
    return reports.approx_network_coverage(good_taps(quality.read_checked(spark, base_dir, "hourly_taps")))


def approx_hourly_load_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly taps per line and hour."""
    return reports.approx_hourly_load_quantiles(inputs.taps(spark, base_dir))


def next_hour_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features known at each hour with the next hour's saturation as label, stored for training."""
    rows = training_set.next_hour_training_set(inputs.taps(spark, base_dir), inputs.lines(spark, base_dir),
                                               quality.read_checked(spark, base_dir, "punctuality_daily"))
    return _replaced(spark, base_dir, "next_hour_training_set", rows)


def forecast_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next week's expected taps per station, line and hour; logs the error of the same forecast for the last known week."""
    folder = run_folder(spark, "taps_for_forecast")
    inputs.taps(spark, base_dir).drop("received_at").write.parquet(folder)
    taps = spark.read.parquet(folder)
    errors = hourly_forecast.forecast_errors(taps)
    if errors is not None:
        log.info("forecast of the last known week: %.0f taps off in total, repeating the week before: %.0f", *errors)
    return hourly_forecast.weekly_forecast(taps)


def saturation_forecast_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the earlier dates of the feature mart, return scores for the later dates."""

    # These rows feed the date cut, the training passes and the scoring: write them once.
    path = f"{run_folder(spark, 'saturation_forecast_model')}/rows"
    forecast.feature_rows(inputs.feature_mart(spark, base_dir)).write.parquet(path)
    rows = spark.read.parquet(path)
    train_rows, new_rows = forecast.split_by_time(rows)
    model = forecast.train(train_rows.where("label is not null"))
    return forecast.score(model, new_rows)


def normalize_feed_headers(spark: SparkSession, csv_path: str, schema=schemas.SLOT_PROFILE) -> DataFrame:
    """Read a ';' file as exported by the feed, rename its headers to ours and type it to ``schema``."""

    raw = normalize_headers(files.read_delimited(spark, csv_path), FEED_HEADER_RULES)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in raw.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def batch_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ingestion, enrichment and the dated marts, then publish them; returns the publication summary."""
    return refresh.batch_refresh(spark, base_dir, run_folder(spark, "batch_refresh"),
                                 reporting_root=table_folder(spark, base_dir, "dated_marts"))


def slot_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the four marts of the slot profile and monthly punctuality together; returns the rows that each holds."""
    profile, monthly = inputs.profile(spark, base_dir), inputs.monthly_punctuality(spark, base_dir)
    marts = {
        "top_load_mart": profile_marts.top_load_mart(profile),
        "monthly_punctuality_mart": profile_marts.monthly_punctuality_mart(monthly),
        "station_totals": profile_marts.station_totals(profile),
        "slot_feature_mart": profile_marts.slot_feature_mart(profile),
    }
    _, counts = refresh.publish(spark, table_folder(spark, base_dir, "slot_marts"), marts)
    return spark.createDataFrame(list(counts.items()), "mart string, n_rows bigint")


def profile_marts_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the profile-model sources, rebuild the profile marts and publish them atomically."""
    return refresh.profile_marts_refresh(spark, base_dir, run_folder(spark, "profile_marts_refresh"),
                                         reporting_root=table_folder(spark, base_dir, "profile_marts"))
