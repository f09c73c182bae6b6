"""Every query against its DuckDB reference SQL, on the smallest tables and on the odd tables."""

import pytest

from railpulse import jobs
from railpulse.operators import (enrich, fare_zones, feed_files, joins, network_map, paging, profile, punctuality, quality,
                                 stations, taps, windows)
from railpulse.plans import dated_marts, priorities, profile_marts, reports, training_set
from railpulse.streaming import taps_stream
from railpulse.testing import duckdb_connection, mismatch, spark_rows

CASES = {
    "ingest_hourly_taps": (jobs.ingest_hourly_taps, taps.INGEST_HOURLY_TAPS_SQL),
    "ingest_slot_profile": (jobs.ingest_slot_profile, profile.INGEST_SLOT_PROFILE_SQL),
    "ingest_station_registry": (jobs.ingest_station_registry, stations.INGEST_STATION_REGISTRY_SQL),
    "ingest_monthly_punctuality": (jobs.ingest_monthly_punctuality, punctuality.INGEST_MONTHLY_PUNCTUALITY_SQL),
    "ingest_daily_punctuality": (jobs.ingest_daily_punctuality, punctuality.INGEST_DAILY_PUNCTUALITY_SQL),
    "station_upsert": (jobs.station_upsert, stations.STATION_UPSERT_SQL),
    "conform_slot_profile": (jobs.conform_slot_profile, profile.CONFORM_SLOT_PROFILE_SQL),
    "distinct_stations": (jobs.distinct_profile_stations, profile.DISTINCT_STATIONS_SQL),
    "check_required_columns": (jobs.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    "enrich_hourly_taps": (jobs.enrich_hourly_taps, enrich.ENRICHED_SQL),
    "load_mart": (jobs.load_mart, dated_marts.LOAD_MART_SQL),
    "punctuality_mart": (jobs.punctuality_mart, dated_marts.PUNCTUALITY_MART_SQL),
    "trend_mart": (jobs.trend_mart, dated_marts.TREND_MART_SQL),
    "feature_mart": (jobs.feature_mart, dated_marts.FEATURE_MART_SQL),
    "ranked_load_mart": (jobs.ranked_load_mart, profile_marts.RANKED_LOAD_MART_SQL),
    "monthly_punctuality_mart": (jobs.monthly_punctuality_mart, profile_marts.MONTHLY_PUNCTUALITY_MART_SQL),
    "station_totals": (jobs.station_totals, profile_marts.STATION_TOTALS_SQL),
    "profile_feature_mart": (jobs.profile_feature_mart, profile_marts.PROFILE_FEATURE_MART_SQL),
    "top_load_mart": (jobs.top_load_mart, profile_marts.TOP_LOAD_MART_SQL),
    "slot_feature_mart": (jobs.slot_feature_mart, profile_marts.SLOT_FEATURE_MART_SQL),
    "slot_load_mart": (jobs.slot_load_mart, profile_marts.SLOT_LOAD_MART_SQL),
    "ranked_punctuality": (jobs.ranked_punctuality, profile_marts.RANKED_PUNCTUALITY_SQL),
    "day_type_mart": (jobs.day_type_mart, profile_marts.DAY_TYPE_MART_SQL),
    "line_stats": (jobs.line_stats, reports.LINE_STATS_SQL),
    "network_coverage": (jobs.network_coverage, reports.NETWORK_COVERAGE_SQL),
    "line_day_detail": (jobs.line_day_detail, reports.LINE_DAY_DETAIL_SQL),
    "saturated_stations": (jobs.saturated_stations, reports.SATURATED_STATIONS_SQL),
    "hourly_profile": (jobs.hourly_profile, reports.HOURLY_PROFILE_SQL),
    "punctuality_kpis": (jobs.punctuality_kpis, reports.PUNCTUALITY_KPIS_SQL),
    "key_violations": (jobs.key_violations, quality.KEY_VIOLATIONS_SQL),
    "table_summary": (jobs.table_summary, quality.TABLE_SUMMARY_SQL),
    "validate_rules": (jobs.validate_rules, quality.VALIDATE_RULES_SQL),
    "join_coverage": (jobs.join_coverage, quality.JOIN_COVERAGE_SQL),
    "audit_enrichment": (jobs.audit_enrichment, quality.AUDIT_ENRICHMENT_SQL),
    "mart_page": (jobs.mart_page, paging.MART_PAGE_SQL),
    "mart_page_info": (jobs.mart_page_info, paging.MART_PAGE_INFO_SQL),
    "export_mart": (jobs.export_mart, dated_marts.PUNCTUALITY_MART_SQL),
    "punctuality_with_fallback": (jobs.punctuality_with_fallback, punctuality.PUNCTUALITY_WITH_FALLBACK_SQL),
    "decode_codes": (jobs.decode_profile_codes, joins.DECODE_CODES_SQL),
    "punctuality_by_line": (jobs.punctuality_by_line, reports.PUNCTUALITY_BY_LINE_SQL),
    "punctuality_trend": (jobs.punctuality_trend, reports.PUNCTUALITY_TREND_SQL),
    "day_type_summary": (jobs.day_type_summary, reports.DAY_TYPE_SUMMARY_SQL),
    "trend_kpis": (jobs.trend_kpis, reports.TREND_KPIS_SQL),
    "weekday_profile": (jobs.weekday_profile, reports.WEEKDAY_PROFILE_SQL),
    "label_balance": (jobs.label_balance, reports.LABEL_BALANCE_SQL),
    "saturations_by_line": (jobs.saturations_by_line, reports.SATURATIONS_BY_LINE_SQL),
    "saturation_rate_by_hour": (jobs.saturation_rate_by_hour, reports.SATURATION_RATE_BY_HOUR_SQL),
    "peak_load": (jobs.peak_load, reports.PEAK_LOAD_SQL),
    "vacation_impact": (jobs.vacation_impact, reports.VACATION_IMPACT_SQL),
    "load_totals": (jobs.load_totals, reports.LOAD_TOTALS_SQL),
    "line_health": (jobs.line_health, reports.LINE_HEALTH_SQL),
    "top_lines_by_load": (jobs.top_lines_by_load, reports.TOP_LINES_BY_LOAD_SQL),
    "top_stations": (jobs.top_stations, reports.TOP_STATIONS_SQL),
    "chronic_lines": (jobs.chronic_lines, reports.CHRONIC_LINES_SQL),
    "saturation_peaks": (jobs.saturation_peaks, reports.SATURATION_PEAKS_SQL),
    "worst_month_per_line": (jobs.worst_month_per_line, reports.WORST_MONTH_PER_LINE_SQL),
    "recent_saturations": (jobs.recent_saturations, reports.RECENT_SATURATIONS_SQL),
    "labelled_station_listing": (jobs.labelled_station_listing, reports.LABELLED_STATION_LISTING_SQL),
    "lines_below_target": (jobs.lines_below_target, reports.LINES_BELOW_TARGET_SQL),
    "resolve_station_names": (jobs.resolve_names, stations.resolve_station_names_sql(taps.CURRENT_TAPS_SQL_CTE)),
    "station_load_bands": (jobs.station_load_bands, reports.STATION_LOAD_BANDS_SQL),
    "period_of_day_load": (jobs.period_of_day_load, reports.PERIOD_OF_DAY_LOAD_SQL),
    "busiest_stations_per_line_hour": (jobs.busiest_stations_per_line_hour,
                                       reports.BUSIEST_STATIONS_PER_LINE_HOUR_SQL),
    "first_observations_per_station": (jobs.first_observations_per_station,
                                       windows.FIRST_OBSERVATIONS_PER_STATION_SQL),
    "week_over_week_change": (jobs.week_over_week_change, windows.WEEK_OVER_WEEK_CHANGE_SQL),
    "moving_average_3h": (jobs.moving_average_3h, windows.MOVING_AVERAGE_3H_SQL),
    "next_hour_saturation": (jobs.next_hour_saturation, windows.NEXT_HOUR_SATURATION_SQL),
    "neighbour_values": (jobs.neighbours, windows.NEIGHBOUR_VALUES_SQL),
    "best_first_punctuality_rank": (jobs.best_first_punctuality_rank, reports.BEST_FIRST_PUNCTUALITY_RANK_SQL),
    "problem_lines": (jobs.problem_lines, reports.PROBLEM_LINES_SQL),
    "hour_gaps": (jobs.gaps, windows.HOUR_GAPS_SQL),
    "variation_alerts": (jobs.variation_alerts, windows.VARIATION_ALERTS_SQL),
    "stream_hourly_taps": (jobs.stream_hourly_taps, taps_stream.STREAM_CURRENT_TAPS_SQL),
    "stream_live_station_load": (jobs.stream_live_station_load, taps_stream.STREAM_DAILY_TOTALS_SQL),
    "stream_saturation_alerts": (jobs.stream_saturation_alerts, taps_stream.STREAM_ALERTS_SQL),
    "saturation_episodes": (jobs.saturation_episodes, windows.SATURATION_EPISODES_SQL),
    "load_punctuality_correlation": (jobs.load_punctuality_correlation, reports.LOAD_PUNCTUALITY_CORRELATION_SQL),
    "feed_latency_report": (jobs.feed_latency_report, quality.FEED_LATENCY_REPORT_SQL),
    "profile_drift": (jobs.profile_drift, reports.PROFILE_DRIFT_SQL),
    "line_day_punctuality": (jobs.line_day_punctuality, reports.LINE_DAY_PUNCTUALITY_SQL),
    "punctuality_mart_page": (jobs.punctuality_mart_page, dated_marts.PUNCTUALITY_MART_PAGE_SQL),
    "trend_mart_page": (jobs.trend_mart_page, dated_marts.TREND_MART_PAGE_SQL),
    "feature_mart_page": (jobs.feature_mart_page, dated_marts.FEATURE_MART_PAGE_SQL),
    "next_hour_training_set": (jobs.next_hour_training_set, training_set.NEXT_HOUR_TRAINING_SET_SQL),
    "trace_feed_files": (jobs.trace_feed_files, feed_files.TRACE_FEED_FILES_SQL),
    "fare_zone_load": (jobs.fare_zone_load, fare_zones.FARE_ZONE_LOAD_SQL),
    "check_network_map": (jobs.check_network_map, network_map.CHECK_NETWORK_MAP_SQL),
    "action_priorities": (jobs.action_priorities, priorities.ACTION_PRIORITIES_SQL),
    "late_travellers": (jobs.late_travellers, priorities.LATE_TRAVELLERS_SQL),
}


@pytest.fixture(scope="module")
def duck(small_dir, odd_dir):
    return {"small": duckdb_connection(small_dir), "odd": duckdb_connection(odd_dir)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, small_dir, odd_dir, name, which):
    job, sql = CASES[name]
    base = small_dir if which == "small" else odd_dir
    got = spark_rows(job(spark, base))
    want = duck[which].execute(sql).fetchall()
    assert mismatch(got, want) is None, mismatch(got, want)


def test_results_do_not_depend_on_the_session_time_zone(spark, duck, odd_dir):
    job, sql = CASES["feed_latency_report"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert mismatch(got, duck["odd"].execute(sql).fetchall()) is None
