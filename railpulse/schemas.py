"""Declared schemas of the source tables and of the cleaned layers."""

from pyspark.sql import types as T

HOURLY_TAPS = T.StructType([
    T.StructField("travel_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("n_taps", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SLOT_PROFILE = T.StructType([
    T.StructField("line_code", T.StringType()),
    T.StructField("network_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("day_type", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("pct", T.StringType()),
])

STATION_REGISTRY = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("town", T.StringType()),
    T.StructField("fare_zone", T.StringType()),
    T.StructField("accessibility", T.StringType()),
    T.StructField("geopoint", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

LINE_DIRECTORY = T.StructType([
    T.StructField("line_code", T.StringType()),
    T.StructField("line_letter", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("mode", T.StringType()),
])

PUNCTUALITY_DAILY = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("line_letter", T.StringType()),
    T.StructField("on_time_pct", T.DoubleType()),
    T.StructField("n_delays", T.LongType()),
    T.StructField("delay_min", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

PUNCTUALITY_MONTHLY = T.StructType([
    T.StructField("month_text", T.StringType()),
    T.StructField("line_letter", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("on_time_pct_text", T.StringType()),
    T.StructField("on_time_ratio", T.DoubleType()),
])

ARCHIVE_LINKS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("link", T.StringType()),
])

SOURCES = {
    "hourly_taps": HOURLY_TAPS,
    "slot_profile": SLOT_PROFILE,
    "station_registry": STATION_REGISTRY,
    "line_directory": LINE_DIRECTORY,
    "punctuality_daily": PUNCTUALITY_DAILY,
    "punctuality_monthly": PUNCTUALITY_MONTHLY,
    "archive_links": ARCHIVE_LINKS,
}

# Tables about the network and the feed itself. They may be absent, so ingestion doesn't depend on them.
LINE_STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("served_from", T.DateType()),
    T.StructField("served_to", T.DateType()),
])

TAP_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

SIDE_SOURCES = {"line_stations": LINE_STATIONS, "tap_files": TAP_FILES}

# Columns each source must carry before it may be ingested.
REQUIRED_COLUMNS = {
    "hourly_taps": ["travel_date", "hour", "line_code", "station_id", "n_taps"],
    "slot_profile": ["line_code", "station_id", "pct"],
    "station_registry": ["station_id", "station_name", "town"],
    "line_directory": ["line_code", "line_letter"],
    "punctuality_daily": ["service_date", "line_letter", "on_time_pct"],
    "punctuality_monthly": ["month_text", "line_letter", "on_time_pct_text"],
    "archive_links": ["year", "link"],
}

CURRENT_TAPS = T.StructType([
    T.StructField("travel_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("n_taps", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

TAP_KEY = ["travel_date", "hour", "line_code", "station_id"]
