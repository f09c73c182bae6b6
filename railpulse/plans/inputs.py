"""Cleaned inputs and mart rows derived from the source tables, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators.enrich import enrich
from railpulse.operators.profile import clean_profile, conform_profile
from railpulse.operators.punctuality import latest_daily_punctuality, parse_monthly_punctuality
from railpulse.operators.quality import read_checked
from railpulse.operators.stations import current_stations
from railpulse.operators.taps import current_taps_from_raw
from railpulse.plans import dated_marts, profile_marts


def taps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current taps: validated rows, one per key, the latest-received count."""
    return current_taps_from_raw(read_checked(spark, base_dir, "hourly_taps"))


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current station dimension (latest name, town, zone; first access and geopoint)."""
    return current_stations(read_checked(spark, base_dir, "station_registry"))


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_checked(spark, base_dir, "line_directory")


def daily_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_daily_punctuality(read_checked(spark, base_dir, "punctuality_daily"))


def monthly_punctuality(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    return parse_monthly_punctuality(read_checked(spark, base_dir, "punctuality_monthly"), strict=strict)


def profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean slot-profile rows."""
    return clean_profile(read_checked(spark, base_dir, "slot_profile"))


def conformed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_profile(read_checked(spark, base_dir, "slot_profile"))


def enriched(spark: SparkSession, base_dir: str, series: bool = True, partitions: int | None = None) -> DataFrame:
    """The enriched tap table computed from the sources; without ``series``, its series columns are left out."""
    return enrich(taps(spark, base_dir), stations(spark, base_dir), lines(spark, base_dir),
                  daily_punctuality(spark, base_dir), series, partitions)


def load_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return dated_marts.load_mart(enriched(spark, base_dir, series=False))


def punctuality_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return dated_marts.punctuality_mart(enriched(spark, base_dir, series=False))


def trend_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return dated_marts.trend_mart(enriched(spark, base_dir))


def feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return dated_marts.feature_mart(enriched(spark, base_dir, series=False))


def slot_feature_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_marts.slot_feature_mart(profile(spark, base_dir))
