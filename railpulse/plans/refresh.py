"""Refresh entry points: ingestion, enrichment, marts and publication, in order.

Marts are published into a new version folder under a reporting root.  A
version becomes visible only when its commit marker is written, after every
table of the refresh succeeded, so readers see all of a refresh or none of it
(the role a database transaction plays for the reporting tables).  When a JDBC
URL is given, each mart is also loaded into the reporting database by
truncate-and-insert, which keeps the tables' definitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import quality
from railpulse.operators.enrich import enrich
from railpulse.operators.profile import clean_profile
from railpulse.operators.punctuality import latest_daily_punctuality, parse_monthly_punctuality
from railpulse.operators.stations import clean_registry, current_stations, merge_versions, station_upsert
from railpulse.operators.taps import current_taps_by_day, good_taps, quarantined_taps
from railpulse.plans import dated_marts, profile_marts
from railpulse.schemas import CURRENT_TAPS, SOURCES
from railpulse.sources import files

COMMIT_MARKER = "_committed"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def stamp(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the load time of the refresh to every row."""
    value = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return df.withColumn("loaded_at", value)


def publish(spark: SparkSession, reporting_root: str, tables: dict[str, DataFrame],
            jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
            partition_by: dict[str, tuple[str, ...]] | None = None) -> tuple[str, dict]:
    """Write every table into a new version, then commit the version.

    ``partition_by`` names the folder columns of tables that have some.  Returns the version and, per table, the rows written, which the files' own
    metadata gives.
    """
    version = new_version()
    root = f"{reporting_root.rstrip('/')}/version={version}"
    counts = {}
    for name, df in tables.items():
        files.write_parquet(df, f"{root}/{name}", (partition_by or {}).get(name, ()))
        counts[name] = spark.read.parquet(f"{root}/{name}").count()
    if jdbc_url is not None:
        for name in tables:
            files.write_jdbc(spark.read.parquet(f"{root}/{name}"), jdbc_url, name, jdbc_properties)
    commit(spark, reporting_root, version)
    return version, counts


def commit(spark: SparkSession, reporting_root: str, version: str) -> None:
    """Make a version that is wholly written the current one."""
    row = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], "version string, committed_at timestamp")
    row.coalesce(1).write.mode("overwrite").parquet(f"{reporting_root.rstrip('/')}/version={version}/{COMMIT_MARKER}")


def latest_version(spark: SparkSession, reporting_root: str) -> str | None:
    """The newest committed version under ``reporting_root`` (a one-number aggregate), or None before the first."""
    try:
        markers = spark.read.parquet(f"{reporting_root.rstrip('/')}/version=*/{COMMIT_MARKER}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return markers.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, reporting_root: str, name: str, version: str | None = None) -> DataFrame:
    version = version or latest_version(spark, reporting_root)
    return spark.read.parquet(f"{reporting_root.rstrip('/')}/version={version}/{name}")


def saturated_share(features: DataFrame) -> float:
    """Percentage of saturated rows; reads one column of the written mart."""
    return 100.0 * (features.agg(F.avg("is_saturated")).first()[0] or 0.0)


def replace_table(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the new version of one table, each stamped with the load time, and read them back.

    Rows that an earlier call returned stay readable, as their version stays in place.
    """
    version, _ = publish(spark, root, {name: stamp(rows)})
    return read_published(spark, root, name, version).select(*rows.columns)


def merge_stations(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Merge registry versions into the station dimension stored under ``root`` and return it.

    The versions received so far are stored beside the dimension and committed
    with it, so a rerun changes nothing and a load split over several runs gives
    the same stations as a single one.
    """
    held = latest_version(spark, root)
    known = None if held is None else read_published(spark, root, "station_versions", held)
    root = root.rstrip("/")
    merged = merge_versions(known, incoming.where(F.col("station_id").isNotNull()))
    version, _ = publish(spark, root, {"station_versions": merged, "stations": station_upsert(merged)})
    return read_published(spark, root, "stations", version)


def batch_refresh(spark: SparkSession, base_dir: str, work_dir: str, jdbc_url: str | None = None,
                  jdbc_properties: dict[str, str] | None = None, reporting_root: str | None = None) -> DataFrame:
    """Ingest every source, build the enriched table and the four dated marts, publish them.

    Every source passes the required-column gate first.  Cleaned taps are
    written by day and the enriched table is written once; the marts read it
    back, so the expensive enrichment runs a single time.  The marts go to
    ``reporting_root``, by default a folder of ``work_dir``.  Returns one row per
    published table with its row count (and, for the feature mart, the
    saturated share).
    """
    work = work_dir.rstrip("/")
    raw = {name: quality.read_checked(spark, base_dir, name) for name in SOURCES}

    files.write_parquet(quarantined_taps(raw["hourly_taps"]), f"{work}/raw/taps_quarantine")
    files.write_parquet(current_taps_by_day(good_taps(raw["hourly_taps"])), f"{work}/raw/taps", files.DAY_FOLDERS)
    files.write_parquet(clean_registry(raw["station_registry"]), f"{work}/raw/stations")
    files.write_parquet(latest_daily_punctuality(raw["punctuality_daily"]), f"{work}/raw/punctuality_daily")
    files.write_parquet(parse_monthly_punctuality(raw["punctuality_monthly"]), f"{work}/raw/punctuality_monthly")
    files.write_parquet(clean_profile(raw["slot_profile"]), f"{work}/raw/profile")
    files.write_parquet(current_stations(raw["station_registry"]), f"{work}/dim/stations")

    taps = spark.read.schema(CURRENT_TAPS).parquet(f"{work}/raw/taps").select(*CURRENT_TAPS.fieldNames())
    # Bucketed on the station: the load and trend marts group by keys that include it
    # and read the table without a shuffle.
    enriched_name = files.save_table(
        enrich(taps, spark.read.parquet(f"{work}/dim/stations"), raw["line_directory"],
               spark.read.parquet(f"{work}/raw/punctuality_daily"), partitions=shuffle_partitions(spark)),
        "railpulse_refresh", "enriched_taps", f"{work}/enriched",
        bucket_by=("station_id", shuffle_partitions(spark)),
        database_location=f"{work}/catalog")
    enriched = spark.table(enriched_name)

    loaded_at = dt.datetime.now(dt.timezone.utc)
    marts = {
        "dm_load": stamp(dated_marts.load_mart(enriched), loaded_at),
        "dm_punctuality": stamp(dated_marts.punctuality_mart(enriched), loaded_at),
        "dm_trend": stamp(dated_marts.trend_mart(enriched), loaded_at),
        "dm_features": stamp(dated_marts.feature_mart(enriched), loaded_at),
    }
    root = reporting_root or f"{work}/reporting"
    version, counts = publish(spark, root, marts, jdbc_url, jdbc_properties)
    share = saturated_share(read_published(spark, root, "dm_features", version))
    rows = [(name, version, int(counts[name]), share if name == "dm_features" else None) for name in marts]
    return spark.createDataFrame(rows, "table_name string, version string, n_rows bigint, saturated_share double")


def profile_marts_refresh(spark: SparkSession, base_dir: str, work_dir: str, jdbc_url: str | None = None,
                          jdbc_properties: dict[str, str] | None = None,
                          reporting_root: str | None = None) -> DataFrame:
    """Load the profile, station and monthly sources, rebuild the four profile marts, publish atomically."""
    work = work_dir.rstrip("/")
    raw = {name: quality.read_checked(spark, base_dir, name)
           for name in ["slot_profile", "station_registry", "punctuality_monthly", "line_directory"]}
    files.write_parquet(clean_profile(raw["slot_profile"]), f"{work}/raw/profile")
    files.write_parquet(station_upsert(raw["station_registry"].where(F.col("station_id").isNotNull())),
                        f"{work}/raw/stations")
    files.write_parquet(parse_monthly_punctuality(raw["punctuality_monthly"]), f"{work}/raw/punctuality_monthly")
    profile = spark.read.parquet(f"{work}/raw/profile")
    monthly = spark.read.parquet(f"{work}/raw/punctuality_monthly")
    loaded_at = dt.datetime.now(dt.timezone.utc)
    marts = {
        "dm_profile_load": stamp(profile_marts.ranked_load_mart(profile), loaded_at),
        "dm_monthly_punctuality": stamp(profile_marts.monthly_punctuality_mart(monthly), loaded_at),
        "dm_station_totals": stamp(profile_marts.station_totals(profile), loaded_at),
        "dm_profile_features": stamp(profile_marts.profile_feature_mart(profile, monthly, raw["line_directory"]),
                                     loaded_at),
    }
    version, counts = publish(spark, reporting_root or f"{work}/reporting", marts, jdbc_url, jdbc_properties)
    rows = [(name, version, int(counts[name])) for name in marts]
    return spark.createDataFrame(rows, "table_name string, version string, n_rows bigint")
