"""Station registry: version cleaning, the current-station dimension and display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parse import blank_to_null

REGISTRY_TEXT = ["station_name", "town", "fare_zone", "accessibility", "geopoint"]
# Attributes that follow the latest version, and those that keep the first version's value.
LATEST_WINS = ["station_name", "town", "fare_zone"]
FIRST_KEPT = ["accessibility", "geopoint"]


def clean_registry(raw: DataFrame) -> DataFrame:
    """Every station version with trimmed text (blank text becomes null); null ids dropped.

    Rows equal in (station_id, updated_at) are copies of one version, so one
    row per version remains.
    """
    return (raw.where(F.col("station_id").isNotNull())
            .select("station_id", *[blank_to_null(c).alias(c) for c in REGISTRY_TEXT], "updated_at")
            .distinct())


def station_upsert(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per station.

    The latest version's name, town and zone win, even when null; access and
    geopoint keep the earliest version's values.  ``max_by``/``min_by`` over
    structs keep nulls, and the merge is order-independent, so applying the
    same versions again, in any order or split, gives the same rows.
    """
    latest = F.struct(*LATEST_WINS)
    first = F.struct(*FIRST_KEPT)
    merged = (versions.groupBy("station_id")
              .agg(F.max_by(latest, "updated_at").alias("latest"),
                   F.min_by(first, "updated_at").alias("first"),
                   F.count_distinct("updated_at").alias("n_versions"),
                   F.min("updated_at").alias("first_seen"),
                   F.max("updated_at").alias("last_updated")))
    return merged.select("station_id", *[F.col(f"latest.{c}").alias(c) for c in LATEST_WINS],
                         *[F.col(f"first.{c}").alias(c) for c in FIRST_KEPT],
                         "n_versions", "first_seen", "last_updated")


def merge_versions(known: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Union the versions already held with newly received ones; a version seen again counts once."""
    cols = incoming.columns
    return incoming.distinct() if known is None else known.select(*cols).unionByName(incoming).distinct()


def current_stations(raw_registry: DataFrame) -> DataFrame:
    """The station dimension straight from the raw registry."""
    return station_upsert(raw_registry.where(F.col("station_id").isNotNull()))


def resolve_station_names(tap_stations: DataFrame, aliases: DataFrame, stations: DataFrame) -> DataFrame:
    """A display name for every station id of ``tap_stations``.

    The smallest alias name of the id wins, else the registry's current name
    as stored when it is not blank, else the id as decimal text; ``label_source`` says
    which.  Aliases are reduced to one row per id before the join.
    """
    ids = tap_stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    alias = aliases.groupBy("station_id").agg(F.min("station_name").alias("alias_name"))
    registry = stations.select("station_id", F.when(blank_to_null("station_name").isNotNull(), F.col("station_name")).alias("registry_name"))
    joined = ids.join(alias, "station_id", "left").join(registry, "station_id", "left")
    label = F.coalesce("alias_name", "registry_name", F.col("station_id").cast("string"))
    source = (F.when(F.col("alias_name").isNotNull(), "alias")
              .when(F.col("registry_name").isNotNull(), "registry").otherwise("id"))
    return joined.select("station_id", label.alias("station_label"), source.alias("label_source"))


# DuckDB reference SQL: cleaned versions and the current-station dimension over ``station_registry``.
STATIONS_SQL_CTE = """
registry_versions AS (
  SELECT DISTINCT station_id, nullif(trim(station_name), '') AS station_name,
         nullif(trim(town), '') AS town, nullif(trim(fare_zone), '') AS fare_zone,
         nullif(trim(accessibility), '') AS accessibility, nullif(trim(geopoint), '') AS geopoint,
         updated_at
  FROM station_registry WHERE station_id IS NOT NULL
), raw_versions AS (
  SELECT DISTINCT * FROM station_registry WHERE station_id IS NOT NULL
), version_order AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC) AS newest,
            row_number() OVER (PARTITION BY station_id ORDER BY updated_at ASC) AS oldest
  FROM raw_versions
), current_stations AS (
  SELECT n.station_id, n.station_name, n.town, n.fare_zone, o.accessibility, o.geopoint,
         c.n_versions, c.first_seen, c.last_updated
  FROM (SELECT * FROM version_order WHERE newest = 1) n
  JOIN (SELECT * FROM version_order WHERE oldest = 1) o USING (station_id)
  JOIN (SELECT station_id, count(DISTINCT updated_at) AS n_versions, min(updated_at) AS first_seen,
               max(updated_at) AS last_updated FROM raw_versions GROUP BY station_id) c USING (station_id)
)"""

INGEST_STATION_REGISTRY_SQL = "WITH " + STATIONS_SQL_CTE.strip() + "\nSELECT * FROM registry_versions"
STATION_UPSERT_SQL = "WITH " + STATIONS_SQL_CTE.strip() + "\nSELECT * FROM current_stations"


def resolve_station_names_sql(current_taps_cte: str) -> str:
    """Reference SQL for the display names, given the CTE text that defines ``current_taps``."""
    return f"""WITH {current_taps_cte.strip()}, {STATIONS_SQL_CTE.strip()},
aliases AS (
  SELECT station_id, min(trim(station_name)) AS alias_name FROM slot_profile
  WHERE station_id IS NOT NULL AND nullif(trim(station_name), '') IS NOT NULL GROUP BY station_id)
SELECT t.station_id,
       coalesce(a.alias_name, CASE WHEN trim(s.station_name) <> '' THEN s.station_name END, CAST(t.station_id AS VARCHAR)) AS station_label,
       CASE WHEN a.alias_name IS NOT NULL THEN 'alias'
            WHEN nullif(trim(s.station_name), '') IS NOT NULL THEN 'registry' ELSE 'id' END AS label_source
FROM (SELECT DISTINCT station_id FROM current_taps) t
LEFT JOIN aliases a ON a.station_id = t.station_id
LEFT JOIN current_stations s ON s.station_id = t.station_id"""
