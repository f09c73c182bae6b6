"""Slot profile: strict cleaning, lenient conforming and distinct station names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parse import blank_to_null, parse_decimal_comma, trimmed

PROFILE_COLUMNS = ["line_code", "station_id", "station_name", "slot", "day_type", "pct"]

# Header rules for the feeds' own ';' exports: (match kind, feed header or fragment, our column).
# The feed headers are the open-data exports' names; the first matching rule wins.
FEED_HEADER_RULES = [
    ("exact", "code_stif_trns", "line_code"),
    ("exact", "code_stif_res", "network_code"),
    ("exact", "code_stif_arret", "station_id"),
    ("exact", "id_zdc", "zone_id"),
    ("exact", "libelle_arret", "station_name"),
    ("exact", "cat_jour", "day_type"),
    ("exact", "trnc_horr_60", "slot"),
    ("exact", "pourcentage_validations", "pct"),
    ("exact", "Date", "month_text"),
    ("exact", "Mois", "month_text"),
    ("exact", "Ligne", "line_letter"),
    ("exact", "Nom de la ligne", "line_name"),
    ("contains", "ponctualit", "on_time_pct_text"),
    ("contains", "voyageurs", "on_time_ratio"),
    ("contains", "retard", "on_time_ratio"),
]


def clean_profile(raw: DataFrame, drop_on: str = "kept") -> DataFrame:
    """Parse the six kept columns and drop unusable rows.

    Text is trimmed, the day type upper-cased, and ``pct`` read with a decimal
    comma or point (non-numbers become null).  A row is dropped when a kept
    column is null or empty; with ``drop_on='all'`` a null in any source
    column drops it too.  Exact repeats after parsing count once.
    """
    if drop_on == "all":
        raw = raw.dropna()
    parsed = raw.select(
        blank_to_null("line_code").alias("line_code"),
        F.col("station_id"),
        blank_to_null("station_name").alias("station_name"),
        blank_to_null("slot").alias("slot"),
        F.upper(blank_to_null("day_type")).alias("day_type"),
        parse_decimal_comma("pct").alias("pct"),
    )
    return parsed.dropna().distinct()


def conform_profile(raw: DataFrame) -> DataFrame:
    """Keep every row; null or unreadable values become '' for text and 0 for numbers."""
    return raw.select(
        F.coalesce(trimmed("line_code"), F.lit("")).alias("line_code"),
        F.coalesce(F.col("station_id"), F.lit(0).cast("long")).alias("station_id"),
        F.coalesce(trimmed("station_name"), F.lit("")).alias("station_name"),
        F.coalesce(trimmed("day_type"), F.lit("")).alias("day_type"),
        F.coalesce(trimmed("slot"), F.lit("")).alias("slot"),
        F.coalesce(parse_decimal_comma("pct"), F.lit(0.0)).alias("pct"),
    )


def distinct_stations(raw: DataFrame) -> DataFrame:
    """Distinct (station_id, trimmed station_name) pairs; null ids and blank names are skipped."""
    name = blank_to_null("station_name")
    return (raw.select("station_id", name.alias("station_name"))
            .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
            .distinct())


def normalize_headers(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Trim column names, then rename each by the first matching rule.

    A rule is ``(kind, pattern, new_name)`` with kind ``'exact'`` (the trimmed
    name equals the pattern) or ``'contains'`` (the pattern is a substring, in
    any letter case).
    Columns no rule matches keep their trimmed name.  Only the schema changes:
    this is a projection, not a pass over the data.
    """
    names = []
    for original in df.columns:
        name = original.strip()
        for kind, pattern, new_name in rules:
            if (kind == "exact" and name == pattern) or (kind == "contains" and pattern.lower() in name.lower()):
                name = new_name
                break
        names.append(name)
    return df.toDF(*names)


# DuckDB reference SQL: the clean profile rows as a CTE over ``slot_profile``.
CLEAN_PROFILE_SQL_CTE = """
profile_parsed AS (
  SELECT nullif(trim(line_code), '') AS line_code, station_id,
         nullif(trim(station_name), '') AS station_name, nullif(trim(slot), '') AS slot,
         upper(nullif(trim(day_type), '')) AS day_type,
         CASE WHEN isfinite(try_cast(replace(trim(pct), ',', '.') AS DOUBLE))
              THEN try_cast(replace(trim(pct), ',', '.') AS DOUBLE) END AS pct
  FROM slot_profile
), clean_profile AS (
  SELECT DISTINCT * FROM profile_parsed
  WHERE line_code IS NOT NULL AND station_id IS NOT NULL AND station_name IS NOT NULL
    AND slot IS NOT NULL AND day_type IS NOT NULL AND pct IS NOT NULL
)"""

CONFORM_PROFILE_SQL_CTE = """
conformed_profile AS (
  SELECT coalesce(trim(line_code), '') AS line_code, coalesce(station_id, 0) AS station_id,
         coalesce(trim(station_name), '') AS station_name, coalesce(trim(day_type), '') AS day_type,
         coalesce(trim(slot), '') AS slot,
         coalesce(CASE WHEN isfinite(try_cast(replace(trim(pct), ',', '.') AS DOUBLE))
                       THEN try_cast(replace(trim(pct), ',', '.') AS DOUBLE) END, 0.0) AS pct
  FROM slot_profile
)"""

INGEST_SLOT_PROFILE_SQL = "WITH " + CLEAN_PROFILE_SQL_CTE.strip() + "\nSELECT * FROM clean_profile"
CONFORM_SLOT_PROFILE_SQL = "WITH " + CONFORM_PROFILE_SQL_CTE.strip() + "\nSELECT * FROM conformed_profile"
DISTINCT_STATIONS_SQL = """
SELECT DISTINCT station_id, trim(station_name) AS station_name FROM slot_profile
WHERE station_id IS NOT NULL AND nullif(trim(station_name), '') IS NOT NULL"""
