"""Data-quality checks: required columns, key violations, table summaries, rules and join audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.labels import is_hour_slot
from railpulse.functions.parse import trimmed
from railpulse.operators.enrich import ENRICHED_SQL_CHAIN
from railpulse.operators.joins import bounded_broadcast
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE
from railpulse.schemas import REQUIRED_COLUMNS, SOURCES
from railpulse.sources.tables import read_source
from railpulse.sqltext import with_ctes

# The profile's day-type codes: Sundays and holidays, weekdays, weekdays in vacations,
# Saturdays, Saturdays in vacations.
DAY_TYPES = ["DIJFP", "JOHV", "JOVS", "SAHV", "SAVS"]


class MissingColumnsError(ValueError):
    """Raised when a source lacks columns its ingestion requires."""


def check_required_columns(spark: SparkSession, tables: dict[str, DataFrame],
                           required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per (table, required column): whether the table has a column of exactly that name.

    Only schemas are read.  The report is built on the driver from the
    schemas, which are metadata, not data.
    """
    rows = []
    for table_name, columns in required.items():
        present = set(tables[table_name].columns) if table_name in tables else set()
        rows.extend((table_name, c, c in present) for c in columns)
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def require_columns(table_name: str, df: DataFrame, required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Gate ingestion: return ``df`` unchanged, or raise when a required column is missing.

    ``df`` must carry the file's own schema: a read with a declared schema
    shows every declared column, present in the file or not.
    """
    missing = [c for c in required.get(table_name, []) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df


def read_checked(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Check the file's own columns, then scan it with the declared schema."""
    require_columns(table_name, read_source(spark, base_dir, table_name, declared=False))
    return read_source(spark, base_dir, table_name)


def key_violations(current_taps: DataFrame, registry: DataFrame) -> DataFrame:
    """Stations with several distinct registry rows, and tap stations absent from the registry."""
    reg = registry.where(F.col("station_id").isNotNull())
    dupes = (reg.distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_rows") > 1)
             .select(F.lit("duplicate_station").alias("check_name"), "station_id", "n_rows"))
    tap_counts = (current_taps.where(F.col("station_id").isNotNull())
                  .groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows")))
    orphans = (tap_counts.join(reg.select("station_id").distinct(), "station_id", "left_anti")
               .select(F.lit("orphan_station").alias("check_name"), "station_id", "n_rows"))
    return dupes.unionByName(orphans)


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column list of each table, one aggregate job per table."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows",
                             F.lit(len(df.columns)).cast("int").alias("n_columns"),
                             F.lit(", ".join(df.columns)).alias("column_list")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_counts(df: DataFrame, table_name: str, checks: list[tuple[str, str, object]]) -> DataFrame:
    """Count, in one pass over ``df``, the rows that fail each (rule, column, passes) check.

    A null value fails every rule, so the failure test is ``not coalesce(passes, false)``.
    """
    aggs = [F.count(F.lit(1)).alias("n_checked")]
    for rule, _, passes in checks:
        aggs.append(F.count_if(~F.coalesce(passes, F.lit(False))).alias(rule))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{rule}', '{column}', `{rule}`" for rule, column, _ in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, column_name, n_failed)", "n_checked") \
        .select("rule", F.lit(table_name).alias("table_name"), "column_name", "n_checked", "n_failed")


def validate_rules(taps: DataFrame, profile: DataFrame, lines: DataFrame, punct_daily: DataFrame) -> DataFrame:
    """Rows breaking each of six rules, counted over all raw rows including repeats."""
    known = lines.select(F.col("line_code").alias("_known_line")).distinct()
    tagged = taps.join(bounded_broadcast(known), trimmed("line_code") == F.col("_known_line"), "left")
    tap_checks = [
        ("id_not_null", "station_id", F.col("station_id").isNotNull()),
        ("load_not_negative", "n_taps", F.col("n_taps") >= 0),
        ("known_line", "line_code", F.col("_known_line").isNotNull()),
    ]
    profile_checks = [
        ("hour_format", "slot", is_hour_slot(trimmed("slot"))),
        ("known_day_type", "day_type", F.upper(trimmed("day_type")).isin(DAY_TYPES)),
    ]
    punct_checks = [("rate_in_range", "on_time_pct", F.col("on_time_pct").between(0, 100))]
    return (_rule_counts(tagged, "hourly_taps", tap_checks)
            .unionByName(_rule_counts(profile, "slot_profile", profile_checks))
            .unionByName(_rule_counts(punct_daily, "punctuality_daily", punct_checks)))


def feed_latency_report(good_rows: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Delivery quality of the tap feed per service day and line.

    For the valid tap rows: rows received, rows that arrived more than
    ``late_after_hours`` after the end of their service day, keys restated
    with more than one count, rows that are exact copies of another row, and
    the longest delay in hours.  Rows are first reduced per key (map-side
    partial aggregates), so even a heavily copied key costs one row in the
    shuffle to the per-day figures.
    """
    # End of the service day as UTC epoch microseconds, independent of the session time zone.
    day_end_us = (F.unix_date("travel_date").cast("long") + 1) * 86_400_000_000
    delay_h = (F.unix_micros("received_at") - day_end_us) / 3.6e9
    per_key = good_rows.groupBy("travel_date", "hour", "line_code", "station_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("n_taps", "received_at").alias("_distinct_rows"),
        (F.min("n_taps") < F.max("n_taps")).alias("_restated"),
        F.count_if(delay_h > late_after_hours).alias("_late"),
        F.max(delay_h).alias("_max_delay"))
    return per_key.groupBy("travel_date", "line_code").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_late").alias("n_late"),
        F.count_if("_restated").alias("n_restated_keys"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("n_copies"),
        F.max("_max_delay").alias("max_delay_hours"))


def join_coverage(enriched: DataFrame) -> DataFrame:
    return enriched.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("station_id").alias("n_stations"),
                        F.count("station_name").alias("n_named"), F.count("on_time_pct").alias("n_with_punctuality"))


def audit_enrichment(enriched: DataFrame) -> DataFrame:
    """Distinct weekday and vacation values, highest load rank and group size, filled week-earlier values."""
    per_group = enriched.groupBy("line_code", "hour").agg(
        F.count(F.lit(1)).alias("_size"), F.max("load_rank").alias("_max_rank"),
        F.count("n_prev").alias("_with_prev"),
        F.collect_set("dow").alias("_dows"), F.collect_set("is_vacation").alias("_vac"))
    return per_group.agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("_dows")))).cast("long").alias("n_dow_values"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_vac")))).cast("long").alias("n_vacation_values"),
        F.max("_max_rank").alias("max_load_rank"), F.max("_size").alias("max_rank_group_size"),
        F.coalesce(F.sum("_with_prev"), F.lit(0)).cast("long").alias("n_with_prev"))


def with_fallback(primary: DataFrame, fallback: DataFrame, measure: str) -> tuple[DataFrame, str]:
    """Pick ``primary`` unless it has no rows or its ``measure`` sums to 0 (nulls count as 0).

    One global aggregate over the primary decides; it returns two numbers.
    """
    row = primary.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(measure), F.lit(0.0)).alias("s")).first()
    use_primary = row["n"] > 0 and row["s"] != 0
    return (primary, "primary") if use_primary else (fallback, "fallback")


# ---- DuckDB reference SQL ----------------------------------------------------------------------

_REQUIRED_VALUES = ", ".join(f"('{t}', '{c}', {i})" for t, cols in REQUIRED_COLUMNS.items()
                             for i, c in enumerate(cols))

CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM (VALUES {_REQUIRED_VALUES}) r(table_name, column_name, pos)"""

KEY_VIOLATIONS_SQL = with_ctes([CURRENT_TAPS_SQL_CTE], """
SELECT 'duplicate_station' AS check_name, station_id, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM station_registry WHERE station_id IS NOT NULL)
GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_station' AS check_name, station_id, count(*) AS n_rows FROM current_taps t
WHERE NOT EXISTS (SELECT 1 FROM station_registry r WHERE r.station_id = t.station_id)
GROUP BY station_id""")

TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{name}') AS n_columns,
       (SELECT string_agg(column_name, ', ' ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = '{name}') AS column_list"""
    for name in SOURCES)

VALIDATE_RULES_SQL = """
SELECT 'id_not_null' AS rule, 'hourly_taps' AS table_name, 'station_id' AS column_name, count(*) AS n_checked,
       count(*) FILTER (WHERE station_id IS NULL) AS n_failed FROM hourly_taps
UNION ALL
SELECT 'load_not_negative', 'hourly_taps', 'n_taps', count(*),
       count(*) FILTER (WHERE NOT coalesce(n_taps >= 0, false)) FROM hourly_taps
UNION ALL
SELECT 'known_line', 'hourly_taps', 'line_code', count(*),
       count(*) FILTER (WHERE NOT coalesce(trim(line_code) IN (SELECT line_code FROM line_directory), false))
FROM hourly_taps
UNION ALL
SELECT 'hour_format', 'slot_profile', 'slot', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(slot), '^([0-9]{1,2})H-([0-9]{1,2})H$')
         AND TRY_CAST(regexp_extract(trim(slot), '^([0-9]{1,2})H', 1) AS INTEGER) <= 23
         AND TRY_CAST(regexp_extract(trim(slot), '-([0-9]{1,2})H$', 1) AS INTEGER) <= 23, false))
FROM slot_profile
UNION ALL
SELECT 'known_day_type', 'slot_profile', 'day_type', count(*),
       count(*) FILTER (WHERE NOT coalesce(upper(trim(day_type)) IN ('DIJFP', 'JOHV', 'JOVS', 'SAHV', 'SAVS'), false))
FROM slot_profile
UNION ALL
SELECT 'rate_in_range', 'punctuality_daily', 'on_time_pct', count(*),
       count(*) FILTER (WHERE NOT coalesce(on_time_pct BETWEEN 0 AND 100, false)) FROM punctuality_daily"""

JOIN_COVERAGE_SQL = with_ctes(ENRICHED_SQL_CHAIN, """
SELECT count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, count(station_name) AS n_named,
       count(on_time_pct) AS n_with_punctuality FROM enriched""")

AUDIT_ENRICHMENT_SQL = with_ctes(ENRICHED_SQL_CHAIN, """
SELECT count(DISTINCT dow) AS n_dow_values, count(DISTINCT is_vacation) AS n_vacation_values,
       CAST(max(load_rank) AS INTEGER) AS max_load_rank,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM enriched GROUP BY line_code, hour)) AS max_rank_group_size,
       count(n_prev) AS n_with_prev FROM enriched""")

FEED_LATENCY_REPORT_SQL = with_ctes([CURRENT_TAPS_SQL_CTE], """
SELECT travel_date, line_code, sum(r) AS n_rows, sum(late) AS n_late,
       count(*) FILTER (WHERE counts > 1) AS n_restated_keys, sum(r) - sum(d) AS n_copies,
       max(max_delay) AS max_delay_hours
FROM (SELECT travel_date, line_code, count(*) AS r,
             count(DISTINCT (n_taps, received_at)) AS d, count(DISTINCT n_taps) AS counts,
             count(*) FILTER (WHERE (epoch_us(received_at)
                                     - (datediff('day', DATE '1970-01-01', travel_date) + 1) * 86400000000) / 3.6e9 > 24)
               AS late,
             max((epoch_us(received_at) - (datediff('day', DATE '1970-01-01', travel_date) + 1) * 86400000000) / 3.6e9)
               AS max_delay
      FROM good_taps GROUP BY travel_date, hour, line_code, station_id)
GROUP BY travel_date, line_code""")
