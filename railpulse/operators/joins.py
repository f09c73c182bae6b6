"""Join helpers: size-checked broadcast and code-to-label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parse import trimmed

# Largest dimension (in rows) shipped to every task; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 200_000

# Day-type labels shown next to profile rows, as the dashboard printed them.
DAY_TYPE_LABELS = {
    "DIJFP": "Lundi-Vendredi",
    "JOHV": "Samedi",
    "JOVS": "Dimanche",
    "SAHV": "Samedi",
    "SAVS": "Dimanche",
}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    Meant for dimensions (stations, lines, daily punctuality): the count is a
    cheap job over a small table.  Above the bound the frame is returned
    as is and the join falls back to a shuffle join (or to AQE's own runtime
    choice).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def fit_broadcast(frames: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[bool]:
    """Which of several dimensions hold at most ``max_rows``, with all row counts taken in one job."""
    counted = None
    for i, df in enumerate(frames):
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counted = part if counted is None else counted.unionByName(part)
    sizes = {row["i"]: row["n"] for row in counted.collect()}
    return [sizes[i] <= max_rows for i in range(len(frames))]


def bounded_broadcasts(frames: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` for several dimensions, with all row counts taken in one job."""
    return [F.broadcast(df) if fits else df for df, fits in zip(frames, fit_broadcast(frames, max_rows))]


def known_stations(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Fact rows whose station is registered, with the registry's name (inner join on station_id)."""
    return fact.drop("station_name").join(stations.select("station_id", "station_name"), "station_id", "inner")


def with_punctuality(fact: DataFrame, punctuality: DataFrame, lines: DataFrame, grain: str = "day",
                     date_col: str = "travel_date") -> DataFrame:
    """Attach punctuality to fact rows by date (or month) and line letter; absent figures stay null.

    ``lines`` maps each fact's ``line_code`` to the ``line_letter`` the
    punctuality reports use.  ``grain='day'`` expects daily rows keyed by
    ``service_date``; ``grain='month'`` expects monthly rows keyed by ``month``
    and matches each fact on the first day of its month.  Both sides are
    bounded by the calendar times the line count, and are broadcast after a
    size check.
    """
    if grain == "day":
        key = F.col(date_col)
        p = punctuality.withColumnRenamed("service_date", "_period")
    elif grain == "month":
        key = F.trunc(F.col(date_col), "month")
        p = punctuality.withColumnRenamed("month", "_period")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    crosswalk = lines.select("line_code", F.col("line_letter").alias("_letter"))
    p = p.withColumnRenamed("line_letter", "_letter").drop("published_at")
    keyed = fact.join(bounded_broadcast(crosswalk), "line_code", "left").withColumn("_period", key)
    return keyed.join(bounded_broadcast(p), ["_period", "_letter"], "left").drop("_period", "_letter")


def mapping_frame(spark, mapping: dict[str, str], key: str, value: str) -> DataFrame:
    """A two-column lookup DataFrame from a small fixed mapping."""
    return spark.createDataFrame(list(mapping.items()), f"{key} string, {value} string")


def decode_codes(profile: DataFrame, lines: DataFrame, day_labels: DataFrame | None = None) -> DataFrame:
    """Attach readable line and day-type labels to each profile row.

    A known code gets its label, an unknown code passes through trimmed (day
    types also upper-cased for the lookup), and a null code reads 'N/A'.  The
    lookups are tiny fixed tables, broadcast after a size check.
    """
    spark = profile.sparkSession
    if day_labels is None:
        day_labels = mapping_frame(spark, DAY_TYPE_LABELS, "day_key", "day_name")
    line_lookup = lines.select(F.col("line_code").alias("line_key"), F.col("line_name").alias("line_name_label"))
    rows = (profile.withColumn("line_key", trimmed("line_code"))
            .withColumn("day_key", F.upper(trimmed("day_type"))))
    joined = (rows.join(bounded_broadcast(line_lookup), "line_key", "left")
              .join(bounded_broadcast(day_labels), "day_key", "left"))
    return joined.select(
        "line_code", "station_id", "day_type", "slot", "pct",
        F.coalesce("line_name_label", "line_key", F.lit("N/A")).alias("line_label"),
        F.coalesce("day_name", trimmed("day_type"), F.lit("N/A")).alias("day_label"),
    )


_DAY_LABEL_VALUES = ", ".join(f"('{k}', '{v}')" for k, v in DAY_TYPE_LABELS.items())

# DuckDB reference SQL for the labelled profile rows.
DECODE_CODES_SQL = f"""
SELECT p.line_code, p.station_id, p.day_type, p.slot, p.pct,
       coalesce(l.line_name, trim(p.line_code), 'N/A') AS line_label,
       coalesce(d.label, trim(p.day_type), 'N/A') AS day_label
FROM slot_profile p
LEFT JOIN line_directory l ON l.line_code = trim(p.line_code)
LEFT JOIN (VALUES {_DAY_LABEL_VALUES}) d(code, label) ON d.code = upper(trim(p.day_type))"""
