"""Hourly taps: validation, quarantine and the current count per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.parse import trimmed
from railpulse.schemas import TAP_KEY
from railpulse.sources.files import DAY_FOLDERS, with_day_folders

# Rule names written next to quarantined rows, with the condition that breaks each rule.
TAP_RULES = {
    "hour_out_of_range": lambda: F.col("hour").isNull() | ~F.col("hour").between(0, 23),
    "line_code_missing": lambda: F.col("line_code").isNull() | (trimmed("line_code") == ""),
    "station_id_missing": lambda: F.col("station_id").isNull(),
    "n_taps_invalid": lambda: F.col("n_taps").isNull() | (F.col("n_taps") < 0),
}


def broken_rules(rules=TAP_RULES) -> Column:
    """Comma-separated names of the rules a row breaks; empty for a good row."""
    return F.concat_ws(",", *[F.when(cond(), F.lit(name)) for name, cond in rules.items()])


def good_row(rules=TAP_RULES) -> Column:
    bad = None
    for cond in rules.values():
        bad = cond() if bad is None else (bad | cond())
    return ~bad


def good_taps(raw: DataFrame) -> DataFrame:
    """Rows that break no rule, with the line code trimmed (case kept)."""
    return (raw.where(good_row())
            .select("travel_date", "hour", trimmed("line_code").alias("line_code"),
                    "station_id", "n_taps", "received_at"))


def quarantined_taps(raw: DataFrame) -> DataFrame:
    """Rows that break at least one rule, as received, with the rules they break."""
    return raw.where(~good_row()).withColumn("rule", broken_rules())


def current_taps(good: DataFrame, series: tuple[str, ...] = ("station_id", "line_code"), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the count of the latest-received row, ties going to the larger count.

    The rows are dealt by ``series``, some columns of the key, and sorted once; a
    row is current if the next one has another key.  Tasks hold no table of keys,
    so their memory follows the sorted partition, which can spill, and not the
    keys of a whole file split.  Windows and aggregates by ``series`` and more
    columns need no further shuffle.  ``keep`` names more columns to return.
    """
    rest = [key for key in TAP_KEY if key not in series]
    arrivals = Window.partitionBy(*series).orderBy(*rest, "received_at", "n_taps")
    restated = reduce(Column.__and__, [F.lead(key).over(arrivals).eqNullSafe(F.col(key)) for key in rest])
    return good.select("*", restated.alias("_restated")).where("not _restated").select(*TAP_KEY, "n_taps", "received_at", *keep)


def current_taps_by_day(good: DataFrame) -> DataFrame:
    """The current taps with the columns ``DAY_FOLDERS``, arranged to be written into a folder for each day.

    The received rows are dealt by ranges of day, line and station, which keeps
    all rows of a key together.  One shuffle and one sort then serve both the
    pick of the current row and the files, and the ranges are drawn from the
    received rows, so that nothing is picked twice.
    """
    dealt = (*DAY_FOLDERS, "line_code", "station_id")
    return current_taps(with_day_folders(good).repartitionByRange(*dealt), dealt, keep=DAY_FOLDERS)


def current_taps_from_raw(raw: DataFrame) -> DataFrame:
    return current_taps(good_taps(raw))


# DuckDB reference SQL for the current taps, as a CTE chain over ``hourly_taps``.
CURRENT_TAPS_SQL_CTE = """
good_taps AS (
  SELECT travel_date, hour, trim(line_code) AS line_code, station_id, n_taps, received_at
  FROM hourly_taps
  WHERE hour BETWEEN 0 AND 23 AND trim(line_code) <> '' AND station_id IS NOT NULL AND n_taps >= 0
), current_taps AS (
  SELECT travel_date, hour, line_code, station_id, n_taps, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY travel_date, hour, line_code, station_id
                                 ORDER BY received_at DESC, n_taps DESC) AS rn
    FROM good_taps) WHERE rn = 1
)"""

INGEST_HOURLY_TAPS_SQL = "WITH " + CURRENT_TAPS_SQL_CTE.strip() + "\nSELECT * FROM current_taps"
