"""Which delivered file each tap row came in, and what each file brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.parse import trimmed
from railpulse.operators.joins import bounded_broadcast
from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE, broken_rules, good_row
from railpulse.schemas import TAP_KEY

# Stands for the time before every file, so that grouping and comparing need no special case.
BEFORE = -(2**62)


def delivery_periods(files: DataFrame) -> DataFrame:
    """``file_id, file_name, opened, closed`` in microseconds for files that deliver rows; the last one stays open.

    Of files opened at the same moment only the one with the largest id delivers.
    The list of files is put in order as a whole: it grows with deliveries, not
    with taps.
    """
    first = files.groupBy("opened_at").agg(F.max("file_id").alias("file_id"), F.max_by("file_name", "file_id").alias("file_name"))
    opened = F.unix_micros("opened_at")
    closed = F.lead(opened).over(Window.orderBy("opened_at"))
    return first.where("opened_at is not null").select("file_id", "file_name", opened.alias("opened"), closed.alias("closed"))


def with_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with ``opened``, the opening time of the file that delivered each, or ``BEFORE``.

    Time is cut into about as many equal slots as there are files.  A file is
    listed in every slot that it reaches, so a row meets only the few files of
    its own slot, however many there are.
    """
    periods = delivery_periods(files)
    span = periods.agg(F.min("opened"), F.max("opened"), F.count("*")).first()
    if not span[2]:
        return rows.withColumn("opened", F.lit(BEFORE).cast("bigint"))
    width = max(1, (span[1] - span[0]) // span[2])
    slot = lambda t: F.least(F.floor((t - span[0]) / width), F.lit(span[2]))
    last = F.coalesce(slot(F.col("closed") - 1), F.lit(span[2]))
    listed = periods.select("opened", "closed", F.explode(F.sequence(slot(F.col("opened")), last)).alias("_slot"))
    received = F.unix_micros("received_at")
    inside = (received >= F.col("opened")) & (F.col("closed").isNull() | (received < F.col("closed")))
    keyed = rows.withColumn("_slot", slot(received)).alias("r")
    return (keyed.join(bounded_broadcast(listed).alias("f"), (F.col("r._slot") == F.col("f._slot")) & inside, "left")
            .select("r.*", F.coalesce("opened", F.lit(BEFORE)).alias("opened")).drop("_slot"))


def trace_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """What each file delivered: all rows, bad rows, rows that are current, and keys that had come before.

    As a later file's rows are received later, a key's current row lies in its
    last file, and every file but its first one repeats it.  So it is enough to
    know the files of each key.
    """
    rows = with_file(raw, files)
    delivered = rows.groupBy("opened").agg(F.count("*").alias("n_rows"), F.count_if(~good_row()).alias("n_bad"))
    keys = (rows.where(good_row()).withColumn("line_code", trimmed("line_code")).groupBy(*TAP_KEY)
            .agg(F.collect_set("opened").alias("files"), F.min("opened").alias("first"), F.max("opened").alias("last")))
    keys = (keys.select("first", "last", F.explode("files").alias("opened")).groupBy("opened")
            .agg(F.count_if(F.col("opened") == F.col("last")).alias("n_current"), F.count_if(F.col("opened") != F.col("first")).alias("n_replayed")))
    found = delivered.join(keys, "opened", "left")
    named = files.select("file_id", "file_name", F.unix_micros("opened_at").alias("at"))
    active = delivery_periods(files).select("file_id", "opened")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_bad", "n_current", "n_replayed")]
    of_files = named.join(active, "file_id", "left").join(found, "opened", "left").select("file_id", "file_name", *counts)
    early = found.where(F.col("opened") == BEFORE).select(F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("string").alias("file_name"), *counts)
    return of_files.union(early)


def traced_quarantine(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Bad rows as received, with the rules they break and the file that delivered them."""
    bad = with_file(raw.where(~good_row()).withColumn("rule", broken_rules()), files)
    return bad.join(bounded_broadcast(delivery_periods(files).select("opened", "file_id", "file_name")), "opened", "left").drop("opened")


# DuckDB reference SQL of the files' figures.
TRACE_FEED_FILES_SQL = f"""WITH {CURRENT_TAPS_SQL_CTE.strip()}, active AS (
  SELECT max(file_id) AS file_id, opened_at FROM tap_files GROUP BY opened_at
), raw AS (
  SELECT t.*, (SELECT a.file_id FROM active a WHERE a.opened_at <= t.received_at ORDER BY a.opened_at DESC LIMIT 1) AS file_id
  FROM hourly_taps t
), good AS (
  SELECT *, trim(line_code) AS line FROM raw
  WHERE hour BETWEEN 0 AND 23 AND trim(line_code) <> '' AND station_id IS NOT NULL AND n_taps >= 0
), firsts AS (
  SELECT travel_date, hour, line, station_id, arg_min(coalesce(file_id, -1), received_at) AS first_file
  FROM good GROUP BY ALL
), per_file AS (
  SELECT file_id, count(*) AS n_rows,
         count(*) FILTER (WHERE (hour BETWEEN 0 AND 23 AND trim(line_code) <> '' AND station_id IS NOT NULL AND n_taps >= 0) IS NOT TRUE) AS n_bad
  FROM raw GROUP BY file_id
), current_files AS (
  SELECT (SELECT a.file_id FROM active a WHERE a.opened_at <= c.received_at ORDER BY a.opened_at DESC LIMIT 1) AS file_id, count(*) AS n
  FROM current_taps c GROUP BY 1
), replays AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT DISTINCT g.file_id, travel_date, hour, line, station_id FROM good g JOIN firsts f USING (travel_date, hour, line, station_id)
    WHERE coalesce(g.file_id, -1) <> f.first_file) GROUP BY file_id
), ids AS (SELECT file_id, file_name FROM tap_files UNION ALL SELECT NULL, NULL FROM per_file WHERE file_id IS NULL)
SELECT i.file_id, i.file_name, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_bad, 0) AS n_bad,
       coalesce(c.n, 0) AS n_current, coalesce(r.n, 0) AS n_replayed
FROM ids i LEFT JOIN per_file p ON p.file_id IS NOT DISTINCT FROM i.file_id
LEFT JOIN current_files c ON c.file_id IS NOT DISTINCT FROM i.file_id
LEFT JOIN replays r ON r.file_id IS NOT DISTINCT FROM i.file_id"""
