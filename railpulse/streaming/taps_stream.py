"""Continuous ingestion of hourly taps.

Tap rows arrive as files in arrival order.  Each micro-batch is merged into a
date-partitioned state table holding, per key, the current count (latest
``received_at``, ties to the larger count) and the arrival time of the first
count above the saturation threshold.  Both are order-free merges (a max and a
min), so a micro-batch replayed after a failure or restart merges to the same
state: nothing is lost or counted twice, and late rows simply update older
dates.

Only the dates a micro-batch touches are rewritten (dynamic partition
overwrite), in the state table and in the two tables derived from it: daily
totals per station and line, and the open saturation alerts.  Bad rows go to a
quarantine folder keyed by batch id, so a replayed batch overwrites its own
quarantine output instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.labels import SATURATION_TAPS
from railpulse.operators.taps import good_taps, quarantined_taps
from railpulse.schemas import HOURLY_TAPS, TAP_KEY

STATE_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("line_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("n_taps", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("first_over_at", T.TimestampType()),
    T.StructField("travel_date", T.DateType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("line_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("n_day", T.LongType()),
    T.StructField("n_hours", T.LongType()),
    T.StructField("travel_date", T.DateType()),
])


def to_state_rows(good: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """Good tap rows as state rows, which :func:`merge_state` reduces to one per key."""
    return good.withColumn("first_over_at", F.when(F.col("n_taps") > threshold, F.col("received_at")))


def merge_state(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge state rows; the current count is re-picked and the first-over time is the minimum.

    The rows are dealt by ranges of the date, line and station before they are
    reduced.  This is the only shuffle: it brings equal keys together, and each
    task then holds few dates, in order, as the partitioned tables need them.
    """
    cols = TAP_KEY + ["n_taps", "received_at", "first_over_at"]
    rows = incoming.select(*cols) if state is None else state.select(*cols).unionByName(incoming.select(*cols))
    best = (rows.repartitionByRange("travel_date", "line_code", "station_id").groupBy(*TAP_KEY)
            .agg(F.max(F.struct("received_at", "n_taps")).alias("_best"), F.min("first_over_at").alias("first_over_at")))
    return best.select(*TAP_KEY, "_best.n_taps", "_best.received_at", "first_over_at")


def daily_totals(state: DataFrame) -> DataFrame:
    """Sum of current counts and number of current hourly rows per date, line and station."""
    return state.groupBy("travel_date", "line_code", "station_id").agg(
        F.sum("n_taps").alias("n_day"), F.count(F.lit(1)).alias("n_hours"))


def open_alerts(state: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """Keys whose current count exceeds ``threshold``, with the first time any count of the key did."""
    return state.where(F.col("n_taps") > threshold).select(
        *TAP_KEY, "n_taps", F.col("first_over_at").alias("alerted_at"))


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None before its first write; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _replace_dates(df: DataFrame, path: str) -> None:
    """Overwrite only the ``travel_date`` partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("travel_date").parquet(path))


class TapStreamSink:
    """``foreachBatch`` handler that upserts a micro-batch into the state and derived tables."""

    def __init__(self, out_dir: str, threshold: int = SATURATION_TAPS):
        self.out_dir = out_dir.rstrip("/")
        self.threshold = threshold

    @property
    def state_path(self) -> str:
        return f"{self.out_dir}/current_taps"

    @property
    def totals_path(self) -> str:
        return f"{self.out_dir}/daily_totals"

    @property
    def staging_path(self) -> str:
        return f"{self.out_dir}/_merge_staging"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (quarantined_taps(batch).write.mode("overwrite")
         .parquet(f"{self.quarantine_path}/batch_id={batch_id}"))
        good = good_taps(batch)
        incoming = to_state_rows(good, self.threshold)
        touched = good.select("travel_date").distinct()
        state = _read_or_none(spark, self.state_path, STATE_SCHEMA)
        if state is not None:
            # Only the touched dates are read: the semi join prunes the date partitions.
            state = state.join(touched, "travel_date", "left_semi")
        merged = merge_state(state, incoming).select(*[f.name for f in STATE_SCHEMA.fields])
        if state is None:
            # Nothing is there to be read while it is replaced.
            _replace_dates(merged, self.state_path)
            merged = spark.read.schema(STATE_SCHEMA).parquet(self.state_path)
        else:
            # The merge reads the partitions that it is about to replace, so its result is staged first.
            merged.write.mode("overwrite").parquet(self.staging_path)
            merged = spark.read.schema(STATE_SCHEMA).parquet(self.staging_path)
            _replace_dates(merged, self.state_path)
        _replace_dates(daily_totals(merged).select(*[f.name for f in TOTALS_SCHEMA.fields]), self.totals_path)


def start_tap_stream(spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str,
                     batch_bytes: int = 8 * 1024 ** 3, threshold: int = SATURATION_TAPS,
                     available_now: bool = True):
    """Start the ingestion stream over the tap files under ``source_path``.

    ``checkpoint_dir`` records the files already committed; a restart with the
    same folder resumes after the last committed micro-batch.  With
    ``available_now`` the query processes what is there, in micro-batches of up
    to ``batch_bytes`` of files (one larger file makes a batch of its own), and
    stops.  A backlog of many small files therefore takes few batches.
    """
    sink = TapStreamSink(out_dir, threshold)
    stream = (spark.readStream.schema(HOURLY_TAPS).option("maxBytesPerTrigger", batch_bytes)
              .parquet(source_path))
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_tap_stream(spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str,
                   batch_bytes: int = 8 * 1024 ** 3, threshold: int = SATURATION_TAPS) -> TapStreamSink:
    """Process everything available under ``source_path`` and wait for it to finish."""
    query = start_tap_stream(spark, source_path, out_dir, checkpoint_dir, batch_bytes, threshold)
    query.awaitTermination()
    return TapStreamSink(out_dir, threshold)


def current_folder(spark: SparkSession, source_path: str, root: str) -> str:
    """The folder for the stream's tables and checkpoint: the one in use, or a new one once a file that was read is written anew.

    The stream itself knows files by path only, but its log keeps the time at
    which each was last written.  The first folder is ``root``, later ones are
    numbered under it.  Files that were moved away since don't count.
    """
    try:
        log = spark.read.text(f"{root}/{{checkpoint,later/*/checkpoint}}/sources/0")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return root
        raise
    # Logs and listings may write one or three slashes after the scheme.
    name = lambda path: F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")
    turn = F.expr("coalesce(try_cast(regexp_extract(_metadata.file_path, '/later/([0-9]+)/checkpoint/sources/0/[^/]+$') AS int), 0)")
    read = (log.select(turn.alias("turn"), F.from_json("value", "path string, timestamp bigint").alias("f"))
            .select("turn", name("f.path").alias("path"), "f.timestamp"))
    last = read.agg(F.max("turn")).first()[0] or 0
    there = (spark.read.format("binaryFile").load(source_path)
             .select(name("_metadata.file_path").alias("path"), F.unix_millis("modificationTime").alias("written")))
    rewritten = there.join(read.where(F.col("turn") == last), "path").where("written <> timestamp")
    last += not rewritten.isEmpty()
    return f"{root}/later/{last}" if last else root


def read_current_taps(spark: SparkSession, sink: TapStreamSink) -> DataFrame:
    state = spark.read.schema(STATE_SCHEMA).parquet(sink.state_path)
    return state.select(*TAP_KEY, "n_taps", "received_at")


def read_daily_totals(spark: SparkSession, sink: TapStreamSink) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(sink.totals_path) \
        .select("travel_date", "line_code", "station_id", "n_day", "n_hours")


def read_alerts(spark: SparkSession, sink: TapStreamSink) -> DataFrame:
    """Open alerts, taken from the current counts, so that a withdrawn one can't stay behind."""
    return open_alerts(spark.read.schema(STATE_SCHEMA).parquet(sink.state_path), sink.threshold)


def read_quarantine(spark: SparkSession, sink: TapStreamSink) -> DataFrame:
    return spark.read.parquet(sink.quarantine_path)


def _reference_sql():
    from railpulse.operators.taps import CURRENT_TAPS_SQL_CTE

    current = "WITH " + CURRENT_TAPS_SQL_CTE.strip()
    totals = current + """
SELECT travel_date, line_code, station_id, CAST(sum(n_taps) AS BIGINT) AS n_day, count(*) AS n_hours
FROM current_taps GROUP BY travel_date, line_code, station_id"""
    alerts = current + """
SELECT c.travel_date, c.hour, c.line_code, c.station_id, c.n_taps, min(g.received_at) AS alerted_at
FROM current_taps c JOIN good_taps g
  ON g.travel_date = c.travel_date AND g.hour = c.hour AND g.line_code = c.line_code
 AND g.station_id = c.station_id AND g.n_taps > 5000
WHERE c.n_taps > 5000 GROUP BY ALL"""
    return current + "\nSELECT * FROM current_taps", totals, alerts


# DuckDB reference SQL of the final stream outputs over the whole tap table.
STREAM_CURRENT_TAPS_SQL, STREAM_DAILY_TOTALS_SQL, STREAM_ALERTS_SQL = _reference_sql()
