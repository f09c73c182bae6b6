"""The crowding, punctuality and trend marts, brought up to date by the taps that arrived.

Current taps, the trend mart and the punctuality mart are stored by month.  A run
reads and writes only the months that its taps reach; a version lists, for every
month, the folder that holds it, so the other months stay where they are.  The
crowding mart has no dates; its groups are adjusted by the differences.  All
tables of a run become current together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import day_name, day_of_week, is_vacation
from railpulse.operators.joins import bounded_broadcasts
from railpulse.operators.taps import current_taps, good_taps
from railpulse.operators.windows import change_pct
from railpulse.plans import dated_marts, refresh
from railpulse.schemas import TAP_KEY

PREVIOUS = 7  # rows of a station and hour between a count and the one it is compared with
TAPS = "travel_date date, hour int, line_code string, station_id bigint, n_taps bigint, received_at timestamp, change_pct double"
LOAD = "line_code string, station_id bigint, hour int, dow int, n_sum bigint, n_max bigint, n_min bigint, n_obs bigint"
TREND = ("travel_date date, dow int, day_name string, is_vacation int, line_code string, station_id bigint, n_day bigint, "
         "change_avg double")
PUNCTUALITY = ("travel_date date, line_code string, line_letter string, on_time_pct double, n_delays bigint, delay_min double, "
               "punct_rank int")
SCHEMAS = {"taps": TAPS, "load": LOAD, "trend_mart": TREND, "punctuality_mart": PUNCTUALITY}
GROUP = ["line_code", "station_id", "hour", "dow"]
NO_DATE = "0000"  # taps without a date come first, as in the series


def month(date: str = "travel_date") -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_DATE))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join ``l`` and ``r`` on keys that may be null."""
    return left.alias("l").join(right.alias("r"), reduce(Column.__and__, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]), how)


class Stored:
    """The tables under ``root`` as one committed version has them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        version = refresh.latest_version(spark, root)
        rows = [] if version is None else refresh.read_published(spark, root, "parts", version).collect()
        self.parts = {(r.name, r.part): r.version for r in rows}

    def months(self) -> set[str]:
        return {part for name, part in self.parts if name == "taps"}

    def read(self, name: str, parts: set[str] | None = None) -> DataFrame:
        """The rows of some months, or all rows."""
        paths = [f"{self.root}/version={v}/{n}/part={p}" for (n, p), v in sorted(self.parts.items())
                 if n == name and (parts is None or p in parts)]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])

    def write(self, name: str, rows: DataFrame, part: Column, version: str) -> None:
        """Write the parts that ``rows`` fill into a new version, each sorted by station or line."""
        folder = f"{self.root}/version={version}/{name}"
        order = [part, F.col("station_id" if "station_id" in rows.columns else "line_code")]
        rows = rows.repartitionByRange(*order).withColumn("part", part).sortWithinPartitions("part", order[1])
        rows.write.partitionBy("part").parquet(folder)
        written = self.spark.read.schema(f"{SCHEMAS[name]}, part string").parquet(folder).select("part").distinct().collect()
        self.parts.update({(name, r.part): version for r in written})

    def commit(self, version: str) -> None:
        rows = [(name, part, v) for (name, part), v in self.parts.items()]
        (self.spark.createDataFrame(rows, "name string, part string, version string").coalesce(1)
         .write.parquet(f"{self.root}/version={version}/parts"))
        refresh.commit(self.spark, self.root, version)


def _merged(old: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming taps, the later one of each key, with ``n_old`` and whether the count ``changed``."""
    l, r = (F.struct(f"{side}.received_at", f"{side}.n_taps") for side in "lr")
    newer = F.col("r.n_taps").isNotNull() & (F.col("l.n_taps").isNull() | (r > l))
    pick = lambda c: F.when(newer, F.col(f"r.{c}")).otherwise(F.col(f"l.{c}")).alias(c)
    return (_joined(old, incoming, TAP_KEY, "full")
            .select(*(F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in TAP_KEY), pick("n_taps"), pick("received_at"), "l.change_pct",
                    F.col("l.n_taps").alias("n_old"))
            .withColumn("changed", ~F.col("n_taps").eqNullSafe(F.col("n_old"))))


def _recompared(stored: Stored, merged: DataFrame, touched: set[str]) -> DataFrame:
    """Taps whose change over earlier counts may differ now: changed ones and the next seven of their station and hour.

    The months from the one before the first change to the one after the last
    hold enough of most series.  Of series with fewer than seven taps before or
    after their changes there, the earlier or later months are read too.
    """
    series = ["station_id", "hour"]
    months = sorted(stored.months() | touched)
    at = [k for k, m in enumerate(months) if m in touched]
    low, high = (max(0, at[0] - 1), at[-1] + 2) if at else (0, 0)
    columns = [*TAP_KEY, "n_taps", "changed"]
    unchanged = lambda months: stored.read("taps", set(months)).withColumn("changed", F.lit(False)).select(*columns)
    beside = merged.select(*columns).unionByName(unchanged(set(months[low:high]) - touched))
    w = Window.partitionBy(*series).orderBy("travel_date", "line_code")
    size = (beside.withColumn("k", F.row_number().over(w)).groupBy(*series)
            .agg(F.min(F.when(F.col("changed"), F.col("k"))).alias("first"), F.max(F.when(F.col("changed"), F.col("k"))).alias("last"),
                 F.max("k").alias("n")).where("first is not null"))
    rows = beside.join(size.select(*series), series, "left_semi")
    for others, short in ((months[:low], F.col("first") <= PREVIOUS), (months[high:], F.col("n") - F.col("last") < PREVIOUS)):
        if others:
            rows = rows.unionByName(unchanged(others).join(size.where(short).select(*series), series, "left_semi"))
    return (rows.withColumn("n_prev", F.lag("n_taps", PREVIOUS).over(w))
            .withColumn("reached", F.max("changed").over(w.rowsBetween(-PREVIOUS, 0))).where("reached")
            .select(*TAP_KEY, change_pct("n_taps", "n_prev").alias("change_pct")))


def _counted(taps: DataFrame) -> DataFrame:
    return (taps.select("*", day_of_week("travel_date").cast("int").alias("dow")).groupBy(*GROUP)
            .agg(F.sum("n_taps").alias("n_sum"), F.max("n_taps").alias("n_max"), F.min("n_taps").alias("n_min"), F.count("*").alias("n_obs")))


def _adjusted_load(stored: Stored, changes: DataFrame, taps: DataFrame) -> DataFrame:
    """The crowding groups after ``changes``; those that lost their largest or smallest count are counted anew from ``taps``."""
    dow = day_of_week("travel_date").cast("int").alias("dow")
    delta = changes.select("*", dow).groupBy(*GROUP).agg(
        F.sum(F.col("n_taps") - F.coalesce("n_old", F.lit(0))).alias("n_sum"), F.max("n_taps").alias("n_max"), F.min("n_taps").alias("n_min"),
        F.count_if(F.col("n_old").isNull()).alias("n_obs"), F.max("n_old").alias("old_max"), F.min("n_old").alias("old_min"))
    lost = (F.col("r.old_max") == F.col("l.n_max")) & (F.col("r.n_max") < F.col("l.n_max")) | (
        (F.col("r.old_min") == F.col("l.n_min")) & (F.col("r.n_min") > F.col("l.n_min")))
    both = _joined(stored.read("load"), delta, GROUP, "full").select(
        *(F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in GROUP),
        *((F.coalesce(f"l.{c}", F.lit(0)) + F.coalesce(f"r.{c}", F.lit(0))).alias(c) for c in ("n_sum", "n_obs")),
        F.greatest("l.n_max", "r.n_max").alias("n_max"), F.least("l.n_min", "r.n_min").alias("n_min"),
        F.coalesce(lost, F.lit(False)).alias("lost")).checkpoint()
    again = both.where("lost").select(*GROUP)
    kept = both.where("not lost").select(*GROUP, "n_sum", "n_max", "n_min", "n_obs")
    if again.isEmpty():
        return kept
    return kept.unionByName(_counted(_joined(taps.select("*", dow), again, GROUP, "left_semi").drop("dow")))


def _take_in(stored: Stored, incoming: DataFrame, version: str) -> DataFrame:
    """Write the months that ``incoming`` reaches, with new comparisons where needed; returns the merged taps."""
    touched = {r[0] for r in incoming.select(month()).distinct().collect()}
    merged = _merged(stored.read("taps", touched), incoming).checkpoint()
    compared = _recompared(stored, merged, touched).checkpoint()
    reached = touched | {r[0] for r in compared.select(month()).distinct().collect()}
    rows = merged.drop("n_old", "changed").unionByName(stored.read("taps", reached - touched))
    rows = _joined(rows, compared, TAP_KEY, "left").select(
        *(f"l.{c}" for c in [*TAP_KEY, "n_taps", "received_at"]), F.coalesce("r.change_pct", "l.change_pct").alias("change_pct"))
    stored.write("taps", rows, month(), version)
    return merged


def update(spark: SparkSession, root: str, raw_taps: DataFrame, lines: DataFrame, punctuality: DataFrame) -> None:
    """Take ``raw_taps`` into the tables under ``root``; the first call builds them.

    Taking in the same rows again changes nothing, and a failed run leaves the
    earlier version current.  Counts are compared as in ``enrich``.
    """
    stored, version = Stored(spark, root), refresh.new_version()
    incoming = current_taps(good_taps(raw_taps), ("station_id",))
    merged = None if not stored.parts else _take_in(stored, incoming.checkpoint(), version)
    if merged is None:
        # Nothing to merge with or to adjust: the taps are compared and written in one go.
        previous = F.lag("n_taps", PREVIOUS).over(Window.partitionBy("station_id", "hour").orderBy("travel_date", "line_code"))
        rows = incoming.withColumn("n_prev", previous).withColumn("change_pct", change_pct("n_taps", "n_prev")).drop("n_prev")
        stored.write("taps", rows, month(), version)
    taps = stored.read("taps", {part for (name, part), v in stored.parts.items() if name == "taps" and v == version})
    dow = day_of_week("travel_date")
    dated = taps.select("*", dow.alias("dow"), day_name(dow).alias("day_name"), is_vacation("travel_date").alias("is_vacation"))
    stored.write("trend_mart", dated_marts.trend_mart(dated), month(), version)
    lines, punctuality = bounded_broadcasts([lines.select("line_code", "line_letter"), punctuality.withColumnRenamed("service_date", "travel_date")])
    days = taps.select("travel_date", "line_code").distinct().join(lines, "line_code").join(punctuality, ["travel_date", "line_letter"])
    stored.write("punctuality_mart", dated_marts.punctuality_mart(days), month(), version)
    load = _counted(taps) if merged is None else _adjusted_load(stored, merged.where("changed"), stored.read("taps"))
    stored.write("load", load, F.lit("all"), version)
    stored.commit(version)


def marts(spark: SparkSession, root: str, stations: DataFrame) -> dict[str, DataFrame]:
    """The three marts as last committed under ``root``."""
    stored = Stored(spark, root)
    named = stored.read("load").join(stations.select("station_id", "station_name"), "station_id", "left")
    load = named.select("line_code", "station_id", "station_name", "hour", "dow", day_name(F.col("dow")).alias("day_name"),
                        (F.col("n_sum") / F.col("n_obs")).alias("n_avg"), "n_max", "n_min", "n_obs")
    return {"load_mart": load, "punctuality_mart": stored.read("punctuality_mart"), "trend_mart": stored.read("trend_mart")}


KEYS = {"load_mart": GROUP, "punctuality_mart": ["travel_date", "line_code"], "trend_mart": ["travel_date", "line_code", "station_id"]}


def differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its rows now, those with a new key, and those with another value than before."""
    def one(name: str) -> DataFrame:
        def same(c: str, kind: str) -> Column:
            l, r = F.col(f"l.{c}"), F.col(f"r.{c}")
            return l.eqNullSafe(r) | F.coalesce(F.abs(l - r) < 1e-6, F.lit(False)) if kind == "double" else l.eqNullSafe(r)
        old = F.col("r._old").isNotNull()
        equal = reduce(Column.__and__, [same(c, kind) for c, kind in after[name].dtypes if c not in KEYS[name]])
        return _joined(after[name], before[name].withColumn("_old", F.lit(1)), KEYS[name], "left").agg(
            F.lit(name).alias("mart"), F.count("*").alias("n_rows"), F.count_if(~old).alias("n_added"), F.count_if(old & ~equal).alias("n_changed"))
    return reduce(DataFrame.unionByName, map(one, KEYS))


def refresh_by_change(spark: SparkSession, root: str, raw_taps: DataFrame, stations: DataFrame, lines: DataFrame,
                      punctuality: DataFrame) -> DataFrame:
    """:func:`update`, and what it did to each mart: ``mart, n_rows, n_added, n_changed``."""
    before = marts(spark, root, stations)
    update(spark, root, raw_taps, lines, punctuality)
    return differences(before, marts(spark, root, stations))
