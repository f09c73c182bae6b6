"""Stations in use over any period, from daily sketches that merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
PERIODS = ["week", "month", "year"]


def daily_stations(taps: DataFrame) -> DataFrame:
    """One sketch of the stations with a tap row per day and line."""
    return taps.groupBy("travel_date", "line_code").agg(F.hll_sketch_agg("station_id", F.lit(SKETCH_BITS)).alias("stations"))


def stations_between(daily: DataFrame, first: dt.date, last: dt.date, line: str | None = None) -> int:
    """About how many stations were in use from ``first`` to ``last``, both included, on one line or on the network."""
    days = daily.where(F.col("travel_date").between(F.lit(first), F.lit(last)))
    days = days if line is None else days.where(F.col("line_code") == line)
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("stations"))).first()[0] or 0


def stations_by_period(daily: DataFrame) -> DataFrame:
    """Stations in use per week, month and year, for each line and, with a null line, for the network."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("travel_date", p).alias("period_start")) for p in PERIODS])
    keys = ["period", "period_start"]
    lines = (daily.select("line_code", "stations", F.inline(starts)).groupBy(*keys, "line_code")
             .agg(F.hll_union_agg("stations").alias("stations")))
    network = lines.groupBy(*keys).agg(F.hll_union_agg("stations").alias("stations")).select(*keys, F.lit(None).cast("string").alias("line_code"), "stations")
    return lines.union(network).select(*keys, "line_code", F.hll_sketch_estimate("stations").alias("n_stations"))
