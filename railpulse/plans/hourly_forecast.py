"""Next week's hourly taps per station and line, from the last weeks' counts of the same weekday and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.calendar import is_vacation
from railpulse.functions.labels import SATURATION_TAPS, is_saturated

SERIES = ["line_code", "station_id", "hour"]
# Weeks that a forecast looks back, and the weeks that a median needs; with fewer, the last one counts alone.
WEEKS, ENOUGH_WEEKS = 6, 3


def last_day(taps: DataFrame) -> dt.date | None:
    return taps.agg(F.max("travel_date")).first()[0]


def with_middle(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """``rows`` with ``middle``, the value where it is the middle one of its group or one of two, else null; their mean is the median.

    One sort serves all groups, which are many and small: an aggregate would build, ship and merge a table of counts for each.
    """
    group = Window.partitionBy(*by).orderBy(value)
    place, n = F.row_number().over(group), F.count("*").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (rows.select("*", place.alias("_place"), n.alias("_n"))
            .withColumn("middle", F.when((2 * F.col("_place")).between(F.col("_n"), F.col("_n") + 2), F.col(value))).drop("_place", "_n"))


def vacation_factor(taps: DataFrame) -> float:
    """How many taps a vacation day has for each one of an ordinary day; 1 when only one kind is known.

    Series are compared with themselves by weekday, so that it doesn't matter
    which ones were in the feed at the time, and by medians, so that events don't count.
    """
    days = taps.select(*SERIES, F.dayofweek("travel_date").alias("dow"), is_vacation("travel_date").alias("is_vacation"), "n_taps")
    middle = with_middle(days, [*SERIES, "dow", "is_vacation"], "n_taps").where("middle is not null")
    count = lambda flag: F.avg(F.when(F.col("is_vacation") == flag, F.col("middle")))
    both = middle.groupBy(*SERIES, "dow").agg(count(1).alias("vacation"), count(0).alias("ordinary")).dropna()
    vacation, ordinary = both.agg(F.sum("vacation"), F.sum("ordinary")).first()
    return vacation / ordinary if vacation and ordinary else 1.0


def weekly_forecast(taps: DataFrame, threshold: int = SATURATION_TAPS) -> DataFrame:
    """Expected taps for the seven days after the last one, for each series with a row in the last seven.

    Counts of vacation days are brought to the level of ordinary days.  The
    forecast is the median of the last six counts of the weekday, which a holiday
    or an event doesn't move; with one or two of them it is the latest, and with
    none the median over all weekdays.  It is then brought to the level of the day
    that it is for.
    """
    last = last_day(taps)
    if last is None:
        return taps.select("travel_date", "hour", "line_code", "station_id", F.lit(0.0).alias("n_forecast"), F.lit(0).alias("will_saturate"))
    factor = vacation_factor(taps)
    level = lambda day: F.when(is_vacation(day) == 1, F.lit(factor)).otherwise(F.lit(1.0))
    recent = (taps.where(F.col("travel_date") > F.lit(last - dt.timedelta(days=7 * WEEKS)))
              .select("travel_date", *SERIES, (F.col("n_taps") / level("travel_date")).alias("n")))
    # The day to forecast that falls on the same weekday.
    ahead = F.date_add(F.lit(last), (7 - F.pmod(F.datediff(F.lit(last), "travel_date"), F.lit(7))).cast("int"))
    by_day = (with_middle(recent.withColumn("ahead", ahead), [*SERIES, "ahead"], "n").groupBy(*SERIES, F.col("ahead").alias("travel_date"))
              .agg(F.when(F.count("*") >= ENOUGH_WEEKS, F.avg("middle")).otherwise(F.max_by("n", "travel_date")).alias("same_day")))
    by_hour = (with_middle(recent, SERIES, "n").groupBy(*SERIES).agg(F.avg("middle").alias("any_day"), F.max("travel_date").alias("seen"))
               .where(F.col("seen") > F.lit(last - dt.timedelta(days=7))))
    days = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=7))))
    expected = F.coalesce("same_day", "any_day") * level("travel_date")
    return (by_hour.select(*SERIES, "any_day", days.alias("travel_date")).join(by_day, [*SERIES, "travel_date"], "left")
            .select("travel_date", "hour", "line_code", "station_id", expected.alias("n_forecast"),
                    is_saturated(expected, threshold).cast("int").alias("will_saturate")))


def forecast_errors(taps: DataFrame) -> tuple[float, float] | None:
    """Forecast the last known week from the rest: absolute errors of the forecast and of repeating the week before.

    Both are added up over the rows that were also there a week earlier; None if there are none.
    """
    last = last_day(taps)
    if last is None:
        return None
    cut = F.lit(last - dt.timedelta(days=7))
    key = ["travel_date", *SERIES]
    rest = taps.where(F.col("travel_date") <= cut)
    earlier = rest.select(F.date_add("travel_date", 7).alias("travel_date"), *SERIES, F.col("n_taps").alias("n_before"))
    known = taps.where(F.col("travel_date") > cut).select(*key, "n_taps").join(earlier, key)
    if last_day(rest) != last - dt.timedelta(days=7):
        return None
    row = (known.join(weekly_forecast(rest), key)
           .agg(F.sum(F.abs(F.col("n_forecast") - F.col("n_taps"))), F.sum(F.abs(F.col("n_before") - F.col("n_taps")).cast("double"))).first())
    return None if row[0] is None else (row[0], row[1])
