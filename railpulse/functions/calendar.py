"""Calendar columns used by the enrichment and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.functions.parse import col_of

# French weekday names, indexed by Spark's day of week (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]

# Display order of weekdays, Monday first.
WEEKDAY_ORDER = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

# Months treated as school-vacation months, plus the Christmas break from 20 December.
VACATION_MONTHS = [2, 4, 7, 8]
CHRISTMAS_BREAK_FROM_DAY = 20


def day_of_week(d) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(col_of(d))


def day_name(dow, names: list[str] = DAY_NAMES) -> Column:
    """Weekday name for a 1-based day number; null stays null."""
    d = col_of(dow)
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), d))


def is_vacation(d) -> Column:
    """1 in vacation months and from 20 December to year end, else 0 (also for null)."""
    d = col_of(d)
    flag = F.month(d).isin(VACATION_MONTHS) | ((F.month(d) == 12) & (F.dayofmonth(d) >= CHRISTMAS_BREAK_FROM_DAY))
    return F.when(flag, 1).otherwise(0)


def is_holiday(d, holidays: list | None = None) -> Column:
    """1 on day 1 or day 365 of the year (31 Dec, or 30 Dec in leap years), else 0.

    A caller may pass an explicit list of holiday dates instead.
    """
    d = col_of(d)
    flag = d.isin(holidays) if holidays is not None else F.dayofyear(d).isin(1, 365)
    return F.when(flag, 1).otherwise(0)


def hour_index(d, hour) -> Column:
    """Hours since 1970-01-01 00:00: days since the epoch * 24 + hour."""
    return F.unix_date(col_of(d)).cast("long") * 24 + col_of(hour)


def weekday_order(name, order: list[str] = WEEKDAY_ORDER) -> Column:
    """1-based position of a weekday name in ``order`` (0 when absent)."""
    return F.array_position(F.array(*[F.lit(n) for n in order]), col_of(name)).cast("int")


def day_type(d) -> Column:
    """Profile day type of a date: DIJFP on Sundays and holidays, SAVS / SAHV on Saturdays in or
    out of vacations, JOVS / JOHV on other days in or out of vacations; null stays null."""
    d = col_of(d)
    vacation = is_vacation(d) == 1
    return (F.when(d.isNull(), None)
            .when((F.dayofweek(d) == 1) | (is_holiday(d) == 1), "DIJFP")
            .when(F.dayofweek(d) == 7, F.when(vacation, "SAVS").otherwise("SAHV"))
            .otherwise(F.when(vacation, "JOVS").otherwise("JOHV")))


def hour_slot(hour) -> Column:
    """The profile's slot label of an hour: ``7H-8H``, ``23H-0H``."""
    h = col_of(hour)
    return F.concat(h.cast("string"), F.lit("H-"), ((h + 1) % 24).cast("string"), F.lit("H"))
