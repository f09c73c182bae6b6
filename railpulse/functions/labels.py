"""Bands, classes and rounding used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.functions.parse import col_of

PUNCTUALITY_TARGET = 95.0
PUNCTUALITY_CRITICAL = 80.0
SATURATION_TAPS = 5000
SATURATION_SHARE = 7.0
PEAK_HOURS = [7, 8, 17, 18]
OFF_PEAK_HOURS = [23, 0, 1, 2, 3, 4, 5]
_SLOT_PATTERN = r"^([0-9]{1,2})H-([0-9]{1,2})H$"


# Band edges (low, high) used by the dashboards: profile share in percent, hourly taps, delay minutes.
BAND_PRESETS = {
    "share": (3.0, 7.0),
    "count": (1000.0, 5000.0),
    "delay": (1.0, 3.0),
}


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even (banker's rounding) to ``digits`` decimals."""
    return F.bround(col_of(c), digits)


def punctuality_band(c, target: float = PUNCTUALITY_TARGET, critical: float = PUNCTUALITY_CRITICAL) -> Column:
    """'good' at or above target, 'watch' at or above critical, else 'critical'; null stays null."""
    x = col_of(c)
    return (F.when(x >= target, "good").when(x >= critical, "watch")
            .when(x.isNotNull(), "critical"))


def band(c, low: float, high: float, names=("low", "medium", "high")) -> Column:
    """``names[0]`` below ``low``, ``names[2]`` above ``high``, else ``names[1]``; null stays null."""
    x = col_of(c)
    return F.when(x < low, names[0]).when(x > high, names[2]).when(x.isNotNull(), names[1])


def preset_band(c, preset: str) -> Column:
    """``band`` with the named preset edges."""
    low, high = BAND_PRESETS[preset]
    return band(c, low, high)


def trend_class(change) -> Column:
    """'sharp drop' below -10, 'slight drop' below 0, 'stable' at 0, else 'rise'."""
    x = col_of(change)
    return (F.when(x < -10, "sharp drop").when(x < 0, "slight drop").when(x == 0, "stable")
            .when(x.isNotNull(), "rise"))


def variation_alert(change, limit: float = 20.0) -> Column:
    """'event' above +limit percent, 'disruption' below -limit, else null."""
    x = col_of(change)
    return F.when(x > limit, "event").when(x < -limit, "disruption")


def is_saturated(c, threshold: float, inclusive: bool = False) -> Column:
    """1 when the measure exceeds the threshold (or reaches it when inclusive), else 0; null gives 0."""
    x = col_of(c)
    cond = x >= threshold if inclusive else x > threshold
    return F.when(cond, 1).otherwise(0)


def slot_hour(slot) -> Column:
    """Leading hour of a ``<h>H-<h2>H`` slot with both hours 0-23, else null."""
    s = col_of(slot)
    h1 = F.regexp_extract(s, _SLOT_PATTERN, 1)
    h2 = F.regexp_extract(s, _SLOT_PATTERN, 2)
    ok = s.rlike(_SLOT_PATTERN) & (h1.cast("int") <= 23) & (h2.cast("int") <= 23)
    return F.when(ok, h1.cast("int"))


def is_hour_slot(slot) -> Column:
    return slot_hour(slot).isNotNull()


def period_of_day(hour) -> Column:
    """'peak' at 7, 8, 17, 18; 'off_peak' at 23 and 0-5; 'normal' otherwise; null stays null."""
    h = col_of(hour)
    return (F.when(h.isin(PEAK_HOURS), "peak").when(h.isin(OFF_PEAK_HOURS), "off_peak")
            .when(h.isNotNull(), "normal"))


def share_to_count(pct, scale: int = 100) -> Column:
    """Pseudo-count: ``pct * scale`` rounded half to even, as a whole number."""
    return F.bround(col_of(pct) * scale, 0).cast("long")
