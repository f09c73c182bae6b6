"""Scalar expressions: parsing, calendar flags, thresholds and bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse.functions import calendar, labels, parse


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decimal_comma_and_unreadable_text(spark):
    got = one_column(spark, ["92,5", " 5.3 ", "12.0", "ND", "", "NaN", "inf", None, "abc"], "string",
                     parse.parse_decimal_comma)
    assert got == [92.5, 5.3, 12.0, None, None, None, None, None, None]


def test_parse_month(spark):
    got = one_column(spark, ["2024-02", " 2019-12 ", "2019-13", "03/2019", "2019-1", None], "string",
                     parse.parse_month)
    assert got == [dt.date(2024, 2, 1), dt.date(2019, 12, 1), None, None, None, None]


def test_day_of_week_and_french_names(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (None,)], "d date")
    rows = df.select(calendar.day_of_week("d").alias("dow"),
                     calendar.day_name(calendar.day_of_week("d")).alias("name")).collect()
    assert [tuple(r) for r in rows] == [(4, "Mercredi"), (5, "Jeudi"), (None, None)]


@pytest.mark.parametrize("day,flag", [
    (dt.date(2025, 7, 15), 1), (dt.date(2025, 12, 25), 1), (dt.date(2025, 3, 10), 0),
    (dt.date(2023, 12, 19), 0), (dt.date(2023, 12, 20), 1), (dt.date(2024, 2, 29), 1), (None, 0)])
def test_vacation_flag(spark, day, flag):
    assert one_column(spark, [day], "date", calendar.is_vacation) == [flag]


@pytest.mark.parametrize("day,flag", [
    (dt.date(2024, 1, 1), 1), (dt.date(2024, 12, 30), 1), (dt.date(2024, 12, 31), 0),
    (dt.date(2023, 12, 30), 0), (dt.date(2023, 12, 31), 1), (None, 0)])
def test_holiday_is_day_one_or_365(spark, day, flag):
    assert one_column(spark, [day], "date", calendar.is_holiday) == [flag]


def test_saturation_thresholds_are_strict(spark):
    assert one_column(spark, [4999, 5000, 5001, None], "bigint",
                      lambda c: labels.is_saturated(c, 5000)) == [0, 0, 1, 0]
    assert one_column(spark, [5.0, 7.0, 7.01, 50.0], "double",
                      lambda c: labels.is_saturated(c, 7.0)) == [0, 0, 1, 1]
    assert one_column(spark, [49.9, 50.0], "double",
                      lambda c: labels.is_saturated(c, 50.0, inclusive=True)) == [0, 1]


def test_punctuality_band_edges(spark):
    assert one_column(spark, [95.0, 94.99, 80.0, 79.9, None], "double",
                      labels.punctuality_band) == ["good", "watch", "watch", "critical", None]


def test_load_band_and_trend_class(spark):
    assert one_column(spark, [999.0, 1000.0, 5000.0, 5000.5], "double",
                      lambda c: labels.band(c, 1000, 5000)) == ["low", "medium", "medium", "high"]
    assert one_column(spark, [-10.5, -10.0, 0.0, 0.1], "double",
                      labels.trend_class) == ["sharp drop", "slight drop", "stable", "rise"]
    assert one_column(spark, [20.0, 20.1, -20.0, -20.1], "double",
                      labels.variation_alert) == [None, "event", None, "disruption"]


def test_round_half_even_and_pseudo_count(spark):
    assert one_column(spark, [2.5, 3.5, -2.5], "double", lambda c: labels.round_half_even(c, 0)) == [2.0, 4.0, -2.0]
    assert one_column(spark, [5.315, 0.125, 1.0], "double", labels.share_to_count) == [532, 12, 100]


def test_slot_hour_and_period(spark):
    got = one_column(spark, ["7H-8H", "23H-0H", "0H-1H", "ND", "24H-1H", None], "string", labels.slot_hour)
    assert got == [7, 23, 0, None, None, None]
    periods = one_column(spark, [7, 9, 17, 19, 23, 0, 5, 6, None], "int", labels.period_of_day)
    assert periods == ["peak", "normal", "peak", "normal", "off_peak", "off_peak", "off_peak", "normal", None]


def test_sizing_for_large_and_small_inputs():
    from railpulse.session import sizing_conf

    big = sizing_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert sizing_conf(1024 ** 4)["spark.sql.shuffle.partitions"] == "12288"
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 ** 2)
    assert sizing_conf(10 * 1024 ** 2)["spark.sql.shuffle.partitions"] == "200"


@pytest.mark.parametrize("day,expected", [
    (dt.date(2024, 3, 10), "DIJFP"),   # Sunday
    (dt.date(2024, 1, 1), "DIJFP"),    # Monday, day 1 of the year
    (dt.date(2024, 3, 9), "SAHV"),     # Saturday out of vacation
    (dt.date(2024, 2, 10), "SAVS"),    # Saturday in February
    (dt.date(2024, 3, 11), "JOHV"),    # Monday out of vacation
    (dt.date(2023, 12, 20), "JOVS"),   # Wednesday in the Christmas break
    (dt.date(2023, 12, 31), "DIJFP"),  # Sunday and day 365
    (None, None)])
def test_profile_day_type_of_a_date(spark, day, expected):
    assert one_column(spark, [day], "date", calendar.day_type) == [expected]


def test_hour_slot_labels(spark):
    assert one_column(spark, [0, 7, 23], "int", calendar.hour_slot) == ["0H-1H", "7H-8H", "23H-0H"]


def test_only_plain_numbers_are_read(spark):
    from railpulse.functions.parse import parse_decimal_comma, to_number

    texts = ["5", " 5.5\t", "\n-1e3", ".5", "5.", "5d", "5f", "0x1p3", "NaN", "Infinity", "ND", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t"), parse_decimal_comma("t")).collect()
    assert [r[0] for r in rows] == [5.0, 5.5, -1000.0, 0.5, 5.0] + [None] * 8
    assert [r[1] for r in rows] == [r[0] for r in rows]
