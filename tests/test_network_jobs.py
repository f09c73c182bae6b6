"""Joins on time, the training set, the forecast and stored pages, on small made-up tables."""

import datetime as dt

import pytest

from railpulse import jobs, schemas
from railpulse.operators import fare_zones, feed_files, network_map, reach
from railpulse.operators.paging import PageRequestError
from railpulse.plans import hourly_forecast, pages, refresh, training_set
from railpulse.session import table_folder

DAY = dt.date(2024, 1, 8)
at = lambda day, hour=0, minute=0: dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)


@pytest.fixture
def taps(spark):
    """A function from rows of (date, hour, line, station, count) to current taps."""
    def make(rows):
        return spark.createDataFrame([(*r, at(9)) for r in rows], schemas.CURRENT_TAPS)
    return make


@pytest.fixture
def tables(spark, scratch):
    spark.conf.set("spark.railpulse.tables.dir", f"{scratch}/tables")
    yield scratch
    spark.conf.unset("spark.railpulse.tables.dir")


def test_later_publications_change_no_feature(spark, taps):
    rows = taps([(DAY, 22, "801", 1, 10), (DAY, 23, "801", 1, 6000), (DAY + dt.timedelta(1), 0, "801", 1, 20), (DAY - dt.timedelta(6), 0, "801", 1, 77)])
    lines = spark.createDataFrame([("801", " a ", "Line A", "rail")], schemas.LINE_DIRECTORY)
    news = [(DAY - dt.timedelta(1), "A", 80.0, None, None, at(8, 23)),             # known when hour 22 ends
            (DAY - dt.timedelta(1), "A", 85.0, None, None, at(8, 23, 1)),          # a correction, one minute too late for it
            (DAY - dt.timedelta(2), "A", 10.0, None, None, at(9, 0, 30)),          # late news of an older day
            (DAY, "a", 101.0, None, None, at(9, 1))]                               # the newest day, with an impossible rate
    published = spark.createDataFrame(news, schemas.PUNCTUALITY_DAILY)
    got = {(r.travel_date, r.hour): tuple(r)[7:] for r in training_set.next_hour_training_set(rows, lines, published).collect()}
    assert got[DAY, 22] == (None, None, 80.0, 1)
    assert got[DAY, 23] == (10, 77, 85.0, 0)  # seven days before midnight of the ninth is midnight of the second
    assert got[DAY + dt.timedelta(1), 0] == (6000, None, None, None)
    assert got[DAY - dt.timedelta(6), 0] == (None, None, None, None)


def test_rezoning_leaves_earlier_days_alone(spark, taps):
    versions = spark.createDataFrame([(1, "1", at(5)), (1, "9", at(8, 6)), (1, "2", at(8, 23, 59)), (1, None, at(10)), (2, "1", at(9))],
                                     "station_id bigint, fare_zone string, updated_at timestamp")
    days = [dt.date(2024, 1, d) for d in (4, 7, 8, 9, 10)]
    got = fare_zones.zone_load(taps([(d, h, "801", s, 10 * s) for d in days for s in (1, 2) for h in (7, 8)]), versions)
    assert sorted((r.travel_date.day, r.fare_zone or "", r.n_total, r.n_stations) for r in got.collect()) == [
        (4, "", 60, 2), (7, "", 40, 1), (7, "1", 20, 1), (8, "", 40, 1), (8, "2", 20, 1), (9, "1", 40, 1), (9, "2", 20, 1), (10, "", 20, 1), (10, "1", 40, 1)]


def test_map_findings_ignore_repeated_and_overlapping_periods(spark, taps):
    day = lambda d: dt.date(2024, 1, d)
    served = [(1, "801 ", day(1), day(3)), (1, "801", day(1), day(3)), (1, "801", day(2), day(5)), (1, "801", day(9), None), (2, "801", day(1), None)]
    got = network_map.check_map(taps([(day(d), 7, "801", 1, 1) for d in (3, 5, 6, 8, 9, 30)] + [(day(6), 8, "801", 1, 1), (day(1), 7, "802", 1, 1)]),
                                spark.createDataFrame(served, schemas.LINE_STATIONS))
    assert sorted(map(tuple, got.collect())) == [("no_taps", "801", 2, 0, None, None), ("off_map", "801", 1, 3, day(6), day(8)), ("off_map", "802", 1, 1, day(1), day(1))]


def test_files_are_told_apart_by_their_opening_times(spark):
    tap = lambda hour, n, received: (DAY, hour, "801", 1, n, received)
    raw = [tap(7, 5, at(1)), tap(7, 6, at(2)), tap(7, 6, at(2)), tap(7, 7, at(3)), tap(8, 1, at(3)), tap(99, 1, at(2, 5)), tap(9, 1, at(30))]
    files = [(1, "a", at(2)), (2, "unused", at(3)), (3, "b", at(3)), (4, "empty", at(4)), (5, "c", at(5))]
    got = feed_files.trace_files(spark.createDataFrame(raw, schemas.HOURLY_TAPS), spark.createDataFrame(files, schemas.TAP_FILES))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0] or 0) == [
        (None, None, 1, 0, 0, 0), (1, "a", 3, 1, 0, 1), (2, "unused", 0, 0, 0, 0), (3, "b", 2, 0, 2, 1), (4, "empty", 0, 0, 0, 0), (5, "c", 1, 0, 1, 0)]
    assert feed_files.trace_files(spark.createDataFrame(raw, schemas.HOURLY_TAPS), spark.createDataFrame([], schemas.TAP_FILES)).first().n_rows == 7


def test_forecast_brings_vacations_to_the_level_of_ordinary_days(taps):
    # Seven weeks of ordinary days with 100 taps, then a vacation with 80; one event in between.
    days = [dt.date(2024, 1, 8) + dt.timedelta(d) for d in range(49)]
    rows = taps([(d, 8, "801", 1, 999 if d == dt.date(2024, 1, 20) else 80 if d.month == 2 else 100) for d in days])
    got = hourly_forecast.weekly_forecast(rows).collect()
    assert [r.travel_date for r in sorted(got)] == [days[-1] + dt.timedelta(k) for k in range(1, 8)]
    assert all(r.n_forecast == pytest.approx(100 if r.travel_date.month == 3 else 80) and r.will_saturate == 0 for r in got)
    assert hourly_forecast.forecast_errors(rows) == pytest.approx((0, 0))
    assert hourly_forecast.weekly_forecast(rows.where("false")).count() == 0 and hourly_forecast.forecast_errors(rows.where("false")) is None


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    from railpulse.plans import inputs

    error, repeating = hourly_forecast.forecast_errors(inputs.taps(spark, f"{data_root}/sf0.01").cache())
    assert error < 0.9 * repeating


def test_any_period_is_counted_from_daily_sketches(taps):
    rows = [(DAY + dt.timedelta(s % 30), 7, f"80{s % 3}", s, 0) for s in range(3000)]
    daily = reach.daily_stations(taps(rows + rows[:50])).cache()
    first, last = DAY + dt.timedelta(5), DAY + dt.timedelta(20)
    for line in (None, "801"):
        exact = len({r[3] for r in rows if first <= r[0] <= last and line in (None, r[2])})
        assert abs(reach.stations_between(daily, first, last, line) - exact) <= 0.05 * exact
    for r in reach.stations_by_period(daily).where("period = 'month'").collect():
        exact = len({x[3] for x in rows if x[0].replace(day=1) == r.period_start and r.line_code in (None, x[2])})
        assert abs(r.n_stations - exact) <= 0.05 * exact


def test_pages_hold_each_row_once_in_order(spark, tables, small_dir):
    rows = spark.range(2500).selectExpr("date '2024-01-01' + cast(id % 7 as int) travel_date", "cast(id as string) line_code", "cast(id % 50 as int) punct_rank")
    for size in (999, 100):  # the second run replaces the first one's pages
        listed = pages.publish_pages(spark, tables, {"punctuality_mart": rows.repartition(5)}, size).orderBy("page").collect()
    assert [r.n_rows for r in listed] == [100] * 25 and listed[0].travel_date == dt.date(2024, 1, 7)
    want = [tuple(r) for r in rows.orderBy("travel_date", "punct_rank", "line_code").collect()]
    want.sort(key=lambda r: (-r[0].toordinal(), r[2], r[1]))
    got = [tuple(r) for p in (1, 2, 25) for r in pages.read_page(spark, tables, "punctuality_mart", p).collect()]
    assert got == want[:200] + want[2400:]
    plan = pages.read_page(spark, tables, "punctuality_mart", 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(page,2)" in plan
    with pytest.raises(PageRequestError):
        jobs.publish_mart_pages(spark, small_dir, 10_001)


def test_ingested_and_exported_tables_are_found_again(spark, tables, small_dir):
    for job, folder, name in ((jobs.ingest_hourly_taps, "hourly_taps", "taps"), (jobs.enrich_hourly_taps, "enriched_taps", "enriched_taps")):
        first, second = job(spark, small_dir), job(spark, small_dir)
        assert refresh.read_published(spark, table_folder(spark, small_dir, folder), name).count() == second.count() == first.count()
    assert {r.mart: r.n_rows for r in jobs.slot_marts_refresh(spark, small_dir).collect()}["top_load_mart"] == jobs.top_load_mart(spark, small_dir).count()
