"""Marts brought up to date by change against marts built from all taps; the taps are made up."""

import datetime as dt
import math
import random

from railpulse import schemas
from railpulse.operators.enrich import enrich
from railpulse.operators.taps import current_taps_from_raw
from railpulse.plans import dated_marts, marts_by_change as by_change

STATIONS = "station_id bigint, station_name string, town string, fare_zone string"
PUNCTUALITY = "service_date date, line_letter string, on_time_pct double, n_delays bigint, delay_min double"


def contents(mart, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in mart.collect()}


def equal(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, abs_tol=1e-6)


def test_updates_equal_a_full_build(spark, scratch):
    rng = random.Random(3)
    day = lambda k: dt.date(2024, 1, 5) + dt.timedelta(days=k)
    tap = lambda k, late: (day(k), rng.choice([8, 9]), rng.choice(["801", "802", " 802"]), rng.choice([1, 2, 3, 99]), rng.randrange(20),
                           dt.datetime(2024, 1, 5) + dt.timedelta(days=k + late, minutes=rng.randrange(999)))
    first = [tap(rng.randrange(200), 1) for _ in range(500)] + [(day(0), 8, "801", 5, 7, dt.datetime(2024, 1, 6))]
    # New days; a correction of an early day that reaches a sparse series' next taps; invalid and undated rows; nothing; the same again.
    second = [tap(200 + k % 3, 1) for k in range(30)] + [(None, 8, "801", 1, 3, dt.datetime(2024, 9, 1)), (day(3), 24, "801", 1, 3, None)]
    third = [tap(rng.randrange(60, 90), 300) for _ in range(12)] + [(day(190), 8, "801", 5, 9, dt.datetime(2024, 9, 2))]
    stations = spark.createDataFrame([(1, "A", None, None), (2, "B", None, None), (5, None, None, None)], STATIONS)
    lines = spark.createDataFrame([("801", "A"), ("802", "B")], "line_code string, line_letter string")
    punctuality = spark.createDataFrame([(day(k), x, float(rng.randrange(80, 90)), k, None) for k in range(0, 210, 2) for x in "AB"], PUNCTUALITY)
    seen, old = [], {name: {} for name in by_change.KEYS}
    for batch in (first, second, third, [], third):
        seen += batch
        frame = lambda rows: spark.createDataFrame(rows, schemas.HOURLY_TAPS)
        report = {r.mart: r for r in by_change.refresh_by_change(spark, scratch, frame(batch), stations, lines, punctuality).collect()}
        enriched = enrich(current_taps_from_raw(frame(seen)), stations, lines, punctuality)
        for name, keys in by_change.KEYS.items():
            want = contents(getattr(dated_marts, name)(enriched), keys)
            got = contents(by_change.marts(spark, scratch, stations)[name], keys)
            assert got.keys() == want.keys(), name
            assert all(equal(got[k][c], want[k][c]) for k in want for c in want[k]), name
            changed = sum(not all(equal(want[k][c], old[name][k][c]) for c in want[k]) for k in want if k in old[name])
            assert tuple(report[name]) == (name, len(want), len(want.keys() - old[name].keys()), changed)
            old[name] = want


def test_only_reached_months_are_written(spark, scratch):
    row = lambda month, hour: (dt.date(2024, month, 1), hour, "801", 1, 5, dt.datetime(2024, month, 2))
    lines = spark.createDataFrame([("801", "A")], "line_code string, line_letter string")
    punctuality = spark.createDataFrame([], PUNCTUALITY)
    for rows in ([row(m, 8) for m in range(1, 7)], [row(6, 9)]):
        by_change.update(spark, scratch, spark.createDataFrame(rows, schemas.HOURLY_TAPS), lines, punctuality)
    versions = {part: v for (name, part), v in by_change.Stored(spark, scratch).parts.items() if name == "taps"}
    assert len({versions[f"2024-0{m}"] for m in range(1, 6)}) == 1 and versions["2024-06"] > versions["2024-01"]


def test_first_build_merges_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(by_change, "_merged", None)
    taps = spark.createDataFrame([(dt.date(2024, 1, k), 8, "801", 1, k, dt.datetime(2024, 2, 1)) for k in range(1, 9)], schemas.HOURLY_TAPS)
    lines = spark.createDataFrame([("801", "A")], "line_code string, line_letter string")
    by_change.update(spark, scratch, taps, lines, spark.createDataFrame([], PUNCTUALITY))
    changes = {r.travel_date.day: r.change_pct for r in by_change.Stored(spark, scratch).read("taps").collect()}
    assert changes == {**dict.fromkeys(range(1, 8), 0.0), 8: 700.0}
