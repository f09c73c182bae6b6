"""Operators on small hand-built rows: dedup, upsert, windows, marts, joins and paging."""

import datetime as dt

import pytest

from railpulse.operators import paging, quality
from railpulse.operators.joins import bounded_broadcast, decode_codes
from railpulse.operators.profile import clean_profile, conform_profile, normalize_headers
from railpulse.operators.stations import station_upsert
from railpulse.operators.taps import current_taps, good_taps, quarantined_taps
from railpulse.operators.windows import (hour_gaps, moving_average, next_hour_label, rank_by_value,
                                         week_over_week)
from railpulse.plans import dated_marts, reports

TAPS_DDL = "travel_date date, hour int, line_code string, station_id bigint, n_taps bigint, received_at timestamp"
D = dt.date(2024, 1, 1)


def ts(h, m=0):
    return dt.datetime(2024, 1, 2, h, m)


def taps_frame(spark, rows):
    return spark.createDataFrame(rows, TAPS_DDL)


def test_current_count_latest_wins_ties_to_larger(spark):
    rows = [
        (D, 8, "801", 1, 100, ts(1)), (D, 8, "801", 1, 100, ts(1)),          # exact copy
        (D, 8, "801", 1, 90, ts(2)),                                          # restated later
        (D, 9, " 801", 1, 10, ts(3)), (D, 9, "801 ", 1, 30, ts(3)),           # tie on arrival
        (D, 24, "801", 1, 5, ts(1)), (D, 10, "  ", 1, 5, ts(1)),              # bad hour, blank line
        (D, 10, "801", None, 5, ts(1)), (D, 10, "801", 2, -1, ts(1)), (None and D, None, "801", 2, 1, ts(1)),
    ]
    raw = taps_frame(spark, rows)
    cur = {(r.hour, r.line_code): (r.n_taps, r.received_at) for r in current_taps(good_taps(raw)).collect()}
    assert cur == {(8, "801"): (90, ts(2)), (9, "801"): (30, ts(3))}
    bad = quarantined_taps(raw).collect()
    assert len(bad) == 5
    assert {r.rule for r in bad} >= {"hour_out_of_range", "line_code_missing", "station_id_missing",
                                      "n_taps_invalid"}


def test_station_upsert_latest_name_first_access_order_free(spark):
    ddl = ("station_id bigint, station_name string, town string, fare_zone string, accessibility string, "
           "geopoint string, updated_at timestamp")
    rows = [(7, "Alpha", "T1", "1", "yes", "1, 2", ts(1)), (7, "Alpha", "T1", "1", "yes", "1, 2", ts(1)),
            (7, "Beta", "T2", "2", "no", "3, 4", ts(2)), (7, None, None, None, None, None, ts(3))]
    a = station_upsert(spark.createDataFrame(rows, ddl)).collect()
    b = station_upsert(spark.createDataFrame(list(reversed(rows)), ddl).repartition(3)).collect()
    assert a == b and len(a) == 1
    r = a[0]
    assert (r.station_name, r.town, r.fare_zone) == (None, None, None)
    assert (r.accessibility, r.geopoint, r.n_versions) == ("yes", "1, 2", 3)
    assert (r.first_seen, r.last_updated) == (ts(1), ts(3))


def test_rank_and_dense_rank_of_values(spark):
    df = spark.createDataFrame([("A", 8, v) for v in [2800, 2600, 2600, 2400]], "line_code string, hour int, n bigint")
    ranks = sorted(tuple(r) for r in rank_by_value(df, ["line_code", "hour"], "n", "r").select("n", "r").collect())
    assert ranks == [(2400, 4), (2600, 2), (2600, 2), (2800, 1)]
    dense = sorted(tuple(r) for r in rank_by_value(df, ["line_code"], "n", "r", dense=True).select("n", "r").collect())
    assert dense == [(2400, 3), (2600, 2), (2600, 2), (2800, 1)]


def test_week_over_week_uses_calendar_days(spark):
    rows = [(dt.date(2024, 1, d), 8, "801", 1, n, ts(1)) for d, n in [(1, 1200), (8, 1350), (15, 1280)]]
    rows.append((dt.date(2024, 1, 16), 8, "801", 1, 500, ts(1)))  # no row seven days earlier
    out = {r.travel_date.day: r for r in week_over_week(taps_frame(spark, rows)).collect()}
    assert out[1].change_pct == 0.0 and out[1].n_prev_week is None
    assert out[8].change_pct == pytest.approx(12.5)
    assert out[15].change_pct == pytest.approx(-5.185185, rel=1e-5)
    assert out[16].n_prev_week is None and out[16].trend_class == "stable"


def test_moving_average_three_hours_across_midnight(spark):
    rows = [(D, h, "801", 1, n, ts(1)) for h, n in [(7, 1200), (8, 1400), (9, 1500), (10, 1300)]]
    rows += [(D, 23, "801", 1, 100, ts(1)), (dt.date(2024, 1, 2), 0, "801", 1, 300, ts(1))]
    got = {(r.travel_date.day, r.hour): r.n_avg_3h for r in moving_average(taps_frame(spark, rows)).collect()}
    assert got[(1, 7)] == 1200 and got[(1, 8)] == 1300
    assert got[(1, 9)] == pytest.approx(1366.6667, rel=1e-6) and got[(1, 10)] == 1400
    assert got[(2, 0)] == 200


def test_next_hour_label_and_gaps(spark):
    rows = [(D, 7, "801", 1, 6000, ts(1)), (D, 8, "801", 1, 5000, ts(1)), (D, 9, "801", 1, 5001, ts(1)),
            (D, 12, "801", 1, 1, ts(1))]
    labels = {r.hour: (r.is_saturated, r.next_saturated) for r in next_hour_label(taps_frame(spark, rows)).collect()}
    assert labels == {7: (1, 0), 8: (0, 1), 9: (1, None), 12: (0, None)}
    g = hour_gaps(taps_frame(spark, rows)).collect()
    assert [(r.before_hour, r.after_hour, r.missing_hours) for r in g] == [(9, 12, 2)]


def test_load_mart_worked_example(spark):
    day = dt.date(2024, 1, 1)
    enriched = spark.createDataFrame(
        [("801", 1, "S", 8, 2, "Lundi", n) for n in [1200, 1350, 1280]],
        "line_code string, station_id bigint, station_name string, hour int, dow int, day_name string, n_taps bigint")
    r = dated_marts.load_mart(enriched).collect()[0]
    assert (round(r.n_avg, 1), r.n_max, r.n_min, r.n_obs) == (1276.7, 1350, 1200, 3)
    assert day.weekday() == 0


def test_punctuality_mart_counts_delays_once_and_ranks(spark):
    ddl = "travel_date date, line_code string, line_letter string, on_time_pct double, n_delays bigint, delay_min double"
    rows = [(D, "801", "A", 92.1, 10, 2.0)] * 5 + [(D, "802", "B", 93.5, 3, 1.0), (D, "803", "C", 96.8, 1, 0.5),
                                                   (D, "804", "D", 97.5, 0, 0.0), (D, "805", "E", None, 4, 1.0)]
    out = {r.line_code: (r.n_delays, r.punct_rank) for r in dated_marts.punctuality_mart(spark.createDataFrame(rows, ddl)).collect()}
    assert out == {"801": (10, 1), "802": (3, 2), "803": (1, 3), "804": (0, 4)}


def test_clean_and_conform_profile(spark):
    ddl = ("line_code string, network_code string, station_id bigint, zone_id string, station_name string, "
           "day_type string, slot string, pct string")
    rows = [(" 801", "110", 1, "z", "GARE ", "johv", "7H-8H", "5,31"),
            (" 801", "110", 1, "z", "GARE ", "johv", "7H-8H", "5,31"),    # exact repeat
            ("801", None, 2, None, "X", "SAHV", "ND", "1.5"),             # null only in a dropped column
            ("801", "110", 3, "z", "Y", "SAHV", "8H-9H", "ND"),
            (None, "110", None, "z", "  ", None, None, None)]
    raw = spark.createDataFrame(rows, ddl)
    clean = sorted(tuple(r) for r in clean_profile(raw).collect())
    assert clean == [("801", 1, "GARE", "7H-8H", "JOHV", 5.31), ("801", 2, "X", "ND", "SAHV", 1.5)]
    assert len(clean_profile(raw, drop_on="all").collect()) == 1
    conformed = conform_profile(raw).collect()
    assert len(conformed) == 5
    assert tuple(conformed[-1]) == ("", 0, "", "", "", 0.0)


def test_decode_codes_unknown_and_null(spark):
    ddl = ("line_code string, network_code string, station_id bigint, zone_id string, station_name string, "
           "day_type string, slot string, pct string")
    profile = spark.createDataFrame([("801", "1", 1, "z", "n", "dijfp", "7H-8H", "1"),
                                     (" 999", "1", 1, "z", "n", "XYZ", "7H-8H", "1"),
                                     (None, "1", 1, "z", "n", None, "7H-8H", "1")], ddl)
    lines = spark.createDataFrame([("801", "A", "A Line", "rail")], "line_code string, line_letter string, "
                                                                     "line_name string, mode string")
    got = [(r.line_label, r.day_label) for r in decode_codes(profile, lines).orderBy("station_id", "slot").collect()]
    assert sorted(got, key=str) == sorted([("A Line", "Lundi-Vendredi"), ("999", "XYZ"), ("N/A", "N/A")], key=str)


def test_paging_partitions_rows_and_rejects_bad_requests(spark):
    df = spark.range(1500).withColumnRenamed("id", "k")
    info = paging.page_info(spark, df, 1, 10).collect()[0]
    assert (info.total, info.n_pages) == (1500, 150)
    seen = []
    for p in range(1, 4):
        seen += [r.k for r in paging.page(df.where("k < 25"), ["k"], p, 10).collect()]
    assert seen == list(range(25))
    assert paging.page(df, ["k"], 200, 10).count() == 0
    assert paging.page_info(spark, df.where("k < 0"), 1, 10).collect()[0].n_pages == 0
    for page_no, size in [(0, 10), (1, 0), (1, 10001), ("1", 10)]:
        with pytest.raises(paging.PageRequestError):
            paging.page(df, ["k"], page_no, size)


def test_required_columns_gate(spark):
    wrong = spark.createDataFrame([(2015, "x")], "year int, link string")
    report = quality.check_required_columns(spark, {"punctuality_monthly": wrong},
                                            {"punctuality_monthly": ["month_text", "line_letter"]}).collect()
    assert [r.present for r in report] == [False, False]
    with pytest.raises(quality.MissingColumnsError):
        quality.require_columns("punctuality_monthly", wrong)


def test_normalize_headers_first_rule_wins(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Date ", "Taux de ponctualité", "Other"])
    rules = [("exact", "Date", "month_text"), ("contains", "ponctualit", "on_time_pct_text"),
             ("contains", "Taux", "never_used")]
    assert normalize_headers(df, rules).columns == ["month_text", "on_time_pct_text", "Other"]


def test_fallback_when_primary_empty_or_zero(spark):
    primary = spark.createDataFrame([(0.0,), (None,)], "on_time_pct double")
    fallback = spark.createDataFrame([(90.0,)], "on_time_pct double")
    assert quality.with_fallback(primary, fallback, "on_time_pct")[1] == "fallback"
    assert quality.with_fallback(primary.limit(0), fallback, "on_time_pct")[1] == "fallback"
    assert quality.with_fallback(fallback, primary, "on_time_pct")[1] == "primary"


def test_label_balance_on_empty_input(spark):
    empty = spark.createDataFrame([], "is_saturated int")
    r = reports.label_balance(empty).collect()[0]
    assert (r.n_total, r.saturated_share, r.imbalance_warning) == (0, 0.0, False)


def test_bounded_broadcast_only_below_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    joined = spark.range(100).join(bounded_broadcast(small, 10), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString() or \
        "broadcast" in joined._jdf.queryExecution().optimizedPlan().toString().lower()
    assert bounded_broadcast(big, 10) is big


def test_saturated_stations_first_occurrence_is_smallest_key(spark):
    ddl = "line_code string, station_id bigint, station_name string, slot string, day_type string, pct double"
    rows = [("802", 1, "S", "8H-9H", "JOHV", 9.0), ("801", 1, "S", "9H-10H", "SAHV", 8.0),
            ("801", 1, "S", "7H-8H", "SAHV", 7.0), ("801", 1, "S", "6H-7H", "JOHV", 7.5)]
    r = reports.saturated_stations(spark.createDataFrame(rows, ddl)).collect()[0]
    assert (r.n_rows, r.first_line, r.first_day_type, r.pct_max) == (3, "801", "JOHV", 9.0)


def test_load_rank_survives_repartition(spark, small_dir):
    from railpulse.plans import inputs
    a = sorted(tuple(r) for r in inputs.enriched(spark, small_dir).select(*["travel_date", "hour", "line_code",
                                                                              "station_id", "load_rank", "seq", "n_prev"]).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in inputs.enriched(spark, small_dir).select(*["travel_date", "hour", "line_code",
                                                                                  "station_id", "load_rank", "seq", "n_prev"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert inputs.enriched(spark, small_dir).count() == inputs.taps(spark, small_dir).count()


def test_punctuality_join_by_day_or_month(spark):
    from railpulse.operators.joins import with_punctuality

    lines = spark.createDataFrame([("801", "A", "A", "rail"), ("802", "B", "B", "rail")],
                                  "line_code string, line_letter string, line_name string, mode string")
    fact = spark.createDataFrame([(dt.date(2024, 2, 29), "801", 1), (dt.date(2024, 2, 29), "802", 2),
                                  (dt.date(2024, 3, 1), "801", 3), (dt.date(2024, 3, 1), "999", 4)],
                                 "travel_date date, line_code string, k int")
    daily = spark.createDataFrame([(dt.date(2024, 2, 29), "A", 91.0, 3, 1.0, ts(1))],
                                  "service_date date, line_letter string, on_time_pct double, n_delays bigint, "
                                  "delay_min double, published_at timestamp")
    monthly = spark.createDataFrame([(dt.date(2024, 2, 1), "A", "A", 90.0, 2.0), (dt.date(2024, 3, 1), "A", "A", 80.0, 2.0)],
                                    "month date, line_letter string, line_name string, on_time_pct double, "
                                    "on_time_ratio double")
    by_day = {r.k: r.on_time_pct for r in with_punctuality(fact, daily, lines).collect()}
    assert by_day == {1: 91.0, 2: None, 3: None, 4: None}
    by_month = {r.k: r.on_time_pct for r in with_punctuality(fact, monthly, lines, grain="month").collect()}
    assert by_month == {1: 90.0, 2: None, 3: 80.0, 4: None}


def test_shift_top_by_mean_and_filters(spark):
    from railpulse.functions.labels import preset_band
    from railpulse.operators.filters import keep_measured
    from railpulse.operators.joins import known_stations
    from railpulse.operators.windows import shift

    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([5, 0, None, 7])], "k string, i int, v bigint")
    got = [(r.i, r.nxt, r.prev) for r in shift(shift(df, ["k"], ["i"], "v", 1, "nxt"), ["k"], ["i"], "v", -1, "prev")
           .orderBy("i").collect()]
    assert got == [(0, 0, None), (1, None, 5), (2, 7, 0), (3, None, None)]
    assert keep_measured(df, "v").count() == 3 and keep_measured(df, "v", positive=True).count() == 2
    top = reports.top_by_mean(spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 3.0), ("a", 9.0)], "g string, x double"),
                              "g", "x", 2)
    assert [(r.g, r.x_avg) for r in top.collect()] == [("a", 5.0), ("b", 3.0)]
    bands = [r[0] for r in spark.createDataFrame([(2.9,), (3.0,), (7.1,)], "s double")
             .select(preset_band("s", "share")).collect()]
    assert bands == ["low", "medium", "high"]
    stations = spark.createDataFrame([(1, "Registered")], "station_id bigint, station_name string")
    facts = spark.createDataFrame([(1, "alias"), (2, "orphan")], "station_id bigint, station_name string")
    assert [tuple(r) for r in known_stations(facts, stations).collect()] == [(1, "Registered")]


def test_saturation_episodes_cross_midnight_and_break_on_gaps(spark):
    from railpulse.operators.windows import saturation_episodes

    rows = [(dt.date(2024, 1, 1), 22, "801", 1, 6000, ts(1)), (dt.date(2024, 1, 1), 23, "801", 1, 7000, ts(1)),
            (dt.date(2024, 1, 2), 0, "801", 1, 5500, ts(1)), (dt.date(2024, 1, 2), 1, "801", 1, 5000, ts(1)),
            (dt.date(2024, 1, 2), 3, "801", 1, 9000, ts(1)), (dt.date(2024, 1, 2), 3, "802", 1, 9000, ts(1))]
    got = sorted((r.line_code, r.start_date.day, r.start_hour, r.end_date.day, r.end_hour, r.n_hours, r.n_peak)
                 for r in saturation_episodes(taps_frame(spark, rows)).collect())
    assert got == [("801", 1, 22, 2, 0, 3, 7000), ("801", 2, 3, 2, 3, 1, 9000), ("802", 2, 3, 2, 3, 1, 9000)]


def test_series_measures_station_on_two_lines(spark):
    from railpulse.operators.enrich import add_series_measures

    # One station served by two lines at hour 8 over five days: ten rows in (date, line) order.
    rows = [(dt.date(2024, 1, d), 8, line, 1, 100 * d + (1 if line == "802" else 0), ts(1))
            for d in range(1, 6) for line in ("801", "802")]
    out = {(r.travel_date.day, r.line_code): r for r in add_series_measures(taps_frame(spark, rows)).collect()}
    # The seventh earlier row of (station, hour) by date then line: day 4 / 802 is row 8, so row 1.
    assert out[(4, "802")].n_prev == 100 and out[(4, "801")].n_prev is None
    assert out[(5, "801")].n_prev == 101 and out[(5, "802")].n_prev == 200
    assert out[(5, "802")].change_pct == pytest.approx((501 - 200) / 200 * 100)
    assert out[(1, "801")].change_pct == 0.0
    assert [out[(d, "802")].seq for d in range(1, 6)] == [1, 2, 3, 4, 5]


def test_browse_uses_standard_order_and_filters(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d), line, 1, 95.0 - d, 1) for d in (1, 2, 3) for line in ("801", "802")],
                               "travel_date date, line_code string, punct_rank int, on_time_pct double, n_delays bigint")
    got = [(r.travel_date.day, r.line_code) for r in paging.browse(df, "punctuality", 1, 3).collect()]
    assert got == [(3, "801"), (3, "802"), (2, "801")]
    only = paging.browse(df, "punctuality", 2, 2, line_code="802").collect()
    assert [(r.travel_date.day, r.line_code) for r in only] == [(1, "802")]


def test_current_count_handles_any_arrival_time(spark):
    early, late = dt.datetime(1969, 12, 31, 23, 0), dt.datetime(9999, 12, 31, 23, 0)
    rows = [(D, 8, "801", 1, 5, early), (D, 8, "801", 1, 3, dt.datetime(1900, 1, 1)),
            (D, 9, "801", 1, 7, early), (D, 9, "801", 1, 2, late), (D, 10, "801", 1, 2 ** 62, early)]
    cur = {r.hour: (r.n_taps, r.received_at) for r in current_taps(good_taps(taps_frame(spark, rows))).collect()}
    assert cur == {8: (5, early), 9: (2, late), 10: (2 ** 62, early)}


def test_wrong_source_file_stops_the_profile_jobs(spark, small_dir, scratch):
    import pytest
    from railpulse import jobs
    from railpulse.operators.quality import MissingColumnsError

    # The link index in the place of the slot profile.
    spark.read.parquet(f"{small_dir}/archive_links.parquet").write.parquet(f"{scratch}/slot_profile.parquet")
    for job in (jobs.conform_slot_profile, jobs.slot_load_mart, jobs.day_type_mart):
        with pytest.raises(MissingColumnsError):
            job(spark, scratch)
