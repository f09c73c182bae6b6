"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, windows only where bounded."""

import contextlib
import inspect
import io

import pytest

from railpulse import jobs

# Jobs that write output or train a model; their plans are covered by the other tests.
WRITING_OR_TRAINING = {
    "ingest_hourly_taps", "ingest_slot_profile", "ingest_station_registry", "ingest_monthly_punctuality",
    "ingest_daily_punctuality", "station_upsert", "enrich_hourly_taps", "export_mart", "stream_hourly_taps",
    "stream_live_station_load", "stream_saturation_alerts", "batch_refresh", "profile_marts_refresh",
    "saturation_forecast_model", "normalize_feed_headers", "trace_feed_files", "publish_mart_pages", "slot_marts_refresh",
}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING_OR_TRAINING)


@pytest.fixture(autouse=True)
def marts_as_plans(monkeypatch):
    """Marts return the rows to be stored, so that their own plans are seen."""
    monkeypatch.setattr(jobs, "_replaced", lambda spark, base_dir, name, rows, out_dir=None: rows)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, f"{name} plans {node}"


def top_level_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def unpartitioned_windows(plan: str) -> int:
    """Window nodes whose argument lists are the expressions and an order spec only.

    Empty lists are not printed, so a window with a partition list but no
    order also shows two lists; its second list holds no sort direction.
    """
    count = 0
    for section in plan.split("\n("):
        if section.split("\n", 1)[0].endswith(" Window"):
            args = [line for line in section.split("\n") if line.startswith("Arguments: ")]
            groups = top_level_groups(args[0]) if args else []
            count += len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1])
    return count


def test_only_the_monthly_numbering_is_an_unpartitioned_window(spark, small_dir):
    found = [name for name in JOBS
             if unpartitioned_windows(physical_plan(getattr(jobs, name)(spark, small_dir)))]
    assert found == ["monthly_punctuality_mart"]


def test_enrichment_windows_share_one_station_shuffle(spark, small_dir):
    from railpulse.plans import inputs

    plan = physical_plan(inputs.enriched(spark, small_dir))
    import re

    exchanges = [line for line in plan.split("\n") if line.startswith("Arguments: hashpartitioning(")]
    assert sum("REPARTITION_BY_COL" in line for line in exchanges) == 1
    # Neither window (by station and hour, by line and station) adds an exchange of its own.
    assert not [line for line in exchanges
                if re.search(r"hashpartitioning\(station_id#\d+L, hour#", line)
                or re.search(r"hashpartitioning\(line_code#\d+, station_id#", line)]


def test_marts_without_series_columns_skip_the_station_shuffle(spark, small_dir):
    from railpulse.plans import inputs

    for job, times in ((inputs.feature_mart, 0), (jobs.label_balance, 0), (jobs.trend_mart, 1)):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RepartitionByExpression [station_id") == times


def test_enriched_table_has_one_file_per_bucket(spark, small_dir, scratch):
    import os
    import re

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.enrich_hourly_taps(spark, small_dir, f"{scratch}/enriched", "one_file_per_bucket").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    buckets = [re.search(r"_(\d{5})\.", f)[1] for f in os.listdir(f"{scratch}/enriched") if f.endswith(".parquet")]
    assert len(buckets) == len(set(buckets))


def test_current_taps_hold_no_table_of_keys(spark, small_dir):
    from railpulse.plans import inputs

    plan = physical_plan(inputs.taps(spark, small_dir))
    assert "Aggregate" not in plan and plan.count(") Exchange") == plan.count("hashpartitioning(") > 0


def test_forecast_takes_medians_from_sorted_rows(spark, small_dir):
    from railpulse.plans import hourly_forecast, inputs

    assert "ObjectHashAggregate" not in physical_plan(hourly_forecast.weekly_forecast(inputs.taps(spark, small_dir)))


def test_line_days_are_reduced_without_sorting_the_taps(spark, small_dir):
    import re

    from railpulse.plans import inputs

    plan = physical_plan(inputs.punctuality_mart(spark, small_dir))
    assert re.search(r"\) HashAggregate\n.*\nKeys \[3\]: \[travel_date#\d+, line_code#\d+, line_letter#\d+\]", plan)


def test_enrichment_shuffles_narrow_rows_and_hashes_the_ranks(spark, small_dir):
    from railpulse.plans import inputs

    enriched = inputs.enriched(spark, small_dir)
    assert "SortMergeJoin" not in physical_plan(enriched)
    shuffled = enriched._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression [station_id")[1].split("\n")[1]
    assert "n_taps" in shuffled and "on_time_pct" not in shuffled


def test_next_hour_label_of_feature_rows_needs_no_join(spark):
    from railpulse.plans import forecast

    rows = spark.sql("""SELECT DATE'2024-01-01' AS travel_date, hour, '801' AS line_code, station_id, n_taps, 99.0D AS on_time_pct,
                        2 AS dow, 0 AS is_vacation, 1 AS is_holiday, int(n_taps > 5000) AS is_saturated
                        FROM VALUES (7, 1L, 10L), (8, 1L, 6000L), (10, 1L, 5L), (8, 2L, 5L), (9, 2L, 4L) AS t(hour, station_id, n_taps)""")
    alone = forecast.feature_rows(rows)
    assert "Join" not in physical_plan(alone)
    assert {(r.hour, r.station_id): r.label for r in alone.collect()} == {(7, 1): 1, (8, 1): None, (10, 1): None, (8, 2): 0, (9, 2): None}
    assert sorted(map(str, alone.collect())) == sorted(map(str, forecast.feature_rows(rows, rows).collect()))


def test_taps_by_day_are_dealt_and_sorted_once(spark):
    from railpulse.operators.taps import current_taps_by_day

    received = spark.sql("""SELECT DATE'2024-01-02' AS travel_date, hour, '801' AS line_code, station_id, n_taps, timestamp(received_at) AS received_at
                            FROM VALUES (7, 1L, 10L, '2024-01-03'), (7, 1L, 4L, '2024-01-04'), (7, 1L, 6L, '2024-01-04'), (8, 1L, 5L, '2024-01-03'),
                                        (7, 2L, 3L, '2024-01-03') AS t(hour, station_id, n_taps, received_at)""")
    taps = current_taps_by_day(received)
    plan = physical_plan(taps)
    assert plan.count(") Exchange") == plan.count(") Sort") == 1
    assert sorted((r.station_id, r.hour, r.n_taps, r.year, r.month, r.day) for r in taps.collect()) == \
        [(1, 7, 6, 2024, 1, 2), (1, 8, 5, 2024, 1, 2), (2, 7, 3, 2024, 1, 2)]


def test_series_are_sorted_by_station_first(spark, small_dir):
    import re

    from railpulse.plans import inputs

    assert not re.search(r"\[line_code#\d+ ASC NULLS FIRST, station_id#", physical_plan(inputs.enriched(spark, small_dir)))
