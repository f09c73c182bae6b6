"""Queries without a fixed reference: approximate figures, the forecast model and the refresh plans."""

import bisect

from pyspark.sql import functions as F

from railpulse import jobs
from railpulse.plans import forecast, inputs, refresh


def test_approx_coverage_within_five_percent(spark, odd_dir):
    approx = {r.line_code: r for r in jobs.approx_network_coverage(spark, odd_dir).collect()}
    exact = inputs.taps(spark, odd_dir).groupBy("line_code").agg(
        F.count_distinct("station_id").alias("s"), F.count_distinct("station_id", "travel_date").alias("d")).collect()
    assert set(approx) == {r.line_code for r in exact}
    for r in exact:
        assert abs(approx[r.line_code].n_stations - r.s) <= 0.05 * r.s
        assert abs(approx[r.line_code].n_station_days - r.d) <= 0.05 * r.d


def test_approx_quantiles_rank_within_one_percent(spark, odd_dir):
    got = {(r.line_code, r.hour): r for r in jobs.approx_hourly_load_quantiles(spark, odd_dir).collect()}
    values = {}
    for r in inputs.taps(spark, odd_dir).select("line_code", "hour", "n_taps").collect():
        values.setdefault((r.line_code, r.hour), []).append(r.n_taps)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n_rows == n
        for q, v in [(0.5, got[key].p50), (0.95, got[key].p95)]:
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_beats_majority_on_later_dates(spark, small_dir):
    scored = jobs.saturation_forecast_model(spark, small_dir)
    everything = scored.select("next_saturated", "prediction").collect()
    rows = [r for r in everything if r.next_saturated is not None]
    assert rows and len(rows) < len(everything), "hours without a known next hour are scored too"
    accuracy = sum(r.next_saturated == r.prediction for r in rows) / len(rows)
    positives = sum(r.next_saturated for r in rows) / len(rows)
    assert accuracy >= max(positives, 1 - positives)
    train_rows, new_rows = forecast.split_by_time(
        forecast.feature_rows(jobs.feature_mart(spark, small_dir), inputs.taps(spark, small_dir)))
    assert train_rows.agg(F.max("travel_date")).first()[0] < new_rows.agg(F.min("travel_date")).first()[0]


def test_batch_refresh_publishes_all_marts(spark, small_dir, scratch):
    summary = {r.table_name: r for r in refresh.batch_refresh(spark, small_dir, scratch).collect()}
    assert set(summary) == {"dm_load", "dm_punctuality", "dm_trend", "dm_features"}
    assert summary["dm_load"].n_rows == jobs.load_mart(spark, small_dir).count()
    assert summary["dm_features"].n_rows == jobs.feature_mart(spark, small_dir).count()
    published = refresh.read_published(spark, f"{scratch}/reporting", "dm_trend")
    assert "loaded_at" in published.columns
    assert published.count() == summary["dm_trend"].n_rows
    share = jobs.label_balance(spark, small_dir).first().saturated_share
    assert abs(summary["dm_features"].saturated_share - share) < 1e-9


def test_profile_refresh_versions_are_all_or_nothing(spark, small_dir, scratch):
    first = refresh.profile_marts_refresh(spark, small_dir, scratch).first().version
    second = refresh.profile_marts_refresh(spark, small_dir, scratch).first().version
    assert refresh.latest_version(spark, f"{scratch}/reporting") == second != first
    assert refresh.read_published(spark, f"{scratch}/reporting", "dm_station_totals").count() == \
        jobs.station_totals(spark, small_dir).count()


def test_wrong_file_stops_ingestion(spark, scratch):
    import pytest

    from railpulse.operators.quality import MissingColumnsError

    # A folder whose monthly punctuality file is really the yearly link index.
    spark.createDataFrame([(2015, "x"), (2016, None)], "year int, link string") \
        .write.parquet(f"{scratch}/punctuality_monthly.parquet")
    with pytest.raises(MissingColumnsError):
        jobs.ingest_monthly_punctuality(spark, scratch, out_dir=f"{scratch}/out")


def test_model_of_weighted_rows_is_the_model_of_all_rows(spark):
    from pyspark.ml.classification import LogisticRegression

    rows = spark.range(600).selectExpr(
        "(id % 7) * 1000 AS n_taps", "90D + id % 3 AS on_time_pct_filled", "int(id % 2) AS is_vacation", "int(id % 5 = 0) AS is_holiday",
        "int(id % 7 > 5) AS is_saturated", "int(id % 4) AS hour", "int(id % 3) AS dow", "double((id % 7) * 3 + id % 11 > 15) AS label")
    every = rows.union(rows.where("label = 1"))
    features = forecast.build_features().fit(every)
    plain = LogisticRegression(maxIter=50, regParam=0.001).fit(features.transform(every))
    key = [*forecast.NUMERIC_FEATURES, *forecast.CATEGORICAL_FEATURES, "probability"]
    ours, theirs = ({r[:-1]: r[-1][1] for r in scored.select(*key).collect()}
                    for scored in (forecast.train(every).transform(rows), plain.transform(features.transform(rows))))
    assert ours.keys() == theirs.keys() and all(abs(ours[k] - theirs[k]) < 1e-4 for k in ours)


def test_page_source_holds_only_what_the_marts_use(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: f"{scratch}/{name}")
    jobs.publish_mart_pages(spark, small_dir)
    assert not {"town", "fare_zone", "n_prev", "seq"} & set(spark.read.parquet(f"{scratch}/enriched_for_pages").columns)
