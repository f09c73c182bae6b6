"""Tables that jobs keep between runs: marts, the station dimension and the tap stream's tables."""

import datetime as dt
import glob
import shutil

import pytest

from railpulse import jobs, schemas
from railpulse.plans import refresh
from railpulse.session import table_folder

SHARES = "line_code string, network_code string, station_id bigint, zone_id string, station_name string, " \
         "day_type string, slot string, pct string"


@pytest.fixture
def tables(spark, scratch):
    """Stored tables go to a folder of the test's own."""
    spark.conf.set("spark.railpulse.tables.dir", f"{scratch}/tables")
    yield scratch
    spark.conf.unset("spark.railpulse.tables.dir")


def write(spark, rows, schema, path, mode="overwrite"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(path)


def test_second_run_replaces_the_mart(spark, tables):
    source = f"{tables}/slot_profile.parquet"
    write(spark, [("801", "110", 1, "z", "A", "JOHV", "7H-8H", "5,5"), ("801", "110", 2, "z", "B", "JOHV", "7H-8H", "5.5"),
                  ("801", "110", 3, "z", "C", "JOHV", "7H-8H", "9"), ("802", "110", 1, "z", "A", "JOHV", "7H-8H", "1")],
          SHARES, source)
    first = jobs.ranked_load_mart(spark, tables)
    assert sorted((r.line_code, r.station_id, r.pct_avg, r.row_in_line) for r in first.collect()) == [
        ("801", 1, 5.5, 2), ("801", 2, 5.5, 3), ("801", 3, 9.0, 1), ("802", 1, 1.0, 1)]
    write(spark, [("801", "110", 2, "z", "B", "JOHV", "7H-8H", "2")], SHARES, source)
    jobs.ranked_load_mart(spark, tables)
    stored = refresh.read_published(spark, table_folder(spark, tables, "ranked_load_mart"), "ranked_load_mart")
    assert [(r.station_id, r.pct_avg, r.row_in_line) for r in stored.collect()] == [(2, 2.0, 1)]
    assert dict(stored.dtypes)["loaded_at"] == "timestamp"
    assert first.count() == 4, "rows returned earlier stay readable"


def test_station_versions_merge_into_the_stored_dimension(spark, tables):
    old = (1, "Old", "Town", "1", "yes", "1, 2", dt.datetime(2023, 1, 1))
    new = (1, "New", None, "2", "no", "3, 4", dt.datetime(2024, 1, 1))
    want = [(1, "New", None, "2", "yes", "1, 2", 2, old[-1], new[-1])]
    for rows in ([new], [old, old], [old]):
        write(spark, rows, schemas.STATION_REGISTRY, f"{tables}/station_registry.parquet")
        got = [tuple(r) for r in jobs.station_upsert(spark, tables).collect()]
    assert got == want


def test_stream_reads_only_files_that_are_new(spark, tables):
    source = f"{tables}/hourly_taps.parquet"
    tap = (dt.date(2024, 1, 1), 8, "801", 1, 6000, dt.datetime(2024, 1, 1, 9))
    write(spark, [tap], schemas.HOURLY_TAPS, source)
    assert jobs.stream_saturation_alerts(spark, tables).count() == 1
    write(spark, [tap[:4] + (4000, dt.datetime(2024, 1, 2))], schemas.HOURLY_TAPS, source, "append")
    assert jobs.stream_saturation_alerts(spark, tables).count() == 0
    assert [r.n_taps for r in jobs.stream_hourly_taps(spark, tables).collect()] == [4000]
    batches = spark.read.text(f"{table_folder(spark, tables, 'tap_stream')}/checkpoint/commits").count()
    assert batches == 4, "two batches, each logged in two lines"


def test_stream_starts_anew_when_a_file_is_rewritten(spark, tables):
    source, part = f"{tables}/hourly_taps.parquet", f"{tables}/part"
    tap = (dt.date(2024, 1, 1), 8, "801", 1, 6000, dt.datetime(2024, 1, 1, 9))
    other = (dt.date(2024, 1, 2), 9, "802", 2, 70, dt.datetime(2024, 1, 2, 10))
    last = (dt.date(2024, 1, 3), 9, "803", 3, 80, dt.datetime(2024, 1, 3, 10))
    for k, rows in enumerate([[tap], [tap, other], [other, last], [other, last]]):
        if k < 3:  # the last run finds the file as it was
            write(spark, rows, schemas.HOURLY_TAPS, f"{part}{k}")
            shutil.copyfile(glob.glob(f"{part}{k}/*.parquet")[0], source)
        assert sorted(r.n_taps for r in jobs.stream_hourly_taps(spark, tables).collect()) == sorted(r[4] for r in rows)
        assert jobs.stream_live_station_load(spark, tables).count() == len(rows)
    batches = spark.read.text(f"{table_folder(spark, tables, 'tap_stream')}/later/2/checkpoint/commits").count()
    assert batches == 2, "one batch, logged in two lines"
