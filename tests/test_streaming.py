"""Stream ingestion: restarts, late rows, corrections, quarantine exactly once."""

import datetime as dt
import os

from railpulse.operators.taps import current_taps, good_taps
from railpulse.streaming import taps_stream

TAPS_DDL = "travel_date date, hour int, line_code string, station_id bigint, n_taps bigint, received_at timestamp"


def at(day, hour):
    return dt.datetime(2024, 1, day, hour)


# Made-up arrival files, in arrival order: a saturated count, a late row for an older date, a bad row,
# then a correction that withdraws the alert and a restatement with equal arrival time.
ARRIVALS = [
    [(dt.date(2024, 1, 1), 8, "801", 1, 6000, at(1, 9)), (dt.date(2024, 1, 1), 9, "801", 1, 100, at(1, 10)),
     (dt.date(2024, 1, 1), 24, "801", 1, 5, at(1, 10))],
    [(dt.date(2024, 1, 2), 8, "801", 1, 7000, at(2, 9)), (dt.date(2024, 1, 1), 10, " 801", 2, 5500, at(3, 1))],
    [(dt.date(2024, 1, 1), 8, "801", 1, 4000, at(4, 9)), (dt.date(2024, 1, 2), 8, "801", 1, 7100, at(2, 9)),
     (None, 8, "801", None, 1, at(4, 9))],
]


def write_arrivals(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, TAPS_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_restarted_stream_equals_batch(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    # First run sees two arrival files, then stops.
    write_arrivals(spark, landing, ARRIVALS[:2])
    sink = taps_stream.run_tap_stream(spark, f"{landing}/*", out, ckpt)
    first = {(r.travel_date, r.hour, r.line_code): r.n_taps for r in taps_stream.read_current_taps(spark, sink).collect()}
    assert first[(dt.date(2024, 1, 1), 8, "801")] == 6000
    assert len(taps_stream.read_alerts(spark, sink).collect()) == 3
    # Second run resumes from the checkpoint and processes only the new file.
    write_arrivals(spark, landing, ARRIVALS[2:], first=2)
    sink = taps_stream.run_tap_stream(spark, f"{landing}/*", out, ckpt)

    everything = spark.createDataFrame([r for b in ARRIVALS for r in b], TAPS_DDL)
    want = sorted(tuple(r) for r in current_taps(good_taps(everything)).collect())
    got = sorted(tuple(r) for r in taps_stream.read_current_taps(spark, sink).collect())
    assert got == want

    alerts = {(r.travel_date.day, r.hour, r.line_code): (r.n_taps, r.alerted_at)
              for r in taps_stream.read_alerts(spark, sink).collect()}
    assert alerts == {(2, 8, "801"): (7100, at(2, 9)), (1, 10, "801"): (5500, at(3, 1))}

    totals = {(r.travel_date.day, r.station_id): (r.n_day, r.n_hours)
              for r in taps_stream.read_daily_totals(spark, sink).collect()}
    assert totals == {(1, 1): (4100, 2), (1, 2): (5500, 1), (2, 1): (7100, 1)}
    assert taps_stream.read_quarantine(spark, sink).count() == 2


def test_replayed_batch_changes_nothing(spark, scratch):
    sink = taps_stream.TapStreamSink(os.path.join(scratch, "out"))
    batch = spark.createDataFrame(ARRIVALS[0] + ARRIVALS[1], TAPS_DDL)
    sink(batch, 0)
    once = sorted(tuple(r) for r in taps_stream.read_current_taps(spark, sink).collect())
    sink(batch, 0)
    assert sorted(tuple(r) for r in taps_stream.read_current_taps(spark, sink).collect()) == once
    assert taps_stream.read_quarantine(spark, sink).count() == 1


def test_batch_rewrites_only_the_dates_it_touches(spark, scratch):
    sink = taps_stream.TapStreamSink(os.path.join(scratch, "out"))
    sink(spark.createDataFrame(ARRIVALS[0] + ARRIVALS[1], TAPS_DDL), 0)

    def files_of(day):
        folder = os.path.join(sink.state_path, f"travel_date=2024-01-0{day}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before_day2 = files_of(2)
    before_day1 = files_of(1)
    # A correction for 1 January only.
    sink(spark.createDataFrame([(dt.date(2024, 1, 1), 9, "801", 1, 150, at(5, 1))], TAPS_DDL), 1)
    assert files_of(2) == before_day2
    assert files_of(1) != before_day1
    current = {(r.travel_date.day, r.hour): r.n_taps for r in taps_stream.read_current_taps(spark, sink).collect()
               if r.station_id == 1}
    assert current[(1, 9)] == 150 and current[(2, 8)] == 7000


def test_only_alert_of_a_date_is_withdrawn(spark, scratch):
    sink = taps_stream.TapStreamSink(os.path.join(scratch, "out"))
    sink(spark.createDataFrame([(dt.date(2024, 1, 1), 8, "801", 1, 6000, at(1, 9))], TAPS_DDL), 0)
    assert taps_stream.read_alerts(spark, sink).count() == 1
    sink(spark.createDataFrame([(dt.date(2024, 1, 1), 8, "801", 1, 4000, at(2, 9))], TAPS_DDL), 1)
    assert taps_stream.read_alerts(spark, sink).count() == 0


def test_first_batch_is_written_once(spark, scratch):
    sink = taps_stream.TapStreamSink(os.path.join(scratch, "out"))
    sink(spark.createDataFrame(ARRIVALS[0], TAPS_DDL), 0)
    assert not os.path.exists(sink.staging_path)
    sink(spark.createDataFrame(ARRIVALS[1], TAPS_DDL), 1)
    assert os.path.exists(sink.staging_path)
    assert {(r.station_id, r.n_day) for r in taps_stream.read_daily_totals(spark, sink).collect()} == {(1, 6100), (2, 5500), (1, 7000)}
