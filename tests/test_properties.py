"""Property tests: operators against brute-force Python on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railpulse.operators.taps import current_taps, good_taps
from railpulse.operators.windows import value_ranks

TAPS_DDL = "travel_date date, hour int, line_code string, station_id bigint, n_taps bigint, received_at timestamp"
BASE = dt.datetime(2024, 1, 1)

tap_rows = st.lists(st.tuples(
    st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
    st.sampled_from([0, 23, 24, -1, None]),
    st.sampled_from(["801", " 801", "802 ", "  ", None]),
    st.sampled_from([1, 2, None]),
    st.one_of(st.integers(min_value=-3, max_value=50), st.none()),
    st.integers(min_value=0, max_value=4).map(lambda m: BASE + dt.timedelta(minutes=m)),
), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_current(rows):
    best = {}
    for d, h, line, station, n, at in rows:
        if h is None or not 0 <= h <= 23 or line is None or line.strip() == "" or station is None \
                or n is None or n < 0:
            continue
        key = (d, h, line.strip(), station)
        if key not in best or (at, n) > best[key]:
            best[key] = (at, n)
    return sorted((k + (v[1], v[0])) for k, v in best.items())


@SETTINGS
@given(rows=tap_rows)
def test_current_count_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, TAPS_DDL)
    got = sorted(tuple(r) for r in current_taps(good_taps(df)).collect())
    assert got == brute_current(rows)


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=6)),
                       min_size=1, max_size=30),
       dense=st.booleans())
def test_value_ranks_match_brute_force(spark, values, dense):
    df = spark.createDataFrame(values, "g string, v bigint")
    got = {(r.g, r.v): r.r for r in value_ranks(df, ["g"], "v", "r", dense=dense).collect()}
    want = {}
    for g, v in set(values):
        group = [x for gg, x in values if gg == g]
        want[(g, v)] = (len({x for x in group if x > v}) if dense else sum(x > v for x in group)) + 1
    assert got == want


REGISTRY_DDL = ("station_id bigint, station_name string, town string, fare_zone string, accessibility string, "
                "geopoint string, updated_at timestamp")

version_rows = st.lists(st.tuples(
    st.sampled_from([1, 2, 3]),
    st.integers(min_value=0, max_value=5),
), min_size=1, max_size=15, unique=True).map(lambda keys: [
    (sid, f"name{sid}-{m}" if m % 3 else None, f"town{m}", str(m % 5 + 1), "yes" if m % 2 else None,
     f"45.{m}, 4.{m}", BASE + dt.timedelta(days=m)) for sid, m in keys])


@SETTINGS
@given(rows=version_rows, cut=st.integers(min_value=0, max_value=15))
def test_upsert_split_over_runs_equals_one_run(spark, rows, cut):
    from railpulse.operators.stations import merge_versions, station_upsert

    whole = sorted(tuple(r) for r in station_upsert(spark.createDataFrame(rows, REGISTRY_DDL)).collect())
    first = merge_versions(None, spark.createDataFrame(rows[:cut], REGISTRY_DDL))
    # The second run receives the rest, in reverse order, plus a version it already had.
    again = rows[cut:][::-1] + rows[:1]
    merged = merge_versions(first, spark.createDataFrame(again, REGISTRY_DDL))
    assert sorted(tuple(r) for r in station_upsert(merged).collect()) == whole
