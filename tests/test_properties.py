"""Properties of the order-dependent operators on random series.

Random readings built here: several devices, repeated times, null and
out-of-range states, null and NaN pressures.  Results must equal a plain
Python reading of the rules, whatever the block size, and a keyed run must
equal separate runs per device.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import quality, states
from fleetpulse.sources.tables import PROCESSED_SCHEMA, RAW_SCHEMA

BASE = dt.datetime(2025, 10, 1)

readings = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # device
        st.integers(min_value=0, max_value=40),  # minute, with ties
        st.sampled_from([0, 1, 1, 0, None, 2]),  # status
        st.sampled_from([50.0, 99.0, 100.0, 150.0, 180.0, 181.0, 250.0, None, float("nan")]),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _processed(spark, rows):
    data = [
        (i + 1, d, BASE + dt.timedelta(minutes=m), p, 1.0, 1.0, 1.0, 1.0, s, "NORMAL", 1, 0, BASE.date())
        for i, (d, m, s, p) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PROCESSED_SCHEMA)


def _raw(spark, rows):
    data = [(i + 1, d, "x", p, 1.0, 1.0, 1.0, 1.0, s) for i, (d, m, s, p) in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def brute_transitions(rows):
    out = set()
    by_dev = {}
    for i, (d, m, s, p) in enumerate(rows):
        by_dev.setdefault(d, []).append((m, i + 1, s))
    for d, items in by_dev.items():
        prev, first = None, True
        for m, i, s in sorted(items):
            if s in (0, 1) and (first or prev != s):
                out.add((i, prev, "Turned ON" if s == 1 else "Turned OFF"))
            prev, first = s, False
    return out


def brute_hysteresis(rows):
    state, out = {}, {}
    for i, (d, m, s, p) in enumerate(rows):
        cur = state.get(d, 1)
        if p is not None and not math.isnan(p):
            if p < 100:
                cur = 1
            elif p > 180:
                cur = 0
        state[d] = cur
        out[i + 1] = cur
    return out


@SETTINGS
@given(rows=readings, seconds=st.sampled_from([60, 600, 3600]))
def test_transitions_equal_brute_force(spark, rows, seconds):
    got = states.state_transitions(_processed(spark, rows), block_seconds=seconds).collect()
    assert {(r.id, r.prev_status, r.status_change) for r in got} == brute_transitions(rows)


@SETTINGS
@given(rows=readings, width=st.sampled_from([1, 3, 1 << 20]))
def test_hysteresis_equal_brute_force(spark, rows, width):
    got = states.hysteresis_state(_raw(spark, rows), block_width=width).collect()
    assert {r.id: r.expected_status for r in got} == brute_hysteresis(rows)


@SETTINGS
@given(rows=readings)
def test_keyed_run_equals_runs_per_device(spark, rows):
    df = _processed(spark, rows)
    keyed = {tuple(r) for r in states.state_transitions(df).collect()}
    single = set()
    for d in {r[0] for r in rows}:
        part = df.where(f"device_id = {d}").drop("device_id")
        for r in states.state_transitions(part, keys=()).collect():
            single.add((r.id, d, r.timestamp, r.prev_status, r.status_change))
    assert keyed == single


@SETTINGS
@given(rows=readings, width=st.sampled_from([1, 4, 1 << 20]))
def test_late_readings_equal_brute_force(spark, rows, width):
    data = [
        (i + 1, d, (BASE + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"), 1.0, 1.0, 1.0, 1.0, 1.0, 1)
        for i, (d, m, s, p) in enumerate(rows)
    ]
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    got = {r.id: r.lateness_seconds for r in quality.late_readings(raw, block_width=width).collect()}
    want, seen = {}, {}
    for i, (d, m, s, p) in enumerate(rows):
        if d in seen and seen[d] > m:
            want[i + 1] = (seen[d] - m) * 60.0
        seen[d] = max(seen.get(d, m), m)
    assert got == want


clean = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),
        st.integers(min_value=0, max_value=40),
        st.sampled_from([0, 1]),
        st.just(100.0),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=clean)
def test_on_and_off_alternate(spark, rows):
    got = states.state_transitions(_processed(spark, rows)).collect()
    for d in {r[0] for r in rows}:
        on = sum(1 for r in got if r.device_id == d and r.status_change == "Turned ON")
        off = sum(1 for r in got if r.device_id == d and r.status_change == "Turned OFF")
        assert abs(on - off) <= 1
