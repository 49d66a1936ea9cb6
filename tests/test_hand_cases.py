"""Hand-computed cases for the rules and the order-dependent operators.

Inputs are small rows built here; readings and timestamps are made up for
the tests.
"""

import datetime as dt

import pytest

from fleetpulse.functions import rules
from fleetpulse.functions import timeparts as tp
from fleetpulse.operators import dashboard, detector, enrich, rollups, states
from fleetpulse.sources.tables import PROCESSED_SCHEMA, RAW_SCHEMA

NAN = float("nan")


def raw_rows(spark, rows):
    """rows: (id, device_id, timestamp_text, pressure, temperature, flow, vibration, humidity, status)."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


def processed_rows(spark, rows):
    """rows: (id, device_id, timestamp, status, pressure) -> full processed schema."""
    full = [
        (i, d, t, p, 40.0, 100.0, 5.0, 50.0, s, "NORMAL", 1, t.hour, t.date()) for (i, d, t, s, p) in rows
    ]
    return spark.createDataFrame(full, PROCESSED_SCHEMA)


def test_parse_timestamps(spark):
    texts = [
        "2025-03-01T10:00:00+00:00",
        "2025-03-01T12:00:00+02:00",
        "2025-03-01 10:00:00",
        " 2025-03-01T10:00:00Z ",
        "junk",
        "",
        "12:30",
        "2025",
        None,
        "2025-02-30T10:00:00",
        "31/10/2025 14:05:00",
        "2025-03-01T10:00:00.1234567",
    ]
    df = raw_rows(spark, [(i, 1, t, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for i, t in enumerate(texts)])
    got = {r.id: r.parsed for r in enrich.parse_timestamps(df).collect()}
    ten = dt.datetime(2025, 3, 1, 10, 0)
    assert [got[i] for i in range(4)] == [ten] * 4
    assert all(got[i] is None for i in range(4, len(texts)))


def test_times_are_cast_rather_than_matched_with_a_pattern(spark):
    df = raw_rows(spark, [(1, 1, "\u00a02025-03-01 23:59:59.5-18:00\n", 1.0, 1.0, 1.0, 1.0, 1.0, 1)])
    parsed = enrich.enrich_readings(df)
    assert [r.timestamp for r in parsed.select("timestamp").collect()] == [dt.datetime(2025, 3, 2, 17, 59, 59, 500000)]
    # A parse by pattern takes several times as long as all the rest of the enrichment.
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_strict_parse_fails(spark):
    df = raw_rows(spark, [(1, 1, "2025-03-01T10:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, 1), (2, 1, "2025", 1.0, 1.0, 1.0, 1.0, 1.0, 1)])
    with pytest.raises(Exception):
        enrich.parse_timestamps(df, strict=True).collect()


def test_pressure_class_and_flow_flag(spark):
    df = spark.createDataFrame([(99.9,), (100.0,), (180.0,), (180.1,), (None,), (NAN,)], "p double")
    assert [r[0] for r in df.select(rules.classify_pressure("p")).collect()] == [
        "LOW", "NORMAL", "NORMAL", "HIGH", "NORMAL", "NORMAL"
    ]
    df = spark.createDataFrame([(49.9,), (50.0,), (None,), (NAN,)], "f double")
    assert [r[0] for r in df.select(rules.flow_flag("f")).collect()] == [0, 1, 0, 0]


def test_clamp_readings(spark):
    rows = [(i, 1, "x", p, None, None, None, None, 1) for i, p in enumerate([-3.0, 250.4, 110.26, None, NAN])]
    got = [r.pressure for r in enrich.clamp_readings(raw_rows(spark, rows)).orderBy("id").collect()]
    assert got == [0.0, 250.0, 110.3, None, None]


def test_severity(spark):
    df = spark.createDataFrame([(120.0,), (120.1,), (200.0,), (200.1,), (None,)], "pressure double")
    assert [r[0] for r in df.select(rules.severity("pressure")).collect()] == ["OK", "WARNING", "WARNING", "ALERT", "OK"]
    df = spark.createDataFrame([(29.9,), (30.0,), (120.0,)], "flow_rate double")
    assert [r[0] for r in df.select(rules.severity("flow_rate")).collect()] == ["ALERT", "OK", "OK"]


def _t(minute):
    return dt.datetime(2025, 3, 1, 10, 0) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("block_seconds", [1, 60, 3600])
def test_transitions(spark, block_seconds):
    df = processed_rows(spark, [(i, 1, _t(i), s, 100.0) for i, s in zip(range(1, 6), [1, 1, 0, 0, 1])])
    got = states.state_transitions(df, block_seconds=block_seconds).orderBy("id").collect()
    assert [(r.id, r.status_change, r.prev_status) for r in got] == [
        (1, "Turned ON", None),
        (3, "Turned OFF", 1),
        (5, "Turned ON", 0),
    ]
    df = processed_rows(spark, [(1, 1, _t(1), 1, 1.0), (2, 1, _t(2), None, 1.0), (3, 1, _t(3), 1, 1.0)])
    got = states.state_transitions(df, block_seconds=block_seconds).orderBy("id").collect()
    assert [(r.id, r.status_change) for r in got] == [(1, "Turned ON"), (3, "Turned ON")]
    no_initial = states.state_transitions(df, count_initial=False, block_seconds=block_seconds).collect()
    assert [r.id for r in no_initial] == [3]


def test_transitions_follow_time_not_id(spark):
    # id 3 arrived late: its time is before id 2's.
    df = processed_rows(spark, [(1, 1, _t(1), 1, 1.0), (2, 1, _t(5), 1, 1.0), (3, 1, _t(3), 0, 1.0)])
    got = states.state_transitions(df, block_seconds=60).orderBy("timestamp").collect()
    assert [(r.id, r.status_change) for r in got] == [(1, "Turned ON"), (3, "Turned OFF"), (2, "Turned ON")]


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_hysteresis(spark, width):
    pressures = [150.0, 180.0, 181.0, 150.0, 100.0, 99.0, None, 150.0, NAN]
    rows = [(i + 1, 7, "x", p, None, None, None, None, 1) for i, p in enumerate(pressures)]
    got = states.hysteresis_state(raw_rows(spark, rows), block_width=width).orderBy("id").collect()
    assert [r.expected_status for r in got] == [1, 1, 0, 0, 0, 1, 1, 1, 1]


def _series(spark, n, spike_at, base=50.0, spike=60.0):
    rows = []
    for i in range(1, n + 1):
        v = spike if i == spike_at else base
        t = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=i)
        rows.append((i, 1, t, v, v, v, v, v, 1, "NORMAL", 1, t.hour, t.date()))
    return spark.createDataFrame(rows, PROCESSED_SCHEMA)


def test_detector_old_spike(spark):
    df = _series(spark, 400, 101)
    lagged = detector.snapshot_zscores(df, "lagged").where("sensor = 'pressure'").collect()[0]
    assert lagged.reading_id == 101 and round(lagged.z, 2) == 9.9
    latest = detector.flag_anomalies(detector.snapshot_zscores(df, "latest")).collect()
    assert latest == []
    sl = detector.baseline_slice(df, "lagged").collect()
    assert sorted(r.id for r in sl) == list(range(101, 201))
    assert [r.id for r in sl if r.scored] == [101]


def test_detector_new_spike(spark):
    df = _series(spark, 400, 400)
    assert detector.flag_anomalies(detector.snapshot_zscores(df, "lagged")).collect() == []
    latest = detector.snapshot_zscores(df, "latest").where("sensor = 'pressure'").collect()[0]
    assert latest.reading_id == 400 and round(latest.z, 2) == 9.9


def test_detector_short_table(spark):
    rows = []
    for i, v in enumerate([1.0, 2.0, 3.0], start=1):
        t = dt.datetime(2025, 3, 1, 0, i)
        rows.append((i, 1, t, v, v, v, v, v, 1, "LOW", 0, 0, t.date()))
    df = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    lagged = detector.snapshot_zscores(df, "lagged").collect()
    assert {round(r.z, 6) for r in lagged} == {-1.0}
    latest = detector.snapshot_zscores(df, "latest").collect()
    assert {round(r.z, 6) for r in latest} == {1.0}
    flagged = detector.flag_anomalies(detector.snapshot_zscores(df, "latest")).collect()
    assert [r.sensor for r in flagged] == ["humidity"]


def test_detector_degenerate(spark):
    empty = spark.createDataFrame([], PROCESSED_SCHEMA)
    assert detector.snapshot_zscores(empty, "latest").collect() == []
    one = _series(spark, 1, 0)
    assert all(r.z is None for r in detector.snapshot_zscores(one, "latest").collect())
    const = _series(spark, 50, 0)
    assert all(r.z is None for r in detector.snapshot_zscores(const, "lagged").collect())
    assert detector.rolling_anomalies(const).collect() == []


def test_clocks_winter_and_repeated_hour(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 22, 30),), (dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),)],
        "t timestamp",
    )
    got = df.select(
        tp.label(tp.to_zone("t"), "second").alias("rome"), tp.label(tp.export_clock("t"), "second").alias("e")
    ).collect()
    assert got[0].rome == "2024-01-15 23:30:00" and got[0].e == "2024-01-16 00:30:00"
    assert got[1].rome == got[2].rome == "2025-10-26 02:30:00"


def test_duty_cycle_and_state_counts(spark):
    rows = [(i, 1, f"2025-03-01T0{i}:00:00", 1.0, 1.0, 1.0, 1.0, 1.0, 1) for i in range(1, 4)]
    raw = raw_rows(spark, rows)
    sc = rollups.state_counts_by_day(raw).collect()[0]
    assert (sc.off_samples, sc.on_samples) == (0, 3)
    processed = enrich.enrich_readings(raw)
    from fleetpulse.operators import exports

    assert exports.compressor_status_by_day_export(processed).collect()[0].compressor_status == 1.0


def test_unprocessed_is_not_an_anti_join(spark):
    raw = raw_rows(spark, [(i, 1, "x", 1.0, 1.0, 1.0, 1.0, 1.0, 1) for i in range(1, 7)])
    processed = processed_rows(spark, [(i, 1, _t(i), 1, 1.0) for i in (1, 2, 4)])
    assert sorted(r.id for r in enrich.unprocessed_readings(raw, processed).collect()) == [5, 6]
    empty = spark.createDataFrame([], PROCESSED_SCHEMA)
    assert enrich.high_water_mark(empty).collect()[0].max_id == 0


def test_weekday_padding(spark):
    raw = raw_rows(spark, [(1, 1, "2025-03-03T10:00:00", 1.0, 1.0, 1.0, 4.0, 1.0, 1)])  # a Monday
    got = rollups.avg_vibration_by_weekday_padded(raw).orderBy("weekday_num").collect()
    assert [r.weekday for r in got] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert [r.vibration for r in got] == [4.0, None, None, None, None, None, None]


def test_minute_of_day_keeps_latest_labels(spark):
    # 21:59 UTC is 23:59 in Rome (summer time), 06:00 UTC is 08:00.
    rows = []
    for i, (t, v) in enumerate(
        [(dt.datetime(2025, 10, 20, 21, 59), 2.0), (dt.datetime(2025, 10, 21, 21, 59), 4.0), (dt.datetime(2025, 10, 22, 6, 0), 9.0)]
    ):
        rows.append((i, 1, t, 1.0, 1.0, 1.0, v, 1.0, 1, "LOW", 0, t.hour, t.date()))
    df = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    got = dashboard.vibration_by_minute_of_day(df, dt.datetime(2025, 10, 31), n=1).collect()
    assert [(r.minute_of_day, r.vibration) for r in got] == [("23:59", 3.0)]
