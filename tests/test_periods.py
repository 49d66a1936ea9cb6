"""Incidents, control faults, running periods, the time grid, forecasts and quarantine on small made-up readings."""

import datetime as dt

import pytest

from fleetpulse.functions.rules import METRICS
from fleetpulse.operators import periods, quality, trends
from fleetpulse.plans import pipeline

T0 = dt.datetime(2025, 10, 1, 10)
SCHEMA = "id long, device_id long, timestamp timestamp, compressor_status int, " + ", ".join(f"{m} double" for m in METRICS)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    """Rows of (id, device, minute, state, pressure); the other metrics are missing."""
    return spark.createDataFrame([(i, d, at(m), s, p, None, None, None, None) for i, d, m, s, p in rows], SCHEMA)


@pytest.mark.parametrize("block_seconds", [60, 3600])
def test_incidents_pass_over_missing_values_and_span_blocks(spark, block_seconds):
    pressure = [210.0, None, 205.0, 300.0, 200.0, 201.0, float("nan")]
    df = readings(spark, [(i, None, 2 * i, 1, p) for i, p in enumerate(pressure)])
    got = sorted(tuple(r) for r in periods.alert_incidents(df, block_seconds=block_seconds).collect())
    assert got == [(0, None, "pressure", at(0), at(6), 3, 300.0), (5, None, "pressure", at(10), at(10), 1, 201.0)]


@pytest.mark.parametrize("block_seconds", [60, 3600])
def test_control_fault_spans_readings_without_a_state(spark, block_seconds):
    rows = zip([150.0, 190.0, 150.0, 150.0, 90.0], [1, 1, None, 1, 1], strict=True)
    df = readings(spark, [(i + 1, 7, 5 * i, s, p) for i, (p, s) in enumerate(rows)])
    got = [tuple(r) for r in periods.control_faults(df, block_seconds=block_seconds).collect()]
    assert got == [(2, 7, at(5), at(15), 2)]


@pytest.mark.parametrize("block_seconds", [60, 3600])
def test_running_periods_end_at_breaks(spark, block_seconds):
    day = 24 * 60
    states = [(0, 1), (1, 1), (2, 0), (3, 2), (5, 1), (6, 0), (7, 0), (8 + day, 0), (9 + day, 1), (10 + 3 * day, 0)]
    df = readings(spark, [(i, 7, m, s, 1.0) for i, (m, s) in enumerate(states)])
    got = sorted(tuple(r) for r in periods.running_periods(df, block_seconds=block_seconds).collect())
    assert got == [
        (0, 7, at(0), at(2), 2, None, 180.0),
        (4, 7, at(5), at(6), 1, 60.0, None),
        (8, 7, at(9 + day), None, 1, None, None),
    ]


def test_grid_values_lie_on_the_line_between_readings(spark):
    df = readings(spark, [(1, 7, 5, 1, 100.0), (2, 7, 35, 0, 130.0), (3, 7, 300, None, 50.0), (4, 7, 300, 1, 60.0)])
    got = sorted((r.grid_time, r.pressure, r.compressor_status) for r in trends.resample_readings(df).collect())
    assert got == [(at(15), 110.0, 1), (at(30), 125.0, 1), (at(300), 60.0, 1)]


def test_forecast_counts_the_days_to_the_limit(spark):
    line = lambda level, slope: [level + slope * d for d in range(-4, 1)]
    lines = {1: line(180.0, 4.0), 2: line(180.0, -4.0), 3: line(201.0, -1.0), 4: line(180.0, 0.5), 5: [150.0]}
    rows = [(10 * d + i, d, i * 1440, 1, p) for d, values in lines.items() for i, p in enumerate(values)]
    rows.append((99, 1, 1441, 1, -999.0))
    got = {r.device_id: r.days_left for r in trends.alert_forecast(readings(spark, rows), at(4 * 1440)).collect()}
    assert got == {1: pytest.approx(5.0), 2: None, 3: 0.0, 4: None}


def test_context_of_unknown_readings_is_empty(spark):
    df = readings(spark, [(1, 7, 0, 1, 10.0), (2, 7, 30, 1, 20.0), (3, 7, 30, 1, 20.0), (4, 7, 390, 1, 40.0), (5, 7, 391, 1, 9.0)])
    log = spark.createDataFrame([(1, "pressure", 2), (2, "pressure", 2), (3, "pressure", None), (4, "pressure", 77)], "id long, sensor string, reading_id long")
    got = sorted(tuple(r) for r in trends.anomaly_context(log, df).collect())
    known = ("pressure", 7, at(30), 1, 10.0, 1, 40.0)
    nothing = ("pressure", None, None, 0, None, 0, None)
    assert got == [(1, *known), (2, *known), (3, *nothing), (4, *nothing)]


def test_context_counts_each_reading_once_at_the_edges_of_stretches(spark):
    minutes = [0, 1, 359, 360, 361, 719, 720, 721, 1080, 1081]
    df = readings(spark, [(i, None, m, 1, float(m)) for i, m in enumerate(minutes)])
    log = spark.createDataFrame([(i, "pressure", i) for i in range(len(minutes))], "id long, sensor string, reading_id long")
    context = trends.anomaly_context(log, df)
    for row in context.collect():
        t = minutes[row.id]
        before, after = [m for m in minutes if 0 < t - m <= 360], [m for m in minutes if 0 < m - t <= 360]
        assert (row.readings_before, row.readings_after) == (len(before), len(after))
        assert row.mean_before == (sum(before) / len(before) if before else None)
        assert row.mean_after == (sum(after) / len(after) if after else None)
    # Readings that meet every anomaly nearby would grow with the square of a busy series.
    joins = [line for line in context._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("stretch" in line for line in joins)


def test_quarantine_splits_all_rows_and_finds_nothing_twice(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    clean, faulty, again = (str(tmp_path / name) for name in ("sensor_logs.parquet", "faulty", "again"))
    pipeline.quarantine_readings(spark, root, clean, faulty)
    raw, bad = spark.read.parquet(f"{root}/sensor_logs.parquet"), spark.read.parquet(faulty)
    both = spark.read.parquet(clean).unionByName(bad.drop("reasons"))
    assert both.exceptAll(raw).count() == raw.exceptAll(both).count() == 0
    assert {r for row in bad.collect() for r in row.reasons.split(",")} == {"time", "clock", "value", "repeat"}
    pipeline.quarantine_readings(spark, str(tmp_path), str(tmp_path / "clean-again"), again)
    assert spark.read.parquet(again).count() == 0


def test_missing_metrics_are_no_fault(spark):
    nan = float("nan")
    rows = [(1, None, "2025-10-01T00:00:00Z", nan, None, None, None, None, None), (2, None, "2025-10-01T00:00:00Z", nan, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, "id long, device_id long, timestamp string, " + ", ".join(f"{m} double" for m in METRICS) + ", compressor_status int")
    assert {r.id: r.reasons for r in quality.with_faults(raw).collect()} == {1: None, 2: "repeat"}
