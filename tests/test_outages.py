"""Uptime, metric gaps and weekday padding on small made-up readings with known results."""

import datetime as dt

from fleetpulse.operators import quality, rollups, states

DAY = dt.datetime(2025, 10, 1)


def at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def test_uptime_splits_at_midnight_and_caps_long_holds(spark):
    rows = [
        (1, None, at(23, 50), 1),
        (2, None, at(0, 10, day=1), 0),
        (3, None, at(3, 10, day=1), None),
        (4, None, at(3, 40, day=1), 1),
        (5, 8, at(5), 1),
    ]
    readings = spark.createDataFrame(rows, "id long, device_id long, timestamp timestamp, compressor_status int")
    got = {(r.device_id, r.day): (r.on_seconds, r.known_seconds, r.uptime) for r in states.uptime_by_day(readings).collect()}
    assert got == {
        (None, DAY.date()): (600.0, 600.0, 1.0),
        (None, at(0, day=1).date()): (600.0, 4200.0, 600 / 4200),
    }


def test_metric_gaps(spark):
    nan = float("nan")
    pressure = [None, nan, None, None, 1.0, None, None, None, -999.0, None, None, None, None, None]
    rows = [(i, None, at(0, i), p, 1.0, 1.0, 1.0, 1.0) for i, p in enumerate(pressure)]
    rows += [(100, None, None, None, 1.0, 1.0, 1.0, 1.0), (101, 5, at(9), None, None, None, None, None)]
    schema = (
        "seq long, device_id long, timestamp timestamp, pressure double, temperature double, "
        "flow_rate double, vibration double, humidity double"
    )
    got = sorted(tuple(r) for r in quality.metric_gaps(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        (0, None, "pressure", at(0, 0), at(0, 3), 4),
        (9, None, "pressure", at(0, 9), at(0, 13), 5),
    ]


def test_weekday_padding_keeps_the_mean_of_readings_without_a_device(spark):
    rows = [(1, None, "2025-10-01T05:00:00+00:00", 2.0), (2, None, "2025-10-01T06:00:00+00:00", 4.0)]
    raw = spark.createDataFrame(rows, "id long, device_id long, timestamp string, vibration double")
    got = {r.weekday: r.vibration for r in rollups.avg_vibration_by_weekday_padded(raw).collect()}
    assert len(got) == 7
    assert got["Wednesday"] == 3.0
