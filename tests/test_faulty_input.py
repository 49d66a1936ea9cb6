"""Late files, damaged logs, odd CSV fields and readings without a device."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import quality
from fleetpulse.plans import pipeline
from fleetpulse.sources.csv_import import split_fields
from fleetpulse.sources.tables import PROCESSED_SCHEMA, read_table, table_path
from fleetpulse.streaming import jobs
from fleetpulse.streaming.sources import stream_table


def test_stream_takes_files_much_older_than_the_newest(spark, tmp_path, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "sensor_logs")
    root, folder = str(tmp_path), table_path(str(tmp_path), "sensor_logs")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    middle = raw.agg(F.expr("percentile(id, 0.5)")).first()[0]
    for half, age_days in ((F.col("id") <= middle, 0), (F.col("id") > middle, 30)):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        raw.where(half).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            stamp = time.time() - 86400 * age_days
            os.utime(os.path.join(folder, name), (stamp, stamp))
        started = jobs.start_enrich(stream_table(spark, root, "sensor_logs", 1), sink, checkpoint, {"availableNow": True})
        started.awaitTermination()
    ids = spark.read.parquet(sink).select("id")
    assert ids.where(F.col("id") > middle).count() > 0
    assert ids.where(F.col("id") <= middle).count() > 0


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a," + '"' + "n," * 50_000 + '",b', ["a", "n," * 50_000, "b"]),
        ("a," + '""' * 4_000 + ",b", ["a", '"' * 3_999, "b"]),
        ('"12.5"junk,3', ['"12.5"junk', "3"]),
        ('"",,x', ["", None, "x"]),
    ],
)
def test_csv_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")).alias("f")).first().f
    assert got == fields


def test_damaged_log_keeps_the_earlier_export(spark, tmp_path, data_dir):
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    log = table_path(root, "anomalies")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), root)
    os.chmod(root, 0o755)
    assert pipeline.export_anomaly_log(spark, root, out)
    before = sorted(os.listdir(out))
    spark.catalog.clearCache()
    os.chmod(log, 0o644)
    with open(log, "r+b") as file:  # deliberately damaged for the test
        file.seek(200)
        file.write(b"\x00" * 5000)
    assert pipeline.export_anomaly_log(spark, root, out) is False
    assert sorted(os.listdir(out)) == before


def test_findings_without_a_device_are_logged_once(spark):
    start = dt.datetime(2025, 11, 1)
    rows = []
    for i in range(101):
        value = 1000.0 if i == 100 else 100.0 + i % 2
        t = start + dt.timedelta(minutes=i)
        rows.append((i, None, t, value, 20.0, 60.0, 1.0, 50.0, 1, "NORMAL", 1, t.hour, t.date()))
    names = ["id", "device_id", "timestamp", "pressure", "temperature", "flow_rate", "vibration", "humidity"]
    names += ["compressor_status", "pressure_status", "flow_ok", "hour", "event_date"]
    records = [tuple(dict(zip(names, r, strict=True))[f.name] for f in PROCESSED_SCHEMA) for r in rows]
    processed = spark.createDataFrame(records, PROCESSED_SCHEMA)
    empty = pipeline.read_table_or_empty(spark, "/nonexistent", "anomalies")
    first = pipeline.new_findings(processed, empty, start)
    assert first.count() == 1
    assert pipeline.new_findings(processed, first, start).count() == 0


def test_small_distinct_counts_are_exact_within_one(spark):
    rows = spark.range(2000 * 99).select(
        F.floor(F.col("id") / 99).alias("device_id"),
        F.timestamp_seconds(F.col("id") % 99 * 3600).alias("timestamp"),
        *[(F.col("id") * 0.1).alias(m) for m in ("pressure", "temperature", "flow_rate", "vibration", "humidity")],
    )
    worst = quality.approx_metric_profile(rows).agg(
        F.max(F.abs(F.col("approx_distinct_values") - 99)), F.max(F.abs(F.col("approx_distinct_hours") - 99))
    )
    assert max(worst.first()) <= 1


def test_stale_devices(spark):
    at = dt.datetime(2025, 11, 28)
    times = [(1, -301), (1, -900), (2, -300), (3, -5000), (3, 10**8), (4, 60), (5, None)]
    rows = [(d, None if s is None else at + dt.timedelta(seconds=s)) for d, s in times]
    got = quality.stale_devices(spark.createDataFrame(rows, "device_id long, timestamp timestamp"), str(at), 300)
    assert sorted((r.device_id, r.age_seconds) for r in got.collect()) == [(1, 301.0), (3, 5000.0)]
