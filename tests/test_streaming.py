"""Streams equal their batch operators across several batches and a restart.

The input table is cut into three files by id range.  The stream first sees
two of them, stops, the third file arrives, and the stream restarts from its
checkpoint.
"""

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import alerts, dashboard, detector, enrich, states
from fleetpulse.sources.tables import PROCESSED_SCHEMA, read_table, table_path
from fleetpulse.streaming import drain, jobs
from fleetpulse.streaming.series import read_batches
from fleetpulse.streaming.sources import stream_table
from fleetpulse.streaming.upserts import compact_upserts, read_upserts, upsert
from tests.conftest import assert_same_rows

DRAIN = {"availableNow": True}


def _stage_files(spark, df, tmp_path, name):
    """Write ``df`` as three single-file parts, by id tercile, into a staging folder."""
    lo, hi = df.agg(F.min("id"), F.max("id")).first()
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    files = []
    for i in range(3):
        part = df.where((F.col("id") >= cuts[i]) & (F.col("id") < cuts[i + 1]))
        out = str(tmp_path / f"stage_{name}_{i}")
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def _run_in_two_steps(spark, tmp_path, name, df, start):
    root = str(tmp_path / "root")
    src = table_path(root, name)
    os.makedirs(src, exist_ok=True)
    files = _stage_files(spark, df, tmp_path, name)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    # the file source takes files in modification-time order: make it the id order
    stamp = time.time() - 100

    def arrive(i):
        dst = os.path.join(src, f"part-{i}.parquet")
        shutil.copy(files[i], dst)
        os.utime(dst, (stamp + i, stamp + i))

    arrive(0)
    arrive(1)
    start(stream_table(spark, root, name, 1), sink, checkpoint, DRAIN).awaitTermination()
    arrive(2)
    start(stream_table(spark, root, name, 1), sink, checkpoint, DRAIN).awaitTermination()
    return sink


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "sensor_logs")


@pytest.fixture(scope="module")
def processed(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "processed_logs")


def test_stream_enrich(spark, tmp_path, raw):
    sink = _run_in_two_steps(spark, tmp_path, "sensor_logs", raw, jobs.start_enrich)
    got = spark.read.parquet(sink).select(*enrich.PROCESSED_COLUMNS)
    want = enrich.enrich_readings(raw)
    assert_same_rows(got.collect(), want.collect())


def test_stream_alerts(spark, tmp_path, raw):
    sink = _run_in_two_steps(spark, tmp_path, "sensor_logs", raw, jobs.start_alerts)
    got = spark.read.parquet(sink)
    want = alerts.threshold_alerts(raw)
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_stream_hysteresis(spark, tmp_path, raw):
    sink = _run_in_two_steps(spark, tmp_path, "sensor_logs", raw, jobs.start_hysteresis)
    streamed = read_batches(spark, sink)
    assert streamed.where("late").isEmpty()
    got = streamed.drop("late")
    want = states.hysteresis_state(raw)
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_stream_anomalies(spark, tmp_path, processed):
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, jobs.start_anomalies)
    streamed = read_batches(spark, sink)
    assert streamed.where("late").isEmpty()
    got = streamed.drop("late")
    want = detector.rolling_anomalies(processed)
    assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns, {"z_score": 1e-6})


def test_stream_rollups(spark, tmp_path, processed):
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, jobs.start_rollups)
    got = read_upserts(spark, sink, ["device_id", "hour_block"])
    from fleetpulse.functions import timeparts as tp

    hour = tp.label(tp.export_clock("timestamp"), "hour_block")
    want = processed.groupBy("device_id", hour.alias("hour_block")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in ("pressure", "temperature", "flow_rate", "vibration", "humidity")]
    )
    assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns, {c: 1e-9 for c in got.columns})


def test_stream_live_status(spark, tmp_path, processed):
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, jobs.start_live_status)
    got = read_upserts(spark, sink, ["device_id"])
    want = dashboard.live_status(processed)
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_stream_transitions_in_order_and_late(spark, tmp_path):
    # made-up readings: time rises with id except id 14, which arrives late
    base = dt.datetime(2025, 10, 1)
    statuses = [1, 1, 0, 0, 1, None, 1, 0, 2, 0, 1, 1, 0, 1, 0]
    rows = []
    for i, s in enumerate(statuses, start=1):
        t = base + dt.timedelta(minutes=i)
        if i == 14:
            t = base + dt.timedelta(minutes=2, seconds=30)
        rows.append((i, 3, t, 1.0, 1.0, 1.0, 1.0, 1.0, s, "LOW", 0, t.hour, t.date()))
    df = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", df, jobs.start_transitions)
    got = {r.id: r for r in read_batches(spark, sink).collect()}
    want = {r.id: r for r in states.state_transitions(df.where("id != 14")).collect()}
    assert got[14].late is True
    on_time = {i: (r.prev_status, r.status_change) for i, r in got.items() if not r.late}
    assert on_time == {i: (r.prev_status, r.status_change) for i, r in want.items()}


def test_stream_transitions_repair(spark, tmp_path):
    # made-up readings: id 3 arrives late, stamped before id 2
    base = dt.datetime(2025, 10, 1)
    spec = [(1, 1, 1), (2, 5, 1), (4, 6, 1), (5, 7, 0), (6, 8, 0), (7, 9, 1), (3, 3, 0)]
    rows = [
        (i, 3, base + dt.timedelta(minutes=m), 1.0, 1.0, 1.0, 1.0, 1.0, s, "LOW", 0, 0, base.date()) for i, m, s in spec
    ]
    df = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", df, jobs.start_transitions)
    streamed = read_batches(spark, sink)
    assert streamed.where("late").count() == 1
    repaired = jobs.repair_transitions(streamed, df)
    want = states.state_transitions(df)
    assert_same_rows(repaired.collect(), want.select(*repaired.columns).collect())


def _write_shuffled(df, root, name):
    """Four files of rows picked at random, in a table folder of their own."""
    rows = df.repartition(1).withColumn("_part", F.pmod(F.xxhash64("id", "device_id"), F.lit(4)))
    folder = table_path(str(root), name)
    os.makedirs(folder)
    for i in range(4):
        out = f"{root}/stage-{i}-{name}"
        rows.where(F.col("_part") == i).drop("_part").write.parquet(out)
        file = os.path.join(folder, f"part-{i}.parquet")
        shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], file)
        os.utime(file, (time.time() - 100 + i,) * 2)


def test_stateful_streams_with_files_out_of_order(spark, tmp_path, raw, processed):
    # made-up faults: some readings without a status or a device, and one stamped in 2036
    status = F.when(F.col("id") % 7 != 0, F.col("compressor_status"))
    stamp = F.when(F.col("id") == 40, F.lit(dt.datetime(2036, 1, 1))).otherwise(F.col("timestamp"))
    device = F.when(F.col("device_id") != 2, F.col("device_id"))
    faulty = processed.withColumns({"compressor_status": status, "timestamp": stamp, "device_id": device})
    _write_shuffled(faulty, tmp_path, "processed_logs")
    _write_shuffled(raw, tmp_path, "sensor_logs")
    faulty, root = read_table(spark, str(tmp_path), "processed_logs"), str(tmp_path)
    for got, want in [
        (drain.stream_transitions(spark, root), states.state_transitions(faulty)),
        (drain.stream_anomalies(spark, root), detector.rolling_anomalies(faulty)),
        (drain.stream_hysteresis(spark, root), states.hysteresis_state(raw)),
    ]:
        assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns, {"z_score": 1e-6})


def test_stream_rollups_by_day(spark, tmp_path, processed):
    from functools import partial

    from fleetpulse.operators import exports

    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, partial(jobs.start_rollups, grain="day"))
    got = read_upserts(spark, sink, ["device_id", "day"]).select("device_id", "day", "humidity")
    want = exports.avg_humidity_by_day_export(processed)
    assert_same_rows(got.collect(), want.select(*got.columns).collect(), got.columns, {"humidity": 1e-9})


def test_stream_rollups_with_watermark_runs(spark, tmp_path, processed):
    from functools import partial

    # A watermark may finalise and drop late buckets; every reported bucket
    # still holds a count and means.
    start = partial(jobs.start_rollups, grain="hour_block", watermark="1 day")
    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, start)
    got = read_upserts(spark, sink, ["device_id", "hour_block"])
    assert got.count() > 0
    assert got.where("readings < 1").count() == 0


def _stored_rows(spark, sink):
    files = spark.read.option("recursiveFileLookup", True)
    return files.parquet(*[f"{sink}/{area}" for area in "ab" if os.path.exists(f"{sink}/{area}")])


def test_compacted_report(spark, tmp_path):
    sink = str(tmp_path / "report")
    write = upsert(sink, ["k"], compact_every=None)

    def batch(number, rows):
        write(spark.createDataFrame(rows, "k long, v long"), number)

    def report():
        return sorted((tuple(r) for r in read_upserts(spark, sink, ["k"]).collect()), key=lambda r: (r[0] is not None, r))

    batch(0, [(1, 10), (2, 20), (None, 1)])
    batch(1, [(2, 21), (3, 30)])
    before = report()
    assert _stored_rows(spark, sink).count() == 5
    assert compact_upserts(spark, sink, ["k"])
    assert report() == before and _stored_rows(spark, sink).count() == 4
    assert not compact_upserts(spark, sink, ["k"])
    # The last batch comes again, as after a failure, and then a new one.
    batch(1, [(2, 21), (3, 30)])
    assert report() == before
    batch(2, [(1, 12)])
    assert compact_upserts(spark, sink, ["k"])
    assert report() == sorted([(1, 12), *[r for r in before if r[0] != 1]], key=lambda r: (r[0] is not None, r))
    assert _stored_rows(spark, sink).count() == 4


def test_running_stream_compacts_its_report(spark, tmp_path, processed):
    def start(*args):
        return jobs.start_rollups(*args, compact_every=2)

    sink = _run_in_two_steps(spark, tmp_path, "processed_logs", processed, start)
    assert sorted(os.path.basename(f) for f in glob.glob(f"{sink}/*/batch_id=*")) == ["batch_id=-1", "batch_id=2"]
    got = read_upserts(spark, sink, ["device_id", "hour_block"])
    assert got.agg(F.sum("readings")).first()[0] == processed.count()
    assert got.count() == got.select("device_id", "hour_block").distinct().count()


@pytest.mark.parametrize("stream", ["stream_rollups", "stream_live_status", "stream_anomalies", "stream_hysteresis", "stream_enrich"])
def test_a_backlog_of_small_files_takes_one_batch(spark, tmp_path, monkeypatch, raw, processed, stream):
    root, work = str(tmp_path / "root"), tmp_path / "work"
    raw.limit(60).repartition(6).write.parquet(table_path(root, "sensor_logs"))
    processed.limit(60).repartition(6).write.parquet(table_path(root, "processed_logs"))
    monkeypatch.setattr(drain, "scratch_path", lambda *_: str(work))
    getattr(drain, stream)(spark, root)
    assert [p.name for p in (work / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]
