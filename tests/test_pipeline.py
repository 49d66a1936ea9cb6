"""Jobs that write: enrichment, detection and logging, exports, CSV backup and import.

Each test works on its own copy of the smallest sample tables.
"""

import datetime as dt
import glob
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.rules import METRICS
from fleetpulse.operators import enrich, exports
from fleetpulse.plans import jobs, pipeline, totals
from fleetpulse.sources import csv_import, sinks
from fleetpulse.sources.tables import PARTITION_COLUMNS, RAW_SCHEMA, create_tables, read_table, table_path
from tests.conftest import assert_same_rows


@pytest.fixture()
def root(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    dst = str(tmp_path / "tables")
    for name in ("sensor_logs", "processed_logs", "anomalies"):
        w = read_table(spark, src, name).write
        if name in PARTITION_COLUMNS:
            w = w.partitionBy(*PARTITION_COLUMNS[name])
        w.parquet(table_path(dst, name))
    return dst


def test_create_tables_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "new")
    assert create_tables(spark, root) == {"sensor_logs": True, "processed_logs": True, "anomalies": True}
    assert create_tables(spark, root) == {"sensor_logs": False, "processed_logs": False, "anomalies": False}
    assert read_table(spark, root, "processed_logs").count() == 0


def test_enrich_new_appends_once(spark, root):
    expected = jobs.enrich_new_readings(spark, root).count()
    before = read_table(spark, root, "processed_logs").count()
    assert pipeline.enrich_new(spark, root) == expected > 0
    assert read_table(spark, root, "processed_logs").count() == before + expected
    assert pipeline.enrich_new(spark, root) == 0


def test_enrich_new_with_limit_drops_bad_times_first(spark, root):
    n = pipeline.enrich_new(spark, root, limit=100)
    assert n == 100
    assert jobs.enrich_new_readings(spark, root).count() > 0


def test_detect_and_log_once(spark, root, tmp_path):
    csv_path = str(tmp_path / "anomalies_csv")
    expected = jobs.detect_and_log_anomalies(spark, root).collect()
    before = read_table(spark, root, "anomalies")
    max_before = before.agg(F.max("id")).first()[0]
    n_before = before.count()
    n = pipeline.detect_and_log(spark, root, pipeline.RUN_TIME, csv_path)
    assert n == len(expected) > 0
    log = read_table(spark, root, "anomalies")
    assert log.count() == n_before + n
    new = log.where(F.col("id") > max_before).collect()
    assert len(new) == n and all(r.timestamp == dt.datetime(2025, 12, 1) for r in new)
    lines = spark.read.text(csv_path).collect()
    assert len(lines) == n and lines[0].value.startswith("2025-12-01T00:00:00.000000+00:00,")
    assert pipeline.detect_and_log(spark, root, pipeline.RUN_TIME, csv_path) == 0


def test_dedupe_log(spark, root):
    expected = jobs.dedupe_anomaly_log(spark, root).count()
    assert pipeline.dedupe_log(spark, root) == expected
    log = read_table(spark, root, "anomalies")
    assert log.count() == expected
    dup = log.where("reading_id IS NOT NULL").groupBy("device_id", "reading_id", "sensor").count()
    assert dup.where("count > 1").count() == 0


def test_export_reports(spark, root, tmp_path):
    out = str(tmp_path / "reports")
    written = pipeline.export_reports(spark, root, out)
    assert len(written) == 9
    hourly = spark.read.option("header", True).csv(f"{out}/avg_pressure_by_hour.csv")
    assert hourly.columns == ["device_id", "hour_block", "pressure"]
    assert hourly.count() == jobs.export_avg_pressure_by_hour(spark, root).count()
    tr = spark.read.option("header", True).csv(f"{out}/compressor_transitions_by_day.csv")
    assert tr.columns == ["device_id", "day", "Status Change", "count"]
    got = {(int(r[0]), r[1], r[2], int(r[3])) for r in tr.collect()}
    want = {(r.device_id, str(r.day), r.status_change, r["count"]) for r in jobs.export_compressor_transitions_by_day(spark, root).collect()}
    assert got == want
    # means from the shared minute aggregate equal the direct report
    mins = {(int(r[0]), r[1]): float(r[2]) for r in hourly.collect() if r[2] is not None}
    direct = {(r.device_id, r.hour_block): r.pressure for r in jobs.export_avg_pressure_by_hour(spark, root).collect()}
    assert all(abs(mins[k] - direct[k]) < 1e-9 for k in mins)


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_reports_compute_only_changed_dates(spark, root, tmp_path):
    processed = read_table(spark, root, "processed_logs")
    path = str(tmp_path / "totals")
    dates = totals.refresh_minute_totals(spark, processed, path)
    assert dates == sorted(r[0] for r in processed.select("event_date").distinct().collect())
    before = _files(path)
    assert totals.refresh_minute_totals(spark, processed, path) == [] and _files(path) == before
    late = processed.where(F.col("event_date") == dates[3]).limit(2).withColumn("id", F.col("id") + 10**9)
    more = processed.unionByName(late)
    assert totals.refresh_minute_totals(spark, more, path) == [dates[3]]
    assert {f.split("event_date=")[1][:10] for f, _ in _files(path).items() ^ before.items()} == {str(dates[3])}
    columns = [c for c in spark.read.parquet(path).columns if c != "event_date"]
    assert_same_rows(spark.read.parquet(path).select(columns).collect(), exports.minute_grain(more).select(columns).collect())
    fewer = processed.where(F.col("event_date") != dates[0])
    totals.refresh_minute_totals(spark, fewer, path)
    assert spark.read.parquet(path).agg(F.sum("readings")).first()[0] == fewer.count()


def test_minutes_are_dealt_to_tasks_before_they_are_summed_up(spark, root, tmp_path, monkeypatch):
    processed = read_table(spark, root, "processed_logs")
    dealt = exports.minute_grain(processed, tasks=5)
    assert dealt.rdd.getNumPartitions() == 5
    assert_same_rows(dealt.collect(), exports.minute_grain(processed).collect())
    asked = []
    grain = exports.minute_grain
    monkeypatch.setattr(exports, "minute_grain", lambda rows, tasks: asked.append(tasks) or grain(rows, tasks=tasks))
    monkeypatch.setattr(totals, "TASK_READINGS", 100)
    totals.refresh_minute_totals(spark, processed, str(tmp_path / "totals"))
    assert asked == [1 + processed.count() // 100]


def test_reports_on_longer_spans_come_from_hours(spark, root):
    processed = read_table(spark, root, "processed_logs")
    later = processed.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1 MINUTE"))
    minutes = exports.minute_grain(processed.unionByName(later))
    hours = exports.hour_grain(minutes)
    assert hours.count() < minutes.count()
    reports = exports.reports_from_minutes(minutes, hours=hours)
    for name, want in exports.reports_from_minutes(minutes).items():
        assert_same_rows(reports[name].collect(), want.collect())


def test_daily_reports_are_refreshed_once(spark, root, tmp_path):
    out = str(tmp_path / "reports")
    first = totals.refresh_daily_reports(spark, root, out)
    assert first.count() > 0
    files = _files(out)
    assert totals.refresh_daily_reports(spark, root, out).count() == 0 and _files(out) == files
    # Rows that were appended by other means are found all the same.
    processed = read_table(spark, root, "processed_logs")
    day = exports.max_temperature_by_day_export(processed).orderBy("day", "device_id").first()
    hot = processed.where(F.col("device_id") == day.device_id).orderBy("timestamp").limit(1)
    sinks.append_table(hot.withColumns({"id": F.col("id") + 10**9, "temperature": F.lit(1e6)}), root, "processed_logs")
    totals.refresh_daily_reports(spark, root, out)
    stored = spark.read.parquet(f"{out}/daily_reports.parquet").select("device_id", "day", "temperature")
    assert_same_rows(stored.collect(), exports.max_temperature_by_day_export(read_table(spark, root, "processed_logs")).collect())


def test_appends_write_few_files_per_date(spark, root):
    before = set(_files(table_path(root, "processed_logs")))
    pipeline.enrich_new(spark, root)
    added = [f.split("event_date=")[1][:10] for f in set(_files(table_path(root, "processed_logs"))) - before]
    assert added and len(added) == len(set(added))


def test_export_anomaly_log(spark, root, tmp_path):
    assert pipeline.export_anomaly_log(spark, str(tmp_path / "missing"), str(tmp_path / "x")) is False
    out = str(tmp_path / "anoms")
    assert pipeline.export_anomaly_log(spark, root, out) is True
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == read_table(spark, root, "anomalies").count()
    ids = [int(r.id) for r in rows]
    assert ids == sorted(ids)
    assert all(r.timestamp.endswith("+02:00") and len(r.timestamp) == 32 for r in rows)


def test_backup_round_trip(spark, tmp_path):
    # made-up readings, with awkward text and values
    rows = [
        (1, 5, "2025-10-30T00:00:01+00:00", 101.5, 40.0, 120.0, 5.25, 50.0, 1),
        (2, 5, "  2025-10-30 01:00:00+01:00 ", float("nan"), None, 1e-5, -999.0, 9999.9, 0),
        (3, 5, None, 100.0, 41.0, 0.0, 4.0, 30.0, None),
        (4, 5, "", 1.0, 2.0, 3.0, 4.0, 5.0, 2),
        (5, 5, 'junk, with "quotes"', -0.0, 1.5e10, 3.0, 4.0, 5.0, 1),
        (6, 5, "2025-01-01\n00:00:00", 1.0, 2.0, 3.0, 4.0, 5.0, 1),
        (7, 5, '\n"\n",\r\n,"x"\n\n', 1.0, 2.0, 3.0, 4.0, 5.0, 1),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    path = str(tmp_path / "backup")
    assert sinks.backup_readings_csv(raw, path) == 7
    lines = csv_import.read_text_lines(spark, path)
    rejects = csv_import.import_rejects(lines).collect()
    assert rejects == []
    back = csv_import.import_readings(lines, 100).orderBy("id").collect()
    assert [r.id for r in back] == list(range(101, 108))
    for src, got in zip(rows, back):
        assert got.timestamp == src[2]
        for i, m in enumerate(METRICS):
            want = src[3 + i]
            if want is None or want != want:
                assert got[m] is None
            else:
                assert got[m] == want
        assert got.compressor_status == src[8]


def test_lines_are_numbered_without_sorting_them(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{i}\n" for i in range(1, 20_001)))
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = csv_import.read_text_lines(spark, str(tmp_path), with_line_id=False)
        assert "row_number" not in lines._jdf.queryExecution().optimizedPlan().toString()
        assert lines.where("line_no = int(line)").count() == lines.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)


def test_read_text_lines_numbers_lines(spark, tmp_path):
    d = tmp_path / "files"
    d.mkdir()
    (d / "a.csv").write_text("h1\nx\n\ny\r\n")
    (d / "b.csv").write_text("﻿h2\nz\n")
    got = [(os.path.basename(r.file_name), r.line_no, r.line) for r in csv_import.read_text_lines(spark, str(d)).orderBy("line_id").collect()]
    assert [g for g in got if g[0] == "a.csv"] == [("a.csv", 1, "h1"), ("a.csv", 2, "x"), ("a.csv", 3, ""), ("a.csv", 4, "y")]
    # the reader may or may not keep a byte-order mark; the import removes it either way
    assert [(f, n, line.lstrip("﻿")) for f, n, line in got if f == "b.csv"] == [("b.csv", 1, "h2"), ("b.csv", 2, "z")]


def test_records_over_several_lines(spark, tmp_path, monkeypatch):
    rng = random.Random(12)
    values = ["a", "", "x,y", 'say ""hi""', "two\nlines", "\n", '""\n""', "end\n", "\r\nb"]
    folder = tmp_path / "files"
    folder.mkdir()
    want = []
    for name in ("a.csv", "b.csv"):
        records = [",".join(f'"{v}"' if set(v) & set(',\n"') else v for v in rng.choices(values, k=3)) for _ in range(300)]
        records[0] = "h"
        (folder / name).write_bytes("".join(r + "\r\n" for r in records).encode())
        starts = itertools.accumulate([1, *[1 + r.count("\n") for r in records]])
        want += [(name, n, r) for n, r in zip(starts, records, strict=False)]
    # Small blocks carry open quotes over many boundaries.
    monkeypatch.setattr(csv_import, "LINE_BLOCK", 7)
    got = csv_import.read_text_lines(spark, str(folder), with_line_id=False).collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in got) == want


def test_quotes_that_never_close_are_text(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text('h\n"open\nb\nc\n')
    got = csv_import.read_text_lines(spark, str(folder)).orderBy("line_no").collect()
    assert [r.line for r in got] == ["h", '"open', "b", "c"]


def test_import_rules(spark):
    # made-up backup lines covering each rule
    lines = [
        ("f1", 1, "﻿timestamp,pressure,temperature,flow_rate,vibration,humidity,compressor_status,note\r"),
        ("f1", 2, "2025-10-30T00:00:00,1.5,2,3e1,NaN,,1.0,plain"),
        ("f1", 3, '2025-10-30T00:00:01,1,2,3,4,5,on,"x"'),
        ("f1", 4, "2025-10-30T00:00:02,1,2,3,4,5,1"),
        ("f1", 5, ""),
        ("f1", 6, '2025-10-30T00:00:03, 7 ,n/a,3,4,5,0,"a, ""b"""'),
        ("f1", 7, '2025-10-30T00:00:04,1,2,3,4,5,0,"a, ""b"""'),
        ("f2", 1, "Timestamp,pressure,temperature,flow_rate,vibration,humidity,compressor_status"),
        ("f2", 2, "2025-10-30T00:00:00,1,2,3,4,5,1"),
        ("f3", 1, "pressure,timestamp,temperature,flow_rate,vibration,humidity,compressor_status"),
        ("f3", 2, "12,5,2025-10-30T00:00:00,1,2,3,4,1"),
        ("f3", 3, "12.5,2025-10-30T00:00:00,1,2,3,4,1"),
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    rejects = {(r.file_name, r.line_no): r.reason for r in csv_import.import_rejects(df).collect()}
    assert rejects == {
        ("f1", 3): "value",
        ("f1", 4): "fields",
        ("f1", 6): "value",
        ("f2", 2): "header",
        ("f3", 2): "fields",
    }
    acc = csv_import.import_readings(df, 10).orderBy("id").collect()
    assert [(r.id, r.file_name, r.line_no) for r in acc] == [(11, "f1", 2), (12, "f1", 7), (13, "f3", 3)]
    first = acc[0]
    assert (first.pressure, first.temperature, first.flow_rate, first.vibration, first.humidity) == (1.5, 2.0, 30.0, None, None)
    assert first.compressor_status == 1
    assert acc[2].pressure == 12.5 and acc[2].timestamp == "2025-10-30T00:00:00"


def test_import_and_replace(spark, root, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "import_lines")
    max_raw = read_table(spark, root, "sensor_logs").agg(F.max("id")).first()[0]
    raw_before = read_table(spark, root, "sensor_logs").count()
    accepted = csv_import.accepted_readings(lines).count()
    result = pipeline.import_backups(spark, root, lines)
    assert result["inserted"] == accepted
    assert result["rejected"] == csv_import.import_rejects(lines).count()
    raw = read_table(spark, root, "sensor_logs")
    assert raw.count() == raw_before + accepted
    assert raw.where(F.col("id") > max_raw).agg(F.min("id"), F.max("id")).first() == (max_raw + 1, max_raw + accepted)
    processed_before = read_table(spark, root, "processed_logs").count()
    top = raw.agg(F.max("id")).first()[0]
    n = pipeline.replace_from_backups(spark, root, lines)
    assert n == accepted
    raw = read_table(spark, root, "sensor_logs")
    assert raw.count() == accepted and raw.agg(F.min("id")).first()[0] == top + 1
    assert raw.where("device_id IS NOT NULL").count() == 0
    assert read_table(spark, root, "processed_logs").count() == processed_before


def test_incremental_pass(spark, root, tmp_path):
    result = pipeline.run_incremental_pass(spark, root, str(tmp_path / "out"))
    assert result["enriched"] > 0 and result["anomalies_exported"] is True
    assert len(result["reports"]) == 9
    again = pipeline.run_incremental_pass(spark, root, str(tmp_path / "out"))
    assert again["enriched"] == 0 and again["logged"] == 0


def test_append_readings_numbers_after_max(spark, tmp_path):
    root = str(tmp_path / "t")
    # made-up readings
    first = spark.createDataFrame(
        [(1, "2025-10-30T00:00:02Z", 100.0), (1, "2025-10-30T00:00:01Z", 101.0)],
        "device_id long, timestamp string, pressure double",
    )
    assert pipeline.append_readings(spark, root, first, ["timestamp"]) == 2
    second = spark.createDataFrame([(2, "2025-10-30T00:00:00Z", 99.0)], "device_id long, timestamp string, pressure double")
    assert pipeline.append_readings(spark, root, second, ["timestamp"]) == 1
    got = [(r.id, r.timestamp) for r in read_table(spark, root, "sensor_logs").orderBy("id").collect()]
    assert got == [(1, "2025-10-30T00:00:01Z"), (2, "2025-10-30T00:00:02Z"), (3, "2025-10-30T00:00:00Z")]


def test_appended_readings_follow_their_receipt(spark, tmp_path):
    root = str(tmp_path / "t")
    # made-up readings
    received = [
        (30, 1, dt.datetime(2025, 1, 1, 0, 0, 1), float("nan")),
        (10, 1, dt.datetime(2025, 1, 3, 0, 0, 1, 120000), 5.0),
        (20, 2, None, None),
    ]
    rows = spark.createDataFrame(received, "seq long, device_id long, timestamp timestamp, pressure double")
    assert pipeline.append_readings(spark, root, rows, ["seq"], backup=str(tmp_path / "backup")) == 3
    got = read_table(spark, root, "sensor_logs").orderBy("id").select("id", "device_id", "timestamp", "pressure").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "2025-01-03T00:00:01.120000+00:00", 5.0),
        (2, 2, None, None),
        (3, 1, "2025-01-01T00:00:01+00:00", None),
    ]
    lines = csv_import.read_text_lines(spark, str(tmp_path / "backup"), with_line_id=False)
    backup = csv_import.accepted_readings(lines).orderBy("file_name", "line_no").collect()
    assert [(r.timestamp, r.pressure) for r in backup] == [(r.timestamp, r.pressure) for r in got]


def test_missed_readings_are_backfilled_once(spark, tmp_path):
    root = str(tmp_path / "t")
    time = "2025-10-30T00:00:00Z"

    def raw(ids):
        # made-up readings
        return spark.createDataFrame([(i, 1, "junk" if i % 100 == 7 else time) for i in ids], "id long, device_id long, timestamp string")

    def add(ids):
        sinks.append_table(raw(ids).select("*", *[F.lit(None).alias(m) for m in (*METRICS, "compressor_status")]), root, "sensor_logs")

    add([1, 2, 4])
    assert pipeline.enrich_new(spark, root) == 3
    add([3, 5, 6])
    assert pipeline.backfill_missed(spark, root) == 1
    assert pipeline.backfill_missed(spark, root) == 0
    assert {r.id for r in read_table(spark, root, "processed_logs").collect()} == {1, 2, 3, 4}

    ids = range(1, 2001)
    known = [i for i in ids if i % 100 != 7 and i not in (500, 501, 1500)]
    every = raw(ids)
    processed = spark.createDataFrame([(i,) for i in [*known, 5000]], "id long")
    missed = enrich.missed_readings(every, processed, block_width=100)
    assert sorted(r.id for r in missed.collect()) == [500, 501, 1500]


def test_odd_characters_in_numbers(spark):
    header = "timestamp,pressure,temperature,flow_rate,vibration,humidity,compressor_status"
    odd = ["\x85", "\u2028", "\v", "\t", "\xa0", "\n"]
    # made-up backup lines
    texts = [header, *[f"t,1{c},2,3,4,5,1" for c in odd], *[f"t,1,2,3,4,5,{c}1{c}" for c in odd], *[f"t,1{c}1,2,3,4,5,1" for c in odd]]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no int, line string")
    accepted = csv_import.accepted_readings(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.pressure, r.compressor_status) for r in accepted] == [(i, 1.0, 1) for i in range(2, 14)]
    assert [r.line_no for r in csv_import.import_rejects(lines).orderBy("line_no").collect()] == list(range(14, 20))


def test_approx_profile_within_bounds(spark, data_dir):
    from fleetpulse.operators import quality

    p = read_table(spark, os.path.join(data_dir, "sf0.01"), "processed_logs")
    exact = {(r.device_id, r.sensor): r for r in quality.metric_profile(p).collect()}
    approx = {(r.device_id, r.sensor): r for r in quality.approx_metric_profile(p).collect()}
    assert set(exact) == set(approx)
    ok = 0
    for k, e in exact.items():
        a = approx[k]
        assert a.non_null == e.non_null
        for ex, ap in ((e.distinct_values, a.approx_distinct_values), (e.distinct_hours, a.approx_distinct_hours)):
            if ex < 100:
                assert abs(ap - ex) <= 1
            ok += abs(ap - ex) <= 0.05 * max(ex, 1)
    assert ok >= 0.95 * 2 * len(exact)
