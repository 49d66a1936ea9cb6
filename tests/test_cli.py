"""The command line, run in-process against the test session."""

import os

from fleetpulse.__main__ import available_jobs, main


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "live_status" in names and "stream_anomalies" in names
    assert set(names) == set(available_jobs())


def test_query_writes_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "status")
    root = os.path.join(data_dir, "sf0.001")
    assert main(["query", "live_status", "--root", root, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == available_jobs()["live_status"](spark, root).count()


def test_pass(spark, data_dir, tmp_path, capsys):
    from fleetpulse.sources.tables import PARTITION_COLUMNS, read_table, table_path

    root = str(tmp_path / "tables")
    for name in ("sensor_logs", "processed_logs", "anomalies"):
        w = read_table(spark, os.path.join(data_dir, "sf0.001"), name).write
        if name in PARTITION_COLUMNS:
            w = w.partitionBy(*PARTITION_COLUMNS[name])
        w.parquet(table_path(root, name))
    assert main(["pass", "--root", root, "--out", str(tmp_path / "out")]) == 0
    assert '"enriched"' in capsys.readouterr().out
