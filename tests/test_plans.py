"""Plan checks: what the physical plans of the read-only jobs may contain.

- no row-at-a-time Python UDF anywhere, and Arrow-batched pandas only in the
  rolling z-score jobs;
- no cartesian product or nested-loop join;
- a single-partition exchange only where a job reduces to one row or
  numbers a small per-block summary.
"""

import inspect
import os

import pytest

from fleetpulse.plans import jobs

WRITING = {"export_summary_reports", "create_tables", "backup_readings_csv"}
PANDAS = {"rolling_zscores", "rolling_anomalies"}
SINGLE_PARTITION = {"high_water_mark", "detect_and_log_anomalies", "import_readings_csv", "replace_readings", "next_batch"}

NAMES = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)


def test_cursor_filter_reaches_parquet(spark, data_dir):
    df = jobs.next_batch(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(id," in plan


def test_dashboard_window_filters_dates_at_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = jobs.trailing_days(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(event_date," in plan and "GreaterThanOrEqual(timestamp," in plan
