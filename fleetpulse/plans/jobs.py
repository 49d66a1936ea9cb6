"""Read-only jobs over a table root: ``job(spark, root) -> DataFrame``.

``root`` is a folder with ``sensor_logs.parquet``, ``processed_logs.parquet``,
``anomalies.parquet`` and ``import_lines.parquet``.  Each job reads only the
columns it needs; Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import (
    alerts,
    anomaly_log,
    dashboard,
    detector,
    enrich,
    exports,
    forest,
    periods,
    quality,
    rollups,
    states,
    timefeatures,
    trends,
)
from fleetpulse.operators.enrich import with_parsed_time
from fleetpulse.session import ensure_utc, scratch_path
from fleetpulse.sources import sinks
from fleetpulse.sources.tables import read_table, read_table_or_empty, spread, table_path

DASHBOARD_AS_OF = dt.datetime(2025, 10, 31, 0, 0, 0)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(ensure_utc(spark), root, "sensor_logs")


def _raw_text(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The raw table for jobs that parse its time text: spread over the cores."""
    return spread(read_table(ensure_utc(spark), root, "sensor_logs", columns))


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(ensure_utc(spark), root, "processed_logs")


def _anomalies(spark: SparkSession, root: str) -> DataFrame:
    return read_table_or_empty(ensure_utc(spark), root, "anomalies")


# ---------------------------------------------------------------- enrichment


def parse_timestamps(spark, root):
    return enrich.parse_timestamps(_raw_text(spark, root))


def enrich_readings(spark, root):
    return enrich.enrich_readings(_raw_text(spark, root))


def clamp_readings(spark, root):
    return enrich.clamp_readings(_raw(spark, root))


def high_water_mark(spark, root):
    return enrich.high_water_mark(_processed(spark, root))


def unprocessed_readings(spark, root):
    raw = _raw(spark, root).select("id", "device_id", "timestamp")
    return enrich.unprocessed_readings(raw, _processed(spark, root))


def next_batch(spark, root):
    raw = _raw(spark, root).select("id", "device_id", "timestamp")
    pending = spread(enrich.unprocessed_readings(raw, _processed(spark, root)))
    return enrich.first_valid(pending, 50_000).select("id", "device_id")


def enrich_new_readings(spark, root):
    """The rows one incremental enrichment pass would append."""
    pending = spread(enrich.unprocessed_readings(_raw(spark, root), _processed(spark, root)))
    return enrich.enrich_readings(pending)


def time_features(spark, root):
    return timefeatures.time_features(_processed(spark, root))


# ---------------------------------------------------------------- analyzer rollups (raw, UTC)


def avg_pressure_by_hour_of_day(spark, root):
    return rollups.avg_pressure_by_hour_of_day(_raw_text(spark, root))


def avg_flow_rate_by_hour_of_day(spark, root):
    return rollups.avg_flow_rate_by_hour_of_day(_raw_text(spark, root))


def avg_pressure_by_minute_utc(spark, root):
    return rollups.avg_pressure_by_minute_utc(_raw_text(spark, root))


def avg_humidity_by_day_utc(spark, root):
    return rollups.avg_humidity_by_day_utc(_raw_text(spark, root))


def max_temperature_by_day_utc(spark, root):
    return rollups.max_temperature_by_day_utc(_raw_text(spark, root))


def avg_vibration_by_weekday_padded(spark, root):
    return rollups.avg_vibration_by_weekday_padded(_raw_text(spark, root))


def state_counts_by_day(spark, root):
    return rollups.state_counts_by_day(_raw_text(spark, root))


def avg_temperature_by_hour_utc(spark, root):
    return rollups.avg_temperature_by_hour_utc(_processed(spark, root))


def counts_by_hour_of_day(spark, root):
    return rollups.counts_by_hour_of_day(_processed(spark, root))


def counts_by_day(spark, root):
    return rollups.counts_by_day(_processed(spark, root))


# ---------------------------------------------------------------- export clock reports


def _exported(spark, report, header=None):
    """Write a sorted report as a headed CSV below the checkpoint root and return what the file holds.

    ``header`` maps columns to other names in the file.
    """
    path = scratch_path(spark, "report")
    sinks.write_csv(report.withColumnsRenamed(header or {}), path)
    return spark.read.schema(report.schema).options(**sinks.CSV_OPTIONS).option("header", True).csv(path)


def export_avg_temperature_by_hour(spark, root):
    return _exported(spark, exports.avg_by_hour_export(_processed(spark, root), "temperature").orderBy("device_id", "hour_block"))


def export_avg_pressure_by_hour(spark, root):
    return _exported(spark, exports.avg_by_hour_export(_processed(spark, root), "pressure").orderBy("device_id", "hour_block"))


def export_avg_flow_rate_by_hour(spark, root):
    return _exported(spark, exports.avg_by_hour_export(_processed(spark, root), "flow_rate").orderBy("device_id", "hour_block"))


def export_avg_pressure_by_minute(spark, root):
    return _exported(spark, exports.avg_pressure_by_minute_export(_processed(spark, root)).orderBy("device_id", "minute_block"))


def export_avg_humidity_by_day(spark, root):
    return _exported(spark, exports.avg_humidity_by_day_export(_processed(spark, root)).orderBy("device_id", "day"))


def export_max_temperature_by_day(spark, root):
    return _exported(spark, exports.max_temperature_by_day_export(_processed(spark, root)).orderBy("device_id", "day"))


def export_compressor_status_by_day(spark, root):
    return _exported(spark, exports.compressor_status_by_day_export(_processed(spark, root)).orderBy("device_id", "day"))


def export_avg_vibration_by_weekday(spark, root):
    d = exports.avg_vibration_by_weekday_export(_processed(spark, root))
    return _exported(spark, d.select("device_id", "weekday", "weekday_num", "vibration").orderBy("device_id", "weekday_num"))


def export_compressor_transitions_by_day(spark, root):
    d = states.compressor_transitions_by_day_export(_processed(spark, root))
    return _exported(spark, d.orderBy("device_id", "day", "status_change"), {"status_change": "Status Change"})


# ---------------------------------------------------------------- dashboard


def live_status(spark, root):
    return dashboard.live_status(_processed(spark, root))


def metric_series(spark, root):
    return dashboard.metric_series(_processed(spark, root))


def latest_rows(spark, root):
    return dashboard.latest_rows(_processed(spark, root))


def earliest_rows(spark, root):
    return dashboard.earliest_rows(_processed(spark, root))


def trailing_days(spark, root):
    d = dashboard.trailing_days(_processed(spark, root), DASHBOARD_AS_OF, 14)
    return d.select("id", "device_id", "timestamp", "event_date")


def dashboard_pressure_last_48_hours(spark, root):
    return dashboard.pressure_last_48_hours(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_flow_rate_last_48_hours(spark, root):
    return dashboard.flow_rate_last_48_hours(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_humidity_last_14_days(spark, root):
    return dashboard.humidity_last_14_days(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_vibration_by_minute_of_day(spark, root):
    return dashboard.vibration_by_minute_of_day(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_max_temperature_by_day(spark, root):
    return dashboard.max_temperature_by_day(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_vibration_by_weekday(spark, root):
    return dashboard.vibration_by_weekday(_processed(spark, root), DASHBOARD_AS_OF)


def dashboard_transition_matrix(spark, root):
    return dashboard.dashboard_transition_matrix(_processed(spark, root), DASHBOARD_AS_OF)


# ---------------------------------------------------------------- states and alerts


def state_transitions(spark, root):
    return states.state_transitions(_processed(spark, root))


def hysteresis_state(spark, root):
    return states.hysteresis_state(_raw(spark, root))


def threshold_alerts(spark, root):
    return alerts.threshold_alerts(_processed(spark, root))


def grade_severity(spark, root):
    return alerts.grade_severity(_processed(spark, root))


def severity_counts(spark, root):
    return alerts.severity_counts(_processed(spark, root))


def alert_counts_by_day(spark, root):
    return alerts.alert_counts_by_day(_processed(spark, root))


def daily_device_summary(spark, root):
    return alerts.daily_device_summary(_processed(spark, root))


# ---------------------------------------------------------------- detector


def baseline_slice(spark, root):
    return detector.baseline_slice(_processed(spark, root), "lagged").select("id", "device_id", "scored")


def baseline_stats(spark, root):
    return detector.baseline_stats(_processed(spark, root), "lagged")


def snapshot_zscores(spark, root):
    return detector.snapshot_zscores(_processed(spark, root), "latest")


def snapshot_zscores_lagged(spark, root):
    return detector.snapshot_zscores(_processed(spark, root), "lagged")


def _flag(spark, root, mode):
    scores = detector.snapshot_zscores(_processed(spark, root), mode)
    return detector.flag_anomalies(scores).select("device_id", "reading_id", "sensor", "value", "z_score")


def flag_anomalies(spark, root):
    return _flag(spark, root, "latest")


def flag_anomalies_lagged(spark, root):
    return _flag(spark, root, "lagged")


def rolling_zscores(spark, root):
    return detector.rolling_zscores(_processed(spark, root))


def rolling_anomalies(spark, root):
    return detector.rolling_anomalies(_processed(spark, root))


# ---------------------------------------------------------------- quality


def coverage_profile(spark, root):
    return quality.coverage_profile(_processed(spark, root))


def metric_gaps(spark, root):
    return quality.metric_gaps(ensure_utc(spark).read.parquet(table_path(root, "incoming_readings")))


def device_uptime_by_day(spark, root):
    return states.uptime_by_day(_processed(spark, root))


def alert_incidents(spark, root):
    return periods.alert_incidents(_processed(spark, root))


def control_faults(spark, root):
    return periods.control_faults(_processed(spark, root))


def running_periods(spark, root):
    return periods.running_periods(_processed(spark, root))


def resample_readings(spark, root):
    return trends.resample_readings(_processed(spark, root))


def anomaly_context(spark, root):
    return trends.anomaly_context(_anomalies(spark, root), _processed(spark, root))


def alert_forecast(spark, root):
    return trends.alert_forecast(_processed(spark, root), DASHBOARD_AS_OF)


def score_unusual_readings(spark, root):
    return forest.score_unusual_readings(_processed(spark, root))


def quarantine_readings(spark, root):
    """Split the raw table into clean and faulty readings below the checkpoint root; return the faulty ones."""
    from fleetpulse.plans import pipeline

    faulty = scratch_path(spark, "quarantine")
    pipeline.quarantine_readings(spark, root, scratch_path(spark, "clean-readings"), faulty)
    return spark.read.parquet(faulty).select("id", "device_id", "reasons")


def stale_devices(spark, root, instant="2025-11-28 00:00:00", max_age_seconds=300):
    """Devices silent for over five minutes at the end of the raw readings, whichever table has their newest."""
    raw = with_parsed_time(read_table(spark, root, "sensor_logs", ["device_id", "timestamp"]))
    times = raw.select("device_id", F.col("ts").alias("timestamp"))
    readings = times.union(_processed(spark, root).select("device_id", "timestamp"))
    return quality.stale_devices(readings, instant, max_age_seconds)


def metric_profile(spark, root):
    return quality.metric_profile(_processed(spark, root))


def approx_metric_profile(spark, root):
    return quality.approx_metric_profile(_processed(spark, root))


def late_readings(spark, root):
    return quality.late_readings(_raw_text(spark, root))


def duplicate_readings(spark, root):
    return quality.duplicate_readings(_raw(spark, root))


# ---------------------------------------------------------------- anomaly log


def calibrate_anomaly_limits(spark, root):
    return detector.calibrate_limits(_processed(spark, root))


def anomalous_sensors(spark, root):
    return anomaly_log.anomalous_sensors(_anomalies(spark, root))


def anomaly_trend(spark, root):
    return anomaly_log.anomaly_trend(_anomalies(spark, root), "humidity")


def recent_anomalies(spark, root):
    return anomaly_log.recent_anomalies(_anomalies(spark, root), 300)


def anomaly_counts_by_day(spark, root):
    return anomaly_log.anomaly_counts_by_day(_anomalies(spark, root))


def dedupe_anomaly_log(spark, root):
    return anomaly_log.dedupe_anomaly_log(_anomalies(spark, root))


def export_anomalies_csv(spark, root):
    """Export the anomaly log to a headed CSV below the checkpoint root; return what the file holds.

    Without a readable log nothing is exported.
    """
    from fleetpulse.plans import pipeline

    path, schema = scratch_path(spark, "anomalies"), "id long, timestamp string, sensor string, value double, z_score double"
    if not pipeline.export_anomaly_log(spark, root, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**sinks.CSV_OPTIONS).option("header", True).csv(path)


# ---------------------------------------------------------------- CSV import


def _lines(spark, root):
    return spread(read_table(ensure_utc(spark), root, "import_lines"))


def import_rejects(spark, root):
    from fleetpulse.sources import csv_import

    return csv_import.import_rejects(_lines(spark, root))


def import_readings_csv(spark, root):
    """The rows an import of every backup line would append, with their ids."""
    from fleetpulse.sources import csv_import

    max_id = int(_raw(spark, root).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    return csv_import.import_readings(_lines(spark, root), max_id)


def replace_readings(spark, root):
    """The raw table a reload from the backups would leave (device unknown)."""
    from fleetpulse.functions.rules import METRICS

    imported = import_readings_csv(spark, root)
    return imported.select(
        "id", F.lit(None).cast("long").alias("device_id"), "timestamp", *METRICS, "compressor_status"
    )


# ---------------------------------------------------------------- detection run


def detect_and_log_anomalies(spark, root):
    """The findings one detector run at the fixed run time would log."""
    from fleetpulse.plans.pipeline import RUN_TIME, new_findings

    return new_findings(_processed(spark, root), _anomalies(spark, root), RUN_TIME)


# ---------------------------------------------------------------- reports written to files


def export_summary_reports(spark, root):
    """Write the nine export reports below the checkpoint root and list them.

    Returns one row per report: its name, the folder written and the rows
    read back from the CSV files.
    """
    from fleetpulse.plans.pipeline import export_reports

    out = scratch_path(spark, "reports")
    written = export_reports(spark, root, out)
    rows = [(name, f"{out}/{name}.csv", n) for name, n in sorted(written.items())]
    return spark.createDataFrame(rows, "report string, path string, rows long")


def create_tables(spark, root):
    """Create empty raw, processed and anomaly tables in a fresh folder.

    Returns one row per table: whether it was created, its column count and
    whether its schema reads the tables under ``root`` (their row counts).
    """
    from fleetpulse.sources.tables import OWNED_TABLES, SCHEMAS, create_tables as create

    target = scratch_path(spark, "tables")
    created = create(ensure_utc(spark), target)
    rows = []
    for name in OWNED_TABLES:
        given = read_table(spark, root, name).count()
        rows.append((name, created[name], len(SCHEMAS[name].fields), read_table(spark, target, name).count(), given))
    return spark.createDataFrame(rows, "table string, created boolean, columns int, rows long, given_rows long")


def backup_readings_csv(spark, root):
    """Back up the raw table to CSV below the checkpoint root and load it back.

    Returns the backup's readings as the import reads them (line order is
    id order), which equal the raw rows with NaN as NULL.
    """
    from fleetpulse.sources import csv_import

    path = scratch_path(spark, "backup")
    sinks.backup_readings_csv(_raw(spark, root), path)
    lines = csv_import.read_text_lines(spark, path, with_line_id=False)
    return csv_import.accepted_readings(lines).drop("file_name", "line_no")
