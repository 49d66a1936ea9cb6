"""Jobs that write: enrichment, CSV import, detection and logging, exports.

Each takes the Spark session and a table root (see
``fleetpulse.sources.tables``) plus its own parameters, does its work as
Spark jobs and returns counts or the rows it wrote.
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp
from fleetpulse.functions.rules import METRICS
from fleetpulse.operators import anomaly_log, detector, enrich, exports, quality
from fleetpulse.operators.ordering import dense_position, global_position
from fleetpulse.plans.totals import refresh_minute_totals
from fleetpulse.session import ensure_utc, stored
from fleetpulse.sources import csv_import, sinks
from fleetpulse.sources.tables import (
    RAW_SCHEMA,
    create_tables,
    read_table,
    read_table_or_empty,
    spread,
    table_exists,
)

RUN_TIME = dt.datetime(2025, 12, 1, 0, 0, 0)

__all__ = [
    "create_tables",
    "append_readings",
    "missed_readings",
    "backfill_missed",
    "quarantine_readings",
    "enrich_new",
    "import_backups",
    "replace_from_backups",
    "new_findings",
    "detect_and_log",
    "dedupe_log",
    "export_reports",
    "export_anomaly_log",
    "run_incremental_pass",
]


def _ts_literal(t: dt.datetime):
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def quarantine_readings(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Split the raw table: readings that would distort reports, with their reasons, and all others.

    Both go to new Parquet tables with the rows as stored; the raw table stays.
    The check runs once and its result is stored, so each reading goes to
    exactly one of them.
    """
    checked = stored(quality.with_faults(spread(read_table(ensure_utc(spark), root, "sensor_logs"))), "checked-readings")
    checked.where("reasons IS NULL").drop("reasons").write.parquet(clean_path)
    checked.where("reasons IS NOT NULL").write.parquet(quarantine_path)


def enrich_new(spark: SparkSession, root: str, limit: int | None = None) -> int:
    """Enrich raw readings above the processed high-water mark and append them.

    The mark is read once and used as a literal, so ``id > mark`` reaches the
    Parquet scan.  Invalid times are dropped before any ``limit``.  A second
    run with no new raw rows appends nothing.  Returns the rows appended.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    processed = read_table(spark, root, "processed_logs", ["id"])
    pending = spread(enrich.unprocessed_readings(read_table(spark, root, "sensor_logs"), processed))
    batch = enrich.first_valid(pending, limit)
    return sinks.append_table(enrich.enrich_readings(batch), root, "processed_logs")


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def append_readings(
    spark: SparkSession, root: str, readings: DataFrame, order_by=("timestamp",), backup: str | None = None
) -> int:
    """Append readings to the raw table, numbering them after its highest id.

    Ids follow ``order_by`` without gaps; the readings are sorted over the tasks
    by range, so no task numbers them all.  Times become ISO-8601 text in UTC
    unless they are text already, NaN becomes null, and columns that the
    readings lack are null.  ``backup`` names a headed CSV folder to which the same
    readings are appended without ids.  Returns the rows appended.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    start = _max_id(read_table(spark, root, "sensor_logs", ["id"]))
    numbered = global_position(readings.drop("id"), order_by, "id").withColumn("id", F.col("id") + start)
    if dict(numbered.dtypes)["timestamp"] != "string":
        numbered = numbered.withColumn("timestamp", tp.iso_utc_short("timestamp"))
    rows = numbered.select(
        *[F.col(f.name) if f.name in numbered.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA]
    )
    rows = enrich.clean_metrics(rows)
    appended = sinks.append_table(rows, root, "sensor_logs")
    if backup:
        sinks.backup_readings_csv(rows, backup)
    return appended


def missed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with a valid time that the enrichment cursor has passed over."""
    raw = spread(read_table(ensure_utc(spark), root, "sensor_logs"))
    return enrich.missed_readings(raw, read_table(spark, root, "processed_logs", ["id"]))


def backfill_missed(spark: SparkSession, root: str) -> int:
    """Enrich what the cursor has passed over and append it; a second run appends nothing.

    Readings above the processed table's highest id are left to ``enrich_new``.
    Returns the rows appended.
    """
    create_tables(spark, root)
    missed = stored(missed_readings(spark, root), "missed-readings")
    return sinks.append_table(enrich.enrich_readings(missed), root, "processed_logs")


def import_backups(spark: SparkSession, root: str, lines: DataFrame) -> dict[str, int]:
    """Load accepted backup lines into the raw table; quarantine the rest.

    Accepted rows get ids after the raw table's highest id, in file and line
    order; rejected lines are appended with their reason to
    ``import_rejects.parquet`` beside the tables.  Returns lines read, rows
    inserted and lines rejected.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    start = _max_id(read_table(spark, root, "sensor_logs", ["id"]))
    bound = csv_import.bind_lines(spread(lines)).persist()
    try:
        accepted = csv_import.number_after(
            bound.where(F.col("reason").isNull()).select(
                "file_name", "line_no", *[F.col(f"_f_{c}") for c in csv_import.READING_COLUMNS]
            ),
            start,
        )
        rows = accepted.select(
            "id",
            F.lit(None).cast("long").alias("device_id"),
            F.col("_f_timestamp").alias("timestamp"),
            *[csv_import.number_value(F.col(f"_f_{m}")).alias(m) for m in METRICS],
            csv_import.status_value(F.col("_f_compressor_status")).alias("compressor_status"),
        )
        inserted = sinks.append_table(rows, root, "sensor_logs")
        rejects = bound.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        rejected = rejects.count()
        if rejected:
            rejects.write.mode("append").parquet(f"{root.rstrip('/')}/import_rejects.parquet")
        read = bound.count()
    finally:
        bound.unpersist()
    return {"lines": read, "inserted": inserted, "rejected": rejected}


def replace_from_backups(spark: SparkSession, root: str, lines: DataFrame) -> int:
    """Replace the raw table with the accepted backup lines.

    Ids continue after the previous highest raw id; processed rows stay as
    they are.  Returns the rows in the new raw table.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    start = _max_id(read_table(spark, root, "sensor_logs", ["id"]))
    rows = csv_import.import_readings(spread(lines), start).select(
        "id", F.lit(None).cast("long").alias("device_id"), "timestamp", *METRICS, "compressor_status"
    )
    return sinks.overwrite_table(spark, rows, root, "sensor_logs")


def new_findings(processed: DataFrame, anomalies: DataFrame, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """One detector run's findings that the log does not hold yet, with new ids.

    Scores each device's newest reading against its newest 100 and flags
    metrics over their limits; findings already logged for the same device,
    reading and metric are dropped, so a rerun logs nothing.
    """
    scores = detector.snapshot_zscores(processed, "latest", with_time=True)
    flagged = detector.flag_anomalies(scores)
    logged = anomalies.where(F.col("reading_id").isNotNull()).select("device_id", "reading_id", "sensor")
    known = (
        flagged["device_id"].eqNullSafe(logged["device_id"])
        & (flagged["reading_id"] == logged["reading_id"])
        & (flagged["sensor"] == logged["sensor"])
    )
    fresh = flagged.join(logged, known, "left_anti")
    start = _max_id(anomalies)
    numbered = dense_position(fresh, [], ["device_id", "sensor"], F.col("device_id"), out="_rank")
    numbered = numbered.withColumn("id", (F.lit(start) + F.col("_rank")).cast("long"))
    return numbered.select(
        "id",
        _ts_literal(run_time).alias("timestamp"),
        "sensor",
        "value",
        "z_score",
        "reading_id",
        "reading_ts",
        "device_id",
    )


def detect_and_log(
    spark: SparkSession, root: str, run_time: dt.datetime = RUN_TIME, csv_path: str | None = None
) -> int:
    """Run the detector once, append new findings to the log and to a CSV.

    The CSV is headerless: logging time (ISO-8601, UTC), sensor, value and
    z-score.  Returns the number of findings logged.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    processed = read_table(spark, root, "processed_logs")
    anomalies = read_table_or_empty(spark, root, "anomalies")
    rows = sinks.materialize(spark, new_findings(processed, anomalies, run_time))
    if rows.isEmpty():
        return 0
    n = sinks.append_table(rows, root, "anomalies")
    if csv_path and n:
        text = rows.orderBy("id").select(tp.iso_utc("timestamp").alias("timestamp"), "sensor", "value", "z_score")
        sinks.write_csv(text, csv_path, header=False, mode="append")
    return n


def dedupe_log(spark: SparkSession, root: str) -> int:
    """Rewrite the anomaly log with one row per finding (legacy rows kept)."""
    ensure_utc(spark)
    log = read_table(spark, root, "anomalies")
    deduped = anomaly_log.dedupe_anomaly_log(log, keep_reading_ts=True).drop("times")
    return sinks.overwrite_table(spark, deduped, root, "anomalies")


def export_reports(spark: SparkSession, root: str, out_dir: str, parallel: int = 9) -> dict[str, int]:
    """Overwrite the nine summary CSVs from all processed readings.

    Eight reports come from per-minute totals, which are kept below ``out_dir`` and
    computed again only for dates whose readings changed; transitions read all rows.
    The nine writes are small jobs and are submitted ``parallel`` at a time.
    Returns the rows written per report.
    """
    from concurrent.futures import ThreadPoolExecutor

    ensure_utc(spark)
    processed = read_table(spark, root, "processed_logs")
    totals = f"{out_dir.rstrip('/')}/minute_totals.parquet"
    refresh_minute_totals(spark, processed, totals)
    minutes = spark.read.parquet(totals)
    reports = exports.reports_from_minutes(minutes, hours=stored(exports.hour_grain(minutes), "hour-totals"))
    reports["compressor_transitions_by_day"] = exports.compressor_transitions_by_day_export(
        processed
    ).withColumnRenamed("status_change", "Status Change")

    def write(item):
        name, df = item
        keys = ["device_id", *exports.REPORT_ORDER[name]]
        return name, sinks.write_csv(df.orderBy(*keys), f"{out_dir.rstrip('/')}/{name}.csv")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write, reports.items()))


def export_anomaly_log(spark: SparkSession, root: str, out_path: str) -> bool:
    """Overwrite a headed CSV of the whole log in id order on the export clock.

    A missing or unreadable log skips the export and returns False.  The log is
    read in full first, so that an earlier export survives a log that cannot be.
    """
    ensure_utc(spark)
    if not table_exists(spark, root, "anomalies"):
        return False
    log = read_table(spark, root, "anomalies")
    rows = log.select("id", tp.offset_text("timestamp").alias("timestamp"), "sensor", "value", "z_score")
    try:
        rows = sinks.materialize(spark, rows)
    except (PySparkException, Py4JJavaError):
        return False
    sinks.write_csv(rows.orderBy("id"), out_path)
    return True


def run_incremental_pass(
    spark: SparkSession,
    root: str,
    out_dir: str,
    run_time: dt.datetime = RUN_TIME,
    batch_limit: int | None = None,
) -> dict[str, object]:
    """One pass of the whole flow: enrich new readings, detect and log, export."""
    create_tables(spark, root)
    enriched = enrich_new(spark, root, batch_limit)
    logged = detect_and_log(spark, root, run_time, f"{out_dir.rstrip('/')}/anomalies_log.csv")
    reports = export_reports(spark, root, out_dir)
    exported = export_anomaly_log(spark, root, f"{out_dir.rstrip('/')}/anomalies.csv")
    return {"enriched": enriched, "logged": logged, "reports": reports, "anomalies_exported": exported}
