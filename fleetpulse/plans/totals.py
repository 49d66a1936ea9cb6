"""Stored totals behind the summary reports, so that a pass works on changed dates only.

Beside the reports lies one table of sums and counts per device and minute,
partitioned by UTC date.  A pass compares it with the processed readings, by
number and checksum of their ids per date, and computes the dates again that
differ.  So it does not matter how readings came into the processed table, and a
pass that was cut short is made good by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp
from fleetpulse.operators import enrich, exports
from fleetpulse.operators.rollups import DEVICE
from fleetpulse.session import ensure_utc, stored
from fleetpulse.sources import sinks
from fleetpulse.sources.tables import create_tables, read_table, spread

#: Readings that one task sums up by minute; this bounds its memory, however many readings there are.
TASK_READINGS = 500_000


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _held(rows: DataFrame) -> dict[dt.date, list]:
    """Per date: how many readings the rows stand for, and the checksum of their ids."""
    sums = rows.groupBy("event_date").agg(F.sum("readings"), F.bit_xor("ids"))
    return {date: held for date, *held in sums.collect()}


def _replace(df: DataFrame, path: str, part: str, whole: bool = False) -> None:
    """Replace the partitions that ``df`` has rows for, or the whole table."""
    mode = "static" if whole else "dynamic"
    writer = df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(part).parquet(path)


def refresh_minute_totals(spark: SparkSession, processed: DataFrame, path: str) -> list[dt.date]:
    """Bring the totals at ``path`` up to date; returns the UTC dates that were computed again.

    One row per date goes through the driver.
    """
    totals = _read(spark, path)
    ids = processed.select("event_date", F.lit(1).alias("readings"), F.xxhash64("id").alias("ids"))
    given, held = _held(ids), {} if totals is None else _held(totals)
    changed = sorted(date for date in given if given[date] != held.get(date))
    # Dates without readings any more have no rows to replace them with: begin anew.
    whole = totals is None or bool(held.keys() - given.keys())
    if changed or whole:
        rows = processed if whole else processed.where(F.col("event_date").isin(changed))
        readings = sum(given[date][0] for date in (given if whole else changed))
        minutes = exports.minute_grain(rows, tasks=1 + readings // TASK_READINGS)
        utc = F.col("_minute") - F.make_dt_interval(hours=F.lit(tp.EXPORT_OFFSET_HOURS))
        _replace(minutes.withColumn("event_date", F.to_date(utc)), path, "event_date", whole)
    return sorted(given) if whole else changed


def refresh_daily_reports(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Enrich new readings and bring the daily reports of the days they fall on up to date.

    The reports are one table below ``out_dir``, partitioned by export-clock day:
    mean humidity, greatest temperature and duty cycle per device.  Returns its
    rows for the devices and days with new readings, and how many these were.  Other
    days stay as they are, and a second run finds nothing to do.
    """
    ensure_utc(spark)
    create_tables(spark, root)
    out_dir = out_dir.rstrip("/")
    processed = read_table(spark, root, "processed_logs")
    pending = enrich.unprocessed_readings(read_table(spark, root, "sensor_logs"), processed)
    fresh = stored(enrich.enrich_readings(spread(pending)), "new-readings")
    sinks.append_table(fresh, root, "processed_logs")

    totals = f"{out_dir}/minute_totals.parquet"
    changed = refresh_minute_totals(spark, read_table(spark, root, "processed_logs"), totals)
    one_day = dt.timedelta(days=1)
    # An export-clock day takes its readings from two UTC dates.
    days = {date + shift for date in changed for shift in (dt.timedelta(0), one_day)}
    minutes = spark.read.parquet(totals).where(F.col("event_date").isin([*days, *[d - one_day for d in days]]))
    path = f"{out_dir}/daily_reports.parquet"
    if days:
        _replace(exports.daily_reports(minutes.where(F.to_date("_minute").isin(list(days)))), path, "day")
    new = fresh.groupBy(*DEVICE, F.to_date(tp.export_clock("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_readings")
    )
    return new.join(spark.read.parquet(path), [*DEVICE, "day"]).select(
        *DEVICE, "day", "new_readings", "humidity", "temperature", "compressor_status"
    )
