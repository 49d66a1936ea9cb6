"""The nine summary reports on the fixed UTC+2 export clock.

Reports are small keyed tables computed from every processed reading.  To
read the processed table once for all of them, ``summary_reports`` first
builds one per-device, per-export-minute aggregate of sums, counts and
maxima and derives the minute, hour, day and weekday reports from it; means
are always sums over counts, never means of means.  Transitions need the
row-level order and are computed separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp
from fleetpulse.functions.rules import METRICS
from fleetpulse.operators.rollups import DEVICE, rollup
from fleetpulse.operators.states import compressor_transitions_by_day_export

# Hourly mean reports: report name -> metric.
HOURLY_MEANS = {
    "avg_temperature_by_hour": "temperature",
    "avg_pressure_by_hour": "pressure",
    "avg_flow_rate_by_hour": "flow_rate",
}


def _local(processed: DataFrame) -> DataFrame:
    return processed.withColumn("_local", tp.export_clock("timestamp"))


def avg_by_hour_export(processed: DataFrame, metric: str, keys=DEVICE) -> DataFrame:
    """Mean of ``metric`` per export-clock hour, labelled 'yyyy-MM-dd HH:00:00'."""
    d = _local(processed)
    return rollup(d, {"hour_block": tp.label("_local", "hour_block")}, {metric: F.avg(metric)}, keys)


def avg_pressure_by_minute_export(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Mean pressure per export-clock minute, labelled 'yyyy-MM-dd HH:mm'."""
    d = _local(processed)
    return rollup(d, {"minute_block": tp.label("_local", "minute_block")}, {"pressure": F.avg("pressure")}, keys)


def avg_humidity_by_day_export(processed: DataFrame, keys=DEVICE) -> DataFrame:
    d = _local(processed)
    return rollup(d, {"day": F.to_date("_local")}, {"humidity": F.avg("humidity")}, keys)


def max_temperature_by_day_export(processed: DataFrame, keys=DEVICE) -> DataFrame:
    d = _local(processed)
    return rollup(d, {"day": F.to_date("_local")}, {"temperature": F.max("temperature")}, keys)


def compressor_status_by_day_export(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Duty cycle: mean status per export-clock date, a share of samples."""
    d = _local(processed)
    return rollup(d, {"day": F.to_date("_local")}, {"compressor_status": F.avg("compressor_status").cast("double")}, keys)


def avg_vibration_by_weekday_export(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Mean vibration per export-clock weekday, all weeks pooled, Monday = 0."""
    d = _local(processed)
    return rollup(
        d,
        {"weekday": tp.weekday_name("_local"), "weekday_num": tp.weekday_num("_local")},
        {"vibration": F.avg("vibration")},
        keys,
    )


def minute_grain(processed: DataFrame, keys: Sequence[str] = DEVICE, tasks: int | None = None) -> DataFrame:
    """Per series and export-clock minute: sums, counts and maxima of the metrics.

    ``readings`` and ``ids`` count the rows and sum up which ones they were.
    Every export report except transitions is derivable from this frame.  With
    ``tasks`` the minutes are dealt to so many tasks before anything is summed up:
    few readings share a minute, so a task holds almost as many sums as it reads rows.
    """
    d = _local(processed).withColumn("_minute", F.date_trunc("minute", "_local"))
    if tasks:
        d = d.select(*keys, "_minute", "id", *METRICS, "compressor_status").repartition(tasks, *keys, "_minute")
    aggs = []
    for m in METRICS:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    aggs += [
        F.max("temperature").alias("max_temperature"),
        F.sum("compressor_status").alias("sum_status"),
        F.count("compressor_status").alias("n_status"),
        F.count(F.lit(1)).alias("readings"),
        F.bit_xor(F.xxhash64("id")).alias("ids"),
    ]
    return d.groupBy(*keys, "_minute").agg(*aggs)


def hour_grain(minutes: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """``minute_grain`` rows summed up by hour, each hour standing as its first minute."""
    hour = F.date_trunc("hour", "_minute").alias("_minute")
    sums = [F.sum(c).alias(c) for c in minutes.columns if c.startswith(("sum_", "n_"))]
    return minutes.groupBy(*keys, hour).agg(*sums, F.max("max_temperature").alias("max_temperature"))


def _ratio(s: str, n: str):
    return F.try_divide(F.sum(s), F.sum(n)).cast("double")


def daily_reports(minutes: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """The daily means, maxima and duty cycles of ``minute_grain`` rows in one table."""
    values = {
        "humidity": _ratio("sum_humidity", "n_humidity"),
        "temperature": F.max("max_temperature"),
        "compressor_status": _ratio("sum_status", "n_status"),
    }
    return rollup(minutes, {"day": F.to_date("_minute")}, values, keys)


def reports_from_minutes(
    minutes: DataFrame, keys: Sequence[str] = DEVICE, hours: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The eight aggregate reports derived from ``minute_grain``.

    ``hours``, the same rows by ``hour_grain``, saves the seven reports on longer spans
    from reading every minute.
    """
    keys = list(keys)
    hours = minutes if hours is None else hours
    hour = F.date_format("_minute", "yyyy-MM-dd HH:00:00")
    day = F.to_date("_minute")
    out = {}
    for name, m in HOURLY_MEANS.items():
        out[name] = rollup(hours, {"hour_block": hour}, {m: _ratio(f"sum_{m}", f"n_{m}")}, keys)
    # Each series has one row a minute, so there is nothing left to group.
    out["avg_pressure_by_minute"] = minutes.where(F.col("_minute").isNotNull()).select(
        *keys,
        F.date_format("_minute", "yyyy-MM-dd HH:mm").alias("minute_block"),
        F.try_divide("sum_pressure", "n_pressure").cast("double").alias("pressure"),
    )
    out["avg_humidity_by_day"] = rollup(hours, {"day": day}, {"humidity": _ratio("sum_humidity", "n_humidity")}, keys)
    out["max_temperature_by_day"] = rollup(hours, {"day": day}, {"temperature": F.max("max_temperature")}, keys)
    out["compressor_status_by_day"] = rollup(
        hours, {"day": day}, {"compressor_status": _ratio("sum_status", "n_status")}, keys
    )
    out["avg_vibration_by_weekday"] = rollup(
        hours,
        {"weekday": tp.weekday_name("_minute"), "weekday_num": tp.weekday_num("_minute")},
        {"vibration": _ratio("sum_vibration", "n_vibration")},
        keys,
    ).select(*keys, "weekday", "weekday_num", "vibration")
    return out


# Sort keys of each report, after the series keys.
REPORT_ORDER = {
    "avg_temperature_by_hour": ["hour_block"],
    "avg_pressure_by_hour": ["hour_block"],
    "avg_flow_rate_by_hour": ["hour_block"],
    "avg_pressure_by_minute": ["minute_block"],
    "avg_humidity_by_day": ["day"],
    "max_temperature_by_day": ["day"],
    "compressor_status_by_day": ["day"],
    "avg_vibration_by_weekday": ["weekday_num"],
    "compressor_transitions_by_day": ["day", "Status Change"],
}


def summary_reports(processed: DataFrame, keys: Sequence[str] = DEVICE) -> dict[str, DataFrame]:
    """All nine export reports, each sorted by its keys, headers as written.

    The caller may persist ``processed`` or the minute grain; this function
    stays lazy.
    """
    keys = list(keys)
    minutes = minute_grain(processed, keys)
    reports = reports_from_minutes(minutes, keys)
    reports["compressor_transitions_by_day"] = compressor_transitions_by_day_export(processed, keys).withColumnRenamed(
        "status_change", "Status Change"
    )
    return {name: df.orderBy(*keys, *REPORT_ORDER[name]) for name, df in reports.items()}
