"""Time rollups of readings under three clocks.

One operator, ``rollup``, groups by series keys and a time label; the
presets below fix the label and the measure.  Spark plans each as a partial
aggregate in the scan stage, one shuffle of partial results on the group key
and a final aggregate, so a hot device costs no more than a cold one.

Clocks: the analyzer reads raw readings in UTC, the checks read processed
readings in UTC, the export reports use a fixed UTC+2 clock and the dashboard
uses Europe/Rome wall time.  Means and maxima skip missing values; buckets
without rows are not emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp
from fleetpulse.operators.enrich import analyzer_view
from fleetpulse.operators.ordering import join_null_safe

DEVICE = ("device_id",)


def rollup(
    df: DataFrame,
    labels: dict[str, Column],
    measures: dict[str, Column],
    keys: Sequence[str] = DEVICE,
) -> DataFrame:
    """Group by ``keys`` and time ``labels``; rows with a null label are dropped.

    ``measures`` are aggregate expressions over the input's columns.
    """
    return _grouped(df, keys, labels).agg(*[m.alias(n) for n, m in measures.items()])


def _grouped(df: DataFrame, keys, labels: dict[str, Column]):
    d = df.withColumns(labels)
    for n in labels:
        d = d.where(F.col(n).isNotNull())
    return d.groupBy(*keys, *labels.keys())


def _mean(df, keys, labels, metric):
    return rollup(df, labels, {metric: F.avg(metric)}, keys)


def _max(df, keys, labels, metric):
    return rollup(df, labels, {metric: F.max(metric)}, keys)


# ---------------------------------------------------------------- analyzer (raw, UTC)


def avg_pressure_by_hour_of_day(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Daily pressure profile: mean per UTC hour of day, all dates pooled."""
    v = analyzer_view(raw)
    return _mean(v, keys, {"hour": F.hour("ts").cast("int")}, "pressure")


def avg_flow_rate_by_hour_of_day(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Daily flow profile: mean per UTC hour of day, all dates pooled."""
    v = analyzer_view(raw)
    return _mean(v, keys, {"hour": F.hour("ts").cast("int")}, "flow_rate")


def avg_pressure_by_minute_utc(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Mean pressure per UTC calendar minute (the time truncated to the minute)."""
    v = analyzer_view(raw)
    return _mean(v, keys, {"minute_block": tp.floor_minute("ts")}, "pressure")


def avg_humidity_by_day_utc(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Daily mean humidity by UTC date."""
    v = analyzer_view(raw)
    return _mean(v, keys, {"day": F.to_date("ts")}, "humidity")


def max_temperature_by_day_utc(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Daily maximum temperature by UTC date."""
    v = analyzer_view(raw)
    return _max(v, keys, {"day": F.to_date("ts")}, "temperature")


def avg_vibration_by_weekday_padded(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """Mean vibration per UTC weekday, padded to seven rows per series.

    Monday is 0.  The padding spine is generated per series with
    ``explode(sequence(0, 6))`` and left-joined to the aggregate, so a
    weekday without data is present with a null mean.  A series is any key
    with at least one row whose time is valid.
    """
    keys = list(keys)
    v = analyzer_view(raw)
    agg = _mean(v, keys, {"weekday_num": tp.weekday_num("ts")}, "vibration")
    # Every series with a kept row has at least one weekday bucket, so the
    # series list comes from the (small) aggregate, not a second raw scan.
    spine = (
        agg.select(*keys)
        .distinct()
        .withColumn("weekday_num", F.explode(F.sequence(F.lit(0), F.lit(6))))
    )
    out = join_null_safe(spine, agg, [*keys, "weekday_num"], "left")
    # 2024-01-01 is a Monday: the name of weekday n is that of 2024-01-01 + n.
    name = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday_num")), "EEEE")
    return out.select(*keys, F.col("weekday_num").cast("int"), name.alias("weekday"), "vibration")


def state_counts_by_day(raw: DataFrame, keys=DEVICE) -> DataFrame:
    """OFF and ON samples per UTC date; both columns always present."""
    v = analyzer_view(raw)
    return rollup(
        v,
        {"day": F.to_date("ts")},
        {
            "off_samples": F.count_if(F.col("compressor_status") == 0),
            "on_samples": F.count_if(F.col("compressor_status") == 1),
        },
        keys,
    )


# ---------------------------------------------------------------- checks (processed, UTC)


def avg_temperature_by_hour_utc(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Hourly mean temperature per UTC calendar hour, labelled 'yyyy-MM-dd HH:00:00'."""
    return _mean(processed, keys, {"hour_block": tp.label("timestamp", "hour_block")}, "temperature")


def counts_by_hour_of_day(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Readings per UTC hour of day: sampling density through the day."""
    return rollup(processed, {"hour": F.hour("timestamp").cast("int")}, {"readings": F.count(F.lit(1))}, keys)


def counts_by_day(processed: DataFrame, keys=DEVICE) -> DataFrame:
    """Readings per UTC date; dates with no rows are absent."""
    return rollup(processed, {"day": F.to_date("timestamp")}, {"readings": F.count(F.lit(1))}, keys)
