"""Calendar and clock features of readings under the three clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp


def time_features(processed: DataFrame, zone: str = tp.DASHBOARD_ZONE) -> DataFrame:
    """UTC hour, export-clock labels and date parts, Rome labels, ISO text."""
    e = tp.export_clock("timestamp")
    r = tp.to_zone("timestamp", zone)
    return processed.select(
        "id",
        tp.label(r, "second").alias("rome_time"),
        F.hour("timestamp").cast("int").alias("hour_of_day"),
        tp.label(e, "hour_block").alias("hour_block"),
        tp.label(e, "minute_block").alias("minute_block"),
        F.to_date(e).alias("day"),
        tp.weekday_name(e).alias("weekday"),
        tp.weekday_num(e).alias("weekday_num"),
        tp.label(r, "dashboard_hour").alias("rome_hour"),
        tp.label(r, "minute_of_day").alias("rome_minute_of_day"),
        tp.floor_minute("timestamp").alias("floor_minute"),
        tp.iso_utc("timestamp").alias("iso_utc"),
    )
