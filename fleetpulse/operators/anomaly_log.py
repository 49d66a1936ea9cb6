"""Queries over the anomaly log.

Log rows carry the logging time, the metric (``sensor``), the scored value
and z-score, and -- except in the oldest, legacy part of the log -- the
reading's id, time and device.  Reruns of the detector log the same finding
again under a later id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp

FINDING = ("device_id", "reading_id", "sensor")


def anomalous_sensors(anomalies: DataFrame) -> DataFrame:
    """Distinct metrics in order of first appearance (lowest log id)."""
    return anomalies.groupBy("sensor").agg(F.min("id").alias("first_id")).orderBy("first_id")


def anomaly_trend(anomalies: DataFrame, sensor: str | None = "humidity") -> DataFrame:
    """One metric's logged z-scores in logging-time order; all rows without a metric."""
    d = anomalies if sensor is None else anomalies.where(F.col("sensor") == F.lit(sensor))
    return d.select("id", "timestamp", "sensor", "value", "z_score").orderBy("timestamp", "id")


def recent_anomalies(anomalies: DataFrame, n: int = 300, zone: str = tp.DASHBOARD_ZONE) -> DataFrame:
    """The ``n`` most recently logged rows (ties: higher id first), in local time."""
    top = anomalies.orderBy(F.desc("timestamp"), F.desc("id")).limit(n)
    return top.select(
        "id",
        tp.label(tp.to_zone("timestamp", zone), "second").alias("local_time"),
        "sensor",
        "value",
        "z_score",
        "device_id",
    )


def anomaly_counts_by_day(anomalies: DataFrame) -> DataFrame:
    """Log rows and distinct findings per device, metric and UTC logging day."""
    return anomalies.groupBy("device_id", "sensor", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("reading_id").alias("findings"),
    )


DEDUPED_COLUMNS = ("id", "timestamp", "sensor", "value", "z_score", "reading_id", "device_id", "times")


def dedupe_anomaly_log(anomalies: DataFrame, keep_reading_ts: bool = False) -> DataFrame:
    """One row per finding (its lowest id) and every legacy row.

    ``times`` counts the log rows of the finding (1 for legacy rows).  A
    group-by with ``min_by`` instead of a window, so a finding logged many
    times is reduced map-side before the shuffle.
    """
    cols = ["id", "timestamp", "sensor", "value", "z_score", "reading_id", "device_id"]
    if keep_reading_ts:
        cols.insert(6, "reading_ts")
    found = anomalies.where(F.col("reading_id").isNotNull())
    legacy = anomalies.where(F.col("reading_id").isNull()).select(*cols, F.lit(1).cast("long").alias("times"))
    first = found.groupBy(*FINDING).agg(
        F.min_by(F.struct(*[c for c in cols if c not in FINDING]), F.col("id")).alias("r"),
        F.count(F.lit(1)).alias("times"),
    )
    kept = first.select(
        *[F.col(f"r.{c}").alias(c) if c not in FINDING else F.col(c) for c in cols],
        "times",
    )
    return kept.unionByName(legacy)
