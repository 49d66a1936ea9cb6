"""Threshold alerts and severity grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.rules import ALERT_RULES, METRICS
from fleetpulse.operators.rollups import DEVICE, rollup
from fleetpulse.operators.states import mark_transitions


def threshold_alerts(readings: DataFrame, keys: Sequence[str] = DEVICE, alert_rules=ALERT_RULES) -> DataFrame:
    """One row per reading and breached rule, with the rule's message.

    Works on raw and processed readings alike (the time column is copied).
    """
    structs = [
        F.struct(
            F.lit(m).alias("sensor"),
            rules.nan_to_null(m).alias("value"),
            rules.breach(m, None, alert_rules).alias("_hit"),
            F.lit(alert_rules[m][2]).alias("message"),
        )
        for m in METRICS
    ]
    long = readings.select("id", *keys, "timestamp", F.inline(F.array(*structs)))
    return long.where("_hit").drop("_hit")


def grade_severity(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Every reading and metric graded OK, WARNING or ALERT."""
    structs = [
        F.struct(F.lit(m).alias("sensor"), F.col(m).alias("value"), rules.severity(m).alias("severity"))
        for m in METRICS
    ]
    return processed.select("id", *keys, F.inline(F.array(*structs)))


def severity_counts(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """How often each metric sits at OK, WARNING and ALERT; zeros stay."""
    g = grade_severity(processed, keys)
    return g.groupBy(*keys, "sensor").agg(
        F.count_if(F.col("severity") == "OK").alias("ok"),
        F.count_if(F.col("severity") == "WARNING").alias("warning"),
        F.count_if(F.col("severity") == "ALERT").alias("alert"),
    )


def alert_counts_by_day(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Breaching rows per series, UTC day and metric; no zero rows."""
    a = threshold_alerts(processed, keys)
    return rollup(a, {"day": F.to_date("timestamp"), "sensor": F.col("sensor")}, {"alerts": F.count(F.lit(1))}, keys)


def daily_device_summary(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """One health row per series and UTC day.

    Transitions follow the whole history (they run across midnight), so they
    are marked before grouping by day; everything else is one aggregate.
    """
    cols = [*keys, "id", "timestamp", "compressor_status", *METRICS]
    d = mark_transitions(processed.select(*cols), keys)
    alerts = sum(rules.breach(m).cast("int") for m in METRICS)
    status = F.col("compressor_status")
    return rollup(
        d,
        {"day": F.to_date("timestamp")},
        {
            "readings": F.count(F.lit(1)),
            "duty_cycle": F.avg(status).cast("double"),
            "max_temperature": F.max("temperature"),
            "avg_humidity": F.avg("humidity"),
            "turned_on": F.count_if(F.col("is_transition") & (status == 1)),
            "turned_off": F.count_if(F.col("is_transition") & (status == 0)),
            "alerts": F.sum(alerts).cast("long"),
        },
        keys,
    )
