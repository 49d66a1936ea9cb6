"""Periods made of consecutive readings: alert incidents, control faults, running times.

Readings go by ``timestamp``, then ``id``, per series.  Which readings belong
together is told by what last stood before them, carried over block boundaries
(see ``fleetpulse.operators.ordering``), so no task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.rules import METRICS
from fleetpulse.operators.ordering import TIME_BLOCK_SECONDS, last_known, previous_value, time_block
from fleetpulse.operators.rollups import DEVICE

ORDER = ["timestamp", "id"]


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one time column to another, with fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def consecutive(
    rows: DataFrame, keys: Sequence[str], inside: str, measures: dict[str, Column], block_seconds: int
) -> DataFrame:
    """One row for each longest run of consecutive rows in which ``inside`` is true.

    Rows of a run have the same last row outside before them.  A run has
    ``first_id``, ``started_at``, ``ended_at``, ``readings`` and the measures.
    """
    rows = rows.withColumn("outside", F.when(~F.col(inside), F.struct(*ORDER)))
    rows = last_known(rows, keys, ORDER, "outside", time_block("timestamp", block_seconds), out="run").where(inside)
    runs = rows.groupBy(*keys, "run").agg(
        F.min(F.struct(*ORDER)).alias("first"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    first = [F.col("first.id").alias("first_id"), *keys, F.col("first.timestamp").alias("started_at")]
    return runs.select(*first, "ended_at", "readings", *measures)


def alert_incidents(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    alert_rules=rules.ALERT_RULES,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Consecutive breaches of one metric's alert rule, merged into one incident.

    Readings without a value of the metric neither end nor lengthen an
    incident.  ``peak`` is the value furthest beyond the limit.
    """
    graded = [
        F.struct(F.lit(m).alias("sensor"), rules.nan_to_null(m).alias("value"), rules.breach(m, None, alert_rules).alias("breach"))
        for m in METRICS
    ]
    rows = processed.select(*keys, *ORDER, F.inline(F.array(*graded))).where(F.col("value").isNotNull())
    falling = F.col("sensor").isin([m for m in METRICS if alert_rules[m][0] == "<"])
    extremes = {"highest": F.max("value"), "lowest": F.min("value")}
    runs = consecutive(rows, [*keys, "sensor"], "breach", extremes, block_seconds)
    return runs.withColumn("peak", F.when(falling, F.col("lowest")).otherwise(F.col("highest"))).drop(*extremes)


def control_faults(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    on_below: float = rules.HYSTERESIS_ON_BELOW,
    off_above: float = rules.HYSTERESIS_OFF_ABOVE,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Periods in which the recorded on/off state isn't the one that pressure calls for.

    Pressure below ``on_below`` calls for on, above ``off_above`` for off, and
    anything else for no change; a series starts on.  Readings without a known
    state are not compared, but their pressure counts.
    """
    pressure = rules.nan_to_null("pressure")
    signal = F.when(pressure < on_below, 1).when(pressure > off_above, 0)
    rows = processed.select(*keys, *ORDER, "compressor_status", signal.alias("signal"))
    rows = last_known(rows, keys, ORDER, "signal", time_block("timestamp", block_seconds), out="called_for")
    rows = rows.where(F.col("compressor_status").isin(0, 1)).select(
        *keys, *ORDER, (F.col("compressor_status") != F.coalesce("called_for", F.lit(1))).alias("fault")
    )
    return consecutive(rows, keys, "fault", {}, block_seconds)


def running_periods(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    longest_gap: int = 86_400,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Periods in which the compressor was on, with their length and the rest after them.

    More than ``longest_gap`` seconds between two readings is a break, which ends
    a period without telling when the compressor stopped.  ``run_seconds`` needs
    both ends to have been seen, ``rest_seconds`` the stop and the next start.
    """
    status = F.col("compressor_status")
    rows = processed.where(status.isin(0, 1)).select(
        *keys, *ORDER, "compressor_status", F.struct("timestamp", "compressor_status").alias("reading")
    )
    block = time_block("timestamp", block_seconds)
    rows = previous_value(rows, keys, ORDER, "reading", block, out="before")
    follows = F.coalesce(seconds_between("before.timestamp", "timestamp") <= longest_gap, F.lit(False))
    changes = ~follows | (F.col("before.compressor_status") != status)
    rows = rows.withColumn("opening", F.when(changes, F.struct(*ORDER, follows.alias("follows"))))
    rows = last_known(rows.drop("reading", "before"), keys, ORDER, "opening", block, out="run")
    runs = rows.groupBy(*keys, "run", "compressor_status").agg(F.count(F.lit(1)).alias("readings"))

    # Runs in falling order of time: what stood before is what comes next.
    runs = runs.select(
        *keys,
        "compressor_status",
        "readings",
        F.col("run.id").alias("first_id"),
        F.col("run.timestamp").alias("started_at"),
        F.col("run.follows").alias("start_seen"),
        F.when(F.col("run.follows"), F.col("run.timestamp")).alias("seen_start"),
        (-F.unix_micros("run.timestamp")).alias("back"),
        (-F.col("run.id")).alias("back_id"),
    )
    back = F.floor(F.col("back") / F.lit(block_seconds * 1_000_000))
    runs = previous_value(runs, keys, ["back", "back_id"], "seen_start", back, out="stopped_at")
    runs = previous_value(runs, keys, ["back", "back_id"], "stopped_at", back, out="next_start")
    return runs.where(status == 1).select(
        "first_id",
        *keys,
        "started_at",
        "stopped_at",
        "readings",
        F.when(F.col("start_seen"), seconds_between("started_at", "stopped_at")).alias("run_seconds"),
        seconds_between("stopped_at", "next_start").alias("rest_seconds"),
    )
