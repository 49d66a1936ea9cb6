"""Compressor on/off state: transitions and hysteresis.

Both are order-dependent per device.  They run through the block helpers of
``fleetpulse.operators.ordering`` so a device with a third of all rows is
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions import timeparts as tp
from fleetpulse.operators.ordering import (
    ID_BLOCK_WIDTH,
    TIME_BLOCK_SECONDS,
    id_block,
    last_known,
    previous_value,
    time_block,
)
from fleetpulse.operators.rollups import DEVICE, rollup

TRANSITION_COLUMNS = ("id", "device_id", "timestamp", "prev_status", "status_change")


def mark_transitions(
    df: DataFrame,
    keys: Sequence[str] = DEVICE,
    count_initial: bool = True,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """Every row with ``prev_status`` and ``is_transition`` added.

    Rows are ordered by timestamp, then id, per series; the order runs across
    midnight.  A row is a transition when its status is 0 or 1 and the row
    before has another status, a null or another code, or there is no row
    before (unless ``count_initial`` is false).
    """
    d = previous_value(
        df,
        keys,
        ["timestamp", "id"],
        "compressor_status",
        time_block("timestamp", block_seconds),
        out="prev_status",
        exists_out="_has_prev",
    )
    status = F.col("compressor_status")
    is_t = status.isin(0, 1) & ~F.col("prev_status").eqNullSafe(status)
    if not count_initial:
        is_t = is_t & F.col("_has_prev")
    return d.withColumn("is_transition", is_t).drop("_has_prev")


def state_transitions(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    count_initial: bool = True,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """On/off transitions in time order: prev_status and 'Turned ON'/'Turned OFF'."""
    base = processed.select(*keys, "id", "timestamp", "compressor_status")
    d = mark_transitions(base, keys, count_initial, block_seconds).where("is_transition")
    return d.select(
        "id",
        *keys,
        "timestamp",
        F.col("prev_status").cast("int"),
        rules.transition_label("compressor_status").alias("status_change"),
    )


def transitions_by_day(transitions: DataFrame, day, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Transition events per series, day and direction; no zero rows."""
    return rollup(transitions, {"day": day, "status_change": F.col("status_change")}, {"count": F.count(F.lit(1))}, keys)


def transition_matrix(transitions: DataFrame, day, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Per series and day: turned_off and turned_on counts, zero-filled."""
    return rollup(
        transitions,
        {"day": day},
        {
            "turned_off": F.count_if(F.col("status_change") == "Turned OFF"),
            "turned_on": F.count_if(F.col("status_change") == "Turned ON"),
        },
        keys,
    )


def compressor_transitions_by_day_export(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Transitions over the whole history, counted per export-clock date."""
    t = state_transitions(processed, keys)
    return transitions_by_day(t, F.to_date(tp.export_clock("timestamp")), keys)


def uptime_by_day(processed: DataFrame, keys: Sequence[str] = DEVICE, longest_hold: int = 3600) -> DataFrame:
    """Share of the observed time of each UTC day in which a series was on.

    A row's status holds until the next row in time, but for ``longest_hold``
    seconds at most; the last row holds for no time.  Time under a null or
    unknown status is not observed, and a day without observed time has no row.
    """
    keys = list(keys)
    held = F.struct("timestamp", "compressor_status")
    rows = processed.select(*keys, "id", "timestamp", held.alias("held"))
    rows = previous_value(rows, keys, ["timestamp", "id"], "held", time_block("timestamp"), out="before")
    start = F.col("before.timestamp")
    end = F.least("timestamp", start + F.make_interval(secs=F.lit(longest_hold)))
    spans = rows.where(F.col("before.compressor_status").isin(0, 1)).select(
        *keys,
        (F.col("before.compressor_status") == 1).alias("on"),
        start.alias("start"),
        end.alias("end"),
        F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day"),
    )
    first = F.greatest("start", F.col("day").cast("timestamp"))
    last = F.least("end", F.date_add("day", 1).cast("timestamp"))
    spans = spans.withColumn("micros", F.unix_micros(last) - F.unix_micros(first))
    days = spans.groupBy(*keys, "day").agg(
        (F.sum(F.when(F.col("on"), F.col("micros")).otherwise(0)) / 1e6).alias("on_seconds"),
        (F.sum("micros") / 1e6).alias("known_seconds"),
    )
    return days.where("known_seconds > 0").withColumn("uptime", F.col("on_seconds") / F.col("known_seconds"))


def hysteresis_state(
    raw: DataFrame,
    keys: Sequence[str] = DEVICE,
    on_below: float = rules.HYSTERESIS_ON_BELOW,
    off_above: float = rules.HYSTERESIS_OFF_ABOVE,
    initial: int = 1,
    block_width: int = ID_BLOCK_WIDTH,
) -> DataFrame:
    """Expected compressor state after each reading, in id order per series.

    Pressure below ``on_below`` switches on, above ``off_above`` switches off,
    anything else (NULL and NaN included) keeps the previous state; a series
    starts at ``initial``.
    """
    p = rules.nan_to_null("pressure")
    signal = F.when(p < on_below, F.lit(1)).when(p > off_above, F.lit(0))
    d = raw.select(*keys, "id", "pressure", signal.alias("_signal"))
    d = last_known(d, keys, ["id"], "_signal", id_block("id", block_width), out="_state")
    return d.select(
        "id", *keys, "pressure", F.coalesce(F.col("_state"), F.lit(initial)).cast("int").alias("expected_status")
    )
