"""Streaming jobs.  Each ``start_*`` returns a running ``StreamingQuery``.

``trigger`` is a ``DataStreamWriter.trigger`` keyword dict, for example
``{"processingTime": "10 seconds"}`` for a service or ``{"availableNow":
True}`` to drain what is there and stop.  Restarting with the same
checkpoint resumes after the last committed batch: nothing is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import rules
from fleetpulse.functions import timeparts as tp
from fleetpulse.functions.rules import METRICS, ZSCORE_LIMITS
from fleetpulse.operators import alerts, enrich
from fleetpulse.operators.dashboard import live_status
from fleetpulse.operators.detector import rolling_anomalies
from fleetpulse.operators.states import hysteresis_state, state_transitions
from fleetpulse.streaming.series import continued, newest, repaired
from fleetpulse.streaming.upserts import COMPACT_EVERY, upsert

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def _write(df: DataFrame, sink: str, checkpoint: str, trigger, partition_by: Sequence[str] = ()) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or DEFAULT_TRIGGER)).start(sink)


# ---------------------------------------------------------------- stateless


def _spread(stream: DataFrame, spread_to: int | None) -> DataFrame:
    """Round-robin each micro-batch over ``spread_to`` tasks before text parsing.

    Useful when batches arrive as a few large files; off by default.
    """
    return stream.repartition(spread_to) if spread_to else stream


def start_enrich(
    raw_stream: DataFrame, sink: str, checkpoint: str, trigger=None, spread_to: int | None = None
) -> StreamingQuery:
    """Enrich raw readings as they arrive into a table partitioned by event_date."""
    rows = enrich.enrich_readings(_spread(raw_stream, spread_to))
    return _write(rows, sink, checkpoint, trigger, ["event_date"])


def start_alerts(
    raw_stream: DataFrame, sink: str, checkpoint: str, trigger=None, spread_to: int | None = None
) -> StreamingQuery:
    """Threshold alerts on each raw reading; the time text is copied as received."""
    return _write(alerts.threshold_alerts(_spread(raw_stream, spread_to)), sink, checkpoint, trigger)


# ---------------------------------------------------------------- reports kept current

# Report grains a rollup stream can keep, as labels on the export clock.
ROLLUP_GRAINS = {
    "minute_block": lambda t: {"minute_block": tp.label(t, "minute_block")},
    "hour_block": lambda t: {"hour_block": tp.label(t, "hour_block")},
    "day": lambda t: {"day": F.to_date(t)},
    "weekday": lambda t: {"weekday": tp.weekday_name(t), "weekday_num": tp.weekday_num(t)},
}


def start_rollups(
    processed_stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger=None,
    watermark: str | None = None,
    keys: Sequence[str] = ("device_id",),
    grain: str = "hour_block",
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Per-device metric means on the export clock, kept current as readings stream in.

    ``grain`` is one of ``ROLLUP_GRAINS`` (minute, hour, day or weekday).
    Late readings update their old bucket.  Without ``watermark`` nothing is
    ever dropped and the state holds one row per bucket; with one, buckets
    older than the watermark are finalised and their state is freed.  The stored
    report is compacted after every ``compact_every`` batches.
    """
    s = processed_stream
    if watermark:
        s = s.withWatermark("timestamp", watermark)
    labels = ROLLUP_GRAINS[grain](tp.export_clock("timestamp"))
    agg = s.groupBy(*keys, *[c.alias(n) for n, c in labels.items()]).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in METRICS]
    )
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert(sink, [*keys, *labels], compact_every))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_live_status(
    processed_stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger=None,
    keys: Sequence[str] = ("device_id",),
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Each device's highest-id reading, graded, upserted every batch."""
    return (
        live_status(processed_stream, keys, streaming=True)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert(sink, keys, compact_every))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


# ---------------------------------------------------------------- dependent on earlier rows


def _continue(stream: DataFrame, write, checkpoint: str, trigger) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_anomalies(
    processed_stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger=None,
    window: int = 100,
    limits: dict[str, float] = ZSCORE_LIMITS,
    keys: Sequence[str] = ("device_id",),
) -> StreamingQuery:
    """Score every reading against its device's preceding readings and log flags.

    What is carried per device are its last ``window - 1`` readings.
    ``repair_anomalies`` takes in readings that come after ones with higher ids.
    """
    rows = processed_stream.select(*keys, "id", *[rules.nan_to_null(m).alias(m) for m in METRICS])
    score = partial(rolling_anomalies, window=window, limits=limits, keys=keys)
    return _continue(rows, continued(sink, keys, ["id"], score, newest(keys, ["id"], window - 1)), checkpoint, trigger)


def repair_anomalies(
    streamed: DataFrame,
    processed: DataFrame,
    window: int = 100,
    limits: dict[str, float] = ZSCORE_LIMITS,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Streamed anomalies as ``rolling_anomalies`` finds them, late readings included."""
    score = partial(rolling_anomalies, window=window, limits=limits, keys=keys)
    return repaired(streamed, processed, score, "id", keys, reach=window - 1)


def start_transitions(
    processed_stream: DataFrame, sink: str, checkpoint: str, trigger=None, keys: Sequence[str] = ("device_id",)
) -> StreamingQuery:
    """On/off transitions across batches; what is carried per device is its last reading in time.

    ``repair_transitions`` takes in readings that come after ones with later times.
    """
    rows = processed_stream.select(*keys, "id", "timestamp", "compressor_status")
    order = ["timestamp", "id"]
    write = continued(sink, keys, order, partial(state_transitions, keys=keys), newest(keys, order, 1))
    return _continue(rows, write, checkpoint, trigger)


def repair_transitions(streamed: DataFrame, processed: DataFrame, keys: Sequence[str] = ("device_id",)) -> DataFrame:
    """Streamed transitions as ``state_transitions`` finds them, late readings included."""
    return repaired(streamed, processed, partial(state_transitions, keys=keys), "timestamp", keys)


def _switches(on_below: float, off_above: float) -> Column:
    """Whether a reading's pressure sets the expected state, whatever it was before."""
    return ~rules.nan_to_null("pressure").between(on_below, off_above)


def start_hysteresis(
    raw_stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger=None,
    on_below: float = rules.HYSTERESIS_ON_BELOW,
    off_above: float = rules.HYSTERESIS_OFF_ABOVE,
    initial: int = 1,
    keys: Sequence[str] = ("device_id",),
) -> StreamingQuery:
    """Expected compressor state per raw reading, across batches.

    What is carried per device is its last id with the last pressure that set the
    state.  ``repair_hysteresis`` takes in readings that come after ones with
    higher ids.
    """
    expect = partial(hysteresis_state, keys=keys, on_below=on_below, off_above=off_above, initial=initial)

    def carry(rows: DataFrame) -> DataFrame:
        setting = F.when(_switches(on_below, off_above), F.col("id"))
        return rows.groupBy(*keys).agg(F.max_by("pressure", setting).alias("pressure"), F.max("id").alias("id"))

    rows = raw_stream.select(*keys, "id", "pressure")
    return _continue(rows, continued(sink, keys, ["id"], expect, carry), checkpoint, trigger)


def repair_hysteresis(
    streamed: DataFrame,
    raw: DataFrame,
    on_below: float = rules.HYSTERESIS_ON_BELOW,
    off_above: float = rules.HYSTERESIS_OFF_ABOVE,
    initial: int = 1,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Streamed states as ``hysteresis_state`` finds them, late readings included.

    A late reading changes the states up to the next one that sets the state itself.
    """
    expect = partial(hysteresis_state, keys=keys, on_below=on_below, off_above=off_above, initial=initial)
    return repaired(streamed, raw, expect, "id", keys, counting=_switches(on_below, off_above))
