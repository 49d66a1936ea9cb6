"""Data-quality reports: coverage, metric profiles, late and repeated readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import timeparts as tp
from fleetpulse.functions.rules import CLAMP_BOUNDS, METRICS, SENSOR_ERRORS, nan_to_null
from fleetpulse.operators.enrich import with_parsed_time
from fleetpulse.operators.ordering import (
    ID_BLOCK_WIDTH,
    id_block,
    join_null_safe,
    last_known,
    running_max_before,
    time_block,
)
from fleetpulse.operators.rollups import DEVICE


def coverage_profile(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Row count, first and last time, distinct UTC dates, weekdays and hours."""
    return processed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct(F.to_date("timestamp")).alias("dates"),
        F.count_distinct(tp.weekday_num("timestamp")).alias("weekdays"),
        F.count_distinct(F.hour("timestamp")).alias("hours"),
    )


def metric_gaps(incoming: DataFrame, longer_than: int = 3, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Runs of more than ``longer_than`` consecutive readings in which a metric has no value.

    Readings go by ``timestamp``, then ``seq``; those without a time are left
    out.  Rows without a value that share the last row with one form a run.
    """
    keys = list(keys)
    metrics = F.array(*[F.struct(F.lit(m).alias("sensor"), nan_to_null(m).isNull().alias("empty")) for m in METRICS])
    rows = incoming.where(F.col("timestamp").isNotNull()).select(*keys, "seq", "timestamp", F.inline(metrics))
    place = F.struct("timestamp", "seq")
    rows = rows.withColumn("valued", F.when(~F.col("empty"), place))
    order = ["timestamp", "seq"]
    rows = last_known(rows, [*keys, "sensor"], order, "valued", time_block("timestamp"), out="run").where("empty")
    runs = rows.groupBy(*keys, "sensor", "run").agg(
        F.min(place).alias("first"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("readings")
    )
    return runs.where(F.col("readings") > longer_than).select(
        F.col("first.seq").alias("first_seq"), *keys, "sensor", F.col("first.timestamp").alias("started_at"), "ended_at", "readings"
    )


def stale_devices(
    readings: DataFrame, instant: str, max_age_seconds: float, keys: Sequence[str] = DEVICE
) -> DataFrame:
    """Series whose newest reading up to ``instant`` (UTC text) is older than the given age.

    ``readings`` needs ``timestamp``; null times and times after the instant,
    such as those of clocks set wrong, do not count.
    """
    at = F.lit(instant).cast("timestamp")
    newest = readings.where(F.col("timestamp") <= at).groupBy(*keys).agg(F.max("timestamp").alias("last_time"))
    age = (F.unix_micros(at) - F.unix_micros("last_time")) / F.lit(1_000_000.0)
    return newest.withColumn("age_seconds", age).where(F.col("age_seconds") > max_age_seconds)


def _metric_long(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    hour = F.date_trunc("hour", "timestamp")
    structs = [F.struct(F.lit(m).alias("sensor"), nan_to_null(m).alias("value")) for m in METRICS]
    d = processed.select(*keys, hour.alias("_hour"), F.inline(F.array(*structs)))
    return d.withColumn("_hour", F.when(F.col("value").isNotNull(), F.col("_hour")))


def metric_profile(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Per series and metric: non-null count, exact distinct values and hours."""
    return _metric_long(processed, keys).groupBy(*keys, "sensor").agg(
        F.count("value").alias("non_null"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_distinct("_hour").alias("distinct_hours"),
    )


def approx_metric_profile(processed: DataFrame, keys: Sequence[str] = DEVICE, log_registers: int = 12) -> DataFrame:
    """The metric profile with HyperLogLog distinct counts.

    One pass with fixed-size sketches per group instead of the exact
    profile's distinct shuffles.  A sketch has ``2 ** log_registers`` registers,
    and counts of a few hundred come out exact or nearly so.
    """

    def distinct(column: str) -> Column:
        value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_registers)), F.lit(0)).cast("long")

    return _metric_long(processed, keys).groupBy(*keys, "sensor").agg(
        F.count("value").alias("non_null"),
        distinct("value").alias("approx_distinct_values"),
        distinct("_hour").alias("approx_distinct_hours"),
    )


def late_readings(raw: DataFrame, keys: Sequence[str] = DEVICE, block_width: int = ID_BLOCK_WIDTH) -> DataFrame:
    """Readings that arrived after a later-stamped reading of the same series.

    Per series in id order, a row is late when an earlier id has a greater
    time; lateness is the greatest such time minus its own, in seconds.
    """
    d = with_parsed_time(raw.select(*keys, "id", "timestamp")).select(*keys, "id", F.col("ts").alias("timestamp"))
    d = running_max_before(d, keys, ["id"], "timestamp", id_block("id", block_width), out="_prior")
    d = d.where(F.col("_prior") > F.col("timestamp"))
    late = (F.unix_micros("_prior") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return d.select("id", *keys, "timestamp", late.alias("lateness_seconds"))


def duplicate_readings(raw: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Groups of raw rows equal in everything but id (nulls and NaNs equal).

    A plain group-by: Spark groups nulls together and normalises NaN and
    -0.0 in grouping keys, and the partial aggregate keeps hot groups cheap.
    """
    cols = [*keys, "timestamp", *METRICS, "compressor_status"]
    g = raw.groupBy(*cols).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.max("id").alias("last_id")
    )
    return g.where(F.col("copies") >= 2).select("first_id", *keys, "timestamp", "copies", "last_id")


def _out_of_range(metric: str) -> Column:
    """True for sensor error values and values that can't be; null for missing ones."""
    value, (low, high) = nan_to_null(metric), CLAMP_BOUNDS[metric]
    wrong = value.isin(*SENSOR_ERRORS)
    if low is not None:
        wrong = wrong | (value < low)
    if high is not None:
        wrong = wrong | (value > high)
    return wrong


def with_faults(raw: DataFrame, first_day: str = "2025-01-01", end_day: str = "2026-01-01") -> DataFrame:
    """Raw readings with ``reasons``: what is wrong with each, null if nothing is.

    ``time``: no valid time.  ``clock``: a time before ``first_day`` or from
    ``end_day`` on (UTC).  ``value``: a sensor error value, an impossible one or an
    unknown compressor state.  ``repeat``: a reading with a lower id equals it in
    everything but id.  Only readings that have repeats are grouped into the join.
    """
    content = [c for c in raw.columns if c != "id"]
    repeated = raw.groupBy(*content).agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("copies"))
    rows = join_null_safe(raw, repeated.where("copies > 1").drop("copies"), content, "left")
    rows = rows.select("*", tp.parse_timestamp("timestamp").alias("parsed"))
    day = lambda text: F.lit(f"{text} 00:00:00+00:00").cast("timestamp")
    wrong = ~F.col("compressor_status").isin(0, 1)
    for metric in METRICS:
        wrong = F.coalesce(wrong, F.lit(False)) | _out_of_range(metric)
    reasons = F.concat_ws(
        ",",
        F.when(F.col("parsed").isNull(), "time"),
        F.when((F.col("parsed") < day(first_day)) | (F.col("parsed") >= day(end_day)), "clock"),
        F.when(wrong, "value"),
        F.when(F.col("original") < F.col("id"), "repeat"),
    )
    return rows.select("id", *content, F.nullif(reasons, F.lit("")).alias("reasons")).select(*raw.columns, "reasons")
