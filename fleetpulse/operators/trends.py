"""How metrics move over time: a common time grid, context of anomalies, alert forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.rules import METRICS, nan_to_null
from fleetpulse.operators.dashboard import DEFAULT_AS_OF, as_of_literal, trailing_days
from fleetpulse.operators.ordering import TIME_BLOCK_SECONDS, join_null_safe, previous_value, time_block
from fleetpulse.operators.rollups import DEVICE

STATUS = "compressor_status"


def resample_readings(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    step: int = 900,
    longest_gap: int = 10_800,
    block_seconds: int = TIME_BLOCK_SECONDS,
) -> DataFrame:
    """All series on one grid of times, ``step`` seconds apart.

    A metric lies on the straight line between the readings around a grid time
    that have a value, if these are at most ``longest_gap`` seconds apart.  The
    compressor state is that of the latest reading.  Of readings with equal
    times the last by id counts.  Grid times without any metric are left out.

    Each reading fills the grid back to the one before it, so a reading makes
    ``longest_gap / step`` grid rows at most.
    """
    keys = list(keys)
    values = {m: F.max_by(nan_to_null(m), F.when(nan_to_null(m).isNotNull(), F.col("id"))) for m in METRICS}
    values[STATUS] = F.max_by(F.col(STATUS).cast("double"), "id")
    moments = processed.groupBy(*keys, "timestamp").agg(*[value.alias(name) for name, value in values.items()])
    series = F.array(*[F.struct(F.lit(name).alias("series"), F.col(name).alias("value")) for name in values])
    rows = moments.select(*keys, "timestamp", F.inline(series))
    rows = rows.where(F.col("value").isNotNull() | (F.col("series") == STATUS))
    rows = rows.select("*", F.unix_micros("timestamp").alias("at")).withColumn("point", F.struct("at", "value"))
    rows = previous_value(
        rows, [*keys, "series"], ["timestamp"], "point", time_block("timestamp", block_seconds), out="before"
    )

    micros = step * 1_000_000
    last = F.floor(F.col("at") / micros)
    near = F.col("at") - F.col("before.at") <= longest_gap * 1_000_000
    first = F.when(near, F.floor(F.col("before.at") / micros) + 1).otherwise(F.ceil(F.col("at") / micros))
    grid = F.when(first <= last, F.sequence(first, last))
    rows = rows.select(*keys, "series", "at", "value", "before", F.explode(grid).alias("place"))
    place = F.col("place") * micros
    share = (place - F.col("before.at")) / (F.col("at") - F.col("before.at"))
    between = F.col("before.value") + (F.col("value") - F.col("before.value")) * share
    value = F.when(place == F.col("at"), F.col("value")).when(F.col("series") == STATUS, F.col("before.value"))
    rows = rows.select(*keys, "series", F.timestamp_micros(place).alias("grid_time"), value.otherwise(between).alias("value"))

    columns = [F.max(F.when(F.col("series") == name, F.col("value"))).alias(name) for name in values]
    wide = rows.groupBy(*keys, "grid_time").agg(*columns)
    known = F.coalesce(*METRICS).isNotNull()
    return wide.where(known).select(*keys, "grid_time", *METRICS, F.col(STATUS).cast("int"))


def anomaly_context(
    anomalies: DataFrame, processed: DataFrame, keys: Sequence[str] = DEVICE, hours: int = 6
) -> DataFrame:
    """Count and mean of an anomaly's metric in the hours before and after the scored reading.

    Readings stamped like the scored one, its repeats among them, belong to
    neither side.  Each scored reading is looked at once, however often it was
    logged.  Anomalies whose reading is unknown stay, with counts of 0.

    Time is cut into stretches of ``hours``, so what lies before a reading is the
    end of one stretch and the beginning of the next.  Both come from running
    totals, so each reading counts once, however many anomalies are near it.
    """
    keys = list(keys)
    micros = hours * 3_600_000_000
    log = anomalies.select("id", "sensor", "reading_id")
    scored = log.where(F.col("reading_id").isNotNull()).select("reading_id").distinct()
    scored = processed.select(F.col("id").alias("reading_id"), *keys, F.col("timestamp").alias("reading_time")).join(
        scored, "reading_id", "left_semi"
    )
    log = log.join(scored, "reading_id", "left")

    at, stretch = F.unix_micros("reading_time"), F.floor(F.unix_micros("reading_time") / F.lit(micros))
    # Where running totals are read: the stretch, the place in it, the side, and whether from there to its end.
    places = [
        (stretch - 1, at - micros, "before", True),
        (stretch, at - 1, "before", False),
        (stretch, at + 1, "after", True),
        (stretch + 1, at + micros, "after", False),
    ]
    places = [
        F.struct(s.alias("stretch"), p.alias("place"), F.lit(side).alias("side"), F.lit(to_end).alias("to_end"))
        for s, p, side, to_end in places
    ]
    asked = log.where(F.col("reading_time").isNotNull()).select(*keys, "sensor", "reading_time").distinct()
    asked = asked.select("*", F.inline(F.array(*places)))
    time = F.unix_micros("timestamp")
    readings = processed.where(F.col("timestamp").isNotNull()).select(
        *keys, *METRICS, F.floor(time / F.lit(micros)).alias("stretch"), time.alias("place")
    )
    series = Window.partitionBy(*keys, "stretch")
    up_to, since = series.orderBy("place"), series.orderBy(F.desc("place"))
    totals = {}
    for m in METRICS:
        for name, total in (("count", F.count(nan_to_null(m))), ("sum", F.sum(nan_to_null(m)))):
            totals |= {f"_{name}_to_{m}": total.over(up_to), f"_{name}_since_{m}": total.over(since)}
    read = readings.unionByName(asked, allowMissingColumns=True).withColumns(totals).where("side IS NOT NULL")

    def chosen(name: str) -> Column:
        either = [F.when(F.col("to_end"), F.col(f"_{name}_since_{m}")).otherwise(F.col(f"_{name}_to_{m}")) for m in METRICS]
        return F.coalesce(*[F.when(F.col("sensor") == m, value) for m, value in zip(METRICS, either, strict=True)])

    read = read.select(*keys, "sensor", "reading_time", "side", chosen("count").alias("n"), chosen("sum").alias("total"))
    sides = {side: F.col("side") == side for side in ("before", "after")}
    around = read.groupBy(*keys, "sensor", "reading_time").agg(
        *[F.sum(F.when(here, F.col("n"))).alias(f"readings_{side}") for side, here in sides.items()],
        *[F.sum(F.when(here, F.col("total"))).alias(f"total_{side}") for side, here in sides.items()],
    )
    means = {
        f"mean_{side}": F.when(F.col(f"readings_{side}") > 0, F.col(f"total_{side}") / F.col(f"readings_{side}"))
        for side in sides
    }
    around = around.withColumns(means)
    found = join_null_safe(log, around, [*keys, "sensor", "reading_time"], "left")
    return found.select(
        "id",
        "sensor",
        *keys,
        "reading_time",
        F.coalesce("readings_before", F.lit(0)).alias("readings_before"),
        "mean_before",
        F.coalesce("readings_after", F.lit(0)).alias("readings_after"),
        "mean_after",
    )


def alert_forecast(
    processed: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 14,
    horizon: float = 30.0,
    keys: Sequence[str] = DEVICE,
    alert_rules=rules.ALERT_RULES,
) -> DataFrame:
    """Each metric's linear trend up to ``as_of`` and the days until it meets its alert limit.

    The line is the least-squares fit of the last ``days`` days without sensor
    error values.  ``days_left`` is 0 at or past the limit and null if the line
    doesn't meet it within ``horizon`` days.
    """
    now = as_of_literal(as_of)
    window = trailing_days(processed, as_of, days).where(F.col("timestamp") <= now)
    day = (F.unix_micros("timestamp") - F.unix_micros(now)) / F.lit(86_400_000_000.0)
    metrics = [
        F.struct(
            F.lit(m).alias("sensor"),
            nan_to_null(m).alias("value"),
            F.lit(alert_rules[m][1]).alias("limit"),
            F.lit(1.0 if alert_rules[m][0] == ">" else -1.0).alias("towards"),
        )
        for m in METRICS
    ]
    rows = window.select(*keys, day.alias("day"), F.inline(F.array(*metrics)))
    rows = rows.where(F.col("value").isNotNull() & ~F.col("value").isin(*rules.SENSOR_ERRORS))
    lines = rows.groupBy(*keys, "sensor", "limit", "towards").agg(
        F.regr_intercept("value", "day").alias("level"),
        F.regr_slope("value", "day").alias("slope_per_day"),
        (F.min("day") < F.max("day")).alias("spread"),
    )
    missing = (F.col("limit") - F.col("level")) * F.col("towards")
    speed = F.col("slope_per_day") * F.col("towards")
    days_left = F.when(missing <= 0, 0.0).when((speed > 0) & (missing <= speed * horizon), missing / speed)
    return lines.where("spread").select(*keys, "sensor", "level", "slope_per_day", days_left.alias("days_left"))
