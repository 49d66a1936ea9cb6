"""Dashboard views: live status, trailing windows and their charts.

The dashboard reads Europe/Rome wall time (with daylight saving; the
repeated autumn hour forms one bucket).  Its summary charts look at a
trailing window that starts ``days`` before ``as_of`` and has no upper bound,
and keep the last N buckets that hold data rather than the last N hours.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions import timeparts as tp
from fleetpulse.functions.rules import METRICS
from fleetpulse.operators.ordering import join_null_safe, top_n, top_n_by_id
from fleetpulse.operators.rollups import DEVICE, rollup
from fleetpulse.operators.states import state_transitions, transition_matrix

DEFAULT_AS_OF = dt.datetime(2025, 10, 31, 0, 0, 0)


def as_of_literal(as_of: dt.datetime):
    """``as_of`` (naive means UTC) as a timestamp literal independent of the session zone."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def trailing_days(processed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Rows at or after ``as_of - days``; no upper bound, later rows stay.

    The UTC date filter on ``event_date`` lets a date-partitioned table skip
    whole partitions; the timestamp filter decides.
    """
    start = as_of - dt.timedelta(days=days)
    if start.tzinfo is not None:
        start = start.astimezone(dt.timezone.utc).replace(tzinfo=None)
    d = processed
    if "event_date" in processed.columns:
        d = d.where(F.col("event_date") >= F.lit(start.date()))
    return d.where(F.col("timestamp") >= as_of_literal(start))


def dashboard_view(processed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """The trailing window with Rome wall time as ``local``."""
    return trailing_days(processed, as_of, days).withColumn("local", tp.to_zone("timestamp", tp.DASHBOARD_ZONE))


def last_buckets(agg: DataFrame, label: str, n: int, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' ``n`` greatest labels among buckets that hold data."""
    return top_n(agg, keys, [F.desc(label)], n, rank_col="_r").drop("_r")


def pressure_last_48_hours(processed, as_of=DEFAULT_AS_OF, days=14, n=48, keys=DEVICE):
    v = dashboard_view(processed, as_of, days)
    agg = rollup(v, {"hour_label": tp.label("local", "dashboard_hour")}, {"pressure": F.avg("pressure")}, keys)
    return last_buckets(agg, "hour_label", n, keys)


def flow_rate_last_48_hours(processed, as_of=DEFAULT_AS_OF, days=14, n=48, keys=DEVICE):
    v = dashboard_view(processed, as_of, days)
    agg = rollup(v, {"hour_label": tp.label("local", "dashboard_hour")}, {"flow_rate": F.avg("flow_rate")}, keys)
    return last_buckets(agg, "hour_label", n, keys)


def humidity_last_14_days(processed, as_of=DEFAULT_AS_OF, days=14, n=14, keys=DEVICE):
    v = dashboard_view(processed, as_of, days)
    agg = rollup(v, {"day": tp.label("local", "day")}, {"humidity": F.avg("humidity")}, keys)
    return last_buckets(agg, "day", n, keys)


def vibration_by_minute_of_day(processed, as_of=DEFAULT_AS_OF, days=14, n=120, keys=DEVICE):
    """Mean vibration per local clock minute, days pooled, 120 latest labels."""
    v = dashboard_view(processed, as_of, days)
    agg = rollup(v, {"minute_of_day": tp.label("local", "minute_of_day")}, {"vibration": F.avg("vibration")}, keys)
    return last_buckets(agg, "minute_of_day", n, keys)


def max_temperature_by_day(processed, as_of=DEFAULT_AS_OF, days=14, keys=DEVICE):
    v = dashboard_view(processed, as_of, days)
    return rollup(v, {"day": F.to_date("local")}, {"temperature": F.max("temperature")}, keys)


def vibration_by_weekday(processed, as_of=DEFAULT_AS_OF, days=14, keys=DEVICE):
    """Mean vibration per Rome weekday, dates pooled, presented by weekday name."""
    v = dashboard_view(processed, as_of, days)
    agg = rollup(v, {"weekday": tp.weekday_name("local")}, {"vibration": F.avg("vibration")}, keys)
    return agg.orderBy(*keys, "weekday")


def dashboard_transition_matrix(processed, as_of=DEFAULT_AS_OF, days=14, keys=DEVICE):
    """Turn-on and turn-off counts per Rome day, transitions found within the window."""
    v = trailing_days(processed, as_of, days)
    t = state_transitions(v, keys)
    return transition_matrix(t, F.to_date(tp.to_zone("timestamp", tp.DASHBOARD_ZONE)), keys)


def latest_reading(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' highest-id row.

    A hash aggregate finds the highest id per series (one partial row per
    map task, however hot the series); a join on (series, id) then fetches
    the row.  The per-series table is small, so Spark broadcasts it after
    checking its size and falls back to a shuffle join when it is not.
    """
    keys = list(keys)
    top = processed.groupBy(*keys).agg(F.max("id").alias("id"))
    return join_null_safe(processed, top, [*keys, "id"], "left_semi") if keys else processed.join(top, "id", "left_semi")


def latest_reading_aggregate(processed: DataFrame, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' highest-id row as one aggregate (``max_by`` of a struct).

    The form a streaming aggregation can keep in state; batch jobs use
    ``latest_reading``, which avoids sorting the whole table.
    """
    cols = [c for c in processed.columns if c not in keys]
    latest = processed.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def live_status(
    processed: DataFrame, keys: Sequence[str] = DEVICE, zone: str = tp.DASHBOARD_ZONE, streaming: bool = False
) -> DataFrame:
    """Each series' highest-id reading with Rome time, metric grades and state label."""
    pick = latest_reading_aggregate if streaming else latest_reading
    latest = pick(processed.select(*keys, "id", "timestamp", *METRICS, "compressor_status"), keys)
    return latest.select(
        *keys,
        "id",
        tp.label(tp.to_zone("timestamp", zone), "second").alias("local_time"),
        *[rules.severity(m).alias(f"{m}_severity") for m in METRICS],
        rules.state_label("compressor_status").alias("state"),
    )


def latest_rows(processed: DataFrame, n: int = 300, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' ``n`` highest-id rows, rank 1 for the highest."""
    return top_n_by_id(processed.select(*keys, "id", "timestamp"), keys, n).select("id", *keys, "timestamp", "rank")


def earliest_rows(processed: DataFrame, n: int = 10, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' first ``n`` rows in time order (then id), rank 1 first."""
    d = top_n(processed.select(*keys, "id", "timestamp"), keys, [F.col("timestamp"), F.col("id")], n)
    return d.select("id", *keys, "timestamp", F.col("rank").cast("int"))


def metric_series(processed: DataFrame, n: int = 50_000, keys: Sequence[str] = DEVICE) -> DataFrame:
    """Each series' newest ``n`` readings by id, numbered in time order.

    The time-order window runs over at most ``n`` rows per series.
    """
    from pyspark.sql import Window

    cols = ["id", *keys, "timestamp", "pressure", "temperature", "vibration"]
    newest = top_n_by_id(processed.select(*cols), keys, n).drop("rank")
    w = Window.partitionBy(*keys).orderBy("timestamp", "id")
    return newest.withColumn("position", F.row_number().over(w).cast("int")).select(*cols, "position")
