"""Z-score anomaly detection.

The detector scores one reading per device against a baseline of recent
readings (by arrival id): ``z = (value - mean) / std`` per metric, with the
sample standard deviation of the baseline's non-null values.  ``z`` is null
when the value is null, fewer than two values exist or ``std`` is 0, so a
constant series, a single row or a gap flags nothing and raises nothing.

Two snapshot modes:

* ``latest`` scores each device's newest reading against its newest 100;
* ``lagged`` takes the newest 300, keeps the oldest 100 of them and scores
  the oldest of those -- the behaviour behind the historical anomaly log,
  kept so that new runs can be compared with it.

``rolling_zscores`` is the backfill form: every reading against the 100
readings up to and including it, computed in bounded blocks with a halo of
the 99 preceding rows so a hot device is spread over many tasks; the
per-block arithmetic is vectorised numpy in a pandas task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rules import METRICS, ZSCORE_LIMITS, ZSCORE_TIE, nan_to_null
from fleetpulse.functions.stats import zscores
from fleetpulse.operators.ordering import (
    ID_BLOCK_WIDTH,
    POSITION_BLOCK_ROWS,
    dense_position,
    id_block,
    top_n,
)
from fleetpulse.operators.quantiles import order_statistics
from fleetpulse.operators.rollups import DEVICE
from fleetpulse.session import stored

WINDOW = 100
LOOKBACK = 300


def _limit_of(sensor: Column, limits: dict[str, float]) -> Column:
    """The metric's limit plus the tie margin: |z| must be above this to flag."""
    pairs = []
    for k, v in limits.items():
        pairs += [F.lit(k), F.lit(float(v) + ZSCORE_TIE)]
    return F.create_map(*pairs)[sensor]


def zscore(value: Column, mean: Column, std: Column, n: Column) -> Column:
    """(value - mean) / std; null for a null value, n < 2 or std = 0."""
    return F.when(n >= 2, F.try_divide(value - mean, std))


def baseline_slice(
    processed: DataFrame,
    mode: str = "lagged",
    window: int = WINDOW,
    lookback: int = LOOKBACK,
    keys: Sequence[str] = DEVICE,
    columns: Sequence[str] = (),
) -> DataFrame:
    """The baseline rows per series with ``scored`` marking the scored reading.

    ``lagged``: rank by id, highest first; m = min(rows, lookback); the slice
    is ranks m - window + 1 to m and rank m is scored.  ``latest``: the
    ``window`` highest ids, the highest scored.  Both read a bounded top-k
    per series, which Spark limits in every map task before the shuffle.
    """
    keys = list(keys)
    base = processed.select(*keys, "id", *columns)
    if mode == "latest":
        d = top_n(base, keys, [F.desc("id")], window, rank_col="_rank")
        return d.withColumn("scored", F.col("_rank") == 1).drop("_rank")
    if mode != "lagged":
        raise ValueError(f"unknown mode {mode!r}")
    d = top_n(base, keys, [F.desc("id")], lookback, rank_col="_rank")
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    d = d.withColumn("_m", m)
    d = d.where(F.col("_rank") > F.col("_m") - window)
    return d.withColumn("scored", F.col("_rank") == F.col("_m")).drop("_rank", "_m")


def _long(slice_df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per reading and metric: sensor, value (NaN as null)."""
    structs = [F.struct(F.lit(m).alias("sensor"), nan_to_null(m).alias("value")) for m in METRICS]
    return slice_df.select(*keys, "id", *extra, F.inline(F.array(*structs)))


def baseline_stats(processed: DataFrame, mode: str = "lagged", keys: Sequence[str] = DEVICE) -> DataFrame:
    """values, mean and sample std per series and metric over the baseline slice."""
    keys = list(keys)
    s = baseline_slice(processed, mode, keys=keys, columns=METRICS)
    long = _long(s, keys)
    return long.groupBy(*keys, "sensor").agg(
        F.count("value").alias("values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )


def snapshot_zscores(
    processed: DataFrame, mode: str = "latest", keys: Sequence[str] = DEVICE, with_time: bool = False
) -> DataFrame:
    """Per series and metric: the scored reading's value, baseline mean, std and z."""
    keys = list(keys)
    extra = ["timestamp"] if with_time else []
    s = baseline_slice(processed, mode, keys=keys, columns=[*METRICS, *extra])
    long = _long(s.withColumn("_scored", F.col("scored").cast("int")), keys, ["_scored", *extra])
    aggs = [
        F.max_by("id", "_scored").alias("reading_id"),
        F.max_by("value", "_scored").alias("value"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("_n"),
    ]
    if with_time:
        aggs.append(F.max_by("timestamp", "_scored").alias("reading_ts"))
    g = long.groupBy(*keys, "sensor").agg(*aggs)
    g = g.withColumn("z", zscore(F.col("value"), F.col("mean"), F.col("std"), F.col("_n"))).drop("_n")
    return g.select(*keys, "reading_id", "sensor", "value", "mean", "std", "z", *(["reading_ts"] if with_time else []))


def flag_anomalies(scores: DataFrame, limits: dict[str, float] = ZSCORE_LIMITS, digits: int = 2) -> DataFrame:
    """Keep scores whose unrounded |z| exceeds the metric's limit; z_score rounded."""
    flagged = scores.where(F.abs("z") > _limit_of(F.col("sensor"), limits))
    return flagged.withColumn("z_score", F.round("z", digits))


def rolling_zscores(
    processed: DataFrame,
    window: int = WINDOW,
    keys: Sequence[str] = DEVICE,
    id_block_width: int = ID_BLOCK_WIDTH,
    block_rows: int = POSITION_BLOCK_ROWS,
    keep_values: bool = False,
) -> DataFrame:
    """z of every reading's metrics against the ``window`` rows up to it, by id.

    Spark numbers each series densely by id, cuts the numbers into blocks of
    ``block_rows`` and copies the last ``window - 1`` rows of every block into
    the next; a pandas task then computes the trailing statistics of one
    block with vectorised numpy.  A series of any size is spread over many
    tasks and each task holds at most ``block_rows + window - 1`` rows.
    """
    if block_rows < window:
        raise ValueError("block_rows must be at least the window length")
    keys = list(keys)
    base = processed.select(*keys, "id", *[nan_to_null(m).alias(m) for m in METRICS])
    d = dense_position(base, keys, "id", id_block("id", id_block_width), out="_pos")
    pos0 = F.col("_pos") - 1
    home = F.floor(pos0 / F.lit(block_rows)).cast("long")
    halo = (pos0 % F.lit(block_rows)) >= F.lit(block_rows - (window - 1))
    d = d.withColumn("_home", home).withColumn(
        "_blk", F.explode(F.when(halo, F.array(home, home + 1)).otherwise(F.array(home)))
    )
    key_types = {f.name: f.dataType.simpleString() for f in d.schema.fields if f.name in keys}
    out_fields = [f"id long", *[f"{k} {key_types[k]}" for k in keys], *[f"z_{m} double" for m in METRICS]]
    if keep_values:
        out_fields += [f"{m} double" for m in METRICS]
    schema = ", ".join(out_fields)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable")
        own = (pdf["_home"] == pdf["_blk"]).to_numpy()
        out = pd.DataFrame({"id": pdf["id"].to_numpy()[own]})
        for k in keys:
            out[k] = pdf[k].to_numpy()[own]
        for m in METRICS:
            x = pdf[m].to_numpy(dtype="float64", na_value=np.nan)
            out[f"z_{m}"] = zscores(x, window)[own]
        if keep_values:
            for m in METRICS:
                out[m] = pdf[m].to_numpy(dtype="float64", na_value=np.nan)[own]
        return out

    cols = ["id", *keys, "_pos", "_home", "_blk", *METRICS]
    return d.select(*cols).groupBy(*keys, "_blk").applyInPandas(score, schema)


def rolling_anomalies(
    processed: DataFrame,
    window: int = WINDOW,
    limits: dict[str, float] = ZSCORE_LIMITS,
    keys: Sequence[str] = DEVICE,
    **block_options,
) -> DataFrame:
    """Every reading and metric whose rolling |z| exceeds the limit; z unrounded."""
    keys = list(keys)
    z = rolling_zscores(processed, window, keys, keep_values=True, **block_options)
    structs = [
        F.struct(F.lit(m).alias("sensor"), F.col(m).alias("value"), F.col(f"z_{m}").alias("z_score")) for m in METRICS
    ]
    long = z.select("id", *keys, F.inline(F.array(*structs)))
    return long.where(F.abs("z_score") > _limit_of(F.col("sensor"), limits))


def calibrate_limits(
    processed: DataFrame,
    limits: dict[str, float] = ZSCORE_LIMITS,
    flagged_share: int = 100,
    margin: float = 1e-9,
    **rolling_options,
) -> DataFrame:
    """How many readings each metric's limit flags, and the limit that would flag few enough.

    Every reading is scored as in ``rolling_zscores``, all series pooled.
    ``suggested_limit`` is the smallest |z| that at most one reading in
    ``flagged_share`` exceeds, exactly; null for a metric without scores.
    ``margin`` keeps scores that equal the limit but for rounding from counting.
    """
    spark = processed.sparkSession
    scores = rolling_zscores(processed, **rolling_options)
    sizes = F.inline(F.array(*[F.struct(F.lit(m).alias("sensor"), F.abs(f"z_{m}").alias("size")) for m in METRICS]))
    scored = stored(scores.select(sizes).where("size IS NOT NULL AND NOT isnan(size)"), "scored-readings")
    over = F.count_if(F.col("size") > _limit_of(F.col("sensor"), {m: v + margin for m, v in limits.items()}))
    counts = {r.sensor: (r.n, r.over) for r in scored.groupBy("sensor").agg(F.count("size").alias("n"), over.alias("over")).collect()}
    suggested = order_statistics(scored, "sensor", "size", {m: n - n // flagged_share for m, (n, _) in counts.items()})
    rows = [(m, counts.get(m, (0, 0))[0], float(limits[m]), counts.get(m, (0, 0))[1], suggested.get(m)) for m in METRICS]
    return spark.createDataFrame(
        rows, "sensor string, scored long, current_limit double, flagged long, suggested_limit double"
    )
