"""Streams whose results depend on the earlier rows of a series.

Every micro-batch goes through the same operator as a whole table would, so its
rows are spread over the tasks however many of them belong to one series.  The
rows of each series that the next batch needs are carried along::

    <sink>/batch_id=17    results of a batch
    <sink>/_carried       rows of each series to continue from, by batch

A row that sorts before one of an earlier batch is late: it gives a row marked
``late`` instead of a result, and ``repaired`` puts right what it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.ordering import join_null_safe, top_n
from fleetpulse.session import stored
from fleetpulse.streaming.upserts import COMPACT_EVERY, read_upserts, upsert

Operator = Callable[[DataFrame], DataFrame]


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """The results of all batches."""
    return spark.read.parquet(sink).drop("batch_id")


def newest(keys: Sequence[str], order: Sequence[str], rows: int) -> Operator:
    """Carries the last ``rows`` rows of each series."""
    return lambda df: top_n(df, keys, [F.desc(c) for c in order], rows).drop("rank")


def continued(
    sink: str, keys: Sequence[str], order: Sequence[str], operator: Operator, carry: Operator
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that applies ``operator`` to each series across batches.

    ``order`` are columns that both the rows and the results have.  ``carry`` picks
    the rows, a bounded number per series, from which the next batch goes on;
    among them is the last one.  A batch that is repeated after a failure
    starts from what the batches before it left, and overwrites its results.
    """
    keys, carried = list(keys), f"{sink.rstrip('/')}/_carried"
    place = F.struct(*order)
    remember = upsert(carried, keys, COMPACT_EVERY)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = stored(batch, "batch")
        if batch_id:
            known = read_upserts(rows.sparkSession, carried, keys, before=batch_id)
            known = stored(join_null_safe(known, rows.select(*keys).distinct(), keys, "left_semi"), "carried")
        else:
            nothing = rows.limit(0).groupBy(*keys)
            known = nothing.agg(F.max(place).alias("last"), F.collect_list(F.struct(*rows.columns)).alias("rows"))
        last = known.select(*keys, "last")
        placed = join_null_safe(rows, last, keys, "left")
        late = placed.where(place < F.col("last")).select(*keys, *order)
        fresh = placed.where(F.col("last").isNull() | (place >= F.col("last"))).drop("last")
        series = fresh.unionByName(known.select(F.inline("rows")))
        results = join_null_safe(operator(series), last, keys, "left")
        results = results.where(F.col("last").isNull() | (place > F.col("last"))).drop("last")
        marks = late.select([c for c in results.columns if c in late.columns]).withColumn("late", F.lit(True))
        results = results.withColumn("late", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        results.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        left = carry(series).select(*rows.columns)
        remember(
            left.groupBy(*keys).agg(F.max(place).alias("last"), F.collect_list(F.struct(*rows.columns)).alias("rows")),
            batch_id,
        )

    return write


def repaired(
    streamed: DataFrame,
    source: DataFrame,
    operator: Operator,
    order: str,
    keys: Sequence[str],
    reach: int = 1,
    counting: Column | None = None,
) -> DataFrame:
    """Streamed results with late rows taken in, as ``operator`` gives them over all of ``source``.

    A result depends on the rows from the ``reach``-th one before it on; where
    ``counting`` is given, only rows for which it holds count.  So a late row
    changes nothing behind the ``reach``-th row after it.  Per series, only the
    rows around the late ones, up to these two, are computed and replaced.
    """
    keys = list(keys)
    late = streamed.where("late").groupBy(*keys).agg(F.min(order).alias("_from"), F.max(order).alias("_to"))
    late = stored(late, "late-ranges")
    rows = source if counting is None else source.where(counting)
    near = join_null_safe(rows.select(*keys, order), late, keys)
    bounds = late
    for name, side, direction in [("_start", F.col(order) < F.col("_from"), F.desc), ("_end", F.col(order) > F.col("_to"), F.asc)]:
        edge = top_n(near.where(side), keys, [direction(order)], reach).where(F.col("rank") == reach)
        bounds = join_null_safe(bounds, edge.select(*keys, F.col(order).alias(name)), keys, "left")
    bounds = stored(bounds, "late-bounds")

    def until_end(df: DataFrame) -> Column:
        return df["_end"].isNull() | (df[order] <= df["_end"])

    around = join_null_safe(source, bounds, keys)
    around = around.where((F.col("_start").isNull() | (F.col(order) >= F.col("_start"))) & until_end(around))
    redone = join_null_safe(operator(around.select(*source.columns)), bounds, keys)
    redone = redone.where((F.col(order) >= F.col("_from")) & until_end(redone))
    kept = join_null_safe(streamed.where(~F.col("late")).drop("late"), bounds, keys, "left")
    kept = kept.where(F.col("_from").isNull() | (F.col(order) < F.col("_from")) | ~until_end(kept))
    kept = kept.drop("_from", "_to", "_start", "_end")
    return kept.unionByName(redone.select(*kept.columns))
