"""Order-dependent computations that stay parallel when one series is huge.

A window partitioned only by device puts a whole device into one task, and a
single device may hold a third of all rows.  These helpers cut each series
into ranges ("blocks") of the order column, run the window inside each block
and carry what crosses a block boundary from a one-row-per-block summary.
The summary rides along as a sentinel row that sorts before the block's own
rows, so no join back to the big side is needed and the only large shuffle is
the one the window needs anyway.

Every helper is exact: blocks only bound the size of a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored

# Default block widths: id units (ids are unique, so a block never holds more
# rows than this) and seconds of event time.
ID_BLOCK_WIDTH = 1 << 20
TIME_BLOCK_SECONDS = 3600
# Rows per block of a trailing-rows window; the window's preceding rows are
# copied into the next block, so the copy overhead is (window - 1) / this.
POSITION_BLOCK_ROWS = 1 << 14

_BLK = "_blk"
_SENT = "_sentinel"


def id_block(col: str = "id", width: int = ID_BLOCK_WIDTH) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def time_block(col: str = "timestamp", seconds: int = TIME_BLOCK_SECONDS) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("long")


def _order_key(order: Sequence[str]) -> Column:
    """One orderable column for ``order``: the column itself when there is one.

    A primitive ordering keeps ``max_by`` in a hash aggregate; a struct
    ordering needs a sort-based one.
    """
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def _with_sentinels(df: DataFrame, sentinels: DataFrame) -> DataFrame:
    """Union block sentinels (marked 0) before the real rows (marked 1)."""
    real = df.withColumn(_SENT, F.lit(1))
    sent = sentinels.withColumn(_SENT, F.lit(0))
    return real.unionByName(sent, allowMissingColumns=True)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str = "prev",
    exists_out: str | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same key in ``order``.

    The first row of a key gets null; ``exists_out``, when given, names a
    boolean column that is false only for a key's first row.  ``block`` must be monotone in
    ``order`` (for example the hour of the timestamp when ordering by it).
    """
    keys = list(keys)
    d = df.withColumn(_BLK, block)
    ends = d.groupBy(*keys, _BLK).agg(F.max_by(F.col(value), _order_key(order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    carry = ends.select(
        *keys, _BLK, F.lag("_last").over(wb).alias(value), F.lag(F.lit(True)).over(wb).alias("_has")
    ).where(F.col("_has")).drop("_has")
    u = _with_sentinels(d, carry)
    w = Window.partitionBy(*keys, _BLK).orderBy(_SENT, *order)
    u = u.withColumn(out, F.lag(value).over(w))
    if exists_out:
        u = u.withColumn(exists_out, F.lag(F.lit(True), 1, False).over(w))
    return u.where(F.col(_SENT) == 1).drop(_SENT, _BLK)


def last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, per key."""
    keys = list(keys)
    d = df.withColumn(_BLK, block)
    ends = d.groupBy(*keys, _BLK).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _order_key(order))).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, _BLK, F.last("_last", ignorenulls=True).over(wb).alias(value))
    u = _with_sentinels(d, carry)
    w = (
        Window.partitionBy(*keys, _BLK)
        .orderBy(_SENT, *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = u.withColumn(out, F.last(value, ignorenulls=True).over(w))
    return u.where(F.col(_SENT) == 1).drop(_SENT, _BLK)


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key."""
    keys = list(keys)
    d = df.withColumn(_BLK, block)
    ends = d.groupBy(*keys, _BLK).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, _BLK, F.max("_bmax").over(wb).alias(value))
    u = _with_sentinels(d, carry)
    w = Window.partitionBy(*keys, _BLK).orderBy(_SENT, *order).rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn(out, F.max(value).over(w))
    return u.where(F.col(_SENT) == 1).drop(_SENT, _BLK)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one."""
    keys = list(keys)
    d = df.withColumn(_BLK, block)
    ends = d.groupBy(*keys, _BLK).agg(F.sum(value).alias("_bsum"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, _BLK, F.sum("_bsum").over(wb).alias(value))
    u = _with_sentinels(d, carry)
    w = Window.partitionBy(*keys, _BLK).orderBy(_SENT, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn(out, F.sum(value).over(w))
    return u.where(F.col(_SENT) == 1).drop(_SENT, _BLK)


def dense_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    block: Column,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... per key in ``order`` (ascending).

    With no keys this numbers the whole frame; only the per-block counts
    (one row per block) meet in one task, never the rows.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    d = df.withColumn(_BLK, block)
    counts = d.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BLK, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    u = _with_sentinels(d, offsets)
    w = Window.partitionBy(*keys, _BLK).orderBy(_SENT, *order)
    wall = Window.partitionBy(*keys, _BLK)
    u = u.withColumn(out, (F.max("_offset").over(wall) + F.row_number().over(w) - 1).cast("long"))
    return u.where(F.col(_SENT) == 1).drop(_SENT, _BLK, "_offset")


def global_position(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: 1, 2, 3 ... over the whole frame in ``order``; ties get any order.

    The rows are sorted over the tasks by range and stored once, each with its
    place in its range.  One offset per range makes these places global, so
    what is counted is as many ranges as there are shuffle partitions, however
    many rows there are.  Equal keys are split over ranges as well.
    """
    tie = "_scanned"
    ranges = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(*order, tie).drop(tie)
    # The high bits of the id are the range's number, the low 33 bits count its rows.
    ranges = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "positions")
    ranges = ranges.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranges.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + place + 1)
        .select(*df.columns, out)
    )


def trailing_rows_window(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    rows: int,
    aggregates: dict[str, Column],
    block_rows: int = POSITION_BLOCK_ROWS,
) -> DataFrame:
    """Aggregates over each row's trailing ``rows`` rows (itself included).

    ``position`` is a dense 1-based position per key (``dense_position``).
    Rows are cut into blocks of ``block_rows`` positions and the last
    ``rows - 1`` rows of each block are copied into the next one, so every
    window is complete inside one block.  Any Spark aggregate works here;
    Spark recomputes a sliding frame per row, so the rolling z-scores use the
    same blocks with vectorised numpy instead.
    """
    if block_rows < rows:
        raise ValueError("block_rows must be at least the window length")
    keys = list(keys)
    pos0 = F.col(position) - 1
    blk = F.floor(pos0 / F.lit(block_rows)).cast("long")
    halo = (pos0 % F.lit(block_rows)) >= F.lit(block_rows - (rows - 1))
    d = df.withColumn("_home", blk).withColumn(
        _BLK, F.explode(F.when(halo, F.array(blk, blk + 1)).otherwise(F.array(blk)))
    )
    w = Window.partitionBy(*keys, _BLK).orderBy(position).rowsBetween(-(rows - 1), Window.currentRow)
    d = d.withColumns({name: agg.over(w) for name, agg in aggregates.items()})
    return d.where(F.col(_BLK) == F.col("_home")).drop(_BLK, "_home")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating null keys as equal; keeps one copy of each key."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def top_n_by_id(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    id_col: str = "id",
    width: int = ID_BLOCK_WIDTH,
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Each key's ``n`` rows with the highest ids (lowest with ``descending=False``).

    ``rank_col`` is 1 for the first.  Per-block counts (a partial
    aggregate) tell which id blocks can hold a key's first ``n``; only rows
    of those blocks reach the ranking window, and its tasks stay bounded by
    the block width however large ``n`` or a key is.  With no keys this is
    a global top-n that never gathers ``n`` rows per input partition.
    """
    keys = list(keys)
    d = df.withColumn(_BLK, id_block(id_col, width))
    counts = d.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    blk_order = F.desc(_BLK) if descending else F.asc(_BLK)
    wb = Window.partitionBy(*keys).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, _BLK, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    kept = before.where(F.col("_before") < n)
    u = join_null_safe(d, kept, [*keys, _BLK])
    w = Window.partitionBy(*keys, _BLK).orderBy(F.desc(id_col) if descending else F.asc(id_col))
    u = u.withColumn(rank_col, (F.col("_before") + F.row_number().over(w)).cast("int"))
    return u.where(F.col(rank_col) <= n).drop(_BLK, "_before")


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Each key's first ``n`` rows in ``order`` for a small ``n``.

    A ``row_number() <= n`` filter lets Spark keep only ``n`` rows per key
    in every map task before the shuffle (window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
