"""Exact order statistics of large groups, by histograms that get finer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def order_statistics(df: DataFrame, group: str, value: str, ranks: dict[str, int], bins: int = BINS) -> dict[str, float]:
    """Per group named in ``ranks``, the value of that rank from the smallest, counted from 1.

    Each pass counts the values of a range in ``bins`` bins and goes on with the
    bin that holds the rank, until all values in it are equal.  So the values are
    never sorted, and a pass shuffles at most ``bins`` rows per group and task.
    Groups are few: each adds a condition to the passes.  Nulls and NaN don't count; the other values are finite.
    """
    values = df.select(group, value).where(F.col(value).isNotNull() & ~F.isnan(value))
    ends = values.groupBy(group).agg(F.min(value), F.max(value)).collect()
    # Per group: the range that holds the rank, and how many values lie below it.
    ranges = {name: (low, high, 0) for name, low, high in ends if name in ranks}
    found = {}
    while ranges:
        for name in [name for name, (low, high, _) in ranges.items() if low == high]:
            found[name] = ranges.pop(name)[0]
        if not ranges:
            break
        here = [
            F.when((F.col(group) == name) & F.col(value).between(low, high), _bin(value, low, high, bins))
            for name, (low, high, _) in ranges.items()
        ]
        binned = values.withColumn("_bin", reduce(lambda a, b: F.coalesce(a, b), here)).where("_bin IS NOT NULL")
        counts = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("n"), F.min(value), F.max(value))
        rows = sorted(counts.collect(), key=lambda r: r["_bin"])
        for name, (_, _, below) in list(ranges.items()):
            for _, _, n, low, high in (r for r in rows if r[group] == name):
                if below + n >= ranks[name]:
                    ranges[name] = (low, high, below)
                    break
                below += n
    return found


def _bin(value: str, low: float, high: float, bins: int):
    """The bin of a value from ``low`` to ``high``; greater values never get a lower one."""
    return F.floor((F.col(value) - low) / (high - low) * (bins - 1)).cast("int")
