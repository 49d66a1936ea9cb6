"""How unusual a reading's metrics are taken together, by one isolation forest per series.

A tree splits a few random readings on random metrics at random values.  A
reading that few splits set apart from the others is unusual.

Trees learn from a bounded sample of each series, and all its readings are
scored.  These are dealt over blocks of bounded size, each with a copy of
the series' forest, so a series with most of the readings is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.rules import METRICS, nan_to_null
from fleetpulse.operators.ordering import join_null_safe
from fleetpulse.operators.rollups import DEVICE

TREES = 128
TREE_ROWS = 256
#: Readings of a series from which its trees draw theirs, about.
SAMPLE_ROWS = 16_384
#: Readings scored in one task at once, about.
BLOCK_ROWS = 100_000


def expected_depth(rows) -> np.ndarray:
    """Mean depth at which random splits set one of so many different rows apart."""
    rows = np.asarray(rows)
    harmonic = np.concatenate([[0.0], np.cumsum(1 / np.arange(1, max(2, rows.max(initial=1))))])
    return np.where(rows > 1, 2 * harmonic[np.maximum(rows, 1) - 1] - 2 * (rows - 1) / np.maximum(rows, 1), 0.0)


def grow_forest(sample: np.ndarray, trees: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split metric, split value and depth of every node, one row per tree.

    All trees grow together, level by level.  The children of node ``i`` are
    ``2 * i + 1`` and ``2 * i + 2``; a leaf has the split metric -1.
    """
    rng = np.random.default_rng(seed)
    size = min(TREE_ROWS, len(sample))
    levels = int(np.ceil(np.log2(size)))
    nodes = 2 ** (levels + 1) - 1
    drawn = np.concatenate([rng.choice(len(sample), size, replace=False) for _ in range(trees)])
    rows, first = sample[drawn], np.repeat(np.arange(trees) * nodes, size)
    metric, value = np.full(trees * nodes, -1, np.int8), np.zeros(trees * nodes)
    node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for level in range(levels):
        low, high = np.full((trees * nodes, rows.shape[1]), np.inf), np.full((trees * nodes, rows.shape[1]), -np.inf)
        np.minimum.at(low, first + node, rows)
        np.maximum.at(high, first + node, rows)
        here = np.flatnonzero((high > low).any(axis=1) & (np.arange(trees * nodes) % nodes >= 2**level - 1))
        low, high = low[here], high[here]
        split = np.where(high > low, rng.random(low.shape), -1).argmax(axis=1)
        low, high = (np.take_along_axis(side, split[:, None], axis=1)[:, 0] for side in (low, high))
        metric[here] = split
        # Below the highest value, however the sum is rounded, so that no side is empty.
        value[here] = np.minimum(low + rng.random(len(low)) * (high - low), np.nextafter(high, low))
        at = first + node
        right = rows[every, metric[at]] > value[at]
        node = np.where(metric[at] >= 0, 2 * node + 1 + right, node)
    held = np.bincount(first + node, minlength=trees * nodes)
    depth = np.floor(np.log2(np.arange(nodes) + 1))
    leaves = np.tile(depth, trees) + expected_depth(held)
    return metric.reshape(trees, nodes), value.reshape(trees, nodes), leaves.reshape(trees, nodes)


def isolation_scores(rows: np.ndarray, forest: tuple, size: int) -> np.ndarray:
    """Score of each row: near 1 if it is soon set apart, 0.5 if it takes as long as on average."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for metric, value, leaves in zip(*forest, strict=True):
        node = np.zeros(len(rows), np.int64)
        for _ in range(int(np.log2(len(metric) + 1)) - 1):
            split = metric[node]
            node = np.where(split >= 0, 2 * node + 1 + (rows[every, split] > value[node]), node)
        total += leaves[node]
    return 2 ** (-total / len(forest[0]) / expected_depth(size))


def score_unusual_readings(
    processed: DataFrame,
    keys: Sequence[str] = DEVICE,
    trees: int = TREES,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``id``, keys and ``score`` of every reading, higher when more unusual.

    A missing metric counts as the series' median, and one that the series never
    reports is left out.  A series' only reading has no score.
    """
    keys = list(keys)
    rows = processed.select("id", *keys, *[nan_to_null(m).alias(m) for m in METRICS])
    series = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), *[F.median(m).alias(f"median_{m}") for m in METRICS]
    )
    filled = [F.coalesce(m, f"median_{m}", F.lit(0.0)).alias(m) for m in METRICS]
    rows = join_null_safe(rows, series, keys).select("id", *keys, "readings", *filled)

    lot = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.where((F.col("readings") > 1) & (lot * F.col("readings") < sample_rows))

    def grow(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("id")  # the same forest if a task runs again
        forest = grow_forest(found[list(METRICS)].to_numpy(), trees)
        parts = {name: [part.tobytes()] for name, part in zip(("metric", "value", "leaves"), forest, strict=True)}
        return found.iloc[:1][[*keys, "readings"]].assign(**parts)

    types = dict(rows.dtypes)
    kept = ", ".join(f"{k} {types[k]}" for k in keys)
    forests = sample.groupBy(*keys).applyInPandas(grow, f"{kept}, readings long, metric binary, value binary, leaves binary")

    def score(asked: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        out = asked[["id", *keys]]
        if not len(asked) or not len(forest):
            return out.assign(score=None)
        grown = forest.iloc[0]
        parts = [np.frombuffer(grown[n], t).reshape(trees, -1) for n, t in (("metric", np.int8), ("value", float), ("leaves", float))]
        size = min(TREE_ROWS, int(grown["readings"]))
        return out.assign(score=isolation_scores(asked[list(METRICS)].to_numpy(), parts, size))

    blocks = F.floor(F.col("readings") / block_rows) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    forests = forests.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return (
        rows.groupBy(*keys, "block")
        .cogroup(forests.groupBy(*keys, "block"))
        .applyInPandas(score, f"id long, {kept}, score double")
    )
