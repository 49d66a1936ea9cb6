"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all vectors by a random rotation and files each under the signed
axis nearest to it.  Rotations are three rounds of sign flips and fast Hadamard
transforms.  A query looks under the ``PROBES`` axes nearest to it in each of
``TABLES`` tables, and further on until these hold ``PROBED_VECTORS`` vectors;
what it finds is ranked by exact inner products.

Equal vectors are searched once and expanded to their ids at the end.  Axes with
many vectors or queries are worked off in blocks of bounded size, so no group
grows with the data and none is cut short.

Candidates are found by angle and ranked by inner product, so vectors should have
similar lengths, as embeddings usually do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table, stored

TABLES = 12
PROBES = 6
PROBED_VECTORS = 250
BLOCK_VECTORS = 8_192
#: Queries compared with a block at once; their products with all of it may tie.
QUERIES_AT_ONCE = 64
SEED = 20


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; pads to a power of two."""
    count, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    signs = np.random.default_rng([SEED, table, width]).choice([-1.0, 1.0], (3, width))
    turned = np.zeros((count, width))
    turned[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for flips in signs:
        turned *= flips
        half = 1
        while half < width:
            pairs = turned.reshape(count, -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            turned = turned.reshape(count, width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """Closeness to each signed axis of a table."""
    turned = rotated(vectors, table)
    return np.concatenate([turned, -turned], axis=1)


def _by_size(batch: pd.DataFrame):
    """Rows of equally long vectors, with these as a matrix."""
    for size, rows in batch.groupby(batch["vector"].map(len)):
        yield int(size), rows, np.stack(rows["vector"].to_numpy()).astype(np.float64)


def _distinct(vectors: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors, each with its smallest id, and the ``keep`` smallest ids of each."""
    alike = Window.partitionBy("vector").orderBy("id")
    ranked = vectors.filter(usable(F.col("vector"))).withColumn("n", F.row_number().over(alike))
    ranked = ranked.filter(F.col("n") <= keep).withColumn("node", F.min("id").over(Window.partitionBy("vector")))
    ranked = stored(ranked, "vectors")
    return ranked.filter("n = 1").select("node", "vector"), ranked.select("node", "id")


def _filed(nodes: DataFrame) -> DataFrame:
    def file(batches):
        for batch in batches:
            for size, rows, matrix in _by_size(batch):
                for table in range(TABLES):
                    axis = axis_scores(matrix, table).argmax(axis=1)
                    yield rows.assign(size=size, table=table, axis=axis)

    return nodes.mapInPandas(file, "node long, vector array<double>, size int, table int, axis int")


def _probed(nodes: DataFrame, filed: dict) -> DataFrame:
    def probe(batches):
        for batch in batches:
            for size, rows, matrix in _by_size(batch):
                for table in range(TABLES):
                    scores = axis_scores(matrix, table)
                    order = np.argsort(-scores, axis=1)
                    held = np.array([filed.get((size, table, a), 0) for a in range(scores.shape[1])])
                    before = np.cumsum(held[order], axis=1) - held[order]
                    wanted = (np.arange(order.shape[1]) < PROBES) | (before < PROBED_VECTORS)
                    row, nth = np.nonzero(wanted & (held[order] > 0))
                    yield rows.iloc[row].assign(size=size, table=table, axis=order[row, nth])

    return nodes.mapInPandas(probe, "node long, vector array<double>, size int, table int, axis int")


GROUP = ["size", "table", "axis"]


def _counts(rows: DataFrame) -> dict:
    """Rows per axis: at most twice the vector size for each table."""
    return {(r["size"], r["table"], r["axis"]): r["count"] for r in rows.groupBy(*GROUP).count().collect()}


def _blocked(rows: DataFrame, own: DataFrame, own_name: str, other: DataFrame, other_name: str) -> DataFrame:
    """Put each row into one of its side's blocks, once for every block of the other side."""
    return (
        rows.join(F.broadcast(own), GROUP)
        .join(F.broadcast(other), GROUP)
        .withColumn(own_name, F.pmod(F.xxhash64("node"), F.col(f"{own_name}s")).cast("int"))
        .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.col(f"{other_name}s") - 1)))
        .drop(f"{own_name}s", f"{other_name}s")
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query.

    ``vectors``: ``vec_id``, ``embedding``; ``queries``: ``query_id``, ``embedding``.
    A query never finds the vector with its own id.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties by smaller ``vec_id``.
    Rows without an id and vectors that are null, empty, zero or not finite take
    no part, on either side; vectors only meet queries of their own length;
    repeated rows count once.
    """
    spark = vectors.sparkSession

    def rows_of(table: DataFrame, name: str) -> DataFrame:
        vector = F.col("embedding").cast("array<double>").alias("vector")
        return table.select(F.col(name).alias("id"), vector).filter("id IS NOT NULL").distinct()

    nodes, ids = _distinct(rows_of(vectors, "vec_id"), k + 1)
    asked = rows_of(queries, "query_id").filter(usable(F.col("vector")))
    asked = stored(asked.withColumn("node", F.min("id").over(Window.partitionBy("vector"))), "queries")

    filed = stored(_filed(nodes), "filed-vectors")
    held = _counts(filed)
    probes = stored(_probed(asked.filter("id = node").select("node", "vector"), held), "probes")

    def blocks(counts: dict, name: str) -> DataFrame:
        rows = [(*key, -(-n // BLOCK_VECTORS)) for key, n in counts.items()]
        return spark.createDataFrame(rows, f"size int, table int, axis int, {name}s int")

    ours, theirs = blocks(held, "part"), blocks(_counts(probes), "share")

    def rank(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asking):
            return pd.DataFrame({"query": [], "node": [], "score": []})
        x, q = np.stack(found["vector"].to_numpy()), np.stack(asking["vector"].to_numpy())
        top, longest = min(k + 1, len(x)), np.linalg.norm(x, axis=1).max()
        node, frames = found["node"].to_numpy(), []
        for start in range(0, len(q), QUERIES_AT_ONCE):
            asked = q[start : start + QUERIES_AT_ONCE]
            products = asked @ x.T
            least = np.partition(products, -top, axis=1)[:, -top]
            # Products are rounded otherwise than scores, so near ties are all scored.
            slack = 1e-12 * np.linalg.norm(asked, axis=1) * longest
            row, column = np.nonzero(products >= (least - slack)[:, None])
            score = (asked[row] * x[column]).sum(axis=1)  # the same for a pair in every table
            order = np.lexsort((node[column], -score, row))
            firsts = np.searchsorted(row[order], row[order])
            order = order[np.arange(len(order)) - firsts < top]
            query = asking["node"].to_numpy()[start + row[order]]
            frames.append(pd.DataFrame({"query": query, "node": node[column[order]], "score": score[order]}))
        return pd.concat(frames)

    keys = [*GROUP, "part", "share"]
    found = (
        _blocked(filed, ours, "part", theirs, "share")
        .groupBy(*keys)
        .cogroup(_blocked(probes, theirs, "share", ours, "part").groupBy(*keys))
        .applyInPandas(rank, "query long, node long, score double")
        .groupBy("query", "node")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.join(ids, "node").withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    named = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(found, "query")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        named.filter("query_id <> id")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    )


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """Neighbours among all embeddings for each one whose id is divisible by ``every``."""
    vectors = corpus_table(spark, root, "embeddings").select("vec_id", "embedding")
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return nearest_neighbours(vectors, queries, k)
