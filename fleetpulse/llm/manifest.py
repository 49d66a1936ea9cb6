"""Merkle manifest of a document table, with a proof for each document.

Every document is a leaf: the digest of its fields.  Leaves stand in ``doc_id``
order within their language, runs of ``FANOUT`` nodes become their parent, and so
on up to one subroot per language; the subroots form a tree of their own up to
the root.  What is stored are records: a node's digest and its children's digests.

A proof is found by descent.  Starting at the root, a leaf's rank, read as digits
to the base ``FANOUT``, says which child to follow; the children not followed are
collected, and the reversed path is the proof.  Leaves with a common ancestor go
down to it as one row, so each level has at most one row per node asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import join_on, stored
from fleetpulse.operators.ordering import global_position

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before: string, after: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 over the fields, each with its length in bytes; a null field is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ancestor(rank: str, levels: int) -> Column:
    return F.floor(F.col(rank) / F.lit(FANOUT**levels)).cast("long")


def _height(nodes: Column) -> Column:
    """Levels above ``nodes`` leaves: how often runs must be joined until one node is left."""
    steps = [F.when(nodes > FANOUT**h, 1).otherwise(0) for h in range(20)]
    return reduce(lambda a, b: a + b, steps)


def grow_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records of each level, from the lowest, and the top node of each tree.

    ``leaves`` has (tree, height, rank, digest), ranks from 0 without gaps.
    Equal subtrees share one record.
    """
    highest = leaves.agg(F.coalesce(F.max("height"), F.lit(0))).first()[0]
    records, tops, nodes = [], [leaves.filter("height = 0")], leaves
    for level in range(1, highest + 1):
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        nodes = (
            nodes.filter(F.col("height") >= level)
            .groupBy("tree", "height", _ancestor("rank", 1).alias("rank"))
            .agg(run["digest"].alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        )
        nodes = stored(nodes, f"manifest-level-{level}")
        records.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))
        tops.append(nodes.filter(F.col("height") == level))
    columns = ["tree", "height", "digest"]
    return records, reduce(DataFrame.union, [t.select(columns) for t in tops])


def _below(requests: DataFrame, opened: DataFrame) -> DataFrame:
    """The requested children of opened nodes; the path gains the children not followed."""
    opened = opened.withColumnsRenamed({"tree": "_tree", "rank": "_parent"})
    here = (requests["tree"] == opened["_tree"]) & (_ancestor("rank", 1) == opened["_parent"])
    digit = (F.col("rank") % FANOUT).cast("int")
    others = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"),
    )
    return requests.join(opened, here).select(
        *requests.columns, F.get("children", digit).alias("digest"), F.array_append("path", others).alias("path")
    )


def descend(records: list[DataFrame], tops: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, height, rank and more) with the ``path`` from the root to each.

    ``tops`` has (tree, height, digest, path): where each tree begins, and the
    path that leads there.
    """
    tops = tops.withColumn("rank", F.lit(0).cast("long"))
    single = tops.filter("height = 0").select(F.col("tree").alias("_tree"), "path")
    found = requests.filter("height = 0").join(single, F.col("tree") == F.col("_tree")).drop("_tree")
    nodes = tops.limit(0).select("tree", "rank", "digest", "path")
    for level in range(len(records), 0, -1):
        entered = tops.filter(F.col("height") == level).select("tree", "rank", "digest", "path")
        opened = nodes.union(entered).join(records[level - 1], "digest").drop("digest")
        asked = requests.filter(F.col("height") >= level)
        if level == 1:
            return found.unionByName(_below(asked, opened).drop("digest"))
        nodes = _below(asked.select("tree", _ancestor("rank", level - 1).alias("rank")).distinct(), opened)
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""

    def parent(digest: Column, others: Column) -> Column:
        return F.sha2(F.concat(others["before"], digest, others["after"]), 256)

    return F.aggregate(F.reverse(path), leaf, parent)


def proof_digest(path: Column) -> Column:
    """Digest of all siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s["before"], s["after"])), ""), 256)


def audit(docs: DataFrame, found: Column) -> DataFrame:
    """Check texts as they are ``found`` now against a manifest of ``docs``.

    Returns per document its leaf, the subroot of its language, the root, the
    digest of its proof, the root that the found text leads to and whether the
    two roots agree.  Null fields have digests of their own, null languages
    come first, rows without an id come first in their language, and rows that
    repeat an id are ordered by their digests.  Other columns don't count.
    """
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_digest(fields).alias("digest"),
        leaf_digest([*fields[:-1], found]).alias("found"),
    )
    leaves = global_position(stored(leaves, "manifest-leaves"), ["lang", "doc_id", "digest"])
    langs = leaves.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first"))
    langs = global_position(langs, ["lang"], "tree").withColumn("height", _height(F.col("n")))
    leaves = join_on(leaves, langs, ["lang"], "inner").withColumn("rank", F.col("position") - F.col("first"))
    leaves = stored(leaves.select("tree", "height", "rank", "digest", "doc_id", "found"), "manifest-ranks")

    records, subroots = grow_trees(leaves.select("tree", "height", "rank", "digest"))
    subroots = stored(subroots, "manifest-subroots")
    # The subroots are the leaves of one more tree, whose only number is 0.
    upper = subroots.select(
        F.lit(0).cast("long").alias("tree"),
        _height(F.lit(subroots.count())).alias("height"),
        (F.col("tree") - 1).alias("rank"),
        "digest",
    )
    upper_records, root = grow_trees(upper)
    root = root.withColumn("path", F.array().cast(PATH))
    starts = descend(upper_records, root, upper.withColumnRenamed("digest", "subroot"))
    starts = starts.select((F.col("rank") + 1).alias("tree"), F.col("subroot").alias("digest"), "path")
    starts = stored(subroots.select("tree", "height").join(starts, "tree"), "manifest-starts")

    requests = leaves.withColumnRenamed("digest", "leaf")
    proofs = descend(records, starts, requests)
    tops = starts.select("tree", F.col("digest").alias("subroot"), folded(F.col("digest"), F.col("path")).alias("root"))
    return proofs.join(tops, "tree").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
