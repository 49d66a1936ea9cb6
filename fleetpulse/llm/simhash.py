"""Near-duplicate documents by SimHash and a self-join of the fingerprints' binary trie.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
the hashes of its word shingles set it.  Fingerprints that differ in at most
``max_bits`` bits are linked, and linked documents form groups.

The distinct fingerprints are the leaves of a binary trie.  The join walks
pairs of its nodes downwards, adds up the bits in which their paths differ and
drops a pair once it has more than ``max_bits``.  The upper part of the trie is
cut into subtrees of at most ``SUBTREE`` fingerprints; each fingerprint visits
the subtrees within its error budget, and each subtree finishes its walk in one
task.  A task reports a spanning forest instead of all pairs, so that a group of
n near copies gives fewer than n links per subtree.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import TEXT_KEY, corpus_table, keyed, stored
from fleetpulse.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Most distinct fingerprints that one task holds as its own part of the trie.
SUBTREE = 16_384
#: Bits by which over-full nodes are opened at a time.
STEP_BITS = 8
#: Node pairs handled at once, and pairs of fingerprints compared directly below a node pair.
FRONTIER = 1 << 16
DIRECT = 64


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's UTF-8 bytes, as a signed 64-bit integer."""
    import xxhash

    words = text.lower().split()  # on bytes: ASCII letters, ASCII white space
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)], strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 255):  # so many ones fit a byte
        bits = np.unpackbits(hashes[start : start + 255].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the text key and ``print``; a null text counts as empty and gets fingerprint zero."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t or b"", shingle_words) for t in texts], dtype="int64")

    return keyed(docs, fingerprint(F.col("text").cast("binary")).alias("print"))


def near_pairs(left, right, masks, max_bits: int):
    """Walk two tries together; yield index pairs whose values differ in few masked bits.

    ``left`` and ``right`` are sorted ``uint64`` arrays, read as tries.  A state
    is a range of each, alike inside in the bits read so far, and the number of
    bits in which the two differ.
    """
    if not len(left) or not len(right):
        return
    start = np.array([[0, len(left), 0, len(right), 0]], np.int64)
    stack = [(0, start)]
    while stack:
        depth, states = stack.pop()
        if len(states) > FRONTIER:
            half = len(states) // 2
            stack += [(depth, states[half:]), (depth, states[:half])]
            continue
        a0, a1, b0, b1, _ = states.T
        sizes = (a1 - a0) * (b1 - b0)
        direct = (sizes <= DIRECT) | (b1 - b0 == 1) | (depth == 64)
        yield from _compare(left, right, masks, max_bits, states[direct])
        states = states[~direct]
        if not len(states):
            continue
        a0, a1, b0, b1, errors = states.T
        a, b = _split(left, a0, a1, depth), _split(right, b0, b1, depth)
        below = [
            np.stack([x0, x1, y0, y1, errors + wrong], axis=1)
            for x0, x1, y0, y1, wrong in (
                (a0, a, b0, b, 0), (a, a1, b, b1, 0), (a0, a, b, b1, 1), (a, a1, b0, b, 1),
            )
        ]
        below = np.concatenate(below)
        alive = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)
        stack.append((depth + 1, below[alive]))


def _split(values, low, high, depth: int):
    """Where the values of each range begin to have a one in the bit at ``depth``."""
    bit = np.uint64(1 << (63 - depth))
    path = values[low] & ~np.uint64((1 << (64 - depth)) - 1) if depth else np.zeros(len(low), np.uint64)
    return np.clip(np.searchsorted(values, path | bit), low, high)


def _compare(left, right, masks, max_bits: int, states):
    """Compare all pairs below each state, some million at a time."""
    if not len(states):
        return
    a0, a1, b0, b1, _ = states.T
    sizes = (a1 - a0) * (b1 - b0)
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), 1 << 20), side="left")
    for low, high in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
        n = sizes[low:high]
        if not n.sum():
            continue
        at = np.repeat(np.arange(low, high), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        width = (b1 - b0)[at]
        i, j = a0[at] + inside // width, b0[at] + inside % width
        close = np.bitwise_count((left[i] ^ right[j]) & masks[j]) <= max_bits
        yield i[close], j[close]


def trie_subtrees(prints: DataFrame, size: int = SUBTREE) -> list[tuple[int, int]]:
    """(path, depth) of the highest trie nodes that hold at most ``size`` fingerprints.

    Only counts per node come to the driver, 256 for each over-full node.
    """
    done, full, depth = [], [0], 0
    if prints.count() <= size:
        return [(0, 0)]
    while full:
        depth += STEP_BITS
        node = F.shiftrightunsigned("print", 64 - depth)
        parent = F.shiftrightunsigned("print", 64 - depth + STEP_BITS) if depth > STEP_BITS else F.lit(0)
        counts = {
            depth: {
                r.node & ((1 << depth) - 1): r["count"]
                for r in prints.filter(parent.isin(full)).groupBy(node.alias("node")).count().collect()
            }
        }
        for d in range(depth - 1, depth - STEP_BITS - 1, -1):
            counts[d] = {}
            for path, n in counts[d + 1].items():
                counts[d][path >> 1] = counts[d].get(path >> 1, 0) + n
        open_nodes = [(path, depth - STEP_BITS) for path in full]
        full = []
        while open_nodes:
            path, d = open_nodes.pop()
            if counts[d].get(path, 0) <= size or d == 64:
                done += [(path, d)] * (path in counts[d])
            elif d == depth:
                full.append(path)
            else:
                open_nodes += [(2 * path, d + 1), (2 * path + 1, d + 1)]
    return sorted(done, key=lambda node: node[0] << (64 - node[1]))


def _link(roots, a, b) -> None:
    """Merge the sets of linked items; ``roots`` names the smallest item of each."""
    while len(a):
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, size: int = SUBTREE) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints into the groups of near ones."""
    nodes = trie_subtrees(prints, size)
    paths = np.array([path << (64 - depth) for path, depth in nodes], np.uint64)
    masks = np.array([(1 << 64) - (1 << (64 - depth)) for _, depth in nodes], np.uint64)

    def visit(batches):
        for batch in batches:
            values = np.sort(batch["print"].to_numpy().view(np.uint64))
            home = np.searchsorted(paths, values, side="right") - 1
            for i, node in near_pairs(values, paths, masks, max_bits):
                there = node >= home[i]  # a pair meets in the later of its subtrees
                i, node = i[there], node[there]
                yield pd.DataFrame({"node": node, "print": values[i].view(np.int64), "home": home[i] == node})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(value=group["print"].to_numpy().view(np.uint64)).sort_values("value")
        values = group["value"].to_numpy()
        own = np.flatnonzero(group["home"].to_numpy())
        roots = np.arange(len(values))
        whole = np.full(len(own), (1 << 64) - 1, np.uint64)
        for a, b in near_pairs(values, values[own], whole, max_bits):
            _link(roots, a, own[b])
        linked = np.flatnonzero(roots != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[roots[linked]]})

    visits = prints.select("print").mapInPandas(visit, "node long, print long, home boolean")
    return visits.groupBy("node").applyInPandas(finish, "a long, b long")


def _with_first(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Fingerprints, each with ``first``: the smallest (id, text key) of the document's group."""
    prints = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", TEXT_KEY))
    distinct = stored(prints.groupBy("print").agg(F.min(row).alias("first")), "fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root").join(firsts, "root").drop("root"), "print")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id of the document's group.

    ``docs`` needs ``doc_id`` and ``text``.  Texts without words, null ones
    included, share fingerprint zero and are linked like any others.  Rows that
    repeat an id are each returned.  A row without an id is grouped with the
    rest, but no group is named after it: ``component_id`` is null only when
    nothing in its group has an id.
    """
    groups = _with_first(docs, shingle_words, max_bits)
    return groups.select("doc_id", "print", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep of each group the document with the smallest id, with all its columns.

    Different texts that share an id are different documents; rows that repeat
    both count as one.  Documents without an id stay.
    """
    row = ["doc_id", TEXT_KEY]
    groups = _with_first(docs, shingle_words, max_bits).filter("doc_id IS NOT NULL")
    extra = stored(groups.filter(F.struct(*row) != F.col("first")).select(row).distinct(), "near-copies")
    # The document travels as one column, so its own columns may have any names.
    kept = keyed(docs, F.struct(*docs.columns).alias("doc")).join(extra, row, "left_anti")
    rows = keyed(docs.filter("doc_id IS NOT NULL"))
    if rows.count() > rows.distinct().count():
        kept = kept.filter("doc_id IS NOT NULL").dropDuplicates(row).union(kept.filter("doc_id IS NULL"))
    return kept.select("doc.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents of a table root."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
