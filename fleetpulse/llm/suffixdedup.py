"""Removal of long passages that occur more than once in a corpus, byte by byte.

A byte goes when a string of ``PASSAGE_BYTES`` bytes around it also starts
elsewhere, in another document or the same one.

Which strings can be equal is narrowed down first.  Each string of that length
belongs to an anchor, its ``GRAM_BYTES`` bytes with the smallest hash, and equal
strings have equal anchors.  A stretch of neighbouring strings with one anchor,
with all their bytes, is a context.  Anchors that occur once are dropped without
moving text.  All strings of a context that occurs more than once do so too.  The
distinct contexts of anchors that have several go into run-length indexes, some
megabytes of text each and all contexts of an anchor in the same, and the match
lengths there tell which strings occur again.  From there on, neighbouring strings
that occur again are kept as one range.

An anchor with more than ``ANCHOR_CONTEXTS`` distinct contexts, as at the edge of
a passage that very many documents quote, would make an index too large.  Its
strings are compared one by one instead, by a 128-bit digest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import TEXT_KEY, corpus_table, flattened, stored
from fleetpulse.llm.runindex import RunIndex

PASSAGE_BYTES = 200
GRAM_BYTES = 24
ANCHOR_CONTEXTS = 4_096
INDEX_BYTES = 2_000_000
# No UTF-8 text has this byte.
SEPARATOR = b"\xff"

BLOCK = 1 << 20
PLACE_BITS = np.uint64(21)
PLACE_MASK = (np.uint64(1) << PLACE_BITS) - np.uint64(1)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    eight = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view("<u8").ravel()
    count = len(text) - GRAM_BYTES + 1
    mixed = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed = (mixed + eight[8 : 8 + count]) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed = (mixed + eight[16 : 16 + count]) * np.uint64(0x165667B19E3779F9)
    return mixed ^ (mixed >> np.uint64(32))


def anchored_stretches(text: bytes):
    """Yield arrays (start, count, anchor) of neighbouring strings with the same anchor."""
    data = np.frombuffer(text, np.uint8)
    grams = PASSAGE_BYTES - GRAM_BYTES + 1
    for first in range(0, len(data) - PASSAGE_BYTES + 1, BLOCK):
        part = data[first : first + BLOCK + PASSAGE_BYTES - 1]
        hashes = _gram_hashes(part)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes & ~PLACE_MASK) | (PLACE_MASK - places)  # of equal hashes, the last one
        span = 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        count = len(part) - PASSAGE_BYTES + 1
        least = np.minimum(least[:count], least[grams - span :][:count])
        anchor = (PLACE_MASK - (least & PLACE_MASK)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        yield first + starts, np.diff([*starts, count]), hashes[anchor[starts]].view(np.int64)


def _contexts(batches):
    import xxhash

    names = ["id", TEXT_KEY, "start", "count", "anchor", "context"]
    for batch in batches:
        rows = []
        for doc, key, text in batch.itertuples(index=False):
            for starts, counts, anchors in anchored_stretches(text):
                ends = (starts + counts + PASSAGE_BYTES - 1).tolist()
                digests = [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
                rows.append((doc, key, starts, counts, anchors, digests))
        yield flattened(rows, names)


def repeated_starts(contexts: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """For each context, which of its first ``count`` strings start elsewhere in the contexts."""
    text = np.frombuffer(SEPARATOR.join([*contexts, b""]), np.uint8)
    long = RunIndex(text).match_lengths() >= PASSAGE_BYTES
    # A match beyond the context's end is none: no string of the first ``count`` reaches there.
    begins = np.cumsum([0, *(len(c) + 1 for c in contexts)])
    return [np.flatnonzero(long[a : a + n]) for a, n in zip(begins.tolist(), counts, strict=False)]


def ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last number of each run of consecutive numbers; ``starts`` rises."""
    if not len(starts):
        return starts, starts
    ends = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], ends + 1])], starts[np.concatenate([ends, [len(starts) - 1]])]


def _index_contexts(batches):
    """Contexts come sorted by anchor; an index ends where an anchor does."""

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(rows["bytes"].tolist(), rows["count"].tolist())
        every = lambda n: (np.zeros(1, np.int64), np.full(1, n - 1))
        marks = [every(n) if c > 1 else ranges(f) for n, c, f in zip(rows["count"], rows["copies"], found, strict=True)]
        firsts, lasts = zip(*marks, strict=True)
        return pd.DataFrame({"anchor": rows["anchor"], "context": rows["context"], "firsts": firsts, "lasts": lasts})

    waiting = None
    for batch in batches:
        waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        while len(waiting):
            sizes = waiting["bytes"].map(len).cumsum().to_numpy()
            enough = int(np.searchsorted(sizes, INDEX_BYTES))
            anchors = waiting["anchor"].to_numpy()
            later = np.flatnonzero(anchors[enough:] != anchors[enough]) if enough < len(anchors) else []
            if not len(later):
                break
            end = enough + int(later[0])
            yield marked(waiting.iloc[:end])
            waiting = waiting.iloc[end:].reset_index(drop=True)
    if waiting is not None and len(waiting):
        yield marked(waiting)


def _single_strings(batches):
    import xxhash

    names = ["anchor", "context", "start", "copies", "string"]
    for batch in batches:
        rows = []
        for anchor, context, count, copies, data in batch.itertuples(index=False):
            digests = [xxhash.xxh3_128_digest(data[i : i + PASSAGE_BYTES]) for i in range(count)]
            rows.append((anchor, context, np.arange(count), copies, digests))
        yield flattened(rows, names)


def repeated_spans(docs: DataFrame, anchor_contexts: int = ANCHOR_CONTEXTS) -> DataFrame:
    """(id, text key, firsts, lasts): where in each document strings start that also start elsewhere.

    Neighbouring strings are given by the place of the first and the last one.
    ``docs`` has ``id``, the text key and the text as bytes in ``text``.
    """
    places = docs.mapInPandas(
        _contexts, f"id long, {TEXT_KEY} long, start long, count long, anchor long, context binary"
    )
    places = stored(places, "anchored-contexts")
    shared = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    shared = stored(shared, "anchors-in-several-places")  # a join of stored sides is split where an anchor is frequent
    places = stored(places.join(shared, "anchor", "left_semi"), "shared-anchors")
    distinct = places.groupBy("anchor", "context").agg(
        F.count_distinct("id", TEXT_KEY, "start").alias("copies"), F.min(F.struct("id", TEXT_KEY, "start", "count")).alias("at")
    )
    distinct = stored(distinct, "distinct-contexts")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
    several = several.select("anchor", (F.col("contexts") > anchor_contexts).alias("crowded"))
    several = stored(several, "anchors-with-several-contexts")
    alone = distinct.filter("copies > 1").join(several, "anchor", "left_anti").select(
        "anchor", "context", F.array(F.lit(0).cast("long")).alias("firsts"), F.array(F.col("at.count") - 1).alias("lasts")
    )

    wanted = distinct.join(several, "anchor", "left_semi").groupBy("at.id", f"at.{TEXT_KEY}").agg(
        F.collect_list(F.struct("anchor", "context", "copies", "at.start", "at.count")).alias("wanted")
    )
    cut = F.transform(
        "wanted",
        lambda w: F.struct(
            w["anchor"].alias("anchor"),
            w["context"].alias("context"),
            w["count"].alias("count"),
            w["copies"].alias("copies"),
            F.substr("text", (w["start"] + 1).cast("int"), (w["count"] + PASSAGE_BYTES - 1).cast("int")).alias("bytes"),
        ),
    )
    texts = docs.join(wanted, ["id", TEXT_KEY]).select(F.explode_outer(cut).alias("c")).select("c.*")
    texts = stored(texts.dropDuplicates(["anchor", "context"]).join(several, "anchor"), "context-bytes")

    columns = ["anchor", "context", "count", "copies", "bytes"]
    indexed = (
        texts.filter("NOT crowded")
        .select(columns)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "context")
        .mapInPandas(_index_contexts, "anchor long, context binary, firsts array<long>, lasts array<long>")
    )
    strings = texts.filter("crowded").select(columns).mapInPandas(
        _single_strings, "anchor long, context binary, start long, copies long, string binary"
    )
    strings = stored(strings, "crowded-strings")
    again = strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string")
    single = strings.join(again, "string", "left_semi").groupBy("anchor", "context").agg(
        F.collect_list("start").alias("firsts")
    )
    single = single.withColumn("lasts", F.col("firsts"))
    marks = stored(indexed.union(single).filter(F.size("firsts") > 0).union(alone), "repeated-strings")
    return (
        places.join(marks, ["anchor", "context"])
        .select("id", TEXT_KEY, "start", F.inline(F.arrays_zip("firsts", "lasts")))
        .select("id", TEXT_KEY, (F.col("start") + F.col("firsts")).alias("first"), (F.col("start") + F.col("lasts")).alias("last"))
        .groupBy("id", TEXT_KEY)
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
        .select("id", TEXT_KEY, F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"))
    )


def kept_bytes(text: bytes, firsts, lasts) -> tuple[bytes, int]:
    """The text without the strings that start from each first to its last place, and the number of gaps."""
    if firsts is None or not len(firsts):
        return text, 0
    order = np.argsort(firsts)
    starts, ends = np.asarray(firsts)[order], np.maximum.accumulate(np.asarray(lasts)[order] + PASSAGE_BYTES)
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    starts = starts[np.concatenate([[0], breaks + 1])].tolist()
    ends = ends[np.concatenate([breaks, [len(ends) - 1]])].tolist()
    kept = [text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)]
    return b"".join(kept), len(starts)


def remove_repeated_passages(docs: DataFrame, anchor_contexts: int = ANCHOR_CONTEXTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` and ``kept``, the bytes outside repeated passages.

    ``docs`` needs ``doc_id`` and ``text``; there is one row for each of its rows.
    A null text counts as empty.  Every copy of a passage goes, the first one too.
    Rows that repeat both id and text count as one document.  Cuts fall between
    bytes, so ``kept`` need not be valid UTF-8.
    """
    texts = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
        F.xxhash64("text").alias(TEXT_KEY),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        "doc_id",
    )
    spans = stored(repeated_spans(texts.select("id", TEXT_KEY, "text"), anchor_contexts), "repeated-spans")

    def cut(data: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(kept_bytes, data, firsts, lasts), columns=["kept", "n_spans"])

    cut = F.pandas_udf(cut, "kept binary, n_spans long")
    return (
        texts.join(spans, ["id", TEXT_KEY], "left")
        .select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "firsts", "lasts").alias("c"))
        .select("doc_id", "n_bytes", "c.n_spans", "c.kept")
    )


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document of a table root."""
    left = remove_repeated_passages(corpus_table(spark, root, "documents"))
    removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return left.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
