"""Near-duplicate line removal by a deletion-neighbourhood join.

Two lines are alike when one edit turns one into the other: a character
replaced, added or left out.  Then they have equal variants with at most one
character deleted:

* a replaced character: both lines without the character at the same place;
* an added one: the shorter line as it is and the longer line without it.

Each distinct line emits these variants as hashed keys, equal keys meet, and the
earliest line behind a key is the candidate that the later ones are compared
with.  Keys carry only ids and positions; a key shared by any number of lines is
reduced to its minimum before the shuffle.  A line with an alike partner shares
its first or its last half with it, so lines whose halves are all unique, the
great majority, emit no variants, and others only those that change the half
that isn't shared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import TEXT_KEY, corpus_table, flattened, stored

#: Shorter lines go only when they repeat an earlier one exactly; one edit can make another word of them.
MIN_CHARS = 20
#: Rows of deletion variants after which a frame is handed on.
FRAME_ROWS = 200_000
#: Cells of the bitmap of wanted lines, 64 to a row.
BITMAP_CELLS = 1 << 24

# Odd multiplier of the polynomial hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


def deletion_variants(line: str) -> tuple[int, np.ndarray]:
    """Hash of the line, and of the line without the character at each place."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    scattered = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    scattered ^= scattered >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scattered * _powers(BASE, len(codes)))])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(INVERSE)
    return int(_mixed(sums[-1:])[0]), _mixed(without)


def line_keys(docs: DataFrame) -> DataFrame:
    """Per line that is not blank: its place, its digest and, from ``MIN_CHARS`` on, the hashes of its halves."""
    text, size = F.col("line"), F.length("line")
    low, high = F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int")
    # The lowest bit of a half's hash tells heads (0) from tails (1).
    heads = [F.xxhash64(F.left(text, n)).bitwiseAND(F.lit(-2)) for n in (low, high)]
    tails = [F.xxhash64(F.right(text, n)).bitwiseOR(F.lit(1)) for n in (low, high)]
    return (
        docs.select("id", TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(text.rlike(r"\S"))
        .select(
            "id",
            TEXT_KEY,
            "at",
            F.unhex(F.md5("line")).alias("line"),
            F.when(size >= MIN_CHARS, F.array_distinct(F.array(*heads, *tails))).alias("halves"),
        )
    )


def _variant_keys(batches):
    """Rows (key, place) for a line, at place -1, and for its one-character deletions.

    Lines that share their head differ behind it, so only characters there are
    left out, and likewise for tails.
    """
    names = ["number", "key", "place"]
    for batch in batches:
        rows, size = [], 0
        for number, text, head, tail in batch.itertuples(index=False):
            whole, without = deletion_variants(text)
            places = np.arange(0 if tail else len(text) // 2, len(text) if head else -(-len(text) // 2))
            rows.append((number, np.append(without[places], whole), np.append(places, -1)))
            size += len(places)
            if size > FRAME_ROWS:
                yield flattened(rows, names)
                rows, size = [], 0
        if rows:
            yield flattened(rows, names)


def _texts_at(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines, placed at ``first`` = (id, text key, at), with their texts.

    Every task gets a bitmap of the places, so that hardly any other texts are
    shuffled.  Its size is bounded; more lines than it can tell apart only let
    more texts pass to the join, which is exact.
    """
    cell = F.pmod(F.xxhash64("first"), F.lit(BITMAP_CELLS))
    word, bit = F.shiftright(cell, 6), cell % 64
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    bitmap = lines.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("bits"))
    return (
        docs.select("id", TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("at", "text"))
        .select(F.struct("id", TEXT_KEY, "at").alias("first"), "text")
        .withColumn("word", word)
        .join(F.broadcast(bitmap), "word")
        .filter(F.getbit("bits", bit) == 1)
        .select("first", "text")
        .join(lines, "first")
        .distinct()
    )


def one_edit_at(place: Column, a: Column, b: Column) -> Column:
    """Whether the texts are equal but for a character at ``place``, which the shorter one may lack."""

    def rest(text: Column, other: Column) -> Column:
        longer = (F.length(text) >= F.length(other)).cast("int")
        return F.substr(text, place + 1 + longer)

    return (F.left(a, place) == F.left(b, place)) & (rest(a, b) == rest(b, a))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(id, text key, at) of every line that equals, or is alike, an earlier one."""
    place = F.struct("id", TEXT_KEY, "at")
    lines = stored(line_keys(docs), "line-keys")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.min("halves").alias("halves"))
    firsts = stored(firsts, "distinct-lines")
    halves = firsts.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    is_tail = F.col("half") % 2 != 0
    maybe = halves.join(shared, "half", "left_semi").groupBy("first").agg(
        F.bool_or(~is_tail).alias("head"), F.bool_or(is_tail).alias("tail")
    )
    maybe = maybe.orderBy("first").withColumn("number", F.monotonically_increasing_id())
    maybe = stored(maybe, "shared-halves")
    texts = stored(_texts_at(docs, maybe), "lines-with-shared-halves")

    # A line becomes hundreds of rows, so even a small table of lines is spread over all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = texts.select("number", "text", "head", "tail").repartition(tasks, "number")
    variants = stored(variants.mapInPandas(_variant_keys, "number long, key long, place int"), "line-variants")
    cut = variants.filter("place >= 0")
    earliest = cut.groupBy("key", "place").agg(F.min("number").alias("partner"), F.count(F.lit(1)).alias("n"))
    replaced = cut.join(earliest.filter("n > 1"), ["key", "place"]).select("number", "partner", "place")
    whole = variants.filter("place < 0").select("key", F.col("number").alias("other"))
    added = cut.join(whole, "key").select(
        F.greatest("number", "other").alias("number"), F.least("number", "other").alias("partner"), "place"
    )
    pairs = replaced.union(added).filter("partner < number").groupBy("number", "partner").agg(F.min("place").alias("place"))
    mine = texts.select("number", "first", F.col("text").alias("mine"))
    theirs = texts.select(F.col("number").alias("partner"), F.col("text").alias("theirs"))
    alike = (
        pairs.join(mine, "number")
        .join(theirs, "partner")
        .filter(one_edit_at(F.col("place"), F.col("mine"), F.col("theirs")))
        .select("first", F.lit(True).alias("alike"))
        .distinct()
    )
    verdicts = firsts.select("line", "first").join(alike, "first", "left")
    return (
        lines.join(verdicts, "line")
        .filter(F.col("alike").isNotNull() | (place != F.col("first")))
        .select("id", TEXT_KEY, "at")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat an earlier line, exactly or but for one edit.

    Earlier means a smaller ``doc_id``, then a higher place in the text.  Lines
    under ``MIN_CHARS`` characters go only as exact repeats.  Blank lines always
    stay, and so does every document, if need be with an empty text.  All columns stay; ``n_chars``, where there is
    one, follows the text.  A null text stays null.  Rows without an id come
    before all others; rows that repeat an id are ordered by their texts, and
    rows that repeat both count as one document.
    """
    texts = docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias(TEXT_KEY), "text"
    )
    gone = repeated_lines(texts).groupBy("id", TEXT_KEY).agg(F.collect_set("at").alias("gone"))
    gone = stored(gone, "repeated-lines")
    # The document travels as one column, so its own columns may have any names.
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
        F.xxhash64("text").alias(TEXT_KEY),
    )
    lines = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    cleaned = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(text)
    out = rows.join(gone, ["id", TEXT_KEY], "left").select(F.col("doc").withField("text", cleaned).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a table root without their repeated lines."""
    return drop_repeated_lines(corpus_table(spark, root, "documents"))
