"""Benchmark decontamination by winnowing.

A text's words form overlapping grams of ``GRAM`` words.  Of every ``WINDOW -
GRAM + 1`` neighbouring grams the one with the smallest hash is its
fingerprint, so two texts that share ``WINDOW`` consecutive words always share
a fingerprint at the same place of the shared span.  A gram's hash begins with
the hash of its first word.  That decides which is smallest, so the rest is only
worked out for the grams that are kept.  Documents join the benchmark's
fingerprints, and each hit is extended word by word over the span that one
window can reach; spans of at least ``WINDOW`` equal words count.  Items shorter
than a window are looked up by their longest word and compared in full.

Texts are worked off in overlapping stretches of ``STRETCH`` words, and every
window lies whole in one of them, so memory does not depend on a text's length.

Everything runs in DataFrame functions.  Documents are never shuffled with
their texts: the benchmark's fingerprints are broadcast, in blocks of at most
``BLOCK_ROWS`` rows, and only the hits move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import TEXT_KEY, corpus_table, join_on, keyed, stored

WINDOW = 13
GRAM = 6
REACH = WINDOW - GRAM
#: Words from the start of one stretch of a document to the next; the overlap comes on top.
STRETCH = 500
#: Fingerprints broadcast at once; one is a few hundred bytes.
BLOCK_ROWS = 50_000
#: A document is contaminated when at least one word in this many is hit.
CONTAMINATED_SHARE = 20

# 36 bits of a word's hash stand above 28 bits of its position, so that the
# smallest value of a window names the place too, the first one among equal words.
POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of ASCII digits, ASCII letters and all non-ASCII characters."""
    words = F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), NOT_WORD), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def in_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text key, ``words`` of one stretch and ``offset``, the words before it."""
    # The text is split inside an array of one, whose element the inner functions share;
    # a column of its own would be put in their place and worked out for every stretch.
    stretches = F.transform(
        F.array(words_of(F.col("text"))),
        lambda words: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH)),
            lambda start: F.struct(
                start.alias("offset"), F.slice(words, start + 1, STRETCH + WINDOW - 1).alias("words")
            ),
        ),
    )
    return keyed(docs, F.explode_outer(F.flatten(stretches)).alias("stretch")).select(
        "doc_id", TEXT_KEY, "stretch.offset", "stretch.words"
    )


def _with_next(array: str, step: int, combine) -> Column:
    """Combine each element with the one ``step`` places on; the last ones have no partner."""
    return F.zip_with(array, F.slice(array, step + 1, F.size(array)), lambda a, b: combine(a, b))


def with_fingerprints(texts: DataFrame, words: str) -> DataFrame:
    """Add ``prints``, the places (from 1) of the winnowed grams of the array ``words``.

    Minima over 2, 4 and 8 neighbours come from those of the step before.  Windows
    near the end, where a partner is missing, do not exist.
    """
    packed = lambda word, at: F.xxhash64(word).bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(at + 1)
    return (
        texts.withColumn("_g", F.transform(words, packed))
        .withColumn("_g", _with_next("_g", 1, F.least))
        .withColumn("_g", _with_next("_g", 2, F.least))
        .withColumn("_g", _with_next("_g", 4, F.least))
        .withColumn(
            "prints",
            F.array_distinct(F.slice("_g", 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))),
        )
        .drop("_g")
    )


def _gram_hash(words: str) -> Column:
    """Hash of the gram at ``place``."""
    return F.xxhash64(*[F.get(words, (F.col("place") + i - 1).cast("int")) for i in range(GRAM)])


def _equal_run(step: int) -> Column:
    """How many words next to the shared gram agree, outwards in one direction."""
    if step < 0:
        reach, mine, theirs = "least(before, item_before)", "before - k", "item_before - k"
    else:
        reach = f"least(size(around) - before, size(item_around) - item_before) - {GRAM}"
        mine, theirs = f"before + {GRAM - 1} + k", f"item_before + {GRAM - 1} + k"
    return F.expr(
        f"aggregate(sequence(1, {REACH}), 0, (run, k) -> "
        f"IF(run = k - 1 AND k <= {reach} AND get(around, {mine}) = get(item_around, {theirs}), k, run))"
    )


def _around(words: str, position: str) -> tuple[Column, Column]:
    """Words that a window over the gram at ``position`` can reach, and how many lie before it."""
    before = F.expr(f"CAST(least({REACH}, {position} - 1) AS int)")
    around = F.expr(
        f"slice({words}, CAST({position} - least({REACH}, {position} - 1) AS int), "
        f"CAST(least({REACH}, {position} - 1) AS int) + {GRAM + REACH})"
    )
    return before, around


def _in_blocks(table: DataFrame, find) -> DataFrame:
    """Union of ``find(broadcast block)`` over blocks of bounded size."""
    blocks = max(1, -(-table.count() // BLOCK_ROWS))
    block = F.pmod(F.monotonically_increasing_id(), F.lit(blocks))
    if blocks > 1:
        table = stored(table.withColumn("block", block), "benchmark-blocks")
        parts = [table.filter(F.col("block") == b).drop("block") for b in range(blocks)]
    else:
        parts = [table]
    return reduce(DataFrame.union, [find(F.broadcast(part)) for part in parts])


def _long_item_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    before, around = _around("item_words", "place")
    seeds = stored(
        with_fingerprints(items, "item_words")
        .select("item", "item_words", F.explode_outer("prints").alias("print"))
        .filter("print IS NOT NULL")
        .withColumn("place", F.col("print").bitwiseAND(POSITION_MASK))
        .groupBy(
            _gram_hash("item_words").alias("gram"),
            before.alias("item_before"),
            around.alias("item_around"),
        )
        .agg(F.collect_set("item").alias("items")),
        "benchmark-fingerprints",
    )
    # An outer explode: a plain one adds a filter on the array, which the optimizer pushes down
    # to the table and there writes out, and works out, every step of the array again.
    prints = with_fingerprints(docs, "words").select(
        "doc_id", TEXT_KEY, "offset", "words", F.explode_outer("prints").alias("print")
    ).withColumn("place", F.col("print").bitwiseAND(POSITION_MASK))
    before, around = _around("words", "place")

    def find(block: DataFrame) -> DataFrame:
        return (
            prints.join(block, _gram_hash("words") == block["gram"])
            .select(
                "doc_id", TEXT_KEY, "offset", "place", "items", "item_before", "item_around",
                before.alias("before"), around.alias("around"),
            )
        )

    return (
        _in_blocks(seeds, find)
        .filter(
            F.expr(
                f"slice(around, before + 1, {GRAM}) = slice(item_around, item_before + 1, {GRAM})"
            )
        )
        .withColumn("left", _equal_run(-1))
        .withColumn("right", _equal_run(1))
        .filter(F.col("left") + F.col("right") + GRAM >= WINDOW)
        .select(
            "doc_id", TEXT_KEY, "items",
            (F.col("offset") + F.col("place") - F.col("left")).alias("first"),
            (F.col("offset") + F.col("place") + GRAM - 1 + F.col("right")).alias("last"),
        )
    )


def _short_item_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    longest = F.expr("array_max(transform(item_words, (w, i) -> struct(length(w) AS n, -i AS i)))")
    short = stored(
        items.filter((F.size("item_words") > 0) & (F.size("item_words") < WINDOW))
        .groupBy("item_words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("anchor", -longest["i"])
        .withColumn("anchor_word", F.expr("get(item_words, anchor)")),
        "benchmark-short-items",
    )
    if short.isEmpty():
        return None
    places = docs.select("doc_id", TEXT_KEY, "offset", "words", F.posexplode("words").alias("at", "word"))

    def find(block: DataFrame) -> DataFrame:
        first = F.col("at") - F.col("anchor") + 1
        return (
            places.join(block, F.col("word") == block["anchor_word"])
            .filter(first >= 1)
            .filter(F.slice("words", F.greatest(first, F.lit(1)), F.size("item_words")) == F.col("item_words"))
            .select(
                "doc_id", TEXT_KEY, "items",
                (F.col("offset") + first).cast("long").alias("first"),
                (F.col("offset") + first + F.size("item_words") - 1).cast("long").alias("last"),
            )
        )

    return _in_blocks(short, find)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, the items hit.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per row of ``docs``:
    ``doc_id``, the text key, ``n_words``, ``n_hit``, ``items`` (sorted ids as
    strings) and ``contaminated``.  A null or empty text has no words and is
    clean; items without words or without an id never hit; repeated items
    count once; with an empty benchmark every document is clean.
    """
    texts = in_stretches(docs)
    items = benchmark.filter("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("item_words")
    )
    hits = _long_item_hits(texts, items)
    short = _short_item_hits(texts, items)
    if short is not None:
        hits = hits.union(short)
    hits = stored(hits, "benchmark-hits")
    keys = ["doc_id", TEXT_KEY]
    places = hits.select(*keys, F.explode(F.sequence("first", "last")).alias("place"))
    covered = places.groupBy(*keys).agg(F.count_distinct("place").alias("n_hit"))
    named = (
        hits.select(*keys, F.explode("items").alias("item"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    found = join_on(covered, named, keys)
    n_words = F.size(F.array_remove(F.split("text", NOT_WORD_ANY_CASE), ""))
    sizes = keyed(docs, F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return join_on(sizes, found, keys).select(
        *keys,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_contamination(docs, benchmark).filter("contaminated")
    marked = docs.withColumn(TEXT_KEY, F.xxhash64("text"))
    return join_on(marked, found.select("doc_id", TEXT_KEY).distinct(), ["doc_id", TEXT_KEY], "left_anti").drop(TEXT_KEY)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination report over all documents of a table root."""
    found = find_contamination(
        corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
