"""Packing of tokenised documents into fixed-length training sequences.

A document's tokens end with a separator.  Documents longer than a sequence are
cut; the shorter rest comes first, so that only one piece is not full.  Pieces
go into open sequences by the sum-of-squares rule: each is placed where the sum,
over all gap sizes, of the squared number of open sequences with that gap
becomes smallest.  That keeps a mixed stock of gaps, and nearly every piece
later finds one that it fills.

Pieces are dealt to groups of about ``GROUP_PIECES`` by a hash and packed there,
longest first; those whose sequences stayed open are packed once more.  Only lengths and checksums are shuffled, not tokens.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table, stored

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
GROUP_PIECES = 100_000
#: Characters of distinct words whose ids a worker remembers.
REMEMBERED_CHARS = 10_000_000

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that has a token of its own wherever it stands.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256
# A token never spans the place before a space that a visible character follows.
WORD_BREAK = re.compile(r" (?=\S)")


class WordTokens:
    """Token ids of texts, as little-endian 32-bit integers, word by word.

    A text falls apart before each single space, where no token reaches across,
    so words seen before cost one dictionary look-up.  New words of a batch are
    encoded together in one call and told apart by their byte lengths.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.widths[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), "<u4")
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        start, ids = 0, ids.tobytes()
        for word, end in zip(words, (4 * cuts).tolist(), strict=True):
            self.known[word] = ids[start:end]
            start = end

    def __call__(self, text: str) -> bytes:
        if SPECIAL_TEXT not in text:
            return self.ordinary(text)
        special = np.array([SPECIAL_ID], "<u4").tobytes()
        return special.join(self.ordinary(part) for part in text.split(SPECIAL_TEXT))

    def ordinary(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            rest = b"".join(map(self.known.__getitem__, words))
        except KeyError:  # new words, or runs of white space, which are never known
            if self.known_chars > REMEMBERED_CHARS:
                self.known.clear()
                self.known_chars = 0
            first, *words = WORD_BREAK.split(text)
            new = [w for w in set(words) if w not in self.known]
            if new:
                self.learn(new)
                self.known_chars += sum(map(len, new))
            rest = b"".join(map(self.known.__getitem__, words))
        return self.encode(first) + rest


@cache
def word_tokens(folder: str) -> WordTokens:
    """One encoder per worker process, so that words are remembered between tasks."""
    return WordTokens(folder)


def document_pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each piece."""

    @F.pandas_udf("struct<lengths: array<int>, checks: array<long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_dir)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for texts in batches:
            lengths, checks = [], []
            for text in texts:
                ids = memoryview(tokens(text or "") + end)
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                lengths.append(np.diff(cuts).astype(np.int32))
                checks.append([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:], strict=False)])
            yield pd.DataFrame({"lengths": lengths, "checks": checks})

    # An outer explode, as a plain one would filter on the pieces and so tokenise twice.
    cut = docs.select("doc_id", pieces("text").alias("cut"))
    cut = cut.select("doc_id", "cut.checks", "cut.lengths", F.posexplode_outer("cut.lengths").alias("piece", "length"))
    before = F.when(F.col("piece") > 0, F.get("lengths", F.lit(0)) + (F.col("piece") - 1) * length)
    return cut.select(
        "doc_id",
        "piece",
        F.coalesce(before, F.lit(0)).cast("long").alias("start"),
        F.col("length").cast("long").alias("length"),
        F.get("checks", "piece").alias("ids_crc32"),
    )


class SumOfSquares:
    """Open sequences by gap; ``place`` picks the one that keeps the stock of gaps mixed."""

    def __init__(self, length: int):
        self.length = length
        self.sequences = 0
        self.close()

    def close(self) -> None:
        """Forget the open sequences; later pieces start new ones."""
        self.open: list[list[int]] = [[] for _ in range(self.length + 1)]
        self.count = np.zeros(self.length + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``size`` tokens.

        With N(g) open sequences of gap g, moving one from gap g to g - size
        changes the sum of squares by 2 (N(g - size) - N(g) + 1); full and
        unopened sequences do not count in it.
        """
        best, gap = 2 * self.count[self.length - size] + 1, self.length
        if size == self.length:
            best = 0
        gaps = self.count[size : self.length]
        if len(gaps):
            change = 2 * (self.count[: self.length - size] - gaps + 1)
            change[0] = 1 - 2 * gaps[0]
            change[gaps == 0] = best + 1
            at = int(change.argmin())
            if change[at] <= best:
                gap = size + at
        if gap == self.length:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.open[gap].pop()
            self.count[gap] -= 1
        if gap > size:
            self.open[gap - size].append(sequence)
            self.count[gap - size] += 1
        return sequence, self.length - gap


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens."""
    from pyspark import TaskContext

    def fill(batches):
        batches = list(batches)
        if not batches:
            return
        pieces = pd.concat(batches, ignore_index=True)
        sizes = pieces["length"].to_numpy()
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        bins = SumOfSquares(length)
        again = np.arange(len(sizes))
        for _ in range(2):  # what is in sequences that stayed open is placed a second time
            bins.close()
            for i in again:
                sequence[i], offset[i] = bins.place(sizes[i])
            filled = np.bincount(sequence, sizes, minlength=bins.sequences)
            again = np.flatnonzero(filled[sequence] < length)
        group = TaskContext.get().partitionId() << 32
        yield pieces.assign(sequence_id=group + sequence, offset=offset)

    groups = -(-pieces.count() // group_pieces) or 1
    order = [F.desc("length"), "_row", "piece", "ids_crc32"]
    placed = (
        pieces.withColumn("_row", F.coalesce("doc_id", F.lit(-1)))
        .repartition(groups, F.xxhash64("_row", "piece", "ids_crc32"))  # ids can be missing or repeated
        .sortWithinPartitions(*order)
        .select("_row", "piece", "start", "length", "ids_crc32", F.col("doc_id").isNull().alias("_no_id"))
        .mapInPandas(
            fill,
            "_row long, piece int, start long, length long, ids_crc32 long, _no_id boolean, "
            "sequence_id long, offset long",
        )
    )
    doc_id = F.when(~F.col("_no_id"), F.col("_row")).alias("doc_id")
    return placed.select(doc_id, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document, with its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``.  A null text counts as empty; an
    empty text is a single separator.  Repeated rows are packed as often as they
    occur, and rows without an id are packed too.  An empty table gives no rows.
    """
    return pack(stored(document_pieces(docs, tokenizer_dir, length), "pieces"), length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a table root, packed; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return pack_documents(corpus_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
