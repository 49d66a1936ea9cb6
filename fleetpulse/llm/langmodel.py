"""Scoring of texts with an n-gram language model in Elias-Fano levels.

The model is a trie of two levels.  The first holds every word of the training
texts with its count, the second the pairs of a word and its successor.  A pair's
key is the number of its first word followed by that of the second, so the upper
bits of the sorted keys lead to a word's successors and the lower bits tell them
apart.  Pair counts are discounted and quantised to one byte, and the probability
that they leave over goes to single words, smoothed by adding one.

Levels grow with the corpus, so they consist of blocks, each a range of keys.
Tasks count their texts by themselves and cut the sorted counts into runs, one for
each block; runs of a block meet in one task, which merges them.  The ranges are
even because words are numbered in the order of their hashes.  Only the successors
of very frequent words would crowd a block, so those pairs are filed by their
second word, behind all others.

Blocks are written below the checkpoint folder; executors fetch the files once and
map them into memory.  The files stay there, as executors that join later fetch
them too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table
from fleetpulse.llm.eliasfano import Level, encode, levels_in
from fleetpulse.session import scratch_path

FOLDS, HELD_OUT_FOLD = 7, 2
DISCOUNT = 0.75
#: Bytes of training text for each block of a level, about.
BLOCK_TEXT = 1 << 24
#: Bytes of text whose tokens are held at once, or one text if that is longer.
READ_TEXT = 1 << 22
#: A quantised count, less the discount, is (1 - DISCOUNT) * 10 ** (QUANTUM * value); so 0 stands for a
#: count of 1, and counts up to 10 ** 10 fit.  Values are rounded down: pairs never take more than they have.
QUANTUM = 1 / 24
# Stands for the end of a text. Words have no white space, so none is equal.
END = b"\n"


def _hashes(words) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _portions(texts) -> Iterator[list[bytes | None]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or b"")
        if size > READ_TEXT:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _runs(keys: np.ndarray, counts: np.ndarray, shift: int) -> pd.DataFrame:
    """Counts by distinct key as one row for each block, the keys' part above ``shift`` bits.

    Keys are sorted and stored as differences, whose upper bytes are mostly zero and compress well.
    """
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    homes = (keys >> np.uint64(shift)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(homes, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    steps = [np.diff(keys[part], prepend=np.uint64(0)) for part in parts]
    return pd.DataFrame(
        {
            "block": homes[cuts[:-1]],
            # Bytes of equal weight stand together.
            "keys": [step.view(np.uint8).reshape(-1, 8).T.tobytes() for step in steps],
            "counts": [counts[part].astype("<u4").tobytes() for part in parts],
        }
    )


def _merged(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rising keys of a block's runs and their total counts."""
    planes = (np.frombuffer(run, np.uint8).reshape(8, -1) for run in runs["keys"])
    keys = np.concatenate([np.cumsum(np.ascontiguousarray(p.T).view(np.uint64).ravel(), dtype=np.uint64) for p in planes])
    counts = np.concatenate([np.frombuffer(run, "<u4") for run in runs["counts"]]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _level_bytes(keys: np.ndarray, values: np.ndarray) -> bytes:
    return encode(keys, values, int(keys[-1] - keys[0]).bit_length())


def _count_words(shift: int):
    def count(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(_tokens(text))
            yield _runs(_hashes(counts), np.fromiter(counts.values(), np.int64), shift)

    return count


def _word_block(runs: pd.DataFrame) -> pd.DataFrame:
    keys, counts = _merged(runs)
    level = _level_bytes(keys, counts.astype(np.min_scalar_type(counts.max())))
    return pd.DataFrame({"level": [level], "keys": [len(keys)], "total": [counts.sum()]})


def _write_levels(runs: DataFrame, build, name: str) -> tuple[tuple[str, ...], int, int]:
    """Merge the runs of each block with ``build`` and write the levels; return their files, keys and total count."""
    spark = runs.sparkSession
    path = scratch_path(spark, name)
    blocks = runs.groupBy("block").applyInPandas(build, "level binary, keys long, total long")
    size = Observation()
    blocks = blocks.observe(size, *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("keys", "total")))
    blocks.select(F.col("level").cast("string")).write.text(path)
    written = spark.read.format("binaryFile").load(path).filter("length > 0").select("path")
    files = [row.path for row in written.collect()]
    for file in files:
        spark.sparkContext.addFile(file)
    return tuple(file.rsplit("/", 1)[1] for file in files), size.get["keys"], size.get["total"]


class Blocks:
    """A level's blocks in the order of their keys; positions count through all of them."""

    def __init__(self, blocks: Iterable[Level]):
        self.blocks = sorted(blocks, key=lambda b: b.first_key())
        self.firsts = np.array([b.first_key() for b in self.blocks], np.uint64)
        self.offsets = np.cumsum([0, *(b.count for b in self.blocks)])

    def find(self, keys: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
        """Position (or -1) and value (or ``missing``) of each key."""
        places, values = np.full(len(keys), -1, np.int64), np.full(len(keys), missing, np.float64)
        home = np.searchsorted(self.firsts, keys, side="right") - 1
        for number in np.unique(home[home >= 0]):
            block, asked = self.blocks[number], np.flatnonzero(home == number)
            at = block.find(keys[asked])
            asked, at = asked[at >= 0], at[at >= 0]
            places[asked], values[asked] = at + self.offsets[number], block.values[at]
        return places, values


@cache
def _level(files: tuple[str, ...], part: int = 0, parts: int = 1) -> Blocks:
    """Mapped once per worker process; each block has ``parts`` levels, one after the other."""
    return Blocks(chain.from_iterable(levels_in(SparkFiles.get(f))[part::parts] for f in files))


@dataclass(frozen=True)
class LanguageModel:
    """Where the levels are, and the sizes that the smoothing and the blocks need."""

    block_bits: int
    words: tuple[str, ...]
    tokens: int
    vocabulary: int
    pairs: tuple[str, ...] = ()

    @property
    def word_bits(self) -> int:
        return max(self.block_bits, self.vocabulary.bit_length())

    @property
    def block_shift(self) -> int:
        """Bits of a word's number that don't tell its block."""
        return self.word_bits - self.block_bits

    def read(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and count of every token of a batch, and where its texts start."""
        tokens = [_tokens(t) for t in texts]
        starts = np.cumsum([0, *map(len, tokens)])
        known = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(tokens)))}
        numbers, counts = _level(self.words).find(_hashes(known), 0)
        order = np.fromiter(map(known.__getitem__, chain.from_iterable(tokens)), np.int64, starts[-1])
        return numbers[order], counts[order], starts

    def _before(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What stands before each token; before the first one of a text, its end mark."""
        before = np.roll(values, 1)
        before[starts[:-1]] = values[starts[1:] - 1]
        return before

    def frequent(self, counts: np.ndarray) -> np.ndarray:
        """Whether words alone have more successors than a block should hold."""
        return counts > self.tokens >> self.block_bits

    def _pair_keys(self, first: np.ndarray, second: np.ndarray, often: np.ndarray) -> np.ndarray:
        by_second = (((1 << self.word_bits) | second) << self.word_bits) | first
        return np.where(self.frequent(often), by_second, (first << self.word_bits) | second)

    def count_pairs(self, batches):
        for batch in batches:
            keys = []
            for texts in _portions(batch["text"]):
                numbers, counts, starts = self.read(texts)
                keys.append(self._pair_keys(self._before(numbers, starts), numbers, self._before(counts, starts)))
            keys, n = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            yield _runs(keys.view(np.uint64), n, self.word_bits + self.block_shift)

    def pair_block(self, runs: pd.DataFrame) -> pd.DataFrame:
        """A block's pairs with quantised counts, and how much they take from each first word."""
        keys, n = _merged(runs)
        steps = np.minimum(np.floor(np.log10((n - DISCOUNT) / (1 - DISCOUNT)) / QUANTUM), 255)
        upper, lower = keys >> np.uint64(self.word_bits), keys & np.uint64((1 << self.word_bits) - 1)
        first = np.where(upper >> np.uint64(self.word_bits) > 0, lower, upper)
        words, back = np.unique(first, return_inverse=True)
        taken = np.bincount(back, (1 - DISCOUNT) * 10 ** (QUANTUM * steps)).astype("<f4")
        block = int(runs["block"].iloc[0])
        if not block >> self.block_bits:
            # Most words occur once. What their successor takes is known, so one entry is enough to have a level.
            kept = taken != 1 - DISCOUNT
            kept[0] = True
            words, taken = words[kept], taken[kept]
        words |= np.uint64(block << self.word_bits)
        levels = _level_bytes(keys, steps.astype("<u1")) + b"\n" + _level_bytes(words, taken)
        return pd.DataFrame({"level": [levels], "keys": [len(keys)], "total": [n.sum()]})

    def _left(self, first: np.ndarray, often: np.ndarray) -> np.ndarray:
        """The share of their probability that known words leave over to single words."""
        level = _level(self.pairs, 1, 2)
        taken = level.find((((first >> self.block_shift) << self.word_bits) | first).view(np.uint64), 1 - DISCOUNT)[1]
        spread = np.flatnonzero(self.frequent(often))
        blocks = np.arange(1 << self.block_bits, 2 << self.block_bits)[:, None] << self.word_bits
        parts = level.find((blocks | first[spread]).ravel().view(np.uint64), 0.0)[1]
        taken[spread] = parts.reshape(len(blocks), -1).sum(axis=0)
        return 1 - taken / often

    def score(self, texts) -> pd.DataFrame:
        numbers, counts, starts = self.read(texts)
        single = (counts + 1) / (self.tokens + self.vocabulary + 1)
        first, often = self._before(numbers, starts), self._before(counts, starts)
        pair, left = np.zeros(len(numbers)), np.ones(len(numbers))
        both = np.flatnonzero((first >= 0) & (numbers >= 0))
        distinct, back = np.unique(self._pair_keys(first[both], numbers[both], often[both]), return_inverse=True)
        _, steps = _level(self.pairs, 0, 2).find(distinct.view(np.uint64), -np.inf)
        pair[both] = ((1 - DISCOUNT) * 10 ** (QUANTUM * steps))[back] / often[both]
        known = np.flatnonzero(first >= 0)
        distinct, at, back = np.unique(first[known], return_index=True, return_inverse=True)
        left[known] = self._left(distinct, often[known][at])[back]
        sums = lambda values: np.add.reduceat(values, starts[:-1])
        return pd.DataFrame(
            {
                "n_tokens": np.diff(starts),
                "n_known": sums((counts > 0).astype(np.int64)),
                "base_score": sums(np.log10(single)),
                "score": sums(np.log10(pair + left * single)),
            }
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count words and pairs of all texts in ``docs`` and write the model's levels."""
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(1, (size // BLOCK_TEXT).bit_length())
    runs = "block long, keys binary, counts binary"
    words, vocabulary, tokens = _write_levels(texts.mapInPandas(_count_words(64 - bits), runs), _word_block, "word-level")
    model = LanguageModel(bits, words, tokens, vocabulary)
    if not words:
        return model
    pairs, _, _ = _write_levels(texts.mapInPandas(model.count_pairs, runs), lambda block: model.pair_block(block), "pair-level")
    return replace(model, pairs=pairs)


def held_out(doc_id: Column) -> Column:
    """One fold of the ids is never learned from; rows without an id belong to it."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def score_texts(docs: DataFrame) -> DataFrame:
    """Base-10 log probability of every text under a model of those not held out.

    ``docs`` needs ``doc_id`` and ``text``.  Tokens are lower-cased words and one
    end of text, so a null or empty text has one token.  ``n_known`` counts tokens
    seen in training, ``train_tokens`` is the training texts' total,
    ``base_score`` uses single words only and ``score`` the whole model.  With
    nothing to learn from, every token has probability one.
    """
    model = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([model.score(portion) for portion in _portions(texts)])

    score = F.pandas_udf(scores, "n_tokens long, n_known long, base_score double, score double")
    scored = docs.select("doc_id", score(F.col("text").cast("binary")).alias("s"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "s.n_tokens",
        "s.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score",
        "s.score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents of a table root."""
    return score_texts(corpus_table(spark, root, "documents"))
