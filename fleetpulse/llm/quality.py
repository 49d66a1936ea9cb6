"""Text quality classifier with supervised subword embeddings.

Every word stands for itself and for its character n-grams, and repeats of the
word before are a feature of their own; each of these has a learned vector in a
hashed table.  A document is the average of its words' vectors, and a softmax
over two outputs gives the probability of good quality.  Vectors and outputs are
trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents.

The model is linear once trained, so scoring needs one number per feature: how
far its vector moves the output.  That table has a fixed size and goes to every
task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table

#: Labelled documents that a model is trained on, at most: those whose ids have the smallest hashes.
TRAINING_DOCUMENTS = 4_000
HASH_BITS = 18
DIMENSIONS = 16
EPOCHS = 8
LEARNING_RATE = 0.5
#: Documents are good from this score on.
ACCEPTED_SCORE = 0.3
FOLDS = 5
# Buckets: a constant that every document has, repeats of the word before, single bytes, hashes.
CONSTANT, REPEATED, BYTES, HASHES = 0, 1, 2, 258
BUCKETS = HASHES + (1 << HASH_BITS)


def hashed(values: np.ndarray) -> np.ndarray:
    """Buckets of 32-bit values: the top bits after multiplication by an odd number."""
    return HASHES + (values * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their weights in the document's average; a bucket may occur often.

    Words have equal weights, which each shares equally among itself, its bytes
    and its runs of three bytes, all taken with a mark at either end.
    """
    words = text.split()
    count = len(words)
    if not count:
        return np.array([CONSTANT]), np.ones(1, np.float32)
    marked = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, count) + 2
    shares = (1 / count / (2 * sizes - 1)).astype(np.float32)
    by_byte = np.repeat(shares, sizes)
    ends = np.cumsum(sizes)
    within = np.ones(len(marked), bool)
    within[ends - 1] = within[ends - 2] = False
    within = within[:-2]
    triples = (marked[:-2] | marked[1:-1] << np.uint32(8) | marked[2:] << np.uint32(16))[within]
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, count)
    repeated = sum(map(eq, words, words[1:])) / count
    buckets = [[CONSTANT, REPEATED], hashed(whole), BYTES + marked, hashed(triples)]
    weights = [[1, repeated], shares, by_byte, by_byte[:-2][within]]
    return np.concatenate(buckets).astype(np.int64), np.concatenate(weights).astype(np.float32)


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a document and their summed weights, for training."""
    buckets, weights = text_features(text)
    buckets, at = np.unique(buckets, return_inverse=True)
    return buckets.astype(np.int32), np.bincount(at, weights).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Fit vectors and outputs; return how far each bucket moves the score's log-odds."""
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = np.zeros((2, DIMENSIONS), np.float32)
    steps = EPOCHS * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        buckets, weights, label = examples[order[step % len(examples)]]
        rate = LEARNING_RATE * (1 - step / steps)
        average = weights @ vectors[buckets]
        logits = outputs @ average
        chances = np.exp(logits - logits.max())
        error = chances / chances.sum()
        error[label] -= 1
        back = error @ outputs
        outputs -= rate * np.outer(error, average)
        vectors[buckets] -= rate * weights[:, None] * back
    return vectors @ (outputs[1] - outputs[0])


def score(text: bytes, pulls: np.ndarray) -> float:
    """Softmax probability of good quality."""
    buckets, weights = text_features(text)
    return 1 / (1 + np.exp(-float(pulls[buckets] @ weights)))


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``quality`` of at most ``limit`` labelled documents, chosen by a hash of the id.

    Rows that repeat an id count each, so then documents are fewer.
    """
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").limit(limit)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Train on labelled documents; without labels every score will be one half."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [document_features(t or b"") for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "buckets": [b.tobytes() for b, _ in found],
                    "weights": [w.tobytes() for _, w in found],
                    "quality": batch["quality"],
                }
            )

    sample = training_sample(docs, labels, limit).withColumn("text", F.col("text").cast("binary"))
    rows = sample.mapInPandas(features, "buckets binary, weights binary, quality int").collect()
    rows = sorted(rows, key=lambda r: (r.buckets, r.weights, r.quality))
    examples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.weights, np.float32), r.quality) for r in rows]
    return train(examples) if examples else np.zeros(BUCKETS, np.float32)


def quality_score(text: Column, pulls: np.ndarray) -> Column:
    """Probability, from 0 to 1, that a text is of good quality."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(t or b"", pulls) for t in texts], dtype="float64")

    return scores(text.cast("binary"))


def held_out(doc_id: Column) -> Column:
    """One fold in ``FOLDS`` is never trained on; rows without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (0 or 1; other values are ignored).  A null text counts as empty and gets
    the score of a document without words.
    """
    pulls = fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", quality_score(F.col("text"), pulls).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def drop_poor_quality(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    ``labelled`` holds the texts that the labels belong to, if not ``docs``.
    """
    pulls = fit_quality(docs if labelled is None else labelled, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(quality_score(F.col("text"), pulls) >= ACCEPTED_SCORE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents of a table root."""
    return score_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
