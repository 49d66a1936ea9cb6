"""Ranked lexical search: each item's best documents, exact, by bounded rescoring.

A term adds its impact to a document's score: its weight, which falls with the
number of documents that hold it, times a share that grows with its occurrences
and falls with the document's length.

Scoring every document term by term is avoided with sketches.  Each document's
impacts are folded into ``WIDTH`` coordinates by the term's hash, and a coordinate
keeps its greatest impact.  Looking up an item's terms there gives at least the
document's score.  Documents are then scored exactly by falling bound, until the
next bound is below the worst of the best scores found.

A task keeps these best scores over all its documents, so only a few rows per
item and task are shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from fleetpulse.llm.common import TEXT_KEY, corpus_table, stored
from fleetpulse.operators.ordering import global_position

TOP = 50
#: Coordinates of a sketch.
WIDTH = 1024
#: Terms of items that are searched for in one pass; more items take more passes.
PASS_TERMS = 200_000
#: Documents whose sketches are held at once, and documents scored between two looks at the threshold.
BLOCK = 2048
STEP = 64

NO_ID = -(1 << 63)

# Letters A-Z in lower case; all other ASCII characters but digits and letters as spaces.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLDED).split()


@F.pandas_udf(ArrayType(BinaryType()))
def _distinct_terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(set(terms_of(text))))


class Items(NamedTuple):
    """The items of one pass: their ids and term numbers, and each term's number and sketch coordinate."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]
    coordinates: np.ndarray


def _passes(items: DataFrame) -> Iterator[Items]:
    """All items with terms, about ``PASS_TERMS`` of them at a time."""
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    items = items.select("item_id", _distinct_terms("text").alias("terms")).filter("size(terms) > 0")
    items = global_position(items, ["item_id"])
    passes = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / PASS_TERMS)
    for number in range(passes):
        rows = items.filter(F.col("position") % passes == number).collect()
        words = sorted({bytes(t) for r in rows for t in r.terms})
        vocabulary = {word: i for i, word in enumerate(words)}
        coordinates = np.array([zlib.crc32(word) % WIDTH for word in words])
        terms = [np.array([vocabulary[bytes(t)] for t in r.terms]) for r in rows]
        yield Items([r.item_id for r in rows], terms, vocabulary, coordinates)


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of words, and the items' terms that it holds with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def postings(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for texts in batches:
            rows = []
            for text in texts:
                words = terms_of(text)
                known = [t for t in map(number, words) if t is not None]
                rows.append((len(words), *np.unique(np.array(known, np.int32), return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    found = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias(TEXT_KEY),
        postings(F.col("text").cast("binary")).alias("found"),
    )
    return found.select("id", TEXT_KEY, "found.*")


class Block:
    """Some documents' postings with their impacts, and the sketches over them."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, coordinates: np.ndarray, corpus: tuple[int, int]):
        self.ids, self.keys, lengths = (batch.column(c).to_numpy() for c in ("id", TEXT_KEY, "n"))
        terms, counts = batch.column("terms"), batch.column("counts")
        self.starts = np.diff(terms.offsets.to_numpy()).cumsum()
        self.sizes = np.diff(terms.offsets.to_numpy())
        self.starts -= self.sizes
        self.terms, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        documents, words = corpus
        norm = 50 + 50 * lengths * documents // words
        doc = np.repeat(np.arange(len(lengths)), self.sizes)
        self.impacts = weights[self.terms] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
        self.sketch = np.zeros((WIDTH, len(lengths)), np.int64)
        np.maximum.at(self.sketch, (coordinates[self.terms], doc), self.impacts)

    def scores(self, chosen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents for the terms marked in ``wanted``."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - (ends - sizes), sizes)
        return np.add.reduceat(np.where(wanted[self.terms[at]], self.impacts[at], 0), ends - sizes)


def _best(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Scores, ids and text keys of the ``top`` best: highest score, then lowest id."""
    scores, ids, keys = found
    order = np.lexsort((keys, ids, -scores))[:top]
    return [scores[order], ids[order], keys[order]]


def _improve(best: list[np.ndarray], block: Block, terms: np.ndarray, coordinates: np.ndarray, wanted: np.ndarray, top: int):
    """``best`` with the block's documents taken in, those with the highest bounds first."""
    bounds = block.sketch[coordinates[terms]].sum(axis=0)
    least = best[0][-1] if len(best[0]) == top else 1
    left = np.flatnonzero(bounds >= least)
    left = left[np.argsort(-bounds[left], kind="stable")]
    wanted[terms] = True
    for i in range(0, len(left), STEP):
        chosen = left[i : i + STEP]
        # An equal score still counts: its document may have the lower id.
        if bounds[chosen[0]] < least:
            break
        scores = block.scores(chosen, wanted)
        good = scores >= least
        new = (scores[good], block.ids[chosen[good]], block.keys[chosen[good]])
        best = _best([np.concatenate(pair) for pair in zip(best, new, strict=True)], top)
        least = best[0][-1] if len(best[0]) == top else 1
    wanted[terms] = False
    return best


def _search(postings: DataFrame, items: Items, weights: np.ndarray, corpus: tuple[int, int], top: int) -> DataFrame:
    """Each task's best documents per item number."""
    shared = postings.sparkSession.sparkContext.broadcast((items.terms, items.coordinates, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, coordinates, weights = shared.value
        best = [[np.zeros(0, np.int64)] * 3 for _ in terms]
        wanted = np.zeros(len(weights), bool)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = Block(batch.slice(start, BLOCK), weights, coordinates, corpus)
                best = [_improve(b, block, t, coordinates, wanted, top) for b, t in zip(best, terms, strict=True)]
        for number, (scores, ids, keys) in enumerate(best):
            if len(ids):
                columns = [np.full(len(ids), number), ids, keys, scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "id", TEXT_KEY, "score"])

    return postings.filter("size(terms) > 0").mapInArrow(search, f"item long, id long, {TEXT_KEY} long, score long")


def _ranked(docs: DataFrame, items: Items, top: int) -> DataFrame:
    spark = docs.sparkSession
    postings = stored(_postings(docs, items.vocabulary), "search-postings")
    documents, words = postings.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(items.vocabulary), np.int64)
    # One row per term of this pass's items at most.
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    found = _search(postings, items, weights, (documents, words), top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id", TEXT_KEY)
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    item_type = "string" if isinstance(items.ids[0], str) else "long"
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {item_type}")
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", doc_id, "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns item_id, rank from 1, doc_id and score, for scores above 0.  Equal
    scores go by ``doc_id``, rows without one first, then by text.  Rows that
    repeat a document are ranked each; items that repeat id and text count once.
    Null texts have no terms.
    """
    found = [_ranked(docs, part, top) for part in _passes(items)]
    if not found:
        empty = items.select("item_id").crossJoin(docs.select("doc_id")).limit(0)
        return empty.select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a table root that match its benchmark items best."""
    return search(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
