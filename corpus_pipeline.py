"""Prepares a text corpus for training: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the documents that the stages before it kept and
the table root, and returns the documents that it keeps; the last one returns the
packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.common import corpus_table, stored
from fleetpulse.llm.decontaminate import drop_contaminated
from fleetpulse.llm.linededup import drop_repeated_lines
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.quality import drop_poor_quality
from fleetpulse.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_poor_quality(docs, corpus_table(spark, root, "labels"), corpus_table(spark, root, "documents"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, corpus_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a table root, each stored before the next."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
