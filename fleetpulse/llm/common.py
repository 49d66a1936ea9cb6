"""What the corpus operators share: table access, stored steps, joins by document."""

from __future__ import annotations

from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: Tells apart rows that share a doc_id: repeated rows fall together, other texts do not.
TEXT_KEY = "_text_key"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flattened(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """One frame from rows of single values and equally long arrays."""
    lengths = [max((len(v) for v in row if isinstance(v, (np.ndarray, list))), default=1) for row in rows]
    columns = {}
    for name, values in zip(names, zip(*rows, strict=True), strict=False):
        if isinstance(values[0], (np.ndarray, list)):
            columns[name] = np.concatenate(values) if isinstance(values[0], np.ndarray) else list(chain.from_iterable(values))
        else:
            columns[name] = pd.Series(values).repeat(lengths).to_numpy()
    return pd.DataFrame(columns, columns=names)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, the text key and the named columns, whatever else the table has."""
    return docs.select("doc_id", F.xxhash64("text").alias(TEXT_KEY), *columns)



def join_on(left: DataFrame, right: DataFrame, names, how: str = "left") -> DataFrame:
    """Equi-join in which null keys match, keeping the left side's key columns."""
    right = right.withColumnsRenamed({n: f"_right_{n}" for n in names})
    on = reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[f"_right_{n}"]) for n in names])
    return left.join(right, on, how).drop(*[f"_right_{n}" for n in names])
