"""Report tables that a stream keeps updating.

Each batch writes its changed rows to a folder of its own, and readers keep the
newest version of each key.  Compaction then leaves one row per key, so that
reading a report doesn't slow down with every batch ever written::

    <sink>/current          names the area in use, a or b
    <sink>/a/batch_id=-1    the snapshot of the last compaction
    <sink>/a/batch_id=17    rows changed since, by batch
    <sink>/b                empty between compactions

A compaction writes the snapshot to the free area, makes that area the current one
in one step, and empties the other.  If it is cut short, the report stays as it
was, and the next compaction starts afresh.  A batch that the stream repeats
afterwards writes the same rows again, over those of the snapshot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AREAS = ("a", "b")
SNAPSHOT = -1
#: Batches between two compactions of a running stream.
COMPACT_EVERY = 100


def _current(spark: SparkSession, sink: str) -> str:
    try:
        return spark.read.text(f"{sink}/current").first()[0]
    except AnalysisException:
        return AREAS[0]


def _make_current(spark: SparkSession, sink: str, area: str) -> None:
    """Name the area in a new file and put it in the place of the old one at once."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, fresh = hadoop.Path(f"{sink}/current"), hadoop.Path(f"{sink}/_current-{uuid.uuid4().hex}")
    conf = spark._jsc.hadoopConfiguration()
    out = target.getFileSystem(conf).create(fresh)
    out.write(bytearray(area.encode()))
    out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(fresh, target, replace)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _rows(spark: SparkSession, sink: str, area: str, before: int | None) -> DataFrame:
    rows = spark.read.parquet(f"{sink}/{area}")
    return rows if before is None else rows.where(F.col("batch_id") < before)


def read_upserts(spark: SparkSession, sink: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The report's rows as they are now, or as they were before a batch that has just begun."""
    sink = sink.rstrip("/")
    return _newest(_rows(spark, sink, _current(spark, sink), before), keys)


def compact_upserts(spark: SparkSession, sink: str, keys: Sequence[str], before: int | None = None) -> bool:
    """Reduce the stored report to one row per key; False if it was so already.

    Call it while no stream writes to the report; a running stream compacts its
    report by itself, between batches.
    """
    sink = sink.rstrip("/")
    area = _current(spark, sink)
    free = AREAS[1 - AREAS.index(area)]
    rows = _rows(spark, sink, area, before)
    if rows.where(F.col("batch_id") != SNAPSHOT).isEmpty():
        return False
    snapshot = _newest(rows, keys)
    options = {"partitionOverwriteMode": "static"}
    marked = snapshot.withColumn("batch_id", F.lit(SNAPSHOT))
    marked.write.mode("overwrite").options(**options).partitionBy("batch_id").parquet(f"{sink}/{free}")
    _make_current(spark, sink, free)
    spark.createDataFrame([], snapshot.schema).write.mode("overwrite").options(**options).parquet(f"{sink}/{area}")
    return True


def upsert(sink: str, keys: Sequence[str], compact_every: int | None = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for a report with these keys.

    A batch that is repeated after a failure overwrites its own folder.  A compaction
    comes before a batch is written and leaves out rows of an earlier try at it.
    """
    sink = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if compact_every and batch_id and batch_id % compact_every == 0:
            compact_upserts(spark, sink, keys, before=batch_id)
        batch.write.mode("overwrite").parquet(f"{sink}/{_current(spark, sink)}/batch_id={batch_id}")

    return write
