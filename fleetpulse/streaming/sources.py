"""File-stream sources over the tables of a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.tables import SCHEMAS, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder (one metadata call)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isFile())
    except Exception:
        files = spark.read.schema(SCHEMAS["sensor_logs"]).parquet(path).inputFiles()
        return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = 1,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of new files, at most ``max_files_per_trigger`` per batch.

    With ``max_bytes_per_trigger`` the size of the files counts, not their number, so
    that a backlog of many small files takes few batches.

    A table stored as a folder of part files is streamed as is; a table
    stored as one file is streamed from its folder with a name filter.
    """
    path = table_path(root, name)
    # By default a file over a week older than the newest one seen is left out for good.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)
