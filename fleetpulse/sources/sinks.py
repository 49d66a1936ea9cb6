"""Writers: table appends and overwrites, CSV backups and reports.

Tables are Parquet folders under a root (see ``fleetpulse.sources.tables``).
An overwrite of a table that the same job reads first cuts the lineage with
``checkpoint()`` (written to the shared ``spark.checkpoint.dir``), so the
old files are no longer needed when Spark replaces them and a lost executor
recomputes from the checkpoint rather than from the files being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.rules import METRICS, nan_to_null
from fleetpulse.session import checkpoint_root
from fleetpulse.sources.tables import PARTITION_COLUMNS, SCHEMAS, table_path

# CSV options: RFC-style quoting (doubled quotes), values written exactly
# (no trimming), null as an empty field and the empty string as "".
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

BACKUP_COLUMNS = ("timestamp", *METRICS, "compressor_status")


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, root: str, name: str) -> int:
    """Append rows to a table; returns the number of rows written.

    Rows of a partitioned table are gathered by partition first, so that each
    partition gets few files; Spark splits the large ones over several tasks.
    """
    obs = Observation(f"append_{name}")
    d = _conform(df, name)
    parts = PARTITION_COLUMNS.get(name)
    if parts:
        d = d.hint("rebalance", *parts)
    writer = d.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(root, name))
    return int(obs.get.get("rows", 0))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used before a frame derived from a table is written back to it, or used
    twice after such a write, so both uses see the same rows.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def overwrite_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> int:
    """Replace a table's contents with ``df``, which may be derived from it."""
    d = materialize(spark, _conform(df, name))
    obs = Observation(f"overwrite_{name}")
    d = d.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = d.write.mode("overwrite")
    parts = PARTITION_COLUMNS.get(name)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(root, name))
    return int(obs.get.get("rows", 0))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> int:
    """Write a CSV folder and return the rows written.

    A sorted ``df`` gives part files in sorted order.  The count is observed
    during the write, without a second pass.
    """
    obs = Observation(f"csv_{abs(hash(path))}")
    d = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    d.write.mode(mode).options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)
    return int(obs.get.get("rows", 0))


def backup_readings_csv(raw: DataFrame, path: str) -> int:
    """Append raw readings without ids to a headed CSV, in id order.

    Every appended part file is new and carries the header, so each file
    loads on its own with the CSV import.  Returns the rows written.
    """
    obs = Observation("backup")
    cols = [F.col("timestamp")] + [nan_to_null(m).alias(m) for m in METRICS] + [F.col("compressor_status")]
    d = raw.orderBy("id").select(*cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_csv(d, path, header=True, mode="append")
    return int(obs.get.get("rows", 0))
