"""Schemas and scans of the raw, processed and anomaly tables.

A table root is a folder holding ``<name>.parquet`` per table (a file or a
folder of part files).  Schemas are explicit: nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("device_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("flow_rate", T.DoubleType()),
        T.StructField("vibration", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("compressor_status", T.IntegerType()),
    ]
)

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("device_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("flow_rate", T.DoubleType()),
        T.StructField("vibration", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("compressor_status", T.IntegerType()),
        T.StructField("pressure_status", T.StringType()),
        T.StructField("flow_ok", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
    ]
)

ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
    ]
)

IMPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Readings as received, not yet numbered.
INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("device_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *RAW_SCHEMA.fields[3:],
    ]
)

SCHEMAS = {
    "sensor_logs": RAW_SCHEMA,
    "processed_logs": PROCESSED_SCHEMA,
    "anomalies": ANOMALY_SCHEMA,
    "import_lines": IMPORT_LINES_SCHEMA,
    "incoming_readings": INCOMING_SCHEMA,
}

# Tables the application owns and creates; the others are inputs only.
OWNED_TABLES = ("sensor_logs", "processed_logs", "anomalies")

# The processed table is partitioned by UTC date so time filters prune files.
PARTITION_COLUMNS = {"processed_logs": ("event_date",)}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan a table with its fixed schema, optionally projecting columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (text parsing) at least one task per core.

    A table stored in a few large row groups scans in a few tasks; when the
    scan has fewer partitions than the default parallelism, rows are spread
    round-robin first.  A large table already has more splits than cores,
    and then this is a no-op: nothing is shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_table_or_empty(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan a table; a missing or unreadable table reads as a typed empty frame."""
    try:
        df = read_table(spark, root, name)
    except AnalysisException:
        df = empty_table(spark, name)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        read_table(spark, root, name).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, root: str) -> dict[str, bool]:
    """Create the raw, processed and anomaly tables when they do not exist.

    Returns which tables were created.  Existing tables are left untouched,
    so the call is idempotent.
    """
    created = {}
    for name in OWNED_TABLES:
        if table_exists(spark, root, name):
            created[name] = False
            continue
        writer = empty_table(spark, name).write.mode("errorifexists")
        parts = PARTITION_COLUMNS.get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(table_path(root, name))
        created[name] = True
    return created
