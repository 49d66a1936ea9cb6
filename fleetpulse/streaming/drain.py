"""Run a streaming job over a table until it has consumed everything, then read its result.

Each function streams one table of ``root`` with ``availableNow`` (the
whole backlog, in bounded batches, then stop), writes to a fresh folder
below the shared checkpoint root and returns the sink's final contents.
They are the batch-comparable form of the services in
``fleetpulse.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import ensure_utc, scratch_path
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import jobs
from fleetpulse.streaming.series import read_batches
from fleetpulse.streaming.sources import stream_table
from fleetpulse.streaming.upserts import read_upserts

DRAIN = {"availableNow": True}
#: Bytes of files per batch. Every batch has a fixed cost, so their number follows the data, not its files.
BATCH_BYTES = 512 << 20


def _run(spark: SparkSession, root: str, table: str, name: str, start):
    ensure_utc(spark)
    base = scratch_path(spark, name)
    sink, checkpoint = f"{base}/out", f"{base}/checkpoint"
    query = start(stream_table(spark, root, table, max_bytes_per_trigger=BATCH_BYTES), sink, checkpoint, DRAIN)
    query.awaitTermination()
    return sink


def _spread_over_cores(spark: SparkSession, start):
    cores = spark.sparkContext.defaultParallelism
    return lambda stream, sink, checkpoint, trigger: start(stream, sink, checkpoint, trigger, spread_to=cores)


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "sensor_logs", "stream_enrich", _spread_over_cores(spark, jobs.start_enrich))
    from fleetpulse.operators.enrich import PROCESSED_COLUMNS

    return spark.read.parquet(sink).select(*PROCESSED_COLUMNS)


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "sensor_logs", "stream_alerts", _spread_over_cores(spark, jobs.start_alerts))
    return spark.read.parquet(sink)


def stream_rollups(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "processed_logs", "stream_rollups", jobs.start_rollups)
    return read_upserts(spark, sink, ["device_id", "hour_block"])


def stream_live_status(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "processed_logs", "stream_live_status", jobs.start_live_status)
    return read_upserts(spark, sink, ["device_id"])


def stream_anomalies(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "processed_logs", "stream_anomalies", jobs.start_anomalies)
    return jobs.repair_anomalies(read_batches(spark, sink), read_table(spark, root, "processed_logs"))


def stream_transitions(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "processed_logs", "stream_transitions", jobs.start_transitions)
    return jobs.repair_transitions(read_batches(spark, sink), read_table(spark, root, "processed_logs"))


def stream_hysteresis(spark: SparkSession, root: str) -> DataFrame:
    sink = _run(spark, root, "sensor_logs", "stream_hysteresis", jobs.start_hysteresis)
    return jobs.repair_hysteresis(read_batches(spark, sink), read_table(spark, root, "sensor_logs"))
