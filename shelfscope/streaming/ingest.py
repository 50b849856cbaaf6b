"""Streaming ingest: validate and flatten responses as they arrive.

Every micro-batch is written to ``<out>/typed/batch_id=<id>`` and
``<out>/quarantine/batch_id=<id>`` with ``overwrite``. A batch that is replayed after a
failure has the same id and the same rows, so it replaces its own output: together with
the checkpoint this makes the sink exactly-once without a transactional table format.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.schema import TYPED_COLUMNS
from shelfscope.sources import fs
from shelfscope.sources.payloads import classify_payloads, flatten_accepted


def payload_stream(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses arriving as parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_payloads(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            flatten_accepted(classified).select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
                f"{out}/typed/batch_id={batch_id}")
            classified.filter(F.col("reason").isNotNull()).select(
                "app_id", "fetched_at", "http_status", "reason").write.mode("overwrite").parquet(
                f"{out}/quarantine/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return write


def start_ingest(stream: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest; ``available_now`` processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(_write_batch(out.rstrip("/"))).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_typed(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out.rstrip('/')}/typed"
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out.rstrip('/')}/quarantine"
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch_id")
