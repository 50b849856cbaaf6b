"""Running aggregates over the response stream, upserted into keyed tables.

Each query runs in update mode: a micro-batch emits the new totals of the groups it
touched, and ``foreachBatch`` replaces those groups in a ``KeyedTable``. Replaying a batch
writes the same totals again, so restarts from the checkpoint never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.payloads import classify_payloads, flatten_accepted, outcome

# Responses may arrive up to three days late; keep windows open a day longer than that.
LATENESS = "4 days"


def accepted_rows(stream: DataFrame) -> DataFrame:
    return flatten_accepted(classify_payloads(stream))


def genre_counts(stream: DataFrame) -> DataFrame:
    """Running count of accepted responses per genre (each response counts a genre once)."""
    genres = accepted_rows(stream).select(F.explode(F.array_distinct("genres")).alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("responses"))


def hourly_outcomes(stream: DataFrame) -> DataFrame:
    """Responses per one-hour event-time window and outcome, with a bounded lateness."""
    rows = outcome(stream).withWatermark("fetched_at", LATENESS)
    counts = rows.groupBy(F.window("fetched_at", "1 hour"), "outcome").agg(
        F.count(F.lit(1)).alias("responses"))
    return counts.select(F.col("window.start").alias("window_start"), "outcome", "responses")


def latest_prices(stream: DataFrame) -> DataFrame:
    """Per app, the accepted response with the latest (fetched_at, body) and its price."""
    rows = accepted_rows(stream).select("app_id", "fetched_at", "body", "price")
    best = rows.groupBy("app_id").agg(F.max(F.struct("fetched_at", "body", "price")).alias("b"))
    return best.select("app_id", "b.fetched_at", "b.body", "b.price")


def start_upsert(result: DataFrame, table: KeyedTable, checkpoint: str, merge: bool = False,
                 available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Run ``result`` in update mode, replacing (or max-merging) its groups in ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if merge:
            table.merge(batch, read=False)
        else:
            table.replace(batch)

    writer = result.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_table(spark: SparkSession, table: KeyedTable, empty_schema: str) -> DataFrame:
    rows = table.read()
    return rows if rows is not None else spark.createDataFrame([], empty_schema)
