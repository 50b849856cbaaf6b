"""Planning the daily ingest: cursor, pending ids, the day's batch and progress.

The ingest resumes from a cursor - the greatest id already in the catalog - and fetches the
n smallest listed ids above it each day. Only the batch (bounded by n) is ever ordered as a
whole; everything else is a filter or a partial aggregate over the full id list.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.session import discard, store

log = logging.getLogger(__name__)

# Ids fetched per day.
DEFAULT_BATCH = 12000


def resume_cursor(catalog: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL app_id ingested so far, 0 when there is none."""
    return catalog.agg(F.coalesce(F.max("app_id"), F.lit(0)).cast("bigint").alias("cursor"))


def cursor_value(catalog: DataFrame) -> Column:
    """The cursor as a scalar subquery, for use inside another query's expressions."""
    return resume_cursor(catalog).scalar()


def pending_app_ids(listed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed id occurrences strictly above the cursor; duplicates kept."""
    return listed.select("app_id").filter(F.col("app_id") > cursor_value(catalog))


def next_fetch_batch(listed: DataFrame, catalog: DataFrame, n: int = DEFAULT_BATCH) -> DataFrame:
    """(app_id, batch_index): the n smallest pending ids in ascending order.

    ``orderBy().limit(n)`` plans as a top-k: each partition keeps its n smallest ids, so
    only n rows per partition travel; the final numbering runs over at most n rows.
    """
    batch = pending_app_ids(listed, catalog).orderBy("app_id").limit(n)
    index = F.row_number().over(Window.orderBy("app_id")) - F.lit(1)
    return batch.select("app_id", index.cast("int").alias("batch_index"))


def ingest_progress(listed: DataFrame, catalog: DataFrame) -> DataFrame:
    """(progress, listed, pending): percentage of listed ids at or below the cursor.

    ``(1 - pending / listed) * 100`` rounded half up to 2 decimals, computed in integers so
    the rounding is exact; NULL when nothing is listed.
    """
    counts = listed.agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("app_id") > cursor_value(catalog)).alias("pending"),
    )
    done = F.col("listed") - F.col("pending")
    hundredths = F.floor((done * F.lit(20000) + F.col("listed")) / (F.lit(2) * F.col("listed")))
    progress = F.when(F.col("listed") > 0, hundredths.cast("double") / F.lit(100.0))
    return counts.select(progress.alias("progress"), "listed", "pending")


def batch_positions(batch: DataFrame) -> DataFrame:
    """(app_id, batch_index, position): first index of the same id * 100 / batch size."""
    first = F.min("batch_index").over(Window.partitionBy("app_id"))
    size = F.count(F.lit(1)).over(Window.partitionBy())
    return batch.select(
        "app_id", "batch_index", (first.cast("double") * F.lit(100.0) / size).alias("position"))


# ---------------------------------------------------------------------------------------
# One day's resumable ingest.


def batch_outcomes(batch: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each batch entry joined to its latest response, classified and flattened.

    Only responses of batch ids are read: the batch (at most n ids) is broadcast into a
    semi-join over the responses, so the heavy parsing runs on those responses alone. What
    they say is joined to the batch by a merge, as a broadcast would pass it through the driver.
    """
    from shelfscope.plans.current_catalog import latest_per_key
    from shelfscope.sources.payloads import classify_payloads, typed_fields

    ids = batch.select("app_id").distinct()
    mine = payloads.select("app_id", "fetched_at", "http_status", "body").join(
        F.broadcast(ids), "app_id", "left_semi")
    latest = latest_per_key(mine, "app_id", ("fetched_at", "body"))
    classified = classify_payloads(latest).select(
        "app_id", "fetched_at", "body", "reason", *typed_fields(F.col("data")))
    joined = batch.join(classified.withColumn("_found", F.lit(True)).hint("merge"), "app_id", "left")
    reason = F.when(F.col("_found").isNull(), F.lit("no_payload")).otherwise(F.col("reason"))
    return joined.withColumn("reason", reason).withColumn("accepted", reason.isNull())


def last_id(spark: SparkSession, catalog: DataFrame, snapshots: str) -> int:
    """Where the next run goes on: the greatest id that earlier runs have dealt with.

    Committed days keep it in their records, so no snapshot is read. Only as long as no run has
    recorded a cursor, the ids of ``catalog`` count too.
    """
    from shelfscope.sources.snapshots import commits

    records = list(commits(spark, snapshots).values())
    found = [r.get("cursor") or r["greatest_id"] or 0 for r in records]
    if not any("cursor" in r for r in records):
        found.append(resume_cursor(catalog).first()[0])
    return max(found)


def ingest_daily_batch(spark: SparkSession, listed: DataFrame, catalog: DataFrame,
                       payloads: DataFrame, folder: str, day: dt.date,
                       n: int = DEFAULT_BATCH) -> DataFrame:
    """Run the ingest of ``day`` into ``folder``; returns (app_id, batch_index, accepted, reason).

    Layout under ``folder``: ``snapshots/`` (CSV snapshot per day), ``quarantine/`` and
    ``outcomes/`` (parquet, one ``day=`` partition each). Quarantine and outcomes are
    written first and the snapshot last: its committed write is what marks the day done.
    A day already done is not run again; its recorded outcomes are returned. The next day
    goes on after the greatest id in ``catalog`` and in the snapshots under ``folder``, which
    the snapshots' commit records hold.
    """
    from shelfscope.sources.snapshots import (
        day_committed, encode_snapshot_rows, write_snapshot_once)

    root = folder.rstrip("/")
    snapshots, part = f"{root}/snapshots", f"day={day.isoformat()}"
    outcomes_dir, quarantine_dir = f"{root}/outcomes/{part}", f"{root}/quarantine/{part}"
    if not day_committed(spark, snapshots, day):
        cursor = last_id(spark, catalog, snapshots)
        done = spark.range(cursor, cursor + 1).withColumnRenamed("id", "app_id")
        batch = next_fetch_batch(listed, done, n)
        result = store(batch_outcomes(batch, payloads), "day-outcomes")
        try:
            result.filter(~F.col("accepted")).select(
                "app_id", "batch_index", "fetched_at", "reason").write.mode("overwrite").parquet(
                quarantine_dir)
            result.select("app_id", "batch_index", "accepted", "reason").write.mode(
                "overwrite").parquet(outcomes_dir)
            accepted = result.filter(F.col("accepted"))
            encoded = encode_snapshot_rows(accepted).withColumn("snapshot_date", F.lit(day))
            write_snapshot_once(spark, encoded, snapshots, day, cursor)
        finally:
            discard(result)
    outcomes = spark.read.parquet(outcomes_dir)
    if outcomes.filter(F.col("accepted")).limit(1).count() == 0:
        log.warning("ingest of %s accepted no entry; the cursor does not move", day)
    return outcomes.select("app_id", "batch_index", "accepted", "reason")


def next_part(listed: DataFrame, payloads: DataFrame, cursor: int, pending: int,
              n: int) -> tuple[DataFrame, DataFrame, int]:
    """Ids and responses for the next runs, stored apart, and how many pending ids lie beyond them.

    With r runs ahead, a part serves about the square root of r. So neither the whole tables nor a
    large part of them are read in every run. With few runs ahead the tables stay as they are.
    """
    runs = pending // n
    if runs > 4:
        ahead = F.col("app_id") > cursor
        share = (math.isqrt(runs) + 1) * n / pending
        last = listed.filter(ahead).agg(F.percentile_approx("app_id", share)).first()[0]
        here = ahead & (F.col("app_id") <= last)
        near = store(listed.filter(here), "part-ids")
        held = near.count()
        if n <= held < pending:
            return near, store(payloads.filter(here), "part-responses"), pending - held
        discard(near)
    return listed, payloads, 0


def ingest_until_caught_up(spark: SparkSession, listed: DataFrame, payloads: DataFrame, folder: str,
                           first_day: dt.date, n: int = DEFAULT_BATCH) -> DataFrame:
    """Ingest day after day until no id is pending or a day accepts nothing.

    Each run takes its cursor from the snapshots of the runs before it. It reads a part of the ids
    and responses that holds its whole batch. Returns one row per run: (run, cursor, pending,
    batch_size, accepted, rejected).
    """
    runs, nothing = [], listed.select("app_id").limit(0)
    near, found, beyond = listed, payloads, 0
    while True:
        cursor = last_id(spark, nothing, f"{folder}/snapshots")
        pending = near.filter(F.col("app_id") > cursor).count() + beyond
        if not pending:
            break
        if not runs or beyond and pending - beyond < n:
            if near is not listed:
                discard(near, found)
            near, found, beyond = next_part(listed, payloads, cursor, pending, n)
        day = first_day + dt.timedelta(days=len(runs))
        size, accepted = ingest_daily_batch(spark, near, nothing, found, folder, day, n).agg(
            F.count(F.lit(1)), F.count_if("accepted")).first()
        runs.append((len(runs) + 1, cursor, pending, size, accepted, size - accepted))
        if not accepted:
            break
    if near is not listed:
        discard(near, found)
    return spark.createDataFrame(runs, "run int, cursor bigint, pending bigint, batch_size bigint, "
                                       "accepted bigint, rejected bigint")
