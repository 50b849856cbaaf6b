"""Jobs that write tables: snapshots, the current-catalog table, reports and the daily ingest.

Each writes below a fresh folder inside the cluster's shared folder (``spark.checkpoint.dir``)
and returns what it reads back, so the result shows what was actually committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_day
from shelfscope.jobs.current import current_rows, typed_rows
from shelfscope.jobs.ingest import extract_app_ids
from shelfscope.plans import ingest as I
from shelfscope.plans.catalog_history import CatalogHistory
from shelfscope.plans.current_catalog import catalog_changes, current_columns, latest_responses
from shelfscope.plans.legacy_repair import COMPLETED, complete_catalog, repair_shifted_rows
from shelfscope.plans.publish import ReportRefresh, publish_reports
from shelfscope.schema import FIELD_NAMES, TYPED_COLUMNS
from shelfscope.session import fresh_dir, store
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.snapshots import (
    encode_snapshot_rows,
    read_snapshot_day,
    read_snapshots,
    write_snapshot_once,
    write_snapshots,
)
from shelfscope.sources.tables import all_responses, daily_catalog, payloads, read_table

SNAPSHOT_COLUMNS = ("snapshot_date",) + FIELD_NAMES


def write_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write each fetch day's accepted products as a CSV snapshot and read all back."""
    folder = fresh_dir(spark, "snapshots")
    write_snapshots(encode_snapshot_rows(typed_rows(spark, root)), folder)
    return read_snapshots(spark, folder).select(*SNAPSHOT_COLUMNS)


def first_fetch_day(spark: SparkSession, root: str) -> dt.date:
    return payloads(spark, root).agg(F.min(utc_day(F.col("fetched_at")))).first()[0]


def write_snapshot_idempotent(spark: SparkSession, root: str,
                              day: dt.date | None = None) -> DataFrame:
    """Write one day's snapshot twice; the second run finds it committed and skips."""
    day = day or first_fetch_day(spark, root)
    folder = fresh_dir(spark, "snapshot-once")
    encoded = encode_snapshot_rows(typed_rows(spark, root))
    for _ in range(2):
        write_snapshot_once(spark, encoded, folder, day)
    return read_snapshot_day(spark, folder, day).select(*SNAPSHOT_COLUMNS)


def upsert_current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge the accepted responses into the keyed current-catalog table."""
    table = KeyedTable(spark, fresh_dir(spark, "current-catalog"), "app_id", ("fetched_at", "body"))
    merged = table.merge(typed_rows(spark, root).select(*TYPED_COLUMNS, "body"))
    return current_columns(merged)


def publish_all_reports(spark: SparkSession, root: str) -> DataFrame:
    return publish_reports(spark, daily_catalog(spark, root), fresh_dir(spark, "reports"))


def current_catalog_reports(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen reports over the current catalog, encoded as snapshot lines."""
    encoded = encode_snapshot_rows(current_rows(
        spark, root, *TYPED_COLUMNS[2:], "release_date_text"))
    return publish_reports(spark, encoded, fresh_dir(spark, "current-reports"))


def incremental_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Add the snapshot days one after the other and derive the report manifest."""
    refresh = ReportRefresh(spark, fresh_dir(spark, "report-partials"))
    catalog = daily_catalog(spark, root)
    days = catalog.select("snapshot_date").distinct().orderBy("snapshot_date").collect()
    for row in days:
        refresh.refresh(catalog, [row["snapshot_date"]])
    return refresh.manifest()


def ingest_daily_batch(spark: SparkSession, root: str, day: dt.date | None = None,
                       n: int = I.DEFAULT_BATCH, folder: str | None = None) -> DataFrame:
    """Ingest ``day``, by default the one after the newest legacy snapshot.

    Pass the ``folder`` of earlier runs to go on from their snapshots.
    """
    catalog = daily_catalog(spark, root)
    if day is None:
        day = catalog.agg(F.max("snapshot_date")).first()[0] + dt.timedelta(days=1)
    return I.ingest_daily_batch(spark, extract_app_ids(spark, root), catalog,
                                payloads(spark, root), folder or fresh_dir(spark, "ingest"), day, n)


def ingest_until_caught_up(spark: SparkSession, root: str, n: int = I.DEFAULT_BATCH) -> DataFrame:
    """Work through the whole id list in daily runs, from an empty snapshot folder."""
    listed = store(extract_app_ids(spark, root), "listed-ids")
    return I.ingest_until_caught_up(spark, listed, payloads(spark, root), fresh_dir(spark, "catch-up"),
                                    first_fetch_day(spark, root), n)


def repair_shifted_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The legacy catalog with shifted fields moved back, written as a table."""
    notices = typed_rows(spark, root).select("drm").distinct()
    raw = daily_catalog(spark, root)
    repaired = repair_shifted_rows(raw.select("snapshot_date", *[c for c in raw.columns if c in FIELD_NAMES]), notices)
    return store(repaired, "repaired-catalog")


def backfill_from_legacy_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog completed with products of old snapshots, written as a table."""
    current = current_rows(spark, root, *COMPLETED)
    return store(complete_catalog(current, repair_shifted_catalog(spark, root)), "completed-catalog")


def current_catalog_changes(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    """Keep a version of the current catalog for each day of first and later fetches, and compare them.

    Fetches of one time are of one day, so ties are settled before the day is merged.
    """
    latest = latest_responses(all_responses(spark, root), ("app_id", "day"), "day", "product_type", "product_name",
                              "price")
    daily = store(latest.repartition("day").sortWithinPartitions("day"), "daily-products")
    table = KeyedTable(spark, fresh_dir(spark, "catalog-versions"), "app_id", ("fetched_at",), buckets)
    days = [row["day"] for row in daily.select("day").distinct().orderBy("day").collect()]
    for day in days or [None]:
        table.merge(daily.filter(F.col("day") == F.lit(day)).drop("day"), day and day.isoformat(), read=False)
    return catalog_changes(table)


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the history from the first fetches, then merge the later ones into it."""
    history = CatalogHistory(spark, fresh_dir(spark, "catalog-history"))
    history.add(payloads(spark, root))
    return history.add(read_table(spark, root, "refetches"))
