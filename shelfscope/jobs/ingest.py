"""Jobs that plan the daily ingest from the id list and the legacy catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import ingest as I
from shelfscope.sources import app_list, snapshot_files as S
from shelfscope.sources.tables import app_list_pages, daily_catalog, snapshot_files


def extract_app_ids(spark: SparkSession, root: str) -> DataFrame:
    return app_list.extract_app_ids(app_list_pages(spark, root))


def latest_snapshot_date(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_snapshot_date(snapshot_files(spark, root))


def resume_cursor(spark: SparkSession, root: str) -> DataFrame:
    return I.resume_cursor(daily_catalog(spark, root))


def pending_app_ids(spark: SparkSession, root: str) -> DataFrame:
    return I.pending_app_ids(extract_app_ids(spark, root), daily_catalog(spark, root))


def next_fetch_batch(spark: SparkSession, root: str, n: int = I.DEFAULT_BATCH) -> DataFrame:
    return I.next_fetch_batch(extract_app_ids(spark, root), daily_catalog(spark, root), n)


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_progress(extract_app_ids(spark, root), daily_catalog(spark, root))


def batch_positions(spark: SparkSession, root: str, n: int = I.DEFAULT_BATCH) -> DataFrame:
    return I.batch_positions(next_fetch_batch(spark, root, n))
