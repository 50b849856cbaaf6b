"""Reading the project's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = ("app_list_pages", "payloads", "daily_catalog", "snapshot_files")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    """Product-detail responses: app_id, fetched_at, http_status, body.

    Parsing the bodies is most of the work on them. Where files hold too few row groups to
    keep a cluster busy, set ``shelfscope.payloads.partitions`` to deal the responses out anew.
    """
    rows = read_table(spark, root, "payloads")
    partitions = spark.conf.get("shelfscope.payloads.partitions", None)
    return rows.repartition(int(partitions)) if partitions else rows


def all_responses(spark: SparkSession, root: str) -> DataFrame:
    """First and later fetches of all products, as in :func:`payloads`."""
    columns = ("app_id", "fetched_at", "http_status", "body")
    return payloads(spark, root).select(*columns).unionByName(
        read_table(spark, root, "refetches").select(*columns))


def daily_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The legacy catalog: every line of every daily CSV snapshot, with its snapshot_date."""
    return read_table(spark, root, "daily_catalog")


def app_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded pages of the store's id list: page_id, fetched_at, body."""
    return read_table(spark, root, "app_list_pages")


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the snapshot folder: path, modified_at, length."""
    return read_table(spark, root, "snapshot_files")
