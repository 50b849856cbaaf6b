"""Streaming jobs over the stored responses, run until all present rows are processed.

Each job reads the ``payloads`` table as a file stream, keeps its progress in a checkpoint
and writes to a table below the shared folder; the result returned is that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schema import TYPED_COLUMNS, TYPED_SCHEMA
from shelfscope.session import fresh_dir
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.tables import read_table
from shelfscope.streaming import aggregates as A
from shelfscope.streaming import ingest as S


def _stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "payloads").schema
    # A glob lets the file source watch the table's single file like a landing folder.
    return S.payload_stream(spark, f"{root.rstrip('/')}/payload[s].parquet", schema)


def ingest_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_dir(spark, "stream-ingest")
    S.start_ingest(_stream(spark, root), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    typed = S.read_typed(spark, f"{folder}/out")
    return typed if typed is not None else spark.createDataFrame([], TYPED_SCHEMA).select(*TYPED_COLUMNS)


def _run(spark, root, result, key, name, merge=False, order=()):
    folder = fresh_dir(spark, name)
    table = KeyedTable(spark, f"{folder}/table", key, order)
    A.start_upsert(result(_stream(spark, root)), table, f"{folder}/checkpoint",
                   merge=merge).awaitTermination()
    return table


def streaming_genre_counts(spark: SparkSession, root: str) -> DataFrame:
    table = _run(spark, root, A.genre_counts, "genre", "stream-genres")
    return A.read_table(spark, table, "genre string, responses bigint")


def streaming_hourly_outcomes(spark: SparkSession, root: str) -> DataFrame:
    table = _run(spark, root, A.hourly_outcomes, ("window_start", "outcome"), "stream-hourly")
    return A.read_table(spark, table, "window_start timestamp, outcome string, responses bigint")


def streaming_latest_price(spark: SparkSession, root: str) -> DataFrame:
    table = _run(spark, root, A.latest_prices, "app_id", "stream-prices", merge=True,
                 order=("fetched_at", "body"))
    rows = A.read_table(spark, table, "app_id bigint, fetched_at timestamp, body string, price string")
    return rows.select("app_id", "fetched_at", "price")
