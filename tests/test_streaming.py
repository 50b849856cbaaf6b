"""The streaming ingest and running aggregates survive stops and restarts."""

import uuid

from pyspark.sql import functions as F

from shelfscope.plans.current_catalog import current_catalog
from shelfscope.session import shared_dir
from shelfscope.sources import payloads as P
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.streaming import aggregates as A
from shelfscope.streaming import ingest as S


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _landing(spark, data_dir, parts):
    """Split the stored responses into ``parts`` files in arrival order (a made-up feed)."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/payloads.parquet")
    folder = f"{shared_dir(spark)}/tests/landing-{uuid.uuid4().hex}"
    indexed = rows.withColumn("_i", F.monotonically_increasing_id())
    n = indexed.count()
    for k in range(parts):
        part = indexed.filter((F.col("_i") * parts / n).cast("int") == k).drop("_i")
        part.coalesce(1).write.parquet(f"{folder}/part={k}")
    return rows, folder


def test_ingest_restarts_without_loss_or_duplicates(spark, data_dir):
    rows, landing = _landing(spark, data_dir, 3)
    out = f"{shared_dir(spark)}/tests/stream-{uuid.uuid4().hex}"
    stream = S.payload_stream(spark, f"{landing}/*", rows.schema, max_files_per_trigger=1)
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        S.start_ingest(stream, f"{out}/out", f"{out}/ck").awaitTermination()
    assert _bag(S.read_typed(spark, f"{out}/out")) == _bag(P.typed_catalog(rows))
    assert S.read_quarantine(spark, f"{out}/out").count() == P.quarantine(rows).count()


def test_running_aggregates_after_restart(spark, data_dir):
    rows, landing = _landing(spark, data_dir, 3)
    base = f"{shared_dir(spark)}/tests/agg-{uuid.uuid4().hex}"
    stream = S.payload_stream(spark, f"{landing}/*", rows.schema, max_files_per_trigger=1)
    genres = KeyedTable(spark, f"{base}/genres", "genre")
    prices = KeyedTable(spark, f"{base}/prices", "app_id", ("fetched_at", "body"))
    for _ in range(2):
        A.start_upsert(A.genre_counts(stream), genres, f"{base}/ck-g").awaitTermination()
        A.start_upsert(A.latest_prices(stream), prices, f"{base}/ck-p", merge=True).awaitTermination()
    typed = P.typed_catalog(rows, extras=True)
    expected = typed.select(F.explode(F.array_distinct("genres")).alias("genre")).groupBy(
        "genre").agg(F.count(F.lit(1)).alias("responses"))
    assert _bag(genres.read()) == _bag(expected)
    latest = current_catalog(typed).select("app_id", "fetched_at", "price")
    assert _bag(prices.read().select("app_id", "fetched_at", "price")) == _bag(latest)
