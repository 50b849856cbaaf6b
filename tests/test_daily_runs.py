"""Daily ingest runs, the tables they write, and the genre tagger, on small made-up products."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfscope.plans import ingest as I
from shelfscope.plans.current_catalog import language_support_by_type, supported_language_counts
from shelfscope.plans.models import genre_tagger, held_out
from shelfscope.session import fresh_dir
from shelfscope.sources import payloads as P
from shelfscope.sources.snapshots import encode_snapshot_rows, write_snapshot_once, write_snapshots
from shelfscope.sources.tables import payloads

DAY = dt.date(2024, 6, 1)


def _responses(spark, ids):
    rows = [(i, 200, json.dumps({str(i): {"success": True, "data": {
        "type": "game", "name": f"product {i}", "publishers": []}}})) for i in ids]
    return spark.createDataFrame(rows, "app_id bigint, http_status int, body string").withColumn(
        "fetched_at", F.lit("2024-05-01 10:00:00").cast("timestamp"))


def _ids(df, columns="app_id"):
    return [r[0] for r in df.orderBy("batch_index").select(columns).collect()]


def test_next_day_goes_on_from_own_snapshots(spark):
    listed = spark.createDataFrame([(i,) for i in (5, 10, 20, 30, 40)], "app_id bigint")
    catalog = spark.createDataFrame([(5,)], "app_id bigint")
    found, folder = _responses(spark, [10, 20, 30]), fresh_dir(spark, "ingest")
    run = lambda day: I.ingest_daily_batch(spark, listed, catalog, found, folder, day, 2)
    assert _ids(run(DAY)) == [10, 20]
    assert _ids(run(DAY)) == [10, 20]
    following = run(DAY + dt.timedelta(days=1))
    assert _ids(following) == [30, 40]
    assert _ids(following, "reason") == [None, "no_payload"]


def test_runs_until_caught_up(spark):
    listed = spark.createDataFrame([(i,) for i in (10, 20, 20, 30, 40)], "app_id bigint")
    runs = I.ingest_until_caught_up(spark, listed, _responses(spark, [10, 20, 30]),
                                    fresh_dir(spark, "catch-up"), DAY, 3)
    # The last run finds no response for 40, so the cursor stays.
    assert sorted(map(tuple, runs.collect())) == [(1, 0, 5, 3, 3, 0), (2, 20, 2, 2, 1, 1), (3, 30, 1, 1, 0, 1)]
    assert I.ingest_until_caught_up(spark, listed.limit(0), _responses(spark, [10]),
                                    fresh_dir(spark, "catch-up"), DAY, 3).count() == 0


def test_many_runs_read_parts_of_the_tables(spark, monkeypatch):
    ids = [i for i in range(1, 37) for _ in range(1 + (i % 9 == 0))]  # every ninth is listed twice
    listed, found = spark.createDataFrame([(i,) for i in ids], "app_id bigint"), _responses(
        spark, [i for i in range(1, 40) if i % 5])
    read, outcomes = [], I.batch_outcomes
    monkeypatch.setattr(I, "batch_outcomes", lambda batch, payloads: (
        read.append(payloads.count()), outcomes(batch, payloads))[1])
    got = sorted(map(tuple, I.ingest_until_caught_up(spark, listed, found, fresh_dir(spark, "catch-up"), DAY, 3).collect()))
    expected, cursor = [], 0
    while pending := [i for i in ids if i > cursor]:
        accepted = [i for i in pending[:3] if i % 5]
        expected.append((len(expected) + 1, cursor, len(pending), len(pending[:3]), len(accepted),
                         len(pending[:3]) - len(accepted)))
        if not accepted:
            break
        cursor = max(accepted)
    assert got == expected and len(got) > 9
    assert max(read[:6]) < found.count() / 2


def test_responses_of_a_batch_do_not_pass_through_the_driver(spark):
    batch = spark.createDataFrame([(10, 0), (20, 1)], "app_id bigint, batch_index int")
    found = I.batch_outcomes(batch, _responses(spark, [10]))
    assert [r.accepted for r in found.orderBy("batch_index").collect()] == [True, False]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftOuter, BuildRight" not in plan


def test_typed_table_and_quarantine_hold_every_response(spark, data_dir):
    rows = payloads(spark, f"{data_dir}/odd")
    typed, rejected = P.write_validated(rows, fresh_dir(spark, "typed"))
    assert typed.count() + rejected.count() == rows.count()
    assert typed.exceptAll(P.typed_catalog(rows)).count() == 0
    assert rejected.exceptAll(P.quarantine(rows)).count() == 0
    empty, none = P.write_validated(rows.limit(0), fresh_dir(spark, "typed"))
    assert empty.count() == none.count() == 0


def test_day_of_a_whole_write_is_not_written_again(spark):
    encoded = encode_snapshot_rows(P.typed_catalog(_responses(spark, [1, 2]), extras=True))
    folder = fresh_dir(spark, "snapshots")
    write_snapshots(encoded, folder)
    assert write_snapshot_once(spark, encoded, folder, dt.date(2024, 5, 1)) is False
    assert write_snapshot_once(spark, encoded, folder, dt.date(2024, 5, 2)) is True


def test_genre_tagger_learns_every_genre(spark):
    words = ["dragon sword quest", "puzzle blocks colour", "racing car track", "farm crops harvest"]
    kind = F.col("app_id") % len(words)
    current = spark.range(240).withColumnRenamed("id", "app_id").select(
        "app_id", F.get(F.array(*map(F.lit, words)), kind).alias("product_name"),
        F.lit(None).cast("string").alias("short_description"), F.lit("").alias("detailed_description"),
        F.array(F.concat(F.lit("genre "), kind.cast("string"))).alias("genres"))
    found = genre_tagger(current)
    assert found.count() == current.filter(held_out()).count() > 0
    assert found.filter(F.col("predicted_genres") != F.col("genres")).count() == 0


def test_languages_by_type_add_up(spark):
    rows = [(1, "game", "English<strong>*</strong>, French, English"), (2, "dlc", "English"),
            (3, "game", "English*<br>languages with full audio support"), (4, None, None)]
    current = spark.createDataFrame(rows, "app_id bigint, product_type string, supported_languages string")
    got = {tuple(r) for r in language_support_by_type(current).collect()}
    assert ("game", "French", 1) in got and ("dlc", "English", 1) in got
    total = sum(n for _, language, n in got if language == "English")
    assert total == supported_language_counts(current).filter("language = 'English'").first()["products"]
