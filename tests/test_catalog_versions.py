"""Keyed tables in buckets, catalog versions and committed snapshot days. All products are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import ingest as I
from shelfscope.plans.current_catalog import (
    _latest_by_hash, catalog_changes, current_products, latest_per_key, price_change_history)
from shelfscope.session import fresh_dir
from shelfscope.sources import fs, keyed_table
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.payloads import typed_catalog
from shelfscope.sources.snapshots import (
    commits, encode_snapshot_rows, read_snapshots, write_snapshot_once, write_snapshots)

SCHEMA = "app_id bigint, fetched_at timestamp, http_status int, body string"


def response(app_id, at, name="a", price=None):
    data = {"type": "game", "name": name, "publishers": [], "price_overview": {"final_formatted": price}}
    return (app_id, dt.datetime(2024, 5, 1) + dt.timedelta(hours=at), 200, json.dumps({str(app_id): {"data": data}}))


def test_merge_leaves_untouched_buckets_alone(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "k", ("at",), buckets=8)
    rows = lambda *r: spark.createDataFrame(r, "k int, at int, v string")
    assert table.read() is None
    table.merge(rows(*[(i, 1, "old") for i in range(50)]))
    first = table.manifest(1)["buckets"]
    table.merge(rows((7, 2, "new"), (8, 0, "late"), (7, 2, "new")))
    second = table.manifest(2)["buckets"]
    assert len(first) == 8 and 1 <= sum(first[b] != second[b] for b in first) <= 2
    now = {r.k: r.v for r in table.read().collect()}
    assert now == {i: "new" if i == 7 else "old" for i in range(50)}
    assert {r.v for r in table.read(1).collect()} == {"old"}
    table.merge(rows())  # nothing new still makes a version
    assert table.versions() == [1, 2, 3] and table.manifest(3)["buckets"] == second
    table.replace(rows((8, 5, "other"), (99, 5, "other")))
    assert {r.k for r in table.read().filter("v = 'other'").collect()} == {8, 99} and table.read().count() == 51


def test_merge_writes_only_its_batch(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_PARTS", 3)
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "app_id", ("at",), buckets=2)
    batch = lambda at, *ids: spark.createDataFrame(
        [(i, "game", f"{at}", None, at) for i in ids],
        "app_id int, product_type string, product_name string, price string, at int")
    written = lambda v: spark.read.parquet(f"{table.root}/rows/_version={v}").count()
    table.merge(batch(1, *range(40)), "2024-05-01")
    table.merge(batch(5, *range(10)), "2024-05-02")
    table.merge(batch(3, *range(20)), "2024-05-03")  # late for the first ten
    assert [written(v) for v in (1, 2, 3)] == [40, 10, 20]
    assert table.merge(batch(6, 0, 99), "2024-05-04", read=False) is None
    assert written(4) == 41 and all(parts == [4] for parts in table.manifest(4)["buckets"].values())
    names = lambda v: {r.app_id: int(r.product_name) for r in table.read(v).collect()}
    third = {i: 5 if i < 10 else 3 if i < 20 else 1 for i in range(40)}
    assert names(3) == third and names(4) == third | {0: 6, 99: 6}
    found = [(r.version_date.day, r.app_id, r.old_name, r.new_name) for r in catalog_changes(table).collect()]
    assert sorted(found) == [*[(2, i, "1", "5") for i in range(10)], *[(3, i, "1", "3") for i in range(10, 20)],
                             (4, 0, "5", "6")]


def test_records_that_name_one_version_for_a_bucket(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "k", ("at",), buckets=1)
    table.merge(spark.createDataFrame([(1, 1)], "k int, at int"))
    fs.write_record(spark, f"{table.root}/versions/1.json", table.manifest(1) | {"buckets": {"0": 1}})
    assert table.merge(spark.createDataFrame([(1, 2), (2, 1)], "k int, at int")).count() == 2


def test_version_without_a_whole_record_is_not_there(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "k", ("at",), buckets=2)
    table.merge(spark.createDataFrame([(1, 1)], "k int, at int"))
    path, files = fs._path(spark, f"{table.root}/versions/2.json")
    out = files.create(path, True)
    out.write(b'{"buckets": {')  # a write that was cut short
    out.close()
    assert table.versions() == [1] and table.read().count() == 1
    table.merge(spark.createDataFrame([(2, 1)], "k int, at int"))
    assert table.versions() == [1, 3] and table.read().count() == 2


def test_changes_between_versions(spark):
    table = KeyedTable(spark, fresh_dir(spark, "keyed"), "app_id", ("at",), buckets=4)
    versions = [[(1, "game", "a", "1"), (2, "game", "b", None), (3, "dlc", "c", "3")],
                [(1, "game", "a", "1"), (2, "game", "b", "2")],
                [(2, "game", "b", None), (3, "dlc", "C", "3"), (4, "game", "d", "4")]]
    for at, rows in enumerate(versions):
        table.merge(spark.createDataFrame(
            [(*r, at) for r in rows], "app_id int, product_type string, product_name string, price string, at int"),
            f"2024-05-0{at + 1}")
    assert sorted(tuple(r) for r in catalog_changes(table).collect()) == [
        (dt.date(2024, 5, 2), 2, "game", "game", "b", "b", None, "2"),
        (dt.date(2024, 5, 3), 2, "game", "game", "b", "b", "2", None),
        (dt.date(2024, 5, 3), 3, "dlc", "dlc", "c", "C", "3", "3")]


def test_bodies_settle_ties_but_are_not_sorted(spark):
    rows = [response(1, 5, "a"), response(1, 5, "b"), response(1, 5, "b"), response(1, 4, "z"),
            response(2, 1, "c"), response(2, 1, "c"), response(3, 9, "d"), (3, dt.datetime(2024, 6, 1), 200, "{}")]
    responses = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = current_products(responses, "product_name")
    assert sorted((r.app_id, r.product_name) for r in found.collect()) == [(1, "b"), (2, "c"), (3, "d")]
    assert current_products(responses.filter("app_id > 1"), "product_name").columns == found.columns
    assert current_products(responses.limit(0), "product_name").count() == 0
    plan = _latest_by_hash(typed_catalog(responses, extras=True), ("product_name",)
                           )._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Aggregate" in line or "Sort " in line]
    assert exchanged and not any("body#" in line for line in exchanged)


def test_current_products_equal_the_greatest_rows(spark, data_dir):
    responses = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    typed = typed_catalog(responses, extras=True).select("app_id", "fetched_at", "body", "product_name", "genres")
    bag = lambda df: sorted(map(repr, df.collect()))
    assert bag(current_products(responses, "product_name", "genres")) == bag(latest_per_key(typed).drop("body"))


def test_price_history_across_days(spark):
    prices = ["1", "1", None, None, "2", "2", "3", "1"]
    rows = [response(1, 9 * i, price=p) for i, p in enumerate(prices)]
    rows += [response(2, 1, "a", "5"), response(2, 1, "b", "6"), rows[4], response(3, 1, price="7")]
    typed = typed_catalog(spark.createDataFrame(rows, SCHEMA).repartition(4), extras=True)
    hours = lambda at: (at - dt.datetime(2024, 5, 1)).total_seconds() // 3600
    found = sorted((r.app_id, hours(r.fetched_at), r.old_price, r.new_price)
                   for r in price_change_history(typed).collect())
    assert found == [(1, 18, "1", None), (1, 36, None, "2"), (1, 54, "2", "3"), (1, 63, "3", "1"), (2, 1, "5", "6")]


def test_half_written_day_is_never_read(spark, monkeypatch):
    typed = typed_catalog(spark.createDataFrame([response(i, 1) for i in range(5)], SCHEMA), extras=True)
    encoded, folder, day = encode_snapshot_rows(typed), fresh_dir(spark, "snapshots"), dt.date(2024, 5, 1)
    with monkeypatch.context() as cut:  # the run ends between the files and the record
        cut.setattr(fs, "write_record", lambda *_: (_ for _ in ()).throw(OSError("cut")))
        with pytest.raises(OSError):
            write_snapshot_once(spark, encoded, folder, day)
    assert read_snapshots(spark, folder).count() == 0
    assert write_snapshot_once(spark, encoded, folder, day) is True
    assert write_snapshot_once(spark, encoded, folder, day) is False
    assert read_snapshots(spark, folder).count() == 5
    write_snapshots(encoded.filter("app_id < 3"), folder)  # a day written again replaces itself
    assert read_snapshots(spark, folder).count() == 3


def test_few_rows_make_few_files(spark):
    typed = typed_catalog(spark.createDataFrame(
        [response(i, i) for i in range(200)], SCHEMA).repartition(8), extras=True)
    folder = fresh_dir(spark, "snapshots")
    write_snapshots(encode_snapshot_rows(typed), folder)
    days = commits(spark, folder)
    assert len(days) == 9 and all(len(fs.files(spark, r["path"])) == 1 for r in days.values())


def test_next_run_reads_records_only(spark):
    listed = spark.createDataFrame([(i,) for i in range(1, 9)], "app_id bigint")
    found = spark.createDataFrame([response(i, 1) for i in range(1, 5)], SCHEMA)
    folder, day = fresh_dir(spark, "ingest"), dt.date(2024, 6, 1)
    run = lambda k, catalog: [r.app_id for r in I.ingest_daily_batch(
        spark, listed, catalog, found, folder, day + dt.timedelta(days=k), 2).collect()]
    assert sorted(run(0, spark.createDataFrame([(2,)], "app_id bigint"))) == [3, 4]
    # Later runs take no catalog at all. These two find no response, so the cursor stays.
    assert sorted(run(1, None)) == [5, 6]
    assert sorted(run(2, None)) == [5, 6]
