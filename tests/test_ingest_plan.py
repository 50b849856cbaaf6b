"""Batch planning: cursor, pending ids, batch, progress and positions."""

import pytest

from shelfscope.plans import ingest as I
from shelfscope.sources.app_list import extract_app_ids

# A made-up id list page: nested ids, a repeated id, a quoted id and a null id.
PAGE = ('{"applist": {"apps": [{"appid": 30}, {"appid": 10, "parent": {"appid": 20}},'
        ' {"appid": 40}, {"appid": 30}, {"appid": "50"}, {"appid": null}, {"appid": 2.5}]}}')


def _listed(spark):
    pages = spark.createDataFrame([(1, "2024-05-01 00:00:00", PAGE)], "page_id bigint, fetched_at string, body string")
    return extract_app_ids(pages.selectExpr("page_id", "CAST(fetched_at AS TIMESTAMP) AS fetched_at", "body"))


@pytest.mark.parametrize("ingested,cursor,pending,batch,progress,positions", [
    ([], 0, [10, 20, 30, 30, 40], [10, 20, 30], 0.0, [0.0, 100 / 3, 200 / 3]),
    ([10], 10, [20, 30, 30, 40], [20, 30, 30], 20.0, [0.0, 100 / 3, 100 / 3]),
    ([10, 40], 40, [], [], 100.0, []),
])
def test_plan(spark, ingested, cursor, pending, batch, progress, positions):
    listed = _listed(spark)
    catalog = spark.createDataFrame([(i,) for i in ingested], "app_id bigint")
    assert I.resume_cursor(catalog).first()["cursor"] == cursor
    assert sorted(r[0] for r in I.pending_app_ids(listed, catalog).collect()) == pending
    b = I.next_fetch_batch(listed, catalog, 3)
    rows = sorted(b.collect(), key=lambda r: r["batch_index"])
    assert [r["app_id"] for r in rows] == batch
    assert [r["batch_index"] for r in rows] == list(range(len(batch)))
    assert I.ingest_progress(listed, catalog).first()["progress"] == progress
    pos = sorted(I.batch_positions(b).collect(), key=lambda r: r["batch_index"])
    assert [round(r["position"], 6) for r in pos] == [round(p, 6) for p in positions]
