"""A body counts only if it is one JSON document and nothing else. Bodies are made up."""

from pyspark.sql import functions as F

from shelfscope.functions.json import parse_document
from shelfscope.sources.app_list import extract_app_ids
from shelfscope.sources.payloads import classify_payloads

GOOD = '{"10": {"success": true, "data": {"type": "game", "name": "a", "publishers": ["p"]}}}'
CASES = {GOOD: None, f" {GOOD}\n": None, f"{GOOD} <html>oops": "bad_json", GOOD + GOOD: "bad_json",
         f"{GOOD}] x": "bad_json", f"{GOOD},1": "bad_json", "null": "no_data", "{": "bad_json"}


def test_text_after_the_document_is_rejected(spark):
    rows = spark.createDataFrame([(10, body) for body in CASES], "app_id long, body string")
    found = classify_payloads(rows).select("body", "reason").collect()
    assert {r.body: r.reason for r in found} == CASES


def test_scalars_and_null(spark):
    rows = spark.createDataFrame([("1",), ("null",), ("1,2",), ("",), (None,)], "body string")
    found = rows.select("body", F.to_json(parse_document(F.col("body"))).alias("doc")).collect()
    assert [r.doc for r in found] == ["1", "null", None, None, None]


def test_pages_with_text_after_the_document_give_no_ids(spark):
    page = '{"applist": {"apps": [{"appid": 5, "name": "x"}]}}'
    rows = spark.createDataFrame([(1, page), (2, page + " x"), (3, page + page)],
                                 "page_id long, body string").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(0)))
    assert [tuple(r) for r in extract_app_ids(rows).collect()] == [(5, 1)]
