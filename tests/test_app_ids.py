"""Id extraction against a recursive walk of each page with the json module."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfscope.sources.app_list import extract_app_ids


def _walk(node, found):
    if isinstance(node, dict):
        for k, v in node.items():
            if k == "appid" and isinstance(v, int) and not isinstance(v, bool):
                found.append(v)
            _walk(v, found)
    elif isinstance(node, list):
        for v in node:
            _walk(v, found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_matches_walk(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/app_list_pages.parquet"
    pages = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["fetched_at"], r["body"])
        if r["page_id"] not in pages or key > pages[r["page_id"]]:
            pages[r["page_id"]] = key
    expected = Counter()
    for page_id, (_, body) in pages.items():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        found = []
        _walk(doc, found)
        expected.update((i, page_id) for i in found)
    got = Counter(tuple(r) for r in extract_app_ids(spark.read.parquet(path)).collect())
    assert got == expected
