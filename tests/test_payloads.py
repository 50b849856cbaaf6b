import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brute_payloads import classify, typed
from shelfscope.sources import payloads as P


def _rows(path):
    return pq.read_table(path, columns=["app_id", "fetched_at", "http_status", "body"]).to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/payloads.parquet"
    rows = _rows(path)
    expected_typed, expected_rejects = Counter(), Counter()
    for r in rows:
        reason, data = classify(r["app_id"], r["body"])
        if reason:
            expected_rejects[(r["app_id"], _utc(r["fetched_at"]), r["http_status"], reason)] += 1
        else:
            row = typed(r["app_id"], _utc(r["fetched_at"]), data)
            expected_typed[tuple(tuple(v) if isinstance(v, list) else v for v in row)] += 1

    df = spark.read.parquet(path)
    got_typed = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in P.typed_catalog(df).collect())
    got_rejects = Counter(tuple(row) for row in P.quarantine(df).collect())

    assert sum(got_typed.values()) + sum(got_rejects.values()) == len(rows)
    assert got_rejects == expected_rejects
    assert got_typed - expected_typed == Counter()
    assert expected_typed - got_typed == Counter()
