"""Snapshot listing gaps, crawl peaks, family prices and flat snapshot folders."""

import datetime as dt
import os
import random
import time
import uuid

from pyspark.sql import functions as F
from shelfscope.plans.quality import REQUEST_CEILINGS, peak_request_rates
from shelfscope.schema import RAW_SCHEMA
from shelfscope.session import shared_dir
from shelfscope.sources.snapshots import read_dated_files

UTC = dt.timezone.utc


def test_peaks_match_counting_every_period(spark):
    """Invented requests in bursts around midnight, with repeated rows and a missing time."""
    rng, start = random.Random(3), dt.datetime(2024, 5, 1, 23, 50, tzinfo=UTC)
    rows = [(k, start + dt.timedelta(seconds=rng.choice([rng.randrange(900), 60 * rng.randrange(3000)])),
             200, "{}" if k % 3 else None) for k in range(400)]
    got = peak_request_rates(spark.createDataFrame(
        rows + rows[:50] + [(1, None, 200, "{}")],
        "app_id long, fetched_at timestamp, http_status int, body string")).collect()
    want = set()
    for name, seconds, ceiling in REQUEST_CEILINGS:
        peaks = {}
        for _, end, *_ in rows:
            load = sum(end - dt.timedelta(seconds=seconds) < t <= end for _, t, *_ in rows)
            peaks[end.date()] = max(load, peaks.get(end.date(), 0))
        want |= {(day, name, ceiling, peak, peak > ceiling) for day, peak in peaks.items()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_peaks_of_a_busy_day_take_no_longer_than_its_requests(spark):
    """Invented requests, four a second for a day."""
    rows = spark.range(345_600).select(
        F.col("id").alias("app_id"), F.timestamp_micros(F.lit(1_714_521_600_000_000) + F.col("id") * 250_000).alias(
            "fetched_at"), F.lit(200).alias("http_status"), F.lit("{}").alias("body"))
    start = time.monotonic()
    found = {r.period: r.peak for r in peak_request_rates(rows).collect()}
    assert found == {"minute": 240, "hour": 14_400, "day": 345_600}
    assert time.monotonic() - start < 30


def test_flat_folder_takes_days_from_names(spark):
    folder = f"{shared_dir(spark)}/tests/flat-{uuid.uuid4().hex}".removeprefix("file://")
    os.makedirs(folder)
    header = ",".join(RAW_SCHEMA.names) + "\n"
    line = '7,game," a, ""b""\nc "' + "," * 24 + "\n"
    for name, text in {"2024-05-01": header + line + line, "2024-05-02": header,
                       "2024-02-31": header + line, "latest": header + line}.items():
        with open(f"{folder}/snapshot_{name}.csv", "w") as f:
            f.write(text)
    rows = read_dated_files(spark, folder).collect()
    assert [tuple(r)[:5] for r in rows] == [(dt.date(2024, 5, 1), 7, "game", ' a, "b"\nc ', None)] * 2
