"""Column functions on the edge cases the store's data holds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.functions import (
    join_list,
    normalize_quotes,
    parse_price,
    parse_release_date,
    split_tags,
    strip_html,
)


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1 Feb, 2021", dt.date(2021, 2, 1)),
    ("21 Dec, 1999", dt.date(1999, 12, 21)),
    ("Feb 1, 2021", None),
    ("31 Feb, 2021", None),
    ("1 feb, 2021", None),
    ("Coming soon", None),
    ("Q3 2025", None),
    ("", None),
    (None, None),
])
def test_release_date(spark, text, expected):
    assert _one(spark, parse_release_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("4,99€", "4.99"), ("$4.99", "4.99"), ("4,99 €", "4.99"), ("5,--€", None),
    ("1.234,56€", None), ("£4.99", None), ("Free", None), (None, None), ("$0.00", "0.00"),
])
def test_price(spark, text, expected):
    got = _one(spark, parse_price, text)
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize("text,expected", [
    ("a, b", ["a", "b"]), ("a,,a,", ["a", "", "a", ""]), (None, None), ("", [""]),
    ("  Indie ,Action", ["Indie", "Action"]),
])
def test_split_tags(spark, text, expected):
    assert _one(spark, split_tags, text) == expected


def test_strip_html_and_quotes(spark):
    assert _one(spark, strip_html, "<b>Minimum:</b><br>\n4 GB") == "Minimum:4 GB"
    assert _one(spark, strip_html, "a < b and c > d &amp; e") == "a  d &amp; e"
    assert _one(spark, normalize_quotes, 'The "Red" Anvil') == "The 'Red' Anvil"
    assert _one(spark, join_list, [11, 12], "array<bigint>") == "11, 12"
    assert _one(spark, join_list, [], "array<bigint>") == ""
