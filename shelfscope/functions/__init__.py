"""Column expressions shared by the jobs: all native Spark, no Python UDF."""

from shelfscope.functions.dates import parse_release_date, utc_day
from shelfscope.functions.prices import clean_price_text, parse_price, price_format, price_value
from shelfscope.functions.tags import explode_tags, split_tags
from shelfscope.functions.text import empty_as_null, join_list, normalize_quotes, strip_html

__all__ = [
    "clean_price_text", "empty_as_null", "explode_tags", "join_list", "normalize_quotes",
    "parse_price", "parse_release_date", "price_format", "price_value", "split_tags",
    "strip_html", "utc_day",
]
