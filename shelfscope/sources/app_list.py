"""The store's id list, downloaded as JSON pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.json import parse_document
from shelfscope.plans.current_catalog import latest_per_key

# A member named exactly "appid" whose value is an integral number, in compact JSON. In the
# compact text a member name is always preceded by '{' or ',', while a quote inside a string
# is always escaped, so this cannot match inside string values.
APPID_MEMBER = r'[{,]"appid":(-?[0-9]+)(?=[,}])'


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id: the latest fetched_at, then the greatest body."""
    return latest_per_key(pages.select("page_id", "fetched_at", "body"), "page_id",
                          ("fetched_at", "body"))


def extract_app_ids(pages: DataFrame) -> DataFrame:
    """(app_id, page_id): every integral 'appid' member at any depth of each page.

    Each body is parsed and written back as compact JSON, which normalises escapes and
    spacing, and the members are found in that text in one pass - no recursion over the
    document tree is needed, whatever its depth. Quoted ids, nulls and fractions give no
    row; unparsable pages give none. Duplicates stay.
    """
    compact = F.to_json(parse_document(F.col("body")))
    found = latest_pages(pages).select(
        "page_id", F.explode(F.regexp_extract_all(compact, F.lit(APPID_MEMBER), 1)).alias("id"))
    return found.select(F.col("id").try_cast("bigint").alias("app_id"), "page_id").filter(
        F.col("app_id").isNotNull())
