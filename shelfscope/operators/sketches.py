"""Bounded-memory estimates: distinct counts and frequent items.

Both are mergeable sketches evaluated as partial aggregates, so every task keeps a
fixed-size summary and only summaries cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 2% error is four deviations.
DISTINCT_RSD = 0.005


def approx_distinct(df: DataFrame, column: str) -> DataFrame:
    """(estimate, occurrences): HyperLogLog++ distinct estimate and the exact row count."""
    return df.agg(
        F.approx_count_distinct(column, DISTINCT_RSD).alias("estimate"),
        F.count(F.lit(1)).alias("occurrences"),
    )


# Counters kept by the frequent-items sketch; its count error is far below 0.5% of N.
TRACKED_ITEMS = 10000


def frequent_items(df: DataFrame, column: str, share: float) -> DataFrame:
    """(item, count): items whose count exceeds ``share`` of all occurrences.

    Uses the frequent-items sketch behind ``approx_top_k``: each task tracks a bounded
    number of counters, and an item above ``share`` of the total is always among the
    reported ones. Items are kept when their estimate exceeds ``3/4 * share`` of the total,
    which admits every item above ``share`` and none below ``share / 2`` given the sketch's
    error bound.
    """
    most = int(1 / share) * 2
    summary = df.agg(
        F.expr(f"approx_top_k({column}, {most}, {TRACKED_ITEMS})").alias("top"),
        F.count(column).alias("total"),
    )
    items = summary.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("item"), F.col("t.count").alias("count"), "total")
    return items.filter(F.col("count") > F.col("total") * F.lit(share * 0.75)).select(
        "item", "count")
