"""Connected components of an undirected graph given as an edge table.

Alternates two steps until the edges stay as they are. The large star hangs every neighbour
that is larger than a node onto the smallest node around; the small star does so for the
smaller ones. What is left is one star per component, with its smallest id in the middle. The
number of rounds grows with the logarithm of the graph's size, also for long chains, and
there is no limit on it. Each round is stored in the shared folder, so a lost executor costs
one round. A node with very many edges meets one minimum per task before the shuffle, and
joins with a single row, which Spark can split over tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import discard, store

log = logging.getLogger(__name__)


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` (v, m) with v > m: link larger neighbours of each node to its minimum."""
    both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
    least = both.groupBy("v").agg(F.least(F.min("m"), F.first("v")).alias("low"))
    return both.join(least, "v").filter(F.col("m") > F.col("v")).select(
        F.col("m").alias("v"), F.col("low").alias("m")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("v").agg(F.min("m").alias("low"))
    moved = edges.join(least, "v").filter(F.col("m") > F.col("low")).select(
        F.col("m").alias("v"), F.col("low").alias("m"))
    return moved.unionByName(least.withColumnRenamed("low", "m")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component = smallest id connected to ``id``.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (direction ignored).
    Edge end points that are not listed as nodes are added.
    """
    links = store(edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("m")).distinct(), "edges")
    state, round_ = None, 0
    while (now := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first()) != state:
        state, round_ = now, round_ + 1
        before, links = links, store(_small_star(_large_star(links)), "edges")
        discard(before)
        log.info("components round %d: %d edges", round_, now[0])
    ids = nodes.select("id").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("id")))
    return ids.filter(F.col("id").isNotNull()).distinct().join(
        links.select(F.col("v").alias("id"), "m"), "id", "left").select(
            "id", F.coalesce("m", "id").alias("component"))
