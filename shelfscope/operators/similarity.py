"""Pairs of token sets with a high Jaccard index, found without comparing all pairs.

Two observations keep the work proportional to the answer:

* Identical token sets have index 1. They are grouped by a hash of the sorted set, and
  only members of the same group are paired - those pairs are all part of the answer.
* Two *different* sets A, B with index >= t share i items with i >= t / (1 - t) (since
  their union has at least i + 1 items), so both hold at least that many tokens. Only
  such sets become candidates, and only through prefix filtering: under a global order of
  tokens (rarest first), sets reaching index t share a token among their first
  ``|s| - ceil(t * |s|) + 1`` tokens. Candidates are joined on those prefix tokens and
  their exact index is then computed.

The result is exact: every pair at or above the threshold, and no other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _index(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(items: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(id_a, id_b, similarity) with id_a < id_b for token sets ``tokens`` per ``id``."""
    sets = items.select("id", F.array_sort(F.array_distinct("tokens")).alias("s")).filter(
        F.size("s") > 0).withColumn("h", F.xxhash64(F.col("s")))

    # Identical sets: pair the members of each group (index 1).
    a, b = sets.alias("a"), sets.alias("b")
    same = a.join(b, (F.col("a.h") == F.col("b.h")) & (F.col("a.s") == F.col("b.s"))
                  & (F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("similarity"))

    # Different sets: only sets large enough to reach the threshold take part.
    least_shared = math.ceil(threshold / (1 - threshold) - 1e-9)
    distinct = sets.filter(F.size("s") >= least_shared).select("h", "s").distinct()
    freq = distinct.select(F.explode("s").alias("t")).groupBy("t").agg(
        F.count(F.lit(1)).alias("df"))
    ordered = distinct.select("h", "s", F.posexplode("s").alias("i", "t")).join(freq, "t")
    prefix_len = F.size("s") - F.ceil(F.size("s") * F.lit(threshold)) + F.lit(1)
    ranked = ordered.groupBy("h", "s").agg(
        F.array_sort(F.collect_list(F.struct("df", "t"))).alias("o"))
    prefixes = ranked.select("h", "s", F.explode(F.slice(F.col("o"), F.lit(1), prefix_len)).alias("p")
                             ).select("h", "s", F.col("p.t").alias("t"))
    pa, pb = prefixes.alias("pa"), prefixes.alias("pb")
    sizes_ok = (F.size("pb.s") >= F.ceil(F.size("pa.s") * F.lit(threshold))) & (
        F.size("pa.s") >= F.ceil(F.size("pb.s") * F.lit(threshold)))
    cand = pa.join(pb, (F.col("pa.t") == F.col("pb.t")) & (F.col("pa.h") < F.col("pb.h")) & sizes_ok
                   ).select(F.col("pa.h").alias("ha"), F.col("pa.s").alias("sa"),
                            F.col("pb.h").alias("hb"), F.col("pb.s").alias("sb")).distinct()
    scored = cand.withColumn("similarity", _index(F.col("sa"), F.col("sb"))).filter(
        F.col("similarity") >= threshold)
    members = sets.select("id", "h", "s")
    left = members.select(F.col("id").alias("ia"), F.col("h").alias("ha"), F.col("s").alias("sa"))
    right = members.select(F.col("id").alias("ib"), F.col("h").alias("hb"), F.col("s").alias("sb"))
    cross = scored.join(left, ["ha", "sa"]).join(right, ["hb", "sb"])
    different = cross.select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity")
    return same.unionByName(different)
