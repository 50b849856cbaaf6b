"""Deal documents out to shards of nearly equal bytes, keeping equal texts together.

The method is Karmarkar-Karp differencing: every group of equal texts starts as a partial
partition with one filled shard; the two partial partitions with the largest spread are
combined, the fullest shard of one with the emptiest of the other, until one is left.

On many groups this runs in levels. Groups are dealt to buckets of bounded size, and each
bucket is combined into one parcel per shard by a task of its own. The parcels are then the
groups of the next level. Two kinds of groups pass a level unchanged: large ones, which
need every parcel's help to be balanced, and one bucket of ordinary ones, which evens out
what parcels are too coarse for. The last level fits one task.

A group larger than a whole shard cannot stay together in equal shards, so only such a
group is split, by document id. There are fewer of them than shards.

Null texts count as empty and form a group with them. Repeated rows are rows like others.
An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import ship_package, store

ROW_BYTES = 16
BUCKET = 5_000
LAST_LEVEL = 12_000


def difference(sizes: list[int], ways: int) -> np.ndarray:
    """Way (0 to ways-1) of each item, by Karmarkar-Karp differencing.

    A partial partition lists its filled ways as (size, tree of items), largest first; ways
    that are not listed are empty.
    """
    out = np.zeros(len(sizes), np.int64)
    heap = [(-s, i, [(s, i)]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - ways)
        both = [(x[0] + y[0], (x[1], y[1]))
                for x, y in zip(a[len(a) - shared:], reversed(b[len(b) - shared:]))]
        merged = a[:len(a) - shared] + b[:len(b) - shared] + both
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == ways else 0
        heapq.heappush(heap, (least - merged[0][0], serial, merged))
        serial += 1
    for way, (_, tree) in enumerate(heap[0][2] if heap else []):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                out[node] = way
    return out


def _level(items: DataFrame, count: int, shards: int, large: float) -> DataFrame:
    """(item, parent, bytes): each item's parcel, or itself where it passes unchanged."""
    buckets = -(-count // BUCKET)
    dealt = items.withColumn("bucket", F.pmod(F.xxhash64(F.lit("b"), "item"), F.lit(buckets)))
    passes = (F.col("bucket") == 0) | (F.col("bytes") >= large)

    def parcels(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "item"])
        ways = difference(rows["bytes"].tolist(), shards)
        parent = np.array([hash((int(key[0]), w, count)) for w in range(shards)])[ways]
        return pd.DataFrame({"item": rows["item"], "parent": parent, "bytes": rows["bytes"]})

    return dealt.filter(passes).select("item", F.col("item").alias("parent"), "bytes").unionByName(
        dealt.filter(~passes).groupBy("bucket").applyInPandas(
            parcels, "item long, parent long, bytes long"))


def assign(items: DataFrame, shards: int) -> DataFrame:
    """(item, shard) for ``items`` (item, bytes) with distinct item ids."""
    total = items.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    large = (total[0] or 0) / shards / 50
    levels, count = [], total[1]
    while count > LAST_LEVEL:
        levels.append(store(_level(items, count, shards, large), "shard-level"))
        items = levels[-1].groupBy(F.col("parent").alias("item")).agg(F.sum("bytes").alias("bytes"))
        count = items.count()

    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"item": [], "bytes": []}, dtype="int64")])
        rows = rows.sort_values(["bytes", "item"])
        yield pd.DataFrame({"item": rows["item"],
                            "shard": difference(rows["bytes"].tolist(), shards)})

    found = store(items.coalesce(1).mapInPandas(last, "item long, shard int"), "shards")
    for level in reversed(levels):
        found = level.select("item", "parent").join(
            found.withColumnRenamed("item", "parent"), "parent").select("item", "shard")
    return found


def _split_oversized(keyed: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """Give groups that exceed a shard several item ids, by document id."""
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    pieces = {r["item"]: 8 * -(-r["bytes"] * shards // total) for r in groups.filter(
        F.col("bytes") * shards > total).collect()}  # fewer rows than shards
    for item, n in pieces.items():
        keyed = keyed.withColumn("item", F.when(
            F.col("item") == item, F.xxhash64("item", F.pmod(F.xxhash64("doc_id"), F.lit(n)))
        ).otherwise(F.col("item")))
    return keyed


def number_rows(df: DataFrame, group: str, order: list[str], rows_per_part: int = 50_000
                ) -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2 ... within each ``group``, without gaps.

    Groups are cut into parts that are numbered on their own, after the parts before them.
    """
    parts = max(1, df.count() // rows_per_part)
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = cut.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    own = Window.partitionBy(group, "_part").orderBy(*order)
    return cut.withColumn("_row", F.row_number().over(own)).join(starts, [group, "_part"]).withColumn(
        "slot", F.col("_start") + F.col("_row") - 1).drop("_part", "_row", "_start")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row of ``docs`` once."""
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keyed = store(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("item")), "sizes")
    by_item = lambda df: df.groupBy("item").agg(F.sum("size").alias("bytes"))
    keyed = _split_oversized(keyed, by_item(keyed), shards)
    placed = store(keyed.join(assign(by_item(keyed), shards), "item"), "placed")
    return number_rows(placed, "shard", ["item", "doc_id"]).drop("item")
