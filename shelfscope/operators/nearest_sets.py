"""The most similar sets of every set, without pairing all sets that share an item.

Each set's items are put in a random order that is the same for all sets, and the sets are
sorted by these lists. Two sets begin with the same item with a probability of their Jaccard
index, so the more similar they are, the closer they tend to lie. Each set is compared with its
``reach`` neighbours on both sides, in several such orders, and then with the sets most similar
to those it found. The work is fixed per set, however common its items are. Similarities are
exact; now and then a similar set is missed.

Equal sets are one set with several owners, so a large group of them takes no more room in
the orders than a single one. Tasks compare many sets at once with numpy, and only keys and
similarities leave them, so items are not carried along with every set that they were found near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import discard, ship_package, store

LEADING = 5  # items of a list that are compared when sorting
TOGETHER = 2000  # sets whose neighbourhoods are compared at once
NEAR = "key long, near array<struct<less: double, key: long>>"


def _spans(sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, place) for all ``sizes[i]`` places from ``starts[i]`` on, one i after the other."""
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) + (starts - np.cumsum(sizes) + sizes)[i]


def _first(key: np.ndarray, i: np.ndarray, less: np.ndarray, other: np.ndarray, k: int) -> pa.Table:
    """The ``k`` first different (less, other) of each ``key[i]``, in order."""
    order = np.lexsort((other, less, i))
    i, less, other = i[order], less[order], other[order]
    new = np.flatnonzero(np.concatenate([[True], (i[1:] != i[:-1]) | (other[1:] != other[:-1])])[:len(i)])
    best = new[np.arange(len(new)) - np.searchsorted(i[new], i[new]) < k]
    ends = np.concatenate([[0], np.cumsum(np.bincount(i[best], minlength=len(key)))])
    near = pa.StructArray.from_arrays([pa.array(less[best]), pa.array(other[best])], ["less", "key"])
    return pa.table({"key": key, "near": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near)})


def _most_similar(own: pa.Table, others: pa.Table, first: np.ndarray, last: np.ndarray, k: int) -> pa.Table:
    """The ``k`` sets most similar to each of ``own`` among rows ``first`` to before ``last`` of ``others``.

    Both tables have ``key`` and ``items``. Occurrences of items are sorted by item and row, so
    those that a set shares with its range of rows lie side by side.
    """
    key, other_key = own["key"].to_numpy(), others["key"].to_numpy()
    items, other_items = own["items"].combine_chunks(), others["items"].combine_chunks()
    size, other_size = (x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in (items, other_items))
    _, code = np.unique(np.concatenate([items.flatten().to_numpy(), other_items.flatten().to_numpy()]),
                        return_inverse=True)
    stride = 1 << len(other_key).bit_length()
    row = np.repeat(np.arange(len(key)), size)
    placed = np.sort(code[len(row):] * stride + np.repeat(np.arange(len(other_key)), other_size))
    wanted = code[:len(row)] * stride
    begin = np.searchsorted(placed, wanted + first[row])
    shared, at = _spans(np.searchsorted(placed, wanted + last[row]) - begin, begin)

    width = last - first
    pair = np.cumsum(width) - width - first  # number of a pair, less the row of the other set
    common = np.bincount(pair[row[shared]] + (placed[at] & (stride - 1)), minlength=width.sum())
    i, j = _spans(width, first)
    some = np.flatnonzero((common > 0) & (key[i] != other_key[j]))
    i, j, common = i[some], j[some], common[some]
    return _first(key, i, -common / (size[i] + other_size[j] - common), other_key[j], k)


def _beside(placed: DataFrame, k: int, reach: int) -> DataFrame:
    """The most similar among the ``reach`` rows before and after each row of a partition."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = None, 0  # rows at the end of a batch wait for those behind them
        for batch in batches:
            for i in range(0, batch.num_rows, TOGETHER):
                more = pa.Table.from_batches([batch.slice(i, TOGETHER)])
                rows = pa.concat_tables([rows, more]) if rows else more
                if (ready := rows.num_rows - reach) > done:
                    yield from found(rows, done, ready)
                    start = max(0, ready - reach)
                    rows, done = rows.slice(start), ready - start
        if rows:
            yield from found(rows, done, rows.num_rows)

    def found(rows: pa.Table, start: int, end: int) -> list[pa.RecordBatch]:
        at = np.arange(start, end)
        return _most_similar(rows.slice(start, end - start), rows, np.maximum(at - reach, 0),
                             np.minimum(at + reach + 1, rows.num_rows), k).to_batches()

    return placed.select("key", "items").mapInArrow(compare, NEAR)


def _beyond(near: DataFrame, sets: DataFrame, groups: int, k: int) -> DataFrame:
    """The most similar among the sets that are near to those near a set.

    A set and all that are near to it meet at each set in between. Few sets lie beside one in
    the orders, so few meet at any.
    """
    sets = sets.select("key", "items")
    links = near.select("key", F.explode("near.key").alias("at"))
    coming = near.join(sets, "key").select(F.explode("near.key").alias("at"), "key", "items", F.lit(True).alias("own"))
    there = links.select(F.col("key").alias("at"), F.col("at").alias("key")).join(sets, "key").select(
        "at", "key", "items", F.lit(False).alias("own"))

    def compare(table: pa.Table) -> pa.Table:
        own, others = table.filter(table["own"]), table.filter(pc.invert(table["own"])).sort_by("at")
        at, places = own["at"].to_numpy(), others["at"].to_numpy()
        return _most_similar(own, others, np.searchsorted(places, at), np.searchsorted(places, at, "right"), k)

    return coming.unionByName(there).groupBy(F.pmod(F.xxhash64("at"), F.lit(groups))).applyInArrow(compare, NEAR)


def _best(found: DataFrame, groups: int, k: int) -> DataFrame:
    """(key, near): the ``k`` most similar sets among those listed in all rows of a key."""
    def merge(table: pa.Table) -> pa.Table:
        near = table["near"].combine_chunks()
        key, row = np.unique(table["key"].to_numpy(), return_inverse=True)
        listed = near.flatten()
        return _first(key, np.repeat(row, near.value_lengths().to_numpy(zero_copy_only=False)),
                      listed.field("less").to_numpy(), listed.field("key").to_numpy(), k)

    return found.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups))).applyInArrow(merge, NEAR)


def nearest_sets(items: DataFrame, k: int = 10, orders: int = 10, reach: int = 10) -> DataFrame:
    """(id, rank, other, similarity): the ``k`` owners of the most similar sets for every id.

    ``items`` has ``id`` and ``items``, an array of longs. Ties go to the smaller id. An empty
    set is similar to none.
    """
    ship_package(items.sparkSession)
    owners = store(items.select("id", F.sort_array(F.array_distinct("items")).alias("items")).filter(
        F.size("items") > 0).withColumn("key", F.xxhash64("items")), "set-owners")
    first = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    sets = store(owners.withColumn("n", first).filter(F.col("n") <= k + 1).groupBy("key").agg(
        F.first("items").alias("items"), F.sort_array(F.collect_list("id")).alias("ids")), "item-sets")

    placed = sets.select("key", "items", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("order")).withColumn(
        "path", F.slice(F.sort_array(F.transform("items", lambda x: F.xxhash64(x, F.col("order")))), 1, LEADING)
    ).repartitionByRange("order", "path").sortWithinPartitions("order", "path", "key")
    groups = max(1, sets.count() // TOGETHER)
    beside = store(_best(_beside(placed, k, reach), groups, k), "near")

    # Sets that are similar to a similar set are often similar too.
    near = store(_best(_beyond(beside, sets, groups, k).unionByName(beside), groups, k), "near")
    discard(beside)

    # The best owners for a whole set; each of its own owners then leaves itself out.
    others = near.select("key", F.inline(F.transform("near", lambda x: F.struct(
        x["less"].alias("less"), x["key"].alias("other")))))
    others = others.join(sets.select(F.col("key").alias("other"), "ids"), "other").select("key", "less", "ids")
    own = sets.select("key", F.lit(-1.0).alias("less"), "ids")
    best = others.unionByName(own).select("key", "less", F.explode("ids").alias("other")).groupBy("key").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("less", "other"))), 1, k + 1).alias("best"))
    mine = F.slice(F.filter("best", lambda x: x["other"] != F.col("id")), 1, k)
    return owners.select("id", "key").join(best, "key").select("id", F.posexplode(mine).alias("at", "x")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("x.other").alias("other"), (-F.col("x.less")).alias("similarity"))
