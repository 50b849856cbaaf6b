"""Pack tokenized documents into as few fixed-length training sequences as possible.

Every document becomes its token ids and an end id. Only a document longer than a sequence
is cut, into full pieces and a rest. Full pieces are sequences by themselves. The others are
packed in groups of bounded size, each by one task: best fit first, longest piece first,
then a local search. It takes the emptiest sequence and moves its pieces into others,
exchanges one of them for a shorter one, or two for one, whatever raises the sum of squared
fills most, until the sequence is empty or nothing helps. What stays underfull in a group is
packed once more with that of other groups.

Null and empty texts are one piece that holds the end id alone. Repeated rows are packed
one by one. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tokens import shared_encoder
from shelfscope.llm.words import by_size
from shelfscope.session import ship_package, store

END_ID = 0
GROUP = 20_000


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int,
                     with_ids: bool = False) -> DataFrame:
    """(uid, doc_id, piece, start, length, ids_crc32[, ids]): all documents as pieces.

    ``uid`` numbers the pieces within the run that makes them; store the result before
    using it twice.
    """
    ship_package(docs.sparkSession)
    schema = "uid long, doc_id long, piece int, start long, length long, ids_crc32 long"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, uid = shared_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in (p for b in batches for p in by_size(b, "text", 1 << 20)):
            ids, first = encode(batch["text"])
            rows = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), first, first[1:]):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    row = (uid, doc, k, start, len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.tolist()) if with_ids else row)
                    uid += 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["uid", "doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])
        pa.default_memory_pool().release_unused()  # the process lives on and serves other steps

    return docs.select("doc_id", "text").mapInArrow(
        pieces, schema + ", ids array<long>" * with_ids)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by sequence: each item, longest first, goes where it leaves the least room."""
    rooms: list[int] = []  # distinct room sizes in use, ascending
    by_room: dict[int, list[list[int]]] = {}
    bins = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect.bisect_left(rooms, lengths[i])
        if at == len(rooms):
            own, left = [], capacity
            bins.append(own)
        else:
            left = rooms[at]
            own = by_room[left].pop()
            if not by_room[left]:
                del by_room[left], rooms[at]
        own.append(i)
        left -= lengths[i]
        if left:
            if left not in by_room:
                by_room[left] = []
                bisect.insort(rooms, left)
            by_room[left].append(own)
    return bins


def _offers(own: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """One piece or pair of pieces for each sum of lengths that ``own`` can give away."""
    by_length: dict[int, list[int]] = {}
    for i in own:
        by_length.setdefault(lengths[i], []).append(i)
    kinds = list(by_length.items())
    pairs = {2 * n: (i[0], i[1]) for n, i in kinds if len(i) > 1}
    pairs |= {n + m: (i[0], j[0]) for x, (n, i) in enumerate(kinds) for m, j in kinds[:x]}
    return pairs | {n: (i[0],) for n, i in kinds}


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty sequences by moves and exchanges that raise the sum of squared fills.

    Starts with the emptiest sequence and ends when no sequence has such a step left.
    """
    bins = [list(b) for b in bins]
    fill = np.array([sum(lengths[i] for i in b) for b in bins], np.int64)
    place = np.zeros(len(lengths), np.int64)
    for k, own in enumerate(bins):
        place[own] = k
    size, moved = np.array(lengths, np.int64), True
    while moved:
        moved = False
        order = np.flatnonzero((fill < capacity) & (fill > 0))
        items = np.flatnonzero(np.isin(place, order))
        # What can leave a target: nothing (a move) or one item (an exchange).
        back = np.concatenate([np.full(len(order), -1), items])
        leaves = np.concatenate([np.zeros(len(order), np.int64), size[items]])
        for donor in order[np.argsort(fill[order], kind="stable")]:
            while bins[donor] and fill[donor] < capacity:
                offers = _offers(bins[donor], lengths)
                sums = np.array([0, *sorted(offers)])
                target = np.concatenate([order, place[items]])
                full = fill[target]
                # The largest offer that fits raises the sum most.
                gain = sums[np.searchsorted(sums, leaves + capacity - full, "right") - 1] - leaves
                rise = np.where((gain > 0) & (full > 0) & (target != donor),
                                gain * (full - fill[donor] + gain), 0)
                at = int(rise.argmax())
                if rise[at] <= 0:
                    break
                k, out, offer = int(target[at]), int(back[at]), offers[int(gain[at] + leaves[at])]
                bins[donor] = [i for i in bins[donor] if i not in offer] + [out] * (out >= 0)
                bins[k] = [i for i in bins[k] if i != out] + list(offer)
                place[list(offer)] = k
                if out >= 0:
                    place[out] = donor
                fill[donor] -= gain[at]
                fill[k] += gain[at]
                moved = True
    return [b for b in bins if b]


def _pack_groups(pieces: DataFrame, groups: int, capacity: int, salt: str) -> DataFrame:
    """(uid, length, sequence_id, offset, fill) of pieces packed in groups of their own."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "uid"])
        lengths, uids = rows["length"].tolist(), rows["uid"].tolist()
        out = []
        for own in local_search(best_fit(lengths, capacity), lengths, capacity):
            offset, fill = 0, sum(lengths[i] for i in own)
            for i in own:
                out.append((uids[i], lengths[i], uids[own[0]], offset, fill))
                offset += lengths[i]
        return pd.DataFrame(out, columns=["uid", "length", "sequence_id", "offset", "fill"])

    return pieces.groupBy(F.pmod(F.xxhash64(F.lit(salt), "uid"), F.lit(groups)).alias("g")
                          ).applyInPandas(pack, "uid long, length long, sequence_id long, "
                                                "offset long, fill long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False
         ) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it."""
    pieces = store(tokenized_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    short = pieces.filter(F.col("length") < capacity).select("uid", "length")
    groups = max(1, short.count() // GROUP)
    first = store(_pack_groups(short, groups, capacity, "first"), "packed")
    # A group's underfull sequences get a second chance beside those of other groups.
    open_ = F.col("fill") < capacity - capacity // 64
    again = first.filter(open_).select("uid", "length")
    second = _pack_groups(again, max(1, again.count() // GROUP), capacity, "second")
    placed = first.filter(~open_).unionByName(second).select("uid", "sequence_id", "offset")
    return pieces.join(placed, "uid", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", "uid"),
        "offset": F.coalesce("offset", F.lit(0))}).drop("uid")
