"""Near-duplicate documents: an exact Jaccard join on word shingles by signatures of their sets.

Two texts link when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Then at most a quarter of either set is missing in the other one. So each set signs with
a quarter of its shingles and one more, and if all sets choose them in one order, two linked sets
share a signature. The order is by rarity, by shingle counts over the whole corpus, so passages
that many documents share do not bring them together unless they make up most of them.

Equal sets are treated as one. Sets that share a signature are not compared all with all:
each is first compared with a hub, the set beside it that shares most with others. Only sets
that are still in different components are then compared with each other. Every comparison is
exact, on whole texts, and no link between different components is left out.

Null and blank texts have no shingles and link with nothing, not with each other. A text of
fewer than five words is one shingle. Repeated rows are equal texts. An empty table gives an
empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.words import by_size, mix, shingles, split_words
from shelfscope.operators.components import connected_components
from shelfscope.session import discard, ship_package, store

WORDS = 5
COUNTED = 1 << 18
FILTER_BITS = 1 << 23
PROFILE = 4096
PARITY = [f"parity{k}" for k in range(8)]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Pieces of batches with the sorted shingle set of each text."""
    for batch in batches:
        for piece in by_size(batch, "text", 1 << 20):
            hashes, first = shingles(split_words(piece["text"]), WORDS)
            yield piece, [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]


def set_key(own: np.ndarray) -> int | None:
    """One number for a whole set; None for an empty one."""
    return int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if len(own) else None


def _rarity(docs: DataFrame) -> np.ndarray:
    """For each hash slot, how far its shingles exceed the usual count (log 2, at least 0)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED, np.int64)
        for _, sets in _sets(batches):
            total += np.bincount((np.concatenate(sets) % np.uint64(COUNTED)).astype(np.int64),
                                 minlength=COUNTED)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTED)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    usual = max(1.0, float(np.median(counts)))
    return np.maximum(0, np.round(4 * np.log2(np.maximum(counts, 1) / usual))).astype(np.uint64)


def signatures(own: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The signatures of a sorted set of shingles, rarest first: a quarter of them, and one more."""
    content = mix(own)
    rank = rarity[(own % np.uint64(COUNTED)).astype(np.int64)]
    order = np.argsort((rank << np.uint64(56)) | (content >> np.uint64(8)))
    return content[order[:len(own) // 4 + 1]]


def _signed(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(key, signature, place) of every distinct set, at most once per task."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for _, sets in _sets(batches):
            new = {k: s for s in sets if (k := set_key(s)) is not None and k not in done}
            done.update(new)
            lists = [signatures(s, shared.value) for s in new.values()]
            sizes = [len(x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(new), np.int64), sizes)),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *lists]).astype(np.int64)),
                 pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in sizes]]))],
                ["key", "signature", "place"])

    return docs.select("text").mapInArrow(sign, "key long, signature long, place int")


def profile(own: np.ndarray) -> bytes:
    """Whether the number of shingles is odd, one bit for each of PROFILE classes."""
    odd = np.bincount((own >> np.uint64(7)).astype(np.int64) % PROFILE, minlength=PROFILE) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def parity(own: np.ndarray) -> np.ndarray:
    """Whether the number of shingles is odd, for 64 classes of shingles per PARITY column."""
    classes = 64 * len(PARITY)
    odd = np.bincount((own >> np.uint64(17)).astype(np.int64) % classes, minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, size, parity ..., profile, text) for the given set keys, and a few others.

    The keys are sent to the tasks as a bitmap of fixed size; what it lets through too much
    only costs time.
    """
    slot = F.pmod("key", F.lit(FILTER_BITS))
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    wanted = np.zeros(FILTER_BITS + (1 << 15), bool)
    for r in rows:
        bits = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
        at = (r.bucket - 1) * len(bits) + 1 if r.bucket else 0
        wanted[at:at + len(bits)] |= bits[:len(wanted) - at].astype(bool)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let, done = np.unpackbits(shared.value), set()
        for piece, sets in _sets(batches):
            found = {}
            for i, own in enumerate(sets):
                key = set_key(own)
                if key is not None and key not in done and let[key % FILTER_BITS]:
                    found[key] = i
                    done.add(key)
            own = [sets[i] for i in found.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([len(x) for x in own], pa.int64()),
                 *map(pa.array, np.array([parity(x) for x in own], np.int64).reshape(-1, len(PARITY)).T),
                 pa.array([profile(x) for x in own], pa.binary()),
                 piece["text"].take(pa.array(list(found.values()), pa.int64()))],
                ["key", "size", *PARITY, "profile", "text"])

    return docs.select("text").mapInArrow(
        pick, f"key long, size long, {' long, '.join(PARITY)} long, profile binary, text string"
    ).dropDuplicates(["key"])


def _possible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(src, dst, differ) of the (src, dst) pairs that profiles do not rule out.

    Sets differ in at least as many shingles as their profiles do in bits, which is
    ``differ``, so no link is lost.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(
                -1, PROFILE // 64) for c in ("profile", "_profile"))
            differ = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
            most = (100 - percent) * (batch["size"].to_numpy() + batch["_size"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch["src"], batch["dst"], pa.array(differ)], ["src", "dst", "differ"]
            ).filter(pa.array((100 + percent) * differ <= most))

    own = texts.select(F.col("key").alias("src"), "size", "profile")
    other = texts.select(
        F.col("key").alias("dst"), F.col("size").alias("_size"), F.col("profile").alias("_profile"))
    return pairs.join(own, "src").join(other, "dst").select(
        "src", "dst", "size", "_size", "profile", "_profile").mapInArrow(
            compare, "src long, dst long, differ long")


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_size(batch, "text", 1 << 20):
                left = [np.unique(h) for h in _split(piece["text"])]
                right = [np.unique(h) for h in _split(piece["other"])]
                keep = []
                for a, b in zip(left, right):
                    same = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * same >= percent * (len(a) + len(b) - same))
                yield piece.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(texts.select(F.col("key").alias("src"), "text"), "src").join(
        texts.select(F.col("key").alias("dst"), F.col("text").alias("other")), "dst")
    return sides.select("src", "dst", "text", "other").mapInArrow(compare, "src long, dst long")


def _split(texts: pa.Array) -> list[np.ndarray]:
    hashes, first = shingles(split_words(texts), WORDS)
    return [hashes[a:b] for a, b in zip(first, first[1:])]


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, text_key, set_key, n_shingles, component_key, component_id) for every row.

    ``text_key`` is ``xxhash64(text)``; equal ``set_key`` means equal shingles, null none.
    ``component_key`` tells groups apart, whatever the ids of their rows; it is null without
    shingles. ``component_id`` is the smallest document id that links reach. Signatures are laid
    out for similarities of 75 percent and more.
    """
    if percent < 75:
        raise ValueError("signatures find pairs of 75 percent similarity and more")
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["text_key"], pa.array([set_key(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())],
                ["doc_id", "text_key", "set_key", "n_shingles"])

    rows = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        measure, "doc_id long, text_key long, set_key long, n_shingles long"), "shingle-sets")

    # Signatures that different sets share. Near copies share most of theirs; signatures of the
    # same sets are one, named for all of these sets.
    beside = Window.partitionBy("signature")
    once = _signed(docs, _rarity(docs)).withColumn(
        "before", F.lag("key").over(beside.orderBy("key"))).filter(
            F.col("before").isNull() | (F.col("before") < F.col("key")))
    shared = store(once.withColumns({
        "least": F.min("key").over(beside), "most": F.max("key").over(beside), "sets": F.count("key").over(beside),
        "all": F.bit_xor(F.xxhash64("key")).over(beside)}
    ).filter(F.col("least") < F.col("most")).select(
        F.xxhash64("least", "most", "all").alias("signature"), "key", "sets", "place"
    ).groupBy("signature", "key").agg(
        F.count(F.lit(1)).alias("n"), F.first("sets").alias("sets"), F.min("place").alias("place")), "shared-signatures")
    texts = store(_texts(docs, shared.select("key")), "candidate-texts")

    # Many near copies of one text share more with it than with each other. It is the set that
    # shares most signatures with most sets, so each set is compared with such a hub first.
    hubs = shared.groupBy("key").agg(F.sum(F.col("n") * F.col("sets")).alias("weight"))
    weighed = shared.join(hubs, "key")
    hub = weighed.groupBy("signature").agg(F.max_by("key", F.struct("weight", "key")).alias("hub"))
    first = weighed.join(hub, "signature").filter(F.col("key") != F.col("hub")).groupBy(
        F.col("key").alias("src"), "hub").agg(F.sum("n").alias("n")).groupBy("src").agg(
            F.max_by("hub", F.struct("n", "hub")).alias("dst"))
    links = store(_linked(_possible(first, texts, percent), texts, percent), "links")
    labels = store(connected_components(shared.select(F.col("key").alias("id")), links), "labels")

    # Sets that share a signature but no component yet. At the first signature that two linked
    # sets share, all that they have in common is still to come in both orders.
    labelled = shared.select("signature", "key", "place").join(
        labels.withColumnRenamed("id", "key"), "key")
    divided = labelled.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).filter(
            F.col("low") < F.col("high")).select("signature")
    left = store(labelled.join(divided, "signature").join(
        texts.select("key", "size", *PARITY), "key"), "open-signatures")
    other = left.select("signature", *[
        F.col(c).alias(f"_{c}") for c in left.columns if c != "signature"])
    sizes = F.col("size") + F.col("_size")
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"_{c}"))) for c in PARITY), F.lit(0))
    to_come = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    second = left.join(other, "signature").filter(
        (F.col("component") < F.col("_component"))
        & ((100 + percent) * to_come >= percent * sizes)
        & (100 * F.least("size", "_size") >= percent * F.greatest("size", "_size"))
        & ((100 + percent) * differ <= (100 - percent) * sizes)
    ).select(F.col("key").alias("src"), F.col("_key").alias("dst")).distinct()
    possible = store(_possible(second, texts, percent), "possible-links")
    discard(left, shared)

    # Comparing each set with the likeliest other joins most near copies; then those still
    # apart are compared.
    nearest = possible.groupBy("src").agg(F.min_by("dst", F.struct("differ", "dst")).alias("dst"))
    more = store(links.unionByName(_linked(nearest, texts, percent)), "links")
    joined = store(connected_components(labels.select("id"), more), "labels")
    side = lambda name: joined.select(F.col("id").alias(name), F.col("component").alias(f"{name}_in"))
    apart = possible.join(side("src"), "src").join(side("dst"), "dst").filter(
        F.col("src_in") != F.col("dst_in")).select("src", "dst")
    every = store(more.unionByName(_linked(apart, texts, percent)), "links")
    components = store(connected_components(joined.select("id"), every), "labels")
    discard(texts, possible, links, more, every, labels, joined)

    least = rows.filter(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("least")).join(components, F.col("set_key") == F.col("id"), "left").select(
            "set_key", "least", F.coalesce("component", "set_key").alias("component"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    found = least.join(smallest, "component").select(
        F.col("set_key").alias("_key"), F.col("component").alias("component_key"), "component_id")
    return rows.join(found, F.col("set_key") == F.col("_key"), "left").select(
        "doc_id", "text_key", "set_key", "n_shingles", "component_key",
        F.coalesce("component_id", "doc_id").alias("component_id"))
