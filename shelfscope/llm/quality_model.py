"""Learned text quality: random-indexing word vectors, pooled, and a small network.

Every word has a fixed sparse random vector, made from its hash. A word's meaning vector is the
sum of the random vectors of the words around it, over the whole corpus. All words have one,
however rare. Texts are dealt into chunks of bounded size. A chunk sends the sums of its words,
cut into ranges of word hashes, and gets back for every word what the other chunks add to it.
Words that more than half of the chunks have are the exception: most of a reply would be
theirs, though they are few, at most twice as many as a chunk has on average. Their sums over
the whole corpus are kept once, and every task gets them. Texts are sent to their chunks in
parts, one after the other, as they would fill the disks beside the sums, and sums are deleted
part by part as they are used. A document is the mean of its words' vectors, of their squares,
and of the products of neighbours, which tell repetition from prose. A network of two layers,
trained with numpy on a bounded sample of labelled documents, scores it; a temperature fitted
on documents that the training left out calibrates the probability.

Null and empty texts have no words; their vector is 0 and they are scored like others.
Unlabelled rows and null labels are not learned from. With no label at all every score is
0.5. Repeated rows get equal scores. An empty table gives an empty result. Only ``doc_id``
and ``text`` are read, and ``doc_id`` and ``quality`` of the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfscope.llm.words import Words, mix, split_words
from shelfscope.session import discard, discard_part, ship_package, store

DIM = 24
REACH = 2
WIDTH = 3 * DIM + 1
CHUNK = 8 << 20
PARTS = 4


def index_vectors(words: np.ndarray) -> np.ndarray:
    """The fixed random vector of each word hash: a tenth is 1, a tenth -1, the rest 0."""
    draws = np.stack([mix(words + np.uint64(k + 1)) for k in range(DIM // 8)], axis=1)
    draws = draws.view(np.uint8).reshape(-1, DIM)
    return (draws < 26).astype(np.int8) - (draws >= 230)


def _context_sums(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, place of each word in it, sums of the index vectors around each)."""
    vocabulary, place = np.unique(words.hashes, return_inverse=True)
    size = len(vocabulary)
    index = np.vstack([index_vectors(vocabulary), np.zeros((1, DIM), np.int8)])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    ids = np.full(len(place) + REACH * len(words.first), size)  # gaps stand between texts
    ids[np.arange(len(place)) + REACH * (text + 1)] = place
    sums = np.empty((size, DIM), np.int64)
    for d in range(DIM):
        own = index[:, d][ids]
        around = np.zeros(len(ids), np.int8)
        for k in range(1, REACH + 1):
            around[k:] += own[:-k]
            around[:-k] += own[k:]
        sums[:, d] = np.bincount(ids, around, size + 1)[:size]
    return vocabulary, place, sums


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with their high bytes together, as most of these are 0."""
    data = ((numbers << 1) ^ (numbers >> 63)).reshape(-1, 1).view(np.uint8)
    return pa.compress(np.ascontiguousarray(data.T), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    numbers = np.ascontiguousarray(data.T).view(np.int64)[:, 0]
    return ((numbers >> 1) & ((1 << 63) - 1)) ^ -(numbers & 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _words_of(table: pa.Table) -> Words:
    return split_words(pa.concat_arrays(table["text"].chunks), fold_case=False)


def _exchange(table: pa.Table, chunks: int) -> pa.Table:
    """From one range of words as all chunks have it: for each chunk, the sums of the other chunks.

    Words that more than half of all ``chunks`` have are left out there. The row of chunk -2 has
    them, with their whole sums. The row of chunk -1 has the number of words and the sum of their
    unit vectors.
    """
    sizes = table["size"].to_pylist()
    words = np.concatenate([np.cumsum(_unpack(w, n)) for w, n in zip(table["words"].to_pylist(), sizes)])
    sums = np.concatenate([_unpack(x, n * DIM) for x, n in zip(table["sums"].to_pylist(), sizes)]).reshape(-1, DIM)
    vocabulary, place, found_in = np.unique(words, return_inverse=True, return_counts=True)
    whole = np.empty((len(vocabulary), DIM), np.int64)
    for d in range(DIM):
        whole[:, d] = np.bincount(place, sums[:, d], len(vocabulary))
    common = found_in > max(1, chunks / 2)
    others = []
    for i, n in zip(np.cumsum(sizes), sizes):
        rare = i - n + np.flatnonzero(~common[place[i - n:i]])
        others.append(whole[place[rare]] - sums[rare])
    return pa.table({
        "chunk": [*table["chunk"].to_pylist(), -2, -1], "range": [*table["range"].to_pylist(), -1, -1],
        "size": [*map(len, others), int(common.sum()), len(vocabulary)],
        "words": pa.array([*[None] * len(others), _pack(np.diff(vocabulary[common], prepend=0)), None], pa.binary()),
        "sums": [*map(_pack, others), _pack(whole[common]), _unit(whole).sum(axis=0).tobytes()]})


def _join_common(rows: list[Row]) -> tuple[int, bytes, bytes]:
    """(number, words, sums) of the common words of all ranges, ordered by hash and compressed."""
    words = np.concatenate([np.zeros(0, np.int64), *[np.cumsum(_unpack(r["words"], r["size"])) for r in rows]])
    sums = np.concatenate([np.zeros(0, np.int64), *[_unpack(r["sums"], r["size"] * DIM) for r in rows]])
    order = np.argsort(words.view(np.uint64))
    return len(words), _pack(np.diff(words[order], prepend=0)), _pack(sums.reshape(-1, DIM)[order])


def _in_parts(rows: Callable[[int], DataFrame], purpose: str, used: list[DataFrame], *parts: str) -> list[DataFrame]:
    """Store ``rows`` of one part after the other, so only one part is in shuffle files.

    Each part of the tables ``used`` is deleted once the rows made of it are stored.
    """
    stored = []
    for part in range(PARTS):
        stored.append(store(rows(part), purpose, *parts))
        for table in used:
            discard_part(table, "part", part)
    return stored


def document_vectors(docs: DataFrame, least_chunks: int = 64) -> DataFrame:
    """(doc_id, vector): pooled word vectors of every text, as 32-bit floats. They are stored."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(least_chunks, size // CHUNK)
    chunks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(number)).alias("chunk"))
    ranges = np.arange(number, dtype=np.uint64) * np.uint64((1 << 64) // number - 1)

    def count(table: pa.Table) -> pa.Table:
        vocabulary, _, sums = _context_sums(_words_of(table))
        ends = [*np.searchsorted(vocabulary, ranges), len(vocabulary)]
        own = [(r, i, j) for r, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
        words = vocabulary.view(np.int64)
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(own), pa.int64()),
            "range": pa.array([r for r, _, _ in own], pa.int64()),
            "size": pa.array([j - i for _, i, j in own], pa.int64()),
            "words": pa.array([_pack(np.diff(words[i:j], prepend=0)) for _, i, j in own], pa.binary()),
            "sums": pa.array([_pack(sums[i:j]) for _, i, j in own], pa.binary())})

    schema = "chunk long, range long, size long, words binary, sums binary"
    part_of = lambda key: F.col(key) % PARTS
    counted = _in_parts(lambda part: chunks.filter(part_of("chunk") == part).groupBy("chunk").applyInArrow(
        count, schema).withColumn("part", part_of("range")), "word-sums", [], "part")
    sums = reduce(DataFrame.unionByName, counted)
    known = _in_parts(lambda part: sums.filter(F.col("part") == part).drop("part").groupBy("range").applyInArrow(
        lambda table: _exchange(table, number), schema).withColumn("part", part_of("chunk")),
        "other-sums", counted, "part")
    discard(*counted)
    others = reduce(DataFrame.unionByName, known)
    ends = sorted(others.filter("chunk = -1").select("size", "sums").collect())
    common = _join_common(others.filter("chunk = -2 AND size > 0").select("size", "words", "sums").collect())
    mean = sum((np.frombuffer(r.sums) for r in ends), np.zeros(DIM)) / max(1, sum(r["size"] for r in ends))

    def pool(table: pa.Table, known: pa.Table) -> pa.Table:
        words = _words_of(table)
        vocabulary, place, sums = _context_sums(words)
        vectors = np.empty((len(vocabulary), DIM), np.float32)
        size, common_words, whole = common
        common_words = np.cumsum(_unpack(common_words, size)).view(np.uint64)
        _, own, at = np.intersect1d(vocabulary, common_words, assume_unique=True, return_indices=True)
        vectors[own] = _unit(_unit(_unpack(whole, size * DIM).reshape(-1, DIM)[at]) - mean)
        rare = np.delete(np.arange(len(vocabulary)), own)
        i = 0
        for row in known.sort_by("range").select(["size", "sums"]).to_pylist():
            k = rare[i:i + row["size"]]
            vectors[k] = _unit(_unit(sums[k] + _unpack(row["sums"], len(k) * DIM).reshape(-1, DIM)) - mean)
            i += len(k)
        del sums
        out = np.zeros((table.num_rows, WIDTH), np.float32)
        counts = np.diff(words.first)
        some = np.flatnonzero(counts)
        for d in range(DIM if len(some) else 0):
            own = vectors[:, d][place]
            beside = np.append(own[:-1] * own[1:], np.float32(0))
            beside[words.first[1:][some] - 1] = 0
            for k, x in enumerate((own, own * own, beside)):
                out[some, k * DIM + d] = np.add.reduceat(x, words.first[:-1][some]) / counts[some]
        out[:, -1] = np.log1p(counts) / 10
        return pa.table({"doc_id": table["doc_id"], "vector": pa.array([r.tobytes() for r in out], pa.binary())})

    vectors = _in_parts(lambda part: chunks.filter(part_of("chunk") == part).groupBy("chunk").cogroup(
        others.filter(F.col("part") == part).drop("part", "words").groupBy("chunk")).applyInArrow(
            pool, "doc_id long, vector binary"), "document-vectors", known)
    discard(*known)
    return reduce(DataFrame.unionByName, vectors)


@dataclass
class Network:
    """Two layers over scaled inputs; ``temperature`` divides the last output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((rows - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60,
        seed: int = 5) -> Network:
    """Train on four fifths of the rows (Adam, cross entropy), calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[:len(rows) // 5], order[len(rows) // 5:]
    net = Network(rows[used].mean(0), rows[used].std(0) + 1e-3, [
        rng.normal(0, np.sqrt(2 / rows.shape[1]), (rows.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)])
    first = [np.zeros_like(p) for p in net.layers]
    second = [np.zeros_like(p) for p in net.layers]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 256)):
            x, w1, b1, w2 = (rows[part] - net.mean) / net.scale, *net.layers[:3]
            inner = np.maximum(x @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + net.layers[3], -30, 30)))
                     - labels[part]) / len(part)
            back = np.outer(error, w2) * (inner > 0)
            grads = [x.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2,
                     error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(net.layers, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        raw = net.logits(rows[held])
        loss = lambda t: np.logaddexp(0, np.where(labels[held] > 0, -raw, raw) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of label 1.

    ``labels`` has (doc_id, quality); about ``most`` of its rows, chosen by hash, are used.
    """
    pooled = document_vectors(docs)
    known = pooled.join(labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
    share = min(1.0, most / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)
                          ).select("doc_id", "vector", "quality").collect()
    if not sample:
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    sample.sort(key=lambda r: (r.doc_id, r.vector))
    network = fit(np.array([np.frombuffer(r.vector, np.float32) for r in sample], np.float64),
                  np.array([r.quality for r in sample], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.float32).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(network.probability(rows.astype(np.float64)))],
                ["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id long, score double")
