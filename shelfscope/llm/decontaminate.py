"""Find benchmark passages in documents with a distributed positional inverted index.

Documents are indexed in segments of a few megabytes. A segment lists, for each term in
it, the positions where the term stands. A phrase is found by starting from the positions
of its rarest term in the whole corpus, shifting them to where the phrase would begin, and
keeping those that the other terms, from rare to frequent, confirm. With ``slop`` above 0
a term may stand that many words off its place (a proximity match).

Each benchmark item is searched as all its runs of ``WINDOW`` words. Segments are searched
where they lie: a passage that very many documents share costs each of them its own
matches and no more. Benchmarks of any size are searched in blocks of bounded size.

Words are runs of letters and digits (all characters beyond ASCII count as letters), in
small letters. Null texts have no words and match nothing. An item of fewer words than a
window is one window. Repeated documents are judged row by row; of repeated item ids one is
named; an item without id marks words but is not named. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.words import NOT_ALPHANUMERIC, by_size, split_words
from shelfscope.session import ship_package, store

WINDOW = 10
PHRASES_PER_BLOCK = 100_000
INDEX = ("segment long, doc_ids array<long>, text_keys array<long>, first binary, "
         "terms binary, starts binary, positions binary")


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the positional index over ``doc_id`` and ``text``."""
    ship_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in by_size(batch, "text"):
                words = split_words(piece["text"], NOT_ALPHANUMERIC)
                order = np.argsort(words.hashes, kind="stable").astype(np.uint32)
                terms, starts = np.unique(words.hashes[order], return_index=True)
                cells = [pa.array([x.tobytes()], pa.binary()) for x in (
                    words.first.astype(np.int64), terms, starts.astype(np.uint32), order)]
                ids = [pa.array([piece[c].to_pylist()], pa.list_(pa.int64()))
                       for c in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *ids, *cells],
                    ["segment", "doc_ids", "text_keys", "first", "terms", "starts", "positions"])
                number += 1

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        segments, INDEX)


@dataclass
class Phrases:
    """Phrases as rows of term hashes (0 past the end), with item, length and, per row,
    the places of the terms from rare to frequent."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    rare_first: np.ndarray | None = None


def _phrases(items: list) -> Phrases:
    """All windows of the items, each distinct one once per item."""
    words = split_words(pa.array([r["text"] for r in items], pa.string()), NOT_ALPHANUMERIC)
    rows = {}
    for i in range(len(items)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        for at in range(max(1, len(own) - WINDOW + 1) if len(own) else 0):
            run = own[at:at + WINDOW]
            rows[i, run.tobytes()] = run
    table = np.zeros((len(rows), WINDOW), np.uint64)
    for k, run in enumerate(rows.values()):
        table[k, :len(run)] = run
    return Phrases(table, np.array([len(r) for r in rows.values()], np.int64),
                   np.array([i for i, _ in rows], np.int64))


def _corpus_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often each wanted term (sorted) occurs in the corpus."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                terms = np.frombuffer(row["terms"], np.uint64)
                starts = np.frombuffer(row["starts"], np.uint32).astype(np.int64)
                sizes = np.diff(np.append(starts, row["n"] // 4))
                at = np.searchsorted(terms, wanted)
                at[at == len(terms)] = 0
                if len(terms):
                    total += np.where(terms[at] == wanted, sizes[at], 0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    found = index.select("terms", "starts", F.octet_length("positions").alias("n")).mapInArrow(
        counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(wanted), np.int64)
    for r in found:
        out[r.term] = r.n
    return out


def find(phrases: Phrases, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray,
         slop: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """(phrase, first words of its matches) in one segment.

    ``starts`` ends with the number of positions.
    """
    if not len(terms) or not len(phrases.terms):
        return
    at = np.searchsorted(terms, phrases.terms)
    at[at == len(terms)] = 0
    there = (terms[at] == phrases.terms) | (np.arange(WINDOW) >= phrases.lengths[:, None])
    for k in np.flatnonzero(there.all(axis=1)):
        begins = None
        for place in phrases.rare_first[k, :phrases.lengths[k]]:
            term = at[k, place]
            own = positions[starts[term]:starts[term + 1]].astype(np.int64) - place
            if begins is None:
                begins = own
                continue
            near = np.searchsorted(own, begins - slop)
            near_ok = near < len(own)
            begins = begins[near_ok & (own[np.where(near_ok, near, 0)] <= begins + slop)]
            if not len(begins):
                break
        if len(begins):
            yield int(k), begins


def _search(index: DataFrame, phrases: Phrases, names: list, slop: int) -> DataFrame:
    """(segment, row, spans, items) of documents with a match."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                terms, first = np.frombuffer(row["terms"], np.uint64), np.frombuffer(
                    row["first"], np.int64)
                positions = np.frombuffer(row["positions"], np.uint32)
                starts = np.append(np.frombuffer(row["starts"], np.uint32).astype(np.int64),
                                   len(positions))
                found: dict[int, tuple[list, set]] = {}
                for k, begins in find(phrases, terms, starts, positions, slop):
                    docs = np.searchsorted(first, begins, "right") - 1
                    ends = begins + phrases.lengths[k]
                    for doc, a, b in zip(docs, begins, ends):
                        if doc >= 0 and b <= first[doc + 1] and a >= first[doc]:
                            spans, items = found.setdefault(int(doc), ([], set()))
                            spans.append({"start": int(a - first[doc]), "end": int(b - first[doc])})
                            items.add(names[phrases.items[k]])
                if found:
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": row["segment"], "row": d, "spans": s,
                          "items": sorted(x for x in it if x is not None)}
                         for d, (s, it) in found.items()], schema=schema)

    schema = pa.schema([
        ("segment", pa.int64()), ("row", pa.int32()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string()))])
    return index.select("segment", "first", "terms", "starts", "positions").mapInArrow(
        hits, "segment long, row int, spans array<struct<start:long,end:long>>, items array<string>")


def covered(spans: Column) -> Column:
    """Number of words inside any of the (start, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("n"),
        F.greatest(x["end"], s["upto"]).alias("upto")), lambda s: s["n"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, text_key, n_words, spans, n_hit, items) for every row of ``docs``.

    ``spans`` are the matches (first word from 0, end), ``items`` the ids of the items found,
    as sorted strings. ``text_key`` is ``xxhash64(text)`` and tells rows of equal id apart.
    """
    index = store(build_index(docs), "positional-index")
    blocks = max(1, -(-benchmark.agg(F.sum(F.octet_length("text") / 4)).first()[0] // PHRASES_PER_BLOCK)
                 if benchmark.count() else 1)
    found = None
    for block in range(int(blocks)):
        items = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(int(blocks))) == block).select(
            F.col("item_id").cast("string"), "text").filter(F.col("text").isNotNull()).collect()
        phrases = _phrases(items)
        vocabulary = np.unique(phrases.terms)
        counts = _corpus_counts(index, vocabulary)
        rarity = counts[np.searchsorted(vocabulary, phrases.terms)] if len(items) else phrases.terms
        rarity = np.where(np.arange(WINDOW) < phrases.lengths[:, None], rarity, np.iinfo(np.int64).max)
        phrases.rare_first = np.argsort(rarity, axis=1, kind="stable")
        part = _search(index, phrases, [r["item_id"] for r in items], slop)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("segment", "row").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = len(r["doc_ids"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["segment"]] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array(r["doc_ids"], pa.int64()), pa.array(r["text_keys"], pa.int64()),
                     pa.array(np.diff(np.frombuffer(r["first"], np.int64)))],
                    ["segment", "row", "doc_id", "text_key", "n_words"])

    rows = index.select("segment", "doc_ids", "text_keys", "first").mapInArrow(
        listed, "segment long, row int, doc_id long, text_key long, n_words long")
    return rows.join(merged, ["segment", "row"], "left").select(
        "doc_id", "text_key", "n_words", "spans",
        F.coalesce(covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
