"""Stretches of a text that repeat themselves, such as a sentence said over and over.

A run is a stretch of words in which the words ``period`` places apart are equal, at least
two periods and LEAST words long, and which no neighbouring word extends. Each run is given
with its smallest period.

Every stretch of 4, 8, 16 ... words has a name, made from the names of its halves, and equal
stretches have equal names. A run whose period is at least the length of such a stretch, but
less than twice it, holds one that occurs again just one period later. Occurrences that lie
within half a length of each other are evenly spaced, so of each such series only the first
one need be looked at, which leaves three distances at most for each place. They are proposed
as periods, checked and extended word by word. A stretch that occurs once in its document is
dropped from all greater lengths, so texts without repeats cost little more than one look.

Texts are handled one by one, whole, and without any exchange between tasks. Null and empty
texts have no words and no runs; repeated rows stay repeated; an empty table gives an empty
result. Of the input only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.words import by_size, mix, split_words, text_bytes
from shelfscope.session import ship_package

LEAST = 12
SHORTEST = 4  # words in the shortest named stretches; they also show all smaller periods


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs from the places ``at`` of stretches of ``size`` words."""
    order = np.argsort(name, kind="stable")
    at, name = at[order], name[order]
    again = name[1:] == name[:-1]
    gap = at[1:] - at[:-1]
    heads = np.flatnonzero(np.concatenate([[True], ~again | (2 * gap > size)]))
    ahead = np.searchsorted(heads, np.arange(len(at)), "right")
    followers = [heads[np.minimum(ahead + k, len(heads) - 1)] for k in range(3)]
    least = size
    if size == SHORTEST:
        followers.append(np.minimum(np.arange(len(at)) + 1, len(at) - 1))
        least = 1
    places, periods = [], []
    for f in followers:
        period = at[f] - at
        fits = (name[f] == name) & (period >= least) & (period < 2 * size)
        places.append(at[fits])
        periods.append(period[fits])
    return np.concatenate(places), np.concatenate(periods)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items of two equally long arrays are equal."""
    done, step = 0, 16
    while done < len(left):
        differ = left[done:done + step] != right[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return len(left)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, sorted; text i has words first[i]:first[i+1]."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(np.arange(len(words)) + SHORTEST <= first[1:][text]) if len(words) else text
    pairs = mix(words[:-1] + mix(words[1:])) if len(words) else words
    name = mix(pairs[at] + mix(pairs[at + 2] + text[at].astype(np.uint64)))
    size, proposed = SHORTEST, []
    while True:
        _, name, often = np.unique(name, return_inverse=True, return_counts=True)
        repeated = often[name] > 1
        at, name = at[repeated], name[repeated]
        if not len(at):
            break
        proposed.append(_proposals(at, name, size))
        other = np.minimum(np.searchsorted(at, at + size), len(at) - 1)
        whole = (at[other] == at + size) & (text[at[other]] == text[at])
        name = name[whole] * (int(name.max()) + 1) + name[other[whole]]
        at, size = at[whole], 2 * size

    if not proposed:
        return np.zeros((0, 4), np.int64)
    places, periods = (np.concatenate(x) for x in zip(*proposed))
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    new = np.ones(len(places), bool)
    new[1:] = (periods[1:] != periods[:-1]) | (places[1:] > places[:-1] + 1)
    found: dict[tuple[int, int], int] = {}
    last, end = 0, 0
    for place, period in zip(places[new].tolist(), periods[new].tolist()):
        if period == last and place < end:
            continue  # inside the run just found
        low, high = int(first[text[place]]), int(first[text[place] + 1])
        last, end = period, place + _agreeing(words[place:high - period], words[place + period:high])
        start = place - _agreeing(words[low:place][::-1], words[low + period:place + period][::-1])
        length = end - start + period
        if length >= max(LEAST, 2 * period):
            found.setdefault((start, length), period)  # smaller periods come first
    rows = np.array([(text[s], s - first[text[s]], n, p) for (s, n), p in sorted(found.items())], np.int64)
    return rows.reshape(-1, 4)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row.

    ``runs`` are sorted by start, then period. ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_size(batch, "text"):
                words = split_words(piece["text"], fold_case=False)
                runs = find_runs(words.hashes, words.first)
                drop = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(drop, words.first[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
                np.add.at(drop, words.first[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
                kept = np.cumsum(drop)[:-1] == 0
                cut = np.searchsorted(runs[:, 0], np.arange(piece.num_rows + 1))
                data, offsets = text_bytes(piece["text"])
                texts = []
                for i in range(piece.num_rows):
                    own = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    if cut[i] < cut[i + 1]:
                        own = [own[k] for k in np.flatnonzero(kept[words.first[i]:words.first[i + 1]])]
                    texts.append(b" ".join(own))
                lists = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(np.diff(words.first)), lists,
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                  "collapsed string")
