"""Hashes of all words in a batch of texts, computed on whole byte buffers.

Tasks that compare texts by their words do not need the words themselves, only a value
that is equal exactly when they are. Here every word of an Arrow string column becomes a
64-bit hash with a few numpy passes over the column's bytes, so no Python object is made
per word. Words are maximal runs of bytes outside a separator set; ASCII capitals count as
small letters. UTF-8 keeps all bytes of other letters above 0x7F, so byte sets suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(
    b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C13
_M64 = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_ORDER = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n-1, modulo 2 ** 64."""
    out = np.ones(max(n, 1), np.uint64)
    filled, factor = 1, base & _M64
    while filled < n:
        take = min(filled, n - filled)
        out[filled:filled + take] = out[:take] * np.uint64(factor)
        filled += take
        factor = factor * factor & _M64
    return out


_UP = _powers(_BASE, BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch: ``hashes`` in text order, ``first[i]:first[i+1]`` those of text i.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets) of a string column; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE,
                fold_case: bool = True) -> Words:
    """Find and hash every word of every text."""
    data, offsets = text_bytes(texts)
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    values = np.where(is_word, _BYTE_VALUES, np.uint64(0))
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]

    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a word never runs on from the text before
    after = before[1:].copy()
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[:len(data)]) + 1

    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[j - 1] - low)
        up, down = (_UP, _DOWN) if size <= BLOCK else (
            _powers(_BASE, size), _DOWN)  # one word longer than a block starts at power 0
        at = starts[i:j] - low
        sums = np.add.reduceat(values[data[low:low + size]] * up[:size], at)
        hashes[i:j] = sums * down[at]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of all runs of n words; a text of fewer words is one run."""
    total, counts = len(words.hashes), np.diff(words.first)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not total:
        return np.zeros(0, np.uint64), first
    padded = np.concatenate([words.hashes, np.zeros(n - 1, np.uint64)])
    sums = np.zeros(total, np.uint64)
    for k in range(n):
        sums += padded[k:k + total] * _ORDER[k]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    out = sums[at]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        out[first[i]] = (own * _ORDER[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first


def by_size(table: pa.RecordBatch, column: str, most: int = 4 << 20) -> list[pa.RecordBatch]:
    """Cut a batch so that texts of one piece hold at most ``most`` bytes, or are one row."""
    _, offsets = text_bytes(table[column])
    pieces, i = [], 0
    while i < table.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        pieces.append(table.slice(i, j - i))
        i = j
    return pieces
