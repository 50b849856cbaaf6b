"""Token ids of whole texts, with a memory of words already seen.

A tokenizer that drops white space encodes a text as the sum of its words, and texts repeat
their words. Each worker process then encodes a word once, for all its tasks, and puts texts
together from known ids with a few numpy passes. Other tokenizers get whole texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfscope.llm.words import split_words

REMEMBERED = 3_000_000  # words; about 40 bytes each
AT_ONCE = 4096  # words the tokenizer gets in one call: its answers take a kilobyte each


class TextEncoder:
    """Encodes Arrow string columns with the tokenizer in a file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        probe = ["Some words", "Some", "words", " \n words\t"]
        whole, one, two, padded = self._encode(probe)
        self.by_word = whole == one + two and padded == two
        self._forget()

    def _forget(self) -> None:
        """Start with no known word: word ``i`` has ``pool[begin[i]:begin[i] + size[i]]``."""
        self.keys = np.zeros(0, np.uint64)  # ascending
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Add unknown words; ``keys`` are ascending."""
        size, pool = np.zeros(len(texts), np.int32), [self.pool]
        for i in range(0, len(texts), AT_ONCE):
            ids = self._encode(texts[i:i + AT_ONCE])
            size[i:i + len(ids)] = [len(x) for x in ids]
            pool.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        begin = len(self.pool) + np.cumsum(size, dtype=np.int64) - size
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.begin, begin), (self.size, size)))
        self.pool = np.concatenate(pool)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): ``ids[first[i]:first[i + 1]]`` are those of text i; null is empty."""
        if not self.by_word:
            lists = self._encode([t or "" for t in texts.to_pylist()])
            first = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
            return np.concatenate([np.zeros(0, np.uint32), *map(np.uint32, lists)]), first
        words = split_words(texts, fold_case=False)
        distinct, sample, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.keys, assume_unique=True))
        if len(self.keys) + len(new) > REMEMBERED:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            data = words.data.tobytes()
            starts, ends = words.starts[sample[new]], words.ends[sample[new]]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(starts, ends)])
        word = np.searchsorted(self.keys, distinct)[each]
        counts = self.size[word].astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(upto[-1]) + np.repeat(self.begin[word] - upto[:-1], counts)
        return self.pool[at], upto[words.first]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this process, which keeps its known words from task to task."""
    return TextEncoder(path)
