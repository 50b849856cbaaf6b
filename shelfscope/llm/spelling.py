"""Spelling variants: words that are one edit apart, found through pairs of trie nodes.

All words are put in two tries, one read forwards and one backwards. A node is numbered by a
64-bit hash of the letters that lead to it, so tasks number nodes alike without a shared trie.
Leaving out one letter of a word gives a pair of nodes: the one before the gap in the forward
trie, the one behind it in the backward trie. So does every place between two letters. Two
words differ by one replaced letter exactly if they share a pair with a letter left out, and
by one inserted letter if a pair with a letter left out equals one between letters. No words
are compared with each other to find that out: equal pairs meet in one grouping, whose groups
hold at most one word for each letter of the alphabet, and one more.

Words are maximal runs of letters from A to ÿ, with A-Z made small. Null and empty texts have
none, repeated rows count again, and an empty table gives an empty result. Only ``text`` is read,
unless texts are changed before their words are counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import store

WORD = re.compile("[a-zÀ-ÿ]+")
SMALL_LETTERS = bytes(range(256)).replace(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HELD = 200_000  # words that a task counts before it passes the counts on


def count_words(docs: DataFrame, letters: int = 5, times: int = 3,
                change: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """(word, n) of all words with at least ``letters`` letters and ``times`` occurrences.

    ``change`` may clean the texts first. It gets batches of all columns and returns some with
    ``text``. It runs in the process that counts, so texts are held only once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = {w: n for w, n in found.items() if len(w) >= letters}
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                ["word", "n"])

        for batch in change(batches) if change else batches:
            for text in batch["text"].cast(pa.binary()):
                if text.is_valid:
                    found.update(WORD.findall(text.as_py().translate(SMALL_LETTERS).decode()))
                if len(found) >= HELD:
                    yield passed_on()
        yield passed_on()

    return (docs if change else docs.select("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= times)


def _node_pairs() -> Column:
    """The node pairs of ``word``: with a letter left out, and between letters.

    Leaving out either of two equal neighbours gives the same word; ``first`` marks one of them.
    """
    word, size = F.col("word"), F.length("word")

    def pair(i: Column, skipped: int) -> list[Column]:
        return [F.xxhash64(F.substring(word, F.lit(1), i)).alias("before"),
                F.xxhash64(F.substring(word, i + 1 + skipped, size)).alias("behind")]

    left_out = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        *pair(i, 1), F.lit(True).alias("skips"),
        ((i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))).alias("first")))
    between = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        *pair(i, 0), F.lit(False).alias("skips"), F.lit(False).alias("first")))
    return F.concat(left_out, between)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near): how many words are one edit away, and the most frequent one.

    ``near`` has that word and its ``n``; of equally frequent ones it is the first in
    code-point order. It is null without any.
    """
    groups = words.select("word", "n", F.inline(_node_pairs())).groupBy("before", "behind").agg(
        F.collect_list(F.struct("word", "n", "skips", "first")).alias("own")
    ).filter((F.size("own") > 1) & F.exists("own", lambda x: x["skips"]))

    def met(x: Column) -> Column:
        near = F.filter("own", lambda y: F.when(
            x["skips"] & y["skips"], x["word"] != y["word"]).otherwise(
                (x["skips"] & x["first"]) | (y["skips"] & y["first"])))
        return F.struct(
            x["word"].alias("word"), x["n"].alias("n"), F.size(near).cast("long").alias("n_near"),
            F.array_min(F.transform(near, lambda y: F.struct(
                (-y["n"]).alias("less"), y["word"].alias("word")))).alias("near"))

    found = groups.select(F.inline(F.transform("own", met))).filter("n_near > 0")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                        F.lit(None).cast("struct<less: long, word: string>").alias("near"))
    return none.unionByName(found).groupBy("word").agg(
        F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near")
    ).withColumn("near", F.when(F.col("near").isNotNull(), F.struct(
        F.col("near.word").alias("word"), (-F.col("near.less")).alias("n"))))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for words with their counts.

    ``form`` is the most frequent word one edit away, if it occurs at least ``ratio`` times as
    often; ``root`` is where following forms ends. Counts grow with each form, so it does end,
    and each round below doubles the steps that are followed.
    """
    if ratio < 2:
        raise ValueError("forms must occur at least twice as often as their variants")
    near = store(neighbours(store(words, "words")), "neighbours")
    frequent = F.col("near.n") >= ratio * F.col("n")
    forms = near.select("word", "n", "n_near", F.when(frequent, F.col("near.word")).alias("form"),
                        F.when(frequent, F.col("near.n")).alias("form_n"))
    roots = store(forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
