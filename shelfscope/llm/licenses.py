"""License notices in texts, found by votes of word sequences for places in known notices.

Every text is cut into all runs of 2 and of 4 words. Each run's hash is joined with the places
where the known notices have the same words. A match votes for a diagonal: the text's word
where the notice would begin. A whole notice puts all its votes on one diagonal; words put in or
left out move the rest of them to a neighbouring one, so neighbours are merged. A merged span
counts if it holds a large enough share of the notice's word runs within about its length.

Short phrases vote by runs of two words and must stand there whole; longer notices vote by runs
of four and may be changed a little. Words are runs of characters other than ASCII punctuation,
blanks and control characters, with A-Z made small.

Null and empty texts have no words and no notices. Repeated rows stay repeated and get the same
result. An empty table gives an empty result. Of the input only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.words import NOT_ALPHANUMERIC, by_size, shingles, split_words
from shelfscope.session import ship_package, store

SHORT, LONG = 2, 4  # words in the runs that vote for phrases and for notices
LONGER = 1.25  # a changed notice may take this many times its words


class Notice(NamedTuple):
    """A known text, the label it stands for, and the share of it that must be found."""

    label: str
    text: str
    share: float = 0.7


# Names of licenses, which must stand in a text word for word.
PHRASES = [
    Notice("gpl", "gnu general public license", 1),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by", 1),
    Notice("mit", "mit license", 1),
]

# Opening or granting words of common licenses.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files (the \"Software\"), to deal in the Software "
                  "without restriction"),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                     "file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
                  "the GNU General Public License as published by the Free Software Foundation"),
    Notice("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                  "without fee is hereby granted, provided that the above copyright notice and this permission "
                  "notice appear in all copies"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                       "International License"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                       "International License"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", 1),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", 1),
]


def _runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, counts): runs of exactly ``size`` words, and each text's number of words."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    counts = np.diff(words.first)
    hashes, first = shingles(words, size)
    short = np.repeat(counts < size, np.diff(first))  # a shorter text is one run, which has no vote
    runs = np.where(counts < size, 0, np.diff(first))
    return hashes[~short], np.concatenate([[0], np.cumsum(runs)]), counts


def known_runs(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """(gram, notice, place): where the notices have which run of words.

    It is made from Arrow data, whose size Spark knows: so the join with all runs of the texts
    sends this table to every task as long as it is small, and deals out both sides beyond that.
    """
    tables = []
    for k, notice in enumerate(notices):
        own = pa.array([notice.text])
        hashes, _, counts = _runs(own, _votes_by(notice))
        if counts[0] < SHORT:
            raise ValueError(f"a notice needs two words: {notice.text!r}")
        tables.append(pa.table({
            "gram": hashes.astype(np.int64), "notice": np.full(len(hashes), k), "place": np.arange(len(hashes))}))
    return spark.createDataFrame(pa.concat_tables(tables))


def _votes_by(notice: Notice) -> int:
    return SHORT if notice.share == 1 else LONG


def _text_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, gram, at) for every run of words, and a row with ``n_words`` per text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_size(batch, "text", 1 << 20):
                rows = np.arange(piece.num_rows)
                for size in (0, SHORT, LONG):
                    if size:
                        hashes, first, _ = _runs(piece["text"], size)
                        of = np.repeat(rows, np.diff(first))
                        own = [pa.array(hashes.astype(np.int64)), pa.array(np.arange(len(of)) - first[of]),
                               pa.nulls(len(of), pa.int64())]
                    else:
                        counts, of = _runs(piece["text"], SHORT)[2], rows
                        own = [pa.nulls(len(of), pa.int64()), pa.nulls(len(of), pa.int64()), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(
                        [piece["doc_id"].take(pa.array(of)), piece["text_key"].take(pa.array(of)), *own],
                        ["doc_id", "text_key", "gram", "at", "n_words"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        cut, "doc_id long, text_key long, gram long, at long, n_words long")


def find_notices(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """(doc_id, n_words, found) for every row.

    ``found`` lists all places of notices: ``notice`` (position in ``notices``), ``label``,
    ``start`` (word, from 0), ``words`` and ``share``, the part of the notice that stands there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    row = ["doc_id", "text_key"]
    # Copies of a row vote for the same places, so each place of a notice is kept once.
    votes = store(_text_runs(docs).join(known_runs(spark, notices), "gram", "left").filter(
        "notice is not null or n_words is not null").groupBy(
            *row, "notice", (F.col("at") - F.col("place")).alias("diagonal")).agg(
                F.collect_set("place").alias("places"), F.max("n_words").alias("n_words"),
                F.count(F.lit(1)).alias("n")), "license-votes")

    sizes = [int(_runs(pa.array([n.text]), SHORT)[2][0]) for n in notices]
    about = spark.createDataFrame(pa.Table.from_pylist([
        {"notice": k, "label": n.label, "least": float(n.share), "size": size,
         "runs": size - _votes_by(n) + 1,
         "slack": 0 if n.share == 1 else max(1, round((LONGER - 1) * size))}
        for k, (n, size) in enumerate(zip(notices, sizes))]))
    along = Window.partitionBy(*row, "notice").orderBy("diagonal")
    near = F.col("diagonal") - F.lag("diagonal").over(along) <= F.col("slack")
    spans = votes.filter("notice is not null").join(about, "notice").withColumn(
        "new", F.when(near, 0).otherwise(1)).withColumn("span", F.sum("new").over(along)).groupBy(
            *row, "notice", "label", "least", "size", "runs", "slack", "span").agg(
                F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
                F.max(F.col("diagonal") + F.array_max("places")).alias("last")).withColumn(
                    "words", F.col("last") - F.col("start") + F.col("size") - F.col("runs") + 1).withColumn(
                        "share", F.size("places") / F.col("runs")).filter(
                            "share >= least and words <= size + slack")
    found = spans.groupBy(*row).agg(F.sort_array(F.collect_list(F.struct(
        "start", "notice", "label", "words", "share"))).alias("found"))

    texts = votes.filter("notice is null").select(
        *row, "n_words", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("copy"))
    other = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "found")
    return texts.join(other, texts["doc_id"].eqNullSafe(other["_id"]) & (texts["text_key"] == other["_key"]),
                      "left").select("doc_id", "n_words", F.coalesce("found", F.array().cast(
                          other.schema["found"].dataType)).alias("found"))
