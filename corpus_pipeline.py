"""From raw documents to packed training sequences, in five stored stages.

Each stage works on all documents that the one before it kept. All but the last return the
columns of the documents as they came, whatever their names. A document is dropped when

1. its language cannot be told (no letters, or a text unlike those of any known language),
2. it fails the adaptive quality rules,
3. it is a near copy of a document with a smaller id,
4. it contains a passage of a benchmark item;

5. what is left is tokenized and packed.

Rows are told apart by id and text, so rows of equal id are judged by their own texts.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    decontaminate, jobs, language, near_duplicates, packing, quality_rules)
from shelfscope.session import discard, store
from shelfscope.sources.tables import read_table

LEAST_FIT = 0.05  # texts in a known language have about 1, others about 0


_unfinished: list[DataFrame] = []


def _stage(function):
    """Delete what the stage before stored on its way: its result has been written by now."""
    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(*_unfinished)
        _unfinished.clear()
        return function(spark, docs, sf_dir)
    return run_stage


def _keep(df: DataFrame, purpose: str) -> DataFrame:
    """Store a table that only this stage needs."""
    _unfinished.append(store(df, purpose))
    return _unfinished[-1]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text are among (doc_id, text_key)."""
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_text"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone_id"])
                     & (F.xxhash64(docs["text"]) == gone["_gone_text"]), "left_anti")


@_stage
def tell_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    model = language.train(docs.select("text", "lang"))
    known = language.classify(docs.select(F.struct("*").alias("_row")), model, "_row", within="_row")
    return known.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("fit") >= LEAST_FIT)).select("_row.*")


@_stage
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the adaptive quality rules."""
    whole = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    measured = _keep(quality_rules.measure(whole).drop("text"), "measured")
    limits = _keep(quality_rules.thresholds(measured), "quality-limits")
    return quality_rules.judge(measured, limits).filter("kept").select("_row.*")


@_stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows without an id come last; among equal ids the smallest hash of the text decides.
    """
    rows = _keep(near_duplicates.near_duplicates(docs).filter(F.col("set_key").isNotNull()),
                 "groups")
    first = rows.groupBy("component_key").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")).select(
            F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_text"))
    left = _without(docs, rows.join(first, F.col("doc_id").eqNullSafe(F.col("_id"))
                                    & (F.col("text_key") == F.col("_text")), "left_anti"))
    # The same row may be stored several times; such rows are few and are reduced apart.
    repeated = rows.groupBy("doc_id", "text_key").count().filter("count > 1").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    again = left.join(repeated, left["doc_id"].eqNullSafe(repeated["_id"])
                      & (F.xxhash64(left["text"]) == repeated["_text"]), "left_semi")
    return _without(left, repeated.select(F.col("_id").alias("doc_id"), F.col("_text").alias("text_key"))
                    ).unionByName(again.dropDuplicates(["doc_id", "text"]))


@_stage
def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter("n_hit > 0"))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents and their places in training sequences."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("language", tell_language),
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
