"""Jobs over stored tables: one function per job, taking ``(spark, root)``.

Each reads whole tables below ``root``, runs one operator with its production settings and
returns one row per input row (or group) with ids, verdicts and checksums of the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import (
    decontaminate, language, licenses, near_duplicates, packing, quality_model, quality_rules, sharding,
    url_filter, warc)
from shelfscope.llm.url_filter import UrlRule
from shelfscope.session import fresh_dir, store
from shelfscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
URL_RULES = [
    UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"), UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def tokenizer_path() -> str:
    """The packing jobs' tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the adaptive quality rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    measured = store(quality_rules.measure(docs).drop("text"), "quality")
    limits = store(quality_rules.thresholds(measured), "quality-limits")
    return quality_rules.judge(measured, limits).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """The rule or the character models' verdict for every page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    found = decontaminate.find_benchmark(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(docs, tokenizer_path())


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back."""
    path = fresh_dir(spark, "warc")
    warc.archive_pages(read_table(spark, root, "pages").select("page_id", "url", "html"), path)
    return warc.page_records(spark, path)


def id_checksum(column: str = "doc_id") -> Column:
    """CRC-32 of an id as text, for dividing rows into folds; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is kept out of the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = id_checksum() % 4 == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality of every document; a third of the ids is kept out of the training."""
    held_out = id_checksum() % 3 == 1
    labels = read_table(spark, root, "labels").filter(~held_out)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_model.score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).drop("text_key", "set_key", "component_key")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    named = F.filter("found", lambda x: x["notice"] < len(licenses.PHRASES))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return licenses.find_notices(docs, licenses.PHRASES + licenses.NOTICES).withColumn(
        "named", named).select(
            "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
            F.array_min("named.start").alias("first_word"), F.array_max("named.start").alias("last_word"),
            labels(F.col("named")).alias("base_labels"), labels(F.col("found")).alias("labels"),
            F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of the runs and the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256
               ).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
