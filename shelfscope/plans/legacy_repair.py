"""Mending legacy catalog rows that bare commas had shifted, and using them to fill gaps.

The old snapshots wrote web addresses and copy-protection notices without quotes. A comma in
one of them cut the field in two and moved all later fields one column to the right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_release_date
from shelfscope.functions.tags import split_tags
from shelfscope.plans.quality import split_shifted_rows
from shelfscope.schema import FIELD_NAMES, RAW_SCHEMA

# Columns of the completed catalog that both sources fill.
COMPLETED = (
    "product_type", "product_name", "controller_support", "price", "windows_compatible", "mac_compatible",
    "linux_compatible", "release_date", "drm", "categories", "genres")


def _moved_left(raw: DataFrame, when: Column, joined: str, first: str) -> DataFrame:
    """Where ``when`` holds, put ``first`` back into ``joined`` and move all later columns left."""
    names = [c for c in raw.columns if c in FIELD_NAMES]
    later = names[names.index(first):]
    new = {joined: F.concat(joined, F.lit(","), first),
           **{c: F.col(following) for c, following in zip(later, later[1:])},
           later[-1]: F.lit(None).cast("string")}
    return raw.select(*[F.when(when, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
                        for c in raw.columns])


def repair_shifted_rows(raw: DataFrame, notices: DataFrame) -> DataFrame:
    """``raw`` with shifted fields moved back, and ``repairs``, how many shifts were found.

    A cut web address shows in a critic score that is a platform flag. A cut notice shows when
    its two parts make one of the ``notices`` (column ``drm``) that the store is known to send.
    The last field of a shifted row was lost.
    """
    cut_site = F.col("metacritic_score").isin("true", "false") & F.col("website").isNotNull() & F.col(
        "pc_requirements_min").isNotNull()
    rows = raw.withColumn("_site", F.coalesce(cut_site, F.lit(False)))
    rows = _moved_left(rows, F.col("_site"), "website", "pc_requirements_min")
    known = notices.select(F.col("drm").alias("_notice")).filter(F.col("_notice").contains(",")).distinct()
    rows = rows.join(known, F.concat("drm", F.lit(","), "categories") == F.col("_notice"), "left")
    rows = _moved_left(rows, F.col("_notice").isNotNull(), "drm", "categories")
    return rows.withColumn("repairs", F.col("_site").cast("int") + F.col("_notice").isNotNull().cast("int")
                           ).drop("_site", "_notice")


def _legacy_columns() -> list[Column]:
    """Legacy texts as the typed columns of COMPLETED."""
    def flag(name: str) -> Column:
        return F.when(F.col(name) == "true", True).when(F.col(name) == "false", False)

    def tags(name: str) -> Column:
        return F.coalesce(F.filter(split_tags(F.col(name)), lambda t: t != ""), F.array().cast("array<string>"))

    typed = {"release_date": parse_release_date(F.col("release_date")),
             **{c: flag(c) for c in COMPLETED if c.endswith("_compatible")},
             **{c: tags(c) for c in ("categories", "genres")}}
    return [typed.get(c, F.col(c)).alias(c) for c in COMPLETED]


def complete_catalog(current: DataFrame, repaired: DataFrame) -> DataFrame:
    """(app_id, source, ...): the current catalog, and products that only old snapshots hold.

    Of a product's old rows that are still sound the latest counts; among equally late ones the
    greatest, compared column by column. Products without a sound row are left out.
    """
    sound, _ = split_shifted_rows(repaired)
    texts = [c for c in RAW_SCHEMA.names if c != "app_id"]
    latest = sound.join(current.select("app_id"), "app_id", "left_anti").groupBy("app_id").agg(
        F.max(F.struct("snapshot_date", *[c for c in repaired.columns if c in texts])).alias("row"))
    legacy = latest.select("app_id", "row.*").select("app_id", F.lit("legacy").alias("source"), *_legacy_columns())
    return current.select("app_id", F.lit("response").alias("source"), *COMPLETED).unionByName(legacy)
