"""Catalog reports over the legacy daily snapshots (``daily_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import legacy_reports as R
from shelfscope.sources.tables import daily_catalog


def controller_support_share(spark: SparkSession, root: str) -> DataFrame:
    return R.controller_support_share(daily_catalog(spark, root))


def drm_share(spark: SparkSession, root: str) -> DataFrame:
    return R.drm_share(daily_catalog(spark, root))


def release_date_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.release_date_counts(daily_catalog(spark, root))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.price_distribution(daily_catalog(spark, root))


def product_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.product_type_counts(daily_catalog(spark, root))


def os_compatibility(spark: SparkSession, root: str) -> DataFrame:
    return R.os_compatibility(daily_catalog(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.category_counts(daily_catalog(spark, root))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_counts(daily_catalog(spark, root))


def release_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.release_year_counts(daily_catalog(spark, root))


def any_drm_share(spark: SparkSession, root: str) -> DataFrame:
    return R.any_drm_share(daily_catalog(spark, root))


def genre_price_avg(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_price_avg(daily_catalog(spark, root))


def genre_price_median(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_price_median(daily_catalog(spark, root))


def genre_price_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_price_median_approx(daily_catalog(spark, root))


def genre_price_mode(spark: SparkSession, root: str) -> DataFrame:
    return R.genre_price_mode(daily_catalog(spark, root))


def category_price_avg(spark: SparkSession, root: str) -> DataFrame:
    return R.category_price_avg(daily_catalog(spark, root))


def category_price_median(spark: SparkSession, root: str) -> DataFrame:
    return R.category_price_median(daily_catalog(spark, root))


def category_price_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return R.category_price_median_approx(daily_catalog(spark, root))


def category_price_mode(spark: SparkSession, root: str) -> DataFrame:
    return R.category_price_mode(daily_catalog(spark, root))


def top_genres(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.top_genres(daily_catalog(spark, root), n)


def top_categorys(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.top_categorys(daily_catalog(spark, root), n)


def top_genre_price_stats(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.top_genre_price_stats(daily_catalog(spark, root), n)


def top_category_price_stats(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return R.top_category_price_stats(daily_catalog(spark, root), n)
