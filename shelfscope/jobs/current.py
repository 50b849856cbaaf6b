"""Jobs over product-detail responses: the typed catalog, the current catalog and its analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import current_catalog as C
from shelfscope.plans import makers, marker_words, requirements
from shelfscope.plans.catalog_history import price_index_by_day as price_index
from shelfscope.schema import TYPED_COLUMNS
from shelfscope.session import fresh_dir, store
from shelfscope.sources import payloads as P
from shelfscope.sources.tables import all_responses, payloads


def typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted responses, typed, with the helper columns (body, sent texts)."""
    return P.typed_catalog(payloads(spark, root), extras=True)


def current_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The current catalog with all typed and helper columns, or only ``columns`` when given.

    Naming the columns an analysis reads keeps the others out of the per-app aggregate,
    so they are neither extracted from the bodies nor shuffled.
    """
    return C.current_products(payloads(spark, root), *(
        columns or (*TYPED_COLUMNS, *(c for c in P.EXTRA_COLUMNS if c != "body"))))


def build_typed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalog as written beside the quarantine of rejected responses."""
    return P.write_validated(payloads(spark, root), fresh_dir(spark, "typed-catalog"))[0]


def quarantine_rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The rejected responses as written beside the typed catalog."""
    return P.write_validated(payloads(spark, root), fresh_dir(spark, "typed-catalog"))[1]


def publisher_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.publisher_product_counts(current_rows(spark, root, "publishers"))


def developer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.developer_product_counts(current_rows(spark, root, "developers"))


def supported_language_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.supported_language_counts(current_rows(spark, root, "supported_languages"))


def language_support_by_type(spark: SparkSession, root: str) -> DataFrame:
    return C.language_support_by_type(current_rows(spark, root, "product_type", "supported_languages"))


def dlc_counts_per_base_game(spark: SparkSession, root: str) -> DataFrame:
    return C.dlc_counts_per_base_game(current_rows(spark, root, "dlc"))


def orphan_content(spark: SparkSession, root: str) -> DataFrame:
    return C.orphan_content(current_rows(spark, root, "product_type", "full_game_app_id", "full_game_app_id_text", "full_game_name"))


def genre_metacritic_avg(spark: SparkSession, root: str) -> DataFrame:
    return C.genre_metacritic_avg(current_rows(spark, root, "genres", "metacritic_score"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.genre_pair_counts(current_rows(spark, root, "genres"))


def releases_per_year_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return C.releases_per_year_by_genre(current_rows(spark, root, "release_date", "genres"))


def price_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    return C.price_stats_by_type(current_rows(spark, root, "product_type", "price"))


def price_format_mix(spark: SparkSession, root: str) -> DataFrame:
    return C.price_format_mix(current_rows(spark, root, "price"))


def platform_support_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return C.platform_support_by_genre(current_rows(spark, root, "genres", "windows_compatible", "mac_compatible", "linux_compatible"))


def controller_support_by_year(spark: SparkSession, root: str) -> DataFrame:
    return C.controller_support_by_year(current_rows(spark, root, "release_date", "controller_support"))


def metacritic_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return C.metacritic_score_distribution(current_rows(spark, root, "metacritic_score"))


def required_age_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.required_age_counts(current_rows(spark, root, "required_age"))


def approx_price_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return C.approx_price_quantiles_by_type(current_rows(spark, root, "product_type", "price"))


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    return C.price_change_history(typed_rows(spark, root))


def genre_marker_words(spark: SparkSession, root: str) -> DataFrame:
    """The words that set each genre's descriptions apart."""
    return marker_words.genre_marker_words(current_rows(spark, root, "genres", "short_description"))


def merge_maker_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every developer and publisher name with the maker it stands for."""
    return makers.merge_maker_spellings(current_rows(spark, root, "developers", "publishers"))


def typed_pc_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Memory and storage that products ask for, in GB."""
    return requirements.typed_pc_requirements(
        current_rows(spark, root, "pc_requirements_min", "pc_requirements_max"))


def recover_loosely_typed_fields(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog with loosely typed fields filled in, written as a table."""
    current = current_rows(spark, root, *TYPED_COLUMNS, "loosely_read")
    return store(C.fill_loosely_typed(current), "recovered-catalog")


def price_index_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The store's price level per day, over first and later fetches."""
    return price_index(all_responses(spark, root))
