"""Product-detail responses: validation, rejection reasons and the typed catalog.

A response body is ``{"<id>": {"success": true, "data": {...}}}``. Each body is parsed once
into a variant; the object under the requested id's own member is cast to a struct whose
members stay variants, and every field is then read strictly (see ``functions.json``).

Everything here is a projection, so validation runs inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_release_date
from shelfscope.functions.json import (
    as_array,
    as_bigint,
    as_bigint_array,
    as_boolean,
    as_int,
    as_object,
    as_string,
    as_string_array,
    description_list,
    descriptions_are_strings,
    integer_text,
    is_string,
    is_string_array,
    loose_boolean,
    loose_integer,
    loose_integer_array,
    parse_document,
)
from shelfscope.schema import TYPED_COLUMNS

# Members of `data` that the catalog reads; each is kept as a variant until read strictly.
DATA_MEMBERS: tuple[str, ...] = (
    "type", "name", "required_age", "controller_support", "dlc", "short_description",
    "detailed_description", "fullgame", "supported_languages", "header_image", "website",
    "pc_requirements", "developers", "publishers", "demos", "price_overview", "platforms",
    "metacritic", "achievements", "release_date", "drm_notice", "categories", "genres",
)

# Rejection reasons, in the order they are tested.
REASONS: tuple[str, ...] = ("no_body", "bad_json", "no_data", "bad_required", "bad_tag")

# Helper columns kept beside the typed fields for jobs that need the sent text. A further one,
# ``loosely_read``, holds fields that may have been sent in another JSON type.
EXTRA_COLUMNS: tuple[str, ...] = (
    "body", "release_date_text", "full_game_app_id_text", "detailed_description",
)


def evaluate_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Append columns that are computed exactly once per row.

    The columns come out of a one-row generator, so later filters on anything derived from
    them cannot be pushed below it and re-evaluate the expression (Catalyst inlines a
    projected expression into every filter that is pushed through the projection).
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``data``: the object under the requested id's member, as a struct of variants.

    ``data`` is NULL when the body does not parse, the top level is not an object, the
    id's member is missing or ``data`` is not an object. ``parsed`` tells parsing apart.
    Each body is parsed once.
    """
    struct = ",".join(f"`{m}`:variant" for m in DATA_MEMBERS)
    columns = payloads.columns
    docs = evaluate_once(payloads, parse_document(F.col("body")).alias("_doc"))
    members = F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")
    entry = F.try_element_at(members, F.col("app_id").cast("string"))
    return evaluate_once(
        docs.select(*columns, "_doc", F.col("_doc").isNotNull().alias("parsed")),
        F.try_variant_get(entry, "$.data", f"struct<{struct}>").alias("data"),
    ).drop("_doc")


def rejection_reason(body: Column, parsed: Column, data: Column) -> Column:
    """The first reason a response fails validation, or NULL when it is accepted."""
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit("no_body"))
        .when(~parsed, F.lit("bad_json"))
        .when(data.isNull(), F.lit("no_data"))
        .when(
            ~(is_string(data["type"]) & is_string(data["name"])
              & is_string_array(data["publishers"])),
            F.lit("bad_required"),
        )
        .when(
            ~(descriptions_are_strings(data["categories"])
              & descriptions_are_strings(data["genres"])),
            F.lit("bad_tag"),
        )
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``data`` and ``reason`` (NULL when accepted)."""
    parsed = parse_payloads(payloads)
    return parsed.withColumn(
        "reason", rejection_reason(F.col("body"), F.col("parsed"), F.col("data"))
    )


def typed_fields(data: Column) -> list[Column]:
    """The 27 typed fields (minus app_id) plus the helper columns, read from ``data``."""
    fullgame = as_object(data["fullgame"], ("appid", "name"))
    pc = as_object(data["pc_requirements"], ("minimum", "recommended"))
    demos = as_object(data["demos"], ("appid",))
    price = as_object(data["price_overview"], ("final_formatted",))
    platforms = as_object(data["platforms"], ("windows", "mac", "linux"))
    metacritic = as_object(data["metacritic"], ("score",))
    achievements = as_object(data["achievements"], ("total",))
    release = as_object(data["release_date"], ("date",))
    release_text = as_string(release["date"])
    return [
        as_string(data["type"]).alias("product_type"),
        as_string(data["name"]).alias("product_name"),
        as_int(data["required_age"]).alias("required_age"),
        as_string(data["controller_support"]).alias("controller_support"),
        as_bigint_array(data["dlc"]).alias("dlc"),
        as_string(data["short_description"]).alias("short_description"),
        as_bigint(fullgame["appid"]).alias("full_game_app_id"),
        as_string(fullgame["name"]).alias("full_game_name"),
        as_string(data["supported_languages"]).alias("supported_languages"),
        as_string(data["header_image"]).alias("header_image"),
        as_string(data["website"]).alias("website"),
        as_string(pc["minimum"]).alias("pc_requirements_min"),
        as_string(pc["recommended"]).alias("pc_requirements_max"),
        as_string_array(data["developers"]).alias("developers"),
        as_string_array(data["publishers"]).alias("publishers"),
        as_string(demos["appid"]).alias("demo"),
        as_string(price["final_formatted"]).alias("price"),
        as_boolean(platforms["windows"]).alias("windows_compatible"),
        as_boolean(platforms["mac"]).alias("mac_compatible"),
        as_boolean(platforms["linux"]).alias("linux_compatible"),
        as_int(metacritic["score"]).alias("metacritic_score"),
        as_int(achievements["total"]).alias("achievement_count"),
        parse_release_date(release_text).alias("release_date"),
        as_string(data["drm_notice"]).alias("drm"),
        description_list(data["categories"]).alias("categories"),
        description_list(data["genres"]).alias("genres"),
        release_text.alias("release_date_text"),
        as_string(fullgame["appid"]).alias("full_game_app_id_text"),
        as_string(data["detailed_description"]).alias("detailed_description"),
    ]


def loosely_read(data: Column) -> Column:
    """Fields that may have been sent in another JSON type, such as numbers as text, in column order."""
    fullgame = as_object(data["fullgame"], ("appid",))
    demos = as_object(data["demos"], ("appid",))
    platforms = as_object(data["platforms"], ("windows", "mac", "linux"))
    metacritic = as_object(data["metacritic"], ("score",))
    achievements = as_object(data["achievements"], ("total",))
    return F.struct(
        loose_integer(data["required_age"], "int").alias("required_age"),
        loose_integer_array(data["dlc"]).alias("dlc"),
        loose_integer(fullgame["appid"], "bigint").alias("full_game_app_id"),
        F.coalesce(integer_text(demos["appid"]), _first_demo(data["demos"])).alias("demo"),
        *[loose_boolean(platforms[p]).alias(f"{p}_compatible") for p in ("windows", "mac", "linux")],
        loose_integer(metacritic["score"], "int").alias("metacritic_score"),
        loose_integer(achievements["total"], "int").alias("achievement_count"))


def _first_demo(demos: Column) -> Column:
    """The id of the first demo when they are sent as a list, as text."""
    first = F.try_variant_get(F.get(as_array(demos), F.lit(0)), "$.appid", "variant")
    return F.coalesce(as_string(first), integer_text(first))


def flatten_accepted(classified: DataFrame) -> DataFrame:
    """Typed rows (contract columns plus helper columns) of the accepted responses."""
    accepted = classified.filter(F.col("reason").isNull())
    return accepted.select(
        "app_id", "fetched_at", *typed_fields(F.col("data")), "body",
        loosely_read(F.col("data")).alias("loosely_read")
    )


def typed_catalog(payloads: DataFrame, extras: bool = False) -> DataFrame:
    """The typed catalog: one row per accepted response, repeats kept."""
    flat = flatten_accepted(classify_payloads(payloads))
    return flat if extras else flat.select(*TYPED_COLUMNS)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every rejected response with the first reason it fails."""
    return (
        classify_payloads(payloads)
        .filter(F.col("reason").isNotNull())
        .select("app_id", "fetched_at", "http_status", "reason")
    )


def write_validated(payloads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every response to the typed catalog or to the quarantine; returns both tables.

    Both are partitions of one write, so a body is parsed once and no response is lost
    between them.
    """
    rows = classify_payloads(payloads).select(
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("verdict"),
        "app_id", "fetched_at", "http_status", "reason", *typed_fields(F.col("data"))
    ).select(*TYPED_COLUMNS, "http_status", "reason", "verdict")
    rows.write.partitionBy("verdict").parquet(folder)
    back = payloads.sparkSession.read.schema(rows.schema).parquet(folder)
    return (back.filter("verdict = 'accepted'").select(*TYPED_COLUMNS),
            back.filter("verdict = 'rejected'").select("app_id", "fetched_at", "http_status", "reason"))


def outcome(payloads: DataFrame) -> DataFrame:
    """Each response with ``outcome``: 'accepted' or its rejection reason."""
    return classify_payloads(payloads).withColumn(
        "outcome", F.coalesce(F.col("reason"), F.lit("accepted"))
    )
