"""The product record: one field table from which every schema is derived.

Each entry names a catalog column, where its value sits in a product-detail response, its
type in the typed catalog and how it is written to a CSV snapshot. The raw (CSV) catalog,
the typed catalog and the snapshot encoder are all generated from this single table, so the
column order is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str          # column name in the catalog tables
    path: str          # location in the response, relative to <id>.data ("" for app_id)
    typed: str         # Spark SQL type in the typed catalog
    quoted: bool       # '"' is replaced by "'" when written to a snapshot
    html: bool = False  # control characters and '<...>' runs are removed when written


# The 27 product fields, in snapshot column order.
FIELDS: tuple[Field, ...] = (
    Field("app_id", "", "bigint", False),
    Field("product_type", "type", "string", False),
    Field("product_name", "name", "string", True),
    Field("required_age", "required_age", "int", False),
    Field("controller_support", "controller_support", "string", False),
    Field("dlc", "dlc", "array<bigint>", True),
    Field("short_description", "short_description", "string", True),
    Field("full_game_app_id", "fullgame.appid", "bigint", False),
    Field("full_game_name", "fullgame.name", "string", True),
    Field("supported_languages", "supported_languages", "string", True, html=True),
    Field("header_image", "header_image", "string", False),
    Field("website", "website", "string", False),
    Field("pc_requirements_min", "pc_requirements.minimum", "string", True, html=True),
    Field("pc_requirements_max", "pc_requirements.recommended", "string", True, html=True),
    Field("developers", "developers", "array<string>", True),
    Field("publishers", "publishers", "array<string>", True),
    Field("demo", "demos.appid", "string", False),
    Field("price", "price_overview.final_formatted", "string", True),
    Field("windows_compatible", "platforms.windows", "boolean", False),
    Field("mac_compatible", "platforms.mac", "boolean", False),
    Field("linux_compatible", "platforms.linux", "boolean", False),
    Field("metacritic_score", "metacritic.score", "int", False),
    Field("achievement_count", "achievements.total", "int", False),
    Field("release_date", "release_date.date", "date", True),
    Field("drm", "drm_notice", "string", False),
    Field("categories", "categories[].description", "array<string>", True),
    Field("genres", "genres[].description", "array<string>", True),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)

# The typed catalog: fetch time plus the 27 fields.
TYPED_COLUMNS: tuple[str, ...] = ("app_id", "fetched_at") + FIELD_NAMES[1:]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "array<bigint>": T.ArrayType(T.LongType()),
    "array<string>": T.ArrayType(T.StringType()),
}

TYPED_SCHEMA = T.StructType(
    [T.StructField("app_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(f.name, _SPARK_TYPES[f.typed]) for f in FIELDS[1:]]
)

# The raw catalog as read from CSV snapshots: a numeric id and 26 texts, bound by position.
RAW_SCHEMA = T.StructType(
    [T.StructField("app_id", T.LongType())]
    + [T.StructField(f.name, T.StringType()) for f in FIELDS[1:]]
)
RAW_DDL = ", ".join(
    f"{f.name} {'bigint' if f.name == 'app_id' else 'string'}" for f in FIELDS
)

# Columns the catalog reports read.
REPORT_COLUMNS: tuple[str, ...] = (
    "product_type", "controller_support", "price", "windows_compatible", "mac_compatible",
    "linux_compatible", "release_date", "drm", "categories", "genres",
)
