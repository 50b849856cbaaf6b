"""Tag lists (categories, genres) stored as comma-joined text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tags(text: Column) -> Column:
    """Split at every ',' and trim outer spaces; empty and repeated items stay."""
    return F.transform(F.split(text, ",", -1), lambda item: F.trim(item))


def tag_array(col: Column, is_text: bool) -> Column:
    """The tag list of a column that is either joined text or already an array."""
    return split_tags(col) if is_text else col


def explode_tags(df: DataFrame, column: str, alias: str, *keep: str) -> DataFrame:
    """One row per tag occurrence; a NULL list gives no row."""
    is_text = dict(df.dtypes)[column] == "string"
    return df.select(*keep, F.explode(tag_array(F.col(column), is_text)).alias(alias))
