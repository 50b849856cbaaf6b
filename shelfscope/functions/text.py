"""Text cleaning used when products are written as CSV snapshot lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_html(text: Column) -> Column:
    """Delete characters below U+0020, then every '<...>' run; nothing is added."""
    no_control = F.regexp_replace(text, r"[\x00-\x1F]", "")
    return F.regexp_replace(no_control, r"<[^>]*>", "")


def normalize_quotes(text: Column) -> Column:
    """Replace every '"' with "'"."""
    return F.translate(text, '"', "'")


def join_list(items: Column) -> Column:
    """Join list items with ', '; an empty list gives ''."""
    return F.array_join(items.cast("array<string>"), ", ")


def empty_as_null(text: Column) -> Column:
    """'' becomes NULL, as a CSV reader would give it back."""
    return F.nullif(text, F.lit(""))
