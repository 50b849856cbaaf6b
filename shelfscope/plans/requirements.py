"""Memory and storage that products ask for, as numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import strip_html

SIZE = r"(?i)%s: *([0-9]+(?:\.[0-9]+)?) *([MGT]B)"


def stated_gigabytes(text: Column, label: str) -> Column:
    """The first size behind ``label`` in GB; NULL if none is stated in MB, GB or TB."""
    part = lambda group: F.regexp_extract(text, SIZE % label, group)
    unit = F.upper(part(2))
    return part(1).try_cast("double") * F.when(unit == "MB", 1 / 1024).when(unit == "GB", 1.0).when(unit == "TB", 1024.0)


def typed_pc_requirements(current: DataFrame) -> DataFrame:
    """(app_id, min_memory_gb, min_storage_gb, rec_memory_gb, rec_storage_gb) of products with requirements."""
    texts = {"min": "pc_requirements_min", "rec": "pc_requirements_max"}
    return current.filter(F.coalesce(*texts.values()).isNotNull()).select("app_id", *[
        stated_gigabytes(strip_html(F.col(column)), label).alias(f"{side}_{label}_gb")
        for side, column in texts.items() for label in ("memory", "storage")])
