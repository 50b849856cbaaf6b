"""Developers and publishers whose names differ only in case, marks, spaces or company form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Company forms that are dropped at the end of a name.
COMPANY_FORMS = ("inc", "ltd", "llc", "corp", "co")


def _words(name):
    """The words of a name in lower case, without company forms behind the first word."""
    words = F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)
    last = F.array_max(F.transform(words, lambda w, i: F.when(w.isin(*COMPANY_FORMS), 1).otherwise(i + 1)))
    return F.slice(words, F.lit(1), F.coalesce(last, F.lit(0)))


def merge_maker_spellings(current: DataFrame) -> DataFrame:
    """(name, maker, products, maker_products): one row per name in developers or publishers.

    Names with the same words are one maker, called by the name with the most products. A name
    without words is a maker of its own. A product counts once per name and once per maker.
    """
    none = F.array().cast("array<string>")
    names = F.array_distinct(F.concat(F.coalesce("developers", none), F.coalesce("publishers", none)))
    keyed = F.transform(names, lambda n: F.struct(
        n.alias("name"), F.struct(_words(n).alias("words"), F.when(F.size(_words(n)) == 0, n).alias("own")).alias("key")))
    products = current.select(keyed.alias("names"))
    per_name = products.select(F.inline("names")).groupBy("key", "name").agg(F.count(F.lit(1)).alias("products"))
    per_maker = products.select(F.explode(F.array_distinct("names.key")).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("maker_products"))
    makers = per_name.groupBy("key").agg(F.min(F.struct(-F.col("products"), "name"))["name"].alias("maker"))
    return per_name.join(makers, "key").join(per_maker, "key").select("name", "maker", "products", "maker_products")
