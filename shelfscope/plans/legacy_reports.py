"""The catalog reports over the raw catalog (daily snapshots, one string per field).

Every report exists in two forms that must agree: a DataFrame form (functions below) and a
Spark SQL form (``REPORT_SQL``) run against the raw catalog registered as a view. The two
medians differ on purpose: the SQL form is the exact interpolated median, the DataFrame
form a sketch median that is always an observed price.

Conventions shared by all reports:

* every row counts - all product types, repeated lines and NULL ids;
* NULL is a group of its own, and text is compared exactly;
* prices follow ``functions.prices`` (no currency conversion, unparsable is NULL);
* tags are split at ',' and trimmed, keeping empty and repeated items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_release_date
from shelfscope.functions.prices import parse_price
from shelfscope.functions.tags import tag_array
from shelfscope.operators.aggregates import (
    count_by,
    mean_from_frequencies,
    median_from_frequencies,
    mode_from_frequencies,
    price_frequencies,
    share_by,
)

# Genre tags whose prices are reported by default (the leading genres of the catalog).
GENRES: tuple[str, ...] = (
    "Indie", "Action", "Casual", "Adventure", "Simulation", "RPG", "Strategy", "Sports",
)
# Category tags whose prices are reported by default.
CATEGORIES: tuple[str, ...] = (
    "Single-player", "Achievements", "Downloadable Content", "Cloud Saves",
    "Full controller support", "Multi-player",
)
# Accuracy of the sketch median: rank error at most 1/10000 of the count.
MEDIAN_ACCURACY = 10000

# Tag reports: (source column, output name of the tag).
TAG_KINDS = {"genres": "Genre", "categories": "Category"}


def _is_text(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"


def _tags(df: DataFrame, column: str) -> DataFrame:
    """One row per tag occurrence with its price value (decimal), NULL lists dropped."""
    return df.select(
        F.explode(tag_array(F.col(column), _is_text(df, column))).alias("tag"),
        parse_price(F.col("price")).alias("price"),
    )


def controller_support_share(raw: DataFrame) -> DataFrame:
    """(ControllerSupport, percentage): share of rows per controller-support value."""
    out = share_by(raw.select(F.col("controller_support").alias("ControllerSupport")),
                   "ControllerSupport", "percentage")
    return out.orderBy(F.desc("percentage"), F.asc_nulls_first("ControllerSupport"))


def drm_share(raw: DataFrame) -> DataFrame:
    """(DRM, DRM_Percentage): share of rows per DRM notice text, NULL included."""
    out = share_by(raw.select(F.col("drm").alias("DRM")), "DRM", "DRM_Percentage")
    return out.orderBy(F.desc("DRM_Percentage"), F.asc_nulls_first("DRM"))


def release_date_counts(raw: DataFrame) -> DataFrame:
    """(ReleaseDate, GamesReleased): rows per parsed release day, NULL a group."""
    dated = raw.select(parse_release_date(F.col("release_date")).alias("ReleaseDate"))
    return count_by(dated, "ReleaseDate", name="GamesReleased").orderBy(
        F.asc_nulls_first("ReleaseDate"))


def release_year_counts(raw: DataFrame) -> DataFrame:
    """(ReleaseYear, GamesReleased): rows per release year, NULL a group."""
    years = raw.select(F.year(parse_release_date(F.col("release_date"))).alias("ReleaseYear"))
    return count_by(years, "ReleaseYear", name="GamesReleased").orderBy(
        F.asc_nulls_first("ReleaseYear"))


def price_distribution(raw: DataFrame) -> DataFrame:
    """(PriceFloat, GamesPrice): rows per exact price value, NULL a group, no bins."""
    prices = raw.select(parse_price(F.col("price")).cast("double").alias("PriceFloat"))
    return count_by(prices, "PriceFloat", name="GamesPrice").orderBy(
        F.asc_nulls_first("PriceFloat"))


def product_type_counts(raw: DataFrame) -> DataFrame:
    """(ProductType, Count): rows per product type as stored."""
    types = raw.select(F.col("product_type").alias("ProductType"))
    return count_by(types, "ProductType", name="Count").orderBy(
        F.desc("Count"), F.asc_nulls_first("ProductType"))


def os_compatibility(raw: DataFrame) -> DataFrame:
    """Rows per (Windows, Mac, Linux) flag texts; shifted rows keep their odd texts."""
    flags = raw.select(
        F.col("windows_compatible").alias("WindowsCompatible"),
        F.col("mac_compatible").alias("MacCompatible"),
        F.col("linux_compatible").alias("LinuxCompatible"),
    )
    keys = ("WindowsCompatible", "MacCompatible", "LinuxCompatible")
    return count_by(flags, *keys, name="CompatibleGames").orderBy(
        F.desc("CompatibleGames"), *[F.asc_nulls_first(k) for k in keys])


def tag_counts(raw: DataFrame, column: str) -> DataFrame:
    """(tag, GameCount): tag occurrences; a product listing a tag twice counts twice."""
    name = TAG_KINDS[column]
    tags = raw.select(F.explode(tag_array(F.col(column), _is_text(raw, column))).alias(name))
    return count_by(tags, name, name="GameCount").orderBy(F.desc("GameCount"), name)


def category_counts(raw: DataFrame) -> DataFrame:
    return tag_counts(raw, "categories")


def genre_counts(raw: DataFrame) -> DataFrame:
    return tag_counts(raw, "genres")


def _listed_tag_prices(raw: DataFrame, column: str, tags) -> DataFrame:
    pairs = _tags(raw, column)
    return pairs.filter(F.col("tag").isin(list(tags)))


def tag_price_avg(raw: DataFrame, column: str, tags) -> DataFrame:
    """Mean of the non-NULL prices per listed tag."""
    name = TAG_KINDS[column]
    freq = price_frequencies(_listed_tag_prices(raw, column, tags), "tag")
    out = freq.groupBy("tag").agg(
        mean_from_frequencies(F.col("price"), F.col("n")).alias(f"{name}PriceAvg"))
    return out.withColumnRenamed("tag", name).orderBy(F.desc(f"{name}PriceAvg"), name)


def tag_price_median(raw: DataFrame, column: str, tags) -> DataFrame:
    """Exact interpolated median of the non-NULL prices per listed tag."""
    name = TAG_KINDS[column]
    freq = price_frequencies(_listed_tag_prices(raw, column, tags), "tag")
    out = freq.groupBy("tag").agg(
        median_from_frequencies(F.col("price"), F.col("n")).alias(f"{name}PriceMedian"))
    return out.withColumnRenamed("tag", name).orderBy(F.desc(f"{name}PriceMedian"), name)


def tag_price_median_approx(raw: DataFrame, column: str, tags) -> DataFrame:
    """Sketch median per listed tag: an observed price within 1/10000 rank error."""
    name = TAG_KINDS[column]
    pairs = _listed_tag_prices(raw, column, tags)
    out = pairs.groupBy("tag").agg(
        F.percentile_approx(F.col("price").cast("double"), 0.5, MEDIAN_ACCURACY)
        .alias(f"{name}PriceMedian"))
    return out.withColumnRenamed("tag", name).orderBy(F.desc(f"{name}PriceMedian"), name)


def tag_price_mode(raw: DataFrame, column: str, tags) -> DataFrame:
    """Most frequent non-NULL price per listed tag, ties to the lowest price."""
    name = TAG_KINDS[column]
    freq = price_frequencies(_listed_tag_prices(raw, column, tags), "tag")
    out = freq.groupBy("tag").agg(
        mode_from_frequencies(F.col("price"), F.col("n")).alias("PriceFloat"))
    return out.withColumnRenamed("tag", name).orderBy(F.desc("PriceFloat"), name)


def genre_price_avg(raw: DataFrame, tags=GENRES) -> DataFrame:
    return tag_price_avg(raw, "genres", tags)


def genre_price_median(raw: DataFrame, tags=GENRES) -> DataFrame:
    return tag_price_median(raw, "genres", tags)


def genre_price_median_approx(raw: DataFrame, tags=GENRES) -> DataFrame:
    return tag_price_median_approx(raw, "genres", tags)


def genre_price_mode(raw: DataFrame, tags=GENRES) -> DataFrame:
    return tag_price_mode(raw, "genres", tags)


def category_price_avg(raw: DataFrame, tags=CATEGORIES) -> DataFrame:
    return tag_price_avg(raw, "categories", tags)


def category_price_median(raw: DataFrame, tags=CATEGORIES) -> DataFrame:
    return tag_price_median(raw, "categories", tags)


def category_price_median_approx(raw: DataFrame, tags=CATEGORIES) -> DataFrame:
    return tag_price_median_approx(raw, "categories", tags)


def category_price_mode(raw: DataFrame, tags=CATEGORIES) -> DataFrame:
    return tag_price_mode(raw, "categories", tags)


def any_drm_share(raw: DataFrame) -> DataFrame:
    """One row: share of rows with any DRM notice ('NONE' and 'DRM Free!' count)."""
    return raw.agg(
        F.try_divide(F.count("drm").cast("double") * F.lit(100.0), F.count(F.lit(1)))
        .alias("DRM_Percentage"))


def top_tags(raw: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The n most frequent tags, ties by tag in binary order; rank 1 is the most common."""
    name = TAG_KINDS[column]
    counts = count_by(
        raw.select(F.explode(tag_array(F.col(column), _is_text(raw, column))).alias(name)),
        name, name="GameCount")
    # A top-k: each partition keeps its n best rows, so only n rows reach the final sort.
    top = counts.orderBy(F.desc("GameCount"), F.asc(name)).limit(n)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.desc("GameCount"), F.asc(name)))
    return top.withColumn("rank", rank.cast("int"))


def top_genres(raw: DataFrame, n: int = 5) -> DataFrame:
    return top_tags(raw, "genres", n)


def top_categorys(raw: DataFrame, n: int = 5) -> DataFrame:
    return top_tags(raw, "categories", n)


def top_tag_price_stats(raw: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Mean, exact median and mode price of the n most common tags."""
    name = TAG_KINDS[column]
    top = top_tags(raw, column, n)
    # The top list holds at most n rows, so broadcasting it is bounded by the parameter.
    pairs = _tags(raw, column).join(
        F.broadcast(top.select(F.col(name).alias("tag"))), "tag", "left_semi")
    freq = price_frequencies(pairs, "tag")
    p, c = F.col("price"), F.col("n")
    stats = freq.groupBy("tag").agg(
        mean_from_frequencies(p, c).alias("PriceAvg"),
        median_from_frequencies(p, c).alias("PriceMedian"),
        mode_from_frequencies(p, c).alias("PriceMode"),
    ).withColumnRenamed("tag", name)
    return F.broadcast(top).join(stats, name, "left").select(
        name, "GameCount", "rank", "PriceAvg", "PriceMedian", "PriceMode").orderBy("rank")


def top_genre_price_stats(raw: DataFrame, n: int = 5) -> DataFrame:
    return top_tag_price_stats(raw, "genres", n)


def top_category_price_stats(raw: DataFrame, n: int = 5) -> DataFrame:
    return top_tag_price_stats(raw, "categories", n)


# ---------------------------------------------------------------------------------------
# SQL forms, run against the raw catalog registered as a view.

_PRICE = (
    "CASE WHEN trim(translate(price, ',$€', '.')) RLIKE '^[0-9]+(\\\\.[0-9]+)?$' "
    "THEN try_cast(trim(translate(price, ',$€', '.')) AS decimal(18,2)) END"
)
_DATE = (
    "CASE WHEN release_date RLIKE "
    "'^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}$' "
    "THEN try_to_date(release_date, 'd MMM, yyyy') END"
)


def _tag_sql(column: str) -> str:
    return f"transform(split({column}, ',', -1), x -> trim(x))"


def _in_list(tags) -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in tags)


def _share_sql(view: str, column: str, key: str, measure: str) -> str:
    return f"""
SELECT {column} AS {key},
       CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS {measure}
FROM {view}
GROUP BY {column}
ORDER BY {measure} DESC, {key} ASC NULLS FIRST"""


def _tag_pairs_sql(view: str, column: str, name: str, tags) -> str:
    return f"""
WITH pairs AS (
  SELECT explode({_tag_sql(column)}) AS {name}, {_PRICE} AS price
  FROM {view}
)
SELECT {name}, price FROM pairs WHERE {name} IN ({_in_list(tags)})"""


def _tag_avg_sql(view, column, name, tags):
    return f"""
WITH listed AS ({_tag_pairs_sql(view, column, name, tags)})
SELECT {name}, try_divide(CAST(SUM(price) AS DOUBLE), COUNT(price)) AS {name}PriceAvg
FROM listed GROUP BY {name}
ORDER BY {name}PriceAvg DESC, {name}"""


def _tag_median_sql(view, column, name, tags):
    return f"""
WITH listed AS ({_tag_pairs_sql(view, column, name, tags)})
SELECT {name}, percentile(CAST(price AS DOUBLE), 0.5) AS {name}PriceMedian
FROM listed GROUP BY {name}
ORDER BY {name}PriceMedian DESC, {name}"""


def _tag_mode_sql(view, column, name, tags):
    return f"""
WITH listed AS ({_tag_pairs_sql(view, column, name, tags)}),
counted AS (
  SELECT {name}, CAST(price AS DOUBLE) AS PriceFloat, COUNT(price) AS c
  FROM listed GROUP BY {name}, price
),
ranked AS (
  SELECT {name}, PriceFloat,
         row_number() OVER (PARTITION BY {name} ORDER BY c DESC, PriceFloat ASC NULLS LAST) AS rn
  FROM counted
)
SELECT {name}, PriceFloat FROM ranked WHERE rn = 1
ORDER BY PriceFloat DESC, {name}"""


def _tag_count_sql(view, column, name):
    return f"""
WITH tags AS (SELECT explode({_tag_sql(column)}) AS {name} FROM {view})
SELECT {name}, COUNT(*) AS GameCount FROM tags GROUP BY {name}
ORDER BY GameCount DESC, {name}"""


def report_sql(view: str = "catalog") -> dict[str, str]:
    """The SQL form of every report, keyed by report name, over the given view."""
    g, c = GENRES, CATEGORIES
    return {
        "controller_support_share": _share_sql(view, "controller_support", "ControllerSupport", "percentage"),
        "drm_share": _share_sql(view, "drm", "DRM", "DRM_Percentage"),
        "release_date_counts": f"""
SELECT {_DATE} AS ReleaseDate, COUNT(*) AS GamesReleased
FROM {view} GROUP BY 1 ORDER BY ReleaseDate ASC NULLS FIRST""",
        "price_distribution": f"""
SELECT CAST({_PRICE} AS DOUBLE) AS PriceFloat, COUNT(*) AS GamesPrice
FROM {view} GROUP BY 1 ORDER BY PriceFloat ASC NULLS FIRST""",
        "product_type_counts": f"""
SELECT product_type AS ProductType, COUNT(*) AS Count
FROM {view} GROUP BY product_type ORDER BY Count DESC, ProductType ASC NULLS FIRST""",
        "os_compatibility": f"""
SELECT windows_compatible AS WindowsCompatible, mac_compatible AS MacCompatible,
       linux_compatible AS LinuxCompatible, COUNT(*) AS CompatibleGames
FROM {view} GROUP BY windows_compatible, mac_compatible, linux_compatible
ORDER BY CompatibleGames DESC, WindowsCompatible ASC NULLS FIRST,
         MacCompatible ASC NULLS FIRST, LinuxCompatible ASC NULLS FIRST""",
        "category_counts": _tag_count_sql(view, "categories", "Category"),
        "genre_counts": _tag_count_sql(view, "genres", "Genre"),
        "genre_price_avg": _tag_avg_sql(view, "genres", "Genre", g),
        "genre_price_median": _tag_median_sql(view, "genres", "Genre", g),
        "genre_price_mode": _tag_mode_sql(view, "genres", "Genre", g),
        "category_price_avg": _tag_avg_sql(view, "categories", "Category", c),
        "category_price_median": _tag_median_sql(view, "categories", "Category", c),
        "category_price_mode": _tag_mode_sql(view, "categories", "Category", c),
    }


def sql_reports(spark: SparkSession, raw: DataFrame) -> dict[str, DataFrame]:
    """The SQL form of every report over ``raw``.

    The statements read a view under a name of its own, which is gone once they are analysed.
    """
    view = f"catalog_{uuid.uuid4().hex}"
    raw.createOrReplaceTempView(view)
    try:
        return {name: spark.sql(statement) for name, statement in report_sql(view).items()}
    finally:
        spark.catalog.dropTempView(view)


def run_sql_report(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    """One report's SQL form over ``raw``."""
    return sql_reports(spark, raw)[name]
