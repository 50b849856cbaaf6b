"""Publishing the fourteen catalog reports, and refreshing them day by day.

``publish_reports`` writes every report in its SQL form and its DataFrame form as
headerless CSV (NULL as an empty field) to ``<out>/SQL/<name>`` and ``<out>/NonSQL/<name>``
and returns a manifest. Row counts are observed while each report is written, so no
report is computed twice.

``ReportRefresh`` keeps per-day partial results (counts and price frequencies) as a table
partitioned by snapshot day, and derives every report from the partials: medians and modes
stay exact because the partials are frequency tables, not per-day statistics.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_release_date
from shelfscope.functions.prices import parse_price
from shelfscope.functions.tags import tag_array
from shelfscope.operators.aggregates import (
    lower_median_from_frequencies,
    mean_from_frequencies,
    median_from_frequencies,
    mode_from_frequencies,
    share_of_total,
)
from shelfscope.plans import legacy_reports as R
from shelfscope.schema import REPORT_COLUMNS

# Output folder of each report, with the report it publishes.
REPORTS: tuple[tuple[str, str], ...] = (
    ("GamesWithControllerSupport", "controller_support_share"),
    ("GamesWithDRM", "drm_share"),
    ("ReleaseDateCount", "release_date_counts"),
    ("GamePriceDistribution", "price_distribution"),
    ("ProductTypeCount", "product_type_counts"),
    ("CompatibleGames", "os_compatibility"),
    ("CategoryCount", "category_counts"),
    ("GenreCount", "genre_counts"),
    ("GenrePriceAvg", "genre_price_avg"),
    ("GenrePriceMedian", "genre_price_median"),
    ("GenrePriceMostFrequent", "genre_price_mode"),
    ("CategoryPriceAvg", "category_price_avg"),
    ("CategoryPriceMedian", "category_price_median"),
    ("CategoryPriceMostFrequent", "category_price_mode"),
)
# Reports whose DataFrame form is the sketch median rather than the exact one.
APPROX_IN_DATAFRAME_FORM = {
    "genre_price_median": R.genre_price_median_approx,
    "category_price_median": R.category_price_median_approx,
}
MANIFEST_SCHEMA = "report string, form string, row_count bigint"
# Report writes submitted at the same time.
PARALLEL_WRITES = 8


def report_forms(spark: SparkSession, raw: DataFrame):
    """Yield (folder, form, DataFrame) for all 28 report forms over ``raw``."""
    sql = R.sql_reports(spark, raw.select(*REPORT_COLUMNS))
    for folder, name in REPORTS:
        yield folder, "SQL", sql[name]
        frame = APPROX_IN_DATAFRAME_FORM.get(name, getattr(R, name))
        yield folder, "NonSQL", frame(raw)


def write_report_csv(report: DataFrame, path: str) -> int:
    """Overwrite ``path`` with the report as headerless CSV, texts as they are, blanks at
    their ends included; returns the rows written."""
    seen = Observation()
    counted = report.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").csv(
        path, header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return int(seen.get["rows"])


def publish_reports(spark: SparkSession, raw: DataFrame, out: str,
                    use_sql: bool = True, use_dataframe: bool = True) -> DataFrame:
    """Write every report form and return the manifest (report, form, row_count)."""
    out = out.rstrip("/")
    manifest = []
    # All 28 forms read the same ten columns: keep that projection once instead of
    # deriving the input again for every report (lost blocks are recomputed from lineage).
    narrow = raw.select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wanted = [(folder, form, report) for folder, form, report in report_forms(spark, narrow)
                  if (form == "SQL" and use_sql) or (form == "NonSQL" and use_dataframe)]
        # The reports are independent small jobs: submit them together so the scheduler
        # can overlap their stages instead of running 28 short jobs back to back.
        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            counts = list(pool.map(
                lambda job: write_report_csv(job[2], f"{out}/{job[1]}/{job[0]}"), wanted))
        manifest = [(folder, form, n) for (folder, form, _), n in zip(wanted, counts)]
    finally:
        narrow.unpersist()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


# ---------------------------------------------------------------------------------------
# Incremental refresh from per-day partials.

def _partials(raw: DataFrame) -> DataFrame:
    """Per-day partial results of every report, in one long table.

    ``report`` names the partial, ``k1..k3`` hold the group key as text, ``price`` holds a
    price value for the frequency partials and ``n`` the row count. Every row is read once and
    gives all its keys, which are counted together.
    """
    def key(name, *keys, price=None):
        texts = [*keys, *[F.lit(None)] * (3 - len(keys))]
        return F.struct(
            F.lit(name).alias("report"), *[k.cast("string").alias(f"k{i}") for i, k in enumerate(texts, 1)],
            (F.lit(None) if price is None else price).cast("decimal(18,2)").alias("price"))

    price = F.col("_price")
    keys = [F.array(
        key("controller_support", F.col("controller_support")),
        key("drm", F.col("drm")),
        key("release_date", parse_release_date(F.col("release_date"))),
        key("price", price=price),
        key("product_type", F.col("product_type")),
        key("os", F.col("windows_compatible"), F.col("mac_compatible"), F.col("linux_compatible")))]
    for column, listed in (("categories", R.CATEGORIES), ("genres", R.GENRES)):
        tags = F.coalesce(tag_array(F.col(column), True), F.array().cast("array<string>"))
        keys.append(F.transform(tags, lambda t: key(f"{column}_count", t)))
        keys.append(F.transform(F.filter(tags, lambda t: t.isin(list(listed))),
                                lambda t: key(f"{column}_price", t, price=price)))
    return raw.withColumn("_price", parse_price(F.col("price"))).select(
        "snapshot_date", F.inline(F.concat(*keys))).groupBy(
            "snapshot_date", "report", "k1", "k2", "k3", "price").agg(F.count(F.lit(1)).alias("n"))


# The partial each report is derived from.
_PARTIAL_OF = {
    "controller_support_share": "controller_support", "drm_share": "drm",
    "release_date_counts": "release_date", "price_distribution": "price",
    "product_type_counts": "product_type", "os_compatibility": "os",
    "category_counts": "categories_count", "genre_counts": "genres_count",
    "genre_price_avg": "genres_price", "genre_price_median": "genres_price",
    "genre_price_mode": "genres_price", "category_price_avg": "categories_price",
    "category_price_median": "categories_price", "category_price_mode": "categories_price",
}


class ReportRefresh:
    """Per-day partials kept under ``state``; reports are derived from all days so far."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state.rstrip("/")

    def refresh(self, raw: DataFrame, days: list[dt.date] | None = None) -> None:
        """Recompute the partials of the given days (all days in ``raw`` when None).

        Each day's partials replace only that day's partition, so rerunning a day changes
        nothing and days may be refreshed in any order.
        """
        day = F.col("snapshot_date")
        rows = raw if days is None else raw.filter(
            day.isin([d for d in days if d]) | (day.isNull() & F.lit(None in days)))
        (_partials(rows).write.partitionBy("snapshot_date").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.state))

    def partials(self, upto: dt.date | None = None) -> DataFrame:
        p = self.spark.read.parquet(self.state)
        return p if upto is None else p.filter(F.col("snapshot_date") <= F.lit(upto))

    def reports(self, upto: dt.date | None = None) -> dict[str, DataFrame]:
        """Every report (DataFrame form, plus the exact medians) from the partials."""
        p = self.partials(upto)
        totals = p.groupBy("report", "k1", "k2", "k3", "price").agg(F.sum("n").alias("n"))

        def part(name):
            return totals.filter(F.col("report") == name)

        def share(name, key, measure):
            c = part(name).select(F.col("k1").alias(key), "n")
            return share_of_total(c, "n", measure).drop("n")

        def count(name, key, value, typ="string"):
            return part(name).select(F.col("k1").cast(typ).alias(key), F.col("n").alias(value))

        out = {
            "controller_support_share": share("controller_support", "ControllerSupport",
                                              "percentage"),
            "drm_share": share("drm", "DRM", "DRM_Percentage"),
            "release_date_counts": count("release_date", "ReleaseDate", "GamesReleased", "date"),
            "price_distribution": part("price").select(
                F.col("price").cast("double").alias("PriceFloat"), F.col("n").alias("GamesPrice")),
            "product_type_counts": count("product_type", "ProductType", "Count"),
            "os_compatibility": part("os").select(
                F.col("k1").alias("WindowsCompatible"), F.col("k2").alias("MacCompatible"),
                F.col("k3").alias("LinuxCompatible"), F.col("n").alias("CompatibleGames")),
            "category_counts": count("categories_count", "Category", "GameCount"),
            "genre_counts": count("genres_count", "Genre", "GameCount"),
        }
        for column, name in (("genres", "Genre"), ("categories", "Category")):
            freq = part(f"{column}_price").select(F.col("k1").alias(name), "price", "n")
            p_, n_ = F.col("price"), F.col("n")
            stats = freq.groupBy(name).agg(
                mean_from_frequencies(p_, n_).alias(f"{name}PriceAvg"),
                median_from_frequencies(p_, n_).alias(f"{name}PriceMedian"),
                mode_from_frequencies(p_, n_).alias("PriceFloat"),
            )
            kind = column[:-1] if column == "genres" else "category"
            out[f"{kind}_price_avg"] = stats.select(name, f"{name}PriceAvg")
            out[f"{kind}_price_median"] = stats.select(name, f"{name}PriceMedian")
            out[f"{kind}_price_mode"] = stats.select(name, "PriceFloat")
            lower = lower_median_from_frequencies(freq, name).withColumnRenamed(
                "lower_median", f"{name}PriceMedian")
            out[f"{kind}_price_median_approx"] = freq.select(name).distinct().join(
                lower, name, "left")
        return out

    def manifest(self, upto: dt.date | None = None) -> DataFrame:
        """(report, form, row_count) for the 28 published forms, from the partials.

        A count report has one row per key group and a price report one row per tag, so
        all row counts come from a single aggregation over the partials.
        """
        p = self.partials(upto)
        groups = p.groupBy("report", "k1", "k2", "k3", "price").agg(F.count(F.lit(1)))
        sizes = groups.groupBy("report").agg(
            F.count(F.lit(1)).alias("groups"), F.count_distinct("k1").alias("tags"))
        size = {r["report"]: (r["groups"], r["tags"]) for r in sizes.collect()}
        rows = []
        for folder, name in REPORTS:
            partial = _PARTIAL_OF[name]
            groups_, tags_ = size.get(partial, (0, 0))
            n = tags_ if partial.endswith("_price") else groups_
            rows += [(folder, "SQL", n), (folder, "NonSQL", n)]
        return self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
