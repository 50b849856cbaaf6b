"""Past states of products: the periods in which they held, and the price level over time.

Responses arrive late and repeated, and some products are fetched far more often than others.
So an app's responses are compared within each day first, and between days only by what each
day ends with: no task has to go through all responses of one app.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_day
from shelfscope.functions.prices import parse_price
from shelfscope.plans.current_catalog import latest_responses
from shelfscope.schema import FIELD_NAMES, TYPED_COLUMNS
from shelfscope.sources import fs
from shelfscope.sources.keyed_table import KeyedTable

PERIOD_COLUMNS = ("app_id", "valid_from", "valid_to", *FIELD_NAMES[1:])


def beside_in_time(rows: DataFrame, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the same app's row before, or after if ``later``.

    ``rows`` have one row per (app_id, fetched_at) and the ``day`` of ``fetched_at``. The last row of
    each day is found in the same order as the neighbours within the day, and both steps leave out
    the same rows, so they share one exchange and what ``rows`` come from is read once.
    """
    turn = F.desc if later else F.asc
    in_day = Window.partitionBy("app_id", "day").orderBy(turn("fetched_at"))
    rows = rows.filter("app_id is not null and day is not null").withColumns({
        "_opens": F.lag("fetched_at").over(in_day).isNull(), "_closes": F.lead("fetched_at").over(in_day).isNull(),
        "_same_day": F.lag(value).over(in_day)})
    days = rows.filter("_closes").select("app_id", "day", F.lag(value).over(
        Window.partitionBy("app_id").orderBy(turn("day"))).alias("_other_day"))
    return rows.join(days, ["app_id", "day"]).withColumn(
        name, F.when(F.col("_opens"), F.col("_other_day")).otherwise(F.col("_same_day"))).drop(
        "_opens", "_closes", "_same_day", "_other_day")


def periods(fetches: DataFrame) -> DataFrame:
    """One row per state of an app, from one typed row per app and fetch time.

    Neighbouring fetches that agree in every field but the time form one state. It ends where the
    next begins, or never. States are compared by a digest of their fields.
    """
    digest = F.md5(F.to_json(F.struct(*FIELD_NAMES[1:])).cast("binary"))
    marked = fetches.select("app_id", "fetched_at", utc_day(F.col("fetched_at")).alias("day"), digest.alias("state"))
    starts = beside_in_time(marked, F.col("state"), "before").filter(~F.col("state").eqNullSafe(F.col("before")))
    spans = beside_in_time(starts.drop("before"), F.col("fetched_at"), "valid_to", later=True)
    return fetches.join(spans.select("app_id", "fetched_at", "valid_to"), ["app_id", "fetched_at"]).withColumnRenamed(
        "fetched_at", "valid_from").select(*PERIOD_COLUMNS)


class CatalogHistory:
    """The history as a table below ``root``, to which responses are added in any order.

    Beside the periods it keeps the responses as they came, as a late one can split a period between
    two fetches that agree. Adding responses works out the periods of their apps anew; those of
    all other apps stay, and buckets without a touched app aren't rewritten. Bodies stay where they
    were written: only typed fields are dealt out by app.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.responses = spark, f"{root}/responses"
        self.periods = KeyedTable(spark, f"{root}/periods", "app_id", buckets=buckets)

    def add(self, responses: DataFrame) -> DataFrame:
        """Merge responses and return the whole history."""
        own, earlier = f"{self.responses}/{uuid.uuid4().hex}", [
            f"{self.responses}/{name}" for name in fs.subfolders(self.spark, self.responses)]
        earlier = [path for path in earlier if fs.committed(self.spark, path)]
        responses.select("app_id", "fetched_at", "http_status", "body").write.parquet(own)
        added = self.spark.read.parquet(own)
        if earlier:
            touched = added.select("app_id").distinct()
            added = added.unionByName(self.spark.read.parquet(*earlier).join(touched, "app_id", "left_semi"))
        return self.periods.replace(periods(latest_responses(added, ("app_id", "fetched_at"), *TYPED_COLUMNS)))


def price_index_by_day(responses: DataFrame) -> DataFrame:
    """(day, matched, changed, price_index): the price level, from products priced on both days.

    A product is matched on a day if its last prices of that day and of the day before are above 0
    and in one currency. The index moves by the geometric mean of their ratios. Only days with a
    response of a product can change its price, so all others are counted without being listed:
    the products priced so far, less those that a day's responses take out of the comparison.
    """
    text = F.coalesce("price", F.lit(""))
    daily = latest_responses(responses, ("app_id", "day"), "day", "price").select(
        "app_id", "day", F.coalesce(parse_price(F.col("price")).cast("double"), F.lit(0.0)).alias("value"),
        F.concat(text.contains("$").cast("string"), text.contains("€").cast("string")).alias("signs"))
    before = lambda c: F.lag(c).over(Window.partitionBy("app_id").orderBy("day"))
    steps = daily.withColumns({"old": F.coalesce(before("value"), F.lit(0.0)), "old_signs": before("signs")})
    both = (F.col("old") > 0) & (F.col("value") > 0) & F.coalesce(F.col("signs") == F.col("old_signs"), F.lit(False))
    sums = steps.groupBy("day").agg(
        F.sum((F.col("value") > 0).cast("long") - (F.col("old") > 0).cast("long")).alias("more"),
        F.count_if((F.col("old") > 0) & ~both).alias("unmatched"),
        F.count_if(both & (F.col("value") != F.col("old"))).alias("changed"),
        F.coalesce(F.sum(F.when(both, F.ln(F.col("value") / F.col("old")))), F.lit(0.0)).alias("logs"))

    # One row per calendar day from here on, so one task may hold them all.
    calendar = sums.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = calendar.join(sums, "day", "left").fillna(0)
    days = days.withColumn("matched", F.sum("more").over(so_far) - F.col("more") - F.col("unmatched"))
    moved = F.sum(F.coalesce(F.try_divide("logs", "matched"), F.lit(0.0))).over(so_far)
    return days.select("day", "matched", "changed", (F.lit(100.0) * F.exp(moved)).alias("price_index"))
