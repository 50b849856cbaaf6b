"""Data-quality checks and crawler monitoring over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_day
from shelfscope.functions.json import json_type, parse_document
from shelfscope.functions.text import normalize_quotes
from shelfscope.session import store
from shelfscope.sources.payloads import evaluate_once

# Rules that mark a legacy row as shifted or cut, in the order they are tested.
SHIFT_RULES = ("bad_id", "bad_flag", "no_type", "bad_image")
FLAG_COLUMNS = ("windows_compatible", "mac_compatible", "linux_compatible")


def shift_rule(raw: DataFrame):
    """The first rule a legacy row breaks, or NULL for a clean row."""
    bad_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        bad_flag = bad_flag | (F.col(c).isNotNull() & ~F.col(c).isin("true", "false"))
    image = F.col("header_image")
    return (
        F.when(F.col("app_id").isNull(), F.lit("bad_id"))
        .when(bad_flag, F.lit("bad_flag"))
        .when(F.col("product_type").isNull(), F.lit("no_type"))
        .when(image.isNotNull() & ~image.startswith("http"), F.lit("bad_image"))
    )


def split_shifted_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, suspect rows with their rule); together they are the input."""
    ruled = raw.withColumn("rule", shift_rule(raw))
    return ruled.filter(F.col("rule").isNull()).drop("rule"), ruled.filter(
        F.col("rule").isNotNull())


def shifted_catalog_rows(raw: DataFrame) -> DataFrame:
    """(app_id, snapshot_date, rule) for each suspect legacy row, repeats kept."""
    return split_shifted_rows(raw)[1].select("app_id", "snapshot_date", "rule")


def repeated_snapshot_ids(raw: DataFrame) -> DataFrame:
    """Ids written more than once: row and day counts, first/last day, all rows identical."""
    rows = raw.filter(F.col("app_id").isNotNull())
    whole = F.struct(*[F.col(c) for c in raw.columns])
    per_id = rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("snapshot_date").alias("days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        (F.count_distinct(whole) == 1).alias("identical"),
    )
    return per_id.filter(F.col("rows") > 1)


def catalog_column_profile(raw: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct non-NULL values, longest text.

    The table is unpivoted to (column, value) and counted per distinct value first, so the
    exact distinct counts come from one shuffle, not one pass per column.
    """
    cols = raw.columns
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def snapshot_day_row_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("app_id").alias("products"),
        F.max("app_id").alias("max_app_id"),
    )


def fetch_outcomes_by_day(outcomes: DataFrame) -> DataFrame:
    """Responses per UTC fetch day and outcome ('accepted' or the rejection reason)."""
    return outcomes.groupBy(utc_day(F.col("fetched_at")).alias("fetch_day"), "outcome").agg(
        F.count(F.lit(1)).alias("responses"))


def retry_candidates(listed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Listed ids with no accepted response: attempts and the latest HTTP status.

    One partial aggregation per id over the responses (the latest row is a max over
    (fetched_at, body)), then a join with the distinct listed ids.
    """
    per_id = outcomes.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.max(F.struct("fetched_at", "body", "http_status")).alias("last"),
    )
    ids = listed.select("app_id").distinct()
    joined = ids.join(per_id, "app_id", "left")
    return joined.filter(F.coalesce(F.col("accepted"), F.lit(0)) == 0).select(
        "app_id",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.col("last.http_status").alias("last_status"),
    )


# Members of `data` whose own members are profiled too, when they are objects.
NESTED_OBJECTS = ("fullgame", "price_overview", "platforms", "release_date", "demos")


def json_field_type_profile(payloads: DataFrame) -> DataFrame:
    """(path, json_type, rows) over bodies that hold an object 'data' under their id."""
    doc = parse_document(F.col("body"))
    entry = F.try_element_at(F.try_variant_get(doc, "$", "map<string,variant>"),
                             F.col("app_id").cast("string"))
    data = evaluate_once(
        payloads.select("app_id", "body"),
        F.try_variant_get(entry, "$.data", "map<string,variant>").alias("data"),
    ).filter(F.col("data").isNotNull())
    top = data.select(F.explode("data").alias("path", "value"))
    nested = top.filter(F.col("path").isin(*NESTED_OBJECTS)).select(
        "path", F.explode(F.try_variant_get(F.col("value"), "$", "map<string,variant>"))
        .alias("member", "value")).select(
        F.concat_ws(".", "path", "member").alias("path"), "value")
    typed = top.unionByName(nested).select("path", json_type(F.col("value")).alias("json_type"))
    return typed.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("rows"))


def legacy_vs_current_diff(raw: DataFrame, current: DataFrame) -> DataFrame:
    """(app_id, status): legacy_only, current_only, same or changed (type, name, price)."""
    legacy = raw.filter(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.max(F.struct("snapshot_date", "product_type", "product_name", "price")).alias("l")
    ).select("app_id", "l.product_type", "l.product_name", "l.price")
    cur = current.select("app_id", "product_type",
                         normalize_quotes(F.col("product_name")).alias("product_name"), "price")
    joined = legacy.withColumn("l_seen", F.lit(True)).alias("l").join(
        cur.withColumn("c_seen", F.lit(True)).alias("c"), "app_id", "full")
    same = (F.col("l.product_type").eqNullSafe(F.col("c.product_type"))
            & F.col("l.product_name").eqNullSafe(F.col("c.product_name"))
            & F.col("l.price").eqNullSafe(F.col("c.price")))
    status = (
        F.when(F.col("c_seen").isNull(), F.lit("legacy_only"))
        .when(F.col("l_seen").isNull(), F.lit("current_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("app_id", status.alias("status"))


# The store's request ceilings: period, its seconds, most requests in it.
REQUEST_CEILINGS = (("minute", 60, 120), ("hour", 3_600, 2_400), ("day", 86_400, 14_400))


def peak_request_rates(requests: DataFrame) -> DataFrame:
    """(fetch_day, period, ceiling, peak, exceeded): each day's busiest sliding periods.

    A request counts from its time on until a period later, so the load is a running sum of
    requests that come and go. It is taken within each hour and added to the load at the hour's
    start: the work grows with the requests, however many fall in one period. Equal rows are one
    request.
    """
    once = requests.filter(F.col("fetched_at").isNotNull()).select(
        "app_id", "fetched_at", "http_status", F.sha2("body", 256).alias("body")).distinct()
    instants = store(once.groupBy(F.unix_micros("fetched_at").alias("at")).agg(
        F.count(F.lit(1)).alias("n")), "request-times")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(s * 1_000_000).alias("length"),
                                 F.lit(c).alias("ceiling")) for p, s, c in REQUEST_CEILINGS])
    come_and_go = F.array(F.struct(F.col("at"), F.col("n"), F.lit(True).alias("comes")),
                          F.struct((F.col("at") + F.col("length")).alias("at"), (-F.col("n")).alias("n"),
                                   F.lit(False).alias("comes")))
    changes = instants.select("at", "n", F.inline(periods)).select(
        "period", "ceiling", F.inline(come_and_go)).groupBy("period", "ceiling", "at").agg(
        F.sum("n").alias("n"), F.bool_or("comes").alias("comes")).withColumn(
        "hour", F.floor(F.col("at") / 3_600_000_000))

    # One row per hour and period, so one task may hold a period's hours.
    earlier = Window.partitionBy("period").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("period", "hour").agg(F.sum("n").alias("n")).select(
        "period", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("period", "hour").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    loads = changes.withColumn("load", F.sum("n").over(so_far)).filter("comes").join(hours, ["period", "hour"])
    return loads.groupBy(utc_day(F.timestamp_micros("at")).alias("fetch_day"), "period", "ceiling").agg(
        F.max(F.col("before") + F.col("load")).alias("peak")).withColumn(
        "exceeded", F.col("peak") > F.col("ceiling"))
