"""The current catalog and the analyses that read it.

The current catalog holds, per app_id, its most recently fetched accepted response (ties on
fetched_at go to the greatest body in binary order). The latest row per app is an aggregate that
is combined on the map side, so a hot app that is fetched very often collapses to one row per
partition before the shuffle, and the result does not depend on the order in which rows arrive.
Bodies do not take part in it: see :func:`current_products`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_day
from shelfscope.functions.prices import parse_price, price_format
from shelfscope.functions.text import strip_html
from shelfscope.operators.aggregates import median_from_frequencies, price_frequencies
from shelfscope.schema import TYPED_COLUMNS
from shelfscope.session import store
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.payloads import typed_catalog


def latest_per_key(rows: DataFrame, key="app_id",
                   order: tuple[str, ...] = ("fetched_at", "body")) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic), other columns carried.

    ``key`` is a column name or a tuple of names.
    """
    keys = (key,) if isinstance(key, str) else tuple(key)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*rows.columns)


def current_catalog(typed_with_body: DataFrame) -> DataFrame:
    """Latest accepted row per app_id; keeps every column it is given (``body`` included)."""
    return latest_per_key(typed_with_body)


def _latest_by_hash(typed: DataFrame, columns: tuple[str, ...], per: tuple[str, ...] = ("app_id",)) -> DataFrame:
    """One row per app, or per ``per``, with its latest response, and whether different bodies tie for it.

    Rows of one fetch time are told apart by a hash of the body. The greatest hash and the
    greatest complement belong to one body exactly if there is no tie.
    """
    kept = dict.fromkeys(("app_id", "fetched_at", *per, *columns))
    rows = typed.select(*kept, F.xxhash64("body").alias("_hash"))
    found = rows.groupBy(*per).agg(
        F.max(F.struct("fetched_at", "_hash", *columns)).alias("row"),
        F.max(F.struct("fetched_at", F.bitwise_not("_hash").alias("_hash"))).alias("other"))
    return found.select("app_id", "row.fetched_at", *[f"row.{c}" for c in columns],
                        (F.col("row._hash") != F.bitwise_not(F.col("other._hash"))).alias("tied"))


def current_products(responses: DataFrame, *columns: str) -> DataFrame:
    """The current catalog of stored responses: app_id, fetched_at and the named columns.

    The result is stored. Only where different responses of an app have the same, latest fetch
    time are their bodies read again and compared.
    """
    return latest_responses(responses, ("app_id",), *columns)


def latest_responses(responses: DataFrame, per: tuple[str, ...], *columns: str) -> DataFrame:
    """The latest accepted response for each ``per``: ("app_id",), ("app_id", "day") or
    ("app_id", "fetched_at"). Otherwise as :func:`current_products`."""
    def read(rows: DataFrame) -> DataFrame:
        return typed_catalog(rows, extras=True).withColumn("day", utc_day(F.col("fetched_at")))

    columns = tuple(c for c in columns if c not in ("app_id", "fetched_at"))
    latest = store(_latest_by_hash(read(responses), columns, per), "latest-responses")
    ties = latest.filter("tied").select("app_id", "fetched_at")
    if ties.isEmpty():
        return latest.drop("tied")
    again = read(responses.join(ties, ["app_id", "fetched_at"], "left_semi"))
    settled = latest_per_key(again.select("app_id", "fetched_at", "body", *columns),
                             ("app_id", "fetched_at"), ("body",)).drop("body")
    return latest.filter("not tied").drop("tied").unionByName(settled)


def catalog_changes(table: KeyedTable) -> DataFrame:
    """Products whose type, name or price differs between a version of the catalog and the next.

    The label of a version is its day. There are as many labels as versions, so they are broadcast.
    """
    labels = table.spark.createDataFrame(
        [(v, table.manifest(v)["label"]) for v in table.versions()], "version int, day string")
    compared = {"type": "product_type", "name": "product_name", "price": "price"}
    differs = F.lit(False)
    for c in compared.values():
        differs = differs | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    return table.changed_rows().filter(F.col("app_id").isNotNull() & differs).join(
        F.broadcast(labels), "version").select(
        F.col("day").cast("date").alias("version_date"), "app_id",
        *[F.col(f"{side}.{c}").alias(f"{side}_{name}") for name, c in compared.items() for side in ("old", "new")])


def fill_loosely_typed(current: DataFrame) -> DataFrame:
    """The current catalog with NULL fields filled from values sent in another JSON type.

    ``recovered`` names the fields filled this way, in column order.
    """
    fields = current.schema["loosely_read"].dataType.names
    fills = {c: F.col(c).isNull() & F.col(f"loosely_read.{c}").isNotNull() for c in fields}
    recovered = F.array_compact(F.array(*[F.when(fills[c], F.lit(c)) for c in fields]))
    return current.select(
        *[F.coalesce(c, f"loosely_read.{c}").alias(c) if c in fills else c for c in TYPED_COLUMNS],
        recovered.alias("recovered"))


def current_columns(current: DataFrame) -> DataFrame:
    """The current catalog restricted to the typed-catalog columns."""
    return current.select(*TYPED_COLUMNS)


def _distinct_items(current: DataFrame, column: str, name: str) -> DataFrame:
    """(app_id, item): distinct non-NULL, non-empty items of an array column."""
    items = current.select("app_id", F.explode(F.array_distinct(column)).alias(name))
    return items.filter(F.col(name).isNotNull() & (F.col(name) != ""))


def products_per_item(current: DataFrame, column: str, name: str) -> DataFrame:
    """(item, products): distinct apps listing each item; one app per key row, so a count."""
    items = _distinct_items(current, column, name)
    return items.groupBy(name).agg(F.count(F.lit(1)).alias("products"))


def publisher_product_counts(current: DataFrame) -> DataFrame:
    return products_per_item(current, "publishers", "publisher")


def developer_product_counts(current: DataFrame) -> DataFrame:
    return products_per_item(current, "developers", "developer")


# Text that starts the footnote of the language list; everything from it on is dropped.
AUDIO_FOOTNOTE = "languages with full audio support"


def language_items(current: DataFrame, *keep: str) -> DataFrame:
    """(app_id, ``keep`` ..., language, audio): the items of the HTML language lists."""
    text = strip_html(F.col("supported_languages"))
    cut = F.when(F.instr(text, AUDIO_FOOTNOTE) > 0,
                 F.substring(text, F.lit(1), F.instr(text, AUDIO_FOOTNOTE) - F.lit(1))
                 ).otherwise(text)
    items = current.filter(F.col("supported_languages").isNotNull()).select(
        "app_id", *keep, F.explode(F.split(cut, ",", -1)).alias("raw"))
    return items.select(
        "app_id", *keep,
        F.regexp_replace(F.trim(F.col("raw")), r"\*+$", "").alias("language"),
        F.trim(F.col("raw")).endswith("*").alias("audio"),
    ).filter(F.col("language") != "")


def language_support_by_type(current: DataFrame) -> DataFrame:
    """(product_type, language, products)."""
    return language_items(current, "product_type").groupBy("product_type", "language").agg(
        F.count_distinct("app_id").alias("products"))


def supported_language_counts(current: DataFrame) -> DataFrame:
    """(language, products, audio_products)."""
    per_app = language_items(current).groupBy("language", "app_id").agg(F.max("audio").alias("audio"))
    return per_app.groupBy("language").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("audio")).alias("audio_products"),
    )


def dlc_counts_per_base_game(current: DataFrame) -> DataFrame:
    """(app_id, dlc_declared, dlc_in_catalog) for apps with a non-empty dlc list.

    The dlc ids are joined to the catalog's ids with an ordinary shuffle join: a base game
    with a very long list only adds rows on the probe side, which AQE can split.
    """
    declared = current.filter(F.size("dlc") > 0).select(
        "app_id", F.explode(F.array_distinct("dlc")).alias("dlc_id"))
    known = current.select(F.col("app_id").alias("dlc_id"), F.lit(True).alias("known"))
    joined = declared.join(known, "dlc_id", "left")
    return joined.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("dlc_declared"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).alias("dlc_in_catalog"),
    )


def parent_id(current: DataFrame):
    """full_game_app_id, else the sent fullgame.appid when it is a string of digits."""
    text = F.col("full_game_app_id_text")
    return F.coalesce(
        F.col("full_game_app_id"),
        F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint")),
    )


def orphan_content(current: DataFrame) -> DataFrame:
    """Apps whose declared full game is not in the current catalog."""
    children = current.select("app_id", "product_type", parent_id(current).alias("parent_app_id"),
                              "full_game_name").filter(F.col("parent_app_id").isNotNull())
    ids = current.select(F.col("app_id").alias("parent_app_id"))
    return children.join(ids, "parent_app_id", "left_anti").select(
        "app_id", "product_type", "parent_app_id", "full_game_name")


def genre_metacritic_avg(current: DataFrame) -> DataFrame:
    genres = current.select("app_id", "metacritic_score",
                            F.explode(F.array_distinct("genres")).alias("genre"))
    return genres.groupBy("genre").agg(
        F.count("metacritic_score").alias("scored"),
        F.avg("metacritic_score").alias("avg_score"),
    )


def genre_pair_counts(current: DataFrame) -> DataFrame:
    """Unordered genre pairs per app, counted over apps.

    Pairs are formed within one app's own (short) genre list, never across apps, and the
    count is a partial aggregate, so frequent pairs cost no more than rare ones.
    """
    genres = F.array_sort(F.array_distinct("genres"))
    pairs = current.select(
        F.explode(
            F.filter(
                F.flatten(F.transform(genres, lambda a: F.transform(genres, lambda b: F.struct(
                    a.alias("genre_a"), b.alias("genre_b"))))),
                lambda p: p["genre_a"] < p["genre_b"],
            )
        ).alias("p"))
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("products"))


def releases_per_year_by_genre(current: DataFrame) -> DataFrame:
    dated = current.filter(F.col("release_date").isNotNull()).select(
        F.year("release_date").alias("release_year"),
        F.explode(F.array_distinct("genres")).alias("genre"))
    return dated.groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("products"))


def price_stats_by_type(current: DataFrame) -> DataFrame:
    """(product_type, products, priced, avg_price, median_price) per product type."""
    pairs = current.select("product_type", parse_price(F.col("price")).alias("price"))
    freq = price_frequencies(pairs, "product_type")
    p, n = F.col("price"), F.col("n")
    return freq.groupBy("product_type").agg(
        F.sum(n).alias("products"),
        F.coalesce(F.sum(F.when(p.isNotNull(), n)), F.lit(0)).cast("bigint").alias("priced"),
        F.try_divide(F.sum(p * n).cast("double"), F.sum(F.when(p.isNotNull(), n))).alias("avg_price"),
        median_from_frequencies(p, n).alias("median_price"),
    )


def price_format_mix(current: DataFrame) -> DataFrame:
    formats = current.select(price_format(F.col("price")).alias("format"))
    return formats.groupBy("format").agg(F.count(F.lit(1)).alias("products"))


def platform_support_by_genre(current: DataFrame) -> DataFrame:
    rows = current.select(
        "windows_compatible", "mac_compatible", "linux_compatible",
        F.explode(F.array_distinct("genres")).alias("genre"))

    def pct(flag: str):
        return (F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("double") * F.lit(100.0)
                / F.count(F.lit(1)))

    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("products"),
        pct("windows_compatible").alias("windows_pct"),
        pct("mac_compatible").alias("mac_pct"),
        pct("linux_compatible").alias("linux_pct"),
    )


def controller_support_by_year(current: DataFrame) -> DataFrame:
    rows = current.select(F.year("release_date").alias("release_year"), "controller_support")
    return rows.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("products"),
        (F.count_if(F.coalesce(F.col("controller_support") == "full", F.lit(False)))
         .cast("double") * F.lit(100.0) / F.count(F.lit(1))).alias("full_pct"),
    )


def metacritic_score_distribution(current: DataFrame) -> DataFrame:
    scored = current.filter(F.col("metacritic_score").isNotNull())
    return scored.groupBy("metacritic_score").agg(F.count(F.lit(1)).alias("products"))


def required_age_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("required_age").agg(F.count(F.lit(1)).alias("products"))


# Deciles reported by the quantile sketch, and its accuracy (rank error <= n / 10000).
DECILES = tuple(d / 10 for d in range(1, 10))
QUANTILE_ACCURACY = 10000


def approx_price_quantiles_by_type(current: DataFrame) -> DataFrame:
    """Approximate price deciles per product type from a mergeable quantile sketch."""
    priced = current.select("product_type", parse_price(F.col("price")).cast("double").alias("p")
                            ).filter(F.col("p").isNotNull())
    q = priced.groupBy("product_type").agg(
        F.percentile_approx("p", list(DECILES), QUANTILE_ACCURACY).alias("q"))
    return q.select("product_type", F.posexplode("q").alias("i", "price")).select(
        "product_type", (F.col("i") + 1).cast("int").alias("decile"), "price")


def price_change_history(typed_with_body: DataFrame) -> DataFrame:
    """Every change of an app's price text between consecutive accepted fetches.

    Identical repeated rows count once. Each day of an app is put in order apart from its other
    days, so no task holds all fetches of a hot app. Between days only the first and the last
    price of each day are compared.
    """
    fetches = typed_with_body.select("app_id", "fetched_at", "body", "price").dropDuplicates(
        ["app_id", "fetched_at", "body"]).withColumn("day", utc_day(F.col("fetched_at")))
    in_day = Window.partitionBy("app_id", "day").orderBy("fetched_at", "body")
    rows = store(fetches.select(
        "app_id", "day", "fetched_at", F.lag("price").over(in_day).alias("old_price"),
        F.col("price").alias("new_price"), (F.row_number().over(in_day) == 1).alias("opens"),
        F.lead("fetched_at").over(in_day).isNull().alias("closes")), "price-fetches")

    price = lambda flag: F.max(F.when(F.col(flag), F.struct("fetched_at", "new_price")))
    days = rows.filter("opens or closes").groupBy("app_id", "day").agg(
        price("opens").alias("first"), price("closes").alias("last"))
    before = F.lag("last").over(Window.partitionBy("app_id").orderBy("day"))
    between = days.withColumn("before", before).filter("before is not null").select(
        "app_id", "first.fetched_at", F.col("before.new_price").alias("old_price"), "first.new_price")
    within = rows.filter("not opens").select("app_id", "fetched_at", "old_price", "new_price")
    return within.unionByName(between).filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
