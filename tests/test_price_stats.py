"""Tag price statistics on a small catalog with ties, NULLs and unparsable prices."""

from shelfscope.plans import legacy_reports as R

ROWS = [
    (1, "1,00€", "Indie, Action"),
    (2, "$2.00", "Indie"),
    (3, "3,00€", "Indie"),
    (4, "4,00€", "Indie, Action"),
    (5, "4,00€", "Action"),
    (6, None, "Indie, RPG"),
    (7, "Free", "Indie"),
    (8, "9,00€", None),
]


def _catalog(spark):
    return spark.createDataFrame(ROWS, "app_id bigint, price string, genres string")


def _by_tag(df):
    return {r[0]: r[1] for r in df.collect()}


def test_mean_median_mode(spark):
    raw = _catalog(spark)
    tags = ["Indie", "Action", "RPG"]
    assert _by_tag(R.genre_price_avg(raw, tags)) == {"Indie": 2.5, "Action": 3.0, "RPG": None}
    assert _by_tag(R.genre_price_median(raw, tags)) == {"Indie": 2.5, "Action": 4.0, "RPG": None}
    assert _by_tag(R.genre_price_median_approx(raw, tags)) == {
        "Indie": 2.0, "Action": 4.0, "RPG": None}
    assert _by_tag(R.genre_price_mode(raw, tags)) == {"Indie": 1.0, "Action": 4.0, "RPG": None}


def test_sql_form_agrees(spark):
    raw = _catalog(spark).selectExpr(
        "app_id", "'game' AS product_type", "CAST(NULL AS STRING) AS controller_support", "price",
        "'true' AS windows_compatible", "'false' AS mac_compatible", "'false' AS linux_compatible",
        "CAST(NULL AS STRING) AS release_date", "CAST(NULL AS STRING) AS drm",
        "genres AS categories", "genres")
    for name in R.report_sql():
        sql = sorted(map(tuple, R.run_sql_report(spark, raw, name).collect()), key=repr)
        frame = sorted(map(tuple, getattr(R, name)(raw).collect()), key=repr)
        assert sql == frame, name


def test_top_tags_rank_and_stats(spark):
    top = R.top_genre_price_stats(_catalog(spark), 2).collect()
    assert [(r["Genre"], r["GameCount"], r["rank"]) for r in top] == [("Indie", 6, 1), ("Action", 3, 2)]
    assert (top[0]["PriceAvg"], top[0]["PriceMedian"], top[0]["PriceMode"]) == (2.5, 2.5, 1.0)
