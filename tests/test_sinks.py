"""Snapshot round trips, idempotent writes, keyed merges and the report refresh."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from shelfscope.jobs.current import typed_rows
from shelfscope.plans import legacy_reports as R
from shelfscope.plans.current_catalog import current_catalog
from shelfscope.plans.publish import ReportRefresh, publish_reports, write_report_csv
from shelfscope.schema import TYPED_COLUMNS, TYPED_SCHEMA
from shelfscope.session import shared_dir
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.snapshots import (
    encode_snapshot_rows,
    read_snapshot_day,
    read_snapshots,
    write_snapshot_once,
    write_snapshots,
)
from shelfscope.sources.tables import daily_catalog


def _fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_round_trip(spark, data_dir):
    encoded = encode_snapshot_rows(typed_rows(spark, f"{data_dir}/odd"))
    folder = _fresh(spark, "snap")
    write_snapshots(encoded, folder)
    back = read_snapshots(spark, folder).select(*encoded.columns)
    assert _bag(back) == _bag(encoded)


def test_snapshot_values_with_commas_quotes_and_breaks(spark):
    # Made-up products whose texts hold the characters that break naive CSV.
    blank = spark.createDataFrame([tuple([1] + [None] * (len(TYPED_SCHEMA) - 1))], TYPED_SCHEMA)
    typed = blank.select(
        "app_id", F.lit("2024-05-01 10:00:00").cast("timestamp").alias("fetched_at"),
        *[c for c in TYPED_COLUMNS[2:] if c not in ("product_name", "website", "drm", "price")],
        F.lit('A "big", bold\nname').alias("product_name"), F.lit(" padded ").alias("website"),
        F.lit("Vendor B, Inc.").alias("drm"), F.lit("").alias("price"))
    encoded = encode_snapshot_rows(typed)
    folder = _fresh(spark, "snap-odd")
    write_snapshots(encoded, folder)
    got = read_snapshots(spark, folder).first()
    assert got["product_name"] == "A 'big', bold\nname"
    assert got["website"] == " padded "
    assert got["drm"] == "Vendor B, Inc."
    assert got["price"] is None


def test_snapshot_day_written_once(spark, data_dir):
    encoded = encode_snapshot_rows(typed_rows(spark, f"{data_dir}/sf0.001"))
    day = encoded.agg(F.min("snapshot_date")).first()[0]
    folder = _fresh(spark, "once")
    assert write_snapshot_once(spark, encoded, folder, day) is True
    first = _bag(read_snapshot_day(spark, folder, day))
    assert write_snapshot_once(spark, encoded, folder, day) is False
    assert _bag(read_snapshot_day(spark, folder, day)) == first
    expected = encoded.filter(F.col("snapshot_date") == day)
    assert _bag(read_snapshot_day(spark, folder, day).select(*expected.columns)) == _bag(expected)
    empty = dt.date(1999, 1, 1)
    assert write_snapshot_once(spark, encoded, folder, empty) is True
    assert read_snapshot_day(spark, folder, empty).count() == 0


def test_keyed_merge_is_order_free_and_idempotent(spark, data_dir):
    typed = typed_rows(spark, f"{data_dir}/sf0.01").select(*TYPED_COLUMNS, "body")
    expected = _bag(current_catalog(typed))
    early = typed.filter(F.col("fetched_at") < F.lit("2024-05-20").cast("timestamp"))
    late = typed.filter(F.col("fetched_at") >= F.lit("2024-05-20").cast("timestamp"))
    for batches in ([early, late], [late, early], [late, early, late]):
        table = KeyedTable(spark, _fresh(spark, "keyed"), "app_id", ("fetched_at", "body"))
        for b in batches:
            result = table.merge(b)
        assert _bag(result.select(*typed.columns)) == expected


def test_refresh_equals_reports_from_scratch(spark, data_dir):
    raw = daily_catalog(spark, f"{data_dir}/sf0.01")
    days = [r[0] for r in raw.select("snapshot_date").distinct().orderBy("snapshot_date").limit(3).collect()]
    refresh = ReportRefresh(spark, _fresh(spark, "refresh"))
    for i, day in enumerate(days):
        refresh.refresh(raw, [day])
        refresh.refresh(raw, [day])  # rerunning a day changes nothing
        so_far = raw.filter(F.col("snapshot_date").isin(days[: i + 1]))
        reports = refresh.reports(day)
        for name in ("controller_support_share", "drm_share", "release_date_counts",
                     "price_distribution", "product_type_counts", "os_compatibility",
                     "category_counts", "genre_counts", "genre_price_avg", "genre_price_median",
                     "genre_price_mode", "category_price_avg", "category_price_median",
                     "category_price_mode", "genre_price_median_approx"):
            scratch = getattr(R, name)(so_far)
            got = reports[name].select(*scratch.columns)
            assert sorted(_bag(got), key=repr) == sorted(_bag(scratch), key=repr), (day, name)


def test_publish_manifest_and_files(spark, data_dir):
    raw = daily_catalog(spark, f"{data_dir}/sf0.001")
    out = _fresh(spark, "reports")
    manifest = {(r["report"], r["form"]): r["row_count"] for r in publish_reports(spark, raw, out).collect()}
    assert len(manifest) == 28
    n = spark.read.csv(f"{out}/SQL/GenreCount").count()
    assert manifest[("GenreCount", "SQL")] == n == R.genre_counts(raw).count()
    for (report, form), count in manifest.items():
        other = "NonSQL" if form == "SQL" else "SQL"
        assert manifest[(report, other)] == count


def test_report_files_keep_blanks_around_texts(spark, tmp_path):
    rows = [(" a ", 1), ("a", 2), ('say "a"', 3)]
    path = f"file://{tmp_path}/report"
    assert write_report_csv(spark.createDataFrame(rows, "name string, n long"), path) == 3
    back = spark.read.csv(path, schema="name string, n long", escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_reports_leave_views_of_the_session_alone(spark, data_dir):
    spark.range(3).createOrReplaceTempView("catalog")
    before = {t.name for t in spark.catalog.listTables()}
    publish_reports(spark, daily_catalog(spark, f"{data_dir}/sf0.001"), _fresh(spark, "reports"))
    assert spark.table("catalog").count() == 3 and {t.name for t in spark.catalog.listTables()} == before
    spark.catalog.dropTempView("catalog")
