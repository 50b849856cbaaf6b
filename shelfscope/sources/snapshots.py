"""Daily CSV snapshots of the catalog: encoding, writing and reading back.

A snapshot day is a folder ``<dir>/run=<id>/snapshot_date=<yyyy-MM-dd>`` of CSV part files, each
with a header line. The record ``<dir>/days/<yyyy-MM-dd>.json`` names the folder that counts, so
only whole days are ever read. Values are quoted when they hold a comma, quote or line break, so
every value survives the round trip; reading back uses the fixed 27-column schema.

Older snapshots lie in one flat folder, a file per day, and have their day in the file name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.dates import utc_day
from shelfscope.functions.text import empty_as_null, join_list, normalize_quotes, strip_html
from shelfscope.schema import FIELDS, RAW_SCHEMA
from shelfscope.sources import fs

# Text-valued columns whose source text replaces the parsed value when written.
SENT_TEXT = {"release_date": "release_date_text"}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "mode": "PERMISSIVE"}

SNAPSHOT_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("snapshot_date", T.DateType())])


def _encode(field, typed_cols: set[str]) -> Column:
    source = SENT_TEXT.get(field.name, field.name)
    col = F.col(source if source in typed_cols else field.name)
    if field.typed.startswith("array"):
        text = join_list(col)
    elif field.typed in ("int", "bigint", "boolean", "date"):
        text = col.cast("string")
    else:
        text = col
    if field.html:
        text = strip_html(text)
    if field.quoted:
        text = normalize_quotes(text)
    return empty_as_null(text)


def encode_snapshot_rows(typed: DataFrame) -> DataFrame:
    """Typed rows (with ``release_date_text``) as snapshot lines: 27 texts plus the day.

    Lists are joined with ', ' (an empty list becomes NULL), numbers and booleans become
    their text, the release date keeps the text the store sent, '"' becomes "'" in the
    quoted fields and HTML is stripped from the language and requirement fields.
    """
    cols = set(typed.columns)
    encoded = [
        F.col("app_id") if f.name == "app_id" else _encode(f, cols).alias(f.name)
        for f in FIELDS
    ]
    return typed.select(*encoded, utc_day(F.col("fetched_at")).alias("snapshot_date"))


def _run_folder(folder: str) -> str:
    return f"{folder.rstrip('/')}/run={uuid.uuid4().hex}"


def _record(folder: str, day: str) -> str:
    return f"{folder.rstrip('/')}/days/{day}.json"


def commits(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The record of every committed day: its ``path`` and the ``greatest_id`` of its run."""
    names = [name.removesuffix(".json") for name in fs.files(spark, f"{folder.rstrip('/')}/days")]
    found = {day: fs.read_record(spark, _record(folder, day)) for day in names}
    return {day: record for day, record in found.items() if record}


def write_snapshots(encoded: DataFrame, folder: str) -> None:
    """Write every day present in ``encoded``; a day written again replaces only itself.

    Rows are dealt out by day first. Spark splits a day with many rows into files of its
    advised partition size and keeps small days whole, so the number of files follows the
    data and not the number of tasks.
    """
    spark, run, seen = encoded.sparkSession, _run_folder(folder), Observation()
    rows = encoded.hint("rebalance", "snapshot_date").observe(seen, F.max("app_id").alias("greatest"))
    rows.write.partitionBy("snapshot_date").options(**CSV_OPTIONS).csv(run)
    for name in fs.subfolders(spark, run):
        if name.startswith("snapshot_date="):
            fs.write_record(spark, _record(folder, name.split("=")[1]), {
                "path": f"{run}/{name}", "greatest_id": seen.get["greatest"]})


def day_committed(spark: SparkSession, folder: str, day: dt.date) -> bool:
    return fs.read_record(spark, _record(folder, day.isoformat())) is not None


def write_snapshot_once(spark: SparkSession, encoded_day: DataFrame, folder: str,
                        day: dt.date, cursor: int | None = None) -> bool:
    """Write one day's snapshot unless that day is already committed.

    Each write goes to a folder of its own. The day counts once a small record names that
    folder, which is one write on any file system, so an interrupted day is never read and is
    redone from scratch. An empty day is committed as an empty snapshot. The record also holds
    the greatest id of the day, or ``cursor`` if that is greater. Returns whether anything was
    written.
    """
    if day_committed(spark, folder, day):
        return False
    path, seen = f"{_run_folder(folder)}/snapshot_date={day.isoformat()}", Observation()
    rows = encoded_day.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date").observe(
        seen, F.max("app_id").alias("greatest"))
    rows.write.options(**CSV_OPTIONS).csv(path)
    record = {"path": path, "greatest_id": seen.get["greatest"]}
    if cursor is not None:
        record |= {"cursor": max(cursor, record["greatest_id"] or 0)}
    fs.write_record(spark, _record(folder, day.isoformat()), record)
    return True


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All committed days as one raw catalog with the fixed schema, plus ``snapshot_date``."""
    paths = [record["path"] for record in commits(spark, folder).values()]
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    schema = T.StructType(list(SNAPSHOT_SCHEMA.fields) + [T.StructField("run", T.StringType())])
    return spark.read.schema(schema).options(**READ_OPTIONS).option("basePath", folder).csv(paths).drop("run")


def read_snapshot_day(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """One committed day's snapshot read back, with its ``snapshot_date``."""
    record = fs.read_record(spark, _record(folder, day.isoformat()))
    if record is None:
        raise ValueError(f"no snapshot of {day} below {folder}")
    rows = spark.read.schema(RAW_SCHEMA).options(**READ_OPTIONS).csv(record["path"])
    return rows.withColumn("snapshot_date", F.lit(day))


# A day's file in a flat folder; other files are no snapshots.
DATED_FILE = r"^snapshot_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def read_dated_files(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a flat folder of dated files, with the day from the file's name.

    Files without a real calendar date in their name give no rows. Empty values are NULL.
    """
    rows = spark.read.schema(RAW_SCHEMA).options(**READ_OPTIONS).csv(folder)
    day = F.try_to_date(F.nullif(F.regexp_extract("_metadata.file_name", DATED_FILE, 1), F.lit("")),
                        "yyyy-MM-dd")
    return rows.select(day.alias("snapshot_date"), *RAW_SCHEMA.names).filter(
        F.col("snapshot_date").isNotNull())
