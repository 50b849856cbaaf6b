"""Session-level helpers: where jobs may write intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
import weakref
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources import fs

SETTING = "spark.checkpoint.dir"
_stored: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The folder below which jobs keep intermediate tables, stable for a session.

    A deployment names it in ``spark.checkpoint.dir``. Without that setting it is a folder
    on the session's default file system, chosen once and remembered in the setting. A
    machine's own disk is accepted only when the whole session runs on that machine: on a
    cluster every executor would write to a disk of its own, and reads would miss files.
    """
    path = spark.conf.get(SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = _default_dir(spark)
        spark.conf.set(SETTING, path)
    return path.rstrip("/")


def _default_dir(spark: SparkSession) -> str:
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = jvm.org.apache.hadoop.fs.FileSystem.get(hadoop)
    if files.getUri().getScheme() != "file":
        return f"{files.getHomeDirectory().toString()}/shelfscope-shared"
    return local_dir(spark.sparkContext.master)


def local_dir(master: str) -> str:
    """A new folder on this machine, for sessions whose tasks all run on it."""
    if master.split("[")[0] != "local":
        raise RuntimeError(
            f"{SETTING} is not set and the default file system is this machine's disk; "
            "point it at a folder that all executors share")
    return "file://" + tempfile.mkdtemp(prefix="shelfscope-")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shelfscope/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder if only the setting is given."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def store(df: DataFrame, purpose: str, *parts: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Cuts the lineage like a checkpoint, but compressed and in columns: later steps read
    only what they need, and a lost executor costs no more than the step at hand. The step's
    shuffle files serve nobody once it is stored, so Spark is told to remove them then.
    Rows are kept apart by the columns ``parts``, so that :func:`discard_part` can delete some.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, purpose), spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.partitionBy(*parts).parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _stored[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`store` wrote in this session, once nothing reads them any more."""
    for table in tables:
        if path := _stored.pop(table, None):
            fs.remove(table.sparkSession, path)


def discard_part(table: DataFrame, column: str, value: int) -> None:
    """Delete one part of a table that :func:`store` wrote in this session, once nothing reads it any more."""
    if path := _stored.get(table):
        fs.remove(table.sparkSession, f"{path}/{column}={value}")


def ship_package(spark: SparkSession) -> None:
    """Let Python functions in tasks import this package, wherever it is installed."""
    if spark.conf.get("shelfscope.shipped", None) != spark.sparkContext.applicationId:
        here = Path(__file__).resolve().parent
        archive = shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='shelfscope-')}/{here.name}", "zip", here.parent, here.name)
        spark.sparkContext.addPyFile(archive)
        spark.conf.set("shelfscope.shipped", spark.sparkContext.applicationId)
