"""Small file-system checks through the Hadoop API the session already uses.

Paths may live on any file system Spark can write to (HDFS, object stores, local disk).
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` finished its job commit (it left ``_SUCCESS``)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist."""
    p, fs = _path(spark, source)
    if not fs.rename(p, _path(spark, target)[0]):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder and all in it."""
    p, fs = _path(spark, folder)
    fs.delete(p, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    p, fs = _path(spark, folder)
    fs.mkdirs(p)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (empty when it does not exist)."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files directly inside ``folder`` (empty when it does not exist)."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if n[0] not in "._")


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record as one file, in place of an earlier one."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(json.dumps(record).encode())
    finally:
        out.close()


def read_record(spark: SparkSession, path: str) -> dict | None:
    """A record written by :func:`write_record`; None if it is missing or was cut short."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except ValueError:
        return None
    finally:
        stream.close()
