"""A table keyed by one or more columns and kept in versions, merged in batches.

Rows lie in buckets by a hash of their key. A merge adds the rows of its batch, in the folder of
the new version, to the buckets that they belong to; a small record then names, for every bucket,
the versions whose files hold it. A version exists once its record is whole, so a failed merge
leaves the version before it in place and can simply be rerun.

Merging keeps the greatest row by ``order`` of each key, which is associative and idempotent:
batches may arrive in any order or twice and give the same table. So the greatest row is chosen
when a bucket is read. A bucket that lies in ``MOST_PARTS`` versions is written anew as a whole.

    <root>/rows/version=<v>/bucket=<b>/   rows of a bucket that version v wrote
    <root>/versions/<v>.json              schema, label and the versions of each bucket
    <root>/batches/<v>-<id>/              rows to be combined with those of earlier versions, in buckets
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources import fs

BUCKET, VERSION = "_bucket", "_version"

# A bucket is read from the files of so many versions at most.
MOST_PARTS = 32


class KeyedTable:
    """Choose ``buckets`` so that one of them is a comfortable task; a table keeps its number."""

    def __init__(self, spark: SparkSession, root: str, key, order: tuple[str, ...] = (), buckets: int = 16):
        self.spark, self.root, self.order, self.buckets = spark, root.rstrip("/"), order, buckets
        self.key = (key,) if isinstance(key, str) else tuple(key)

    def versions(self) -> list[int]:
        """All committed versions, oldest first."""
        numbers = sorted(int(name.removesuffix(".json")) for name in fs.files(self.spark, f"{self.root}/versions"))
        return [v for v in numbers if self.manifest(v)]

    def current_version(self) -> int | None:
        for name in sorted(fs.files(self.spark, f"{self.root}/versions"), key=lambda n: -int(n.removesuffix(".json"))):
            if self.manifest(v := int(name.removesuffix(".json"))):
                return v
        return None

    def manifest(self, version: int) -> dict | None:
        """The record of a version. Older records name one version for each bucket, not a list."""
        found = fs.read_record(self.spark, f"{self.root}/versions/{version}.json")
        return found and found | {
            "buckets": {b: v if isinstance(v, list) else [v] for b, v in found["buckets"].items()}}

    def _load(self, manifest: dict, buckets: list[str]) -> DataFrame:
        """Rows of some buckets of a version, with their bucket."""
        from shelfscope.plans.current_catalog import latest_per_key

        schema = T.StructType.fromJson(manifest["schema"])
        own = schema.add(VERSION, T.IntegerType()).add(BUCKET, T.IntegerType())
        if not buckets:
            return self.spark.createDataFrame([], own).drop(VERSION)
        paths = [f"{self.root}/rows/{VERSION}={v}/{BUCKET}={b}" for b in buckets for v in manifest["buckets"][b]]
        rows = self.spark.read.schema(own).option("basePath", f"{self.root}/rows").parquet(*paths).drop(VERSION)
        return rows if len(paths) == len(buckets) else latest_per_key(rows, (BUCKET, *self.key), self.order)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version, by default the latest, or None before the first merge."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        manifest = self.manifest(version)
        return self._load(manifest, list(manifest["buckets"])).drop(BUCKET)

    def changed_rows(self) -> DataFrame:
        """(version, key, ``old``, ``new``): each key that a version wrote, if it was there before.

        ``old`` and ``new`` hold its other columns before and in that version; they may be equal.
        This is for tables that are only merged into. A key's rows are compared with each other
        alone, so the rows that a version leaves as they were are not read again for it.
        """
        versions = self.versions()
        if not versions:
            raise ValueError(f"no version below {self.root}")
        schema = T.StructType.fromJson(self.manifest(versions[-1])["schema"])
        rest = [c for c in schema.names if c not in self.key and c not in self.order]
        rows = self.spark.read.schema(schema.add(VERSION, T.IntegerType()).add(BUCKET, T.IntegerType())).parquet(
            f"{self.root}/rows").filter(F.col(VERSION).isin(versions)).withColumnRenamed(VERSION, "version")
        by_version = Window.partitionBy(*self.key).orderBy("version")
        greatest = F.max(F.struct(*self.order, *rest)).over(by_version)
        return rows.select("version", *self.key, greatest.alias("new")).withColumn(
            "old", F.lag("new").over(by_version)).filter("old is not null")

    def merge(self, batch: DataFrame, label: str | None = None, read: bool = True) -> DataFrame | None:
        """Merge a batch; returns the new version as read back from storage.

        Without ``read`` it returns nothing, which spares a caller that goes on merging the listing
        of all files of the version.
        """
        from shelfscope.plans.current_catalog import latest_per_key

        version = self._write(latest_per_key(batch, self.key, self.order), label, lambda old, new: latest_per_key(
            old.unionByName(new).repartition(BUCKET), (BUCKET, *self.key), self.order), MOST_PARTS)
        return self.read(version) if read else None

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the rows of the keys present in ``rows`` (for running totals)."""
        return self.read(self._write(rows, label, lambda old, new: old.join(
            new.select(BUCKET, *self.key).distinct(), [BUCKET, *self.key], "left_anti").unionByName(new).repartition(BUCKET)))

    def _write(self, rows: DataFrame, label: str | None, combine, most: int = 1) -> int:
        """Write a version: add ``rows`` to their buckets, or combine them once one lies in ``most`` versions."""
        version = self.current_version()
        manifest = self.manifest(version) if version else {"buckets": {}}
        following = max([0, *[int(n.removesuffix(".json")) for n in fs.files(
            self.spark, f"{self.root}/versions")]]) + 1

        # The batch is stored by bucket, so its folders tell which buckets it touches. Unless it has
        # to be combined with earlier rows, it is what the version adds.
        full = [b for b, parts in manifest["buckets"].items() if len(parts) >= most]
        written = f"{self.root}/rows/{VERSION}={following}"
        staged = f"{self.root}/batches/{following}-{uuid.uuid4().hex}" if full else written
        dealt = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))
        dealt.repartition(BUCKET).write.partitionBy(BUCKET).mode("overwrite").parquet(staged)
        touched = [name.split("=")[1] for name in fs.subfolders(self.spark, staged) if "=" in name]

        buckets = {b: [*manifest["buckets"].get(b, []), following] for b in touched}
        again = sorted({*touched, *(full if most > 1 else [])})  # no bucket stays in too many versions
        if full and again:
            new = self.spark.read.schema(dealt.schema).parquet(staged)
            buckets = {b: [following] for b in again}
            held = [b for b in again if b in manifest["buckets"]]
            whole = combine(self._load(manifest, held), new) if held else new.repartition(BUCKET)
            whole.write.partitionBy(BUCKET).mode("overwrite").parquet(written)
        fs.write_record(self.spark, f"{self.root}/versions/{following}.json", {
            "label": label, "schema": rows.schema.jsonValue(), "buckets": {**manifest["buckets"], **buckets}})
        return following
