"""A table kept in buckets of races, of which a change rewrites only those it touches.

Rows are dealt to buckets by a hash of their race.  Every version writes new files for its own buckets alone, then a
list of which version each bucket is at.  Readers follow the last complete list, so a write that fails leaves the table
as it was, and one that is repeated replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
PACKED_EVERY = 8  # versions after which kept rows are packed into few files again


def race_bucket(buckets: int = BUCKETS) -> Column:
    """The bucket of a row's ``distance_id``."""
    return F.pmod(F.xxhash64("distance_id"), F.lit(buckets)).cast("int")


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the sub-folders ``v=N`` that hold a finished write, in any store that Spark can reach."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    names = {s.getPath().getName(): s.getPath() for s in store.listStatus(path)}
    return sorted(int(n[2:]) for n, p in names.items() if n.startswith("v=") and store.exists(hadoop.Path(p, "_SUCCESS")))


class RaceStore:
    """One bucketed table under ``folder``; rows to write carry their ``bucket`` beside the columns of ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def current(self, before: int | None = None) -> dict[int, int]:
        """The version each filled bucket is at, after the last write below version ``before``."""
        done = [v for v in complete_versions(self.spark, f"{self.folder}/current") if before is None or v < before]
        if not done:
            return {}
        rows = self.spark.read.schema("bucket int, version long").parquet(f"{self.folder}/current/v={done[-1]}")
        return {r["bucket"]: r["version"] for r in rows.collect()}  # one row a bucket

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of all buckets or some; only their files are opened."""
        at = self.current(before)
        paths = [f"{self.folder}/data/v={v}/bucket={b}" for b, v in at.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, buckets: list[int], version: int, kept: DataFrame | None = None) -> None:
        """Replace the contents of ``buckets`` by ``rows`` and those ``kept`` from an earlier version.

        Kept rows come from files of one bucket each, so they are mostly written as they are read, without a shuffle.
        """
        columns = ["bucket", *self.schema.names]
        if kept is not None and version % PACKED_EVERY == 0:
            rows, kept = rows.select(*columns).unionByName(kept.select(*columns)), None
        # The hint packs a bucket's rows together but splits a bucket that holds a very large race.
        rows = rows.select(*columns).hint("rebalance", "bucket")
        if kept is not None:
            rows = rows.unionByName(kept.select(*columns))
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(f"{self.folder}/data/v={version}")
        filled = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(
            f"{self.folder}/data/v={version}"
        ).select("bucket").distinct().collect()
        at = {b: v for b, v in self.current(version).items() if b not in buckets} | {r["bucket"]: version for r in filled}
        listed = self.spark.createDataFrame(list(at.items()), "bucket int, version long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/current/v={version}")
