"""Table access and small expressions the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.session import new_output_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into one of ``folds`` parts; a null key is in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def power_of_two(n: float, least: int = 1) -> int:
    """The smallest power of two that is at least ``n`` and ``least``."""
    return 1 << max(0, int(max(n, least) - 1)).bit_length()


def materialize(df: DataFrame, job: str, part: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder, tightly packed as it may hold texts, and read it back."""
    path = os.path.join(new_output_dir(df.sparkSession, job), part)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` as struct ``input`` beside a unique ``row`` number, written once.

    Row numbers depend on how rows were dealt to tasks, so they are stored before anything joins on them; ids may
    be null or repeat.
    """
    rows = docs.select(F.struct("*").alias("input"), F.monotonically_increasing_id().alias("row"))
    return materialize(rows, job, "rows")


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of ``links`` (a long, b long): one row (node, root) per linked node, root the smallest.

    Alternates two rewirings until nothing changes: each node's larger neighbours, then its smaller ones, are linked
    to the smallest node known to it.  Both shorten every path, so few passes are needed even for long chains.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        job, "links",
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(
            smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), job, "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now


def cutoff(df: DataFrame, value: str, weight: str, most: float) -> int:
    """The least value v such that the weights of rows with at least v sum to no more than ``most``.

    Values are grouped by their leading 5 bits first, so only a few hundred sums reach the driver.
    """
    unit = F.expr(f"shiftleft(1L, greatest(0, cast(floor(log2({value})) as int) - 4))")
    rows = df.groupBy((F.floor(F.col(value) / unit) * unit).alias("v")).agg(F.sum(weight).alias("w")).collect()
    cut, held = None, 0
    for v, w in sorted(((r["v"], r["w"]) for r in rows), reverse=True):
        held += w
        if held > most:
            return cut if cut is not None else 2 * v
        cut = v
    return cut if cut is not None else 1


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, label) of up to ``per_class`` labelled rows of each class, the same for every run.

    Rows without an id or a label are left out.  At most twice ``per_class`` rows, so it may be broadcast.
    """
    rows = labels.where(f"doc_id is not null and {label} in (0, 1)").select("doc_id", F.col(label).alias("label"))
    chosen = [
        rows.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (0, 1)
    ]
    return chosen[0].unionByName(chosen[1])
