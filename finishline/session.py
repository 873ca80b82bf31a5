"""Spark session settings and the shared work folder for written snapshots."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "finishline") -> SparkSession:
    """A session with the recommended settings, for scripts and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write snapshots and quarantine tables.

    The cluster names it in ``spark.checkpoint.dir``; without one the session's
    warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "finishline", job, uuid.uuid4().hex)


def materialize(df: DataFrame, job: str, part: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work root and read it back.

    Used where a job reads one intermediate table several times: the written
    copy cuts the lineage, keeps the plan small, survives lost executors and
    still allows column pruning and filter pushdown on the way back in.
    """
    spark = df.sparkSession
    path = os.path.join(new_output_dir(spark, job), part)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Largest row count a join side may have to be broadcast by the jobs' own hints.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a row count proves it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a small side is one
    short job.  A larger side gets no hint and the planner shuffles both sides
    by key (adaptive execution can still broadcast it if it turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# A stage writes an intermediate table that a job reads several times and
# returns the written copy; ``keep`` returns the plan unchanged.
Stage = Callable[[DataFrame, str], DataFrame]


def keep(df: DataFrame, part: str) -> DataFrame:
    return df


def writer(job: str) -> Stage:
    """A stage writing each intermediate under a fresh folder of ``job`` (see ``materialize``)."""
    return lambda df, part: materialize(df, job, part)
