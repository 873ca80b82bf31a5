"""Explicit schemas and loaders for the stored tables.

Tables are Parquet, one folder or file per table under a root.  A table that
has not been written yet reads as an empty DataFrame with its schema, so a
first ingest can start from nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RACE_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

RACE_DISTANCES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("distance_m", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

RACE_RESULTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("distance_id", T.StringType()),
    T.StructField("rank_overall", T.IntegerType()),
    T.StructField("rank_category", T.IntegerType()),
    T.StructField("bib", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("time_seconds", T.IntegerType()),
    T.StructField("time_raw", T.StringType()),
    T.StructField("dnf", T.BooleanType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("distance_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("html", T.StringType()),
])

EVENT_PAGES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("html", T.StringType()),
])

RULE_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

RUNNER_SEARCHES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

TIME_TARGETS = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("distance_m", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("hours", T.IntegerType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("seconds", T.IntegerType()),
    T.StructField("clock", T.StringType()),
])

# A page archive that keeps more than one save of a page.
REFETCHED_PAGES = T.StructType([
    T.StructField("distance_id", T.StringType()),
    T.StructField("page", T.LongType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "race_events": RACE_EVENTS,
    "race_distances": RACE_DISTANCES,
    "race_results": RACE_RESULTS,
    "result_pages": RESULT_PAGES,
    "refetched_pages": REFETCHED_PAGES,
    "listing_pages": LISTING_PAGES,
    "event_pages": EVENT_PAGES,
    "rule_lines": RULE_LINES,
    "runner_searches": RUNNER_SEARCHES,
    "time_targets": TIME_TARGETS,
}


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The Parquet path of a table under root: ``name.parquet`` or a folder ``name``.

    Spark itself looks for the path, so the root may be in any store it can read.  Only a path that does not exist
    counts as a table not written yet; every other failure is raised.
    """
    for candidate in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        try:
            spark.read.schema(SCHEMAS[name]).parquet(candidate)
            return candidate
        except AnalysisException as failure:
            if failure.getCondition() != "PATH_NOT_FOUND":
                raise
    return None


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema; a missing table is empty."""
    schema = SCHEMAS[name]
    path = table_path(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table snapshot to a new folder; existing data is never overwritten."""
    df.write.mode("errorifexists").parquet(path)


class RaceTables:
    """Lazy access to every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.root, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every stored table under ``root`` as a temporary view of its name."""
    for name in SCHEMAS:
        load_table(spark, root, name).createOrReplaceTempView(name)
    return list(SCHEMAS)


def run_sql(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Ad-hoc Spark SQL over the stored tables, each visible as a view of its name."""
    register_views(spark, root)
    return spark.sql(text)
