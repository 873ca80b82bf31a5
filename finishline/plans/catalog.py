"""Catalogue build: listing and event pages to new events and races, upserted by id."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import extract as X
from ..sources.tables import RACE_DISTANCES, RACE_EVENTS, write_snapshot


def default_since(as_of: dt.date = config.DEFAULT_AS_OF, years: int = 2) -> dt.date:
    """Discovery look-back: ``years * 365`` days before ``as_of``."""
    return as_of - dt.timedelta(days=365 * years)


@dataclass
class CatalogRun:
    events: DataFrame
    distances: DataFrame
    accepted: DataFrame


def plan_catalog(
    listing_pages: DataFrame,
    event_pages: DataFrame,
    events: DataFrame,
    distances: DataFrame,
    now: dt.datetime,
    since: dt.date,
    limit: int = 0,
    incremental: bool = False,
    fresh: bool = False,
    base_url: str = config.DEFAULT_BASE_URL,
) -> CatalogRun:
    """New events and races table contents after upserting the discovered events."""
    spark = events.sparkSession
    if fresh:
        events = spark.createDataFrame([], RACE_EVENTS)
        distances = spark.createDataFrame([], RACE_DISTANCES)
    tokens = X.event_page_tokens(event_pages)
    accepted = X.discover_events(listing_pages, tokens, events, since, limit, incremental)
    new_events = accepted.select(
        F.col("event_id").alias("id"), "name", "date",
        F.concat(F.lit(base_url), F.lit("/ee/et/"), F.col("event_id"), F.lit("/")).alias("url"),
        F.lit(now).cast("timestamp_ntz").alias("scraped_at"),
    )
    races = X.extract_races(tokens, base_url).join(accepted.select("event_id"), "event_id", "left_semi")
    events_out = events.join(new_events.select("id"), "id", "left_anti").unionByName(new_events)
    distances_out = distances.join(races.select("id"), "id", "left_anti").unionByName(races.select(*RACE_DISTANCES.names))
    return CatalogRun(events_out, distances_out, accepted)


def catalog_view(events: DataFrame, distances: DataFrame) -> DataFrame:
    """One row per race joined to its event; events without races appear once with NULL race columns."""
    e = events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"), "date", "scraped_at")
    d = distances.select(
        "event_id", F.col("id").alias("distance_id"), "code", "label", "distance_m", "url"
    )
    return e.join(d, "event_id", "left")


def write_catalog(spark: SparkSession, run: CatalogRun, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables as new snapshots under ``out_dir`` and read them back."""
    write_snapshot(run.events, f"{out_dir}/race_events")
    write_snapshot(run.distances, f"{out_dir}/race_distances")
    return (
        spark.read.schema(RACE_EVENTS).parquet(f"{out_dir}/race_events"),
        spark.read.schema(RACE_DISTANCES).parquet(f"{out_dir}/race_distances"),
    )
