"""Row-level parsing and display labels over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import distances as D
from ..functions import gender as G
from ..functions import times as TM
from . import facts as FX


def parse_result_times(results: DataFrame) -> DataFrame:
    """Whole seconds re-derived from every printed result time."""
    return results.select("id", TM.time_seconds(F.col("time_raw")).alias("time_seconds"))


def parse_race_distance(distances: DataFrame) -> DataFrame:
    """Metres read from every race label."""
    return distances.select("id", "label", D.label_metres(F.col("label")).alias("metres"))


def category_gender(results: DataFrame) -> DataFrame:
    """Gender derived from every result's age class."""
    return results.select("id", "category", G.category_gender(F.col("category")).alias("gender"))


def result_time_labels(results: DataFrame) -> DataFrame:
    """Clock labels of every timed result."""
    return results.filter(F.col("time_seconds").isNotNull()).select(
        "id", TM.clock_label(F.col("time_seconds")).alias("label")
    )


def distance_labels(distances: DataFrame) -> DataFrame:
    """The four display styles of each known race distance, on the canonical distance."""
    dm = D.canonical_distance(F.col("distance_m"))
    return distances.filter(F.col("distance_m").isNotNull()).select(
        "id", dm.alias("dm"),
        D.profile_label(dm).alias("profile"),
        D.chart_label(dm).alias("chart"),
        D.history_label(dm).alias("history"),
        D.canonical_label(dm).alias("canonical"),
    )


def event_labels(events: DataFrame) -> DataFrame:
    """Display date, ``name (year)`` title and results link of every event."""
    url = F.col("url")
    link = F.when(url.isNull() | (url == ""), F.lit("")).otherwise(
        F.concat(F.regexp_replace(url, "/+$", ""), F.lit("/tulemused/"))
    )
    return events.select(
        "id",
        F.date_format("date", "dd/MM/yyyy").alias("date_label"),
        F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" ("), F.year("date").cast("string"), F.lit(")")).alias("title"),
        link.alias("results_url"),
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

PARSE_RESULT_TIMES_SQL = f"SELECT id, {TM.sql_time_seconds('time_raw')} AS time_seconds FROM race_results"

PARSE_RACE_DISTANCE_SQL = f"SELECT id, label, {D.sql_label_metres('label')} AS metres FROM race_distances"

CATEGORY_GENDER_SQL = f"SELECT id, category, {G.sql_category_gender('category')} AS gender FROM race_results"

RESULT_TIME_LABELS_SQL = f"""SELECT id, {TM.sql_clock_label('time_seconds')} AS label
FROM race_results WHERE time_seconds IS NOT NULL"""

_DM = FX.sql_dm("distance_m")

DISTANCE_LABELS_SQL = f"""SELECT id, {_DM} AS dm, {D.sql_profile_label(_DM)} AS profile, {D.sql_chart_label(_DM)} AS chart,
  {D.sql_history_label(_DM)} AS history, {D.sql_canonical_label(_DM)} AS canonical
FROM race_distances WHERE distance_m IS NOT NULL"""

EVENT_LABELS_SQL = """SELECT id, strftime(date, '%d/%m/%Y') AS date_label, name || ' (' || year(date) || ')' AS title,
  CASE WHEN url IS NULL OR url = '' THEN '' ELSE regexp_replace(url, '/+$', '') || '/tulemused/' END AS results_url
FROM race_events"""
