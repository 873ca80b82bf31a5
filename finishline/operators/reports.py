"""Catalogue reports: counts, directories, searches and event numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import distances as D
from ..functions.text import contains_pattern
from . import facts as FX
from . import quality as Q
from .ordering import positions


def _results_per_race(results: DataFrame) -> DataFrame:
    """Result count per race id; partial aggregation keeps a huge race cheap."""
    return results.groupBy("distance_id").agg(F.count(F.lit(1)).alias("results"))


def overview(events: DataFrame, distances: DataFrame, results: DataFrame) -> DataFrame:
    """One row: counts of events, races, results and distinct raw names; first and last event date."""
    e = events.select(F.lit(0).alias("t"), F.col("date"), F.lit(None).cast("string").alias("name"))
    d = distances.select(F.lit(1).alias("t"), F.lit(None).cast("date").alias("date"),
                         F.lit(None).cast("string").alias("name"))
    r = results.select(F.lit(2).alias("t"), F.lit(None).cast("date").alias("date"), F.col("name"))
    tagged = e.unionByName(d).unionByName(r)
    return tagged.agg(
        F.count_if(F.col("t") == 0).alias("events"),
        F.count_if(F.col("t") == 1).alias("races"),
        F.count_if(F.col("t") == 2).alias("results"),
        F.count_distinct(F.col("name")).alias("names"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def results_per_year(events: DataFrame, distances: DataFrame, results: DataFrame) -> DataFrame:
    """Stored results per calendar year of the event, with no cleaning."""
    per_race = _results_per_race(results)
    d = distances.select(F.col("id").alias("distance_id"), "event_id")
    e = events.select(F.col("id").alias("event_id"), F.year("date").alias("year"))
    return (
        per_race.join(d, "distance_id").join(e, "event_id")
        .groupBy("year").agg(F.sum("results").cast("long").alias("results"))
    )


def _per_event(distances: DataFrame, results: DataFrame) -> DataFrame:
    per_race = _results_per_race(results)
    return (
        distances.select(F.col("id").alias("distance_id"), "event_id")
        .join(per_race, "distance_id", "left")
        .groupBy("event_id")
        .agg(F.coalesce(F.sum("results"), F.lit(0)).cast("long").alias("results"))
    )


def event_result_counts(events: DataFrame, distances: DataFrame, results: DataFrame) -> DataFrame:
    """Result count per event with at least one race; zero counts kept."""
    return events.select(F.col("id").alias("event_id"), "name", "date").join(
        _per_event(distances, results), "event_id", "inner"
    )


def event_directory(events: DataFrame, distances: DataFrame, results: DataFrame, text: str = "") -> DataFrame:
    """Events with results whose name contains ``text`` (``%``, ``_`` wildcards), newest first."""
    counted = event_result_counts(events, distances, results).filter(F.col("results") > 0)
    if text:
        counted = counted.filter(contains_pattern(F.col("name"), F.lit(text), case_sensitive=False))
    return positions(
        counted, [], F.col("date"), [F.col("date").desc_nulls_last(), F.col("event_id")], bucket_descending=True
    ).select("position", "event_id", "name", "date", "results")


def race_result_counts(
    events: DataFrame, distances: DataFrame, results: DataFrame, slug: str | None = None
) -> DataFrame:
    """Result count per race (zeros kept), optionally for events whose slug matches ``%slug%``."""
    races = distances.select(F.col("id").alias("distance_id"), "event_id", "label", "distance_m")
    if slug is not None:
        races = races.filter(contains_pattern(F.col("event_id"), F.lit(slug), case_sensitive=True))
    e = events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"))
    counted = (
        races.join(e, "event_id", "inner")
        .join(_results_per_race(results), "distance_id", "left")
        .withColumn("results", F.coalesce(F.col("results"), F.lit(0)).cast("long"))
    )
    order = [F.col("event_name"), F.col("distance_m").asc_nulls_last(), F.col("distance_id")]
    return positions(counted, [], F.col("event_name"), order).select(
        "position", "event_name", "distance_id", "label", "distance_m", "results"
    )


def popular_distances(results: DataFrame, distances: DataFrame, excluded_race_ids: DataFrame,
                      k: int = config.POPULAR_DISTANCES_SIZE) -> DataFrame:
    """The ``k`` canonical distances with most results in good races, listed by distance."""
    good = distances.select(
        F.col("id").alias("distance_id"), D.canonical_distance(F.col("distance_m")).alias("dm")
    ).filter(F.col("dm").isNotNull()).join(excluded_race_ids.select("distance_id"), "distance_id", "left_anti")
    per_dm = (
        _results_per_race(results).join(good, "distance_id")
        .groupBy("dm").agg(F.sum("results").cast("long").alias("results"))
    )
    top = per_dm.orderBy(F.col("results").desc(), F.col("dm")).limit(k)
    w = Window.orderBy("dm")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "dm",
        D.chart_label(F.col("dm")).alias("label"), "results",
    )


def event_results(events: DataFrame, distances: DataFrame, results: DataFrame, slug: str, n: int = 20) -> DataFrame:
    """First ``n`` results of events whose slug matches ``%slug%``, by race label then rank."""
    races = distances.filter(contains_pattern(F.col("event_id"), F.lit(slug), case_sensitive=True)).select(
        F.col("id").alias("distance_id"), "event_id", "label"
    )
    rows = results.join(races, "distance_id", "inner")
    order = [F.col("label"), F.col("rank_overall").asc_nulls_last(), F.col("id")]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "event_id", "label", "id", "rank_overall", "name", "category", "time_raw", "time_seconds",
    )


def number_events(events: DataFrame) -> DataFrame:
    """1-based event numbers in (date, id) order, as events are referred to by number."""
    return positions(
        events.select("id", "name", "date"), [], F.col("date"), [F.col("date").asc_nulls_first(), F.col("id")],
        name="number",
    ).select(F.col("number").cast("long"), "id", "name", "date")


def search_events(events: DataFrame, text: str = "") -> DataFrame:
    """Events whose slug or name contains ``text`` (``%``, ``_`` wildcards), newest first, with numbers."""
    numbered = number_events(events)
    t = F.lit(text)
    hits = numbered.filter(
        contains_pattern(F.col("id"), t, case_sensitive=False) | contains_pattern(F.col("name"), t, case_sensitive=False)
    )
    return positions(
        hits, [], F.col("date"), [F.col("date").desc_nulls_last(), F.col("id")], bucket_descending=True
    ).select("position", "number", "id", "name", "date")


def missing_time_report(events: DataFrame, distances: DataFrame, results: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` results by id without a time, marked ``DNF`` or ``missing``."""
    rows = (
        results.filter(F.col("time_seconds").isNull())
        .join(distances.select(F.col("id").alias("distance_id"), "event_id", "label"), "distance_id")
        .join(events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name")), "event_id")
        .select("id", "event_name", "label", "name", "time_raw",
                F.when(F.col("dnf"), F.lit("DNF")).otherwise(F.lit("missing")).alias("status"))
    )
    return rows.orderBy("id").limit(n)


# Check SQL (DuckDB); see ``finishline.sources.rules``.

OVERVIEW_SQL = """SELECT (SELECT count(*) FROM race_events) AS events, (SELECT count(*) FROM race_distances) AS races,
  (SELECT count(*) FROM race_results) AS results, (SELECT count(DISTINCT name) FROM race_results) AS names,
  (SELECT min(date) FROM race_events) AS first_date, (SELECT max(date) FROM race_events) AS last_date"""

RESULTS_PER_YEAR_SQL = """SELECT CAST(year(e.date) AS INTEGER) AS year, count(*) AS results
FROM race_results r JOIN race_distances d ON r.distance_id = d.id JOIN race_events e ON d.event_id = e.id
GROUP BY 1"""

_EVENT_COUNTS_CTE = """event_counts AS (
  SELECT e.id AS event_id, e.name, e.date, count(r.id) AS results
  FROM race_events e JOIN race_distances d ON d.event_id = e.id LEFT JOIN race_results r ON r.distance_id = d.id
  GROUP BY e.id, e.name, e.date
)"""

EVENT_RESULT_COUNTS_SQL = f"WITH {_EVENT_COUNTS_CTE} SELECT event_id, name, date, results FROM event_counts"

EVENT_DIRECTORY_SQL = f"""WITH {_EVENT_COUNTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY date DESC, event_id) AS INTEGER) AS position, event_id, name, date, results
FROM event_counts WHERE results > 0"""

RACE_RESULT_COUNTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY e.name, d.distance_m ASC NULLS LAST, d.id) AS INTEGER) AS position,
  e.name AS event_name, d.id AS distance_id, d.label, d.distance_m, count(r.id) AS results
FROM race_distances d JOIN race_events e ON d.event_id = e.id LEFT JOIN race_results r ON r.distance_id = d.id
GROUP BY e.name, d.id, d.label, d.distance_m"""

POPULAR_DISTANCES_SQL = f"""WITH {Q.EXCLUDED_CTE},
per_dm AS (
  SELECT {FX.sql_dm('d.distance_m')} AS dm, count(*) AS results
  FROM race_results r JOIN race_distances d ON r.distance_id = d.id
  WHERE r.distance_id NOT IN (SELECT distance_id FROM excluded) AND d.distance_m IS NOT NULL
  GROUP BY 1 ORDER BY results DESC, dm LIMIT 15
)
SELECT CAST(row_number() OVER (ORDER BY dm) AS INTEGER) AS position, dm, {D.sql_chart_label('dm')} AS label, results
FROM per_dm"""

EVENT_RESULTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY d.label, r.rank_overall ASC NULLS LAST, r.id) AS INTEGER) AS position,
  d.event_id, d.label, r.id, r.rank_overall, r.name, r.category, r.time_raw, r.time_seconds
FROM race_results r JOIN race_distances d ON r.distance_id = d.id
WHERE d.event_id LIKE '%%'
ORDER BY position LIMIT 20"""

NUMBER_EVENTS_SQL = """SELECT row_number() OVER (ORDER BY date, id) AS number, id, name, date FROM race_events"""

SEARCH_EVENTS_SQL = f"""WITH numbered AS ({NUMBER_EVENTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY date DESC, id) AS INTEGER) AS position, number, id, name, date
FROM numbered WHERE lower(id) LIKE '%%' OR lower(name) LIKE '%%'"""

MISSING_TIME_REPORT_SQL = """SELECT r.id, e.name AS event_name, d.label, r.name, r.time_raw,
  CASE WHEN r.dnf THEN 'DNF' ELSE 'missing' END AS status
FROM race_results r JOIN race_distances d ON r.distance_id = d.id JOIN race_events e ON d.event_id = e.id
WHERE r.time_seconds IS NULL ORDER BY r.id LIMIT 50"""
