"""Result facts: every result with its race, event, canonical distance and runner.

Rankings read results through these joins.  The race and event tables are
small next to the results; the planner broadcasts them while its size
estimates allow and shuffles by key beyond.  The alias map comes from a
hand-kept list and is broadcast once a row count shows it is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import distances as D
from ..functions import times as TM
from ..session import broadcast_if_small
from ..sources import rules

FACT_COLUMNS = [
    "id", "name", "runner", "gender", "category", "time_seconds", "time_raw", "dnf", "rank_overall",
    "distance_id", "label", "distance_m", "dm", "event_id", "event_name", "date",
]


def race_quality_facts(distances: DataFrame) -> DataFrame:
    """Per race: canonical distance, minimum plausible time and the non-standard flag."""
    dm = D.canonical_distance(F.col("distance_m"))
    return distances.select(
        "id",
        dm.alias("dm"),
        D.min_plausible_time(dm).alias("min_time"),
        D.is_nonstandard(F.col("label")).alias("nonstandard"),
    )


def canonical_runner(df: DataFrame, aliases: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``runner``: the name mapped through the alias map (exact, one hop), else the name."""
    a = broadcast_if_small(aliases.select(F.col("variant").alias("__variant"), F.col("canonical").alias("__canonical")))
    return (
        df.join(a, F.col(name_col) == F.col("__variant"), "left")
        .withColumn("runner", F.coalesce(F.col("__canonical"), F.col(name_col)))
        .drop("__variant", "__canonical")
    )


def result_facts(results: DataFrame, distances: DataFrame, events: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Inner join of results to their race and event, with canonical ``runner`` and ``dm``."""
    d = distances.select(
        F.col("id").alias("distance_id"), "event_id", "label", "distance_m",
        D.canonical_distance(F.col("distance_m")).alias("dm"),
    )
    e = events.select(F.col("id").alias("event_id"), F.col("name").alias("event_name"), "date")
    joined = results.join(d, "distance_id", "inner").join(e, "event_id", "inner")
    return canonical_runner(joined, rules.read_alias_map(rule_lines)).select(*FACT_COLUMNS)


def results_with_race(results: DataFrame, distances: DataFrame) -> DataFrame:
    """Results with their race's raw and canonical distance, without event or alias joins."""
    d = distances.select(
        F.col("id").alias("distance_id"), "distance_m", D.canonical_distance(F.col("distance_m")).alias("dm")
    )
    return results.join(d, "distance_id", "inner")


def with_min_time(facts: DataFrame) -> DataFrame:
    return facts.withColumn("min_time", D.min_plausible_time(F.col("dm")))


def is_plausible_finish() -> Column:
    """Finished, named and not faster than the canonical distance allows."""
    return (
        (~F.col("dnf"))
        & (F.col("runner") != "")
        & F.col("dm").isNotNull()
        & (F.col("time_seconds") >= D.min_plausible_time(F.col("dm")))
    )


def flag_excluded(facts: DataFrame, excluded_race_ids: DataFrame, excluded_runners: DataFrame) -> DataFrame:
    """Add ``excluded_race`` and ``excluded_runner`` flags by left joins.

    The excluded races are one row per race id; the runner list is a hand-kept list.
    """
    races = excluded_race_ids.select(F.col("distance_id").alias("__xr"), F.lit(True).alias("excluded_race"))
    names = broadcast_if_small(excluded_runners.select(F.col("value").alias("__xn"), F.lit(True).alias("excluded_runner")))
    return (
        facts.join(races, F.col("distance_id") == F.col("__xr"), "left")
        .join(names, F.col("runner") == F.col("__xn"), "left")
        .withColumn("excluded_race", F.coalesce(F.col("excluded_race"), F.lit(False)))
        .withColumn("excluded_runner", F.coalesce(F.col("excluded_runner"), F.lit(False)))
        .drop("__xr", "__xn")
    )


def plausible_finishes(facts: DataFrame, excluded_race_ids: DataFrame, excluded_runners: DataFrame) -> DataFrame:
    """Results that count toward personal bests before race and runner exclusions."""
    return flag_excluded(facts.filter(is_plausible_finish()), excluded_race_ids, excluded_runners).select(
        "id", "runner", "dm", "time_seconds", "excluded_race", "excluded_runner"
    )


def result_paces(results: DataFrame, distances: DataFrame) -> DataFrame:
    """Seconds per km of every timed result over a known, non-zero raw distance, with an ``M:SS`` label."""
    d = distances.select(F.col("id").alias("distance_id"), "distance_m").filter(F.col("distance_m") > 0)
    pace = TM.pace_per_km(F.col("time_seconds"), F.col("distance_m"))
    return (
        results.filter(F.col("time_seconds").isNotNull())
        .join(d, "distance_id", "inner")
        .select("id", pace.alias("pace_s"))
        .withColumn("label", TM.pace_label(F.col("pace_s")))
    )


def period_start(as_of: dt.date) -> Column:
    """First event day of the trailing 12 calendar months ending at ``as_of``."""
    return F.add_months(F.lit(as_of), -12)


def in_recent_year(as_of: dt.date) -> Column:
    return F.col("date") >= period_start(as_of)


def canonical_only() -> Column:
    return F.col("dm").isin(*config.CANONICAL_DISTANCES)


# Check SQL (DuckDB); see ``finishline.sources.rules``.

def sql_dm(metres: str) -> str:
    """SQL text of the canonical distance of ``metres``."""
    return f"(CASE WHEN {metres} = 21000 THEN 21100 WHEN {metres} IN (42000, 42200) THEN 42195 ELSE {metres} END)"


def sql_min_time(dm: str) -> str:
    """SQL text of the fastest plausible finish at canonical distance ``dm``."""
    pace = f"(CASE WHEN {dm} >= 42195 THEN 170 WHEN {dm} >= 21100 THEN 165 WHEN {dm} >= 10000 THEN 155 ELSE 150 END)"
    return f"CAST(floor({dm} / 1000 * {pace}) AS INTEGER)"


SQL_CANONICAL = "(5000, 10000, 21100, 42195)"
SQL_RECENT_START = "(DATE '2026-12-31' - INTERVAL 12 MONTH)"

FACTS_CTE = f"""facts AS (
  SELECT r.id, r.name, coalesce(a.canonical, r.name) AS runner, r.gender, r.category, r.time_seconds,
         r.time_raw, r.dnf, r.rank_overall, r.distance_id, d.label, d.distance_m,
         {sql_dm('d.distance_m')} AS dm, d.event_id, e.name AS event_name, e.date
  FROM race_results r
  JOIN race_distances d ON r.distance_id = d.id
  JOIN race_events e ON d.event_id = e.id
  LEFT JOIN alias_map a ON r.name = a.variant
)"""

RACE_QUALITY_FACTS_SQL = f"""SELECT id, {sql_dm('distance_m')} AS dm, {sql_min_time(sql_dm('distance_m'))} AS min_time,
  (label ILIKE '%virtuaal%' OR label ILIKE '%kombo%' OR label ILIKE '%teate%') AS nonstandard
FROM race_distances"""

RESULT_FACTS_SQL = f"""WITH {rules.RULE_KEPT_CTE}, {rules.ALIAS_MAP_CTE}, {FACTS_CTE}
SELECT * FROM facts"""

RESULT_PACES_SQL = """SELECT r.id, r.time_seconds / (d.distance_m / 1000) AS pace_s,
  format('{}:{:02d}', CAST(floor(r.time_seconds / (d.distance_m / 1000)) AS BIGINT) // 60,
         CAST(floor(r.time_seconds / (d.distance_m / 1000)) AS BIGINT) % 60) AS label
FROM race_results r JOIN race_distances d ON r.distance_id = d.id
WHERE r.time_seconds IS NOT NULL AND d.distance_m > 0"""
