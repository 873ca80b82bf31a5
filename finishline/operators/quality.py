"""Race and table quality: implausible races, excluded races and rule audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import distances as D
from ..session import broadcast_if_small
from ..sources import rules
from . import facts as FX
from .ordering import count_inversions, deal_by_range


def implausible_races(results: DataFrame, distances: DataFrame) -> DataFrame:
    """Races too fast to be running races, by median or 5th-percentile pace (raw metres).

    Exact percentiles with linear interpolation.  Spark's ``percentile``
    aggregates partially as counts per distinct value, so a race with millions
    of rows still reduces to a map bounded by its distinct whole-second times.
    """
    d = distances.filter(F.col("distance_m") > 0).select(F.col("id").alias("distance_id"), "distance_m")
    timed = results.filter(F.col("time_seconds") > 0).select("distance_id", "time_seconds")
    stats = timed.groupBy("distance_id").agg(
        F.percentile(F.col("time_seconds"), [0.05, 0.5]).alias("p")
    )
    km = F.col("distance_m").cast("double") / 1000.0
    paces = stats.join(d, "distance_id", "inner").select(
        "distance_id",
        (F.get(F.col("p"), 1) / km).alias("median_pace"),
        (F.get(F.col("p"), 0) / km).alias("p5_pace"),
    )
    return paces.filter(
        (F.col("median_pace") < config.IMPLAUSIBLE_MEDIAN_PACE) | (F.col("p5_pace") < config.IMPLAUSIBLE_P5_PACE)
    )


def excluded_races(results: DataFrame, distances: DataFrame) -> DataFrame:
    """Races kept out of rankings: implausible by pace, or virtual, combined or relay by label."""
    by_pace = implausible_races(results, distances).select("distance_id", F.lit(True).alias("by_pace"))
    by_label = distances.filter(D.is_nonstandard(F.col("label"))).select(
        F.col("id").alias("distance_id"), F.lit(True).alias("by_label")
    ).distinct()
    return by_pace.join(by_label, "distance_id", "full").select(
        "distance_id",
        F.coalesce(F.col("by_pace"), F.lit(False)).alias("by_pace"),
        F.coalesce(F.col("by_label"), F.lit(False)).alias("by_label"),
    )


def excluded_runner_hits(facts: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Results and distinct races per excluded runner name; names matching nothing show 0."""
    names = rules.rule_values(rule_lines, config.EXCLUDED_RUNNERS)
    hits = (
        facts.join(broadcast_if_small(names.withColumnRenamed("value", "runner")), "runner", "left_semi")
        .groupBy("runner", "distance_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("runner")
        .agg(F.sum("n").alias("results"), F.count(F.lit(1)).alias("races"))
    )
    return names.join(hits, names["value"] == hits["runner"], "left").select(
        "value",
        F.coalesce(F.col("results"), F.lit(0)).cast("long").alias("results"),
        F.coalesce(F.col("races"), F.lit(0)).cast("long").alias("races"),
    )


def rank_anomalies(results: DataFrame) -> DataFrame:
    """Races whose stored ranks have gaps, repeats or fall while times rise.

    Over ranked rows per race: ``repeats`` is rows minus distinct ranks,
    ``gaps`` is the largest rank minus distinct ranks, ``inversions`` counts
    pairs where the lower rank has the strictly higher time.  Rows are dealt out
    by race and range of ranks, so a race of any size spreads over many tasks;
    ranks are counted there, and inversions without forming pairs.
    """
    ranked = results.filter(F.col("rank_overall").isNotNull()).select("distance_id", "rank_overall", "time_seconds")
    ranked = deal_by_range(ranked, ["distance_id"], "rank_overall")
    per_rank = ranked.groupBy("distance_id", "__range", "rank_overall").agg(F.count(F.lit(1)).alias("n"))
    stats = per_rank.groupBy("distance_id").agg(
        F.sum("n").cast("long").alias("ranked"),
        F.max("rank_overall").alias("max_rank"),
        F.count(F.lit(1)).cast("long").alias("distinct_ranks"),
    )
    inversions = count_inversions(ranked, ["distance_id"], "rank_overall", "time_seconds")
    out = stats.join(inversions, "distance_id", "left").select(
        "distance_id", "ranked", "max_rank",
        (F.col("ranked") - F.col("distinct_ranks")).alias("repeats"),
        (F.col("max_rank") - F.col("distinct_ranks")).cast("long").alias("gaps"),
        F.coalesce(F.col("inversions"), F.lit(0)).cast("long").alias("inversions"),
    )
    return out.filter(F.col("repeats") + F.col("gaps") + F.col("inversions") > 0)


def validate_race_tables(events: DataFrame, distances: DataFrame, results: DataFrame) -> DataFrame:
    """Rows breaking keys, parent links or value rules: ``(table_name, id, rule, count)``."""

    def duplicates(df: DataFrame, table: str) -> DataFrame:
        return (
            df.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), "id", F.lit("duplicate_id").alias("rule"), "count")
        )

    def flagged(df: DataFrame, table: str, rule: str, cond) -> DataFrame:
        return df.filter(cond).select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule"))

    race_orphans = distances.join(events.select(F.col("id").alias("event_id")), "event_id", "left_anti")
    result_orphans = results.join(distances.select(F.col("id").alias("distance_id")), "distance_id", "left_anti")
    rows = (
        flagged(race_orphans, "race_distances", "missing_parent", F.lit(True))
        .unionByName(flagged(result_orphans, "race_results", "missing_parent", F.lit(True)))
        .unionByName(flagged(results, "race_results", "bad_gender",
                             F.col("gender").isNotNull() & ~F.col("gender").isin("M", "N")))
        .unionByName(flagged(results, "race_results", "bad_dnf",
                             F.coalesce(F.col("dnf"), F.lit(False)) & F.col("rank_overall").isNotNull()))
        .unionByName(flagged(results, "race_results", "negative_time", F.col("time_seconds") < 0))
        .unionByName(flagged(results, "race_results", "bad_rank",
                             (F.col("rank_overall") < 1) | (F.col("rank_category") < 1)))
        .groupBy("table_name", "id", "rule")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        duplicates(events, "race_events")
        .unionByName(duplicates(distances, "race_distances"))
        .unionByName(duplicates(results, "race_results"))
        .unionByName(rows)
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

IMPLAUSIBLE_CTE = """implausible AS (
  SELECT distance_id, p[2] / (distance_m / 1000) AS median_pace, p[1] / (distance_m / 1000) AS p5_pace
  FROM (
    SELECT r.distance_id, any_value(d.distance_m) AS distance_m, quantile_cont(r.time_seconds, [0.05, 0.5]) AS p
    FROM race_results r JOIN race_distances d ON r.distance_id = d.id
    WHERE r.time_seconds > 0 AND d.distance_m > 0
    GROUP BY r.distance_id
  )
  WHERE p[2] / (distance_m / 1000) < 210 OR p[1] / (distance_m / 1000) < 150
)"""

EXCLUDED_CTE = f"""{IMPLAUSIBLE_CTE},
labelled AS (
  SELECT id AS distance_id FROM race_distances
  WHERE label ILIKE '%virtuaal%' OR label ILIKE '%kombo%' OR label ILIKE '%teate%'
),
excluded AS (
  SELECT coalesce(i.distance_id, l.distance_id) AS distance_id,
         i.distance_id IS NOT NULL AS by_pace, l.distance_id IS NOT NULL AS by_label
  FROM implausible i FULL OUTER JOIN (SELECT DISTINCT distance_id FROM labelled) l ON i.distance_id = l.distance_id
)"""

IMPLAUSIBLE_RACES_SQL = f"""WITH {IMPLAUSIBLE_CTE}
SELECT distance_id, median_pace, p5_pace FROM implausible"""

EXCLUDED_RACES_SQL = f"""WITH {EXCLUDED_CTE}
SELECT distance_id, by_pace, by_label FROM excluded"""

EXCLUDED_RUNNER_HITS_SQL = f"""WITH {rules.RULE_KEPT_CTE}, {rules.ALIAS_MAP_CTE}, {FX.FACTS_CTE}, {rules.EXCLUDED_RUNNERS_CTE}
SELECT x.value, count(f.id) AS results, count(DISTINCT f.distance_id) AS races
FROM excluded_runners x LEFT JOIN facts f ON f.runner = x.value
GROUP BY x.value"""

VALIDATE_RACE_TABLES_SQL = """WITH flagged AS (
  SELECT 'race_distances' AS table_name, d.id, 'missing_parent' AS rule
  FROM race_distances d WHERE d.event_id NOT IN (SELECT id FROM race_events)
  UNION ALL
  SELECT 'race_results', r.id, 'missing_parent'
  FROM race_results r WHERE r.distance_id NOT IN (SELECT id FROM race_distances)
  UNION ALL SELECT 'race_results', id, 'bad_gender' FROM race_results WHERE gender NOT IN ('M', 'N')
  UNION ALL SELECT 'race_results', id, 'bad_dnf' FROM race_results WHERE dnf AND rank_overall IS NOT NULL
  UNION ALL SELECT 'race_results', id, 'negative_time' FROM race_results WHERE time_seconds < 0
  UNION ALL SELECT 'race_results', id, 'bad_rank' FROM race_results WHERE rank_overall < 1 OR rank_category < 1
  UNION ALL SELECT 'race_events', id, 'duplicate_id' FROM race_events
    WHERE id IN (SELECT id FROM race_events GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'race_distances', id, 'duplicate_id' FROM race_distances
    WHERE id IN (SELECT id FROM race_distances GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'race_results', id, 'duplicate_id' FROM race_results
    WHERE id IN (SELECT id FROM race_results GROUP BY id HAVING count(*) > 1)
)
SELECT table_name, id, rule, count(*) AS count FROM flagged GROUP BY ALL"""

RANK_ANOMALIES_SQL = """WITH ranked AS (
  SELECT distance_id, rank_overall AS r, time_seconds AS t FROM race_results WHERE rank_overall IS NOT NULL
),
stats AS (
  SELECT distance_id, count(*) AS ranked, max(r) AS max_rank, count(DISTINCT r) AS distinct_ranks
  FROM ranked GROUP BY distance_id
),
inv AS (
  SELECT a.distance_id, count(*) AS inversions
  FROM ranked a JOIN ranked b ON a.distance_id = b.distance_id AND a.r < b.r AND a.t > b.t
  GROUP BY a.distance_id
)
SELECT s.distance_id, s.ranked, s.max_rank, s.ranked - s.distinct_ranks AS repeats,
       s.max_rank - s.distinct_ranks AS gaps, coalesce(i.inversions, 0) AS inversions
FROM stats s LEFT JOIN inv i ON s.distance_id = i.distance_id
WHERE (s.ranked - s.distinct_ranks) + (s.max_rank - s.distinct_ranks) + coalesce(i.inversions, 0) > 0"""
