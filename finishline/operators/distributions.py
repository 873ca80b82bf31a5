"""Distributions of finish times: histograms, percentiles of a target time and deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import distances as D
from ..functions import times as TM
from . import bests as B
from . import facts as FX
from . import quality as Q
from .ordering import count_below

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def normalise_targets(targets: DataFrame) -> DataFrame:
    """Target times in seconds, from hour/minute/second parts or from clock text."""
    parts = (
        F.coalesce(F.col("hours"), F.lit(0)) * 3600
        + F.coalesce(F.col("minutes"), F.lit(0)) * 60
        + F.coalesce(F.col("seconds"), F.lit(0))
    )
    time_s = F.when(F.col("clock").isNull(), parts).otherwise(TM.time_seconds(F.col("clock")))
    return targets.select("target_id", "distance_m", "gender", time_s.cast("int").alias("time_s"))


def result_percentile(targets: DataFrame, results: DataFrame, distances: DataFrame) -> DataFrame:
    """Share of all timed results at the target's raw distance that the target time beats."""
    field = results.filter(F.col("time_seconds").isNotNull()).join(
        distances.select(F.col("id").alias("distance_id"), "distance_m"), "distance_id"
    ).select("distance_m", "time_seconds")
    probes = normalise_targets(targets).filter(F.col("time_s").isNotNull())
    counted = count_below(field, probes, ["distance_m"], "time_seconds", "time_s").filter(F.col("total") > 0)
    better = (1.0 - F.col("below") / F.col("total")) * 100.0
    return counted.select(
        "target_id", "total", F.col("below").alias("faster"),
        better.alias("better_than"), (100.0 - better).alias("slower_share"),
    )


def time_histogram(results: DataFrame, excluded_race_ids: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Timed results in good races per (gender_scope, dm, time bucket); no other cleaning.

    ``results`` needs ``distance_id``, ``dm``, ``gender`` and ``time_seconds``
    (``facts.results_with_race``); no event or alias join is needed.
    """
    rows = (
        results.filter(F.col("time_seconds").isNotNull() & FX.canonical_only())
        .join(excluded_race_ids.select("distance_id"), "distance_id", "left_anti")
        .select("dm", "gender", F.floor(F.col("time_seconds") / bucket_seconds).cast("long").alias("bucket"),
                F.lit(True).alias("recent"))
    )
    scoped = B._explode_scopes(rows).filter(F.col("period") == "all")
    return scoped.groupBy("gender_scope", "dm", "bucket").agg(F.count(F.lit(1)).alias("results")).select(
        "gender_scope", "dm", "bucket", (F.col("bucket") * bucket_seconds / 60.0).alias("minutes"), "results"
    )


def finish_time_quantiles(facts: DataFrame, excluded_race_ids: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate finish-time deciles per (gender_scope, dm, year) over plausible finishes in good races.

    ``percentile_approx`` merges per-task sketches, so huge groups never meet in
    one task; with the default accuracy the rank error is at most 0.01% of the group.
    """
    rows = (
        facts.filter(~F.col("dnf") & FX.canonical_only()
                     & (F.col("time_seconds") >= D.min_plausible_time(F.col("dm"))))
        .join(excluded_race_ids.select("distance_id"), "distance_id", "left_anti")
        .select("dm", "gender", F.year("date").alias("year"), "time_seconds", F.lit(True).alias("recent"))
    )
    scoped = B._explode_scopes(rows).filter(F.col("period") == "all")
    agg = scoped.groupBy("gender_scope", "dm", "year").agg(
        F.percentile_approx("time_seconds", DECILES, accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in DECILES])
    return agg.select(
        "gender_scope", "dm", "year", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))), "n"
    ).select("gender_scope", "dm", "year", F.col("col.q").alias("q"),
             F.col("col.v").cast("int").alias("time_s"), "n")


def distinct_runners_per_year(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct canonical runners and exact results per (event year, dm)."""
    return (
        facts.filter(F.col("runner") != "")
        .groupBy(F.year("date").alias("year"), "dm")
        .agg(F.approx_count_distinct("runner", rsd).alias("runners"), F.count(F.lit(1)).alias("results"))
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

NORMALISE_TARGETS_SQL = f"""SELECT target_id, distance_m, gender,
  CASE WHEN clock IS NULL
       THEN CAST(coalesce(hours, 0) * 3600 + coalesce(minutes, 0) * 60 + coalesce(seconds, 0) AS INTEGER)
       ELSE {TM.sql_time_seconds('clock')} END AS time_s
FROM time_targets"""

RESULT_PERCENTILE_SQL = f"""WITH targets AS ({NORMALISE_TARGETS_SQL}),
field AS (
  SELECT d.distance_m, r.time_seconds FROM race_results r JOIN race_distances d ON r.distance_id = d.id
  WHERE r.time_seconds IS NOT NULL
),
counted AS (
  SELECT t.target_id, count(f.time_seconds) AS total, count(f.time_seconds) FILTER (WHERE f.time_seconds < t.time_s) AS faster
  FROM targets t LEFT JOIN field f ON f.distance_m = t.distance_m
  WHERE t.time_s IS NOT NULL
  GROUP BY t.target_id
)
SELECT target_id, total, faster, (1 - faster / total) * 100 AS better_than, 100 - (1 - faster / total) * 100 AS slower_share
FROM counted WHERE total > 0"""

TIME_HISTOGRAM_SQL = f"""WITH {Q.EXCLUDED_CTE},
rows AS (
  SELECT {FX.sql_dm('d.distance_m')} AS dm, r.gender, r.time_seconds
  FROM race_results r JOIN race_distances d ON r.distance_id = d.id
  WHERE r.time_seconds IS NOT NULL AND r.distance_id NOT IN (SELECT distance_id FROM excluded)
)
SELECT s.gender_scope, r.dm, CAST(r.time_seconds AS BIGINT) AS bucket, r.time_seconds / 60.0 AS minutes, count(*) AS results
FROM rows r CROSS JOIN (VALUES ('all'), ('M'), ('N')) s(gender_scope)
WHERE r.dm IN {FX.SQL_CANONICAL} AND (s.gender_scope = 'all' OR r.gender = s.gender_scope)
GROUP BY ALL"""
