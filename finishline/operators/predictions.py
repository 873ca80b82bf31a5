"""Predicted finish times at canonical distances from a runner's other personal bests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import distances as D
from ..functions import times as TM
from . import bests as B
from .ordering import exact_quantile, positions


def _targets_for(pbs: DataFrame) -> DataFrame:
    """Each PB paired with every other canonical distance as a prediction target."""
    targets = F.array(*[F.lit(m) for m in config.CANONICAL_DISTANCES])
    return (
        pbs.withColumn("target_dm", F.explode(targets))
        .filter(F.col("target_dm") != F.col("dm"))
        .withColumnRenamed("dm", "source_dm")
    )


def _missing(pairs: DataFrame, pbs: DataFrame, keys: list[str]) -> DataFrame:
    """Drop pairs whose target distance the runner already holds a PB at."""
    held = pbs.select(*keys, "runner", F.col("dm").alias("target_dm"))
    return pairs.join(held, [*keys, "runner", "target_dm"], "left_anti")


def fastest_predictions(pbs_all: DataFrame) -> DataFrame:
    """For each runner and canonical distance without a PB, the fastest prediction from the other PBs.

    ``pbs_all`` is the all-gender, all-time PB table.  Ties go to the shorter
    source distance.
    """
    pbs = pbs_all.select("runner", "dm", "pb")
    pairs = _missing(_targets_for(pbs), pbs, [])
    predicted = pairs.withColumn("p", D.predicted_time(F.col("pb"), F.col("source_dm"), F.col("target_dm")))
    best = predicted.groupBy("runner", "target_dm").agg(F.min(F.struct("p", "source_dm")).alias("m"))
    return best.select(
        "runner", "target_dm", F.col("m.source_dm").alias("source_dm"),
        F.col("m.p").alias("predicted_s"), TM.clock_label(F.col("m.p")).alias("label"),
    )


def field_with_predictions(pbs_all: DataFrame) -> DataFrame:
    """Per canonical distance, actual PBs and predictions for runners without one, ranked by time."""
    actual = pbs_all.select(
        "dm", "runner", F.col("pb").cast("double").alias("time_s"), F.lit("actual").alias("source")
    )
    predicted = fastest_predictions(pbs_all).select(
        F.col("target_dm").alias("dm"), "runner", F.col("predicted_s").alias("time_s"),
        F.concat(F.lit("ennustus: "), D.canonical_label(F.col("source_dm"))).alias("source"),
    )

    field = actual.unionByName(predicted)
    return positions(
        field, ["dm"], F.floor(F.col("time_s")), [F.col("time_s"), F.col("runner")]
    ).select("dm", "position", "runner", "time_s", "source")


def nearest_predictions(pbs: DataFrame) -> DataFrame:
    """Per period, fill each missing canonical distance from the runner's PB nearest in metres.

    Ties in distance go to the shorter source.  ``pbs`` is the all-gender PB
    table with both periods.
    """
    p = pbs.filter(F.col("gender_scope") == "all").select("period", "runner", "dm", "pb")
    pairs = _missing(_targets_for(p), p, ["period"])
    nearest = pairs.groupBy("period", "runner", "target_dm").agg(
        F.min(F.struct(F.abs(F.col("source_dm") - F.col("target_dm")).alias("gap"), "source_dm", "pb")).alias("m")
    )
    predicted = D.predicted_time(F.col("m.pb"), F.col("m.source_dm"), F.col("target_dm"))
    out = nearest.select("period", "runner", "target_dm", F.col("m.source_dm").alias("source_dm"),
                         predicted.alias("predicted_s"))
    return out.select(
        "*",
        F.concat(F.lit("~"), TM.clock_label(F.col("predicted_s"))).alias("label"),
        TM.pace_label(F.col("predicted_s") / (F.col("target_dm").cast("double") / 1000.0)).alias("pace"),
    )


def fit_fatigue_exponent(pbs_all: DataFrame) -> DataFrame:
    """Median fatigue exponent per pair of canonical distances, from runners with PBs at both.

    Each runner gives ``ln(pb_b / pb_a) / ln(b / a)``.  The median is exact,
    found without gathering a pair's values in one task.
    """
    pbs = pbs_all.select("runner", "dm", "pb")
    a = pbs.select("runner", F.col("dm").alias("short_dm"), F.col("pb").alias("pb_a"))
    b = pbs.select("runner", F.col("dm").alias("long_dm"), F.col("pb").alias("pb_b"))
    pairs = a.join(b, "runner").filter(F.col("short_dm") < F.col("long_dm"))
    e = F.try_divide(
        F.log(F.col("pb_b").cast("double") / F.col("pb_a")),
        F.log(F.col("long_dm").cast("double") / F.col("short_dm")),
    )
    values = pairs.select("short_dm", "long_dm", e.alias("e"))
    med = exact_quantile(values, ["short_dm", "long_dm"], "e", 0.5, bucket_width=1e-4)
    counts = values.groupBy("short_dm", "long_dm").agg(F.count(F.lit(1)).alias("runners"))
    return counts.join(med, ["short_dm", "long_dm"]).select(
        "short_dm", "long_dm", "runners", F.col("quantile").alias("exponent")
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

_SQL_TARGETS = "(VALUES (5000), (10000), (21100), (42195)) t(target_dm)"

_FASTEST_CTE = f"""pa AS (SELECT runner, dm, pb FROM pbs WHERE gender_scope = 'all' AND period = 'all'),
pairs AS (
  SELECT a.runner, t.target_dm, a.dm AS source_dm, a.pb * pow(t.target_dm / a.dm, 1.06) AS p
  FROM pa a CROSS JOIN {_SQL_TARGETS}
  WHERE t.target_dm <> a.dm AND NOT EXISTS (SELECT 1 FROM pa b WHERE b.runner = a.runner AND b.dm = t.target_dm)
),
fastest AS (
  SELECT runner, target_dm, source_dm, p AS predicted_s FROM (
    SELECT *, row_number() OVER (PARTITION BY runner, target_dm ORDER BY p, source_dm) AS rn FROM pairs
  ) WHERE rn = 1
)"""

FASTEST_PREDICTIONS_SQL = f"""WITH {B.PBS_PREFIX}, {_FASTEST_CTE}
SELECT runner, target_dm, source_dm, predicted_s, {TM.sql_clock_label('predicted_s')} AS label FROM fastest"""

FIELD_WITH_PREDICTIONS_SQL = f"""WITH {B.PBS_PREFIX}, {_FASTEST_CTE},
field AS (
  SELECT dm, runner, CAST(pb AS DOUBLE) AS time_s, 'actual' AS source FROM pa
  UNION ALL
  SELECT target_dm, runner, predicted_s, 'ennustus: ' || {D.sql_canonical_label('source_dm')} FROM fastest
)
SELECT dm, CAST(row_number() OVER (PARTITION BY dm ORDER BY time_s, runner) AS INTEGER) AS position, runner, time_s, source
FROM field"""

NEAREST_PREDICTIONS_SQL = f"""WITH {B.PBS_PREFIX},
pp AS (SELECT period, runner, dm, pb FROM pbs WHERE gender_scope = 'all'),
pairs AS (
  SELECT a.period, a.runner, t.target_dm, a.dm AS source_dm, a.pb * pow(t.target_dm / a.dm, 1.06) AS predicted_s,
         row_number() OVER (PARTITION BY a.period, a.runner, t.target_dm ORDER BY abs(a.dm - t.target_dm), a.dm) AS rn
  FROM pp a CROSS JOIN {_SQL_TARGETS}
  WHERE NOT EXISTS (SELECT 1 FROM pp b WHERE b.period = a.period AND b.runner = a.runner AND b.dm = t.target_dm)
)
SELECT period, runner, target_dm, source_dm, predicted_s, '~' || {TM.sql_clock_label('predicted_s')} AS label,
       {TM.sql_pace_label('predicted_s / (target_dm / 1000)')} AS pace
FROM pairs WHERE rn = 1"""

FIT_FATIGUE_EXPONENT_SQL = f"""WITH {B.PBS_PREFIX},
pa AS (SELECT runner, dm, pb FROM pbs WHERE gender_scope = 'all' AND period = 'all'),
e AS (
  SELECT a.dm AS short_dm, b.dm AS long_dm, ln(b.pb / a.pb) / ln(b.dm / a.dm) AS e
  FROM pa a JOIN pa b ON a.runner = b.runner AND a.dm < b.dm
)
SELECT short_dm, long_dm, count(*) AS runners, quantile_cont(e, 0.5) AS exponent FROM e GROUP BY ALL"""
