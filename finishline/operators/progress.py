"""How runners' times develop: personal bests as they were set, and predictions replayed on past finishes.

Both reduce finishes to the lowest time per runner, distance and day first.  A
runner then has at most one row a day, however many results carry the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import distances as D
from . import bests as B
from . import facts as FX


def counted_finishes(
    facts: DataFrame, excluded_race_ids: DataFrame, excluded_runners: DataFrame, pbs: DataFrame
) -> DataFrame:
    """Finishes in good races over canonical distances that are no outliers: none is below the runner's clean best."""
    rows = FX.flag_excluded(
        facts.filter(FX.is_plausible_finish() & FX.canonical_only()), excluded_race_ids, excluded_runners
    ).filter(~F.col("excluded_race") & ~F.col("excluded_runner"))
    best = pbs.filter((F.col("gender_scope") == "all") & (F.col("period") == "all")).select("runner", "dm", "pb")
    return rows.join(best, ["runner", "dm"]).filter(F.col("time_seconds") >= F.col("pb")).select(
        "id", "runner", "dm", "date", "gender", "time_seconds"
    )


def _best_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group and day: the day's lowest time and, as ``name``, the lowest of all earlier days."""
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "date").agg(F.min("time_seconds").alias(f"{name}_day"))
    return days.withColumn(name, F.min(f"{name}_day").over(earlier))


def _leads(name: str) -> Column:
    """Whether a row has its day's lowest time, and one below all earlier ones."""
    t = F.col("time_seconds")
    return F.coalesce((t == F.col(f"{name}_day")) & (F.col(name).isNull() | (t < F.col(name))), F.lit(False))


def best_progression(finishes: DataFrame) -> DataFrame:
    """Every personal best as it was set, the time it improved on, and whether it was a record for all or its gender.

    ``finishes`` is ``counted_finishes`` output.  Equal times on one day all count.
    """
    own = _best_before(finishes, ["runner", "dm"], "own")
    overall = _best_before(finishes, ["dm"], "overall")
    by_gender = _best_before(finishes.filter(F.col("gender").isNotNull()), ["dm", "gender"], "same")
    set_then = finishes.join(own, ["runner", "dm", "date"]).filter(_leads("own"))
    return (
        set_then.join(overall, ["dm", "date"])
        .join(by_gender, ["dm", "gender", "date"], "left")
        .select(
            "id", "runner", "dm", "date", "gender", "time_seconds", F.col("own").alias("previous_s"),
            _leads("overall").alias("record"), _leads("same").alias("gender_record"),
        )
    )


def prediction_backtest(finishes: DataFrame) -> DataFrame:
    """What a runner's earlier finishes at other distances predicted for each finish.

    The source is the nearest other distance with a finish in the 12 calendar
    months before, at its lowest time.  ``ratio`` is above 1 where the runner beat
    the prediction.  Finishes without a source are left out.
    """
    days = finishes.groupBy("runner", "dm", "date").agg(F.min("time_seconds").alias("best"))
    target, source = days.select("runner", "dm", "date").alias("t"), days.alias("s")
    earlier = target.join(
        source,
        (F.col("t.runner") == F.col("s.runner")) & (F.col("t.dm") != F.col("s.dm"))
        & (F.col("s.date") < F.col("t.date")) & (F.col("s.date") >= F.add_months(F.col("t.date"), -12)),
    )
    nearest = earlier.groupBy("t.runner", "t.dm", "t.date").agg(
        F.min(F.struct(F.abs(F.col("s.dm") - F.col("t.dm")), F.col("s.best").alias("time"), F.col("s.dm").alias("dm"))).alias("source")
    )
    predicted = D.predicted_time(F.col("source_s"), F.col("source_dm"), F.col("dm"))
    return (
        finishes.join(nearest, ["runner", "dm", "date"])
        .select(
            "id", "runner", "dm", "date", "time_seconds",
            F.col("source.dm").alias("source_dm"), F.col("source.time").alias("source_s"),
        )
        .withColumn("predicted_s", predicted)
        .withColumn("ratio", F.col("predicted_s") / F.col("time_seconds"))
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

COUNTED_CTE = f"""counted AS (
  SELECT f.id, f.runner, f.dm, f.date, f.gender, f.time_seconds
  FROM pb_base f JOIN pbs p ON p.gender_scope = 'all' AND p.period = 'all' AND p.runner = f.runner AND p.dm = f.dm
  WHERE f.time_seconds >= p.pb
    AND f.distance_id NOT IN (SELECT distance_id FROM excluded) AND f.runner NOT IN (SELECT value FROM excluded_runners)
)"""


def _sql_leads(group: str) -> str:
    """SQL text: no row of the group was as fast on an earlier day, or faster on the same one."""
    return f"""NOT EXISTS (
    SELECT 1 FROM counted o WHERE o.dm = c.dm AND {group}
      AND ((o.date < c.date AND o.time_seconds <= c.time_seconds) OR (o.date = c.date AND o.time_seconds < c.time_seconds)))"""


BEST_PROGRESSION_SQL = f"""WITH {B.PBS_PREFIX}, {COUNTED_CTE}
SELECT c.id, c.runner, c.dm, c.date, c.gender, c.time_seconds,
  (SELECT min(o.time_seconds) FROM counted o WHERE o.runner = c.runner AND o.dm = c.dm AND o.date < c.date) AS previous_s,
  {_sql_leads('true')} AS record,
  c.gender IS NOT NULL AND {_sql_leads('o.gender = c.gender')} AS gender_record
FROM counted c WHERE {_sql_leads('o.runner = c.runner')}"""

PREDICTION_BACKTEST_SQL = f"""WITH {B.PBS_PREFIX}, {COUNTED_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM counted),
sourced AS (
  SELECT c.*, o.dm AS source_dm, o.time_seconds AS source_s,
    row_number() OVER (PARTITION BY c.n ORDER BY abs(o.dm - c.dm), o.time_seconds) AS place
  FROM numbered c JOIN counted o ON o.runner = c.runner AND o.dm <> c.dm
    AND o.date < c.date AND o.date >= c.date - INTERVAL 12 MONTH
)
SELECT id, runner, dm, date, time_seconds, source_dm, source_s,
  source_s * pow(dm / source_dm, {config.RIEGEL_EXPONENT}) AS predicted_s,
  source_s * pow(dm / source_dm, {config.RIEGEL_EXPONENT}) / time_seconds AS ratio
FROM sourced WHERE place = 1"""
