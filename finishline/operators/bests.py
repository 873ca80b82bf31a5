"""Outlier-resistant personal bests per runner and canonical distance.

A runner's best time is replaced by the next time when it is under 70% of it
(a cycled race, a short course or a typing error).  Bests exist per gender
scope (all, M, N by the result's gender) and period (all time, last 12 months).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..sources import rules as _rules
from . import facts as FX
from . import quality as _quality

SCOPES = [("all", "all"), ("all", "12m"), ("M", "all"), ("M", "12m"), ("N", "all"), ("N", "12m")]


def _explode_scopes(df: DataFrame, gender_col: str = "gender", recent_col: str = "recent") -> DataFrame:
    """One row per (gender_scope, period) a row belongs to."""
    scopes = F.array(*[F.struct(F.lit(g).alias("gender_scope"), F.lit(p).alias("period")) for g, p in SCOPES])
    exploded = df.withColumn("__scope", F.explode(scopes))
    keep = ((F.col("__scope.gender_scope") == "all") | (F.col("__scope.gender_scope") == F.col(gender_col))) & (
        (F.col("__scope.period") == "all") | F.coalesce(F.col(recent_col), F.lit(False))
    )
    return exploded.filter(keep).select("*", "__scope.*").drop("__scope")


def _explode_periods(df: DataFrame, recent_col: str = "recent") -> DataFrame:
    periods = F.array(F.lit("all"), F.lit("12m"))
    return (
        df.withColumn("period", F.explode(periods))
        .filter((F.col("period") == "all") | F.coalesce(F.col(recent_col), F.lit(False)))
    )


def clean_personal_bests(
    facts: DataFrame,
    excluded_race_ids: DataFrame,
    excluded_runners: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """``(gender_scope, period, dm, runner, pb, replaced)`` for every runner with a scoped finish.

    Per (runner, dm): ``g`` is the fastest plausible finish anywhere; within a
    scope (gender, period, good races, runner not excluded) ``best`` is the
    fastest and ``second`` the fastest slower than ``g``.  The PB is ``second``
    when ``10 * best < 7 * second``, else ``best``.

    The plausible finishes are first reduced to distinct
    (runner, dm, gender, recent, good, time) keys, so a runner with a huge
    number of results costs at most one row per distinct time.
    """
    base = FX.flag_excluded(
        facts.filter(FX.is_plausible_finish() & FX.canonical_only()), excluded_race_ids, excluded_runners
    ).select(
        "runner", "dm", "gender",
        FX.in_recent_year(as_of).alias("recent"),
        (~F.col("excluded_race") & ~F.col("excluded_runner")).alias("good"),
        F.col("time_seconds").alias("t"),
    )
    keys = base.distinct()
    with_g = keys.withColumn("g", F.min("t").over(Window.partitionBy("runner", "dm")))
    scoped = _explode_scopes(with_g.filter(F.col("good")))
    agg = scoped.groupBy("gender_scope", "period", "dm", "runner").agg(
        F.min("t").alias("best"),
        F.min(F.when(F.col("t") > F.col("g"), F.col("t"))).alias("second"),
    )
    replaced = F.col("second").isNotNull() & (
        F.col("best") * config.OUTLIER_RATIO_DEN < F.col("second") * config.OUTLIER_RATIO_NUM
    )
    return agg.select(
        "gender_scope", "period", "dm", "runner",
        F.when(replaced, F.col("second")).otherwise(F.col("best")).cast("int").alias("pb"),
        replaced.alias("replaced"),
    )


def runner_race_counts(facts: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Non-DNF results per (period, runner, dm), any time, race or runner."""
    rows = facts.filter(~F.col("dnf") & F.col("dm").isNotNull()).select(
        "runner", "dm", FX.in_recent_year(as_of).alias("recent")
    )
    return (
        _explode_periods(rows)
        .groupBy("period", "runner", "dm")
        .agg(F.count(F.lit(1)).alias("races"))
    )


DETAIL_FIELDS = ["date", "id", "time_raw", "category", "gender", "event_id", "event_name"]


def pb_details(
    pbs: DataFrame,
    facts: DataFrame,
    match_period: bool,
    as_of: dt.date = config.DEFAULT_AS_OF,
    small_probe: bool = False,
) -> DataFrame:
    """For each PB row, the earliest (then lowest id) finished result with that runner, dm and time.

    ``pbs`` carries ``keys`` plus ``runner``, ``dm`` and ``pb``; ``facts`` is
    already limited to the rows allowed as details.  With ``match_period`` a
    12-month PB takes its detail from the 12-month window only.  Returns the
    PB rows with ``detail`` (a struct of ``DETAIL_FIELDS``, NULL with no match).
    Only the distinct (period, runner, dm, pb) probes are matched, so PB rows
    of several gender scopes share one lookup.  Set ``small_probe`` only when
    the PB rows are bounded by construction (a top-k per fixed cohort): the
    probe is then broadcast and the facts are filtered where they are scanned.
    """
    keys = ["period"] if match_period else []
    cand = facts.filter(~F.col("dnf") & F.col("time_seconds").isNotNull()).select(
        "runner", "dm", F.col("time_seconds").alias("pb"),
        FX.in_recent_year(as_of).alias("__recent"),
        F.struct(*DETAIL_FIELDS).alias("__d"),
    )
    probe = pbs.select(*keys, "runner", "dm", "pb").distinct()
    if small_probe:
        probe = F.broadcast(probe)
    joined = probe.join(cand, ["runner", "dm", "pb"], "inner")
    if match_period:
        joined = joined.filter((F.col("period") == "all") | F.col("__recent"))
    best = joined.groupBy(*keys, "runner", "dm", "pb").agg(F.min("__d").alias("detail"))
    return pbs.join(best, [*keys, "runner", "dm", "pb"], "left")


# Check SQL (DuckDB); see ``finishline.sources.rules``.

SQL_SCOPES = "(VALUES ('all', 'all'), ('all', '12m'), ('M', 'all'), ('M', '12m'), ('N', 'all'), ('N', '12m'))"

PBS_CTE = f"""{_rules.EXCLUDED_RUNNERS_CTE},
pb_base AS (
  SELECT * FROM facts
  WHERE dm IN {FX.SQL_CANONICAL} AND NOT dnf AND runner <> '' AND time_seconds >= {FX.sql_min_time('dm')}
),
pb_g AS (SELECT runner, dm, min(time_seconds) AS g FROM pb_base GROUP BY runner, dm),
pb_scoped AS (
  SELECT s.gender_scope, s.period, b.dm, b.runner, b.time_seconds AS t, g.g
  FROM pb_base b
  JOIN pb_g g ON b.runner = g.runner AND b.dm = g.dm
  CROSS JOIN {SQL_SCOPES} s(gender_scope, period)
  WHERE (s.gender_scope = 'all' OR b.gender = s.gender_scope)
    AND (s.period = 'all' OR b.date >= {FX.SQL_RECENT_START})
    AND b.distance_id NOT IN (SELECT distance_id FROM excluded)
    AND b.runner NOT IN (SELECT value FROM excluded_runners)
),
pb_agg AS (
  SELECT gender_scope, period, dm, runner, min(t) AS best, min(t) FILTER (WHERE t > g) AS second
  FROM pb_scoped GROUP BY ALL
),
pbs AS (
  SELECT gender_scope, period, dm, runner,
         CASE WHEN second IS NOT NULL AND 10 * best < 7 * second THEN second ELSE best END AS pb,
         (second IS NOT NULL AND 10 * best < 7 * second) AS replaced
  FROM pb_agg
)"""

PBS_PREFIX = f"{_rules.RULE_KEPT_CTE}, {_rules.ALIAS_MAP_CTE}, {FX.FACTS_CTE}, {_quality.EXCLUDED_CTE}, {PBS_CTE}"

CLEAN_PERSONAL_BESTS_SQL = f"""WITH {PBS_PREFIX}
SELECT * FROM pbs"""

RUNNER_RACE_COUNTS_SQL = f"""WITH {_rules.RULE_KEPT_CTE}, {_rules.ALIAS_MAP_CTE}, {FX.FACTS_CTE}
SELECT p.period, f.runner, f.dm, count(*) AS races
FROM facts f CROSS JOIN (VALUES ('all'), ('12m')) p(period)
WHERE NOT f.dnf AND f.dm IS NOT NULL AND (p.period = 'all' OR f.date >= {FX.SQL_RECENT_START})
GROUP BY ALL"""
