"""How slow or fast each race was, learnt from runners who ran several.

The logarithm of a finish time is modelled as the distance's mean plus one number for the runner and one for the race,
with a penalty on the squares of both.  Leaving out the runners' numbers, which follow from the races', gives one linear
system over races.  It is symmetric and its smallest eigenvalue is at least 1, so it is solved by conjugate gradients
and the length of the residual bounds the error of every race: the fit stops when that proves the wanted accuracy.
Every step is a join and two aggregations over (runner, race) totals; only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Stage
from . import facts as FX

TOLERANCE = 2e-4  # of each race's number; the factor's own error is at most about twice this share
MAX_STEPS = 500


def course_factors(
    facts: DataFrame, excluded_race_ids: DataFrame, excluded_runners: DataFrame, stage: Stage, tolerance: float = TOLERANCE
) -> DataFrame:
    """``(distance_id, dm, results, factor)``: above 1 for a race that was slower than usual for its distance.

    Uses every plausible finish of good races over canonical distances.  Each
    distance is fitted on its own; as no runner number is shared between
    distances, one system holds them all.
    """
    rows = FX.flag_excluded(
        facts.filter(FX.is_plausible_finish() & FX.canonical_only()), excluded_race_ids, excluded_runners
    ).filter(~F.col("excluded_race") & ~F.col("excluded_runner"))
    totals = stage(
        rows.groupBy("dm", "runner", "distance_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.log("time_seconds")).alias("y")
        ), "totals",
    )
    means = totals.groupBy("dm").agg((F.sum("y") / F.sum("n")).alias("mean"))
    runners = totals.join(F.broadcast(means), "dm").groupBy("dm", "runner").agg(
        (F.sum("n") + 1).alias("weight"), F.sum(F.col("y") - F.col("n") * F.col("mean")).alias("above")
    )
    cells = stage(
        totals.join(F.broadcast(means), "dm").join(runners, ["dm", "runner"]).select(
            "dm", "runner", "distance_id", "n", "weight",
            (F.col("y") - F.col("n") * F.col("mean") - F.col("n") * F.col("above") / F.col("weight")).alias("b"),
        ), "cells",
    )

    def through_runners(state: DataFrame) -> DataFrame:
        """What each race's direction means for the races it shares runners with."""
        shares = cells.join(state.select("distance_id", "p"), "distance_id").groupBy("dm", "runner").agg(
            (F.sum(F.col("n") * F.col("p")) / F.first("weight")).alias("u")
        )
        return cells.join(shares, ["dm", "runner"]).groupBy("distance_id").agg(F.sum(F.col("n") * F.col("u")).alias("back"))

    # x: solution so far, r: residual, p: direction, d: the system's diagonal.
    state = cells.groupBy("distance_id").agg(
        F.first("dm").alias("dm"), F.sum("n").alias("results"), F.sum("b").alias("r"),
        (F.sum("n") + 1 - F.sum(F.col("n") * F.col("n") / F.col("weight"))).alias("d"),
    ).select("distance_id", "dm", "results", "d", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("d")).alias("p"))
    state = stage(state, "state")
    for _ in range(MAX_STEPS):
        moved = state.join(through_runners(state), "distance_id").withColumn(
            "q", (F.col("results") + 1) * F.col("p") - F.col("back")
        ).drop("back")
        moved = stage(moved, "state")
        s = moved.agg(*(F.sum(F.expr(e)).alias(k) for k, e in (
            ("rr", "r * r"), ("rz", "r * r / d"), ("pq", "p * q"), ("rq", "r * q / d"), ("qq", "q * q / d")
        ))).first()
        if s["rr"] is None or s["rr"] <= tolerance**2:
            break
        step = s["rz"] / s["pq"]
        turn = max(0.0, s["rz"] - 2 * step * s["rq"] + step * step * s["qq"]) / s["rz"]
        residual = F.col("r") - step * F.col("q")
        state = moved.select(
            "distance_id", "dm", "results", "d", (F.col("x") + step * F.col("p")).alias("x"), residual.alias("r"),
            (residual / F.col("d") + turn * F.col("p")).alias("p"),
        )
    else:
        raise RuntimeError(f"course factors did not reach an accuracy of {tolerance} in {MAX_STEPS} steps")
    # The factor is relative to the average finish, so large races weigh more in the centre.
    centre = moved.groupBy("dm").agg((F.sum(F.col("x") * F.col("results")) / F.sum("results")).alias("k"))
    return moved.join(F.broadcast(centre), "dm").select("distance_id", "dm", "results", F.exp(F.col("x") - F.col("k")).alias("factor"))
