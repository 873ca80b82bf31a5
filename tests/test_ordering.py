"""The partition-friendly numbering, counting and quantile helpers against brute force on random rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from finishline.operators import ordering
from finishline.operators.ordering import count_inversions, exact_quantile, positions, value_ranks


def _random_rows(seed, groups=4, n=300, spread=40):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice([f"g{k}" for k in range(groups)] + ["big"] * 3)
        rank = rng.choice([None] + list(range(1, spread)))
        time = rng.choice([None] + list(range(100, 100 + spread)))
        rows.append((g, i, rank, time))
    return rows


def test_positions_equal_row_number(spark):
    df = spark.createDataFrame(_random_rows(1), "g string, i int, r int, t int")
    got = positions(df, ["g"], F.col("t"), [F.col("t").asc_nulls_first(), F.col("i")])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "i")))
    assert sorted(got.select("g", "i", "position").collect()) == sorted(want.select("g", "i", "position").collect())


def test_count_inversions_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, "g string, i int, r int, t int")
        got = {r.g: r.inversions for r in count_inversions(df, ["g"], "r", "t").collect()}
        want = {}
        for g in {row[0] for row in rows}:
            pts = [(r, t) for gg, _, r, t in rows if gg == g and r is not None and t is not None]
            if pts:
                want[g] = sum(1 for a in pts for b in pts if a[0] < b[0] and a[1] > b[1])
        assert got == want


def test_count_inversions_over_several_ranges(spark):
    """Orders far apart, repeated and negative, in a group that spans many ranges and one that spans a few."""
    rng = random.Random(4)
    rows = [("wide", rng.choice([rng.randint(-9000, 70000), rng.randint(0, 30), 2**31 - 1, -(2**31)]), rng.randint(1, 50)) for _ in range(400)]
    rows += [("narrow", rng.randint(4000, 4200), rng.randint(1, 50)) for _ in range(200)]
    got = {r.g: r.inversions for r in count_inversions(spark.createDataFrame(rows, "g string, r int, t int"), ["g"], "r", "t").collect()}
    assert got == {
        g: sum(1 for a in rows for b in rows if a[0] == b[0] == g and a[1] < b[1] and a[2] > b[2]) for g in ("wide", "narrow")
    }


def test_rows_dealt_by_range_spread_a_large_group(spark, monkeypatch):
    """The number of tasks follows the number of rows, also within one group."""
    monkeypatch.setattr(ordering, "TASK_ROWS", 1000)
    rows = spark.range(40_000).select(F.lit("one").alias("g"), F.col("id").cast("int").alias("r"), (-F.col("id")).cast("int").alias("t"))
    dealt = ordering.deal_by_range(rows, ["g"], "r")
    assert dealt.rdd.getNumPartitions() == 40
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 20_000
    assert count_inversions(dealt, ["g"], "r", "t").first()["inversions"] == 40_000 * 39_999 // 2


def test_value_ranks_competition(spark):
    df = spark.createDataFrame([("a", 10), ("a", 20), ("a", 20), ("a", 30)], "k string, v int")
    got = sorted((r.v, r.rank, r.total) for r in value_ranks(df, ["k"], "v").collect())
    assert got == [(10, 1, 4), (20, 2, 4), (30, 4, 4)]


def test_exact_quantile_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.random() * 3) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.quantile for r in exact_quantile(df, ["k"], "v", 0.5, bucket_width=1e-4).collect()}
    for k in "abc":
        assert abs(got[k] - float(np.median([v for kk, v in rows if kk == k]))) < 1e-12
