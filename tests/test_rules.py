"""Hand-worked cases for the parsing, cleaning and ranking rules, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.functions import distances as D
from finishline.functions import gender as G
from finishline.functions import times as TM
from finishline.operators import bests as B
from finishline.operators import extract as X
from finishline.operators import predictions as PR
from finishline.operators import quality as Q
from finishline.operators.ordering import count_below
from finishline.plans import ingest as I
from finishline.sources.tables import RACE_DISTANCES, RACE_RESULTS


def _values(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("text,seconds", [
    ("1:02:03", 3723), ("25:30", 1530), ("00:25:30.9", 1530), ("1:75", 135), (" 41:05 ", 2465),
    ("25:30,5", None), ("90", None), ("DNF", None), ("1:2:3:4", None), ("", None), (None, None),
])
def test_time_seconds(spark, text, seconds):
    assert _values(spark, [text], TM.time_seconds) == [seconds]


@pytest.mark.parametrize("label,metres", [
    ("5 km", 5000), ("5KM", 5000), ("Jooks, 5 km", 5000), ("21,1 km", 21100), ("32.3 km", 32299),
    ("Jooks,5 km", 500), ("800 m", 800), ("800 meetrit", 800), ("10 000 m", 0),
    ("800 m jooks", None), ("30 min", None), ("1.2.3 km", None), ("Maraton", None),
])
def test_label_metres(spark, label, metres):
    assert _values(spark, [label], D.label_metres) == [metres]


@pytest.mark.parametrize("category,gender", [
    ("M", "M"), ("M40", "M"), ("MU20", "M"), ("Noormehed", "M"), ("Poisid PA", "M"), ("P U19", "M"),
    ("N35", "N"), ("NU16", "N"), ("U 23 naised", "N"), ("Tüdrukud TA", "N"), ("T16", "N"), ("N/A", "N"),
    ("Team 1", "N"), ("Masters", None), ("Noored", None), ("PA", None), ("W35", None), ("m40", None), ("", None),
])
def test_category_gender(spark, category, gender):
    assert _values(spark, [category], G.category_gender) == [gender]


def test_clock_labels(spark):
    assert _values(spark, [59.5, 60.5, 3599.6, 3723.0], TM.clock_label, "double") == [
        "1:00", "1:00", "1:00:00", "1:02:03"
    ]


def test_distance_label_styles(spark):
    df = spark.createDataFrame([(5000,), (21100,), (42195,), (800,)], "m int")
    got = df.select(
        D.profile_label(F.col("m")), D.chart_label(F.col("m")), D.history_label(F.col("m")), D.canonical_label(F.col("m"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("5 km", "5.0 km", "5.0 km", "5 km"),
        ("21.1 km", "21.1 km", "21.1 km", "21.1 km"),
        ("42.20 km", "42.2 km", "42.2 km", "42.2 km"),
        ("800 m", "800 m", "800 m", None),
    ]


def _race_rows(spark, pairs):
    rows = [("r", i, rank, t) for i, (rank, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, "distance_id string, position int, rank_overall int, time_seconds int").select(
        "distance_id", "position", "rank_overall", F.col("rank_overall").alias("rank_category"), "time_seconds",
        F.lit("x").alias("time_raw"),
    )


@pytest.mark.parametrize("pairs,voided", [
    ([(1, 1000), (11, 1100)], []),
    ([(1, 1000), (2, 1100), (13, 1200), (3, 1300)], [2, 3]),
    ([(1, 10000), (2, 5000)], []),
    ([(1, 10000), (2, 4999), (None, 6000), (3, 11000)], [1, 3]),
    ([(50, 1000), (51, None)], []),
])
def test_void_spurious_tail(spark, pairs, voided):
    out = X.void_spurious_tail(_race_rows(spark, pairs)).orderBy("position").collect()
    assert [r.position for r in out if r.voided] == voided
    for r in out:
        if r.voided:
            assert r.rank_overall is None and r.time_seconds is None and r.time_raw == "" and r.dnf
    if pairs == [(50, 1000), (51, None)]:
        assert [r.dnf for r in out] == [False, False]


@pytest.mark.parametrize("times,excluded", [
    ([1000, 1040, 1100], True), ([1000, 1050, 1100], False),
    ([600, 1200, 1300, 1400], True), ([700, 1200, 1301, 1400], False),
])
def test_implausible_races(spark, times, excluded):
    results = spark.createDataFrame(
        [(f"r_{i}", "r", t) for i, t in enumerate(times)], "id string, distance_id string, time_seconds int"
    )
    distances = spark.createDataFrame([("r", "e", "d", "Jooks", 5000, "u")], RACE_DISTANCES)
    assert (Q.implausible_races(results, distances).count() == 1) == excluded


def test_implausible_races_zero_distance_never_fails(spark):
    results = spark.createDataFrame([("a", "r", 1000)], "id string, distance_id string, time_seconds int")
    distances = spark.createDataFrame([("r", "e", "d", "Jooks", 0, "u")], RACE_DISTANCES)
    assert Q.implausible_races(results, distances).count() == 0


FACT_SCHEMA = "id string, runner string, dm int, gender string, time_seconds int, dnf boolean, date date, distance_id string"


def _pb(spark, good, bad=()):
    rows = [(f"g{i}", "Runner 1", 5000, "M", t, False, dt.date(2020, 1, 1), f"good{i}") for i, t in enumerate(good)]
    rows += [(f"b{i}", "Runner 1", 5000, "M", t, False, dt.date(2020, 1, 1), "bad") for i, t in enumerate(bad)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    excluded = spark.createDataFrame([("bad",)], "distance_id string")
    runners = spark.createDataFrame([], "value string")
    pbs = B.clean_personal_bests(facts, excluded, runners, dt.date(2026, 12, 31))
    return pbs.filter((F.col("gender_scope") == "all") & (F.col("period") == "all")).collect()[0].pb


@pytest.mark.parametrize("good,bad,pb", [
    ([1200], [], 1200), ([800, 1300], [], 1300), ([910, 1300], [], 910), ([800, 800, 1300], [], 1300),
    ([749, 1000], [], 1000), ([760, 1100, 1700], [], 1100), ([800, 1300], [760], 800),
])
def test_clean_personal_best(spark, good, bad, pb):
    assert _pb(spark, good, bad) == pb


@pytest.mark.parametrize("target,rank,better", [(900, 1, 100.0), (1100, 2, 75.0), (1200, 4, 25.0), (1300, 5, 0.0)])
def test_rank_for_time(spark, target, rank, better):
    cohort = spark.createDataFrame([("c", t) for t in (1000, 1100, 1100, 1200)], "k string, pb int")
    probes = spark.createDataFrame([("c", target)], "k string, time_s int")
    r = count_below(cohort, probes, ["k"], "pb", "time_s").collect()[0]
    assert (r.below + 1, (1 - r.below / r.total) * 100) == (rank, better)


def _pbs_two(spark):
    return spark.createDataFrame(
        [("all", "all", 5000, "Runner 1", 1200), ("all", "all", 10000, "Runner 1", 2700)],
        "gender_scope string, period string, dm int, runner string, pb int",
    )


def test_fastest_predictions(spark):
    got = {r.target_dm: r for r in PR.fastest_predictions(_pbs_two(spark)).collect()}
    assert got[21100].source_dm == 5000 and round(got[21100].predicted_s, 2) == 5520.93
    assert got[21100].label == "1:32:01"
    assert round(got[42195].predicted_s, 2) == 11509.32 and got[42195].label == "3:11:49"


def test_nearest_predictions(spark):
    got = {r.target_dm: r for r in PR.nearest_predictions(_pbs_two(spark)).collect()}
    assert got[21100].source_dm == 10000 and round(got[21100].predicted_s, 2) == 5958.04
    assert (got[21100].label, got[21100].pace) == ("~1:39:18", "4:42")
    assert round(got[42195].predicted_s, 2) == 12420.54
    assert (got[42195].label, got[42195].pace) == ("~3:27:01", "4:54")


def _results(spark, rows):
    full = [(i, d, None, None, b, n, "", g, None, "", False) for i, d, b, n, g in rows]
    return spark.createDataFrame(full, RACE_RESULTS)


def test_impute_gender(spark):
    results = _results(spark, [
        ("1", "r", "1", "A", "M"), ("2", "r", "2", "A", "M"), ("3", "r", "3", "A", "N"), ("4", "r", "4", "A", None),
        ("5", "r", "5", "B", None), ("6", "r", "6", "C", "M"), ("7", "r", "7", "C", "N"), ("8", "r", "8", "C", None),
    ])
    got = {r.id: (r.gender, r.filled) for r in I.impute_gender(results).collect()}
    assert got["4"] == ("M", True) and got["5"] == (None, False) and got["8"] == ("M", True)
    assert got["3"] == ("N", False)


def test_replace_races(spark):
    stored = _results(spark, [("r_1", "r", "1", "A", "M"), ("r_2", "r", "2", "B", "M"), ("s_1", "s", "1", "C", "N")])
    parsed = _results(spark, [("r_2", "r", "2", "B2", "M"), ("r_3", "r", "3", "D", "M")])
    out = I.replace_races(stored, parsed.select("distance_id").distinct(), parsed)
    assert sorted(r.id for r in out.collect()) == ["r_2", "r_3", "s_1"]
    empty = parsed.limit(0)
    out = I.replace_races(stored, empty.select("distance_id").distinct(), empty)
    assert sorted(r.id for r in out.collect()) == ["r_1", "r_2", "s_1"]
    out = I.replace_races(stored, parsed.select("distance_id").distinct(), empty)
    assert sorted(r.id for r in out.collect()) == ["s_1"]


def _like(text, pattern):
    import re

    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, text, re.S) is not None


def _sequential_tail(pairs):
    """The spurious-tail rule stated row by row."""
    voided, p, m, hit = [], None, None, False
    for i, (rank, t) in enumerate(pairs):
        if rank is None:
            continue
        if not hit:
            if (p is not None and p > 0 and rank > p + 10) or (m is not None and m > 0 and t is not None and t < 0.5 * m):
                hit = True
        if hit:
            voided.append(i)
            continue
        p = rank
        if t is not None:
            m = t if m is None else max(m, t)
    return voided


def test_void_spurious_tail_blocks_match_sequential(spark):
    import random

    rng = random.Random(3)
    races = []
    for r in range(12):
        rank, pairs = 0, []
        for _ in range(rng.randint(1, 60)):
            rank += rng.choice([1, 1, 1, 0, 2, 12]) if rng.random() > 0.1 else 0
            t = None if rng.random() < 0.1 else 1000 + rank * 10 + rng.choice([0, 0, -800, 5])
            pairs.append((None if rng.random() < 0.1 else rank, t))
        races.append((f"r{r}", pairs))
    rows = [(d, i, rank, t) for d, pairs in races for i, (rank, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "distance_id string, position int, rank_overall int, time_seconds int").select(
        "*", F.col("rank_overall").alias("rank_category"), F.lit("x").alias("time_raw")
    )
    for block in (4, 4096):
        out = X.void_spurious_tail(df, block_rows=block).filter("voided").select("distance_id", "position").collect()
        got = sorted((r.distance_id, r.position) for r in out)
        want = sorted((d, i) for d, pairs in races for i in _sequential_tail(pairs))
        assert got == want


def test_run_sql(spark, data_dir):
    import os

    from finishline.sources.tables import run_sql

    root = os.path.join(data_dir, "sf0.001")
    got = run_sql(spark, root, "SELECT count(*) AS n FROM race_results r JOIN race_distances d ON r.distance_id = d.id")
    assert got.collect()[0].n == spark.read.parquet(os.path.join(root, "race_results.parquet")).count()
