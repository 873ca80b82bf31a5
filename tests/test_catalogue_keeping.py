"""Course factors, name merges and page corrections against brute force and hand-worked cases; all input is made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np

from finishline.operators import corrections, courses, duplicates
from finishline.operators.facts import FACT_COLUMNS
from finishline.session import writer
from finishline.sources.tables import RESULT_PAGES

from .test_pages import HEADERS, T0, _page

FACTS = (
    "id string, name string, runner string, gender string, category string, time_seconds int, time_raw string, dnf boolean, "
    "rank_overall int, distance_id string, label string, distance_m int, dm int, event_id string, event_name string, date date"
)


def _facts(spark, rows):
    """Facts from (runner, race, dm, seconds)."""
    fill = {"dnf": False, "date": dt.date(2025, 5, 1)}
    some = [
        {**dict.fromkeys(FACT_COLUMNS), **fill, "id": str(i), "runner": r, "distance_id": d, "dm": dm, "time_seconds": t}
        for i, (r, d, dm, t) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(s[c] for c in FACT_COLUMNS) for s in some], FACTS)


def test_course_factors_equal_a_dense_solution(spark):
    rnd = random.Random(2)
    rows = []
    for dm in (10000, 42195):
        slow = {f"{dm}-{j}": 1 + 0.04 * j for j in range(9)}
        for i in range(80):
            pace = rnd.uniform(0.2, 0.4)
            for race in rnd.choices(list(slow), k=rnd.randint(1, 5)):
                rows.append((f"runner {i}", race, dm, int(dm * pace * slow[race] * rnd.uniform(0.97, 1.03))))
    rows.append(("alone", "10000-lonely", 10000, 3000))
    nobody = spark.createDataFrame([], "distance_id string"), spark.createDataFrame([], "value string")
    found = courses.course_factors(_facts(spark, rows), *nobody, writer("test")).collect()
    for dm in (10000, 42195):
        own = [r for r in rows if r[2] == dm]
        runners, races = sorted({r[0] for r in own}), sorted({r[1] for r in own})
        m = np.zeros((len(own) + len(runners) + len(races), len(runners) + len(races)))
        y = np.zeros(len(m))
        y[: len(own)] = np.log([r[3] for r in own])
        y[: len(own)] -= y[: len(own)].mean()
        for i, r in enumerate(own):
            m[i, runners.index(r[0])] = m[i, len(runners) + races.index(r[1])] = 1
        m[len(own) :] = np.eye(m.shape[1])
        c = np.linalg.lstsq(m, y, rcond=None)[0][len(runners) :]
        sizes = np.array([sum(r[1] == race for r in own) for race in races])
        expected = np.exp(c - (c * sizes).sum() / sizes.sum())
        got = {r["distance_id"]: r for r in found if r["dm"] == dm}
        assert [got[race]["results"] for race in races] == sizes.tolist()
        assert np.allclose([got[race]["factor"] for race in races], expected, rtol=1e-3)
    none = courses.course_factors(_facts(spark, []), *nobody, writer("test"))
    assert none.count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) < 2 or (
        len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    )


def test_name_merges_equal_brute_force(spark):
    rnd = random.Random(6)
    base = ["".join(rnd.choice("aäbc -") for _ in range(rnd.randint(1, 9))) for _ in range(250)]
    names = {*base, *(n.upper() for n in base[:40]), *(f" {n} " for n in base[:20]), "", "  ", "Jürgen Õun", "jürgen oun", "Jürgne Õun"}
    names = sorted(names)
    rows = [(n, f"race {rnd.randint(0, 5)}", 10000, 3000) for n in names for _ in range(rnd.randint(1, 3))]
    count = {n: sum(r[0] == n for r in rows) for n in names}
    races = {n: {r[1] for r in rows if r[0] == n} for n in names}
    form = {n: n.strip(" ").lower() for n in names}
    expected = set()
    for i, a in enumerate(names):
        for b in names[:i]:
            if form[a] and form[b] and _one_edit(form[a], form[b]):
                kept, other = sorted((a, b), key=lambda n: (-count[n], n.encode()))
                expected.add((other, kept, count[other], count[kept], len(races[a] & races[b])))
    found = duplicates.suggest_name_merges(_facts(spark, rows)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_corrections_of_refetched_pages(spark):
    later = T0 + dt.timedelta(days=20)
    row = lambda rank, bib, name, time, category="M40": [str(rank), str(rank), bib, name, category, time]
    old = [row(1, "7", "Ann", "40:00"), row(2, "8", "Bo", "41:00"), row(3, "9", "Cai", "42:00"), row(4, "5", "Eve", "43:00")]
    new = [row(1, "7", "Ann", "40:00"), row(2, "8", "Bob", "41:00"), row(3, "5", "Eve", "43:00"), row(4, "6", "Dee", "44:00")]
    pages = [
        ("a", 0, _page(HEADERS, new), later), ("a", 0, _page(HEADERS, old), T0), ("a", 0, _page(HEADERS, old), T0),
        ("b", 0, _page(HEADERS, old), T0),
    ]
    found = corrections.result_corrections(spark.createDataFrame(pages, RESULT_PAGES)).collect()
    changes = {r["id"]: (r["change"], r["old_name"], r["new_name"], r["old_time_raw"], r["new_dnf"]) for r in found}
    assert changes == {
        "a_8": ("changed", "Bo", "Bob", "41:00", False), "a_9": ("removed", "Cai", None, "42:00", None),
        "a_6": ("added", None, "Dee", None, False),
    }
