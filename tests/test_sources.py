"""Stored tables are found wherever Spark can read them, and single-event ingests write only when they should."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from finishline import jobs
from finishline.functions.html import ListingParser
from finishline.session import work_root
from finishline.sources.tables import RaceTables


def test_root_given_as_uri_reads_the_same(spark, data_dir):
    plain = os.path.join(data_dir, "sf0.001")
    rows = RaceTables(spark, plain).race_results.count()
    assert rows > 0
    assert RaceTables(spark, "file://" + plain).race_results.count() == rows
    assert RaceTables(spark, plain + "-not-there").race_results.count() == 0


def written(spark):
    folder = os.path.join(work_root(spark).removeprefix("file:"), "finishline", "ingest_event")
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


@pytest.fixture(scope="module")
def event_with_pages(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.001"))
    races = t.race_distances.join(t.result_pages.selectExpr("distance_id AS id"), "id", "left_semi")
    excluded = jobs.resolve_excluded_events(spark, os.path.join(data_dir, "sf0.001")).select("event_id")
    return races.join(excluded, "event_id", "left_anti").orderBy("event_id").first()["event_id"]


def test_event_ingest_by_slug_and_number(spark, data_dir, event_with_pages):
    root = os.path.join(data_dir, "sf0.001")
    number = jobs.number_events(spark, root).where(f"id = '{event_with_pages}'").first()["number"]
    before = written(spark)
    by_slug = {r["id"] for r in jobs.ingest_event(spark, root, event_with_pages).collect()}
    assert len(written(spark)) > len(before)
    assert by_slug and by_slug == {r["id"] for r in jobs.ingest_event(spark, root, str(number)).collect()}


def test_refusal_and_dry_run_write_nothing(spark, data_dir, event_with_pages):
    root = os.path.join(data_dir, "sf0.001")
    before = written(spark)
    excluded = jobs.resolve_excluded_events(spark, root).first()
    assert jobs.ingest_event(spark, root, "no-such-event").count() == 0
    assert jobs.ingest_event(spark, root, excluded["event_id"]).count() == 0
    shown = jobs.ingest_event(spark, root, event_with_pages, dry_run=True).collect()
    assert written(spark) == before
    assert sorted(shown) == sorted(jobs.ingest_event(spark, root, event_with_pages).collect())


def test_event_ingest_defaults_to_the_event_with_most_pages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = RaceTables(spark, root)
    excluded = {r["event_id"] for r in jobs.resolve_excluded_events(spark, root).collect()}
    event_of = {r["id"]: r["event_id"] for r in t.race_distances.collect()}
    pages = Counter(event_of.get(r["distance_id"]) for r in t.result_pages.collect())
    most = max(n for e, n in pages.items() if e and e not in excluded)
    found = {event_of[r["distance_id"]] for r in jobs.ingest_event(spark, root).collect()}
    assert len(found) == 1 and pages[found.pop()] == most


def test_link_in_a_later_competition_block():
    parser = ListingParser()
    parser.feed('<div class="listBox"><div class="competition"></div><div class="competition"><a href="/x/">A<!-- c --> B</a></div></div>')
    parser.finish()
    assert parser.boxes == [("", "/x/", "AB")]
