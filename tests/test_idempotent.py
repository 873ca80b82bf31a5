"""Rerunning an ingest or a catalogue build on its own output changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from finishline.plans import catalog as C
from finishline.plans import ingest as I
from finishline.session import writer
from finishline.sources.tables import RaceTables

from .compare import rows_of_spark


def test_ingest_rerun_is_idempotent(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.001"))
    out = tempfile.mkdtemp(prefix="ingest-test-", dir="/tmp")
    first = I.write_results(
        spark, I.plan_ingest(
            t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines, stage=writer("first")
        ).results, os.path.join(out, "first"),
    )
    second = I.plan_ingest(
        t.result_pages, first, t.race_distances, t.race_events, t.rule_lines, stage=writer("second")
    ).results
    assert rows_of_spark(second) == rows_of_spark(first)
    assert first.count() == first.select("id").distinct().count()


def test_event_ingest_refuses_unknown_event(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.001"))
    rows, table, _ = I.plan_event_ingest(
        t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines, ref="no-such-event"
    )
    assert rows.count() == 0
    assert rows_of_spark(table) == rows_of_spark(t.race_results)


def test_catalog_rerun_changes_nothing(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.01"))
    now = dt.datetime(2026, 12, 31)
    since = C.default_since()
    out = tempfile.mkdtemp(prefix="catalog-test-", dir="/tmp")
    run = C.plan_catalog(t.listing_pages, t.event_pages, t.race_events, t.race_distances, now=now, since=since)
    events, distances = C.write_catalog(spark, run, os.path.join(out, "first"))
    again = C.plan_catalog(t.listing_pages, t.event_pages, events, distances, now=now, since=since)
    assert rows_of_spark(again.events) == rows_of_spark(events)
    assert rows_of_spark(again.distances) == rows_of_spark(distances)
