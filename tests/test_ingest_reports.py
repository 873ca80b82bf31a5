"""What ingest and purge report, against rows counted by hand."""

from __future__ import annotations

from finishline.plans import ingest as I


def test_purge_counts_removed_rows_per_event(spark):
    results = spark.createDataFrame([("r1", "a1"), ("r2", "a1"), ("r3", "a2"), ("r4", "b1"), ("r5", None)], "id string, distance_id string")
    races = spark.createDataFrame([("a1", "a"), ("a2", "a"), ("b1", "b"), ("c1", "c")], "id string, event_id string")
    excluded = spark.createDataFrame([("a",), ("c",), ("unknown",)], "event_id string")
    assert [tuple(r) for r in I.removed_per_event(results, races, excluded).collect()] == [("a", 3)]


def test_ingest_reports_rows_parsed_and_genders_filled_per_race(spark):
    row = "id string, distance_id string, gender string"
    before = spark.createDataFrame([("r1", "a", None), ("r2", "a", "M"), ("r3", "b", None), ("r4", "b", None)], row)
    after = spark.createDataFrame([("r1", "a", "N"), ("r2", "a", "M"), ("r3", "b", "M"), ("r4", "b", None)], row)
    parsed = spark.createDataFrame([("r1", "a"), ("r2", "a")], "id string, distance_id string")
    chosen = spark.createDataFrame([("a",), ("b",), ("empty",)], "distance_id string")
    run = I.IngestRun(after, parsed, chosen, chosen.limit(0))
    assert {tuple(r) for r in I.ingest_audit(run, before).collect()} == {
        ("a", 2, True, 1), ("b", 0, False, 1), ("empty", 0, False, 0),
    }
