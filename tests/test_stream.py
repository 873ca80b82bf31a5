"""The streaming ingest ends equal to one batch ingest, however pages are split and restarted."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from finishline.plans import ingest as I
from finishline.sources import race_store
from finishline.sources.race_store import RaceStore, race_bucket
from finishline.sources.tables import RACE_RESULTS, RESULT_PAGES, RaceTables
from finishline.streaming.ingest_stream import ResultStreamIngest, start_result_stream

from .compare import rows_of_spark


def _land(spark, pages, folder, parts):
    """Write the pages, in fetch order, as ``parts`` files of the landing folder."""
    ordered = pages.withColumn("__n", F.row_number().over(Window.orderBy("fetched_at", "distance_id", "page")))
    total = pages.count()
    bounds = [total * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        part = ordered.filter((F.col("__n") > bounds[i]) & (F.col("__n") <= bounds[i + 1])).drop("__n")
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run(spark, landing, state, t):
    query, handler = start_result_stream(
        spark, landing, state, t.race_results, t.race_distances, t.race_events, t.rule_lines,
        max_files_per_trigger=1,
    )
    query.awaitTermination()
    return handler.latest_results()


def test_stream_equals_batch_with_restart(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.001"))
    scratch = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _land(spark, t.result_pages.select(*RESULT_PAGES.names), staged, 3)
    files = [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")]
    state = os.path.join(scratch, "state")

    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(landing, f"pages-{i}.parquet"))
    _run(spark, landing, state, t)
    os.link(files[2], os.path.join(landing, "pages-2.parquet"))
    streamed = _run(spark, landing, state, t)

    batch = I.plan_ingest(t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines).results
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_a_change_rewrites_only_its_own_bucket(spark):
    """Made-up results of forty races, of which one is replaced and one is emptied."""
    row = lambda race, name: (f"{race}_1", race, 1, None, "1", name, "M40", None, 2400, "40:00", False)
    rows = spark.createDataFrame([row(f"race {i}", "A") for i in range(40)], RACE_RESULTS).withColumn("bucket", race_bucket())
    bucket = {r["distance_id"]: r["bucket"] for r in rows.collect()}
    store = RaceStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-test-", dir="/tmp"), "results"), RACE_RESULTS)
    assert store.read().count() == 0
    store.write(rows, [], 0)
    for version, (race, new) in enumerate((("race 7", [row("race 7", "B")]), ("race 8", [])), 1):
        touched = [bucket[race]]
        kept = store.read(touched, version).where(f"distance_id <> '{race}'")
        changed = kept.unionByName(spark.createDataFrame(new, RACE_RESULTS))
        store.write(changed.withColumn("bucket", race_bucket()), touched, version)
        assert {b for b, v in store.current().items() if v == version} <= set(touched)
    names = {r["distance_id"]: r["name"] for r in store.read().collect()}
    assert names == {f"race {i}": "B" if i == 7 else "A" for i in range(40) if i != 8}
    assert store.read(before=1).count() == 40


def test_results_from_before_the_stream_are_stored_once(spark, data_dir):
    t = RaceTables(spark, os.path.join(data_dir, "sf0.001"))
    state = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    ResultStreamIngest(spark, state, t.race_results, t.race_distances, t.race_events, t.rule_lines)
    assert sorted(os.listdir(state)) == ["results", "votes"]


def test_kept_rows_stay_beside_new_ones(spark, monkeypatch):
    """Made-up results; kept rows stay in their bucket beside new ones, also when they are packed again."""
    monkeypatch.setattr(race_store, "PACKED_EVERY", 3)
    row = lambda race, name: (f"{race}_1", race, 1, None, "1", name, "M40", None, 2400, "40:00", False)
    dealt = lambda rows: spark.createDataFrame(rows, RACE_RESULTS).withColumn("bucket", race_bucket())
    store = RaceStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-test-", dir="/tmp"), "results"), RACE_RESULTS)
    store.write(dealt([row(f"race {i}", "A") for i in range(20)]), [], 0)
    every = list(store.current())
    for version in (1, 2, 3):
        kept = store.read(every, version).where(f"distance_id <> 'race {version}'").withColumn("bucket", race_bucket())
        store.write(dealt([row(f"race {version}", "B")]), every, version, kept)
    rows = store.read().select("distance_id", "name").collect()
    assert sorted(map(tuple, rows)) == sorted((f"race {i}", "B" if i in (1, 2, 3) else "A") for i in range(20))
