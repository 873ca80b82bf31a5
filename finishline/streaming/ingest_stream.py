"""Streaming result ingest: parse races as their pages land.

Result pages arrive as Parquet files in a landing folder.  Each micro-batch
re-parses every race that has a page in it from all pages of that race seen so
far and replaces that race's rows.  After the last page the table equals one
batch ingest over all pages, whatever the batch split or arrival order.

Pages, results and gender votes are kept in buckets of races, and a batch reads
and writes only the buckets of its own races.  Missing genders depend on all
results of a name, so they are filled from the votes whenever the table is read.

State lives in one folder:

- ``checkpoint/``: Structured Streaming progress, so a restarted query resumes
  at the first batch not committed.
- ``pages/batch=N/bucket=B``: the pages of batch N.
- ``results/`` and ``votes/``: the current rows, with genders as parsed, and
  how often each bucket's names are known to be of either gender.  The first
  version of the results is the table from before the stream; races whose pages
  yield no row keep their rows of it.

Batch N only reads versions below its own and rewrites only its own folders,
so a batch replayed after a failure produces the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..operators import extract as X
from ..plans import ingest as I
from ..session import broadcast_if_small
from ..sources import rules
from ..sources.race_store import RaceStore, race_bucket
from ..sources.tables import RACE_RESULTS, RESULT_PAGES

RESULT_COLUMNS = I.RESULT_COLUMNS
_DEALT_PAGES = T.StructType([
    *RESULT_PAGES.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())
])
_VOTES = T.StructType([T.StructField("name", T.StringType()), T.StructField("m", T.LongType()), T.StructField("n", T.LongType())])


class ResultStreamIngest:
    """foreachBatch handler that keeps race_results current as result pages land."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stored_results: DataFrame,
        distances: DataFrame,
        events: DataFrame,
        rule_lines: DataFrame,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        excluded_events = I.resolve_excluded_events(rule_lines, events)
        self.chosen = distances.join(excluded_events.select("event_id"), "event_id", "left_anti").select(
            F.col("id").alias("distance_id")
        )
        self.excluded_ids = rules.rule_values(rule_lines, config.EXCLUDED_RESULTS).select(F.col("value").alias("id"))
        self.results, self.votes = (
            RaceStore(spark, f"{self.state_dir}/{name}", schema) for name, schema in (("results", RACE_RESULTS), ("votes", _VOTES))
        )
        if not self.votes.current():  # written last, so both are there once it is
            self._write(stored_results.select(*RESULT_COLUMNS), [], 0)

    def _write(self, rows: DataFrame, buckets: list[int], version: int, kept: DataFrame | None = None) -> None:
        """Replace results, and with them the votes, of some buckets; ``kept`` rows stay in theirs."""
        dealt = [None if r is None else r.withColumn("bucket", race_bucket()) for r in (rows, kept)]
        self.results.write(dealt[0], buckets, version, dealt[1])
        written = self.results.read(buckets or None, version + 1).withColumn("bucket", race_bucket())
        self.votes.write(I.gender_votes(written, "bucket"), buckets, version)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, version = self.spark, batch_id + 1
        pages_root = f"{self.state_dir}/pages"
        batch.select(*RESULT_PAGES.names, race_bucket().alias("bucket")).write.mode("overwrite").option(
            "compression", "zstd"
        ).partitionBy("bucket").parquet(
            f"{pages_root}/batch={batch_id}"
        )
        seen = spark.read.schema(_DEALT_PAGES).option("basePath", pages_root).parquet(pages_root)
        touched = (
            seen.filter(F.col("batch") == batch_id).select("distance_id", "bucket").distinct()
            .join(self.chosen, "distance_id", "left_semi")
        )
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]  # no more than there are buckets
        if not buckets:
            return

        def stage(df: DataFrame, part: str) -> DataFrame:
            path = f"{self.state_dir}/work/batch={batch_id}/{part}"
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            return spark.read.parquet(path)

        touched = broadcast_if_small(stage(touched.select("distance_id"), "touched"), I.MAX_BROADCAST_RACES)
        pages = seen.filter((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).drop("batch", "bucket")

        parsed = X.parse_result_pages(
            X.current_result_pages(pages.join(touched, "distance_id", "left_semi"), stage), stage
        )
        parsed = stage(parsed, "parsed")
        kept = I.last_row_per_id(parsed.join(broadcast_if_small(self.excluded_ids), "id", "left_anti"))
        # Races without a parsed row have what was stored before the stream.
        stored = self.results.read(buckets, 1).join(touched, "distance_id", "left_semi")
        new = I.replace_races(stored, parsed.select("distance_id").distinct(), kept)
        others = self.results.read(buckets, version).join(touched, "distance_id", "left_anti")
        self._write(new, buckets, version, kept=others.select(*RESULT_COLUMNS))

    def latest_results(self) -> DataFrame:
        """The results table after the last complete batch, genders filled."""
        votes = self.votes.read().groupBy("name").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
        return I.fill_gender(self.results.read(), votes).select(*RESULT_COLUMNS)


def page_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Result pages landing as Parquet files, read with the explicit page schema.

    ``landing`` is a folder of page files, or a single ``.parquet`` file whose
    folder is watched for files of that name.
    """
    reader = spark.readStream.schema(RESULT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isFile():
        folder, name = os.path.split(landing)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(landing)


def start_result_stream(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    stored_results: DataFrame,
    distances: DataFrame,
    events: DataFrame,
    rule_lines: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, ResultStreamIngest]:
    """Start the streaming ingest; with ``available_now`` it stops once the landed pages are processed."""
    handler = ResultStreamIngest(spark, state_dir, stored_results, distances, events, rule_lines)
    writer = (
        page_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), handler
