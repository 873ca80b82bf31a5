"""Every job as ``job(spark, root)`` over a folder of stored Parquet tables.

Each function loads what it reads with explicit schemas, applies the default
parameters stated in its docstring and returns the result DataFrame without
collecting it.  Jobs that write (ingests, purges, quarantines) write new
snapshots under the session's work folder (see ``finishline.session``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .operators import bests as B
from .operators import corrections as CR
from .operators import courses as CO
from .operators import distributions as DS
from .operators import duplicates as DU
from .operators import extract as X
from .operators import facts as FX
from .operators import labels as L
from .operators import predictions as PR
from .operators import progress as PG
from .operators import quality as Q
from .operators import rankings as R
from .operators import reports as RP
from .operators import search as S
from .plans import catalog as C
from .plans import ingest as I
from .session import keep, materialize, new_output_dir, writer
from .sources import rules
from .sources.tables import RaceTables, write_snapshot


class _Context:
    """Shared building blocks of one job run: facts, excluded races and PBs."""

    def __init__(self, spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, results: DataFrame | None = None):
        self.t = RaceTables(spark, root)
        self.results = self.t.race_results if results is None else results
        self.as_of = as_of
        self._excluded: DataFrame | None = None
        self._pbs: DataFrame | None = None

    def facts(self) -> DataFrame:
        t = self.t
        return FX.result_facts(self.results, t.race_distances, t.race_events, t.rule_lines)

    def excluded(self) -> DataFrame:
        """Excluded races, written once per job run: one row per excluded race, read by many steps."""
        if self._excluded is None:
            self._excluded = materialize(
                Q.excluded_races(self.results, self.t.race_distances), "excluded_races", "races"
            )
        return self._excluded

    def excluded_runners(self) -> DataFrame:
        return rules.rule_values(self.t.rule_lines, config.EXCLUDED_RUNNERS)

    def pbs(self) -> DataFrame:
        return B.clean_personal_bests(self.facts(), self.excluded(), self.excluded_runners(), self.as_of)

    def shared_pbs(self, job: str) -> DataFrame:
        """Clean PBs written once, for jobs that read them more than once."""
        if self._pbs is None:
            self._pbs = materialize(self.pbs(), job, "pbs")
        return self._pbs

    def counted(self, job: str) -> DataFrame:
        """Finishes that count toward personal bests and are no outliers."""
        return PG.counted_finishes(self.facts(), self.excluded(), self.excluded_runners(), self.shared_pbs(job))

    def pbs_all(self, job: str) -> DataFrame:
        p = self.shared_pbs(job)
        return p.filter((p.gender_scope == "all") & (p.period == "all"))


# Sources and rule lists

def read_rule_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean values of the exclusion lists."""
    return rules.read_rule_list(RaceTables(spark, root).rule_lines)


def read_alias_map(spark: SparkSession, root: str) -> DataFrame:
    """Variant-to-canonical runner names."""
    return rules.read_alias_map(RaceTables(spark, root).rule_lines)


# Facts and quality

def result_facts(spark: SparkSession, root: str) -> DataFrame:
    """Results with race, event, canonical distance and canonical runner."""
    return _Context(spark, root).facts()


def race_quality_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per race: canonical distance, minimum plausible time, non-standard flag."""
    return FX.race_quality_facts(RaceTables(spark, root).race_distances)


def plausible_finishes(spark: SparkSession, root: str) -> DataFrame:
    """Finishes that can count toward PBs, with exclusion flags."""
    c = _Context(spark, root)
    return FX.plausible_finishes(c.facts(), c.excluded(), c.excluded_runners())


def result_paces(spark: SparkSession, root: str) -> DataFrame:
    """Pace per km of every timed result over a known distance."""
    t = RaceTables(spark, root)
    return FX.result_paces(t.race_results, t.race_distances)


def implausible_races(spark: SparkSession, root: str) -> DataFrame:
    """Races too fast to be running races."""
    t = RaceTables(spark, root)
    return Q.implausible_races(t.race_results, t.race_distances)


def excluded_races(spark: SparkSession, root: str) -> DataFrame:
    """Races kept out of rankings, by pace or by label."""
    return _Context(spark, root).excluded()


def rank_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Races whose stored ranks have gaps, repeats or inversions against times."""
    return Q.rank_anomalies(RaceTables(spark, root).race_results)


def excluded_runner_hits(spark: SparkSession, root: str) -> DataFrame:
    """Results and races per excluded runner name."""
    c = _Context(spark, root)
    return Q.excluded_runner_hits(c.facts(), c.t.rule_lines)


# Personal bests and rankings (as_of 2026-12-31)

def clean_personal_bests(spark: SparkSession, root: str) -> DataFrame:
    """Clean PBs per gender scope, period, canonical distance and runner."""
    return _Context(spark, root).pbs()


def runner_race_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-DNF results per period, runner and canonical distance."""
    c = _Context(spark, root)
    return B.runner_race_counts(c.facts(), c.as_of)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 clean PBs per distance, gender scope and period, with details."""
    c = _Context(spark, root)
    return R.leaderboard(c.pbs(), c.facts(), c.excluded())


def frequent_runners(spark: SparkSession, root: str) -> DataFrame:
    """Top 30 runners by plausible finishes in good races."""
    c = _Context(spark, root)
    return R.frequent_runners(c.facts(), c.excluded())


def time_standing(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each target time among clean PBs."""
    c = _Context(spark, root)
    return R.time_standing(c.pbs(), DS.normalise_targets(c.t.time_targets))


def gender_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each overall PB within its gender cohort."""
    c = _Context(spark, root)
    return R.gender_ranks(c.shared_pbs("gender_ranks"), c.facts(), c.as_of)


def all_runner_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every runner's PB card per period and distance."""
    c = _Context(spark, root)
    return R.all_runner_profiles(c.shared_pbs("all_runner_profiles"), c.facts(), c.as_of)


def fastest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fastest predicted time at each distance a runner has no PB at."""
    return PR.fastest_predictions(_Context(spark, root).pbs_all("fastest_predictions"))


def field_with_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Actual PBs and predictions in one ranked list per distance."""
    return PR.field_with_predictions(_Context(spark, root).pbs_all("field_with_predictions"))


def nearest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions from the nearest PB for each missing distance."""
    return PR.nearest_predictions(_Context(spark, root).shared_pbs("nearest_predictions"))


def fit_fatigue_exponent(spark: SparkSession, root: str) -> DataFrame:
    """Median fatigue exponent per pair of canonical distances."""
    return PR.fit_fatigue_exponent(_Context(spark, root).pbs_all("fit_fatigue_exponent"))


def best_progression(spark: SparkSession, root: str) -> DataFrame:
    """Every personal best as it was set, with the time it improved on and whether it was a record."""
    finishes = materialize(_Context(spark, root).counted("best_progression"), "best_progression", "finishes")
    return PG.best_progression(finishes)


def prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against run time for every finish with an earlier one at another distance."""
    finishes = materialize(_Context(spark, root).counted("prediction_backtest"), "prediction_backtest", "finishes")
    return PG.prediction_backtest(finishes)


def course_factors(spark: SparkSession, root: str) -> DataFrame:
    """How slow or fast each race was, learnt from runners who ran several."""
    c = _Context(spark, root)
    return CO.course_factors(c.facts(), c.excluded(), c.excluded_runners(), writer("course_factors"))


def duplicate_races(spark: SparkSession, root: str) -> DataFrame:
    """For each race, the other race that repeats most of its results."""
    return DU.duplicate_races(_Context(spark, root).facts(), writer("duplicate_races"))


def suggest_name_merges(spark: SparkSession, root: str) -> DataFrame:
    """Runner names that are probably misspelt forms of one another."""
    return DU.suggest_name_merges(_Context(spark, root).facts(), writer("suggest_name_merges"))


# Distributions

def normalise_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target times in seconds."""
    return DS.normalise_targets(RaceTables(spark, root).time_targets)


def result_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Share of timed results a target time beats."""
    t = RaceTables(spark, root)
    return DS.result_percentile(t.time_targets, t.race_results, t.race_distances)


def time_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Timed results per one-second bucket in good races."""
    c = _Context(spark, root)
    return DS.time_histogram(FX.results_with_race(c.t.race_results, c.t.race_distances), c.excluded())


def finish_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate finish-time deciles per distance, gender scope and year."""
    c = _Context(spark, root)
    return DS.finish_time_quantiles(c.facts(), c.excluded())


def distinct_runners_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct runners per event year and distance."""
    return DS.distinct_runners_per_year(_Context(spark, root).facts())


# Reports

def overview(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts and date range."""
    t = RaceTables(spark, root)
    return RP.overview(t.race_events, t.race_distances, t.race_results)


def results_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Stored results per event year."""
    t = RaceTables(spark, root)
    return RP.results_per_year(t.race_events, t.race_distances, t.race_results)


def event_directory(spark: SparkSession, root: str) -> DataFrame:
    """Events with results, newest first (no name filter)."""
    t = RaceTables(spark, root)
    return RP.event_directory(t.race_events, t.race_distances, t.race_results)


def event_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Result count per event with races."""
    t = RaceTables(spark, root)
    return RP.event_result_counts(t.race_events, t.race_distances, t.race_results)


def race_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Result count per race, all events."""
    t = RaceTables(spark, root)
    return RP.race_result_counts(t.race_events, t.race_distances, t.race_results)


def popular_distances(spark: SparkSession, root: str) -> DataFrame:
    """The 15 canonical distances with most results in good races."""
    c = _Context(spark, root)
    return RP.popular_distances(c.t.race_results, c.t.race_distances, c.excluded())


def event_results(spark: SparkSession, root: str) -> DataFrame:
    """First 20 results over all events (empty slug pattern)."""
    t = RaceTables(spark, root)
    return RP.event_results(t.race_events, t.race_distances, t.race_results, slug="")


def number_events(spark: SparkSession, root: str) -> DataFrame:
    """Event numbers in date order."""
    return RP.number_events(RaceTables(spark, root).race_events)


def search_events(spark: SparkSession, root: str) -> DataFrame:
    """Events matching a search text (empty text lists all)."""
    return RP.search_events(RaceTables(spark, root).race_events, "")


def missing_time_report(spark: SparkSession, root: str) -> DataFrame:
    """First 50 results without a time."""
    t = RaceTables(spark, root)
    return RP.missing_time_report(t.race_events, t.race_distances, t.race_results)


# Row-level parsing and labels

def parse_result_times(spark: SparkSession, root: str) -> DataFrame:
    """Seconds re-derived from printed times."""
    return L.parse_result_times(RaceTables(spark, root).race_results)


def parse_race_distance(spark: SparkSession, root: str) -> DataFrame:
    """Metres read from race labels."""
    return L.parse_race_distance(RaceTables(spark, root).race_distances)


def category_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender derived from age classes."""
    return L.category_gender(RaceTables(spark, root).race_results)


def result_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clock labels of result times."""
    return L.result_time_labels(RaceTables(spark, root).race_results)


def distance_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of race distances."""
    return L.distance_labels(RaceTables(spark, root).race_distances)


def event_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of events."""
    return L.event_labels(RaceTables(spark, root).race_events)


# Runner search (runner_searches)

def _search_inputs(spark: SparkSession, root: str, job: str) -> tuple["_Context", DataFrame, DataFrame]:
    """Facts context, written totals of each search's names and written clean PBs of one search job.

    Both are read several times by the search jobs, so they are written once
    under the work folder instead of being recomputed inside one large plan.
    """
    c = _Context(spark, root)
    pbs = materialize(c.pbs(), job, "pbs")
    totals = materialize(S.search_totals(c.t.runner_searches, c.facts(), pbs, writer(job)), job, "totals")
    return c, totals, pbs


def runner_history(spark: SparkSession, root: str) -> DataFrame:
    """Results matching each search text, newest first."""
    c = _Context(spark, root)
    return S.runner_history(c.t.runner_searches, c.facts())


def search_majority_gender(spark: SparkSession, root: str) -> DataFrame:
    """Commonest gender of each search's pooled names."""
    c = _Context(spark, root)
    totals = S.search_totals(c.t.runner_searches, c.facts(), stage=writer("search_majority_gender"))
    return S.search_majority_gender(totals, c.facts())


def search_best_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Fastest pooled PB per search, period and distance, with rank."""
    _, totals, pbs = _search_inputs(spark, root, "search_best_ranks")
    return S.search_best_ranks(totals, pbs)


def runner_profile(spark: SparkSession, root: str) -> DataFrame:
    """Runner cards per search, period and distance."""
    c, totals, pbs = _search_inputs(spark, root, "runner_profile")

    def stage(df: DataFrame, part: str) -> DataFrame:
        return materialize(df, "runner_profile", part)

    return S.runner_profile(totals, pbs, c.facts(), c.t.race_events, c.as_of, stage=stage)


# Page extraction

def _event_tokens(spark: SparkSession, root: str) -> DataFrame:

    return X.event_page_tokens(RaceTables(spark, root).event_pages)


def extract_listing(spark: SparkSession, root: str) -> DataFrame:
    """Event boxes of the listing pages."""

    return X.extract_listing(RaceTables(spark, root).listing_pages)


def unseen_listed_events(spark: SparkSession, root: str) -> DataFrame:
    """Listed running events not yet stored."""

    t = RaceTables(spark, root)
    return X.unseen_listed_events(t.listing_pages, t.race_events)


def extract_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Event days from event pages."""

    return X.extract_event_dates(_event_tokens(spark, root))


def events_with_results(spark: SparkSession, root: str) -> DataFrame:
    """Events whose results page shows a results tab."""

    return X.events_with_results(_event_tokens(spark, root))


def extract_subevents(spark: SparkSession, root: str) -> DataFrame:
    """Label-to-metres lookup per event."""

    return X.extract_subevents(_event_tokens(spark, root))


def extract_races(spark: SparkSession, root: str) -> DataFrame:
    """Races of each event from its result tabs."""

    return X.extract_races(_event_tokens(spark, root))


def discover_events(spark: SparkSession, root: str) -> DataFrame:
    """Newly discovered events (since 730 days before 2026-12-31, no limit, not incremental)."""

    t = RaceTables(spark, root)
    return X.discover_events(t.listing_pages, _event_tokens(spark, root), t.race_events, C.default_since())


def build_catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the discovery scan saw on each listing page and why it ended (same defaults as the catalogue build)."""
    t = RaceTables(spark, root)
    return X.build_catalog_audit(
        t.listing_pages, _event_tokens(spark, root), t.race_events, C.default_since(), stage=writer("build_catalog_audit")
    )


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Upsert discovered events and races into new catalogue snapshots (now = 2026-12-31 00:00)."""


    t = RaceTables(spark, root)
    run = C.plan_catalog(
        t.listing_pages, t.event_pages, t.race_events, t.race_distances,
        now=dt.datetime(2026, 12, 31), since=C.default_since(),
    )
    events, distances = C.write_catalog(spark, run, new_output_dir(spark, "build_catalog"))
    return C.catalog_view(events, distances)


def current_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch of each race page with usable flags."""

    return X.current_result_pages(RaceTables(spark, root).result_pages, writer("current_result_pages")).select(
        "distance_id", "page", "fetched_at", "fetches", "has_table", "usable"
    )


def parse_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed result rows from every race's usable pages."""

    stage = writer("parse_result_pages")
    return X.parse_result_pages(X.current_result_pages(RaceTables(spark, root).result_pages, stage), stage)


def void_spurious_tail(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows with the spurious-tail rule applied, flagged."""

    stage = writer("void_spurious_tail")
    pages = X.current_result_pages(RaceTables(spark, root).result_pages, stage)
    typed = stage(X.parse_result_rows(pages), "typed")
    return X.void_spurious_tail(typed).select(
        "distance_id", "position", "rank_overall", "rank_category", "time_seconds", "time_raw", "dnf", "voided"
    )


def preview_parsed_results(spark: SparkSession, root: str) -> DataFrame:
    """First and last five parsed rows of each race."""

    return X.preview_parsed_results(parse_result_pages(spark, root))


def result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Results that were added, removed or corrected when races' pages were fetched again."""
    return CR.result_corrections(RaceTables(spark, root).refetched_pages, writer("result_corrections"))


def orphan_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages no race owns or no ingest reads; written to a quarantine folder."""

    t = RaceTables(spark, root)
    current = X.current_result_pages(t.result_pages, writer("orphan_result_pages"))
    orphans = I.orphan_result_pages(current, t.race_distances)
    out = new_output_dir(spark, "orphan_result_pages")
    pages = t.result_pages.join(orphans, ["distance_id", "page"], "inner")
    write_snapshot(pages, out)
    return spark.read.parquet(out).select("distance_id", "page", "reason").distinct()


def races_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Races still without results, with their page counts."""

    t = RaceTables(spark, root)
    return I.races_to_ingest(
        t.race_distances, t.race_results, t.race_events, t.rule_lines, t.result_pages, writer("races_to_ingest")
    )


# Ingest

def resolve_excluded_events(spark: SparkSession, root: str) -> DataFrame:
    """Excluded events as ids."""

    t = RaceTables(spark, root)
    return I.resolve_excluded_events(t.rule_lines, t.race_events)


def purge_excluded_events(spark: SparkSession, root: str) -> DataFrame:
    """Results without those of excluded events, written as a new snapshot beside a report of rows removed per event."""

    t = RaceTables(spark, root)
    excluded = I.resolve_excluded_events(t.rule_lines, t.race_events)
    kept = I.purge_excluded_events(t.race_results, t.race_distances, excluded)
    out = new_output_dir(spark, "purge_excluded_events")
    write_snapshot(I.removed_per_event(t.race_results, t.race_distances, excluded), os.path.join(out, "report"))
    return I.write_results(spark, kept, os.path.join(out, "results"))


def impute_gender(spark: SparkSession, root: str) -> DataFrame:
    """Genders after filling, per result id; the filled table is written as a new snapshot beside the number filled."""

    t = RaceTables(spark, root)
    filled = I.impute_gender(t.race_results)
    out = new_output_dir(spark, "impute_gender")
    write_snapshot(filled.agg(F.count_if("filled").alias("genders_filled")), os.path.join(out, "report"))
    written = I.write_results(spark, filled.drop("filled"), os.path.join(out, "results"))
    old = t.race_results.select("id", F.col("gender").alias("old"))
    return written.join(old, "id", "left").select(
        "id", "gender", (F.col("old").isNull() & F.col("gender").isNotNull()).alias("filled")
    )


def _full_ingest(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The new results table and the report per race, both written under one folder."""
    t = RaceTables(spark, root)
    run = I.plan_ingest(
        t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines, stage=writer(job)
    )
    out = new_output_dir(spark, job)
    run.results = I.write_results(spark, run.results, os.path.join(out, "results"))
    write_snapshot(I.ingest_audit(run, t.race_results), os.path.join(out, "report"))
    return run.results, spark.read.parquet(os.path.join(out, "report"))


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    """Full ingest (not incremental, no purge), written as a new snapshot beside a report per race."""
    return _full_ingest(spark, root, "ingest_results")[0]


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per race: rows parsed, replaced, genders filled, for a full ingest."""
    return _full_ingest(spark, root, "ingest_audit")[1]


def ingest_event(spark: SparkSession, root: str, ref: str | None = None, dry_run: bool = False) -> DataFrame:
    """Ingest one event, named by number or slug, and return its parsed results.

    By default it is the event with the most saved pages.  The new results table is written as a snapshot beside a
    preview of each race's first and last rows.  A dry run returns the same rows, prints the preview and writes nothing.
    An unknown or excluded event gives no rows and writes nothing.
    """
    t = RaceTables(spark, root)
    ref = ref or I.busiest_event(t.result_pages, t.race_distances, t.race_events, t.rule_lines)
    if ref is None or I.accepted_event(t.race_events, t.rule_lines, ref).isEmpty():
        return t.race_results.limit(0)
    rows, table, preview = I.plan_event_ingest(
        t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines, ref=ref,
        stage=keep if dry_run else writer("ingest_event"),
    )
    if dry_run:
        preview.orderBy("distance_id", "position").show(100, truncate=False)
        return rows
    out = new_output_dir(spark, "ingest_event")
    I.write_results(spark, table, os.path.join(out, "results"))
    write_snapshot(preview, os.path.join(out, "preview"))
    return rows


def refresh_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all saved pages, rebuild the rankings and report every personal best that came, went or changed.

    The new ``race_results``, ``clean_personal_bests`` and ``leaderboard`` tables are written under one folder, where the
    next run can read the results.
    """
    t = RaceTables(spark, root)
    stage = writer("refresh_rankings")
    run = I.plan_ingest(t.result_pages, t.race_results, t.race_distances, t.race_events, t.rule_lines, stage=stage)
    out = new_output_dir(spark, "refresh_rankings")
    results = I.write_results(spark, run.results, os.path.join(out, "race_results"))
    old, new = _Context(spark, root), _Context(spark, root, results=results)
    rankings = new.pbs()
    write_snapshot(rankings, os.path.join(out, "clean_personal_bests"))
    rankings = spark.read.schema(rankings.schema).parquet(os.path.join(out, "clean_personal_bests"))
    write_snapshot(R.leaderboard(rankings, new.facts(), new.excluded()), os.path.join(out, "leaderboard"))
    return R.ranking_changes(old.shared_pbs("refresh_rankings"), rankings)


def validate_race_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks of the three stored tables, written to a quarantine folder."""

    t = RaceTables(spark, root)
    breaks = Q.validate_race_tables(t.race_events, t.race_distances, t.race_results)
    out = new_output_dir(spark, "validate_race_tables")
    write_snapshot(breaks, out)
    return spark.read.parquet(out)



def ingest_results_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored result pages through the incremental ingest and return the final table."""
    from .sources.tables import table_path
    from .streaming.ingest_stream import start_result_stream

    t = RaceTables(spark, root)
    state = new_output_dir(spark, "ingest_results_stream")
    query, handler = start_result_stream(
        spark, table_path(spark, root, "result_pages"), state, t.race_results, t.race_distances, t.race_events, t.rule_lines
    )
    query.awaitTermination()
    return handler.latest_results()
