"""Result ingest: parse stored pages of catalogued races and replace their stored rows.

Stored tables are Parquet snapshots; an ingest computes the new table and
writes it to a new folder, never over the one it reads.  A race whose parse
yields at least one row has all its stored rows replaced; other races keep
theirs.  Missing genders are then filled from other rows of the same raw name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import extract as X
from ..operators import reports as RP
from ..sources import rules
from ..session import Stage, broadcast_if_small, keep
from ..sources.tables import RACE_RESULTS, write_snapshot

RESULT_COLUMNS = [f.name for f in RACE_RESULTS.fields]

# Race ids that may be sent to every task, so that the far larger results need not be moved to meet them.
MAX_BROADCAST_RACES = 1_000_000


def resolve_excluded_events(rule_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Excluded events as ids: all-digit entries are event numbers (unmatched ones ignored), others slugs."""
    entries = rules.rule_values(rule_lines, config.EXCLUDED_EVENTS)
    numeric = entries.filter(F.col("value").rlike("^[0-9]+$")).select(
        F.col("value").try_cast("long").alias("number")
    )
    numbered = RP.number_events(events).select("number", F.col("id").alias("event_id"))
    by_number = numbered.join(numeric, "number", "inner").select("event_id", F.lit(True).alias("by_number"))
    by_slug = entries.filter(~F.col("value").rlike("^[0-9]+$")).select(
        F.col("value").alias("event_id"), F.lit(False).alias("by_number")
    )
    return by_number.unionByName(by_slug).groupBy("event_id").agg(F.bool_or("by_number").alias("by_number"))


def excluded_race_ids_of_events(distances: DataFrame, excluded_events: DataFrame) -> DataFrame:
    return distances.join(
        excluded_events.select(F.col("event_id")), "event_id", "left_semi"
    ).select(F.col("id").alias("distance_id"))


def purge_excluded_events(results: DataFrame, distances: DataFrame, excluded_events: DataFrame) -> DataFrame:
    """Stored results whose race does not belong to an excluded event."""
    return results.join(excluded_race_ids_of_events(distances, excluded_events), "distance_id", "left_anti")


def removed_per_event(results: DataFrame, distances: DataFrame, excluded_events: DataFrame) -> DataFrame:
    """How many stored results a purge removes, per excluded event that has any."""
    races = distances.join(excluded_events.select("event_id"), "event_id", "left_semi").select(
        F.col("id").alias("distance_id"), "event_id"
    )
    return results.join(races, "distance_id").groupBy("event_id").agg(F.count(F.lit(1)).alias("removed"))


def gender_votes(results: DataFrame, *keys: str) -> DataFrame:
    """How many results of each raw name are known to be of men (``m``) and women (``n``)."""
    return results.filter(F.col("gender").isin("M", "N")).groupBy(*keys, "name").agg(
        F.count_if(F.col("gender") == "M").alias("m"), F.count_if(F.col("gender") == "N").alias("n")
    )


def fill_gender(results: DataFrame, votes: DataFrame) -> DataFrame:
    """Fill NULL genders with the majority of ``votes`` for the same raw name (M on a tie), flagged ``filled``."""
    majority = votes.select("name", F.when(F.col("m") >= F.col("n"), F.lit("M")).otherwise(F.lit("N")).alias("g"))
    known = results.filter(F.col("gender").isNotNull()).withColumn("filled", F.lit(False))
    missing = results.filter(F.col("gender").isNull()).join(majority, "name", "left")
    missing = missing.withColumn("gender", F.col("g")).withColumn("filled", F.col("g").isNotNull()).drop("g")
    return known.unionByName(missing.select(*known.columns))


def impute_gender(results: DataFrame) -> DataFrame:
    """Fill NULL genders with the commonest known gender of the same raw name (M on a tie).

    Returns the results with ``gender`` filled and a ``filled`` flag.  Counts
    per name aggregate partially before the shuffle, and only rows with a
    missing gender are joined to them.
    """
    return fill_gender(results, gender_votes(results))


def last_row_per_id(parsed: DataFrame) -> DataFrame:
    """Of parsed rows sharing an id within a race, the one at the later position."""
    latest = parsed.groupBy("id").agg(F.max_by(F.struct(*RESULT_COLUMNS), "position").alias("r"))
    return latest.select("r.*")


def replace_races(stored: DataFrame, parsed_races: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored rows of races without a non-empty parse, plus the kept parsed rows."""
    parsed_races = broadcast_if_small(parsed_races, MAX_BROADCAST_RACES)
    return stored.join(parsed_races, "distance_id", "left_anti").select(*RESULT_COLUMNS).unionByName(
        kept.select(*RESULT_COLUMNS)
    )


@dataclass
class IngestRun:
    """Outputs of one ingest: the new table (not yet written), the parse and the races chosen."""

    results: DataFrame
    parsed: DataFrame
    chosen: DataFrame
    excluded_ids: DataFrame


def plan_ingest(
    result_pages: DataFrame,
    results: DataFrame,
    distances: DataFrame,
    events: DataFrame,
    rule_lines: DataFrame,
    incremental: bool = False,
    remove_excluded: bool = False,
    impute: bool = True,
    stage: Stage = keep,
) -> IngestRun:
    """Build the new results table of an ingest without writing it."""
    excluded_events = resolve_excluded_events(rule_lines, events)
    stored = purge_excluded_events(results, distances, excluded_events) if remove_excluded else results
    chosen = distances.join(excluded_events.select("event_id"), "event_id", "left_anti").select(
        F.col("id").alias("distance_id")
    )
    if incremental:
        chosen = chosen.join(stored.select("distance_id").distinct(), "distance_id", "left_anti")
    pages = result_pages.join(chosen, "distance_id", "left_semi")
    parsed = stage(X.parse_result_pages(X.current_result_pages(pages, stage), stage), "parsed")
    excluded_ids = rules.rule_values(rule_lines, config.EXCLUDED_RESULTS).select(F.col("value").alias("id"))
    kept = last_row_per_id(parsed.join(broadcast_if_small(excluded_ids), "id", "left_anti"))
    parsed_races = parsed.select("distance_id").distinct()
    new = replace_races(stored, parsed_races, kept)
    if impute:
        # Filling genders reads the merged table three times.
        new = impute_gender(stage(new, "merged")).drop("filled")
    return IngestRun(new.select(*RESULT_COLUMNS), parsed, chosen, excluded_ids)


def ingest_audit(run: IngestRun, before: DataFrame) -> DataFrame:
    """Per race chosen: rows parsed, whether stored rows were replaced, genders filled.

    A gender counts as filled if it is set now and was missing before; rows that are new count too.
    """
    parsed = run.parsed.groupBy("distance_id").agg(F.count(F.lit(1)).alias("parsed"))
    old = before.select("id", F.col("gender").alias("old_gender"))
    filled = (
        run.results.join(run.chosen, "distance_id", "left_semi")
        .join(old, "id", "left")
        .filter(F.col("old_gender").isNull() & F.col("gender").isNotNull())
        .groupBy("distance_id")
        .agg(F.count(F.lit(1)).alias("genders_filled"))
    )
    return (
        run.chosen.join(parsed, "distance_id", "left")
        .join(filled, "distance_id", "left")
        .select(
            "distance_id",
            F.coalesce(F.col("parsed"), F.lit(0)).cast("long").alias("parsed"),
            (F.coalesce(F.col("parsed"), F.lit(0)) > 0).alias("replaced"),
            F.coalesce(F.col("genders_filled"), F.lit(0)).cast("long").alias("genders_filled"),
        )
    )


def write_results(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a results snapshot to a new folder and read it back, cutting the lineage."""
    write_snapshot(df, path)
    return spark.read.schema(RACE_RESULTS).parquet(path)


def resolve_event(events: DataFrame, ref: str) -> DataFrame:
    """The event a caller names: an event number if all digits, else a slug."""
    if ref.isdigit():
        return RP.number_events(events).filter(F.col("number") == int(ref)).select(F.col("id").alias("event_id"))
    return events.filter(F.col("id") == ref).select(F.col("id").alias("event_id"))


def busiest_event(result_pages: DataFrame, distances: DataFrame, events: DataFrame, rule_lines: DataFrame) -> str | None:
    """The number of the event whose races have the most saved pages, excluded events aside; the lowest on a tie."""
    excluded = resolve_excluded_events(rule_lines, events).select("event_id")
    per_race = result_pages.groupBy("distance_id").agg(F.count(F.lit(1)).alias("pages"))
    per_event = (
        distances.select(F.col("id").alias("distance_id"), "event_id").join(per_race, "distance_id")
        .groupBy("event_id").agg(F.sum("pages").alias("pages")).join(excluded, "event_id", "left_anti")
    )
    numbered = RP.number_events(events).select("number", F.col("id").alias("event_id"))
    first = per_event.join(numbered, "event_id").orderBy(F.desc("pages"), "number").first()
    return str(first["number"]) if first else None


def accepted_event(events: DataFrame, rule_lines: DataFrame, ref: str) -> DataFrame:
    """The event a caller names, or no row if it is unknown or excluded."""
    excluded = resolve_excluded_events(rule_lines, events).select("event_id")
    return resolve_event(events, ref).join(excluded, "event_id", "left_anti")


def event_pages(result_pages: DataFrame, distances: DataFrame, target: DataFrame) -> DataFrame:
    """The saved result pages of an event's races."""
    races = distances.join(target, "event_id", "left_semi").select(F.col("id").alias("distance_id"))
    return result_pages.join(races, "distance_id", "left_semi")


def plan_event_ingest(
    result_pages: DataFrame,
    results: DataFrame,
    distances: DataFrame,
    events: DataFrame,
    rule_lines: DataFrame,
    ref: str,
    stage: Stage = keep,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed rows of one event's races, the table with those races replaced (no gender filling), and a preview.

    The preview holds the first and last five parsed rows of each race.  An unknown or excluded event yields no rows and
    the stored table unchanged.
    """
    target = accepted_event(events, rule_lines, ref)
    pages = event_pages(result_pages, distances, target)
    parsed = stage(X.parse_result_pages(X.current_result_pages(pages, stage), stage), "parsed")
    excluded_ids = rules.rule_values(rule_lines, config.EXCLUDED_RESULTS).select(F.col("value").alias("id"))
    kept = last_row_per_id(parsed.join(broadcast_if_small(excluded_ids), "id", "left_anti"))
    new = replace_races(results, parsed.select("distance_id").distinct(), kept)
    return kept.select(*RESULT_COLUMNS), new, X.preview_parsed_results(parsed)


def orphan_result_pages(current: DataFrame, distances: DataFrame) -> DataFrame:
    """Stored pages no catalogued race owns, or that an ingest would never read."""
    known = distances.select(F.col("id").alias("distance_id"), F.lit(True).alias("known"))
    flagged = current.join(known, "distance_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_race")).when(~F.col("usable"), F.lit("unusable"))
    return flagged.select("distance_id", "page", reason.alias("reason")).filter(F.col("reason").isNotNull())


def races_to_ingest(
    distances: DataFrame,
    results: DataFrame,
    events: DataFrame,
    rule_lines: DataFrame,
    result_pages: DataFrame,
    stage: Stage = keep,
) -> DataFrame:
    """Catalogued races with no stored results whose event is not excluded, with page counts."""
    excluded = resolve_excluded_events(rule_lines, events).select("event_id")
    races = (
        distances.select(F.col("id").alias("distance_id"), "event_id")
        .join(results.select("distance_id").distinct(), "distance_id", "left_anti")
        .join(excluded, "event_id", "left_anti")
    )
    pages = result_pages.join(races, "distance_id", "left_semi")
    current = X.current_result_pages(pages, stage).groupBy("distance_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("usable")).alias("usable_pages")
    )
    return races.join(current, "distance_id", "left").select(
        "distance_id", "event_id",
        F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.col("usable_pages"), F.lit(0)).cast("long").alias("usable_pages"),
    )


# Check SQL (DuckDB); see ``finishline.sources.rules``.

_EXCLUDED_EVENTS_CTE = f"""{rules.RULE_KEPT_CTE},
entries AS (SELECT DISTINCT value FROM rule_kept WHERE list_name = 'excluded_events'),
numbered AS (SELECT row_number() OVER (ORDER BY date, id) AS number, id FROM race_events),
excluded_events AS (
  SELECT event_id, bool_or(by_number) AS by_number FROM (
    SELECT n.id AS event_id, true AS by_number FROM entries x JOIN numbered n
      ON regexp_full_match(x.value, '[0-9]+') AND TRY_CAST(x.value AS BIGINT) = n.number
    UNION ALL
    SELECT value, false FROM entries WHERE NOT regexp_full_match(value, '[0-9]+')
  ) GROUP BY event_id
)"""

RESOLVE_EXCLUDED_EVENTS_SQL = f"WITH {_EXCLUDED_EVENTS_CTE} SELECT event_id, by_number FROM excluded_events"

PURGE_EXCLUDED_EVENTS_SQL = f"""WITH {_EXCLUDED_EVENTS_CTE}
SELECT r.* FROM race_results r
WHERE r.distance_id NOT IN (
  SELECT d.id FROM race_distances d WHERE d.event_id IN (SELECT event_id FROM excluded_events)
)"""

IMPUTE_GENDER_SQL = """WITH votes AS (
  SELECT name, count(*) FILTER (WHERE gender = 'M') AS m, count(*) FILTER (WHERE gender = 'N') AS n
  FROM race_results GROUP BY name
)
SELECT r.id,
  coalesce(r.gender, CASE WHEN v.m = 0 AND v.n = 0 THEN NULL WHEN v.m >= v.n THEN 'M' ELSE 'N' END) AS gender,
  r.gender IS NULL AND NOT (v.m = 0 AND v.n = 0) AS filled
FROM race_results r JOIN votes v ON r.name = v.name"""
