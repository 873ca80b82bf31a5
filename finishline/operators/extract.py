"""Extraction jobs: saved listing, event and result pages to typed rows.

Pages are tokenised once per distinct page inside Spark tasks (Arrow batches,
standard-library HTML parser); every selection rule is a Column expression on
the tokens.  Work is skipped before tokenising wherever possible: duplicate
page copies are dropped and only the latest fetch of a result page is parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions import distances as D
from ..functions import gender as G
from ..functions import html as H
from ..functions import times as TM
from ..functions.text import strip
from ..session import Stage, keep
from .ordering import TASK_ROWS


def _tokenised(df: DataFrame, fn, fields: list[T.StructField]) -> DataFrame:
    """Run an Arrow tokeniser over ``df``; key columns pass through, ``html`` is replaced."""
    keys = [f for f in df.schema.fields if f.name != "html"]
    return df.mapInArrow(fn, T.StructType(keys + fields))


# Listing pages

def listing_boxes(listing_pages: DataFrame) -> DataFrame:
    """One row per ``div.listBox`` with its 0-based position and the raw link."""
    tokens = _tokenised(listing_pages.select("page", "html"), H.listing_batches, H.LISTING_FIELDS)
    return tokens.select("page", F.posexplode("boxes").alias("position", "box")).select(
        "page", F.col("position").cast("int"), "box.sport", "box.href", "box.name"
    )


def extract_listing(listing_pages: DataFrame) -> DataFrame:
    """Listing boxes with sport, running flag, slug and name."""
    slug = F.nullif(F.regexp_extract(F.col("href"), r"/ee/et/([^/]+)/?$", 1), F.lit(""))
    return listing_boxes(listing_pages).select(
        "page", "position", "sport", (F.col("sport") == config.RUNNING_SPORT).alias("running"),
        slug.alias("slug"), "name",
    )


def unseen_listed_events(listing_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Running events on the listing not yet stored, with their first box."""
    boxes = extract_listing(listing_pages).filter(F.col("running") & F.col("slug").isNotNull())
    unseen = boxes.join(events.select(F.col("id").alias("slug")), "slug", "left_anti")
    first = unseen.groupBy("slug").agg(F.min(F.struct("page", "position")).alias("f"))
    return first.select("slug", F.col("f.page").alias("first_page"), F.col("f.position").alias("first_position"))


# Event pages

def event_page_tokens(event_pages: DataFrame) -> DataFrame:
    """Tokens of each distinct (event_id, kind) page; equal copies are parsed once."""
    pages = event_pages.dropDuplicates(["event_id", "kind"]).select("event_id", "kind", "html")
    return _tokenised(pages, H.event_page_batches, H.EVENT_FIELDS)


def _date_text(og: Column) -> Column:
    return F.nullif(F.regexp_extract(og, r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", 1), F.lit(""))


def extract_event_dates(tokens: DataFrame) -> DataFrame:
    """Event day from the results page's ``og:description``, else from the main page's.

    The first page that holds date-like text decides, so an impossible date on
    the results page gives NULL without looking at the main page.
    """
    per_kind = tokens.select(
        "event_id",
        F.when(F.col("kind") == "results", F.lit(0)).when(F.col("kind") == "main", F.lit(1)).alias("k"),
        _date_text(F.col("og_description")).alias("text"),
    ).filter(F.col("k").isNotNull())
    picked = per_kind.groupBy("event_id").agg(
        F.min(F.when(F.col("text").isNotNull(), F.struct("k", "text"))).alias("p")
    )
    events = tokens.select("event_id").distinct()
    return events.join(picked, "event_id", "left").select(
        "event_id", F.try_to_date(F.col("p.text"), "dd.MM.yyyy").alias("date")
    )


def events_with_results(tokens: DataFrame) -> DataFrame:
    """Events whose results page has a ``Tulemused`` link into its own results."""
    needle = F.concat(F.col("event_id"), F.lit("/tulemused"))
    results = tokens.filter(F.col("kind") == "results").select(
        "event_id",
        F.exists("links", lambda a: (strip(a["text"]) == "Tulemused") & F.contains(a["href"], needle)).alias("has"),
    )
    events = tokens.select("event_id").distinct()
    return events.join(results, "event_id", "left").select(
        "event_id", F.coalesce(F.col("has"), F.lit(False)).alias("has_results")
    )


_SHORT_LABEL = r"(?U),\s*[\d.,]+\s*(km|min|m)\s*$"


def extract_subevents(tokens: DataFrame) -> DataFrame:
    """Label-to-metres lookup per event, under each sub-event's full and short name.

    For a label given more than once, the later sub-event wins, even with NULL metres.
    """
    subs = tokens.filter(F.col("kind") == "main").select(
        "event_id", F.posexplode("subevents").alias("i", "full")
    )
    subs = subs.select(
        "event_id", "i", "full",
        strip(F.regexp_replace(F.col("full"), _SHORT_LABEL, "")).alias("short"),
        D.label_metres(F.col("full")).alias("metres"),
    )
    keys = subs.select("event_id", F.col("full").alias("label"), (F.col("i") * 2).alias("o"), "metres").unionByName(
        subs.filter(F.col("short") != F.col("full")).select(
            "event_id", F.col("short").alias("label"), (F.col("i") * 2 + 1).alias("o"), "metres"
        )
    )
    last = keys.groupBy("event_id", "label").agg(F.max(F.struct("o", "metres")).alias("m"))
    return last.select("event_id", "label", F.col("m.metres").cast("int").alias("metres"))


def extract_races(tokens: DataFrame, base_url: str = config.DEFAULT_BASE_URL) -> DataFrame:
    """Races of each event from its results page's tabs; a tab-less event with a table gets one default race."""
    subevents = extract_subevents(tokens)
    results = tokens.filter(F.col("kind") == "results")
    links = results.select("event_id", "has_table", F.posexplode("links").alias("o", "a"))
    at = F.expr("position(concat('/ee/et/', event_id, '/tulemused/') IN a.href)")
    tail = F.expr("substring(a.href, position(concat('/ee/et/', event_id, '/tulemused/') IN a.href)"
                  " + length(concat('/ee/et/', event_id, '/tulemused/')))")
    tabs = links.filter(at > 0).select(
        "event_id", "o",
        F.regexp_extract(tail, r"^([^/?]*)", 1).alias("code"),
        F.col("a.text").alias("label"),
    ).filter(~strip(F.col("label")).isin(*config.NON_TAB_LINK_TEXTS))
    first = tabs.groupBy("event_id", "code").agg(F.min(F.struct("o", "label")).alias("f"))
    # A tab without a code and one with the code ``default`` name the same race; the later tab describes it.
    race = F.when(F.col("code") == "", "default").otherwise(F.col("code"))
    first = first.groupBy("event_id", race.alias("race")).agg(F.max(F.struct("f.o", "code", "f.label")).alias("f")).select(
        "event_id", "f.code", "f.label"
    )
    looked = first.join(subevents, ["event_id", "label"], "left")
    metres = F.coalesce(F.nullif(F.col("metres"), F.lit(0)), D.label_metres(F.col("label")))
    root = F.concat(F.lit(base_url), F.lit("/ee/et/"), F.col("event_id"), F.lit("/tulemused/"))
    tab_races = looked.select(
        F.concat(F.col("event_id"), F.lit("_"), F.when(F.col("code") == "", F.lit("default")).otherwise(F.col("code"))).alias("id"),
        "event_id",
        F.when(F.col("code") == "", F.lit("default")).otherwise(F.col("code")).alias("code"),
        "label",
        metres.cast("int").alias("distance_m"),
        F.when(F.col("code") == "", root).otherwise(F.concat(root, F.col("code"), F.lit("/"))).alias("url"),
    )

    first_sub = (
        tokens.filter(F.col("kind") == "main")
        .select("event_id", F.get(F.col("subevents"), 0).alias("label"))
        .filter(F.col("label").isNotNull())
        .join(subevents, ["event_id", "label"], "left")
    )
    tabless = (
        results.filter(F.col("has_table"))
        .select("event_id")
        .join(first.select("event_id").distinct(), "event_id", "left_anti")
        .join(first_sub, "event_id", "left")
    )
    default_races = tabless.select(
        F.concat(F.col("event_id"), F.lit("_default")).alias("id"),
        "event_id",
        F.lit("default").alias("code"),
        F.coalesce(F.col("label"), F.lit("default")).alias("label"),
        F.col("metres").cast("int").alias("distance_m"),
        root.alias("url"),
    )
    return tab_races.unionByName(default_races)


def _scanned_boxes(
    listing_pages: DataFrame, tokens: DataFrame, events: DataFrame, since: dt.date, incremental: bool
) -> DataFrame:
    """Running boxes in listing order up to the one that ends the scan, with ``accept``, ``stop`` and ``known`` flags.

    Stop rules, in listing order: a page without boxes (a missing page counts),
    the third page in a row without a running box, page 500, a known slug when
    ``incremental`` and an event dated before ``since``.  The listing is bounded by the 500-page rule, so its windows run
    over at most a few thousand boxes.
    """
    boxes = extract_listing(listing_pages).filter(F.col("page") <= config.LISTING_MAX_PAGE)
    pages = boxes.groupBy("page").agg(F.max(F.col("running").cast("int")).alias("has_running"))
    ordered = Window.orderBy("page")
    everything = Window.partitionBy()
    pages = pages.withColumn("expected", F.row_number().over(ordered) - 1)
    # Consecutive pages without a running box; the scan ends after the third.
    dry = F.when(F.col("has_running") == 0, F.lit(1)).otherwise(F.lit(0))
    pages = pages.withColumn(
        "run_id", F.sum(1 - dry).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("dry_run", F.sum(dry).over(Window.partitionBy("run_id").orderBy("page")))
    # A gap in page numbers is a page without boxes: the scan stops before it.
    gap_cut = F.min(F.when(F.col("page") != F.col("expected"), F.col("expected") - 1)).over(everything)
    dry_cut = F.min(
        F.when((dry == 1) & (F.col("dry_run") >= config.LISTING_MAX_EMPTY_RUNS), F.col("page"))
    ).over(everything)
    pages = pages.withColumn("cut", F.least(gap_cut, dry_cut))
    scanned_pages = pages.filter(F.col("cut").isNull() | (F.col("page") <= F.col("cut"))).select("page")
    dates = extract_event_dates(tokens)
    has = events_with_results(tokens)
    known = events.select(F.col("id").alias("slug"), F.lit(True).alias("stored"))
    cand = (
        boxes.filter(F.col("running") & F.col("slug").isNotNull())
        .join(known, "slug", "left")
        .join(has.withColumnRenamed("event_id", "slug"), "slug", "left")
        .join(dates.withColumnRenamed("event_id", "slug"), "slug", "left")
    )
    stored = F.coalesce(F.col("stored"), F.lit(False))
    results_ok = F.coalesce(F.col("has_results"), F.lit(False))
    eligible = ~stored & results_ok & F.col("date").isNotNull() & (F.col("date") >= F.lit(since))
    first_seen = F.row_number().over(Window.partitionBy("slug").orderBy("page", "position")) == 1
    cand = cand.withColumn("eligible", eligible).withColumn("dup", F.col("eligible") & ~first_seen)
    known_now = stored | F.col("dup")
    too_old = ~known_now & results_ok & F.col("date").isNotNull() & (F.col("date") < F.lit(since))
    stop = (known_now & F.lit(incremental)) | too_old
    cand = cand.withColumn("stop", stop).withColumn("known", known_now).withColumn("accept", F.col("eligible") & ~F.col("dup"))
    bounded = cand.join(scanned_pages, "page", "inner")
    w = Window.orderBy("page", "position")
    return bounded.withColumn(
        "stopped_before", F.max(F.col("stop").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).filter(F.coalesce(F.col("stopped_before"), F.lit(0)) == 0)


def _accepted_boxes(scanned: DataFrame, limit: int) -> DataFrame:
    accepted = scanned.filter(F.col("accept") & ~F.col("stop")).withColumn(
        "order", F.row_number().over(Window.orderBy("page", "position"))
    )
    return accepted.filter(F.col("order") <= limit) if limit > 0 else accepted


def discover_events(
    listing_pages: DataFrame,
    tokens: DataFrame,
    events: DataFrame,
    since: dt.date,
    limit: int = 0,
    incremental: bool = False,
) -> DataFrame:
    """New, dated running events with results, in listing order, until a stop rule or ``limit`` ends the scan."""
    scanned = _scanned_boxes(listing_pages, tokens, events, since, incremental)
    return _accepted_boxes(scanned, limit).select(F.col("order").cast("int"), F.col("slug").alias("event_id"), "name", "date")


def build_catalog_audit(
    listing_pages: DataFrame,
    tokens: DataFrame,
    events: DataFrame,
    since: dt.date,
    limit: int = 0,
    incremental: bool = False,
    stage: Stage = keep,
) -> DataFrame:
    """Per listing page: whether the scan reached it, its boxes and accepted events, and the rule that ended the scan there.

    A missing page that ended the scan has a row too.  Rules met at a box come before those on whole pages.
    """
    scanned = stage(_scanned_boxes(listing_pages, tokens, events, since, incremental).select(
        "page", "position", "accept", "stop", "known"
    ), "scanned")
    accepted = _accepted_boxes(scanned, limit)
    pages = stage(listing_pages.select("page").distinct().join(
        extract_listing(listing_pages).groupBy("page").agg(
            F.count(F.lit(1)).alias("boxes"), F.count_if("running").alias("running")
        ), "page", "left"
    ).na.fill(0), "pages")

    # The first page without boxes, missing ones included, follows a filled page or is page 0.
    filled = pages.filter(F.col("boxes") > 0)
    after = filled.select((F.col("page") + 1).alias("page")).unionByName(
        pages.sparkSession.range(1).select(F.col("id").alias("page"))
    )
    no_boxes = after.join(filled, "page", "left_anti").select("page", F.lit("no_boxes").alias("rule"))
    three = Window.orderBy("page").rowsBetween(1 - config.LISTING_MAX_EMPTY_RUNS, 0)
    dry = filled.withColumn("most", F.max("running").over(three)).withColumn("n", F.count("page").over(three)).filter(
        (F.col("most") == 0) & (F.col("n") == config.LISTING_MAX_EMPTY_RUNS)
    )
    ends = [
        scanned.filter("stop").select("page", F.when(F.col("known"), "known").otherwise("too_old").alias("rule")),
        accepted.filter((F.col("order") == limit) & F.lit(limit > 0)).select("page", F.lit("limit").alias("rule")),
        no_boxes,
        dry.select("page", F.lit("no_running").alias("rule")),
        pages.sparkSession.range(1).select(
            F.lit(config.LISTING_MAX_PAGE).cast("long").alias("page"), F.lit("page_limit").alias("rule")
        ),
    ]
    # A scan that reaches its limit never comes to a later box.
    order = [1, 0, 2, 3, 4]
    rules = [e.withColumn("place", F.lit(i)) for e, i in zip(ends, order)]
    every = rules[0]
    for more in rules[1:]:
        every = every.unionByName(more)
    end = every.agg(F.min(F.struct("page", "place", "rule")).alias("end")).select("end.page", "end.rule")
    known_pages = pages.join(F.broadcast(end.select("page")), "page", "full").na.fill(0, ["boxes", "running"])
    return (
        known_pages.join(accepted.groupBy("page").agg(F.count(F.lit(1)).alias("accepted")), "page", "left")
        .join(F.broadcast(end.select(F.col("page").alias("last"), "rule")))
        .select(
            "page", (F.col("page") <= F.col("last")).alias("scanned"), "boxes", "running",
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.when(F.col("page") == F.col("last"), F.col("rule")).alias("stop_rule"),
        )
    )


# Result pages

def current_result_pages(result_pages: DataFrame, stage: Stage = keep, earliest: bool = False) -> DataFrame:
    """Latest fetch of each (race, page), tokenised, with fetch count and usable flags.

    Usable pages of a race are 0, 1, 2, ... up to the first page that is missing
    or has no results table with a data row.  That first page is the smallest
    number in {0} and {good page + 1} that is not itself a good page, found by
    an anti-join on (race, page) rather than a window over the race, so a race
    with any number of pages spreads over many tasks.  The tokens are read three
    times, so ``stage`` may write them once instead of tokenising three times.
    ``earliest`` takes each page's first fetch instead.
    """
    spark = result_pages.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # An explicit partition count keeps tokenising, the costly Python step, spread
    # over at least every core; the grouping reuses this partitioning.
    latest = result_pages.repartition(tasks, "distance_id", "page").groupBy("distance_id", "page").agg(
        (F.min if earliest else F.max)("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("fetches"),
        (F.min_by if earliest else F.max_by)("html", "fetched_at").alias("html"),
    )
    tokens = _tokenised(latest, H.result_page_batches, H.RESULT_FIELDS)
    tokens = stage(tokens.withColumn("has_table", F.col("has_table") & (F.size("rows") > 0)), "tokens")
    good = tokens.filter(F.col("has_table")).select("distance_id", "page")
    candidates = good.select("distance_id", (F.col("page") + 1).alias("page")).unionByName(
        tokens.select("distance_id", F.lit(0).alias("page")).distinct()
    )
    first_bad = (
        candidates.join(good, ["distance_id", "page"], "left_anti")
        .groupBy("distance_id")
        .agg(F.min("page").alias("__first_bad"))
    )
    return tokens.join(first_bad, "distance_id", "left").withColumn(
        "usable", F.col("has_table") & (F.col("page") >= 0) & (F.col("page") < F.col("__first_bad"))
    ).drop("__first_bad")


def _last_index(header: Column, name: str) -> Column:
    """0-based index of the last header cell equal to ``name``, or NULL."""
    pos = F.array_position(F.reverse(header), F.lit(name))
    return F.when(pos > 0, F.size(header) - pos)


def parse_result_pages(pages: DataFrame, stage: Stage = keep) -> DataFrame:
    """Typed result rows from the usable pages of each race, after voiding a spurious tail.

    The rule reads the typed rows three times; ``stage`` may write them once.
    """
    return void_spurious_tail(stage(parse_result_rows(pages), "typed")).drop("voided")


def parse_result_rows(pages: DataFrame) -> DataFrame:
    """Typed result rows from the usable pages of each race, before the spurious-tail rule.

    ``pages`` is ``current_result_pages`` output.  Columns come from page 0's
    first row (``th`` cells, else ``td`` cells); data rows are every row with a
    ``td``.  Rows without bib and name are dropped; ``position`` is the 0-based
    index among kept rows of the race.
    """
    usable = pages.filter(F.col("usable"))
    header = usable.filter(F.col("page") == 0).select(
        "distance_id",
        F.when(F.size("header_th") > 0, F.col("header_th")).otherwise(F.col("header_td")).alias("h"),
    )
    idx = header.select(
        "distance_id", *[_last_index(F.col("h"), name).alias(f"i_{field}") for name, field in config.HEADER_FIELDS.items()]
    )

    def cell(cells: Column, field: str) -> Column:
        i = F.col(f"i_{field}")
        return F.when(i.isNull(), F.lit("")).otherwise(F.coalesce(F.get(cells, i), F.lit(""))).alias(field)

    fields = ["rank_overall", "rank_category", "bib", "name", "category", "time_raw"]
    rows = F.transform("rows", lambda cells: F.struct(*[cell(cells, f) for f in fields]))
    kept = usable.select("distance_id", "page", "rows").join(idx, "distance_id", "inner").select(
        "distance_id", "page", F.filter(rows, lambda r: (r["bib"] != "") | (r["name"] != "")).alias("kept")
    )
    # Rows are numbered within their page; only the pages' row counts meet the other pages of the race.
    earlier = Window.partitionBy("distance_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    before = kept.select("distance_id", "page", F.size("kept").alias("n")).select(
        "distance_id", "page", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    numbered = kept.join(before, ["distance_id", "page"], "inner").select(
        "distance_id", "before", F.posexplode("kept").alias("row", "r")
    ).select("distance_id", (F.col("before") + F.col("row")).cast("int").alias("position"), "r.*")

    def rank(c: str) -> Column:
        return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int"))

    typed = numbered.select(
        F.when(F.col("bib") != "", F.concat(F.col("distance_id"), F.lit("_"), F.col("bib")))
        .otherwise(F.concat(F.col("distance_id"), F.lit("_row"), F.col("position").cast("string"))).alias("id"),
        "distance_id", "position",
        rank("rank_overall").alias("rank_overall"),
        rank("rank_category").alias("rank_category"),
        "bib", "name", "category",
        G.category_gender(F.col("category")).alias("gender"),
        TM.time_seconds(F.col("time_raw")).alias("time_seconds"),
        "time_raw",
    )
    return typed


TAIL_BLOCK_ROWS = 4096


def void_spurious_tail(rows: DataFrame, block_rows: int = TAIL_BLOCK_ROWS) -> DataFrame:
    """From the first rank jump or time collapse in a race, turn ranked rows into DNF rows.

    Among ranked rows in ``position`` order: with ``p`` the previous rank and
    ``m`` the largest earlier time, a row triggers when ``p > 0`` and
    ``rank > p + 10``, or ``m > 0`` and ``time < 0.5 * m``.  That row and every
    later ranked row lose rank and time and become DNF.  Also derives ``dnf``
    (no time and no rank) and a ``voided`` flag.

    Before the first trigger every ranked row updates ``p`` and ``m``, and both
    are prefix values of associative functions (last, max).  So a race is cut
    into blocks of ``block_rows`` positions: each block reports its last rank
    and largest time, a running pass over those few rows per race gives every
    block its incoming ``p`` and ``m``, and rows only meet the other rows of
    their own block.  The first trigger per race is a plain minimum.
    """
    ranked = F.col("rank_overall").isNotNull()
    tasks = -(-rows.count() // TASK_ROWS) or 1
    blocked = rows.withColumn("__block", F.floor(F.col("position") / block_rows).cast("long")).repartition(
        tasks, "distance_id", "__block"
    )
    summary = blocked.filter(ranked).groupBy("distance_id", "__block").agg(
        F.max_by("rank_overall", "position").alias("__last_rank"),
        F.max("time_seconds").alias("__max_time"),
    )
    earlier = Window.partitionBy("distance_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    incoming = summary.select(
        "distance_id", "__block",
        F.last("__last_rank", ignorenulls=True).over(earlier).alias("__p_in"),
        F.max("__max_time").over(earlier).alias("__m_in"),
    )
    inner = Window.partitionBy("distance_id", "__block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.join(incoming, ["distance_id", "__block"], "left")
    p = F.coalesce(F.last(F.when(ranked, F.col("rank_overall")), ignorenulls=True).over(inner), F.col("__p_in"))
    m = F.greatest(F.max(F.when(ranked, F.col("time_seconds"))).over(inner), F.col("__m_in"))
    trig = ranked & (
        F.coalesce((p > 0) & (F.col("rank_overall") > p + config.TAIL_RANK_JUMP), F.lit(False))
        | F.coalesce((m > 0) & (F.col("time_seconds") < m * config.TAIL_TIME_SHARE), F.lit(False))
    )
    flagged = local.withColumn("__trig", trig)
    first = flagged.filter(F.col("__trig")).groupBy("distance_id").agg(F.min("position").alias("__first"))
    marked = flagged.join(first, "distance_id", "left").withColumn(
        "voided", ranked & F.coalesce(F.col("position") >= F.col("__first"), F.lit(False))
    )
    v = F.col("voided")
    out = marked.select(
        *[c for c in rows.columns if c not in ("rank_overall", "rank_category", "time_seconds", "time_raw")],
        F.when(v, F.lit(None)).otherwise(F.col("rank_overall")).cast("int").alias("rank_overall"),
        F.when(v, F.lit(None)).otherwise(F.col("rank_category")).cast("int").alias("rank_category"),
        F.when(v, F.lit(None)).otherwise(F.col("time_seconds")).cast("int").alias("time_seconds"),
        F.when(v, F.lit("")).otherwise(F.col("time_raw")).alias("time_raw"),
        "voided",
    )
    dnf = v | (F.col("time_seconds").isNull() & F.col("rank_overall").isNull())
    cols = ["id", "distance_id", "position", "rank_overall", "rank_category", "bib", "name", "category",
            "gender", "time_seconds", "time_raw"]
    present = [c for c in cols if c in out.columns] + [c for c in out.columns if c not in cols and c != "voided"]
    return out.select(*present, dnf.alias("dnf"), "voided")


def preview_parsed_results(parsed: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` parsed rows of each race."""
    sizes = parsed.groupBy("distance_id").agg(F.max("position").alias("last"))
    return (
        parsed.join(sizes, "distance_id")
        .filter((F.col("position") < n) | (F.col("position") > F.col("last") - n))
        .select("distance_id", "position", "id", "rank_overall", "name", "time_raw", "dnf")
    )
