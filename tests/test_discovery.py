"""The discovery scan and its audit against a plain walk over made-up listings, one for each stop rule."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from finishline.operators import extract as X
from finishline.sources.tables import EVENT_PAGES, LISTING_PAGES, RACE_EVENTS

SINCE = dt.date(2024, 6, 1)


def _box(slug, running):
    sport = "Jooksmine" if running else "Rattasõit"
    return (f"<div class='listBox'><div class='area'><img alt='{sport}'></div>"
            f"<div class='competition'><a href='/ee/et/{slug}/'>{slug}</a></div></div>")


def walk(pages, dates, stored, limit, incremental):
    """Accepted events, and per page (page, scanned, boxes, running, accepted, rule)."""
    seen, accepted, dry, audit, rule, page = set(stored), [], 0, {}, None, 0
    while rule is None:
        boxes = pages.get(page, [])
        before = len(accepted)
        if not boxes:
            rule = "no_boxes"
        for slug, running in boxes:
            if not running:
                continue
            if slug in seen:
                if incremental:
                    rule = "known"
                    break
            elif dates.get(slug):
                if dates[slug] < SINCE:
                    rule = "too_old"
                    break
                accepted.append(slug)
                seen.add(slug)
                if len(accepted) == limit:
                    rule = "limit"
                    break
        dry = 0 if any(r for _, r in boxes) else dry + 1
        if rule is None and dry == 3:
            rule = "no_running"
        audit[page] = (page, True, len(boxes), sum(r for _, r in boxes), len(accepted) - before, rule)
        page += 1
    for other, boxes in pages.items():
        audit.setdefault(other, (other, False, len(boxes), sum(r for _, r in boxes), 0, None))
    return accepted, sorted(audit.values())


NEW = [(f"new-{i}", True) for i in range(12)]
CYCLING = [("ride", False)] * 2
CASES = {
    "end of the listing": ({0: NEW[:3] + CYCLING, 1: [*NEW[2:5], ("undated", True)]}, 0, False),
    "gap in the pages": ({0: NEW[:2], 2: NEW[2:4]}, 0, False),
    "page without boxes": ({0: NEW[:2], 1: [], 2: NEW[2:4]}, 0, False),
    "no first page": ({1: NEW[:2]}, 0, False),
    "three pages of other sports": ({0: NEW[:1], 1: CYCLING, 2: CYCLING, 3: NEW[1:2], 4: CYCLING, 5: CYCLING, 6: CYCLING, 7: NEW[2:]}, 0, False),
    "event too old": ({0: NEW[:2], 1: [NEW[2], ("old", True), NEW[3]], 2: NEW[4:]}, 0, False),
    "stored event skipped": ({0: [NEW[0], ("stored", True), NEW[1]]}, 0, False),
    "stored event ends an update": ({0: [NEW[0], ("stored", True), NEW[1]], 1: NEW[2:]}, 0, True),
    "repeated event ends an update": ({0: NEW[:2], 1: [NEW[1], NEW[3]]}, 0, True),
    "limit": ({0: NEW[:3], 1: [*NEW[3:6], ("old", True)]}, 5, False),
    "limit on a page with an old event": ({0: [*NEW[:2], ("old", True)]}, 2, False),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stop_rules(spark, case):
    pages, limit, incremental = CASES[case]
    dates = {slug: dt.date(2025, 1, 1) for slug, _ in NEW} | {"old": dt.date(2020, 1, 1), "stored": dt.date(2025, 1, 1)}
    listing = [(p, "<p></p>" + "".join(_box(*b) for b in boxes)) for p, boxes in pages.items()]
    random.Random(1).shuffle(listing)
    listing = spark.createDataFrame(listing, LISTING_PAGES)
    details = [
        (slug, "results", f"<meta property='og:description' content='{slug}, {day:%d.%m.%Y}'><a href='/ee/et/{slug}/tulemused/'>Tulemused</a>"
                          "<table id='resultsTable'><tr><td>1</td></tr></table>")
        for slug, day in dates.items()
    ]
    tokens = X.event_page_tokens(spark.createDataFrame(details, EVENT_PAGES))
    stored = spark.createDataFrame([("stored", "Stored", dt.date(2025, 1, 1), None, None)], RACE_EVENTS)
    accepted, audit = walk(pages, dates, {"stored"}, limit, incremental)
    found = X.discover_events(listing, tokens, stored, SINCE, limit, incremental).orderBy("order").collect()
    assert [r["event_id"] for r in found] == accepted
    report = X.build_catalog_audit(listing, tokens, stored, SINCE, limit, incremental).collect()
    assert sorted(map(tuple, report)) == audit
