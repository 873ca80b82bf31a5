"""Round trips: pages rendered here from known rows, extracted back by the jobs."""

from __future__ import annotations

import datetime as dt
import html

from pyspark.sql import functions as F

from finishline.functions import html as H
from finishline.operators import extract as X
from finishline.sources.tables import EVENT_PAGES, LISTING_PAGES, RESULT_PAGES

HEADERS = ["Koht", "N. koht", "Nr.", "Nimi", "VKL", "Aeg"]
T0 = dt.datetime(2025, 1, 1)


def _cell(text, tag="td"):
    # Split text over nested tags and a line break, as result sites print cells.
    if len(text) > 3:
        mid = len(text) // 2
        return f"<{tag}><span>{html.escape(text[:mid])}</span>\n<b>{html.escape(text[mid:])}</b></{tag}>"
    return f"<{tag}>{html.escape(text)}</{tag}>"


def _joined(text):
    """Cell text as extraction reads it: each text node stripped, joined with no separator."""
    if len(text) > 3:
        mid = len(text) // 2
        return text[:mid].strip() + text[mid:].strip()
    return text.strip()


def _page(header, rows, header_tag="th", table=True):
    head = "<tr>" + "".join(_cell(h, header_tag) for h in header) + "</tr>" if header else ""
    body = "".join("<tr>" + "".join(_cell(c) for c in row) + "</tr>" for row in rows)
    other = "<table id='other'><tr><td>9</td></tr></table>"
    if not table:
        return f"<html><body><p>Tulemusi pole</p>{other}</body></html>"
    return f"<html><body><table id=\"resultsTable\">{head}{body}</table>{other}</body></html>"


def test_result_pages_round_trip(spark):
    # Made-up runners. Race a: reordered headers, twelve pages, a repeated bib and a page
    # fetched twice.  Race b: a td header (read as a DNF row too) and a gap after page 1.
    order = ["Nimi", "Koht", "Aeg", "Nr.", "VKL", "N. koht"]
    a_rows = [
        [f"Jooksja {i} & Co", str(i), f"{40 + i // 60}:{i % 60:02d}", str(100 + i), "M40", str(i)]
        for i in range(1, 37)
    ]
    a_rows[5][3] = a_rows[4][3]
    pages = []
    for p in range(12):
        chunk = a_rows[p * 3:(p + 1) * 3]
        pages.append(("a", p, _page(order if p == 0 else None, chunk), T0))
    pages.append(("a", 0, _page(order, [["Vana", "1", "1:00", "1", "M", "1"]]), T0 - dt.timedelta(days=1)))
    b_rows = [["1", "", "7", "Mari Õun", "N35", "00:41:05.7"], ["", "", "", "Teine", "N", "DNF"], ["2.", "", "9", "X", "", ""]]
    pages.append(("b", 0, _page(HEADERS, b_rows[:2], header_tag="td"), T0))
    pages.append(("b", 1, _page(None, b_rows[2:]), T0))
    pages.append(("b", 3, _page(None, [["3", "", "11", "Y", "", "50:00"]]), T0))
    pages.append(("c", 0, _page(HEADERS, [], table=False), T0))
    df = spark.createDataFrame(pages, RESULT_PAGES)

    current = {(r.distance_id, r.page): r for r in X.current_result_pages(df).collect()}
    assert current[("a", 0)].fetches == 2 and current[("a", 11)].usable
    assert not current[("b", 3)].usable and not current[("c", 0)].has_table

    got = X.parse_result_pages(X.current_result_pages(df)).orderBy("distance_id", "position").collect()
    a = [r for r in got if r.distance_id == "a"]
    assert len(a) == 36
    assert a[0].name == _joined("Jooksja 1 & Co") and a[0].rank_overall == 1 and a[0].time_seconds == 2401
    assert a[0].id == "a_101" and a[0].gender == "M" and a[0].category == "M40"
    assert a[5].id == a[4].id
    b = [r for r in got if r.distance_id == "b"]
    assert [r.name for r in b] == ["Nimi", _joined("Mari Õun"), _joined("Teine"), "X"]
    assert b[0].dnf and b[0].id == "b_Nr."
    assert (b[1].id, b[1].time_seconds, b[1].gender, b[1].rank_overall) == ("b_7", 2465, "N", 1)
    assert b[2].id == "b_row2" and b[2].dnf and b[2].gender == "N"
    assert b[3].rank_overall is None and b[3].time_seconds is None and b[3].dnf


def test_listing_and_event_pages_round_trip(spark):
    # Made-up events on two listing pages, with another sport mixed in.
    def box(slug, sport, name):
        return (f"<div class='listBox'><div class='area'><img alt='{sport}'></div>"
                f"<div class='competition'><a href='/ee/et/{slug}/'> {html.escape(name)} </a></div></div>")

    listing = [
        (0, box("jooks-a", "Jooksmine", "Jooks A & B") + box("ratas-b", "Rattasõit", "Ratas")),
        (1, box("jooks-c", "Jooksmine", "Jooks C")),
        (2, "<div>no events</div>"),
    ]
    boxes = X.extract_listing(spark.createDataFrame(listing, LISTING_PAGES)).orderBy("page", "position").collect()
    assert [(b.page, b.position, b.slug, b.running, b.name) for b in boxes] == [
        (0, 0, "jooks-a", True, "Jooks A & B"), (0, 1, "ratas-b", False, "Ratas"), (1, 0, "jooks-c", True, "Jooks C"),
    ]

    main = ("<meta property='og:description' content='Jooks A, 31.07.2025'>"
            "<div itemprop='subEvent'><span itemprop='name'>Põhijooks, 10 km</span></div>"
            "<div itemprop='subEvent'><span itemprop='name'>Lastejooks, 800 m</span></div>")
    results = ("<meta property='og:description' content='Jooks A, 31.02.2025'>"
               "<a href='/ee/et/jooks-a/tulemused/'>Tulemused</a>"
               "<a href='/ee/et/jooks-a/tulemused/d1/'>Põhijooks</a>"
               "<a href='/ee/et/jooks-a/tulemused/d1/?page=2'>Põhijooks 2</a>"
               "<a href='/ee/et/jooks-a/tulemused/d2/'>Lastejooks</a>")
    c_main = "<meta property='og:description' content='Jooks C, 01.08.2025'>"
    c_results = "<a href='/ee/et/jooks-c/tulemused/'>Tulemused</a><table id='resultsTable'><tr><td>1</td></tr></table>"
    events = spark.createDataFrame(
        [("jooks-a", "main", main), ("jooks-a", "results", results), ("jooks-c", "main", c_main),
         ("jooks-c", "results", c_results)], EVENT_PAGES,
    )
    tokens = X.event_page_tokens(events)
    dates = {r.event_id: r.date for r in X.extract_event_dates(tokens).collect()}
    assert dates == {"jooks-a": None, "jooks-c": dt.date(2025, 8, 1)}
    has = {r.event_id: r.has_results for r in X.events_with_results(tokens).collect()}
    assert has == {"jooks-a": True, "jooks-c": True}
    subs = {(r.event_id, r.label): r.metres for r in X.extract_subevents(tokens).collect()}
    assert subs[("jooks-a", "Põhijooks")] == 10000 and subs[("jooks-a", "Lastejooks, 800 m")] == 800
    races = sorted(tuple(r) for r in X.extract_races(tokens, "https://x.example").collect())
    assert races == [
        ("jooks-a_d1", "jooks-a", "d1", "Põhijooks", 10000, "https://x.example/ee/et/jooks-a/tulemused/d1/"),
        ("jooks-a_d2", "jooks-a", "d2", "Lastejooks", 800, "https://x.example/ee/et/jooks-a/tulemused/d2/"),
        ("jooks-c_default", "jooks-c", "default", "default", None, "https://x.example/ee/et/jooks-c/tulemused/"),
    ]
    assert X.extract_races(tokens).filter(F.col("event_id") == "jooks-a").count() == 2


def test_plain_rows_are_read_like_all_others(monkeypatch):
    """Made-up pages, some of them broken; only the rest of a page goes through the parser tag by tag."""
    row = "<tr><td> 1 </td><td><b>Mari</b></td><td></td></tr>\n"
    table = '<table id="resultsTable"><tr><th>Koht</th></tr>'
    pages = [
        table + row * 50 + "</table>" + row, row + table + row, table + "<tr><td>A &amp; B</td></tr>" + row + "<tr><td>open" + row,
        table + "<!-- " + row + " -->" + row, table + "<script>" + row + "</script>" + row,
        "<span>" + table + row + "<tr><td><b>x</span></td></tr>" + row, table + "<tr><td>a<br>b</td></tr>" + row, "",
    ]
    seen = []
    opened = H.ResultTableParser.opened
    monkeypatch.setattr(H.ResultTableParser, "opened", lambda self, el: (seen.append(el.tag), opened(self, el))[1])
    for page in pages:
        whole = H.ResultTableParser()
        whole.feed(page)
        whole.finish()
        seen.clear()
        found = H.parse_result_table(page)
        assert (found.rows, found.table is None) == (whole.rows, whole.table is None)
        if page == pages[0]:
            assert len(found.rows) == 51 and len(seen) < 10
