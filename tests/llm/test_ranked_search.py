"""Ranked search against brute force, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from finishline.llm import ranked_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def expected(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, i + 1, s[2], -s[0]) for i, s in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of words with very uneven frequencies, with copies, odd texts, a null id and a repeated row."""
    rnd = random.Random(4)
    word = lambda: "wörd" + str(int(rnd.paretovariate(0.6)) % 400)
    text = lambda n: " ".join(word() for _ in range(n)).replace("wörd1 ", "Wörd1, ")
    docs = [(i, text(rnd.randint(1, 60))) for i in range(900)] + [(2000 + i, "wörd7 same-text") for i in range(70)]
    docs += [(3000, None), (3001, ""), (3002, "?! \x00"), (3003, text(20000)), (None, docs[5][1]), docs[7], docs[7]]
    items = [(i, text(rnd.randint(1, 30))) for i in range(12)]
    items += [(50, None), (51, "..."), (52, "unseen"), (53, "SAME same TEXT"), (None, "wörd3 wörd9"), items[0]]
    return docs, items


@pytest.mark.parametrize("lot, block, span", [(1 << 22, 1 << 21, 2048), (300, 3000, 64)])
def test_equals_brute_force(spark, corpus, monkeypatch, lot, block, span):
    docs, items = corpus
    for name, value in (("LOT_CHARS", lot), ("BLOCK_POSTINGS", block), ("SPAN_DOCS", span)):
        monkeypatch.setattr(ranked_search, name, value)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, score int")
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, items, 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame(
        [(1, "a")], "item_id long, text string"
    )
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search(docs, items).collect()] == expected([(1, "a")], [(1, "a")], 50)
