"""The n-gram similarity join against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from finishline.llm import ngram_join
from finishline.llm.set_trie import similar_sets


def classes(sets, percent):
    """For each set the smallest index reachable through similar sets."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize("seed", range(6))
def test_links_within_a_group(seed):
    rnd = random.Random(seed)
    templates = [set(rnd.sample(range(1, 600), rnd.randint(3, 120))) for _ in range(4)]
    sets = set()
    for _ in range(250):
        tokens = set(rnd.choice(templates))
        for _ in range(rnd.randint(0, len(tokens) // 6 + 1)):
            tokens.discard(rnd.choice(sorted(tokens)) if rnd.random() < 0.5 and len(tokens) > 1 else 0)
            if rnd.random() < 0.5:
                tokens.add(rnd.randint(1, 700))
        sets.add(frozenset(tokens))
    sets = sorted(sets, key=sorted)
    links = similar_sets([np.array(sorted(s), dtype=np.uint64) for s in sets], 85)
    assert all(100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) for i, j in links)
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert root == classes(sets, 85)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


@pytest.mark.parametrize("family_tokens, filter_bytes", [(1 << 21, 1 << 20), (2000, 1 << 20), (1 << 21, 64)])
def test_equals_brute_force(spark, family_tokens, filter_bytes):
    """Texts with edited copies, a passage that many share, exact copies, one long text, nulls and a repeated row."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(5))
    salad = lambda n: [word() for _ in range(n)]
    passage, texts = salad(60), []
    for size in (30, 80, 80, 200):
        base = salad(size)
        for _ in range(40):
            copy = list(base)
            for _ in range(rnd.randint(0, size // 25)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(salad(20) + passage + salad(9)) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), None, "", " ", None, "One", "one", "one two three", "x " * 300, " ".join(salad(4000))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, token int").repartition(5)
    sets = [shingles(r[1]) for r in rows]
    expected = sorted((r[0], len(s), rows[c][0]) for r, s, c in zip(rows, sets, classes(sets, 85)))
    found = ngram_join.similar_documents(docs, family_tokens=family_tokens, filter_bytes=filter_bytes).collect()
    assert sorted(map(tuple, found)) == expected


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_repeated_ngrams_are_sent(spark):
    """The n-grams of texts that share none with others bring nobody together, so they stay out of the exchange."""
    alone = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate([*alone, alone[0] + " end"])), "doc_id long, text string")
    repeated, compared = ngram_join.repeated_shingles(docs, 4)
    assert 50 < repeated.count() < 150  # of the 197 that two texts share, about a half is counted
    order = spark.sparkContext.broadcast(ngram_join.Order(repeated, compared, 1 << 20))
    sent = {r["doc_id"]: len(r["first"]) for r in ngram_join._first_tokens(docs, order, 4, 85).collect()}
    assert sent[0] >= 30 and sent[50] >= 30
    assert sum(sent.values()) - sent[0] - sent[50] < 100  # 50 texts have about 2,000 first n-grams
