"""The corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tempfile
import time
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from finishline.llm import (
    exact_dedup, mixing, ngram_model, packing, quality, repeated_passages, simhash, toxicity, url_filter, vector_search,
)
from finishline.llm.common import components

# Extra columns carry names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, input string, row int, score string, name string"


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad with copies, near copies, a shared passage, one long text, nulls and a repeated row."""
    rnd = random.Random(5)
    salad = lambda n: " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 6))) for _ in range(n))
    passage = salad(40)
    some = [salad(rnd.randint(5, 120)) for _ in range(30)]
    some += [some[0], some[0].replace(" ", "\n\t"), some[1] + " tail", f"{salad(9)} {passage} {salad(4)}", passage + salad(3)]
    some += ["", None, None, "ab " * 90, salad(3000), "Word", "word"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "x", i, "y", "z") for i, t in enumerate(some)]
    return [*rows, (None, some[2], None, None, None, None, None, None), rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long"), "test").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_exact_copies(docs, texts, empty):
    same = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    sizes = Counter(same(r[1]) for r in texts)
    for block in (16, 4096):
        rows = exact_dedup.mark_copies(docs, block).collect()
        assert len(rows) == len(texts)
        for r in rows:
            group = [t[0] for t in texts if same(t[1]) == same(r["input"]["text"])]
            assert r["group_size"] == sizes[same(r["input"]["text"])]
            assert r["keep_id"] == min((i for i in group if i is not None), default=None)
        assert sum(r["kept"] for r in rows) == len(sizes)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.mark_copies(empty).count() == 0


def test_near_copies(docs, texts, empty):
    def fingerprint(text):
        w = words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.mark_near_copies(docs).collect()
    assert len(rows) == len(texts)
    prints = [(r["input"]["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in rows]
    assert all(f == fingerprint(r["input"]["text"]) for r, (_, f, _) in zip(rows, prints))
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a[1] ^ b[1]).bit_count() <= 3)
    for i, (_, _, component) in enumerate(prints):
        assert component == min(p[0] for j, p in enumerate(prints) if root[j] == root[i] and p[0] is not None)
    assert simhash.drop_near_copies(docs).count() == len(set(root))
    assert simhash.mark_near_copies(empty).count() == 0


def test_different_texts_survive_null_and_repeated_ids(spark):
    """Made-up texts: six different ones, each with a copy, under null ids or one shared id."""
    rnd = random.Random(8)
    some = [" ".join("".join(rnd.choice("abcde") for _ in range(5)) for _ in range(50)) for _ in range(6)]
    rows = [(None if i < 3 else 7, t) for i, t in enumerate(some) for _ in range(2)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(some)


@pytest.mark.parametrize("radius", [2, 3])
def test_links_connect_all_close_fingerprints(spark, radius):
    rnd = random.Random(radius)
    base = [rnd.getrandbits(64) for _ in range(20)]
    near = {b ^ sum(1 << i for i in rnd.sample(range(64), rnd.randint(0, 4))) for b in base for _ in range(8)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in near]
    pairs = simhash.links(spark.createDataFrame(signed, "fingerprint long"), radius).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= radius for a, b in pairs)
    reach = lambda edges: {frozenset(c) for c in _classes([s[0] for s in signed], edges)}
    every = [(a[0], b[0]) for a in signed for b in signed if ((a[0] ^ b[0]) % 2**64).bit_count() <= radius]
    assert reach(pairs) == reach(every)


def _classes(nodes, edges):
    own = {n: {n} for n in nodes}
    for a, b in edges:
        if own[a] is not own[b]:
            own[a] |= own[b]
            for n in own[b]:
                own[n] = own[a]
    return own.values()


def test_base_score_counts_every_token(docs, texts, empty):
    marked = docs.withColumn("held_out", F.col("doc_id") % 4 == 0)
    held = lambda i: i is not None and i % 4 == 0
    counts = Counter(w for t in texts if not held(t[0]) for w in [*words(t[1]), None])
    n, v = sum(counts.values()), len(counts)
    for head in (1, 1 << 18):
        rows = ngram_model.score_texts(marked, head_words=head).collect()
        assert len(rows) == len(texts) and {r["train_tokens"] for r in rows} == {n}
        got = sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows)
        tokens = [[*words(t[1]), None] for t in texts]
        base = lambda ts: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ts)
        assert got == sorted((len(ts), sum(counts[w] > 0 for w in ts), round(base(ts), 6)) for ts in tokens)
    assert ngram_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def pair_model(trained):
    """The scoring model spelt out with plain dictionaries: the log10 probability of a list of words."""
    tokens = [[*t, "<end>"] for t in trained]
    count = Counter(w for t in tokens for w in t) + Counter({"<start>": len(tokens)})
    exact = Counter(pair for t in tokens for pair in zip(["<start>", *t], t))
    known = {p: 2 * 1.5 ** math.floor(math.log(c / 2) / math.log(1.5) + 1e-9) for p, c in exact.items() if c > 1}
    seen = Counter()
    for (first, _), c in known.items():
        seen[first] += c
    total = sum(map(len, tokens)) + 0.5 * len(count)  # the start stands for the unknown word here

    def probability(first, word):
        if not count[first]:
            return (count[word] + 0.5) / total
        rest = 1 - 0.75 * seen[first] / count[first]
        return rest * (count[word] + 0.5) / total + 0.75 * known.get((first, word), 0) / count[first]

    return lambda text: sum(math.log10(probability(a, b)) for a, b in zip(["<start>", *text], [*text, "<end>"]))


def test_scores_follow_the_pair_model(spark):
    """Made-up texts of few words, so that most pairs recur; the smaller tables hold few words and pairs."""
    rnd = random.Random(9)
    rows = [(i, " ".join(f"w{int(rnd.random() ** 2 * 60)}" for _ in range(20)), i % 5 == 0) for i in range(500)]
    rows += [(500, "w1 w1 never-seen w2", True), (501, None, False), (502, "w3", None), (502, "w3", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model = pair_model([(text or "").split() for _, text, held in rows if not held])
    expected = sorted((i, round(model((text or "").split()), 6)) for i, text, _ in rows)
    for head, size in ((1, 256), (8, 256), (1 << 18, 256), (1 << 18, 1 << 20)):
        scored = ngram_model.score_texts(table, head, size).collect()
        off = [abs(a[1] - b[1]) for a, b in zip(expected, sorted((r["doc_id"], r["score"]) for r in scored))]
        # A filter reads about one pair in 200 a level too high, which adds at most 0.18.
        assert len(scored) == len(rows) and np.median(off) < 1e-5 and np.mean(off) < 20 / 200 * 0.4


def test_probabilities_add_up_to_one(spark):
    """All texts of up to five words, known or not, after made-up training texts of mostly one word."""
    learnt = [(w, False) for w in "abcd" for _ in range(50)] + [("a b", False)] * 3
    every = [(" ".join(t), True) for n in range(6) for t in itertools.product("abcdx", repeat=n)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(learnt + every)], "doc_id long, text string, held_out boolean")
    for head in (2, 1 << 18):
        scores = [r["score"] for r in ngram_model.score_texts(table, head).where("held_out").collect()]
        assert abs(sum(10**s for s in scores) - 1) < 0.01


def test_pairs_of_frequent_words_take_little_room(spark, monkeypatch):
    """Made-up texts of a few thousand words, whose pairs are mostly new and thus have to be looked up."""
    sizes, write = {}, ngram_model.materialize

    def measured(df, job, part):
        written = write(df, job, part)
        sizes[part] = sum(os.path.getsize(urlparse(f).path) for f in written.inputFiles())
        return written

    monkeypatch.setattr(ngram_model, "materialize", measured)
    rnd = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{w}" for w in (rnd.random(1000) ** 3 * 5000).astype(int)), i % 5 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    assert ngram_model.score_texts(table, filter_bytes=256).count() == 400
    assert sizes["scored"] < 5.5 * 400 * 1000


def test_many_lookups_of_one_range_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "TASK_NAMES", 50)
    test_scores_follow_the_pair_model(spark)


def test_repeated_passages(docs, texts, empty, spark):
    unique = list({t[0]: t for t in texts if t[0] is not None}.values())
    seen, expected = set(), {}
    for doc_id, text in sorted((t[0], t[1]) for t in unique):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=int)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = 1
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), kept)
    found = repeated_passages.remove_repeats(spark.createDataFrame(unique, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
    assert sum(e[1] > 0 for e in expected.values()) >= 4
    assert repeated_passages.remove_repeats(docs).count() == len(texts)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_suffix_order():
    rnd = random.Random(1)
    for _ in range(200):
        text = bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(1, 60)))
        assert repeated_passages.suffix_order(text, 100) == sorted(range(len(text)), key=lambda i: text[i:])


def test_segments_are_maximal():
    def split(scores, begin=0):
        sums = [(sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        total, i, j = max(sums)
        return split(scores[:-i], begin) + [(begin - i, begin - j, total)] + split(scores[-j:], begin - j)

    rnd = random.Random(2)
    for _ in range(300):
        scores = [rnd.uniform(-3, 3) for _ in range(rnd.randint(0, 14))]
        found = toxicity.segments(np.array(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in split(scores)]


def test_toxic_and_junk_texts_are_found(spark, docs, empty):
    """Made-up texts: insults stand for toxicity, shouted repeats for poor quality."""
    rnd = random.Random(3)
    salad = lambda: " ".join("".join(rnd.choice("abcde") for _ in range(4)) for _ in range(60))
    rows = [
        (i, (salad() + " vileword nastyword " + salad()) if i % 4 == 0 else "JUNK!! " * 50 if i % 4 == 1 else salad())
        for i in range(400)
    ]
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.find_toxicity(table, toxicity.learn(table, labels)).collect()
    unseen = [(r["score"] >= 0.5) == (r["input"]["doc_id"] % 4 == 0) for r in found if r["input"]["doc_id"] >= 300]
    assert np.mean(unseen) >= 0.97  # accuracy on texts without a label
    bad = next(r for r in found if r["input"]["doc_id"] == 0)
    assert "vileword" in bad["input"]["text"][bad["passages"][0]["start"] : bad["passages"][0]["end"]]
    measured = quality.with_statistics(table)
    rules = quality.learn(measured, labels)
    assert all((r["s"] >= 0.3) == (r["id"] % 4 != 1) for r in measured.select(F.col("input.doc_id").alias("id"), rules.score().alias("s")).collect())
    none = labels.limit(0)
    assert toxicity.drop_toxic(docs, none).columns == docs.columns
    assert toxicity.find_toxicity(empty, toxicity.learn(empty, none)).count() == 0
    assert quality.with_statistics(docs).select(quality.learn(measured, none).score()).count() == docs.count()


def test_every_term_of_the_sample_is_scored(spark):
    """Made-up texts with more different words than a table of frequent terms would hold."""
    table = spark.range(80).selectExpr(
        "id as doc_id", "array_join(transform(sequence(1, 10000), i -> concat(hex(i), 'x', id)), ' ') as text"
    )
    labels = table.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    used = table.where("pmod(xxhash64(doc_id, 'half'), 2) = 0").count() * 10_000
    assert used > 1 << 18
    assert len(toxicity.learn(table, labels).terms) > used


def test_toxicity_scores_keep_the_true_class_shares(spark):
    """Made-up texts: a tenth are toxic, and as many clean ones hold the same insult."""
    rnd = random.Random(6)
    salad = lambda: " ".join("".join(rnd.choice("abcde") for _ in range(4)) for _ in range(30))
    rows = [(i, salad() + (" vileword nastyword" if i % 10 < 2 else ""), int(i % 10 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.find_toxicity(table, toxicity.learn(table, table.select("doc_id", "toxic"), per_class=300))
    assert 0.07 < found.agg(F.avg("score")).first()[0] < 0.13


def test_url_rules(spark):
    urls = {
        "http://a.com/x": ("com/", "allow"), "https://Example.com/en/": ("example.com/en/", "block"),
        "x://www.example.com/en/1?q": ("www.example.com/en/", "allow"), "http://xcom/": (None, "allow"),
        "http://net/es": (None, "allow"), "http://q.net/es/": ("net/es/", "block"), "http://a.com": (None, "allow"),
        "nothing": (None, "allow"), None: (None, "allow"), "http://": (None, "allow"), "http://a.com#/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r["input"]["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == urls
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_top_k(spark):
    rnd = np.random.default_rng(4)
    vectors = np.floor(rnd.normal(size=(600, 5)) * 9)
    vectors[100:300] = vectors[100]  # one very common vector: many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(600, None), (650, [1.0, None, 1.0, 1.0, 1.0]), (700, [float("nan")] * 5), (None, [9.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 600, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in best]
    assert not got
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_packing_keeps_whole_texts_and_conflicts(docs, texts, empty):
    rows = packing.pack(docs, room=64, per_source=2, with_text=True).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: r["first_token"]):
        whole.setdefault(r["doc_id"], []).append(r["text"])
    for doc_id, text, *_ in texts:
        if doc_id not in (None, 3):  # a repeated row's pieces mix
            assert "".join(whole[doc_id]) == (text or "")
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence"], []).append(r)
    for some in bins.values():
        some.sort(key=lambda r: r["offset"])
        assert sum(r["n_tokens"] for r in some) <= 64
        assert all(a["offset"] + a["n_tokens"] == b["offset"] for a, b in zip(some, some[1:]))
        assert max(Counter(r["source"] for r in some).values()) <= 2
        assert sum(r["doc_id"] == 3 and r["first_token"] == 0 for r in some) <= 1
    assert packing.pack(empty).count() == 0


def test_mixture_meets_targets(spark, docs, empty):
    rows = [(i, "word " * (i % 7 + 1), "en", "big" if i % 4 else "small") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rated = mixing.mix_rates(table, {"big": 1.0, "small": 1.0}, 10_000)
    sums = {r["source"]: r["t"] for r in rated.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("t")).collect()}
    assert abs(sum(sums.values()) - 10_000) < 100 and abs(sums["big"] - sums["small"]) < 1500
    assert rated.where("rate < 0").count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= docs.count()
    assert mixing.mix_documents(empty).count() == 0


def _totals(rated):
    return {r["source"]: r["t"] for r in rated.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("t")).collect()}


def test_small_source_is_raised_to_its_target(spark):
    rows = [(i, "word " * (i % 7 + 1), "en", "small" if i % 100 == 0 else "big") for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sums = _totals(mixing.mix_rates(table, {"big": 1.0, "small": 1.0}, 20_000))
    assert abs(sums["big"] - 10_000) < 300 and abs(sums["small"] - 10_000) < 300


def test_words_tell_the_source(spark):
    """Made-up texts that differ in words only; a tenth of the small source's have no label."""
    text = lambda i, small: f"some {'pots and pans' if small else 'cats and dogs'} {i % 10}"
    rows = [(i, text(i, i % 20 == 0), "en", None if i % 200 == 0 else "small" if i % 20 == 0 else "big") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = {r["source"]: r["rate"] for r in mixing.mix_rates(table, {"big": 1.0, "small": 1.0}).groupBy("source").agg(F.avg("rate").alias("rate")).collect()}
    assert rates["small"] > 10 * rates["big"] and rates[None] > 0.8 * rates["small"]


def test_default_mixture_differs_from_the_input_and_keeps_all_texts(spark):
    """Sixteen times the tokens aim at four times the share."""
    rows = [(i, "some words", "en", "small" if i % 17 == 0 else "big") for i in range(3400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rated = mixing.mix_rates(table)
    sums = _totals(rated)
    trust = mixing.LABEL_TRUST
    expected = (trust * sums["small"] + (1 - trust) * sums["big"]) / sum(sums.values())
    assert abs(expected - 0.2) < 0.001
    assert rated.where("rate < 1").count() == 0


def test_every_source_has_its_own_target(spark):
    """More sources than have soft membership; the smallest ones differ in size."""
    table = spark.range(6000).selectExpr(
        "id as doc_id", "'some words' as text", "'en' as lang", "concat('s', floor(sqrt(id * 10))) as source"
    )
    names = [r[0] for r in table.select("source").distinct().collect()]
    assert len(names) > mixing.MAX_DOMAINS
    sums = _totals(mixing.mix_rates(table, dict.fromkeys(names, 1.0), 100.0 * len(names)))
    assert all(abs(sums[n] - 100) < 10 for n in names)


def test_equal_parts_are_sorted_once():
    """Copies between different neighbours, as in a passage quoted by many texts, leave one part at most."""
    passage = b"the quick brown fox"
    runs = [bytes([65 + i]) * 3 + passage + bytes([97 + i]) * 3 for i in range(6)]
    left, equal = repeated_passages.distinct_parts(runs, 10)
    assert len(left[0]) == 0  # the earliest shares nothing but with its copies
    assert [runs[i][a:b] for i, a, b in zip(*equal)] == [passage] * 5
    assert sorted(equal[0].tolist()) == [1, 2, 3, 4, 5]


def test_looked_up_sums_come_once_for_each_text(spark):
    """However many ranges of the model hold the words of a text."""
    names = np.arange(1, 4001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = np.sort(np.arange(4000) % 3) * ngram_model.RANGE_ROWS + 5 + (1 << 33)
    bucket, n, (upper, lower, numbers) = ngram_model._packed(16, names, rows)
    requests = spark.createDataFrame(
        list(zip(bucket.tolist(), n.tolist(), upper.to_pylist(), lower.to_pylist(), numbers.to_pylist())),
        "bucket int, n long, upper binary, lower binary, rows binary",
    )
    model = spark.createDataFrame(
        [(b, x, 1, -0.5, 0.25) for b, x in zip(ngram_model._bucket(names, 16).tolist(), names.view(np.int64).tolist())],
        "bucket int, name long, known long, base double, score double",
    )
    found = sorted(map(tuple, ngram_model._looked_up(requests, model).collect()))
    assert found == [(r, c, -0.5 * c, 0.25 * c) for r, c in zip(*(x.tolist() for x in np.unique(rows, return_counts=True)))]


def test_many_equal_texts_are_packed_in_one_search():
    sizes = [5] * 30_000 + [7, 3] * 2000
    sources, clusters = ["a"] * 30_000 + ["b"] * 4000, [1] * 30_000 + list(range(2, 4002))
    began = time.monotonic()
    bins = packing.best_fit(sizes, sources, clusters, 20, 2)
    assert time.monotonic() - began < 20
    held = {}
    for size, source, cluster, place in zip(sizes, sources, clusters, bins):
        held.setdefault(place, []).append((size, source, cluster))
    assert all(sum(p[0] for p in some) <= 20 for some in held.values())
    assert all(len({p[2] for p in some}) == len(some) for some in held.values())
    assert all(max(Counter(p[1] for p in some).values()) <= 2 for some in held.values())
    assert len(held) == 30_000  # one for each copy; the others fit beside them


def test_pipeline_on_odd_documents(spark, texts):
    """All five stages on made-up documents with copies, near copies, nulls, a repeated row and toxic words."""
    folder = tempfile.mkdtemp(prefix="finishline-tests-")
    toxic = {i: f"{texts[i][1]} you vile rotten scum you vile rotten scum" for i in range(8)}
    rows = [(r[0], toxic.get(r[0], r[1]), r[2], r[3], len(r[1] or "")) for r in texts]
    rows += [(1000 + i, toxic[i % 8][: 40 + i] + " vile rotten scum vile rotten scum", "en", "s1", 9) for i in range(40)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, int("scum" in (r[1] or ""))) for r in rows if r[0] is not None and r[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    pieces = {}
    for r in packed:
        pieces.setdefault(r["doc_id"], {})[r["first_token"]] = r["text"]
    kept = {i: "".join(p[t] for t in sorted(p)) for i, p in pieces.items()}
    sent = {r[0]: r[1] or "" for r in rows}
    assert kept and all(text == sent[i] for i, text in kept.items())
    assert len(set(kept.values())) == len(kept)
    assert not any("scum" in text for text in kept.values())
    # Clean texts without a copy stay.
    assert {i for i in range(8, 30) if sum(words(sent[i]) == words(t) for t in sent.values()) == 1} <= set(kept)


def test_quality_of_an_empty_table_with_labels(empty, spark):
    measured = quality.with_statistics(empty, ["doc_id"])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, quality int")
    rules = quality.learn(measured, labels)
    assert not rules.rules and measured.select(rules.score()).count() == 0
