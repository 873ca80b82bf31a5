"""Mixing sources to target weights with soft domain membership.

A naive Bayes classifier, counted from the documents whose source is known, gives every document a probability for
each domain.  Its evidence is the language, the length, the length of words, and the domain that the text's words speak
for; a source label is trusted but not wholly.  Of all non-negative document rates for which the expected tokens of each domain, rates times tokens times
probabilities, meet the targets, those nearest to one are taken.

Documents with equal evidence have equal probabilities and so equal rates.  The fit therefore runs on one row per
combination of evidence, and its cost does not follow the number of documents.  Sources beyond the largest ones have
targets too, but no soft membership: their rate is the target over their tokens.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.llm.common import materialize, read
from finishline.session import broadcast_if_small

MAX_DOMAINS = 200  # sources with soft membership
LABEL_TRUST = 0.95  # probability that a document belongs to the source it names
EVENNESS = 0.5  # default targets: each source's tokens to this power, so four times the tokens aim at twice the share
TOLERANCE = 0.001
MAX_STEPS = 200
SPARE = 1.05  # rates spread around their domain's mean; this keeps the lowest at one or more by default
TELLING = 15.0  # a word speaks for a domain if chance explains its documents there with odds of e to minus this
EVIDENCE = ["lang", "size", "word_size", "words"]


def with_evidence(docs: DataFrame) -> DataFrame:
    """Every row as struct ``input`` with row, n_tokens (words and an end token), source and the evidence columns."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        F.struct("*").alias("input"), F.monotonically_increasing_id().alias("row"), "source",
        F.coalesce("lang", F.lit("")).alias("lang"), (words + 1).cast("long").alias("n_tokens"), F.length(text).alias("chars"),
    ).withColumns({
        "size": F.floor(F.log2("n_tokens")).cast("string"),
        "word_size": F.least(F.floor(F.col("chars") / F.col("n_tokens")), F.lit(20)).cast("string"),
    }).drop("chars")


def domain_by_words(rows: DataFrame) -> DataFrame:
    """(row, words) for rows of (row, text, domain): the domain that a text's words speak for most, and how clearly.

    ``words`` is eight times the domain's number plus the binary logarithm of its words' summed log-odds, at most 7.
    A word speaks for a domain if far more of the domain's documents hold it than its share of all documents explains.
    Texts without such words are left out.
    """
    each = rows.select(
        "row", "domain", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word")
    ).where("word <> ''").select("row", "domain", F.xxhash64("word").alias("word"))
    counts = each.where("domain is not null").groupBy("word", "domain").agg(F.count("*").alias("n"))
    counts = materialize(counts, "mixing", "words")
    shares = counts.groupBy("domain").agg(F.sum("n").alias("size"))
    shares = shares.crossJoin(F.broadcast(shares.agg(F.sum("size").alias("all")))).select(
        "domain", (F.col("size") / F.col("all")).alias("share")
    )  # one row per domain
    usual = F.sum("n").over(Window.partitionBy("word")) * F.col("share")
    telling = materialize(
        counts.join(F.broadcast(shares), "domain").withColumn("usual", usual).withColumn("more", F.log(F.col("n") / F.col("usual")))
        .where((F.col("more") > 0) & (F.col("n") * F.col("more") - F.col("n") + F.col("usual") > TELLING))
        .select("word", F.col("domain").alias("words"), "more"), "mixing", "telling",
    )
    if telling.isEmpty():
        return rows.select("row", F.col("domain").alias("words")).limit(0)
    votes = each.join(broadcast_if_small(telling), "word").groupBy("row", "words").agg(F.sum("more").alias("more"))
    return materialize(
        votes.groupBy("row").agg(F.max(F.struct("more", "words")).alias("best")).select(
            "row", (F.col("best.words") * 8 + F.greatest(F.lit(0), F.least(F.lit(7), F.floor(F.log2("best.more"))))).cast("int").alias("words")
        ), "mixing", "votes",
    )


def domain_probabilities(domain: np.ndarray, evidence: list[np.ndarray], n: np.ndarray, domains: int) -> np.ndarray:
    """The probability of each domain for rows of a domain's number, evidence and ``n`` documents.

    The number is -1 where the source is unknown; such rows are judged by their evidence and not learnt from.
    """
    known = domain >= 0
    sizes = np.bincount(domain[known], weights=n[known], minlength=domains)
    log_p = np.tile(np.log(sizes + 1), (len(n), 1))
    for values in evidence:
        names, at = np.unique(values, return_inverse=True)
        seen = np.zeros((len(names), domains))
        np.add.at(seen, (at[known], domain[known]), n[known])
        log_p += np.log((seen + 1) / (sizes + 2))[at]  # smoothed by one document of each domain
    p = np.exp(log_p - log_p.max(axis=1, keepdims=True))
    if domains > 1:
        rows = np.flatnonzero(known)
        p[rows, domain[rows]] = 0
        p[rows] *= (1 - LABEL_TRUST) / p[rows].sum(axis=1, keepdims=True)
        p[rows, domain[rows]] = LABEL_TRUST
    return p / p.sum(axis=1, keepdims=True)


def fit_rates(p: np.ndarray, tokens: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rates nearest to one whose expected tokens meet the targets, and the tokens they reach.

    Such rates are one plus a price for each domain, weighted by membership, and never below zero.  Prices are found
    by Newton steps, each domain scaled by its own target.
    """
    scale = np.sqrt(targets)
    q = p / scale  # prices times ``scale``
    price = np.zeros(len(targets))
    rates = lambda price: np.maximum(0.0, 1 + q @ price)
    loss = lambda price: 0.5 * tokens @ rates(price) ** 2 - price @ scale
    for _ in range(MAX_STEPS):
        rate = rates(price)
        reached = p.T @ (tokens * rate)
        if np.all(np.abs(reached - targets) <= TOLERANCE * targets):
            break
        slope = (reached - targets) / scale
        bend = (q * (tokens * (rate > 0))[:, None]).T @ q
        step = np.linalg.solve(bend + 1e-9 * (1 + np.trace(bend)) * np.eye(len(price)), slope)
        pace, now = 1.0, loss(price)
        while loss(price - pace * step) > now - 1e-4 * pace * (slope @ step) and pace > 1e-6:
            pace /= 2
        price = price - pace * step
    rate = rates(price)
    return rate, p.T @ (tokens * rate)


def mix_rates(docs: DataFrame, weights: dict[str, float] | None = None, tokens: float | None = None) -> DataFrame:
    """A rate for each document so that domains meet target shares of the token total.

    ``docs`` has text, source and lang; other columns are passed on.  ``weights`` are relative targets by source;
    sources without one get the rate zero.  By default shares are evened out by the power EVENNESS.  ``tokens`` is the
    total to aim at; by default the least total for which no domain has to give up text.  Returns every input row as
    struct ``input`` with row, n_tokens, source and rate, to be read as the expected number of copies.  A null source
    is inferred from the other evidence.  Null and empty texts have one token.  An empty table gives an empty result.
    Warns of targets that no rates can meet.
    """
    spark = docs.sparkSession
    rows = materialize(with_evidence(docs), "mixing", "rows")
    sizes = rows.where("source is not null").groupBy("source").agg(F.sum("n_tokens").cast("double").alias("own"))
    if weights:
        given = spark.createDataFrame(pa.table({
            "source": pa.array(list(weights), pa.string()), "weight": pa.array(list(weights.values()), pa.float64()),
        }))
        sizes = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    else:
        sizes = sizes.withColumn("weight", F.pow("own", F.lit(EVENNESS)))
    sizes = materialize(sizes, "mixing", "sources")
    total_weight = sizes.agg(F.sum("weight")).first()[0] or 1.0
    largest = sizes.where("weight > 0").orderBy(F.desc("own"), "source").limit(MAX_DOMAINS).collect()
    domains = [r["source"] for r in largest]
    wanted = {k for k, v in (weights or {}).items() if v > 0}
    absent = sorted(wanted - {r["source"] for r in sizes.where("weight > 0").collect()}) if wanted else []
    if absent:
        warnings.warn(f"no text for the targets of {', '.join(absent)}")
    numbers = spark.createDataFrame(pa.table({
        "source": pa.array(domains, pa.string()), "domain": pa.array(range(len(domains)), pa.int32()),
    }))
    rows = rows.join(F.broadcast(numbers), "source", "left")  # at most MAX_DOMAINS rows
    voted = domain_by_words(rows.select("row", F.col("input.text").alias("text"), "domain"))
    rows = rows.join(voted, "row", "left").fillna(-1, ["words"])
    soft = F.col("domain").isNotNull() | F.col("source").isNull()
    keys = ["domain", *EVIDENCE]
    cells = rows.where(soft).withColumn("domain", F.coalesce("domain", F.lit(-1))).groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("tokens")
    ).toArrow()  # one row per combination of evidence
    column = lambda name: cells[name].to_numpy()
    rate = np.ones(cells.num_rows)
    alone = sizes.join(F.broadcast(numbers), "source", "left_anti")
    total = rows.agg(F.sum("n_tokens")).first()[0] or 1
    share = np.array([r["weight"] for r in largest]) / total_weight
    p = domain_probabilities(column("domain"), [column(e) for e in EVIDENCE], column("n"), len(domains)) if domains else None
    least_total = not tokens
    if least_total:
        most = alone.where("weight > 0").agg(F.max(F.col("own") / F.col("weight"))).first()[0] or 0.0
        found = p.T @ column("tokens") if domains else np.zeros(0)
        tokens = SPARE * max([total, most * total_weight, *(found / share)])
    if domains:
        rate, reached = fit_rates(p, column("tokens").astype(float), share * tokens)
        missed = [
            f"{d} ({r:.0f} of {t:.0f} tokens)" for d, r, t in zip(domains, reached, share * tokens)
            if abs(r - t) > TOLERANCE * t
        ]
        if missed:
            warnings.warn(f"targets out of reach: {', '.join(missed)}")
        if least_total and not weights and 0 < rate.min() < 1:
            # A larger total keeps all shares, and with them no text is given up.
            lift = (1 + 1e-9) / rate.min()
            rate, tokens = rate * lift, tokens * lift
    rates = spark.createDataFrame(cells.select(keys).append_column("soft_rate", pa.array(rate)))
    own_rates = alone.select("source", (F.col("weight") / total_weight * tokens / F.col("own")).alias("own_rate"))
    rated = rows.withColumn("domain", F.when(soft, F.coalesce("domain", F.lit(-1)))).join(
        broadcast_if_small(rates), keys, "left"
    ).join(broadcast_if_small(own_rates), "source", "left")
    return rated.select("input", "row", "n_tokens", "source", F.coalesce("soft_rate", "own_rate").alias("rate"))


def copies(rate: Column) -> Column:
    """The whole number of copies a document gets: its rate rounded down or up, by its row number's hash."""
    part = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20)
    return F.floor(rate + part).cast("int")


def mix_documents(docs: DataFrame, weights: dict[str, float] | None = None, tokens: float | None = None) -> DataFrame:
    """The input rows and columns, each repeated as often as its rate asks."""
    mixed = mix_rates(docs, weights, tokens).withColumn("copies", copies(F.col("rate")))
    return mixed.where("copies > 0").select("input", F.explode(F.sequence(F.lit(1), "copies"))).select("input.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, rate and number of copies in the default mixture."""
    docs = read(spark, root, "documents")
    rated = mix_rates(docs)
    return rated.select("input.doc_id", "source", "n_tokens", "rate", copies(F.col("rate")).alias("copies"))
