"""Toxic passages by maximum-scoring segment search over token log-odds.

Labelled texts give every word, and every word beginning, its log-odds of standing in a toxic text, smoothed by
Dirichlet priors: a word falls back to what is known of its beginning, and that to no evidence.  Less a fixed cost for
each token, the scores of ordinary text drift downward, and a linear scan finds all maximal segments in which they
rise.  The best segment of a clean text follows an extreme-value law whose two parameters are fitted to clean labelled
texts; by it, each segment gets an expected number of equally good ones in a clean text of that length.  Segments for
which that number is small are toxic passages, and their evidence adds up to the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.llm.common import in_fold, labelled_sample, materialize, read
from finishline.llm.tokens import Slice, mix, slices

SAMPLE_PER_CLASS = 10_000  # labelled texts used at most, per class
STEM_BYTES = 4
WORD_PRIOR = 2.0
STEM_PRIOR = 1.0
TOKEN_COST = 1.0
EXPECTED_BY_CHANCE = 0.05  # passages report this or less


def _names(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of words and of their beginnings, with the words' positions."""
    starts, ends, first = part.words()
    stems = part.hashes(starts, np.minimum(ends, starts + STEM_BYTES))
    return part.hashes(starts, ends), mix(stems + np.uint64(1)), starts, ends, first


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, sum) of one text's token scores, in linear time.

    Only runs of positive scores are visited; a candidate keeps the running sum before it and after it, and is merged
    with an earlier one whenever that makes both larger.
    """
    rising = scores > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], rising, [False]]).astype(np.int8)))
    if not len(edges):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, nearest lower one
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high = float(total[begin]), float(total[end])
        k = len(found) - 1
        while True:
            # Those skipped on the way to the nearest candidate that began lower began higher than this one.
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            begin, low, next_lower = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = next_lower
        found.append((begin, end, low, high, k))
    return [(b, e, high - low) for b, e, low, high, _ in found]


class ToxicityModel:
    """Term scores and the fitted laws that turn segments into passages and a text's score."""

    def __init__(self, terms: np.ndarray, odds: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.odds = terms[order], odds[order]
        self.rate, self.density = 1.0, 1.0  # of the extreme-value law
        self.weights = (0.0, 1.0)

    def _look_up(self, names: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.full(len(names), np.nan)
        at = np.minimum(np.searchsorted(self.terms, names), len(self.terms) - 1)
        return np.where(self.terms[at] == names, self.odds[at], np.nan)

    def scan(self, part: Slice) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """For each row of a slice, its number of words and its segments as (first byte, end byte, sum)."""
        words, stems, starts, ends, first = _names(part)
        odds = self._look_up(words)
        new = np.flatnonzero(np.isnan(odds))
        odds[new] = np.nan_to_num(self._look_up(stems[new]))
        odds -= TOKEN_COST
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield b - a, [
                (int(starts[a + i]), int(ends[a + j - 1]), s) for i, j, s in (segments(odds[a:b]) if b > a else [])
            ]

    def expected(self, words: int, score: float) -> float:
        """How many segments this good a clean text of as many words holds by chance."""
        return self.density * max(words, 1) * float(np.exp(-self.rate * score))

    def evidence(self, words: int, found: list[tuple[int, int, float]]) -> float:
        return sum(max(0.0, -float(np.log(max(self.expected(words, s), 1e-300)))) for _, _, s in found)

    def probability(self, evidence: float) -> float:
        a, b = self.weights
        return float(1 / (1 + np.exp(-np.clip(a + b * np.log1p(evidence), -30, 30))))

    def fit(self, rows: list[tuple[int, int, list[float]]], weight: dict[int, float]) -> None:
        """Fit both laws to (label, words, segment sums) of labelled texts that gave no term scores.

        ``weight`` says how many labelled texts of its class each one stands for.
        """
        clean = [(max(n, 1), max(s, default=0.0)) for label, n, s in rows if not label]
        if clean:
            n, best = np.array(clean, dtype=float).T
            rates = np.geomspace(0.05, 20, 400)
            # Log-likelihood of the best segments once the density is at its best for each rate.
            density = np.array([len(n) / np.sum(n * np.exp(-r * best)) for r in rates])
            fit = len(n) * np.log(density) + len(n) * np.log(rates) - rates * best.sum()
            self.rate, self.density = float(rates[fit.argmax()]), float(density[fit.argmax()])
        x = np.array([np.log1p(self.evidence(n, [(0, 0, v) for v in s])) for _, n, s in rows])
        y = np.array([label for label, _, _ in rows], dtype=float)
        k = np.array([weight[label] for label, _, _ in rows], dtype=float)
        k *= len(k) / max(k.sum(), 1.0)  # the penalty keeps its share
        w = np.array([-2.0, 1.0])
        design = np.stack([np.ones_like(x), x], axis=1) if len(x) else np.zeros((0, 2))
        loss = lambda w: k @ np.logaddexp(0, (1 - 2 * y) * (design @ w)) + 0.05 * w @ w
        for _ in range(50):  # Newton steps of a lightly penalised logistic fit
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            slope = design.T @ (k * (p - y)) + 0.1 * w
            step = np.linalg.solve((design * (k * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:  # rare classes can make a step too long
                step /= 2
            w = w - step
        self.weights = (float(w[0]), float(w[1]))


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from up to ``per_class`` texts of each class of ``labels`` (doc_id, toxic).

    Half of them give the term scores, half the two laws.  Scores are weighted back to the classes' shares among all
    labels, so that they do not depend on how many texts are used.  Without labels every text scores as neutral.
    """
    sizes = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("toxic").count().collect()
    weight = {r["toxic"]: r["count"] / min(r["count"], per_class) for r in sizes}
    sample = F.broadcast(labelled_sample(labels, "toxic", per_class))  # at most 2 * per_class rows
    texts = docs.select("doc_id", "text").join(sample, "doc_id").withColumn(
        "half", F.expr("pmod(xxhash64(doc_id, 'half'), 2)").cast("int")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for part in slices(batch.column("text")):
                words, stems, _, _, first = _names(part)
                toxic = np.repeat(label[part.first : part.first + part.rows], np.diff(first)).astype(np.int64)
                for kind, names in ((0, words), (1, stems)):
                    terms, at = np.unique(names, return_inverse=True)
                    both = np.bincount(at, minlength=len(terms))
                    bad = np.bincount(at, weights=toxic, minlength=len(terms)).astype(np.int64)
                    # A word's row also names its beginning.
                    stem = np.zeros(len(terms), np.uint64)
                    stem[at] = stems
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), kind, np.int32)), *(pa.array(v.view(np.int64)) for v in (terms, stem, bad, both - bad))],
                        ["kind", "term", "stem", "toxic", "clean"],
                    )

    schema = "kind int, term long, stem long, toxic long, clean long"
    counts = materialize(
        texts.where("half = 0").select("text", "label").mapInArrow(count, schema).groupBy("kind", "term", "stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ), "toxicity", "terms",
    )
    stems, words = counts.where("kind = 1"), counts.where("kind = 0")
    toxic, clean = (max(1, n or 0) for n in stems.agg(F.sum("toxic"), F.sum("clean")).first())
    usual = toxic / (toxic + clean)
    odds = lambda a, b: (F.log(a / b) - float(np.log(toxic / clean))).alias("odds")
    shares = stems.select(
        "stem", ((F.col("toxic") + STEM_PRIOR * usual) / (F.col("toxic") + F.col("clean") + STEM_PRIOR)).alias("share")
    )
    share = F.col("share")
    scored = shares.select(F.col("stem").alias("term"), odds(share, 1 - share)).unionByName(
        words.join(shares, "stem").select(
            "term", odds(F.col("toxic") + WORD_PRIOR * share, F.col("clean") + WORD_PRIOR * (1 - share))
        )
    ).toArrow()  # every term of the sample, 16 bytes each
    model = ToxicityModel(scored["term"].to_numpy().view(np.uint64), scored["odds"].to_numpy())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for part in slices(batch.column("text")) for row in sent.value.scan(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([sorted((s for _, _, s in f), reverse=True) for _, f in found], pa.list_(pa.float64()))],
                ["label", "words", "sums"],
            )

    held = texts.where("half = 1").select(F.col("label").cast("int").alias("label"), "text").mapInArrow(
        measure, "label int, words long, sums array<double>"
    )
    # Of each text only its best segments count here, so what is gathered follows the number of texts.
    model.fit([tuple(r) for r in held.select("label", "words", F.slice("sums", 1, 64)).collect()], weight)
    return model


def find_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All input columns as struct ``input``, each text's score from 0 to 1 and its toxic passages.

    A passage has its first and end byte in the text and the number of equally good passages expected by chance.
    Null and empty texts hold none and get the lowest score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("input"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            scores, passages = [], []
            for part in slices(batch.column("text")):
                begins = part.offsets.tolist()
                for row, (n, found) in enumerate(m.scan(part)):
                    scores.append(m.probability(m.evidence(n, found)))
                    judged = [(a - begins[row], b - begins[row], m.expected(n, s)) for a, b, s in found]
                    passages.append([
                        {"start": a, "end": b, "by_chance": e} for a, b, e in judged if e <= EXPECTED_BY_CHANCE
                    ])
            yield pa.RecordBatch.from_arrays(
                [batch.column("input"), pa.array(scores, pa.float64()), pa.array(passages, kinds)],
                ["input", "score", "passages"],
            )

    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("by_chance", pa.float64())]))
    passage = T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("by_chance", T.DoubleType()),
    ])
    schema = T.StructType([
        rows.schema["input"], T.StructField("score", T.DoubleType()),
        T.StructField("passages", T.ArrayType(passage)),
    ])
    return rows.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The input rows and columns without texts that score ``threshold`` or more."""
    return find_toxicity(docs, learn(docs, labels)).where(F.col("score") < threshold).select("input.*")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; labels of a fifth of them, chosen by id, are held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = learn(docs, read(spark, root, "labels").where(~in_fold("doc_id", 5, 0)))
    return find_toxicity(docs, model).select(
        "input.doc_id", in_fold("input.doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages",
    )
