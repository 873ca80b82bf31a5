"""Text quality by a sparse ensemble of rules.

Every text is reduced to a few statistics.  Small decision trees are grown on labelled texts; each path from a root to
a node is a rule, a conjunction of comparisons.  A logistic regression with a lasso penalty keeps the few rules that
matter, and those are compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.llm.common import in_fold, labelled_sample, materialize, read
from finishline.llm.tokens import Slice, mix, slices

SAMPLE_PER_CLASS = 10_000  # labelled texts used at most, per class
TREES = 24
DEPTH = 3
PENALTY = 0.002

STATISTICS = [
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "pipe_share", "beyond_ascii_share",
    "distinct_words", "repeated_next", "top_word_share", "line_length", "distinct_lines",
]

_KINDS = np.zeros((6, 256), dtype=bool)
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_KINDS[3, ord("|")] = True
_KINDS[4, 128:] = True
_KINDS[5, 10] = True


def _distinct(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: how many different names it has, and how often its most frequent one occurs."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, counts = np.unique(mix(names) & np.uint64(2**40 - 1) | row.astype(np.uint64) << np.uint64(40), return_counts=True)
    owner = (keys >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(first) - 1, dtype=np.int64)
    np.maximum.at(most, owner, counts)
    return np.bincount(owner, minlength=len(first) - 1), most


def statistics(part: Slice) -> np.ndarray:
    """The statistics of each row of a slice, in the order of STATISTICS; zeros for texts without words."""
    starts, ends, first = part.words()
    names = part.hashes(starts, ends)
    words = np.diff(first)
    size = np.diff(part.offsets)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[part.offsets])
    upper, digit, symbol, pipe, beyond, breaks = (sums(kind[part.data]) for kind in _KINDS)
    distinct, most = _distinct(names, first)
    same = np.zeros(len(names) + 1, dtype=np.int64)
    same[2:] = np.cumsum(names[1:] == names[:-1]) if len(names) > 1 else 0
    inner = np.maximum(first[1:], first[:-1] + 1)  # pairs across rows don't count
    repeated = same[np.minimum(inner, len(names))] - same[np.minimum(first[:-1] + 1, len(names))]
    edge = np.unique(np.concatenate([part.offsets[:-1][size > 0], np.flatnonzero(part.data == 10) + 1]))
    edge = edge[edge < len(part.data)]
    line_ends = np.append(edge[1:], len(part.data)) if len(edge) else edge
    lines = np.searchsorted(edge, part.offsets)
    distinct_lines, _ = _distinct(part.hashes(edge, line_ends), lines)
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack([
        np.log1p(words), per(sums(np.ones(len(part.data), bool)), words), per(upper, size), per(digit, size),
        per(symbol, size), per(pipe, size), per(beyond, size), per(distinct, words), per(repeated, words),
        per(most, words), np.log1p(per(size, breaks + 1)), per(distinct_lines, np.diff(lines)),
    ], axis=1) * (words > 0)[:, None]


def with_statistics(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """The carried columns (all by default) as struct ``input`` and one double column for each statistic."""
    rows = docs.select(F.struct(*(carried or docs.columns)).alias("input"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(part) for part in slices(batch.column("text"))]
            if found:
                values = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("input"), *(pa.array(np.ascontiguousarray(v)) for v in values)], ["input", *STATISTICS]
                )

    schema = T.StructType([rows.schema["input"], *(T.StructField(name, T.DoubleType()) for name in STATISTICS)])
    return rows.mapInArrow(run, schema)


Rule = tuple[tuple[str, str, float], ...]


def _rules(node, path: Rule = ()) -> Iterator[Rule]:
    """All paths below a tree's node as conjunctions of (statistic, comparison, threshold)."""
    if path:
        yield path
    if node.subtreeDepth():
        name, value = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        yield from _rules(node.leftChild(), (*path, (name, "<=", value)))
        yield from _rules(node.rightChild(), (*path, (name, ">", value)))


def _holds(rule: Rule) -> Column:
    tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


class RuleEnsemble:
    """Weighted rules and their intercept."""

    def __init__(self, rules: list[tuple[Rule, float]], intercept: float):
        self.rules, self.intercept = rules, intercept

    def score(self) -> Column:
        """The probability of good quality as an expression over the statistics."""
        total = reduce(lambda a, b: a + b, [_holds(r) * F.lit(w) for r, w in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def learn(measured: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> RuleEnsemble:
    """Fit rules to ``measured`` (input.doc_id and statistics) and ``labels`` (doc_id, quality).

    Up to ``per_class`` texts of each class are used and weighted back to the classes' shares among all labels.  With
    labels of one class only, or none, the ensemble is an intercept; so it is if no text of one class is there to learn from.
    Null texts count as empty, repeated rows each.
    """
    sizes = {r["quality"]: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return RuleEnsemble([], 3.0 if 1 in sizes else -3.0 if 0 in sizes else 0.0)
    sample = F.broadcast(labelled_sample(labels, "quality", per_class))  # at most 2 * per_class rows
    weight = {kind: n / min(n, per_class) for kind, n in sizes.items()}
    rows = materialize(
        measured.join(sample, F.col("input.doc_id") == sample["doc_id"]).select(
            F.col("label").cast("double").alias("label"), array_to_vector(F.array(*STATISTICS)).alias("features"),
            F.when(F.col("label") == 1, weight[1]).otherwise(weight[0]).alias("weight"), *STATISTICS,
        ), "quality", "sample",
    ).coalesce(8)
    if rows.select("label").distinct().count() < 2:
        return RuleEnsemble([], float(np.log(sizes[1] / sizes[0])))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=11, weightCol="weight", featureSubsetStrategy="onethird"
    ).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in _rules(tree._call_java("rootNode"))})
    if not rules:
        return RuleEnsemble([], float(np.log(sizes[1] / sizes[0])))
    fitted = LogisticRegression(
        featuresCol="held", elasticNetParam=1.0, regParam=PENALTY, weightCol="weight", maxIter=60
    ).fit(rows.withColumn("held", array_to_vector(F.array(*map(_holds, rules)))))
    weights = fitted.coefficients.toArray()
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6], float(fitted.intercept))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; labels of a fifth of them, chosen by id, are held out."""
    measured = materialize(with_statistics(read(spark, root, "documents"), ["doc_id"]), "quality", "statistics")
    rules = learn(measured, read(spark, root, "labels").where(~in_fold("doc_id", 5, 0)))
    return measured.select(
        "input.doc_id", in_fold("input.doc_id", 5, 0).alias("held_out"), rules.score().alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
