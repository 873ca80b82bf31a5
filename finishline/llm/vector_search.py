"""Exact top-k search by inner product over a pivot-distance index.

Vectors are lifted onto a sphere, where the largest inner product is the smallest distance.  Each is keyed by its
nearest pivot and its distance to it; sorted by that key, the vectors fall into annuli of bounded size.  Queries are
packed the same way.  A block of queries first searches the annulus nearest to it, which gives every query a bound;
then it expands to the annuli that the triangle inequality does not rule out, and no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.llm.common import materialize, read

PIVOTS = 32  # rows that serve as pivots, chosen by hash
RING_ROWS = 2048
QUERY_ROWS = 256
SLACK = 1e-6  # share of the sphere's radius left for rounding


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.float64).reshape(-1, columns)


class Sphere:
    """Distances on the sphere that holds all lifted vectors."""

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots, max(radius, 1e-9)
        self.dim = pivots.shape[1]
        self.lift = np.sqrt(np.maximum(self.radius**2 - (pivots**2).sum(1), 0))

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        lift = np.sqrt(np.maximum(self.radius**2 - (x**2).sum(1), 0))
        return self._distance(x @ self.pivots.T + lift[:, None] * self.lift)

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        """A query's length does not change its ranking, so it is scaled onto the sphere."""
        return self._distance((x @ self.pivots.T) * self.scale(x)[:, None])

    def scale(self, x: np.ndarray) -> np.ndarray:
        return self.radius / np.maximum(np.sqrt((x**2).sum(1)), 1e-9)

    def reach(self, x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The distance within which every row scoring at least ``score`` lies."""
        return self._distance(score * self.scale(x)) + SLACK * self.radius

    def _distance(self, product: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * product, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _packed(vectors: DataFrame, sphere, rows: int, as_queries: bool) -> DataFrame:
    """Blocks of up to ``rows`` vectors with one nearest pivot and adjacent distances to it."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = sphere.value
        for batch in batches:
            if batch.num_rows:
                x = _unpack(b"".join(batch.column("vector").to_pylist()), s.dim)
                d = s.of_queries(x) if as_queries else s.of_rows(x)
                near = d.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.astype(np.int32)), pa.array(d[np.arange(len(d)), near])],
                    ["vec_id", "vector", "pivot", "distance"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
            turns = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            cuts = [(a, min(a + rows, end)) for start, end in zip(turns, turns[1:]) for a in range(start, end, rows)]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(pivot[a]) for a, _ in cuts], pa.int32()),
                pa.array([float(distance[a]) for a, _ in cuts], pa.float64()),
                pa.array([float(distance[b - 1]) for _, b in cuts], pa.float64()),
                pa.array([ids[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([b"".join(vectors[a : b].to_pylist()) for a, b in cuts], pa.binary()),
            ], ["pivot", "low", "high", "ids", "vectors"])

    keyed = vectors.select("vec_id", "vector").mapInArrow(key, "vec_id long, vector binary, pivot int, distance double")
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    blocks = ordered.mapInArrow(pack, "pivot int, low double, high double, ids binary, vectors binary")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "vector_search", "blocks")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are used as they are; other columns are ignored.
    Queries are the rows where ``is_query`` holds.  Returns query_id, rank (from 1), vec_id and score (long), fewer
    than ``k`` rows where there are fewer candidates.  Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part.  Missing trailing components count as zero.  Rows that share the query's id
    count as its own; other repeated rows are candidates each.  Of several queries with one id the least vector is
    used.  Scores beyond 2**53 are rounded to double precision.
    """
    spark = vectors.sparkSession
    good = vectors.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query"))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    dim, longest = good.agg(F.max(F.size("embedding")), F.max(square)).first()
    dim = max(1, dim or 0)

    def to_binary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            size = np.diff(lists.offsets.to_numpy())
            table = np.zeros((len(size), dim))
            table[np.arange(dim) < size[:, None]] = lists.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("query"), pa.array([row.tobytes() for row in table], pa.binary())],
                ["vec_id", "query", "vector"],
            )

    stored = materialize(good.mapInArrow(to_binary, "vec_id long, query boolean, vector binary"), "vector_search", "vectors")
    chosen = stored.orderBy(F.xxhash64("vec_id", "vector")).limit(pivots).select("vector").collect()
    sphere = spark.sparkContext.broadcast(
        Sphere(_unpack(b"".join(r[0] for r in chosen), dim) if chosen else np.zeros((1, dim)), float(longest or 0) ** 0.5)
    )
    rings = _packed(stored, sphere, RING_ROWS, False)
    asked = stored.where("query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = _packed(asked, sphere, QUERY_ROWS, True).select(
        F.col("block").alias("asking"), F.col("pivot").alias("home"), F.col("low").alias("from"), F.col("high").alias("to"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
    )

    def products(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the queries and of the annulus' rows, and their scores; a query's own row scores nothing."""
        ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
        scores = _unpack(row["queries"], dim) @ _unpack(row["vectors"], dim).T
        scores[own[:, None] == ids] = -np.inf
        return own, ids, scores

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of queries: their k-th scores so far, and the distances from each pivot still to search."""
        s = sphere.value
        for batch in batches:
            for row in batch.to_pylist():
                own, x = np.frombuffer(row["query_ids"], np.int64), _unpack(row["queries"], dim)
                least = np.full(len(own), -np.inf)
                if row["ids"] is not None:
                    scores = products(row)[2]
                    if scores.shape[1] >= k:
                        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
                away, reach = s.of_queries(x), s.reach(x, np.where((x**2).sum(1) > 0, least, -np.inf))[:, None]
                n = away.shape[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["asking"]] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)),
                    pa.array((away - reach).min(0)), pa.array((away + reach).max(0)), pa.array([least.tobytes()] * n, pa.binary()),
                ], ["asking", "pivot", "near", "far", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids, scores = products(row)
                scores[scores < np.frombuffer(row["least"], np.float64)[:, None]] = -np.inf
                found = [(i, j) for i in range(len(own)) for j in _best(scores[i], ids, k) if scores[i, j] > -np.inf]
                i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
                score = np.clip(scores[i, j], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[i]), pa.array(ids[j]), pa.array(score)], ["query_id", "vec_id", "score"]
                )

    # The annulus of the home pivot whose middle is nearest to the block's.
    outline = rings.select("block", "pivot", "low", "high")
    gap = F.abs(F.col("low") + F.col("high") - F.col("from") - F.col("to"))
    nearest = blocks.join(outline, F.col("home") == F.col("pivot")).groupBy("asking").agg(F.min_by("block", gap).alias("block"))
    first = blocks.join(nearest, "asking", "left").join(rings.select("block", "ids", "vectors"), "block", "left")
    bounds = materialize(
        first.select("asking", "query_ids", "queries", "ids", "vectors")
        .mapInArrow(bound, "asking long, pivot int, near double, far double, least binary"), "vector_search", "bounds",
    )
    pairs = bounds.join(outline, "pivot").where("low <= far and high >= near").select("asking", "block", "least")
    found = (
        pairs.repartition("asking", "block").join(blocks.select("asking", "query_ids", "queries"), "asking")
        .join(rings.select("block", "ids", "vectors"), "block")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, on components rounded down to 1/256."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")))
    vectors = read(spark, root, "embeddings").select("vec_id", scaled.alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
