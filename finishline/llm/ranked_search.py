"""Ranked lexical search: term-at-a-time for short lists, document-at-a-time with skipping for long ones.

Documents are read once and reduced to narrow rows of (query term, occurrences).  Each task then indexes its documents
block by block and answers every query on each block.  The query's short posting lists are summed into accumulators.
These act as one more iterator beside the long lists: spans of documents whose bounds cannot reach the best scores found
so far are skipped, and in the others a document is followed only as long as it can still get there.  Scores are
integers, so they do not depend on the order of summing or on how documents are dealt to tasks.

Queries are handled in lots of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.llm.common import materialize, numbered, power_of_two, read
from finishline.llm.tokens import slices

TOP = 50
LOT_CHARS = 4 << 20  # query text answered in one pass
BLOCK_POSTINGS = 1 << 21
SPAN_DOCS = 2048
SHORT_SHARE = 0.25  # lists are short while they hold fewer postings, in all, than this share of a block's documents

# Terms are runs of digits, ASCII letters and all characters beyond ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _term_counts(part) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, name and occurrences of each row's distinct terms, by row and name, and every row's number of terms."""
    starts, ends, first = part.words(_IN_TERM)
    names = part.hashes(starts, ends)
    sizes = np.diff(first)
    rows = np.repeat(np.arange(part.rows), sizes)
    order = np.lexsort((names, rows))
    rows, names = rows[order], names[order]
    heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (names[1:] != names[:-1]))) if len(rows) else order
    return rows[heads], names[heads], np.diff(np.append(heads, len(rows))), sizes


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document: its length and which of the sorted ``terms`` it holds."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows, names, counts, sizes = _term_counts(part)
                at = np.minimum(np.searchsorted(known.value, names), len(known.value) - 1)
                wanted = known.value[at] == names
                rows, at, counts = rows[wanted], at[wanted], counts[wanted]
                offsets = pa.array(np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part.first : part.first + part.rows], pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(at.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                ], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


class Block:
    """The posting lists of some documents, in order of doc_id, with each list's highest gain per span of documents."""

    def __init__(self, table: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        table = table.sort_by([("doc_id", "ascending")])  # nulls come last
        self.ids = table.column("doc_id").combine_chunks()
        lists = [table.column(c).combine_chunks() for c in ("terms", "counts")]
        terms, counts = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        docs = np.repeat(np.arange(len(table)), np.diff(lists[0].offsets.to_numpy()))
        length = 50 + 50 * table.column("n_terms").to_numpy() * n_docs // max(1, n_terms)
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.gains = docs[order], gains[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.spans = -(-len(table) // SPAN_DOCS)
        self.bounds = np.zeros((len(weights), self.spans), dtype=np.int64)
        np.maximum.at(self.bounds, (terms, docs // SPAN_DOCS), gains)

    def best(self, terms: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all of the block's ``top`` that score above 0 and at least ``floor``."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        terms = terms[np.argsort(sizes, kind="stable")]
        cut = int(np.searchsorted(np.cumsum(np.sort(sizes)), SHORT_SHARE * len(self.ids), side="right"))
        short, long = terms[:cut], terms[cut:]
        # Short lists, a term at a time.
        docs = np.concatenate([self.docs[self.starts[t] : self.starts[t + 1]] for t in short] or [self.docs[:0]])
        gains = np.concatenate([self.gains[self.starts[t] : self.starts[t + 1]] for t in short] or [self.gains[:0]])
        order = np.argsort(docs, kind="stable")
        docs, gains = docs[order], gains[order]
        if len(docs):
            heads = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
            docs, gains = docs[heads], np.add.reduceat(gains, heads)
        floor = max(floor, 1)
        if len(gains) >= top:
            floor = max(floor, int(np.partition(gains, -top)[-top]))
        # Then spans of documents, over the accumulators and the long lists together.
        long = long[np.argsort(-self.bounds[long].max(axis=1, initial=0), kind="stable")]
        edges = np.searchsorted(docs, np.arange(self.spans + 1) * SPAN_DOCS)
        found_docs, found_scores = [], []
        for span in np.argsort(-self.bounds[long].sum(axis=0), kind="stable").tolist():
            own = slice(edges[span], edges[span + 1])
            rest = np.append(np.cumsum(self.bounds[long, span][::-1])[::-1], 0)
            if rest[0] + gains[own].max(initial=0) < floor:
                continue
            first = span * SPAN_DOCS
            score = np.zeros(min(SPAN_DOCS, len(self.ids) - first), dtype=np.int64)
            score[docs[own] - first] = gains[own]
            alive = None  # documents that can still reach the floor, once they are few
            for i, t in enumerate(long.tolist()):
                a, b = self.starts[t], self.starts[t + 1]
                if alive is None:
                    a, b = a + np.searchsorted(self.docs[a:b], [first, first + SPAN_DOCS])
                    score[self.docs[a:b] - first] += self.gains[a:b]
                    left = np.flatnonzero(score + rest[i + 1] >= floor)
                    if 8 * len(left) < len(score):
                        alive = left
                else:
                    at = a + np.searchsorted(self.docs[a:b], alive + first)
                    at = np.minimum(at, b - 1)
                    hit = self.docs[at] == alive + first
                    score[alive[hit]] += self.gains[at[hit]]
                    alive = alive[score[alive] + rest[i + 1] >= floor]
                if alive is not None and not len(alive):
                    break
            alive = np.arange(len(score)) if alive is None else alive
            alive = alive[score[alive] >= floor]
            found_docs.append(alive + first)
            found_scores.append(score[alive])
            if sum(map(len, found_scores)) >= top:
                floor = max(floor, int(np.partition(np.concatenate(found_scores), -top)[-top]))
        if not found_docs:
            return docs[:0], gains[:0]
        return np.concatenate(found_docs), np.concatenate(found_scores)


def _first(table: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows with the highest scores, ties by ascending doc_id, null ones last."""
    return table.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, top)


def _search_lot(docs: DataFrame, items: pa.Table, top: int) -> DataFrame | None:
    """(item, doc_id, score): for each item of the lot, at least its ``top`` documents."""
    found = [(part.first + rows, names) for part in slices(items.column("text")) for rows, names, *_ in [_term_counts(part)]]
    rows, names = (np.concatenate(x) for x in zip(*found))
    terms, at = np.unique(names, return_inverse=True)
    if not len(terms):
        return None
    numbers = items.column("row").to_numpy()
    heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))  # a row's terms stand together
    queries = list(zip(numbers[rows[heads]].tolist(), np.split(at, heads[1:])))
    held = materialize(postings(docs, terms), "ranked_search", "postings")
    n_docs, n_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    for t, n in held.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row a query term
        weights[t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    model = docs.sparkSession.sparkContext.broadcast((weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = model.value
        best: dict[int, pa.Table] = {}

        def answer(some: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(some), weights, n_docs, n_terms)
            for item, terms in queries:
                old = best.get(item)
                floor = old.column("score")[-1].as_py() if old is not None and len(old) == top else 0
                places, scores = block.best(terms, top, floor)
                if len(places):
                    new = pa.table({"doc_id": block.ids.take(pa.array(places)), "score": pa.array(scores)})
                    best[item] = _first(pa.concat_tables([old, new]) if old is not None else new, top)

        some, size = [], 0
        for batch in batches:
            some.append(batch)
            size += len(batch.column("terms").flatten()) + len(batch)
            if size >= BLOCK_POSTINGS:
                answer(some)
                some, size = [], 0
        if some:
            answer(some)
        for item, table in best.items():
            yield from table.append_column("item", pa.array(np.full(len(table), item))).select(
                ["item", "doc_id", "score"]
            ).combine_chunks().to_batches()

    found = held.where("n_terms > 0").mapInArrow(search, "item long, doc_id long, score long")
    # Every task gives up to ``top`` rows an item; on a large corpus they are first reduced in parts.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = power_of_two(n_docs / (1 << 22))
    if parts > 1:
        split = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).orderBy(*order)
        found = found.withColumn("place", F.row_number().over(split)).where(F.col("place") <= top).drop("place")
    return found


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id (an integer) and text, ``items`` has item_id and text; other columns are ignored.  Only scores
    above 0 count, and equal ones are ranked by ascending doc_id, null ones last.  An item without terms, or whose
    terms occur nowhere, gets no rows.  Repeated items are answered each, repeated documents ranked each.  Null and
    empty texts hold no terms.  Empty tables give an empty result.
    """
    queries = numbered(items.select("item_id", "text"), "ranked_search")
    queries = queries.select("row", "input.*")
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    lots = -(-chars // LOT_CHARS)
    results = []
    for lot in range(lots):
        some = queries.where(F.pmod(F.xxhash64("row"), F.lit(lots)) == lot).select("row", "text").toArrow()
        if len(some):
            results.append(_search_lot(docs, some, top))
    results = [r for r in results if r is not None]
    if not results:
        return queries.where("false").selectExpr("item_id", "1 as rank", "1L as doc_id", "1L as score")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(queries, ranked["item"] == queries["row"]).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
