"""Similarity join of documents on their sets of word n-grams, with prefix trees.

All n-grams get one global order.  Two sets can only be similar enough if they share a certain part of their first
n-grams in that order.  So documents are brought together by those n-grams alone, as narrow rows, and a few that are
common by chance connect nothing; whole sets are sent only for documents that may have a partner, once each, to the task
that joins their family in a prefix tree.  Documents with equal sets take part as one.

A half of all n-grams, chosen by name, comes first, and within it the rare ones, from counts over the whole corpus.  As
the first n-grams are about a fifth of a set, the other half need not be counted.  N-grams known to occur only once are
not sent at all.

A family too large for one task is dealt to several.  Its most typical sets go to each of them, which connects most of a
dense family; n-grams whose documents are all connected are then done.  What is left after ``ROUNDS`` such steps is
compared part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.llm.common import components, cutoff, materialize, power_of_two, read
from finishline.llm.ngram_model import LEVEL_BASE, build_filter
from finishline.llm.set_trie import similar_sets
from finishline.llm.tokens import Slice, mix, range_names, slices

SHINGLE_WORDS = 4
PERCENT = 85
MERGE_ROWS = 1 << 20
FAMILY_TOKENS = 1 << 21
CENTRES = 8
ROUNDS = 2
FILTER_BYTES = 32 << 20
COMMON_PART = 20  # similar sets have at least 1/20 of their n-grams in common among the first ones
FEW_ROWS = 8  # an n-gram of no more documents is looked at pair by pair
FILTER_BITS = 8  # for each entry; a wrong answer only costs time here
RARE_COUNT = 8  # n-grams counted less often than this, but more than once, have one level
LATE = np.uint64(1 << 63)  # a token: whether it is of the later half, its level of frequency, then the start of its name
LEVEL_SHIFT, LEVELS = np.uint64(58), 32


def _shingles(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and name of every n-gram of a slice, repeats included; a shorter text is one n-gram."""
    starts, ends, first = part.words()
    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    left = np.arange(count.sum()) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    right = np.minimum(left + width, np.repeat(first[1:], count))
    return np.repeat(np.arange(part.rows), count), range_names(part.hashes(starts, ends), left, right)


def _early(names: np.ndarray) -> np.ndarray:
    """Whether n-grams are of the half that comes first."""
    return names & np.uint64(1) == 0


def repeated_shingles(docs: DataFrame, width: int) -> tuple[DataFrame, int]:
    """(name, count) of early n-grams seen more than once, and how many leading bits of a name were compared.

    Each task sums its own first.  Names are dealt by their leading bits, and only the next 32 are sent.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = power_of_two(size / (32 << 20), 16)
    lead = buckets.bit_length() - 1

    def emit(held: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(names >> np.uint64(64 - lead), np.arange(buckets + 1, dtype=np.uint64))
        names = (names >> np.uint64(32 - lead)).astype(np.uint32)
        full = np.flatnonzero(np.diff(cuts))
        packed = [pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()) for x in (names, counts.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *packed], ["bucket", "names", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                names = _shingles(part, width)[1]
                held.append(names[_early(names)])
                rows += len(held[-1])
                if rows >= MERGE_ROWS:
                    yield emit(held)
                    held, rows = [], 0
        if held:
            yield emit(held)

    def merge(table: pa.Table) -> pa.Table:
        names, counts = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in (("names", np.uint32), ("counts", np.int32))
        )
        order = np.argsort(names, kind="stable")
        names, counts = names[order], counts[order].astype(np.int64)
        heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        names, counts = names[heads], np.add.reduceat(counts, heads)
        names, counts = names[counts > 1].astype(np.uint64), counts[counts > 1]
        bucket = np.uint64(table.column("bucket")[0].as_py())
        names = (bucket << np.uint64(64 - lead)) | (names << np.uint64(32 - lead))
        return pa.table({"name": names.view(np.int64), "count": counts})

    found = docs.select("text").mapInArrow(count, "bucket int, names binary, counts binary").groupBy("bucket").applyInArrow(
        merge, "name long, count long"
    )
    return materialize(found, "ngram_join", "repeated"), 32 + lead


class Order:
    """The global order of n-grams: the early half first, by frequency where the filter knows it, then by name."""

    def __init__(self, repeated: DataFrame, compared_bits: int, filter_bytes: int):
        coarse = F.when(F.col("count") < RARE_COUNT, 2).otherwise(F.expr(f"count div {RARE_COUNT // 4}")).cast("long")
        entries = repeated.select("name", "count", coarse.alias("coarse"))
        levels = entries.withColumn("levels", F.expr(f"1 + floor(ln(coarse / 2) / ln({LEVEL_BASE}) + 1e-9)"))
        least = cutoff(levels, "count", "levels", filter_bytes * 8 / FILTER_BITS)
        kept = entries.where(F.col("count") >= least).select("name", F.col("coarse").alias("count"))
        self.counts = build_filter(kept, filter_bytes, entry_bits=FILTER_BITS)
        self.mask = np.uint64(2**64 - 2 ** (64 - compared_bits))
        self.complete = least <= 2 and self.counts.least <= 2  # all repeated n-grams of the early half are known

    def sets(self, rows: np.ndarray, names: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' distinct tokens, in order within each row, and where each row begins."""
        early = _early(names)
        level = np.full(len(names), LATE >> LEVEL_SHIFT)
        level[early] = np.minimum(self.counts.levels(names[early] & self.mask), LEVELS - 1).astype(np.uint64)
        tokens = (level << LEVEL_SHIFT) | (names >> np.uint64(64 - 58))
        order = np.lexsort((tokens, rows))
        rows, tokens = rows[order], tokens[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (tokens[1:] != tokens[:-1])) if len(rows) else np.zeros(0, bool)
        rows, tokens = rows[new], tokens[new]
        return tokens, np.searchsorted(rows, np.arange(n_rows + 1))


def _totals(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each row's values, modulo 2**64."""
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[begins])


def _text_names(rows: np.ndarray, names: np.ndarray, n_rows: int) -> np.ndarray:
    """A 64-bit name for each row's n-grams with repeats, found without ordering them."""
    return _totals(mix(names), np.searchsorted(rows, np.arange(n_rows + 1)))


def _set_names(tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit names for each row's set."""
    return _totals(mix(tokens), begins).view(np.int64), _totals(mix(~tokens), begins).view(np.int64)


def _first_tokens(docs: DataFrame, order, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, k1, k2, text_name, rare, first) of each document.

    ``first`` has the tokens that a partner must share some of, without those known to be in no other text; ``rare`` is
    the share of rare ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                rows, names = _shingles(part, width)
                tokens, begins = order.value.sets(rows, names, part.rows)
                sizes = np.diff(begins)
                row = np.repeat(np.arange(part.rows), sizes)
                # ``percent`` of a set must be in common, so n of the first others + n tokens are.
                others = sizes[row] - -(-percent * sizes[row] // 100)
                early = np.arange(len(tokens)) - begins[row] < others + 1 + sizes[row] // COMMON_PART
                rare = np.bincount(row[early & (tokens >> LEVEL_SHIFT < 2)], minlength=part.rows) / np.maximum(sizes, 1)
                if order.value.complete:
                    early &= tokens >> LEVEL_SHIFT > 0
                offsets = np.append(0, np.cumsum(early))[begins]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part.first : part.first + part.rows], pa.array(sizes),
                    *map(pa.array, _set_names(tokens, begins)),
                    pa.array(_text_names(rows, names, part.rows).view(np.int64)), pa.array(rare),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens[early].view(np.int64))),
                ], ["doc_id", "n_shingles", "k1", "k2", "text_name", "rare", "first"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, k1 long, k2 long, text_name long, rare double, first array<long>"
    )


def _whole_sets(docs: DataFrame, order, wanted, width: int) -> DataFrame:
    """(k1, k2, tokens) of the documents whose text's name may be among the ``wanted``; each task sends a set once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for part in slices(batch.column("text")):
                rows, names = _shingles(part, width)
                if wanted.value.least <= 2:
                    known = (wanted.value.levels(_text_names(rows, names, part.rows)) > 0)[rows]
                    rows, names = rows[known], names[known]
                tokens, begins = order.value.sets(rows, names, part.rows)
                k1, k2 = _set_names(tokens, begins)
                rows = [r for r in np.flatnonzero(np.diff(begins) > 0).tolist() if int(k1[r]) not in sent]
                rows = list({int(k1[r]): r for r in rows}.values())
                sent.update(k1[rows].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(k1[rows]), pa.array(k2[rows]),
                    pa.array([tokens[begins[r] : begins[r + 1]].tobytes() for r in rows], pa.binary()),
                ], ["k1", "k2", "tokens"])

    return docs.select("text").mapInArrow(run, "k1 long, k2 long, tokens binary")


def _families(index: DataFrame, percent: int) -> DataFrame:
    """(row, family) of rows that may have a partner, from ``index`` (row, size, token).

    Two partners share at least as many tokens as the smaller one's part.
    """
    part = lambda size: 1 + F.floor(size / COMMON_PART)
    for _ in range(2):
        several = index.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        met = index.drop("n", "often").join(several, "token")
        often = met.groupBy("row").agg(
            F.count(F.lit(1)).alias("shared"), F.count_if(F.col("n") > FEW_ROWS).alias("often"), F.first("size").alias("s")
        )
        possible = often.where(F.col("shared") >= part(F.floor(F.col("s") * percent / 100))).select("row", "often")
        index = materialize(met.join(possible, "row"), "ngram_join", "met")
    few = index.where(F.col("n") <= FEW_ROWS)
    side = lambda x: few.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("row", "size", "often")))
    pairs = side("a").join(side("b"), "token").where("row_a < row_b").groupBy("row_a", "row_b").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("size_a", "size_b", "often_a", "often_b"))
    )
    low, high = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = pairs.where(
        (100 * low >= percent * high) & (F.col("n") + F.least("often_a", "often_b") >= part(low))
    ).select(F.col("row_a").alias("a"), F.col("row_b").alias("b"))
    many = index.where(F.col("n") > FEW_ROWS).select("token", "row")
    heads = many.groupBy("token").agg(F.min("row").alias("head"))
    edges = pairs.unionByName(many.join(heads, "token").select(F.col("row").alias("a"), F.col("head").alias("b")))
    return components(edges, "ngram_join").withColumnsRenamed({"node": "row", "root": "family"})


def _dealt(members: DataFrame, total: int, step: int, family_tokens: int) -> DataFrame:
    """(bucket, family, row, k1, k2): the tasks that a family's sets go to."""
    sized = members.join(members.groupBy("family").agg(F.sum("n_shingles").alias("size")), "family")
    buckets = max(1, round(total / family_tokens))
    keep = ["family", "row", "k1", "k2"]
    small = sized.where(F.col("size") <= family_tokens).select(F.expr(f"pmod(xxhash64(family), {buckets})").alias("bucket"), *keep)
    large = sized.where(F.col("size") > family_tokens).withColumn("parts", F.ceil(2 * F.col("size") / family_tokens))
    own = F.pmod(F.xxhash64("row", F.lit(step)), "parts")
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    if step < ROUNDS:
        typical = Window.partitionBy("family").orderBy("rare" if step == 0 else F.xxhash64("row", F.lit(step)), "row")
        centres = large.withColumn("place", F.row_number().over(typical)).where(F.col("place") <= CENTRES).drop("place")
        part = large.withColumn("part", own).unionByName(centres.withColumn("part", F.explode(every)))
        key = F.xxhash64("family", "part")
    else:
        part = large.withColumn("own", own).withColumn("part", F.explode(every))
        key = F.xxhash64("family", F.least("own", "part"), F.greatest("own", "part"))
    return small.unionByName(part.select(key.alias("bucket"), *keep))


def _joined(sets: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between rows of one bucket and family."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("row", "ascending")])
        family, row = (table.column(c).to_numpy() for c in ("family", "row"))
        new = np.append(True, row[1:] != row[:-1])  # a set may come more than once
        table, family, row = table.filter(pa.array(new)), family[new], row[new]
        a, b = [], []
        for at in np.split(np.arange(len(row)), np.flatnonzero(family[1:] != family[:-1]) + 1):
            sets = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in table.column("tokens")[at[0] : at[-1] + 1]]
            rare = [np.searchsorted(s, 1 << 58) / len(s) for s in sets]
            order = np.argsort(rare, kind="stable")
            for i, j in similar_sets([sets[k] for k in order], percent):
                a.append(row[at[order[i]]])
                b.append(row[at[order[j]]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return sets.join(dealt, ["k1", "k2"]).select("bucket", "family", "row", "tokens").groupBy("bucket").applyInArrow(
        join, "a long, b long"
    )


def similar_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, family_tokens: int = FAMILY_TOKENS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of ``percent`` or more of their word n-grams.

    ``docs`` has doc_id and text; other columns are ignored.  Returns for each input row doc_id, n_shingles (distinct
    n-grams) and component_id, the smallest doc_id of its group.  A text with fewer words than ``width`` is one n-gram;
    null texts and those without words have none and no partner.  Repeated rows fall into one group.  A null doc_id names a
    group only if it has no other.  An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    repeated, compared = repeated_shingles(docs, width)
    order = context.broadcast(Order(repeated, compared, filter_bytes))
    marked = materialize(
        _first_tokens(docs, order, width, percent).withColumn("row", F.monotonically_increasing_id()), "ngram_join", "first"
    )
    alone = marked.where("size(first) = 0")
    met = marked.where("size(first) > 0")
    # Equal sets take part once, under their first row.
    heads = materialize(
        met.groupBy("k1", "k2").agg(F.min(F.struct("row", "n_shingles", "text_name", "rare", "first")).alias("h")).select("k1", "k2", "h.*"),
        "ngram_join", "heads",
    )
    index = heads.select("row", F.col("n_shingles").alias("size"), F.explode("first").alias("token"))
    links = None
    for step in range(ROUNDS + 1):
        members = materialize(heads.drop("first").join(_families(index, percent), "row"), "ngram_join", "members")
        total = members.agg(F.sum("n_shingles")).first()[0]
        if total is None:
            break
        names = members.select(F.col("text_name").alias("name"), F.lit(2).cast("long").alias("count"))
        wanted = context.broadcast(build_filter(names, filter_bytes))
        dealt = _dealt(members, total, step, family_tokens)
        found = materialize(_joined(_whole_sets(docs, order, wanted, width), dealt, percent), "ngram_join", "links")
        links = found if links is None else links.unionByName(found)
        large = members.groupBy("family").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > family_tokens)
        if step == ROUNDS or large.isEmpty():
            break
        # Tokens whose rows are all connected are done.
        left = index.join(members.join(large, "family").select("row"), "row").join(
            components(links, "ngram_join"), F.col("row") == F.col("node"), "left"
        ).select("row", "size", "token", F.coalesce("root", "row").alias("root"))
        apart = left.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        index = materialize(left.join(apart, "token").select("row", "size", "token"), "ngram_join", "index")
    grouped = met.join(heads.select("k1", "k2", F.col("row").alias("head")), ["k1", "k2"])
    if links is not None:
        roots = components(links, "ngram_join")
        grouped = grouped.join(roots, F.col("head") == F.col("node"), "left").withColumn("head", F.coalesce("root", "head"))
    named = grouped.groupBy("head").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "head").select("doc_id", "n_shingles", "component_id").unionByName(
        alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def similar_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id reachable through documents that share most of their word 4-grams."""
    return similar_documents(read(spark, root, "documents"))
