"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Word and word-pair counts of the whole training part are summed in Spark by
64-bit name.  Pairs seen at least twice go into a Bloom filter by quantised
count: a pair whose count has level q is entered q times, once per level, so a
reader recovers the level by probing upward until a probe fails.  The filter is
built in segments and never exceeds ``filter_bytes``.

A word follows its predecessor u with probability

    (1 - PAIR_WEIGHT * seen(u) / n(u)) * share(word) + PAIR_WEIGHT * c(u, word) / n(u)

where c is the least count of the pair's level, seen(u) the sum of c over all
words, n(u) the count of u, and share the word's smoothed share of the corpus.
These add up to one over all words.  A text's log probability is thus a sum of
one part for each word and one more for each known pair.  Parts of frequent
words come from a bounded table sent to every worker, and those of their pairs
from the filter.  The names of other words and pairs are sent, packed, to the
task that holds their range of the model, so what is known grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finishline.llm.common import cutoff, in_fold, materialize, power_of_two, read
from finishline.llm.tokens import mix, slices
from finishline.session import broadcast_if_small

END = np.uint64(0x0123456789ABCDEF)  # name of the token that closes each text
START = np.uint64(0xFEDCBA9876543210)  # stands before the first word; never counted as a token
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

LEVEL_BASE = 1.5
PAIR_WEIGHT = 0.75  # share of a context's seen pairs that is trusted
SHARE = 0.5  # added to every word's count
HEAD_WORDS = 1 << 18
FILTER_BYTES = 32 << 20
BITS_PER_ENTRY = 16
GUARDS = 2  # further entries of each pair, as a pair taken for a known one adds to the total of one
BUCKET_TEXT = 8 << 20  # characters of text for each range of the model
MERGE_ROWS = 1 << 20
TASK_NAMES = 1 << 22  # names looked up by one task
RANGE_ROWS = 1 << 11  # neighbouring texts whose looked-up sums travel together


def _tokens(part) -> tuple[np.ndarray, np.ndarray]:
    """Names of a slice's tokens, each text closed by END, and the index where each row begins."""
    starts, ends, first = part.words()
    names = np.insert(part.hashes(starts, ends), first[1:], END)
    return names, first + np.arange(len(first))


def _pairs(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Pair names: the upper halves of the names of a token's predecessor and of the token."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[begins[:-1]] = START
    return (before & HIGH) | (names >> np.uint64(32))


class FrequentPairs:
    """Short names for pairs of frequent words, from each word's place among them.

    Places follow frequency, and the lower bits, which choose the range of the model, are spread evenly.  Both make
    such names take far less room than others when packed.  As in other pair names, the upper half of a word's name
    stands for the word.
    """

    def __init__(self, names: np.ndarray, often: np.ndarray):
        """``names`` of frequent words, and how ``often`` each occurs."""
        halves = (names >> np.uint64(32))[np.argsort(-often, kind="stable")]
        self.halves, self.places = np.unique(halves, return_index=True)
        self.bits = np.uint64(len(names).bit_length())

    def place(self, halves: np.ndarray) -> np.ndarray:
        """The place of the word that each upper half stands for; -1 for other words."""
        at = np.minimum(np.searchsorted(self.halves, halves), len(self.halves) - 1)
        return np.where(self.halves[at] == halves, self.places[at], -1)

    def names(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Names of the pairs of words at the given places."""
        first, second = first.astype(np.uint64), second.astype(np.uint64)
        spread = (second + first * np.uint64(0x9E3779B1)) & ((np.uint64(1) << self.bits) - np.uint64(1))
        return (first << self.bits) | spread

    def short(self, names: np.ndarray) -> np.ndarray:
        """Which names are of this kind."""
        return names >> (np.uint64(2) * self.bits) == 0


def _summed(names: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct names in order, with each count summed."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    heads = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
    return names[heads], *(np.add.reduceat(c[order], heads) if len(heads) else c for c in counts)


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    """The range of the model that holds a word or pair; both halves of the name count."""
    return (((names & LOW) + np.uint64(2) * (names >> np.uint64(32))) & np.uint64(buckets - 1)).astype(np.int32)


def _bucket_of(name: str, buckets: int) -> Column:
    """``_bucket`` as a column expression."""
    return F.expr(f"cast((({name} & {LOW}L) + 2 * shiftrightunsigned({name}, 32)) & {buckets - 1}L as int)")


def _planes(array: np.ndarray) -> bytes:
    """An array, compressed: the first bytes of all its values, then the second and so on, as bytes alike pack best."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _from_planes(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The array held by each row of a column of ``_planes``."""
    size = np.dtype(kind).itemsize
    return [
        np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)
        for planes in (
            pa.decompress(held[8:], int.from_bytes(held[:8], "little"), codec="zstd") for held in column.to_pylist()
        )
    ]


def _by_bucket(
    bucket: np.ndarray, steps: list[np.ndarray], plain: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """The buckets that occur, how many values fall into each, and the bytes of each bucket's part of every array.

    Those of ``steps`` are stored as steps from one value to the next, which compress far better where values are in
    order.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    cuts = np.append(heads, len(bucket))
    columns = []
    for i, array in enumerate([*steps, *plain]):
        array = array[order]
        if i < len(steps):
            array[1:] -= np.where(bucket[1:] == bucket[:-1], array[:-1], 0).astype(array.dtype)
        columns.append(pa.array([_planes(array[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()))
    return bucket[heads], np.diff(cuts), columns


def _packed(buckets: int, names: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """The buckets that names fall into, how many fall into each, and the bytes of each bucket's names and values.

    Names are stored as upper and lower halves; all but the lower ones are steps.
    """
    upper, lower = (names >> np.uint64(32)).astype(np.uint32), names.astype(np.uint32)
    bucket, n, (upper, *values, lower) = _by_bucket(_bucket(names, buckets), [upper, *values], [lower])
    return bucket, n, [upper, lower, *values]


def _unpacked_names(table: pa.Table) -> np.ndarray:
    """All names of packed rows with columns ``upper`` and ``lower``."""
    upper = _unpacked(table.column("upper"), np.uint32).astype(np.uint64)
    lower = [np.zeros(0, np.uint32), *_from_planes(table.column("lower"), np.uint32)]
    return (upper << np.uint64(32)) | np.concatenate(lower)


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a packed column of steps."""
    parts = [np.cumsum(steps, dtype=kind) for steps in _from_planes(column, kind)]
    return np.concatenate([np.zeros(0, kind), *parts])


def _levels(counts: np.ndarray) -> np.ndarray:
    """Quantised log-frequency of counts of two or more: 1 for the smallest."""
    return 1 + np.floor(np.log(counts / 2) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _probe(names: np.ndarray, level: int, words_per_segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word and the bits in it that stand for a name at a level."""
    spread = mix(names + np.uint64((level * 0x9E3779B97F4A7C15) % 2**64))
    # The segment follows from the name alone, so all its levels are built in one task.
    segment = (mix(names) >> np.uint64(40)) % np.uint64(segments)
    word = segment * np.uint64(words_per_segment) + (spread >> np.uint64(32)) % np.uint64(words_per_segment)
    bits = np.zeros(len(names), dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((spread >> np.uint64(shift)) & np.uint64(63))
    return word, bits


class CountFilter:
    """Read access to the filter's bits.  Names with counts below ``least`` were not entered."""

    def __init__(self, bits: np.ndarray, segments: int, least: int = 2, guards: int = 0):
        self.bits, self.segments, self.least, self.guards = bits, segments, least, guards

    def levels(self, names: np.ndarray) -> np.ndarray:
        """The level of each name's count; 0 for names that were not entered."""
        level = np.zeros(len(names), dtype=np.int64)
        left = np.arange(len(names))
        step = 1 - self.guards
        while len(left) and step < 64:
            word, bits = _probe(names[left], step, len(self.bits) // self.segments, self.segments)
            left = left[self.bits[word] & bits == bits]
            level[left] = step
            step += 1
        return np.maximum(level, 0)

    def counts(self, names: np.ndarray) -> np.ndarray:
        """Approximate counts; 0 for names that were not entered."""
        level = self.levels(names)
        return np.where(level > 0, 2 * LEVEL_BASE ** (level - 0.5), 0.0)


def _as_read(count: str) -> Column:
    """The least count of the level of an exact count of two or more."""
    return 2 * F.pow(F.lit(LEVEL_BASE), F.floor(F.log(F.col(count) / 2) / float(np.log(LEVEL_BASE)) + 1e-9))


def count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """Counts of every word and of every pair seen twice or more: (n, gram, trained, total).

    ``docs`` has ``text`` and ``trained``; ``trained`` counts rows of the training part only, ``total`` all rows.  Pairs
    have a total of 0.
    Each task sums its own tokens first and sends packed runs of names, so a frequent word costs one entry a task.
    """
    def emit(n: int, names: np.ndarray, trained: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        names, trained, total = _summed(names, trained, total)
        full, _, packed = _packed(buckets, names, trained.astype(np.int32), total.astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(full), n, np.int32)), pa.array(full), *packed],
            ["n", "bucket", "upper", "lower", "trained", "total"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {1: [], 2: []}
        rows = 0
        for batch in batches:
            learn = batch.column("trained").to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch.column("text")):
                names, begins = _tokens(part)
                used = np.repeat(learn[part.first : part.first + part.rows], np.diff(begins))
                held[1].append(_summed(names, used, np.ones_like(used)))
                pairs = _pairs(names, begins)[used > 0]
                held[2].append((pairs, np.ones(len(pairs), np.int64), np.zeros(len(pairs), np.int64)))
                rows += len(names)
                if rows >= MERGE_ROWS:
                    for n, parts in held.items():
                        yield emit(n, *map(np.concatenate, zip(*parts)))
                        parts.clear()
                    rows = 0
        for n, parts in held.items():
            if parts:
                yield emit(n, *map(np.concatenate, zip(*parts)))

    def merge(table: pa.Table) -> pa.Table:
        n = table.column("n")[0].as_py()
        names, trained, total = _summed(
            _unpacked_names(table), *(_unpacked(table.column(c), np.int32).astype(np.int64) for c in ("trained", "total"))
        )
        if n > 1:
            often = trained > 1
            names, trained, total = names[often], trained[often], total[often]
        return pa.table({
            "n": pa.array(np.full(len(names), n, np.int32)), "gram": pa.array(names.view(np.int64)),
            "trained": pa.array(trained), "total": pa.array(total),
        })

    runs = docs.select("text", "trained").mapInArrow(
        count, "n int, bucket int, upper binary, lower binary, trained binary, total binary"
    )
    return runs.groupBy("n", "bucket").applyInArrow(merge, "n int, gram long, trained long, total long")


def build_filter(
    entries: DataFrame, filter_bytes: int = FILTER_BYTES, guards: int = 0, entry_bits: int = BITS_PER_ENTRY
) -> CountFilter:
    """A filter over ``entries`` (name long, count long, all counts two or more).

    Each name is entered ``guards`` more times, so that fewer others are taken for it, and each entry takes ``entry_bits``.
    At most ``filter_bytes`` are used: names with small counts stay out if the rest would not fit.
    """
    entries = entries.withColumn("levels", F.expr(f"{1 + guards} + floor(ln(count / 2) / ln({LEVEL_BASE}) + 1e-9)"))
    room = filter_bytes * 8 / entry_bits
    least = cutoff(entries, "count", "levels", room)
    kept = entries.where(F.col("count") >= least)
    used = kept.agg(F.sum("levels")).first()[0] or 1
    segments = power_of_two(used / (1 << 18))
    words = max(1, min(filter_bytes // 8, int(used * entry_bits / 64)) // segments)

    def segment_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name").to_numpy().view(np.uint64)
            segment = ((mix(names) >> np.uint64(40)) % np.uint64(segments)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment), batch.column("name"), batch.column("count")], ["segment", "name", "count"]
            )

    def fill(table: pa.Table) -> pa.Table:
        segment = table.column("segment")[0].as_py()
        names = table.column("name").to_numpy().view(np.uint64)
        levels = _levels(table.column("count").to_numpy())
        bits = np.zeros(words, dtype=np.uint64)
        for level in range(1 - guards, int(levels.max()) + 1):
            word, mask = _probe(names[levels >= level], level, words, segments)
            np.bitwise_or.at(bits, (word - np.uint64(segment * words)).astype(np.int64), mask)
        return pa.table({"segment": pa.array([segment], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    built = (
        kept.select("name", "count").mapInArrow(segment_of, "segment int, name long, count long")
        .groupBy("segment").applyInArrow(fill, "segment int, bits binary")
    )
    bits = np.zeros((segments, words), dtype=np.uint64)
    for row in built.collect():  # at most filter_bytes in all
        bits[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint64)
    return CountFilter(bits.reshape(-1), segments, least, guards)


def _record(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Rows with some of a schema's columns; the others are null."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([
        columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema
    ], schema=schema)


def _bonus(count: Column, context: Column, seen: Column, trained: Column, total: float) -> Column:
    """What a known pair adds to the log10 probability of its second word."""
    single = (trained + SHARE) / total * (1 - PAIR_WEIGHT * seen / context)
    return F.log10(1 + PAIR_WEIGHT * count / context / single)


def _with_frequent_words(pairs: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """``pairs`` with what their probability needs of frequent words, and ``common``: both words are frequent.

    ``first`` (a, context, seen, frequent) tells of words as contexts, ``second`` (b, word_trained, frequent) of words
    after one; their frequent words are of bounded number.
    """
    half = F.shiftrightunsigned("gram", 32)
    frequent = lambda side: F.broadcast(side.where("frequent").drop("frequent"))
    pairs = pairs.select("gram", "trained", half.alias("a"), F.expr(f"gram & {LOW}L").alias("b"))
    return pairs.join(frequent(first), "a", "left").join(frequent(second), "b", "left").withColumn(
        "common", F.expr("context is not null and word_trained is not null")
    )


def _with_rare_words(pairs: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Fill in what ``_with_frequent_words`` left open; pairs are shuffled by their rare words only, so no key is hot."""
    apart = -1 - F.shiftrightunsigned("gram", 1)  # a key without partner, different for each pair
    for key, side, values in (("a", first, ["context", "seen"]), ("b", second, ["word_trained"])):
        side = side.select(F.col(key).alias("key"), *(F.col(v).alias(f"rare_{v}") for v in values))
        pairs = pairs.withColumn("key", F.when(F.col(values[0]).isNull(), F.col(key)).otherwise(apart)).join(
            side, "key", "left"
        ).withColumns({v: F.coalesce(v, f"rare_{v}") for v in values}).drop("key", *(f"rare_{v}" for v in values))
    return pairs


def _looked_up(requests: DataFrame, model: DataFrame) -> DataFrame:
    """(row, known, base, score): what the requested names add to each row, for rows that any was found for.

    ``requests`` holds packed names and ``rows`` by bucket, ``model`` has bucket, name, known, base and score.  A
    bucket with many requests is dealt to several tasks, each with a copy of its part of the model.  The model is sent
    packed.  Each task returns its sums packed, by range of rows, and those of a range are added up together.  Instead
    of a score, what it adds to the base is sent: one of the two is mostly zero.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("name")
            held.clear()
            bucket, names, known, base, score = (
                table.column(c).to_numpy() for c in ("bucket", "name", "known", "base", "score")
            )
            names = names.view(np.uint64)
            bucket, _, columns = _by_bucket(
                bucket, [(names >> np.uint64(32)).astype(np.uint32)],
                [names.astype(np.uint32), known.astype(np.int8), base, score - base],
            )
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket), *columns], ["bucket", "upper", "lower", "known", "base", "more"]
            )

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= MERGE_ROWS:
                yield packed()
        if held:
            yield packed()

    crowded = requests.groupBy("bucket").agg(F.ceil(F.sum("n") / TASK_NAMES).alias("parts")).where("parts > 1")
    crowded = broadcast_if_small(crowded)
    parts = F.coalesce("parts", F.lit(1))
    asked = requests.join(crowded, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("rows"), parts).alias("part"), "rows", "upper", "lower"
    )
    model = model.select("bucket", "name", "known", "base", "score").mapInArrow(
        pack, "bucket int, upper binary, lower binary, known binary, base binary, more binary"
    )
    held = model.join(crowded, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
        "upper", "lower", "known", "base", "more",
    )
    kinds = {"known": np.int8, "base": np.float64, "more": np.float64}

    def add(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows, names = _unpacked(asked.column("rows"), np.int64), _unpacked_names(asked).view(np.int64)
        model = _unpacked_names(held).view(np.int64)
        order = np.argsort(model)
        model = model[order]
        if len(model) and len(names):
            at = np.minimum(np.searchsorted(model, names), len(model) - 1)
            found = np.flatnonzero(model[at] == names)
            rows, at = rows[found], order[at[found]]
        else:
            rows, at = rows[:0], np.zeros(0, np.int64)
        values = (np.concatenate([np.zeros(0, kind), *_from_planes(held.column(c), kind)]) for c, kind in kinds.items())
        rows, *sums = _summed(rows, *(v[at].astype(np.result_type(v, np.int32)) for v in values))
        place = rows // RANGE_ROWS
        heads = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(rows) else np.zeros(0, np.int64)
        cuts = list(zip(heads, np.append(heads[1:], len(rows))))
        offsets = (rows - place * RANGE_ROWS).astype(np.int16)
        columns = {"offsets": offsets, "known": sums[0].astype(np.int32), "base": sums[1], "more": sums[2]}
        return pa.table({
            "place": pa.array(place[heads], pa.int64()),
            **{name: pa.array([_planes(c[a:b]) for a, b in cuts], pa.binary()) for name, c in columns.items()},
        })

    def total(table: pa.Table) -> pa.Table:
        place = table.column("place")[0].as_py()
        kinds = {"offsets": np.int16, "known": np.int32, "base": np.float64, "more": np.float64}
        offsets, known, *sums = (np.concatenate(_from_planes(table.column(c), kind)) for c, kind in kinds.items())
        offsets, known, base, more = _summed(offsets, known.astype(np.int64), *sums)
        rows = offsets.astype(np.int64) + place * RANGE_ROWS
        return pa.table({"row": rows, "known": known, "base": base, "score": base + more})

    return (
        asked.groupBy("bucket", "part").cogroup(held.groupBy("bucket", "part"))
        .applyInArrow(add, "place long, offsets binary, known binary, base binary, more binary")
        .groupBy("place").applyInArrow(total, "row long, known long, base double, score double")
    )


def score_texts(docs: DataFrame, head_words: int = HEAD_WORDS, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Score every text under a model learnt from the rows that are not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are ignored.  Returns one row per input row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability with
    single-word counts only) and score (log10 probability of the model).  A null or empty text has one token, its
    end.  A null ``held_out`` counts as training.  Repeated rows are scored and counted each.  With no training rows
    all scores are those of an empty vocabulary.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    buckets = power_of_two((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / BUCKET_TEXT, 16)
    counts = materialize(count_ngrams(docs.withColumn("trained", ~F.col("held_out")), buckets), "ngram_model", "counts")
    words, pairs = counts.where("n = 1"), counts.where("n = 2")
    known, n_train = words.where("trained > 0").agg(F.count("*"), F.sum("trained")).first()
    n_train = n_train or 0
    total = float(n_train + SHARE * (known + 1))
    least = cutoff(words.withColumn("one", F.lit(1)), "total", "one", head_words)

    # Words as contexts.  As many texts start as end.
    half = F.shiftrightunsigned("gram", 32)
    opening = F.when(F.col("gram") == int(END.view(np.int64)), int(START >> np.uint64(32)))
    before = words.select(half.alias("ctx"), "trained", (F.col("total") >= least).alias("frequent")).unionByName(
        words.select(opening.alias("ctx"), "trained", F.lit(True).alias("frequent")).where("ctx is not null")
    )
    contexts = materialize(
        before.groupBy("ctx").agg(F.max("trained").alias("trained"), F.max("frequent").alias("frequent")).join(
            pairs.groupBy(half.alias("ctx")).agg(F.sum(_as_read("trained")).alias("seen")), "ctx", "left"
        ).select(
            "ctx", "frequent", "trained", F.greatest("trained", "seen", F.lit(1.0)).alias("context"),
            F.coalesce("seen", F.lit(0.0)).alias("seen"),
        ), "ngram_model", "contexts",
    )
    by_word = words.withColumn("ctx", half).join(contexts.drop("frequent", "trained"), "ctx")
    head = by_word.where(F.col("total") >= least).select("gram", "trained", "total", "context", "seen")
    head = head.toArrow().sort_by("gram")  # at most head_words rows
    start = contexts.where(F.col("ctx") == int(START >> np.uint64(32))).first()

    # Only words seen twice are in pairs seen twice.
    as_first = contexts.where("seen > 0").select(F.col("ctx").alias("a"), "context", "seen", "frequent")
    as_second = contexts.where("trained > 1").select(
        F.col("ctx").alias("b"), F.col("trained").alias("word_trained"), "frequent"
    )
    joined = _with_frequent_words(pairs, as_first, as_second)
    counted = build_filter(joined.where("common").select(F.col("gram").alias("name"), F.col("trained").alias("count")),
                           filter_bytes, GUARDS)
    column = lambda name, last: np.append(head[name].to_numpy().astype(float), last)
    # What stands before a text is a context like frequent words.
    frequent_pairs = FrequentPairs(np.append(head["gram"].to_numpy().view(np.uint64), START), column("total", np.inf))
    model = docs.sparkSession.sparkContext.broadcast({
        "filter": counted, "short": frequent_pairs, "names": head["gram"].to_numpy(), "trained": column("trained", 0),
        "context": column("context", start["context"] if start else 1), "seen": column("seen", start["seen"] if start else 0),
    })

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        single = np.log10((m["trained"] + SHARE) / total)
        rest = np.log10(1 - PAIR_WEIGHT * m["seen"] / m["context"])
        n_head = len(m["names"])  # also the index of what stands before a text
        short = m["short"]
        head_place = short.place(np.append(m["names"].view(np.uint64), START) >> np.uint64(32))
        asked: list[tuple[np.ndarray, np.ndarray]] = []

        def requests() -> Iterator[pa.RecordBatch]:
            names, rows = (np.concatenate(a) for a in zip(*asked))
            asked.clear()
            is_short = short.short(names)
            for kind in (is_short, ~is_short):  # names of one kind pack best
                bucket, n, packed = _packed(buckets, names[kind], rows[kind])
                yield _record(
                    schema, bucket=pa.array(bucket), n=pa.array(n), upper=packed[0], lower=packed[1], rows=packed[2]
                )

        for batch in batches:
            numbers = batch.column("row").to_numpy()
            for part in slices(batch.column("text")):
                texts = slice(part.first, part.first + part.rows)
                names, begins = _tokens(part)
                row = np.repeat(numbers[texts], np.diff(begins))
                at = np.searchsorted(m["names"], names.view(np.int64))
                frequent = at < n_head
                frequent[frequent] = m["names"][at[frequent]] == names.view(np.int64)[frequent]
                at[~frequent] = -1
                before = np.append(n_head, at[:-1])
                before[begins[:-1]] = n_head
                base = np.where(frequent, single[at], 0.0)
                value = base + np.where(frequent, rest[at], 0.0)
                value[begins[:-1]] += rest[n_head]
                # Pairs of two words that have been seen in pairs at all.
                possible = ((before < 0) | (m["seen"][before] > 0)) & (~frequent | (m["trained"][at] > 1))
                pairs = _pairs(names, begins)
                common = np.flatnonzero(possible & frequent & (before >= 0))
                level = m["filter"].levels(pairs[common])
                hit, level = common[level > 0], level[level > 0]
                b = before[hit]
                count = np.minimum(2 * LEVEL_BASE ** (level - 1.0), m["seen"][b])
                value[hit] += np.log10(1 + PAIR_WEIGHT * count / m["context"][b] / 10 ** (base[hit] + rest[b]))
                if m["filter"].least > 2:
                    possible[hit] = False
                else:
                    possible[common] = False
                place = head_place[at]
                place[~frequent] = short.place(names[~frequent] >> np.uint64(32))
                place_before = np.append(head_place[n_head], place[:-1])
                place_before[begins[:-1]] = head_place[n_head]
                placed = np.flatnonzero(possible & (place >= 0) & (place_before >= 0))
                pairs[placed] = short.names(place_before[placed], place[placed])
                asked += [(names[~frequent], row[~frequent]), (pairs[possible], row[possible])]
                row_sum = lambda v: pa.array(np.add.reduceat(v, begins[:-1]))
                yield _record(
                    schema, row=pa.array(numbers[texts]), doc_id=batch.column("doc_id")[texts],
                    held_out=batch.column("held_out")[texts], n=pa.array(np.diff(begins)),
                    known=row_sum((frequent & (m["trained"][at] > 0)).astype(np.int64)), base=row_sum(base),
                    score=row_sum(value),
                )
                if sum(len(names) for names, _ in asked) >= MERGE_ROWS:
                    yield from requests()
        if asked:
            yield from requests()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = model.value["short"]
        for batch in batches:
            names = batch.column("name").to_numpy().view(np.uint64)
            names = short.names(short.place(names >> np.uint64(32)), short.place(names & LOW))
            yield batch.set_column(batch.schema.get_field_index("name"), "name", pa.array(names.view(np.int64)))

    rows = docs.withColumn("row", F.monotonically_increasing_id())
    id_type = docs.schema["doc_id"].dataType
    fields = (
        f"row long, doc_id {id_type.simpleString()}, held_out boolean, n long, known long, base double, score double, "
        "bucket int, upper binary, lower binary, rows binary"
    )
    schema = to_arrow_schema(StructType.fromDDL(fields))
    # Texts' sums and requests for the rest are written together, as they share row numbers.
    scored = materialize(rows.mapInArrow(score, fields), "ngram_model", "scored")

    share = F.log10((F.col("trained") + SHARE) / total)
    rare_words = by_word.where(F.col("total") < least).select(
        F.col("gram").alias("name"), (F.col("trained") > 0).cast("long").alias("known"), share.alias("base"),
        (share + F.log10(1 - PAIR_WEIGHT * F.col("seen") / F.col("context"))).alias("score"),
    )
    bonus = _bonus(_as_read("trained"), F.col("context"), F.col("seen"), F.col("word_trained"), total).alias("score")
    name = F.col("gram").alias("name")
    beyond_filter = joined.where(F.col("common") & (F.col("trained") < counted.least)).select(name, bonus)
    other_pairs = _with_rare_words(joined.where(~F.col("common")), as_first, as_second).select(name, bonus).unionByName(
        beyond_filter.mapInArrow(shorten, "name long, score double")
    ).select("name", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "score")
    rest = rare_words.unionByName(other_pairs).withColumn("bucket", _bucket_of("name", buckets))
    more = _looked_up(scored.where("bucket is not null").select("bucket", "n", "upper", "lower", "rows"), rest)
    more = more.withColumnsRenamed({c: f"more_{c}" for c in ("known", "base", "score")})
    plus = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return scored.where("bucket is null").join(more, "row", "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), plus("known").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), plus("base").alias("base_score"), plus("score").alias("score"),
    )


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is held out of the counts."""
    return score_texts(read(spark, root, "documents").withColumn("held_out", in_fold("doc_id", 5, 1)))
