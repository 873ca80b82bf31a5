"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Each text gets a 64-bit fingerprint: the majority of its word shingles' hashes, bit by bit.  Two fingerprints within
the radius share a value half way between them.  So every distinct fingerprint emits the values within half the
radius, the values are shuffled, and fingerprints that meet at one value are checked and linked.  For an odd radius
one of two linked fingerprints must go a step further: those with an even number of ones do, and only by flips within
one half of the word, since of three flipped bits two always lie in the same half.

Fingerprints that meet at a value are linked to the one nearest to it, not to each other, so a dense group of n
fingerprints costs n links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.llm.common import components, materialize, power_of_two, read
from finishline.llm.tokens import FOLD, Slice, slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
VALUES_PER_GROUP = 1 << 22
FINGERPRINTS_AT_ONCE = 4096


def _fingerprints(part: Slice, width: int) -> np.ndarray:
    """The fingerprint of each row of a slice."""
    starts, ends, first = part.words()
    sizes = ends - starts + 1
    new_ends = np.cumsum(sizes)
    new_starts = new_ends - sizes
    out = np.zeros(part.rows, dtype=np.uint64)
    if not len(starts):
        return out
    # Folded words, each followed by one space.
    source = np.repeat(starts - new_starts, sizes) + np.arange(new_ends[-1])
    joined = FOLD[part.data[np.minimum(source, len(part.data) - 1)]]
    joined[new_ends - 1] = 0x20
    joined = joined.tobytes()
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    begins = np.cumsum(shingles) - shingles
    left = np.arange(shingles.sum()) + np.repeat(first[:-1] - begins, shingles)
    right = np.minimum(left + width, np.repeat(first[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(new_starts[left].tolist(), (new_ends[right] - 1).tolist())],
        dtype=np.uint64,
    )
    full = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int32)
    major = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little")
    out[full] = major.copy().view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, carried: list[str], width: int = SHINGLE_WORDS) -> DataFrame:
    """(input, fingerprint) for each row: the carried columns as a struct, and zero for texts without words."""
    rows = docs.select(F.struct(*carried).alias("input"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(part, width) for part in slices(batch.column("text"))]
            if found:
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("input"), values], ["input", "fingerprint"])

    schema = T.StructType([rows.schema["input"], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(run, schema)


def _flips(radius: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Flip masks and their numbers of ones; the first ``common`` are used by every fingerprint, the rest by even ones."""
    half = radius // 2
    masks = [sum(1 << i for i in c) for w in range(half + 1) for c in combinations(range(64), w)]
    common = len(masks)
    if radius % 2:
        masks += [sum(1 << i for i in c) for h in (range(32), range(32, 64)) for c in combinations(h, half + 1)]
    masks = np.array(masks, dtype=np.uint64)
    return masks, np.bitwise_count(masks).astype(np.int64), common


def links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``radius`` bits apart, enough to connect all such pairs."""
    masks, weights, common = _flips(radius)
    groups = power_of_two(prints.count() * (len(masks) + common) / 2 / VALUES_PER_GROUP, 8)
    shift = np.uint64(64 - (groups.bit_length() - 1))
    spread = np.uint64(0x9E3779B97F4A7C15)  # odd, so distinct values stay distinct and near ones are dealt apart

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy().view(np.uint64)
            for i in range(0, len(every), FINGERPRINTS_AT_ONCE):
                own = every[i : i + FINGERPRINTS_AT_ONCE]
                even = own[np.bitwise_count(own) % 2 == 0]
                values = np.concatenate([
                    (own[:, None] ^ masks[:common]).ravel(), (even[:, None] ^ masks[common:]).ravel()
                ]) * spread
                flips = np.concatenate([
                    np.tile(np.arange(common, dtype=np.uint16), len(own)),
                    np.tile(np.arange(common, len(masks), dtype=np.uint16), len(even)),
                ])
                group = (values >> shift).astype(np.uint16)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                values, flips = values[order], flips[order]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(groups, dtype=np.int32)),
                    *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (values, flips)),
                ], ["group", "values", "flips"])

    def meet(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), dtype=np.uint64)
        flips = np.frombuffer(b"".join(table.column("flips").to_pylist()), dtype=np.uint16)
        order = np.argsort(values)
        same = values[order][1:] == values[order][:-1]
        shared = np.append(same, False) | np.append(False, same)
        order = order[shared]  # most values have one owner
        values, flips = values[order], flips[order]
        order = np.lexsort((weights[flips], values))
        values, flips = values[order], flips[order]
        head = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
        nearest = np.repeat(head, np.diff(np.append(head, len(values))))
        a = masks[flips] ^ masks[flips[nearest]]
        # Both left the same value, so their difference is the two flips combined.
        close = (np.bitwise_count(a) <= radius) & (a != 0)
        own = (values * np.uint64(pow(int(spread), -1, 2**64))) ^ masks[flips]
        return pa.table({"a": own[close].view(np.int64), "b": (own[close] ^ a[close]).view(np.int64)})

    return prints.mapInArrow(emit, "group int, values binary, flips binary").groupBy("group").applyInArrow(
        meet, "a long, b long"
    ).distinct()


def mark_near_copies(
    docs: DataFrame, carried: list[str] | None = None, width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Group texts whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns the carried columns of every input row (all by default; doc_id must be one) as struct ``input`` with row,
    fingerprint (long), root, which tells groups apart, and component_id, the smallest doc_id of its group.  Groups
    share a component_id where ids are null or repeat.  Texts without words, null ones too, share fingerprint zero and
    are linked like any other.  A null doc_id never names a group that has another.  Repeated rows fall into one group.
    """
    # Row numbers are written with the rows: they tell repeated ids apart.
    prints = materialize(
        fingerprints(docs, carried or docs.columns, width).withColumn("row", F.monotonically_increasing_id()),
        "simhash", "prints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("input.doc_id").alias("least"))
    roots = components(links(prints.select("fingerprint").distinct(), radius), "simhash")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(groups, "fingerprint")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The input rows and columns with one row of each group of near copies: the one with the smallest doc_id."""
    marked = mark_near_copies(docs)
    key = F.struct(F.col("input.doc_id").isNull().alias("none"), F.col("input.doc_id"), "row")
    kept = marked.groupBy("root").agg(F.min(key).alias("key")).select(F.col("key.row").alias("row"))
    return marked.join(kept, "row", "left_semi").select("input.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id reachable through near copies."""
    return mark_near_copies(read(spark, root, "documents"), ["doc_id"]).select(
        "input.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
