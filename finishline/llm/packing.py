"""Best-fit packing of texts into training sequences, with conflicts.

Texts longer than a sequence are cut into pieces.  Pieces are dealt to groups of bounded size and packed there, the
largest first.  Open bins are kept by what room is left in them and carry two bitmaps: the sources and the clusters of
equal texts they hold.  The search starts at the tightest bin with enough room and goes on to the next until one is
compatible: a sequence never holds two pieces of one cluster, nor more than ``per_source`` of one source.  Copies of one
piece are placed in one search: each goes on where the one before it found its bin.

Only narrow rows are dealt and placed.  Where texts are wanted, each distinct row's text is joined once, at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finishline.llm.common import materialize, read
from finishline.llm.tokens import mix, slices

SEQUENCE_TOKENS = 2048
PER_SOURCE = 4
GROUP_TOKENS = 1 << 23


def best_fit(sizes: list[int], sources: list, clusters: list, room: int, per_source: int) -> list[int]:
    """The bin of each piece; sizes must not exceed ``room``."""
    # A source owns per_source bits of the bitmap, used from the lowest; only repeated clusters need a bit.
    slots = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    repeated = {c: i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1)}
    bins: list[int] = [0] * len(sizes)
    held: list[int] = []  # clusters in each bin
    residuals: list[int] = []  # in order
    by_residual: dict[int, dict[int, list[int]]] = {}  # room left: source bitmap: bins
    alike = lambda i: (-sizes[i], repeated[clusters[i]], slots[sources[i]]) if clusters[i] in repeated else (-sizes[i], -1, i)
    for _, run in groupby(sorted(range(len(sizes)), key=alike), alike):
        copies = list(run)
        size, slot = sizes[copies[0]], slots[sources[copies[0]]]
        last = 1 << (slot + per_source - 1)
        cluster = 1 << repeated[clusters[copies[0]]] if clusters[copies[0]] in repeated else 0
        chosen: list[tuple[int, int, int]] = []  # room left before, source bitmap, bin
        at = bisect_left(residuals, size)
        while len(chosen) < len(copies) and at < len(residuals):
            for bitmap, some in by_residual[residuals[at]].items():
                if bitmap & last:
                    continue
                k = len(some) - 1
                while k >= 0 and len(chosen) < len(copies):
                    if not held[some[k]] & cluster:
                        chosen.append((residuals[at], bitmap, some.pop(k)))
                    k -= 1
                if len(chosen) == len(copies):
                    break
            at += 1
        for left, bitmap in {c[:2] for c in chosen}:
            if not by_residual[left][bitmap]:
                del by_residual[left][bitmap]
                if not by_residual[left]:
                    del by_residual[left], residuals[bisect_left(residuals, left)]
        for _ in range(len(copies) - len(chosen)):
            chosen.append((room, 0, len(held)))
            held.append(0)
        for i, (left, bitmap, place) in zip(copies, chosen):
            held[place] |= cluster
            own = bitmap >> slot & ((1 << per_source) - 1)
            bitmap |= (own + 1) << slot  # sets the lowest free bit
            left -= size
            if left not in by_residual:
                insort(residuals, left)
                by_residual[left] = {}
            by_residual[left].setdefault(bitmap, []).append(place)
            bins[i] = place
    return bins


def cut_texts(docs: DataFrame, room: int, carried: list[str]) -> DataFrame:
    """Pieces of at most ``room`` tokens: words, and one end token after each text.

    A piece has the carried columns, its first token, its byte range and a hash of the whole text's words that names its
    cluster.
    """
    rows = docs.select(*carried, "text")
    fields = [
        *(rows.schema[c] for c in carried),
        *(T.StructField(n, T.LongType()) for n in ("cluster", "first_token", "n_tokens", "start_byte", "end_byte")),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends, first = part.words()
                words = np.diff(first)
                place = (np.arange(len(starts)) - np.repeat(first[:-1], words)).astype(np.uint64)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(part.hashes(starts, ends) + mix(place)))])
                cluster = sums[first[1:]] - sums[first[:-1]]
                pieces = -(-(words + 1) // room)
                row = np.repeat(np.arange(part.rows), pieces)
                token = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
                size = np.minimum(room, words[row] + 1 - token)
                # Pieces meet where a word begins; the first and last take what stands before and after.
                edge = lambda t: starts[np.minimum(first[row] + t, len(starts) - 1)] if len(starts) else part.offsets[row]
                begin = np.where(token == 0, part.offsets[row], np.where(token < words[row], edge(token), part.offsets[row + 1]))
                end = np.where(token + size >= words[row], part.offsets[row + 1], edge(token + size))
                at = pa.array(row + part.first)
                columns = [
                    *(batch.column(c).take(at) for c in carried), pa.array(cluster[row].view(np.int64)),
                    pa.array(token), pa.array(size), pa.array(begin - part.offsets[row]), pa.array(end - part.offsets[row]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return rows.mapInArrow(run, T.StructType(fields))


def pack(
    docs: DataFrame, room: int = SEQUENCE_TOKENS, per_source: int = PER_SOURCE, with_text: bool = False
) -> DataFrame:
    """Pack whole texts into sequences of at most ``room`` tokens.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns one row per piece: sequence (its number),
    offset (its first token there), doc_id, source, first_token, n_tokens, start_byte, end_byte and, if asked, its
    text.  Pieces of one text join to the text without loss.  Null and empty texts are one end token each.  Rows
    without a source count as one source.  Repeated rows are packed each, in different sequences.
    """
    fields = ["doc_id", "source"]
    if with_text:
        # Equal rows, such as a mixture's repeated documents, are stored once.
        texts = docs.groupBy(*fields, "text").agg(F.count("*").alias("copies"))
        texts = materialize(texts.withColumn("row", F.monotonically_increasing_id()), "packing", "texts")
        cut = cut_texts(texts, room, [*fields, "row", "copies"]).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    else:
        cut = cut_texts(docs, room, fields)
    pieces = materialize(cut.withColumn("piece", F.monotonically_increasing_id()), "packing", "pieces")
    total = pieces.agg(F.sum("n_tokens")).first()[0] or 0
    groups = max(1, round(total / GROUP_TOKENS))

    def place(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        sizes = table.column("n_tokens").to_pylist()
        bins = np.array(best_fit(sizes, table.column("source").to_pylist(), table.column("cluster").to_pylist(), room, per_source))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(np.array(sizes)[order]) - np.array(sizes)[order]
        heads = np.searchsorted(bins[order], bins[order])
        offset = np.empty(len(bins), dtype=np.int64)
        offset[order] = before - before[heads]
        return pa.table({
            "piece": table.column("piece"), "sequence": pa.array((group << 32) + bins.astype(np.int64)), "offset": pa.array(offset),
        })

    # Dealt by a hash of the written piece number, so no source or cluster crowds a group.
    placed = pieces.select(
        F.expr(f"pmod(xxhash64(piece), {groups})").cast("long").alias("group"), "piece", "n_tokens", "source", "cluster"
    ).groupBy("group").applyInArrow(place, "piece long, sequence long, offset long")
    columns = ["sequence", "offset", *fields, "first_token", "n_tokens", "start_byte", "end_byte"]
    found = pieces.join(placed, "piece")
    if not with_text:
        return found.select(columns)
    cut_out = F.substring(F.col("text").cast("binary"), F.col("start_byte") + 1, F.col("end_byte") - F.col("start_byte"))
    return found.drop("copies").join(texts.select("row", "text"), "row").select(
        *columns, F.coalesce(cut_out.cast("string"), F.lit("")).alias("text")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack(read(spark, root, "documents"))
