"""Removal of passages that repeat earlier text, by suffix sorting.

A string of ``window`` bytes can repeat only if its anchor (see ``anchors``) occurs twice.  Windows that share an
anchor form a run; runs are compared by the name of all their bytes first, so of equal runs only the earliest goes on.
Different runs with one anchor, where copies begin, end or were edited, are then suffix-sorted together: windows that
are equal stand side by side, and all but the earliest are marked.

Suffixes are sorted by linear grouping.  Each is put into the group of its Lyndon prefix, the part before the next
smaller suffix; groups are laid out in descending order, and one sweep over the finished order, following
previous-smaller pointers, puts the members of every group in place without naming anything again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finishline.llm.anchors import anchored_runs
from finishline.llm.common import materialize, numbered, power_of_two, read
from finishline.llm.tokens import range_names, slices
from finishline.llm.url_filter import build_filter, may_hold
from finishline.session import broadcast_if_small

WINDOW = 100
SORTED_BYTES = 1 << 20  # suffixes sorted at once
RUNS_AT_ONCE = 1 << 19  # compared within a task before any are sent on
MOST_RUNS = 2048  # different runs of one anchor that one task may sort


def suffix_order(text: bytes, depth: int) -> list[int]:
    """Starts of all suffixes in order; no two may agree in their first ``depth`` bytes, unless the text ends."""
    n = len(text)
    smaller_before, smaller_next = [-1] * n, [n] * n
    open_: list[int] = []
    for i in range(n):
        own = text[i : i + depth]
        while open_ and text[open_[-1] : open_[-1] + depth] > own:
            smaller_next[open_.pop()] = i
        if open_:
            smaller_before[i] = open_[-1]
        open_.append(i)
    groups: dict[bytes, int] = {}
    prefixes = [text[i:j] for i, j in enumerate(smaller_next)]
    for prefix in prefixes:
        groups[prefix] = groups.get(prefix, 0) + 1
    end = n
    for prefix in sorted(groups, reverse=True):
        end -= groups[prefix]
        groups[prefix] = end  # the next free place in the group
    order = [0] * n

    def place(following: int) -> None:
        """Put the suffixes whose Lyndon prefix ends at ``following`` in front of their groups' remaining places."""
        i = following - 1
        while i >= 0 and smaller_next[i] == following:
            at = groups[prefixes[i]]
            groups[prefixes[i]] = at + 1
            order[at] = i
            i = smaller_before[i]

    place(n)
    for r in range(n):
        place(order[r])
    return order


def repeated_windows(runs: list[bytes], rank: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, offset) of each window that also stands in an earlier place: a run of less rank, or earlier in its own."""
    # Every run ends in bytes of its own, so no two suffixes agree beyond the longest run.  The ends fall from run to
    # run, so that Lyndon prefixes stay within one.
    joined = b"".join(run + b"\0" + (2**32 - 1 - i).to_bytes(4, "big") for i, run in enumerate(runs))
    size = np.array([len(r) for r in runs])
    begin = np.cumsum(size + 5) - size - 5
    order = np.array(suffix_order(joined, int(size.max()) + 5), dtype=np.int64)
    run = np.searchsorted(begin, order, side="right") - 1
    offset = order - begin[run]
    whole = offset + window <= size[run]
    order, run, offset = order[whole], run[whole], offset[whole]
    same = np.array([joined[a : a + window] == joined[b : b + window] for a, b in zip(order[:-1].tolist(), order[1:].tolist())], dtype=bool)
    group = np.cumsum(np.append(True, ~same)) if len(order) else order
    by_place = np.lexsort((offset, rank[run], group))
    later = np.append(False, group[by_place][1:] == group[by_place][:-1]) if len(order) else np.zeros(0, bool)
    return run[by_place][later], offset[by_place][later]


def named_windows(runs: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, offset, name) of every window; equal windows have equal names."""
    size = np.array([len(r) for r in runs])
    windows = size - window + 1
    run = np.repeat(np.arange(len(runs)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = (np.cumsum(size) - size)[run] + offset
    codes = np.frombuffer(b"".join(runs), np.uint8).astype(np.uint64) + np.uint64(1)
    return run, offset, range_names(codes, begin, begin + window)


def shared_parts(runs: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run, begin, end) of the part of each run that may hold repeated windows; runs without any are left out."""
    run, offset, name = named_windows(runs, window)
    order = np.argsort(name)
    same = name[order][1:] == name[order][:-1]
    shared = np.sort(order[np.append(same, False) | np.append(False, same)])
    run, offset = run[shared], offset[shared]
    first = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(run) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(run)) - 1 if len(run) else first
    return run[first], offset[first], offset[last] + window


def distinct_parts(runs: list[bytes], window: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(run, begin, end) of the parts left to compare, and of those that equal a part of an earlier run.

    Copies that stand between different neighbours have different runs but equal parts; one of them is enough to sort.
    What it shared only with its copies is then shared no more, so it may shrink or go.
    """
    run, begin, end = np.arange(len(runs)), np.zeros(len(runs), np.int64), np.array([len(r) for r in runs], np.int64)
    equal = [(run[:0], begin[:0], end[:0])]
    while True:
        chosen, a, b = shared_parts([runs[i][x:y] for i, x, y in zip(run.tolist(), begin.tolist(), end.tolist())], window)
        run, begin, end = run[chosen], begin[chosen] + a, begin[chosen] + b
        earliest: dict[bytes, int] = {}
        parts = [runs[i][x:y] for i, x, y in zip(run.tolist(), begin.tolist(), end.tolist())]
        again = np.array([earliest.setdefault(part, n) != n for n, part in enumerate(parts)], dtype=bool)
        equal.append((run[again], begin[again], end[again]))
        run, begin, end = run[~again], begin[~again], end[~again]
        if 8 * np.count_nonzero(again) <= len(again):  # each further look is at fewer parts by an eighth at least
            return [run, begin, end], [np.concatenate(v) for v in zip(*equal)]


def joined_ranges(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes in fewer ranges: those of one row that begin inside the one before are joined to it."""
    order = np.lexsort((end, start, row))
    row, start, end = row[order], start[order], end[order]
    if len(row):
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1])))
        row, start, end = row[first], start[first], np.maximum.reduceat(end, first)
    return row, start, end


def _anchor_counts(rows: DataFrame, window: int) -> DataFrame:
    """(anchor, runs) for anchors that occur more than once; runs is 2 if their runs differ, else 1."""
    size = rows.agg(F.sum(F.length("input.text"))).first()[0] or 0
    buckets = power_of_two(size / (8 << 20), 16)
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def emit(anchor: np.ndarray, context: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((context, anchor))
        anchor, context = anchor[order], context[order]
        # Two rows tell all there is to know of equal ones.
        keep = np.ones(len(anchor), dtype=bool)
        keep[2:] = (anchor[2:] != anchor[:-2]) | (context[2:] != context[:-2])
        anchor, context = anchor[keep], context[keep]
        cuts = np.searchsorted(anchor >> shift, np.arange(buckets + 1, dtype=np.uint64))
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(buckets, dtype=np.int32)),
            *(pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for v in (anchor, context)),
        ], ["bucket", "anchors", "contexts"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                runs = anchored_runs(part, window)
                held.append((runs.anchor, runs.context))
                size += len(runs.anchor)
                if size > 1 << 20:
                    yield emit(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield emit(*map(np.concatenate, zip(*held)))

    def merge(table: pa.Table) -> pa.Table:
        anchor, context = (np.frombuffer(b"".join(table.column(n).to_pylist()), np.uint64) for n in ("anchors", "contexts"))
        order = np.lexsort((context, anchor))
        anchor, context = anchor[order], context[order]
        names, first, count = np.unique(anchor, return_index=True, return_counts=True)
        often = count > 1
        differ = context[first + count - 1] != context[first] if len(first) else often
        return pa.table({"anchor": names[often].view(np.int64), "runs": 1 + differ[often].astype(np.int32)})

    packed = rows.select("input.text").mapInArrow(collect, "bucket int, anchors binary, contexts binary")
    return packed.groupBy("bucket").applyInArrow(merge, "anchor long, runs int")


def repeated_ranges(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, start, end) byte ranges made of windows that also start earlier; ``rows`` as given by ``numbered``."""
    counts = materialize(_anchor_counts(rows, window), "repeated_passages", "anchors")
    filters = rows.sparkSession.sparkContext.broadcast(
        [build_filter(counts.where(f"runs >= {n}").select(F.col("anchor").alias("key"))) for n in (1, 2)]
    )

    def settle(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the earliest of equal runs; the others repeat it whole, so only the bytes they cover go on."""
        table = pa.Table.from_batches(held)
        keys = ["anchor", "context", "doc_id", "row", "start"]
        order = pc.sort_indices(table.select(keys), sort_keys=[(k, "ascending") for k in keys]).to_numpy()
        anchor, context, row, start, end = (table.column(c).to_numpy()[order] for c in ("anchor", "context", "row", "start", "end"))
        first = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))
        yield from table.take(pa.array(order[first])).combine_chunks().to_batches()
        row, start, end = joined_ranges(row[~first], start[~first], end[~first])
        nothing = [pa.nulls(len(row), table.schema.field(c).type) for c in ("doc_id", "anchor", "context", "run")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), nothing[0], pa.array(start), pa.array(end), *nothing[1:]], table.schema.names
        )

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differing = filters.value
        held, size = [], 0
        for batch in batches:
            number = batch.column("row").to_numpy()
            for part in slices(batch.column("text")):
                runs = anchored_runs(part, window)
                at = np.flatnonzero(may_hold(repeated, runs.anchor.view(np.int64)))
                row, first, last = runs.row[at], runs.first[at], runs.last[at]
                anchor, context = runs.anchor[at].view(np.int64), runs.context[at].view(np.int64)
                wanted = may_hold(differing, anchor)
                texts = [
                    part.data[a:b].tobytes() if w else None
                    for a, b, w in zip(first.tolist(), (last + window).tolist(), wanted.tolist())
                ]
                held.append(pa.RecordBatch.from_arrays([
                    pa.array(number[part.first + row]), batch.column("doc_id").take(pa.array(part.first + row)),
                    pa.array(first - part.offsets[row]), pa.array(last - part.offsets[row] + window),
                    pa.array(anchor), pa.array(context), pa.array(texts, pa.binary()),
                ], ["row", "doc_id", "start", "end", "anchor", "context", "run"]))
                size += len(at)
                if size >= RUNS_AT_ONCE:
                    yield from settle(held)
                    held, size = [], 0
        if size:
            yield from settle(held)

    id_type = rows.schema["input"].dataType["doc_id"].dataType.simpleString()
    found = materialize(
        rows.select("row", "input.doc_id", "input.text").mapInArrow(
            occurrences, f"row long, doc_id {id_type}, start long, end long, anchor long, context long, run binary"
        ), "repeated_passages", "occurrences",
    )
    # Each task has sent one row per run at most, so no group grows with the number of copies.
    by_place = Window.partitionBy("anchor", "context").orderBy(F.col("doc_id").isNull(), "doc_id", "row", "start")
    ranked = materialize(
        found.where("anchor is not null").withColumn("nth", F.row_number().over(by_place)).select(
            "row", "doc_id", "start", "end", "anchor", (F.col("nth") > 1).alias("again"), F.when(F.col("nth") == 1, F.col("run")).alias("run")
        ), "repeated_passages", "ranked",
    )
    whole = found.where("anchor is null").select("row", "start", "end").unionByName(
        ranked.where("again").select("row", "start", "end")
    )

    differing = ranked.where("run is not null").select("anchor", F.col("doc_id").isNull().alias("none"), "doc_id", "row", "start", "run")
    total = differing.agg(F.sum(F.length("run"))).first()[0] or 0
    groups = max(1, round(total / (4 * SORTED_BYTES)))
    crowded = broadcast_if_small(differing.groupBy("anchor").count().where(f"count > {MOST_RUNS}").select("anchor"))

    def sort_runs(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "ascending"), ("none", "ascending"), ("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")])
        runs, anchor = table.column("run").to_pylist(), table.column("anchor").to_numpy()
        # Runs that only share their anchor need no sorting, nor do the ends of the others.
        (chosen, begin, end), equal = distinct_parts(runs, window)
        runs = [runs[i][a:b] for i, a, b in zip(chosen.tolist(), begin.tolist(), end.tolist())]
        anchor = anchor[chosen]
        ends = np.cumsum([len(r) for r in runs])
        turns = [*(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]
        at, picked = 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for turn, following in zip(turns, [*turns[1:], None]):
            if turn > at and (following is None or ends[following - 1] - (ends[at - 1] if at else 0) > SORTED_BYTES):
                run, offset = repeated_windows(runs[at:turn], np.arange(turn - at), window)
                picked.append((run + at, offset))
                at = turn
        run, offset = map(np.concatenate, zip(*picked))
        source, first, last = (
            np.concatenate(v) for v in zip((chosen[run], begin[run] + offset, begin[run] + offset + window), equal)
        )
        start = table.column("start").to_numpy()[source]
        row, start, end = joined_ranges(table.column("row").to_numpy()[source], start + first, start + last)
        return pa.table({"row": row, "start": start, "end": end})

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("run").to_pylist()
            if runs:
                run, offset, name = named_windows(runs, window)
                take = lambda c: batch.column(c).take(pa.array(run))
                yield pa.RecordBatch.from_arrays(
                    [take("none"), take("doc_id"), take("row"), pa.array(batch.column("start").to_numpy()[run] + offset), pa.array(name.view(np.int64))],
                    ["none", "doc_id", "row", "start", "name"],
                )

    sorted_ = differing.join(crowded, "anchor", "left_anti").withColumn("group", F.expr(f"pmod(xxhash64(anchor), {groups})")).groupBy(
        "group"
    ).applyInArrow(sort_runs, "row long, start long, end long")
    # Anchors of a very common line have too many runs for one task: their windows are named and dealt out singly.
    windows = differing.join(crowded, "anchor", "left_semi").select("none", "doc_id", "row", "start", "run").mapInArrow(
        cut_runs, f"none boolean, doc_id {id_type}, row long, start long, name long"
    )
    first = windows.groupBy("name").agg(F.min(F.struct("none", "doc_id", "row", "start")).alias("first"), F.count("*").alias("n"))
    common = windows.join(first.where("n > 1"), "name").where(
        (F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start"))
    ).select("row", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(sorted_).unionByName(common)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier is a smaller doc_id, or the same text further left; of repeated ids the order of rows decides, and null ids
    come last.  Strings never cross texts and are judged on the input.  Returns the input's doc_id, n_bytes, n_removed,
    n_spans (maximal removed ranges) and ``kept``, the remaining bytes, which may begin or end inside a character.
    Null texts are empty; texts shorter than the window are never cut.
    """
    rows = numbered(docs.select("doc_id", "text"), "repeated_passages")
    ranges = repeated_ranges(rows, window).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")  # of one text
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                data = text or b""
                if not starts:
                    out.append((len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            sizes, removed, spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (sizes, removed, spans)), pa.array(kept, pa.binary()),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(ranges, "row", "left").select(
        "input.doc_id", F.col("input.text").cast("binary").alias("text"), "starts", "ends"
    ).mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and the hash of what is left."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
