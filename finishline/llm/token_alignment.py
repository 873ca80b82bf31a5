"""Alignment of two tokenizers' tokens over a whole corpus.

Each text is cut by both tokenizers.  Where tokens of both end at the same byte, the text falls into groups, and the two
tokens that end there are linked.  As linked tokens cover the same last bytes, one is always a suffix of the other: the
vocabularies alone bound how many distinct pairs can ever be linked, whatever the size of the corpus.

A minimal perfect hash numbers the distinct pairs.  Link counts are then dense vectors indexed by that hash, summed in a
tree of tasks.  A second pass aligns the documents again and looks the counts up; a stored key tells whether the pair
at a number is the one asked for.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finishline.llm.common import materialize, read
from finishline.llm.tokens import mix

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
TEXTS_AT_ONCE = 256
TOKENS_AT_ONCE = 1 << 19  # of both sides, or those of one text
FAN_IN = 8  # partial count vectors summed by one task
LONG_TEXT = 100_000  # characters; beyond, white space could exhaust the faster encoder's regular expressions

# The split pattern of byte-level vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary; ``bytes_of[id]`` are a token's bytes."""

    def __init__(self, spec: bytes):
        self.spec, content = spec, json.loads(spec)
        special = {t["content"] for t in content["added_tokens"]}
        value = _byte_values()
        ranks = {
            bytes(value[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
        }
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (1 + max(content["model"]["vocab"].values()))
        for token, i in ranks.items():
            self.bytes_of[i] = token

    @cached_property
    def exact(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.spec.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.int32)
        return self.fast.encode_to_numpy(text).view(np.int32)


class PieceTokenizer:
    """A sentence-piece vocabulary with byte fallback; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        self.bytes_of = [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.model.id_to_piece, range(size)))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(spec: bytes, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, built once in each Python worker."""
    return ByteTokenizer(spec), PieceTokenizer(model)


def _packed(rows: list[np.ndarray], kind: np.dtype) -> pa.Array:
    return pa.array([r.astype(kind).tobytes() for r in rows], pa.binary())


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column, and the index where each row begins."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return np.frombuffer(data, dtype=kind), (offsets - offsets[0]).astype(np.int64) // kind.itemsize


def tokenise(docs: DataFrame, spec: bytes, model: bytes) -> DataFrame:
    """(doc_id, a, b): the packed ids that both tokenizers give each text, none where a text does not come back from them."""
    files = docs.sparkSession.sparkContext.broadcast((spec, model))
    none = np.zeros(0, dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte, piece = _tokenizers(*files.value)
        sizes = np.array([len(x) for x in byte.bytes_of])
        kinds = [np.min_scalar_type(len(t.bytes_of)) for t in (byte, piece)]
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in some.column("text").to_pylist()]
                left, right = [], []
                for text, b in zip(texts, piece.encode(texts)):
                    whole = (" " + text).encode()
                    same = text and b"".join(map(piece.bytes_of.__getitem__, b)) == whole
                    a = byte.encode(" " + text) if same else none
                    same = same and sizes[a].sum() == len(whole)  # a byte-level token can only be missing, not changed
                    left.append(a if same else none)
                    right.append(np.array(b, dtype=np.int32) if same else none)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), *map(_packed, (left, right), kinds)], ["doc_id", "a", "b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, a binary, b binary")


class Aligned:
    """The tokens of some rows with the places where both sides end together.

    ``a`` and ``b`` are the ids of all rows in order, ``ends_a`` and ``ends_b`` index the linked ones, and ``first_link``
    tells where each row's links begin.
    """

    def __init__(self, batch: pa.RecordBatch, sizes_a: np.ndarray, sizes_b: np.ndarray):
        (self.a, self.first_a), (self.b, self.first_b) = (
            _unpacked(batch.column(c), np.min_scalar_type(len(s))) for c, s in (("a", sizes_a), ("b", sizes_b))
        )
        # As both sides of a row cover the same bytes, running sums over all rows stay in step.
        ends_a, ends_b = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        is_end = np.zeros((2, 1 + int(ends_a[-1]) if len(ends_a) else 1), dtype=bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        self.ends_a, self.ends_b = np.flatnonzero(is_end[1, ends_a]), np.flatnonzero(is_end[0, ends_b])
        self.first_link = np.searchsorted(self.ends_a, self.first_a)

    def pairs(self) -> np.ndarray:
        """The linked ids as one number each."""
        return (self.a[self.ends_a].astype(np.int64) << 32) | self.b[self.ends_b]


def _aligned(
    batches: Iterator[pa.RecordBatch], sizes_a: np.ndarray, sizes_b: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """The rows of all batches in parts of about ``TOKENS_AT_ONCE`` tokens, aligned."""
    for batch in batches:
        tokens = sum(
            _unpacked(batch.column(c), np.min_scalar_type(len(s)))[1] for c, s in (("a", sizes_a), ("b", sizes_b))
        )[1:]
        row = 0
        while row < len(batch):
            before = tokens[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(tokens, before + TOKENS_AT_ONCE, side="right")))
            part = batch.slice(row, end - row)
            yield part, Aligned(part, sizes_a, sizes_b)
            row = end


class PerfectHash:
    """A minimal perfect hash of distinct keys.

    Keys are thrown into a bitmap with room for two each; those that share a bit go on to the next, smaller one.  A
    key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.starts, levels, start = [], [], 0
        left = keys
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.starts.append((start, size))
            levels.append(alone)
            start += size
            left = left[~alone[place]]
        self.bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        self.before = np.cumsum(self.bits, dtype=np.int32) - 1
        self.keys = np.zeros(len(keys), dtype=np.int64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), dtype=np.int64)
        left = np.arange(len(keys))
        for level, (start, size) in enumerate(self.starts):
            place = start + self._place(keys[left], level, size)
            hit = self.bits[place]
            out[left[hit]] = self.before[place[hit]]
            left = left[~hit]
        return out

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that are not in the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        found = self._numbers(keys)
        return np.where(self.keys[found] == keys, found, -1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts summed."""
    keys, at = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), dtype=np.int64)
    np.add.at(total, at, counts)
    return keys, total


def count_links(tokens: DataFrame, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[PerfectHash, np.ndarray]:
    """A perfect hash of all linked pairs and how many links hold each."""
    context = tokens.sparkSession.sparkContext

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        merge = lambda: _summed(*map(np.concatenate, zip(*held)))
        for _, found in _aligned(batches, sizes_a, sizes_b):
            held.append(np.unique(found.pairs(), return_counts=True))
            if len(held) > 16:
                held = [merge()]
        pairs, counts = merge()
        lists = lambda v: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v))
        yield pa.RecordBatch.from_arrays([lists(pairs), lists(counts)], ["pairs", "counts"])

    parts = materialize(tokens.select("a", "b").mapInArrow(own, "pairs array<long>, counts array<long>"), "alignment", "parts")
    # The vocabularies bound the number of distinct pairs.
    keys = parts.select(F.explode("pairs").alias("pair")).distinct().toArrow().column("pair").to_numpy()
    numbers = PerfectHash(np.sort(keys))
    shared = context.broadcast(numbers)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), dtype=np.int64)
        for batch in batches:
            at = shared.value(batch.column("pairs").flatten().to_numpy())
            np.add.at(total, at, batch.column("counts").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["vector"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), dtype=np.int64)
        for batch in batches:
            for vector in batch.column("vector"):
                total += np.frombuffer(vector.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["vector"])

    width = -(-parts.count() // FAN_IN)
    vectors = parts.repartition(max(1, width)).mapInArrow(dense, "vector binary")
    while width > 1:
        width = -(-width // FAN_IN)
        vectors = vectors.repartition(width).mapInArrow(add, "vector binary")
    total = np.zeros(len(numbers.keys), dtype=np.int64)
    for row in vectors.collect():  # one vector
        total += np.frombuffer(row["vector"], dtype=np.int64)
    return numbers, total


def _groups(found: Aligned, row: int, names: list[str], size_a: int, size_b: int) -> str:
    """A row's groups as ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds every id's text followed by each of the separators: first those of one side, then of the other.
    """
    a, b = (x[f[row] : f[row + 1]] for x, f in ((found.a, found.first_a), (found.b, found.first_b)))
    links = slice(found.first_link[row], found.first_link[row + 1])
    last_a, last_b = found.ends_a[links] - found.first_a[row], found.ends_b[links] - found.first_b[row]
    # A token stands behind all tokens of its own side before it and those of the other side's earlier groups.
    code_a, code_b = a.astype(np.int64), b.astype(np.int64) + 2 * size_a
    code_a[last_a] += size_a
    code_b[last_b] += size_b
    out = np.empty(len(a) + len(b), dtype=np.int64)
    out[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = code_a
    out[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = code_b
    return "".join(map(names.__getitem__, out.tolist()))[:-1]


def align(docs: DataFrame, spec: bytes, model: bytes) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over all texts.

    ``docs`` has doc_id and text; other columns are ignored.  ``spec`` and ``model`` are the contents of the tokenizers'
    files.  Returns for each input row doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    corpus's most frequent one of its second token, ties included), count_sum (of the links' corpus-wide counts) and
    groups (the ids of each group).  Texts are cut with a space before them.  Null and empty texts, and those that do not come
    back unchanged from both tokenizers, have no tokens: zeros and no groups.  Repeated rows count each.
    """
    byte, piece = _tokenizers(spec, model)
    sizes_a, sizes_b = (np.array([len(x) for x in t.bytes_of], dtype=np.int64) for t in (byte, piece))
    tokens = materialize(tokenise(docs, spec, model), "alignment", "tokens")
    numbers, counts = count_links(tokens, sizes_a, sizes_b)
    second = numbers.keys & 0xFFFFFFFF
    highest = np.zeros(len(sizes_b), dtype=np.int64)
    np.maximum.at(highest, second, counts)
    model_of_pairs = docs.sparkSession.sparkContext.broadcast((numbers, counts, counts == highest[second]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts, best = model_of_pairs.value
        names = [f"{i}{end}" for size, ends in ((len(sizes_a), ",|"), (len(sizes_b), ",;")) for end in ends for i in range(size)]
        for batch, found in _aligned(batches, sizes_a, sizes_b):
            pair = numbers(found.pairs())
            total = lambda v: np.diff(np.append(0, np.cumsum(v))[found.first_link])
            links = np.diff(found.first_link)
            groups = [
                _groups(found, r, names, len(sizes_a), len(sizes_b)) if n else "" for r, n in enumerate(links.tolist())
            ]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(np.diff(x).astype(np.int64)) for x in (found.first_a, found.first_b)),
                pa.array(links), pa.array(links), pa.array(total(best[pair].astype(np.int64))),
                pa.array(total(counts[pair])), pa.array(groups, pa.string()),
            ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(look_up, (
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    ))


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    ``folder`` holds the tokenizers' files; the environment variable TOKENIZER_DIR names it by default.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    aligned = align(read(spark, root, "documents"), *contents)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
