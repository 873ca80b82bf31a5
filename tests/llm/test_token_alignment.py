"""Token alignment against brute force over both tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from finishline.llm import token_alignment
from finishline.llm.token_alignment import PerfectHash, align


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, n), "rb").read() for n in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]


def brute_force(texts, spec, model):
    byte = tokenizers.Tokenizer.from_str(spec.decode())
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_proto=model)
    decoder = token_alignment._byte_values()
    value_a = lambda i: bytes(decoder[c] for c in byte.id_to_token(i))
    value_b = lambda i: bytes([int(piece.id_to_piece(i)[3:-1], 16)]) if piece.is_byte(i) else piece.id_to_piece(
        i).replace("▁", " ").encode()
    every = []
    for text in texts:
        a, b = byte.encode(" " + text, add_special_tokens=False).ids if text else [], piece.encode(text or "")
        whole = (" " + text).encode() if text else b""
        if b"".join(map(value_a, a)) != whole or b"".join(map(value_b, b)) != whole:
            a, b = [], []
        groups, own, i, j, at, bt = [], ([], []), 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= bt and i < len(a):
                own[0].append(a[i])
                at, i = at + len(value_a(a[i])), i + 1
            else:
                own[1].append(b[j])
                bt, j = bt + len(value_b(b[j])), j + 1
            if at == bt:
                groups.append(own)
                own = ([], [])
        every.append((len(a), len(b), groups))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in every for g in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for n_a, n_b, groups in every:
        found = [counts[g[0][-1], g[1][-1]] for g in groups]
        best = sum(n == highest[g[1][-1]] for n, g in zip(found, groups))
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield n_a, n_b, len(groups), len(groups), best, sum(found), text


def test_equals_brute_force(spark, files, monkeypatch):
    """Made-up texts with several scripts, odd white space, a special token's string, nulls, copies and a long run."""
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "TOKENS_AT_ONCE", 500)
    rnd = random.Random(3)
    parts = ["the", "Running", " ", "  ", "\n", "\t", "maratón", "õhtu", "123", "4,5", "...", "日本", "🙂", "<|endoftext|>", "<s>", "\x00", "don't"]
    texts = [" ".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "a▁b", "ﬁne", texts[0], texts[0], "é", " " * 3000 + "x", "word " * 30000]
    rows = [(None if i == 3 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(6)
    found = sorted(map(tuple, align(docs, *files).collect()), key=str)
    assert found == sorted(((r[0], *e) for r, e in zip(rows, brute_force(texts, *files))), key=str)


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align(docs, *files).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 47, 5000))
    numbers = PerfectHash(keys[::2])
    assert sorted(numbers(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (numbers(keys[1::2]) == -1).all()
