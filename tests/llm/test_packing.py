"""Packing: gapless sequences, whole documents, and as few sequences as plain best fit."""

import os
import random
from collections import Counter, defaultdict
from string import ascii_lowercase
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from linemill.llm import packing, storage
from linemill.llm.tokens import tokenizer_file


def plain_best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(30))
def test_runs_are_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 500])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randint(1, 400))]
    runs = packing.match_runs(Counter(lengths), capacity)
    ordered, filled = sorted(lengths), defaultdict(list)
    for length, first, end, sequence, each, used in runs:
        for at in range(first, end):
            assert ordered[at] == length
            rank = at - first
            filled[sequence + rank // each].append((used + rank % each * length, length))
    assert sum(map(len, filled.values())) == len(lengths)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(filled) == plain_best_fit(lengths, capacity)


def test_documents_are_whole(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "word " * 300] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 90))) for _ in range(150)]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs.repartition(3), path, capacity=64).collect()
    encode = Tokenizer.from_file(path).encode
    want = Counter()
    for i, t in enumerate(texts):
        ids = [*encode(t or "", add_special_tokens=False).ids, 1]
        want.update((i // 2, at // 64, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        assert r.start == 64 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 64
    assert len(sequences) == plain_best_fit([r.length for r in rows], 64)


def test_halves_are_rejoined():
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 1 << 32, 50, dtype=np.uint64).astype("<u4")
    bounds = np.array([0, 1, 20, 20, 50])
    halves = packing.halved(ids, bounds)
    assert halves[2:21].tolist() == (ids[1:20] & 0xFFFF).tolist()
    assert packing.rejoined(halves, bounds).tolist() == ids.tolist()
    assert len(packing.rejoined(packing.halved(ids[:0], np.array([0])), np.array([0]))) == 0


def test_stored_ids_take_two_bytes(spark, monkeypatch):
    """Ids below 65536 take no more room on disk than 16 bits each."""
    tables = {}

    def stored(df, label, **options):
        tables[label] = storage.stored(df, label, **options)
        return tables[label]

    monkeypatch.setattr(packing, "stored", stored)
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(3)
    # made-up words: every syllable is random, so ids hardly repeat
    texts = [" ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(1000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs.coalesce(1), path)
    n_tokens = sum(r.length for r in packed.select("length").collect())
    files = [unquote(urlparse(f).path) for f in tables["pieces"].inputFiles()]
    assert n_tokens >= 200_000
    assert sum(map(os.path.getsize, files)) < 2.1 * n_tokens


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
