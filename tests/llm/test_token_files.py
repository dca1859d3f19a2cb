"""Token shards: exact round trips, and questions to a wavelet matrix against the plain sequence."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linemill.llm import token_files
from linemill.llm.tokens import PieceEncoder, tokenizer_file
from linemill.llm.wavelet import WaveletMatrix

ODD = "ab'sSé é \t\n\r\x0b\x1c\x85\xa0 　​12!?.,<|endoftext|>İΣσ漢😀"


def odd_texts(n):
    rng = random.Random(3)
    return [None, "", " ", "a <|endoftext|>  b"] + ["".join(rng.choices(ODD, k=rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("n, most", [(0, 1), (1, 1), (1, 9), (513, 2), (5000, 50_000), (3000, 100_000)])
def test_wavelet_matrix(n, most):
    numbers = np.random.default_rng(1).integers(0, most, n)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(numbers).to_bytes())
    assert matrix.numbers().tolist() == numbers.tolist()
    for place in range(0, n, 97):
        number = int(numbers[place])
        places = np.flatnonzero(numbers == number)
        assert matrix[place] == number
        assert matrix.count(number) == len(places)
        assert matrix.count(number, place, n) == (places >= place).sum()
        assert matrix.find(number, len(places) - 1) == places[-1]
    assert matrix.count(most + 7) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    import pyarrow as pa

    texts = odd_texts(3000)
    whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids, starts = PieceEncoder(tokenizer_file(name)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in whole]


def test_shards_round_trip(spark, scratch, monkeypatch):
    texts = odd_texts(200)
    rows = [(None if i == 7 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_shards(docs, f"{scratch}/shards", path)
    out = token_files.with_corpus_starts(token_files.read_token_shards(spark, f"{scratch}/shards")).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    want = sorted((-1 if d is None else d, [*encode(t or "", add_special_tokens=False).ids, 0]) for d, t, _ in rows)
    got = sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in out)
    assert got == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in out]
    assert ids == sorted(ids)
    ends = np.cumsum([r.n_tokens for r in out])
    assert [r.start for r in out] == [0, *ends[:-1].tolist()]


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_shards(docs, f"{scratch}/none", tokenizer_file("byte_bpe_50k.json"))
    out = token_files.read_token_shards(spark, f"{scratch}/none").select(F.crc32("ids"))
    assert out.count() == 0
