"""Repeated passages against a plain version, over many small blocks."""

import random
import re

import pytest

from linemill.llm import passages, repeats


def plain(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


@pytest.mark.parametrize("size", [20, 5])
def test_passages(spark, size, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)  # many slices of the sketch
    rng = random.Random(6)
    vocabulary = ["w" * 70, "w" * 71, "é", "漢字", "a", "b", "A"] + [f"x{i}" for i in range(200)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a " * 90), (None, " ".join(passage))]
    for i in range(4, 300):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 50))]
        if i % 3 == 0:
            start = rng.randint(0, 40)
            words[5:5] = passage[start : start + rng.randint(3, 60)]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t  "]) for w in words)))
    docs = spark.createDataFrame([(t, d, 9, "k") for d, t in rows], "text string, doc_id long, n_words int, source string")
    out = passages.remove_repeated_passages(docs.repartition(12), size)
    assert out.columns == ["text", "doc_id", "source", "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in out.collect()}
    assert got == plain(rows, size)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeated_passages(docs).count() == 0


def test_blocks_keep_to_their_size(spark):
    docs = spark.range(40).selectExpr("id doc_id", "repeat('a word ', if(id = 7, 3000, 100)) text").coalesce(1)
    sizes = [r.n_bytes for r in repeats.text_blocks(docs, 5000).collect()]
    assert sum(sizes) == 39 * 700 + 21_000
    assert sorted(sizes)[-1] == 21_000 and sorted(sizes)[-2] <= 5000  # a longer document is a block by itself
