"""Suffix arrays against sorting, and removed strings against a plain version."""

import random

import pytest

from linemill.llm import substrings
from linemill.llm.suffixes import suffix_array


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(1500):
        s = [rng.randint(0, rng.choice([0, 1, 5])) for _ in range(rng.randint(0, 25))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("letters", ["ab", "abc"])
def test_later_strings(letters):
    """Short strings of few letters overlap and repeat in every way."""
    rng = random.Random(len(letters))
    for _ in range(300):
        contents = ["".join(rng.choices(letters, k=rng.randint(5, 14))).encode() for _ in range(rng.randint(1, 8))]
        places = [(k, 7) for k in range(len(contents))]
        rng.shuffle(places)
        strings = {}
        for (k, start), content in sorted(zip(places, contents, strict=True)):
            for i in range(len(content) - 4):
                strings.setdefault(content[i : i + 5], []).append((k, start + i))
        found = [(k, start + i) for (k, start), size in substrings.later_strings(contents, places, 5) for i in range(size - 4)]
        assert sorted(found) == sorted(place for own in strings.values() for place in own[1:])


def plain(rows, length):
    seen, out = set(), {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(raw[i : i + length])
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        out[doc_id] = (len(raw), sum(1 for x in bytes(gone).split(b"\0") if x), kept)
    return out


@pytest.mark.parametrize("most", [500, 3])
def test_removed_strings(spark, monkeypatch, most):
    """With few segments to an array, strings in larger groups are compared without one."""
    monkeypatch.setattr(substrings, "ARRAY_SEGMENTS", most)
    monkeypatch.setattr(substrings, "ANCHOR_SEGMENTS", most)
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdé ") for _ in range(500))
    rows = [(0, None), (1, ""), (2, "ab" * 200), (3, "x" * 99), (4, "x" * 101), (5, "y" * 150 + "ab" * 60)]
    for i in range(6, 90):
        text = "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 200)))
        if i % 2:
            start = rng.randint(0, 400)
            text = text[:50] + passage[start : start + rng.randint(60, 400)] + text[50:]
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = substrings.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in out} == plain(rows, 100)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeated_strings(docs).count() == 0


def test_odd_rows(spark):
    """Rows without or with a repeated doc_id are compared too, and other columns are ignored."""
    text = "".join(random.Random(9).choices("abcdefgh ", k=180))
    rows = [(None, text, 1), (4, text + "é", 2), (4, text + "é", 3), (9, "z" + text, 4), (None, None, 5), (5, "short", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long")
    out = sorted((r.doc_id is None, r.doc_id or 0, len(r.kept), r.n_bytes) for r in substrings.remove_repeated_strings(docs).collect())
    assert out == [(False, 4, 0, 182), (False, 4, 182, 182), (False, 5, 5, 5), (False, 9, 1, 181), (True, 0, 0, 0), (True, 0, 0, 180)]
