"""Properties checked against plain-Python versions on many random rows."""

import random
import unicodedata

from pyspark.sql import functions as F

from linemill.functions.times import whole_minutes
from linemill.plans import patents, prose
from tests.conftest import make_lines

# Letters of several scripts, digits, underscore, punctuation, every white-space
# kind the tokenizers distinguish, a combining accent and characters outside the
# Basic Multilingual Plane.
ALPHABET = list("aZé_7٣ Ж世") + list(".,'!?-()") + [" ", "\t", "\n", "\r", "\x0b", "\x0c"] + [
    "́", "😀", "\U0001d400", "\U00020000",
]
SPACE = set(" \t\n\r\x0b\x0c")


def _is_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def boundary_tokens(line: str) -> list[str]:
    """Cut between word and non-word characters, strip white space at cuts, drop empties."""
    runs, cur = [], ""
    for ch in line:
        if cur and _is_word(ch) != _is_word(cur[-1]):
            runs.append(cur)
            cur = ""
        cur += ch
    if cur:
        runs.append(cur)
    out = []
    for i, run in enumerate(runs):
        if not _is_word(run[0]):
            if i > 0:
                run = run.lstrip("".join(SPACE))
            if i < len(runs) - 1:
                run = run.rstrip("".join(SPACE))
        if run:
            out.append(run)
    return out


def whitespace_tokens(line: str) -> list[str]:
    out, cur = [], ""
    for ch in line:
        if ch in " \t\n\r\x0c":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


def _lines(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_boundary_tokens_match_brute_force(spark):
    lines = _lines(3000, 11)
    rows = prose.prose_tokens(make_lines(spark, lines, partitions=4)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.line_id, []).append((r.token_no, r.word))
    for i, line in enumerate(lines, start=1):
        assert [w for _, w in sorted(got.get(i, []))] == boundary_tokens(line), repr(line)


def test_whitespace_tokens_and_lengths_match_brute_force(spark):
    lines = _lines(3000, 12)
    rows = prose.prose_whitespace_tokens(make_lines(spark, lines, partitions=4)).collect()
    got = {}
    for r in rows:
        got.setdefault(r.line_id, []).append((r.token_no, r.word, r.length))
    for i, line in enumerate(lines, start=1):
        toks = sorted(got.get(i, []))
        assert [w for _, w, _ in toks] == whitespace_tokens(line), repr(line)
        assert [n for _, _, n in toks] == [len(w.encode("utf-16-le")) // 2 for w in whitespace_tokens(line)]
    hist = dict(prose.word_length_histogram(make_lines(spark, lines)).collect())
    assert sum(hist.values()) == sum(len(whitespace_tokens(x)) for x in lines)


def test_pairs_match_brute_force(spark):
    rng = random.Random(5)
    seps = [" ", "  ", "\t", " \t "]
    lines = []
    for _ in range(2000):
        k = rng.randint(0, 4)
        toks = [f"{rng.randint(1, 30)}{rng.choice(['', '.1', '.22'])}" for _ in range(2 * k)]
        lines.append(rng.choice(["", " "]) + "".join(t + rng.choice(seps) for t in toks).rstrip())
    want = {}
    for line in lines:
        toks = line.split()
        for j in range(0, len(toks), 2):
            want[toks[j]] = want.get(toks[j], 0) + 1
    assert dict(patents.sub_patent_count(make_lines(spark, lines, partitions=3)).collect()) == want


def test_minutes_truncate_toward_zero(spark):
    rng = random.Random(9)
    secs = [rng.randint(-30000, 30000) for _ in range(2000)] + [-90, -60, -59, 0, 59, 60, 90]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = [r.m for r in df.select(whole_minutes(F.col("s")).alias("m")).collect()]
    assert got == [int(s / 60) for s in secs]
