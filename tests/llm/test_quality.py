"""Quality measures against a plain-Python version, on odd texts."""

import re
from collections import Counter

from linemill.llm import quality

TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "a b c a b c",
    "a a a a a",
    "x\ny\nx\n\n \n \nx",
    "Grüße, *** ## 漢字   and\x0bmore\x0cwords 😀|",
    "the same line\nthe same line\nanother line of text\n",
    "one two three four five " * 400,
    " ".join(f"w{i % 997}" for i in range(5000)),
    " ".join(f"of the word{i} and" for i in range(60)),
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = quality.judge_quality(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert got == plain(text), text


def test_rules_keep_prose_and_reject_symbols(spark):
    prose = " ".join(f"the river{i} and a bridge{i} of stone" for i in range(30))
    marked = " ".join(f"{w}***" for w in prose.split())
    docs = spark.createDataFrame(
        [(1, prose, 7), (2, marked, 7), (2, marked, 7), (3, None, 7)], "doc_id long, text string, n_words int"
    )
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, prose, 7)]


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
