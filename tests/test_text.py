"""Tokenizers: word-boundary tokens, whitespace tokens and UTF-16 lengths."""

from pyspark.sql import functions as F

from linemill.plans import prose
from tests.conftest import make_lines

# (line, boundary tokens, whitespace-token lengths)
CASES = [
    ("Go go, go.", ["Go", "go", ",", "go", "."], [2, 3, 3]),
    ("don't a_b 3.14", ["don", "'", "t", "a_b", "3", ".", "14"], [5, 3, 4]),
    ("x, (y)", ["x", ", (", "y", ")"], [2, 3]),
    ("café\ta😀", ["café", "a", "😀"], [4, 3]),
    (" ", [" "], []),
    ("", [], []),
    ("a\U0001d400b", ["a\U0001d400b"], [4]),
    ("  , hello", ["  ,", "hello"], [1, 5]),
    ("hello.  ", ["hello", ".  "], [6]),
    ("a  b", ["a", "b"], [1, 1]),
    ("café x", ["cafe", "́", "x"], [5, 1]),
    ("\u000b\f", ["\u000b\f"], [1]),
    ("a \u000b b", ["a", "b"], [1, 1, 1]),
    ("Привет, 世界!", ["Привет", ",", "世界", "!"], [7, 3]),
]


def test_boundary_tokens_per_line(spark):
    lines = make_lines(spark, [c[0] for c in CASES])
    got = {r.line_id: r.toks for r in prose.prose_tokens(lines).groupBy("line_id").agg(
        F.sort_array(F.collect_list(F.struct("token_no", "word"))).alias("toks")).collect()}
    for i, (_, tokens, _) in enumerate(CASES, start=1):
        assert [t.word for t in got.get(i, [])] == tokens, CASES[i - 1][0]
        assert [t.token_no for t in got.get(i, [])] == list(range(1, len(tokens) + 1))


def test_whitespace_lengths_per_line(spark):
    lines = make_lines(spark, [c[0] for c in CASES])
    rows = prose.prose_whitespace_tokens(lines).collect()
    for i, (_, _, lengths) in enumerate(CASES, start=1):
        mine = sorted((r.token_no, r.length) for r in rows if r.line_id == i)
        assert [n for _, n in mine] == lengths, CASES[i - 1][0]


def test_word_count_and_histogram_sum_to_token_counts(spark):
    lines = make_lines(spark, [c[0] for c in CASES] * 3, partitions=3)
    wc = prose.word_count(lines)
    assert wc.agg(F.sum("count")).first()[0] == 3 * sum(len(c[1]) for c in CASES)
    assert dict(wc.collect())["go"] == 6
    hist = dict(prose.word_length_histogram(lines).collect())
    assert sum(hist.values()) == 3 * sum(len(c[2]) for c in CASES)
    assert min(hist) >= 1


def test_file_vocabulary_counts_empty_files(spark):
    a = make_lines(spark, ["a b a", ""], file_name="a.txt")
    b = make_lines(spark, ["", "  "], file_name="b.txt")
    c = make_lines(spark, ["", ""], file_name="c.txt")
    out = {r.file_name: (r.lines, r.tokens, r.distinct_tokens) for r in prose.file_vocabulary_size(a.union(b).union(c)).collect()}
    assert out == {"a.txt": (2, 3, 2), "b.txt": (2, 1, 1), "c.txt": (2, 0, 0)}


def test_word_document_frequency(spark):
    a = make_lines(spark, ["x y", "x"], file_name="a.txt")
    b = make_lines(spark, ["x"], file_name="b.txt")
    out = {r["word"]: (r["files"], r["count"]) for r in prose.word_document_frequency(a.union(b)).collect()}
    assert out == {"x": (2, 3), "y": (1, 1)}


def test_frequent_words_threshold_is_inclusive(spark):
    lines = make_lines(spark, ["a a a b b c"])
    assert dict(prose.frequent_words(lines, 2).collect()) == {"a": 3, "b": 2}


def test_caller_chosen_split_pattern(spark):
    from linemill.operators.text import tokenize_boundaries

    lines = make_lines(spark, ["Go go, go.", "x, (y)"])
    out = [r.word for r in tokenize_boundaries(lines, split_pattern=r"\s*\b\s*", position="n").orderBy("line_id", "n").collect()]
    assert out == ["Go", "go", ",", "go", ".", "x", ", (", "y", ")"]


def test_multiline_text_is_cut_into_lines_first(spark):
    from linemill.operators.text import tokenize_boundaries

    df = spark.createDataFrame([(1, "a.\n.b\r\nc  ,\rd")], "line_id long, value string")
    out = [(r.line_in_text, r.word) for r in tokenize_boundaries(df, multiline=True, position="n").orderBy("line_in_text", "n").collect()]
    assert out == [(1, "a"), (1, "."), (2, "."), (2, "b"), (3, "c"), (3, ","), (4, "d")]
