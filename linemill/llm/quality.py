"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in Spark expression over a single row, so the
filter is one pass without a shuffle, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.storage import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words that are repeated as parts of longer passages are counted in windows of this length.
WINDOW = 3

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was were which with you "
    "als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von war zu "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` / ``per`` must lie between ``least`` and ``most``."""

    measure: str
    per: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", least=2.0, most=20.0),
    Rule("n_symbols", "n_words", most=0.25),
    Rule("n_stop_words", "n_words", least=0.04),
    Rule("n_dup_lines", "n_lines", most=0.5),
)
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found at least twice, the first one included.

    Sorting numbers is far cheaper than sorting structures, so each window first becomes one
    number, its hash rounded down to a multiple of the number of windows plus its place. After
    sorting, windows whose rounded hashes meet are neighbours; only these are compared by their
    whole 64-bit hash, and their places joined into runs. A text of n words takes n log n steps.
    """

    def hashes_of_windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    def alike(ordered: Column, value: Callable[[Column], Column]) -> Column:
        """Elements whose value equals that of a neighbour."""
        return F.filter(
            ordered,
            lambda x, i: F.equal_null(value(x), value(F.get(ordered, i + 1)))
            | F.equal_null(value(x), value(F.get(ordered, i - 1))),
        )

    def candidates(found: Column) -> Column:
        n = F.size(found).cast("long")
        numbers = F.transform(found, lambda h, i: F.shiftrightunsigned(h, 2) - F.shiftrightunsigned(h, 2) % n + i)
        return _let(
            F.sort_array(numbers),
            lambda ordered: F.transform(
                alike(ordered, lambda x: x - x % n),
                lambda x: F.struct(F.get(found, (x % n).cast("int")).alias("hash"), (x % n).alias("place")),
            ),
        )

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(
            places,
            start,
            lambda run, place: F.struct(
                (run["words"] + place + WINDOW - F.greatest(place, run["end"])).alias("words"),
                (place + WINDOW).alias("end"),
            ),
        )["words"]

    repeated = _let(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(hashes_of_windows(hashes), candidates)
    )
    return _let(
        F.sort_array(repeated),
        lambda ordered: covered(F.sort_array(F.transform(alike(ordered, lambda w: w["hash"]), lambda w: w["place"]))),
    )


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules refer to: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` and
    ``n_stop_words``. A null text counts as empty. Columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    measures = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    counts = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    found = docs.withColumns(
        {"_words": measures, "_lines": counts, "_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long")}
    )
    return found.withColumns(
        {n: F.col(f"_words.{n}") for n in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")}
        | {n: F.col(f"_lines.{n}") for n in ("n_lines", "n_dup_lines")}
        | {"n_symbols": F.col("_symbols")}
    ).drop("_words", "_lines", "_symbols")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One Boolean expression for a table of rules. A measure counts as 0 where its base is 0."""
    passed = F.lit(True)
    for rule in rules:
        base = F.col(rule.per)
        share = F.when(base > 0, F.col(rule.measure) / base).otherwise(F.lit(0.0))
        passed = passed & (share >= rule.least) & (share <= rule.most)
    return passed


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` (under 50 words, or more than half of them in repeated
    windows) and ``kept`` (not failed, and within every rule).

    Every row gets a result: null, empty and blank texts have no words and fail; repeated rows
    are judged alike. Other columns stay, except those that bear the name of a result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return with_measures(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass, with their own columns only."""
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), rules)
    return judged.where("kept").select("row.*")


def document_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_stop_words", "n_lines", "base_failed", "kept",
    )
