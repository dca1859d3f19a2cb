"""Plain-text corpus: word counts, word lengths and token tables.

Two tokenizations apply (see ``linemill.functions.text``): word-boundary tokens
for counting words, punctuation runs included, and whitespace tokens for the
length histogram, where a token's length is its number of UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.text import boundary_tokens
from linemill.operators.aggregates import approx_distinct_by, count_by
from linemill.operators.filters import having_at_least
from linemill.operators.text import tokenize_boundaries, tokenize_whitespace
from linemill.plans.tables import line_table
from linemill.sources.lines import read_lines
from linemill.sources.sinks import write_key_value

TABLE = "prose_lines"
# Letters, decimal digits and underscores.
WORD = r"^[\p{L}\p{Nd}_]+\z"


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, count): occurrences of every boundary token, case-sensitive."""
    return count_by(tokenize_boundaries(lines, text, keep=()), "word").select("word", "count")


def word_length_histogram(lines: DataFrame, text: str = "value") -> DataFrame:
    """(length, count): whitespace tokens per UTF-16 length, occurrences counted."""
    return count_by(tokenize_whitespace(lines, text, keep=()), "length").select("length", "count")


def prose_tokens(lines: DataFrame) -> DataFrame:
    """(line_id, token_no, word): one row per boundary token, numbered from 1 per line."""
    return tokenize_boundaries(lines, keep=("line_id",), position="token_no")


def prose_whitespace_tokens(lines: DataFrame) -> DataFrame:
    """(line_id, token_no, word, length): one row per whitespace token."""
    return tokenize_whitespace(lines, keep=("line_id",), position="token_no")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, word, count): token occurrences per file."""
    tokens = tokenize_boundaries(lines, keep=("file_name",))
    return count_by(tokens, ["file_name", "word"])


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """(word, files, count): files containing each token, and its total occurrences.

    Counted per (file, word) first, which collapses repeats before the shuffle by
    word; a frequent word then sends one row per file, not one per occurrence.
    """
    per_file = word_count_by_file(lines)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("count").alias("count"),
    )


def file_vocabulary_size(lines: DataFrame) -> DataFrame:
    """(file_name, lines, tokens, distinct_tokens) in one pass over the lines.

    Lines without tokens are kept by an outer explode; the first token slot of
    each line counts the line itself.
    """
    tokens = boundary_tokens(F.col("value"))
    exploded = lines.select("file_name", F.posexplode_outer(tokens).alias("pos", "word"))
    return exploded.groupBy("file_name").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_tokens"),
    )


def frequent_words(lines: DataFrame, min_count: int = 100) -> DataFrame:
    """(word, count) for tokens occurring at least ``min_count`` times."""
    return having_at_least(word_count(lines), "count", min_count)


def approx_vocabulary_size(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row: HyperLogLog sketch estimate of the number of distinct boundary tokens."""
    tokens = tokenize_boundaries(lines, keep=())
    return approx_distinct_by(tokens, [], "word", "distinct_tokens_estimate", lg_config_k=lg_config_k)


# File-to-file jobs ---------------------------------------------------------


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read text files, write ``word<TAB>count`` lines sorted by word; fail if the output exists."""
    write_key_value(word_count(read_lines(spark, input_path)), output_path, "word", "count")


def run_word_length_histogram(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read text files, write ``length<TAB>count`` lines sorted by length; fail if the output exists."""
    write_key_value(word_length_histogram(read_lines(spark, input_path)), output_path, "length", "count")


# Queries over a folder of line tables --------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def word_index(lines: DataFrame) -> DataFrame:
    """(word, file_name, lines): the numbers of all lines that hold a word, per file, in ascending order.

    Words are tokens of letters, decimal digits and underscores. Repeats in a line are dropped before the
    shuffle, so a frequent word sends each of its lines once.
    """
    tokens = tokenize_boundaries(lines, keep=("file_name", "line_no")).where(F.col("word").rlike(WORD))
    places = tokens.distinct().groupBy("word", "file_name")
    return places.agg(F.sort_array(F.collect_list("line_no")).alias("lines"))


def word_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_index(_lines(spark, tables_dir))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """(file_name, rank, word, count, files, score): the ``k`` words that best set each file apart.

    The score is the word's count in the file times ln(files in all / files with the word). Words
    found in every file are never listed. Scores that agree to six decimals are ordered by word.
    """
    counts = word_count_by_file(lines).where(F.col("word").rlike(r"^[\p{L}\p{Nd}_]+\z"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file_name")).scalar()
    scored = counts.join(files, "word").withColumn("total", total).where("files < total")
    scored = scored.withColumn("score", F.col("count") * F.ln(F.col("total") / F.col("files")))
    best = Window.partitionBy("file_name").orderBy(F.round("score", 6).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("file_name", "rank", "word", "count", "files", "score")


def file_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_keywords(line_table(spark, tables_dir, TABLE))


def word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def word_length_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_length_histogram(_lines(spark, tables_dir))


def prose_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prose_tokens(_lines(spark, tables_dir))


def prose_whitespace_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prose_whitespace_tokens(_lines(spark, tables_dir))


def word_count_by_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_by_file(_lines(spark, tables_dir))


def word_document_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_document_frequency(_lines(spark, tables_dir))


def file_vocabulary_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_vocabulary_size(_lines(spark, tables_dir))


def frequent_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_words(_lines(spark, tables_dir))


def approx_vocabulary_size_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_vocabulary_size(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------
# RE2 has no look-around, so the word-boundary tokens are made by wrapping every
# word, together with the white space around it, in chr(1) markers and splitting
# on the markers.

BOUNDARY_TOKENS_SQL = r"""
SELECT line_id, file_name, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS token_no
FROM (
  SELECT line_id, file_name,
         list_filter(string_split(regexp_replace(value,
           '[ \t\n\x0B\f\r]*([\p{L}\p{Nd}_]+)[ \t\n\x0B\f\r]*', chr(1) || '\1' || chr(1), 'g'), chr(1)),
           lambda x: x <> '') AS ws
  FROM prose_lines
)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({BOUNDARY_TOKENS_SQL}) GROUP BY word
"""

WHITESPACE_TOKENS_SQL = r"""
SELECT line_id, token_no::INTEGER AS token_no, word,
       (length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INTEGER AS length
FROM (
  SELECT line_id, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS token_no
  FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS ws FROM prose_lines)
)
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length, count(*)::BIGINT AS count FROM ({WHITESPACE_TOKENS_SQL}) GROUP BY length
"""

PROSE_TOKENS_SQL = f"""
SELECT line_id, token_no::INTEGER AS token_no, word FROM ({BOUNDARY_TOKENS_SQL})
"""

PROSE_WHITESPACE_TOKENS_SQL = WHITESPACE_TOKENS_SQL

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS count FROM ({BOUNDARY_TOKENS_SQL}) GROUP BY file_name, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count
FROM ({BOUNDARY_TOKENS_SQL}) GROUP BY word
"""

FILE_VOCABULARY_SIZE_SQL = f"""
SELECT l.file_name, l.lines, coalesce(t.tokens, 0)::BIGINT AS tokens, coalesce(t.distinct_tokens, 0)::BIGINT AS distinct_tokens
FROM (SELECT file_name, count(*)::BIGINT AS lines FROM prose_lines GROUP BY file_name) l
LEFT JOIN (SELECT file_name, count(*) AS tokens, count(DISTINCT word) AS distinct_tokens
           FROM ({BOUNDARY_TOKENS_SQL}) GROUP BY file_name) t USING (file_name)
"""

FREQUENT_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNT_SQL}) WHERE count >= 100
"""
