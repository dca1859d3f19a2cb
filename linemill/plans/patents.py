"""Patent and sub-patent pairs: counts, repeats and whole patent families.

Lines hold whitespace-separated tokens taken two at a time as (patent,
sub_patent); a line may hold several pairs, and a line with an odd number of
tokens fails the job. Patents are exact text: ``010000006`` and ``10000006``
differ. A sub-patent listed as the first token of a pair is a patent in its own
right, which links pairs into chains; the family queries follow those chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.aggregates import count_by, count_distinct_by
from linemill.operators.filters import having_at_least
from linemill.operators.graph import approx_reachable_counts, reachability
from linemill.plans.tables import line_table
from linemill.sources.lines import read_lines
from linemill.sources.pairs import read_pairs
from linemill.sources.sinks import write_key_value

TABLE = "patent_lines"


def parse_patent_pairs(lines: DataFrame) -> DataFrame:
    """(line_id, pair_no, patent, sub_patent): one row per pair occurrence."""
    return read_pairs(lines, "patent", "sub_patent", keep=("line_id",))


def sub_patent_count(lines: DataFrame) -> DataFrame:
    """(patent, count): pairs per patent, repeats included."""
    return count_by(read_pairs(lines, "patent", "sub_patent", keep=()), "patent")


def distinct_sub_patent_count(lines: DataFrame) -> DataFrame:
    """(patent, sub_patents): different sub-patents per patent."""
    pairs = read_pairs(lines, "patent", "sub_patent", keep=())
    return count_distinct_by(pairs, "patent", "sub_patent", "sub_patents")


def repeated_patent_pairs(lines: DataFrame) -> DataFrame:
    """(patent, sub_patent, occurrences) for pairs listed two or more times."""
    pairs = read_pairs(lines, "patent", "sub_patent", keep=())
    return having_at_least(count_by(pairs, ["patent", "sub_patent"], "occurrences"), "occurrences", 2)


def _family_reach(lines: DataFrame) -> DataFrame:
    pairs = read_pairs(lines, "patent", "sub_patent", keep=())
    return reachability(pairs, "patent", "sub_patent")


def patent_descendant_counts(lines: DataFrame) -> DataFrame:
    """(patent, children, descendants): direct and transitive sub-patents per patent.

    A patent counts itself as a descendant only when a cycle leads back to it.
    """
    reach = _family_reach(lines)
    return reach.groupBy(F.col("src").alias("patent")).agg(
        F.count_if(F.col("distance") == 1).alias("children"),
        F.count(F.lit(1)).alias("descendants"),
    )


def patent_chain_depth(lines: DataFrame) -> DataFrame:
    """(patent, depth): the greatest shortest-path distance to any descendant."""
    reach = _family_reach(lines)
    return reach.groupBy(F.col("src").alias("patent")).agg(F.max("distance").cast("int").alias("depth"))


def patent_family_roots(lines: DataFrame) -> DataFrame:
    """(patent, family_size, depth) for patents never listed as a sub-patent.

    A root heads a whole family: family_size counts the root and its distinct
    descendants, depth the levels below it (0 cannot occur: a root has at least
    one sub-patent). Patents inside a cycle have a parent and are not roots.
    """
    pairs = read_pairs(lines, "patent", "sub_patent", keep=())
    reach = reachability(pairs, "patent", "sub_patent")
    children = pairs.select(F.col("sub_patent").alias("patent")).distinct()
    per_patent = reach.groupBy(F.col("src").alias("patent")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.max("distance").cast("int").alias("depth"),
    )
    roots = per_patent.join(children, "patent", "left_anti")
    return roots.select("patent", (F.col("descendants") + 1).alias("family_size"), "depth")


def approx_patent_family_sizes(lines: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """(patent, descendants_estimate): direct and transitive sub-patents per patent, for families too large to list."""
    pairs = read_pairs(lines, "patent", "sub_patent", keep=())
    counts = approx_reachable_counts(pairs, "patent", "sub_patent", lg_config_k)
    return counts.select(F.col("src").alias("patent"), F.col("reachable").alias("descendants_estimate"))


def approx_patent_family_sizes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_patent_family_sizes(_lines(spark, tables_dir))


def run_sub_patent_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read pair files, write ``patent<TAB>count`` sorted by patent text; fail if the output exists."""
    write_key_value(sub_patent_count(read_lines(spark, input_path)), output_path, "patent", "count")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, TABLE)


def parse_patent_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_patent_pairs(_lines(spark, tables_dir))


def sub_patent_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sub_patent_count(_lines(spark, tables_dir))


def distinct_sub_patent_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_sub_patent_count(_lines(spark, tables_dir))


def repeated_patent_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_patent_pairs(_lines(spark, tables_dir))


def patent_descendant_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_descendant_counts(_lines(spark, tables_dir))


def patent_family_roots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_family_roots(_lines(spark, tables_dir))


def patent_chain_depth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_chain_depth(_lines(spark, tables_dir))


# Reference SQL (DuckDB) ----------------------------------------------------

PAIRS_SQL = r"""
SELECT line_id, i::INTEGER AS pair_no, toks[2 * i - 1] AS patent, toks[2 * i] AS sub_patent
FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM patent_lines),
     LATERAL (SELECT unnest(range(1, len(toks) // 2 + 1)) AS i)
"""

PARSE_PATENT_PAIRS_SQL = PAIRS_SQL

SUB_PATENT_COUNT_SQL = f"""
SELECT patent, count(*)::BIGINT AS count FROM ({PAIRS_SQL}) GROUP BY patent
"""

DISTINCT_SUB_PATENT_COUNT_SQL = f"""
SELECT patent, count(DISTINCT sub_patent)::BIGINT AS sub_patents FROM ({PAIRS_SQL}) GROUP BY patent
"""

REPEATED_PATENT_PAIRS_SQL = f"""
SELECT patent, sub_patent, count(*)::BIGINT AS occurrences FROM ({PAIRS_SQL})
GROUP BY patent, sub_patent HAVING count(*) >= 2
"""

# Patent listings have no cycles, so following all paths ends.
_REACH_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT patent AS src, sub_patent AS dst FROM ({PAIRS_SQL})),
r(src, dst, d) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.src, e.dst, r.d + 1 FROM r JOIN e ON r.dst = e.src
)
SELECT src, dst, min(d) AS d FROM r GROUP BY src, dst
"""

PATENT_DESCENDANT_COUNTS_SQL = f"""
SELECT src AS patent, count(*) FILTER (WHERE d = 1)::BIGINT AS children, count(*)::BIGINT AS descendants
FROM ({_REACH_SQL}) GROUP BY src
"""

PATENT_CHAIN_DEPTH_SQL = f"""
SELECT src AS patent, max(d)::INTEGER AS depth FROM ({_REACH_SQL}) GROUP BY src
"""

PATENT_FAMILY_ROOTS_SQL = f"""
SELECT src AS patent, (count(*) + 1)::BIGINT AS family_size, max(d)::INTEGER AS depth
FROM ({_REACH_SQL})
WHERE src NOT IN (SELECT sub_patent FROM ({PAIRS_SQL}))
GROUP BY src
"""
