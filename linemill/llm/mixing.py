"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size from its weight. A document first gets the whole copies that
its expected number of copies guarantees; what then is missing to the target is filled with one
more copy of documents in Pareto order: by their random odds u / (1 - u), divided by the odds
of their inclusion. Inclusion differs by source and, if a preference is given, by document.

All steps are DataFrame expressions. A source is never sorted as a whole: its order is cut into
about sqrt(n) buckets by sampling key, whose sizes are summed first, and only the bucket in which
the target is reached is looked at row by row. So a source with a third of all rows is no problem.
What a bucket leaves of the gap, because its next documents are too long, goes to later buckets in
the same way, until no later document fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.storage import read_table, small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A bucket of the sampling order holds so many documents, or the square root of all if that is more.
BUCKET_ROWS = 256
#: How often the gap at the end of a source is filled with those of the next documents that fit.
FILLS = 4


def source_targets(totals: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to ``totals`` (source, source_size, weight): ``share`` of all sizes is divided by
    weight; no source gets over ``most_copies`` times its size, and what it leaves is divided again.

    Sources reach their limit in ascending order of limit / weight, so one pass over that order
    finds all that do. The table has one row for each source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    zero = F.lit(0.0)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), zero)) / F.sum("weight").over(after)
    return (
        totals.withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        # the level of the first source below its limit holds for all that follow
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")))
        .drop("limit", "total", "level", "full")
    )


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _random(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that depends on the row's values only, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + 0.5) / F.lit(float(1 << 53))


def mix_sources(
    sizes: DataFrame, weights: DataFrame, share: float = 1.5, most_copies: int = 2, seed: int = 7, preference: str | None = None
) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    ``sizes`` has the columns doc_id, source and size; ``weights`` has source and a positive weight.
    The result adds source_size, target and copies. With ``preference``, a column of positive numbers,
    the expected copies of a source's documents are in proportion to it, up to ``most_copies``; a source
    whose preferred documents reach that limit may then fall short of its target.

    A null source is a source of its own. Sources without a weight get nothing. Null sizes and
    preferences count as 0 and 1. Documents of size 0 get the copies of their source like others.
    Repeated rows are separate documents. An empty table gives an empty result.
    """
    wish = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    docs = stored(
        sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), wish.alias("wish")),
        "sizes",
    )
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("rows"),
        F.sum(F.col("size") * F.col("wish")).alias("wished"),
    )
    weighted = totals.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    plan = source_targets(weighted.where("weight is not null"), share, most_copies)
    plan = stored(plan.withColumn("buckets", F.ceil(F.col("rows") / F.greatest(F.sqrt("rows"), F.lit(BUCKET_ROWS)))), "plan")

    def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = small(right.withColumnRenamed("source", "s"))
        return left.join(right, F.col("source").eqNullSafe(F.col("s")), how).drop("s")

    expected = F.when(F.col("wished") > 0, F.col("target") * F.col("wish") / F.col("wished")).otherwise(F.lit(0.0))
    rest = F.col("expected") - F.col("certain")
    middle = F.coalesce(F.try_divide("target", "source_size") % 1, F.lit(0.0))
    middle = F.least(F.greatest(middle, F.lit(1e-6)), F.lit(1 - 1e-6))
    u = _random(seed, "doc_id", "source", "size")
    ranked = (
        by_source(docs, plan)
        .withColumn("expected", F.least(expected, F.lit(float(most_copies))))
        .withColumn("certain", F.floor("expected"))
        .withColumn("pareto", F.when(rest > 0, _odds(u) / _odds(rest)).otherwise(F.lit(float("inf"))))
        # the same order on a scale from 0 to 1, on which documents lie about evenly
        .withColumn("key", F.coalesce(1 - 1 / (1 + F.col("pareto") * _odds(middle)), F.lit(1.0)))
        .withColumn("bucket", F.least(F.floor(F.col("key") * F.col("buckets")), F.col("buckets") - 1))
        .withColumn("may_add", F.when(F.col("certain") < most_copies, F.col("size")).otherwise(F.lit(0)))
    )
    sums = ranked.groupBy("source", "bucket").agg(
        F.sum("may_add").alias("bucket_size"), F.sum(F.col("certain") * F.col("size")).alias("bucket_certain")
    )
    sums = by_source(sums, plan.select("source", "target"))
    gap = F.col("target") - F.sum("bucket_certain").over(Window.partitionBy("source"))
    sums = sums.select("source", F.col("bucket").alias("b"), gap.alias("gap"), "bucket_size")

    def reached(sums: DataFrame) -> DataFrame:
        """A bucket is taken whole (1), not at all (0), or, where the gap ends in it, in part (null)."""
        before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("b")) - F.col("bucket_size")
        left = sums.withColumn("limit", F.col("gap")).withColumn("gap", F.col("gap") - before)
        state = F.when(F.col("gap") >= F.col("bucket_size"), F.lit(1)).when(F.col("gap") <= 0, F.lit(0))
        return left.withColumn("whole", state).drop("bucket_size")

    def in_buckets(edges: DataFrame) -> DataFrame:
        right = small(edges.withColumnRenamed("source", "s"))
        return ranked.join(right, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")

    def filled(edges: DataFrame) -> DataFrame:
        """The documents of buckets that are taken in part, with what is left of the gap."""
        open_ = in_buckets(edges.where("whole is null")).withColumn("more", F.lit(0))
        order = Window.partitionBy("source", "bucket").orderBy("pareto", "doc_id", "size")
        for _ in range(FILLS):
            fits = (F.col("more") == 0) & (F.col("may_add") <= F.col("gap"))
            open_ = open_.withColumn("sum", F.sum(F.when(fits, F.col("may_add")).otherwise(F.lit(0))).over(order))
            taken = fits & (F.col("sum") <= F.col("gap"))
            open_ = open_.withColumn("new", F.when(taken, F.lit(1)).otherwise(F.lit(0)))
            new = F.sum(F.col("new") * F.col("may_add")).over(Window.partitionBy("source", "bucket"))
            open_ = open_.withColumn("gap", F.col("gap") - new).withColumn("more", F.col("more") + F.col("new"))
        return open_.drop("sum", "new")

    # in the first pass, documents of any size are taken
    last = edges = stored(reached(sums).withColumn("limit", F.lit(None).cast("double")), "edges")
    while True:
        left = filled(last).groupBy("source").agg(F.max("bucket").alias("edge"), F.min("gap").alias("gap"))
        later = by_source(ranked, stored(left.where("gap >= 1"), "gaps"))
        later = later.where((F.col("bucket") > F.col("edge")) & (F.col("may_add") > 0) & (F.col("may_add") <= F.col("gap")))
        sums = later.groupBy("source", F.col("bucket").alias("b"), "gap").agg(F.sum("may_add").alias("bucket_size"))
        last = stored(reached(sums), "edges")
        if last.isEmpty():
            break
        kept = edges.alias("e").join(last.alias("l"), F.expr("e.source <=> l.source and e.b = l.b"), "left_anti")
        edges = stored(kept.unionByName(last), "edges")

    fits = F.col("limit").isNull() | ((F.col("may_add") > 0) & (F.col("may_add") <= F.col("limit")))
    decided = in_buckets(edges.where("whole is not null")).withColumn("more", F.when(fits, F.col("whole")).otherwise(F.lit(0)))
    both = decided.unionByName(filled(edges))
    copies = F.col("certain") + F.when(F.col("certain") < most_copies, F.col("more")).otherwise(F.lit(0))
    return both.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of ``docs``, by code point and null last, that repeat ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, cycle)), place % len(cycle)).cast("double")
    return docs.select("source").distinct().withColumn("weight", weight)


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``.

    Copies are decided for each distinct pair of doc_id and source; sizes are counts of words."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    sizes = docs.select("doc_id", "source", size.alias("size"))
    weights = cyclic_weights(docs) if weights is None else weights
    mix = mix_sources(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), weights, share, most_copies)
    mix = mix.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    row = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_row")).join(mix, same)
    return row.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, by source weights 5, 2 and 1."""
    docs = read_table(spark, folder, "documents")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    mix = mix_sources(docs.select("doc_id", "source", size.alias("size")), cyclic_weights(docs))
    taken = F.col("copies") * F.col("size")
    return mix.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "copies")
