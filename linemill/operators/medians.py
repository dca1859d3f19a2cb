"""Exact medians of groups of any size, found by narrowing ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.checkpoints import materialise, require_checkpoint_dir

#: A key with more different values has them divided into ranges first.
MOST_VALUES = 100_000
RANGES = 64


def median_by(df: DataFrame, key: str, col: str, name: str = "median", most_values: int = MOST_VALUES) -> DataFrame:
    """The exact median of ``col`` per key: its middle value, or the mean of the two middle ones.

    Equal values are counted first. While a key still has too many different ones for a single task, estimated
    quantiles divide them into ranges, whose exact counts tell which range holds the middle; the others are left
    out. The driver sees one number a round. NULL values don't count, nor do keys without others.
    """
    wrapped = F.struct(F.col(key).alias("key")).alias("key")  # a struct is never NULL, so NULL keys join too
    values = df.where(F.col(col).isNotNull()).groupBy(wrapped, F.col(col).alias("value")).agg(F.count("*").alias("n"))
    half = lambda size: F.call_function("div", size, F.lit(2))
    sizes = values.groupBy("key").agg(half(F.sum("n") - 1).alias("first"), half(F.sum("n")).alias("last"))
    values = values.join(sizes, "key").withColumn("before", F.lit(0).cast("long"))  # rows in lower ranges

    within = (F.col("before") <= F.col("last")) & (F.col("before") + F.col("n") > F.col("first"))
    while (values.groupBy("key", "before").count().agg(F.max("count")).first()[0] or 0) > most_values:
        require_checkpoint_dir(df)
        cuts = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
        values = values.join(values.groupBy("key", "before").agg(cuts.alias("cuts")), ["key", "before"])
        values = values.withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
        values = materialise(values.drop("cuts"))
        lower = Window.partitionBy("key", "before").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = values.groupBy("key", "before", "range", "first", "last").agg(F.sum("n").alias("n"))
        ranges = ranges.withColumn("old", F.col("before")).withColumn("before", F.col("old") + F.coalesce(F.sum("n").over(lower), F.lit(0)))
        ranges = ranges.where(within).select("key", F.col("old").alias("before"), "range", F.col("before").alias("lower"))
        values = values.join(ranges, ["key", "before", "range"]).withColumn("before", F.col("lower")).drop("lower", "range")

    lower = Window.partitionBy("key", "before").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(lower), F.lit(0))).where(within)
    middle = values.groupBy("key").agg(((F.min("value") + F.max("value")) / 2).alias(name))
    return middle.select(F.col("key.key").alias(key), name)
