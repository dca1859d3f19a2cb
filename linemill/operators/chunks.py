"""Running totals and merges along an order, done chunk by chunk.

A window over a whole series puts it into one task. Here a series is cut into chunks of its order (days, years).
What a row needs to know of earlier chunks fits in one small row for each, so only those are taken in sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_max(df: DataFrame, order: str, value: str, chunk: Column, name: str = "previous") -> DataFrame:
    """Add the greatest ``value`` of all rows with a smaller ``order``, or NULL.

    ``order`` must be unique. ``chunk`` is computed from it and grows with it. The maxima of all chunks are
    gathered in one row, so there should be thousands of chunks at most."""
    rows = df.withColumn("_chunk", chunk)
    maxima = rows.groupBy("_chunk").agg(F.max(value).alias("top")).agg(F.sort_array(F.collect_list(F.struct("_chunk", "top"))).alias("all"))
    before = F.transform("all", lambda x, i: F.struct(x["_chunk"].alias("_chunk"), F.array_max(F.slice("all", F.lit(1), i)["top"]).alias("_before")))
    rows = rows.join(maxima.select(F.inline(before)), "_chunk")
    within = F.max(value).over(Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn(name, F.greatest(within, "_before")).drop("_chunk", "_before")


def merged_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str, chunk: int) -> DataFrame:
    """Unbroken stretches covered by the intervals of each key: (keys, start, end, intervals).

    ``start`` and ``end`` are whole numbers. Intervals that overlap or touch, directly or through others, make one
    stretch; those without a key or a start are left out. Intervals with one start are summed first, so a window holds
    at most ``chunk`` rows, and only one row for each chunk of a key is taken in sequence, however many intervals a key has.
    """
    keys = list(keys)
    for column in (*keys, start):
        df = df.where(F.col(column).isNotNull())
    rows = df.groupBy(*keys, F.col(start).alias("start")).agg(F.max(end).alias("end"), F.count("*").alias("intervals"))
    rows = rows.withColumn("chunk", F.floor(F.col("start") / chunk))
    earlier = (Window.unboundedPreceding, -1)
    in_chunk, over_chunks = Window.partitionBy(*keys, "chunk").orderBy("start"), Window.partitionBy(*keys).orderBy("chunk")
    # a stretch opens where nothing earlier reaches; the others belong to the last one opened
    opened = F.when(F.col("reach").isNull() | (F.col("start") > F.col("reach")), F.col("start"))

    rows = rows.withColumn("reach", F.max("end").over(in_chunk.rowsBetween(*earlier))).withColumn("opened", opened)
    rows = rows.withColumn("opened", F.max("opened").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))).drop("reach")

    # the last stretch of a chunk alone can go on in later ones; it is taken with all columns, as then both sides of the
    # join below read the same shuffle
    last = rows.groupBy(*keys, "chunk").agg(F.max(F.struct(F.col("opened").alias("start"), "end", "intervals")).alias("last"))
    last = last.select(*keys, "chunk", "last.start", "last.end")
    last = last.withColumn("reach", F.max("end").over(over_chunks.rowsBetween(*earlier))).withColumn("opened", opened)
    last = last.withColumn("before", F.max("opened").over(over_chunks.rowsBetween(*earlier)))
    entered = last.where(F.col("reach") >= F.col("chunk") * chunk).select(*keys, "chunk", "reach", "before")

    first = F.when(F.col("opened") <= F.col("reach"), F.col("before")).otherwise(F.col("opened"))
    rows = rows.join(entered, [*keys, "chunk"], "left").withColumn("start", first)
    return rows.groupBy(*keys, "start").agg(F.max("end").alias("end"), F.sum("intervals").alias("intervals"))
