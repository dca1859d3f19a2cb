"""Places in a total order over all partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.storage import small, stored


def with_positions(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``position``, from 0 without gaps, in the order of ``columns``.

    Rows are range-partitioned and sorted by all the columns, so a frequent value of the first
    one alone does not fill a partition; then only the sizes of partitions are summed."""
    ordered = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    ordered = stored(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        ),
        "ordered",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").count()
    sizes = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    placed = ordered.join(small(sizes), "_part")
    return placed.withColumn("position", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")
