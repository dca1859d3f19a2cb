"""Changelog sink: one folder of changed rows per micro-batch, replay-safe, append-only."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(output_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows to ``<output_dir>/batch_id=<n>``.

    Nothing is ever deleted. A batch replayed after a failure recomputes the same
    rows from the same state and input and appends them again; the copies are
    identical, so the latest row per key does not change. An attempt that died
    before its write committed left files only under ``_temporary``, which
    readers skip. ``transform`` shapes the rows first.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("append").parquet(os.path.join(output_dir, f"batch_id={batch_id}"))

    return write


def read_changelog(spark: SparkSession, output_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest published row per key (the row of the greatest batch id).

    With no keys, the row of the latest batch: a running job-wide figure.
    """
    log = spark.read.parquet(output_dir)
    values = [c for c in columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("_row")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(*columns)
