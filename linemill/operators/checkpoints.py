"""Cutting the lineage of step-by-step jobs, so that a lost executor repeats one step only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def require_checkpoint_dir(df: DataFrame) -> None:
    """Fail early if the session names no folder for checkpoints."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "this job needs a reliable checkpoint folder: set spark.checkpoint.dir "
            "to a shared path (or call SparkContext.setCheckpointDir)"
        )


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably, computing it once.

    An eager checkpoint of an unpersisted plan runs it twice (once to count, once
    to write the files); persisting first lets the write read the computed rows.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def materialise_if_any(df: DataFrame) -> DataFrame | None:
    """Like ``materialise``, but return None, writing nothing, when ``df`` is empty."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.isEmpty():
        df.unpersist()
        return None
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
