"""Compaction of tables that are stored as slices, while streams add slices and readers read.

A compaction writes all slices so far, collapsed, as a new folder under ``_compacted``, named after the last
slice in it. It counts from the moment its ``_SUCCESS`` file appears, which Spark writes last: readers then take this
folder and the slices after it. Until then, and for good if it is interrupted, they read what they read before.
Nothing is deleted or changed, so readers that have started are not disturbed, and a stream goes on as if nothing
had happened. Old slices can be removed by whoever owns the table once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

FOLDER = "_compacted"


def _complete(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Names of the folders in ``folder``, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [status.getPath() for status in files.listStatus(path) if status.isDirectory()]
    return {p.getName(): files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def _version(spark: SparkSession, table_dir: str) -> tuple[int, list[str], dict[int, bool]]:
    """The last slice in the newest compacted folder (-1 without one), that folder, and later slices."""
    compacted = [name for name, complete in _complete(spark, f"{table_dir}/{FOLDER}").items() if complete]
    last, name = max(((int(name.split("-")[0]), name) for name in compacted), default=(-1, None))
    slices = {int(name.split("=")[1]): complete for name, complete in _complete(spark, table_dir).items() if name.startswith("batch_id=")}
    return last, [f"{table_dir}/{FOLDER}/{name}"] if name else [], {n: slices[n] for n in sorted(slices) if n > last}


def read_slices(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the current version of a sliced table."""
    _, compacted, later = _version(spark, table_dir)
    folders = compacted + [f"{table_dir}/batch_id={n}" for n, complete in later.items() if complete]
    return spark.read.parquet(*folders) if compacted else spark.read.parquet(table_dir)


def compact_slices(spark: SparkSession, table_dir: str, collapse: Callable[[DataFrame], DataFrame]) -> bool:
    """Store the current version of a sliced table as one slice; False if it is one already.

    ``collapse`` drops replaced rows. It must give the same rows for a union of slices as for their collapsed form.
    Slices from the first unfinished one on are left for the next compaction.
    """
    _, compacted, later = _version(spark, table_dir)
    new = list(takewhile(lambda n: later[n], later))
    if not new:
        return False
    rows = spark.read.parquet(*compacted, *(f"{table_dir}/batch_id={n}" for n in new))
    collapse(rows).write.mode("errorifexists").parquet(f"{table_dir}/{FOLDER}/{new[-1]}-{uuid.uuid4().hex}")
    return True
