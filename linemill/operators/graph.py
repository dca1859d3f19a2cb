"""Reachability over a directed edge table, by breadth-first joins.

A shortest path from P to any node D passes only through nodes that have
outgoing edges, so the iteration runs over *inner* edges alone (edges whose
target is itself a source), which in a family tree of listings is a small part
of all edges. Each round joins the newest frontier with the inner edges, keeps
the pairs not reached before (an anti-join) and adds them to the reached set; a
pair enters at the round of its shortest path, so the round number is its
distance, and a cycle ends once it adds nothing new. One final join then hangs
every edge below each reached source: dist(P, D) = min over Q of
dist(P, Q) + 1, with dist(P, P) = 0.

The driver only counts each round's new pairs; all pairs stay on the
executors. Each round's new pairs are hash-partitioned on (source, target) and
checkpointed once into ``spark.checkpoint.dir``, so the anti-join needs no new
shuffle of earlier rounds, nothing is written twice, and lineage stays one
round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.checkpoints import materialise, materialise_if_any, require_checkpoint_dir


def _union(pieces: list[DataFrame]) -> DataFrame:
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def _by(df: DataFrame, partitions: int | None, *cols: str) -> DataFrame:
    """Hash-partition on ``cols``: into ``partitions`` if given, else as AQE sizes it."""
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def inner_closure(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Shortest distances (src, dst, distance) over ``edges`` (src, dst), distinct, no NULLs."""
    n = partitions
    first = materialise(_by(edges.withColumn("distance", F.lit(1)), n, "src", "dst"))
    pieces = [first]
    frontier = first
    rounds = 1
    while True:
        rounds += 1
        step = (
            frontier.select(F.col("src").alias("origin"), F.col("dst").alias("via"))
            .join(edges.select(F.col("src").alias("via"), F.col("dst").alias("next")), "via")
            .select(F.col("origin").alias("src"), F.col("next").alias("dst"))
            .distinct()
        )
        seen = _union(pieces).select("src", "dst")
        new = step.join(seen, ["src", "dst"], "left_anti").withColumn("distance", F.lit(rounds))
        new = materialise_if_any(_by(new, n, "src", "dst"))
        if new is None:
            break
        pieces.append(new)
        frontier = new
    return _union(pieces)


def reachability(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    partitions: int | None = None,
) -> DataFrame:
    """All pairs (src, dst) joined by a path of one or more edges, with its shortest length.

    Returns columns ``src``, ``dst`` (renamed from the given names) and ``distance``
    (INT). Duplicate edges count once. Rounds continue until no new pair appears.
    ``partitions`` fixes the partition count of the checkpointed pieces; by
    default adaptive execution sizes them from the data.
    """
    require_checkpoint_dir(edges)
    n = partitions
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    e = materialise(_by(e.distinct(), n, "src"))
    sources = e.select("src").distinct()
    inner = e.join(sources.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src", "dst")
    inner = materialise_if_any(_by(inner, n, "src"))

    if inner is None:
        anchors = sources.select("src", F.col("src").alias("via"), F.lit(0).alias("distance"))
    else:
        closure = inner_closure(inner, n)
        anchors = sources.select("src", F.col("src").alias("via"), F.lit(0).alias("distance")).unionByName(
            closure.select("src", F.col("dst").alias("via"), "distance")
        )
    hung = anchors.join(e.select(F.col("src").alias("via"), F.col("dst").alias("dst")), "via")
    return hung.groupBy("src", "dst").agg((F.min("distance") + 1).cast("int").alias("distance"))


def approx_reachable_counts(edges: DataFrame, src: str, dst: str, lg_config_k: int = 12) -> DataFrame:
    """(src, reachable): estimated number of different nodes that each source reaches, itself only through a cycle.

    No pair of nodes is ever listed. Each source keeps a HyperLogLog sketch of what it reaches, of a few KiB at most, and
    takes over those of its targets until no estimate changes. Sketches don't count a node twice, so shared
    descendants, repeated edges and cycles do no harm. The relative standard error is 1.04 / sqrt(2^lg_config_k),
    1.6% by default, and small sets are counted almost exactly. A source with very many targets
    merges their sketches in each task before the shuffle.
    """
    require_checkpoint_dir(edges)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    reached = e.groupBy("src").agg(F.hll_sketch_agg("dst", lg_config_k).alias("sketch"))
    reached = materialise(reached.withColumn("reachable", F.hll_sketch_estimate("sketch").cast("double")))
    sources = reached.select(F.col("src").alias("dst"))
    inner = materialise_if_any(e.join(sources, "dst", "left_semi").select("src", "dst").distinct())
    changed = inner is not None
    while changed:
        below = inner.join(reached.select(F.col("src").alias("dst"), "sketch"), "dst").groupBy("src").agg(F.hll_union_agg("sketch").alias("below"))
        both = F.when(F.col("below").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "below"))
        after = reached.join(below, "src", "left").select("src", both.alias("sketch"), F.col("reachable").alias("last"))
        reached = materialise(after.withColumn("reachable", F.hll_sketch_estimate("sketch").cast("double")))
        changed = not reached.where("reachable != last").isEmpty()
        reached = reached.drop("last")
    return reached.select("src", "reachable")
