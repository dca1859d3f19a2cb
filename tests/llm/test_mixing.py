"""Source mixing: targets against a plain loop, sizes near them, and copies within limits."""

import random

import pytest
from pyspark.sql import functions as F

from linemill.llm import mixing


def plain_targets(sizes, weights, share, most):
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= level * weights[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("preference", [None, "liking"])
def test_mix(spark, preference):
    rng = random.Random(2)
    sources = [None, "b", "a", "é", "hot", "none", ""]
    rows = [
        (i, s, 0 if s == "none" else rng.choice([1, 5, 20, 300]), rng.random() + 0.1)
        for i, s in enumerate(rng.choices(sources, weights=[1, 1, 3, 1, 20, 1, 1], k=3000))
    ]
    rows += [(None, "a", None, None), (5, "a", 7, 1.0), (5, "a", 7, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, liking double")
    weights = mixing.cyclic_weights(docs)
    out = mixing.mix_sources(docs, weights, preference=preference).collect()
    assert len(out) == len(rows)
    order = sorted({r[1] for r in rows}, key=lambda s: (s is None, s))
    given = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in order}
    want = plain_targets(sizes, given, 1.5, 2)
    for s in order:
        own = [r for r in out if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
        taken = sum(r.copies * r["size"] for r in own)
        near = max(25, 0.02 * want[s])
        # preferred documents may reach their limit, which leaves the source below its target
        assert (0.8 * want[s] if preference else want[s]) - near <= taken <= want[s] + near, s
    again = mixing.mix_sources(docs.repartition(7), weights, preference=preference)
    assert sorted(map(str, again.collect())) == sorted(map(str, out))


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"), (F.col("id") % 2 * 3 + 1).alias("liking")
    )
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights, share=0.4, preference="liking")
    by = {r[0]: r[1] for r in out.groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()}
    assert by[1] > 3 * by[0] > 0


def test_a_very_long_document_leaves_no_gap(spark):
    rng = random.Random(4)
    rows = [(i, f"s{s}", 200_000 if i == 0 else rng.randint(300, 600)) for s in range(40) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1.0))
    out = mixing.mix_sources(docs, weights, share=0.5)
    taken = out.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 40
    assert all(0.99 * r.target <= r.taken <= r.target for r in taken)


def test_rows_of_the_mix(spark):
    rows = [(1, "a b c", "x", 4), (2, None, "x", 4), (3, "d", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    out = mixing.mixed_documents(docs, share=2.0)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 1, 2, 2, 3, 3]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
