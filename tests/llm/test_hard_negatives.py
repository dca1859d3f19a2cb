"""Packed scores against plain products, and hard negatives against a full search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>"


@pytest.mark.parametrize("size", [1, 40, 3000, 1 << 21, 1 << 27])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, c = rng.integers(-size, size + 1, (7, 16)), rng.integers(-size, size + 1, (11, 16))
    assert (hard_negatives.packed_scores(a, c) == a @ c.T).all()
    assert (hard_negatives.packed_scores(abs(a), c[:1]) == abs(a) @ c[:1].T).all()
    assert hard_negatives.packed_scores(a * 0, c * 0).tolist() == [[0] * 11] * 7


def plain(rows, positives, negatives):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    whole = {i: (label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows}
    out = []
    for anchor in (i for i in whole if i % 5 == 0):
        label, v = whole[anchor]
        scored = [(-sum(x * y for x, y in zip(v, w, strict=True)), i, of) for i, (of, w) in whole.items() if len(w) == len(v)]
        for p, positive, _ in sorted(x for x in scored if x[2] == label and x[1] != anchor)[:positives]:
            hard = sorted(x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p)[:negatives]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 500)
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 6)) + 0.6).round(1).tolist()
    vectors[200:240] = vectors[:40]  # equal vectors tie
    vectors += [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    labels = ["a" if i % 3 else "bcd"[i // 3 % 3] for i in range(len(vectors))]
    rows = [(i, None if i % 41 == 40 else label, v) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))] + [(None, "a", [1.0] * 6)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("anchor", F.lit(1))
    for positives, negatives in ((5, 3), (1, 1), (200, 2)):
        got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0, positives, negatives)
        assert sorted(map(tuple, got.collect())) == plain(rows, positives, negatives)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(0, "a", [1.0, 1.0]), (0, "b", [9.0, 9.0]), (1, "a", [1.0, 1.0]), (2, "b", [1.0, 0.5])]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [(r.positive_id, r.negative_id, r.positive_score) for r in got.collect()] == [(1, 2, 2 * 256**2)]
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
