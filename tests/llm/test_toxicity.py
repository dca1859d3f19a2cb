"""Toxicity: accuracy on held-out labels, and odd tables."""

import random

from pyspark.sql import functions as F

from linemill.llm import toxicity


def test_held_out_labels(spark):
    # Made-up words; the stem "grulb" stands for an insult that no word list has.
    rng = random.Random(8)
    letters = "abcdefgh"
    rows = []
    for i in range(1500):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grulb" + rng.choice(letters), "Idiot,"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    out = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(out) == len(rows) + 3
    assert all(0 <= r.score <= 1 for r in out)
    truth = {i: y for i, _, y in rows if i % 3 == 1}
    right = sum((r.score >= 0.7) == bool(truth[r.doc_id]) for r in out if r.doc_id in truth)
    assert right >= 0.97 * len(truth)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
