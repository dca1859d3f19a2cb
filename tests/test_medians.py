"""Medians found by narrowing ranges are exact, also for a group with a third of all rows."""

import random
from statistics import median

from linemill.operators.medians import median_by


def test_medians_by_narrowing(spark):
    rng = random.Random(3)
    rows = [("hot", rng.gauss(0, 1e6)) for _ in range(2001)] + [("even", float(i % 700) ** 3) for i in range(3000)]
    rows += [("same", 4.5)] * 1500 + [("pair", 1.0), ("pair", 2.0), ("one", -7.25), (None, 3.0), (None, 5.0), ("none", None)]
    rows += [("two", 0.0)] * 500 + [("two", 9.0)] * 500
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    expected = {k: median(v for key, v in rows if key == k and v is not None) for k in {k for k, _ in rows} - {"none"}}
    for most in (5, 100_000):
        assert {r.k: r["median"] for r in median_by(df, "k", "v", most_values=most).collect()} == expected
