"""Running maxima and merged intervals against plain loops over the whole series."""

import random
import re

from pyspark.sql import functions as F

from linemill.operators.chunks import merged_intervals, with_previous_max


def test_previous_max_over_chunks(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, rng.randrange(1000)])) for i in rng.sample(range(-300, 700), 400)]
    df = spark.createDataFrame(rows, "at int, v int").repartition(4)
    got = {r["at"]: r["previous"] for r in with_previous_max(df, "at", "v", F.floor(F.col("at") / 50)).collect()}
    top = None
    for at, v in sorted(rows):
        assert got[at] == top
        top = v if top is None else max(top, v or top)


def merged(rows):
    out = []
    for key, start, end in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        if out and out[-1][0] == key and start <= out[-1][2]:
            out[-1] = (key, out[-1][1], max(end, out[-1][2]), out[-1][3] + 1)
        else:
            out.append((key, start, end, 1))
    return out


def test_merged_intervals(spark):
    rng = random.Random(2)
    rows = []
    for key, n, longest in (("hot", 900, 12), ("b", 60, 300), ("c", 5, 5000), ("d", 1, 1)):
        for _ in range(n):
            start = rng.randrange(-2000, 8000)
            rows.append((key, start, start + rng.randrange(1, longest + 1)))
    rows += [("touch", 0, 10), ("touch", 10, 20), ("touch", 21, 22), ("touch", 5, 6), ("touch", 0, 10)]
    rows += [("long", 0, 5000), ("long", 4999, 5001), ("long", 5001, 5002), ("long", 3, 4)]
    df = spark.createDataFrame(rows, "k string, s long, e long").repartition(5)
    for chunk in (100, 1, 100_000):
        got = sorted(tuple(r) for r in merged_intervals(df, ["k"], "s", "e", chunk).select("k", "start", "end", "intervals").collect())
        assert got == sorted(merged(rows))


def test_intervals_without_a_key_are_left_out(spark):
    rows = [("a", 5, 9), (None, 5, 9), (None, 120, 130), ("a", 7, 250), ("a", 240, None), ("a", 260, None), ("a", None, 900)]
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = merged_intervals(df, ["k"], "s", "e", chunk=100).select("k", "start", "end", "intervals").orderBy("start").collect()
    assert [tuple(r) for r in got] == [("a", 5, 250, 3), ("a", 260, None, 1)]


def test_intervals_are_shuffled_three_times(spark):
    df = spark.createDataFrame([("a", 5, 9), ("b", 95, 120)], "k string, s long, e long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan is known before it runs
    try:
        plan = merged_intervals(df, ["k"], "s", "e", chunk=100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    # by start, by chunk and by stretch; one row for each chunk goes to its key, and back if an earlier stretch goes on in it
    assert sorted(x for x in shuffles if "start" in x or x == "k, s") == ["k, s", "k, start"]
    assert len(shuffles) <= 5 and shuffles.count("k") == 1
