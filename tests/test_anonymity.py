"""Coarsened groups: enough people in each, apart from each other, and none that could be divided further."""

import random
from itertools import combinations

import pytest

from linemill.operators.anonymity import coarsened


def made_up_people(n=900):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        person = f"p{rng.randrange(n * 2 // 3)}" if i % 3 else "busy"  # one person with a third of all rows
        rows.append((person, rng.choice("FFFM") if i % 50 else None, rng.randrange(1940, 1990), float(rng.choice([70, rng.randrange(40, 120)])), i))
    return rows + [(f"q{i}", "few", 1950, 70.0, -i) for i in range(4)] + [("n", "F", None, 1.0, -9), (None, "F", 1950, 1.0, -10), ("n", "F", 1950, None, -11)]


@pytest.mark.parametrize("task_rows", [100_000, 60])
def test_groups(spark, task_rows):
    k, rows = 5, made_up_people()
    df = spark.createDataFrame(rows, "id string, gender string, year int, weight double, line int").repartition(4)
    got = coarsened(df, "id", "gender", ["year", "weight"], k, task_rows).collect()
    assert sorted(r.line for r in got) == sorted(r[4] for r in rows if r[1] != "few" and r[4] > -9)
    groups = {}
    for r in got:
        assert r.year_from <= r.year <= r.year_to and r.weight_from <= r.weight <= r.weight_to
        groups.setdefault((r.gender, r.year_from, r.year_to, r.weight_from, r.weight_to), []).append(r)
    assert len(groups) > 20
    for (gender, *_), own in groups.items():
        assert len({r.id for r in own}) >= k
        for column in ("year", "weight"):
            for cut in {r[column] for r in own}:
                sides = [{r.id for r in own if (r[column] <= cut) == side} for side in (True, False)]
                assert min(map(len, sides)) < k, (gender, column, cut)
    for a, b in combinations(groups, 2):
        if a[0] == b[0]:
            assert a[2] < b[1] or b[2] < a[1] or a[4] < b[3] or b[4] < a[3]


def test_large_groups_are_not_shuffled_whole(spark):
    rows = [*made_up_people(), *(("only", "one", 1950 + i % 40, 70.0, i) for i in range(200))]
    df = spark.createDataFrame(rows, "id string, gender string, year int, weight double, line int").repartition(4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins without a hint now shuffle by group
    try:
        got = coarsened(df, "id", "gender", ["year", "weight"], 5, 60)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.gender for r in got.collect()} == {"F", "M", None}  # one person with many rows is no group
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
