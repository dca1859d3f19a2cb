"""Sets with common members against a full comparison, with a member of all sets and exact ties."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linemill.operators import overlaps
from linemill.operators.overlaps import exact_ratio, most_overlapping


def plain(rows, k, min_common):
    sets = {}
    for a, member in rows:
        sets.setdefault(a, set()).add(member)
    found = {a: [] for a in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common >= min_common:
            order = -Fraction(common**2, len(sets[a]) * len(sets[b]))
            found[a].append((order, b, common))
            found[b].append((order, a, common))
    return sorted((a, i + 1, b, common) for a, others in found.items() for i, (_, b, common) in enumerate(sorted(others)[:k]))


@pytest.mark.parametrize("min_common", [1, 2, 3])
def test_equals_a_full_comparison(spark, min_common):
    rng = random.Random(min_common)
    rows = [(rng.randrange(60), rng.choice([0, 1, rng.randrange(40)])) for _ in range(700)]
    rows += [(a, 0) for a in range(60)] + [(7, m) for m in range(40)]  # a member of all sets, and a set of all members
    df = spark.createDataFrame(rows, "s int, m int").repartition(3)
    got = most_overlapping(df, "s", "m", 4, min_common)
    assert sorted((r.of, r.rank, r.other, r.common) for r in got.collect()) == plain(rows, 4, min_common)
    assert all(0 < r.similarity <= 1 for r in got.collect())


def test_pairs_never_become_rows(spark):
    rows = [(f"s{a}", m) for a in range(300) for m in (0, 1, 2, 10 + a // 3)]  # three members of all sets
    df = spark.createDataFrame([*rows, (None, 0), (None, 1), ("s1", None), ("s2", None)], "s string, m int")
    got = most_overlapping(df, "s", "m", 3, blocks=5)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.of, r.rank, r.other, r.common) for r in got.collect()) == plain(rows, 3, 2)


def test_few_pairs_at_once(monkeypatch):
    rng = random.Random(4)
    rows = sorted({(rng.randrange(50), rng.randrange(30)) for _ in range(500)})
    sets, members = ([[r[i] for r in rows]] * 2 for i in (0, 1))
    cell = overlaps.pa.table({"left": [True, False], "sets": sets, "members": members})
    for pairs in (1, 300, 10**6):
        monkeypatch.setattr(overlaps, "PAIRS_AT_ONCE", pairs)
        got = overlaps._compared(4, 2)(cell).to_pylist()
        assert sorted((r["of"], r["other"], r["common"]) for r in got) == sorted((a, b, n) for a, _, b, n in plain(rows, 4, 2))


def test_fractions_that_doubles_confuse(spark):
    n = 2**31 - 1
    rows = [(n - 2, n - 1), (n - 1, n), (1, 3), (2, 6), (10**9, 3 * 10**9 // 2), (4, 6), (0, 5)]
    df = spark.createDataFrame(rows, "p long, q long").withColumn("r", exact_ratio(F.col("p"), F.col("q")))
    got = [(r.p, r.q) for r in df.orderBy("r", "p").collect()]
    assert got == sorted(rows, key=lambda x: (Fraction(*x), x[0]))
    assert df.select("r").distinct().count() == len({Fraction(*x) for x in rows})
