"""Texts one edit apart against a full comparison by edit distance."""

import random
from itertools import combinations

from linemill.operators.spelling import one_edit_apart
from linemill.plans.patients import possible_duplicate_patients
from tests.conftest import make_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_every_pair(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(6))) for _ in range(400)} | {"", "x" * 500, "x" * 501}
    rows = [(t,) for t in texts] * 2 + [(None,)]
    got = {(r.a, r.b) for r in one_edit_apart(spark.createDataFrame(rows, "name string"), "name").collect()}
    assert got == {(a, b) for a, b in combinations(sorted(texts), 2) if distance(a, b) == 1}


def test_duplicate_patients(spark):
    # made-up patients: two names of one id, a swap of letters, equal names without and with a common birth date
    people = ["1,Ann Lee,1/1/1990", "1,Ann Li,2/2/1990", "2,Ann Lee,2/2/1990", "3,Anne Lee,", "4,nAn Lee,1/1/1990", "5,,1/1/1990", "6,Ann Lee,", "2,Ann Lee,2/2/1990"]
    got = sorted(map(tuple, possible_duplicate_patients(make_lines(spark, [p + ",,,,,," for p in people], partitions=3)).collect()))
    assert got == [("1", "2", 0, True), ("1", "3", 1, False), ("1", "6", 0, False), ("2", "3", 1, False), ("2", "6", 0, False), ("3", "6", 1, False)]
