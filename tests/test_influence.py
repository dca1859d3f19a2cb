"""Influence scores against a direct solution of their equations, with a hub, a chain and separate parts."""

import random

import numpy as np
import pytest

from linemill.operators import influence as module
from linemill.operators.influence import influence


def solved(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    place = {x: i for i, x in enumerate(near)}
    m = np.eye(len(near))
    for x, others in near.items():
        for y in others:
            m[place[x], place[y]] -= 0.85 / len(near[y])
    scores = np.linalg.solve(m, np.full(len(near), 0.15 / len(near)))
    return {x: (len(near[x]), scores[i]) for x, i in place.items()}


@pytest.mark.parametrize("hub_links", [3, 100_000])
def test_scores_solve_their_equations(spark, hub_links):
    rng = random.Random(6)
    links = [("hub", f"leaf{i}") for i in range(150)]  # a star, where plain passing swings for long
    links += [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("x", "y"), ("y", "x"), ("x", "x"), (None, "x"), ("x", None)]
    links += [(f"r{rng.randrange(60)}", f"r{int(rng.random() ** 3 * 60)}") for _ in range(300)]
    df = spark.createDataFrame(links * 2, "a string, b string").repartition(3)
    got = {r.node: (r.contacts, r.score) for r in influence(df, "a", "b", hub_links=hub_links).collect()}
    expected = solved(links)
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in expected.items()}
    assert all(abs(score - expected[k][1]) <= 0.005 * expected[k][1] for k, (_, score) in got.items())
    assert abs(sum(score for _, score in got.values()) - 1) < 0.005


def test_well_connected_networks_take_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(module, "materialise", lambda df, keep=module.materialise: tables.append(df) or keep(df))
    rng = random.Random(7)
    links = [(f"r{rng.randrange(300)}", f"r{int(rng.random() ** 2 * 300)}") for _ in range(3000)]
    got = {r.node: r.score for r in influence(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert all(abs(got[k] - score) <= 0.005 * score for k, (_, score) in solved(links).items())
    assert len(tables) <= 12  # links and nodes, and one for each round


def test_no_links(spark):
    assert influence(spark.createDataFrame([("a", "a")], "a string, b string"), "a", "b").count() == 0
