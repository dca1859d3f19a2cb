"""Whitespace pairs: patent counts, patent families and yearly temperatures."""

import random
from collections import defaultdict, deque

import pytest

from linemill.operators.graph import reachability
from linemill.plans import patents, temperatures
from tests.conftest import make_lines

PATENT_LINES = ["2 2.5 2 2.5", "10   10.1", "", "2 2.50", "  \t "]


def test_sub_patent_count(spark):
    out = dict(patents.sub_patent_count(make_lines(spark, PATENT_LINES, partitions=2)).collect())
    assert out == {"10": 1, "2": 3}


def test_pair_numbers_and_distinct_counts(spark):
    lines = make_lines(spark, PATENT_LINES)
    pairs = sorted(tuple(r) for r in patents.parse_patent_pairs(lines).collect())
    assert pairs == [(1, 1, "2", "2.5"), (1, 2, "2", "2.5"), (2, 1, "10", "10.1"), (4, 1, "2", "2.50")]
    assert dict(patents.distinct_sub_patent_count(lines).collect()) == {"10": 1, "2": 2}
    assert [tuple(r) for r in patents.repeated_patent_pairs(lines).collect()] == [("2", "2.5", 2)]


def test_odd_token_count_fails(spark):
    with pytest.raises(Exception, match="odd number of tokens"):
        patents.sub_patent_count(make_lines(spark, ["1 1.1", "2 2.1 3"])).collect()


def _brute_force(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for src in adj:
        dist, queue = {}, deque((c, 1) for c in adj[src])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            queue.extend((c, d + 1) for c in adj.get(node, ()))
        out[src] = (len(adj[src]), len(dist), max(dist.values()))
    return out


def test_reachability_matches_breadth_first_search(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    edges += [("a", "a.1"), ("a.1", "a.1.1"), ("a.1.1", "a"), ("a", "a.1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    reach = reachability(df, "src", "dst")
    got = {}
    for r in reach.groupBy("src").agg({"distance": "max", "*": "count"}).collect():
        got[r["src"]] = (r["count(1)"], r["max(distance)"])
    want = _brute_force(edges)
    assert {k: (v[1], v[2]) for k, v in want.items()} == got


def test_descendants_and_depth(spark):
    lines = make_lines(spark, ["p p.1 p p.2", "p.1 p.1.1", "p.1.1 p.1.1.1 q q.1", "q.1 q"])
    desc = {r.patent: (r.children, r.descendants) for r in patents.patent_descendant_counts(lines).collect()}
    depth = dict(patents.patent_chain_depth(lines).collect())
    assert desc == {"p": (2, 4), "p.1": (1, 2), "p.1.1": (1, 1), "q": (1, 2), "q.1": (1, 2)}
    assert depth == {"p": 3, "p.1": 2, "p.1.1": 1, "q": 2, "q.1": 2}


YEAR_LINES = ["1950 -4", "1950 -9", "1951 9 1951 12", "", "01950\t+07", "  1952   -0  "]


def test_max_temperature_floor(spark):
    lines = make_lines(spark, YEAR_LINES, partitions=2)
    assert dict(temperatures.max_temperature(lines).collect()) == {"1950": 0, "1951": 12, "01950": 7, "1952": 0}
    assert dict(temperatures.max_temperature_unfloored(lines).collect())["1950"] == -4


def test_yearly_summary(spark):
    row = temperatures.yearly_temperature_summary(make_lines(spark, YEAR_LINES)).where("year = '1951'").first()
    assert (row.readings, row.min_temperature, row.max_temperature, row.mean_temperature) == (2, 9, 12, 10.5)


@pytest.mark.parametrize("bad", ["1950 7.0", "1950 x", "1950 99999999999", "1950"])
def test_bad_temperature_fails(spark, bad):
    with pytest.raises(Exception):
        temperatures.max_temperature(make_lines(spark, ["1951 3", bad])).collect()


def test_family_roots_skip_cycles(spark):
    lines = make_lines(spark, ["p p.1 p p.2", "p.1 p.1.1", "p.1.1 p.1.1.1 q q.1", "q.1 q"])
    assert [tuple(r) for r in patents.patent_family_roots(lines).collect()] == [("p", 5, 3)]


def test_minutes_by_pair(spark):
    from linemill.plans import calls

    lines = make_lines(spark, [
        "0100|0900|2020-01-01 10:00:00|2020-01-01 10:30:00|1",
        "0100|0901|2020-01-01 11:00:00|2020-01-01 11:01:30|1",
        "0100|0900|2020-01-01 12:00:00|2020-01-01 12:10:00|1",
        "0100|0900|x|y|0",
    ])
    out = sorted(tuple(r) for r in calls.call_minutes_by_pair(lines).collect())
    assert out == [("0100", "0900", 2, 40), ("0100", "0901", 1, 1)]


def test_approximate_family_sizes(spark):
    rng = random.Random(9)
    wide = [f"hub w{i}" for i in range(20_000)] + ["top hub top w3"]  # a hub with many leaves, reached through one patent
    shared = [f"a{rng.randrange(300)} a{rng.randrange(300)}" for _ in range(400)]
    lines = make_lines(spark, wide + shared + ["p p.1 p p.2", "p.1 p.1.1", "p.1.1 p.1.1.1 q q.1", "q.1 q"] * 2, partitions=3)
    exact = {r.patent: r.descendants for r in patents.patent_descendant_counts(lines).collect()}
    got = dict(patents.approx_patent_family_sizes(lines).collect())
    assert set(got) == set(exact) and exact["top"] == 20_001
    assert all(abs(got[k] - n) <= max(0.01, 0.05 * n) for k, n in exact.items())
