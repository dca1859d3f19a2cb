"""Vector codes and codebooks against plain k-means over all parts."""

import numpy as np

from linemill.llm import vector_codes

SCHEMA = "vec_id long, label string, embedding array<float>"


def plain(rows, parts, entries, rounds, scale):
    length = len(next(v for _, _, v in rows if v and all(x is not None and np.isfinite(x) for x in v)))
    rows = [r for r in rows if r[2] and len(r[2]) == length and all(x is not None and np.isfinite(x) for x in r[2])]
    x = np.floor(np.array([v for _, _, v in rows], np.float32).astype(float) * scale).astype(int)
    books, codes, errors = [], [], 0
    for own in np.split(x, parts, axis=1):
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            away = ((own[:, None] - book) ** 2).sum(2)
            nearest = away.argmin(1)
            if turn < rounds:
                for k in set(nearest):
                    book[k] = own[nearest == k].sum(0) // (nearest == k).sum()
        books.append(book)
        codes.append(nearest)
        errors = errors + away.min(1)
    codes = ["".join(f"{c:02x}" for c in own) for own in zip(*codes, strict=True)]
    return sorted((i, label, code, int(e)) for (i, label, _), code, e in zip(rows, codes, errors, strict=True)), books


def check(spark, rows, **how):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), **how)
    expected, plain_books = plain(sorted(rows, key=lambda r: r[0]), **how)
    assert sorted(map(tuple, codes.collect()), key=lambda r: (r[0], r[2])) == sorted(expected, key=lambda r: (r[0], r[2]))
    assert all((a == b).all() for a, b in zip(books.parts, plain_books, strict=True))


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 500)
    monkeypatch.setattr(vector_codes, "LEAF", 8)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((9, 12))
    vectors = (centres[rng.integers(0, 9, 1500)] + rng.standard_normal((1500, 12)) * 0.05).round(2).tolist()
    vectors += [[0.5] * 12] * 300  # many equal vectors
    vectors += [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 8]
    rows = [(i, "ab"[i % 2] if i % 5 else None, v) for i, v in enumerate(vectors)]
    check(spark, rows, parts=4, entries=16, rounds=5, scale=100)


def test_ties_and_few_vectors(spark):
    rows = [(i, None, [float(i % 3), 1.0, float(i % 2), -1.0]) for i in range(40)]
    check(spark, rows, parts=2, entries=6, rounds=3, scale=1)  # equal entries: the first one counts
    check(spark, rows[:3], parts=4, entries=16, rounds=2, scale=7)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(1, "a", None)], SCHEMA))
    assert codes.count() == 0 and books.parts == []


def test_tree_holds_every_point_once():
    points = np.random.default_rng(8).integers(-50, 50, (3000, 3))
    tree = vector_codes.Tree.of(points)
    assert sorted(tree.order.tolist()) == list(range(3000)) and (points[tree.order] == tree.points).all()
    for (start, end, left, right), total, radius in zip(tree.balls, tree.sums, tree.radii, strict=True):
        own = tree.points[start:end]
        assert (own.sum(0) == total).all() and np.linalg.norm(own - own.mean(0), axis=1).max() <= radius + 1e-6
        if left >= 0:
            assert (tree.balls[left][0], tree.balls[left][1], tree.balls[right][1]) == (start, tree.balls[right][0], end)
    assert len(tree.balls) > 50
