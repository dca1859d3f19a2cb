"""Embedding links against all pairs, with copies, chains and unusable vectors."""

import numpy as np

from linemill.llm import embeddings


def plain(rows, threshold=0.93):
    def usable(label, v):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    n = len(rows)
    units = [np.array(v) / np.linalg.norm(v) if usable(label, v) else None for _, label, v in rows]
    links = [[] for _ in range(n)]
    for i in range(n):
        for j in range(i):
            if rows[i][1] == rows[j][1] and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j]):
                if units[i] @ units[j] >= threshold:
                    links[i].append(j)
                    links[j].append(i)
    out = {}
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in links[todo.pop()] if j not in seen]
            seen.update(new)
            todo += new
        out[rows[i][0]] = (len(links[i]), min(rows[j][0] for j in seen))
    return out


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 8))
    vectors = [(base[i % 40 if i % 3 else 0] + rng.standard_normal(8) * 0.15).round(3).tolist() for i in range(400)]
    vectors += vectors[:30] + [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    labels = [None if i % 50 == 49 else i % 2 for i in range(len(vectors))]
    rows = [(3 * i - 100, label, v) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(df).collect()}
    assert got == plain(rows)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert embeddings.link_embeddings(df).count() == 0
