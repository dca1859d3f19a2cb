"""Near duplicates against all pairs of full sets, with a large group and copies."""

import random
import re

import pyarrow as pa

from linemill.llm import near_duplicates


def plain(rows, size, percent):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b, key=lambda k: rows[k][0])] = min(a, b, key=lambda k: rows[k][0])
    return {rows[i][0]: (len(sets[i]), rows[root(i)][0]) for i in range(len(rows))}


def test_components_equal_all_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = "this line is in most of the documents here and it is long enough to matter"
    base = [rng.choice(vocabulary) for _ in range(120)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, "é É"), (6, "É é")]
    for i in range(7, 450):
        words = list(base) if i % 3 == 0 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 80))]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        text = " ".join(words) + "\n" + common * (i % 2)
        rows.append((i, text.upper() if i % 7 == 0 else text))
        if i % 5 == 0:
            words[-1] += "x"
            rows.append((1000 + i, " ".join(words) + "\n" + common * (i % 2)))
            rows.append((3000 - i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == plain(rows, 3, 85)


def test_links_within_a_large_template(spark):
    rng = random.Random(5)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = new(164), []
    for i in range(1500):
        words = template + new(36)  # two of these texts are 70% alike
        rows += [(i, " ".join(words)), (10_000 + i, " ".join(words[:-15] + new(15)))]  # 86% alike
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == {i: i % 10_000 for i, _ in rows}


def test_branched_nodes_keep_links(spark, monkeypatch):
    """One template whose nodes are branched by Spark and in tasks many times still gives nine in ten of its links."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 40)
    monkeypatch.setattr(near_duplicates, "TASK_SETS", 500)
    rng = random.Random(6)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = new(150), []
    for i in range(600):
        words = template + new(50)  # two of these texts are 60% alike
        rows += [(i, " ".join(words)), (10_000 + i, " ".join(words[:-14] + new(14)))]  # 87% alike
    rows += [(20_000 + i, " ".join(template + [f"c{i}"])) for i in range(700)]  # all linked with each other
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {got[i] for i, _ in rows if i >= 20_000} == {20_000}
    assert all(got[i] in (i, i % 10_000) for i, _ in rows if i < 20_000)
    assert sum(got[10_000 + i] == i for i in range(600)) >= 540


def test_crowd_just_below_the_threshold(spark, monkeypatch):
    """Sets that are nearly alike enough are not listed pair by pair, and the links among them are found."""
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 20_000)
    rng = random.Random(7)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = new(180), []
    for i in range(300):
        words = template + new(20)  # two of these texts are 82% alike
        rows += [(i, " ".join(words)), (1000 + i, " ".join(words[:-6] + new(6)))][: 1 + (i % 10 == 0)]  # 94% alike
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = near_duplicates._described(docs, 3).selectExpr("doc_id id", "7L path", "doc_id of", "n_shingles size", "signature")
    found = near_duplicates._candidates(sets, 0.85)
    assert len(rows) <= found.count() < 10 * len(rows)
    links = {(min(r), max(r)) for r in near_duplicates._confirmed(found, docs, 3, 85).collect()}
    assert links == {(i, 1000 + i) for i in range(0, 300, 10)}


def test_few_texts_are_cut_at_once():
    """However much text a batch has, its shingles are made for a few megabytes at a time."""
    texts = [" ".join(f"w{i}x{k}" for k in range(20_000)) for i in range(40)]
    batch = pa.record_batch({"id": pa.array(range(40)), "text": pa.array(texts)})
    parts = list(near_duplicates.shingle_lists(iter([batch]), 3))
    assert [i for part in parts for i in part["id"].to_pylist()] == list(range(40))
    assert all(sum(len(texts[i]) for i in part["id"].to_pylist()) <= 2_000_000 for part in parts)
    assert {len(x) for part in parts for x in part["shingles"]} == {19_998}


def test_kept_rows(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(2, text, 1), (1, text + " more", 2), (3, None, 3), (4, None, 4), (None, text, 5), (2, text, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    out = near_duplicates.keep_distinct_documents(docs)
    assert out.columns == docs.columns
    assert sorted(r.kept for r in out.collect()) == [2, 3, 4, 5]
    assert near_duplicates.keep_distinct_documents(docs.limit(0)).count() == 0
