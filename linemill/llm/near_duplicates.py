"""Near duplicates by a chosen-path join over sets of word shingles.

A document is the set of its shingles. Several independent trees branch all sets by minwise tokens: sets with the same
token at a node's coordinate go to the same child, so sets that are alike stay together with a probability near their
similarity at each step.

1. The first step of each tree makes nodes of all sets with one token. Each set is compared with the most central one
   of its node, such as the original of many copies, which already joins large groups. Links are confirmed on the
   full sets.
2. Then only sets of different components need comparing, and a node with one component is done. Where all but a few
   sets of a node are of one component, these few are compared with the others. Small nodes are compared
   exhaustively, and the rest are branched again, inside one task, or by Spark as long as they are too large for that.

Nodes are compared by signatures, which rule out nearly all pairs below the threshold. What remains is confirmed on the
full sets. Where many sets are about as alike as the threshold asks, most pairs remain; such a crowd is not listed pair by
pair, but its full sets are brought together and compared there. Equal sets are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.components import connected_components
from linemill.llm.repeats import mixed, run_hashes, words
from linemill.llm.storage import read_table, small, stored
from linemill.llm.textbytes import slices

#: Trees, and coordinates of a signature (an even number below 256), of one byte each.
TREES, COORDINATES = 12, 250
#: Nodes with at most so many sets are compared exhaustively.
SMALL_NODE = 1500
#: Nodes with more sets are branched by Spark, and a task gets nodes with about so many in all.
TASK_SETS = 20_000
#: Pairs are ruled out if their signatures agree in fewer coordinates than a pair at the threshold does, by so many
#: standard deviations: 0.1% of such pairs.
DEVIATIONS = 3
#: So many ids alone, about 30 MB, are sent to the texts; beyond that, texts are shuffled.
BROADCAST_IDS = 1_000_000
#: Crowds are compared in cells of two parts with about so many shingles each, 8 bytes a shingle.
CELL_SHINGLES = 1_000_000
#: Texts of about so many bytes are cut into shingles together; that takes many times their size in memory.
SHINGLED_BYTES = 2_000_000
#: Nodes of up to so many sets are compared many at a time.
_TINY = 30
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COORDINATES = np.random.default_rng(2).integers(1, 1 << 63, (2, TREES + COORDINATES // 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's start, with the end of the last.

    Words are lower-cased in ASCII. A text of fewer than ``size`` words has one shingle, all of them."""
    own = words(texts, lower=True)
    counts = np.diff(own.starts)
    room = np.repeat(own.starts[1:], counts) - np.arange(len(own.hashes))
    keep = room >= size
    hashes = run_hashes(own.hashes, size, _FACTOR)
    doc = np.repeat(np.arange(len(counts)), counts)
    for n in range(1, size):
        short = own.starts[:-1][counts == n]
        if len(short):
            hashes[short] = mixed(run_hashes(own.hashes, n, _FACTOR)[short] + np.uint64(n))
            keep[short] = True
    hashes, doc = hashes[keep], doc[keep]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def _described(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, its first node in each tree, and its signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SHINGLED_BYTES):
                hashes, starts = shingle_sets(part.column("text"), size)
                full = np.flatnonzero(np.diff(starts))
                first = starts[full]
                sums = np.zeros((2, part.num_rows), np.uint64)
                roots, signs = np.zeros((part.num_rows, TREES), np.uint64), np.zeros((part.num_rows, COORDINATES), np.uint8)
                if len(full):
                    sums[:, full] = [np.add.reduceat(x, first) for x in (hashes, mixed(hashes))]
                    for k, (a, b) in enumerate(_COORDINATES.T):
                        tokens = (hashes ^ b) * a
                        if k < TREES:
                            roots[full, k] = mixed(np.minimum.reduceat(tokens, first) + np.uint64(k))
                            continue
                        halves = (tokens ^ (tokens >> np.uint64(32))).view(np.uint32).reshape(-1, 2)
                        least = np.minimum.reduceat(halves, first, axis=0)
                        signs[full, 2 * (k - TREES) : 2 * (k - TREES) + 2] = (least * np.uint32(2654435761)) >> np.uint32(24)
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * TREES)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(np.diff(starts)),
                    "sum1": pa.array(sums[0].view(np.int64)),
                    "sum2": pa.array(sums[1].view(np.int64)),
                    "roots": pa.ListArray.from_arrays(ends, pa.array(roots.view(np.int64).ravel())),
                    "signature": pa.array([row.tobytes() for row in signs], pa.binary()),
                })

    schema = "doc_id long, n_shingles long, sum1 long, sum2 long, roots array<long>, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _branch(members: DataFrame, threshold: float) -> DataFrame:
    """Send each set (id, path, of, size, signature) to the children of its node that its tokens select."""
    place = lambda k: F.pmod(F.xxhash64("path", F.lit(k)), F.lit(COORDINATES)).cast("int")
    child = lambda k: F.xxhash64("path", F.lit(k), F.substring("signature", place(k) + 1, F.lit(1)))
    second = F.pmod(F.xxhash64("path", F.lit("second")), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    paths = F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))
    return members.withColumn("path", F.explode(paths))


def _agreeing(x: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices that agree in at least ``least`` coordinates."""
    found = []
    y = np.ascontiguousarray(y.T)
    for at in range(0, len(x), step := max(1, 2_000_000 // max(1, y.shape[1]))):
        same = np.zeros((len(x[at : at + step]), y.shape[1]), np.uint8)
        for k in range(COORDINATES):
            same += x[at : at + step, k, None] == y[k]
        a, b = np.nonzero(same >= least)
        found.append((a + at, b))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _pairs_with_centres(path: np.ndarray, signs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each set with the most central one of its node, if they may be linked; ``path`` is sorted."""
    _, starts, sizes = np.unique(path, return_index=True, return_counts=True)
    centres = starts.copy()
    for i in np.flatnonzero(sizes > _TINY):
        own = signs[starts[i] : starts[i] + sizes[i]]
        some = own[np.random.default_rng(int(sizes[i])).integers(0, len(own), 64)]
        centres[i] += np.argmax(sum((own == x).sum(1) for x in some))
    a, b = np.arange(len(path)), np.repeat(centres, sizes)
    near = [own[(signs[own] == signs[b[own]]).sum(1) >= least] for own in np.array_split(a, len(a) // 50_000 + 1)]
    a = np.concatenate(near)
    return a, b[a]


def _pairs_below(
    path: np.ndarray, of: np.ndarray, signs: np.ndarray, threshold: float, least: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different components that may be linked, found by branching the nodes given by ``path``, which is sorted.
    Those of a larger node stand by themselves."""
    _, starts, sizes = np.unique(path, return_index=True, return_counts=True)
    tiny = np.repeat(sizes <= _TINY, sizes)
    found = []
    for apart in range(1, _TINY):
        a = np.flatnonzero(tiny[:-apart] & (path[apart:] == path[:-apart]) & (of[apart:] != of[:-apart]))
        for own in np.array_split(a, len(a) // 50_000 + 1):
            own = own[(signs[own] == signs[own + apart]).sum(1) >= least]
            found.append((own, own + apart))
    todo = [(np.arange(s, s + n), int(p) & ((1 << 62) - 1), 0) for p, s, n in zip(path[starts], starts, sizes, strict=True) if n > _TINY]
    while todo:
        own, seed, depth = todo.pop()
        parts, n = np.unique(of[own], return_counts=True)
        few = own[of[own] != parts[n.argmax()]]
        if not len(few):
            continue
        if len(few) <= SMALL_NODE or depth == COORDINATES:
            # after so many equal tokens, sets are so alike that links with one of them join all
            some, others = (few, own) if len(few) <= SMALL_NODE else (own[:1], own)
            a, b = _agreeing(signs[some], signs[others], least)
            a, b = some[a], others[b]
            new = of[a] != of[b]
            found.append((a[new], b[new]))
            continue
        draw = np.random.default_rng([seed, depth])
        for k in draw.integers(0, COORDINATES, 1 + (draw.random() < 1 / threshold - 1)):
            order = np.argsort(signs[own, k], kind="stable")
            cuts = np.flatnonzero(np.diff(signs[own[order], k])) + 1
            todo += [(x, seed + int(signs[x[0], k]) + 256 * int(k), depth + 1) for x in np.split(own[order], cuts) if len(x) > 1]
    return found


def _cells(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of the pairs ``a``, ``b`` in cells that together hold all these pairs, and which sets are from ``a``."""

    def parts(x: np.ndarray) -> list[np.ndarray]:
        x = np.unique(x)
        return np.split(x, np.flatnonzero(np.diff(np.cumsum(sizes[x]) // CELL_SHINGLES)) + 1)

    for some in parts(a):
        for others in parts(b):
            both = np.union1d(some, others)
            yield both, np.isin(both, some)


def _joining_links(ids: np.ndarray, asks: np.ndarray, hashes: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of the sets that ask with any others, as many as it takes to join all that such links join."""
    _, tokens, times = np.unique(hashes, return_inverse=True, return_counts=True)
    sizes, shared = np.diff(starts), times[tokens] > 1
    starts, tokens = np.append(0, np.cumsum(shared))[starts], tokens[shared]
    joined, seen, links = np.arange(len(ids)), np.zeros(len(times), bool), []
    for i in np.flatnonzero(asks):
        own = tokens[starts[i] : starts[i + 1]]
        seen[own] = True
        both = np.diff(np.append(0, np.cumsum(seen[tokens], dtype=np.int32))[starts])
        seen[own] = False
        near = np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (joined != joined[i]))
        if len(near):
            parts, first = np.unique(joined[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
            joined[np.isin(joined, parts)] = joined[i]
    return links


def _links_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all linked sets of each cell of ``crowds`` (path, cell, id, asks)."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id").combine_chunks()
        shingles = cell["shingles"].chunk(0)
        starts = np.append(0, np.cumsum(pa.compute.list_value_length(shingles).to_numpy()))
        asks = cell["asks"].to_numpy()
        links = _joining_links(cell["id"].to_numpy(), asks, shingles.flatten().to_numpy(), starts, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return crowds.join(sets, "id").groupBy("path", "cell").applyInArrow(compare, "a long, b long")


def _confirmed(found: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) among ``_candidates``: their full sets have at least ``percent`` of their union in common."""
    found = stored(found, "candidates")
    pairs = stored(found.where("cell is null").select("a", "b").distinct(), "pairs")
    crowds = found.where("cell is not null").select("path", "cell", F.col("a").alias("id"), "asks")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowds.select("id")).distinct()
    sets = stored(_full_sets(docs, ids, shingle_words), "full")
    more = _links_in_crowds(crowds, sets, percent)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    linked = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
    return stored(pairs.where(linked).select("a", "b").unionByName(more), "links")


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of sets (id, path, size, signature) that share a node and may be linked: those with the centre of their
    node or, if the column ``of`` tells their components, all of different ones.

    Where such pairs outnumber their sets, there is a row for each set ``a`` of a cell (path, cell) instead; those that
    ask are to be compared with all of their cell."""
    least = int(COORDINATES * threshold - DEVIATIONS * (COORDINATES * threshold * (1 - threshold)) ** 0.5)
    tasks = max(1, members.count() // TASK_SETS)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("path", "ascending"), ("id", "ascending")])
        ids, sizes = group["id"].to_numpy(), group["size"].to_numpy()
        signs = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(ids), COORDINATES)
        path = group["path"].to_numpy()
        if "of" in group.column_names:
            found = _pairs_below(path, group["of"].to_numpy(), signs, threshold, least)
        else:
            found = [_pairs_with_centres(path, signs, least)]
        pairs, cells = [np.zeros((0, 2), np.int64)], []
        for a, b in found:
            near = np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b]) - 1e-9
            near &= ids[a] != ids[b]
            a, b = a[near], b[near]
            if len(a) > len(np.union1d(a, b)):
                cells += _cells(a, b, sizes)
            else:
                pairs.append(np.sort(np.stack([ids[a], ids[b]], 1), 1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        listed = pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
        crowds = [
            pa.table({"a": ids[own], "path": path[own], "cell": np.full(len(own), k), "asks": asks}) for k, (own, asks) in enumerate(cells)
        ]
        return pa.concat_tables([schema.empty_table(), listed, *crowds], promote_options="default")

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("path", pa.int64()), ("cell", pa.int64()), ("asks", pa.bool_())])
    rows = members.groupBy(F.pmod("path", F.lit(tasks)).alias("task"))
    return rows.applyInArrow(compare, "a long, b long, path long, cell long, asks boolean")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets share at least ``percent`` of their union; a component's id is
    its smallest doc_id, and that document is kept. Null texts and texts without words are linked with
    nothing. Rows with a null doc_id are kept and linked with nothing. Of rows that repeat a doc_id,
    all are kept or none. An empty table gives an empty result.
    """
    threshold = percent / 100
    described = stored(_described(docs, shingle_words), "shingles")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    groups = usable.groupBy("sum1", "sum2", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n"), F.min_by(F.struct("roots", "signature"), "doc_id").alias("x")
    )
    groups = stored(groups.select("sum1", "sum2", "id", "n", F.col("n_shingles").alias("size"), "x.*"), "sets")

    roots = groups.select("id", F.explode("roots").alias("path"))
    nodes = roots.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(roots.join(nodes, "path").join(groups.select("id", "size", "signature"), "id"), "members")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / TASK_SETS))  # each part of a very large node has a centre of its own
    near = members.withColumn("path", F.when(F.col("n") > TASK_SETS, F.xxhash64("path", part)).otherwise(F.col("path")))
    links = _confirmed(_candidates(near.drop("n"), threshold), docs, shingle_words, percent)
    components = connected_components(links)

    open_ = members.drop("n").join(components, F.col("id") == F.col("node"), "left")
    open_, found = open_.select("id", "path", F.coalesce("component", "id").alias("of"), "size", "signature"), None
    while True:
        parts = open_.groupBy("path", "of").count().groupBy("path").agg(
            F.max_by("of", "count").alias("main"), F.sum("count").alias("n"), (F.sum("count") - F.max("count")).alias("others")
        )
        open_ = stored(open_.join(parts.where("others > 0"), "path"), "open")
        # where few sets are apart from the main component, the others are dealt, and each part gets these few
        dealt = (F.col("n") > TASK_SETS) & (F.col("others") <= SMALL_NODE)
        n_parts = F.when(dealt, F.ceil(F.col("n") / TASK_SETS)).otherwise(1).cast("int")
        own = F.pmod(F.xxhash64("id"), n_parts).cast("int")
        to = F.when(F.col("of") != F.col("main"), F.sequence(F.lit(0), n_parts - 1)).otherwise(F.array(own))
        ready = open_.where((F.col("n") <= TASK_SETS) | dealt).withColumn("part", F.explode(to))
        ready = ready.select("id", F.when(dealt, F.xxhash64("path", "part")).otherwise(F.col("path")).alias("path"), "of", "size", "signature")
        pairs = _candidates(ready, threshold)
        found = pairs if found is None else found.unionByName(pairs)
        large = open_.where((F.col("n") > TASK_SETS) & ~dealt).select("id", "path", "of", "size", "signature")
        if large.isEmpty():
            break
        open_ = stored(_branch(large, threshold), "children")

    more = _confirmed(found, docs, shingle_words, percent)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    first = small(groups.where("n > 1").select("sum1", "sum2", F.col("size").alias("n_shingles"), F.col("id").alias("first")))
    placed = described.drop("roots", "signature").join(first, ["sum1", "sum2", "n_shingles"], "left")
    placed = placed.withColumn("first", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
    placed = placed.join(small(components), F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first", "doc_id")
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def shingle_lists(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(id, shingles) of texts (id, text), a few megabytes of text at a time."""
    for batch in batches:
        for part in slices(batch, most=SHINGLED_BYTES):
            hashes, starts = shingle_sets(part.column("text"), size)
            sets = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.record_batch({"id": part.column("id"), "shingles": sets})


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the documents with these ids."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(small(stored(ids, "ids"), BROADCAST_IDS), "id", "left_semi")
    return texts.mapInArrow(lambda batches: shingle_lists(batches, size), "id long, shingles array<long>").dropDuplicates(["id"])


def keep_distinct_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller doc_id."""
    verdict = near_duplicates(docs.select("doc_id", "text"), shingle_words, percent)
    lost = verdict.where("not kept").select(F.col("doc_id").alias("_lost")).distinct()
    return docs.join(small(lost), F.col("doc_id") == F.col("_lost"), "left_anti")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
