"""Vectors compressed to one code for each part, with codebooks fitted by exact integer k-means.

Vectors are cut into parts; each position has a codebook, and a part is replaced by the number of its
nearest entry. Each round needs the nearest entry of every part, which metric trees find for whole groups:

- The parts of a few thousand vectors become a tree of balls, built middle-out. First come about as many anchors
  as the square root of their number, each the farthest part from those before, which takes over the parts nearer
  to it. Anchors are then merged in pairs upwards, and large ones divided in the same way downwards.
- A ball keeps the sum and the number of its parts. On the way down, entries that can't be nearest to any part of
  a ball leave its list of candidates, and its children inherit what is left. A ball with one candidate
  belongs to it as a whole: its sum is added, and its parts are not looked at.

Trees are built once and stored. A round is one pass over them that returns only sums and counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.storage import read_table, small, stored

#: Vectors whose parts share a tree, and parts of a ball that is not divided further.
TREE_VECTORS, LEAF = 4096, 200
#: Scaled components must be smaller, so that sums of squares are exact.
LARGEST = 1 << 28
_SLACK = 1e-9


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about as many anchors as the square root of their number."""
    away, owner, places = np.linalg.norm(points - points[0], axis=1), np.zeros(len(points), np.int64), [0]
    while len(places) < round(len(points) ** 0.5) and away.max() > 0:
        new = int(away.argmax())
        half = np.linalg.norm(points[places] - points[new], axis=1) / 2
        maybe = np.flatnonzero(away > half[owner])  # points within half of the way stay where they are
        now = np.linalg.norm(points[maybe] - points[new], axis=1)
        moves = now < away[maybe]
        away[maybe[moves]], owner[maybe[moves]] = now[moves], len(places)
        places.append(new)
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])


def _joined(points: np.ndarray, groups: list[np.ndarray]) -> list | int:
    """Groups in nested pairs, joining first what makes the smallest ball."""
    centres = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres, strict=True)])
    sizes = np.array([len(g) for g in groups], float)
    trees: list = list(range(len(groups)))
    width = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    a = 0
    for _ in range(len(groups) - 1):
        a, b = np.unravel_index(np.argmin(width), width.shape)
        trees[a] = [trees[a], trees[b]]
        apart, part = np.linalg.norm(centres[a] - centres[b]), sizes[b] / (sizes[a] + sizes[b])
        radii[a] = max(radii[a] + apart * part, radii[b] + apart * (1 - part))
        centres[a] += (centres[b] - centres[a]) * part
        sizes[a], sizes[b] = sizes[a] + sizes[b], 0
        new = np.linalg.norm(centres - centres[a], axis=1) + radii + radii[a]
        new[sizes == 0] = new[a] = np.inf
        width[a] = width[:, a] = new
        width[b] = width[:, b] = np.inf
    return trees[a]


@dataclass(frozen=True)
class Tree:
    """Points, in an order in which each ball's are neighbours; ``order`` holds their first places.

    ``balls`` has start, end and two children, or -1, of each ball; the last one holds all points."""

    points: np.ndarray
    order: np.ndarray
    balls: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> Tree:
        """Build the tree of whole-number points."""
        order, balls, placed = [], [], 0

        def build(own: np.ndarray) -> int:
            nonlocal placed
            groups = [own[g] for g in _anchors(points[own])] if len(own) > LEAF else [own]
            if len(groups) > 1:
                return place(_joined(points, groups), groups)
            order.append(own)  # few points, or all equal
            balls.append((placed, placed + len(own), -1, -1))
            placed += len(own)
            return len(balls) - 1

        def place(pair: list | int, groups: list[np.ndarray]) -> int:
            if not isinstance(pair, list):
                return build(groups[pair])
            left, right = (place(x, groups) for x in pair)
            balls.append((balls[left][0], balls[right][1], left, right))
            return len(balls) - 1

        build(np.arange(len(points)))
        order = np.concatenate(order)
        points = points[order]
        sums = np.array([points[a:b].sum(0) for a, b, _, _ in balls])
        centres = [s / (b - a) for s, (a, b, _, _) in zip(sums, balls, strict=True)]
        radii = np.array([np.linalg.norm(points[a:b] - c, axis=1).max() for c, (a, b, _, _) in zip(centres, balls, strict=True)])
        return Tree(points, order, np.array(balls), sums, radii)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first of the nearest ``entries`` for each point, and the sums and counts of points by entry."""
        found = np.zeros(len(self.points), np.int64)
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        start, end, left, right = self.balls.T
        centres = self.sums / (end - start)[:, None]
        apart = np.linalg.norm(entries[:, None] - entries, axis=2)
        open_, candidates = np.array([len(self.balls) - 1]), np.ones((1, len(entries)), bool)
        while len(open_):
            away = np.where(candidates, ((centres[open_, None] - entries) ** 2).sum(2), np.inf)
            best = away.argmin(1)
            # farther than the best by more than this at the centre is farther everywhere in the ball
            reach = 2 * self.radii[open_, None] * apart[best]
            least = away.min(1)[:, None]
            candidates = away <= least + reach + _SLACK * (1 + least + reach)
            owned = candidates.sum(1) == 1
            np.add.at(sums, best[owned], self.sums[open_[owned]])
            np.add.at(counts, best[owned], (end - start)[open_[owned]])
            for ball, entry in zip(open_[owned], best[owned], strict=True):
                found[start[ball] : end[ball]] = entry
            leaf = ~owned & (left[open_] < 0)
            for ball, own in zip(open_[leaf], candidates[leaf], strict=True):
                rows, among = self.points[start[ball] : end[ball]], np.flatnonzero(own)
                entry = among[((rows[:, None] - entries[among]) ** 2).sum(2).argmin(1)]
                found[start[ball] : end[ball]] = entry
                np.add.at(sums, entry, rows)
                np.add.at(counts, entry, 1)
            inner = ~owned & ~leaf
            open_, candidates = np.concatenate([left[open_[inner]], right[open_[inner]]]), np.tile(candidates[inner], (2, 1))
        return found, sums, counts


def _packed(trees: list[Tree]) -> bytes:
    """Trees as bytes, each array in the smallest type that holds its numbers."""
    arrays = {}
    for i, tree in enumerate(trees):
        for name, x in vars(tree).items():
            whole = x.dtype.kind == "i"
            arrays[f"{name}{i}"] = x.astype(np.min_scalar_type(-int(np.abs(x).max()) - 1)) if whole else x
    out = BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> Iterator[Tree]:
    arrays = np.load(BytesIO(data))
    names = Tree.__dataclass_fields__
    for i in range(len(arrays.files) // len(names)):
        own = {n: arrays[f"{n}{i}"] for n in names}
        yield Tree(**{n: x.astype(np.int64) if x.dtype.kind == "i" else x for n, x in own.items()})


def _whole(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Scaled components, rounded down."""
    values = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"a scaled component of a vector is {LARGEST} or more")
    return values.astype(np.int64).reshape(len(embeddings), -1)


@dataclass(frozen=True)
class Codebooks:
    """For each position, its entries as whole numbers."""

    parts: list[np.ndarray]

    def sha256(self) -> str:
        """A checksum of all components, by position, entry and place in the entry."""
        return sha256(",".join(str(x) for part in self.parts for x in part.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, label, embedding), and the codebooks they refer to.

    Returns vec_id, label, code (two hex digits for each part) and error, the squared distance between a vector's
    scaled whole-number components and its entries. The codebooks start as the parts of the vectors with the
    smallest vec_ids. In each round every entry becomes the mean, rounded down, of the parts nearest to it; one
    that is nearest to none stays. Ties go to the first entry.

    Vectors that are null or empty, hold null or non-finite components or are not as long as the vector with the
    smallest vec_id are left out. Rows that repeat a vec_id each get a code. With fewer vectors than ``entries``,
    codebooks are smaller; an empty table gives an empty result and no codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").where(finite & (F.size("embedding") > 0))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    first = [r["embedding"] for r in first if len(r["embedding"]) == len(first[0]["embedding"])]
    result = usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    if not first:
        return result.limit(0), Codebooks([])
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.split(_whole(pa.array(first), scale), parts, axis=1)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_VECTORS):
                own = batch.slice(at, TREE_VECTORS)
                trees = [Tree.of(x) for x in np.split(_whole(own.column("embedding"), scale), parts, axis=1)]
                ends = pa.array([0, own.num_rows], pa.int32())
                ids = {f"{n}s": pa.ListArray.from_arrays(ends, own.column(n)) for n in ("vec_id", "label")}
                yield pa.record_batch(ids | {"trees": pa.array([_packed(trees)], pa.binary())})

    same = usable.where(F.size("embedding") == len(first[0]))
    kind = usable.schema["label"].dataType.simpleString()
    planted = stored(same.mapInArrow(plant, f"vec_ids array<long>, labels array<{kind}>, trees binary"), "trees")
    for _ in range(rounds):
        books = _moved(planted, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, labels, trees in zip(*(batch.column(n) for n in ("vec_ids", "labels", "trees")), strict=True):
                codes, errors = np.zeros((len(vec_ids), parts), np.uint8), np.zeros(len(vec_ids), np.int64)
                for i, tree in enumerate(_unpacked(trees.as_py())):
                    found = tree.nearest(books[i])[0]
                    codes[tree.order, i] = found
                    errors[tree.order] += ((tree.points - books[i][found]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                digits = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.record_batch({"vec_id": vec_ids.values, "label": labels.values, "code": pa.array(digits, pa.string()), "error": pa.array(errors)})

    return planted.mapInArrow(assign, result.schema), Codebooks(books)


def _moved(planted: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks after one round. Tasks return sums and counts, as many as the codebooks have components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for trees in batch.column("trees"):
                for i, tree in enumerate(_unpacked(trees.as_py())):
                    _, own, n = tree.nearest(books[i])
                    sums[i] += own
                    counts[i] += n
        for i, (total, n) in enumerate(zip(sums, counts, strict=True)):
            entry, place = np.indices(total.shape, np.int32).reshape(2, -1)
            yield pa.record_batch({
                "part": pa.array(np.full(total.size, i, np.int32)), "entry": pa.array(entry), "place": pa.array(place),
                "total": pa.array(total.ravel()), "n": pa.array(np.repeat(n, total.shape[1])),
            })

    found = planted.select("trees").mapInArrow(add_up, "part int, entry int, place int, total long, n long")
    found = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    after = [b.copy() for b in books]
    for r in found.collect():
        after[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return after


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all vectors, with the error of all vectors that share a label."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stored(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(small(labels), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
