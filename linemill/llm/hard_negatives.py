"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of whole-number vectors. Several candidates are packed into one: a bias makes
their components positive, and each candidate gets a field of the packed number, wide enough for its whole
score. One product of an anchor component with a packed component then serves all fields, and the sum over
components holds the scores of all candidates side by side. Packed numbers are kept in double precision while
they are below 2^53, where it is exact and matrix products are fastest, and are Python's unbounded integers else.

Anchors and candidates are dealt into blocks, and each pair of blocks is one small group of rows. It returns only
the best few candidates of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.storage import stored

#: About so many anchors, and candidates, meet in one group.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 2_000, 20_000
#: Bits of a whole number that a double holds exactly.
EXACT_BITS = 53
#: So many scores are unpacked at a time.
SCORES_AT_ONCE = 4_000_000


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, exact, by packed products."""
    a_bias, c_bias = (int(-min(0, x.min(initial=0))) for x in (anchors, candidates))
    length = anchors.shape[1]
    # the greatest sum of products of biased components needs a field of so many bits
    bits = (length * (int(anchors.max(initial=0)) + a_bias) * (int(candidates.max(initial=0)) + c_bias)).bit_length()
    fields = max(1, EXACT_BITS // max(1, bits))
    kind = np.float64 if bits <= EXACT_BITS else object
    if kind is object:
        fields = 4
    rows = -(-len(candidates) // fields)
    biased = np.zeros((fields * rows, length), kind)
    biased[: len(candidates)] = candidates.astype(kind) + c_bias
    packed = sum(biased[k * rows : (k + 1) * rows] * (1 << (k * bits)) for k in range(fields))
    sums = (anchors.astype(kind) + a_bias) @ packed.T
    sums = sums if kind is object else sums.astype(np.int64)
    field = (1 << bits) - 1
    scores = np.concatenate([(sums >> (k * bits)) & field for k in range(fields)], 1)[:, : len(candidates)]
    # (a + p)(c + q) summed is ac + q * sum(a) + p * sum(c) + pq * length
    extra = c_bias * anchors.sum(1)[:, None] + a_bias * candidates.sum(1) + a_bias * c_bias * length
    return (scores - extra).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` greatest allowed scores in each row, ties by smaller id."""
    least = -np.iinfo(np.int64).max
    scores = np.where(allowed, scores, least)
    if scores.shape[1] > most:  # nothing below the last of the best can be among them
        floor = -np.partition(-scores, most - 1, axis=1)[:, most - 1 : most]
    else:
        floor = np.full((len(scores), 1), least)
    row, column = np.nonzero((scores >= floor) & allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def _blocks(rows: DataFrame, most: int, *keys: str) -> int:
    """Blocks for the most frequent combination of keys."""
    sizes = rows.groupBy(*keys).count() if keys else rows.agg(F.count("*").alias("count"))
    return max(1, -(-(sizes.agg(F.max("count")).first()[0] or 0) // most))


def _met(anchors: DataFrame, candidates: DataFrame, own: int, other: int) -> DataFrame:
    """Rows of both sides, once for each pair of blocks (i, j) they take part in."""
    spread = lambda of, n: F.pmod(F.xxhash64(F.lit(of), "vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("i", spread("anchor", own)).withColumn("j", each(other))
    right = candidates.withColumn("j", spread("candidate", other)).withColumn("i", each(own))
    return left.withColumn("anchor", F.lit(True)).unionByName(right.withColumn("anchor", F.lit(False)), allowMissingColumns=True)


def _sides(group: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Anchors and candidates of a group, and their vectors."""
    sides = [group.filter(group["anchor"] if own else pa.compute.invert(group["anchor"])).combine_chunks() for own in (True, False)]
    return *sides, *(np.array(x["vector"].combine_chunks().flatten()).reshape(len(x), -1) if len(x) else np.zeros((0, 0), int) for x in sides)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    from_percent: int = 50, to_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the ``negatives`` best vectors of other labels.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them. Scores are inner products of
    components multiplied by ``scale`` and rounded down. An anchor's positives are the other vectors of its label
    with the highest scores. A negative's score lies between the two percentages of the positive's. Ties go to the
    smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Rows with a null vec_id or
    label and vectors that are null, empty or hold null or non-finite components take no part, and vectors of
    different lengths don't meet. Of rows that repeat a vec_id, one takes part: that of the least label and vector.
    An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(finite & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", is_anchor.alias("is_anchor"), F.size("embedding").alias("length"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    one = F.min(F.struct("label", "vector", "length", "is_anchor")).alias("one")
    rows = stored(rows.groupBy("vec_id").agg(one).select("vec_id", "one.*"), "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    candidates = rows.drop("is_anchor")

    def nearest(group: pa.Table) -> pa.Table:
        """The best vectors of the same label for each anchor of a block."""
        left, right, a, c = _sides(group)
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found = [(own[:0], ids[:0], own[:0])]
        for at in range(0, len(a) if len(c) else 0, step := max(1, SCORES_AT_ONCE // max(1, len(c)))):
            scores, mine = packed_scores(a[at : at + step], c), own[at : at + step]
            row, column = _best(scores, ids, mine[:, None] != ids, positives)
            found.append((mine[row], ids[column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    met = _met(anchors, candidates, _blocks(anchors, ANCHOR_BLOCK, "label", "length"), _blocks(candidates, CANDIDATE_BLOCK, "label", "length"))
    pairs = met.groupBy("label", "length", "i", "j").applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    pairs = pairs.withColumn("rank", rank).where(F.col("rank") <= positives)
    wanted = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = stored(anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    def negative(group: pa.Table) -> pa.Table:
        """The best vectors of other labels in the range of each positive, for each anchor of a block."""
        left, right, a, c = _sides(group)
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        labels = pa.concat_arrays([left["label"].combine_chunks(), right["label"].combine_chunks()]).dictionary_encode().indices.to_numpy()
        wanted = left["positives"].to_pylist()
        found = [(own[:0],) * 5]
        for at in range(0, len(a) if len(c) else 0, step := max(1, SCORES_AT_ONCE // max(1, len(c)))):
            scores = packed_scores(a[at : at + step], c)
            mine, other = own[at : at + step], labels[at : at + step, None] != labels[len(own) :]
            for k in range(positives):
                some = [(i, w[k]) for i, w in enumerate(wanted[at : at + step]) if len(w) > k]
                if not some:
                    break
                of = np.array([i for i, _ in some])
                positive, score = (np.array([w[n] for _, w in some]) for n in ("positive_id", "positive_score"))
                part = scores[of]
                inside = (100 * part >= from_percent * score[:, None]) & (100 * part <= to_percent * score[:, None])
                row, column = _best(part, ids, inside & other[of], negatives)
                found.append((mine[of[row]], positive[row], score[row], ids[column], part[row, column]))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    met = _met(asked, candidates, _blocks(asked, ANCHOR_BLOCK, "length"), _blocks(candidates, CANDIDATE_BLOCK, "length"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = met.groupBy("length", "i", "j").applyInArrow(negative, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
