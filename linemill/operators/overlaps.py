"""The sets that overlap most with each set, when members are spread over many rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sets are dealt into so many blocks at least, and each block is compared with each.
BLOCKS = 12
#: Members in a block at most, on average; larger inputs get more blocks.
BLOCK_MEMBERS = 6_000_000
#: Pairs that are counted at once in a task.
PAIRS_AT_ONCE = 1_000_000


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """A value that orders fractions of whole numbers exactly: equal fractions are equal, others never are.

    It holds the whole part and 62 binary places of the rest, which tells all fractions apart whose denominators
    are below 2^31; a double would round some different ones to the same number."""
    div = lambda a, b: F.call_function("div", a, b)
    rest = (numerator % denominator) * (1 << 31)
    low = (rest % denominator) * (1 << 31)
    return F.struct(div(numerator, denominator), div(rest, denominator), div(low, denominator))


def _packed(blocks: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the rows of a batch into one row for each block, as two lists."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["block"].to_numpy()
            rows = batch.take(pa.array(np.argsort(block, kind="stable")))
            ends = pa.array(np.searchsorted(np.sort(block), np.arange(blocks + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, rows[c]) for c in ("a", "member")]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), *lists], ["block", "sets", "members"])

    return pack


def _best(x: np.ndarray, y: np.ndarray, common: np.ndarray, size: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` pairs of each x (ascending) with the greatest common^2 / size, then the smallest y."""
    score = common.astype(float) ** 2 / size
    ends = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1], [True]]))
    keep = np.ones(len(x), bool)
    for i in np.flatnonzero(np.diff(ends) > k):
        own = score[ends[i] : ends[i + 1]]
        keep[ends[i] : ends[i + 1]] = own >= np.partition(own, len(own) - k)[len(own) - k] * (1 - 1e-12)
    at = np.flatnonzero(keep)
    # doubles only rule pairs out; what is left is ordered like exact_ratio
    square, n = common[at] ** 2, size[at]
    rest = (square % n) << 31
    order = np.lexsort((y[at], -((rest // n << 31) | ((rest % n) << 31) // n), -(square // n), x[at]))
    at = at[order]
    first = np.searchsorted(x[at], x[at])
    return at[np.arange(len(at)) - first < k]


def _compared(k: int, min_common: int) -> Callable[[pa.Table], pa.Table]:
    """For each set of one block, its ``k`` best partners in another block."""

    def compare(cell: pa.Table) -> pa.Table:
        kind = cell.schema.field("sets").type.value_type
        sides = [cell.filter(pc.equal(cell["left"], side)) for side in (True, False)]
        (a, a_ids), (b, b_ids) = (pd.factorize(pc.list_flatten(side["sets"]).to_numpy(), sort=True) for side in sides)
        members = pd.factorize(np.concatenate([pc.list_flatten(side["members"]).to_numpy() for side in sides]))[0]
        own, theirs = members[: len(a)], members[len(a) :]
        size_a, size_b = np.bincount(a, minlength=len(a_ids)), np.bincount(b, minlength=len(b_ids))

        # the sets of the other block by member, and the members of this one by set
        held = np.bincount(theirs, minlength=members.max(initial=-1) + 1)
        start, b = np.cumsum(held) - held, b[np.argsort(theirs, kind="stable")]
        order = np.argsort(a, kind="stable")
        a, own = a[order], own[order]
        first = np.concatenate([[0], np.cumsum(size_a)])
        pairs = np.concatenate([[0], np.cumsum(held[own])])[first]
        found, low = [], 0
        while low < len(a_ids):
            high = max(low + 1, int(np.searchsorted(pairs, pairs[low] + PAIRS_AT_ONCE, "right")) - 1)
            rows = slice(first[low], first[high])
            times = held[own[rows]]
            place = np.arange(times.sum()) + np.repeat(start[own[rows]] - np.cumsum(times) + times, times)
            pair = np.repeat((a[rows] - low) * len(b_ids), times) + b[place]
            if (high - low) * len(b_ids) <= 4 * len(pair):
                common = np.bincount(pair)
                pair = np.flatnonzero(common >= min_common)
                common = common[pair]
            else:
                pair.sort()
                ends = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1], [True]])) if len(pair) else np.zeros(1, int)
                common = np.diff(ends)
                pair, common = pair[ends[:-1]][common >= min_common], common[common >= min_common]
            x, y = np.divmod(pair, max(1, len(b_ids)))
            other = a_ids[x + low] != b_ids[y]
            x, y, common = x[other] + low, y[other], common[other]
            if len(x):
                at = _best(x, y, common, size_b[y], k)
                found.append((x[at], y[at], common[at]))
            low = high
        x, y, common = (np.concatenate(c) for c in zip(*found, strict=True)) if found else np.zeros((3, 0), int)
        columns = [pa.array(a_ids[x], kind), pa.array(b_ids[y], kind), *(pa.array(c, pa.int64()) for c in (common, size_a[x], size_b[y]))]
        return pa.Table.from_arrays(columns, ["of", "other", "common", "n_of", "n_other"])

    return compare


def most_overlapping(members: DataFrame, of: str, member: str, k: int, min_common: int = 2, blocks: int | None = None) -> DataFrame:
    """For each set, the ``k`` others with the greatest cosine overlap: (of, rank, other, common, similarity).

    ``members`` has one row for each set in column ``of`` and each of its members; repeated rows count once. The
    overlap of two sets is the number of common members divided by the root of the product of their sizes. Sets with
    fewer than ``min_common`` (at least 1) common members are no partners. Ties go to the smaller id.

    A member of very many sets makes a pair of each two of them, so pairs are never shuffled. Sets are dealt into
    ``blocks``, and a task compares one block with another: it counts the pairs of a few sets at a time and
    hands on the ``k`` best of each set. So what is shuffled grows with the members and sets, not with their pairs.
    """
    members = members.select(F.col(of).alias("a"), F.col(member).alias("member")).where("a IS NOT NULL AND member IS NOT NULL")
    blocks = blocks or max(BLOCKS, ceil(members.count() / BLOCK_MEMBERS))
    kinds = {f.name: f.dataType.simpleString() for f in members.schema}
    dealt = members.distinct().withColumn("block", F.pmod(F.xxhash64("a"), F.lit(blocks)).cast("int"))
    packed = dealt.mapInArrow(_packed(blocks), f"block int, sets array<{kinds['a']}>, members array<{kinds['member']}>")
    cell = lambda i, j, left: F.struct(i.alias("i"), j.alias("j"), F.lit(left).alias("left"))
    others, block = F.sequence(F.lit(0), F.lit(blocks - 1)), F.col("block")
    cells = F.concat(F.transform(others, lambda j: cell(block, j, True)), F.transform(others, lambda i: cell(i, block, False)))
    schema = f"of {kinds['a']}, other {kinds['a']}, common long, n_of long, n_other long"
    found = packed.select("sets", "members", F.inline(cells)).groupBy("i", "j").applyInArrow(_compared(k, min_common), schema)

    # for one set, the squared similarity orders its partners like common^2 / size of the other
    order = exact_ratio(F.col("common") * F.col("common"), F.col("n_other"))
    rank = F.row_number().over(Window.partitionBy("of").orderBy(order.desc(), "other"))
    similarity = F.col("common") / F.sqrt(F.col("n_of").cast("double") * F.col("n_other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("of", "rank", "other", "common", similarity.alias("similarity"))
