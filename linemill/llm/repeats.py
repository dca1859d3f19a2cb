"""Finding runs of units (words, bytes) that occur earlier in the corpus.

Documents are gathered into blocks of a few megabytes. What repeats inside a block is found there.
For the rest, blocks exchange little:

1. A *window* is ``size`` consecutive units. Each window names an anchor, the least hash of the
   shorter runs in it, so equal windows name equal anchors and neighbours mostly share one. A block
   makes a count-min sketch of its anchors, cut into slices; the slices of all blocks are merged,
   and each block learns which of its counters reached two. Collisions can only raise a counter,
   so no window that occurs in two blocks is missed.
2. Only windows whose anchors may occur elsewhere are then grouped exactly, by 128-bit hash. For
   each window a block sends its first occurrence alone, so a passage that a third of all
   documents share is sent once for each block.
3. A block learns which of its windows start earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.storage import stored
from linemill.llm.textbytes import slices, text_bytes

#: A block has so many bytes of text, or is a single longer document.
BLOCK_BYTES = 8_000_000
#: Counters in each of the two rows of a slice. A slice gets the anchors of about one block.
WIDTH = 1 << 22
_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
#: Longer words are hashed one by one.
_LONG_WORD = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _after(x: np.ndarray, n: int) -> np.ndarray:
    """Each value ``n`` places on, and zeros at the end."""
    return np.append(x[n:], np.zeros(min(n, len(x)), x.dtype))


def run_hashes(units: np.ndarray, n: int, factor: np.uint64) -> np.ndarray:
    """A hash of the ``n`` units from each place on, built from runs of doubling length."""
    out, covered, run, length, power = np.zeros_like(units), 0, units, 1, int(factor)
    while True:
        if n & length:
            out = out * np.uint64(power) + _after(run, covered)
            covered += length
        if covered == n:
            return mixed(out)
        run = run * np.uint64(power) + _after(run, length)
        length, power = 2 * length, power * power % (1 << 64)


def run_minima(x: np.ndarray, n: int) -> np.ndarray:
    """The least of ``n`` values from each place on."""
    length = 1
    while 2 * length <= n:
        x, length = np.minimum(x, _after(x, length)), 2 * length
    return np.minimum(x, _after(x, n - length)) if n > length else x


@dataclass
class Units:
    """Hashes of all units, where each text's units start (with the end of the last), and for each
    unit where it ends in the bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(texts: pa.Array, lower: bool = False) -> Units:
    """Words are runs of anything but ASCII white space."""
    data, starts = text_bytes(texts)
    inside = np.append(~_SPACE[data], False)
    first = np.append(True, ~inside[:-1])
    first[starts] = True
    begin = np.flatnonzero(inside & first)
    last = np.append(~inside[1:], True)
    last[starts[starts > 0] - 1] = True
    end = np.flatnonzero(inside & last) + 1
    codes = BYTE_CODES[_LOWER] if lower else BYTE_CODES
    hashes, sizes = np.zeros(len(begin), np.uint64), end - begin
    active = np.flatnonzero(sizes <= _LONG_WORD)
    for k in range(_LONG_WORD):
        active = active[sizes[active] > k]
        if not len(active):
            break
        hashes[active] = hashes[active] * _FACTORS[0] + codes[data[begin[active] + k]]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        word = data[begin[i] : end[i]]
        word = _LOWER[word] if lower else word
        hashes[i] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
    return Units(mixed(hashes), np.searchsorted(begin, starts), end)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``size`` units, found by anchors of ``anchor`` units."""

    units: Callable[[pa.Array], Units]
    size: int
    anchor: int

    def of(self, texts: pa.Array) -> tuple[Units, np.ndarray, np.ndarray]:
        """The units, the places at which a window starts, and the hash of the run from each place."""
        own = self.units(texts)
        room = np.repeat(own.starts[1:], np.diff(own.starts)) - np.arange(len(own.hashes))
        return own, np.flatnonzero(room >= self.size), run_hashes(own.hashes, self.size, _FACTORS[0])

    def anchors(self, own: Units) -> np.ndarray:
        """For each place the anchor of the window that starts there."""
        runs = run_hashes(own.hashes, self.anchor, _FACTORS[1])
        return run_minima(runs, self.size - self.anchor + 1)


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.RecordBatch:
    """The documents of a block, in ascending order of doc_id, null last."""
    return pa.ipc.open_stream(packed).read_next_batch()


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` as one row for each block: block, n_bytes, and its rows as compressed Arrow data.
    Blocks are written once, so that their numbers stay the same."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks().to_batches()[0]
            return pa.record_batch({"n_bytes": pa.array([size], pa.int64()), "rows": pa.array([_pack(whole)], pa.binary())})

        for batch in batches:
            for part in slices(batch, most=block_bytes):
                own = int(pa.compute.sum(pa.compute.binary_length(part.column("text"))).as_py() or 0)
                if held and size + own > block_bytes:
                    yield block()
                    held, size = [], 0
                held.append(part)
                size += own
        if held:
            yield block()

    blocks = docs.mapInArrow(gather, "n_bytes long, rows binary")
    return stored(blocks.select(F.monotonically_increasing_id().alias("block"), "n_bytes", "rows"), "blocks")


def _cut(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of keys by slice, for the slices that have any."""
    if not len(keys):
        return
    of = (keys % np.uint64(n)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    found, first = np.unique(of[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]), strict=True)


def _cells(anchors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The counters of anchors of one slice, in the two rows of its sketch."""
    rest = anchors // np.uint64(n)
    return (rest % np.uint64(WIDTH)).astype("<u4"), (mixed(rest) % np.uint64(WIDTH)).astype("<u4")


def slice_count(blocks: DataFrame) -> int:
    """As many slices as there are full blocks."""
    return max(1, (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BLOCK_BYTES)


def shared_anchors(blocks: DataFrame, anchors_in: Callable[[pa.Array], np.ndarray], n: int) -> DataFrame:
    """For each block and slice, the counters of its anchors that another block raised too: (block, slice, first, second)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                anchors = np.unique(anchors_in(unpack(rows.as_py()).column("text")))
                out = [(s, block, *(np.unique(c).tobytes() for c in _cells(anchors[i], n))) for s, i in _cut(anchors, n)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["slice", "block", "first", "second"])

    def merge(group: pa.Table) -> pa.Table:
        """Add up the sketches of a slice; of each block's counters, keep those of two or more."""
        out = {"block": group["block"], "slice": group["slice"]}
        for row in ("first", "second"):
            cells = [np.frombuffer(x.as_py(), "<u4") for x in group[row]]
            counts = np.zeros(WIDTH, np.uint8)
            for own in cells:
                counts[own] = np.minimum(counts[own] + 1, 2)
            out[row] = pa.array([own[counts[own] > 1].tobytes() for own in cells], pa.binary())
        return pa.table(out)

    parts = "slice long, block long, first binary, second binary"
    sketches = blocks.select("block", "rows").mapInArrow(sketch, parts)
    return sketches.groupBy("slice").applyInArrow(merge, "block long, slice long, first binary, second binary")


def maybe_elsewhere(distinct: np.ndarray, found: pa.Table, n: int) -> np.ndarray:
    """Which of a block's anchors may be in another block, by its rows of ``shared_anchors``."""
    maybe = np.zeros(len(distinct), bool)
    seen = {s: (a, b) for s, a, b in zip(*(found[c].to_pylist() for c in ("slice", "first", "second")), strict=True)}
    for s, i in _cut(distinct, n):
        if s in seen:
            a, b = _cells(distinct[i], n)
            maybe[i] = np.isin(a, np.frombuffer(seen[s][0], "<u4")) & np.isin(b, np.frombuffer(seen[s][1], "<u4"))
    return maybe


def repeats_elsewhere(blocks: DataFrame, kind: Windows) -> DataFrame:
    """For each block, hashes of its windows that start earlier in another one: (block, windows binary).

    Earlier means in a document of a smaller doc_id, or of the same in an earlier block."""
    n = slice_count(blocks)

    def anchors_in(texts: pa.Array) -> np.ndarray:
        own, places, _ = kind.of(texts)
        return kind.anchors(own)[places]

    common = shared_anchors(blocks, anchors_in, n)

    def candidates(rows: pa.Table, found: pa.Table) -> pa.Table:
        """First occurrences in a block of the windows whose anchors may be in another block."""
        batch = unpack(rows["rows"][0].as_py())
        own, places, hashes = kind.of(batch.column("text"))
        anchors = kind.anchors(own)[places]
        distinct, back = np.unique(anchors, return_inverse=True)
        maybe = maybe_elsewhere(distinct, found, n)
        places = places[maybe[back]]
        keys, first = np.unique(hashes[places], return_index=True)
        places = places[first]
        check = run_hashes(own.hashes, kind.size, _FACTORS[1])[places]
        doc = np.searchsorted(own.starts, places, side="right") - 1
        doc_ids = pa.compute.fill_null(batch.column("doc_id").cast(pa.int64()), (1 << 63) - 1).to_numpy()[doc]
        out = [(s, rows["block"][0].as_py(), keys[i].tobytes(), check[i].tobytes(), doc_ids[i].tobytes()) for s, i in _cut(keys, n)]
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["slice", "block", "keys", "checks", "docs"])

    def later(group: pa.Table) -> pa.Table:
        """Windows of each block that are in an earlier document of another."""
        blocks_ = group["block"].to_numpy()
        parts = [[np.frombuffer(x.as_py(), t) for x in group[c]] for c, t in (("keys", "u8"), ("checks", "u8"), ("docs", "i8"))]
        of = np.repeat(np.arange(len(blocks_)), [len(x) for x in parts[0]])
        keys, checks, docs = map(np.concatenate, parts)
        order = np.lexsort((blocks_[of], docs, checks, keys))
        same = (keys[order][1:] == keys[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        lost = order[1:][same]
        lost = lost[np.argsort(of[lost], kind="stable")]
        found, first = np.unique(of[lost], return_index=True)
        windows = [keys[x].tobytes() for x in np.split(lost, first[1:])] if len(found) else []
        return pa.table({"block": pa.array(blocks_[found], pa.int64()), "windows": pa.array(windows, pa.binary())})

    asked = blocks.select("block", "rows").groupBy("block").cogroup(common.groupBy("block"))
    asked = asked.applyInArrow(candidates, "slice long, block long, keys binary, checks binary, docs binary")
    return asked.groupBy("slice").applyInArrow(later, "block long, windows binary")


def repeated_places(kind: Windows, texts: pa.Array, elsewhere: list[bytes]) -> tuple[Units, np.ndarray]:
    """The units of a block, and which of them a window covers that starts earlier anywhere."""
    own, places, hashes = kind.of(texts)
    hashes = hashes[places]
    _, first = np.unique(hashes, return_index=True)
    repeated = np.ones(len(places), bool)
    repeated[first] = False
    if elsewhere:
        repeated |= np.isin(hashes, np.frombuffer(b"".join(elsewhere), "u8"))
    steps = np.zeros(len(own.hashes) + 1, np.int64)
    np.add.at(steps, places[repeated], 1)
    np.add.at(steps, places[repeated] + kind.size, -1)
    return own, np.cumsum(steps[:-1]) > 0
