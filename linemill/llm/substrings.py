"""Removal of byte strings that occur earlier in the corpus, found with suffix arrays.

Every string of ``length`` bytes names an anchor, the place of the least hash of the shorter runs in
it. The bytes that strings with one anchor cover are a segment of under twice that length. Equal
strings have anchors with equal hashes, so only segments that share one are compared.

1. Blocks of documents merge sketches of their anchors. Segments whose anchor is nowhere else go no further.
2. Of equal segments all but the first are repeated as a whole.
3. Different segments with one anchor are cut down to the strings that may repeat, by hash. Of equal pieces,
   again, all but the first are repeated. Different pieces with strings in common go into suffix arrays, in
   which equal strings are neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.repeats import BYTE_CODES, maybe_elsewhere, mixed, run_hashes, run_minima, shared_anchors, slice_count, text_blocks, unpack
from linemill.llm.storage import read_table, small, stored
from linemill.llm.suffixes import suffix_array
from linemill.llm.textbytes import slices, text_bytes

LENGTH, ANCHOR = 100, 32
#: About so many different segments are compared at once, or all of one anchor.
ARRAY_SEGMENTS = 2_000
#: The strings of segments whose anchor has more are grouped one by one, so that no suffix array outgrows a task.
ANCHOR_SEGMENTS = 10_000
#: Bytes hashed at once: the arrays for so many stay in the processor's cache.
HASHED_BYTES = 250_000
#: Suffix arrays that a task builds.
TASK_ARRAYS = 4
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_LAST = (1 << 63) - 1
#: Where a segment or string is, in the order that decides which one is first.
PLACE = ("doc_id", "block", "row", "start")


@dataclass
class Segments:
    """Segments of a block: hash of the anchor, hash of the content, row of the block, start in its bytes, and size."""

    anchors: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def later(self) -> np.ndarray:
        """Which ones equal an earlier one of the same block."""
        _, first = np.unique(self.keys, return_index=True)
        out = np.ones(len(self.keys), bool)
        out[first] = False
        return out


def _content_keys(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``codes``, from the sums of a polynomial up to its begin and end."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(codes), _FACTOR)), dtype=np.uint64)
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(codes), pow(int(_FACTOR), -1, 1 << 64), np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1], dtype=np.uint64))
    return mixed((sums[ends] - sums[begins]) * inverse[begins])


def segments_in(texts: pa.Array, length: int, anchor: int) -> Segments:
    """All segments of the texts, in order."""
    found, before = [[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]], 0
    for part in slices(pa.record_batch({"text": texts}), most=HASHED_BYTES):
        data, starts = text_bytes(part.column("text"))
        doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
        begins = np.flatnonzero(starts[1:][doc] - np.arange(len(data)) >= length)
        if len(begins):
            codes = mixed(BYTE_CODES[data])
            runs = run_hashes(codes, anchor, _FACTOR)
            # the least hash, and of equal ones the first, by a number that also holds the place
            low = np.uint64((1 << 28) - 1)
            marked = (runs & ~low) | (np.arange(len(data), dtype=np.uint64) & low)
            least = run_minima(marked, length - anchor + 1)[begins]
            new = np.ones(len(begins), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[begins[1:]] != doc[begins[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(begins)) - 1
            a, b = begins[first], begins[last] + length
            anchors = mixed(least[first] >> np.uint64(28))
            found.append([anchors, _content_keys(codes, a, b) ^ anchors, doc[a] + before, a - starts[doc[a]], b - a])
        before += part.num_rows
    return Segments(*map(np.concatenate, zip(*found, strict=True)))


def _shared_segments(blocks: DataFrame, length: int, anchor: int) -> DataFrame:
    """Segments whose anchor may occur twice, the first of equal ones of each block."""
    n = slice_count(blocks)
    common = shared_anchors(blocks, lambda texts: segments_in(texts, length, anchor).anchors, n)

    def choose(rows: pa.Table, found: pa.Table) -> pa.Table:
        batch = unpack(rows["rows"][0].as_py())
        own = segments_in(batch.column("text"), length, anchor)
        distinct, back, counts = np.unique(own.anchors, return_inverse=True, return_counts=True)
        shared = maybe_elsewhere(distinct, found, n) | (counts > 1)
        i = np.flatnonzero(shared[back] & ~own.later())
        doc_ids = pa.compute.fill_null(batch.column("doc_id").cast(pa.int64()), _LAST)
        return pa.table({
            "anchor": own.anchors[i].view(np.int64), "key": own.keys[i].view(np.int64), "size": own.sizes[i],
            "doc_id": doc_ids.take(pa.array(own.rows[i])), "block": pa.repeat(rows["block"][0], len(i)),
            "row": own.rows[i], "start": own.starts[i],
        })

    both = blocks.select("block", "rows").groupBy("block").cogroup(common.groupBy("block"))
    return both.applyInArrow(choose, "anchor long, key long, size long, doc_id long, block long, row long, start long")


def _with_content(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Segments with their bytes."""

    def read(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        content: list[bytes] = []
        if wanted.num_rows:
            wanted = wanted.sort_by("row")
            texts, last, raw = unpack(rows["rows"][0].as_py()).column("text"), None, b""
            for row, start, size in zip(*(wanted[c].to_pylist() for c in ("row", "start", "size")), strict=True):
                if row != last:
                    last, raw = row, texts[row].as_py().encode()
                content.append(raw[start : start + size])
        return wanted.select(["anchor", *PLACE]).append_column("content", pa.array(content, pa.binary()))

    both = blocks.select("block", "rows").groupBy("block").cogroup(segments.groupBy("block"))
    return both.applyInArrow(read, "anchor long, doc_id long, block long, row long, start long, content binary")


def _maybe_repeated(contents: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Stretches (content, start, end) made of strings whose hash occurs twice in ``contents``."""
    if not contents:
        return
    data = np.frombuffer(b"".join(contents), np.uint8)
    ends = np.cumsum([len(c) for c in contents])
    of = np.repeat(np.arange(len(contents)), np.diff(ends, prepend=0))
    begins = np.flatnonzero(ends[of] - np.arange(len(data)) >= length)
    _, back, counts = np.unique(run_hashes(mixed(BYTE_CODES[data]), length, _FACTOR)[begins], return_inverse=True, return_counts=True)
    begins = begins[counts[back] > 1]
    if len(begins):
        new = np.flatnonzero(np.append(True, (np.diff(begins) > 1) | (np.diff(of[begins]) > 0)))
        first, last = begins[new], begins[np.append(new[1:], len(begins)) - 1] + length
        before = ends[of[first]] - np.array([len(contents[k]) for k in of[first]])
        yield from zip(of[first].tolist(), (first - before).tolist(), (last - before).tolist(), strict=True)


def later_strings(contents: list[bytes], places: list[tuple], length: int) -> Iterator[tuple[tuple, int]]:
    """Runs (place, size) of strings that start earlier in another of ``contents``, by suffix array.

    A place is a tuple that ends with the start in its text."""
    copies = defaultdict(list)
    for k, a, b in _maybe_repeated(contents, length):
        copies[contents[k][a:b]].append((*places[k][:-1], places[k][-1] + a))
    for places_ in copies.values():
        places_.sort()
    for piece, (_, *others) in copies.items():
        yield from ((place, len(piece)) for place in others)
    pieces = list(copies)
    alike = list(_maybe_repeated(pieces, length))  # without strings that only copies of their piece hold
    texts = [pieces[k][a:b] for k, a, b in alike]
    firsts = [(*copies[pieces[k]][0][:-1], copies[pieces[k]][0][-1] + a) for k, a, _ in alike]
    symbols, owner = [], []
    for k, text in enumerate(texts):
        owner += [(k, i) for i in range(len(text) + 1)]
        symbols += [*(x + len(texts) for x in text), k]  # each end is a symbol of its own
    starts: list[list[int]] = [[] for _ in texts]  # of strings that start earlier in another place
    equal, string = [], None

    def close() -> None:
        if len(equal) > 1:
            first = min(equal)
            for place in equal:
                if place != first:
                    starts[place[1]].append(place[2])

    for at in suffix_array(symbols) if texts else ():
        k, i = owner[at]
        own = texts[k][i : i + length]
        if len(own) == length:
            if own != string:
                close()
                equal, string = [], own
            equal.append(((*firsts[k][:-1], firsts[k][-1] + i), k, i))
    close()
    for first, own in zip(firsts, starts, strict=True):
        own.sort()
        cuts = [0, *(n for n in range(1, len(own)) if own[n] > own[n - 1] + 1), len(own)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield (*first[:-1], first[-1] + own[a]), own[b - 1] - own[a] + length


def _grouped_strings(segments: DataFrame, length: int) -> DataFrame:
    """Strings of segments that start earlier in another one, by grouping each string."""
    places = F.sequence(F.lit(0).cast("long"), F.octet_length("content") - F.lit(length).cast("long"))
    strings = segments.select("doc_id", "block", "row", "start", "content", F.explode(places).alias("i"))
    cut = F.substring("content", F.col("i").cast("int") + 1, F.lit(length))
    strings = strings.select("doc_id", "block", "row", (F.col("start") + F.col("i")).alias("start"), F.unhex(F.md5(cut)).alias("string"))
    place = F.struct(*PLACE)
    first = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(first, "string").where(place != F.col("first")).select("block", "row", "start", F.lit(length).cast("long").alias("size"))


def repeated_strings(blocks: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """What starts earlier in another segment: (block, key) for segments that are repeated as a whole in
    another block, and (block, row, start, size) for parts of others."""
    place = F.struct(*PLACE)
    first = F.min(place).over(Window.partitionBy("anchor", "key", "size"))  # one row for each block, at most
    found = _shared_segments(blocks, length, anchor).withColumn("later", place != first)
    found = stored(found, "segments")
    whole = found.where("later").select("block", "key", *(F.lit(None).cast("long").alias(c) for c in ("row", "start", "size")))
    different = found.where("not later")
    several = stored(different.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "several")
    total = several.where(F.col("n") <= ANCHOR_SEGMENTS).agg(F.sum("n")).first()[0] or 0
    arrays = total // ARRAY_SEGMENTS + 1
    different = stored(_with_content(different.join(small(several), "anchor").select("anchor", *PLACE, "size"), blocks), "contents")
    large = several.where(F.col("n") > ANCHOR_SEGMENTS).select("anchor")

    def compare(group: pa.Table) -> pa.Table:
        places = list(zip(*(group[c].to_pylist() for c in PLACE), strict=True))
        out = [(*place[1:], size) for place, size in later_strings(group["content"].to_pylist(), places, length)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["block", "row", "start", "size"])

    few = different.join(small(large), "anchor", "left_anti").withColumn("array", F.pmod("anchor", F.lit(arrays)))
    few = few.repartition(arrays // TASK_ARRAYS + 1, "array")  # little data, but long work
    parts = few.groupBy("array").applyInArrow(compare, "block long, row long, start long, size long")
    parts = parts.unionByName(_grouped_strings(different.join(small(large), "anchor", "left_semi"), length))
    return whole.unionByName(parts.withColumn("key", F.lit(None).cast("long")))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte in a string of ``length`` bytes that also starts earlier: in a document of a smaller
    doc_id, or earlier in the same one. Strings are judged on the input and never cross documents.

    Returns doc_id, n_bytes, spans (start and end of each removed run) and kept (the bytes that are left).
    A null text is empty. Documents with a null doc_id come last; rows that repeat a doc_id are compared
    with each other in any fixed order. Other columns are ignored. An empty table gives an empty result.
    """
    anchor = min(ANCHOR, max(1, length // 3))
    blocks = text_blocks(docs.select(F.col("doc_id").cast("long"), "text"))

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        batch = unpack(rows["rows"][0].as_py())
        own = segments_in(batch.column("text"), length, anchor)
        whole = found["key"].is_valid()
        lost = own.later() | np.isin(own.keys, found.filter(whole)["key"].to_numpy().view(np.uint64))
        parts = found.filter(pa.compute.invert(whole))
        data, offsets = text_bytes(batch.column("text"))
        begins = np.append(offsets[own.rows[lost]] + own.starts[lost], offsets[parts["row"].to_numpy()] + parts["start"].to_numpy())
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, begins, 1)
        np.add.at(steps, begins + np.append(own.sizes[lost], parts["size"].to_numpy()), -1)
        removed = np.cumsum(steps[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            edges = np.flatnonzero(np.diff(removed[a:b], prepend=False, append=False))
            spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
            kept.append(data[a:b][~removed[a:b]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "spans": pa.array(spans, kind), "kept": pa.array(kept, pa.binary())})

    both = blocks.select("block", "rows").groupBy("block").cogroup(repeated_strings(blocks, length, anchor).groupBy("block"))
    return both.applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_strings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and removed bytes of every document, and a checksum of what is left."""
    left = remove_repeated_strings(read_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
