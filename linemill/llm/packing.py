"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents are sorted by length over all partitions. In each round all documents of the greatest
length left are matched at once with gaps: the smallest gap that holds them first, then its
successors, and where documents compete for a gap their rank decides. Gaps are updated before
the next round. The result is that of best fit decreasing.

Lengths and gaps are at most the capacity, so documents of one length and sequences with one gap
are runs of ranks. The rounds match runs, whose number depends on the capacity and not on the
corpus; all work on documents (encoding, sorting, ranking, placing) stays distributed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.ordering import with_positions
from linemill.llm.storage import read_table, small, stored
from linemill.llm.textbytes import slices
from linemill.llm.tokens import encoder, tokenizer_file

CAPACITY = 4096


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` documents of each length.

    Returns runs (length, first, end, sequence, per_sequence, offset): of the documents in
    ascending order of length, those from ``first`` to before ``end`` go to consecutive sequences
    from ``sequence`` on, ``per_sequence`` to each, the first of them at ``offset``.
    """
    ends, total = {}, 0
    for length in sorted(counts):
        total += counts[length]
        ends[length] = total
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences
    placed, sequences = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_:
                insort(gaps, gap)
            open_.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        at, end = ends[length] - counts[length], ends[length]
        while at < end:
            i = bisect_left(gaps, length)
            if i < len(gaps):
                gap = gaps[i]
                first, n = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[i]
            else:
                gap, first = capacity, sequences
                n = -(-(end - at) // (capacity // length))
                sequences += n
            each = gap // length
            full = min(n, (end - at) // each)
            placed.append((length, at, at + full * each, first, each, capacity - gap))
            at += full * each
            leave(gap - each * length, first, full)
            if full < n and at < end:  # fewer documents than the next sequence holds
                placed.append((length, at, end, first + full, each, capacity - gap))
                leave(gap - (end - at) * length, first + full, 1)
                at, full = end, full + 1
            leave(gap, first + full, n - full)
    return [run for run in placed if run[1] < run[2]]


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of each piece, four for an id."""
    offsets = (bounds * 4).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _half_places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the low and the high halves of all ids lie, if piece ``i`` has those from ``bounds[i]`` to before ``bounds[i + 1]``."""
    at, sizes = np.arange(bounds[-1]), np.diff(bounds)
    return np.repeat(bounds[:-1], sizes) + at, np.repeat(bounds[1:], sizes) + at


def halved(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each piece the low 16 bits of its ids, then the high 16 bits. These are zero for most
    vocabularies, and a row of zeros takes no room in compressed files, unlike zeros in every id."""
    out = np.empty(2 * len(ids), "<u2")
    low, high = _half_places(bounds)
    out[low], out[high] = ids & 0xFFFF, ids >> 16
    return out


def rejoined(halves: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ids that ``halved`` took apart."""
    low, high = _half_places(bounds)
    return halves[low] | halves[high].astype("<u4") << 16


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those over ``capacity`` tokens. Their ids are ``halved``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        for batch in batches:
            for part in slices(batch):
                ids, starts = encode_texts(part.column("text"))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                bounds = np.append(starts[doc] + start, len(ids))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(np.minimum(capacity, sizes[doc] - start)),
                    "ids": _binaries(halved(ids, bounds), bounds),
                })

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def with_whole_ids(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids as little-endian unsigned 32-bit integers instead of ``halved`` ones."""

    def rejoin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                ids = part.column("ids")
                bounds = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy().astype(np.int64) // 4))
                halves = np.frombuffer(b"".join(ids.to_pylist()), "<u2")
                yield part.set_column(part.schema.get_field_index("ids"), "ids", _binaries(rejoined(halves, bounds), bounds))

    return pieces.mapInArrow(rejoin, pieces.schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences as best fit decreasing needs.

    Returns a row for each piece: doc_id, piece, start in its document, length, ids (little-endian
    unsigned 32-bit integers), sequence_id and offset in the sequence. Sequences have no gaps but
    at their end. A null or empty text is a piece of one token, the end id. Repeated rows are packed
    as often as they occur. An empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces", compression="zstd")
    spark = docs.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    schema = "length long, first long, end long, sequence long, each long, used long"
    runs = spark.createDataFrame(match_runs(counts, capacity), schema)
    ranked = with_positions(pieces.select("length", "_row"), "length", "_row")
    runs = small(runs.withColumnRenamed("length", "of_length"))
    here = (F.col("length") == F.col("of_length")) & (F.col("position") >= F.col("first")) & (F.col("position") < F.col("end"))
    rank = F.col("position") - F.col("first")
    placed = ranked.join(runs, here).select(
        "_row",
        (F.col("sequence") + F.floor(rank / F.col("each"))).alias("sequence_id"),
        (F.col("used") + rank % F.col("each") * F.col("length")).alias("offset"),
    )
    return with_whole_ids(pieces.join(placed, "_row").drop("_row"))


def packed_sequences_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
