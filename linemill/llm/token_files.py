"""Token ids of a corpus in binary shards, each one a wavelet matrix.

A shard file holds, after the mark ``LMTOKENS``: its place in the corpus (Spark partition, then
number in it), the number of documents, their ids with a flag for null, their lengths in tokens,
and the wavelet matrix of all tokens. Single tokens, counts of a token and its occurrences are
read from that file without unpacking it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.storage import new_folder, read_table, small, stored
from linemill.llm.textbytes import slices
from linemill.llm.tokens import encoder, tokenizer_file
from linemill.llm.wavelet import WaveletMatrix

MARK = b"LMTOKENS"
_HEAD = struct.Struct("<8sIIQ")
#: A shard is closed once it has so many tokens; a longer document is a shard of its own.
SHARD_TOKENS = 6_000_000
IDS_AT_ONCE = 1_000_000


class TokenShard:
    """One shard: ``doc_ids`` (None for null), ``ends`` of the documents, ``tokens`` as a wavelet matrix."""

    def __init__(self, data: bytes):
        mark, self.partition, self.number, n = _HEAD.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a token shard")
        at = _HEAD.size
        keys = np.frombuffer(data, "<i8", n, at)
        null = np.frombuffer(data, np.uint8, n, at + 8 * n).view(bool)
        self.doc_ids = pa.array(keys, pa.int64(), mask=null)
        self.ends = np.cumsum(np.frombuffer(data, "<u8", n, at + 9 * n).astype(np.int64))
        self.tokens = WaveletMatrix.from_bytes(memoryview(data)[at + 17 * n :])

    @staticmethod
    def pack(partition: int, number: int, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
        keys = np.array([x or 0 for x in doc_ids], "<i8")
        null = np.array([x is None for x in doc_ids], np.uint8)
        head = _HEAD.pack(MARK, partition, number, len(doc_ids))
        return b"".join(
            [head, keys.tobytes(), null.tobytes(), lengths.astype("<u8").tobytes(), WaveletMatrix.of(ids).to_bytes()]
        )


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts (null: empty), append ``end_id`` to each, and write shards in ascending
    order of doc_id, null first. Documents with the same doc_id are all written, next to each other.
    An empty table gives a folder without shards."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        partition, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            data = TokenShard.pack(partition, number, doc_ids, np.concatenate(lengths), np.concatenate(parts))
            return pa.record_batch({"content": pa.array([data], pa.binary())})

        for batch in batches:
            for part in slices(batch):
                ids, starts = encode_texts(part.column("text"))
                ids = np.insert(ids, starts[1:], end_id)
                doc_ids += part.column("doc_id").to_pylist()
                lengths.append(np.diff(starts) + 1)
                parts.append(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids)
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield shard()
                    doc_ids, lengths, parts, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Spark's text writer puts the bytes of a string as they are, on any file system, and one line break after them.
    shards = ordered.mapInArrow(encode, "content binary").select(F.col("content").cast("string").alias("value"))
    shards.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document: partition and shard, doc_id, start in the shard, n_tokens, and ids as
    little-endian unsigned 32-bit integers."""
    schema = "partition int, shard int, doc_id long, start long, n_tokens long, ids binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if not content.as_py():
                    continue
                shard = TokenShard(content.as_py())
                ids, ends = shard.tokens.numbers(), shard.ends
                first = 0
                while first < len(ends):
                    start = ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, start + IDS_AT_ONCE, side="right")))
                    own = np.append(start, ends[first:last])
                    raw = pa.py_buffer(ids[start : own[-1]].astype("<u4"))
                    offsets = pa.py_buffer(((own - start) * 4).astype(np.int32))
                    n = last - first
                    yield pa.record_batch({
                        "partition": pa.array(np.full(n, shard.partition, np.int32)),
                        "shard": pa.array(np.full(n, shard.number, np.int32)),
                        "doc_id": shard.doc_ids[first:last],
                        "start": pa.array(own[:-1]),
                        "n_tokens": pa.array(np.diff(own)),
                        "ids": pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets, raw]),
                    })
                    first = last

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(decode, schema)


def with_corpus_starts(tokens: DataFrame) -> DataFrame:
    """Turn each document's start in its shard into its start in the corpus. The sizes of shards are
    summed over one row for each shard."""
    sizes = tokens.groupBy("partition", "shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("partition", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return tokens.join(small(sizes), ["partition", "shard"]).withColumn("start", F.col("start") + F.col("before")).drop("before")


def token_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into shards, read them back, and give each one's place and checksum."""
    path = new_folder(spark, "tokens")
    write_token_shards(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    tokens = read_token_shards(spark, path)
    digests = tokens.select("partition", "shard", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_corpus_starts(stored(digests, "digests")).select("doc_id", "start", "n_tokens", "ids_crc32", "partition", "shard")
