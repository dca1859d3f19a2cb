"""Removal of passages that occur earlier in the corpus, with a count-min sketch as prefilter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.repeats import BLOCK_BYTES, Windows, repeated_places, repeats_elsewhere, text_blocks, unpack, words
from linemill.llm.storage import read_table
from linemill.llm.textbytes import text_bytes

WORD = r"[^\x20\x09-\x0D]+"
#: Passages of so many words count, and anchors of so many find them.
PASSAGE_WORDS, ANCHOR_WORDS = 20, 8


def without_words(texts: pa.Array, ends: np.ndarray, starts: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space before each of these."""
    data, text_starts = text_bytes(texts)
    before = np.append(0, ends[:-1])
    has_words = np.diff(starts) > 0
    before[starts[:-1][has_words]] = text_starts[:-1][has_words]
    steps = np.zeros(len(data) + 1, np.int8)  # removed stretches do not overlap, so their sum is 0 or 1
    np.add.at(steps, before[removed], 1)
    np.add.at(steps, ends[removed], -1)
    keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
    offsets = np.append(0, np.cumsum(keep))[text_starts]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every word that lies in a run of ``passage_words`` words which also starts earlier: in a
    document of a smaller doc_id, or earlier in the same one. Runs are judged on the input.
    A task holds ``block_bytes`` of text at a time, or a single longer document, and some thirty times that in memory.

    Returns the rows of ``docs`` with the text that is left, and n_words (before) and n_removed, which
    replace columns of these names. Null texts become empty. Documents with a null doc_id come last;
    rows that repeat a doc_id are compared with each other in any fixed order. An empty table gives
    an empty result.
    """
    kind = Windows(words, passage_words, max(1, min(ANCHOR_WORDS, passage_words // 2)))
    docs = docs.drop("n_words", "n_removed")
    blocks = text_blocks(docs, block_bytes)
    names = docs.columns

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        batch = unpack(rows["rows"][0].as_py())
        texts = batch.column("text")
        own, removed = repeated_places(kind, texts, found["windows"].to_pylist())
        sums = np.append(0, np.cumsum(removed))
        columns = {n: without_words(texts, own.ends, own.starts, removed) if n == "text" else batch.column(n) for n in names}
        return pa.table(columns | {"n_words": np.diff(own.starts), "n_removed": np.diff(sums[own.starts])})

    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    both = blocks.select("block", "rows").groupBy("block").cogroup(repeats_elsewhere(blocks, kind).groupBy("block"))
    return both.applyInArrow(cut, schema)


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, and a checksum of the words that are left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = F.array_join(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), " ")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
