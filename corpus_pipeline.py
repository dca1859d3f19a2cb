"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns
of ``documents``. ``run`` writes each stage's rows and reads them again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.llm.mixing import mixed_documents
from linemill.llm.near_duplicates import keep_distinct_documents
from linemill.llm.packing import pack_documents
from linemill.llm.passages import remove_repeated_passages
from linemill.llm.quality import keep_good_documents
from linemill.llm.storage import read_table, stored
from linemill.llm.tokens import tokenizer_file

#: Executors that earlier stages have run on have less memory left, so this stage reads its texts in smaller blocks.
STAGE_BLOCK_BYTES = 3_000_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a rule."""
    return keep_good_documents(docs)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_distinct_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    left = remove_repeated_passages(docs, block_bytes=STAGE_BLOCK_BYTES)
    return left.where("n_removed < n_words or n_removed = 0").select(*docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
