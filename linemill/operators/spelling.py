"""Texts that differ by one typing error, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(df: DataFrame, text: str) -> DataFrame:
    """Pairs of different texts (a < b) that one inserted, deleted or replaced character turns into each other.

    Such texts are equal once at most one character is left out of each. So every text is listed under itself
    and under all its forms with one character less, as hashes, and only texts listed together are compared. Few
    different texts can share a form, so no group grows with the table. Repeated texts count once; NULL is no text.
    """
    texts = df.select(F.col(text).alias("text")).where(F.col("text").isNotNull()).distinct()
    without = lambda i: F.xxhash64(F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, F.length("text"))))
    # the place after the last character leaves out none
    forms = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("text") + 1), without))
    listed = texts.select("text", F.explode(forms).alias("form"))
    pairs = listed.select("form", F.col("text").alias("a")).join(listed.select("form", F.col("text").alias("b")), "form")
    pairs = pairs.where("a < b").select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b", 1) == 1)
