"""Near duplicates among embeddings: hyperplane signs, exact cosines, connected components.

Each table of random hyperplanes gives a vector a bucket, the signs of its products with them.
Vectors that share label and bucket in any table are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.components import connected_components
from linemill.llm.storage import read_table, small, stored

#: Buckets aim at so many vectors of the most frequent label; the number of hyperplanes follows.
BUCKET_VECTORS = 500
#: The greatest share of pairs at the threshold that no table brings together.
MOST_MISSED = 1e-4
#: Larger buckets are compared in pairs of blocks with about so many vectors.
BLOCK_VECTORS = 1000


def tables_for(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes in a table, and tables, for the most frequent label's number of vectors."""
    planes = max(4, math.ceil(math.log2(max(1, vectors / BUCKET_VECTORS))))
    same_bucket = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MOST_MISSED) / math.log(1 - same_bucket))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.stack([np.asarray(x, np.float64) for x in column.to_numpy(zero_copy_only=False)])


def link_embeddings(vectors: DataFrame, threshold: float = 0.93, seed: int = 11) -> DataFrame:
    """Add n_links, component_id and kept to ``vectors`` (vec_id, label, embedding).

    Vectors are linked if their labels are equal and not null and their cosine is at least
    ``threshold``. Null, empty and zero vectors and those with null or non-finite components link
    with nothing, and neither do vectors of different lengths. Rows that repeat a vector are linked
    with each other; a repeated vec_id counts each of its rows. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(
        vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("usable", usable & F.col("vec_id").isNotNull()),
        "vectors",
    )
    # equal vectors are compared once; each has as many links more as there are copies
    kinds = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("kind"), F.count("*").alias("copies"))
    kinds = stored(kinds.withColumn("size", F.size("embedding")), "kinds")
    most = kinds.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    planes, tables = tables_for(most, threshold)

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                normals = np.random.default_rng([seed, int(size)]).standard_normal((int(size), planes * tables))
                for at in range(0, part.num_rows, 1000):
                    own = part.slice(at, 1000)
                    bits = (_matrix(own.column("embedding")) @ normals > 0).reshape(own.num_rows, tables, planes)
                    keys = bits @ (1 << np.arange(planes, dtype=np.int64))
                    yield own.append_column("buckets", pa.array(list(keys), pa.list_(pa.int64())))

    schema = "label " + kinds.schema["label"].dataType.simpleString() + ", embedding array<double>, kind long, copies long, size int"
    hashed = stored(kinds.mapInArrow(signs, schema + ", buckets array<long>"), "hashed")
    spread = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    bucket = ["label", "size", "table", "bucket"]
    blocks = spread.groupBy(*bucket).count().where("count > 1")
    blocks = blocks.select(*bucket, F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("n_blocks"))
    # block i of a bucket meets each block j >= i in a group of its own
    block = F.pmod(F.xxhash64("kind", "table"), F.col("n_blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    dealt = spread.join(small(stored(blocks, "blocks")), bucket).withColumn("block", block).withColumn("meet", F.explode(meets))

    def compare(group: pa.Table) -> pa.Table:
        """Links first seen in this table: counts by vector, and a chain through each local component."""
        group = group.combine_chunks()
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        table = group["table"][0].as_py()
        unit = _matrix(group["embedding"].chunk(0))
        unit = unit / np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        kind, copies = group["kind"].to_numpy(), group["copies"].to_numpy()
        own, keys = group["block"].to_numpy(), np.stack(group["buckets"].to_numpy())
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        new = np.ones(len(a), bool)
        for t in range(table):  # a pair that shares an earlier bucket was counted there
            new &= keys[a, t] != keys[b, t]
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(kind)) + np.bincount(b, copies[a], len(kind))
        least = kind.copy()
        while True:
            low = np.minimum(least[a], least[b])
            after = least.copy()
            np.minimum.at(after, a, low)
            np.minimum.at(after, b, low)
            if (after == least).all():
                break
            least = after
        found = links > 0
        return pa.table({"kind": kind[found], "links": links[found].astype(np.int64), "least": least[found]})

    met = dealt.select(*bucket, "meet.i", "meet.j", "block", "embedding", "kind", "copies", "buckets")
    found = met.groupBy(*bucket, "i", "j").applyInArrow(compare, "kind long, links long, least long")
    found = stored(found, "found")
    components = connected_components(found.select(F.col("kind").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("kind").agg(F.sum("links").alias("links"))
    kinds = (
        kinds.drop("size").join(links, "kind", "left")
        .join(components.withColumnRenamed("node", "kind"), "kind", "left")
        .select(
            F.col("label").alias("l"), F.col("embedding").alias("e"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "kind").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")) & F.col("usable")
    return rows.join(kinds, same, "left").select(
        "vec_id", "label",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and verdict of every vector."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
