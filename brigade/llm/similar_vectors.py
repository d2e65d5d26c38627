"""Near-duplicate vectors, found by comparing all vectors with the same label.

Equal ones are joined first. The vectors of a label lie in shards of bounded
size. Each pair of shards is compared in full by matrix products: at this size
that takes a tenth of the time of a search graph, and it misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.components import smallest_reachable
from brigade.session import checkpointed
from brigade.sources.tables import table_path

LEAST_COSINE = 0.98
SHARD_VECTORS = 10_000
#: Vectors that are compared with a shard at once.
AT_ONCE = 256


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    x = _matrix(vectors)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (row of x, row of y) with a cosine of at least ``least``, in
    blocks of bounded size and ordered by the row of x."""
    for at in range(0, len(x), AT_ONCE):
        row, other = np.nonzero(x[at : at + AT_ONCE] @ y.T >= least)
        yield at + row, other


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that the pairs (a, b), ordered by a, connect the same root."""
    for part in np.split(np.arange(len(a)), np.flatnonzero(a[1:] != a[:-1]) + 1):
        if len(part) and (root[b[part]] != root[a[part[0]]]).any():
            together = np.unique(root[np.append(b[part], a[part[0]])])
            root[np.isin(root, together)] = together[0]


def close_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of one label.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, the own included) and kept, which is
    true for one vector of each component. Vectors without a label, null or
    zero ones and those with null or non-finite components have no links.
    Vectors of different length are never linked. Rows with the same vec_id are
    one vector with several embeddings. Other columns are ignored."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), "label")
    usable = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    usable = usable.withColumn("kind", F.xxhash64("label", F.size("embedding")))
    copies = checkpointed(usable.groupBy("kind", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))
    # One row a label.
    shards = copies.groupBy("kind").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    placed = copies.join(shards, "kind").withColumn("shard", F.pmod(F.xxhash64("first"), "shards").cast("int"))

    # Every shard meets each shard of its label once, itself included.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select(
        "kind", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "shard", "first", "n", "embedding"
    )

    def compare(rows: pa.Table) -> pa.Table:
        x, shard, ids, counts = _units(rows["embedding"]), rows["shard"].to_numpy(), rows["first"].to_numpy(), rows["n"].to_numpy()
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        one, two = np.flatnonzero(shard == low), np.flatnonzero(shard == high)
        # Copies of a vector link with it, at any limit.
        links = counts - 1.0 if low == high else np.zeros(len(ids))
        root = np.arange(len(ids))
        for row, other in close_pairs(x[one], x[two], least):
            a, b = one[row], two[other]
            apart = a != b
            a, b = a[apart], b[apart]
            links += np.bincount(a, counts[b], len(ids))
            if low != high:
                links += np.bincount(b, counts[a], len(ids))
            _join(root, a, b)
        return pa.table([rows["first"], pa.array(links.astype(np.int64)), pa.array(ids[root])], names=["first", "n_links", "other"])

    found = checkpointed(met.groupBy("kind", "low", "high").applyInArrow(compare, "first bigint, n_links bigint, other bigint"))
    counts = found.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    components = smallest_reachable(found.select(F.col("first").alias("a"), F.col("other").alias("b")))
    grouped = counts.join(components, F.col("first") == F.col("node"), "left").select("first", "n_links", F.coalesce("component", "first").alias("component_id"))
    members = usable.join(copies, ["kind", "embedding"]).select("vec_id", "first").join(grouped, "first").select("vec_id", "n_links", "component_id")
    one_each = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.join(one_each, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links to near-duplicates with the same label."""
    return close_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
