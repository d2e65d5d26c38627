"""Exact nearest-neighbour search with a Voronoi join.

Pivots divide the vectors into cells, each with a count and a radius. A
query's scores in its own cell give a bound for its k-th best score. Another
cell can only matter if its pivot's score and radius allow a better one, so a
query is copied to those cells alone and solved there. Cells with many vectors
are split into blocks, each of which fits into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.session import checkpointed
from brigade.sources.tables import table_path

NEIGHBOURS = 5
MOST_PIVOTS = 1024
#: Vectors for a pivot, on average, until there are MOST_PIVOTS.
CELL_VECTORS = 1_000
#: Vectors in a block, on average, of a cell that has more.
BLOCK_VECTORS = 20_000
SCALE = 256
#: More than the relative error of a sum of products in double precision.
ROUNDING = 1e-12


def scaled_integers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``point``, the vector in whole steps of 1 / ``scale``.

    Vectors that are null or hold null or non-finite components are left out.
    Those shorter than the longest one go on with zeros."""
    usable = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size("embedding"))
    return usable.select(F.col("vec_id").cast("bigint"), F.concat(steps, padding).alias("point"))


def _whole(points: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """Points as rows of whole numbers."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def _matrix(points: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """Points as rows in double precision, for fast products."""
    return _whole(points).astype(np.float64)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers.

    Doubles are faster and exact as long as no sum can pass 2^53."""
    own, other = queries.astype(np.float64), data.astype(np.float64)
    if np.abs(own).max(initial=0) * np.abs(other).sum(axis=1).max(initial=0) < 2**53:
        return (own @ other.T).astype(np.int64)
    return queries @ data.T


def _best(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Each query's k best scores in the data; ties go to the smaller vec_id."""
    data = data.sort_by("vec_id")
    ids, own = data["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    points = _whole(data["point"])
    most = min(k, len(ids))
    rows: list[list[np.ndarray]] = [[], [], []]
    step = max(1, 20_000_000 // max(1, len(ids)))
    for at in range(0, len(own), step):
        some = own[at : at + step]
        scores = _scores(_whole(queries["point"].slice(at, step)), points)
        itself = some[:, None] == ids
        if np.abs(scores.astype(np.float64)).max(initial=0) * len(ids) < 2**62:
            # One number orders by score first and by vec_id next.
            order = scores * len(ids) + np.arange(len(ids))[::-1]
            order[itself] = np.iinfo(np.int64).min
            top = np.argpartition(order, len(ids) - most, axis=1)[:, -most:]
        else:
            # The row itself comes last, and ids are in order already. ~x turns the order round without overflow.
            top = np.stack([np.lexsort((~row, mine))[:most] for row, mine in zip(scores, itself, strict=True)])
        valid = ~np.take_along_axis(itself, top, 1)
        rows[0].append(np.repeat(some, valid.sum(axis=1)))
        rows[1].append(ids[top[valid]])
        rows[2].append(np.take_along_axis(scores, top, 1)[valid])
    return pa.table([np.concatenate(r) if r else np.zeros(0, np.int64) for r in rows], names=["query_id", "vec_id", "score"])


FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def _solve(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The best scores of queries and data that share a cell and block."""

    def solve(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        return _best(some, others, k)

    return queries.groupBy("cell", "block").cogroup(data.groupBy("cell", "block")).applyInArrow(solve, FOUND_SCHEMA)


def nearest_neighbours(points: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``points`` (vec_id, point) with the highest inner
    product for each of ``queries`` (the same columns): query_id, rank, vec_id
    and score.

    A row is never its own query's neighbour, nor are rows with the same
    vec_id. A query that repeats a vec_id counts once. With fewer than ``k``
    other rows all of them return; ties go to the smaller vec_id."""
    spark = points.sparkSession
    n = points.count()
    most = min(MOST_PIVOTS, max(1, n // CELL_VECTORS))
    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = np.unique(np.array([row.point for row in chosen], np.float64), axis=0)
    squares = (pivots**2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["point"])
            apart = (own**2).sum(axis=1)[:, None] + squares - 2 * own @ pivots.T
            cell = apart.argmin(axis=1)
            # Never too short, however large the numbers that were rounded.
            rounding = ROUNDING * ((own**2).sum(axis=1) + squares[cell])
            distance = np.sqrt(np.maximum(apart[np.arange(len(own)), cell], 0) + rounding)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], pa.array(cell, pa.int32()), pa.array(distance)], names=["vec_id", "point", "cell", "distance"])

    schema = "vec_id bigint, point array<bigint>, cell int, distance double"
    placed = checkpointed(points.select("vec_id", "point").mapInArrow(assign, schema))
    # A row for each pivot at most.
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), int)
    for row in cells:
        radius[row.cell], blocks[row.cell] = row.radius, -(-row.n // BLOCK_VECTORS)
    split = F.element_at(F.lit(blocks.tolist()), F.col("cell") + 1)
    data = placed.select("cell", F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("block"), "vec_id", "point")

    one_each = queries.groupBy(F.col("vec_id").alias("vec_id")).agg(F.min("point").alias("point"))
    asked = one_each.mapInArrow(assign, schema).select("cell", F.col("vec_id").alias("query_id"), "point")
    in_cell = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(F.lit(np.maximum(blocks, 1).tolist()), F.col("cell") + 1) - 1)))
    nearby = checkpointed(_solve(in_cell, data, k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = nearby.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k).select("query_id", F.col("score").alias("bound"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of a query for each block that may hold a better score."""
        for batch in batches:
            own = _matrix(batch["point"])
            # By Cauchy-Schwarz no vector of a cell scores more than this; the last terms cover rounding.
            length = np.sqrt((own**2).sum(axis=1))[:, None]
            most = own @ pivots.T + length * np.maximum(radius, 0) + ROUNDING * length * (np.sqrt(squares) + np.maximum(radius, 0)) + 1
            needed = (most >= batch["bound"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()[:, None]) & (blocks > 0)
            needed[np.arange(len(own)), batch["cell"].to_numpy()] = False
            query, cell = np.nonzero(needed)
            query, cell = np.repeat(query, blocks[cell]), np.repeat(cell, blocks[cell])
            first = np.r_[True, (query[1:] != query[:-1]) | (cell[1:] != cell[:-1])] if len(query) else np.zeros(0, bool)
            at = np.arange(len(query))
            block = at - np.maximum.accumulate(np.where(first, at, 0)) if len(query) else at
            for part in range(0, len(query), 10_000):
                some = slice(part, part + 10_000)
                rows = batch.take(pa.array(query[some]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[some], pa.int32()), pa.array(block[some], pa.int32()), rows["query_id"], rows["point"]], names=["cell", "block", "query_id", "point"]
                )

    copies = asked.join(bounds, "query_id", "left").select("query_id", "point", "cell", "bound").mapInArrow(spread, "cell int, block int, query_id bigint, point array<bigint>")
    found = nearby.unionByName(_solve(copies, data, k))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    points = scaled_integers(spark.read.parquet(table_path(sf_dir, "embeddings")))
    return nearest_neighbours(points, points.where(F.col("vec_id") % 50 == 0))
