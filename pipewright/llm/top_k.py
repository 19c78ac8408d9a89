"""Exact top-k search by inner product, column by column with branch and bound.

Vectors are turned into whole numbers and laid out vertically: one row for each dimension.
A query adds up products over a block of dimensions at a time. What the remaining
dimensions can still add is at most the product of the remaining lengths, so candidates
that can no longer reach the k-th best score are dropped and the rest are compacted
before the next block.

Queries and candidates meet in tiles of bounded size, one task group each; only the k best
of each tile go on. Vectors travel as they are in the table, half as wide as the whole
numbers made of them in the tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions added up between two prunings.
DIMENSIONS = 16
#: Vectors in one tile, about.
QUERY_ROWS, CANDIDATE_ROWS = 16384, 32768


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that are complete and finite."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select("vec_id", "embedding")


def matrix(table: pa.Table, scale: float) -> np.ndarray:
    """floor(scale * x) of each component in a tile, one row for each dimension."""
    column = table["embedding"].combine_chunks()
    numbers = column.flatten().to_numpy().reshape(len(column), -1).T.astype("float64", order="C")
    numbers *= scale
    return np.floor(numbers, out=numbers)


def rest_lengths(vectors: np.ndarray) -> np.ndarray:
    """Row b: the vectors' lengths over all dimensions from block b on."""
    squares = np.add.reduceat(vectors**2, np.arange(0, len(vectors), DIMENSIONS), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(vectors.shape[1])]))


def best_of(query: np.ndarray, lengths: np.ndarray, vectors: np.ndarray, rests: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int):
    """Positions and scores of the k best ``allowed`` vectors, ties to the smaller id."""
    alive, sums, least = allowed, np.zeros(len(allowed)), -np.inf
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        rows = slice(start, start + DIMENSIONS)
        sums = sums + query[rows] @ (vectors[rows] if len(alive) == vectors.shape[1] else vectors[rows][:, alive])
        if block == 0 and len(alive) > k:
            leaders = alive[np.argpartition(-sums, k - 1)[:k]]
            least = (query @ vectors[:, leaders]).min()
        # The bound is rounded up a little, so that no candidate is lost to floating point.
        keep = sums + lengths[block + 1] * rests[block + 1][alive] * (1 + 1e-9) + 1e-6 >= least
        alive, sums = alive[keep], sums[keep]
    order = np.lexsort((ids[alive], -sums))[:k]
    return alive[order], sums[order]


def top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: float = 256.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best inner products for each vec_id divisible by ``every``.

    Scores are exact whole numbers as long as they stay below 2^53; ties go to the smaller
    vec_id. All rows are candidates, except those with the query's own id. Rows without an
    id and vectors that are null, empty or hold null or non-finite components take no part,
    and only vectors of one length are compared. Rows that repeat an id are ranked one by
    one; a repeated query asks with the least of its vectors.
    """
    vectors = usable_vectors(embeddings).withColumn("dims", F.size("embedding"))
    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = queries.withColumn("dims", F.size("embedding"))
    rows = embeddings.select("vec_id").count()
    query_tiles, tiles = 1 + rows // every // QUERY_ROWS, 1 + rows // CANDIDATE_ROWS

    def tiled(side: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        placed = side.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_tiles)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1)))).withColumn(other, F.col(other).cast("long"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            asked, vectors = matrix(left, scale), matrix(right, scale)
            lengths, rests = rest_lengths(asked), rest_lengths(vectors)
            ids = right["vec_id"].to_numpy()
            for i, query_id in enumerate(left["vec_id"].to_pylist()):
                others = np.flatnonzero(ids != query_id)
                best, scores = best_of(asked[:, i], lengths[:, i], vectors, rests, others, ids, k)
                found += [(query_id, v, int(s)) for v, s in zip(ids[best].tolist(), scores.tolist(), strict=True)]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    keys = ("dims", "query_tile", "tile")
    left = tiled(queries, "query_tile", query_tiles, "tile", tiles).groupBy(*keys)
    right = tiled(vectors, "tile", tiles, "query_tile", query_tiles).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
