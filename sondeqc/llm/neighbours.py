"""Nearest vectors by inner product: int8 tiles with error bounds first, exact scores for what they leave open.

Queries and candidates are dealt into blocks of bounded size, and a task multiplies one block of each. The
vectors are rounded to 8 bits for that, and the rounding error of each product has a bound (Cauchy-Schwarz).
Only candidates whose highest possible score reaches the query's k-th highest certain one are computed again in
double precision, so the result is exact.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates, and candidates multiplied at once.
QUERY_BLOCK, BLOCK, TILE = 2048, 16384, 1024


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers up to 127, the scale to multiply them by, the length of each vector and of its rounding error."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors - whole * scale, axis=1)


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.astype(np.float64).reshape(len(ids), -1)


def _tile(queries: tuple, candidates: tuple, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, places of the candidates that may be among its k nearest of this tile. ``own`` marks what doesn't count."""
    (qi, qs, qn, qe), (ci, cs, cn, ce) = queries, candidates
    # products of 8-bit numbers are whole and small, which 32-bit floating point adds without error
    about = (qi.astype(np.float32) @ ci.astype(np.float32).T) * qs[:, None] * cs[None, :]
    # |qc - q'c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for the rounding of these sums themselves
    slack = (qe[:, None] * cn[None, :] + (qn + qe)[:, None] * ce[None, :]) + 1e-6 * qn[:, None] * cn[None, :]
    low, high = (np.where(own, -np.inf, x) for x in (about - slack, about + slack))
    sure = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    return [np.flatnonzero(row) for row in (high >= sure[:, None]) & ~own]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates of largest inner product for each query: ``query_id, rank, id, score``.

    Both frames have ``id`` and ``vector``. Ranks start at 1; of equal scores the smaller id comes first. A
    candidate with the query's own id isn't counted. Vectors that are null, zero, or hold null or
    non-finite numbers take no part, and only vectors of the same length are compared.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector").cast("array<double>")
        big = F.lit(float("inf"))
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big)) & F.exists(vector, lambda x: x != 0)
        return df.select(F.col("id").cast("long"), vector.alias("vector")).where("id is not null").where(good)

    queries, candidates = usable(queries), usable(candidates)
    many = [max(1, ceil(df.count() / size)) for df, size in ((queries, QUERY_BLOCK), (candidates, BLOCK))]

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Put each vector into one of its own blocks, once for each block it is compared with."""
        df = df.withColumns({"size": F.size("vector"), own: F.pmod(F.xxhash64("id"), F.lit(blocks))})
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            query_ids, q = _vectors(left)
            ids, c = _vectors(right)
            heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
            rounded = _rounded(q)
            for at in range(0, len(ids), TILE):
                tile, tile_ids = c[at : at + TILE], ids[at : at + TILE]
                for i, open_ in enumerate(_tile(rounded, _rounded(tile), query_ids[:, None] == tile_ids, k)):
                    scores = (tile[open_] * q[i]).sum(axis=1)  # row by row, so equal vectors get equal scores
                    best = np.lexsort((tile_ids[open_], -scores))[:k]
                    for pair in zip(scores[best].tolist(), (-tile_ids[open_[best]]).tolist()):
                        if len(heaps[i]) < k:
                            heapq.heappush(heaps[i], pair)
                        elif heapq.heappushpop(heaps[i], pair) == pair:
                            break
            for query, heap in zip(query_ids.tolist(), heaps):
                found["query_id"] += [query] * len(heap)
                found["id"] += [-i for _, i in heap]
                found["score"] += [s for s, _ in heap]
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "id": pa.array(found["id"], pa.int64()), "score": pa.array(found["score"], pa.float64())})

    keys = ["size", "query_block", "block"]
    left = dealt(queries, "query_block", many[0], "block", many[1]).groupBy(*keys)
    right = dealt(candidates, "block", many[1], "query_block", many[0]).groupBy(*keys)
    best = left.cogroup(right).applyInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
