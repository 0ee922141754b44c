"""Clusters of whole-number vectors around centroids, with exact distances and exact means.

Most centroids are ruled out for a vector without a look at its components. A few pivots span a simplex, and the
distances of a vector to them place it, as the apex over that base, in a space with one dimension for each pivot. There the
Euclidean distance between two apexes is a lower bound of the true distance, and with the last coordinate of one of them
negated it is an upper bound. A vector's apex is computed once and stored; a round only places the centroids. Those whose
lower bound isn't above the smallest upper bound are then compared in whole numbers.

The pivots are the centroids after the first round: later ones stay near the space that these span, which keeps the
bounds close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.session import materialize

PIVOTS = 16
#: Error allowed to the bounds, and least height of a pivot over those before it, both as parts of the largest distance.
SLACK, HEIGHT = 1e-4, 0.1
#: Vectors handled at once.
BLOCK = 8192


class Simplex:
    """Places vectors by their distances to pivots."""

    def __init__(self, pivots: np.ndarray):
        pivots = pivots.astype(np.float64)
        self.scale = max((np.linalg.norm(pivots - p, axis=1).max() for p in pivots), default=0.0)
        self.pivots, self.base = pivots[:1], np.zeros((0, 0))
        for pivot in pivots[1:]:
            place = self.apex(pivot[None])[0]
            if len(self.pivots) < PIVOTS and place[-1] > HEIGHT * self.scale:  # else the pivots so far nearly span it
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), place])
                self.pivots = np.vstack([self.pivots, pivot])

    def apex(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates over the base, and the height above it as the last one."""
        vectors = vectors.astype(np.float64)
        squared = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        # the pivots' own places are the rows of a triangular matrix, the first pivot's the origin
        right = (squared[:, :1] - squared[:, 1:] + (self.base**2).sum(axis=1)) / 2
        flat = np.linalg.solve(self.base, right.T).T if len(self.base) else right
        height = np.sqrt(np.maximum(squared[:, :1] - (flat**2).sum(axis=1, keepdims=True), 0))
        return np.hstack([flat, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on a tie."""
    places = simplex.apex(centroids)
    flat = (apexes[:, None, :-1] - places[:, :-1]) ** 2
    flat, high, low = flat.sum(axis=2), apexes[:, -1:], places[:, -1]
    least, most = np.sqrt(flat + (high - low) ** 2), np.sqrt(flat + (high + low) ** 2)
    sure = most.min(axis=1, keepdims=True)
    open_ = least <= sure + SLACK * (sure + simplex.scale)
    best, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, i])
        exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        nearer = exact < distance[rows]
        best[rows[nearer]], distance[rows[nearer]] = i, exact[nearer]
    return best, distance


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)


def _place(batches: Iterator[pa.RecordBatch], simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch, vectors in _blocks(batches):
        apexes = simplex.apex(vectors)
        held = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1], apexes.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, held], ["id", "vector", "apex"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple]:
    for batch, vectors in _blocks(batches):
        stored = "apex" in batch.schema.names
        apexes = batch.column("apex").flatten().to_numpy().reshape(len(vectors), -1) if stored else simplex.apex(vectors)
        yield batch, vectors, *nearest(vectors, apexes, centroids, simplex)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each cluster in a partition."""
    many, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, vectors, best, _ in _assign(batches, centroids, simplex):
        many += np.bincount(best, minlength=len(centroids))
        for i in np.unique(best):
            total[i] += vectors[best == i].sum(axis=0)
    held = pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1], total.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(many), held], ["cluster", "many", "total"])


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[pa.RecordBatch]:
    for batch, _, best, distance in _assign(batches, centroids, simplex):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])


def _means(vectors: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The rounded-down mean of each cluster's vectors; a cluster without any keeps its centroid."""
    parts = vectors.mapInArrow(partial(_sums, centroids=centroids, simplex=simplex), "cluster long, many long, total array<long>")
    sums = parts.where("many > 0").select("cluster", "many", F.posexplode("total").alias("at", "value")).groupBy("cluster", "at").agg(
        F.sum("many").alias("many"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    out = centroids.copy()
    for row in sums.collect():  # a row for each component of each centroid
        out[row["cluster"], row["at"]] = int(row["value"]) // row["many"]
    return out


def whole_vectors(vectors: DataFrame, size: int, scale: int = 1024) -> DataFrame:
    """Components of ``vector`` as whole numbers, ``floor(scale * x)``.

    Rows whose vector hasn't ``size`` components, or holds a null or a number that isn't finite, are left out. Components
    must be small enough for squared distances to fit 64 bits; a larger one stops the job with an error.
    """
    vector = F.col("vector").cast("array<double>")
    usable = (F.size("vector") == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    most = 2 ** ((62 - size.bit_length()) // 2 - 1)
    fits = F.when(F.forall(vector, lambda x: F.abs(x * scale) < most), vector).otherwise(F.raise_error(F.lit("vector component too large")))
    return vectors.where(usable).select("id", F.transform(fits, lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Cluster rows of ``id`` and ``vector`` (whole numbers, all of one length): ``id, cluster, distance, centroid, cluster_inertia, inertia``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``; of fewer vectors, all. Each round
    assigns every vector to the nearest centroid (the smaller number on a tie) and moves the centroids to the means, rounded
    down. Distances are squared; the inertias are their sums over the cluster and over all. Equal rows count each; an
    empty table gives an empty one.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("id", "vector"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.select(order.alias("order"), "vector").where("order is not null").orderBy("order", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64)
    if len(centroids):
        simplex = Simplex(centroids)
        for i in range(rounds):
            moved = _means(vectors, centroids, simplex)
            still = np.array_equal(moved, centroids)
            centroids = moved
            if still:  # the rounds left would change nothing
                break
            if i == 0:
                simplex = Simplex(centroids)
                vectors = materialize(vectors.mapInArrow(partial(_place, simplex=simplex), "id long, vector array<int>, apex array<double>"), "apexes")
        members = vectors.mapInArrow(partial(_members, centroids=centroids, simplex=simplex), "id long, cluster int, distance long")
    else:
        members = vectors.selectExpr("id", "0 as cluster", "0L as distance")
    members = materialize(members, "members")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # at most k rows, as the next frame
    where = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    total = members.agg(F.sum("distance").alias("inertia"))
    about = where.join(sums, "cluster").join(F.broadcast(total))
    return members.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def embedding_clusters(spark, folder: str) -> DataFrame:
    """Eight clusters of the embeddings of 64 components, with a digest of each one's centroid."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return clustered(whole_vectors(vectors, 64)).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
