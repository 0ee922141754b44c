"""Clustering against a plain version of its rule, and the bounds against true distances."""

import hashlib
from math import floor

import numpy as np
import pytest

from sondeqc.llm.clusters import SLACK, Simplex, clustered, nearest, whole_vectors


def plain(vectors, k, rounds):
    """``{id: (cluster, distance)}`` and the centroids, in Python's whole numbers."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        best = assign()
        for j in range(len(centroids)):
            own = [vectors[i] for i, (_, at) in best.items() if at == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (j, d) for i, (d, j) in assign().items()}, centroids


@pytest.mark.parametrize("seed", range(20))
def test_bounds_hold_and_keep_the_nearest(seed):
    rng = np.random.default_rng(seed)
    size = rng.choice([1, 2, 5, 64])
    centroids = rng.integers(-900, 900, (rng.integers(1, 12), size))
    centroids[rng.integers(len(centroids))] = centroids[0]  # equal pivots span nothing new
    vectors = np.vstack([rng.integers(-1000, 1000, (300, size)), centroids])
    for simplex in (Simplex(centroids), Simplex(centroids[:2])):
        a, b = simplex.apex(vectors), simplex.apex(centroids)
        true = np.linalg.norm(vectors[:, None] - centroids[None], axis=2)
        flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
        slack = SLACK * (true + simplex.scale) + 1e-9
        assert (np.sqrt(flat + (a[:, -1:] - b[:, -1]) ** 2) <= true + slack).all()
        assert (np.sqrt(flat + (a[:, -1:] + b[:, -1]) ** 2) >= true - slack).all()
        exact = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, distance = nearest(vectors, a, centroids, simplex)
        assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


@pytest.mark.parametrize("k, rounds, n", [(8, 10, 120), (3, 1, 40), (8, 10, 3), (5, 0, 20)])
def test_equals_plain_rule(spark, k, rounds, n):
    rng = np.random.default_rng(n)
    centers = rng.integers(-600, 600, (6, 4))
    vectors = {i: (centers[i % 6] + rng.integers(-150, 150, 4)).tolist() for i in range(n)}
    vectors[n] = vectors[0]  # a tie between equal vectors
    found = clustered(spark.createDataFrame(list(vectors.items()), "id long, vector array<int>"), k, rounds).collect()
    want, centroids = plain(vectors, k, rounds)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found} == want and len(found) == len(vectors)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.0004]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []), (8, [-1.0, 0.9999])]
    found = whole_vectors(spark.createDataFrame(rows, "id long, vector array<float>"), 2).collect()
    assert {r["id"]: r["vector"] for r in found} == {1: [512, -1], 8: [-1024, floor(1024 * np.float64(np.float32(0.9999)))]}
    assert clustered(whole_vectors(spark.createDataFrame([], "id long, vector array<float>"), 2)).count() == 0
    with pytest.raises(Exception, match="too large"):
        whole_vectors(spark.createDataFrame([(1, [1e30, 0.0])], "id long, vector array<float>"), 2).collect()
