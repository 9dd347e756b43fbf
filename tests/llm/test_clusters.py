"""Clusters of whole-number vectors against a plain computation."""

from __future__ import annotations

import hashlib

import numpy as np

from wattlake.llm.clusters import cluster_vectors

TYPES = "vec_id long, embedding array<float>, cluster int"


def plain(vectors: dict[int, np.ndarray], clusters: int) -> dict[int, tuple[int, int]]:
    whole = {i: np.floor(v.astype(np.float64) * 256).astype(np.int64) for i, v in vectors.items()}
    starts = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = np.array([whole[i] for i in starts])
    for turn in range(6):
        found = {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for i, v in whole.items()}
        if turn < 5:
            for k in range(len(centroids)):
                own = [whole[i] for i in whole if found[i][1] == k]
                if own:
                    centroids[k] = np.sum(own, axis=0) // len(own)
    return {i: (k, d) for i, (d, k) in found.items()}, centroids


def test_same_clusters_as_computed_plainly(spark):
    rng = np.random.default_rng(1)
    middles = rng.standard_normal((7, 64))
    vectors = {i: (middles[i % 7] + 0.3 * rng.standard_normal(64)).astype(np.float32) for i in range(300)}
    vectors |= {300 + i: vectors[i] for i in range(20)}
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [3e38] * 64)]
    rows = [(i, v.tolist(), 9) for i, v in vectors.items()] + [(i, v, 9) for i, v in odd]
    got = {r.vec_id: r for r in cluster_vectors(spark.createDataFrame(rows, TYPES)).collect()}
    want, centroids = plain(vectors, 40)
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    assert {r.inertia for r in got.values()} == {sum(d for _, d in want.values())}
    for r in got.values():
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], TYPES)).collect() == []
    one = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64, 0), (1, [0.5] * 64, 0), (None, [0.5] * 64, 0)], TYPES)).collect()
    assert [(r.cluster, r.distance) for r in one] == [(0, 0)] * 3
