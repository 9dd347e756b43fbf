"""k-means on whole-number vectors: most centroids are ruled out by a few rotated coordinates."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize

#: Rotated coordinates that are stored per vector.
LEADING = 16
#: Components stay below this in size, so that squared distances fit a long.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def usable(vector: Column, dims: int, scale: int) -> Column:
    """Whether a vector has ``dims`` components, all of them finite and below ``LARGEST`` once scaled."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & fine, F.lit(False))


def leading_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The directions in which all vectors differ most, as ``dims`` x ``LEADING`` orthonormal columns."""
    if len(vectors.take(2)) < 2:
        return np.eye(dims, min(LEADING, dims))
    rows = vectors.select(array_to_vector(F.col("whole").cast("array<double>")).alias("v"))
    axes = PCA(k=min(LEADING, dims), inputCol="v", outputCol="turned").fit(rows).pc.toArray()
    return np.linalg.qr(axes)[0]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def rotated(whole: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(leading, rest): coordinates along the ``axes``, and the length of what they leave out."""
    leading = whole @ axes
    return leading, np.sqrt(np.maximum((whole.astype(np.float64) ** 2).sum(axis=1) - (leading ** 2).sum(axis=1), 0))


def nearest_centroids(whole: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, distance): the nearest centroid of each vector by squared distance, the first of equals.

    The squared distance along the leading axes plus the squared difference of
    the remaining lengths is never above the true one.  The centroid that looks
    nearest is measured first; only those that may be as near are measured too,
    in whole numbers.
    """
    own, left = rotated(centroids, axes)
    squares = (leading ** 2).sum(axis=1) + rest ** 2
    bound = squares[:, None] + (own ** 2).sum(axis=1) + left ** 2 - 2 * (leading @ own.T) - 2 * rest[:, None] * left
    slack = 1e-9 * (squares[:, None] + (own ** 2).sum(axis=1) + left ** 2) + 1
    rows, guess = np.arange(len(whole)), bound.argmin(axis=1)
    measure = lambda at, cluster: ((whole[at] - centroids[cluster]) ** 2).sum(axis=1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[rows, guess] = measure(rows, guess)
    at, cluster = np.nonzero(bound - slack <= found[rows, guess][:, None])
    for i in range(0, len(at), 1 << 16):
        some = slice(i, i + (1 << 16))
        found[at[some], cluster[some]] = measure(at[some], cluster[some])
    nearest = found.argmin(axis=1)
    return nearest, found[rows, nearest]


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:vec_id`` has the smallest SHA-256; vectors without an id come last, copies in order of value."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    return np.array([r.whole for r in vectors.orderBy(order, "whole").limit(clusters).select("whole").collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per usable row of ``vectors(vec_id, embedding)``.

    Components become whole numbers: ``scale`` times their value, rounded down.
    Each round gives every vector to its nearest centroid by squared distance,
    the first of equals, and moves a centroid to its vectors' mean, rounded
    down; empty ones stay.  All of this is exact, so reruns agree.

    Left out are vectors that are NULL, have another length than ``dims``, hold
    a NULL or a component that is not finite, or are so large that squared
    distances would not fit a long.  Repeated rows count each.  Fewer vectors
    than ``clusters`` give as many centroids; an empty table gives an empty
    result.

    Only centroids and their sums, ``clusters`` x ``dims`` numbers, reach the
    driver.
    """
    names = ["vec_id", "whole", "leading", "rest"]
    good = vectors.filter(usable(F.col("embedding"), dims, scale))
    whole = materialize(good.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("whole")), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed).reshape(-1, dims)
    axes = leading_axes(whole, dims)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leading, rest = rotated(_matrix(batch.column("whole"), np.int64), axes)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * leading.shape[1]
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, leading.ravel()), rest], names)

    stored = materialize(whole.mapInArrow(turn, "vec_id long, whole array<int>, leading array<double>, rest double"), "rotated-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                whole = _matrix(batch.column("whole"), np.int64)
                yield batch, whole, *nearest_centroids(whole, _matrix(batch.column("leading"), np.float64), batch.column("rest").to_numpy(), centroids, axes)

    def sums(centroids: np.ndarray):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, whole, cluster, _ in assigned(batches, centroids):
                np.add.at(total, cluster, whole)
                count += np.bincount(cluster, minlength=len(centroids))
            some = np.flatnonzero(count)
            yield pa.record_batch([some.astype(np.int32), count[some], *total[some].T], ["cluster", "n", *(f"c{i}" for i in range(dims))])
        return read

    def label(centroids: np.ndarray):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, _, cluster, distance in assigned(batches, centroids):
                yield pa.record_batch([batch.column("vec_id"), cluster.astype(np.int32), distance], ["vec_id", "cluster", "distance"])
        return read

    columns = ["n", *(f"c{i}" for i in range(dims))]
    for _ in range(rounds if len(centroids) else 0):
        parts = stored.mapInArrow(sums(centroids), "cluster int, " + ", ".join(f"{c} long" for c in columns))
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in columns)).collect():
            centroids[row.cluster] = [row[c] // row.n for c in columns[1:]]

    found = materialize(stored.mapInArrow(label(centroids), "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist()) if i in inertia]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
