"""Approximate nearest neighbours: inverted lists read by an adaptive dimension scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import materialize

#: Rows of the sample that the lists are fitted on.
SAMPLE = 20_000
#: Vectors, or queries, that one task holds against each other.
BLOCK = 4096
#: Dimensions read between two tests, and how sure a test must be.
STEP, SURENESS = 16, 2.1


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one of them is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes each as long as the ``longest``.

    Among vectors of one length, the nearest have the largest inner products.
    """
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - squares, 0)).astype(vectors.dtype)])


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of a sample, from a fixed random start."""
    centres = sample[np.random.default_rng(7).choice(len(sample), min(lists, len(sample)), replace=False)].astype(np.float64)
    for _ in range(rounds):
        own = (sample @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def scan(query: np.ndarray, vectors: np.ndarray, norms: np.ndarray, least: float) -> np.ndarray:
    """Indexes of rotated ``vectors`` that may have an inner product of ``least`` or more with the rotated ``query``.

    Distances grow column block by column block.  A vector is given up as soon
    as its distance so far, scaled up to all dimensions, is beyond the distance
    that ``least`` allows by more than chance explains.
    """
    dims, left = len(query), np.arange(len(vectors))
    limit, sofar = query @ query + norms - 2 * least, np.zeros(len(vectors))
    for at in range(0, dims, STEP):
        sofar = sofar + ((vectors[left, at:at + STEP] - query[at:at + STEP]) ** 2).sum(axis=1)
        read = min(at + STEP, dims)
        near = sofar * (dims / read) <= limit * (1 + SURENESS / np.sqrt(read)) ** 2 if read < dims else sofar <= limit + 1e-5 * (1 + np.abs(limit))
        left, sofar, limit = left[near], sofar[near], limit[near]
    return left


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 1000, probe_share: float = 0.75) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query, ties to smaller ids.

    Both tables have (vec_id, embedding); a query never finds its own id.
    Vectors that are NULL, zero or not finite take no part.  Vectors with
    different numbers of components have no inner product, so each such length
    is searched by itself, one after the other.  Each row of a repeated
    ``vec_id`` is a vector, but none finds another row of its own id.
    ``score`` is exact, on the vectors as given; only which candidates are
    looked at is approximate.

    Every vector belongs to one of about rows / ``list_size`` lists, at most
    4,096; a query reads the best ``probe_share`` of them.  It starts with its
    best list and goes on with three times as many lists as it has read; the
    ``k``-th score so far is what vectors of the next lists have to reach.  Lists are fitted and
    ranked on vectors lifted to one length, so long vectors are found as well.
    Centres come from ``SAMPLE`` rows.  Of equal vectors only the first ``k`` + 1 can be found, so
    only these are listed.  Large lists are dealt in blocks.
    """
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<float>").alias("embedding")) \
        .filter(usable(F.col("embedding")) & F.col("query_id").isNotNull())
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for dims, rows, longest in good.groupBy(F.size("embedding").alias("dims")).agg(F.count(F.lit(1)), F.sqrt(F.max(square))).orderBy("dims").collect():
        own = F.size("embedding") == dims
        found = found.union(_nearest_of_length(good.filter(own), asked.filter(own), dims, rows, longest, k, list_size, probe_share))
    return found


def _nearest_of_length(good: DataFrame, asked: DataFrame, dims: int, rows: int, longest: float, k: int, list_size: int, probe_share: float) -> DataFrame:
    """:func:`nearest` among usable vectors of ``dims`` components, ``rows`` in number and no longer than ``longest``."""
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    sample = _matrix(sample.column("embedding"), dims)
    centres = fit_centres(lifted(sample, longest), min(4096, rows // list_size + 1))
    probes = int(np.ceil(probe_share * len(centres)))
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((dims, dims)))[0]
    shared = good.sparkSession.sparkContext.broadcast((centres, rotation))

    def assign(name: str, begin: int, end: int):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres = shared.value[0]
            for batch in batches:
                found = _matrix(batch.column("embedding"), dims)
                if name == "query_id":  # a query's length does not change the order of its inner products
                    found = found * (longest / np.linalg.norm(found.astype(np.float64), axis=1, keepdims=True))
                fit = lifted(found, longest) @ centres.T - (centres ** 2).sum(axis=1) / 2
                best = np.argsort(-fit, axis=1, kind="stable")[:, begin:end] if end > 1 else fit.argmax(axis=1)[:, None]
                rows = pa.array(np.repeat(np.arange(len(batch)), best.shape[1]))
                yield pa.record_batch([*(x.take(rows) for x in batch.columns), best.ravel().astype(np.int32)], [*batch.schema.names, "list"])
        return read

    def search(members: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(members) or not len(queries):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], ["query_id", "vec_id", "score"])
        rotation = shared.value[1]
        ids, exact = members.column("vec_id").to_numpy(), _matrix(members.column("embedding"), dims).astype(np.float64)
        order = np.argsort(ids)
        ids, exact = ids[order], exact[order]
        turned = (exact @ rotation).astype(np.float32)
        norms = (exact ** 2).sum(axis=1)
        head = max(4 * k, 1)
        found = []
        for query_id, least, vector in zip(queries.column("query_id").to_numpy(), queries.column("least").to_numpy(), _matrix(queries.column("embedding"), dims).astype(np.float64)):
            known = 0 if np.isfinite(least) else head  # without a score to reach, some vectors are read whole to get one
            first = np.flatnonzero(ids[:known] != query_id)
            scores = exact[first] @ vector
            reach = np.partition(scores, -k)[-k] if len(scores) >= k else least
            if np.isfinite(reach):
                more = known + scan((vector @ rotation).astype(np.float32), turned[known:], norms[known:], reach)
            else:
                more = np.arange(known, len(ids))
            more = more[ids[more] != query_id]
            near = np.concatenate([first, more])
            scores = np.concatenate([scores, exact[more] @ vector])
            top = np.argsort(-scores, kind="stable")[:k]
            top = top[scores[top] >= least]
            found.append((np.full(len(top), query_id), ids[near[top]], scores[top]))
        return pa.table([np.concatenate([f[i] for f in found]) for i in range(3)], ["query_id", "vec_id", "score"])

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    members = materialize(good.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).drop("_copy")
                          .mapInArrow(assign("vec_id", 0, 1), "vec_id long, embedding array<float>, list int"), "listed-vectors")
    cut = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    keys = ["list", "part", "turn"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = good.sparkSession.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    begin, end = 0, 1
    while begin < probes:
        reached = best.filter(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        probing = (asked.join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
                   .mapInArrow(assign("query_id", begin, min(end, probes)), "query_id long, embedding array<float>, least double, list int"))
        blocks = F.broadcast(cut(members, "parts").join(cut(probing, "turns"), "list"))
        deal = lambda df, own, other, key: (df.join(blocks, "list").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
                                            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("parts", "turns"))
        pairs = deal(members, "part", "turn", "vec_id").groupBy(*keys).cogroup(deal(probing, "turn", "part", "query_id").groupBy(*keys))
        found = best.drop("rank").union(pairs.applyInArrow(search, "query_id long, vec_id long, score double"))
        best = materialize(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "nearest-so-far")
        begin, end = end, 4 * end
    return best.select("query_id", "rank", "vec_id", "score")
