"""Near-duplicate detection by MinHash: a forest of sorted signature orders."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.words import mix, shingle_sets
from wattlake.session import materialize

#: Values of a signature, one byte each.
VALUES = 64
#: Orders that the signatures are sorted in; order ``t`` starts at value ``t * VALUES / TREES``.
TREES = 16
#: Neighbours before and after it that a signature is compared with in each order.
REACH = 32
#: First values that the sets of a region have in common.
REGION = 3
#: Shingles that are hashed at once.
BLOCK = 1 << 16
#: Up to so many wanted sets (16 bytes each) are sent to all stored sets; beyond, the sets are shuffled to them.
BROADCAST_ROWS = 1_000_000
_ODD = np.random.default_rng(5).integers(1, 1 << 62, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``VALUES`` bytes per set: of each hash function's smallest value the last byte."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), VALUES), np.uint8)
    for i, odd in enumerate(_ODD):
        out[:, i] = np.minimum.reduceat(flat * odd, starts).astype(np.uint8)
    return out


def signed_sets(docs: DataFrame, words: int) -> DataFrame:
    """(row, doc_id, n_shingles, node, signature, tokens) per document.

    ``node`` names the set.  A task gives ``signature`` and ``tokens``, the set
    itself, only with the first row that has the set.
    """
    names = ["doc_id", "n_shingles", "node", "signature", "tokens"]

    def pack(ids: pa.Array, sizes: list[int], sets: list[np.ndarray], new: list[bool], nodes: list[int]) -> pa.RecordBatch:
        fresh = [s for s, n in zip(sets, new) if n]
        signed = iter([s.tobytes() for s in signatures(fresh)] if fresh else [])
        ends = np.cumsum([0, *(len(s) if n else 0 for s, n in zip(sets, new))]).astype(np.int32)
        flat = np.concatenate(fresh).view(np.int64) if fresh else np.zeros(0, np.int64)
        tokens = pa.ListArray.from_arrays(ends, flat, mask=pa.array([not n for n in new]))
        return pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                pa.array([next(signed) if n else None for n in new], pa.binary()), tokens], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, begin, held, rows = batch.column("doc_id"), 0, 0, []
            for row, tokens in chain(shingle_sets(batch.column("text"), words), [(len(batch), None)]):
                if tokens is None or held + len(tokens) > BLOCK:  # rows without words between two sets belong to the earlier block
                    yield from _block(ids, begin, row, rows, seen, pack)
                    begin, held, rows = row, 0, []
                if tokens is not None:
                    rows.append((row, tokens))
                    held += len(tokens)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(read, "doc_id long, n_shingles long, node long, signature binary, tokens array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


def _block(ids: pa.Array, begin: int, end: int, rows: list, seen: set[int], pack) -> Iterator[pa.RecordBatch]:
    """Rows ``begin`` to ``end``, of which ``rows`` have a set."""
    if end == begin:
        return
    none = np.zeros(0, np.uint64)
    sizes, sets, new, nodes = [0] * (end - begin), [none] * (end - begin), [False] * (end - begin), [None] * (end - begin)
    for row, tokens in rows:
        i = row - begin
        name = int(mix(mix(tokens).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64)[0])
        sizes[i], sets[i], nodes[i], new[i] = len(tokens), tokens, name, name not in seen
        seen.add(name)
    yield pack(ids.slice(begin, end - begin), sizes, sets, new, nodes)


def sorted_orders(nodes: DataFrame) -> DataFrame:
    """``nodes(node, signature, label)`` once per tree, with ``key``, the signature turned to that tree's start, in order of the keys.

    Ranges are cut by key and then by node, so a family with one signature is
    split as well.
    """
    step = VALUES // TREES
    turned = F.expr(f"concat(substring(signature, tree * {step} + 1), substring(signature, 1, tree * {step}))")
    return (nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
            .select("tree", turned.alias("key"), "node", "label")
            .repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node"))


def _compared(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """(nodes, labels, [(earlier, later, matches)]) of sorted rows: neighbours with ``least`` equal values or more.

    Neighbours in order have the longest prefixes in common.  How deep these
    are depends on how crowded the region is: at least one value, and more where
    over ``REACH`` signatures begin alike.
    """
    tail = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, VALUES)
        here = [batch.column("tree").to_numpy(), keys, batch.column("node").to_numpy(), batch.column("label").to_numpy()]
        old = 0 if tail is None else len(tail[0])
        tree, keys, node, label = here if tail is None else [np.concatenate(x) for x in zip(tail, here)]
        tail = [x[-REACH:] for x in (tree, keys, node, label)]
        head = tree.astype(np.int64) << 8 | keys[:, 0]

        def pairs() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for gap in range(1, min(REACH, len(node) - 1) + 1):
                later = np.flatnonzero(head[gap:] == head[:-gap]) + gap
                later = later[later >= old]
                if not len(later):
                    break
                same = (keys[later] == keys[later - gap]).sum(axis=1, dtype=np.uint8)
                near = same >= least
                yield later[near] - gap, later[near], same[near]
        yield node, label, pairs()


def best_partners(orders: DataFrame, least: int) -> DataFrame:
    """(node, partner): the set with the most equal values among a set's neighbours in all orders."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, _, pairs in _compared(batches, least):
            most, partner = np.zeros(len(node), np.uint8), np.zeros(len(node), np.int64)
            for a, b, same in pairs:
                for own, other in ((a, b), (b, a)):
                    better = same > most[own]
                    most[own[better]], partner[own[better]] = same[better], node[other[better]]
            found = np.flatnonzero(most)
            yield pa.record_batch([node[found], partner[found], most[found].astype(np.int32)], ["node", "partner", "same"])

    return (orders.mapInArrow(read, "node long, partner long, same int")
            .groupBy("node").agg(F.max(F.struct("same", "partner"))["partner"].alias("partner")))


def region_leaders(able: DataFrame, partners: DataFrame) -> DataFrame:
    """(node, partner): for sets of crowded regions, the one that most others name as their best partner.

    In a family of edited copies that is the text they were made from; its
    copies may be linked through it alone.  Smaller regions need no leader,
    there all neighbours have been compared.
    """
    votes = partners.groupBy(F.col("partner").alias("node")).agg(F.count(F.lit(1)).alias("votes"))
    step = VALUES // TREES
    places = (able.join(votes, "node", "left").withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
              .select("node", F.coalesce("votes", F.lit(0)).alias("votes"), "tree", F.expr(f"substring(signature, tree * {step} + 1, {REGION})").alias("region")))
    leaders = (places.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("sets"), F.max(F.struct("votes", "node"))["node"].alias("partner"))
               .filter(F.col("sets") > REACH).drop("sets"))
    return places.join(leaders, ["tree", "region"]).select("node", "partner").filter("node <> partner")


def partners_across(orders: DataFrame, least: int) -> DataFrame:
    """(a, b): all neighbours in any order that are not in one component yet."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, label, pairs in _compared(batches, least):
            for a, b, _ in pairs:
                apart = label[a] != label[b]
                yield pa.record_batch([np.minimum(node[a], node[b])[apart], np.maximum(node[a], node[b])[apart]], ["a", "b"])

    return orders.mapInArrow(read, "a long, b long").distinct()


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose whole sets overlap enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("_b")), "b")
            .withColumn("both", F.size(F.array_intersect("_a", "_b"))))
    return both.filter(100 * F.col("both") >= percent * (F.size("_a") + F.size("_b") - F.col("both"))).select("a", "b")


def near_copies(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, which is confirmed on the whole
    sets.  ``component_id`` is the smallest ``doc_id`` that links reach, and the
    row that has it is ``kept``.  Which pairs are looked at is left to chance:
    two sets that are just similar enough are missed about once in 10,000
    times, more similar ones far more rarely.

    NULL texts and texts without words have no shingles and no links.  Rows with
    equal texts have one set and are always linked.  A row without a ``doc_id``
    links like others; where a whole component has none, ``component_id`` is
    NULL and all its rows are kept.  Other columns are ignored; an empty table
    gives an empty result.

    Every set first meets its best neighbour and the leaders of its regions,
    which joins large families in linear work.  Then all neighbours that are
    still apart are compared.
    """
    share = percent / 100
    least = max(1, int(VALUES * share - 3.5 * np.sqrt(VALUES * share * (1 - share))))
    rows = materialize(signed_sets(docs, words), "signed-sets")
    nodes = materialize(rows.filter("tokens is not null").groupBy("node").agg(F.min(F.struct("row", "signature")).alias("first"))
                        .select("node", "first.row", "first.signature"), "signatures")
    partners = materialize(best_partners(sorted_orders(nodes.withColumn("label", F.col("node"))), least), "best-partners")
    able = materialize(nodes.join(partners.select("node"), "node"), "able-sets")
    wanted = able.select("row", "node")
    if able.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = materialize(rows.select("row", "tokens").join(wanted, "row").select("node", "tokens"), "able-tokens")

    first = partners.union(region_leaders(able, partners)).select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct()
    links = materialize(linked(first, sets, percent), "links")
    labels = connected_components(links)
    named = able.join(labels, "node", "left").select("node", "signature", F.coalesce("label", "node").alias("label"))
    more = materialize(linked(partners_across(sorted_orders(named), least).join(first, ["a", "b"], "left_anti"), sets, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    home = rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(labels, "node", "left") \
        .withColumn("label", F.coalesce("label", "node"))
    home = home.join(home.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("node", "component_id")
    return (rows.select("doc_id", "n_shingles", "node").join(home, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
