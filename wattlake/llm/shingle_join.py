"""Near-duplicate join on word shingles with adaptive multi-match prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.components import connected_components
from wattlake.llm.words import mix, shingle_sets
from wattlake.session import discard, free_shuffles, materialize

#: Longest extension of a prefix: so many shared tokens can be asked for.
MOST_MATCHES = 16
#: Counters that estimate how common a shingle is: 16 or more per document, as far as this goes.
MOST_COUNTERS = 1 << 22
#: Counters that travel in one row.
CHUNK = 1 << 18
#: Cost of checking a candidate, in postings read.
CHECK_COST = 4.0
#: Up to so many candidates (about 40 bytes each) are sent to all texts; beyond, texts are shuffled to them.
BROADCAST_ROWS = 500_000
#: Postings that one task sorts at once.
BUCKET_POSTINGS = 500_000


def _node(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set."""
    return int(mix(mix(tokens).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64)[0])


def shingle_prints(docs: DataFrame, words: int, counters: int) -> DataFrame:
    """(doc_id, unnamed, n_shingles, node) per document, ``unnamed`` being its text's hash if it has no ``doc_id``; then (chunk, counts) per task: how often shingles fall on each counter."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        for batch in batches:
            sizes, nodes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for row, tokens in shingle_sets(batch.column("text"), words):
                sizes[row], nodes[row] = len(tokens), _node(tokens)
                np.add.at(counts, (tokens & np.uint64(counters - 1)).astype(np.int64), 1)
            yield pa.record_batch([batch.column("doc_id"), batch.column("unnamed"), sizes, pa.array(nodes, mask=sizes == 0), pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], names)
        for i in range(0, counters if counts.any() else 0, CHUNK):
            none = pa.nulls(1, pa.int64())
            yield pa.record_batch([none, none, none, none, pa.array([i // CHUNK], pa.int32()), pa.array([counts[i:i + CHUNK].tobytes()])], names)

    names = ["doc_id", "unnamed", "n_shingles", "node", "chunk", "counts"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"), "text").mapInArrow(
        read, "doc_id long, unnamed long, n_shingles long, node long, chunk int, counts binary")


def shingle_weights(prints: DataFrame, counters: int) -> np.ndarray:
    """One byte per counter: the binary logarithm of how many documents' shingles fall on it.

    Counters of all tasks are added up in rounds of 8, so no task holds more
    than 8 of them; what reaches the driver has ``counters`` bytes.
    """
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.uint64) for x in table.column("counts"))
        out = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32).tobytes()
        return pa.table([table.column("part")[:1], table.column("chunk")[:1], pa.array([out])], ["part", "chunk", "counts"])

    parts = prints.filter("counts is not null").select(F.spark_partition_id().cast("long").alias("part"), "chunk", "counts")
    width = prints.rdd.getNumPartitions()
    while width:
        width //= 8
        parts = materialize(parts.withColumn("part", F.expr("part div 8")).groupBy("part", "chunk")
                            .applyInArrow(add, "part long, chunk int, counts binary"), "shingle-counts")
    weights = np.zeros(counters, np.uint8)
    for row in parts.select("chunk", "counts").collect():
        counts = np.frombuffer(row.counts, np.uint32)
        weights[row.chunk * CHUNK:row.chunk * CHUNK + len(counts)] = np.log2(counts.astype(np.float64) + 1)
    return weights


def prefix(tokens: np.ndarray, weights: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """(prefix, matches, early): the rarest shingles of a set, and how many of them a partner must share.

    Sets that overlap enough share ``m`` of their first ``n - t + m`` shingles
    in any common order, ``t`` being the least overlap.  ``m`` is chosen for
    the lowest estimated cost: postings read, plus checks of at most
    ``postings / m`` candidates.  A partner of at least the same size overlaps
    more, so for such partners the first ``early`` shingles do.
    """
    weight = weights[(tokens & np.uint64(len(weights) - 1)).astype(np.int64)]
    order = np.argsort((weight.astype(np.uint64) << np.uint64(56)) | (tokens >> np.uint64(8)))
    least = -(-percent * len(tokens) // 100)
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    lengths = len(tokens) - least + matches
    postings = np.cumsum(np.exp2(weight[order[:lengths[-1]]]))[lengths - 1]
    best = int(np.argmin(postings * (1 + CHECK_COST / matches)))
    early = len(tokens) + int(matches[best]) + (-2 * percent * len(tokens) // (100 + percent))
    return tokens[order[:lengths[best]]], int(matches[best]), early


def shared_postings(docs: DataFrame, weights: np.ndarray, buckets: int, words: int, percent: int) -> DataFrame:
    """(token, node, matches, early, sets, least): prefix shingles of several sets, how many have them and ask for at least.

    Postings travel packed, by ranges of the shingle hash.  Within a task equal
    sets are sent once, so copies of one text never pile up under its shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    bits = max(1, int(buckets - 1).bit_length())

    def pack(tokens: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
        token, node = np.concatenate(tokens), np.concatenate(nodes)
        order = np.argsort(token)
        token, node = token[order], node[order]
        bucket = (token >> np.uint64(64 - bits)).astype(np.int64)
        cut = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = [*cut[1:], len(token)]
        return pa.record_batch([bucket[cut], pa.array([token[a:b].tobytes() for a, b in zip(cut, ends)]),
                                pa.array([node[a:b].tobytes() for a, b in zip(cut, ends)])], ["bucket", "tokens", "nodes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, tokens, nodes, held = set(), [], [], 0
        for batch in batches:
            for _, found in shingle_sets(batch.column("text"), words):
                node = _node(found)
                if node in seen:
                    continue
                seen.add(node)
                first, matches, early = prefix(found, shared.value, percent)
                late = np.arange(len(first)) >= early
                tokens.append(first & ~np.uint64(31) | np.uint64(matches - 1) | late.astype(np.uint64) << np.uint64(4))
                nodes.append(np.full(len(first), node))
                held += len(first)
                if held > BUCKET_POSTINGS // 2:
                    yield pack(tokens, nodes)
                    tokens, nodes, held = [], [], 0
        if held:
            yield pack(tokens, nodes)

    def match(table: pa.Table) -> pa.Table:
        token = np.frombuffer(b"".join(x.as_py() for x in table.column("tokens")), np.uint64)
        node = np.frombuffer(b"".join(x.as_py() for x in table.column("nodes")), np.int64)
        order = np.lexsort((node, token & ~np.uint64(31)))
        flags, token, node = token[order] & np.uint64(31), (token[order] & ~np.uint64(31)).view(np.int64), node[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
        token, node, flags = token[new], node[new], flags[new]
        start = np.flatnonzero(np.diff(token, prepend=token[:1] - 1))
        count = np.diff(start, append=len(token))
        sets = np.repeat(count, count)
        matches = (flags & np.uint64(15)).astype(np.int32) + 1
        least = np.repeat(np.minimum.reduceat(matches, start), count)
        found = pa.table([token, node, matches, flags < 16, sets, least], ["token", "node", "matches", "early", "sets", "least"])
        return found.filter(pa.array(sets > 1))

    packed = docs.select("text").mapInArrow(read, "bucket long, tokens binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(match, "token long, node long, matches int, early boolean, sets long, least int")


def candidates(postings: DataFrame) -> DataFrame:
    """The postings of sets that share enough prefix shingles with others to have a partner at all, with a ``score``.

    A set scores high when many other sets have its shingles; in a family of
    edited copies that is the text they were made from.
    """
    able = (postings.groupBy("node").agg(F.count(F.lit(1)).alias("_common"), F.min("least").alias("_least"), F.sum("sets").alias("score"))
            .filter("_common >= _least").select("node", "score"))
    return postings.select("token", "node", "matches", "early").join(able, "node")


def leaders(postings: DataFrame) -> DataFrame:
    """(node, leader): the set with the best score among those that share most prefix shingles with a set."""
    tops = postings.groupBy("token").agg(F.max(F.struct("score", "node")).alias("top"))
    return (postings.select("token", "node").join(tops, "token").filter("node <> top.node")
            .groupBy("node", "top").agg(F.count(F.lit(1)).alias("common"))
            .groupBy("node").agg(F.max_by("top", F.struct("common", "top"))["node"].alias("leader")))


def pairs_across(postings: DataFrame, labels: DataFrame, leads: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(a, b) of every two sets in different components, but not kin of one leader, that share enough prefix shingles.

    Most sets under a shingle belong to its main component and never meet each
    other here; only the others are paired, with sets at least as large as they
    are or no larger.  A set meets first the leaders under a shingle and then
    only sets of leaders other than its own.
    """
    named = (postings.join(labels, "node", "left").join(leads.select("node", "leader"), "node", "left").join(sizes, "node")
             .select("token", "node", "matches", "early", F.coalesce("label", "node").alias("label"), F.coalesce("leader", "node").alias("leader"),
                     F.struct("n", "node").alias("size")))
    mains = (named.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("token").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("labels"))
             .filter("labels > 1").drop("labels"))
    named = materialize(named.join(mains, "token"), "mixed-postings")
    small = named.filter("early").select("token", *(F.col(c).alias(f"_{c}") for c in ("node", "matches", "label", "leader", "size", "main")))
    close = (F.col("label") != F.col("_label")) & (F.col("_size") < F.col("size")) & (100 * F.col("_size.n") >= percent * F.col("size.n"))

    def meet(large: DataFrame, small: DataFrame) -> DataFrame:
        others = small.select("token", "_leader").distinct()
        return large.join(others, "token").filter("leader <> _leader").join(small, ["token", "_leader"]).filter(close).select("node", "_node", "matches", "_matches")

    pairs = materialize(meet(named.filter("label <> main"), small).union(meet(named.filter("label = main"), small.filter("_label <> _main")))
                        .groupBy(F.col("node").alias("a"), F.col("_node").alias("b"))
                        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("matches", "_matches")).alias("least"))
                        .filter("common >= least").select("a", "b"), "pairs")
    discard(named)
    return pairs


def led_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, leader, n, off, far, short, kin, changes) per set with a leader: how far it is from it, and its telling changes.

    ``off`` counts the changes, shingles that only one of the two has; sets are
    linked if ``off`` is at most ``(100 - percent) / (100 + percent)`` of both
    sizes, otherwise ``far``.  Two sets of one leader differ in all changes
    that they do not share, so a far set and another one can only link if they
    share changes, the more the further they are.  As in any overlap join the
    first changes in a common order then suffice to find them: ``short`` of
    them for far partners, and for far sets some more, for all partners.
    Changes that add shingles come first, as few sets share them.  Only ``kin``,
    sets that share at least half of all shingles with their leader, are
    compared by changes; others have too many.
    """
    heads = sets.filter("leads > 0").select(F.col("node").alias("leader"), F.col("tokens").alias("_lead"), F.col("leads").alias("_leads"))
    led = sets.filter("leader is not null").join(heads, "leader").select(
        "node", "leader", "_leads", F.size("tokens").alias("n"), F.size("_lead").alias("m"),
        F.concat(F.array_except("tokens", "_lead"), F.array_except("_lead", "tokens")).alias("changes")).withColumn("off", F.size("changes"))
    less, more = 100 - percent, 100 + percent
    led = (led.withColumn("far", F.expr(f"{more} * off > {less} * (n + m)"))
           .withColumn("short", F.expr(f"off - int(({more} * off + {less} * (m - n)) div {2 * more})")))
    led = led.withColumn("kin", F.expr("3 * off <= n + m"))
    reach = F.when(~F.col("kin") | (F.col("_leads") < 2), 0).when(F.col("far"), F.expr(f"off - int(({more} * off - {less} * (n + m) - 1) div {2 * more})")).otherwise(F.col("short"))
    return led.select("node", "leader", "n", "off", "far", "short", "kin", F.slice("changes", F.lit(1), reach).alias("changes"))


def pairs_within(led: DataFrame, percent: int) -> DataFrame:
    """(a, b) of every two kin of one leader, one of them far from it, that share enough changes to link."""
    mixed = materialize(led.filter("far and size(changes) > 0").select("leader").distinct(), "mixed-leaders")
    items = led.filter("size(changes) > 0").join(mixed, "leader").select("leader", "node", "n", "off", "far", "short", F.posexplode("changes").alias("at", "token")) \
        .withColumn("late", F.col("at") >= F.col("short")).drop("at", "short")
    far = items.filter("far").select("leader", "token", *(F.col(c).alias(f"_{c}") for c in ("node", "n", "off", "late")))
    once = ~F.col("far") | ((F.col("node") < F.col("_node")) & ~F.col("_late"))
    near = (100 + percent) * F.abs(F.col("off") - F.col("_off")) <= (100 - percent) * (F.col("n") + F.col("_n"))
    return items.filter("not late").join(far, ["leader", "token"]).filter(once & near).select(F.col("node").alias("a"), F.col("_node").alias("b")).distinct()


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``wanted(doc_id, unnamed, ...)`` with the shingle set of each document, found by its text's hash if it has no ``doc_id``."""
    names = [c for c in wanted.columns if c not in ("doc_id", "unnamed")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_pylist()
            found = [(row, tokens) for row, tokens in shingle_sets(batch.column("text"), words) if _node(tokens) == node[row]]
            rows = pa.array([r for r, _ in found], pa.int64())
            ends = np.cumsum([0, *(len(t) for _, t in found)]).astype(np.int32)
            flat = np.concatenate([t for _, t in found]).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.record_batch([*(batch.column(c).take(rows) for c in names), pa.ListArray.from_arrays(ends, flat)], [*names, "tokens"])

    kinds = ", ".join(f"{c} {t}" for c, t in wanted.dtypes if c in names)
    named = docs.select("doc_id", "text").join(wanted.drop("unnamed"), "doc_id").drop("doc_id")
    others = docs.filter("doc_id is null").select(F.xxhash64("text").alias("unnamed"), "text").dropDuplicates(["unnamed"])
    return named.unionByName(others.join(wanted.drop("doc_id"), "unnamed").drop("unnamed")).mapInArrow(read, f"{kinds}, tokens array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, tokens of a) whose sets overlap enough, as (a, b)."""
    other = sets.select(F.col("node").alias("b"), F.col("tokens").alias("_other"))
    both = F.size(F.array_intersect("tokens", "_other"))
    return (pairs.join(other, "b").withColumn("_both", both)
            .filter(100 * F.col("_both") >= percent * (F.size("tokens") + F.size("_other") - F.col("_both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest ``doc_id`` that links reach.  Texts without words have no shingles
    and no links; NULL texts are such texts.  Rows with a NULL ``doc_id`` link
    like others, but never name a component unless all its rows lack one.

    Equal sets count as one node.  Nodes sharing a rare shingle are first
    checked against one leader each, which settles large groups of copies in
    linear work.  After that only pairs from different components are left.
    Those of one leader are found by the changes from it that they share, the
    others by their prefix shingles; all that share enough are checked, so no
    link between components is missed.
    """
    counters = min(MOST_COUNTERS, 1 << (16 * docs.count()).bit_length())
    stored = materialize(shingle_prints(docs, words, counters), "shingle-prints")
    weights = shingle_weights(stored, counters)
    prints = stored.filter("counts is null").drop("chunk", "counts")
    nodes = materialize(prints.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.when(F.min("doc_id").isNull(), F.min("unnamed")).alias("unnamed"), F.max("n_shingles").alias("n")), "shingle-nodes")
    total = nodes.agg(F.sum("n")).first()[0] or 0
    shared = materialize(shared_postings(docs, weights, total * (105 - percent) // 100 // BUCKET_POSTINGS + 8, words, percent), "postings")
    free_shuffles(docs.sparkSession)
    postings = materialize(candidates(shared), "postings")
    discard(shared)
    free_shuffles(docs.sparkSession)

    leads = leaders(postings)
    heads = leads.groupBy(F.col("leader").alias("node")).agg(F.count(F.lit(1)).alias("leads"))
    wanted = materialize(postings.select("node").distinct().join(leads, "node", "left").join(heads, "node", "left")
                         .join(nodes.select("node", "doc_id", "unnamed"), "node"), "shingle-wanted")
    fetched = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    sets = materialize(_sets(docs, fetched, words), "shingle-sets")
    led = materialize(led_sets(sets, percent), "led-sets")
    free_shuffles(docs.sparkSession)
    links = led.filter("not far").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    labels = connected_components(links)

    across = pairs_across(postings, labels, led.filter("kin"), nodes.select("node", "n"), percent)
    pairs = materialize(across.union(pairs_within(led, percent)), "pairs")
    free_shuffles(docs.sparkSession)
    ends = materialize(pairs.select(F.col("b").alias("node")).distinct(), "pair-ends")
    more = materialize(_linked(pairs.join(sets.select(F.col("node").alias("a"), "tokens"), "a"), sets.join(ends, "node"), percent), "links")
    discard(postings, wanted, sets, across, pairs, ends)
    free_shuffles(docs.sparkSession)
    labels = connected_components(links.union(more))

    home = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = home.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    home = home.join(first, "label").select("node", "component_id")
    found = materialize(stored.filter("counts is null").join(home, "node", "left")
                        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "near-duplicates")
    discard(stored, nodes, led, more)
    return found
