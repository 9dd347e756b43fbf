"""Finding passages that documents share through suffixes at positions that their content selects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.words import mix, run_hashes, text_blocks, word_hashes
from wattlake.session import materialize

#: Words at a selected position that two documents must share before anything longer is compared.
SEED = 10


def _seeds(words: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED`` words from each position on."""
    out = np.zeros(max(0, len(words) - SEED + 1), np.uint64)
    for i in range(SEED):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(out)]
    return mix(out)


def anchors(seeds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start, count): positions whose seed is the smallest of some ``window`` in a row, and which windows those are.

    The content alone decides.  The windows of an anchor follow one another:
    ``count`` of them, from ``start`` on.
    """
    if len(seeds) < window:
        return (np.zeros(0, np.int64),) * 3
    views = np.lib.stride_tricks.sliding_window_view(seeds, window)
    step = max(1, (1 << 22) // window)
    least = [views[i:i + step].argmin(axis=1) + np.arange(i, min(i + step, len(views))) for i in range(0, len(views), step)]
    return np.unique(np.concatenate(least), return_index=True, return_counts=True)


def _documents(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, bounds in text_blocks(column):
        words, first = word_hashes(data, bounds)
        for i in range(len(bounds) - 1):
            if first[i + 1] - first[i] >= SEED:
                yield row + i, words[first[i]:first[i + 1]]


def suffix_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """(seed, block, doc_id, start, count): all runs of ``min_words`` words, in blocks of ``count`` that have one anchor.

    Equal runs have the same seed at their anchor.  ``block`` is a hash of all
    words of the block's runs, so equal blocks consist of equal runs.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [np.zeros(0, np.int64)], [(np.zeros(0, np.int64),) * 4]
            for row, words in _documents(batch.column("text")):
                seeds = _seeds(words)
                at, start, count = anchors(seeds, min_words - SEED + 1)
                rows.append(np.full(len(at), row))
                found.append((seeds[at].view(np.int64), run_hashes(words, start, start + count + min_words - 1).view(np.int64), start, count))
            seed, block, start, count = (np.concatenate([f[k] for f in found]) for k in range(4))
            yield pa.record_batch([seed, block, batch.column("doc_id").take(pa.array(np.concatenate(rows))), start.astype(np.int32), count.astype(np.int32)],
                                  ["seed", "block", "doc_id", "start", "count"])
    return docs.mapInArrow(read, "seed long, block long, doc_id long, start int, count int")


def block_runs(docs: DataFrame, blocks: DataFrame, min_words: int) -> DataFrame:
    """(block, first, other, run, start): a hash of each run of ``blocks(block, first, other, start, count)``, read from document ``first``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, out = batch.column("places"), [(np.zeros(0, np.int64),) * 5]
            for row, words in _documents(batch.column("text")):
                block, other, start, count = (x.to_numpy() for x in places[row].values.flatten())
                known = start + count + min_words - 1 <= len(words)
                block, other, start, count = block[known], other[known], start[known].astype(np.int64), count[known]
                known = run_hashes(words, start, start + count + min_words - 1).view(np.int64) == block  # rows may share a doc_id
                block, other, start, count = block[known], other[known], start[known], count[known]
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                begin = np.repeat(start, count) + place
                out.append((np.repeat(block, count), np.full(len(place), batch.column("doc_id")[row].as_py()), np.repeat(other, count),
                            run_hashes(words, begin, begin + min_words).view(np.int64), place))
            block, first, other, run, place = (np.concatenate([f[k] for f in out]) for k in range(5))
            yield pa.record_batch([block, first, other, run, place.astype(np.int32)], ["block", "first", "other", "run", "start"])
    wanted = blocks.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list(F.struct("block", "other", "start", "count")).alias("places"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(read, "block long, first long, other long, run long, start int")


def first_holders(rows: DataFrame, key: str) -> DataFrame:
    """(key, first, other, start, count): the two smallest documents that have a key, and where the first has it.

    A key that only one document has names it twice.  No task receives more
    than two rows per key from any other.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy("doc_id"))
    return (rows.groupBy(key, "doc_id").agg(F.min("start").alias("start"), F.max("count").alias("count"))
            .withColumn("place", place).filter("place <= 2")
            .groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("other"),
                              F.max(F.when(F.col("place") == 1, F.col("start"))).alias("start"), F.max("count").alias("count")))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, start, end, words, repeat_of) of every passage shared with another document of ``docs(doc_id, text)``.

    ``start`` and ``end`` count words from 0, ``end`` excluded.  Only passages
    of at least ``min_words`` words count, A-Z case aside.  ``repeat_of`` is the
    smallest other document that has the passage: where it is smaller than
    ``doc_id``, the passage is a repeat that can go, elsewhere it is the first
    copy.  Passages that touch or overlap are one row if their first copies are
    in the same document, else a row each.  Rows without a ``doc_id`` and texts
    that are NULL or shorter take no part.

    Every run of ``min_words`` words is settled by itself, so the first copy is
    found whatever stands around it and however often a document repeats it.
    Runs travel in blocks, and equal blocks are folded before their runs are
    looked at; blocks whose seed no other document has are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    blocks = materialize(suffix_blocks(docs, min_words), "suffix-blocks")
    seeds = (blocks.groupBy("seed").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"), (F.min("block") == F.max("block")).alias("alike"))
             .filter("_a <> _b").select("seed", "alike"))
    shared = materialize(blocks.join(seeds, "seed").drop("seed"), "suffix-blocks")

    alike = (first_holders(shared.filter("alike"), "block")
             .select("block", "first", "other", F.lit(0).alias("low"), (F.col("count") - 1).alias("high")))
    runs = materialize(block_runs(docs, first_holders(shared.filter("not alike"), "block"), min_words), "suffix-runs")
    holders = runs.select("run", F.explode(F.array("first", "other")).alias("doc_id"), "start", F.lit(1).alias("count"))
    mixed = (runs.select("block", "run", "start").join(first_holders(holders, "run").filter("first < other").select("run", "first", "other"), "run")
             .groupBy("block", "first").agg(F.min("other").alias("other"), F.min("start").alias("low"), F.max("start").alias("high"))
             .select("block", "first", "other", "low", "high"))

    found = (shared.select("block", "doc_id", "start").join(materialize(alike.union(mixed), "suffix-matches"), "block")
             .select("doc_id", "first", "other", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + min_words).alias("end")))
    place = Window.partitionBy("doc_id", "first").orderBy("start", "end")
    new = F.coalesce(F.col("start") > F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (found.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(place))
            .groupBy("doc_id", "first", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("words"),
                    F.when(F.col("first") < F.col("doc_id"), F.col("first")).otherwise(F.col("other")).alias("repeat_of")))
