"""Exact deduplication by grouping; the groups are kept on shared storage by extendible-hash buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize, scratch_path

#: Index cells: the finest buckets the directory can tell apart (2 ** CELL_BITS).
CELL_BITS = 14


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")


def bucket_directory(entries: DataFrame, bucket_rows: int) -> DataFrame:
    """(cell, bucket): which bucket owns each cell of the key space.

    The directory starts as one bucket.  A bucket with more than
    ``bucket_rows`` entries is split by one more leading bit of the key, again
    and again, until it fits or is a single cell.  Only counts per cell are
    used, so this works on at most ``2 ** CELL_BITS`` rows for any input.
    """
    cells = entries.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    prefixes = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(CELL_BITS))).alias("depth")) \
        .withColumn("first_cell", F.expr(f"shiftleft(shiftright(cell, {CELL_BITS} - depth), {CELL_BITS} - depth)"))
    fits = (prefixes.groupBy("depth", "first_cell").agg(F.sum("n").alias("total"))
            .filter((F.col("total") <= bucket_rows) | (F.col("depth") == CELL_BITS)))
    return (prefixes.join(fits, ["depth", "first_cell"])
            .groupBy("cell").agg(F.min(F.struct("depth", "first_cell")).alias("_b"))
            .select("cell", F.col("_b.first_cell").alias("bucket")))


def build_index(docs: DataFrame, repeated: DataFrame, bucket_rows: int) -> DataFrame:
    """One entry per distinct text among the repeated keys, stored by bucket.

    Texts under one key are compared byte by byte: they are the grouping key,
    and each task folds the copies it reads before anything is shuffled.  Texts
    that differ under the same key have an entry each.
    """
    entries = materialize(
        docs.join(repeated, "key", "left_semi")
        .groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("text", 256).alias("sha"), "keep_id", "group_size"), "dedup-entries")
    directory = bucket_directory(entries, bucket_rows)
    owned = (entries.withColumn("cell", _cell(F.col("key"))).join(F.broadcast(directory), "cell")
             .repartitionByRange("bucket").sortWithinPartitions("bucket", "key", "sha")
             .select("bucket", "key", "sha", "keep_id", "group_size"))
    path = scratch_path(docs.sparkSession, "dedup-index")
    owned.write.parquet(path)
    return docs.sparkSession.read.schema(owned.schema).parquet(path)


def exact_duplicates(docs: DataFrame, bucket_rows: int = 1_000_000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs(doc_id, text)``.

    Rows with identical texts form a group; the row with the largest
    ``doc_id`` stays.  A NULL text counts as empty.  A NULL ``doc_id`` is
    smaller than any other, so such a row stays only where its whole group has
    none.  If several rows carry the ``doc_id`` that stays, all of them are
    ``kept``.  An empty table gives an empty result; other columns are ignored.

    Only texts whose 64-bit key occurs more than once travel through the
    index; the fingerprints of all rows are stored once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    prints = materialize(rows.select("doc_id", "key", F.sha2("text", 256).alias("sha")), "dedup-prints")
    repeated = prints.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("key")
    index = build_index(rows, repeated, bucket_rows).select("key", "sha", "keep_id", "group_size")
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (prints.join(index, ["key", "sha"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("sha").alias("text_sha256")))
