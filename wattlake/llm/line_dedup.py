"""Removing lines that many documents share, as keep bitmaps instead of rewritten text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
#: A line found everywhere is counted in this many slices of the documents.
SLICES = 64


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, dropped, keep) of each document that loses lines.

    ``keep`` is a run-length compressed bitmap over the document's lines: an
    array of (start, length) runs of lines that stay, counted from 0.

    Line hashes are range-partitioned and sorted by document and position, so
    one pass over each partition sees where a line first occurs in each
    document.  A line that a third of all documents share is dealt over slices
    of documents and its counts are added up, so no task holds all of it.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= min_chars)
             .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc_id", "text_key", "pos"))
    lines = materialize(lines, "line-hashes").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    stream = Window.partitionBy("h1", "h2", "slice").orderBy(F.col("doc_id").desc_nulls_last(), "pos")
    firsts = (lines.select("h1", "h2", "slice", "doc_id", "pos").repartitionByRange("h1", "h2", "slice")
              .withColumn("first", (F.row_number().over(stream) == 1) | ~F.lag("doc_id").over(stream).eqNullSafe(F.col("doc_id")))
              .filter("first"))
    shared = (firsts.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("home"))
              .filter(F.col("docs") >= min_docs).select("h1", "h2", "home"))
    lost = lines.join(shared, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("home")))
    gaps = lost.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("pos")).alias("gaps"))
    runs = F.expr("""filter(transform(concat(gaps, array(2147483647)), (gap, i) ->
        named_struct('start', if(i = 0, 0, gaps[i - 1] + 1), 'length', gap - if(i = 0, 0, gaps[i - 1] + 1))),
        run -> run.length > 0)""")
    return gaps.withColumn("keep", F.when(F.size("gaps") > 0, runs)).select("doc_id", "text_key", F.size("gaps").alias("dropped"), "keep")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that a keep bitmap leaves, joined by line breaks; all of them where it is NULL."""
    lines = _lines(text)
    runs = F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, F.least(run["length"], F.size(lines))))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n"))


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped, keep) for every row of ``docs(doc_id, text)``.

    Lines of at least ``min_chars`` characters that at least ``min_docs``
    documents hold, ignoring A-Z case and blanks at the ends, stay only in the
    largest ``doc_id`` that holds them.  ``text`` is what is left, ``keep`` the
    bitmap (NULL when every line stays).  NULL or empty text is one empty line.
    Rows with a NULL ``doc_id`` count as one document that is smaller than the
    others; rows repeating a ``doc_id`` count as one document as well.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    maps = keep_bitmaps(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"}).hint("shuffle_hash")
    joined = rows.join(maps, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", kept_text(F.col("text"), F.col("keep")).alias("text"),
                         F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
                         F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep")
