"""Numbers that tell the rows of a table apart, equal rows included."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattlake.session import materialize

#: Bits of a row's number that count within its file.
ROW_BITS = 36


def _placed(docs: DataFrame) -> DataFrame | None:
    """``docs`` with the file and position (_file, _at) of each row, if it is read from files."""
    try:
        return docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return None


def _files(placed: DataFrame) -> DataFrame:
    """(_file, rows, places) per file: its rows and how many different positions they have."""
    blocks = placed.groupBy("_file", F.bitmap_bucket_number("_at").alias("_block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_at"))).alias("places"))
    return materialize(blocks.groupBy("_file").agg(F.sum("rows").alias("rows"), F.sum("places").alias("places")), "files")


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``row``, a different number on every row and the same each time it is read.

    The number is the row's place in its file, so a table read from Parquet is
    not copied.  Any other table is stored first, and so is one in which a row
    of a file stands more than once.
    """
    placed = _placed(docs)
    files = None if placed is None else _files(placed)
    if files is None or not files.filter("rows > places").isEmpty():
        placed = _placed(materialize(docs, "numbered-rows"))
        files = _files(placed)
    numbers = files.select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number"))
    return (placed.join(F.broadcast(numbers), "_file")
            .withColumn("row", F.shiftleft("_number", ROW_BITS) + F.col("_at")).drop("_file", "_at", "_number"))
