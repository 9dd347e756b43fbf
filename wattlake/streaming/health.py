"""Running page-health counts as saved response pages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattlake.session import materialize, scratch_path
from wattlake.sources.raw import table_path
from wattlake.sources.responses import classify_pages, page_row_counts
from wattlake.streaming.state import CommitLog, SnapshotTable, file_stream, run_to_end

HEALTH = StructType([StructField("feed", StringType(), True), StructField("status", StringType(), True),
                     StructField("pages", LongType(), True), StructField("rows", LongType(), True)])


def page_health(pages: DataFrame, row_counts: DataFrame) -> DataFrame:
    """(feed, status, pages, rows) over the pages seen so far."""
    return (classify_pages(pages, row_counts).groupBy("feed", "status")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("saved_rows").cast("bigint").alias("rows")))


def run_health_stream(spark: SparkSession, data_dir: str, root: str, pages_path: str | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the page stream; each batch rewrites the running counts.

    Row counts per page come from the row tables; truncation is judged on
    every page of a request seen so far, so counts settle once all pages of a
    request have arrived.
    """
    pages_path = pages_path or table_path(data_dir, "responses")
    page_schema = spark.read.parquet(table_path(data_dir, "responses")).schema
    counts = page_row_counts(spark.read.parquet(table_path(data_dir, "gen_reports")),
                             spark.read.parquet(table_path(data_dir, "prod_reports")))
    counts = materialize(counts, "page-row-counts")
    commits = CommitLog(spark, root)
    seen = SnapshotTable(spark, root, "pages", page_schema)
    health = SnapshotTable(spark, root, "health", HEALTH)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = commits.last_before(batch_id)
        pages = seen.write(batch_id, seen.read(prev).unionByName(batch).dropDuplicates(["response_id"]))
        health.write(batch_id, page_health(pages, counts))
        commits.commit(batch_id)

    stream = file_stream(spark, pages_path, page_schema, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(process), f"{root}/_stream")
    return root


def health_state(spark: SparkSession, root: str) -> DataFrame:
    return SnapshotTable(spark, root, "health", HEALTH).read(CommitLog(spark, root).last())


def stream_response_health(spark: SparkSession, data_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Page counts per feed and class after the page stream has been processed."""
    root = root or scratch_path(spark, "stream-health")
    run_health_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger)
    return health_state(spark, root)
