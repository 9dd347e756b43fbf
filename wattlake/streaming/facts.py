"""Production facts from streamed pages, with all state in Spark's own state store.

Two streaming queries follow each other.  The first joins rows with their
pages, whichever comes first, and appends each judged row once to a table.
The second keeps the earliest row of every fact and appends the facts that a
micro-batch changed.  Nothing that is stored is written again, and both queries
go on from their checkpoints after a restart.

For large state set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import first_row, unpack
from wattlake.operators import production as prod
from wattlake.plans.warehouse import Warehouse
from wattlake.session import scratch_path
from wattlake.sources.feeds import typed_production_rows
from wattlake.sources.raw import table_path
from wattlake.sources.responses import PRODUCTION_FEED, usable_condition
from wattlake.streaming.state import file_stream, run_to_end

#: How long a row and its page wait for each other.
WAIT = "90 days"


def judged_stream(pages: DataFrame, rows: DataFrame, lookups: DataFrame, wait: str = WAIT) -> DataFrame:
    """Rows of usable production pages with the load's verdict, as soon as both a row and its page have arrived.

    Arrival is the time of the micro-batch.  What has waited longer than
    ``wait`` leaves the state.
    """
    seen = (pages.filter(usable_condition() & (F.col("feed") == PRODUCTION_FEED))
            .select(F.col("response_id").alias("_page"), F.current_timestamp().alias("_seen")).withWatermark("_seen", wait))
    typed = typed_production_rows(rows).withColumn("_came", F.current_timestamp()).withWatermark("_came", wait)
    near = F.col("_came").between(F.col("_seen") - F.expr(f"interval {wait}"), F.col("_seen") + F.expr(f"interval {wait}"))
    return prod.judged_rows(typed.join(seen, (F.col("response_id") == F.col("_page")) & near).drop("_page", "_seen", "_came"), lookups)


def run_fact_stream(spark: SparkSession, data_dir: str, root: str, pages_path: str | None = None, rows_path: str | None = None,
                    max_files_per_trigger: int | None = None, wait: str = WAIT) -> None:
    """Load all production pages and rows that have arrived; running again with the same ``root`` goes on from there."""
    def arriving(name: str, path: str | None) -> DataFrame:
        stored = table_path(data_dir, name)
        return file_stream(spark, path or stored, spark.read.parquet(stored).schema, max_files_per_trigger)

    judged = judged_stream(arriving("responses", pages_path), arriving("prod_reports", rows_path), Warehouse(spark, data_dir).codes, wait)
    run_to_end(judged.writeStream.format("parquet").option("path", f"{root}/rows"), f"{root}/_joining")

    accepted = spark.readStream.schema(judged.schema).parquet(f"{root}/rows").filter("reason is null")
    firsts = accepted.groupBy(*prod.FACT_KEY).agg(first_row(["response_id", "pos"], prod.FACT_VALUES))

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")

    run_to_end(firsts.writeStream.outputMode("update").foreachBatch(append), f"{root}/_folding")


def streamed_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts loaded so far: of each fact the last change."""
    changes = spark.read.parquet(f"{root}/changes")
    return (changes.groupBy(*prod.FACT_KEY).agg(F.max_by("_row", "batch").alias("_row"))
            .select(*prod.FACT_KEY, *unpack("_row", prod.FACT_VALUES)))


def streamed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """(response_id, pos, reason) of the rows refused so far."""
    return spark.read.parquet(f"{root}/rows").filter("reason is not null").select("response_id", "pos", "reason")


def stream_production_facts(spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Production facts loaded as pages and rows arrive, the first copy of each fact winning across micro-batches."""
    root = root or scratch_path(spark, "stream-facts")
    run_fact_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger)
    return streamed_facts(spark, root)
