"""Incremental production facts, state-month totals and status intervals.

Pages (``responses``) and their rows stream in separately and in any order.
A row waits in a pending table until its page has arrived; rows of usable
pages are then judged and merged into the state with the same first-wins
rules as the batch loads, so the final state equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wattlake.functions.columns import GENERATION, first_row, join_on, unpack
from wattlake.operators import generators as gens
from wattlake.operators import production as prod
from wattlake.plans.warehouse import Warehouse
from wattlake.session import discard, materialize, scratch_path
from wattlake.sources.feeds import typed_generator_rows, typed_production_rows
from wattlake.sources.raw import table_path
from wattlake.sources.responses import GENERATOR_FEED, PRODUCTION_FEED, usable_condition
from wattlake.streaming.state import CommitLog, PartitionedSnapshot, SnapshotTable, file_stream, run_to_end

# Generator state is split into this many buckets of plants; a page holds one
# plant, so a micro-batch rewrites only the buckets of the plants it carries.
PLANT_BUCKETS = 64


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PAGES = _schema(("response_id", LongType()), ("feed", StringType()), ("usable", BooleanType()))
FACTS = _schema(("month", DateType()), ("plant_id", LongType()), ("fuel", StringType()),
                ("response_id", LongType()), ("pos", IntegerType()),
                ("net_generation", GENERATION), ("gross_generation", GENERATION),
                ("net_units", StringType()), ("gross_units", StringType()))
REJECTS = _schema(("response_id", LongType()), ("pos", IntegerType()), ("reason", StringType()))
STATE_MONTHS = _schema(("state", StringType()), ("month", DateType()), ("net", DecimalType(24, 2)))


def _tagged_union(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """One stream holding page rows (kind 'page') and data rows (kind 'row')."""
    p = pages.select(F.lit("page").alias("_kind"), F.struct(*pages.columns).alias("_page"))
    r = rows.select(F.lit("row").alias("_kind"), F.struct(*rows.columns).alias("_row"))
    return p.unionByName(r, allowMissingColumns=True)


class _PagedStream:
    """Shared page bookkeeping: known pages and rows waiting for their page."""

    def __init__(self, spark: SparkSession, root: str, feed: str, row_schema: StructType):
        self.spark, self.root, self.feed = spark, root, feed
        self.commits = CommitLog(spark, root)
        self.pages = SnapshotTable(spark, root, "pages", PAGES)
        self.pending = SnapshotTable(spark, root, "pending", row_schema)

    def resolve(self, batch: DataFrame, batch_id: int) -> tuple[int | None, DataFrame]:
        """Merge the batch's pages and rows; return (previous version, rows of usable pages)."""
        prev = self.commits.last_before(batch_id)
        new_pages = (batch.filter(F.col("_kind") == "page").select("_page.*")
                     .select("response_id", "feed", usable_condition().alias("usable")))
        pages = self.pages.write(batch_id, self.pages.read(prev).unionByName(new_pages).distinct())
        waiting = self.pending.read(prev).unionByName(
            batch.filter(F.col("_kind") == "row").select("_row.*"))
        known = pages.filter(F.col("feed") == self.feed)
        self.pending.write(batch_id, waiting.join(pages.select("response_id"), "response_id", "left_anti"))
        ready = waiting.join(known.filter("usable").select("response_id"), "response_id", "left_semi")
        return prev, ready


def _production_state(spark: SparkSession, root: str, row_schema: StructType):
    return (_PagedStream(spark, root, PRODUCTION_FEED, row_schema),
            PartitionedSnapshot(spark, root, "facts", FACTS, "month"),
            SnapshotTable(spark, root, "rejects", REJECTS))


def run_production_stream(spark: SparkSession, data_dir: str, root: str,
                          pages_path: str | None = None, rows_path: str | None = None,
                          max_files_per_trigger: int | None = None,
                          plants: DataFrame | None = None) -> str:
    """Run (or resume) the production stream until all available input is processed.

    State lives under ``root``; running again with the same ``root`` resumes
    from the saved progress.  With ``plants`` (plant_id, state) the stream
    also maintains net generation per (state, month).
    """
    lookups = Warehouse(spark, data_dir).codes
    pages_path = pages_path or table_path(data_dir, "responses")
    rows_path = rows_path or table_path(data_dir, "prod_reports")
    page_schema = spark.read.parquet(table_path(data_dir, "responses")).schema
    row_schema = spark.read.parquet(table_path(data_dir, "prod_reports")).schema
    paged, facts_tbl, rejects_tbl = _production_state(spark, root, row_schema)
    months_tbl = SnapshotTable(spark, root, "state_months", STATE_MONTHS)
    plants_static = None if plants is None else plants.select("plant_id", "state")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "stream-batch")
        prev, ready = paged.resolve(batch, batch_id)
        judged = prod.judged_rows(typed_production_rows(ready), lookups)
        rejects_tbl.write(batch_id, rejects_tbl.read(prev).unionByName(
            judged.filter(F.col("reason").isNotNull()).select("response_id", "pos", "reason")))
        accepted = judged.filter(F.col("reason").isNull()).select(*FACTS.fieldNames())
        months = facts_tbl.touched(accepted)
        merged = (facts_tbl.read(prev, months).unionByName(accepted)
                  .groupBy(*prod.FACT_KEY)
                  .agg(first_row(["response_id", "pos"], prod.FACT_VALUES))
                  .select(*prod.FACT_KEY, *unpack("_row", ["response_id", "pos", *prod.FACT_VALUES])))
        facts_tbl.write(batch_id, prev, merged, months)
        facts = facts_tbl.read(batch_id, months)
        if plants_static is not None:
            touched = (accepted.select("plant_id", "month").distinct()
                       .join(plants_static, "plant_id").select("state", "month").distinct())
            redo = (join_on(facts.join(touched.select("month").distinct(), "month", "left_semi")
                            .join(plants_static, "plant_id"), touched, ["state", "month"], "left_semi")
                    .groupBy("state", "month")
                    .agg(F.sum("net_generation").cast("decimal(24,2)").alias("net")))
            kept = join_on(months_tbl.read(prev), touched, ["state", "month"], "left_anti")
            months_tbl.write(batch_id, kept.unionByName(redo))
        paged.commits.commit(batch_id)
        discard(batch)

    stream = _tagged_union(file_stream(spark, pages_path, page_schema, max_files_per_trigger),
                           file_stream(spark, rows_path, row_schema, max_files_per_trigger))
    run_to_end(stream.writeStream.foreachBatch(process), f"{root}/_stream")
    return root


def production_facts_state(spark: SparkSession, root: str) -> DataFrame:
    """The current facts of a production stream state folder."""
    last = CommitLog(spark, root).last()
    return PartitionedSnapshot(spark, root, "facts", FACTS, "month").read(last).select(*prod.FACT_COLUMNS)


def production_rejects_state(spark: SparkSession, root: str) -> DataFrame:
    last = CommitLog(spark, root).last()
    return SnapshotTable(spark, root, "rejects", REJECTS).read(last)


def state_months_state(spark: SparkSession, root: str) -> DataFrame:
    last = CommitLog(spark, root).last()
    return SnapshotTable(spark, root, "state_months", STATE_MONTHS).read(last)


def stream_state_month_generation(spark: SparkSession, data_dir: str, root: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Net generation per (state, month), maintained as production pages stream in."""
    root = root or scratch_path(spark, "stream-state-months")
    plants = materialize(Warehouse(spark, data_dir).plants.select("plant_id", "state"), "plant-states")
    run_production_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger,
                          plants=plants)
    return state_months_state(spark, root)


# status intervals ------------------------------------------------------------
MONTHLY = _schema(("plant_id", LongType()), ("generator_id", StringType()), ("month", DateType()),
                  ("response_id", LongType()), ("pos", IntegerType()), ("status", StringType()))
RUNS = _schema(("plant_id", LongType()), ("generator_id", StringType()), ("status", StringType()),
               ("start_month", DateType()), ("end_month", DateType()))


def _first_row_schema(spark: SparkSession, data_dir: str) -> StructType:
    probe = typed_generator_rows(spark.read.parquet(table_path(data_dir, "gen_reports")).limit(0))
    return gens.generator_first_rows(probe).schema


def _interval_tables(spark: SparkSession, data_dir: str, root: str):
    bucket = F.pmod(F.xxhash64("plant_id"), F.lit(PLANT_BUCKETS))
    return (PartitionedSnapshot(spark, root, "monthly", MONTHLY, bucket),
            PartitionedSnapshot(spark, root, "runs", RUNS, bucket),
            PartitionedSnapshot(spark, root, "first_rows", _first_row_schema(spark, data_dir), bucket))


def run_interval_stream(spark: SparkSession, data_dir: str, root: str,
                        pages_path: str | None = None, rows_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the generator stream, maintaining monthly statuses, runs and first rows."""
    pages_path = pages_path or table_path(data_dir, "responses")
    rows_path = rows_path or table_path(data_dir, "gen_reports")
    page_schema = spark.read.parquet(table_path(data_dir, "responses")).schema
    row_schema = spark.read.parquet(table_path(data_dir, "gen_reports")).schema
    paged = _PagedStream(spark, root, GENERATOR_FEED, row_schema)
    monthly_tbl, runs_tbl, firsts_tbl = _interval_tables(spark, data_dir, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "stream-batch")
        prev, ready = paged.resolve(batch, batch_id)
        rows = typed_generator_rows(ready).filter(F.col("period").isNotNull())
        new_monthly = rows.select("plant_id", "generator_id", F.col("period").alias("month"),
                                  "response_id", "pos", "status")
        buckets = monthly_tbl.touched(new_monthly)
        monthly_tbl.write(batch_id, prev, (
            monthly_tbl.read(prev, buckets).unionByName(new_monthly)
            .groupBy("plant_id", "generator_id", "month")
            .agg(F.min(F.struct("response_id", "pos", "status")).alias("_r"))
            .select("plant_id", "generator_id", "month", "_r.response_id", "_r.pos", "_r.status")), buckets)
        monthly = monthly_tbl.read(batch_id, buckets)
        touched = new_monthly.select("plant_id", "generator_id").distinct()
        redo = gens.status_runs(join_on(monthly, touched, gens.GEN_KEY, "left_semi")
                                .select("plant_id", "generator_id", "month", "status"))
        kept = join_on(runs_tbl.read(prev, buckets), touched, gens.GEN_KEY, "left_anti")
        runs_tbl.write(batch_id, prev, kept.unionByName(redo.select(*RUNS.fieldNames())), buckets)
        firsts = gens.generator_first_rows(rows)
        merged = (firsts_tbl.read(prev, buckets).unionByName(firsts)
                  .groupBy(*gens.GEN_KEY)
                  .agg(first_row(gens.ORDER, gens.FROZEN))
                  .select(*gens.GEN_KEY, *unpack("_row", [*gens.ORDER, *gens.FROZEN])))
        firsts_tbl.write(batch_id, prev, merged, buckets)
        paged.commits.commit(batch_id)
        discard(batch)

    stream = _tagged_union(file_stream(spark, pages_path, page_schema, max_files_per_trigger),
                           file_stream(spark, rows_path, row_schema, max_files_per_trigger))
    run_to_end(stream.writeStream.foreachBatch(process), f"{root}/_stream")
    return root


def interval_state(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Status intervals from a generator stream state folder.

    Runs of statuses outside the status list, and of generators the load
    refuses (judged on the maintained first rows), are left out.
    """
    last = CommitLog(spark, root).last()
    _, runs_tbl, firsts_tbl = _interval_tables(spark, data_dir, root)
    runs, firsts = runs_tbl.read(last), firsts_tbl.read(last)
    lookups = Warehouse(spark, data_dir).codes
    entities, _ = gens.owner_entities(firsts, lookups)
    inventory = gens.load_generator_inventory(gens.judge_generators(firsts, lookups, entities))
    statuses = lookups.filter(F.col("dimension") == "status").select(F.col("code").alias("status"))
    return (runs.join(F.broadcast(statuses), "status", "left_semi")
            .transform(lambda df: join_on(df, inventory.select(*gens.GEN_KEY), gens.GEN_KEY, "left_semi"))
            .select(*RUNS.fieldNames()))


def stream_status_intervals(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Generator status intervals maintained from streamed pages and rows (final state)."""
    root = root or scratch_path(spark, "stream-intervals")
    run_interval_stream(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger)
    return interval_state(spark, data_dir, root)
