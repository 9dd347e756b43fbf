"""Tables arranged by plant, so that everything about a plant is joined where it lies.

``production``, ``generators`` and ``gen_dates`` are the warehouse's large
tables, and nearly every question about them goes by plant.  Stored in buckets
of ``plant_id`` they need no shuffle to be grouped or joined by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.plans.stored import StoredWarehouse
from wattlake.session import scratch_path

#: Stored tables that go by plant.
LARGE_TABLES = ("production", "generators", "gen_dates")
BUCKETS = 64
SUM = DecimalType(24, 2)


def save_by_plant(rows: DataFrame, table: str, buckets: int = BUCKETS, path: str | None = None) -> DataFrame:
    """Save ``rows`` as catalog table ``table`` in buckets of ``plant_id``, and return that table.

    Rows are dealt by bucket first, so each bucket is one file.  Tables that are
    to be joined need the same number of buckets: about the size of the largest
    one divided by 256 MB.
    """
    path = path or scratch_path(rows.sparkSession, table.replace(".", "-"))
    (rows.repartition(buckets, "plant_id").write.bucketBy(buckets, "plant_id").sortBy("plant_id")
     .option("path", path).saveAsTable(table))
    return rows.sparkSession.table(table)


class PlantOrderedWarehouse(StoredWarehouse):
    """A stored warehouse whose large tables are read from catalog tables in buckets of ``plant_id``."""

    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int = BUCKETS):
        """Arrange the large tables of ``root`` in ``database``, unless it has them already."""
        super().__init__(spark, root)
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in LARGE_TABLES:
            if not spark.catalog.tableExists(f"{database}.{name}"):
                save_by_plant(super().table(name), f"{database}.{name}", buckets)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}") if name in LARGE_TABLES else super().table(name)


def plant_records(plants: DataFrame, coordinates: DataFrame, generators: DataFrame, intervals: DataFrame, facts: DataFrame) -> DataFrame:
    """One record per plant: its place, its generators with their history, and its production per year and fuel.

    ``generators`` has the inventory with ``owner``.  Lists are sorted and never
    NULL.  With inputs stored by plant, only the one row per plant is shuffled.
    """
    null_safe = F.col("generator_id").eqNullSafe(F.col("_id")) & (F.col("plant_id") == F.col("_plant"))
    history = (intervals.groupBy(F.col("plant_id").alias("_plant"), F.col("generator_id").alias("_id"))
               .agg(F.sort_array(F.collect_list(F.struct("start_month", "end_month", "status"))).alias("_runs")))
    run = lambda r: F.struct(r.status.alias("status"), r.start_month.alias("start_month"), r.end_month.alias("end_month"))
    runs = F.transform(F.coalesce("_runs", F.array().cast("array<struct<start_month:date,end_month:date,status:string>>")), run)
    units = (generators.join(history, null_safe, "left")
             .groupBy("plant_id").agg(F.sort_array(F.collect_list(F.struct("generator_id", "fuel", "technology", "owner", "nameplate_mw", runs.alias("history")))).alias("generators")))
    yearly = facts.groupBy("plant_id", F.year("month").alias("year"), "fuel").agg(F.sum("net_generation").cast(SUM).alias("net"), F.sum("gross_generation").cast(SUM).alias("gross"))
    made = yearly.groupBy("plant_id").agg(F.sort_array(F.collect_list(F.struct("year", "fuel", "net", "gross"))).alias("production"))
    out = (plants.select("plant_id", "name", "state", "county").join(coordinates.select("plant_id", "latitude", "longitude"), "plant_id", "left")
           .join(units, "plant_id", "left").join(made, "plant_id", "left"))
    empty = {c: F.coalesce(c, F.array().cast(out.schema[c].dataType)) for c in ("generators", "production")}
    return out.withColumns(empty)
