"""A built warehouse folder as the input of the reports.

``StoredWarehouse`` offers what the reports take under the same names as
:class:`~wattlake.plans.warehouse.Warehouse`, read from the stored tables
instead of derived from the raw feeds.  A year's facts come from that year's
partition alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import generators as gens
from wattlake.plans import reports
from wattlake.sources.warehouse import TABLES, read_table

#: Columns of which a report has one at most; its sum is the report's total.
TOTALS = ("mismatches", "net", "fuel_net", "generators", "capacity")


def create_views(spark: SparkSession, root: str) -> None:
    """A temporary view per stored table, under the table's name, for SQL."""
    for name in TABLES:
        read_table(spark, name, root).createOrReplaceTempView(name)


class StoredWarehouse:
    """Report inputs over the warehouse folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.root)

    def _names(self, table: str, id_as: str, **columns: str) -> DataFrame:
        """A lookup table (bounded by the served lists) with its id and columns renamed for a join."""
        return F.broadcast(self.table(table).select(F.col("id").alias(id_as), *(F.col(c).alias(a) for a, c in columns.items())))

    def facts(self, year: int | None = None) -> DataFrame:
        """Production facts; with ``year`` only that partition is read."""
        rows = self.table("production")
        if year is not None:
            rows = rows.filter(F.col("prod_year") == year)
        return (rows.join(self._names("fuels", "fuel_id", fuel="symbol"), "fuel_id")
                .select(F.col("month_year").alias("month"), "plant_id", "fuel", "net_generation", "gross_generation",
                        F.col("net_gen_units").alias("net_units"), F.col("gross_gen_units").alias("gross_units")))

    @property
    def plants(self) -> DataFrame:
        counties = self.table("counties").select(F.col("id").alias("county_id"), "state", F.col("county_name").alias("county"))
        return (self.table("plants").join(counties, "county_id", "left")
                .select(F.col("id").alias("plant_id"), F.col("plant_name").alias("name"), "state", "county"))

    @property
    def coordinates(self) -> DataFrame:
        return self.table("plants").select(F.col("id").alias("plant_id"), "latitude", "longitude")

    @property
    def fuel_labels(self) -> DataFrame:
        """(fuel, subcategory, category) per fuel code; bounded by the fuel list."""
        return F.broadcast(self.table("fuels")
                           .join(self._names("fuel_subcategories", "subcategory_id", subcategory="subcategory_name", category_id="category_id"),
                                 "subcategory_id", "left")
                           .join(self._names("fuel_categories", "category_id", category="category_name"), "category_id", "left")
                           .select(F.col("symbol").alias("fuel"), "subcategory", "category"))

    @property
    def codes(self) -> DataFrame:
        """Sectors and balancing authorities as (dimension, code, name, id)."""
        sectors = self.table("sectors").select(F.lit("sector").alias("dimension"), F.col("sector_code").alias("code"),
                                               F.col("sector_name").alias("name"), "id")
        return sectors.unionByName(self.table("balancing_auths").select(
            F.lit("balancing_authority").alias("dimension"), F.col("ba_code").alias("code"), F.col("ba_name").alias("name"), "id"))

    @property
    def entities(self) -> DataFrame:
        return (self.table("entities").join(self._names("sectors", "sector_id", sector_code="sector_code"), "sector_id", "left")
                .select(F.col("id").alias("entity_id"), "entity_name", "sector_code"))

    @property
    def inventory(self) -> DataFrame:
        return (self.table("generators")
                .join(self._names("technologies", "tech_id", technology="tech_name"), "tech_id", "left")
                .join(self._names("fuels", "energy_source_id", fuel="symbol"), "energy_source_id", "left")
                .join(self._names("balancing_auths", "balance_id", ba_code="ba_code"), "balance_id", "left")
                .select("plant_id", F.col("gen_id").alias("generator_id"), "entity_id", "technology", "fuel", "ba_code",
                        F.col("nameplate_capacity_mw").alias("nameplate_mw"), F.col("summer_capacity_mw").alias("summer_mw"),
                        F.col("winter_capacity_mw").alias("winter_mw"), F.col("op_year_month").alias("first_operating_month")))

    @property
    def intervals(self) -> DataFrame:
        return self.table("gen_dates").select("plant_id", F.col("gen_id").alias("generator_id"), F.col("genstatus").alias("status"),
                                              F.col("start_date").alias("start_month"), F.col("end_date").alias("end_month"))

    def active(self, as_of="2021-12-01", statuses=gens.ACTIVE_STATUSES) -> DataFrame:
        return gens.active_generators(self.intervals, self.inventory, as_of, statuses)


def all_reports(wh: StoredWarehouse) -> dict[str, DataFrame]:
    """The fourteen reports with their default parameters, from the stored tables alone."""
    year, plants, labels = reports.DEFAULT_YEAR, wh.plants, wh.fuel_labels
    return {
        "unit_audit": reports.unit_audit(wh.facts()),
        "state_generation": reports.state_generation(wh.facts(year), plants),
        "state_primary_fuel": reports.state_primary_fuel(wh.facts(year), plants, labels),
        "plants_using_fuel": reports.plants_using_fuel(wh.facts(), plants),
        "monthly_plant_production": reports.monthly_plant_production(wh.facts(), plants, labels, wh.coordinates),
        "state_subcategory_generation": reports.state_subcategory_generation(wh.facts(), plants, labels),
        "state_fuel_pivot": reports.state_fuel_pivot(wh.facts(year), plants, labels),
        "county_generation": reports.county_generation(wh.facts(year), plants),
        "monthly_subcategory_generation": reports.monthly_subcategory_generation(wh.facts(), labels),
        "yearly_subcategory_generation": reports.yearly_subcategory_generation(wh.facts(), labels),
        "generators_started_per_year": reports.generators_started_per_year(wh.inventory),
        "entity_capacity": reports.entity_capacity(wh.active(), wh.inventory, wh.entities, wh.codes),
        "top_plants_by_capacity": reports.top_plants_by_capacity(wh.active(), wh.inventory, wh.entities, plants, labels),
        "capacity_by_subcategory": reports.capacity_by_subcategory(wh.active(statuses=("OP",)), wh.inventory, labels),
    }


def write_reports(wh: StoredWarehouse, out_dir: str) -> DataFrame:
    """Write every report to ``<out_dir>/<report>`` and return (report, rows, total).

    ``total`` sums the report's column of ``TOTALS``, for the pivot all cells;
    it is NULL for a report without such a column or without values.
    """
    summary = None
    for name, report in all_reports(wh).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        report.write.parquet(path)
        rows = wh.spark.read.schema(report.schema).parquet(path)
        summed = rows.columns[1:] if name == "state_fuel_pivot" else [c for c in TOTALS if c in rows.columns]
        cells = F.aggregate(F.array(*(F.coalesce(f"`{c}`", F.lit(0)).cast("decimal(38,2)") for c in summed)), F.lit(0).cast("decimal(38,2)"),
                            lambda a, x: (a + x).cast("decimal(38,2)"))
        value = F.when(F.coalesce(*(F.col(f"`{c}`").cast("string") for c in summed)).isNotNull(), cells) if summed else F.lit(None)
        part = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(value.cast("decimal(38,2)")).cast("decimal(38,2)").alias("total")) \
            .select(F.lit(name).alias("report"), "rows", "total")
        summary = part if summary is None else summary.unionByName(part)
    return summary
