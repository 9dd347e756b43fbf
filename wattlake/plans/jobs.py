"""Jobs over one folder of raw tables, each taking ``(spark, data_dir)``.

These are the entry points a scheduler or notebook calls.  Each job builds
the derived tables it needs from the raw tables in ``data_dir`` through
:class:`~wattlake.plans.warehouse.Warehouse` and returns a DataFrame; nothing
is collected.  Optional keyword arguments carry the report parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import audits, graph, imputation, repairs, spatial, spelling
from wattlake.operators import generators as gens
from wattlake.operators import lookups as lk
from wattlake.operators import production as prod
from wattlake.plans import analytics, build, by_plant, forecast, repair, reports, restarts, stored
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize, scratch_path
from wattlake.sources import feeds, lists, responses
from wattlake.sources import warehouse as store
from wattlake.sources.feeds import generator_rows
from wattlake.streaming import facts, health, loads

DEFAULT_AS_OF = reports.DEFAULT_AS_OF


# readers ----------------------------------------------------------------
def read_lookup_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served lookup and plant lists as (facet, seq, id, name), filtered as the loader filters them."""
    wh = Warehouse(spark, data_dir)
    return lists.read_lookup_facets(wh.raw("facets"), wh.raw("plant_facets"))


def read_generator_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generator rows of usable pages with typed months, capacities and owner ids."""
    wh = Warehouse(spark, data_dir)
    return feeds.read_generator_feed(wh.raw("gen_reports"), wh.responses)


def read_production_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows of usable pages with typed months and measures and the listed plant name."""
    wh = Warehouse(spark, data_dir)
    return feeds.read_production_feed(wh.raw("prod_reports"), wh.responses, wh.raw("plant_facets"))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved page labelled ok, error, empty, malformed or truncated, with its saved row count."""
    wh = Warehouse(spark, data_dir)
    return responses.classify_responses(wh.responses, wh.raw("gen_reports"), wh.raw("prod_reports"))


def read_plant_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas rows with file order, numeric plant code, missing-value text as NULL and cast coordinates."""
    return Warehouse(spark, data_dir).atlas


def read_fuel_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel taxonomy rows with file order: fuel id, symbol, category and subcategory."""
    return Warehouse(spark, data_dir).taxonomy


# loads ------------------------------------------------------------------
def load_lookup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six lookup dimensions (state, technology, sector, status, fuel, balancing authority) with ids."""
    return Warehouse(spark, data_dir).lookups


def categorize_fuel_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel code with its subcategory and category from the taxonomy."""
    return Warehouse(spark, data_dir).fuel_labels


def county_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties per state, unique ignoring case and accents, earliest spelling kept, with dense ids."""
    return Warehouse(spark, data_dir).counties


def plant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants from each plant's earliest generator row, plus production-only plants under the NA county."""
    return Warehouse(spark, data_dir).plants


def production_only_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants seen only in the production feed, added under their state's NA county."""
    return Warehouse(spark, data_dir).production_only.select("plant_id", "name", "state", "county")


def owner_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner entities accepted in first-row order unless their id or name is already taken."""
    return Warehouse(spark, data_dir).entities


def load_generator_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plant and generator, frozen at its earliest month."""
    return Warehouse(spark, data_dir).inventory


def generator_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators the load refuses, with the first failing reason."""
    return gens.generator_rejects(Warehouse(spark, data_dir).judged_generators)


def balancing_authority_fallbacks(spark: SparkSession, data_dir: str,
                                  default_code: str | None = None) -> DataFrame:
    """How each loaded generator's balancing authority was resolved."""
    wh = Warehouse(spark, data_dir, default_ba_code=default_code)
    return (wh.judged_generators.filter(F.col("reason").isNull())
            .select("plant_id", "generator_id", F.col("ba_resolution").alias("resolution"),
                    "ba_code"))


def generator_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status runs per generator with inclusive first and last observed months."""
    return Warehouse(spark, data_dir).intervals


def active_generators(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                      statuses=gens.ACTIVE_STATUSES) -> DataFrame:
    """Generators whose status interval contains a month, in the given statuses."""
    return Warehouse(spark, data_dir).active(as_of, statuses)


def load_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly production facts: ALL totals skipped, first copy of each key wins."""
    return Warehouse(spark, data_dir).facts()


def production_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows the load refuses, with the first failing reason."""
    wh = Warehouse(spark, data_dir)
    return prod.production_rejects(wh.prod_rows(), wh.codes)


# repairs ----------------------------------------------------------------
def plants_missing_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants still at the NA county placeholder."""
    return repairs.plants_missing_county(Warehouse(spark, data_dir).plants)


def county_backfill_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """NA plants the atlas repair skips, counted per reason."""
    wh = Warehouse(spark, data_dir)
    return repairs.county_backfill_misses(wh.plants, wh.atlas, wh.lookups)


def backfill_counties_from_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants after repointing NA counties to their first atlas row's county."""
    wh = Warehouse(spark, data_dir)
    fixed, _, _ = repairs.backfill_counties_from_atlas(wh.plants, wh.county_spellings, wh.atlas, wh.lookups)
    return fixed.select("plant_id", "state", "county")


def backfill_counties_from_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plants after repointing NA counties to the latest county in their generator rows; writes them and the counties."""
    wh = Warehouse(spark, data_dir)
    fixed, _ = repairs.backfill_counties_from_feed(wh.plants, wh.county_spellings, wh.gen_rows)
    fixed = materialize(fixed, "plants")
    build.write_places(fixed, wh.counties, out_dir or scratch_path(spark, "repaired-places"))
    return fixed.select("plant_id", "state", "county")


def correct_county_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plants with their county respelled or corrected as the atlas names it; writes them and the counties."""
    wh = Warehouse(spark, data_dir)
    states = wh.lookups.filter(F.col("dimension") == "state")
    found = materialize(spelling.correct_county_names(wh.plants, wh.atlas, states), "corrected-plants")
    build.write_places(found, wh.counties, out_dir or scratch_path(spark, "repaired-places"))
    return found.select("plant_id", "state", "stored_county", "county", "outcome")


def backfill_balancing_authorities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generators with missing balancing authorities taken from later reports; writes them as a generators table."""
    wh = Warehouse(spark, data_dir)
    found = materialize(repairs.backfill_balancing_authorities(wh.inventory, wh.gen_rows, wh.codes), "repaired-generators")
    tables = build.generator_tables(found, wh.entities, wh.intervals, wh.codes)
    store.write_table("generators", tables["generators"], out_dir or scratch_path(spark, "repaired-generators"))
    return found.select("plant_id", "generator_id", "ba_code", "source")


def normalize_generation_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts in megawatt-hours; writes them, and those with an unknown unit to a table of their own."""
    out = (out_dir or scratch_path(spark, "normalized-facts")).rstrip("/")
    converted = repairs.normalize_units(Warehouse(spark, data_dir).facts())
    converted.write.parquet(f"{out}/facts")
    converted = spark.read.schema(converted.schema).parquet(f"{out}/facts")
    converted.filter(~(repairs.known_unit("net_units") & repairs.known_unit("gross_units"))).write.parquet(f"{out}/unknown_units")
    return converted.select("month", "plant_id", "fuel", "net_mwh", "gross_mwh")


def attach_plant_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant coordinates from the last atlas row of each plant."""
    wh = Warehouse(spark, data_dir)
    return repairs.attach_coordinates(wh.plants, wh.atlas).select("plant_id", "latitude", "longitude")


def reconcile_plant_atlas(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Plants that only the atlas or only the warehouse has, and where the two disagree on name, state, county or capacity."""
    wh = Warehouse(spark, data_dir)
    states = wh.lookups.filter(F.col("dimension") == "state")
    return audits.reconcile_plant_atlas(wh.plants, wh.raw("plant_atlas"), states, wh.active(as_of))


def saturated_plants(spark: SparkSession, data_dir: str,
                     ceiling: str = repairs.GROSS_CEILING) -> DataFrame:
    """Plants with facts whose gross value sits exactly at the old column ceiling."""
    return repairs.saturated_plants(Warehouse(spark, data_dir).facts(), ceiling)


def repair_saturated_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts after overwriting saturated plants' gross values with the latest feed values."""
    wh = Warehouse(spark, data_dir)
    both = materialize(prod.first_and_last_per_fact(wh.accepted_production()), "first-and-last-facts")
    return (repairs.overwrite_saturated_gross(both)
            .select("month", "plant_id", "fuel", "gross_generation"))


# reports ----------------------------------------------------------------
def unit_audit(spark: SparkSession, data_dir: str, unit: str = "megawatthours") -> DataFrame:
    """Number of facts whose net or gross unit is not the expected unit."""
    return reports.unit_audit(Warehouse(spark, data_dir).facts(), unit)


def state_generation(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Net generation per state for a year, every fuel included, largest first."""
    wh = Warehouse(spark, data_dir)
    return reports.state_generation(wh.facts(year), wh.plants, year)


def state_primary_fuel(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Each state's top fuel symbol for a year with its share of the state total."""
    wh = Warehouse(spark, data_dir)
    return reports.state_primary_fuel(wh.facts(year), wh.plants, wh.fuel_labels, year)


def plants_using_fuel(spark: SparkSession, data_dir: str, symbol: str = "OOG") -> DataFrame:
    """One row per monthly fact of a fuel, with plant name and place."""
    wh = Warehouse(spark, data_dir)
    return reports.plants_using_fuel(wh.facts(), wh.plants, symbol)


def monthly_plant_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat monthly export of facts with place, coordinates and subcategory, storage left out."""
    wh = Warehouse(spark, data_dir)
    coords = repairs.attach_coordinates(wh.plants, wh.atlas)
    return reports.monthly_plant_production(wh.facts(), wh.plants, wh.fuel_labels, coords)


def state_subcategory_generation(spark: SparkSession, data_dir: str,
                                 year: int | None = None) -> DataFrame:
    """Net generation per state and subcategory, storage left out."""
    wh = Warehouse(spark, data_dir)
    return reports.state_subcategory_generation(wh.facts(year), wh.plants, wh.fuel_labels, year)


def state_fuel_pivot(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """One row per state, one column per non-storage subcategory, for a year."""
    wh = Warehouse(spark, data_dir)
    return reports.state_fuel_pivot(wh.facts(year), wh.plants, wh.fuel_labels, year)


def county_generation(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Net generation per state and county for a year."""
    wh = Warehouse(spark, data_dir)
    return reports.county_generation(wh.facts(year), wh.plants, year)


def monthly_subcategory_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net generation per month and subcategory, storage left out."""
    wh = Warehouse(spark, data_dir)
    return reports.monthly_subcategory_generation(wh.facts(), wh.fuel_labels)


def yearly_subcategory_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net generation per year and subcategory, storage left out."""
    wh = Warehouse(spark, data_dir)
    return reports.yearly_subcategory_generation(wh.facts(), wh.fuel_labels)


def generators_started_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators counted by the year of their first operating month."""
    return reports.generators_started_per_year(Warehouse(spark, data_dir).inventory)


def entity_capacity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active nameplate capacity per owner and sector at a point in time."""
    wh = Warehouse(spark, data_dir)
    return reports.entity_capacity(wh.active(as_of), wh.inventory, wh.entities, wh.codes)


def top_plants_by_capacity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           n: int = 10) -> DataFrame:
    """The first n (plant, subcategory) rows by plant capacity at a point in time."""
    wh = Warehouse(spark, data_dir)
    return reports.top_plants_by_capacity(wh.active(as_of), wh.inventory, wh.entities, wh.plants,
                                          wh.fuel_labels, n)


def capacity_by_subcategory(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Operating capacity per subcategory at a point in time, idle subcategories as 0."""
    wh = Warehouse(spark, data_dir)
    return reports.capacity_by_subcategory(wh.active(as_of, ("OP",)), wh.inventory, wh.fuel_labels,
                                           as_of)


def fuel_subcategory_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel subcategory with its category, both with the ids the warehouse stores."""
    categories, subcategories = lk.fuel_hierarchy(Warehouse(spark, data_dir).taxonomy)
    return (subcategories.join(categories.withColumnRenamed("id", "category_id"), "category_id", "left")
            .select(F.col("id").alias("subcategory_id"), F.col("subcategory_name").alias("subcategory"),
                    "category_id", F.col("category_name").alias("category")))


def balancing_authority_capacity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active capacity and generator count per balancing authority at a point in time."""
    wh = Warehouse(spark, data_dir)
    return reports.balancing_authority_capacity(wh.active(as_of), wh.inventory, wh.codes)


def state_capacity_by_subcategory(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active capacity and generator count per state and subcategory at a point in time."""
    wh = Warehouse(spark, data_dir)
    return reports.state_capacity_by_subcategory(wh.active(as_of), wh.inventory, wh.plants, wh.fuel_labels)


def request_truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that saved fewer rows than the API announced."""
    wh = Warehouse(spark, data_dir)
    return responses.request_truncation(wh.responses, wh.raw("gen_reports"), wh.raw("prod_reports"))


def refetch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production keys delivered more than once with differing values."""
    return prod.refetch_conflicts(Warehouse(spark, data_dir).accepted_production())


# audits -----------------------------------------------------------------
def county_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """County spellings in the feed that are one county ignoring case and accents."""
    return audits.county_name_variants(Warehouse(spark, data_dir).gen_rows)


def entity_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner ids with several names and names used by several ids."""
    return audits.entity_name_conflicts(Warehouse(spark, data_dir).gen_rows)


def frozen_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators whose later rows change capacity, fuel or owner after the frozen first row."""
    return audits.frozen_attribute_drift(Warehouse(spark, data_dir).gen_rows)


def generator_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months missing inside each generator's history."""
    return audits.generator_history_gaps(Warehouse(spark, data_dir).gen_rows)


def production_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months missing inside each plant and fuel production series."""
    return audits.production_month_gaps(Warehouse(spark, data_dir).facts())


def atlas_coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants listed more than once in the atlas with disagreeing rows."""
    return audits.atlas_coordinate_conflicts(Warehouse(spark, data_dir).raw("plant_atlas"))


def all_rows_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's own ALL total per plant and month against the loaded fuel facts."""
    wh = Warehouse(spark, data_dir)
    return analytics.all_rows_reconciliation(wh.prod_rows(), wh.facts())


# history and capacity ---------------------------------------------------
def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often generators move from one status to the next."""
    return analytics.status_transition_counts(Warehouse(spark, data_dir).intervals)


def generator_status_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months spent per generator and status, interval spans counted inclusively."""
    return analytics.generator_status_months(Warehouse(spark, data_dir).intervals)


def generator_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per generator and month, with months that no report covers marked."""
    wh = Warehouse(spark, data_dir)
    monthly = materialize(gens.monthly_status(wh.gen_rows), "monthly-status")
    intervals = gens.loaded_runs(gens.status_runs(monthly), wh.codes, wh.inventory)
    return analytics.generator_month_status(intervals, monthly)


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, capacity share and age of each technology's fleet, year by year."""
    wh = Warehouse(spark, data_dir)
    return analytics.technology_trends(wh.intervals, wh.inventory)


def owner_concentration(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How concentrated the ownership of active capacity is in each state at a point in time."""
    wh = Warehouse(spark, data_dir)
    return analytics.owner_concentration(wh.active(as_of), wh.inventory, wh.plants)


def retired_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators last seen before the feed's last month."""
    wh = Warehouse(spark, data_dir)
    return analytics.retired_generators(materialize(wh.intervals, "intervals"), wh.inventory)


def new_capacity_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity and generators added per state and year of first operation."""
    wh = Warehouse(spark, data_dir)
    return analytics.new_capacity_by_state_year(wh.inventory, wh.plants)


def monthly_active_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active capacity and generator count per state at every month of the span."""
    wh = Warehouse(spark, data_dir)
    return analytics.monthly_active_capacity(wh.intervals, wh.inventory, wh.plants)


def plant_capacity_factor(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Yearly net generation over what the active nameplate could produce."""
    wh = Warehouse(spark, data_dir)
    return analytics.plant_capacity_factor(wh.facts(year), wh.active(f"{year}-12-01"), year)


def owner_plant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants connected through shared owners, labelled by their smallest plant id."""
    return graph.owner_plant_clusters(Warehouse(spark, data_dir).inventory)


# generation trends ------------------------------------------------------
def generation_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Monthly net generation per state and subcategory as forecast from the years before, next to what came."""
    wh = Warehouse(spark, data_dir)
    return forecast.generation_forecast(wh.facts(), wh.plants, wh.fuel_labels, year)


def storage_net_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net consumption of storage per state and year."""
    wh = Warehouse(spark, data_dir)
    return analytics.storage_net_by_state_year(wh.facts(), wh.plants, wh.fuel_labels)


def state_generation_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each state's net generation."""
    wh = Warehouse(spark, data_dir)
    return analytics.state_generation_yoy(wh.facts(), wh.plants)


def state_generation_rollup(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Net generation for a year by state and subcategory, by state, and in total."""
    wh = Warehouse(spark, data_dir)
    return analytics.state_generation_rollup(wh.facts(year), wh.plants, wh.fuel_labels, year)


def top_plants_per_state(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR,
                         k: int = 5) -> DataFrame:
    """The k plants with the largest yearly net generation in each state."""
    wh = Warehouse(spark, data_dir)
    return analytics.top_plants_per_state(wh.facts(year), wh.plants, year, k)


def plant_primary_fuel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants whose largest fuel changed from one year to the next."""
    return analytics.plant_primary_fuel_changes(Warehouse(spark, data_dir).facts())


def approx_generators_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct generators per state (HyperLogLog++)."""
    wh = Warehouse(spark, data_dir)
    return analytics.approx_generators_by_state(generator_rows(wh.raw("gen_reports"), wh.responses))


def approx_plant_generation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly net per subcategory."""
    wh = Warehouse(spark, data_dir)
    return analytics.approx_plant_generation_quantiles(wh.facts(), wh.fuel_labels)


def county_from_nearest_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """County suggestions for NA plants from the nearest located plant in the state."""
    wh = Warehouse(spark, data_dir)
    plants = materialize(wh.plants, "plants")
    coords = repairs.attach_coordinates(plants, wh.atlas)
    return spatial.county_from_nearest_plant(repairs.plants_missing_county(plants), plants, coords)


def gross_generation_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross estimates for missing or saturated values from learned gross/net ratios."""
    return imputation.gross_generation_imputation(materialize(Warehouse(spark, data_dir).facts(), "facts"))


# warehouse, restarts, streams ---------------------------------------------
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load in order and write the fourteen tables to a new folder."""
    return build.build_warehouse(spark, data_dir)


def stored_warehouse_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build a warehouse, offer its tables as views, write all reports from them and sum each one up."""
    out = (out_dir or scratch_path(spark, "warehouse")).rstrip("/")
    build.build_warehouse(spark, data_dir, out)
    stored.create_views(spark, out)
    return stored.write_reports(stored.StoredWarehouse(spark, out), f"{out}/_reports")


def repair_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every repair in order, write the repaired tables and count what each one mended and left open."""
    return repair.repair_warehouse(Warehouse(spark, data_dir), out_dir or scratch_path(spark, "repaired-warehouse"))


def recover_refused_generators(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refused generators with the values of their first sound month; writes the generators and history that this adds."""
    wh = Warehouse(spark, data_dir)
    found = materialize(repair.recovered_generators(wh), "recovered-generators")
    repair.write_recovered(wh, found, out_dir or scratch_path(spark, "recovered-generators"))
    return found.drop("summer_mw", "winter_mw")


def generator_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every change of a generator's owner, fuel, technology, authority and capacity as dated versions; writes them."""
    path = out_dir or scratch_path(spark, "generator-versions")
    versions = gens.generator_versions(Warehouse(spark, data_dir).gen_rows)
    versions.write.parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def plant_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything about a plant in one record; generators, history and production are stored by plant on the way."""
    wh = Warehouse(spark, data_dir)
    out = out_dir or scratch_path(spark, "plant-records")
    owners = wh.entities.select("entity_id", F.col("entity_name").alias("owner"))
    inputs = {"generators": wh.inventory.join(owners, "entity_id", "left"), "history": wh.intervals, "facts": wh.facts()}
    names = {name: f"by_plant_{name}_{uuid.uuid4().hex}" for name in inputs}
    saved = {name: by_plant.save_by_plant(rows, names[name]) for name, rows in inputs.items()}
    plants = materialize(wh.plants, "plants")
    records = by_plant.plant_records(plants, repairs.attach_coordinates(plants, wh.atlas), saved["generators"], saved["history"], saved["facts"])
    records.write.parquet(out)
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(records.schema).parquet(out)


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fourteen tables, read them back with declared types, count rows."""
    return build.warehouse_roundtrip(spark, data_dir)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count key, foreign-key and width violations per rule."""
    return build.constraint_audit_job(spark, data_dir)


def restart_generator_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants with status history after a stopped generator load and one restart."""
    return restarts.restart_generator_load(spark, data_dir)


def restart_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants with facts after a stopped production load and one restart."""
    return restarts.restart_production_load(spark, data_dir)


def stream_production_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production facts maintained from streamed pages and rows."""
    return facts.stream_production_facts(spark, data_dir)


def stream_state_month_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net generation per state and month maintained from streamed pages."""
    return loads.stream_state_month_generation(spark, data_dir)


def stream_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status intervals maintained from streamed generator pages, any month order."""
    return loads.stream_status_intervals(spark, data_dir)


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page counts per feed and class from the streamed page list."""
    return health.stream_response_health(spark, data_dir)
