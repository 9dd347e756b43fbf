"""All repairs in order on a loaded warehouse, and generators that the load refused.

Every step works on what the one before left and is stored, so a lost executor
repeats one step at most.  The tables as loaded are only read; repaired ones
are written to a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import first_row, join_on, name_key, unpack
from wattlake.operators import generators as gens
from wattlake.operators import production as prod
from wattlake.operators import repairs, spelling
from wattlake.operators.plants import UNKNOWN_COUNTY
from wattlake.plans import build
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize
from wattlake.sources import warehouse as store

RECOVERED = ("entity_id", "fuel", "technology", "ba_code", "nameplate_mw", "summer_mw", "winter_mw", "first_operating_month")


def _differs(**pairs: str) -> Column:
    """Whether any column differs from the one that has its value before the repair; NULL differs from a value."""
    changed = F.lit(False)
    for after, before in pairs.items():
        changed = changed | ~F.col(after).eqNullSafe(F.col(before))
    return changed


def repair_warehouse(wh: Warehouse, out_dir: str) -> DataFrame:
    """Run the seven repairs in order, write the repaired tables to ``out_dir`` and report on each repair.

    Returns (position, repair, rows, changed, remaining): the plants, generators
    or facts it works on, how many it changed, and how many are still faulty.
    """
    reports: list[DataFrame] = []

    def report(name: str, rows: DataFrame, changed: Column, faulty: Column) -> None:
        count = lambda condition: F.count(F.when(condition, 1))
        reports.append(rows.agg(F.count(F.lit(1)).alias("rows"), count(changed).alias("changed"), count(faulty).alias("remaining"))
                       .select(F.lit(len(reports) + 1).alias("position"), F.lit(name).alias("repair"), "rows", "changed", "remaining"))

    def before(plants: DataFrame) -> DataFrame:
        return plants.select("plant_id", "name", "state", "county", F.col("state").alias("old_state"), F.col("county").alias("old_county"))

    moved, unnamed = _differs(state="old_state", county="old_county"), F.col("county").eqNullSafe(UNKNOWN_COUNTY)
    counties = materialize(wh.county_spellings, "county-spellings")
    plants, added, _ = repairs.backfill_counties_from_atlas(before(wh.plants), counties, wh.atlas, wh.lookups)
    plants, counties = materialize(plants, "plants"), materialize(counties.unionByName(added), "county-spellings")
    report("backfill_counties_from_atlas", plants, moved, unnamed)
    plants = materialize(repairs.backfill_counties_from_feed(before(plants), counties, wh.gen_rows)[0], "plants")
    report("backfill_counties_from_feed", plants, moved, unnamed)
    plants = materialize(spelling.correct_county_names(plants, wh.atlas, wh.lookups.filter(F.col("dimension") == "state")), "plants")
    report("correct_county_names", plants, _differs(county="stored_county"), unnamed)
    plants = materialize(repairs.attach_coordinates(plants, wh.atlas), "plants")
    report("attach_plant_coordinates", plants, F.coalesce("latitude", "longitude").isNotNull(), F.col("latitude").isNull() | F.col("longitude").isNull())

    inventory = wh.inventory.withColumn("old_code", F.col("ba_code"))
    inventory = materialize(repairs.backfill_balancing_authorities(inventory, wh.gen_rows, wh.codes), "generators")
    report("backfill_balancing_authorities", inventory, _differs(ba_code="old_code"), F.col("ba_code").isNull())

    facts = materialize(prod.first_and_last_per_fact(wh.accepted_production()), "first-and-last-facts")
    facts = materialize(repairs.overwrite_saturated_gross(facts.withColumn("old_gross", F.col("gross_generation"))), "facts")
    report("repair_saturated_gross", facts, _differs(gross_generation="old_gross"), F.coalesce(F.col("gross_generation") == F.lit(repairs.GROSS_CEILING).cast("decimal(14,2)"), F.lit(False)))
    facts = repairs.normalize_units(facts)
    report("normalize_generation_units", facts, _differs(net_generation="net_mwh", gross_generation="gross_mwh"),
           ~(repairs.known_unit("net_units") & repairs.known_unit("gross_units")))

    build.write_places(plants, wh.counties, out_dir)
    store.write_table("generators", build.generator_tables(inventory, wh.entities, wh.intervals, wh.codes)["generators"], out_dir)
    unit = lambda c: F.when(repairs.known_unit(c), F.lit("megawatthours")).otherwise(F.col(c)).alias(c)
    converted = facts.select("month", "plant_id", "fuel", F.col("net_mwh").alias("net_generation"), F.col("gross_mwh").alias("gross_generation"), unit("net_units"), unit("gross_units"))
    store.write_table("production", build.production_table(converted, wh.codes), out_dir)
    summary = reports[0]
    for part in reports[1:]:
        summary = summary.unionByName(part)
    return summary


def recovered_generators(wh: Warehouse) -> DataFrame:
    """(plant_id, generator_id, reason, from_month, ...) for every refused generator, from its first sound row.

    A row is sound when the load would accept it as a generator's earliest row.
    An owner id that was refused gives way to the accepted owner of the same
    name.  Generators without a sound row keep NULLs.
    """
    refused = gens.generator_rejects(wh.judged_generators)
    rows = join_on(wh.gen_rows, refused, gens.GEN_KEY, "left_semi")
    ids = wh.entities.select("entity_id", F.lit(True).alias("_accepted"))
    names = wh.entities.filter("entity_name is not null").select(name_key("entity_name").alias("_name"), F.col("entity_id").alias("_same_name"))
    rows = (rows.join(ids, "entity_id", "left").withColumn("_name", name_key("entity_name")).join(names, "_name", "left")
            .withColumn("entity_id", F.when(F.col("_accepted"), F.col("entity_id")).otherwise(F.col("_same_name"))).drop("_accepted", "_name", "_same_name"))
    sound = gens.judge_generators(rows, wh.codes, wh.entities, wh.default_ba_code).filter("reason is null")
    firsts = (sound.groupBy(*gens.GEN_KEY).agg(first_row(gens.ORDER, RECOVERED))
              .select(*gens.GEN_KEY, F.col("_row.period").alias("from_month"), *unpack("_row", RECOVERED)))
    return join_on(refused, firsts, gens.GEN_KEY, "left").select(*gens.GEN_KEY, "reason", "from_month", *RECOVERED)


def write_recovered(wh: Warehouse, recovered: DataFrame, out_dir: str) -> None:
    """Write the generators and status history with the recovered ones added, and the list of those still refused."""
    added = recovered.filter("from_month is not null").select(*gens.INVENTORY_COLUMNS)
    inventory = materialize(wh.inventory.unionByName(added), "generators")
    intervals = gens.generator_status_intervals(wh.gen_rows, wh.codes, inventory)
    tables = build.generator_tables(inventory, wh.entities, intervals, wh.codes)
    for name in ("generators", "gen_dates"):
        store.write_table(name, tables[name], out_dir)
    build.write_refusals({"generator_rejects": recovered.filter("from_month is null").select(*gens.GEN_KEY, "reason")}, out_dir)
