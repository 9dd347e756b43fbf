"""Bringing a stored warehouse up to date with newly saved pages.

Stored rows win: they keep their ids and values, and only keys that the
warehouse does not have yet are added, numbered after the largest stored id.
A plant's placeholder county and a generator's status history are the two
things that new pages may complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import join_on
from wattlake.operators import generators as gens
from wattlake.operators import lookups as lk
from wattlake.operators import plants as pl
from wattlake.operators import production as prod
from wattlake.plans import build
from wattlake.plans.stored import StoredWarehouse
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize
from wattlake.sources import warehouse as store

# Lookup dimension -> stored table and its code and name columns.
STORED_LOOKUPS = {
    "technology": ("technologies", "tech_name", "tech_name"),
    "sector": ("sectors", "sector_code", "sector_name"),
    "fuel": ("fuels", "symbol", "fuel_description"),
    "balancing_authority": ("balancing_auths", "ba_code", "ba_name"),
}


def stored_lookups(stored: StoredWarehouse) -> DataFrame:
    """The stored lookup tables as one (dimension, code, name, id).

    States and statuses are stored under their codes; their ids only number
    them here.
    """
    def coded(name, table, code, text):
        number = F.row_number().over(Window.orderBy(code)).cast("bigint")
        return stored.table(table).select(F.lit(name).alias("dimension"), F.col(code).alias("code"), F.col(text).alias("name"), number.alias("id"))

    found = coded("state", "states", "symbol", "state_name").unionByName(coded("status", "genstatus", "id", "status_description"))
    for name, (table, code, text) in STORED_LOOKUPS.items():
        found = found.unionByName(stored.table(table).select(
            F.lit(name).alias("dimension"), F.col(code).alias("code"), F.col(text).alias("name"), "id"))
    return found


def _added(stored: DataFrame, derived: DataFrame, name: str) -> DataFrame:
    """``stored`` and the rows of ``derived`` with a new ``name``, numbered on in order of their ids (bounded lists)."""
    new = derived.join(stored.select(name), name, "left_anti").withColumn("id", F.row_number().over(Window.orderBy("id")))
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return stored.unionByName(new.withColumn("id", F.col("id") + F.lit(int(top))).select(*stored.columns))


def updated_fuels(stored: StoredWarehouse, taxonomy: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    """Fuel tables with new categories, subcategories and fuels; a stored fuel without a subcategory may gain one."""
    fresh = build.fuel_tables(taxonomy, lookups)
    old_names = fresh["fuel_categories"].select(F.col("id").alias("category_id"), "category_name")
    categories = _added(stored.table("fuel_categories"), fresh["fuel_categories"], "category_name")
    ids = categories.select(F.col("id").alias("category_id"), "category_name")
    derived = (fresh["fuel_subcategories"].join(F.broadcast(old_names), "category_id", "left").drop("category_id")
               .join(F.broadcast(ids), "category_name", "left"))
    subcategories = _added(stored.table("fuel_subcategories"), derived, "subcategory_name")
    labels = (lk.categorize_fuels(taxonomy, lookups)
              .join(F.broadcast(subcategories.select(F.col("id").alias("_new"), F.col("subcategory_name").alias("subcategory"))), "subcategory")
              .select(F.col("fuel").alias("symbol"), "_new"))
    fuels = (fresh["fuels"].drop("subcategory_id").join(stored.table("fuels").select("id", "subcategory_id"), "id", "left")
             .join(F.broadcast(labels), "symbol", "left")
             .select("id", "symbol", "fuel_description", F.coalesce("subcategory_id", "_new").alias("subcategory_id")))
    return {"fuel_categories": categories, "fuel_subcategories": subcategories, "fuels": fuels}


def updated_plants(stored: StoredWarehouse, new: Warehouse, lookups: DataFrame) -> dict[str, DataFrame]:
    """Plants and counties: new plants join, stored ones only trade the placeholder county for a real one.

    The atlas fills coordinates and counties as in the first load; a plant that
    it no longer lists keeps its stored coordinates.
    """
    old_plants, old_counties = stored.plants, stored.table("counties").select("state", F.col("county_name").alias("county"), "id")
    settled = old_plants.filter(~F.col("county").eqNullSafe(pl.UNKNOWN_COUNTY))
    candidates = materialize(new.county_candidates.join(settled.select("plant_id"), "plant_id", "left_anti"), "new-plants")
    counties = materialize(pl.county_dimension(candidates, existing=old_counties), "counties")
    plants = pl.upsert_plants(pl.plant_dimension(candidates, counties), old_plants)
    tables = build.plant_and_county_tables(plants, counties, new.atlas, lookups)
    kept = stored.table("plants").select("id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    located = tables["plants"].join(kept, "id", "left")
    tables["plants"] = located.withColumns({"latitude": F.coalesce("latitude", "_lat"), "longitude": F.coalesce("longitude", "_lon")}).drop("_lat", "_lon")
    return tables


def updated_tables(stored: StoredWarehouse, new: Warehouse) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The fourteen tables after the update, and what it refused."""
    lookups = materialize(lk.load_lookup_lists(new.raw("facets"), existing=stored_lookups(stored)), "lookups")
    tables = build.lookup_tables(lookups)

    old_generators, old_entities = stored.table("generators"), stored.entities
    loaded = old_generators.select("plant_id", F.col("gen_id").alias("generator_id"))
    firsts = materialize(join_on(gens.generator_first_rows(new.gen_rows), loaded, gens.GEN_KEY, "left_anti"), "new-generators")
    owners, refused_owners = gens.owner_entities(firsts, lookups, existing=old_entities)
    judged = materialize(gens.judge_generators(firsts, lookups, old_entities.unionByName(owners), new.default_ba_code), "judged-generators")
    inventory = gens.load_generator_inventory(judged)
    runs = gens.extend_status_intervals(stored.intervals, gens.monthly_status(new.gen_rows))
    runs = gens.loaded_runs(runs, lookups, loaded.unionByName(inventory.select(*gens.GEN_KEY)))
    added = build.generator_tables(inventory, owners, runs, lookups)
    tables |= {"generators": old_generators.unionByName(added["generators"]), "gen_dates": added["gen_dates"],
               "entities": stored.table("entities").unionByName(added["entities"])}

    old_facts = stored.table("production")
    facts = build.production_table(prod.load_monthly_production(new.prod_rows(), lookups), lookups)
    key = ["prod_year", "month_year", "plant_id", "fuel_id"]
    tables["production"] = old_facts.unionByName(facts.join(old_facts.select(*key), key, "left_anti").select(*old_facts.columns))

    tables |= updated_fuels(stored, new.taxonomy, lookups) | updated_plants(stored, new, lookups)
    return tables, {"generator_rejects": gens.generator_rejects(judged), "refused_owners": refused_owners,
                    "production_rejects": prod.production_rejects(new.prod_rows(), lookups)}


def update_warehouse(spark: SparkSession, data_dir: str, stored_dir: str, out_dir: str,
                     tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge the pages of ``data_dir`` into the warehouse in ``stored_dir`` and write the result to ``out_dir``.

    The folder may hold only the new pages or all pages saved so far; pages
    that were loaded before change nothing, so a second update gives the same
    tables.  ``tables`` replaces raw tables, as in :class:`Warehouse`.  Stored
    production and generators are copied as they are, without a shuffle by key;
    ``stored_dir`` stays as it is.

    Returns one row per generator of the updated warehouse, ``run`` telling
    whether it was stored before (``first``) or came with the update
    (``update``).  A generator that the first load refused is judged again, on
    its earliest row among the given pages.
    """
    stored = StoredWarehouse(spark, stored_dir)
    updated, refused = updated_tables(stored, Warehouse(spark, data_dir, tables=tables))
    for name in store.TABLES:
        store.write_table(name, updated[name], out_dir)
    build.write_refusals(refused, out_dir)
    before = stored.table("generators").select("plant_id", F.col("gen_id").alias("generator_id"), F.lit("first").alias("_run"))
    return (join_on(StoredWarehouse(spark, out_dir).inventory, before, gens.GEN_KEY, "left")
            .select(*gens.GEN_KEY, F.coalesce("_run", F.lit("update")).alias("run"), *gens.INVENTORY_COLUMNS[2:]))
