"""The full load, in order, into the fourteen warehouse tables.

Order: lookups; generators (counties, plants, owners, generators, status
intervals); production (production-only plants, facts); the fuel taxonomy;
the atlas county repair; coordinates.  Every table is written once to a new
folder.  The inputs shared by many stages (lookups, owners, counties) are
checkpointed when first built, so later stages start from stored data and a
lost executor only recomputes its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import join_on, name_key
from wattlake.operators import generators as gens
from wattlake.operators import lookups as lk
from wattlake.operators import production as prod
from wattlake.operators import repairs
from wattlake.operators.keys import assign_dense_ids
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize, scratch_path
from wattlake.sources import warehouse as store


def lookup_tables(lookups: DataFrame) -> dict[str, DataFrame]:
    def dim(name):
        return lookups.filter(F.col("dimension") == name)
    return {
        "states": dim("state").select(F.col("code").alias("symbol"), F.col("name").alias("state_name")),
        "technologies": dim("technology").select("id", F.col("code").alias("tech_name")),
        "sectors": dim("sector").select("id", F.col("code").alias("sector_code"),
                                        F.col("name").alias("sector_name")),
        "genstatus": dim("status").select(F.col("code").alias("id"),
                                          F.col("name").alias("status_description")),
        "balancing_auths": dim("balancing_authority").select("id", F.col("code").alias("ba_code"),
                                                             F.col("name").alias("ba_name")),
    }


def _ids(lookups: DataFrame, name: str, alias: str) -> DataFrame:
    return F.broadcast(lookups.filter(F.col("dimension") == name)
                       .select(F.col("code").alias(f"_{alias}_code"), F.col("id").alias(alias)))


def generator_tables(inventory: DataFrame, owners: DataFrame, intervals: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    tech, fuel, ba = _ids(lookups, "technology", "tech_id"), _ids(lookups, "fuel", "energy_source_id"), \
        _ids(lookups, "balancing_authority", "balance_id")
    generators = (inventory.join(tech, inventory["technology"] == tech["_tech_id_code"], "left")
                  .join(fuel, inventory["fuel"] == fuel["_energy_source_id_code"], "left")
                  .join(ba, inventory["ba_code"] == ba["_balance_id_code"], "left")
                  .select("plant_id", F.col("generator_id").alias("gen_id"), "entity_id", "tech_id",
                          "energy_source_id", "balance_id",
                          F.col("nameplate_mw").alias("nameplate_capacity_mw"),
                          F.col("summer_mw").alias("summer_capacity_mw"),
                          F.col("winter_mw").alias("winter_capacity_mw"),
                          F.col("first_operating_month").alias("op_year_month")))
    sector = _ids(lookups, "sector", "sector_id")
    entities = (owners.join(sector, owners["sector_code"] == sector["_sector_id_code"], "left")
                .select(F.col("entity_id").alias("id"), "entity_name", "sector_id"))
    gen_dates = intervals.select("plant_id", F.col("generator_id").alias("gen_id"),
                                 F.col("status").alias("genstatus"),
                                 F.col("start_month").alias("start_date"),
                                 F.col("end_month").alias("end_date"))
    return {"generators": generators, "entities": entities, "gen_dates": gen_dates}


def production_table(facts: DataFrame, lookups: DataFrame) -> DataFrame:
    fuel = _ids(lookups, "fuel", "fuel_id")
    return (facts.join(fuel, facts["fuel"] == fuel["_fuel_id_code"], "left")
            .select(F.col("month").alias("month_year"), "plant_id", "fuel_id", "net_generation",
                    "gross_generation", F.col("net_units").alias("net_gen_units"),
                    F.col("gross_units").alias("gross_gen_units"),
                    F.year("month").alias("prod_year")))


def fuel_tables(taxonomy: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    categories, subcategories = lk.fuel_hierarchy(taxonomy)
    labels = lk.categorize_fuels(taxonomy, lookups)
    fuels = (lookups.filter(F.col("dimension") == "fuel")
             .select("id", F.col("code").alias("symbol"), F.col("name").alias("fuel_description"))
             .join(labels.withColumnRenamed("fuel", "symbol"), "symbol", "left")
             .join(F.broadcast(subcategories.select(F.col("id").alias("subcategory_id"),
                                                    F.col("subcategory_name").alias("subcategory"))),
                   "subcategory", "left")
             .select("id", "symbol", "fuel_description", "subcategory_id"))
    return {"fuel_categories": categories, "fuel_subcategories": subcategories, "fuels": fuels}


def plant_and_county_tables(plants: DataFrame, counties: DataFrame, atlas: DataFrame, lookups: DataFrame) -> dict[str, DataFrame]:
    """Counties and plants after the atlas repair and coordinates; ``counties`` keep their ids."""
    fixed, new_counties, _ = repairs.backfill_counties_from_atlas(plants, counties, atlas, lookups)
    top = counties.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    added = assign_dense_ids(new_counties, ["state", "county"], start=int(top) + 1)
    all_counties = counties.unionByName(added.select("state", "county", "id"))
    located = repairs.attach_coordinates(fixed, atlas)
    plants = (join_on(located, all_counties.withColumnRenamed("id", "county_id"), ["state", "county"], "left")
              .select(F.col("plant_id").alias("id"), F.col("name").alias("plant_name"), "county_id",
                      "latitude", "longitude"))
    return {"counties": all_counties.select("id", "state", F.col("county").alias("county_name")),
            "plants": plants}


def write_places(plants: DataFrame, counties: DataFrame, out_dir: str) -> None:
    """Write repaired ``plants`` and their ``counties`` as a new snapshot of both tables.

    Counties keep their ids; a county that plants spell anew takes that
    spelling, and counties of repaired plants that are not stored yet are added.
    """
    named = plants.select("plant_id", "name", "state", "county", *[c if c in plants.columns else F.lit(None).alias(c) for c in ("latitude", "longitude")],
                          name_key("county").alias("_k"))
    spelled = named.filter("county is not null").groupBy("state", "_k").agg(F.min("county").alias("_new"))
    old = join_on(counties.withColumn("_k", name_key("county")), spelled, ["state", "_k"], "left")
    fresh = join_on(spelled, counties.withColumn("_k", name_key("county")), ["state", "_k"], "left_anti")
    top = counties.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    added = assign_dense_ids(fresh.select("state", F.col("_new").alias("county")), ["state", "county"], start=int(top) + 1)
    counties = materialize(old.select("id", "state", F.coalesce("_new", "county").alias("county_name"))
                           .unionByName(added.select("id", "state", F.col("county").alias("county_name"))), "counties")
    ids = counties.select("state", name_key("county_name").alias("_k"), F.col("id").alias("county_id"))
    store.write_table("counties", counties, out_dir)
    store.write_table("plants", join_on(named, ids, ["state", "_k"], "left")
                      .select(F.col("plant_id").alias("id"), F.col("name").alias("plant_name"), "county_id", "latitude", "longitude"), out_dir)


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The fourteen tables, in load order: lookups, generators, production, fuels, plants."""
    lookups = wh.lookups
    tables = dict(lookup_tables(lookups))
    tables.update(generator_tables(wh.inventory, wh.entities, wh.intervals, lookups))
    tables["production"] = production_table(wh.facts(), lookups)
    tables.update(fuel_tables(wh.taxonomy, lookups))
    tables.update(plant_and_county_tables(wh.plants, wh.counties, wh.atlas, lookups))
    return tables


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load everything from ``data_dir`` into a new warehouse folder.

    Returns (table_name, rows) for the written tables.  ``out_dir`` must not
    exist yet; by default a fresh folder under the checkpoint root is used.
    ``tables`` replaces raw tables, as in :class:`Warehouse`.
    """
    out = out_dir or scratch_path(spark, "warehouse")
    wh = Warehouse(spark, data_dir, tables=tables)
    tables = warehouse_tables(wh)
    for name in store.TABLES:
        store.write_table(name, tables[name], out)
    write_refusals(refusal_tables(wh), out)
    return table_counts(spark, out)


def refusal_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """What the load refused, each row with its reason, so nothing is lost silently."""
    return {
        "generator_rejects": gens.generator_rejects(wh.judged_generators),
        "refused_owners": wh.refused_owners,
        "production_rejects": prod.production_rejects(wh.prod_rows(), wh.codes),
        "county_backfill_misses": repairs.county_backfill_misses(wh.plants, wh.atlas, wh.lookups),
    }


def write_refusals(refused: dict[str, DataFrame], root: str) -> None:
    """Write the refusal tables under ``<root>/_refusals/<name>``."""
    for name, df in refused.items():
        df.write.parquet(f"{root.rstrip('/')}/_refusals/{name}")


def write_repaired_production(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the production table with saturated gross values repaired as a new snapshot.

    The stored table is never overwritten: the snapshot is written to
    ``<out_dir>/production``, partitioned by year like the table it replaces,
    and that folder is returned.
    """
    wh = Warehouse(spark, data_dir)
    both = materialize(prod.first_and_last_per_fact(wh.accepted_production()), "first-and-last-facts")
    repaired = repairs.overwrite_saturated_gross(both)
    return store.write_table("production", production_table(repaired, wh.codes), out_dir)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, rows) of every table under ``root``, read with declared types."""
    parts = [store.read_table(spark, name, root).groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in store.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, write and read back the warehouse; (table_name, rows) after reading back."""
    out = out_dir or scratch_path(spark, "warehouse")
    build_warehouse(spark, data_dir, out)
    return table_counts(spark, out)


# constraint audit ---------------------------------------------------------
PRIMARY_KEYS = {
    "states": ["symbol"], "counties": ["id"], "fuel_categories": ["id"], "fuel_subcategories": ["id"],
    "fuels": ["id"], "balancing_auths": ["id"], "sectors": ["id"], "entities": ["id"], "plants": ["id"],
    "technologies": ["id"], "genstatus": ["id"], "generators": ["plant_id", "gen_id"],
}
UNIQUE_KEYS = {
    "counties": [["state", "county_name"]], "fuels": [["symbol"]], "balancing_auths": [["ba_code"]],
    "entities": [["entity_name"]],
    "gen_dates": [["plant_id", "gen_id", "genstatus", "start_date", "end_date"]],
    "production": [["month_year", "plant_id", "fuel_id"]],
}
# Names that are unique ignoring case and accents.
NAME_COLUMNS = ("county_name", "entity_name")
# (table, columns) -> (parent table, parent columns)
FOREIGN_KEYS = [
    ("counties", ["state"], "states", ["symbol"]),
    ("fuel_subcategories", ["category_id"], "fuel_categories", ["id"]),
    ("fuels", ["subcategory_id"], "fuel_subcategories", ["id"]),
    ("entities", ["sector_id"], "sectors", ["id"]),
    ("plants", ["county_id"], "counties", ["id"]),
    ("generators", ["plant_id"], "plants", ["id"]),
    ("generators", ["entity_id"], "entities", ["id"]),
    ("generators", ["tech_id"], "technologies", ["id"]),
    ("generators", ["energy_source_id"], "fuels", ["id"]),
    ("generators", ["balance_id"], "balancing_auths", ["id"]),
    ("gen_dates", ["plant_id", "gen_id"], "generators", ["plant_id", "gen_id"]),
    ("gen_dates", ["genstatus"], "genstatus", ["id"]),
    ("production", ["plant_id"], "plants", ["id"]),
    ("production", ["fuel_id"], "fuels", ["id"]),
]
# Declared text widths.
LENGTHS = [
    ("states", "symbol", 2), ("counties", "state", 2), ("counties", "county_name", 50),
    ("fuels", "symbol", 4), ("balancing_auths", "ba_code", 7), ("entities", "entity_name", 80),
    ("plants", "plant_name", 100), ("generators", "gen_id", 6),
    ("production", "net_gen_units", 30), ("production", "gross_gen_units", 30),
]


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for keys, foreign keys and text widths.

    A key violation counts every row whose non-NULL key occurs more than
    once, names of counties and owners compared ignoring case and accents; a foreign key counts non-NULL references without a parent; a width
    rule counts longer texts.  Rules without violations are listed with 0.
    """
    parts = []

    def present(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    def dup_rows(table, cols, rule):
        df = tables[table].filter(present(cols))
        dups = (df.groupBy(*[name_key(c) if c in NAME_COLUMNS else F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")))
        return dups.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           F.col("violations").cast("bigint"))

    for table, cols in PRIMARY_KEYS.items():
        parts.append(dup_rows(table, cols, "pk"))
    for table, keys in UNIQUE_KEYS.items():
        for cols in keys:
            parts.append(dup_rows(table, cols, "unique:" + ",".join(cols)))
    for table, cols, parent, pcols in FOREIGN_KEYS:
        child = tables[table].filter(present(cols))
        keys = tables[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).distinct()
        orphans = child.join(keys, cols, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(orphans.select(F.lit(table).alias("table_name"),
                                    F.lit("fk:" + ",".join(cols)).alias("rule"),
                                    F.col("violations").cast("bigint")))
    for table, col, width in LENGTHS:
        long_ = tables[table].agg(F.count(F.when(F.length(col) > width, 1)).alias("violations"))
        parts.append(long_.select(F.lit(table).alias("table_name"), F.lit(f"length:{col}").alias("rule"),
                                  F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from ``data_dir`` and audit it."""
    out = scratch_path(spark, "warehouse")
    build_warehouse(spark, data_dir, out)
    return constraint_audit(store.read_warehouse(spark, out))
