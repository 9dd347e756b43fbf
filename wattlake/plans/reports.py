"""Generation and capacity reports.

Every report starts from the fact table and aggregates per plant (or plant
and fuel) *before* joining plants, so the join and the final shuffle see one
row per plant instead of one per monthly fact.  Fuel labels and lookup
dimensions are bounded by the served lists and are broadcast.  Decimal sums
are cast back to the declared result widths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.functions.columns import join_on, year_range

NET = DecimalType(24, 2)
CAP = DecimalType(16, 2)
STORAGE = "Storage"
DEFAULT_YEAR = 2021
DEFAULT_AS_OF = "2021-12-01"


def _in_year(facts: DataFrame, year: int | None) -> DataFrame:
    return facts if year is None else facts.filter(year_range("month", year))


def _labelled(facts: DataFrame, labels: DataFrame) -> DataFrame:
    return facts.join(labels.select("fuel", "subcategory"), "fuel", "left")


def _without_storage(df: DataFrame) -> DataFrame:
    return df.filter(F.col("subcategory").isNotNull() & (F.col("subcategory") != STORAGE))


def unit_audit(facts: DataFrame, unit: str = "megawatthours") -> DataFrame:
    """Number of facts with a net or gross unit other than ``unit`` (NULL units pass)."""
    wrong = ((F.col("net_units").isNotNull() & (F.col("net_units") != unit))
             | (F.col("gross_units").isNotNull() & (F.col("gross_units") != unit)))
    return facts.agg(F.count(F.when(wrong, 1)).cast("bigint").alias("mismatches"))


def state_generation(facts: DataFrame, plants: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """(state, net) for one year, every fuel included, largest first."""
    per_plant = (_in_year(facts, year).groupBy("plant_id")
                 .agg(F.sum("net_generation").alias("net")))
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .groupBy("state").agg(F.sum("net").cast(NET).alias("net"))
            .orderBy(F.col("net").desc_nulls_last(), "state"))


def state_primary_fuel(facts: DataFrame, plants: DataFrame, labels: DataFrame,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Each state's top fuel symbol for a year with its share of the state total.

    Only fuels with a subcategory count (storage included).  Ties all appear.
    """
    per_plant = (_in_year(facts, year)
                 .join(labels.filter(F.col("subcategory").isNotNull()).select("fuel", "subcategory"),
                       "fuel")
                 .groupBy("plant_id", "fuel", "subcategory")
                 .agg(F.sum("net_generation").alias("net")))
    per_fuel = (per_plant.join(plants.select("plant_id", "state"), "plant_id")
                .groupBy("state", "fuel", "subcategory")
                .agg(F.sum("net").cast(NET).alias("fuel_net")))
    w = Window.partitionBy("state")
    ranked = (per_fuel.withColumn("state_total", F.sum("fuel_net").over(w).cast(NET))
              .withColumn("_top", F.max("fuel_net").over(w)))
    pct = F.round(F.try_divide(F.col("fuel_net") * 100, F.col("state_total")), 1).cast("double")
    return (ranked.filter(F.col("fuel_net") == F.col("_top"))
            .select("state", "fuel", "subcategory", "fuel_net", pct.alias("pct"), "state_total")
            .orderBy(F.col("state_total").desc_nulls_last(), "state", "fuel"))


def plants_using_fuel(facts: DataFrame, plants: DataFrame, symbol: str = "OOG") -> DataFrame:
    """(plant_id, name, county, state, month): one row per fact of ``symbol``."""
    return (facts.filter(F.col("fuel") == symbol).select("plant_id", "month")
            .join(plants, "plant_id")
            .select("plant_id", "name", "county", "state", "month"))


def monthly_plant_production(facts: DataFrame, plants: DataFrame, labels: DataFrame,
                             coordinates: DataFrame) -> DataFrame:
    """Flat monthly export with place, coordinates and subcategory; storage left out."""
    rows = _without_storage(_labelled(facts, labels))
    return (rows.join(plants, "plant_id")
            .join(coordinates.select("plant_id", "latitude", "longitude"), "plant_id", "left")
            .select("month", "state", "county", "plant_id", "fuel",
                    F.col("name").alias("plant_name"), "longitude", "latitude", "subcategory",
                    F.col("net_generation").alias("net"))
            .orderBy("month", "plant_id", "fuel"))


def state_subcategory_generation(facts: DataFrame, plants: DataFrame, labels: DataFrame,
                                 year: int | None = None) -> DataFrame:
    """(state, subcategory, net) over all years (or one), storage left out."""
    per_plant = (_without_storage(_labelled(_in_year(facts, year), labels))
                 .groupBy("plant_id", "subcategory").agg(F.sum("net_generation").alias("net")))
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .groupBy("state", "subcategory").agg(F.sum("net").cast(NET).alias("net")))


def _distinct_titles(names: list[str]) -> list[str]:
    """Column names that stay apart when case is ignored."""
    taken, titles = {"state"}, []
    for name in names:
        title, n = name, 1
        while title.lower() in taken:
            n += 1
            title = f"{name} ({n})"
        taken.add(title.lower())
        titles.append(title)
    return titles


def state_fuel_pivot(facts: DataFrame, plants: DataFrame, labels: DataFrame,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per state, one column per non-storage subcategory of the fuel list.

    Columns are the trimmed subcategory names in name order, including
    subcategories no fact uses; empty cells are 0.  Of names that differ only
    in case, the second and later ones get a number: ``Gas``, ``gas (2)``.
    Only the column names (bounded by the fuel taxonomy) are collected to the
    driver.
    """
    names = sorted({r["n"] for r in _without_storage(labels)
                    .select(F.trim("subcategory").alias("n")).distinct().collect()})
    sums = (state_subcategory_generation(facts, plants, labels, year)
            .withColumn("subcategory", F.trim("subcategory")))
    cells = [F.coalesce(F.sum(F.when(F.col("subcategory") == n, F.col("net"))), F.lit(0)).cast(NET).alias(title)
             for n, title in zip(names, _distinct_titles(names))]
    return (sums.groupBy("state").agg(*cells) if cells else sums.select("state").distinct()).orderBy("state")


def county_generation(facts: DataFrame, plants: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """(state, county, net, year) for one year, every fuel included."""
    per_plant = (_in_year(facts, year).groupBy("plant_id")
                 .agg(F.sum("net_generation").alias("net")))
    return (per_plant.join(plants.select("plant_id", "state", "county"), "plant_id")
            .groupBy("state", "county").agg(F.sum("net").cast(NET).alias("net"))
            .withColumn("year", F.lit(year).cast("int")))


def monthly_subcategory_generation(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """(month, subcategory, net) over every plant, storage left out."""
    return (_without_storage(_labelled(facts, labels))
            .groupBy("month", "subcategory")
            .agg(F.sum("net_generation").cast(NET).alias("net")))


def yearly_subcategory_generation(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """(year, subcategory, net), storage left out."""
    return (_without_storage(_labelled(facts, labels))
            .groupBy(F.year("month").alias("year"), "subcategory")
            .agg(F.sum("net_generation").cast(NET).alias("net")))


def generators_started_per_year(inventory: DataFrame) -> DataFrame:
    """(year, generators) by year of first operation; NULL is its own group."""
    return (inventory.groupBy(F.year("first_operating_month").alias("year"))
            .agg(F.count(F.lit(1)).alias("generators"))
            .orderBy(F.col("year").asc_nulls_first()))


def entity_capacity(active: DataFrame, inventory: DataFrame, entities: DataFrame,
                    lookups: DataFrame) -> DataFrame:
    """Active nameplate capacity per owner and sector, largest first."""
    sectors = F.broadcast(lookups.filter(F.col("dimension") == "sector")
                          .select(F.col("code").alias("sector_code"),
                                  F.col("name").alias("sector_name")))
    per_entity = (join_on(active, inventory.select("plant_id", "generator_id", "entity_id"),
                          ["plant_id", "generator_id"])
                  .groupBy("entity_id").agg(F.sum("nameplate_mw").alias("capacity")))
    return (per_entity.join(entities, "entity_id")
            .join(sectors, "sector_code", "left")
            .select("entity_id", "entity_name", F.col("capacity").cast(CAP).alias("capacity"),
                    "sector_code", "sector_name")
            .orderBy(F.col("capacity").desc_nulls_last(), "entity_id"))


def top_plants_by_capacity(active: DataFrame, inventory: DataFrame, entities: DataFrame,
                           plants: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """Active capacity per (plant, subcategory) with owner and plant total; first ``n`` rows."""
    gens = (join_on(active, inventory.select("plant_id", "generator_id", "entity_id", "fuel"),
                    ["plant_id", "generator_id"])
            .join(labels.filter(F.col("subcategory").isNotNull()).select("fuel", "subcategory"),
                  "fuel")
            .join(entities.select("entity_id", "entity_name"), "entity_id", "left"))
    per = (gens.groupBy("plant_id", "subcategory")
           .agg(F.sum("nameplate_mw").cast(CAP).alias("capacity"),
                F.min("entity_name").alias("entity_name")))
    total = F.sum("capacity").over(Window.partitionBy("plant_id")).cast(DecimalType(26, 2))
    return (per.withColumn("plant_total", total).join(plants, "plant_id", "left")
            .select("plant_id", "name", "subcategory", "entity_name", "state", "county",
                    "capacity", "plant_total")
            .orderBy(F.col("plant_total").desc_nulls_last(), "plant_id", "subcategory")
            .limit(n))


def capacity_by_subcategory(active_op: DataFrame, inventory: DataFrame, labels: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Operating capacity per subcategory; every labelled subcategory appears, 0 if idle."""
    subcats = labels.filter(F.col("subcategory").isNotNull()).select("subcategory").distinct()
    per = (join_on(active_op, inventory.select("plant_id", "generator_id", "fuel"),
                   ["plant_id", "generator_id"])
           .join(labels.select("fuel", "subcategory"), "fuel")
           .groupBy("subcategory")
           .agg(F.sum(F.coalesce("nameplate_mw", F.lit(0))).alias("capacity")))
    year = F.year(F.lit(as_of).cast("date"))
    return (subcats.join(per, "subcategory", "left")
            .select(year.cast("int").alias("year"), "subcategory",
                    F.coalesce("capacity", F.lit(0)).cast(CAP).alias("capacity"))
            .orderBy("subcategory"))


def balancing_authority_capacity(active: DataFrame, inventory: DataFrame, lookups: DataFrame) -> DataFrame:
    """Active nameplate capacity and generator count per balancing authority.

    Generators whose authority could not be resolved form the NULL group.
    """
    names = F.broadcast(lookups.filter(F.col("dimension") == "balancing_authority")
                        .select(F.col("code").alias("ba_code"), F.col("name").alias("ba_name")))
    per = (join_on(active, inventory.select("plant_id", "generator_id", "ba_code"),
                   ["plant_id", "generator_id"])
           .groupBy("ba_code")
           .agg(F.count(F.lit(1)).alias("generators"), F.sum("nameplate_mw").cast(CAP).alias("capacity")))
    return (per.join(names, "ba_code", "left")
            .select("ba_code", "ba_name", "generators", "capacity")
            .orderBy(F.col("capacity").desc_nulls_last(), "ba_code"))


def state_capacity_by_subcategory(active: DataFrame, inventory: DataFrame, plants: DataFrame,
                                  labels: DataFrame) -> DataFrame:
    """Active nameplate capacity per (state, subcategory); fuels without a subcategory left out."""
    per_plant = (join_on(active, inventory.select("plant_id", "generator_id", "fuel"),
                         ["plant_id", "generator_id"])
                 .join(labels.filter(F.col("subcategory").isNotNull()).select("fuel", "subcategory"), "fuel")
                 .groupBy("plant_id", "subcategory")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("nameplate_mw").alias("cap")))
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .groupBy("state", "subcategory")
            .agg(F.sum("n").cast("bigint").alias("generators"), F.sum("cap").cast(CAP).alias("capacity")))
