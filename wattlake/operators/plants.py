"""Plants and counties.

A plant takes its name, state and county from its earliest usable generator
row; plants that only ever appear in the production feed are added under the
``NA`` county of the state on their earliest production row.  Counties are
unique per state ignoring case and accents, keeping the earliest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import earliest_rows, first_row, join_on, name_key, unpack
from wattlake.operators.keys import assign_dense_ids
from wattlake.operators.production import TOTAL_FUEL
from wattlake.operators.lookups import codes

UNKNOWN_COUNTY = "NA"
ORDER = ["period", "response_id", "pos"]


def plant_first_rows(gen_rows: DataFrame) -> DataFrame:
    """Each plant's earliest generator row: (plant_id, name, state, county, period, response_id, pos)."""
    return (earliest_rows(gen_rows, ["plant_id"], ["plant_name", "state", "county"])
            .select("plant_id", "plant_name", "state", "county", *ORDER)
            .withColumnRenamed("plant_name", "name"))


def plant_first_rows_from_generators(generator_firsts: DataFrame) -> DataFrame:
    """Each plant's earliest row, taken from its generators' earliest rows.

    The earliest row of a plant is the earliest of its generators' earliest
    rows, so this reads one row per generator instead of the whole feed.
    """
    return (generator_firsts.groupBy("plant_id")
            .agg(first_row(ORDER, ["plant_name", "state", "county"]))
            .select("plant_id", *unpack("_row", ["plant_name", "state", "county", *ORDER]))
            .withColumnRenamed("plant_name", "name"))


def production_only_plants(gen_rows: DataFrame, prod_rows: DataFrame, lookups: DataFrame,
                           plant_names: DataFrame) -> DataFrame:
    """Plants with production but no usable generator row.

    Qualifying production rows are not ``ALL``, have a valid month and a known
    fuel.  The state comes from the earliest such row; the name from the
    production plant list.  The feed is reduced to one row per plant before it
    meets the generator plants.  Columns: plant_id, name, state, county, and the
    ordering columns of that earliest row.
    """
    known = codes(lookups, "fuel", "_known")
    rows = (prod_rows.filter(F.col("month").isNotNull() & ~F.col("fuel").eqNullSafe(TOTAL_FUEL))
            .join(known, prod_rows["fuel"] == known["code"], "left_semi")
            .withColumnRenamed("month", "period"))
    firsts = (earliest_rows(rows, ["plant_id"], ["state"])
              .join(gen_rows.select("plant_id").distinct(), "plant_id", "left_anti"))
    return (firsts.join(plant_names.withColumnRenamed("plant_name", "name"), "plant_id", "left")
            .select("plant_id", "name", "state", F.lit(UNKNOWN_COUNTY).alias("county"), *ORDER))


def county_candidates(plant_firsts: DataFrame, production_only: DataFrame) -> DataFrame:
    """(plant_id, name, state, county, period, response_id, pos): the row choosing each plant.

    One row per plant: its earliest generator row, or for a production-only
    plant its earliest production row with the ``NA`` county.
    """
    gen = plant_firsts.select("plant_id", "name", "state",
                              F.coalesce("county", F.lit(UNKNOWN_COUNTY)).alias("county"), *ORDER)
    return gen.unionByName(production_only.select("plant_id", "name", "state", "county", *ORDER))


def county_spellings(candidates: DataFrame) -> DataFrame:
    """(state, county_key, county): the earliest spelling of each county."""
    return (candidates.withColumn("county_key", name_key("county"))
            .groupBy("state", "county_key")
            .agg(first_row(ORDER, ["county"]))
            .select("state", "county_key", F.col("_row.county").alias("county"),
                    *[F.col(f"_row.{c}").alias(c) for c in ORDER]))


def county_dimension(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Counties (state, county, id); ``existing`` rows keep their spelling and id."""
    spellings = county_spellings(candidates)
    if existing is None:
        return assign_dense_ids(spellings, ["state", *ORDER, "county"]).select("state", "county", "id")
    old = existing.select("state", "county", "id").withColumn("county_key", name_key("county"))
    new = join_on(spellings, old.select("state", "county_key"), ["state", "county_key"], "left_anti")
    top = old.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = assign_dense_ids(new, ["state", *ORDER, "county"], start=int(top) + 1)
    return old.drop("county_key").unionByName(numbered.select("state", "county", "id"))


def plant_dimension(candidates: DataFrame, counties: DataFrame) -> DataFrame:
    """Plants (plant_id, name, state, county) with county spelled as in ``counties``.

    ``candidates`` comes from :func:`county_candidates`.
    """
    chosen = candidates.select("plant_id", "name", "state", "county")
    spelled = counties.select("state", name_key("county").alias("_k"),
                              F.col("county").alias("_spelling"))
    return (join_on(chosen.withColumn("_k", name_key("county")), spelled, ["state", "_k"], "left")
            .select("plant_id", "name", "state",
                    F.coalesce("_spelling", "county").alias("county")))


def upsert_plants(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge newly derived plants into stored ones.

    New plants are inserted.  A stored plant keeps its name; its state and
    county change only from the ``NA`` county to a real one.
    """
    old = existing.select("plant_id", "name", "state", "county", F.lit(True).alias("_stored"))
    inc = incoming.select("plant_id", F.col("name").alias("n_name"),
                          F.col("state").alias("n_state"), F.col("county").alias("n_county"))
    merged = old.join(inc, "plant_id", "full_outer")
    stored = F.col("_stored").isNotNull()
    upgrade = ((F.col("county") == UNKNOWN_COUNTY) & F.col("n_county").isNotNull()
               & (F.col("n_county") != UNKNOWN_COUNTY))
    keep = stored & ~upgrade
    return merged.select(
        "plant_id",
        F.when(stored, F.col("name")).otherwise(F.col("n_name")).alias("name"),
        F.when(keep, F.col("state")).otherwise(F.col("n_state")).alias("state"),
        F.when(keep, F.col("county")).otherwise(F.col("n_county")).alias("county"),
    )
