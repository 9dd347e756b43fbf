"""Resuming a stopped load.

A load works plant by plant.  When it stops, the plants that already hold
status history (or production facts) are skipped on restart, and every plant
of the served plant list without them is loaded from all its usable pages.
The stop is modelled by a cutoff on the page fetch time.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import long_from_text
from wattlake.operators import generators as gens
from wattlake.operators import production as prod
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize
from wattlake.sources.responses import GENERATOR_FEED, PRODUCTION_FEED, usable_pages

# The stand-in stop: pages fetched before this instant (UTC) belong to the first run.
DEFAULT_CUTOFF = "2024-10-01T00:00:00Z"


def pending_plants(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed plants (ids trimmed and read as longs) with nothing loaded yet."""
    ids = listed.select(long_from_text("id").alias("plant_id")).filter(F.col("plant_id").isNotNull())
    return ids.distinct().join(loaded.select("plant_id").distinct(), "plant_id", "left_anti")


def _cut(rows: DataFrame, responses: DataFrame, feed: str, cutoff) -> DataFrame:
    before = (usable_pages(responses, feed)
              .filter(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
              .select("response_id"))
    return rows.join(before, "response_id", "left_semi")


def generator_load(rows: DataFrame, lookups: DataFrame,
                   existing_entities: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One generator load over ``rows``: (entities, inventory, intervals)."""
    firsts = gens.generator_first_rows(rows)
    entities, _ = gens.owner_entities(firsts, lookups, existing_entities)
    known = entities if existing_entities is None else existing_entities.select(
        *entities.columns).unionByName(entities)
    inventory = gens.load_generator_inventory(gens.judge_generators(firsts, lookups, known))
    intervals = gens.generator_status_intervals(rows, lookups, inventory)
    return entities, inventory, intervals


def restart_generator_load(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """(plant_id, run, last_month) after a first run stopped at ``cutoff`` and one restart."""
    wh = Warehouse(spark, data_dir)
    rows = wh.gen_rows
    first_rows = _cut(rows, wh.responses, GENERATOR_FEED, cutoff)
    ent1, _, int1 = generator_load(first_rows, wh.codes)
    int1 = materialize(int1, "restart-first-intervals")
    todo = pending_plants(wh.raw("plant_facets").filter(F.col("facet") == "plantid"), int1)
    again = rows.join(todo, "plant_id", "left_semi")
    _, _, int2 = generator_load(again, wh.codes, materialize(ent1, "restart-first-entities"))

    def per_plant(run_rows, intervals, run):
        with_history = intervals.select("plant_id").distinct()
        return (run_rows.join(with_history, "plant_id", "left_semi")
                .groupBy("plant_id").agg(F.max("period").alias("last_month"))
                .select("plant_id", F.lit(run).alias("run"), "last_month"))
    return per_plant(first_rows, int1, "first").unionByName(per_plant(again, int2, "restart"))


def restart_production_load(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """(plant_id, run, facts) after a first run stopped at ``cutoff`` and one restart."""
    wh = Warehouse(spark, data_dir)
    rows = wh.prod_rows()
    first = materialize(prod.load_monthly_production(_cut(rows, wh.responses, PRODUCTION_FEED, cutoff),
                                                     wh.codes), "restart-first-facts")
    todo = pending_plants(wh.raw("plant_facets").filter(F.col("facet") == "plantCode"), first)
    second = prod.load_monthly_production(rows.join(todo, "plant_id", "left_semi"), wh.codes)

    def per_plant(facts, run):
        return (facts.groupBy("plant_id").agg(F.count(F.lit(1)).alias("facts"))
                .select("plant_id", F.lit(run).alias("run"), "facts"))
    return per_plant(first, "first").unionByName(per_plant(second, "restart"))
