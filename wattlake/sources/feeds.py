"""Typed readers for the saved generator and production rows.

Rows arrive as text exactly as the API sent them.  The readers keep only rows
of usable pages (a left-semi join to the page list), cast months and measures,
and keep ``(response_id, pos)`` as the arrival order that every first-wins or
last-wins rule downstream depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import (
    CAPACITY,
    GENERATION,
    bad_measure,
    long_from_text,
    measure,
    month_start,
)
from wattlake.sources.responses import GENERATOR_FEED, PRODUCTION_FEED, usable_pages

GENERATOR_FEED_COLUMNS = (
    "response_id", "pos", "plant_id", "period", "state", "plant_name", "county",
    "generator_id", "sector", "entity_id", "entity_name", "technology", "ba_code",
    "fuel", "nameplate_mw", "summer_mw", "winter_mw", "first_operating_month", "status",
)

PRODUCTION_FEED_COLUMNS = (
    "response_id", "pos", "plant_id", "plant_name", "month", "state", "fuel",
    "net_generation", "gross_generation", "net_units", "gross_units",
)


def generator_rows(gen_reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Generator rows of usable pages, typed, plus a flag for unreadable capacities."""
    pages = usable_pages(responses, GENERATOR_FEED).select("response_id")
    return typed_generator_rows(gen_reports.join(pages, "response_id", "left_semi"))


def typed_generator_rows(rows: DataFrame) -> DataFrame:
    """Cast raw generator rows (any page) to typed columns."""
    capacity_texts = ("nameplate_capacity_mw", "net_summer_capacity_mw", "net_winter_capacity_mw")
    bad_capacity = F.lit(False)
    for c in capacity_texts:
        bad_capacity = bad_capacity | bad_measure(c, CAPACITY)
    return rows.select(
        "response_id", "pos", "plant_id",
        month_start("period").alias("period"),
        F.col("stateid").alias("state"),
        "plant_name", "county",
        F.col("generatorid").alias("generator_id"),
        "sector",
        long_from_text("entityid").alias("entity_id"),
        "entity_name", "technology",
        F.col("balancing_authority_code").alias("ba_code"),
        F.col("energy_source_code").alias("fuel"),
        measure("nameplate_capacity_mw", CAPACITY).alias("nameplate_mw"),
        measure("net_summer_capacity_mw", CAPACITY).alias("summer_mw"),
        measure("net_winter_capacity_mw", CAPACITY).alias("winter_mw"),
        month_start("operating_year_month").alias("first_operating_month"),
        "status",
        bad_capacity.alias("bad_capacity"),
        F.col("nameplate_capacity_mw").alias("nameplate_text"),
        F.col("entityid").alias("entity_text"),
    )


def read_generator_feed(gen_reports: DataFrame, responses: DataFrame) -> DataFrame:
    """The generator feed with the columns a user reads (months and measures cast)."""
    return generator_rows(gen_reports, responses).select(*GENERATOR_FEED_COLUMNS)


def valid_generator_rows(gen_reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Usable generator rows with a valid month: the input of every generator load."""
    return generator_rows(gen_reports, responses).filter(F.col("period").isNotNull())


def production_rows(prod_reports: DataFrame, responses: DataFrame,
                    period_prefix: str | None = None) -> DataFrame:
    """Production rows of usable pages, typed, with flags for unreadable measures.

    ``period_prefix`` (for example ``"2021-"``) keeps only rows whose month
    text starts with it; the filter reaches the Parquet scan as a pushed
    ``StringStartsWith`` and prunes row groups by their statistics.
    """
    pages = usable_pages(responses, PRODUCTION_FEED).select("response_id")
    rows = prod_reports
    if period_prefix is not None:
        rows = rows.filter(F.col("period").startswith(period_prefix))
    return typed_production_rows(rows.join(pages, "response_id", "left_semi"))


def typed_production_rows(rows: DataFrame) -> DataFrame:
    """Cast raw production rows (any page) to typed columns."""
    return rows.select(
        "response_id", "pos", "plant_id",
        month_start("period").alias("month"),
        "state",
        F.col("fuel2002").alias("fuel"),
        measure("generation", GENERATION).alias("net_generation"),
        measure("gross_generation", GENERATION).alias("gross_generation"),
        F.col("generation_units").alias("net_units"),
        F.col("gross_generation_units").alias("gross_units"),
        (bad_measure("generation", GENERATION)
         | bad_measure("gross_generation", GENERATION)).alias("bad_measure"),
    )


def plant_list_names(plant_facets: DataFrame, facet: str = "plantCode") -> DataFrame:
    """Plant names from one served plant list: (plant_id, plant_name).

    Ids are trimmed and read as longs; when a plant is listed more than once
    the entry with the smallest ``entry_id`` gives the name, even a NULL one.
    """
    entries = (plant_facets.filter(F.col("facet") == facet)
               .select(long_from_text("id").alias("plant_id"), "entry_id", "name")
               .filter(F.col("plant_id").isNotNull()))
    return (entries.groupBy("plant_id")
            .agg(F.min(F.struct("entry_id", "name")).alias("_e"))
            .select("plant_id", F.col("_e.name").alias("plant_name")))


def read_production_feed(prod_reports: DataFrame, responses: DataFrame,
                         plant_facets: DataFrame) -> DataFrame:
    """The production feed with typed columns and the plant name from the plant list."""
    rows = production_rows(prod_reports, responses)
    names = plant_list_names(plant_facets)
    return rows.join(names, "plant_id", "left").select(*PRODUCTION_FEED_COLUMNS)
