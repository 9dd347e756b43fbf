"""The six lookup dimensions and the fuel taxonomy.

Lookups come from the lists the API serves.  Each dimension keeps the first
entry per code in list order; states must also have unique names, so a state
entry is refused when an accepted state already has its code or its name.
Fuels merge two lists: the generator list first, then the production list,
so the generator list's description wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import first_row, unpack
from wattlake.operators.keys import two_key_first_wins

# Served facet -> lookup dimension, with the rank that orders merged lists.
FACET_DIMENSIONS = {
    "state": ("state", 0),
    "technology": ("technology", 0),
    "sector": ("sector", 0),
    "status": ("status", 0),
    "energy_source_code": ("fuel", 0),
    "fuel2002": ("fuel", 1),
    "balancing_authority_code": ("balancing_authority", 0),
}
DIMENSIONS = ("state", "technology", "sector", "status", "fuel", "balancing_authority")


def lookup_entries(facets: DataFrame) -> DataFrame:
    """Served lookup entries as (dimension, code, name, list_rank, entry_id)."""
    mapping = F.create_map(*[x for facet, (dim, rank) in FACET_DIMENSIONS.items()
                             for x in (F.lit(facet), F.struct(F.lit(dim).alias("d"),
                                                              F.lit(rank).alias("r")))])
    tagged = facets.withColumn("_dim", mapping[F.col("facet")]).filter(F.col("_dim").isNotNull())
    name = F.when(F.col("facet") == "technology", F.col("id")).otherwise(F.col("name"))
    return (tagged.filter(F.col("id").isNotNull() & name.isNotNull())
            .select(F.col("_dim.d").alias("dimension"), F.col("id").alias("code"),
                    name.alias("name"), F.col("_dim.r").alias("list_rank"), "entry_id"))


def code_lookups(facets: DataFrame) -> DataFrame:
    """The lookup dimensions other than states, as (dimension, code, name, id).

    These need no ordered loop: each keeps the first entry per code.  Steps
    that only test codes (fuels, technologies, sectors, statuses, balancing
    authorities) use this instead of :func:`load_lookup_lists`.
    """
    plain = lookup_entries(facets).filter(F.col("dimension") != "state")
    firsts = (plain.groupBy("dimension", "code")
              .agg(first_row(["list_rank", "entry_id"], ["name"]))
              .select("dimension", "code", *unpack("_row", ["name", "list_rank", "entry_id"])))
    w = Window.partitionBy("dimension").orderBy("list_rank", "entry_id")
    return firsts.select("dimension", "code", "name", F.row_number().over(w).cast("bigint").alias("id"))


def load_lookup_lists(facets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """All lookup dimensions as one long table (dimension, code, name, id).

    ``existing`` is a previous result; its rows are kept with their ids and
    new codes are numbered after the dimension's current maximum, so a rerun
    on the same lists adds nothing.  The lists are small and fixed in size,
    so numbering uses a window per dimension.
    """
    entries = lookup_entries(facets)
    plain = entries.filter(F.col("dimension") != "state")
    firsts = (plain.groupBy("dimension", "code")
              .agg(first_row(["list_rank", "entry_id"], ["name"]))
              .select("dimension", "code", *unpack("_row", ["name", "list_rank", "entry_id"])))
    states = entries.filter(F.col("dimension") == "state")
    if existing is not None:
        # A state clashing with an already loaded one is refused, as it would
        # be by the unique keys of the stored table.
        old_states = existing.filter(F.col("dimension") == "state")
        states = (states.join(old_states.select("code"), "code", "left_anti")
                  .join(old_states.select("name"), "name", "left_anti"))
    accepted_states, _ = two_key_first_wins(states, "code", "name", ["list_rank", "entry_id"])
    accepted = firsts.unionByName(accepted_states.select(*firsts.columns))
    if existing is None:
        base_ids = accepted.select("dimension").distinct().withColumn("_max", F.lit(0))
        kept = None
    else:
        accepted = accepted.join(existing.select("dimension", "code"), ["dimension", "code"],
                                 "left_anti")
        base_ids = existing.groupBy("dimension").agg(F.max("id").alias("_max"))
        kept = existing.select("dimension", "code", "name", "id")
    w = Window.partitionBy("dimension").orderBy("list_rank", "entry_id")
    numbered = (accepted.join(base_ids, "dimension", "left")
                .withColumn("id", (F.coalesce("_max", F.lit(0)) + F.row_number().over(w))
                            .cast("bigint"))
                .select("dimension", "code", "name", "id"))
    return numbered if kept is None else kept.unionByName(numbered)


def dimension(lookups: DataFrame, name: str) -> DataFrame:
    """One lookup dimension as (code, name, id); small enough to broadcast."""
    return F.broadcast(lookups.filter(F.col("dimension") == name).select("code", "name", "id"))


def codes(lookups: DataFrame, name: str, flag: str) -> DataFrame:
    """(code, <flag>=True) for a membership test through a left join."""
    return dimension(lookups, name).select(F.col("code"), F.lit(True).alias(flag))


def categorize_fuels(taxonomy_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Label each fuel code with (fuel, subcategory, category).

    Taxonomy rows match fuels by exact symbol.  A fuel listed several times
    takes its last row's subcategory; a subcategory belongs to the category of
    the first row naming it, whatever that row's symbol.  Fuels without a row,
    or whose last row has no subcategory, get NULLs.
    """
    fuels = dimension(lookups, "fuel").select(F.col("code").alias("fuel"))
    rows = taxonomy_rows.join(fuels.select(F.col("fuel").alias("symbol")), "symbol", "left_semi")
    last_per_fuel = (rows.groupBy("symbol")
                     .agg(F.max(F.struct("seq", "subcategory")).alias("_r"))
                     .select(F.col("symbol").alias("fuel"), F.col("_r.subcategory").alias("subcategory")))
    category_of = (taxonomy_rows.filter(F.col("subcategory").isNotNull())
                   .groupBy("subcategory")
                   .agg(F.min(F.struct("seq", "category")).alias("_r"))
                   .select("subcategory", F.col("_r.category").alias("category")))
    return (fuels.join(last_per_fuel, "fuel", "left")
            .join(category_of, "subcategory", "left")
            .select("fuel", "subcategory", "category"))


def fuel_hierarchy(taxonomy_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category and subcategory tables with ids in order of first appearance.

    Every row counts, also one of an unknown fuel and one that a later row of
    the same fuel replaces.  A subcategory belongs to the category of the first
    row naming it.  Returns ``(fuel_categories, fuel_subcategories)`` as
    (id, category_name) and (id, subcategory_name, category_id).
    """
    subcats = (taxonomy_rows.filter(F.col("subcategory").isNotNull())
               .groupBy("subcategory").agg(F.min(F.struct("seq", "category")).alias("_r"))
               .select("subcategory", F.col("_r.category").alias("category"), F.col("_r.seq").alias("first_seq")))
    categories = (taxonomy_rows.filter(F.col("category").isNotNull())
                  .groupBy("category").agg(F.min("seq").alias("first_seq")))
    cat_w = Window.orderBy("first_seq", "category")
    categories = categories.select(F.row_number().over(cat_w).cast("bigint").alias("id"),
                                   F.col("category").alias("category_name"))
    sub_w = Window.orderBy("first_seq", "subcategory")
    subcategories = (subcats.join(categories.withColumnRenamed("id", "category_id"),
                                  subcats["category"] == F.col("category_name"), "left")
                     .select(F.row_number().over(sub_w).cast("bigint").alias("id"),
                             F.col("subcategory").alias("subcategory_name"), "category_id"))
    return categories, subcategories
