"""All derived tables of one raw data folder, built lazily and shared.

``Warehouse`` turns the raw tables into the warehouse the reports read:
lookups, fuel labels, plants, counties, owners, generators, status intervals
and production facts.  Each property is a lazy DataFrame built once per
instance; only the steps with an ordered loop (two-key first-wins) run jobs
when first used.  Small results that many steps reuse are checkpointed to the
shared checkpoint folder so that their lineage stays short.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import year_range
from wattlake.operators import generators as gens
from wattlake.operators import lookups as lk
from wattlake.operators import plants as pl
from wattlake.operators import production as prod
from wattlake.session import checkpoint_root, materialize
from wattlake.sources.feeds import plant_list_names, production_rows, valid_generator_rows
from wattlake.sources.lists import read_fuel_taxonomy, read_plant_atlas
from wattlake.sources.raw import read_table


class Warehouse:
    """Derived tables of the raw tables in ``data_dir``.

    ``tables`` replaces raw tables by DataFrames, for example the pages read
    from saved JSON files by :func:`wattlake.sources.api_json.saved_page_tables`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, default_ba_code: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.default_ba_code = default_ba_code
        self.tables = dict(tables or {})
        checkpoint_root(spark)

    # raw tables -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.data_dir, name)

    @property
    def responses(self) -> DataFrame:
        return self.raw("responses")

    # typed feeds ------------------------------------------------------
    @property
    def gen_rows(self) -> DataFrame:
        """Usable generator rows with a valid month."""
        return valid_generator_rows(self.raw("gen_reports"), self.responses)

    def prod_rows(self, year: int | None = None) -> DataFrame:
        """Usable production rows; ``year`` prunes to that year's months at the scan."""
        prefix = None if year is None else f"{year:04d}-"
        return production_rows(self.raw("prod_reports"), self.responses, prefix)

    @property
    def atlas(self) -> DataFrame:
        return read_plant_atlas(self.raw("plant_atlas"))

    @property
    def taxonomy(self) -> DataFrame:
        return read_fuel_taxonomy(self.raw("fuel_taxonomy"))

    @property
    def plant_names(self) -> DataFrame:
        return plant_list_names(self.raw("plant_facets"))

    # lookups ----------------------------------------------------------
    @cached_property
    def lookups(self) -> DataFrame:
        return materialize(lk.load_lookup_lists(self.raw("facets")), "lookups")

    @cached_property
    def codes(self) -> DataFrame:
        """Lookups without states: all that code checks need, with no ordered loop."""
        return lk.code_lookups(self.raw("facets"))

    @cached_property
    def fuel_labels(self) -> DataFrame:
        """(fuel, subcategory, category) per fuel code; bounded by the fuel list."""
        return F.broadcast(lk.categorize_fuels(self.taxonomy, self.codes))

    # plants and counties ----------------------------------------------
    @property
    def plant_firsts(self) -> DataFrame:
        """Each plant's earliest row.

        When this job has already stored the generators' first rows, they give
        the answer from one row per generator; otherwise a scan of the feed
        with a light per-plant aggregate is cheaper than building them.
        """
        if "gen_firsts" in self.__dict__:
            return pl.plant_first_rows_from_generators(self.gen_firsts)
        return pl.plant_first_rows(self.gen_rows)

    @property
    def production_only(self) -> DataFrame:
        return pl.production_only_plants(self.gen_rows, self.prod_rows(), self.codes,
                                         self.plant_names)

    @cached_property
    def county_candidates(self) -> DataFrame:
        """The row choosing each plant's name, state and county (one per plant, stored)."""
        return materialize(pl.county_candidates(self.plant_firsts, self.production_only),
                           "plant-candidates")

    @cached_property
    def counties(self) -> DataFrame:
        """Counties with dense ids (stored once, so ids are stable)."""
        return pl.county_dimension(self.county_candidates)

    @property
    def county_spellings(self) -> DataFrame:
        """(state, county) of every county, without surrogate ids."""
        return pl.county_spellings(self.county_candidates).select("state", "county")

    @property
    def plants(self) -> DataFrame:
        """Plants; county spellings come straight from the candidates, no ids needed."""
        return pl.plant_dimension(self.county_candidates, self.county_spellings)

    # generators -------------------------------------------------------
    @cached_property
    def gen_firsts(self) -> DataFrame:
        """Each generator's earliest row (one row per generator, stored)."""
        return materialize(gens.generator_first_rows(self.gen_rows), "generator-first-rows")

    @cached_property
    def _owners(self) -> tuple[DataFrame, DataFrame]:
        return gens.owner_entities(self.gen_firsts, self.codes)

    @property
    def entities(self) -> DataFrame:
        return self._owners[0]

    @property
    def refused_owners(self) -> DataFrame:
        return self._owners[1]

    @cached_property
    def judged_generators(self) -> DataFrame:
        """Generators with the load's verdict (one row per generator, stored)."""
        return materialize(gens.judge_generators(self.gen_firsts, self.codes, self.entities,
                                                 self.default_ba_code), "judged-generators")

    @property
    def inventory(self) -> DataFrame:
        return gens.load_generator_inventory(self.judged_generators)

    @property
    def intervals(self) -> DataFrame:
        return gens.generator_status_intervals(self.gen_rows, self.codes, self.inventory)

    def active(self, as_of="2021-12-01", statuses=gens.ACTIVE_STATUSES) -> DataFrame:
        return gens.active_generators(self.intervals, self.inventory, as_of, statuses)

    # production -------------------------------------------------------
    def facts(self, year: int | None = None) -> DataFrame:
        """Production facts; with ``year`` only that year's facts (pruned early)."""
        facts = prod.load_monthly_production(self.prod_rows(year), self.codes)
        if year is not None:
            facts = facts.filter(year_range("month", year))
        return facts

    def accepted_production(self) -> DataFrame:
        return prod.accepted_rows(self.prod_rows(), self.codes)
