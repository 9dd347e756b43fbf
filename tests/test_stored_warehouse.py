"""Reports on a stored warehouse equal reports on the raw tables with the same repaired plants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattlake.operators.lookups import fuel_hierarchy
from wattlake.plans import build, reports
from wattlake.plans.stored import StoredWarehouse, create_views
from wattlake.plans.warehouse import Warehouse
from wattlake.session import scratch_path

REPORTS = {
    "unit_audit": lambda w, p, c: reports.unit_audit(w.facts()),
    "state_generation": lambda w, p, c: reports.state_generation(w.facts(2021), p),
    "state_primary_fuel": lambda w, p, c: reports.state_primary_fuel(w.facts(2021), p, w.fuel_labels),
    "plants_using_fuel": lambda w, p, c: reports.plants_using_fuel(w.facts(), p),
    "monthly_plant_production": lambda w, p, c: reports.monthly_plant_production(w.facts(), p, w.fuel_labels, c),
    "state_subcategory_generation": lambda w, p, c: reports.state_subcategory_generation(w.facts(), p, w.fuel_labels),
    "state_fuel_pivot": lambda w, p, c: reports.state_fuel_pivot(w.facts(2021), p, w.fuel_labels),
    "county_generation": lambda w, p, c: reports.county_generation(w.facts(2021), p),
    "monthly_subcategory_generation": lambda w, p, c: reports.monthly_subcategory_generation(w.facts(), w.fuel_labels),
    "yearly_subcategory_generation": lambda w, p, c: reports.yearly_subcategory_generation(w.facts(), w.fuel_labels),
    "generators_started_per_year": lambda w, p, c: reports.generators_started_per_year(w.inventory),
    "entity_capacity": lambda w, p, c: reports.entity_capacity(w.active(), w.inventory, w.entities, w.codes),
    "top_plants_by_capacity": lambda w, p, c: reports.top_plants_by_capacity(w.active(), w.inventory, w.entities, p, w.fuel_labels),
    "capacity_by_subcategory": lambda w, p, c: reports.capacity_by_subcategory(w.active(statuses=("OP",)), w.inventory, w.fuel_labels),
}


@pytest.fixture(scope="module")
def both(spark, tiny_dir):
    root = scratch_path(spark, "stored")
    build.build_warehouse(spark, tiny_dir, root)
    return StoredWarehouse(spark, root), Warehouse(spark, tiny_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_the_raw_run(both, name):
    stored, raw = both
    report = REPORTS[name]
    got, expected = (report(w, stored.plants, stored.coordinates) for w in both)
    assert got.columns == expected.columns
    rows = sorted(map(repr, got.collect()))
    assert rows == sorted(map(repr, expected.collect()))
    assert rows or name == "plants_using_fuel"


def test_a_year_reads_its_own_partition(spark, both):
    plan = both[0].facts(2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(prod_year" in plan
    create_views(spark, both[0].root)
    assert spark.sql("select count(*) from production where prod_year = 2021").first()[0] == both[0].facts(2021).count()


def test_every_taxonomy_row_counts_in_the_hierarchy(spark):
    rows = spark.createDataFrame([(1, "NG", "Fossil", "Gas"), (2, "NG", "Other", "Misc"), (3, "XX", "None", "None")],
                                 "seq long, symbol string, category string, subcategory string")
    categories, subcategories = fuel_hierarchy(rows)
    assert sorted(map(tuple, categories.collect())) == [(1, "Fossil"), (2, "Other"), (3, "None")]
    assert sorted(map(tuple, subcategories.collect())) == [(1, "Gas", 1), (2, "Misc", 2), (3, "None", 3)]


def test_subcategories_that_differ_only_in_case_get_columns_of_their_own(spark):
    facts = spark.sql("select date'2021-01-01' month, 1L plant_id, f fuel, n net_generation from values ('A', 1.00), ('B', 2.00) t(f, n)")
    plants = spark.sql("select 1L plant_id, 'TX' state")
    labels = spark.createDataFrame([("A", "Gas"), ("B", "gas")], "fuel string, subcategory string").withColumn("category", F.lit("Fossil"))
    wide = reports.state_fuel_pivot(facts, plants, labels)
    assert wide.columns == ["state", "Gas", "gas (2)"]
    assert [tuple(map(str, r)) for r in wide.collect()] == [("TX", "1.00", "2.00")]
