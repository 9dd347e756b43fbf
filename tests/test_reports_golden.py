"""Reports on a hand-sized warehouse with answers worked out by hand.

Plants, fuels, owners and facts are made up for the test.  Plant 5 has no
known place, so it drops out of every report that joins plants.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattlake.operators.generators import active_generators
from wattlake.plans import reports

D = dt.date


def dec(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="module")
def wh(spark):
    plants = spark.createDataFrame([(1, "Bayou", "TX", "Harris"), (2, "Hill", "TX", "Travis"),
                                    (3, "Reef", "HI", "Honolulu"), (4, "Plains", "OK", "NA")],
                                   "plant_id long, name string, state string, county string")
    labels = spark.createDataFrame([("BIT", "Coal", "Fossil"), ("SUB", "Coal", "Fossil"), ("NG", "Gas", "Fossil"),
                                    ("OOG", "Gas", "Fossil"), ("WND", "Wind", "Renewable"),
                                    ("MWH", "Storage", "Other"), ("SUN", "Solar", "Renewable"), ("OTH", None, None)],
                                   "fuel string, subcategory string, category string")
    mwh = "megawatthours"
    facts = spark.createDataFrame([
        (D(2020, 12, 1), 1, "BIT", dec(40), mwh), (D(2021, 1, 1), 1, "BIT", dec(60), mwh),
        (D(2021, 1, 1), 1, "SUB", dec(50), mwh), (D(2021, 3, 1), 1, "BIT", None, None),
        (D(2021, 1, 1), 2, "NG", dec(80), mwh), (D(2021, 1, 1), 2, "OTH", dec(5), mwh),
        (D(2021, 2, 1), 2, "MWH", dec(-10), mwh), (D(2021, 1, 1), 3, "OOG", dec(15), mwh),
        (D(2021, 2, 1), 3, "OOG", dec(15), mwh), (D(2021, 1, 1), 3, "WND", dec(30), mwh),
        (D(2021, 1, 1), 4, "WND", dec(0), mwh), (D(2021, 1, 1), 5, "NG", dec(7), "kilowatthours"),
    ], "month date, plant_id long, fuel string, net_generation decimal(14,2), net_units string") \
        .withColumn("gross_generation", F.col("net_generation")).withColumn("gross_units", F.col("net_units"))
    inventory = spark.createDataFrame([
        (1, "G1", 1, "BIT", dec(100), D(1980, 6, 1)), (1, "G2", 1, "NG", dec(50), D(1980, 9, 1)),
        (2, "G1", 2, "MWH", dec(20), D(2020, 1, 1)), (3, "G1", 2, "WND", dec(30), D(2020, 5, 1)),
        (3, "G2", 1, "WND", dec(10), D(2020, 5, 1)), (4, "G1", 2, "WND", None, None),
    ], "plant_id long, generator_id string, entity_id long, fuel string, nameplate_mw decimal(6,2), "
       "first_operating_month date")
    intervals = spark.createDataFrame([
        (1, "G1", "OP", D(2020, 1, 1), D(2021, 12, 1)), (1, "G2", "OP", D(2020, 1, 1), D(2021, 11, 1)),
        (1, "G2", "SB", D(2021, 12, 1), D(2022, 6, 1)), (2, "G1", "OP", D(2020, 1, 1), D(2022, 6, 1)),
        (3, "G1", "OP", D(2020, 5, 1), D(2022, 6, 1)), (3, "G2", "OP", D(2020, 5, 1), D(2022, 6, 1)),
        (4, "G1", "OS", D(2020, 1, 1), D(2022, 6, 1)),
    ], "plant_id long, generator_id string, status string, start_month date, end_month date")
    entities = spark.createDataFrame([(1, "Alpha", "ipp"), (2, "Beta", "utility")],
                                     "entity_id long, entity_name string, sector_code string")
    lookups = spark.createDataFrame([("sector", "ipp", "Independent", 1), ("sector", "utility", "Utility", 2)],
                                    "dimension string, code string, name string, id long")
    return dict(plants=plants, labels=labels, facts=facts, inventory=inventory, intervals=intervals,
                entities=entities, lookups=lookups)


def test_unit_audit(wh):
    assert reports.unit_audit(wh["facts"]).first().mismatches == 1


def test_state_generation(wh):
    rows = reports.state_generation(wh["facts"], wh["plants"]).collect()
    assert [(r.state, r.net) for r in rows] == [("TX", dec(185)), ("HI", dec(60)), ("OK", dec(0))]


def test_state_primary_fuel(wh):
    rows = reports.state_primary_fuel(wh["facts"], wh["plants"], wh["labels"]).collect()
    assert [(r.state, r.fuel, r.subcategory, r.pct, r.state_total) for r in rows] == [
        ("TX", "NG", "Gas", 44.4, dec(180)), ("HI", "OOG", "Gas", 50.0, dec(60)),
        ("HI", "WND", "Wind", 50.0, dec(60)), ("OK", "WND", "Wind", None, dec(0))]


def test_plants_using_fuel_keeps_repeats(wh):
    rows = reports.plants_using_fuel(wh["facts"], wh["plants"]).collect()
    assert sorted((r.plant_id, r.name, r.county, r.state) for r in rows) == [(3, "Reef", "Honolulu", "HI")] * 2


def test_monthly_plant_production_is_not_aggregated(wh, spark):
    coords = spark.createDataFrame([], "plant_id long, latitude decimal(9,6), longitude decimal(9,6)")
    assert reports.monthly_plant_production(wh["facts"], wh["plants"], wh["labels"], coords).count() == 9


def test_state_subcategory_generation_all_years(wh):
    rows = reports.state_subcategory_generation(wh["facts"], wh["plants"], wh["labels"]).collect()
    assert sorted((r.state, r.subcategory, r.net) for r in rows) == [
        ("HI", "Gas", dec(30)), ("HI", "Wind", dec(30)), ("OK", "Wind", dec(0)),
        ("TX", "Coal", dec(150)), ("TX", "Gas", dec(80))]


def test_state_fuel_pivot_lists_unused_subcategories(wh):
    df = reports.state_fuel_pivot(wh["facts"], wh["plants"], wh["labels"])
    assert df.columns == ["state", "Coal", "Gas", "Solar", "Wind"]
    assert [tuple(r) for r in df.collect()] == [
        ("HI", dec(0), dec(30), dec(0), dec(30)), ("OK", dec(0), dec(0), dec(0), dec(0)),
        ("TX", dec(110), dec(80), dec(0), dec(0))]


def test_county_generation(wh):
    rows = reports.county_generation(wh["facts"], wh["plants"]).collect()
    assert sorted((r.state, r.county, r.net, r.year) for r in rows) == [
        ("HI", "Honolulu", dec(60), 2021), ("OK", "NA", dec(0), 2021),
        ("TX", "Harris", dec(110), 2021), ("TX", "Travis", dec(75), 2021)]


def test_monthly_subcategory_generation(wh):
    rows = reports.monthly_subcategory_generation(wh["facts"], wh["labels"]).collect()
    assert sorted((r.month, r.subcategory, r.net) for r in rows) == [
        (D(2020, 12, 1), "Coal", dec(40)), (D(2021, 1, 1), "Coal", dec(110)), (D(2021, 1, 1), "Gas", dec(102)),
        (D(2021, 1, 1), "Wind", dec(30)), (D(2021, 2, 1), "Gas", dec(15)), (D(2021, 3, 1), "Coal", None)]


def test_yearly_subcategory_generation(wh):
    rows = reports.yearly_subcategory_generation(wh["facts"], wh["labels"]).collect()
    assert sorted((r.year, r.subcategory, r.net) for r in rows) == [
        (2020, "Coal", dec(40)), (2021, "Coal", dec(110)), (2021, "Gas", dec(117)), (2021, "Wind", dec(30))]


def test_generators_started_per_year(wh):
    rows = reports.generators_started_per_year(wh["inventory"]).collect()
    assert [(r.year, r.generators) for r in rows] == [(None, 1), (1980, 2), (2020, 3)]


def _active(wh, statuses=("OP", "SB")):
    return active_generators(wh["intervals"], wh["inventory"], "2021-12-01", statuses)


def test_entity_capacity_counts_both_interval_ends(wh):
    rows = reports.entity_capacity(_active(wh), wh["inventory"], wh["entities"], wh["lookups"]).collect()
    assert [(r.entity_name, r.capacity, r.sector_name) for r in rows] == [
        ("Alpha", dec(160), "Independent"), ("Beta", dec(50), "Utility")]


def test_top_plants_by_capacity(wh):
    args = (_active(wh), wh["inventory"], wh["entities"], wh["plants"], wh["labels"])
    rows = reports.top_plants_by_capacity(*args).collect()
    assert [(r.plant_id, r.subcategory, r.entity_name, r.capacity, r.plant_total) for r in rows] == [
        (1, "Coal", "Alpha", dec(100), dec(150)), (1, "Gas", "Alpha", dec(50), dec(150)),
        (3, "Wind", "Alpha", dec(40), dec(40)), (2, "Storage", "Beta", dec(20), dec(20))]
    assert [r.plant_id for r in reports.top_plants_by_capacity(*args, n=2).collect()] == [1, 1]


def test_capacity_by_subcategory_excludes_standby(wh):
    rows = reports.capacity_by_subcategory(_active(wh, ("OP",)), wh["inventory"], wh["labels"]).collect()
    assert [(r.year, r.subcategory, r.capacity) for r in rows] == [
        (2021, "Coal", dec(100)), (2021, "Gas", dec(0)), (2021, "Solar", dec(0)),
        (2021, "Storage", dec(20)), (2021, "Wind", dec(40))]
