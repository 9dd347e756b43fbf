"""Repairs and fleet histories on rows made up for the test, and the tables that repairs write."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import normalize
from wattlake.operators import repairs
from wattlake.plans import analytics, jobs
from wattlake.plans.stored import StoredWarehouse, all_reports
from wattlake.session import scratch_path
from wattlake.sources import warehouse as store
from wattlake.sources.lists import read_csv_rows


def month(m: int, year: int = 2020) -> dt.date:
    return dt.date(year, m, 1)


def test_each_source_of_an_authority(spark):
    inventory = spark.createDataFrame([(1, "A", "X"), (1, "B", None), (1, None, None), (2, "A", None)], "plant_id long, generator_id string, ba_code string")
    rows = [(1, "A", "OLD", month(1), 1, 1), (1, "B", "Y", month(2), 1, 1), (1, "B", "Z", month(2), 2, 1), (1, "B", "unlisted", month(3), 3, 1),
            (1, "A", "X", month(4), 1, 1), (2, "A", None, month(1), 1, 1)]
    rows = spark.createDataFrame(rows, "plant_id long, generator_id string, ba_code string, period date, response_id long, pos int")
    lookups = spark.createDataFrame([("balancing_authority", c, c, 1) for c in ("X", "Y", "Z", "OLD")], "dimension string, code string, name string, id long")
    got = repairs.backfill_balancing_authorities(inventory, rows, lookups)
    assert normalize(got.collect()) == normalize([(1, "A", "X", "loaded"), (1, "B", "Z", "generator"), (1, None, "X", "plant"), (2, "A", None, "none")])


def test_units(spark):
    rows = [("12.35", " KiloWattHours "), ("-15", "kilowatthours"), ("5", "Megawatthours"), ("5", None), ("5", "joules"), (None, "kilowatthours")]
    facts = spark.createDataFrame(rows, "v string, net_units string").select(
        F.col("v").cast("decimal(14,2)").alias("net_generation"), "net_units", F.lit(None).cast("decimal(14,2)").alias("gross_generation"), F.lit("?").alias("gross_units"))
    got = [(r.net_mwh, r.gross_mwh) for r in repairs.normalize_units(facts).collect()]
    assert got == [(x if x is None else Decimal(x), None) for x in ("0.01", "-0.02", "5", "5", None, None)]


def test_months_between_reports_are_marked(spark):
    intervals = spark.createDataFrame([(1, None, "OP", month(1), month(3)), (1, None, "SB", month(5), month(5))],
                                      "plant_id long, generator_id string, status string, start_month date, end_month date")
    monthly = spark.createDataFrame([(1, None, month(m), "OP") for m in (1, 3, 5)], "plant_id long, generator_id string, month date, status string")
    got = [(r.month.month, r.status, r.reported) for r in analytics.generator_month_status(intervals, monthly).orderBy("month").collect()]
    assert got == [(1, "OP", True), (2, "OP", False), (3, "OP", True), (5, "SB", True)]


def test_each_year_of_the_trends_is_the_fleet_of_its_december(spark, tiny_dir):
    trends = jobs.technology_trends(spark, tiny_dir).collect()
    for year in (min(r.year for r in trends), 2021):
        fleet = jobs.active_generators(spark, tiny_dir, f"{year}-12-01")
        assert fleet.count() == sum(r.generators for r in trends if r.year == year)
        assert fleet.agg(F.sum("nameplate_mw")).first()[0] == sum(r.capacity for r in trends if r.year == year)


def test_county_repairs_write_plants_and_counties(spark, tiny_dir):
    before = {(r.state, r.county): r.id for r in jobs.county_dimension(spark, tiny_dir).collect()}
    for repair in (jobs.backfill_counties_from_feed, jobs.correct_county_names):
        out = scratch_path(spark, "places")
        want = repair(spark, tiny_dir, out).select("plant_id", "state", "county").collect()
        counties = store.read_table(spark, "counties", out)
        places = {r.id: (r.state, r.county_name) for r in counties.collect()}
        assert len(places) == counties.count() and set(before.values()) <= set(places)
        assert all(places[i][0] == state for (state, _), i in before.items())
        got = [(r.id, *places[r.county_id]) for r in store.read_table(spark, "plants", out).collect()]
        assert normalize(got) == normalize(want)


def test_stored_reports_read_no_feed(spark, tiny_dir):
    out = scratch_path(spark, "reports")
    summary = {r.report: (r.rows, r.total) for r in jobs.stored_warehouse_reports(spark, tiny_dir, out).collect()}
    reports = all_reports(StoredWarehouse(spark, out))
    assert list(summary) == list(reports) and len(summary) == 14
    for name, report in reports.items():
        assert "reports.parquet" not in report._jdf.queryExecution().executedPlan().toString()
        assert spark.read.parquet(f"{out}/_reports/{name}").count() == summary[name][0]
    assert summary["plants_using_fuel"][1] is None
    assert summary["state_generation"][1] == reports["state_generation"].agg(F.sum("net")).first()[0]
    assert summary["state_fuel_pivot"][1] == sum(v or 0 for r in reports["state_fuel_pivot"].collect() for v in r[1:])
    assert spark.sql("select count(*) from plants").first()[0] == StoredWarehouse(spark, out).plants.count()


def test_csv_folder_keeps_order_and_text(spark):
    texts = ['plain', 'a,b', 'say "hi"', "two\nlines", " spaced ", None, "NA", "back\\slash", "é"] * 30
    path = scratch_path(spark, "csv")
    (spark.createDataFrame(list(enumerate(texts)), "n int, t string").repartitionByRange(5, "n").sortWithinPartitions("n")
     .write.csv(path, header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    rows = read_csv_rows(spark, path).orderBy("row_num").collect()
    assert [(r.row_num, int(r.n), r.t) for r in rows] == [(i + 1, i, None if t == "NA" else t) for i, t in enumerate(texts)]


def test_all_repairs_in_order(spark, odd_dir):
    out = scratch_path(spark, "repaired")
    report = {r.repair: (r.position, r.rows, r.changed, r.remaining) for r in jobs.repair_warehouse(spark, odd_dir, out).collect()}
    assert [p for p, *_ in sorted(report.values())] == list(range(1, 8))
    plants = {r.plant_id: (r.state, r.county) for r in jobs.plant_dimension(spark, odd_dir).collect()}
    first = {r.plant_id: (r.state, r.county) for r in jobs.backfill_counties_from_atlas(spark, odd_dir).collect()}
    assert report["backfill_counties_from_atlas"][1:] == (len(plants), sum(plants[i] != first[i] for i in plants), sum(c == "NA" for _, c in first.values()))
    codes = jobs.backfill_balancing_authorities(spark, odd_dir).collect()
    assert report["backfill_balancing_authorities"][1:] == (len(codes), sum(r.source in ("generator", "plant") for r in codes), sum(r.source == "none" for r in codes))
    facts = {(r.month, r.plant_id, r.fuel): r.gross_generation for r in jobs.load_monthly_production(spark, odd_dir).collect()}
    fixed = {(r.month, r.plant_id, r.fuel): r.gross_generation for r in jobs.repair_saturated_gross(spark, odd_dir).collect()}
    assert report["repair_saturated_gross"][1:3] == (len(facts), sum(facts[k] != fixed[k] for k in facts))
    places = store.read_table(spark, "plants", out)
    assert places.count() == len(plants)
    assert places.filter("latitude is null or longitude is null").count() == report["attach_plant_coordinates"][3]
    assert store.read_table(spark, "production", out).count() == len(facts)


def test_recovered_generators_join_the_warehouse(spark, odd_dir):
    out = scratch_path(spark, "recovered")
    found = jobs.recover_refused_generators(spark, odd_dir, out)
    got, loaded = found.filter("from_month is not null").count(), jobs.load_generator_inventory(spark, odd_dir).count()
    assert got and store.read_table(spark, "generators", out).count() == loaded + got
    assert spark.read.parquet(f"{out}/_refusals/generator_rejects").count() == found.count() - got
