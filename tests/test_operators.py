"""Operators on small hand-made inputs, including the awkward cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from wattlake.functions import columns
from wattlake.operators import generators as gens
from wattlake.operators import keys
from wattlake.operators import lookups as lk
from wattlake.operators import plants as pl
from wattlake.operators import production as prod
from wattlake.operators import repairs
from wattlake.operators.keys import assign_dense_ids, two_key_first_wins
from wattlake.plans.restarts import pending_plants
from wattlake.session import materialize
from wattlake.sources.feeds import typed_generator_rows, typed_production_rows
from wattlake.sources.lists import read_lookup_facets
from wattlake.sources.responses import classify_pages

D = dt.date
GEN_RAW = ("response_id long, pos int, plant_id long, period string, stateid string, plant_name string, "
           "county string, generatorid string, sector string, entityid string, entity_name string, "
           "technology string, balancing_authority_code string, energy_source_code string, "
           "nameplate_capacity_mw string, net_summer_capacity_mw string, net_winter_capacity_mw string, "
           "operating_year_month string, status string")
PROD_RAW = ("response_id long, pos int, plant_id long, period string, state string, fuel2002 string, "
            "generation string, gross_generation string, generation_units string, gross_generation_units string")
FACETS = "entry_id long, facet string, id string, name string"


def gen_row(rid, pos, plant, period, status="OP", gen="G1", county="Harris", state="TX",
            cap="10.00", entity="1", entity_name="Alpha", ba="ERCO", tech="Wind", fuel="WND", sector="ipp"):
    return (rid, pos, plant, period, state, f"Plant {plant}", county, gen, sector, entity, entity_name,
            tech, ba, fuel, cap, cap, cap, "2001-01", status)


def lookups_of(spark, rows):
    return lk.load_lookup_lists(spark.createDataFrame(rows, FACETS))


BASIC_FACETS = [
    (1, "state", "TX", "Texas"), (2, "state", "HI", "Hawaii"), (3, "technology", "Wind", None),
    (4, "energy_source_code", "WND", "Wind"), (5, "energy_source_code", "NG", "Natural Gas"),
    (6, "sector", "ipp", "Independent"), (7, "status", "OP", "Operating"), (8, "status", "SB", "Standby"),
    (9, "balancing_authority_code", "ERCO", "ERCOT"), (10, "balancing_authority_code", "HECO", "Hawaiian"),
    (11, "fuel2002", "NG", "Gas, production list"), (12, "fuel2002", "ALL", "All fuels"),
]


def test_lookup_facets_filtering(spark):
    facets = spark.createDataFrame([(1, "sector", None, "X"), (2, "sector", "S1", None),
                                    (3, "technology", "Wind Turbine", None)], FACETS)
    plants = spark.createDataFrame([(10, "plantid", " 7", None)], FACETS)
    rows = read_lookup_facets(facets, plants).collect()
    assert [(r.facet, r.id) for r in rows if r.facet != "plantid"] == [("technology", "Wind Turbine")]
    assert any(r.facet == "plantid" for r in rows)


def test_classify_pages(spark):
    pages = spark.createDataFrame([
        (1, 1, "generator", 7, 200, "rate limited", None, None),
        (2, 2, "generator", 7, 200, None, "0", None),
        (3, 3, "generator", 7, 200, None, None, "<html>"),
        (4, 4, "generator", 7, 503, None, None, None),
        (5, 5, "generator", 7, 200, None, "3", None),
        (6, 6, "generator", 7, 200, None, "2", None),
    ], "response_id long, request_id long, feed string, plant_id long, http_status int, error string, "
       "total string, body string").withColumn("fetched_at", F.current_timestamp())
    counts = spark.createDataFrame([(5, "generator", 2), (6, "generator", 2)],
                                   "response_id long, feed string, saved_rows long")
    got = {r.response_id: r.status for r in classify_pages(pages, counts).collect()}
    assert got == {1: "error", 2: "empty", 3: "malformed", 4: "error", 5: "truncated", 6: "ok"}


def test_capacity_rounding_and_overflow(spark):
    raw = spark.createDataFrame([gen_row(1, 0, 1, "2021-01", cap="1.005"),
                                 gen_row(1, 1, 2, "2021-01", cap="12345.6")], GEN_RAW)
    rows = {r.plant_id: r for r in typed_generator_rows(raw).collect()}
    assert rows[1].nameplate_mw == Decimal("1.01") and not rows[1].bad_capacity
    assert rows[2].nameplate_mw is None and rows[2].bad_capacity


def test_balancing_authority_fallbacks(spark):
    lookups = lookups_of(spark, BASIC_FACETS)
    rows = spark.createDataFrame([(1, "HI", None), (2, "HI", "XXXX"), (3, "HI", "ERCO"), (4, "TX", None)],
                                 "plant_id long, state string, ba_code string")
    got = {r.plant_id: (r.ba_resolution, r.ba_code)
           for r in gens.resolve_balancing_authority(rows, lookups, "ERCO").collect()}
    assert got == {1: ("hawaii", "HECO"), 2: ("hawaii", "HECO"), 3: ("given", "ERCO"), 4: ("default", "ERCO")}


def test_pending_plants(spark):
    listed = spark.createDataFrame([(1, "plantid", "1", "a"), (2, "plantid", " 2", "b"),
                                    (3, "plantid", None, "c")], FACETS)
    loaded = spark.createDataFrame([(1,)], "plant_id long")
    assert [r.plant_id for r in pending_plants(listed, loaded).collect()] == [2]


def _accepted(spark, rows, few_rows=1000):
    df = spark.createDataFrame(rows, "a string, b string, o int")
    acc, _ = two_key_first_wins(df, "a", "b", ["o"], few_rows)
    return sorted((r.a, r.b) for r in acc.collect())


def test_two_key_first_wins_cases(spark):
    assert _accepted(spark, [("A", "x", 1), ("A", "y", 2), ("B", "y", 3)]) == [("A", "x"), ("B", "y")]
    assert _accepted(spark, [("A", "x", 1), ("B", "x", 2), ("B", "y", 3)]) == [("A", "x"), ("B", "y")]
    assert _accepted(spark, [("A", None, 1), ("B", None, 2)]) == [("A", None), ("B", None)]


def _sequential(rows):
    taken_a, taken_b, out = set(), set(), []
    for a, b, _ in sorted(rows, key=lambda r: r[2]):
        if a in taken_a or (b is not None and b in taken_b):
            continue
        taken_a.add(a)
        if b is not None:
            taken_b.add(b)
        out.append((a, b))
    return sorted(out, key=repr)


def test_two_key_first_wins_matches_sequential_inserts(spark):
    rng = random.Random(7)
    for _ in range(3):
        rows = [(rng.choice("ABCDEFG"), rng.choice(["x", "y", "z", "w", None]), i) for i in range(40)]
        rng.shuffle(rows)
        for few_rows in (0, 25, 1000):
            assert sorted(_accepted(spark, rows, few_rows), key=repr) == _sequential(rows)


def test_a_chain_of_clashes_takes_few_writes(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(keys, "materialize", lambda df, name: writes.append(name) or materialize(df, name))
    rows = [(f"a{(i + 1) // 2}", f"b{i // 2}", i) for i in range(40)]  # each row clashes with the next
    assert sorted(_accepted(spark, rows), key=repr) == _sequential(rows)
    assert len(writes) < 5


def test_owner_names_ignore_case_and_accents(spark):
    lookups = lookups_of(spark, BASIC_FACETS)
    raw = spark.createDataFrame([
        gen_row(1, 0, 1, "2021-01", gen="G1", entity="10", entity_name="Río Power"),
        gen_row(1, 1, 1, "2021-01", gen="G2", entity="11", entity_name="RIO POWER"),
        gen_row(1, 2, 1, "2021-01", gen="G3", entity="12", entity_name="Other"),
    ], GEN_RAW)
    firsts = gens.generator_first_rows(typed_generator_rows(raw))
    entities, refused = gens.owner_entities(firsts, lookups)
    assert sorted(r.entity_id for r in entities.collect()) == [10, 12]
    assert [(r.entity_id, r.reason) for r in refused.collect()] == [(11, "name_taken")]


def test_fuel_lists_merge_keeps_generator_description(spark):
    lookups = lookups_of(spark, BASIC_FACETS)
    fuels = {r.code: r.name for r in lookups.filter("dimension = 'fuel'").collect()}
    assert fuels["NG"] == "Natural Gas" and "ALL" in fuels


def test_lookup_rerun_adds_nothing(spark):
    facets = spark.createDataFrame(BASIC_FACETS, FACETS)
    first = lk.load_lookup_lists(facets)
    again = lk.load_lookup_lists(facets, existing=first)
    assert sorted(first.collect()) == sorted(again.collect())


def test_state_two_key(spark):
    lookups = lookups_of(spark, [(1, "state", "GA", "Georgia"), (2, "state", "GX", "Georgia"),
                                 (3, "state", "GA", "Other"), (4, "state", "AL", "Alabama")])
    assert sorted(r.code for r in lookups.collect()) == ["AL", "GA"]


def test_county_dimension_case_and_accents(spark):
    cands = spark.createDataFrame([
        (1, "GA", "DeKalb", D(2020, 1, 1), 1, 0), (2, "GA", "Dekalb", D(2020, 1, 1), 1, 1),
        (3, "AL", "DeKalb", D(2020, 1, 1), 1, 2), (4, "GA", "NA", D(2020, 1, 1), 1, 3),
    ], "plant_id long, state string, county string, period date, response_id long, pos int")
    got = sorted((r.state, r.county) for r in pl.county_dimension(cands).collect())
    assert got == [("AL", "DeKalb"), ("GA", "DeKalb"), ("GA", "NA")]


def test_upsert_plants_only_replaces_placeholder(spark):
    schema = "plant_id long, name string, state string, county string"
    existing = spark.createDataFrame([(1, "One", "TX", "NA"), (2, "Two", "TX", "Travis")], schema)
    incoming = spark.createDataFrame([(1, "Renamed", "TX", "Harris"), (2, "Two", "TX", "Harris"),
                                      (3, "Three", "TX", "NA")], schema)
    got = {r.plant_id: (r.name, r.county) for r in pl.upsert_plants(incoming, existing).collect()}
    assert got == {1: ("One", "Harris"), 2: ("Two", "Travis"), 3: ("Three", "NA")}


def test_generator_frozen_at_first_month(spark):
    raw = spark.createDataFrame([gen_row(2, 0, 1, "2021-02", cap="20.00"),
                                 gen_row(1, 0, 1, "2021-01", cap="10.00")], GEN_RAW)
    firsts = gens.generator_first_rows(typed_generator_rows(raw)).collect()
    assert [r.nameplate_mw for r in firsts] == [Decimal("10.00")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_rows_equal_those_of_a_plain_search(spark):
    rng = random.Random(5)
    rows = [gen_row(rng.randrange(4), rng.choice([None, -3, 0, 1, 2**31 - 1]), rng.randrange(3), rng.choice(["1969-12", "2021-01", "2021-02", "no month"]),
                    gen=rng.choice(["G1", "G2", None]), cap=rng.choice(["10.00", "20.00", None])) for _ in range(300)]
    typed = typed_generator_rows(spark.createDataFrame(rows, GEN_RAW))
    wanted = {}
    none_first = lambda values: tuple((v is not None, v) for v in values)
    for r in typed.collect():
        row = tuple(r[c] for c in [*gens.ORDER, *gens.FROZEN])
        key = (r.plant_id, r.generator_id)
        wanted[key] = min(wanted.get(key, row), row, key=none_first)
    found = gens.generator_first_rows(typed)
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == wanted


def test_first_rows_are_folded_without_sorting_the_feed(spark):
    plan = _plan(gens.generator_first_rows(typed_generator_rows(spark.createDataFrame([gen_row(1, 0, 1, "2021-01")], GEN_RAW))))
    feed = plan[plan.rindex("Exchange"):]  # what runs before rows are first dealt over tasks
    assert "HashAggregate" in feed and "Sort" not in feed


def test_later_rows_go_within_their_batch_and_ties_stay(spark):
    month = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(240)]
    rows = [gen_row(1, i, 1, m, gen=g, cap=f"{i}.00") for g in ("G1", None) for i, m in reversed(list(enumerate(month)))]
    rows += [gen_row(2, None, 2, "2001-01", cap=c) for c in ("2.00", "1.00")] + [gen_row(2, -1, 2, "2001-01"), gen_row(1, 0, 2, "2001-02")]
    typed = typed_generator_rows(spark.createDataFrame(rows, GEN_RAW).coalesce(1))
    left = columns._without_later_rows(typed, gens.GEN_KEY).collect()
    assert sorted((r.plant_id, str(r.generator_id), r.pos, int(r.nameplate_mw)) for r in left) == [
        (1, "G1", 0, 0), (1, "None", 0, 0), (2, "G1", None, 1), (2, "G1", None, 2)]
    assert "MapInArrow" in _plan(gens.generator_first_rows(typed))


def test_plants_are_found_without_sorting_the_feed(spark):
    rows = [gen_row(2, 0, 1, "2021-01", county="Late"), gen_row(1, 5, 1, "2021-01", county="First"), gen_row(1, 6, 1, "2021-01", county="A"), gen_row(1, 0, 1, "2021-02", county="B"),
            gen_row(3, None, 2, "2021-01", county=None), gen_row(3, 0, 2, "2021-01", county="C")]
    found = pl.plant_first_rows(typed_generator_rows(spark.createDataFrame(rows, GEN_RAW)))
    assert {(r.plant_id, r.county, r.period, r.response_id, r.pos) for r in found.collect()} == {(1, "First", D(2021, 1, 1), 1, 5), (2, None, D(2021, 1, 1), 3, None)}
    plan = _plan(pl.plant_first_rows(typed_generator_rows(spark.createDataFrame(rows[:1], GEN_RAW))))
    feed = plan[plan.rindex("Exchange"):]
    assert "HashAggregate" in feed and "Sort" not in feed


def test_generator_versions_deal_and_sort_the_feed_once(spark):
    plan = _plan(gens.generator_versions(typed_generator_rows(spark.createDataFrame([gen_row(1, 0, 1, "2021-01")], GEN_RAW))))
    assert plan.count("Exchange") == 1 and plan.count("Sort") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_generator_versions_take_the_first_row_of_a_month(spark):
    rows = [gen_row(2, 0, 1, "2021-01", cap="30.00"), gen_row(1, 1, 1, "2021-01", cap="20.00"), gen_row(1, 0, 1, "2021-01", cap=None),
            gen_row(1, 2, 1, "2021-02", cap="10.00"), gen_row(1, 3, 1, "2021-05", cap="10.00"), gen_row(1, 4, 1, "2021-07", cap="40.00")]
    found = gens.generator_versions(typed_generator_rows(spark.createDataFrame(rows, GEN_RAW))).collect()
    assert sorted((r.version, r.from_month, r.to_month, r.nameplate_mw) for r in found) == [
        (1, D(2021, 1, 1), D(2021, 5, 1), Decimal("10.00")), (2, D(2021, 7, 1), D(2021, 7, 1), Decimal("40.00"))]


def _runs(spark, months_status):
    rows = [gen_row(1, i, 1, m, status=s) for i, (m, s) in enumerate(months_status)]
    monthly = gens.monthly_status(typed_generator_rows(spark.createDataFrame(rows, GEN_RAW)))
    return sorted((r.status, r.start_month, r.end_month) for r in gens.status_runs(monthly).collect())


def test_status_runs(spark):
    assert _runs(spark, [("2021-01", "OP"), ("2021-02", "OP"), ("2021-03", "SB"), ("2021-04", "OP")]) == [
        ("OP", D(2021, 1, 1), D(2021, 2, 1)), ("OP", D(2021, 4, 1), D(2021, 4, 1)),
        ("SB", D(2021, 3, 1), D(2021, 3, 1))]
    assert _runs(spark, [("2021-06", "OP"), ("2021-01", "OP")]) == [("OP", D(2021, 1, 1), D(2021, 6, 1))]
    assert _runs(spark, [("2021-01", "OP"), ("2021-06", "SB")]) == [
        ("OP", D(2021, 1, 1), D(2021, 1, 1)), ("SB", D(2021, 6, 1), D(2021, 6, 1))]


def test_first_production_copy_wins(spark):
    lookups = lookups_of(spark, BASIC_FACETS)
    raw = spark.createDataFrame([
        (1, 0, 5, "2021-01", "TX", "NG", "5", "6", "megawatthours", "megawatthours"),
        (2, 0, 5, "2021-01", "TX", "NG", "7", "8", "megawatthours", "megawatthours"),
        (1, 1, 5, "2021-01", "TX", "ALL", "12", "14", "megawatthours", "megawatthours"),
        (1, 2, 5, "2021-13", "TX", "NG", "1", "1", "megawatthours", "megawatthours"),
        (1, 3, 5, "2021-02", "TX", "XYZ", "1", "1", "megawatthours", "megawatthours"),
        (1, 4, 5, "2021-02", "TX", "NG", "1e40", "1", "megawatthours", "megawatthours"),
    ], PROD_RAW)
    rows = typed_production_rows(raw)
    facts = prod.load_monthly_production(rows, lookups).collect()
    assert [(f.fuel, f.net_generation) for f in facts] == [("NG", Decimal("5.00"))]
    rejects = sorted((r.pos, r.reason) for r in prod.production_rejects(rows, lookups).collect())
    assert rejects == [(2, "bad_month"), (3, "unknown_fuel"), (4, "bad_measure")]


def test_fuel_taxonomy_first_category_last_subcategory(spark):
    lookups = lookups_of(spark, [(1, "energy_source_code", "AA", "a"), (2, "energy_source_code", "BB", "b")])
    tax = spark.createDataFrame([(1, 1, "AA", "Fossil", "Gas"), (2, 2, "BB", "Other", "Gas"),
                                 (3, 1, "AA", "Fossil", "Coal"), (4, 9, "ZZ", "Nope", "Coal")],
                                "seq long, fuel_id long, symbol string, category string, subcategory string")
    got = {r.fuel: (r.subcategory, r.category) for r in lk.categorize_fuels(tax, lookups).collect()}
    assert got == {"AA": ("Coal", "Fossil"), "BB": ("Gas", "Fossil")}


def test_taxonomy_rows_of_unknown_fuels_decide_categories(spark):
    lookups = lookups_of(spark, [(1, "energy_source_code", "NG", "gas")])
    tax = spark.createDataFrame([(1, 9, "XX", "Other", "Gas"), (2, 1, "NG", "Fossil", "Gas")],
                                "seq long, fuel_id long, symbol string, category string, subcategory string")
    assert [tuple(r) for r in lk.categorize_fuels(tax, lookups).collect()] == [("NG", "Gas", "Other")]


def test_atlas_repair_skips_incomplete_plant(spark):
    lookups = lookups_of(spark, BASIC_FACETS)
    plants = spark.createDataFrame([(1, "One", "TX", "NA"), (2, "Two", "TX", "NA")],
                                   "plant_id long, name string, state string, county string")
    counties = spark.createDataFrame([("TX", "NA", 1)], "state string, county string, id long")
    atlas = spark.createDataFrame([(1, 1, "Harris", "Texas", None, None), (2, 1, None, "Texas", None, None),
                                   (3, 2, "Travis", "texas", None, None)],
                                  "seq long, plant_code long, county string, state_name string, "
                                  "latitude decimal(9,6), longitude decimal(9,6)")
    fixed, new_counties, misses = repairs.backfill_counties_from_atlas(plants, counties, atlas, lookups)
    assert {r.plant_id: r.county for r in fixed.collect()} == {1: "NA", 2: "Travis"}
    assert {r.reason: r.plants for r in misses.collect()} == {"not_in_atlas": 0, "incomplete": 1,
                                                              "unknown_state": 0}
    assert [r.county for r in new_counties.collect()] == ["Travis"]


def test_feed_repair_uses_latest_county(spark):
    plants = spark.createDataFrame([(1, "One", "TX", "NA")], "plant_id long, name string, state string, county string")
    counties = spark.createDataFrame([("TX", "NA", 1)], "state string, county string, id long")
    raw = spark.createDataFrame([gen_row(1, 0, 1, "2021-01", county="Old"), gen_row(1, 1, 1, "2021-02", county="New"),
                                 gen_row(1, 2, 1, "2021-03", county=None)], GEN_RAW)
    fixed, _ = repairs.backfill_counties_from_feed(plants, counties, typed_generator_rows(raw))
    assert [(r.state, r.county) for r in fixed.collect()] == [("TX", "New")]


def test_repair_saturated_gross_last_copy_wins(spark):
    facts = spark.createDataFrame([
        (D(2021, 1, 1), 1, "NG", Decimal("1"), Decimal("999999.99")),
        (D(2021, 2, 1), 1, "NG", Decimal("1"), Decimal("5")),
    ], "month date, plant_id long, fuel string, net_generation decimal(14,2), gross_generation decimal(14,2)")
    feed = spark.createDataFrame([
        (1, 0, D(2021, 1, 1), 1, "NG", Decimal("1200000")), (2, 0, D(2021, 1, 1), 1, "NG", Decimal("1300000")),
        (1, 1, D(2021, 2, 1), 1, "NG", None), (1, 2, D(2021, 3, 1), 1, "NG", Decimal("9")),
    ], "response_id long, pos int, month date, plant_id long, fuel string, gross_generation decimal(14,2)")
    latest = (feed.groupBy("month", "plant_id", "fuel")
              .agg(F.max(F.struct("response_id", "pos", "gross_generation")).alias("r"))
              .select("month", "plant_id", "fuel", "r.gross_generation"))
    got = {r.month: r.gross_generation for r in repairs.repair_saturated_gross(facts, latest).collect()}
    assert got == {D(2021, 1, 1): Decimal("1300000.00"), D(2021, 2, 1): None}


def test_last_atlas_coordinates_win(spark):
    plants = spark.createDataFrame([(1, "One", "TX", "NA")], "plant_id long, name string, state string, county string")
    atlas = spark.createDataFrame([(1, 1, None, None, Decimal("30.1"), Decimal("-97")),
                                   (2, 1, None, None, Decimal("30.2"), Decimal("-97"))],
                                  "seq long, plant_code long, county string, state_name string, "
                                  "latitude decimal(9,6), longitude decimal(9,6)")
    row = repairs.attach_coordinates(plants, atlas).first()
    assert row.latitude == Decimal("30.200000")


def test_dense_ids_follow_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    got = assign_dense_ids(df, ["k"], start=11).orderBy("k").collect()
    assert [r.id for r in got] == list(range(11, 511))
