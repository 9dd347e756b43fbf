"""Merging newly saved pages into a stored warehouse."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from wattlake.operators import generators as gens
from wattlake.plans import build, update
from wattlake.plans.warehouse import Warehouse
from wattlake.session import scratch_path
from wattlake.sources import warehouse as store
from wattlake.sources.raw import read_table

#: Tables whose stored rows an update never changes.
FIXED = ("states", "technologies", "sectors", "genstatus", "balancing_auths", "fuel_categories", "fuel_subcategories", "fuels", "counties",
         "entities", "generators", "production")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def updated(spark, request, tiny_dir):
    """(old root, new root, late tables, result) of an update with a lookup entry in front and an earlier month that comes late."""
    data = f"{tiny_dir}/../{request.param}"
    responses = read_table(spark, data, "responses")
    early = F.col("fetched_at") < F.lit("2024-10-01T00:00:00Z").cast("timestamp")
    old, new = scratch_path(spark, "old"), scratch_path(spark, "new")
    build.build_warehouse(spark, data, old, tables={"responses": responses.filter(early)})
    facets = read_table(spark, data, "facets")
    front = spark.createDataFrame([(0, facet, "A0", "made up") for facet in ("energy_source_code", "technology", "sector", "balancing_authority_code")],
                                  "entry_id long, facet string, id string, name string")
    reports = read_table(spark, data, "gen_reports")
    stored = reports.join(responses.filter(early & (F.col("feed") == "generator") & (F.col("total") != "0")), "response_id", "left_semi").limit(1)
    late_page = responses.filter(~early & F.col("error").isNull() & F.col("body").isNull() & (F.col("feed") == "generator") & (F.col("total") > "0")).first().response_id
    first_month = stored.withColumns({"response_id": F.lit(late_page), "pos": F.lit(10**6).cast(dict(reports.dtypes)["pos"]), "period": F.lit("1999-01"), "nameplate_capacity_mw": F.lit("1.25")})
    late = {"responses": responses.filter(~early), "facets": front.select(*facets.columns).unionByName(facets), "gen_reports": reports.unionByName(first_month)}
    result = update.update_warehouse(spark, data, old, new, tables=late).collect()
    return data, old, new, late, result


def test_stored_rows_stay(spark, updated):
    _, old, new, _, _ = updated
    before, after = store.read_warehouse(spark, old), store.read_warehouse(spark, new)
    for name in FIXED:
        assert before[name].exceptAll(after[name]).isEmpty(), name
    assert before["plants"].select("id", "plant_name").exceptAll(after["plants"].select("id", "plant_name")).isEmpty()
    assert after["technologies"].filter("tech_name = 'A0'").first().id == before["technologies"].count() + 1
    assert after["production"].count() > before["production"].count()
    broken = [{(r.table_name, r.rule) for r in build.constraint_audit(t).filter("violations > 0").collect()} for t in (before, after)]
    assert broken[1] <= broken[0]


def test_a_second_update_changes_nothing(spark, updated):
    data, _, new, late, _ = updated
    again = scratch_path(spark, "again")
    update.update_warehouse(spark, data, new, again, tables=late)
    before, after = store.read_warehouse(spark, new), store.read_warehouse(spark, again)
    for name in store.TABLES:
        assert before[name].exceptAll(after[name]).isEmpty() and after[name].exceptAll(before[name]).isEmpty(), name


def plain_name(name: str | None) -> str | None:
    return name and "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).casefold()


def test_generators_equal_row_by_row_inserts(spark, updated):
    data, old, _, late, result = updated
    stored = store.read_warehouse(spark, old)
    have = {(r.plant_id, r.gen_id) for r in stored["generators"].collect()}
    owners = {r.id: plain_name(r.entity_name) for r in stored["entities"].collect()}
    wh = Warehouse(spark, data, tables=late)
    known: dict[str, set] = {}
    for r in wh.codes.collect():
        known.setdefault(r.dimension, set()).add(r.code)
    firsts: dict = {}
    for r in wh.gen_rows.collect():
        key, order = (r.plant_id, r.generator_id), (r.period, r.response_id, r.pos)
        if key not in have and (key not in firsts or order < firsts[key][0]):
            firsts[key] = order, r
    rows = sorted(firsts.values(), key=lambda x: x[0])
    for _, r in rows:
        name = plain_name(r.entity_name)
        if r.entity_id is not None and r.entity_id not in owners and (name is None or name not in owners.values()):
            owners[r.entity_id] = name
    added = [(r.plant_id, r.generator_id, r.entity_id, r.nameplate_mw) for _, r in rows
             if r.technology in known["technology"] and r.fuel in known["fuel"] and r.sector in known["sector"] and not r.bad_capacity and r.entity_id in owners]
    assert normalize([(r.plant_id, r.generator_id, r.entity_id, r.nameplate_mw) for r in result if r.run == "update"]) == normalize(added)
    assert {(r.plant_id, r.generator_id) for r in result if r.run == "first"} == have


def test_status_history_grows_at_its_ends_and_in_its_gaps(spark):
    day = lambda m: dt.date(2020, m, 1)
    types = "plant_id long, generator_id string, status string, start_month date, end_month date"
    stored = spark.createDataFrame([(1, "A", "OP", day(2), day(4)), (1, "A", "OP", day(6), day(7)), (2, None, "SB", day(1), day(2))], types)
    months = [(1, "A", day(1), "OP"), (1, "A", day(3), "OS"), (1, "A", day(8), "SB"), (1, "A", day(9), "SB"), (2, None, day(3), "SB"), (3, "B", day(5), None)]
    monthly = spark.createDataFrame(months, "plant_id long, generator_id string, month date, status string")
    got = gens.extend_status_intervals(stored, monthly)
    want = [(1, "A", "OP", day(1), day(4)), (1, "A", "OP", day(6), day(7)), (1, "A", "SB", day(8), day(9)), (2, None, "SB", day(1), day(3)), (3, "B", None, day(5), day(5))]
    assert normalize(got.select("plant_id", "generator_id", "status", "start_month", "end_month").collect()) == normalize(want)
    assert normalize(gens.extend_status_intervals(got, monthly).collect()) == normalize(got.collect())
