"""Tables arranged by plant, plant records, and an audit of tables with planted faults."""

from __future__ import annotations

import uuid

import pytest

from tests.compare import normalize
from wattlake.plans import build, jobs, reports
from wattlake.plans.by_plant import PlantOrderedWarehouse
from wattlake.plans.stored import StoredWarehouse
from wattlake.session import scratch_path


@pytest.fixture(scope="module")
def root(spark, tiny_dir):
    out = scratch_path(spark, "warehouse")
    build.build_warehouse(spark, tiny_dir, out)
    return out


def test_facts_are_grouped_and_joined_where_they_lie(spark, root):
    ordered = PlantOrderedWarehouse(spark, root, f"plants_{uuid.uuid4().hex}", buckets=8)
    report = reports.state_generation(ordered.facts(2021), ordered.plants)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 8 out of 8" in plan
    assert "Exchange hashpartitioning(plant_id" not in plan[plan.index("Join"):]
    want = reports.state_generation(StoredWarehouse(spark, root).facts(2021), ordered.plants)
    assert normalize(report.collect()) == normalize(want.collect())


def test_records_hold_every_row_once(spark, odd_dir):
    records = jobs.plant_records(spark, odd_dir).collect()
    plants = jobs.plant_dimension(spark, odd_dir).collect()
    assert normalize([(r.plant_id, r.name, r.state, r.county) for r in records]) == normalize([(r.plant_id, r.name, r.state, r.county) for r in plants])
    known = {r.plant_id for r in plants}
    gens = [(r.plant_id, g.generator_id, g.fuel, g.technology, g.nameplate_mw) for r in records for g in r.generators]
    want = [(r.plant_id, r.generator_id, r.fuel, r.technology, r.nameplate_mw) for r in jobs.load_generator_inventory(spark, odd_dir).collect()]
    assert normalize(gens) == normalize(want)
    runs = [(r.plant_id, g.generator_id, h.status, h.start_month, h.end_month) for r in records for g in r.generators for h in g.history]
    want = jobs.generator_status_intervals(spark, odd_dir).select("plant_id", "generator_id", "status", "start_month", "end_month")
    assert normalize(runs) == normalize(want.collect())
    sums: dict = {}
    for f in jobs.load_monthly_production(spark, odd_dir).collect():
        if f.plant_id in known:
            both = sums.setdefault((f.plant_id, f.month.year, f.fuel), [None, None])
            for i, v in enumerate((f.net_generation, f.gross_generation)):
                both[i] = both[i] if v is None else (both[i] or 0) + v
    assert normalize([(r.plant_id, p.year, p.fuel, p.net, p.gross) for r in records for p in r.production]) == normalize([(*k, *v) for k, v in sums.items()])
    for r in records:
        assert [p[:2] for p in r.production] == sorted(p[:2] for p in r.production)
        assert [g.generator_id or "" for g in r.generators] == sorted(g.generator_id or "" for g in r.generators)


def test_audit_counts_planted_faults(spark, root):
    tables = {name: StoredWarehouse(spark, root).table(name) for name in build.store.TABLES}
    clean = {(r.table_name, r.rule): r.violations for r in build.constraint_audit(tables).collect()}
    county = tables["counties"].filter("county_name <> upper(county_name)").limit(1)
    faults = {
        "counties": county.selectExpr("1000000L id", "state", "upper(county_name) county_name"),
        "generators": tables["generators"].limit(1).selectExpr("plant_id", "'too-long-id' gen_id", "-1L entity_id", *tables["generators"].columns[3:]),
        "states": tables["states"].limit(1),
    }
    broken = tables | {name: tables[name].unionByName(rows) for name, rows in faults.items()}
    found = {(r.table_name, r.rule): r.violations for r in build.constraint_audit(broken).collect()}
    more = {k: v - clean[k] for k, v in found.items() if v != clean[k]}
    assert more == {("counties", "unique:state,county_name"): 2, ("generators", "fk:entity_id"): 1, ("generators", "length:gen_id"): 1, ("states", "pk"): 2}
