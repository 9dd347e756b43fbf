"""Whole-job properties on the small scale: invariants, exactness of the
approximate and spatial jobs, streams equal to batch loads, round trips."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import normalize
from wattlake.operators import repairs
from wattlake.operators.imputation import estimate_gross, learn_gross_ratios, trustworthy
from wattlake.plans import build, jobs
from wattlake.plans.restarts import generator_load
from wattlake.plans.warehouse import Warehouse
from wattlake.sources import warehouse as store
from wattlake.streaming import health, loads


def test_intervals_never_overlap(spark, odd_dir):
    rows = jobs.generator_status_intervals(spark, odd_dir).collect()
    by_gen = {}
    for r in rows:
        by_gen.setdefault((r.plant_id, r.generator_id), []).append((r.start_month, r.end_month))
    for spans in by_gen.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert s1 <= e1 < s2


def test_pivot_rows_match_subcategory_sums(spark, tiny_dir):
    wide = jobs.state_fuel_pivot(spark, tiny_dir).collect()
    long_ = jobs.state_subcategory_generation(spark, tiny_dir, year=2021).collect()
    sums = {}
    for r in long_:
        sums[r.state] = sums.get(r.state, 0) + (r.net or 0)
    for r in wide:
        assert sum(v for k, v in r.asDict().items() if k != "state") == sums.get(r.state, 0)


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    base = normalize(jobs.state_generation(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = normalize(jobs.state_generation(spark, tiny_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_no_python_udfs_in_plans(spark, tiny_dir):
    for name in ("state_generation", "generator_status_intervals", "monthly_active_capacity",
                 "county_name_variants", "repair_saturated_gross"):
        plan = getattr(jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_year_report_pushes_period_prefix_to_scan(spark, tiny_dir):
    plan = jobs.state_generation(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(period,2021-)" in plan


def test_approx_distinct_generators_within_tolerance(spark, odd_dir):
    approx = {r.state: r.generators for r in jobs.approx_generators_by_state(spark, odd_dir).collect()}
    wh = Warehouse(spark, odd_dir)
    from wattlake.sources.feeds import generator_rows
    exact = {r.state: r.n for r in generator_rows(wh.raw("gen_reports"), wh.responses)
             .groupBy("state").agg(F.countDistinct(F.struct("plant_id", "generator_id")).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1


def test_approx_quantiles_within_rank_tolerance(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    values = {}
    for r in (wh.facts().filter(F.col("net_generation").isNotNull())
              .join(wh.fuel_labels.filter(F.col("subcategory").isNotNull()), "fuel")
              .select("subcategory", "net_generation").collect()):
        values.setdefault(r.subcategory, []).append(r.net_generation)
    for r in jobs.approx_plant_generation_quantiles(spark, odd_dir).collect():
        vals = sorted(values[r.subcategory])
        assert r.n == len(vals)
        for frac, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert got in vals
            lo, hi = vals.index(got), len(vals) - 1 - vals[::-1].index(got)
            target = frac * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_county_matches_brute_force(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.plant_id: r for r in jobs.county_from_nearest_plant(spark, data).collect()}
    wh = Warehouse(spark, data)
    plants = {r.plant_id: r for r in wh.plants.collect()}
    coords = {r.plant_id: (float(r.latitude), float(r.longitude))
              for r in repairs.attach_coordinates(wh.plants, wh.atlas).collect()
              if r.latitude is not None and r.longitude is not None}
    expected = {}
    for pid, p in plants.items():
        if p.county != "NA" or pid not in coords:
            continue
        best = None
        for qid, q in plants.items():
            if q.county == "NA" or q.state != p.state or qid not in coords:
                continue
            key = (_haversine(coords[pid], coords[qid]), qid)
            best = key if best is None or key < best else best
        if best:
            expected[pid] = best
    assert got.keys() == expected.keys()
    for pid, (dist, qid) in expected.items():
        assert got[pid].neighbor_id == qid and abs(got[pid].distance_km - dist) < 1e-6


def test_owner_clusters_match_union_find(spark, odd_dir):
    inv = Warehouse(spark, odd_dir).inventory.select("plant_id", "entity_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in inv:
        a, b = find(("p", r.plant_id)), find(("e", r.entity_id))
        parent[a] = b
    groups = {}
    for r in inv:
        groups.setdefault(find(("p", r.plant_id)), set()).add(r.plant_id)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.plant_id: (r.cluster_id, r.plants) for r in jobs.owner_plant_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_gross_estimates_beat_copying_net_on_held_out_facts(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    good = trustworthy(Warehouse(spark, data).facts()).withColumn("_h", F.xxhash64("plant_id", "month", "fuel") % 5)
    train, test = good.filter("_h <> 0"), good.filter("_h = 0")
    scored = estimate_gross(test, learn_gross_ratios(train)).collect()
    assert scored and all(r.estimated_gross is not None for r in scored)

    def err(pred, r):
        return abs(float(pred) - float(r.gross_generation)) / abs(float(r.gross_generation))
    model = sorted(err(r.estimated_gross, r) for r in scored)
    naive = sorted(err(r.net_generation, r) for r in scored)
    assert model[len(model) // 2] < 0.01
    assert model[len(model) // 2] < naive[len(naive) // 2]


def _split_table(src_dir, name, out_dir, parts):
    """Write a raw table as several files in a shuffled row order, to stream in pieces."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    folder = os.path.join(out_dir, name)
    os.makedirs(folder)
    step = max(1, math.ceil(n / parts))
    for k, start in enumerate(range(0, n, step)):
        pq.write_table(table.take(order[start:start + step]), os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def test_stream_production_equals_batch_and_resumes(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = _split_table(tiny_dir, "responses", scratch, 3)
    rows_all = _split_table(tiny_dir, "prod_reports", scratch, 4)
    staged = os.path.join(scratch, "rows_staged")
    os.makedirs(staged)
    files = sorted(os.listdir(rows_all))
    for f in files[:2]:
        shutil.copy(os.path.join(rows_all, f), staged)
    root = os.path.join(scratch, "state")
    loads.run_production_stream(spark, tiny_dir, root, pages, staged, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(rows_all, f), staged)
    loads.run_production_stream(spark, tiny_dir, root, pages, staged, max_files_per_trigger=1)
    got = loads.production_facts_state(spark, root).collect()
    assert normalize(got) == normalize(jobs.load_monthly_production(spark, tiny_dir).collect())
    rejects = loads.production_rejects_state(spark, root).collect()
    assert normalize(rejects) == normalize(jobs.production_load_rejects(spark, tiny_dir).collect())


def test_stream_state_months_equal_batch(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = _split_table(tiny_dir, "responses", scratch, 2)
    rows = _split_table(tiny_dir, "prod_reports", scratch, 3)
    wh = Warehouse(spark, tiny_dir)
    root = os.path.join(scratch, "state")
    loads.run_production_stream(spark, tiny_dir, root, pages, rows, max_files_per_trigger=1,
                                plants=wh.plants.select("plant_id", "state"))
    got = loads.state_months_state(spark, root).collect()
    want = (wh.facts().join(wh.plants, "plant_id").groupBy("state", "month")
            .agg(F.sum("net_generation").cast("decimal(24,2)").alias("net")).collect())
    assert normalize(got) == normalize(want)


def test_stream_intervals_equal_batch(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = _split_table(tiny_dir, "responses", scratch, 2)
    rows = _split_table(tiny_dir, "gen_reports", scratch, 4)
    root = os.path.join(scratch, "state")
    loads.run_interval_stream(spark, tiny_dir, root, pages, rows, max_files_per_trigger=1)
    got = loads.interval_state(spark, tiny_dir, root).collect()
    assert normalize(got) == normalize(jobs.generator_status_intervals(spark, tiny_dir).collect())


def test_stream_health_equals_batch_classes(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = _split_table(tiny_dir, "responses", scratch, 3)
    root = os.path.join(scratch, "state")
    health.run_health_stream(spark, tiny_dir, root, pages, max_files_per_trigger=1)
    got = health.health_state(spark, root).collect()
    want = (jobs.classify_responses(spark, tiny_dir).groupBy("feed", "status")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("saved_rows").alias("rows")).collect())
    assert normalize(got) == normalize(want)


def test_warehouse_round_trip_is_exact(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), "warehouse")
    written = build.warehouse_tables(Warehouse(spark, tiny_dir))
    store.write_warehouse(written, out)
    tables = store.read_warehouse(spark, out)
    for name, df in tables.items():
        assert df.schema == store.WAREHOUSE_SCHEMAS[name], name
        expected = store.conform(name, written[name])
        assert expected.exceptAll(df).isEmpty() and df.exceptAll(expected).isEmpty(), name
    audit = {(r.table_name, r.rule): r.violations for r in build.constraint_audit(tables).collect()}
    key_rules = {k: v for k, v in audit.items() if not k[1].startswith("length:")}
    assert all(v == 0 for v in key_rules.values()), key_rules
    plan = (tables["production"].filter(F.col("prod_year") == 2021)._jdf.queryExecution()
            .executedPlan().toString())
    assert "PartitionFilters: [isnotnull(prod_year" in plan


def test_interval_stream_resumes(spark, tiny_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pages = _split_table(tiny_dir, "responses", scratch, 2)
    rows_all = _split_table(tiny_dir, "gen_reports", scratch, 4)
    staged = os.path.join(scratch, "rows_staged")
    os.makedirs(staged)
    files = sorted(os.listdir(rows_all))
    root = os.path.join(scratch, "state")
    for batch in (files[:1], files[1:]):
        for f in batch:
            shutil.copy(os.path.join(rows_all, f), staged)
        loads.run_interval_stream(spark, tiny_dir, root, pages, staged, max_files_per_trigger=1)
    got = loads.interval_state(spark, tiny_dir, root).collect()
    assert normalize(got) == normalize(jobs.generator_status_intervals(spark, tiny_dir).collect())


def test_interval_stream_keeps_no_batch_in_memory(spark, tiny_dir, monkeypatch):
    held, status_runs = [], loads.gens.status_runs

    def watch(monthly):
        held.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return status_runs(monthly)

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(loads.gens, "status_runs", watch)
    loads.run_interval_stream(spark, tiny_dir, os.path.join(tempfile.mkdtemp(prefix="stream-", dir="/tmp"), "state"))
    assert held and max(held) <= before


def test_second_restart_adds_nothing(spark, tiny_dir):
    first = jobs.restart_generator_load(spark, tiny_dir).collect()
    loaded = spark.createDataFrame([(r.plant_id,) for r in first], "plant_id long")
    wh = Warehouse(spark, tiny_dir)
    listed = (wh.raw("plant_facets").filter("facet = 'plantid'")
              .select(F.trim("id").try_cast("bigint").alias("plant_id")).filter("plant_id is not null"))
    still = listed.join(loaded, "plant_id", "left_anti")
    _, _, intervals = generator_load(wh.gen_rows.join(still, "plant_id", "left_semi"), wh.lookups)
    assert intervals.isEmpty()
    prod_first = jobs.restart_production_load(spark, tiny_dir).collect()
    assert len({r.plant_id for r in prod_first}) == len(prod_first)


def test_reloads_change_nothing(spark, odd_dir):
    from wattlake.operators import plants as pl
    from wattlake.operators import production as prod
    wh = Warehouse(spark, odd_dir)
    counties = wh.counties
    again = pl.county_dimension(wh.county_candidates, existing=counties)
    assert normalize(again.collect()) == normalize(counties.collect())
    facts = wh.facts()
    reloaded = prod.load_monthly_production(wh.prod_rows(), wh.codes, existing=facts)
    assert normalize(reloaded.collect()) == normalize(facts.collect())
    plants = wh.plants
    assert normalize(pl.upsert_plants(plants, plants).collect()) == normalize(plants.collect())


def test_no_cross_joins_or_python_in_any_job(spark, tiny_dir):
    import inspect
    skip = {"build_warehouse", "warehouse_roundtrip", "constraint_audit"}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name in skip or name.startswith("stream_"):
            continue
        plan = fn(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert bad not in plan, (name, bad)


def test_intervals_give_back_each_observed_status(spark, odd_dir):
    from wattlake.operators import generators as gens
    from wattlake.functions.columns import join_on
    wh = Warehouse(spark, odd_dir)
    monthly = gens.monthly_status(wh.gen_rows)
    intervals = wh.intervals
    kept = join_on(monthly, intervals.select("plant_id", "generator_id").distinct(),
                   ["plant_id", "generator_id"], "left_semi")
    kept = kept.join(wh.codes.filter("dimension = 'status'").select(F.col("code").alias("status")), "status",
                     "left_semi")
    covered = join_on(kept, intervals.withColumnRenamed("status", "run_status"), ["plant_id", "generator_id"])
    covered = covered.filter((F.col("month") >= F.col("start_month")) & (F.col("month") <= F.col("end_month")))
    assert covered.filter(F.col("status") != F.col("run_status")).isEmpty()
    assert covered.count() == kept.count()


def test_build_writes_refusals_and_repair_snapshot(spark, odd_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), "warehouse")
    counts = {r.table_name: r.rows for r in build.build_warehouse(spark, odd_dir, root).collect()}
    assert set(counts) == set(store.TABLES)
    rejects = spark.read.parquet(os.path.join(root, "_refusals", "production_rejects"))
    assert normalize(rejects.collect()) == normalize(jobs.production_load_rejects(spark, odd_dir).collect())
    snap = os.path.join(os.path.dirname(root), "repaired")
    build.write_repaired_production(spark, odd_dir, snap)
    repaired = store.read_table(spark, "production", snap)
    assert repaired.count() == counts["production"]
    fixed = [r.gross_generation for r in jobs.repair_saturated_gross(spark, odd_dir).collect()]
    stored = [r.gross_generation for r in repaired.collect()]
    assert sorted(fixed, key=repr) == sorted(stored, key=repr)
