"""What a stopped load and its restart give each plant, worked out plant by plant."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattlake.plans import jobs
from wattlake.plans.restarts import DEFAULT_CUTOFF
from wattlake.plans.warehouse import Warehouse


def loads(spark, data_dir):
    """The warehouse of the pages before the stop, and that of all pages."""
    whole = Warehouse(spark, data_dir)
    early = whole.responses.filter(F.col("fetched_at") < F.lit(DEFAULT_CUTOFF).cast("timestamp"))
    return Warehouse(spark, data_dir, tables={"responses": early}), whole


def listed(wh: Warehouse, facet: str) -> set[int]:
    texts = [r.id for r in wh.raw("plant_facets").filter(F.col("facet") == facet).collect()]
    return {int(t) for t in texts if t is not None and t.strip().isdigit()}


def test_generator_restart(spark, tiny_dir):
    early, whole = loads(spark, tiny_dir)
    last = [{r.plant_id: r.m for r in wh.gen_rows.groupBy("plant_id").agg(F.max("period").alias("m")).collect()} for wh in (early, whole)]
    first = {r.plant_id for r in early.intervals.select("plant_id").distinct().collect()}
    got = {r.plant_id: (r.run, r.last_month) for r in jobs.restart_generator_load(spark, tiny_dir).collect()}
    assert {p: v for p, v in got.items() if v[0] == "first"} == {p: ("first", last[0][p]) for p in first}
    again = {p: v for p, v in got.items() if v[0] == "restart"}
    assert again and again == {p: ("restart", last[1][p]) for p in again} and set(again) <= listed(whole, "plantid") - first


def test_production_restart(spark, tiny_dir):
    early, whole = loads(spark, tiny_dir)
    facts = [{r.plant_id: r["count"] for r in wh.facts().groupBy("plant_id").count().collect()} for wh in (early, whole)]
    want = {p: ("first", n) for p, n in facts[0].items()}
    want |= {p: ("restart", facts[1][p]) for p in listed(whole, "plantCode") - set(want) if p in facts[1]}
    got = {r.plant_id: (r.run, r.facts) for r in jobs.restart_production_load(spark, tiny_dir).collect()}
    assert got == want and {run for run, _ in got.values()} == {"first", "restart"}
