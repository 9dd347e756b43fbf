"""The generation forecast beats repeating the year before, and looks at no later fact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import data_root
from wattlake.plans.forecast import generation_forecast
from wattlake.plans.warehouse import Warehouse
from wattlake.session import materialize


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def inputs(spark, request):
    wh = Warehouse(spark, os.path.join(data_root(), request.param))
    return materialize(wh.facts(), "facts"), materialize(wh.plants, "plants"), wh.fuel_labels


@pytest.mark.parametrize("year", [2022, 2024])
def test_forecast_is_closer_than_the_year_before(inputs, year):
    rows = generation_forecast(*inputs, year).collect()
    assert len({(r.month, r.state, r.subcategory) for r in rows}) == len(rows) and all(r.forecast is not None and r.month.year == year for r in rows)
    assert len(rows) == 12 * len({(r.state, r.subcategory) for r in rows})
    facts, plants, labels = inputs
    before = (facts.join(labels, "fuel").join(plants, "plant_id").filter(F.year("month") == year - 1)
              .groupBy("state", "subcategory", F.month("month").alias("m")).agg(F.sum("net_generation").alias("net")).collect())
    before = {(r.state, r.subcategory, r.m): r.net for r in before if r.net is not None}
    pairs = [(float(r.actual), r.forecast, float(before[key])) for r in rows
             if r.actual is not None and (key := (r.state, r.subcategory, r.month.month)) in before]
    assert pairs and sum(abs(a - f) for a, f, _ in pairs) < sum(abs(a - b) for a, _, b in pairs)


def test_later_facts_do_not_matter(inputs):
    facts, plants, labels = inputs
    changed = facts.withColumn("net_generation", F.when(F.year("month") >= 2023, F.lit(7)).otherwise(F.col("net_generation")).cast("decimal(14,2)"))
    both = [normalize(generation_forecast(f, plants, labels, 2023).drop("actual").collect()) for f in (facts, changed)]
    assert both[0] == both[1]
