"""Values that the feeds should never hold do not end a job; all of them are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wattlake.functions.columns import month_start
from wattlake.operators.imputation import estimate_gross
from wattlake.sources.responses import announced_total


def test_month_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2021-01",), ("2021-01\n",), ("2021-13",), (None,)], "period string")
    assert [r[0] for r in rows.select(month_start("period")).collect()] == [dt.date(2021, 1, 1), None, None, None]


def test_totals_wider_than_a_long_are_integers(spark):
    rows = spark.createDataFrame([("12345678901234567890",), ("5\n",), ("5",)], "total string")
    assert [r[0] for r in rows.select(announced_total()).collect()] == [Decimal("12345678901234567890"), None, Decimal(5)]


def _estimates(spark, season_facts: int):
    targets = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "NG", Decimal("100.00")), (dt.date(2021, 1, 1), "NG", Decimal("999999999999.00"))],
        "month date, fuel string, net_generation decimal(14,2)")
    ratios = {"fuel_season": spark.createDataFrame([("NG", 1, 2.0, season_facts)], "fuel string, quarter int, ratio double, n long"),
              "fuel": spark.createDataFrame([("NG", 1.5, 10)], "fuel string, ratio double, n long"),
              "overall": spark.createDataFrame([(1.5, 10)], "ratio double, n long")}
    return estimate_gross(targets, ratios).orderBy(F.col("net_generation")).collect()


def test_one_more_fact_moves_an_estimate_only_a_little(spark):
    four, five = _estimates(spark, 4)[0], _estimates(spark, 5)[0]
    assert 0 < five.estimated_gross - four.estimated_gross < 5
    assert four.method == five.method == "fuel_season"


def test_an_estimate_too_large_for_its_column_is_named(spark):
    large = _estimates(spark, 5)[1]
    assert large.estimated_gross is None and large.method == "out_of_range"
