"""Forecasting monthly generation from the years before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import join_on
from wattlake.plans.reports import NET

#: Years that show how a series goes over the months.
SEASON_YEARS = 5
#: A month further from its year's mean than this says nothing about the season.
MOST_SWING = 5


def generation_forecast(facts: DataFrame, plants: DataFrame, labels: DataFrame, year: int) -> DataFrame:
    """(month, state, subcategory, actual, forecast) for each month of ``year`` and each series with earlier values.

    A month is forecast as the mean of the year before, times how that month
    stood to the mean in the last ``SEASON_YEARS`` years.  A series without
    values in the year before is taken to have ended: its forecast is 0.  Only
    facts before ``year`` count.
    """
    key = ["state", "subcategory"]
    known = facts.join(labels.filter("subcategory is not null").select("fuel", "subcategory"), "fuel")
    monthly = (known.groupBy("plant_id", "subcategory", "month").agg(F.sum("net_generation").alias("net"))
               .join(plants.select("plant_id", "state"), "plant_id").groupBy(*key, "month").agg(F.sum("net").cast(NET).alias("net")))
    past = monthly.filter((F.year("month") < year) & F.col("net").isNotNull())
    value, recent = F.col("net").cast("double"), F.year("month") >= year - SEASON_YEARS
    season = past.filter(recent).groupBy(*key, F.month("month").alias("m")).agg(F.avg(value).alias("usual"))
    means = season.groupBy(*key).agg(F.avg("usual").alias("mean"))
    levels = past.groupBy(*key).agg(F.coalesce(F.avg(F.when(F.year("month") == year - 1, value)), F.lit(0.0)).alias("level"))
    months = levels.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    shaped = join_on(join_on(months, season, [*key, "m"], "left"), means, key, "left")
    swing = F.try_divide("usual", "mean")
    rows = shaped.select(F.make_date(F.lit(year), "m", F.lit(1)).alias("month"), *key,
                         F.when(F.abs(swing) <= MOST_SWING, F.col("level") * swing).otherwise(F.col("level")).alias("forecast"))
    actual = monthly.filter(F.year("month") == year).withColumnRenamed("net", "actual")
    return join_on(rows, actual, ["month", *key], "left").select("month", *key, "actual", "forecast")
