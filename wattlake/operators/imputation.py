"""Estimating gross generation where the stored value cannot be trusted.

Gross generation is net generation plus the plant's own use, so gross/net
is a steady ratio per fuel that shifts with the season.  Ratios are learned
as medians from trustworthy facts (both values present, megawatt-hour units,
gross not at the old column ceiling) per (fuel, quarter), per fuel, and
overall; a fact missing its gross, or stuck at the ceiling, gets
``net * ratio`` from the most specific level with enough support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.operators.repairs import GROSS_CEILING

UNIT = "megawatthours"
#: Facts that the next wider level counts for when ratios are blended.
SUPPORT = 5


def _ceiling():
    return F.lit(GROSS_CEILING).cast("decimal(14,2)")


def trustworthy(facts: DataFrame) -> DataFrame:
    """Facts whose gross and net can be used to learn the ratio."""
    return facts.filter(F.col("net_generation").isNotNull() & (F.col("net_generation") != 0)
                        & F.col("gross_generation").isNotNull()
                        & (F.col("gross_generation") != _ceiling())
                        & (F.col("net_units") == UNIT) & (F.col("gross_units") == UNIT))


def needs_estimate(facts: DataFrame) -> DataFrame:
    """Facts with a net value whose gross is missing or at the ceiling."""
    return facts.filter(F.col("net_generation").isNotNull()
                        & (F.col("gross_generation").isNull() | (F.col("gross_generation") == _ceiling())))


def learn_gross_ratios(train: DataFrame, accuracy: int = 10000) -> dict[str, DataFrame]:
    """Median gross/net ratios at three levels, each with its support ``n``."""
    rows = train.select("fuel", F.quarter("month").alias("quarter"),
                        (F.col("gross_generation").cast("double") / F.col("net_generation").cast("double"))
                        .alias("ratio"))
    med = F.percentile_approx("ratio", 0.5, accuracy)
    return {
        "fuel_season": rows.groupBy("fuel", "quarter").agg(med.alias("ratio"), F.count(F.lit(1)).alias("n")),
        "fuel": rows.groupBy("fuel").agg(med.alias("ratio"), F.count(F.lit(1)).alias("n")),
        "overall": rows.agg(med.alias("ratio"), F.count(F.lit(1)).alias("n")),
    }


def estimate_gross(targets: DataFrame, ratios: dict[str, DataFrame], support: int = SUPPORT) -> DataFrame:
    """Add ``estimated_gross``, ``ratio`` and ``method`` to the target facts.

    The ratio tables are bounded by the number of fuels times four quarters,
    so they are broadcast; the overall ratio is a single value.  A narrow
    level's ratio is blended with the wider one's, which counts like ``support``
    facts, so one more fact moves an estimate only a little.  ``method`` names
    the narrowest level with facts, or ``out_of_range`` where the estimate does
    not fit the column.
    """
    fs = ratios["fuel_season"].select("fuel", "quarter", F.col("ratio").alias("_r_fs"), F.col("n").alias("_n_fs"))
    fu = ratios["fuel"].select("fuel", F.col("ratio").alias("_r_f"), F.col("n").alias("_n_f"))
    overall = ratios["overall"].first()
    overall_ratio = F.lit(None if overall is None else overall["ratio"]).cast("double")
    joined = (targets.withColumn("quarter", F.quarter("month"))
              .join(F.broadcast(fs), ["fuel", "quarter"], "left")
              .join(F.broadcast(fu), "fuel", "left"))

    def blend(own: str, n: str, wider: F.Column) -> F.Column:
        return F.when(F.col(own).isNull(), wider).otherwise((F.col(n) * F.col(own) + support * wider) / (F.col(n) + support))

    ratio = blend("_r_fs", "_n_fs", blend("_r_f", "_n_f", overall_ratio))
    estimate = (F.col("net_generation").cast("double") * ratio).try_cast(DecimalType(14, 2))
    method = (F.when(estimate.isNull() & ratio.isNotNull() & F.col("net_generation").isNotNull(), "out_of_range")
              .when(F.col("_r_fs").isNotNull(), "fuel_season").when(F.col("_r_f").isNotNull(), "fuel")
              .when(overall_ratio.isNotNull(), "overall"))
    return (joined.withColumn("ratio", ratio).withColumn("method", method)
            .withColumn("estimated_gross", estimate)
            .drop("_r_fs", "_n_fs", "_r_f", "_n_f", "quarter"))


def gross_generation_imputation(facts: DataFrame) -> DataFrame:
    """Estimated gross for facts whose gross is missing or saturated.

    Returns (month, plant_id, fuel, net_generation, gross_generation,
    estimated_gross, ratio, method).
    """
    ratios = learn_gross_ratios(trustworthy(facts))
    return estimate_gross(needs_estimate(facts), ratios).select(
        "month", "plant_id", "fuel", "net_generation", "gross_generation", "estimated_gross", "ratio", "method")
