"""Monthly production facts.

Rows of usable production pages are judged one by one: the API's own ``ALL``
totals are skipped, rows with a bad month, an unknown fuel or an unreadable
measure are refused with a reason, and of the rest the first row in arrival
order wins each (month, plant, fuel).  Copies are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import first_row, last_row, unpack
from wattlake.operators.lookups import codes

TOTAL_FUEL = "ALL"
FACT_KEY = ("month", "plant_id", "fuel")
FACT_VALUES = ("net_generation", "gross_generation", "net_units", "gross_units")
FACT_COLUMNS = (*FACT_KEY, *FACT_VALUES)


def judged_rows(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Non-``ALL`` rows with ``reason`` (NULL when the row is accepted)."""
    known = codes(lookups, "fuel", "_known_fuel")
    judged = (rows.filter(~F.col("fuel").eqNullSafe(TOTAL_FUEL))
              .join(known, rows["fuel"] == known["code"], "left").drop("code"))
    reason = (F.when(F.col("month").isNull(), "bad_month")
              .when(F.col("_known_fuel").isNull(), "unknown_fuel")
              .when(F.col("bad_measure"), "bad_measure"))
    return judged.withColumn("reason", reason).drop("_known_fuel")


def accepted_rows(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Rows the load accepts, before picking one per key."""
    return judged_rows(rows, lookups).filter(F.col("reason").isNull()).drop("reason")


def production_rejects(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Refused rows: (response_id, pos, reason)."""
    return (judged_rows(rows, lookups).filter(F.col("reason").isNotNull())
            .select("response_id", "pos", "reason"))


def first_per_fact(accepted: DataFrame) -> DataFrame:
    """One fact per (month, plant, fuel): the earliest accepted row wins."""
    return (accepted.groupBy(*FACT_KEY)
            .agg(first_row(["response_id", "pos"], FACT_VALUES))
            .select(*FACT_KEY, *unpack("_row", FACT_VALUES)))


def load_monthly_production(rows: DataFrame, lookups: DataFrame,
                            existing: DataFrame | None = None) -> DataFrame:
    """Facts (month, plant_id, fuel, net, gross, units) from typed production rows.

    With ``existing`` facts, stored keys keep their values and only new keys
    are appended, so re-running a load never changes a stored fact.
    """
    facts = first_per_fact(accepted_rows(rows, lookups))
    if existing is None:
        return facts
    new = facts.join(existing.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return existing.select(*FACT_COLUMNS).unionByName(new)


def last_per_fact(accepted: DataFrame) -> DataFrame:
    """The latest accepted row per (month, plant, fuel) — the repair's view."""
    return (accepted.groupBy(*FACT_KEY)
            .agg(last_row(["response_id", "pos"], FACT_VALUES))
            .select(*FACT_KEY, *unpack("_row", FACT_VALUES)))


def first_and_last_per_fact(accepted: DataFrame) -> DataFrame:
    """Facts as :func:`first_per_fact` gives them, with ``last_gross`` of the latest accepted row, from one pass over the rows."""
    order = ["response_id", "pos"]
    return (accepted.groupBy(*FACT_KEY).agg(first_row(order, FACT_VALUES), last_row(order, ["gross_generation"], "_last"))
            .select(*FACT_KEY, *unpack("_row", FACT_VALUES), F.col("_last.gross_generation").alias("last_gross")))


def refetch_conflicts(accepted: DataFrame) -> DataFrame:
    """Keys delivered more than once with differing net or gross values."""
    v = F.struct("net_generation", "gross_generation")
    order = ["response_id", "pos"]
    grouped = (accepted.groupBy(*FACT_KEY)
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min(v).alias("_lo"), F.max(v).alias("_hi"),
                    first_row(order, ["net_generation", "gross_generation"], "_first"),
                    last_row(order, ["net_generation", "gross_generation"], "_last")))
    return (grouped.filter((F.col("copies") > 1) & ~F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(*FACT_KEY, "copies",
                    F.col("_first.net_generation").alias("first_net"),
                    F.col("_last.net_generation").alias("last_net"),
                    F.col("_first.gross_generation").alias("first_gross"),
                    F.col("_last.gross_generation").alias("last_gross")))
