"""Further analytics over the warehouse: history, capacity and generation trends.

Same rules as the core reports: aggregate facts per plant before joining
plants, broadcast only the bounded lookup tables, and use windows only over
keys that are already aggregated or fine-grained.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.functions.columns import join_on, year_range
from wattlake.operators.generators import ACTIVE_STATUSES
from wattlake.plans.reports import CAP, NET, STORAGE
from wattlake.session import materialize

SPAN_START = _dt.date(2001, 1, 1)
SPAN_END = _dt.date(2024, 12, 1)


def status_transition_counts(intervals: DataFrame) -> DataFrame:
    """(from_status, to_status, transitions, generators) between consecutive intervals."""
    key = ["plant_id", "generator_id"]
    w = Window.partitionBy(*key).orderBy("start_month")
    moves = (intervals.withColumn("from_status", F.lag("status").over(w))
             .withColumn("_has_prev", F.lag("start_month").over(w).isNotNull())
             .filter("_has_prev")
             .select(*key, "from_status", F.col("status").alias("to_status")))
    return (moves.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.countDistinct(F.struct("plant_id", "generator_id")).alias("generators")))


def generator_status_months(intervals: DataFrame) -> DataFrame:
    """(plant_id, generator_id, status, span_months, intervals), spans counted inclusively."""
    span = F.months_between("end_month", "start_month").cast("bigint") + 1
    return (intervals.groupBy("plant_id", "generator_id", "status")
            .agg(F.sum(span).cast("bigint").alias("span_months"),
                 F.count(F.lit(1)).alias("intervals")))


def generator_month_status(intervals: DataFrame, monthly: DataFrame) -> DataFrame:
    """(plant_id, generator_id, month, status, reported): one row per month inside an interval.

    ``monthly`` has the months for which a generator was reported; the others
    are only spanned by the interval.
    """
    key = ["plant_id", "generator_id", "month"]
    months = intervals.select("plant_id", "generator_id", "status", F.explode(F.expr("sequence(start_month, end_month, interval 1 month)")).alias("month"))
    return (join_on(months, monthly.select(*key, F.lit(True).alias("_reported")), key, "left")
            .select(*key, "status", F.coalesce("_reported", F.lit(False)).alias("reported")))


def technology_trends(intervals: DataFrame, inventory: DataFrame, statuses=ACTIVE_STATUSES) -> DataFrame:
    """(year, technology, generators, capacity, share_pct, mean_age) of the fleet in service each December.

    An interval gives a row for every December it contains, so all years come
    from one pass over the intervals.  ``share_pct`` is the share of the year's
    whole capacity; ``mean_age`` counts years since the first operating month.
    """
    last = F.year("end_month") - F.when(F.month("end_month") < 12, 1).otherwise(0)
    live = intervals.filter(F.col("status").isin(list(statuses)) & (F.year("start_month") <= last))
    fleet = (join_on(live, inventory.select("plant_id", "generator_id", "technology", "nameplate_mw", "first_operating_month"), ["plant_id", "generator_id"])
             .withColumn("year", F.explode(F.sequence(F.year("start_month"), last))))
    age = (F.col("year") - F.year("first_operating_month")) * 12 + 12 - F.month("first_operating_month")
    per = (fleet.groupBy("year", "technology")
           .agg(F.count(F.lit(1)).alias("generators"), F.sum(F.coalesce("nameplate_mw", F.lit(0))).cast(CAP).alias("capacity"), (F.avg(age) / 12).alias("mean_age")))
    whole = F.sum("capacity").over(Window.partitionBy("year")).cast("double")
    return per.select(F.col("year").cast("int").alias("year"), "technology", "generators", "capacity",
                      F.try_divide(F.col("capacity").cast("double") * 100, whole).alias("share_pct"), "mean_age")


def owner_concentration(active: DataFrame, inventory: DataFrame, plants: DataFrame) -> DataFrame:
    """(state, owners, capacity, top_entity_id, top_share_pct, hhi): how few owners hold a state's capacity.

    ``hhi`` adds up the squared percentages of all owners; one sole owner gives
    10,000.
    """
    owned = (join_on(active.filter("nameplate_mw > 0"), inventory.select("plant_id", "generator_id", "entity_id"), ["plant_id", "generator_id"])
             .groupBy("plant_id", "entity_id").agg(F.sum("nameplate_mw").alias("mw")))
    per_owner = owned.join(plants.select("plant_id", "state"), "plant_id").groupBy("state", "entity_id").agg(F.sum("mw").alias("mw"))
    total = F.sum("mw").cast("double")
    return (per_owner.groupBy("state")
            .agg(F.count(F.lit(1)).alias("owners"), F.sum("mw").cast(CAP).alias("capacity"),
                 F.max(F.struct("mw", (-F.col("entity_id")).alias("id"))).alias("_top"), total.alias("_total"),
                 F.sum(F.pow(F.col("mw").cast("double"), 2)).alias("_squares"))
            .select("state", "owners", "capacity", (-F.col("_top.id")).alias("top_entity_id"),
                    (F.col("_top.mw").cast("double") * 100 / F.col("_total")).alias("top_share_pct"),
                    (F.col("_squares") * 10_000 / F.pow("_total", F.lit(2))).alias("hhi")))


def retired_generators(intervals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Generators last seen before the feed's last month, with their last status."""
    feed_last = intervals.agg(F.max("end_month").alias("m")).first()["m"]
    last = (intervals.groupBy("plant_id", "generator_id")
            .agg(F.max(F.struct("end_month", "start_month", "status")).alias("_l")))
    return (join_on(last.filter(F.col("_l.end_month") < F.lit(feed_last)),
                    inventory.select("plant_id", "generator_id", "nameplate_mw"),
                    ["plant_id", "generator_id"], "left")
            .select("plant_id", "generator_id", F.col("_l.end_month").alias("last_month"),
                    F.col("_l.status").alias("last_status"), "nameplate_mw"))


def new_capacity_by_state_year(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    """(state, year, generators, capacity) by year of first operation."""
    per_plant = (inventory.filter(F.col("first_operating_month").isNotNull())
                 .groupBy("plant_id", F.year("first_operating_month").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("nameplate_mw").alias("cap")))
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .groupBy("state", "year")
            .agg(F.sum("n").cast("bigint").alias("generators"),
                 F.sum("cap").cast(CAP).alias("capacity")))


def monthly_active_capacity(intervals: DataFrame, inventory: DataFrame, plants: DataFrame,
                            statuses=("OP", "SB"), start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Active (OP/SB) capacity and generator count per state at every month of the span.

    Each interval adds its capacity at its first month and removes it after
    its last; a running sum per state over the month grid gives the fleet in
    service.  Work is linear in the number of intervals, not in their length.
    """
    gens = (join_on(intervals.filter(F.col("status").isin(list(statuses))),
                    inventory.select("plant_id", "generator_id", "nameplate_mw"),
                    ["plant_id", "generator_id"])
            .join(plants.select("plant_id", "state"), "plant_id"))
    cap = F.coalesce("nameplate_mw", F.lit(0)).cast(CAP)
    lo, hi = F.lit(start), F.lit(end)
    clipped = (gens.withColumn("_s", F.greatest("start_month", lo))
               .withColumn("_e", F.least("end_month", hi))
               .filter(F.col("_s") <= F.col("_e")))
    change = lambda month, sign: F.struct(month.alias("month"), (sign * cap).alias("d_cap"), F.lit(sign).alias("d_n"))
    both = F.explode(F.array(change(F.col("_s"), 1), change(F.add_months("_e", 1), -1)))
    deltas = materialize(clipped.select("state", both.alias("_d")).groupBy("state", "_d.month")
                         .agg(F.sum("_d.d_cap").alias("d_cap"), F.sum("_d.d_n").alias("d_n")), "capacity-changes")
    first = deltas.groupBy("state").agg(F.min("month").alias("_from"))
    grid = first.select("state", F.explode(F.sequence("_from", hi, F.expr("interval 1 month")))
                        .alias("month"))
    w = Window.partitionBy("state").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = (join_on(grid, deltas, ["state", "month"], "left")
               .withColumn("generators", F.sum(F.coalesce("d_n", F.lit(0))).over(w).cast("bigint"))
               .withColumn("capacity", F.sum(F.coalesce("d_cap", F.lit(0))).over(w).cast(CAP)))
    return running.filter(F.col("generators") > 0).select("month", "state", "generators", "capacity")


def storage_net_by_state_year(facts: DataFrame, plants: DataFrame, labels: DataFrame) -> DataFrame:
    """(state, year, net, plants) for the storage subcategory."""
    storage = labels.filter(F.col("subcategory") == STORAGE).select("fuel")
    per_plant = (facts.join(storage, "fuel", "left_semi")
                 .groupBy("plant_id", F.year("month").alias("year"))
                 .agg(F.sum("net_generation").alias("net")))
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .groupBy("state", "year")
            .agg(F.sum("net").cast(NET).alias("net"), F.count(F.lit(1)).alias("plants")))


def state_generation_yoy(facts: DataFrame, plants: DataFrame) -> DataFrame:
    """(state, year, net, prev_net, change, pct_change) over all years."""
    per_plant = (facts.groupBy("plant_id", F.year("month").alias("year"))
                 .agg(F.sum("net_generation").alias("net")))
    yearly = (per_plant.join(plants.select("plant_id", "state"), "plant_id")
              .groupBy("state", "year").agg(F.sum("net").cast(NET).alias("net")))
    prev = yearly.select("state", (F.col("year") + 1).alias("year"), F.col("net").alias("prev_net"))
    joined = join_on(yearly, prev, ["state", "year"], "left")
    change = (F.col("net") - F.col("prev_net")).cast(DecimalType(25, 2))
    pct = F.when(F.col("prev_net") != 0,
                 (F.col("net") - F.col("prev_net")).cast("double") * 100 / F.col("prev_net").cast("double"))
    return joined.select("state", "year", "net", "prev_net", change.alias("change"),
                         pct.alias("pct_change"))


def state_generation_rollup(facts: DataFrame, plants: DataFrame, labels: DataFrame,
                            year: int = 2021) -> DataFrame:
    """Net by (state, subcategory), by state, and in total for one year."""
    per_plant = (facts.filter(year_range("month", year))
                 .join(labels.filter(F.col("subcategory").isNotNull()).select("fuel", "subcategory"),
                       "fuel")
                 .groupBy("plant_id", "subcategory").agg(F.sum("net_generation").alias("net")))
    rolled = (per_plant.join(plants.select("plant_id", "state"), "plant_id")
              .rollup("state", "subcategory")
              .agg(F.sum("net").cast(NET).alias("net"), F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state", "subcategory", "net")


def top_plants_per_state(facts: DataFrame, plants: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    """The ``k`` plants with the largest net in each state (ties by plant id)."""
    per_plant = (facts.filter(year_range("month", year)).groupBy("plant_id")
                 .agg(F.sum("net_generation").alias("net"))
                 .filter(F.col("net").isNotNull()))
    w = Window.partitionBy("state").orderBy(F.col("net").desc(), "plant_id")
    return (per_plant.join(plants.select("plant_id", "state"), "plant_id")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("state", F.col("rank").cast("int").alias("rank"), "plant_id",
                    F.col("net").cast(NET).alias("net")))


def plant_capacity_factor(facts: DataFrame, active: DataFrame, year: int = 2021) -> DataFrame:
    """Yearly net over what the plant's active nameplate could produce in that year."""
    hours = 24 * (366 if calendar.isleap(year) else 365)
    net = (facts.filter(year_range("month", year)).groupBy("plant_id")
           .agg(F.sum("net_generation").cast(NET).alias("net"))
           .filter(F.col("net").isNotNull()))
    cap = active.groupBy("plant_id").agg(F.sum("nameplate_mw").cast(CAP).alias("capacity"))
    factor = F.col("net").cast("double") / (F.col("capacity").cast("double") * hours)
    return (net.join(cap, "plant_id").filter(F.col("capacity") > 0)
            .select("plant_id", "net", "capacity", factor.alias("capacity_factor")))


def plant_primary_fuel_changes(facts: DataFrame) -> DataFrame:
    """Plants whose largest fuel by yearly net changed from the year before."""
    sums = (facts.groupBy("plant_id", F.year("month").alias("year"), "fuel")
            .agg(F.sum("net_generation").alias("net"))
            .filter(F.col("net").isNotNull()))
    primary = (sums.groupBy("plant_id", "year")
               .agg(F.min(F.struct((-F.col("net")).alias("neg"), F.col("fuel"))).alias("_p"))
               .select("plant_id", "year", F.col("_p.fuel").alias("fuel")))
    prev = primary.select("plant_id", (F.col("year") + 1).alias("year"), F.col("fuel").alias("from_fuel"))
    return (primary.join(prev, ["plant_id", "year"])
            .filter(F.col("fuel") != F.col("from_fuel"))
            .select("plant_id", F.col("year").cast("int").alias("year"), "from_fuel",
                    F.col("fuel").alias("to_fuel")))


def all_rows_reconciliation(prod_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The API's own ALL total per plant and month against the loaded fuel facts."""
    totals = (prod_rows.filter((F.col("fuel") == "ALL") & F.col("month").isNotNull()
                               & F.col("net_generation").isNotNull())
              .groupBy("month", "plant_id")
              .agg(F.min(F.struct("response_id", "pos", "net_generation")).alias("_r"))
              .select("month", "plant_id", F.col("_r.net_generation").alias("all_net")))
    fuels = (facts.groupBy("month", "plant_id")
             .agg(F.sum("net_generation").cast(NET).alias("fuels_net")))
    return (totals.join(fuels, ["month", "plant_id"], "left")
            .select("month", "plant_id", "all_net", "fuels_net",
                    (F.col("all_net") - F.col("fuels_net")).cast(DecimalType(25, 2)).alias("difference")))


def approx_generators_by_state(gen_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (plant, generator) pairs per state (HyperLogLog++)."""
    pair = F.xxhash64("plant_id", "generator_id")
    return (gen_rows.groupBy(F.col("state"))
            .agg(F.approx_count_distinct(pair, rsd).cast("bigint").alias("generators")))


def approx_plant_generation_quantiles(facts: DataFrame, labels: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75/p90 of monthly net per subcategory, with the exact count."""
    rows = (facts.filter(F.col("net_generation").isNotNull())
            .join(labels.filter(F.col("subcategory").isNotNull()).select("fuel", "subcategory"), "fuel"))
    q = F.percentile_approx("net_generation", [0.25, 0.5, 0.75, 0.9], accuracy)
    grouped = rows.groupBy("subcategory").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    dec = DecimalType(14, 2)
    return grouped.select("subcategory", "n", *[F.col("_q")[i].cast(dec).alias(name)
                                                  for i, name in enumerate(["p25", "p50", "p75", "p90"])])
