"""Generators, their owners and their status history.

Every generator is frozen at its earliest usable monthly row (by month, then
arrival order): later changes of capacity, fuel or owner are ignored.  Owners
are accepted in that order unless an accepted owner already has the id or
(ignoring case and accents) the name.  Status history is collapsed into runs
of equal status with inclusive first and last observed months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import earliest_rows, join_on, name_key
from wattlake.operators.keys import two_key_first_wins
from wattlake.operators.lookups import codes, dimension

GEN_KEY = ("plant_id", "generator_id")
ORDER = ["period", "response_id", "pos"]
FROZEN = ("state", "plant_name", "county", "entity_id", "entity_name", "sector", "technology", "ba_code", "fuel",
          "nameplate_mw", "summer_mw", "winter_mw", "first_operating_month", "bad_capacity")
HAWAII = "HI"
HAWAII_AUTHORITY = "HECO"
ACTIVE_STATUSES = ("OP", "SB")
VERSIONED = ("entity_id", "fuel", "technology", "ba_code", "nameplate_mw")
#: Rows of the feed that one task sorts.
PART_ROWS = 1_000_000
INVENTORY_COLUMNS = ("plant_id", "generator_id", "entity_id", "fuel", "technology", "ba_code",
                     "nameplate_mw", "summer_mw", "winter_mw", "first_operating_month")


def generator_first_rows(gen_rows: DataFrame) -> DataFrame:
    """The earliest row of each (plant_id, generator_id), with its ordering columns."""
    return earliest_rows(gen_rows, GEN_KEY, FROZEN)


def owner_entities(first_rows: DataFrame, lookups: DataFrame,
                   existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Owner entities accepted from generators' first rows, and the refused ones.

    Returns ``(entities, refused)``: entities are (entity_id, entity_name,
    sector_code); refused candidates are (plant_id, generator_id, entity_id,
    entity_name, reason) with reason ``id_taken`` or ``name_taken``.  With
    ``existing`` entities (an earlier load), candidates clashing with them are
    refused and only newly accepted entities are returned.
    """
    candidates = first_rows.filter(F.col("entity_id").isNotNull()).select(
        *GEN_KEY, "entity_id", "entity_name", "sector", *ORDER)
    if existing is not None:
        taken_names = existing.filter(F.col("entity_name").isNotNull()).select(
            name_key("entity_name").alias("_k")).distinct()
        candidates = (candidates.join(existing.select("entity_id"), "entity_id", "left_anti")
                      .withColumn("_k", name_key("entity_name"))
                      .join(taken_names, "_k", "left_anti").drop("_k"))
    accepted, refused = two_key_first_wins(candidates, "entity_id", name_key("entity_name"), ORDER)
    sectors = codes(lookups, "sector", "_known")
    entities = (accepted.join(sectors, accepted["sector"] == sectors["code"], "left")
                .select("entity_id", "entity_name",
                        F.when(F.col("_known"), F.col("sector")).alias("sector_code")))
    reasons = F.when(F.col("reason") == "key_a_taken", "id_taken").otherwise("name_taken")
    return entities, refused.select(*GEN_KEY, "entity_id", "entity_name", reasons.alias("reason"))


def resolve_balancing_authority(rows: DataFrame, lookups: DataFrame,
                                default_code: str | None = None) -> DataFrame:
    """Add ``ba_resolution`` and the resolved ``ba_code``.

    A known code is kept (``given``); a NULL or unknown one becomes ``HECO``
    in Hawaii (``hawaii``), else ``default_code`` (``default``) or NULL
    (``none``).
    """
    known = codes(lookups, "balancing_authority", "_ba_known")
    joined = rows.join(known, rows["ba_code"] == known["code"], "left").drop("code")
    resolution = (F.when(F.col("_ba_known"), "given")
                  .when(F.col("state") == HAWAII, "hawaii")
                  .when(F.lit(default_code).isNotNull(), "default")
                  .otherwise("none"))
    code = (F.when(F.col("_ba_known"), F.col("ba_code"))
            .when(F.col("state") == HAWAII, F.lit(HAWAII_AUTHORITY))
            .otherwise(F.lit(default_code).cast("string")))
    return (joined.withColumn("ba_resolution", resolution)
            .withColumn("ba_code", code).drop("_ba_known"))


def judge_generators(first_rows: DataFrame, lookups: DataFrame, entities: DataFrame,
                     default_code: str | None = None) -> DataFrame:
    """First rows with the resolved authority and ``reason`` (NULL when loaded)."""
    rows = resolve_balancing_authority(first_rows, lookups, default_code)
    tech = codes(lookups, "technology", "_tech")
    fuel = codes(lookups, "fuel", "_fuel")
    sector = codes(lookups, "sector", "_sector")
    owners = entities.select("entity_id", F.lit(True).alias("_owner"))
    rows = (rows.join(tech, rows["technology"] == tech["code"], "left").drop("code")
            .join(fuel, rows["fuel"] == fuel["code"], "left").drop("code")
            .join(sector, rows["sector"] == sector["code"], "left").drop("code")
            .join(owners, "entity_id", "left"))
    reason = (F.when(F.col("_tech").isNull(), "unknown_technology")
              .when(F.col("_fuel").isNull(), "unknown_fuel")
              .when(F.col("_sector").isNull(), "unknown_sector")
              .when(F.col("bad_capacity"), "bad_capacity")
              .when(F.col("_owner").isNull(), "owner_refused"))
    return rows.withColumn("reason", reason).drop("_tech", "_fuel", "_sector", "_owner")


def load_generator_inventory(judged: DataFrame) -> DataFrame:
    """Loaded generators (one row per plant and generator, frozen at the first row)."""
    return judged.filter(F.col("reason").isNull()).select(*INVENTORY_COLUMNS)


def generator_rejects(judged: DataFrame) -> DataFrame:
    """Refused generators: (plant_id, generator_id, reason)."""
    return judged.filter(F.col("reason").isNotNull()).select(*GEN_KEY, "reason")


def monthly_status(gen_rows: DataFrame) -> DataFrame:
    """One status per generator and month: the first row in arrival order."""
    return (gen_rows.groupBy(*GEN_KEY, "period")
            .agg(F.min(F.struct("response_id", "pos", "status")).alias("_r"))
            .select(*GEN_KEY, F.col("period").alias("month"), F.col("_r.status").alias("status")))


def status_runs(monthly: DataFrame) -> DataFrame:
    """Collapse (generator, month, status) into runs of equal status.

    Only a change of status starts a run (NULL equals NULL); months missing
    from the feed do not.  The window is partitioned by generator, so even a
    plant with thousands of generators spreads over many tasks.
    """
    w = Window.partitionBy(*GEN_KEY).orderBy("month")
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(w)) | F.lag("month").over(w).isNull()
    flagged = monthly.withColumn("_new", changed.cast("int"))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*GEN_KEY, "_run")
            .agg(F.max("status").alias("status"), F.min("month").alias("start_month"),
                 F.max("month").alias("end_month"))
            .drop("_run"))


def generator_versions(gen_rows: DataFrame) -> DataFrame:
    """Dated versions of each generator's owner, fuel, technology, authority and capacity.

    Of each month the first row in arrival order counts.  A NULL is no change:
    it takes the value known before it, or else the first one known after it.
    A version lasts as long as all attributes stay the same; missing months
    don't end it.

    Hardly any two rows are of one month, so rows are not folded before they
    are dealt by generator.  They are sorted once, in parts of about
    ``PART_ROWS``, so a task needs no more memory when the feed grows.
    """
    parts = max(gen_rows.count() // PART_ROWS + 1, gen_rows.sparkSession.sparkContext.defaultParallelism)
    rows = gen_rows.select(*GEN_KEY, F.col("period").alias("month"), "response_id", "pos", *VERSIONED).repartition(parts, *GEN_KEY)
    arrival = Window.partitionBy(*GEN_KEY).orderBy("month", "response_id", "pos", *VERSIONED)
    monthly = (rows.withColumns({"_seen": F.lag(F.lit(True)).over(arrival), "_before": F.lag("month").over(arrival)})
               .filter(F.col("_seen").isNull() | ~F.col("month").eqNullSafe(F.col("_before"))))
    w = Window.partitionBy(*GEN_KEY).orderBy("month")
    sofar, onward = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(0, Window.unboundedFollowing)
    known = monthly.select(*GEN_KEY, "month", "_seen", "_before", F.max("month").over(onward).alias("_last"),
                           *[F.coalesce(F.last(c, True).over(sofar), F.first(c, True).over(onward)).alias(c) for c in VERSIONED])
    state = F.struct(*VERSIONED)
    starts = (known.withColumn("_changed", F.col("_seen").isNull() | ~state.eqNullSafe(F.lag(state).over(w)))
              .filter("_changed"))
    return starts.select(*GEN_KEY, F.row_number().over(w).alias("version"), F.col("month").alias("from_month"),
                         F.coalesce(F.lead("_before").over(w), "_last").alias("to_month"), *VERSIONED)


def generator_status_intervals(gen_rows: DataFrame, lookups: DataFrame,
                               inventory: DataFrame) -> DataFrame:
    """Runs (plant_id, generator_id, status, start_month, end_month) of loaded generators.

    Runs are built on every status, then those whose status is not in the
    status list, or whose generator was refused, are dropped.
    """
    return loaded_runs(status_runs(monthly_status(gen_rows)), lookups, inventory)


def loaded_runs(runs: DataFrame, lookups: DataFrame, inventory: DataFrame) -> DataFrame:
    """The runs whose status is listed and whose generator is loaded."""
    statuses = dimension(lookups, "status").select(F.col("code").alias("status"))
    return (runs.join(statuses, "status", "left_semi")
            .transform(lambda df: join_on(df, inventory.select(*GEN_KEY), GEN_KEY, "left_semi"))
            .select(*GEN_KEY, "status", "start_month", "end_month"))


def extend_status_intervals(stored: DataFrame, monthly: DataFrame) -> DataFrame:
    """Stored runs with newly reported months (generator, month, status) added.

    Months inside a stored run change nothing: what is stored wins.  Months
    outside extend the run next to them if the status is the same, or start
    runs of their own.  Stored runs are never joined or cut, so adding the
    same months again gives the same runs.
    """
    rows = (stored.select(*GEN_KEY, "status", "start_month", "end_month", F.lit(True).alias("_stored"))
            .unionByName(monthly.select(*GEN_KEY, "status", F.col("month").alias("start_month"),
                                        F.col("month").alias("end_month"), F.lit(False).alias("_stored"))))
    w = Window.partitionBy(*GEN_KEY).orderBy("start_month", F.desc("_stored"))
    sofar = w.rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max(F.when(F.col("_stored"), F.col("end_month"))).over(sofar)
    rows = (rows.withColumn("_reached", reached)
            .filter(F.col("_stored") | F.col("_reached").isNull() | (F.col("start_month") > F.col("_reached"))))
    starts = (F.lag("start_month").over(w).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(w))
              | (F.col("_stored") & F.lag("_stored").over(w)))
    return (rows.withColumn("_new", starts.cast("int")).withColumn("_run", F.sum("_new").over(sofar))
            .groupBy(*GEN_KEY, "_run")
            .agg(F.max("status").alias("status"), F.min("start_month").alias("start_month"), F.max("end_month").alias("end_month"))
            .drop("_run"))


def active_generators(intervals: DataFrame, inventory: DataFrame, as_of,
                      statuses=ACTIVE_STATUSES) -> DataFrame:
    """Generators whose interval contains ``as_of`` (truncated to its month)."""
    month = F.trunc(F.lit(as_of).cast("date"), "month")
    live = intervals.filter((F.col("start_month") <= month) & (F.col("end_month") >= month)
                            & F.col("status").isin(list(statuses)))
    return (join_on(live, inventory.select(*GEN_KEY, "nameplate_mw"), GEN_KEY)
            .select(*GEN_KEY, "status", "nameplate_mw"))
