"""Repairs of plants and production facts.

Each repair is a join and a conditional projection that returns a new table;
nothing is updated in place.  Per-plant choices ("the first atlas row", "the
latest feed county") are ordered aggregates, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import GENERATION, first_row, join_on, last_row, name_key, unpack
from wattlake.operators.lookups import dimension
from wattlake.operators.plants import UNKNOWN_COUNTY

GROSS_CEILING = "999999.99"
MISS_REASONS = ("not_in_atlas", "incomplete", "unknown_state")


def plants_missing_county(plants: DataFrame) -> DataFrame:
    """(plant_id, state) of plants whose county is the ``NA`` placeholder."""
    return plants.filter(F.col("county") == UNKNOWN_COUNTY).select("plant_id", "state")


def atlas_per_plant(atlas: DataFrame) -> DataFrame:
    """Per plant code: its first row's county and state name, and whether any row is incomplete."""
    rows = atlas.filter(F.col("plant_code").isNotNull())
    missing = F.col("county").isNull() | F.col("state_name").isNull()
    return (rows.groupBy("plant_code")
            .agg(first_row(["seq"], ["county", "state_name"]),
                 F.bool_or(missing).alias("incomplete"))
            .select(F.col("plant_code").alias("plant_id"),
                    *unpack("_row", ["county", "state_name"]), "incomplete"))


def _state_codes(lookups: DataFrame) -> DataFrame:
    states = lookups.filter(F.col("dimension") == "state")
    return F.broadcast(states.groupBy(F.lower("name").alias("_lname"))
                       .agg(F.min(F.struct("id", "code")).alias("_s"))
                       .select("_lname", F.col("_s.code").alias("atlas_state")))


def _atlas_decisions(plants: DataFrame, atlas: DataFrame, lookups: DataFrame) -> DataFrame:
    targets = plants_missing_county(plants)
    per = atlas_per_plant(atlas)
    joined = (targets.join(per, "plant_id", "left")
              .join(_state_codes(lookups), F.lower(F.col("state_name")) == F.col("_lname"), "left"))
    reason = (F.when(F.col("incomplete").isNull(), "not_in_atlas")
              .when(F.col("incomplete"), "incomplete")
              .when(F.col("atlas_state").isNull(), "unknown_state"))
    return joined.withColumn("reason", reason)


def _respell(updates: DataFrame, counties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Use the stored spelling of a county when it matches ignoring case and accents.

    A county that is not stored yet is created once per state, spelled as the
    plant with the smallest id gives it; every plant naming it uses that
    spelling, as repairing plants one by one in id order would.  Returns the
    updates with their final spelling and the counties to add.
    """
    stored = counties.select("state", name_key("county").alias("_k"),
                             F.col("county").alias("_stored"))
    spelled = join_on(updates.withColumn("_k", name_key("new_county")), stored, ["state", "_k"], "left")
    fresh = (spelled.filter(F.col("_stored").isNull())
             .groupBy("state", "_k").agg(F.min(F.struct("plant_id", "new_county")).alias("_c"))
             .select("state", "_k", F.col("_c.new_county").alias("_fresh")))
    final = (join_on(spelled, fresh, ["state", "_k"], "left")
             .withColumn("county", F.coalesce("_stored", "_fresh")))
    return final.select("plant_id", "state", "county"), fresh.select("state", F.col("_fresh").alias("county"))


def _apply(plants: DataFrame, updates: DataFrame) -> DataFrame:
    upd = updates.select("plant_id", F.col("state").alias("_state"), F.col("county").alias("_county"),
                         F.lit(True).alias("_hit"))
    return (plants.join(upd, "plant_id", "left")
            .select("plant_id", *[c for c in plants.columns if c not in ("plant_id", "state", "county")],
                    F.when(F.col("_hit"), F.col("_state")).otherwise(F.col("state")).alias("state"),
                    F.when(F.col("_hit"), F.col("_county")).otherwise(F.col("county")).alias("county")))


def backfill_counties_from_atlas(plants: DataFrame, counties: DataFrame, atlas: DataFrame,
                                 lookups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repoint ``NA`` plants to their first atlas row's county.

    A plant is repaired only when all of its atlas rows have county and state
    and the first row's state name is a known state (ignoring case); its state
    may change.  Returns ``(plants, new_counties, misses)`` where misses count
    skipped plants per reason.
    """
    decided = _atlas_decisions(plants, atlas, lookups)
    updates = (decided.filter(F.col("reason").isNull())
               .select("plant_id", F.col("atlas_state").alias("state"),
                       F.trim("county").alias("new_county")))
    spelled, new_counties = _respell(updates, counties)
    return _apply(plants, spelled), new_counties, county_misses(decided)


def county_misses(decided: DataFrame) -> DataFrame:
    reasons = decided.sparkSession.createDataFrame([(r,) for r in MISS_REASONS], "reason string")
    counts = (decided.filter(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("plants")))
    return (F.broadcast(reasons).join(counts, "reason", "left")
            .select("reason", F.coalesce("plants", F.lit(0)).cast("bigint").alias("plants")))


def county_backfill_misses(plants: DataFrame, atlas: DataFrame, lookups: DataFrame) -> DataFrame:
    """(reason, plants): ``NA`` plants the atlas repair skips, all three reasons listed."""
    return county_misses(_atlas_decisions(plants, atlas, lookups))


def backfill_counties_from_feed(plants: DataFrame, counties: DataFrame,
                                gen_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repoint ``NA`` plants to the latest non-blank county of their generator rows.

    The county stays in the plant's own state.  Returns ``(plants, new_counties)``.
    """
    targets = plants_missing_county(plants)
    latest = (gen_rows.filter(F.trim("county") != "")
              .join(targets.select("plant_id"), "plant_id", "left_semi")
              .groupBy("plant_id")
              .agg(last_row(["period", "response_id", "pos"], ["county"]))
              .select("plant_id", F.trim("_row.county").alias("new_county")))
    updates = targets.join(latest, "plant_id")
    spelled, new_counties = _respell(updates, counties)
    return _apply(plants, spelled), new_counties


def saturated_plants(facts: DataFrame, ceiling: str = GROSS_CEILING) -> DataFrame:
    """(plant_id, facts): plants with facts whose gross equals the ceiling exactly."""
    return (facts.filter(F.col("gross_generation") == F.lit(ceiling).cast("decimal(14,2)"))
            .groupBy("plant_id").agg(F.count(F.lit(1)).alias("facts")))


def repair_saturated_gross(facts: DataFrame, latest_rows: DataFrame,
                           ceiling: str = GROSS_CEILING) -> DataFrame:
    """Overwrite gross of every fact of a saturated plant with the latest feed value.

    ``latest_rows`` holds the last accepted feed row per (month, plant, fuel).
    Facts without a matching row, other plants' facts and net values are kept;
    a NULL feed value overwrites too.  No fact is added or removed.
    """
    saturated = saturated_plants(facts, ceiling).select("plant_id")
    fixes = (latest_rows.join(saturated, "plant_id", "left_semi")
             .select("month", "plant_id", "fuel", F.col("gross_generation").alias("_gross"),
                     F.lit(True).alias("_hit")))
    return (facts.join(fixes, ["month", "plant_id", "fuel"], "left")
            .withColumn("gross_generation",
                        F.when(F.col("_hit"), F.col("_gross")).otherwise(F.col("gross_generation")))
            .drop("_gross", "_hit"))


def overwrite_saturated_gross(facts: DataFrame, ceiling: str = GROSS_CEILING) -> DataFrame:
    """Facts with ``last_gross`` in place of gross wherever the plant has a saturated value.

    ``facts`` are stored and come from
    :func:`~wattlake.operators.production.first_and_last_per_fact`, so the feed
    is read once and facts are only joined with the few saturated plants.
    """
    saturated = saturated_plants(facts, ceiling).select("plant_id", F.lit(True).alias("_saturated"))
    return (facts.join(saturated, "plant_id", "left")
            .withColumn("gross_generation", F.when(F.col("_saturated"), F.col("last_gross")).otherwise(F.col("gross_generation")))
            .drop("_saturated", "last_gross"))


def attach_coordinates(plants: DataFrame, atlas: DataFrame) -> DataFrame:
    """Plants with latitude and longitude from their last atlas row (NULLs included)."""
    last = (atlas.filter(F.col("plant_code").isNotNull())
            .groupBy("plant_code").agg(last_row(["seq"], ["latitude", "longitude"]))
            .select(F.col("plant_code").alias("plant_id"), *unpack("_row", ["latitude", "longitude"])))
    return plants.join(last, "plant_id", "left")


def backfill_balancing_authorities(inventory: DataFrame, gen_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """The inventory with missing balancing authorities filled from later reports, and ``source``.

    A generator takes the last listed code among its own rows (``generator``),
    else the last one of any generator of its plant (``plant``); without either
    it stays without one (``none``).  Others keep theirs (``loaded``).  Only the
    plants with a gap are looked up, and each generator meets as one row.
    """
    key = ["plant_id", "generator_id"]
    listed = dimension(lookups, "balancing_authority").select(F.col("code").alias("ba_code"))
    gaps = inventory.filter("ba_code is null").select("plant_id").distinct()
    known = (gen_rows.join(listed, "ba_code", "left_semi").join(gaps, "plant_id", "left_semi")
             .groupBy(*key).agg(last_row(["period", "response_id", "pos"], ["ba_code"], "_own")))
    per_plant = known.groupBy("plant_id").agg(F.max("_own").alias("_any"))
    found = join_on(inventory, known, key, "left").join(per_plant, "plant_id", "left")
    source = (F.when(F.col("ba_code").isNotNull(), "loaded").when(F.col("_own").isNotNull(), "generator")
              .when(F.col("_any").isNotNull(), "plant").otherwise("none"))
    return (found.withColumn("source", source).withColumn("ba_code", F.coalesce("ba_code", "_own.ba_code", "_any.ba_code"))
            .select(*inventory.columns, "source"))


def known_unit(unit: str) -> Column:
    """Whether a unit can be converted; a NULL unit counts as megawatt-hours."""
    return F.coalesce(F.lower(F.trim(unit)), F.lit("megawatthours")).isin("megawatthours", "kilowatthours")


def normalize_units(facts: DataFrame) -> DataFrame:
    """Facts with ``net_mwh`` and ``gross_mwh``: both measures in megawatt-hours, NULL if their unit is unknown."""
    def converted(value, unit):
        kilo = F.lower(F.trim(unit)) == "kilowatthours"
        return F.when(kilo, F.round(F.col(value) / 1000, 2)).when(known_unit(unit), F.col(value)).cast(GENERATION)
    return facts.withColumns({"net_mwh": converted("net_generation", "net_units"), "gross_mwh": converted("gross_generation", "gross_units")})
