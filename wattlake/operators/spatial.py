"""Nearest-plant county suggestions without comparing every pair of plants.

Plants are placed on the unit sphere and bucketed into cubic cells of side
``c``.  A target looks at its own and the 26 adjacent cells; any plant
outside that block is more than ``c`` away in straight-line (chord) distance,
so a best match within chord ``c`` is final.  Targets left unsettled move to
the next, four times coarser, level.  The coarsest level spans the whole
sphere, so every target with a candidate in its state is settled exactly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.session import materialize

EARTH_RADIUS_KM = 6371.0
# Cell sides in chord units (the unit sphere's diameter is 2): about 0.8 km at
# the finest level, so dense clusters of plants compare only close
# neighbours, coarsening by four up to a level that covers the sphere.
CELL_SIDES = (0.000125, 0.0005, 0.002, 0.008, 0.032, 0.128, 0.512, 2.048)
# The 27 cells of a 3x3x3 block around a target's own cell.
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _block_offsets():
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                        F.lit(dz).alias("dz")) for dx, dy, dz in _OFFSETS]))


def _unit_vector(lat: str, lon: str) -> list:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [(F.cos(phi) * F.cos(lam)).alias("_x"), (F.cos(phi) * F.sin(lam)).alias("_y"),
            F.sin(phi).alias("_z")]


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def nearest_in_state(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each target, the nearest candidate of the same state.

    ``targets``: (plant_id, state, lat, lon); ``candidates``: (plant_id,
    state, lat, lon, county).  Ties in distance go to the smallest candidate
    id.  Returns (plant_id, state, suggested_county, neighbor_id, distance_km).

    Candidates sharing a location are equally far from every target, so only
    the smallest id per (state, location) can win; targets sharing a location
    share their answer, so each location is searched once.  Both reductions
    are exact and keep a crowded location from multiplying the pairs.
    """
    cand = (candidates.groupBy("state", "lat", "lon")
            .agg(F.min(F.struct("plant_id", "county")).alias("_c"))
            .select(F.col("_c.plant_id").alias("neighbor_id"), "state",
                    F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
                    F.col("_c.county").alias("n_county"), *_unit_vector("lat", "lon")))
    spot = ["state", "lat", "lon"]
    pending = (targets.join(candidates.select("state").distinct(), "state", "left_semi")
               .select(*spot).distinct()
               .select(*spot, *_unit_vector("lat", "lon")))
    settled_parts = []
    for side in CELL_SIDES:
        cells = cand.select("neighbor_id", F.col("state").alias("_st"), "n_lat", "n_lon", "n_county",
                            *[F.floor(F.col(a) / side).alias(f"_n{a}") for a in ("_x", "_y", "_z")])
        probe = (pending.select("*", _block_offsets().alias("_o"))
                 .select(*spot, "_x", "_y", "_z",
                         *[(F.floor(F.col(a) / side) + F.col(f"_o.{d}")).alias(f"_t{a}")
                           for a, d in (("_x", "dx"), ("_y", "dy"), ("_z", "dz"))]))
        pairs = probe.join(cells, (F.col("state") == F.col("_st")) & (F.col("_t_x") == F.col("_n_x"))
                           & (F.col("_t_y") == F.col("_n_y")) & (F.col("_t_z") == F.col("_n_z")))
        chord = F.sqrt(F.pow(F.col("_x") - F.cos(F.radians("n_lat")) * F.cos(F.radians("n_lon")), 2)
                       + F.pow(F.col("_y") - F.cos(F.radians("n_lat")) * F.sin(F.radians("n_lon")), 2)
                       + F.pow(F.col("_z") - F.sin(F.radians("n_lat")), 2))
        best = (pairs.select(*spot,
                             haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
                             .alias("distance_km"),
                             "neighbor_id", "n_county", chord.alias("_chord"))
                .groupBy(*spot)
                .agg(F.min(F.struct("distance_km", "neighbor_id", "n_county", "_chord")).alias("_b")))
        done = best.filter(F.col("_b._chord") <= F.lit(side)).select(
            *spot, F.col("_b.n_county").alias("suggested_county"),
            F.col("_b.neighbor_id").alias("neighbor_id"), F.col("_b.distance_km").alias("distance_km"))
        done = materialize(done, "nearest-settled")
        settled_parts.append(done)
        pending = materialize(pending.join(done.select(*spot), spot, "left_anti"), "nearest-pending")
        if pending.isEmpty():
            break
    found = settled_parts[0]
    for part in settled_parts[1:]:
        found = found.unionByName(part)
    return (targets.join(found, spot)
            .select("plant_id", "state", "suggested_county", "neighbor_id", "distance_km"))


def county_from_nearest_plant(missing: DataFrame, plants: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Suggest counties for ``NA`` plants from their nearest located neighbour in the state."""
    located = (coordinates.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("plant_id", F.col("latitude").cast("double").alias("lat"),
                       F.col("longitude").cast("double").alias("lon")))
    targets = missing.select("plant_id", "state").join(located, "plant_id")
    candidates = (plants.filter(F.col("county") != "NA").select("plant_id", "state", "county")
                  .join(located, "plant_id"))
    return nearest_in_state(targets, candidates)

