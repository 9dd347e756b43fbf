"""Correcting county names by the counties that the plant atlas lists in the same state.

A misspelled name is found without comparing every pair of names: two names
within two edits of each other have a shortened spelling in common, made by
leaving out at most two characters of each.  Shortened spellings are the join
key, so work grows with the number of names and their length.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import join_on
from wattlake.operators.plants import UNKNOWN_COUNTY

MOST_EDITS = 2


@cache
def _accents() -> tuple[str, str]:
    """Accented Latin letters with the letters they are built on, then the accents themselves."""
    letters = [(c, unicodedata.normalize("NFD", c)[0]) for c in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))) if unicodedata.decomposition(c)]
    marks = "".join(map(chr, range(0x300, 0x370)))
    return "".join(c for c, _ in letters) + marks, "".join(base for _, base in letters)


def plain_text(text: Column) -> Column:
    """Text as it is compared: trimmed, without case and accents."""
    accented, base = _accents()
    return F.lower(F.translate(F.trim(text), accented, base))


def plain_name(name: Column) -> Column:
    """A county name as it is compared: like :func:`plain_text`, without a final word "County"."""
    return F.regexp_replace(plain_text(name), r"\s+county\z", "")


def _shorter(names: Column) -> Column:
    """Every name with one of its characters left out."""
    cut = lambda name: F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name))))
    return F.flatten(F.transform(F.filter(names, lambda name: name != ""), cut))


def shortened(name: Column) -> Column:
    """The name and all spellings with up to ``MOST_EDITS`` characters left out."""
    level, found = F.array(name), F.array(name)
    for _ in range(MOST_EDITS):
        level = F.array_distinct(_shorter(level))
        found = F.concat(found, level)
    return F.array_distinct(found)


def nearest_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """(state, name, near): for ``names(state, name)`` the one of ``listed(state, near)`` that is nearer than all others.

    Only names within ``MOST_EDITS`` edits count; if several are equally near,
    there is none.
    """
    split = lambda rows, name: rows.select("state", name, F.explode(shortened(F.col(name))).alias("_short"))
    edits = F.levenshtein("name", "near", MOST_EDITS)
    pairs = (split(names, "name").join(split(listed, "near"), ["state", "_short"]).select("state", "name", "near").distinct()
             .withColumn("edits", edits).filter("edits >= 0"))
    return (pairs.groupBy("state", "name", "edits").agg(F.count(F.lit(1)).alias("n"), F.min("near").alias("near"))
            .groupBy("state", "name").agg(F.min(F.struct("edits", "n", "near")).alias("best"))
            .filter("best.n = 1").select("state", "name", F.col("best.near").alias("near")))


def correct_county_names(plants: DataFrame, atlas: DataFrame, states: DataFrame) -> DataFrame:
    """(plant_id, name, state, stored_county, county, outcome) for every plant.

    ``outcome`` is ``missing`` for the placeholder county, ``listed`` if the
    atlas has the county in the plant's state, ``typo`` if one atlas county is
    nearer than all others and at most two edits away, else ``unknown``.
    Listed and mistyped counties take the spelling of their first atlas row;
    the others stay.  ``states`` is the state lookup as (code, name).
    """
    codes = F.broadcast(states.select(F.col("code").alias("state"), F.lower("name").alias("_state")))
    listed = (atlas.filter("county is not null").join(codes, F.lower("state_name") == F.col("_state"))
              .groupBy("state", plain_name(F.col("county")).alias("near")).agg(F.min(F.struct("seq", F.trim("county").alias("county")))["county"].alias("_spelled")))
    rows = plants.select("plant_id", "name", "state", F.col("county").alias("stored_county"), plain_name(F.col("county")).alias("_key"))
    open_names = rows.filter(F.col("stored_county") != UNKNOWN_COUNTY).select("state", F.col("_key").alias("name")).distinct()
    typos = nearest_names(open_names.join(listed, (open_names["state"] == listed["state"]) & (F.col("name") == F.col("near")), "left_anti"), listed.select("state", "near"))
    respelled = (listed.select("state", F.col("near").alias("_key"), "_spelled", F.lit("listed").alias("_found"))
                 .unionByName(typos.join(listed, ["state", "near"]).select("state", F.col("name").alias("_key"), "_spelled", F.lit("typo").alias("_found"))))
    missing = F.col("stored_county").eqNullSafe(UNKNOWN_COUNTY)
    return (join_on(rows, respelled, ["state", "_key"], "left")
            .select("plant_id", "name", "state", "stored_county",
                    F.when(missing | F.col("_found").isNull(), F.col("stored_county")).otherwise(F.col("_spelled")).alias("county"),
                    F.when(missing, "missing").otherwise(F.coalesce("_found", F.lit("unknown"))).alias("outcome")))
