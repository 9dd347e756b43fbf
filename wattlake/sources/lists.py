"""Readers for the served lists, the plant atlas and the fuel taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.columns import COORDINATE, long_from_text, measure
from wattlake.operators.keys import assign_dense_ids

# Lookup facets the API serves, and the facet of each plant list.
LOOKUP_FACETS = ("state", "technology", "energy_source_code", "sector", "status",
                 "balancing_authority_code", "fuel2002")
PLANT_LIST_FACETS = ("plantid", "plantCode")


def read_lookup_facets(facets: DataFrame, plant_facets: DataFrame) -> DataFrame:
    """Flatten lookup and plant lists into (facet, seq, id, name).

    Lookup entries without an id are dropped, and so are entries without a
    name, except technologies, which are named by their id.  Plant-list
    entries are kept as they are.  ``seq`` is the list order.
    """
    lookups = facets.filter(
        F.col("id").isNotNull()
        & (F.col("name").isNotNull() | (F.col("facet") == "technology")))
    plants = plant_facets
    cols = [F.col("facet"), F.col("entry_id").alias("seq"), F.col("id"), F.col("name")]
    return lookups.select(*cols).unionByName(plants.select(*cols))


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of a folder of CSV files in name order, as text with ``row_num`` 1, 2, 3 and so on.

    Column names are put in lower case, so the result goes straight into
    :func:`read_plant_atlas` or :func:`read_fuel_taxonomy`.  Empty fields and
    the text ``NA`` are NULL.  Quoted fields may hold commas, quotes and line
    breaks; each file is therefore read by one task.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"')
    known = [F.when(~F.col(f"`{c}`").isin("", "NA"), F.col(f"`{c}`")).alias(c.strip().lower()) for c in rows.columns]
    numbered = rows.select(*known, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    return assign_dense_ids(numbered, ["_file", "_at"], "row_num").drop("_file", "_at")


def read_list_files(spark: SparkSession, atlas_path: str, taxonomy_path: str) -> DataFrame:
    """Both hand-made lists from their CSV files, one row per record in file order.

    Columns: file (``plant_atlas`` or ``fuel_taxonomy``), seq, code (plant code
    or fuel id), the atlas's county, state_name, latitude and longitude, and the
    taxonomy's symbol, category and subcategory.
    """
    atlas = read_plant_atlas(read_csv_rows(spark, atlas_path)).withColumnRenamed("plant_code", "code")
    taxonomy = read_fuel_taxonomy(read_csv_rows(spark, taxonomy_path)).withColumnRenamed("fuel_id", "code")
    both = (atlas.withColumn("file", F.lit("plant_atlas"))
            .unionByName(taxonomy.withColumn("file", F.lit("fuel_taxonomy")), allowMissingColumns=True))
    return both.select("file", "seq", "code", "county", "state_name", "latitude", "longitude", "symbol", "category", "subcategory")


def _missing_text(c):
    t = F.trim(F.col(c))
    return F.when((t == "") | (t == "NA"), None).otherwise(t)


def read_plant_atlas(atlas: DataFrame) -> DataFrame:
    """Atlas rows as (seq, plant_code, county, state_name, latitude, longitude).

    Codes are trimmed longs; county and state are trimmed with empty text and
    ``NA`` read as missing; coordinates are rounded half up to 6 decimals and
    NULL when unreadable.
    """
    return atlas.select(
        F.col("row_num").alias("seq"),
        long_from_text("plant_code").alias("plant_code"),
        _missing_text("county").alias("county"),
        _missing_text("state").alias("state_name"),
        measure("latitude", COORDINATE).alias("latitude"),
        measure("longitude", COORDINATE).alias("longitude"),
    )


def read_fuel_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy rows as (seq, fuel_id, symbol, category, subcategory), text kept as given."""
    return taxonomy.select(
        F.col("row_num").alias("seq"),
        long_from_text("id").alias("fuel_id"),
        "symbol", "category", "subcategory",
    )
