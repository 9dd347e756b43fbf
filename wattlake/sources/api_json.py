"""Saved API response pages stored as raw JSON files, one file per page.

This is the form pages take when they are saved straight from the API: the
body is the API's JSON envelope (``{"response": {"total": ..., "data": [...]}}``
or ``{"error": ...}``), or raw text when the call returned an HTML error page
or was cut off.  The request metadata lives in the path::

    <root>/feed=<feed>/plant_id=<id>/request_id=<r>/page_offset=<o>/
        <response_id>_<http_status>_<fetched_at epoch seconds>.json

``read_saved_pages`` turns such a folder into the ``responses`` table and the
feed's row table, with the same columns as the stored raw tables, so every
load in this library runs on either form.  The scan is one distributed JSON
read; unparseable bodies land in ``_corrupt_record`` instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Row fields as the API names them, and the column names of the stored tables.
GENERATOR_FIELDS = {
    "period": "period", "stateid": "stateid", "plantName": "plant_name", "county": "county",
    "generatorid": "generatorid", "sector": "sector", "entityid": "entityid",
    "entityName": "entity_name", "technology": "technology",
    "balancing_authority_code": "balancing_authority_code", "energy_source_code": "energy_source_code",
    "nameplate-capacity-mw": "nameplate_capacity_mw", "net-summer-capacity-mw": "net_summer_capacity_mw",
    "net-winter-capacity-mw": "net_winter_capacity_mw", "operating-year-month": "operating_year_month",
    "status": "status",
}
PRODUCTION_FIELDS = {
    "period": "period", "state": "state", "fuel2002": "fuel2002", "generation": "generation",
    "gross-generation": "gross_generation", "generation-units": "generation_units",
    "gross-generation-units": "gross_generation_units",
}
FEED_FIELDS = {"generator": GENERATOR_FIELDS, "production": PRODUCTION_FIELDS}
FILE_NAME = r"^([0-9]+)_([0-9]+)_([0-9]+)\.json$"


def envelope_schema(fields: dict[str, str]) -> StructType:
    """The API envelope with every scalar read as text (cast later)."""
    row = StructType([StructField(api, StringType(), True) for api in fields])
    return StructType([
        StructField("error", StringType(), True),
        StructField("response", StructType([StructField("total", StringType(), True),
                                            StructField("data", ArrayType(row), True)]), True),
        StructField("_corrupt_record", StringType(), True),
    ])


def read_saved_pages(spark: SparkSession, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Read saved pages of one feed: returns ``(responses, rows)``.

    ``responses`` has the columns of the stored ``responses`` table; ``rows``
    those of ``gen_reports`` or ``prod_reports`` (``pos`` is the position in
    the page's data array).
    """
    fields = FEED_FIELDS[feed]
    pages = (spark.read.schema(envelope_schema(fields))
             .option("multiLine", True).option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", "_corrupt_record")
             .option("basePath", root)
             .json(f"{root.rstrip('/')}/feed={feed}")
             .withColumn("_file", F.col("_metadata.file_name")))
    name = F.col("_file")
    pages = (pages
             .withColumn("response_id", F.regexp_extract(name, FILE_NAME, 1).cast("bigint"))
             .withColumn("http_status", F.regexp_extract(name, FILE_NAME, 2).cast("int"))
             .withColumn("fetched_at", F.timestamp_seconds(F.regexp_extract(name, FILE_NAME, 3).cast("bigint"))))
    responses = pages.select(
        "response_id", F.col("request_id").cast("bigint").alias("request_id"), F.lit(feed).alias("feed"),
        F.col("plant_id").cast("bigint").alias("plant_id"),
        F.col("page_offset").cast("int").alias("page_offset"), "fetched_at", "http_status",
        F.col("error"), F.col("response.total").alias("total"),
        F.col("_corrupt_record").alias("body"))
    rows = (pages.filter(F.col("_corrupt_record").isNull())
            .select("response_id", F.col("plant_id").cast("bigint").alias("plant_id"),
                    F.posexplode("response.data").alias("pos", "_r"))
            .select("response_id", F.col("pos").cast("int").alias("pos"), "plant_id",
                    *[F.col("_r").getField(api).alias(col) for api, col in fields.items()]))
    return responses, rows


def saved_page_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """``responses``, ``gen_reports`` and ``prod_reports`` from a folder of saved pages."""
    gen_pages, gen_rows = read_saved_pages(spark, root, "generator")
    prod_pages, prod_rows = read_saved_pages(spark, root, "production")
    return {"responses": gen_pages.unionByName(prod_pages), "gen_reports": gen_rows,
            "prod_reports": prod_rows}


# Facets served in the plant lists rather than the lookup lists.
PLANT_LIST_FACETS = ("plantid", "plantCode")
FACET_ENVELOPE = StructType([
    StructField("response", StructType([
        StructField("totalFacets", StringType(), True),
        StructField("facets", ArrayType(StructType([StructField("id", StringType(), True),
                                                    StructField("name", StringType(), True)])), True),
    ]), True),
])
FACET_FILE = r"^([0-9]+)\.json$"


def read_saved_facet_lists(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Saved facet lists as the ``facets`` and ``plant_facets`` tables.

    Files live at ``<root>/facet=<facet>/<first entry id>.json`` and hold the
    API's facet envelope; an entry's ``entry_id`` is the file's first id plus
    its position in the list.  Entries are kept exactly as served (NULL ids
    and names included); the readers downstream apply the loader's filters.
    """
    lists = (spark.read.schema(FACET_ENVELOPE).option("multiLine", True).option("basePath", root)
             .json(root.rstrip("/"))
             .withColumn("_base", F.regexp_extract(F.col("_metadata.file_name"), FACET_FILE, 1).cast("bigint")))
    entries = (lists.select("facet", "_base", F.posexplode("response.facets").alias("pos", "_e"))
               .select((F.col("_base") + F.col("pos")).alias("entry_id"), "facet",
                       F.col("_e.id").alias("id"), F.col("_e.name").alias("name")))
    plant = F.col("facet").isin(list(PLANT_LIST_FACETS))
    return {"facets": entries.filter(~plant), "plant_facets": entries.filter(plant)}
