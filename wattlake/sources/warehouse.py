"""The fourteen warehouse tables: declared schemas, writer and reader.

Parquet tables cannot be updated in place, so every build writes a new
folder.  ``production`` is partitioned by ``prod_year`` so a year filter
prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()
MW, MWH, DEG = DecimalType(6, 2), DecimalType(14, 2), DecimalType(9, 6)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "states": _schema(("symbol", S), ("state_name", S)),
    "counties": _schema(("id", L), ("state", S), ("county_name", S)),
    "fuel_categories": _schema(("id", L), ("category_name", S)),
    "fuel_subcategories": _schema(("id", L), ("subcategory_name", S), ("category_id", L)),
    "fuels": _schema(("id", L), ("symbol", S), ("fuel_description", S), ("subcategory_id", L)),
    "balancing_auths": _schema(("id", L), ("ba_code", S), ("ba_name", S)),
    "sectors": _schema(("id", L), ("sector_code", S), ("sector_name", S)),
    "entities": _schema(("id", L), ("entity_name", S), ("sector_id", L)),
    "plants": _schema(("id", L), ("plant_name", S), ("county_id", L), ("latitude", DEG),
                      ("longitude", DEG)),
    "technologies": _schema(("id", L), ("tech_name", S)),
    "genstatus": _schema(("id", S), ("status_description", S)),
    "generators": _schema(("plant_id", L), ("gen_id", S), ("entity_id", L), ("tech_id", L),
                          ("energy_source_id", L), ("balance_id", L),
                          ("nameplate_capacity_mw", MW), ("summer_capacity_mw", MW),
                          ("winter_capacity_mw", MW), ("op_year_month", DateType())),
    "gen_dates": _schema(("plant_id", L), ("gen_id", S), ("genstatus", S), ("start_date", DateType()),
                         ("end_date", DateType())),
    "production": _schema(("month_year", DateType()), ("plant_id", L), ("fuel_id", L),
                          ("net_generation", MWH), ("gross_generation", MWH),
                          ("net_gen_units", S), ("gross_gen_units", S), ("prod_year", IntegerType())),
}
TABLES = tuple(WAREHOUSE_SCHEMAS)
PARTITION_COLUMNS = {"production": ["prod_year"]}


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``."""
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(name: str, df: DataFrame, root: str, mode: str = "errorifexists") -> str:
    """Write one table to ``<root>/<name>``; returns the folder.

    Rows of a partitioned table are brought together by partition first, so
    the number of files follows the partitions' sizes, not the number of tasks.
    """
    path = f"{root.rstrip('/')}/{name}"
    rows, parts = conform(name, df), PARTITION_COLUMNS.get(name, [])
    if parts:
        rows = rows.hint("rebalance", *parts)
    rows.write.mode(mode).partitionBy(*parts).parquet(path)
    return path


def read_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Read one table with its declared schema (columns in declared order)."""
    path = f"{root.rstrip('/')}/{name}"
    df = spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(path)
    return df.select(*WAREHOUSE_SCHEMAS[name].fieldNames())


def write_warehouse(tables: dict[str, DataFrame], root: str) -> None:
    for name in TABLES:
        write_table(name, tables[name], root)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, name, root) for name in TABLES}
