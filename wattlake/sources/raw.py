"""Locating raw tables on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs: saved API response pages and their rows, the lists the API
# serves, the plant atlas CSV export and the hand-made fuel taxonomy CSV.
RAW_TABLES = (
    "responses",
    "gen_reports",
    "prod_reports",
    "plant_facets",
    "facets",
    "plant_atlas",
    "fuel_taxonomy",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
