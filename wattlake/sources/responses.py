"""Saved API response pages: which ones carry rows that may be loaded.

A page is *usable* when the call succeeded (HTTP 200, no error message, a JSON
body) and it announces a positive row count.  ``classify_responses`` gives
every page one label; only ``ok`` and ``truncated`` pages feed the loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattlake.functions.columns import INTEGER_TEXT

GENERATOR_FEED = "generator"
PRODUCTION_FEED = "production"
PAGE_CLASSES = ("ok", "error", "empty", "malformed", "truncated")


def announced_total(total_col="total"):
    """The announced row count, NULL unless the text is an integer of at most 38 digits."""
    c = F.col(total_col) if isinstance(total_col, str) else total_col
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(DecimalType(38, 0)))


def usable_condition() -> F.Column:
    total = announced_total()
    return ((F.col("http_status") == 200) & F.col("error").isNull()
            & F.col("body").isNull() & (total > 0))


def usable_pages(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Pages whose rows may be loaded: (response_id, request_id, plant_id, feed, fetched_at)."""
    pages = responses.filter(usable_condition())
    if feed is not None:
        pages = pages.filter(F.col("feed") == feed)
    return pages.select("response_id", "request_id", "plant_id", "feed", "fetched_at")


def page_row_counts(gen_reports: DataFrame, prod_reports: DataFrame) -> DataFrame:
    """Rows saved per page, tagged with the feed whose row table holds them."""
    gen = (gen_reports.groupBy("response_id").agg(F.count(F.lit(1)).alias("saved_rows"))
           .withColumn("feed", F.lit(GENERATOR_FEED)))
    prod = (prod_reports.groupBy("response_id").agg(F.count(F.lit(1)).alias("saved_rows"))
            .withColumn("feed", F.lit(PRODUCTION_FEED)))
    return gen.unionByName(prod)


def classify_pages(responses: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Label pages given the saved row count of each page.

    First match wins: ``error`` (failed call), ``malformed`` (unparseable body
    or total), ``empty`` (total 0), ``truncated`` (the request saved fewer rows
    than announced), else ``ok``.
    """
    pages = (responses.join(row_counts, ["response_id", "feed"], "left")
             .withColumn("saved_rows", F.coalesce("saved_rows", F.lit(0)).cast("bigint")))
    per_request = (pages.groupBy("request_id", "feed")
                   .agg(F.sum("saved_rows").alias("request_rows")))
    total = announced_total()
    status = (F.when((F.col("http_status") != 200) | F.col("error").isNotNull(), "error")
              .when(F.col("body").isNotNull() | total.isNull(), "malformed")
              .when(total == 0, "empty")
              .when(total > F.col("request_rows"), "truncated")
              .otherwise("ok"))
    return (pages.join(per_request, ["request_id", "feed"], "left")
            .select("response_id", "feed", "plant_id", status.alias("status"), "saved_rows",
                    "request_id", "fetched_at"))


def classify_responses(responses: DataFrame, gen_reports: DataFrame,
                       prod_reports: DataFrame) -> DataFrame:
    """One row per page: (response_id, feed, plant_id, status, saved_rows)."""
    labelled = classify_pages(responses, page_row_counts(gen_reports, prod_reports))
    return labelled.select("response_id", "feed", "plant_id", "status", "saved_rows")


def request_truncation(responses: DataFrame, gen_reports: DataFrame,
                       prod_reports: DataFrame) -> DataFrame:
    """Requests that saved fewer rows than the API announced.

    Only requests whose pages all succeeded with an integer total count.
    Returns (request_id, feed, plant_id, announced, saved, missing).
    """
    pages = responses.join(page_row_counts(gen_reports, prod_reports),
                           ["response_id", "feed"], "left")
    total = announced_total()
    page_ok = ((F.col("http_status") == 200) & F.col("error").isNull()
               & F.col("body").isNull() & total.isNotNull())
    per_request = (pages.groupBy("request_id", "feed")
                   .agg(F.min("plant_id").alias("plant_id"),
                        F.bool_and(page_ok).alias("all_ok"),
                        F.max(total).alias("announced"),
                        F.sum(F.coalesce("saved_rows", F.lit(0))).cast("bigint").alias("saved")))
    return (per_request.filter(F.col("all_ok") & (F.col("announced") > F.col("saved")))
            .select("request_id", "feed", "plant_id", F.col("announced").try_cast("bigint").alias("announced"), "saved",
                    (F.col("announced") - F.col("saved")).try_cast("bigint").alias("missing")))
