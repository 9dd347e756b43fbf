"""Ordered de-duplication helpers: first-wins on two keys, dense surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.session import materialize

#: So many rows are quickly decided in order, in one task.
FEW_ROWS = 1000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows that are accepted when few rows are looked at one after the other."""
    first_b = rows.filter("_kb is not null").groupBy("_kb").agg(F.min("_ord").alias("_b"))  # stands for all equal names
    listed = (rows.select("_ord", "_ka", "_kb").join(first_b, "_kb", "left")
              .agg(F.sort_array(F.collect_list(F.struct("_ord", "_ka", "_b"))).alias("_rows")))
    key, order = (listed.schema["_rows"].dataType.elementType[c].dataType.simpleString() for c in ("_ka", "_ord"))
    empty = F.struct(*(F.array().cast(f"array<{t}>").alias(c) for c, t in (("a", key), ("b", order), ("kept", order))))

    def look(sofar: Column, row: Column) -> Column:
        taken = F.array_contains(sofar["a"], row["_ka"]) | F.coalesce(F.array_contains(sofar["b"], row["_b"]), F.lit(False))
        add = lambda name, value: F.when(taken | value.isNull(), sofar[name]).otherwise(F.concat(sofar[name], F.array(value))).alias(name)
        return F.struct(add("a", row["_ka"]), add("b", row["_b"]), add("kept", row["_ord"]))

    kept = listed.select(F.explode(F.aggregate("_rows", empty, look)["kept"]).alias("_ord"))
    return rows.join(kept, "_ord", "left_semi")


def two_key_first_wins(candidates: DataFrame, key_a, key_b, order: Sequence[str], few_rows: int = FEW_ROWS
                       ) -> tuple[DataFrame, DataFrame]:
    """Accept rows in ``order`` unless an accepted row already holds either key.

    This is what inserting the rows one by one behind two unique constraints
    does: a refused row never blocks a later one, and a NULL ``key_b`` never
    clashes.  A single window pass gets it wrong, so it runs in rounds: a row
    that comes first among the undecided rows for both of its keys must be
    accepted, and every undecided row sharing a key with it must be refused.
    Each round accepts at least the earliest undecided row; once at most
    ``few_rows`` are undecided, they are looked at one after the other, so a
    long chain of clashes does not take a round per link.  The undecided rows
    are written to the shared checkpoint folder after every round, which
    bounds the lineage; each round's accepted rows are a query over that
    stored input.

    ``key_a`` and ``key_b`` are column names or expressions (for example a
    collated name).  ``order`` must be unique per row.  Returns
    ``(accepted, refused)``; refused rows carry ``reason`` ``key_a_taken`` or
    ``key_b_taken``.
    """
    base = materialize(candidates
                       .withColumn("_ka", _as_col(key_a))
                       .withColumn("_kb", _as_col(key_b))
                       .withColumn("_ord", F.struct(*[F.col(c) for c in order])), "two-key-input")
    remaining = base
    accepted_parts: list[DataFrame] = []
    while undecided := remaining.count():
        if undecided <= few_rows:
            accepted_parts.append(_in_order(remaining))
            break
        first_a = remaining.groupBy("_ka").agg(F.min("_ord").alias("_ord"))
        first_b = (remaining.filter(F.col("_kb").isNotNull())
                   .groupBy("_kb").agg(F.min("_ord").alias("_ord")))
        leaders = remaining.join(first_a, ["_ka", "_ord"], "left_semi")
        accepted = (leaders.filter(F.col("_kb").isNull())
                    .unionByName(leaders.filter(F.col("_kb").isNotNull())
                                 .join(first_b, ["_kb", "_ord"], "left_semi")))
        accepted_parts.append(accepted)
        remaining = materialize(remaining
                                .join(accepted.select("_ka").distinct(), "_ka", "left_anti")
                                .join(accepted.filter(F.col("_kb").isNotNull()).select("_kb").distinct(),
                                      "_kb", "left_anti"), "two-key-undecided")
    if accepted_parts:
        accepted_all = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted_all = accepted_all.unionByName(part)
    else:
        accepted_all = base.limit(0)
    taken_a = accepted_all.select("_ka").distinct().withColumn("_a_taken", F.lit(True))
    refused = (base.join(accepted_all.select("_ord"), "_ord", "left_anti")
               .join(taken_a, "_ka", "left")
               .withColumn("reason", F.when(F.col("_a_taken"), "key_a_taken")
                           .otherwise("key_b_taken"))
               .drop("_a_taken"))
    helper = ["_ka", "_kb", "_ord"]
    return accepted_all.drop(*helper), refused.drop(*helper)


def assign_dense_ids(df: DataFrame, order: Sequence[str], id_col: str = "id",
                     start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-task window.

    A global sort range-partitions the rows; each partition numbers its own
    rows, and the per-partition row counts (one row per partition, so tiny)
    give each partition its offset.  The sorted rows are stored first so that
    a recomputation after a lost executor numbers them identically.
    ``order`` should be a total order.
    """
    ordered = materialize(df.orderBy(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()), "dense-ids")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
            .withColumn(id_col, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start))
                        .cast("bigint"))
            .drop("_pid", "_mid", "_off", "_m0"))
