"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.rows import number_rows
from wattlake.operators.keys import assign_dense_ids
from wattlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the sampling order that are summed before documents are looked at one by one.
STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target): words each source should contribute.

    ``sizes(source, source_size)`` has one row per source.  Sources in code
    point order, NULL last, take ``weights`` in turn and share ``share`` times
    all words.  No target exceeds ``most`` times its source; what is above is
    shared again by weight.  Sorted by the level at which each source is full,
    the full ones come first, so running sums settle all of them at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("double").alias("weight"))
    full = ranked.withColumn("most", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    onward, everything = by_level.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - (F.sum("most").over(everything) - F.sum("most").over(onward)))
             / F.sum("weight").over(onward))
    levels = full.withColumn("level", level).withColumn("open", F.col("level") < F.col("full_at"))
    settled = levels.withColumn("at", F.min(F.when(F.col("open"), F.struct("full_at", F.col("level")))).over(everything)["level"])
    return settled.select("source", "source_size", F.least("most", F.coalesce(F.col("at") * F.col("weight"), F.col("most"))).alias("target"))


def _place(row_key: Column, share: Column) -> Column:
    """Place in the Pareto order, from 0 to 1: random odds over inclusion odds, squeezed by q / (1 + q)."""
    u = (F.shiftrightunsigned(row_key, 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    q = (u / (1 - u)) / (share / (1 - share))
    return q / (1 + q)


def _cut(rows: DataFrame, budget: DataFrame, name: str) -> DataFrame:
    """(source, budget, cut, words): how far down the order each source's budget reaches.

    Sums per step find the step in which the budget runs out; only the
    documents of that step are sorted one by one.
    """
    on = F.col("source").eqNullSafe(F.col("_source"))
    renamed = budget.select(F.col("source").alias("_source"), "budget")
    steps = rows.groupBy("source", F.floor(F.col("place") * STEPS).alias("step")).agg(F.sum("size").alias("words"))
    sofar = Window.partitionBy("source").orderBy("step")
    summed = steps.withColumn("upto", F.sum("words").over(sofar)).join(renamed, on)
    last = materialize(summed.groupBy("source").agg(
        F.max("budget").alias("budget"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))), F.lit(0)).alias("before"),
        F.min(F.when(F.col("upto") > F.col("budget"), F.col("step"))).alias("step"))
        .select("source", "budget", "before", F.coalesce("step", F.lit(STEPS + 1)).alias("step")), f"{name}-step")
    inside = rows.join(last.select(F.col("source").alias("_source"), "budget", "before", F.col("step").alias("_step")),
                       on & (F.floor(F.col("place") * STEPS) == F.col("_step")))
    run = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fitting = (inside.withColumn("upto", run).filter(F.col("upto") <= F.col("budget"))
               .groupBy(F.col("source").alias("_source")).agg(F.max("place").alias("place"), F.max("upto").alias("upto")))
    return last.join(fitting, on, "left").select(
        "source", "budget", F.coalesce("place", F.col("step") / F.lit(float(STEPS)) - 1e-12).alias("cut"),
        F.coalesce("upto", "before").alias("words"))


def _worth(size: Column) -> Column:
    """How much a document is worth repeating: the number of binary digits of its size, at least 1."""
    return F.length(F.bin(size)).cast("double")


def copy_rates(rows: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the ``rate`` of each source: expected copies of a document are its worth times that, ``most`` at most.

    The rate makes a source's expected words equal its target.  Documents of
    most worth reach ``most`` first; running sums over the few sizes of worth
    settle how many do.  The rate is ``most`` where all documents reach it.
    """
    classes = rows.groupBy("source", _worth(F.col("size")).alias("worth")).agg(F.sum("size").alias("words"))
    joined = classes.join(targets.select(F.col("source").alias("_source"), "target"), F.col("source").eqNullSafe(F.col("_source")))
    onward = Window.partitionBy("source").orderBy(F.desc("worth")).rowsBetween(0, Window.unboundedFollowing)
    full = (F.sum("words").over(Window.partitionBy("source")) - F.sum("words").over(onward)) * F.lit(float(most))
    weighed = F.sum(F.col("words") * F.col("worth")).over(onward)
    open_ = joined.withColumn("rate", F.when(weighed > 0, (F.col("target") - full) / weighed).otherwise(0.0)).filter(F.col("rate") * F.col("worth") < most)
    rates = open_.groupBy(F.col("source").alias("_source")).agg(F.max_by("rate", "worth").alias("rate"))
    return (targets.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("rate", F.coalesce("rate", F.lit(float(most)))).drop("_source"))


def _expected(rows: DataFrame, most: float) -> DataFrame:
    """``rows(size, rate, ...)`` with the ``whole`` copies that are certain and the ``share`` of one more."""
    copies = F.least(F.lit(float(most)), F.col("rate") * _worth(F.col("size")))
    return rows.withColumn("whole", F.floor(copies + 1e-12).cast("int")).withColumn("share", F.greatest(copies - F.col("whole"), F.lit(0.0)))


def mixing_plan(rows: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target, rate, cuts): one row per source, enough to decide on any document.

    Every document gets the whole part of its expected copies.  The remaining words are
    drawn in Pareto order until the next document would exceed them; then the
    one document that comes nearest to what is still missing joins, if it
    brings the source closer to its target.  ``cuts`` holds both draws as
    (least, fits, cut): sizes from ``least`` to ``fits``, places up to ``cut``.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = materialize(copy_rates(rows, source_targets(sizes, weights, share, most), most)
                       .withColumn("cuts", F.expr("cast(array() as array<struct<least: double, fits: double, cut: double>>)")), "mix-plan")
    certain = placed(rows, plan, most).groupBy(F.col("source").alias("_source")).agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    plan = materialize(plan.join(certain, F.col("source").eqNullSafe(F.col("_source")))
                       .withColumn("budget", F.greatest(F.col("target") - F.col("certain"), F.lit(0.0))).drop("_source", "certain"), "mix-plan")
    on = F.col("source").eqNullSafe(F.col("_source"))

    def add(plan: DataFrame, cut: DataFrame) -> DataFrame:
        grown = F.when(F.col("_cut").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array("_cut")))
        return materialize(plan.join(cut, on, "left").select(
            "source", "source_size", "target", "rate",
            (F.col("budget") - F.coalesce("words", F.lit(0))).alias("budget"), grown.alias("cuts")), "mix-plan")

    fits = placed(rows, plan, most).filter((F.col("share") > 0) & (F.col("size") <= F.col("budget"))).select("source", "size", "place")
    plan = add(plan, _cut(fits, plan, "mix").select(
        F.col("source").alias("_source"), "words",
        F.struct(F.lit(0.0).alias("least"), F.col("budget").alias("fits"), "cut").alias("_cut")))
    missing = F.abs(F.col("budget") - F.col("size"))
    nearest = (placed(rows, plan, most).filter((F.col("share") > 0) & (F.col("drawn") == 0) & (missing < F.col("budget")))
               .groupBy(F.col("source").alias("_source")).agg(F.min(F.struct(missing.alias("off"), "place", "size")).alias("_n")))
    size = F.col("_n.size").cast("double")
    return add(plan, nearest.select("_source", F.col("_n.size").alias("words"),
                                    F.struct(size.alias("least"), size.alias("fits"), F.col("_n.place").alias("cut")).alias("_cut")))


def placed(rows: DataFrame, plan: DataFrame, most: float) -> DataFrame:
    """``rows(source, size, row_key, ...)`` with their source's plan, place in the order and draws (0 or 1)."""
    joined = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    joined = _expected(joined, most).withColumn("place", F.when(F.col("share") > 0, _place(F.col("row_key"), F.col("share"))).otherwise(1.0))
    drawn = F.exists("cuts", lambda c: F.col("size").between(c["least"], c["fits"]) & (F.col("place") <= c["cut"]))
    return joined.withColumn("drawn", F.when((F.col("share") > 0) & drawn, 1).otherwise(0))


def _told_apart(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows(row_key, ...)`` of ``docs``, with a key of its own for each of several equal rows.

    Equal rows are numbered by one global sort, so that a text repeated on very
    many rows is spread over tasks.
    """
    repeated = rows.groupBy("row_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("row_key")
    if repeated.isEmpty():
        return docs
    docs = number_rows(docs)
    listed = assign_dense_ids(docs.select("row", "row_key").join(repeated, "row_key"), ["row_key", "row"])
    first = listed.groupBy("row_key").agg(F.min("id").alias("_first"))
    turns = materialize(listed.join(first, "row_key").select("row", (F.col("id") - F.col("_first")).alias("_turn")).filter("_turn > 0"), "repeated-rows")
    own = F.when(F.col("_turn").isNull(), F.col("row_key")).otherwise(F.xxhash64("row_key", "_turn"))
    return docs.join(turns, "row", "left").withColumn("row_key", own).drop("row", "_turn")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc, size, source_size, target, copies, taken) for every row of ``docs(doc_id, text, source, ...)``.

    ``doc`` is the whole input row, ``size`` its number of words, ``copies``
    how often the mix repeats it (0 leaves it out), ``taken`` the words it
    gives.  Within a source longer documents are repeated more: expected copies
    grow with the number of binary digits of the size, up to ``most``.  A
    source's taken words end within a short document of its target.  Draws
    depend on ``doc_id`` and text alone, so reruns agree; equal rows are
    numbered and drawn one by one.  NULL texts have size 0; NULL is a source
    of its own.  Further columns travel inside ``doc`` untouched.
    """
    rows = docs.select(F.struct("*").alias("doc"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("row_key"))
    sizes = materialize(rows.select("source", "size", "row_key"), "mix-sizes")
    told = _told_apart(rows, sizes)
    if told is not rows:
        sizes = materialize(told.select("source", "size", "row_key"), "mix-sizes")
    plan = mixing_plan(sizes, list(weights), share, most)
    copies = F.col("whole") + F.col("drawn")
    return placed(told, plan, most).select("doc", "size", "source_size", "target", copies.alias("copies"),
                                           (copies * F.col("size")).alias("taken"))
