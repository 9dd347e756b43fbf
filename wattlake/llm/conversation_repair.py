"""Repairing the turn structure of conversations with as few edits as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.columns import join_on
from wattlake.session import materialize

#: What each edit costs; a truncated turn that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Patterns of edits whose repair a worker remembers.
MOST_PATTERNS = 100_000
_NEVER = float("inf")
#: Where a role's initial leads: from the start (0), or after a system (1), user (2) or assistant turn (3).
_STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that has to follow in each of these places, if not a system turn.
_FOLLOWS = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
_COUNTS = ("blank", "duplicate", "truncated")

Costs = tuple[float, ...]


def _product(left: tuple[Costs, ...], right: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """The min-plus product: the cheapest way through both steps, from place to place."""
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*right)) for row in left)


def _ahead(steps: tuple[Costs, ...], after: Costs) -> Costs:
    """The cheapest way to the end from each place, with ``steps`` still to do before ``after``."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in steps)


#: Any number of inserted turns.
_INSERTED = tuple(tuple(float(INSERT * n) if n >= 0 else _NEVER for n in row) for row in ((0, -1, 1, 2), (-1, 0, 1, 2), (-1, -1, 0, 1), (-1, -1, 1, 0)))
#: What is left to pay after the last turn: a conversation is empty or ends with the assistant.
_END = _ahead(_INSERTED, (0.0, _NEVER, _NEVER, 0.0))


@lru_cache(None)
def _power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Costs from place to place of ``2 ** doublings`` turns with one symbol, inserted turns before each included."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return _product(half, half)
    turn = [[_NEVER] * 4 for _ in range(4)]
    initial, fault = symbol
    extra = TRUNCATED if fault == "t" else 0
    for place, row in enumerate(turn):
        row[place] = float(DELETE)
        if fault not in "bd":
            row[_STEPS[place][_FOLLOWS[place]]] = float(REROLE + extra)
            if initial in _STEPS[place]:
                row[_STEPS[place][initial]] = float(extra)
    return _product(_INSERTED, tuple(map(tuple, turn)))


def _before_run(symbol: str, n: int, after: Costs) -> Costs:
    """What is left to pay before a run of ``n`` equal turns."""
    for doublings in range(n.bit_length()):
        if n >> doublings & 1:
            after = _ahead(_power(symbol, doublings), after)
    return after


def _unroll(place: int, symbol: str, n: int, after: Costs, edits: list[str]) -> int:
    """Append the cheapest edits of a run, the first in ASCII order of equals; returns the place reached."""
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        place = _unroll(place, symbol, n - half, _before_run(symbol, half, after), edits)
        return _unroll(place, symbol, half, after, edits)
    initial, fault = symbol
    left = _ahead(_power(symbol, 0), after)
    while True:
        follow = _STEPS[place][_FOLLOWS[place]]
        if DELETE + after[place] == left[place]:
            edits.append("D")
            return place
        if INSERT + left[follow] == left[place]:
            edits.append("I")
            place = follow
            continue
        if initial in _STEPS[place] and after[_STEPS[place][initial]] + (TRUNCATED if fault == "t" else 0) == left[place]:
            edits.append("K")
            return _STEPS[place][initial]
        edits.append("R")
        return follow


@lru_cache(MOST_PATTERNS)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """(cost, edits) that give a conversation an optional system turn and then user and assistant in turn, or nothing.

    ``runs`` are (symbol, length): a role's initial and a fault, ``b``\\ lank,
    ``d``\\ uplicate, ``t``\\ runcated or ``.``.  Edits are K(eep), R(erole),
    D(elete) and I(nsert).
    """
    after = [_END]
    for symbol, n in reversed(runs):
        after.append(_before_run(symbol, n, after[-1]))
    place, edits = 0, []
    for (symbol, n), rest in zip(runs, reversed(after[:-1])):
        place = _unroll(place, symbol, n, rest, edits)
    while _END[place]:
        edits.append("I")
        place = _STEPS[place][_FOLLOWS[place]]
    return int(after[-1][0]), "".join(edits)


def _new_turns(runs: list[dict], edits: str) -> list[dict]:
    """The repaired turns: the ``row`` each comes from, NULL if inserted, and its new ``role``, NULL if kept."""
    rows = ((run["row"] + i, run["symbol"][0]) for run in runs for i in range(run["n"]))
    out, place = [], 0
    for edit in edits:
        row, initial = (None, None) if edit == "I" else next(rows)
        if edit == "K":
            out.append({"row": row, "role": None})
            place = _STEPS[place][initial]
        elif edit != "D":
            out.append({"row": row, "role": _ROLES[_FOLLOWS[place]]})
            place = _STEPS[place][_FOLLOWS[place]]
    return out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(row, conv_id, turn, role, text) in order of conversation and turn, NULL turns first; stored, numbered in that order.

    Rows of one turn come in order of role and text.  The order is cut into
    ranges, so a long conversation is dealt over several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    named = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return materialize(named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered-turns")


def symbol_runs(ordered: DataFrame) -> DataFrame:
    """(conv_id, row, symbol, n): runs of turns with the same role and fault, ``row`` being the first.

    A turn's first fault counts: blank, then a duplicate of an earlier turn of
    the conversation, then truncated.
    """
    said = F.md5(F.concat_ws("\n", "role", "text"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("row") > F.col("first"), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("."))
    initial = F.substring("role", 1, 1)
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)
    repeated = ordered.groupBy("conv_id", said.alias("said")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = (join_on(ordered.withColumn("said", said), repeated, ["conv_id", "said"], "left")
            .select("conv_id", "row", F.expr("shiftright(row, 33)").alias("part"), symbol.alias("symbol")))
    island = F.col("row") - F.row_number().over(Window.partitionBy("conv_id", "part", "symbol").orderBy("row"))
    return (rows.withColumn("island", island).groupBy("conv_id", "part", "symbol", "island")
            .agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("n")).select("conv_id", "row", "symbol", "n"))


def repair_plans(ordered: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns) per conversation of :func:`ordered_turns`.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    cannot follow each other, ``audit`` has the initials of the cheapest edits.
    ``turns`` lists the repaired turns as (row, role): the row they come from,
    NULL if inserted, and the new role, NULL if kept.
    """
    names = ["conv_id", *_COUNTS, "illegal", "cost", "audit", "turns"]
    turn_type = pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for runs in batch.column("runs").to_pylist():
                cost, edits = cheapest_edits(tuple((run["symbol"], run["n"]) for run in runs))
                faults = [sum(run["n"] for run in runs if run["symbol"][1] == name[0]) for name in _COUNTS]
                borders = sum(a["symbol"][0] + b["symbol"][0] not in ("su", "ua", "au") for a, b in zip(runs, runs[1:]))
                out.append((*faults, borders + sum(run["n"] - 1 for run in runs), cost, edits, _new_turns(runs, edits)))
            columns = list(zip(*out)) or [()] * 7
            kinds = [*[pa.int64()] * 5, pa.string(), turn_type]
            yield pa.record_batch([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    conv = dict(ordered.dtypes)["conv_id"]
    runs = symbol_runs(ordered).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("row", "symbol", "n"))).alias("runs"))
    plans = runs.mapInArrow(read, f"conv_id {conv}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<row:long,role:string>>")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return join_on(plans, gaps, ["conv_id"]).select("conv_id", "gaps", *names[1:])


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every repaired conversation, ``place`` counting from 0; inserted turns have an empty text."""
    wanted = plans.select("conv_id", F.posexplode("turns").alias("place", "new")).select("conv_id", "place", F.col("new.row").alias("row"), F.col("new.role").alias("new_role"))
    kept = wanted.filter("row is not null").join(ordered.select("row", "role", "text"), "row").select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(wanted.filter("row is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plans, repaired turns) of ``turns(conv_id, turn, role, text)``; see :func:`repair_plans` and :func:`repaired_turns`.

    A repaired conversation is empty, or an optional system turn followed by
    pairs of user and assistant.  Blank and repeated turns go; others keep or
    change their role or go, and empty turns are put in, at the least cost.

    NULL roles and texts count as one space; a NULL ``conv_id`` is a
    conversation of its own; rows of one turn are all used.  Other columns are
    ignored, and an empty table gives empty results.  A conversation meets in
    one task as its runs of equal turns, never with its texts.
    """
    ordered = ordered_turns(turns)
    plans = materialize(repair_plans(ordered), "repair-plans")
    return plans, repaired_turns(ordered, plans)
