"""Typed casts, month parsing, name matching and ordered first/last rows.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing runs in Python per row.  Only the search
for earliest rows looks at the feed in Python, a batch of rows at a time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Declared widths of the warehouse measures.
CAPACITY = DecimalType(6, 2)      # megawatts, at most 9999.99
GENERATION = DecimalType(14, 2)   # megawatt-hours, 12 integer digits
COORDINATE = DecimalType(9, 6)    # degrees, 3 integer digits

# A month as the API writes it: four-digit year, dash, month 01-12.
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A whole number written in decimal digits, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Collation used wherever names are "the same ignoring case and accents".
NAME_COLLATION = "UNICODE_CI_AI"

#: What puts the rows of a feed in order: their month, then their arrival.
FEED_ORDER = ("period", "response_id", "pos")
#: Bits of a row's place that hold its position, what is added to that, and the day that stands for none.
POS_BITS, POS_START, NO_DAY = 33, (1 << 31) + 1, -(1 << 23)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of a ``YYYY-MM`` month; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(MONTH_TEXT), F.to_date(F.concat(c, F.lit("-01"))))


def measure(c, dtype: DecimalType) -> Column:
    """Text to a decimal, rounded half up; NULL when not numeric or too wide."""
    return _col(c).try_cast(dtype)


def bad_measure(c, dtype: DecimalType) -> Column:
    """True when the text is present but does not fit ``dtype``."""
    c = _col(c)
    return c.isNotNull() & measure(c, dtype).isNull()


def long_from_text(c) -> Column:
    """Trimmed text read as a long, NULL when unreadable."""
    return F.trim(_col(c)).try_cast(LongType())


def name_key(c) -> Column:
    """A name compared ignoring case and accents (spaces still count)."""
    return F.collate(_col(c), NAME_COLLATION)


def year_range(month_col, year: int) -> Column:
    """``month_col`` within calendar ``year``, as a range so it can prune."""
    start = _dt.date(year, 1, 1)
    end = _dt.date(year + 1, 1, 1)
    c = _col(month_col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def first_row(order: Sequence[str], payload: Sequence[str], name: str = "_row") -> Column:
    """Aggregate picking the row with the smallest ``order`` per group.

    ``min(struct(order..., payload...))`` is an ordinary aggregate, so Spark
    combines it map-side before the shuffle: a key holding a third of all rows
    still sends one partial row per task, unlike a window over that key.
    """
    return F.min(F.struct(*[F.col(c) for c in [*order, *payload]])).alias(name)


def last_row(order: Sequence[str], payload: Sequence[str], name: str = "_row") -> Column:
    """Like :func:`first_row`, for the row with the largest ``order``."""
    return F.max(F.struct(*[F.col(c) for c in [*order, *payload]])).alias(name)


def unpack(name: str, fields: Sequence[str]) -> list[Column]:
    """Columns of a struct built by :func:`first_row` / :func:`last_row`."""
    return [F.col(f"{name}.{f}").alias(f) for f in fields]


def _place(period: Column, pos: Column) -> Column:
    """Month and position as one number that sorts like the two; a NULL comes first."""
    days = F.coalesce(F.unix_date(period), F.lit(NO_DAY)).cast("long")
    return F.shiftleft(days, POS_BITS) + F.coalesce(pos.cast("long") + POS_START, F.lit(0))


def _changes(values: list[np.ndarray]) -> np.ndarray:
    """Which places hold something else than the place before them; the first one does."""
    return np.append(True, np.any([v[1:] != v[:-1] for v in values], axis=0))


def _without_later_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without those that a row of the same ``keys`` and the same batch precedes."""
    def parts(column: pa.Array) -> list[np.ndarray]:
        """Numbers that sort like the column, a NULL first."""
        if pa.types.is_date(column.type):
            column = column.cast(pa.int32())
        return [column.is_valid().to_numpy(False), column.fill_null(0).to_numpy(False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key = [batch.column(k).dictionary_encode("encode").indices.to_numpy(False) for k in keys]
            place = [part for c in FEED_ORDER for part in parts(batch.column(c))]
            order = np.lexsort([*key, *place][::-1])
            key, place = ([v[order] for v in values] for values in (key, place))
            starts = _changes(key)
            rank = np.cumsum(starts | _changes(place))
            yield batch.take(pa.array(order[rank == rank[starts][np.cumsum(starts) - 1]]))

    return rows.mapInArrow(read, rows.schema)


def earliest_rows(rows: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The earliest feed row per ``keys``: the keys, its ordering columns and its ``payload``.

    A page lists a plant's months one after the other, so most rows already
    go within their batch, before a task has to remember any.  Of the others,
    rows of a page that say the same are folded.  Only a number is compared for
    that, so Spark hashes the rows and never has to sort a whole part of the
    feed; few rows are left to choose from.
    """
    rows = _without_later_rows(rows.select(*keys, *FEED_ORDER, *payload), keys)
    folded = (rows.groupBy(*keys, "response_id", *payload)
              .agg(F.min(_place(F.col("period"), F.col("pos"))).alias("_place"))
              .withColumn("_day", F.shiftright("_place", POS_BITS)))
    pos = F.nullif(F.col("_place") - F.shiftleft("_day", POS_BITS), F.lit(0)) - POS_START
    period = F.date_from_unix_date(F.nullif(F.col("_day"), F.lit(NO_DAY)).cast("int"))
    return (folded.withColumns({"period": period, "pos": pos.cast("int")}).groupBy(*keys)
            .agg(first_row(FEED_ORDER, payload))
            .select(*keys, *unpack("_row", [*FEED_ORDER, *payload])))


def join_on(left, right, keys: Sequence[str], how: str = "inner"):
    """Join on ``keys`` treating NULL as an ordinary key value.

    Grouping keeps NULL keys (a NULL state or generator id is its own group),
    so joins back to grouped results must match them too.  Null-safe
    equality still plans as an equi-join (hash or sort-merge), not a nested
    loop.  Only the left side's key columns are kept.
    """
    renamed = {k: f"_rk_{k}" for k in keys}
    r = right
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k, v in renamed.items():
        term = left[k].eqNullSafe(r[v])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    if how not in ("left_semi", "semi", "left_anti", "anti"):
        out = out.drop(*renamed.values())
    return out
