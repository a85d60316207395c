"""Choosing one row per key.

All choices are aggregations with ``max_by`` over an explicit ordering struct,
so Spark combines map-side before the shuffle: a hot key that holds a third of
the rows is reduced inside each map task instead of landing in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   cols: Sequence[str] | None = None, unique_order: bool = False) -> DataFrame:
    """The row with the largest ``order`` tuple per ``keys``.

    Ties on the whole ordering are broken by the row's own values, so the
    result is deterministic. With ``unique_order`` the ordering already
    identifies a row up to identical copies, and the row is not added to it
    (the aggregation buffer then holds large payload text only once).
    ``cols`` limits the columns carried through the shuffle (default: all).
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order_cols) if unique_order else F.struct(*order_cols, row)
    picked = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])


def first_non_null(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column | str],
                   cols: Sequence[str] = ()) -> DataFrame:
    """Per ``keys``, the first non-NULL ``value`` by ``order`` (NULL when all are NULL),
    with the ``cols`` of the row that it comes from."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    present = F.col(value).isNotNull()
    first = F.min_by(F.struct(value, *cols), F.when(present, F.struct(*order_cols))).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in (value, *cols)])


def one_copy(df: DataFrame, key: str) -> DataFrame:
    """``df`` with one row of each ``key`` whose rows are copies of each other. Which keys
    repeat is found without the other columns, so only rows of those are shuffled whole."""
    repeated = df.groupBy(key).count().where("count > 1").select(key)
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return df.join(repeated, key, "left_anti").unionByName(copies).select(*df.columns)
