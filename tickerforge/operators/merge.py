"""Keyed writes as pure functions ``(target, source) -> new target``.

Parquet has no ``MERGE``, so each write is a join that Catalyst plans like any
other: a shuffle on the key (or a broadcast of a side AQE measures as small)
and one projection. The source must already hold at most one row per key.
A presence flag, not ``coalesce``, decides which side wins, so an incoming
NULL overwrites a stored value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None,
           insert_values: dict | None = None) -> DataFrame:
    """Insert new keys, update ``update_cols`` of existing keys, never delete.

    ``update_cols`` defaults to every non-key column. Columns not updated keep
    the stored value. ``insert_values`` gives, per column, the expression (over
    source columns prefixed ``s.``) used when a key is new, if it differs from
    the source column of the same name.
    """
    cols = [c for c in target.columns]
    value_cols = [c for c in cols if c not in keys]
    update_cols = list(value_cols if update_cols is None else update_cols)
    insert_values = insert_values or {}
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    joined = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_t, in_s = F.col("t.__t").isNotNull(), F.col("s.__s").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
            continue
        new_value = insert_values.get(c, F.col(f"s.{c}") if c in source.columns else F.lit(None))
        stored_value = (F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
                        if c in update_cols else F.col(f"t.{c}"))
        out.append(F.when(in_t, stored_value).otherwise(new_value)
                   .cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows win; only keys the target lacks are added."""
    fresh = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   loaded: DataFrame | None = None) -> DataFrame:
    """Delete every stored row whose ``keys`` occur in the source, then append
    the source: a whole ticker's statement is replaced at once. Keys in
    ``loaded`` are deleted too, also where the source has no row for them."""
    touched = source.select(*keys)
    if loaded is not None:
        touched = touched.unionByName(loaded.select(*keys))
    touched = touched.distinct()
    kept = target.join(touched, list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")
