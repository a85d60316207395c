"""Data-quality checks. Each returns the offending rows instead of raising, so a
bad row is reported and the rest of the data still loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.columns import json_array_size


def check_primary_key(df: DataFrame, keys: Sequence[str], null_key: str) -> DataFrame:
    """Key values held by more than one row, plus rows whose ``null_key`` is
    NULL or empty (reported under a NULL key with their count)."""
    k = F.col(null_key)
    missing = k.isNull() | (k == "")
    keyed = df.withColumn(null_key, F.when(~missing, k))
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(null_key).isNull())


def check_foreign_key(child: DataFrame, parent_keys: DataFrame, key: str, table_name: str) -> DataFrame:
    """Distinct child keys missing from the parent, with their row counts."""
    # Counting first leaves one row per key to join, however often a key occurs.
    counts = child.groupBy(key).agg(F.count("*").alias("row_count"))
    return (counts.join(parent_keys.select(key).distinct(), key, "left_anti")
            .select(F.lit(table_name).alias("table_name"), key, "row_count"))


def check_columns(df: DataFrame, key: str, not_null: Sequence[str], max_lengths: dict[str, int]) -> DataFrame:
    """One row per key and failed rule: NOT NULL, or a maximum length counted
    in characters (NULL passes the length rule)."""
    rules = []
    for c in not_null:
        rules.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
                                                       F.lit(None).cast("int").alias("length"))))
    for c, n in max_lengths.items():
        ln = F.char_length(F.col(c))
        rules.append(F.when(ln > n, F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"),
                                            ln.cast("int").alias("length"))))
    return (df.select(key, F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("r"))
            .select(key, "r.column_name", "r.rule", "r.length"))


def split_usable(df: DataFrame, source: str, empty_fails: bool) -> tuple[DataFrame, DataFrame]:
    """(usable, failed) replies. A reply fails when its text is not a JSON
    array (``not_array``) or, if ``empty_fails``, is an empty array (``empty``)."""
    n = json_array_size(F.col("data"))
    reason = F.when(n.isNull(), "not_array")
    if empty_fails:
        reason = reason.when(n == 0, "empty")
    tagged = df.withColumn("__reason", reason)
    usable = tagged.where(F.col("__reason").isNull()).drop("__reason")
    failed = (tagged.where(F.col("__reason").isNotNull())
              .select(F.lit(source).alias("source"), "request_id", "ticker", F.col("__reason").alias("reason"))
              .dropDuplicates(["request_id"]))
    return usable, failed
