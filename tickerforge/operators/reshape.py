"""Ordering helpers for statement labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def natural_label_key(label: Column) -> tuple[Column, Column]:
    """Sort key of a label: the text before a trailing ``_<number>``, then that
    number; a label without a numeric suffix sorts as -1."""
    suffix = F.regexp_extract(label, r"_([0-9]+)$", 1)
    number = F.when(suffix != "", suffix.cast("int")).otherwise(F.lit(-1))
    text = F.when(suffix != "", F.regexp_replace(label, r"_[0-9]+$", "")).otherwise(label)
    return text, number


def natural_label_order(df: DataFrame, col: str = "label") -> DataFrame:
    """``df`` sorted by label text, then numeric suffix."""
    text, number = natural_label_key(F.col(col))
    return df.orderBy(text, number)
