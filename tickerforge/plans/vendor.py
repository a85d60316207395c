"""The wide vendor tables: long form, key normalization and deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.columns import nan_to_null, norm_ticker
from tickerforge.operators.choose import latest_per_key
from tickerforge.sources.landing import Landing

DEFAULT_AS_OF = dt.date(2026, 1, 6)
FIRST_YEAR = 2019
BOOKKEEPING = ("cp", "nam", "ky", "fetched_at")


def vendor_long(wide: DataFrame) -> DataFrame:
    """One row per source row and vendor column: (ticker, year, fetched_at,
    metric, value). NaN becomes NULL; infinities and NULLs are kept."""
    metrics = [c for c in wide.columns if c not in BOOKKEEPING]
    long = wide.select(norm_ticker("cp").alias("ticker"), F.col("nam").alias("year"), "fetched_at",
                       *[F.col(m).cast("double") for m in metrics]).unpivot(
        ["ticker", "year", "fetched_at"], metrics, "metric", "value")
    return long.withColumn("value", nan_to_null(F.col("value")))


def drop_invalid_years(sources: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Normalized keys of the vendor tables, rows with a missing, too early or
    future year dropped."""
    parts = [df.select(F.lit(name).alias("source"), norm_ticker("cp").alias("ticker"),
                       F.col("nam").cast("int").alias("year"), "fetched_at")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("year").isNotNull() & F.col("year").between(FIRST_YEAR, as_of.year))


def dedup_stored_rows(vendor_income: DataFrame) -> DataFrame:
    """The last-ingested row per normalized (ticker, year); rows with a NULL
    ticker or year never match and are all kept."""
    df = vendor_income.select(norm_ticker("cp").alias("ticker"), F.col("nam").alias("year"), "fetched_at",
                              nan_to_null(F.col("dt_thuan")).alias("revenue"), "cp")
    keyed = df.where(F.col("ticker").isNotNull() & F.col("year").isNotNull())
    loose = df.where(F.col("ticker").isNull() | F.col("year").isNull())
    latest = latest_per_key(keyed, ["ticker", "year"], ["fetched_at", "cp"], cols=["fetched_at", "revenue"])
    return latest.unionByName(loose.drop("cp"))


def run_vendor_income_long(spark: SparkSession, landing_dir: str) -> DataFrame:
    return vendor_long(Landing(spark, landing_dir).vendor_income)


def run_vendor_ratios_long(spark: SparkSession, landing_dir: str) -> DataFrame:
    return vendor_long(Landing(spark, landing_dir).vendor_ratios)


def run_drop_invalid_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return drop_invalid_years({"vendor_income": landing.vendor_income, "vendor_ratios": landing.vendor_ratios})


def run_dedup_stored_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dedup_stored_rows(Landing(spark, landing_dir).vendor_income)


# Reference SQL (DuckDB, tables registered as views under their names).
_TICKER_SQL = "upper(regexp_replace(cp, '^\\s+|\\s+$', '', 'g'))"


def _nan_to_null_sql(x: str) -> str:
    # DuckDB's isnan misses some NaN bit patterns read from Parquet; their
    # text form is reliable.
    return f"CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {x} END"

VENDOR_INCOME_LONG_SQL = f"""
SELECT {_TICKER_SQL} AS ticker, nam AS year, fetched_at, metric,
       {_nan_to_null_sql('value')} AS value
FROM vendor_income UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (cp, nam, fetched_at))))
"""

DROP_INVALID_YEARS_SQL = f"""
SELECT * FROM (
  SELECT 'vendor_income' AS source, {_TICKER_SQL} AS ticker, CAST(nam AS INTEGER) AS year, fetched_at
  FROM vendor_income
  UNION ALL
  SELECT 'vendor_ratios', {_TICKER_SQL}, CAST(nam AS INTEGER), fetched_at FROM vendor_ratios)
WHERE year IS NOT NULL AND year BETWEEN 2019 AND 2026
"""

DEDUP_STORED_ROWS_SQL = f"""
WITH r AS (
  SELECT {_TICKER_SQL} AS ticker, nam AS year, fetched_at,
         {_nan_to_null_sql('dt_thuan')} AS revenue, cp
  FROM vendor_income)
SELECT ticker, year, fetched_at, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY fetched_at DESC, cp DESC) AS rn
  FROM r WHERE ticker IS NOT NULL AND year IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT ticker, year, fetched_at, revenue FROM r WHERE ticker IS NULL OR year IS NULL
"""

VENDOR_RATIOS_LONG_SQL = f"""
SELECT {_TICKER_SQL} AS ticker, nam AS year, fetched_at, metric,
       {_nan_to_null_sql('value')} AS value
FROM vendor_ratios UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (cp, nam, ky, fetched_at))))
"""
