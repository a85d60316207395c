"""The company universe: non-financial HOSE and HNX companies.

The vendor listing arrives in snapshots. Applying the snapshots one after
another as upserts on ticker (insert or overwrite, never delete) leaves each
ticker with its row from the latest snapshot where it qualified, so the job is
one aggregation over all snapshots instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import norm_ticker, strip_ws
from tickerforge.operators.merge import upsert
from tickerforge.sources.landing import Landing
from tickerforge.sources.schemas import COMPANIES
from tickerforge.sources.warehouse import Warehouse

# Company type codes of brokers, banks and insurers, which the ratio model does not fit.
FINANCIAL_TYPE_CODES = ["CK", "NH", "BH"]
# Exchanges whose members form the universe.
UNIVERSE_EXCHANGES = ["HOSE", "HNX"]


def listing_rows(listing: DataFrame) -> DataFrame:
    """Listing with the ticker key; identical repeated rows count once."""
    return listing.withColumn("ticker", norm_ticker("symbol")).dropDuplicates()


def exchange_tickers(members: DataFrame) -> DataFrame:
    """(snapshot, ticker, exchanges): tickers with a HOSE or HNX row per snapshot."""
    ex = F.upper(strip_ws("exchange"))
    return (members.select("snapshot", norm_ticker("symbol").alias("ticker"), ex.alias("exchange"))
            .where(F.col("exchange").isin(UNIVERSE_EXCHANGES))
            .groupBy("snapshot", "ticker")
            .agg(F.countDistinct("exchange").cast("int").alias("exchanges")))


def exclude_company_types(listing: DataFrame, codes=FINANCIAL_TYPE_CODES) -> DataFrame:
    """Drop the given company types; a NULL type code is kept."""
    c = F.col("com_type_code")
    return listing.where(c.isNull() | ~c.isin(codes))


def qualifying_rows(listing: DataFrame, members: DataFrame) -> DataFrame:
    """Listing rows that qualify in their own snapshot."""
    rows = exclude_company_types(listing_rows(listing))
    listed = exchange_tickers(members).select("snapshot", "ticker")
    return rows.join(listed, ["snapshot", "ticker"], "left_semi")


def company_universe(listing: DataFrame, members: DataFrame) -> DataFrame:
    """One row per ticker that qualified in any snapshot, with the name and
    industry of the latest snapshot where it qualified. Several distinct rows
    in that snapshot resolve to the smallest name, then industry."""
    q = qualifying_rows(listing, members)
    row = F.struct(F.col("organ_name").alias("company_name"), F.col("icb_name3").alias("industry_name"))
    # Latest snapshot first; within it the smallest (name, industry).
    order = F.struct(F.datediff(F.lit("2000-01-01"), F.col("snapshot")), F.col("organ_name"), F.col("icb_name3"))
    return (q.groupBy("ticker").agg(F.min_by(row, order).alias("r"))
            .select("ticker", "r.company_name", "r.industry_name"))


def normalize_companies(companies: DataFrame) -> DataFrame:
    """Upper-case trimmed tickers; lower-case trimmed names and industries.
    Only spaces are trimmed, tabs and inner spaces stay; idempotent."""
    return companies.withColumns({
        "ticker": F.upper(F.trim("ticker")),
        "company_name": F.lower(F.trim("company_name")),
        "industry_name": F.lower(F.trim("industry_name")),
    })


def listing_snapshot_changes(listing: DataFrame) -> DataFrame:
    """Added, dropped, renamed and reclassified tickers between consecutive snapshots."""
    rows = listing_rows(listing)
    # One row per (snapshot, ticker): with several distinct rows, the smallest name.
    pick = F.struct(F.col("organ_name"), F.col("icb_code3"))
    order = F.struct(F.col("organ_name").isNull(), F.col("organ_name"),
                     F.col("icb_code3").isNull(), F.col("icb_code3"))
    per = (rows.groupBy("snapshot", "ticker").agg(F.min_by(pick, order).alias("r"))
           .select("snapshot", "ticker", "r.organ_name", "r.icb_code3"))
    # Consecutive snapshot pairs: the distinct snapshot dates are few (one per
    # vendor publication), so the pairing works on that small list alone.
    snaps = rows.select(F.col("snapshot").alias("previous")).distinct()
    nxt = (snaps.withColumn("current", F.lead("previous").over(Window.orderBy("previous")))
           .where(F.col("current").isNotNull()))
    prev = per.join(nxt, per.snapshot == nxt.previous).select(
        F.col("current").alias("snapshot"), "ticker",
        F.col("organ_name").alias("old_name"), F.col("icb_code3").alias("old_code"),
        F.lit(True).alias("in_prev"))
    cur = per.join(nxt.select("current"), per.snapshot == nxt.current, "left_semi").select(
        "snapshot", "ticker", F.col("organ_name").alias("new_name"),
        F.col("icb_code3").alias("new_code"), F.lit(True).alias("in_cur"))
    both = prev.join(cur, ["snapshot", "ticker"], "full_outer")
    in_p, in_c = F.col("in_prev").isNotNull(), F.col("in_cur").isNotNull()
    none = F.lit(None).cast("string")

    def change(kind, when, old, new):
        return F.when(when, F.struct(F.lit(kind).alias("change"), old.cast("string").alias("old_value"),
                                     new.cast("string").alias("new_value")))

    both_in = in_p & in_c
    changes = F.array(
        change("added", in_c & ~in_p, none, none),
        change("dropped", in_p & ~in_c, none, none),
        change("renamed", both_in & ~F.col("old_name").eqNullSafe(F.col("new_name")),
               F.col("old_name"), F.col("new_name")),
        change("reclassified", both_in & ~F.col("old_code").eqNullSafe(F.col("new_code")),
               F.col("old_code"), F.col("new_code")),
    )
    return (both.select("snapshot", "ticker", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select("snapshot", "ticker", "c.change", "c.old_value", "c.new_value"))


def run_company_universe(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return company_universe(landing.listing, landing.exchange_members)


def run_exchange_tickers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return exchange_tickers(Landing(spark, landing_dir).exchange_members)


def run_normalize_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return normalize_companies(run_company_universe(spark, landing_dir))


def run_listing_snapshot_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return listing_snapshot_changes(Landing(spark, landing_dir).listing)


class CompanyUniverseJob:
    """Keeps the stored company table current from the landed listing.

    Each run replaces the listing staging table with the cleaned landed rows
    and upserts the universe into ``companies``: new tickers are inserted,
    known ones take the latest name and industry, nothing is deleted.
    """

    def __init__(self, spark: SparkSession, landing: Landing, warehouse: Warehouse):
        self.spark, self.landing, self.wh = spark, landing, warehouse

    def run(self) -> DataFrame:
        staging = listing_rows(self.landing.listing)
        self.wh.replace("listing_staging", staging)
        staged = self.spark.read.parquet(self.wh.current_path("listing_staging"))
        batch = company_universe(staged.drop("ticker"), self.landing.exchange_members)
        current = self.wh.read("companies", COMPANIES)
        self.wh.replace("companies", upsert(current, batch, ["ticker"]))
        return self.wh.read("companies", COMPANIES)


# Reference SQL (DuckDB, tables registered as views under their names).
_TICKER_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

EXCHANGE_TICKERS_SQL = f"""
SELECT snapshot, {_TICKER_SQL.format(c='symbol')} AS ticker,
       CAST(count(DISTINCT {_TICKER_SQL.format(c='exchange')}) AS INTEGER) AS exchanges
FROM exchange_members
WHERE {_TICKER_SQL.format(c='exchange')} IN ('HOSE', 'HNX')
GROUP BY 1, 2
"""

COMPANY_UNIVERSE_SQL = f"""
WITH l AS (
  SELECT DISTINCT {_TICKER_SQL.format(c='symbol')} AS ticker, snapshot, organ_name, icb_name3, com_type_code
  FROM listing
), m AS (
  SELECT DISTINCT {_TICKER_SQL.format(c='symbol')} AS ticker, snapshot FROM exchange_members
  WHERE {_TICKER_SQL.format(c='exchange')} IN ('HOSE', 'HNX')
), q AS (
  SELECT l.* FROM l JOIN m USING (ticker, snapshot)
  WHERE com_type_code IS NULL OR com_type_code NOT IN ('CK', 'NH', 'BH')
)
SELECT ticker, company_name, industry_name FROM (
  SELECT ticker, organ_name AS company_name, icb_name3 AS industry_name,
         row_number() OVER (PARTITION BY ticker
                            ORDER BY snapshot DESC, organ_name NULLS FIRST, icb_name3 NULLS FIRST) AS rn
  FROM q)
WHERE rn = 1
"""

NORMALIZE_COMPANIES_SQL = f"""
WITH u AS ({COMPANY_UNIVERSE_SQL})
SELECT upper(trim(ticker, ' ')) AS ticker, lower(trim(company_name, ' ')) AS company_name,
       lower(trim(industry_name, ' ')) AS industry_name
FROM u
"""
