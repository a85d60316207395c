"""Valuation between the yearly reports: trailing earnings per quarter and per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import float_divide, round_even
from tickerforge.plans import prices as pr
from tickerforge.plans import quarterly as qt
from tickerforge.plans import statements as st
from tickerforge.plans.ratios import PAR_VALUE
from tickerforge.plans.statements import Context


def quarter_number() -> Column:
    """Quarters counted from year 0, so that neighbours differ by one."""
    return F.col("year") * 4 + F.col("quarter") - 1


def with_shares(rows: DataFrame, balance: DataFrame) -> DataFrame:
    """Add ``shares`` from the latest balance sheet, up to the row's ``capital_year``, that
    states the capital; NULL if there is none. A ticker has one balance sheet a year."""
    later = F.lead("year").over(Window.partitionBy("ticker").orderBy("year"))
    sheets = (balance.where("item = 'capital' AND value IS NOT NULL")
              .select("ticker", F.col("year").alias("since"), F.coalesce(later, F.lit(9999)).alias("until"),
                      (F.col("value") / PAR_VALUE).alias("shares")).alias("s"))
    year = F.col("r.capital_year")
    matches = (F.col("r.ticker") == F.col("s.ticker")) & (year >= F.col("s.since")) & (year < F.col("s.until"))
    return rows.alias("r").join(sheets, matches, "left").select("r.*", "s.shares").drop("capital_year")


def quarter_closes(prices: DataFrame) -> DataFrame:
    """``ticker, year, quarter, close_vnd``: the last close that isn't NULL, in VND."""
    known = prices.where("close IS NOT NULL")
    return (known.groupBy("ticker", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
            .agg((F.max_by("close", "date") * 1000.0).alias("close_vnd")))


def quarterly_ratios(quarters: DataFrame, lines: DataFrame, balance: DataFrame, prices: DataFrame) -> DataFrame:
    """Earnings per share and price to earnings over the four quarters up to each one of
    ``quarters``. A quarter that is missing, or has no profit, makes the sum NULL."""
    income = lines.where("item = 'parent_income'").select("ticker", "year", "quarter", F.col("value").alias("income"))
    # The frame reaches back by quarters of the calendar, not by rows, so that gaps show.
    year_long = Window.partitionBy("ticker").orderBy(quarter_number()).rangeBetween(-3, 0)
    rows = (quarters.select("ticker", "year", "quarter").join(income, qt.QUARTER_KEYS, "left")
            .withColumn("ttm_income", F.when(F.count("income").over(year_long) == 4, F.sum("income").over(year_long)))
            .join(quarter_closes(prices), qt.QUARTER_KEYS, "left"))
    rows = with_shares(rows.withColumn("capital_year", F.col("year")), balance)
    return rows.select("ticker", "year", "quarter", "ttm_income", "close_vnd",
                       round_even(float_divide("ttm_income", "shares"), 2).alias("eps"),
                       round_even(float_divide(F.col("close_vnd") * F.col("shares"), "ttm_income"), 2).alias("pe"))


def known_earnings(replies: DataFrame, templates) -> DataFrame:
    """What quarterly reports had told by each day on which that changed.

    ``ticker, date, report_year, report_quarter, ttm_income``: the latest quarter with a
    profit, and the profit of the four quarters up to it, as known at the start of ``date``.
    """
    reply = ["ticker", "year", "quarter", "request_id", "fetched_at"]
    good, _ = qt.storable(replies)
    income = qt.quarterly_income_lines(good, templates, keys=reply).where("item = 'parent_income'").select(*reply, "value")
    # A reply without the line still replaces the one before it. What arrives during a day is known from the next on.
    versions = (good.select(*reply).distinct().join(income, reply, "left")
                .groupBy("ticker", quarter_number().alias("number"), F.date_add(F.to_date("fetched_at"), 1).alias("since"))
                .agg(F.max_by(F.struct("value"), F.struct("fetched_at", "request_id"))["value"].alias("income")))
    until = F.lead("since").over(Window.partitionBy("ticker", "number").orderBy("since"))
    versions = versions.withColumn("until", F.coalesce(until, F.lit("9999-12-31").cast("date")))
    # On a day of change, each of the ticker's quarters has one valid version: a few dozen, bounded by the calendar.
    days = versions.select(F.col("ticker").alias("of"), F.col("since").alias("date")).distinct()
    valid = days.join(versions, (F.col("of") == F.col("ticker")) & (F.col("date") >= F.col("since")) & (F.col("date") < F.col("until")))
    known = valid.groupBy("ticker", "date").agg(F.max(F.when(F.col("income").isNotNull(), F.col("number"))).alias("last"),
                                                F.collect_list(F.struct("number", "income")).alias("quarters"))
    recent = F.filter("quarters", lambda q: q["number"].between(F.col("last") - 3, F.col("last")) & q["income"].isNotNull())
    total = F.aggregate(F.array_sort(recent), F.lit(0.0), lambda s, q: s + q["income"])
    return known.select("ticker", "date", F.floor(F.col("last") / 4).cast("int").alias("report_year"),
                        (F.col("last") % 4 + 1).cast("int").alias("report_quarter"), F.when(F.size(recent) == 4, total).alias("ttm_income"))


def point_in_time_valuation(prices: DataFrame, earnings: DataFrame, balance: DataFrame) -> DataFrame:
    """Market value and trailing price to earnings on each day, from reports known before it.

    Shares come from the latest balance sheet of an earlier year. Days of change are put in
    one order with the ticker's trading days, and each trading day takes what was last known.
    """
    bars = prices.select("ticker", "date", "close", F.lit(1).alias("is_bar"))
    told = earnings.select("ticker", "date", F.lit(0).alias("is_bar"), F.struct("report_year", "report_quarter", "ttm_income").alias("told"))
    before = Window.partitionBy("ticker").orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    days = (bars.unionByName(told, allowMissingColumns=True).withColumn("told", F.last("told", ignorenulls=True).over(before))
            .where("is_bar = 1").select("ticker", "date", "close", "told.*", (F.year("date") - 1).alias("capital_year")))
    cap = F.col("close") * 1000.0 * F.col("shares")
    return with_shares(days, balance).select("ticker", "date", "report_year", "report_quarter", "ttm_income", cap.alias("market_cap"),
                                             round_even(float_divide(cap, "ttm_income"), 2).alias("pe"))


# Entry points ----------------------------------------------------------------

def run_quarterly_ratios(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    replies = qt.quarterly_replies(ctx)
    stored, _ = qt.quarterly_reports(replies)
    return quarterly_ratios(qt.storable(replies)[0].select(*qt.QUARTER_KEYS).distinct(), qt.quarterly_income_lines(stored, ctx.templates),
                            st.balance_sheet_rows(ctx, items=["capital"])[0], pr.catchup_prices(ctx))


def run_point_in_time_valuation(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return point_in_time_valuation(pr.catchup_prices(ctx), known_earnings(qt.quarterly_replies(ctx), ctx.templates),
                                   st.balance_sheet_rows(ctx, items=["capital"])[0])
