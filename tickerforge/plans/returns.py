"""Prices that compare over time: adjusted for splits and dividends, and the returns,
falls and industry indexes that follow from them.

The stored price table stays unadjusted; everything here is computed from it. Per-ticker
windows see one row per trading day, so their size is bounded by the calendar, and all of
them share the one shuffle by ticker that the adjustment makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import is_finite, norm_ticker
from tickerforge.operators.choose import latest_per_key
from tickerforge.plans import prices as pr
from tickerforge.plans.ratios import clean_ratios
from tickerforge.plans.statements import Context
from tickerforge.sources.schemas import RATIO_COLUMNS


def effective_actions(actions: DataFrame, as_of=pr.DEFAULT_AS_OF) -> DataFrame:
    """What is finally announced per (ticker, ex_date), up to ``as_of``: the latest
    announcement counts, also where it withdraws an earlier one."""
    return latest_per_key(actions.where(F.col("ex_date") <= F.lit(as_of)).withColumn("ticker", norm_ticker("ticker")),
                          ["ticker", "ex_date"], ["received_at", "action_id"], cols=["split_ratio", "cash_dividend"])


def adjust_prices(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """The price table with all bars scaled by the splits and dividends that came after them.

    A dividend takes the share of the last close before its ex-date (in thousands of VND)
    that it pays out. Bars and actions are put in one order per ticker: read forward it
    gives each action the last close before it, and read backward the product of all later
    actions for each bar.
    """
    prices_of = ["open", "high", "low", "close"]
    bars = prices.select("ticker", "date", F.lit(1).alias("is_bar"), *prices_of, F.col("volume").cast("double").alias("volume"))
    both = bars.unionByName(actions.withColumnRenamed("ex_date", "date").withColumn("is_bar", F.lit(0)), allowMissingColumns=True)
    # An action counts before the bar of its own day.
    forward = Window.partitionBy("ticker").orderBy("date", "is_bar")
    backward = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    close = F.last(F.when(is_finite("close"), F.col("close")), ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0))
    paid = F.when(close > 0, F.col("cash_dividend") / 1000.0 / close)
    split = F.when((F.col("is_bar") == 0) & is_finite("split_ratio") & (F.col("split_ratio") > 0), F.col("split_ratio")).otherwise(1.0)
    both = both.withColumns({"split": split, "left": 1.0 - F.when((F.col("is_bar") == 0) & (paid > 0) & (paid < 1), paid).otherwise(0.0)})
    both = both.withColumns({"price_factor": F.product(F.col("left") / F.col("split")).over(backward),
                             "volume_factor": F.product("split").over(backward)})
    return both.where("is_bar = 1").select(
        "ticker", "date", *[(F.col(c) * F.col("price_factor")).alias(c) for c in prices_of],
        (F.col("volume") * F.col("volume_factor")).alias("volume"), "price_factor")


def price_adjustments(ctx: Context, as_of=pr.DEFAULT_AS_OF) -> DataFrame:
    return adjust_prices(pr.catchup_prices(ctx, as_of), effective_actions(ctx.landing.corporate_actions, as_of))


def valid_closes(adjusted: DataFrame) -> DataFrame:
    """``ticker, date, close`` where the close is a price: finite and above zero."""
    return adjusted.where(is_finite("close") & (F.col("close") > 0)).select("ticker", "date", "close")


def total_return_by_year(closes: DataFrame) -> DataFrame:
    """Per ticker and year, in percent: how far the last close is from that of the year before
    (NULL without one), and the deepest fall of a close from the year's highest one until then."""
    year = F.year("date").alias("year")
    so_far = Window.partitionBy("ticker", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    falls = closes.select("*", year).withColumn("fall", F.col("close") / F.max("close").over(so_far) - 1.0)
    years = falls.groupBy("ticker", "year").agg(F.max_by("close", "date").alias("close"), F.min("fall").alias("fall"))
    before = Window.partitionBy("ticker").orderBy("year")
    last = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("close").over(before))
    return years.select("ticker", "year", ((F.col("close") / last - 1.0) * 100.0).alias("total_return"),
                        (F.col("fall") * 100.0).alias("max_drawdown"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """``ticker, date, daily_return`` against the ticker's close before, however long ago; its first day has none."""
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return closes.select("ticker", "date", (F.col("close") / before - 1.0).alias("daily_return")).where("daily_return IS NOT NULL")


def industry_price_index(closes: DataFrame, companies: DataFrame) -> DataFrame:
    """Per industry and day the mean return of its companies, and the index that grows by it from 100.

    Returns are averaged per industry and day first, so the running product sees one row
    per industry and trading day, however many companies the industry has.
    """
    days = (daily_returns(closes).join(companies.select("ticker", "industry_name"), "ticker")
            .groupBy("industry_name", "date").agg(F.count("*").alias("companies"), F.avg("daily_return").alias("mean_return")))
    so_far = Window.partitionBy("industry_name").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("index_level", 100.0 * F.product(1.0 + F.col("mean_return")).over(so_far))


PORTFOLIOS = 5  # parts that companies are sorted into by a ratio
SPLITS = 256  # ranges of values that are ranked side by side


def holding_returns(closes: DataFrame, as_of=pr.DEFAULT_AS_OF) -> DataFrame:
    """``ticker, year, holding_return``: what a share returned, in percent, from the middle of the year
    after a ratio year, when its reports are out, to the middle of the next one.

    A middle is the last close of a first half-year. Halves that end after ``as_of`` don't count.
    """
    year = F.year("date")
    halves = (closes.where((F.month("date") <= 6) & (F.make_date(year, F.lit(6), F.lit(30)) <= F.lit(as_of)))
              .groupBy("ticker", year.alias("year")).agg(F.max_by("close", "date").alias("close")))
    bought = halves.select("ticker", (F.col("year") - 1).alias("year"), F.col("close").alias("bought"))
    sold = halves.select("ticker", (F.col("year") - 2).alias("year"), F.col("close").alias("sold"))
    return bought.join(sold, ["ticker", "year"]).select("ticker", "year", ((F.col("sold") / F.col("bought") - 1.0) * 100.0).alias("holding_return"))


def ratio_backtest(clean: DataFrame, returns: DataFrame) -> DataFrame:
    """For each ratio and year, the mean later return of the companies in each fifth by that ratio.

    A company's fifth follows from how many have a smaller ratio, so equal ones share it.
    Companies with one value are one row before they are ranked, and ranks are counted within
    ranges of values whose sizes are added up, so no ratio is sorted in one task. Where the
    ranges lie is estimated, which changes their sizes but not the ranks.
    """
    values = (clean.join(returns, ["ticker", "year"]).unpivot(["year", "holding_return"], RATIO_COLUMNS, "ratio", "value")
              .where("value IS NOT NULL").groupBy("ratio", "year", "value")
              .agg(F.count("*").alias("n"), F.sum("holding_return").alias("total")))
    of_ratio, shares = ["ratio", "year"], [i / SPLITS for i in range(1, SPLITS)]
    # One row for each ratio and year.
    splits = values.groupBy(*of_ratio).agg(F.percentile_approx("value", shares).alias("splits"))
    values = values.join(splits, of_ratio).withColumn("range", F.size(F.filter("splits", lambda s: s < F.col("value")))).drop("splits")
    sizes = values.groupBy(*of_ratio, "range").agg(F.sum("n").alias("size"))
    whole = Window.partitionBy(*of_ratio)
    sizes = sizes.select(*of_ratio, "range", F.sum("size").over(whole).alias("candidates"),
                         (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("below"))
    smaller = F.col("below") + F.sum("n").over(Window.partitionBy(*of_ratio, "range").orderBy("value")) - F.col("n")
    ranked = values.join(sizes, [*of_ratio, "range"]).withColumn("bucket", (1 + F.floor(PORTFOLIOS * smaller / F.col("candidates"))).cast("int"))
    return ranked.groupBy(*of_ratio, "bucket").agg(F.sum("n").alias("companies"), (F.sum("total") / F.sum("n")).alias("mean_return"))


# Entry points ----------------------------------------------------------------

def run_price_adjustments(spark: SparkSession, landing_dir: str) -> DataFrame:
    return price_adjustments(Context(spark, landing_dir))


def run_total_return_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return total_return_by_year(valid_closes(price_adjustments(Context(spark, landing_dir))))


def run_industry_price_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return industry_price_index(valid_closes(price_adjustments(ctx)), ctx.universe)


def run_ratio_backtest(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return ratio_backtest(clean_ratios(ctx), holding_returns(valid_closes(price_adjustments(ctx))))
