"""Yearly financial ratios for every company at once.

The rows are the vendor ratio years of each company (year >= 2019). Inputs are
template items of the stored statements: each statement is pivoted to one row
per (ticker, year) with just the items the formulas use, prior-year averages
and growth are windows over that statement's own years, and the statements
are then left-joined to the vendor years on (ticker, year) with a presence flag
each. All formulas are column expressions in one projection.

Numeric rules: ``float_divide`` gives signed infinities for x/0 and NULL for
0/0; ``round_even`` rounds half to even like NumPy; ``z`` (missing to 0) only
applies to years found in one of the formula's input statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import float_divide as fd
from tickerforge.functions.columns import nan_to_null, norm_ticker, round_even, zero_if_null
from tickerforge.operators.choose import latest_per_key
from tickerforge.plans import prices as pr
from tickerforge.plans import statements as st
from tickerforge.plans.statements import Context
from tickerforge.session import materialize
from tickerforge.sources.schemas import DAILY_PRICES, FINANCIAL_RATIO, RATIO_COLUMNS, STATEMENT_LINES
from tickerforge.sources.templates import fold
from tickerforge.sources.warehouse import Warehouse

# Par value of one share, in VND: registered capital / par value = shares.
PAR_VALUE = 10000.0
DAYS_PER_YEAR = 365.0
FIRST_RATIO_YEAR = 2019

BALANCE_INPUTS = ["capital", "equity", "total_equity", "assets", "cur_assets", "inventory", "cur_liab",
                  "payables", "st_debt", "due_debt", "lt_debt", "convertibles"]
INCOME_INPUTS = ["revenue", "cogs", "pretax", "interest", "net_income", "parent_income"]
CASH_FLOW_INPUTS = ["cfo"]

# Vendor-supplied ratios: (item, scale to percent).
VENDOR_RATIOS = [
    ("ev_ebitda", False), ("gross_margin", True), ("net_margin", True), ("current_ratio", False),
    ("days_sales_outstanding", False), ("days_inventory_outstanding", False),
    ("inventory_turnover", False), ("total_asset_turnover", False), ("debt_to_equity_ratio", True),
]

# Cleaning classes of the stored ratio table.
CLASS_A = ["eps", "bvps", "pe", "pb", "ps", "ebit_margin", "quick_ratio", "interest_coverage_ratio",
           "operating_cash_flow_to_revenue_ratio", "operating_cash_flow_to_total_assets_ratio",
           "operating_cash_flow_to_equity_ratio", "operating_cash_flow_per_share", "ev_ebitda",
           "gross_margin", "net_margin", "current_ratio"]
CLASS_B = ["roaa", "roea", "roce", "revenue_growth", "net_income_growth", "payable_turnover",
           "days_payable_outstanding", "cash_conversion_cycle"]
CLASS_C = ["debt_to_assets_ratio", "days_sales_outstanding", "days_inventory_outstanding",
           "inventory_turnover", "total_asset_turnover", "debt_to_equity_ratio"]
DEFAULT_BASE_YEAR = 2019

GROUPS = {
    "valuation": ["eps", "bvps", "pe", "pb", "ps"],
    "profitability": ["ebit_margin", "roaa", "roea", "roce"],
    "growth": ["revenue_growth", "net_income_growth"],
    "liquidity": ["quick_ratio", "interest_coverage_ratio"],
    "payables_cycle": ["payable_turnover", "days_payable_outstanding", "cash_conversion_cycle"],
    "leverage_cash_flow": ["debt_to_assets_ratio", "operating_cash_flow_to_revenue_ratio",
                           "operating_cash_flow_to_total_assets_ratio",
                           "operating_cash_flow_to_equity_ratio", "operating_cash_flow_per_share"],
    "vendor": [v for v, _ in VENDOR_RATIOS],
}


def pivot_items(long: DataFrame, items: list[str]) -> DataFrame:
    """(ticker, year) rows with one column per item; the filter reaches the scan."""
    return (long.where(F.col("item").isin(items)).groupBy("ticker", "year")
            .agg(*[F.max(F.when(F.col("item") == i, F.col("value"))).alias(i) for i in items]))


def with_prior_average(df: DataFrame, cols: list[str]) -> DataFrame:
    """avg_x = (x of the previous year present in this frame + x) / 2."""
    w = Window.partitionBy("ticker").orderBy("year")
    return df.withColumns({f"avg_{c}": (F.lag(c).over(w) + F.col(c)) / 2.0 for c in cols})


def growth_rate(df: DataFrame, col: str, out: str) -> DataFrame:
    """g = filled / previous filled - 1, missing as 0, infinities kept."""
    w = Window.partitionBy("ticker").orderBy("year")
    df = df.withColumn(f"__f_{col}", F.last(F.col(col), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn(f"__p_{col}", F.lag(f"__f_{col}").over(w))
    return df.withColumn(out, zero_if_null(fd(F.col(f"__f_{col}"), F.col(f"__p_{col}")) - 1.0)).drop(
        f"__f_{col}", f"__p_{col}")


def vendor_ratio_rows(ctx: Context, tickers: DataFrame | None = None) -> DataFrame:
    """Latest vendor ratio row per (ticker, year >= 2019) of universe tickers,
    with the vendor columns renamed to ratio items (NaN as NULL)."""
    vr = ctx.landing.vendor_ratios.where(F.col("nam") >= FIRST_RATIO_YEAR)
    folded = {fold(ln.label): ln.item for ln in ctx.templates.statement("vendor_ratio") if ln.item}
    supply = {}
    for c in vr.columns:
        if c in folded and folded[c] not in supply:
            supply[folded[c]] = c
    vr = (vr.withColumn("ticker", norm_ticker("cp"))
          .join(tickers if tickers is not None else ctx.universe_tickers(), "ticker", "left_semi"))
    latest = latest_per_key(vr, ["ticker", "nam"], ["fetched_at", "cp"], cols=sorted(set(supply.values())))
    return latest.select("ticker", F.col("nam").cast("int").alias("year"), *[
        (nan_to_null(F.col(supply[item])) if item in supply else F.lit(None).cast("double")).alias(item)
        for item, _ in VENDOR_RATIOS])


class RatioInputs:
    """The aligned inputs of every formula, one row per vendor ratio year."""

    def __init__(self, ctx: Context, balance: DataFrame | None = None, income: DataFrame | None = None,
                 cash_flow: DataFrame | None = None, prices: DataFrame | None = None,
                 vendor: DataFrame | None = None):
        self.ctx = ctx
        self._vendor = vendor
        self.balance = balance if balance is not None else st.balance_sheet_rows(ctx, items=BALANCE_INPUTS)[0]
        self.income = income if income is not None else st.income_statement_rows(ctx, items=INCOME_INPUTS)
        self.cash_flow = cash_flow if cash_flow is not None else (
            st.cash_flow_all_rows(ctx, items=CASH_FLOW_INPUTS))
        self._prices = prices

    def year_end_close(self) -> DataFrame:
        prices = self._prices if self._prices is not None else pr.catchup_prices(self.ctx)
        return pr.year_end_close(prices)

    def aligned(self, need_prices: bool = True) -> DataFrame:
        vendor = self._vendor if self._vendor is not None else vendor_ratio_rows(self.ctx)
        has_dio = vendor.groupBy("ticker").agg(
            F.max(F.col("days_inventory_outstanding").isNotNull()).alias("has_dio"))
        bal = with_prior_average(pivot_items(self.balance, BALANCE_INPUTS),
                                 ["assets", "total_equity", "cur_liab", "payables"])
        bal = bal.withColumn("in_bal", F.lit(True))
        inc = pivot_items(self.income, INCOME_INPUTS)
        inc = growth_rate(growth_rate(inc, "revenue", "g_revenue"), "parent_income", "g_parent_income")
        inc = inc.withColumn("in_inc", F.lit(True))
        cf = pivot_items(self.cash_flow, CASH_FLOW_INPUTS).withColumn("in_cf", F.lit(True))
        out = (vendor.join(bal, ["ticker", "year"], "left").join(inc, ["ticker", "year"], "left")
               .join(cf, ["ticker", "year"], "left").join(has_dio, "ticker", "left"))
        if need_prices:
            out = out.join(self.year_end_close(), ["ticker", "year"], "left")
        else:
            out = out.withColumn("close_vnd", F.lit(None).cast("double"))
        return out


def _z_in(c: Column, present: Column) -> Column:
    return F.when(present, zero_if_null(c))


def ratio_columns(a: DataFrame) -> dict[str, Column]:
    """All 30 ratios as expressions over the aligned inputs."""
    c = F.col
    shares = c("capital") / PAR_VALUE
    mcap = c("close_vnd") * shares
    ebit = c("pretax") - c("interest")
    in_stmt = c("in_inc").isNotNull() | c("in_bal").isNotNull()
    t = -fd(c("cogs"), c("avg_payables"))
    dpo = round_even(fd(F.lit(DAYS_PER_YEAR), t), 2)
    debt = c("st_debt") + c("due_debt") + c("lt_debt") + c("convertibles")
    r = {
        "eps": round_even(fd(c("parent_income"), shares), 2),
        "bvps": round_even(fd(c("equity"), shares), 2),
        "pe": round_even(fd(mcap, c("parent_income")), 2),
        "pb": round_even(fd(mcap, c("equity")), 2),
        "ps": round_even(fd(mcap, c("revenue")), 2),
        "ebit_margin": round_even(fd(ebit, c("revenue")) * 100.0, 2),
        "roaa": _z_in(round_even(fd(c("net_income"), c("avg_assets")), 4), in_stmt) * 100.0,
        "roea": _z_in(round_even(fd(c("parent_income"), c("avg_total_equity")), 4), in_stmt) * 100.0,
        "roce": _z_in(round_even(fd(ebit, c("avg_assets") - c("avg_cur_liab")), 4), in_stmt) * 100.0,
        "revenue_growth": round_even(c("g_revenue") * 100.0, 2),
        "net_income_growth": round_even(c("g_parent_income") * 100.0, 2),
        "quick_ratio": round_even(fd(c("cur_assets") - c("inventory"), c("cur_liab")), 2),
        "interest_coverage_ratio": round_even(fd(ebit, -c("interest")), 2),
        "payable_turnover": _z_in(round_even(t, 2), in_stmt),
        "days_payable_outstanding": _z_in(dpo, in_stmt),
        "cash_conversion_cycle": F.when(
            F.coalesce(c("has_dio"), F.lit(False)),
            round_even(zero_if_null(c("days_inventory_outstanding") + c("days_sales_outstanding") - dpo), 0)),
        "debt_to_assets_ratio": round_even(fd(debt, c("assets")) * 100.0, 2),
        "operating_cash_flow_to_revenue_ratio": round_even(round_even(fd(c("cfo"), c("revenue")), 4) * 100.0, 2),
        "operating_cash_flow_to_total_assets_ratio": round_even(round_even(fd(c("cfo"), c("assets")), 4) * 100.0, 2),
        "operating_cash_flow_to_equity_ratio": round_even(round_even(fd(c("cfo"), c("equity")), 4) * 100.0, 2),
        "operating_cash_flow_per_share": round_even(fd(c("cfo"), shares), 2),
    }
    for item, pct in VENDOR_RATIOS:
        r[item] = round_even(c(item) * 100.0 if pct else c(item), 2)
    return {k: nan_to_null(v).cast("double") for k, v in r.items()}


def ratios(inputs: RatioInputs, names: list[str] | None = None) -> DataFrame:
    """(ticker, year, ratios...) before cleaning; infinities are kept."""
    names = names or RATIO_COLUMNS
    need_prices = any(n in ("pe", "pb", "ps") for n in names)
    a = inputs.aligned(need_prices)
    cols = ratio_columns(a)
    return a.select("ticker", "year", *[cols[n].alias(n) for n in names])


def clean_ratio_values(df: DataFrame, base_year: int = DEFAULT_BASE_YEAR) -> DataFrame:
    """One pass over the ratio table: class A nulls 0 and non-finite values,
    class B nulls non-finite values and base-year zeros, class C nulls only
    non-finite values. Idempotent."""
    def nonfinite(c):
        return F.isnan(c) | (F.abs(c) == float("inf"))

    exprs = {}
    for name in df.columns:
        c = F.col(name)
        if name in CLASS_A:
            exprs[name] = F.when(~(nonfinite(c) | (c == 0)), c)
        elif name in CLASS_B:
            exprs[name] = F.when(~(nonfinite(c) | ((c == 0) & (F.col("year") == base_year))), c)
        elif name in CLASS_C:
            exprs[name] = F.when(~nonfinite(c), c)
    return df.withColumns(exprs)


def ratio_report(clean: DataFrame, templates) -> DataFrame:
    """37 rows per ticker-year in report template order; headers have NULL values."""
    m = F.expr("map(" + ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in RATIO_COLUMNS) + ")")
    lines = clean.select("ticker", "year", m.alias("m"), F.explode(templates.lines_array("ratio_report")).alias("l"))
    return lines.select("ticker", "year", F.col("l.position").alias("position"), F.col("l.label").alias("label"),
                        F.when(F.col("l.item").isNotNull(), F.try_element_at("m", F.col("l.item")))
                        .cast("double").alias("value"))


def industry_ratio_summary(clean: DataFrame, companies: DataFrame) -> DataFrame:
    j = clean.join(companies.select("ticker", "industry_name"), "ticker")
    return j.groupBy("industry_name", "year").agg(
        F.countDistinct("ticker").alias("companies"),
        F.median("pe").alias("median_pe"),
        F.avg("roaa").alias("mean_roaa"),
        F.avg("debt_to_assets_ratio").alias("mean_debt_to_assets"))


def industry_ratio_percentiles(clean: DataFrame, companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P/E quartiles per industry and year (a bounded sketch per
    group, merged map-side; every value returned is one of the group's)."""
    j = clean.join(companies.select("ticker", "industry_name"), "ticker").where(F.col("pe").isNotNull())
    q = j.groupBy("industry_name", "year").agg(
        F.count("pe").alias("n"),
        F.percentile_approx("pe", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("industry_name", "year", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def market_cap_by_year(year_close: DataFrame, balance: DataFrame) -> DataFrame:
    cap = pivot_items(balance, ["capital"]).where(F.col("capital").isNotNull())
    j = year_close.join(cap, ["ticker", "year"])
    shares = F.col("capital") / PAR_VALUE
    return j.select("ticker", "year", shares.alias("shares"), (F.col("close_vnd") * shares).alias("market_cap"))


def price_earnings(year_close: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """eps and pe from (ticker, year, close_vnd) and (ticker, year, shares,
    parent_income): mcap = close_vnd x shares."""
    j = year_close.join(fundamentals, ["ticker", "year"])
    mcap = F.col("close_vnd") * F.col("shares")
    return j.select("ticker", "year",
                    nan_to_null(round_even(fd(F.col("parent_income"), F.col("shares")), 2)).alias("eps"),
                    nan_to_null(round_even(fd(mcap, F.col("parent_income")), 2)).alias("pe"))


# Entry points ----------------------------------------------------------------

def _group(spark: SparkSession, landing_dir: str, group: str) -> DataFrame:
    return ratios(RatioInputs(Context(spark, landing_dir)), GROUPS[group])


def run_pe_by_company_year(spark, landing_dir):
    return ratios(RatioInputs(Context(spark, landing_dir)), ["eps", "pe"])


def run_valuation_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "valuation")


def run_profitability_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "profitability")


def run_growth_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "growth")


def run_liquidity_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "liquidity")


def run_payables_cycle_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "payables_cycle")


def run_leverage_cash_flow_ratios(spark, landing_dir):
    return _group(spark, landing_dir, "leverage_cash_flow")


def run_vendor_ratio_values(spark, landing_dir):
    ctx = Context(spark, landing_dir)
    v = vendor_ratio_rows(ctx)
    return v.select("ticker", "year", *[
        round_even(F.col(i) * 100.0 if pct else F.col(i), 2).alias(i) for i, pct in VENDOR_RATIOS])


def clean_ratios(ctx: Context) -> DataFrame:
    return clean_ratio_values(ratios(RatioInputs(ctx)))


def run_clean_ratio_values(spark, landing_dir):
    return clean_ratios(Context(spark, landing_dir))


def run_ratio_report(spark, landing_dir):
    ctx = Context(spark, landing_dir)
    return ratio_report(clean_ratios(ctx), ctx.templates)


def run_industry_ratio_summary(spark, landing_dir):
    ctx = Context(spark, landing_dir)
    return industry_ratio_summary(clean_ratios(ctx), ctx.universe)


def run_industry_ratio_percentiles(spark, landing_dir):
    ctx = Context(spark, landing_dir)
    return industry_ratio_percentiles(clean_ratios(ctx), ctx.universe)


def run_market_cap_by_year(spark, landing_dir):
    ctx = Context(spark, landing_dir)
    return market_cap_by_year(pr.year_end_close(pr.catchup_prices(ctx)),
                              st.balance_sheet_rows(ctx, items=["capital"])[0])


class FinancialRatioJob:
    """Writes the 30 ratios per (ticker, year), before cleaning, to
    ``financial_ratio``; the warehouse clean job scrubs them in one pass.

    Only tickers without stored ratios are computed unless ``refresh``, from the
    stored statement and price tables; a table that was never loaded is built
    from the landed replies, with prices through ``as_of``. Tickers without vendor
    ratio years are recorded in ``load_failures``. New rows carry the number ``run``.
    """

    def __init__(self, ctx: Context, warehouse: Warehouse, refresh: bool = False, as_of=pr.DEFAULT_AS_OF,
                 run: int | None = None):
        self.ctx, self.wh, self.refresh, self.as_of, self.number = ctx, warehouse, refresh, as_of, run

    def _inputs(self, todo: DataFrame, vendor: DataFrame) -> RatioInputs:
        def stored(name: str, schema) -> DataFrame:
            return self.wh.read(name, schema).join(todo, "ticker", "left_semi")

        def statement(name: str, build) -> DataFrame:
            return stored(name, STATEMENT_LINES) if self.wh.exists(name) else build()

        ctx = self.ctx
        if self.wh.exists("cash_flow_indirect") and self.wh.exists("cash_flow_direct"):
            cash_flow = stored("cash_flow_indirect", STATEMENT_LINES).unionByName(
                stored("cash_flow_direct", STATEMENT_LINES))
        else:
            cash_flow = st.cash_flow_all_rows(ctx, todo, items=CASH_FLOW_INPUTS)
        prices = (stored("daily_prices", DAILY_PRICES) if self.wh.exists("daily_prices")
                  else pr.catchup_prices(ctx, self.as_of, tickers=todo))
        return RatioInputs(
            ctx, balance=statement("balance_sheet", lambda: st.balance_sheet_rows(ctx, todo, BALANCE_INPUTS)[0]),
            income=statement("income_statement", lambda: st.income_statement_rows(ctx, todo, items=INCOME_INPUTS)),
            cash_flow=cash_flow, prices=prices, vendor=vendor)

    def run(self) -> DataFrame:
        held = self.wh.read("financial_ratio", FINANCIAL_RATIO)
        todo = materialize(self.ctx.spark, st.pending(self.ctx.universe_tickers(), held, self.refresh), "pending")
        vendor = vendor_ratio_rows(self.ctx, todo)
        failures = todo.join(vendor.select("ticker"), "ticker", "left_anti").select(
            F.lit("financial_ratio").alias("dataset"), "ticker", F.lit("no vendor ratio years").alias("error"))
        self.wh.append("load_failures", failures, ["dataset", "ticker", "error"])
        self.wh.replace_tickers("financial_ratio", FINANCIAL_RATIO, ratios(self._inputs(todo, vendor)), todo, run=self.number)
        return self.wh.read("financial_ratio", FINANCIAL_RATIO)
