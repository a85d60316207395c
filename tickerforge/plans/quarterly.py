"""Quarterly income replies: the raw store, the work list and their lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.columns import YEAR_QUARTER_VALUE, json_array_size, norm_ticker, parse_values
from tickerforge.operators.choose import latest_per_key
from tickerforge.operators.merge import delete_keys
from tickerforge.operators.reports import explode_items
from tickerforge.plans.statements import Context, income_statement_rows
from tickerforge.sources.schemas import QUARTERLY_REPORTS
from tickerforge.sources.warehouse import Warehouse

DEFAULT_AS_OF = dt.date(2026, 1, 6)
FIRST_YEAR = 2019
# The years and quarters the quarterly loader asks the vendor for.
GRID_YEARS = (2020, 2025)
QUARTERS = (1, 4)
QUARTER_KEYS = ["ticker", "year", "quarter"]


def range_violations(q: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per reply and failed rule: year outside 2019..year(as_of) or
    quarter outside 1..4. A NULL year or quarter passes its rule."""
    year_bad = ~F.coalesce(F.col("year").between(FIRST_YEAR, as_of.year), F.lit(True))
    quarter_bad = ~F.coalesce(F.col("quarter").between(*QUARTERS), F.lit(True))
    rules = F.array(F.when(year_bad, F.lit("year")), F.when(quarter_bad, F.lit("quarter")))
    return (q.dropDuplicates(["request_id"])
            .select("request_id", norm_ticker("ticker").alias("ticker"), "year", "quarter",
                    F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def quarterly_replies(ctx: Context) -> DataFrame:
    q = ctx.landing.quarter_payloads.withColumn("ticker", norm_ticker("ticker"))
    return q.join(ctx.universe_tickers(), "ticker", "left_semi")


def storable(replies: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Non-empty replies with a year and quarter in range, and the ones out of range."""
    non_empty = replies.where(~F.coalesce(json_array_size(F.col("data")) == 0, F.lit(False)))
    ok = F.col("year").between(FIRST_YEAR, as_of.year) & F.col("quarter").between(*QUARTERS)
    return non_empty.where(ok), non_empty.where(~ok)


def quarterly_reports(replies: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """(rows, violations): the latest non-empty reply per (ticker, year,
    quarter) in range, with its ``request_id``; out-of-range replies go to the violations output."""
    good, bad = storable(replies, as_of)
    # (fetched_at, request_id) identifies a reply; only copies tie.
    latest = latest_per_key(good, QUARTER_KEYS, ["fetched_at", "request_id"], cols=["data", "request_id"], unique_order=True)
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    return latest.select(*QUARTER_KEYS, "data", stamp.alias("inserted_at"), "request_id"), range_violations(bad, as_of)


def quarter_grid(tickers: DataFrame, years=GRID_YEARS) -> DataFrame:
    """Every quarter that the vendor is asked for, per ticker."""
    grid = tickers.select("ticker", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
    return grid.select("ticker", "year", F.explode(F.sequence(F.lit(QUARTERS[0]), F.lit(QUARTERS[1]))).alias("quarter"))


def missing_quarters(tickers: DataFrame, replies: DataFrame, years=GRID_YEARS) -> DataFrame:
    """Every (ticker, year, quarter) of the grid with no non-empty reply."""
    covered = replies.where(json_array_size(F.col("data")) >= 1).select(*QUARTER_KEYS)
    return delete_keys(quarter_grid(tickers, years), covered, QUARTER_KEYS)


def quarterly_income_lines(stored: DataFrame, templates, keys=QUARTER_KEYS) -> DataFrame:
    """One value per stored (ticker, year, quarter) and matched income line:
    the values element of that year and quarter, repeats averaged. ``keys``
    tells rows of ``stored`` apart that share a quarter."""
    items = explode_items(stored, "data", keys)
    line = templates.lookup("income", F.regexp_replace(F.col("name"), r"^\s+|\s+$", ""), False)
    items = (items.withColumn("line", line).where(F.col("line").isNotNull())
             .withColumn("item", templates.item_of("income", F.col("line"))))
    vals = parse_values(F.col("values"), YEAR_QUARTER_VALUE)
    match = F.filter(vals, lambda v: (v["year"] == F.col("year")) & (v["quarter"] == F.col("quarter")))
    items = items.withColumn("matched", match)
    cells = items.select(*keys, "item",
                         F.explode_outer(F.transform("matched", lambda v: F.nanvl(v["value"], F.lit(None).cast("double"))))
                         .alias("value"))
    return cells.groupBy(*keys, "item").agg(F.avg("value").alias("value"))


def income_reconciliation(yearly: DataFrame, quarterly_lines: DataFrame) -> DataFrame:
    """Each yearly income line beside the sum of its four quarters, which another vendor reports.

    ``quarters`` says how many of the four have a value; the sum and the difference need all.
    """
    value = F.col("value")
    sums = (quarterly_lines.where(F.col("quarter").between(*QUARTERS)).groupBy("ticker", "year", "item")
            .agg(F.count(value).cast("int").alias("quarters"), F.sum(value).alias("total")))
    complete = F.when(F.col("quarters") == QUARTERS[1], F.col("total"))
    return yearly.join(sums, ["ticker", "year", "item"], "left").select(
        "ticker", "year", "item", value.alias("yearly_value"), F.coalesce("quarters", F.lit(0)).alias("quarters"),
        complete.alias("quarterly_sum"), (value - complete).alias("difference"))


class QuarterlyReportsJob:
    """Upserts quarterly replies into ``quarterly_reports`` on (ticker, year,
    quarter). Quarters already stored are skipped unless ``refresh``; replaced
    rows get a fresh ``inserted_at``; rejected rows go to
    ``quarterly_violations``. With ``backlog``, only quarters that the vendor is
    asked for and the table lacks are loaded. New rows carry the number ``run``."""

    STORED = T.StructType(QUARTERLY_REPORTS.fields + [T.StructField("request_id", T.LongType())])

    def __init__(self, ctx: Context, warehouse: Warehouse, as_of=DEFAULT_AS_OF, refresh: bool = False,
                 backlog: bool = False, run: int | None = None):
        self.ctx, self.wh, self.as_of, self.refresh, self.backlog, self.number = ctx, warehouse, as_of, refresh, backlog, run

    def work_list(self) -> DataFrame:
        """The quarters that the vendor is asked for and the stored table lacks."""
        return delete_keys(quarter_grid(self.ctx.universe_tickers()), self.wh.read("quarterly_reports", QUARTERLY_REPORTS), QUARTER_KEYS)

    def run(self) -> DataFrame:
        replies = quarterly_replies(self.ctx)
        if self.backlog:
            replies = replies.join(self.work_list(), QUARTER_KEYS, "left_semi")
        elif not self.refresh:
            replies = delete_keys(replies, self.wh.read("quarterly_reports", QUARTERLY_REPORTS), QUARTER_KEYS)
        rows, violations = quarterly_reports(replies, self.as_of)
        self.wh.append("quarterly_violations", violations, ["request_id", "rule"])
        self.wh.replace_tickers("quarterly_reports", self.STORED, rows, rows.select(*QUARTER_KEYS), QUARTER_KEYS, self.number)
        return self.wh.read("quarterly_reports", QUARTERLY_REPORTS)


def run_quarterly_reports_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quarterly_reports(quarterly_replies(Context(spark, landing_dir)))[0].drop("request_id")


def run_check_ranges(spark: SparkSession, landing_dir: str) -> DataFrame:
    return range_violations(Context(spark, landing_dir).landing.quarter_payloads)


def run_missing_quarters(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return missing_quarters(ctx.universe_tickers(), ctx.landing.quarter_payloads.withColumn("ticker", norm_ticker("ticker")))


def run_quarterly_income_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    stored, _ = quarterly_reports(quarterly_replies(ctx))
    return quarterly_income_lines(stored, ctx.templates)


def run_income_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    stored, _ = quarterly_reports(quarterly_replies(ctx))
    return income_reconciliation(income_statement_rows(ctx), quarterly_income_lines(stored, ctx.templates))


# Reference SQL (DuckDB, tables registered as views under their names).
CHECK_RANGES_SQL = """
WITH q AS (
  SELECT DISTINCT request_id, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, year, quarter
  FROM quarter_payloads)
SELECT request_id, ticker, year, quarter, 'year' AS rule FROM q WHERE year NOT BETWEEN 2019 AND 2026
UNION ALL
SELECT request_id, ticker, year, quarter, 'quarter' FROM q WHERE quarter NOT BETWEEN 1 AND 4
"""
