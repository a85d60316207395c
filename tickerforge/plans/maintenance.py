"""Warehouse upkeep: quality checks, quarantine, cascade deletes, load status
and per-company export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import norm_ticker
from tickerforge.operators import quality
from tickerforge.operators.choose import latest_per_key
from tickerforge.operators.merge import delete_keys
from tickerforge.plans import prices as pr
from tickerforge.plans import quarterly as qt
from tickerforge.plans import statements as st
from tickerforge.plans.statements import Context
from tickerforge.plans.ratios import clean_ratio_values
from tickerforge.plans.universe import listing_rows, normalize_companies
from tickerforge.session import work_dir
from tickerforge.sources.schemas import DAILY_PRICES, FAILURES, FINANCIAL_RATIO, RATIO_COLUMNS, STATEMENT_LINES
from tickerforge.sources.warehouse import Warehouse, with_run, with_year

# Column rules of the company table: maximum lengths in characters.
COMPANY_MAX_LENGTHS = {"ticker": 10, "company_name": 300, "industry_name": 200}

LANDED_TICKER_COLUMNS = [("report_payloads", "ticker"), ("vendor_income", "cp"), ("vendor_ratios", "cp"),
                         ("quarter_payloads", "ticker"), ("quote_payloads", "ticker"), ("price_updates", "ticker")]


def check_primary_key_listing(ctx: Context) -> DataFrame:
    rows = ctx.landing.listing.withColumn("ticker", norm_ticker("symbol"))
    return quality.check_primary_key(rows, ["ticker", "snapshot"], "ticker").select("ticker", "snapshot", "row_count")


def check_foreign_keys(ctx: Context) -> DataFrame:
    out = None
    for table, col in LANDED_TICKER_COLUMNS:
        child = ctx.landing.table(table).select(norm_ticker(col).alias("ticker"))
        part = quality.check_foreign_key(child, ctx.universe_tickers(), "ticker", table)
        out = part if out is None else out.unionByName(part)
    return out


def check_company_columns(companies: DataFrame) -> DataFrame:
    return quality.check_columns(companies, "ticker", ["ticker"], COMPANY_MAX_LENGTHS)


def quarantine_failed_payloads(ctx: Context) -> DataFrame:
    parts = []
    for table, empty_fails in [("report_payloads", True), ("quote_payloads", True), ("quarter_payloads", False)]:
        df = ctx.landing.table(table).withColumn("ticker", norm_ticker("ticker"))
        parts.append(quality.split_usable(df, table, empty_fails)[1])
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def child_tables(ctx: Context) -> dict[str, DataFrame]:
    """The tables that refer to a company, as their loaders produce them."""
    return {
        "balance_sheet_load": st.balance_sheet_rows(ctx)[0],
        "income_statement_load": st.income_statement_rows(ctx),
        "cash_flow_indirect_load": st.cash_flow_rows(ctx, "indirect"),
        "cash_flow_direct_load": st.cash_flow_rows(ctx, "direct"),
        "quarterly_reports_load": qt.quarterly_reports(qt.quarterly_replies(ctx))[0],
        "price_catchup": pr.catchup_prices(ctx),
    }


def delisted_tickers(ctx: Context) -> DataFrame:
    """Companies with no listing row in the latest snapshot."""
    rows = listing_rows(ctx.landing.listing)
    latest = rows.agg(F.max("snapshot").alias("snapshot"))
    in_latest = rows.join(latest, "snapshot", "left_semi").select("ticker").distinct()
    return ctx.universe_tickers().join(in_latest, "ticker", "left_anti")


def cascade_delete_report(children: dict[str, DataFrame], delisted: DataFrame) -> DataFrame:
    """Rows each child table loses when the delisted companies are removed."""
    out = None
    for name, df in children.items():
        part = (df.join(delisted, "ticker", "left_semi").groupBy("ticker").agg(F.count("*").alias("rows_removed"))
                .select(F.lit(name).alias("table_name"), "ticker", "rows_removed"))
        out = part if out is None else out.unionByName(part)
    return out


class CascadeDeleteJob:
    """Removes companies and every dependent row from the stored tables. Only the
    ticker buckets and price years that hold rows of them are rewritten."""

    CHILDREN = ["balance_sheet", "income_statement", "cash_flow_indirect", "cash_flow_direct",
                "quarterly_reports", "financial_ratio"]
    PRICES = "daily_prices"

    def __init__(self, warehouse: Warehouse, schemas: dict):
        self.wh, self.schemas = warehouse, schemas

    def run(self, tickers: DataFrame) -> None:
        if self.wh.exists("companies"):
            current = self.wh.read("companies", self.schemas["companies"])
            self.wh.replace("companies", delete_keys(current, tickers, ["ticker"]))
        for name in self.CHILDREN:
            if self.wh.exists(name):
                self.wh.replace_tickers(name, self.schemas[name], None, tickers)
        if self.wh.exists(self.PRICES):
            stored = self.wh.read(self.PRICES, with_year(DAILY_PRICES))
            gone = stored.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
            # The years holding removed rows: a list bounded by the calendar.
            years = [r[0] for r in gone.select("year").distinct().collect()]
            if years:
                keep = delete_keys(stored.where(F.col("year").isin(years)), tickers, ["ticker"])
                self.wh.overwrite_partitions(self.PRICES, keep, "year", years)


class QuarantineJob:
    """Stores the replies that no loader can use in ``quarantine``, each once."""

    def __init__(self, ctx: Context, warehouse: Warehouse):
        self.ctx, self.wh = ctx, warehouse

    def run(self) -> DataFrame:
        self.wh.append("quarantine", quarantine_failed_payloads(self.ctx), ["source", "request_id", "reason"])
        return self.wh.read("quarantine", FAILURES)



def load_summary(ctx: Context) -> DataFrame:
    """Loaded, failed and pending companies per dataset."""
    universe = ctx.universe_tickers()
    rp = ctx.landing.report_payloads.withColumn("ticker", norm_ticker("ticker"))
    landed = {
        "balance": rp.where(F.col("report_type") == 1).select("ticker"),
        "cash_flow": rp.where(F.col("report_type").isin(3, 4)).select("ticker"),
        "income": ctx.landing.vendor_income.select(norm_ticker("cp").alias("ticker")),
        "quarterly": ctx.landing.quarter_payloads.select(norm_ticker("ticker").alias("ticker")),
        "prices": ctx.landing.quote_payloads.select(norm_ticker("ticker").alias("ticker")),
    }
    loaded = {
        "balance": st.balance_sheet_rows(ctx)[0],
        "cash_flow": st.cash_flow_all_rows(ctx),
        "income": st.income_statement_rows(ctx),
        "quarterly": qt.quarterly_reports(qt.quarterly_replies(ctx))[0],
        "prices": pr.price_backfill(ctx),
    }
    out = None
    for ds in landed:
        l_t = loaded[ds].select("ticker").distinct().withColumn("is_loaded", F.lit(True))
        f_t = landed[ds].distinct().withColumn("is_landed", F.lit(True))
        s = (universe.join(l_t, "ticker", "left").join(f_t, "ticker", "left")
             .select(F.lit(ds).alias("dataset"),
                     F.when(F.col("is_loaded"), "loaded").when(F.col("is_landed"), "failed")
                     .otherwise("pending").alias("status")))
        part = s.groupBy("dataset", "status").agg(F.count("*").alias("companies"))
        out = part if out is None else out.unionByName(part)
    return out


def export_dossier(ctx: Context, out_dir: str) -> DataFrame:
    """Write each company's sections partitioned by ticker, one folder per
    section, and return the manifest of rows written per ticker and section."""
    spark = ctx.spark
    cash = st.cash_flow_all_rows(ctx)
    prices = pr.price_history(pr.catchup_prices(ctx))
    sections = {
        "income": st.income_statement_rows(ctx),
        "balance": st.balance_sheet_rows(ctx)[0],
        "cash_flow": cash,
        "prices": prices.withColumn("date", F.date_format("date", "dd-MM-yyyy")),
    }
    manifest = None
    for name, df in sections.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.repartition("ticker").write.mode("errorifexists").partitionBy("ticker").parquet(path)
        written = spark.read.parquet(path).groupBy("ticker").agg(F.count("*").alias("row_count"))
        part = written.select("ticker", F.lit(name).alias("section"), "row_count")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def run_check_primary_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_primary_key_listing(Context(spark, landing_dir))


def run_check_foreign_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_foreign_keys(Context(spark, landing_dir))


def run_check_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_company_columns(Context(spark, landing_dir).universe)


def run_quarantine_failed_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quarantine_failed_payloads(Context(spark, landing_dir))


def run_cascade_delete_company(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return cascade_delete_report(child_tables(ctx), delisted_tickers(ctx))


def run_load_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load_summary(Context(spark, landing_dir))


def run_export_dossier(spark: SparkSession, landing_dir: str) -> DataFrame:
    return export_dossier(Context(spark, landing_dir), work_dir(spark, "export_dossier"))


# Warehouse-wide cleaning and validation ----------------------------------------

STATEMENT_TABLES = ["balance_sheet", "income_statement", "cash_flow_indirect", "cash_flow_direct"]


def normalize_statement_keys(df: DataFrame) -> DataFrame:
    """Ticker upper-trimmed, year as an integer (text years such as '2019.0' too)."""
    year = F.col("year").cast("string").try_cast("double").try_cast("int")
    return df.withColumns({"ticker": F.upper(F.trim("ticker")), "year": year})


def drop_invalid_years(df: DataFrame, as_of_year: int, first_year: int = 2019) -> DataFrame:
    return df.where(F.col("year").isNotNull() & F.col("year").between(first_year, as_of_year))


def dedup_keys(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key, without that column; rows with a NULL key part never match and are all kept."""
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else (null_key | c)
    keyed = latest_per_key(df.where(~null_key), keys, [order])
    return keyed.select(*df.columns).unionByName(df.where(null_key)).drop(order)


def last_load(df: DataFrame) -> DataFrame:
    """Of rows of one (ticker, year), those that the last load to store any has written."""
    newest = F.max("loaded_run").over(Window.partitionBy("ticker", "year"))
    return df.withColumn("newest", newest).where(F.col("loaded_run").eqNullSafe(F.col("newest"))).drop("newest")


class CleanWarehouseJob:
    """Normalizes keys, drops rows with invalid years, keeps what the last load stored for each
    company and year, and scrubs the ratio table, rewriting each stored table in one pass."""

    KEYS = {**{name: ["ticker", "year", "item"] for name in STATEMENT_TABLES}, "financial_ratio": ["ticker", "year"]}

    def __init__(self, warehouse: Warehouse, schemas: dict, as_of_year: int = 2026, base_year: int = 2019):
        self.wh, self.schemas, self.as_of_year, self.base_year = warehouse, schemas, as_of_year, base_year

    def run(self) -> list[str]:
        done = []
        if self.wh.exists("companies"):
            c = normalize_companies(self.wh.read_in_stored_order("companies", self.schemas["companies"]).drop("loaded_run"))
            self.wh.replace("companies", dedup_keys(c, ["ticker"], "stored_order"))
            done.append("companies")
        for name, keys in self.KEYS.items():
            if self.wh.exists(name):
                df = normalize_statement_keys(self.wh.read_in_stored_order(name, self.schemas[name]))
                df = dedup_keys(last_load(drop_invalid_years(df, self.as_of_year)), keys, "stored_order")
                self.wh.replace(name, clean_ratio_values(df, self.base_year) if name == "financial_ratio" else df)
                done.append(name)
        return done


def stored_values(wh: Warehouse) -> DataFrame:
    """All stored statement lines and ratios in one shape: ``table_name, ticker, year, item, value, loaded_run``."""
    out = wh.read("financial_ratio", with_run(FINANCIAL_RATIO)).unpivot(["ticker", "year", "loaded_run"], RATIO_COLUMNS, "item", "value")
    out = out.select(F.lit("financial_ratio").alias("table_name"), "ticker", "year", "item", "value", "loaded_run")
    for name in STATEMENT_TABLES:
        rows = wh.read(name, with_run(STATEMENT_LINES))
        out = out.unionByName(rows.select(F.lit(name).alias("table_name"), "ticker", "year", "item", "value", "loaded_run"))
    return out


def constraint_violations(values: DataFrame, companies: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """What would stop key, company and year constraints on the stored tables from being applied.

    ``values`` are ``stored_values``; all that one load stored of a company and year in a table is
    one stored row. One row per table, company, year and broken rule, with the number of stored rows.
    """
    stored = (values.select("table_name", "ticker", "year", "loaded_run").distinct()
              .groupBy("table_name", "ticker", "year").agg(F.count("*").alias("row_count"))
              .join(companies.select("ticker", F.lit(True).alias("known")).distinct(), "ticker", "left"))
    year = F.col("year")
    broken = {"primary_key": year.isNull() | (F.col("row_count") > 1), "foreign_key": F.col("known").isNull(),
              "year": F.coalesce(~year.between(2019, as_of_year), F.lit(False))}
    rules = F.filter(F.array(*[F.when(test, rule) for rule, test in broken.items()]), lambda r: r.isNotNull())
    return stored.select("table_name", "ticker", "year", F.explode(rules).alias("rule"), "row_count")


def validate_warehouse(tables: dict[str, DataFrame], as_of_year: int = 2026) -> DataFrame:
    """Key, reference, range and column rules over the stored tables, as one
    violations table ``(table_name, rule, ticker, detail)``."""
    out = []
    companies = tables.get("companies")
    keys = {"companies": ["ticker"], "balance_sheet": ["ticker", "year", "item"],
            "income_statement": ["ticker", "year", "item"], "cash_flow_indirect": ["ticker", "year", "item"],
            "cash_flow_direct": ["ticker", "year", "item"], "quarterly_reports": ["ticker", "year", "quarter"],
            "daily_prices": ["ticker", "date"], "financial_ratio": ["ticker", "year"]}
    for name, df in tables.items():
        k = keys[name]
        pk = quality.check_primary_key(df, k, "ticker")
        out.append(pk.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "ticker",
                             F.concat_ws("|", *[F.col(c).cast("string") for c in k], F.col("row_count").cast("string"))
                             .alias("detail")))
        if companies is not None and name != "companies":
            fk = quality.check_foreign_key(df.select("ticker"), companies, "ticker", name)
            out.append(fk.select("table_name", F.lit("foreign_key").alias("rule"), "ticker",
                                 F.col("row_count").cast("string").alias("detail")))
        if "year" in df.columns:
            bad = df.where(~F.coalesce(F.col("year").between(2019, as_of_year), F.lit(True)))
            out.append(bad.select(F.lit(name).alias("table_name"), F.lit("year_range").alias("rule"), "ticker",
                                  F.col("year").cast("string").alias("detail")).distinct())
        if "quarter" in df.columns:
            bad = df.where(~F.coalesce(F.col("quarter").between(1, 4), F.lit(True)))
            out.append(bad.select(F.lit(name).alias("table_name"), F.lit("quarter_range").alias("rule"), "ticker",
                                  F.col("quarter").cast("string").alias("detail")).distinct())
    if companies is not None:
        cols = check_company_columns(companies)
        out.append(cols.select(F.lit("companies").alias("table_name"),
                               F.concat_ws(":", "rule", "column_name").alias("rule"), "ticker",
                               F.col("length").cast("string").alias("detail")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


class ValidateWarehouseJob:
    """Writes the violations of every stored table to ``violations``."""

    def __init__(self, warehouse: Warehouse, schemas: dict, as_of_year: int = 2026):
        self.wh, self.schemas, self.as_of_year = warehouse, schemas, as_of_year

    def run(self) -> DataFrame:
        tables = {n: self.wh.read(n, s) for n, s in self.schemas.items() if self.wh.exists(n)}
        self.wh.replace("violations", validate_warehouse(tables, self.as_of_year))
        return self.spark_read()

    def spark_read(self) -> DataFrame:
        return self.wh.spark.read.parquet(self.wh.current_path("violations"))


# Reference SQL (DuckDB, tables registered as views under their names).
def _ticker_sql(c: str) -> str:
    return f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


CHECK_PRIMARY_KEY_SQL = f"""
WITH l AS (
  SELECT CASE WHEN t = '' THEN NULL ELSE t END AS ticker, snapshot
  FROM (SELECT {_ticker_sql('symbol')} AS t, snapshot FROM listing))
SELECT ticker, snapshot, count(*) AS row_count FROM l
GROUP BY ticker, snapshot HAVING count(*) > 1 OR ticker IS NULL
"""


def _foreign_key_sql() -> str:
    from tickerforge.plans.universe import COMPANY_UNIVERSE_SQL
    parts = []
    for table, col in LANDED_TICKER_COLUMNS:
        parts.append(f"""SELECT '{table}' AS table_name, x.t AS ticker, count(*) AS row_count
  FROM (SELECT {_ticker_sql(col)} AS t FROM {table}) x
  WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.ticker = x.t) GROUP BY x.t""")
    return f"WITH u AS ({COMPANY_UNIVERSE_SQL})\n" + "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()


def _check_columns_sql() -> str:
    from tickerforge.plans.universe import COMPANY_UNIVERSE_SQL
    return f"""WITH u AS ({COMPANY_UNIVERSE_SQL})
SELECT ticker, 'ticker' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM u WHERE ticker IS NULL
UNION ALL SELECT ticker, 'ticker', 'max_length', CAST(length(ticker) AS INTEGER) FROM u WHERE length(ticker) > 10
UNION ALL SELECT ticker, 'company_name', 'max_length', CAST(length(company_name) AS INTEGER) FROM u
  WHERE length(company_name) > 300
UNION ALL SELECT ticker, 'industry_name', 'max_length', CAST(length(industry_name) AS INTEGER) FROM u
  WHERE length(industry_name) > 200
"""


CHECK_COLUMNS_SQL = _check_columns_sql()
