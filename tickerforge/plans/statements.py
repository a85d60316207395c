"""Yearly statements: balance sheet, income statement and both cash-flow methods,
loaded into one long shape ``(ticker, statement, year, item, position, value)``.

Every loader works on all pending tickers at once. Reply choice runs on reply
metadata only; the chosen payloads are then picked with a semi join (AQE
broadcasts the chosen keys when small) and parsed in place; only the chosen
replies' items are then shuffled, once, by ticker.
"""

from __future__ import annotations

import copy
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import nan_to_null, norm_ticker
from tickerforge.operators.choose import first_non_null, latest_per_key, one_copy
from tickerforge.operators.reports import (conform, explode_items, explode_values, number_repeats,
                                           reply_status, usable)
from tickerforge.plans.universe import company_universe
from tickerforge.session import materialize
from tickerforge.sources.landing import Landing
from tickerforge.sources.schemas import STATEMENT_LINES
from tickerforge.sources.templates import Templates, load_templates, sql_literal
from tickerforge.sources.warehouse import Warehouse

# Vendor report types of the yearly statement replies.
BALANCE, DIRECT_CASH_FLOW, INDIRECT_CASH_FLOW = 1, 3, 4
# Years the income statement keeps.
INCOME_YEARS = (2019, 2024)


class Context:
    """Inputs most jobs share: landed tables, templates and the universe. With
    ``landed_by``, jobs see only what had landed by the end of that day."""

    def __init__(self, spark: SparkSession, landing_dir: str, landed_by: dt.date | None = None):
        self.spark = spark
        self.landing = Landing(spark, landing_dir, landed_by)
        self._templates = None
        self._universe = None

    def over(self, companies: DataFrame | None = None, **tables: DataFrame) -> Context:
        """The same templates and companies (or the given ones) over other frames for some landed tables."""
        other = copy.copy(self)
        other._templates, other._universe = self.templates, self.universe if companies is None else companies
        other.landing = Landing(self.spark, self.landing.root, self.landing.landed_by, {**self.landing.tables, **tables})
        return other

    @property
    def templates(self) -> Templates:
        """The templates, read once per context."""
        if self._templates is None:
            self._templates = load_templates(self.landing.statement_templates)
        return self._templates

    @property
    def universe(self) -> DataFrame:
        if self._universe is None:
            self._universe = company_universe(self.landing.listing, self.landing.exchange_members)
        return self._universe

    def universe_tickers(self) -> DataFrame:
        return self.universe.select("ticker")


def pending(tickers: DataFrame, target: DataFrame | None, refresh: bool) -> DataFrame:
    """Tickers to load: all of them on refresh, else those not yet stored."""
    if target is None or refresh:
        return tickers
    return tickers.join(target.select("ticker").distinct(), "ticker", "left_anti")


def statement_payloads(ctx: Context, report_types, tickers: DataFrame | None = None) -> DataFrame:
    """Landed statement replies of the given types for the given tickers."""
    p = (ctx.landing.report_payloads.where(F.col("report_type").isin(list(report_types)))
         .withColumn("ticker", norm_ticker("ticker")))
    return p.join(tickers if tickers is not None else ctx.universe_tickers(), "ticker", "left_semi")


def choose_replies(payloads: DataFrame, prefer_type: int | None = None) -> DataFrame:
    """Per ticker the latest usable reply (largest fetched_at, then request_id);
    with ``prefer_type``, a usable reply of that type beats any other type."""
    status = reply_status(payloads).where("usable")
    order = [F.col("fetched_at"), F.col("request_id")]
    if prefer_type is not None:
        order = [F.col("report_type") == prefer_type] + order
    return latest_per_key(status, ["ticker"], order, cols=["request_id", "report_type", "fetched_at"])


def chosen_items(payloads: DataFrame, chosen: DataFrame, repeated=()) -> DataFrame:
    """One row per item of each chosen reply, with numbered trimmed labels.
    Copies of a reply are harmless: they average to the same cells."""
    picked = payloads.join(chosen.select("ticker", "request_id"), ["ticker", "request_id"], "left_semi")
    items = explode_items(picked, "data", ["ticker", "request_id", "report_type"])
    return number_repeats(items, ["ticker", "request_id"], repeated)


def failed_tickers(payloads: DataFrame, chosen: DataFrame, dataset: str) -> DataFrame:
    """Tickers with landed replies but no usable one, with the reason."""
    return (payloads.select("ticker").distinct()
            .join(chosen.select("ticker"), "ticker", "left_anti")
            .select(F.lit(dataset).alias("dataset"), "ticker",
                    F.lit("no usable reply").alias("error")))


# Balance sheet -------------------------------------------------------------

def repeated_balance_labels(templates: Templates) -> list[str]:
    """Labels that recur under several asset classes: template labels ``X_k``."""
    out = []
    for ln in templates.statement("balance"):
        m = re.match(r"^(.*)_[0-9]+$", ln.label.strip())
        if m and m.group(1) not in out:
            out.append(m.group(1))
    return out


def balance_rows_from_payloads(payloads: DataFrame, templates: Templates,
                               items=None) -> tuple[DataFrame, DataFrame]:
    """(balance lines, chosen reply keys) from balance replies of known tickers;
    ``items`` limits the lines returned (kept years do not change)."""
    chosen = choose_replies(payloads)
    reply_items = chosen_items(payloads, chosen, repeated_balance_labels(templates))
    long = explode_values(reply_items, ["ticker"])
    long = long.select("ticker", "year", "value",
                       templates.lookup("balance", F.col("label"), False).alias("line"))
    rows = conform(long.where(F.col("line").isNotNull()), templates, "balance", keep_years="with_values",
                   items=items)
    return rows, chosen


def balance_sheet_rows(ctx: Context, tickers: DataFrame | None = None,
                       items=None) -> tuple[DataFrame, DataFrame]:
    """(balance lines, failed tickers) for ``tickers`` (default: the universe)."""
    payloads = statement_payloads(ctx, [BALANCE], tickers)
    rows, chosen = balance_rows_from_payloads(payloads, ctx.templates, items)
    return rows, failed_tickers(payloads, chosen, "balance")


def balance_sheet_history(ctx: Context, tickers: DataFrame | None = None) -> DataFrame:
    """All usable balance replies of a ticker merged value by value.

    Each value is the newest reply's that has one, with that reply's id, so a later
    reply adds years and lines but never erases any. A reply's own cells are made as
    for a load of that reply alone. Replies of one ticker are few, but their text is
    read only once, and averaged cells are combined before the shuffle.
    """
    t = ctx.templates
    payloads = statement_payloads(ctx, [BALANCE], tickers).where(usable(F.col("data")))
    reply = ["ticker", "request_id", "fetched_at"]
    items = number_repeats(explode_items(payloads, "data", reply), ["ticker", "request_id"], repeated_balance_labels(t))
    cells = (explode_values(items, reply)
             .select(*reply, "year", "value", t.lookup("balance", F.col("label"), False).alias("line"))
             .where("year IS NOT NULL AND line IS NOT NULL").groupBy(*reply, "year", "line").agg(F.avg("value").alias("value")))
    newest = [-F.unix_micros(F.col("fetched_at").cast("timestamp")), -F.col("request_id")]
    merged = first_non_null(cells, ["ticker", "year", "line"], "value", newest, cols=["request_id"]).where("value IS NOT NULL")
    # At most one entry for each template line.
    per_year = merged.groupBy("ticker", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("line", F.struct("value", "request_id")))).alias("m"))
    lines = per_year.select("ticker", "year", "m", F.explode(t.lines_array("balance")).alias("l"))
    found = F.try_element_at("m", F.col("l.position"))
    return lines.select("ticker", F.col("year").cast("int"), "l.item", "l.position", found["value"].alias("value"),
                        found["request_id"].alias("source_request_id"))


# Income statement ----------------------------------------------------------

def income_supply(templates: Templates, columns: list[str]) -> dict[int, str]:
    """Line position to the vendor column that supplies it (first in column order)."""
    folded = templates.folded_to_position("income")
    out: dict[int, str] = {}
    for c in columns:
        pos = folded.get(c)
        if pos is not None and pos not in out:
            out[pos] = c
    return out


def income_statement_rows(ctx: Context, tickers: DataFrame | None = None,
                          years=INCOME_YEARS, items=None) -> DataFrame:
    """Income lines per kept (ticker, year); ``items`` limits the lines, and
    with them the vendor columns read."""
    t = ctx.templates
    vi = ctx.landing.vendor_income.where(F.col("nam").between(*years))
    supply = income_supply(t, vi.columns)
    lines_used = [ln for ln in t.statement("income") if items is None or ln.item in items]
    supply = {p: c for p, c in supply.items() if any(ln.position == p for ln in lines_used)}
    vi = (vi.withColumn("ticker", norm_ticker("cp"))
          .join(tickers if tickers is not None else ctx.universe_tickers(), "ticker", "left_semi"))
    latest = latest_per_key(vi, ["ticker", "nam"], ["fetched_at", "cp"], cols=sorted(set(supply.values())))
    def value(ln):
        if ln.position not in supply:
            return "CAST(NULL AS DOUBLE)"
        return f"nanvl(CAST(`{supply[ln.position]}` AS DOUBLE), CAST(NULL AS DOUBLE))"

    lines = F.expr("array(" + ", ".join(
        f"named_struct('position', {ln.position}, 'item', {sql_literal(ln.item)}, 'value', {value(ln)})"
        for ln in lines_used) + ")")
    return (latest.select("ticker", F.col("nam").alias("year"), F.explode(lines).alias("l"))
            .select("ticker", F.lit("income").alias("statement"), F.col("year").cast("int"),
                    "l.item", "l.position", F.col("l.value").cast("double").alias("value")))


def income_statement_wide(income_long: DataFrame, templates: Templates) -> DataFrame:
    """One row per (ticker, year), one column per income line in template order."""
    items = templates.items("income")
    return (income_long.groupBy("ticker", "year")
            .agg(*[F.max(F.when(F.col("item") == i, F.col("value"))).alias(i) for i in items]))


# Cash flow -----------------------------------------------------------------

def cash_flow_markers(templates: Templates) -> tuple[str, str]:
    """Labels that identify the method: the first line after each section header."""
    return (templates.line_at("cash_flow_direct", 2).label.strip(),
            templates.line_at("cash_flow_indirect", 2).label.strip())


def routed_cash_flow_replies(ctx: Context, tickers: DataFrame | None = None):
    """Items of each ticker's chosen cash-flow reply (usable type 4, else
    type 3) with the reply's method, found from its marker labels."""
    direct_marker, indirect_marker = cash_flow_markers(ctx.templates)
    payloads = statement_payloads(ctx, [DIRECT_CASH_FLOW, INDIRECT_CASH_FLOW], tickers)
    chosen = choose_replies(payloads, prefer_type=INDIRECT_CASH_FLOW)
    items = chosen_items(payloads, chosen)
    # Per-reply flags over the ticker partitioning the items already have.
    reply = Window.partitionBy("ticker", "request_id")
    has_direct = F.max((F.col("label") == direct_marker).cast("int")).over(reply)
    has_indirect = F.max((F.col("label") == indirect_marker).cast("int")).over(reply)
    method = (F.when(has_direct == 1, "direct").when(has_indirect == 1, "indirect").otherwise("unknown"))
    return items.withColumn("method", method), payloads, chosen


def cash_flow_routing(ctx: Context) -> DataFrame:
    routed, _, _ = routed_cash_flow_replies(ctx)
    return routed.groupBy("ticker").agg(F.first("report_type").alias("report_type"),
                                        F.first("method").alias("method"),
                                        F.first("request_id").alias("request_id"))


CASH_FLOW_STATEMENTS = {"direct": "cash_flow_direct", "indirect": "cash_flow_indirect"}


def cash_flow_all_rows(ctx: Context, tickers: DataFrame | None = None, items=None) -> DataFrame:
    """Lines of both cash-flow methods from one parse: each ticker's chosen
    reply is conformed to the template of its method (unknown replies drop)."""
    routed, _, _ = routed_cash_flow_replies(ctx, tickers)
    routed = routed.where(F.col("method").isin(list(CASH_FLOW_STATEMENTS)))
    long = explode_values(routed, ["ticker", "method"])
    t = ctx.templates
    line = (F.when(F.col("method") == "direct", t.lookup("cash_flow_direct", F.col("label")))
            .otherwise(t.lookup("cash_flow_indirect", F.col("label"))))
    long = long.select("ticker", "method", "year", "value", line.alias("line"))
    return conform(long, t, CASH_FLOW_STATEMENTS, keep_years="all", items=items)


def cash_flow_rows(ctx: Context, method: str, tickers: DataFrame | None = None, items=None) -> DataFrame:
    """Lines of the tickers whose chosen reply uses ``method``."""
    statement = CASH_FLOW_STATEMENTS[method]
    routed, _, _ = routed_cash_flow_replies(ctx, tickers)
    mine = routed.where(F.col("method") == method)
    long = explode_values(mine, ["ticker"])
    long = long.select("ticker", "year", "value",
                       ctx.templates.lookup(statement, F.col("label")).alias("line"))
    return conform(long, ctx.templates, statement, keep_years="all", items=items)


def unknown_cash_flow_tickers(ctx: Context) -> DataFrame:
    """Tickers whose chosen cash-flow reply has neither method's marker line."""
    routed, _, _ = routed_cash_flow_replies(ctx)
    return (routed.where(F.col("method") == "unknown")
            .groupBy("ticker").agg(F.first("request_id").alias("request_id"),
                                   F.first("report_type").alias("report_type")))


def load_failures(ctx: Context) -> DataFrame:
    """Per dataset, universe tickers with landed statement replies of which
    none is usable: what the loaders record and skip."""
    balance = failed_tickers(*_payloads_and_choice(ctx, [BALANCE]), "balance")
    cash = failed_tickers(*_payloads_and_choice(ctx, [DIRECT_CASH_FLOW, INDIRECT_CASH_FLOW], INDIRECT_CASH_FLOW),
                          "cash_flow")
    return balance.unionByName(cash)


def _payloads_and_choice(ctx: Context, types, prefer=None):
    payloads = statement_payloads(ctx, types)
    return payloads, choose_replies(payloads, prefer_type=prefer)


# Raw unnesting and restatements -----------------------------------------------

def parse_report_payloads(payloads: DataFrame) -> DataFrame:
    """Every JSON-array reply unnested to one row per item and values element;
    labels exactly as given."""
    p = one_copy(payloads, "request_id").withColumn("ticker", norm_ticker("ticker"))
    items = explode_items(p, "data", ["request_id", "ticker", "report_type"]).withColumnRenamed("name", "label")
    return explode_values(items, ["request_id", "ticker", "report_type"]).select(
        "request_id", "ticker", "report_type", F.col("item_index").cast("int"),
        F.col("value_index").cast("int"), "label", "year", "value")


def restated_statement_lines(payloads: DataFrame) -> DataFrame:
    """Balance cells whose value differs between a ticker's previous and latest
    usable reply (NULL against a number differs; NULL against NULL does not)."""
    p = payloads.where(F.col("report_type") == BALANCE).withColumn("ticker", norm_ticker("ticker"))
    status = reply_status(p).where("usable").dropDuplicates(["request_id"])
    # Rank replies per ticker on metadata alone (a handful per ticker).
    w = Window.partitionBy("ticker").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    ranked = status.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 2)
    # Copies of a reply average to the same cells, so only the reply keys
    # are deduplicated; the payload text is not shuffled for it.
    picked = p.join(ranked.select("request_id", "rk"), "request_id")
    items = number_repeats(explode_items(picked, "data", ["ticker", "rk"]), ["ticker", "rk"], [])
    long = explode_values(items, ["ticker", "rk"]).where(F.col("year").isNotNull())
    cells = long.groupBy("ticker", "rk", "year", "label").agg(F.avg("value").alias("value"))
    new = cells.where("rk = 1").select("ticker", "year", "label", F.col("value").alias("new_value"))
    old = cells.where("rk = 2").select("ticker", "year", "label", F.col("value").alias("old_value"))
    both = old.join(new, ["ticker", "year", "label"])
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "ticker", "year", "label", "old_value", "new_value")


# Jobs ------------------------------------------------------------------------

class StatementLoadJob:
    """Loads one statement into the warehouse for pending tickers.

    Tickers already stored are skipped unless ``refresh``; all stored rows of
    each loaded ticker are replaced at once, also when its new reply gives none,
    and only the buckets of loaded tickers are rewritten; tickers whose replies are all
    unusable (or, for income, hold no kept year) are recorded in
    ``load_failures`` and the others still load. The indirect cash-flow load
    also lists tickers whose chosen reply has no known method marker in
    ``cash_flow_unknown``.
    """

    TABLES = {"balance": "balance_sheet", "income": "income_statement",
              "cash_flow_indirect": "cash_flow_indirect", "cash_flow_direct": "cash_flow_direct"}

    def __init__(self, ctx: Context, warehouse: Warehouse, statement: str, refresh: bool = False):
        self.ctx, self.wh, self.statement, self.refresh = ctx, warehouse, statement, refresh

    def run(self) -> DataFrame:
        table = self.TABLES[self.statement]
        target = self.wh.read(table, STATEMENT_LINES)
        loaded = target
        if self.statement.startswith("cash_flow"):
            # A ticker is in at most one cash-flow table: it is pending only
            # when neither method holds it.
            other = self.TABLES["cash_flow_direct" if self.statement.endswith("indirect") else "cash_flow_indirect"]
            loaded = target.unionByName(self.wh.read(other, STATEMENT_LINES))
        todo = materialize(self.ctx.spark, pending(self.ctx.universe_tickers(), loaded, self.refresh), "pending")
        moved = None
        if self.statement == "balance":
            payloads = statement_payloads(self.ctx, [BALANCE], todo)
            rows, replaced = balance_rows_from_payloads(payloads, self.ctx.templates)
            failures = failed_tickers(payloads, replaced, "balance")
        elif self.statement == "income":
            rows = income_statement_rows(self.ctx, todo)
            landed = (self.ctx.landing.vendor_income.select(norm_ticker("cp").alias("ticker"))
                      .join(todo, "ticker", "left_semi").distinct())
            replaced = landed
            failures = (landed.join(rows.select("ticker").distinct(), "ticker", "left_anti")
                        .select(F.lit("income").alias("dataset"), "ticker",
                                F.lit("no rows in the kept years").alias("error")))
        else:
            method = self.statement.split("_")[-1]
            rows = cash_flow_rows(self.ctx, method, todo)
            routed, payloads, chosen = routed_cash_flow_replies(self.ctx, todo)
            failures = failed_tickers(payloads, chosen, "cash_flow")
            # A newer reply may have changed the method: such tickers leave the table they were in.
            known = routed.where(F.col("method").isin("direct", "indirect")).select("ticker", "method").distinct()
            replaced = materialize(self.ctx.spark, known, "cash-flow-methods")
            moved = (replaced.where(F.col("method") == method)
                     .join(self.wh.read(other, STATEMENT_LINES).select("ticker"), "ticker", "left_semi"))
            if method == "indirect":
                unknown = routed.where(F.col("method") == "unknown").select("ticker", "request_id").distinct()
                self.wh.append("cash_flow_unknown", unknown, ["ticker", "request_id"])
        self.wh.append("load_failures", failures, ["dataset", "ticker", "error"])
        if moved is not None:
            self.wh.replace_tickers(other, STATEMENT_LINES, None, moved)
        self.wh.replace_tickers(table, STATEMENT_LINES, rows, replaced)
        return self.wh.read(table, STATEMENT_LINES)


def run_cash_flow_unknown(spark: SparkSession, landing_dir: str) -> DataFrame:
    return unknown_cash_flow_tickers(Context(spark, landing_dir))


def run_load_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load_failures(Context(spark, landing_dir))


def run_balance_sheet_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    return balance_sheet_rows(Context(spark, landing_dir))[0]


def run_balance_sheet_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return balance_sheet_history(Context(spark, landing_dir))


def run_income_statement_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    return income_statement_rows(Context(spark, landing_dir))


def run_cash_flow_indirect_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cash_flow_rows(Context(spark, landing_dir), "indirect")


def run_cash_flow_direct_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cash_flow_rows(Context(spark, landing_dir), "direct")


def run_cash_flow_routing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cash_flow_routing(Context(spark, landing_dir))


def run_income_statement_wide(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return income_statement_wide(income_statement_rows(ctx), ctx.templates)


def run_parse_report_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    return parse_report_payloads(Landing(spark, landing_dir).report_payloads)


def run_restated_statement_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return restated_statement_lines(Landing(spark, landing_dir).report_payloads)

