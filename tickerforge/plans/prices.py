"""Daily prices: backfill from quote replies, catch-up from arriving bars, and
the reports read from the price table.

Scale notes. The quote feed has one hot ticker that is polled far more than
any other; every per-bar choice below groups on (ticker, date), never on the
ticker alone, and uses ``max_by`` so map-side partial aggregation collapses the
hot key's repeats before the shuffle. Date filters are also applied to the raw
``date`` text so Parquet statistics can skip row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.columns import (array_text, date10, json_elements, norm_ticker, pg_number_mask,
                                           round_half_away_long)
from tickerforge.operators.choose import latest_per_key, one_copy
from tickerforge.operators.merge import insert_if_absent, upsert
from tickerforge.plans.statements import Context
from tickerforge.session import materialize
from tickerforge.sources.schemas import DAILY_PRICES, QUOTE_REPLIES, QUOTE_STAGING
from tickerforge.sources.warehouse import Warehouse, with_year

BAR = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("priceOpen", T.DoubleType()),
    T.StructField("priceHigh", T.DoubleType()),
    T.StructField("priceLow", T.DoubleType()),
    T.StructField("priceClose", T.DoubleType()),
    T.StructField("totalVolume", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

DEFAULT_BACKFILL_START = dt.date(2020, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 1, 6)
DEFAULT_HISTORY_START = dt.date(2019, 1, 1)
DEFAULT_TODAY = dt.date(2025, 12, 31)
DEFAULT_LOOKUP_DAY = dt.date(2025, 5, 30)


def _is_array(data) -> F.Column:
    return json_elements(data).isNotNull()


def parse_bars(data, schema=BAR) -> F.Column:
    """Bars of a reply; NULL unless the text is a JSON array."""
    return F.from_json(array_text(data), T.ArrayType(schema))


def flatten_quotes(quotes: DataFrame) -> DataFrame:
    """Every JSON-array reply as typed bars, one row per array element."""
    q = one_copy(quotes, "request_id").select(
        "request_id", norm_ticker("ticker").alias("ticker"), parse_bars("data").alias("bars"))
    return q.select("request_id", "ticker", F.posexplode("bars").alias("pos", "b")).select(
        "request_id", F.col("pos").cast("int"), "ticker", date10(F.col("b.date")).alias("date"),
        F.col("b.priceOpen").alias("open"), F.col("b.priceHigh").alias("high"),
        F.col("b.priceLow").alias("low"), F.col("b.priceClose").alias("close"),
        F.col("b.totalVolume").alias("total_volume"), F.col("b.volume").alias("volume"))


def universe_quotes(ctx: Context, tickers: DataFrame | None = None) -> DataFrame:
    q = ctx.landing.quote_payloads.withColumn("ticker", norm_ticker("ticker"))
    return q.join(tickers if tickers is not None else ctx.universe_tickers(), "ticker", "left_semi")


def latest_quote_replies(quotes: DataFrame) -> DataFrame:
    """Per ticker the latest reply key (largest fetched_at, then request_id)."""
    return latest_per_key(quotes.select("ticker", "request_id", "fetched_at"), ["ticker"],
                          ["fetched_at", "request_id"], cols=["request_id", "fetched_at"])


def backfill_bars(quotes: DataFrame, start=DEFAULT_BACKFILL_START) -> tuple[DataFrame, DataFrame]:
    """(bars, quarantined) from each ticker's latest reply. A date repeated
    inside a reply keeps the bar earlier in the array."""
    chosen = latest_quote_replies(quotes)
    # Copies of the chosen reply give identical bars, which the per-date
    # choice below collapses, so the payload text is not deduplicated.
    picked = quotes.join(chosen.select("ticker", "request_id"), ["ticker", "request_id"], "left_semi")
    bars = (picked.select("ticker", F.posexplode(parse_bars("data")).alias("pos", "b"))
            .select("ticker", "pos", date10(F.col("b.date")).alias("date"),
                    F.col("b.priceOpen").alias("open"), F.col("b.priceHigh").alias("high"),
                    F.col("b.priceLow").alias("low"), F.col("b.priceClose").alias("close"),
                    round_half_away_long(F.col("b.totalVolume")).alias("volume"))
            .where(F.col("date") >= F.lit(start)))
    first = latest_per_key(bars, ["ticker", "date"], [-F.col("pos")],
                           cols=["open", "high", "low", "close", "volume"])
    quarantined = picked.where(~_is_array("data")).select(
        F.lit("quote_payloads").alias("source"), "request_id", "ticker",
        F.lit("not_array").alias("reason")).dropDuplicates(["request_id"])
    return first.select(*DAILY_PRICES.names), quarantined


def price_backfill(ctx: Context, target: DataFrame | None = None, start=DEFAULT_BACKFILL_START) -> DataFrame:
    """The price table after inserting absent keys of the backfill."""
    bars, _ = backfill_bars(universe_quotes(ctx), start)
    if target is None:
        return bars
    return insert_if_absent(target, bars, ["ticker", "date"])


def latest_date(prices: DataFrame):
    """The latest stored date over all tickers (NULL when empty): one scalar."""
    return prices.agg(F.max("date").alias("latest_date"))


def catchup_bars(updates: DataFrame, tickers: DataFrame, lo, hi=None) -> DataFrame:
    """Winning bar per (ticker, date) with lo <= date <= hi: largest received_at,
    then request_id, then pos. Identical re-sent rows change nothing."""
    u = updates
    # Text filters on the raw ISO date let Parquet skip row groups; the exact
    # filter on the parsed date follows.
    u = u.where(F.col("date") >= F.lit(lo.isoformat()))
    if hi is not None:
        u = u.where(F.col("date") < F.lit((hi + dt.timedelta(days=1)).isoformat()))
    u = u.withColumn("ticker", norm_ticker("ticker")).withColumn("day", date10(F.col("date")))
    u = u.where(F.col("day") >= F.lit(lo))
    if hi is not None:
        u = u.where(F.col("day") <= F.lit(hi))
    u = u.join(tickers, "ticker", "left_semi")
    return latest_per_key(
        u.select("ticker", F.col("day").alias("date"), "received_at", "request_id", "pos",
                 "priceOpen", "priceHigh", "priceLow", "priceClose", "volume"),
        ["ticker", "date"], ["received_at", "request_id", "pos"],
        cols=["received_at", "request_id", "pos", "priceOpen", "priceHigh", "priceLow", "priceClose", "volume"],
        unique_order=True)


def apply_catchup(prices: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert winners into the price table: stored keys take open, high, close and
    volume (NULLs overwrite) and keep low; new keys get all five. Winners are
    dated from the latest stored date on, so older rows match none of them and
    stay as they are, and ``prices`` is read only once."""
    src = winners.select("ticker", "date", F.col("priceOpen").alias("open"),
                         F.col("priceHigh").alias("high"), F.col("priceLow").alias("low"),
                         F.col("priceClose").alias("close"),
                         round_half_away_long(F.col("volume")).alias("volume"))
    return upsert(prices, src, ["ticker", "date"], update_cols=["open", "high", "close", "volume"])


def price_catchup(ctx: Context, prices: DataFrame, as_of=DEFAULT_AS_OF, lo=None) -> DataFrame:
    """The price table after catching up from the latest stored date through
    ``as_of``; unchanged when the table is empty or already current. ``lo``,
    when known, is that latest date; otherwise it is read from ``prices``."""
    if lo is None:
        lo = latest_date(prices).first()["latest_date"]
    if lo is None or lo >= as_of:
        return prices
    winners = catchup_bars(ctx.landing.price_updates, ctx.universe_tickers(), lo, as_of)
    return apply_catchup(prices, winners)


DATE_ONLY = T.StructType([T.StructField("date", T.StringType())])


def backfill_latest_date(quotes: DataFrame, start=DEFAULT_BACKFILL_START):
    """The latest date a backfill from ``quotes`` stores, reading only the
    ``date`` field of each ticker's latest reply: the same value as the
    maximum over ``backfill_bars``, without typing every bar."""
    chosen = latest_quote_replies(quotes)
    picked = quotes.join(chosen.select("ticker", "request_id"), ["ticker", "request_id"], "left_semi")
    dates = (picked.select(F.explode(parse_bars("data", DATE_ONLY)).alias("b"))
             .select(date10(F.col("b.date")).alias("date")).where(F.col("date") >= F.lit(start)))
    return dates.agg(F.max("date")).first()[0]


def catchup_prices(ctx: Context, as_of=DEFAULT_AS_OF, tickers: DataFrame | None = None) -> DataFrame:
    """Backfill, then catch-up: the price table the reports read. The backfill is
    written once, and both its latest date and its rows are read from there. With
    ``tickers``, only their rows are built; the catch-up still starts at the latest
    date that the backfill stores for any ticker."""
    if tickers is None:
        tickers = ctx.universe_tickers()
        bars = materialize(ctx.spark, backfill_bars(universe_quotes(ctx))[0], "backfill")
        lo = latest_date(bars).first()[0]
    else:
        lo = backfill_latest_date(universe_quotes(ctx))
        bars, _ = backfill_bars(universe_quotes(ctx, tickers))
    if lo is None or lo >= as_of:
        return bars
    return apply_catchup(bars, catchup_bars(ctx.landing.price_updates, tickers, lo, as_of))


def upsert_prices_today(ctx: Context, prices: DataFrame, day=DEFAULT_TODAY) -> DataFrame:
    """Same-day update: each ticker's first quote (smallest pos) of its latest
    reply for ``day``; stored keys change only close and volume."""
    day_text = day.isoformat()
    u = (ctx.landing.price_updates
         .where((F.col("date") >= F.lit(day_text)) & (F.col("date") < F.lit((day + dt.timedelta(days=1)).isoformat())))
         .withColumn("ticker", norm_ticker("ticker"))
         .where(date10(F.col("date")) == F.lit(day))
         .join(ctx.universe_tickers(), "ticker", "left_semi"))
    first = latest_per_key(u, ["ticker"], ["received_at", "request_id", -F.col("pos")],
                           cols=["priceOpen", "priceHigh", "priceLow", "priceClose", "volume"], unique_order=True)
    src = first.select("ticker", F.lit(day).alias("date"), F.col("priceOpen").alias("open"),
                       F.col("priceHigh").alias("high"), F.col("priceLow").alias("low"),
                       F.col("priceClose").alias("close"), round_half_away_long(F.col("volume")).alias("volume"))
    return upsert(prices, src, ["ticker", "date"], update_cols=["close", "volume"])


def price_history(prices: DataFrame, start=DEFAULT_HISTORY_START, end=DEFAULT_AS_OF) -> DataFrame:
    return prices.where(F.col("date").between(F.lit(start), F.lit(end)))


def most_polled_ticker(updates: DataFrame) -> str | None:
    """The ticker with the most catch-up rows (ties: smallest ticker)."""
    row = (updates.groupBy(norm_ticker("ticker").alias("ticker")).count()
           .orderBy(F.col("count").desc(), F.col("ticker")).limit(1).collect())
    return row[0]["ticker"] if row else None


def latest_prices(prices: DataFrame, ticker: str, n: int = 2000) -> DataFrame:
    """The newest ``n`` (date, open) rows of one ticker, newest first."""
    return (prices.where(F.col("ticker") == ticker).select("date", "open")
            .orderBy(F.col("date").desc()).limit(n))


def latest_array_reply(quotes: DataFrame, ticker: str) -> DataFrame:
    """The ticker's latest reply whose text is a JSON array."""
    q = quotes.withColumn("ticker", norm_ticker("ticker")).where(F.col("ticker") == ticker)
    q = q.where(_is_array("data"))
    key = latest_per_key(q.select("ticker", "request_id", "fetched_at"), ["ticker"],
                         ["fetched_at", "request_id"], cols=["request_id"])
    return q.join(key, ["ticker", "request_id"], "left_semi").dropDuplicates(["request_id"])


def quote_lookup(quotes: DataFrame, ticker: str, day=DEFAULT_LOOKUP_DAY) -> DataFrame:
    """Low, high and open of one day as the number text written in the reply."""
    # JSON functions rewrite numbers (16.10 becomes 16.1), so the text of each
    # bar, a flat object, is cut from the reply as it stands.
    bars = (latest_array_reply(quotes, ticker)
            .select(F.explode(F.regexp_extract_all("data", F.lit(r"\{[^{}]*\}"), F.lit(0))).alias("bar"))
            .where(F.regexp_extract("bar", r'"date"\s*:\s*"([^"]{10})', 1) == F.lit(day.isoformat())))

    def number(field: str) -> F.Column:
        text = F.regexp_extract("bar", rf'"{field}"\s*:\s*"?([^\s",}}]+)', 1)
        return F.when(~text.isin("", "null"), text)

    return bars.select(number("priceLow").alias("low"), number("priceHigh").alias("high"),
                       number("priceOpen").alias("open"))


def quote_preview(quotes: DataFrame, ticker: str, n: int = 5) -> DataFrame:
    """The first ``n`` bars of the latest reply with formatted date and volume."""
    r = latest_array_reply(quotes, ticker)
    bars = r.select(F.posexplode(parse_bars("data")).alias("pos", "b")).where(F.col("pos") < n)
    return bars.select(
        F.col("pos").cast("int").alias("pos"),
        F.date_format(date10(F.col("b.date")), "dd/MM/yyyy").alias("day"),
        F.col("b.priceClose").alias("close"),
        pg_number_mask(round_half_away_long(F.col("b.totalVolume"))).alias("volume_text"),
    ).orderBy("pos")


def pack_price_json(prices: DataFrame) -> DataFrame:
    """One JSON array of bars per ticker, ascending by date, NULLs as JSON null.
    A ticker's array is bounded by its trading days."""
    bar = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "open", "high", "low", "close", "volume")
    packed = prices.groupBy("ticker").agg(F.sort_array(F.collect_list(bar)).alias("bars"))
    return packed.select("ticker", F.to_json("bars", {"ignoreNullFields": "false"}).alias("bars"),
                         F.size("bars").cast("long").alias("n_bars"))


def quote_staging_upsert(quotes: DataFrame) -> DataFrame:
    """Staging rows after applying replies in (fetched_at, request_id) order:
    the latest data per ticker, the first staging time, and the number of
    distinct replies applied. Only the latest replies' text is shuffled."""
    replies = quotes.select("ticker", "request_id", "fetched_at").distinct()
    per_ticker = replies.groupBy("ticker").agg(
        F.max(F.struct("fetched_at", "request_id"))["request_id"].alias("request_id"),
        F.min("fetched_at").alias("first_staged_at"),
        F.count("*").alias("replies"))
    latest = quotes.join(per_ticker, ["ticker", "request_id"]).dropDuplicates(["ticker"])
    return latest.select("ticker", "data", "first_staged_at", "replies")


def year_end_close(prices: DataFrame) -> DataFrame:
    """close_vnd = 1000 x the last non-NULL close of each calendar year; each
    ticker's final year of prices is dropped even when complete."""
    per_year = (prices.withColumn("year", F.year("date"))
                .groupBy("ticker", "year")
                .agg(F.max_by(F.when(F.col("close").isNotNull(), F.col("close")),
                              F.when(F.col("close").isNotNull(), F.col("date"))).alias("close")))
    last_year = Window.partitionBy("ticker")
    return (per_year.withColumn("last_year", F.max("year").over(last_year))
            .where((F.col("year") < F.col("last_year")) & F.col("close").isNotNull())
            .select("ticker", F.col("year").cast("int"), (F.col("close") * 1000.0).alias("close_vnd")))


def price_gap_report(prices: DataFrame) -> DataFrame:
    """Market days (dates where any ticker traded) missing strictly between a
    ticker's first and last stored dates.

    Market days are numbered once; their count is bounded by the calendar, not
    by the data. Each ticker then only compares consecutive stored dates.
    """
    days = prices.select("date").distinct()
    numbered = days.withColumn("idx", F.row_number().over(Window.orderBy("date")))
    rows = prices.select("ticker", "date").distinct().join(numbered, "date")
    w = Window.partitionBy("ticker").orderBy("date")
    gaps = (rows.withColumn("prev_idx", F.lag("idx").over(w))
            .where(F.col("idx") - F.col("prev_idx") > 1)
            .select("ticker", (F.col("idx") - F.col("prev_idx") - 1).alias("missing"),
                    (F.col("prev_idx") + 1).alias("first_idx")))
    per = gaps.groupBy("ticker").agg(F.sum("missing").cast("long").alias("missing_days"),
                                     F.min("first_idx").alias("first_idx"))
    return per.join(numbered, per.first_idx == numbered.idx).select(
        "ticker", "missing_days", F.col("date").alias("first_missing"))


def price_revision_audit(updates: DataFrame) -> DataFrame:
    """Per (ticker, date) delivered more than once: deliveries, distinct
    non-NULL closes, and the close of the first and last delivery."""
    u = updates.select(norm_ticker("ticker").alias("ticker"), date10(F.col("date")).alias("date"),
                       "request_id", "pos", "received_at", "priceClose")
    # Copies of a delivery collapse here (map-side first, then per key).
    deliveries = u.groupBy("ticker", "date", "request_id", "pos").agg(
        F.first("received_at").alias("received_at"), F.first("priceClose").alias("close"))
    order = F.struct("received_at", "request_id", "pos")
    per = deliveries.groupBy("ticker", "date").agg(
        F.count("*").alias("deliveries"),
        F.countDistinct("close").alias("distinct_closes"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"))
    return per.where(F.col("deliveries") > 1)


# Jobs ------------------------------------------------------------------------

class PriceJobs:
    """Writes of the stored price table, partitioned by year so a catch-up
    rewrites only the years it touched."""

    TABLE = "daily_prices"

    def __init__(self, ctx: Context, warehouse: Warehouse):
        self.ctx, self.wh = ctx, warehouse

    def stored(self, years: Sequence[int] | None = None) -> DataFrame:
        """The stored rows; with ``years``, only those partitions are read."""
        table = self.wh.read(self.TABLE, with_year(DAILY_PRICES))
        if years is not None:
            table = table.where(F.col("year").isin(list(years)))
        return table.drop("year")

    def _rewrite(self, rows: DataFrame) -> None:
        self.wh.overwrite_partitions(self.TABLE, rows.withColumn("year", F.year("date")), "year")

    def stage_quotes(self) -> DataFrame:
        """Maintain the staging table of the latest reply per ticker. Applied replies
        are remembered by id, so each counts once however often this runs."""
        quotes = universe_quotes(self.ctx)
        self.wh.append("quote_replies", quotes.select(*QUOTE_REPLIES.names), ["request_id"])
        current = self.wh.read("quote_staging", QUOTE_STAGING)
        self.wh.replace("quote_staging", _merge_staging(current, quotes, self.wh.read("quote_replies", QUOTE_REPLIES)))
        return self.wh.read("quote_staging", QUOTE_STAGING)

    def backfill(self, start=DEFAULT_BACKFILL_START) -> None:
        bars, quarantined = backfill_bars(universe_quotes(self.ctx), start)
        self.wh.append("quarantine", quarantined, ["source", "request_id", "reason"])
        current = self.stored()
        fresh = bars.join(current.select("ticker", "date"), ["ticker", "date"], "left_anti")
        # The years touched: a list bounded by the calendar.
        years = [r[0] for r in fresh.select(F.year("date")).distinct().collect()]
        if not years:
            return
        self._rewrite(self.stored(years).unionByName(fresh))

    def catchup(self, as_of=DEFAULT_AS_OF) -> None:
        lo = latest_date(self.stored()).first()["latest_date"]
        if lo is None or lo >= as_of:
            return
        winners = catchup_bars(self.ctx.landing.price_updates, self.ctx.universe_tickers(), lo, as_of)
        self._rewrite(apply_catchup(self.stored(range(lo.year, as_of.year + 1)), winners))

    def update_today(self, day=DEFAULT_TODAY) -> None:
        """Apply the quotes of ``day``: stored rows change only close and volume."""
        self._rewrite(upsert_prices_today(self.ctx, self.stored([day.year]), day))


def _merge_staging(current: DataFrame, quotes: DataFrame, applied: DataFrame) -> DataFrame:
    """Staging rows from the ``applied`` reply ids: the latest reply's data comes from
    the landed ``quotes``, or stays as ``current`` has it once that reply is gone."""
    latest = F.max(F.struct("fetched_at", "request_id"))["request_id"]
    per_ticker = applied.groupBy("ticker").agg(
        F.min("fetched_at").alias("first_staged_at"), F.count("*").alias("replies"), latest.alias("request_id"))
    landed = (quotes.join(per_ticker, ["ticker", "request_id"], "left_semi")
              .groupBy("ticker").agg(F.first("data").alias("landed"), F.lit(True).alias("is_landed")))
    return (per_ticker.join(landed, "ticker", "left").join(current.select("ticker", "data"), "ticker", "left")
            .select("ticker", F.when(F.col("is_landed"), F.col("landed")).otherwise(F.col("data")).alias("data"),
                    "first_staged_at", "replies"))


# Entry points ----------------------------------------------------------------

def run_flatten_quotes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten_quotes(Context(spark, landing_dir).landing.quote_payloads)


def run_price_backfill(spark: SparkSession, landing_dir: str) -> DataFrame:
    return price_backfill(Context(spark, landing_dir))


def run_price_catchup(spark: SparkSession, landing_dir: str) -> DataFrame:
    return catchup_prices(Context(spark, landing_dir))


def run_latest_price_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    return latest_date(price_backfill(Context(spark, landing_dir)))


def run_price_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return price_history(catchup_prices(Context(spark, landing_dir)))


def run_latest_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    ticker = most_polled_ticker(ctx.landing.price_updates)
    return latest_prices(catchup_prices(ctx, tickers=ctx.universe_tickers().where(F.col("ticker") == ticker)), ticker)


def run_quote_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return quote_lookup(ctx.landing.quote_payloads, most_polled_ticker(ctx.landing.price_updates))


def run_quote_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return quote_preview(ctx.landing.quote_payloads, most_polled_ticker(ctx.landing.price_updates))


def run_pack_price_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pack_price_json(catchup_prices(Context(spark, landing_dir)))


def run_quote_staging_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quote_staging_upsert(universe_quotes(Context(spark, landing_dir)))


def run_upsert_prices_today(spark: SparkSession, landing_dir: str) -> DataFrame:
    ctx = Context(spark, landing_dir)
    return upsert_prices_today(ctx, price_backfill(ctx))


def run_year_end_close(spark: SparkSession, landing_dir: str) -> DataFrame:
    return year_end_close(catchup_prices(Context(spark, landing_dir)))


def run_price_gap_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return price_gap_report(catchup_prices(Context(spark, landing_dir)))


def run_price_revision_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return price_revision_audit(Context(spark, landing_dir).landing.price_updates)


# Reference SQL (DuckDB, tables registered as views under their names).
PRICE_REVISION_AUDIT_SQL = """
WITH d AS (
  SELECT DISTINCT request_id, pos, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
         CAST(substr(date, 1, 10) AS DATE) AS date, received_at, priceClose
  FROM price_updates)
SELECT ticker, date, count(*) AS deliveries, count(DISTINCT priceClose) AS distinct_closes,
       arg_min_null(priceClose, (received_at, request_id, pos)) AS first_close,
       arg_max_null(priceClose, (received_at, request_id, pos)) AS last_close
FROM d GROUP BY ticker, date HAVING count(*) > 1
"""
