"""Streaming loaders: balance sheets, price catch-up and quarterly replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerforge.functions.columns import json_array_size, norm_ticker, round_half_away_long
from tickerforge.operators.choose import latest_per_key
from tickerforge.operators.reports import reply_status
from tickerforge.plans import quarterly as qt
from tickerforge.plans.prices import catchup_bars
from tickerforge.plans.statements import BALANCE, balance_rows_from_payloads
from tickerforge.sources.schemas import (DAILY_PRICES, PRICE_UPDATES, QUARTER_PAYLOADS, REPORT_PAYLOADS,
                                         STATEMENT_LINES)
from tickerforge.session import checkpoint_root
from tickerforge.sources.templates import Templates
from tickerforge.sources.warehouse import Warehouse, ticker_bucket, with_bucket, with_year

REPLY_KEYS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("request_id", T.LongType()),
                           T.StructField("fetched_at", T.TimestampNTZType())])


class _FileStream:
    """Common plumbing: a file source with a declared schema and a
    ``foreachBatch`` sink with a checkpoint."""

    schema: T.StructType

    def __init__(self, spark: SparkSession, warehouse: Warehouse, source_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark, self.wh = spark, warehouse
        self.source_dir, self.checkpoint_dir = source_dir, checkpoint_dir
        self.max_files = max_files_per_trigger
        checkpoint_root(spark)

    def source(self) -> DataFrame:
        r = self.spark.readStream.schema(self.schema)
        if self.max_files:
            r = r.option("maxFilesPerTrigger", self.max_files)
        return r.parquet(self.source_dir)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        raise NotImplementedError

    def start(self, available_now: bool = True) -> StreamingQuery:
        w = (self.source().writeStream.foreachBatch(self.process_batch)
             .option("checkpointLocation", self.checkpoint_dir))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()


class BalanceSheetStream(_FileStream):
    """Keeps ``stream_balance_sheet`` equal to the batch load over all replies
    received: a ticker's rows are replaced whenever a newer usable reply
    arrives. The table is partitioned by a hash bucket of the ticker, so a
    micro-batch rewrites only the buckets of the tickers it replaces."""

    schema = REPORT_PAYLOADS
    TABLE, REPLIES = "stream_balance_sheet", "stream_balance_replies"

    def __init__(self, spark, warehouse, source_dir, checkpoint_dir, templates: Templates,
                 tickers: DataFrame, **kw):
        super().__init__(spark, warehouse, source_dir, checkpoint_dir, **kw)
        self.templates, self.tickers = templates, tickers

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        p = (batch.where(F.col("report_type") == BALANCE).withColumn("ticker", norm_ticker("ticker"))
             .join(self.tickers, "ticker", "left_semi"))
        status = reply_status(p)
        bad = status.where(~F.col("usable")).select(
            F.lit("report_payloads").alias("source"), "request_id", "ticker", F.lit("unusable").alias("reason"))
        self.wh.append("quarantine", bad, ["source", "request_id", "reason"])
        cand = latest_per_key(status.where("usable"), ["ticker"], ["fetched_at", "request_id"],
                              cols=["request_id", "fetched_at"])
        stored = self.wh.read(self.REPLIES, REPLY_KEYS)
        newer = (cand.alias("c").join(stored.alias("s"), "ticker", "left")
                 .where(F.col("s.request_id").isNull() |
                        (F.struct("c.fetched_at", "c.request_id") > F.struct("s.fetched_at", "s.request_id")))
                 .select("ticker", F.col("c.request_id").alias("request_id"),
                         F.col("c.fetched_at").alias("fetched_at")))
        newer = newer.checkpoint()
        # The buckets touched: a few dozen small integers at most.
        buckets = [r[0] for r in newer.select(ticker_bucket()).distinct().collect()]
        if not buckets:
            return
        rows, _ = balance_rows_from_payloads(p.join(newer.select("ticker", "request_id"),
                                                    ["ticker", "request_id"], "left_semi"), self.templates)
        table = (self.wh.read(self.TABLE, with_bucket(STATEMENT_LINES))
                 .where(F.col("bucket").isin(buckets)))
        kept = table.join(newer.select("ticker"), "ticker", "left_anti")
        fresh = rows.withColumn("bucket", ticker_bucket())
        self.wh.overwrite_partitions(self.TABLE, kept.unionByName(fresh), "bucket", buckets)
        keep_keys = stored.join(newer.select("ticker"), "ticker", "left_anti")
        self.wh.replace(self.REPLIES, keep_keys.unionByName(newer))


def stream_balance_table(warehouse: Warehouse) -> DataFrame:
    """The balance table a balance stream maintains, in the stored table's columns."""
    return warehouse.read(BalanceSheetStream.TABLE, with_bucket(STATEMENT_LINES)).select(*STATEMENT_LINES.names)


STREAM_PRICES = T.StructType(DAILY_PRICES.fields + [
    T.StructField("src_received_at", T.TimestampNTZType()), T.StructField("src_request_id", T.LongType()),
    T.StructField("src_pos", T.IntegerType()), T.StructField("from_update", T.BooleanType()),
])


class PriceCatchupStream(_FileStream):
    """Upserts arriving bars into ``stream_prices`` (partitioned by year).

    Per (ticker, date) the bar with the largest (received_at, request_id, pos)
    wins across all micro-batches. A stored backfill bar keeps its low; a key
    first inserted from the stream takes every field of its winner. Bars
    dated before the backfill's latest date are ignored.
    """

    schema = PRICE_UPDATES
    TABLE, BOUND = "stream_prices", "stream_prices_start"

    def __init__(self, spark, warehouse, source_dir, checkpoint_dir, tickers: DataFrame, **kw):
        super().__init__(spark, warehouse, source_dir, checkpoint_dir, **kw)
        self.tickers = tickers

    @classmethod
    def initialize(cls, warehouse: Warehouse, backfill: DataFrame) -> None:
        rows = backfill.select(*DAILY_PRICES.names).withColumns({
            "src_received_at": F.lit(None).cast("timestamp_ntz"), "src_request_id": F.lit(None).cast("long"),
            "src_pos": F.lit(None).cast("int"), "from_update": F.lit(False)})
        warehouse.write_partitioned(cls.TABLE, rows.withColumn("year", F.year("date")), "year")
        # The bound never changes, so batches read this one row, not the prices.
        stored = warehouse.read(cls.TABLE, with_year(STREAM_PRICES))
        warehouse.replace(cls.BOUND, stored.agg(F.max("date").alias("date")))

    def stored(self, years: list[int]) -> DataFrame:
        return self.wh.read(self.TABLE, with_year(STREAM_PRICES)).where(F.col("year").isin(years)).drop("year")

    def lower_bound(self):
        bound = self.wh.read(self.BOUND, T.StructType([T.StructField("date", T.DateType())])).first()
        return bound and bound[0]

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        lo = self.lower_bound()
        if lo is None:
            return
        winners = catchup_bars(batch, self.tickers, lo).checkpoint()
        years = [r[0] for r in winners.select(F.year("date")).distinct().collect()]
        if not years:
            return
        current = self.stored(years)
        t, s = current.alias("t"), winners.alias("s")
        j = t.join(s, ["ticker", "date"], "full_outer")
        in_t, in_s = F.col("t.from_update").isNotNull(), F.col("s.received_at").isNotNull()
        s_key = F.struct("s.received_at", "s.request_id", "s.pos")
        t_key = F.struct("t.src_received_at", "t.src_request_id", "t.src_pos")
        wins = in_s & (~in_t | F.col("t.src_received_at").isNull() | (s_key > t_key))
        keep_low = in_t & ~F.col("t.from_update")

        def pick(new, old):
            return F.when(wins, new).otherwise(old)

        merged = j.select(
            "ticker", "date",
            pick(F.col("s.priceOpen"), F.col("t.open")).alias("open"),
            pick(F.col("s.priceHigh"), F.col("t.high")).alias("high"),
            F.when(wins & ~keep_low, F.col("s.priceLow")).otherwise(F.col("t.low")).alias("low"),
            pick(F.col("s.priceClose"), F.col("t.close")).alias("close"),
            pick(round_half_away_long(F.col("s.volume")), F.col("t.volume")).alias("volume"),
            pick(F.col("s.received_at"), F.col("t.src_received_at")).alias("src_received_at"),
            pick(F.col("s.request_id"), F.col("t.src_request_id")).alias("src_request_id"),
            pick(F.col("s.pos"), F.col("t.src_pos")).alias("src_pos"),
            F.coalesce(F.col("t.from_update"), F.lit(True)).alias("from_update"),
        )
        self.wh.overwrite_partitions(self.TABLE, merged.withColumn("year", F.year("date")), "year")


STREAM_QUARTERLY = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("data", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()), T.StructField("src_fetched_at", T.TimestampNTZType()),
    T.StructField("src_request_id", T.LongType()),
])


class QuarterlyReportsStream(_FileStream):
    """Upserts arriving quarterly replies on (ticker, year, quarter) into a
    year-partitioned table; a reply only replaces a stored one with a smaller
    (fetched_at, request_id), and a batch rewrites only the years it touches."""

    schema = QUARTER_PAYLOADS
    TABLE, VIOLATIONS = "stream_quarterly_reports", "quarterly_violations"

    def __init__(self, spark, warehouse, source_dir, checkpoint_dir, tickers: DataFrame,
                 as_of=qt.DEFAULT_AS_OF, **kw):
        super().__init__(spark, warehouse, source_dir, checkpoint_dir, **kw)
        self.tickers, self.as_of = tickers, as_of

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        replies = batch.withColumn("ticker", norm_ticker("ticker")).join(self.tickers, "ticker", "left_semi")
        _, violations = qt.quarterly_reports(replies, self.as_of)
        self.wh.append(self.VIOLATIONS, violations, ["request_id", "rule"])
        non_empty = replies.where(~F.coalesce(json_array_size(F.col("data")) == 0, F.lit(False)))
        ok = F.col("year").between(qt.FIRST_YEAR, self.as_of.year) & F.col("quarter").between(*qt.QUARTERS)
        cand = latest_per_key(non_empty.where(ok), ["ticker", "year", "quarter"], ["fetched_at", "request_id"],
                              cols=["data", "fetched_at", "request_id"], unique_order=True)
        keys = ["ticker", "year", "quarter"]
        cand = cand.checkpoint()
        # The years this batch touches: a list bounded by the calendar. Only
        # those partitions of the year-partitioned table are rewritten.
        years = [r[0] for r in cand.select("year").distinct().collect()]
        if not years:
            return
        current = self.wh.read(self.TABLE, STREAM_QUARTERLY).where(F.col("year").isin(years))
        j = current.alias("t").join(cand.alias("s"), keys, "full_outer")
        in_s = F.col("s.request_id").isNotNull()
        wins = in_s & (F.col("t.src_request_id").isNull() |
                       (F.struct("s.fetched_at", "s.request_id") > F.struct("t.src_fetched_at", "t.src_request_id")))
        merged = j.select(*keys,
                          F.when(wins, F.col("s.data")).otherwise(F.col("t.data")).alias("data"),
                          F.when(wins, F.localtimestamp()).otherwise(F.col("t.inserted_at")).alias("inserted_at"),
                          F.when(wins, F.col("s.fetched_at")).otherwise(F.col("t.src_fetched_at")).alias("src_fetched_at"),
                          F.when(wins, F.col("s.request_id")).otherwise(F.col("t.src_request_id")).alias("src_request_id"))
        self.wh.overwrite_partitions(self.TABLE, merged, "year")


def stream_price_table(warehouse: Warehouse) -> DataFrame:
    """The price table a price stream maintains, in the stored table's columns."""
    t = warehouse.read(PriceCatchupStream.TABLE, with_year(STREAM_PRICES))
    return t.select(*DAILY_PRICES.names)


def stream_quarterly_table(warehouse: Warehouse) -> DataFrame:
    t = warehouse.read(QuarterlyReportsStream.TABLE, STREAM_QUARTERLY)
    return t.select("ticker", "year", "quarter", "data", "inserted_at")

