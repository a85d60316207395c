"""Yearly ratios kept current while statements, vendor tables and price bars arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerforge.functions.columns import norm_ticker
from tickerforge.operators.choose import latest_per_key
from tickerforge.operators.merge import delete_keys
from tickerforge.operators.reports import usable
from tickerforge.plans import prices as pr
from tickerforge.plans import statements as st
from tickerforge.plans.ratios import RatioInputs, ratios
from tickerforge.session import checkpoint_root, materialize
from tickerforge.sources.schemas import FINANCIAL_RATIO, LANDED
from tickerforge.sources.warehouse import Warehouse, ticker_bucket, with_bucket

STREAMED = ("report_payloads", "vendor_income", "vendor_ratios", "price_updates")


def _with(table: str, *extra: T.StructField) -> T.StructType:
    fields = [f for f in LANDED[table].fields if f.name not in {e.name for e in extra}]
    return T.StructType([*extra, *fields])


TICKER = T.StructField("ticker", T.StringType())


@dataclass(frozen=True)
class Kept:
    """What one source needs to be remembered by: the row with the largest ``order`` per
    ``keys``. The largest of what is kept and what arrives is the largest of all that ever
    came, in whatever order it came."""

    table: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]


KEPT = {
    "report_payloads": Kept("stream_ratio_replies", _with("report_payloads", TICKER, T.StructField("is_cash_flow", T.BooleanType()),
                                                          T.StructField("is_indirect", T.BooleanType())),
                            ("ticker", "is_cash_flow"), ("is_indirect", "fetched_at", "request_id")),
    "vendor_income": Kept("stream_ratio_income", _with("vendor_income", TICKER), ("ticker", "nam"), ("fetched_at", "cp")),
    "vendor_ratios": Kept("stream_ratio_vendor", _with("vendor_ratios", TICKER), ("ticker", "nam"), ("fetched_at", "cp")),
    "price_updates": Kept("stream_ratio_closes", T.StructType([
        TICKER, T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()), T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType())]), ("ticker", "date"), ("received_at", "request_id", "pos")),
}


class RatioHistoryStream:
    """Keeps ``stream_financial_ratio`` equal to the ratios over everything received.

    One query reads the four sources, so a batch is done for all of them or for none. Of
    each source only what can still count is kept, by ticker. A batch finds the rows that
    beat what is kept, recomputes the ratios of their tickers alone, and rewrites only the
    buckets these lie in.

    The ratios are written before what they were made from is kept. A batch that breaks off
    is run again and finds whatever it had not kept yet; one that was finished finds nothing.
    """

    TABLE, BOUND = "stream_financial_ratio", "stream_ratio_start"

    def __init__(self, ctx: st.Context, warehouse: Warehouse, source_dir: str, checkpoint_dir: str, as_of=pr.DEFAULT_AS_OF):
        checkpoint_root(ctx.spark)
        self.ctx = ctx.over(companies=materialize(ctx.spark, ctx.universe, "companies"))
        self.wh, self.source_dir, self.checkpoint_dir, self.as_of = warehouse, source_dir.rstrip("/"), checkpoint_dir, as_of

    @classmethod
    def initialize(cls, warehouse: Warehouse, backfill: DataFrame) -> None:
        """Keep the closes that year ends can come from, and the latest date as the bound from
        which arriving bars count; neither is touched if the stream has already begun."""
        if warehouse.exists(cls.BOUND):
            return
        backfill = materialize(warehouse.spark, backfill.select("ticker", "date", "close"), "ratio-closes")
        bound = backfill.agg(F.max("date").alias("date"))
        # No bar before the bound can change: of each such year one is enough.
        old = backfill.join(bound.withColumnRenamed("date", "bound"), F.col("date") < F.col("bound"), "left_semi")
        last = old.groupBy("ticker", F.year("date").alias("year")).agg(
            F.max_by(F.struct("date", "close"), F.struct(F.col("close").isNotNull(), "date")).alias("bar"))
        closes = last.select("ticker", "bar.*").unionByName(backfill.join(bound, "date", "left_semi"))
        kept = KEPT["price_updates"]
        rows = closes.select("*", *[F.lit(None).cast(kept.schema[c].dataType).alias(c) for c in kept.order])
        warehouse.replace_tickers(kept.table, kept.schema, rows, rows)
        warehouse.replace(cls.BOUND, bound)

    @staticmethod
    def together(tables: dict[str, DataFrame]) -> DataFrame:
        """Rows of several sources, each as a struct in a column of its own."""
        every = None
        for name, rows in tables.items():
            rows = rows.select(F.struct("*").alias(name))
            every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
        return every

    def source(self) -> DataFrame:
        reader = self.ctx.spark.readStream
        return self.together({name: reader.schema(LANDED[name]).parquet(f"{self.source_dir}/{name}/*") for name in STREAMED})

    def start(self, available_now: bool = True) -> StreamingQuery:
        w = self.source().writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint_dir)
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()

    def best_of(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows of a batch that could be kept: one per key, of companies only."""
        kept, tickers = KEPT[name], self.ctx.universe_tickers()
        if name == "price_updates":
            bound = self.wh.read(self.BOUND, T.StructType([T.StructField("date", T.DateType())])).first()
            since = bound and bound[0]
            if since is None:  # an empty price table is not caught up
                since, rows = self.as_of, rows.limit(0)
            return pr.catchup_bars(rows, tickers, since, self.as_of).withColumnRenamed("priceClose", "close")
        rows = rows.withColumn("ticker", norm_ticker("ticker" if name == "report_payloads" else "cp")).join(tickers, "ticker", "left_semi")
        if name == "report_payloads":
            kind = F.col("report_type")
            rows = (rows.where(kind.isin(st.BALANCE, st.DIRECT_CASH_FLOW, st.INDIRECT_CASH_FLOW) & usable(F.col("data")))
                    .withColumns({"is_cash_flow": kind != st.BALANCE, "is_indirect": kind == st.INDIRECT_CASH_FLOW}))
        return latest_per_key(rows, list(kept.keys), list(kept.order), cols=kept.schema.names, unique_order=True)

    def news(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows of a batch that beat what is kept, or for whose key nothing is."""
        kept = KEPT[name]
        held = self.wh.read(kept.table, kept.schema).select(*kept.keys, F.struct(*kept.order).alias("held"))
        beats = F.col("held").isNull() | F.col("held")[kept.order[-1]].isNull() | (F.struct(*kept.order) > F.col("held"))
        return self.best_of(name, rows).join(held, list(kept.keys), "left").where(beats).select(*kept.schema.names).checkpoint()

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        news = {name: self.news(name, batch.where(F.col(name).isNotNull()).select(f"{name}.*")) for name in STREAMED}
        touched = None
        for rows in news.values():
            touched = rows.select("ticker") if touched is None else touched.unionByName(rows.select("ticker"))
        touched = touched.distinct().checkpoint()
        # Small integers, no more than there are buckets.
        buckets = [r[0] for r in touched.select(ticker_bucket()).distinct().collect()]
        if not buckets:
            return
        now = {}
        for name, kept in KEPT.items():
            held = self.wh.read(kept.table, with_bucket(kept.schema) if self.wh.exists(kept.table) else kept.schema)
            held = held.where(F.col("bucket").isin(buckets)) if "bucket" in held.columns else held
            held = delete_keys(held.join(touched, "ticker", "left_semi"), news[name], kept.keys)
            now[name] = held.select(*kept.schema.names).unionByName(news[name])
        landed = {name: now[name].select(*LANDED[name].names) for name in STREAMED[:3]}
        rows = ratios(RatioInputs(self.ctx.over(**landed), prices=now["price_updates"].select("ticker", "date", "close")))
        self.wh.replace_tickers(self.TABLE, FINANCIAL_RATIO, rows, touched)
        for name, kept in KEPT.items():
            self.wh.replace_tickers(kept.table, kept.schema, news[name], news[name], kept.keys)


def stream_ratio_table(warehouse: Warehouse) -> DataFrame:
    """The ratio table that the stream maintains, in the stored table's columns."""
    return warehouse.read(RatioHistoryStream.TABLE, FINANCIAL_RATIO)
