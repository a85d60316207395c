"""Batches of the ratio stream, run one by one on landed rows dealt out by the test."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tickerforge.plans import prices, ratios, statements
from tickerforge.sources.schemas import FINANCIAL_RATIO
from tickerforge.sources.warehouse import Warehouse
from tickerforge.streaming.ratio_history import STREAMED, RatioHistoryStream, stream_ratio_table


def ratio_files(wh):
    return {os.path.join(folder, f) for folder, _, names in os.walk(wh.table_path(RatioHistoryStream.TABLE)) for f in names if f.endswith(".parquet")}


def test_batches_recompute_only_touched_tickers(spark, sf001, scratch):
    ctx, wh = statements.Context(spark, sf001), Warehouse(spark, scratch)
    RatioHistoryStream.initialize(wh, prices.price_backfill(ctx))
    stream = RatioHistoryStream(ctx, wh, f"{scratch}/landing", f"{scratch}/checkpoint")
    landed = {name: ctx.landing.table(name) for name in STREAMED}
    want = rows_of(ratios.ratios(ratios.RatioInputs(ctx)).select(*FINANCIAL_RATIO.names))
    ticker = next(r[0] for r in want if r[4] is not None)
    of_ticker = lambda name: F.upper(F.trim("cp" if name.startswith("vendor") else "ticker")) == ticker

    # The last reply of one ticker is held back, then comes alone.
    replies = landed["report_payloads"]
    last = replies.where(of_ticker("report_payloads") & (F.col("report_type") == 1)).agg(F.max("request_id")).first()[0]
    stream.process_batch(stream.together({**landed, "report_payloads": replies.where(F.col("request_id") != last)}), 0)
    before = ratio_files(wh)
    others = rows_of(stream_ratio_table(wh).where(F.col("ticker") != ticker))
    assert others == [r for r in want if r[0] != ticker]

    # The batch breaks off once the ratios are written; its repetition makes up for it.
    write = wh.replace_tickers

    def broken(name, *args, **kwargs):
        if name != RatioHistoryStream.TABLE:
            raise OSError("made up for the test")
        write(name, *args, **kwargs)

    late = stream.together({"report_payloads": replies.where(F.col("request_id") == last)}
                           | {name: rows.limit(0) for name, rows in landed.items() if name != "report_payloads"})
    wh.replace_tickers = broken
    with pytest.raises(OSError):
        stream.process_batch(late, 1)
    wh.replace_tickers = write
    stream.process_batch(late, 1)
    assert rows_of(stream_ratio_table(wh)) == want
    after = ratio_files(wh)
    assert len({os.path.dirname(f) for f in before ^ after}) == 1

    # Everything once more, the older replies after the newer ones: nothing is written.
    stream.process_batch(stream.together(landed), 2)
    assert ratio_files(wh) == after
