"""Templates of any size, number text as written, and text that only looks like an array."""

import datetime as dt

from conftest import rows_of
from tickerforge.functions.columns import json_array_size
from tickerforge.plans import prices
from tickerforge.sources.templates import load_templates


def test_templates_of_any_size(spark):
    """A made-up layout of 6,000 lines."""
    df = spark.range(1, 6001).selectExpr("'balance' AS statement", "CAST(id AS INT) AS position",
                                         "concat('line ', id) AS label", "concat('i', id) AS item",
                                         "array() AS aliases")
    templates = load_templates(df)
    got = spark.createDataFrame([("line 6000",), ("none",)], "label string").select(
        templates.lookup("balance", "label"))
    assert [r[0] for r in got.collect()] == [6000, None]


def test_quote_lookup_keeps_the_number_text(spark):
    """A made-up reply with numbers that a JSON reader would rewrite."""
    data = ('[{"date": "2025-05-30T00:00:00", "priceOpen": 1.5E1, "priceHigh": null, "priceLow": 16.10},'
            ' {"date": "2025-05-29T00:00:00", "priceOpen": 9, "priceHigh": 9, "priceLow": 9}]')
    quotes = spark.createDataFrame([(1, "AAA", dt.datetime(2025, 6, 1), data)],
                                   "request_id long, ticker string, fetched_at timestamp_ntz, data string")
    assert rows_of(prices.quote_lookup(quotes, "AAA")) == [("16.10", None, "1.5E1")]


def test_text_after_an_array_makes_a_reply_unusable(spark):
    df = spark.createDataFrame([("[1, 2]",), (" [1]\n",), ("[]",), ("[1] trailing",), ("{}",), (None,)], "data string")
    assert [r[0] for r in df.select(json_array_size("data")).collect()] == [2, 1, 0, None, None, None]
