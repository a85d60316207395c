"""Statement conforming on small made-up replies."""

import datetime as dt
import json

from conftest import rows_of
from tickerforge.plans.statements import balance_rows_from_payloads
from tickerforge.sources.schemas import REPORT_PAYLOADS, STATEMENT_TEMPLATES
from tickerforge.sources.templates import Templates

LINES = [("balance", 1, "A. Tài sản", "a", []), ("balance", 2, "- Giá gốc_0", "c0", []),
         ("balance", 3, "- Giá gốc_1", "c1", []), ("balance", 4, "B. Nguồn vốn", "b", []),
         ("balance", 5, "C. Dòng trống", None, [])]


def item(name, values):
    return {"id": 1, "name": name, "parentID": 0, "expanded": True, "level": 1, "field": None, "values": values}


def test_balance_numbering_averaging_and_copies(spark):
    templates = Templates.from_df(spark.createDataFrame(LINES, STATEMENT_TEMPLATES))
    # A made-up vendor reply, landed twice as identical copies.
    data = json.dumps([
        item("A. Tài sản", [{"year": 2019, "value": 10}, {"year": 2020, "value": None}]),
        item("- Giá gốc", "[{'year': 2019, 'value': 1}, {'year': 2020, 'value': None}]"),
        item("B. Nguồn vốn", [{"year": 2019, "value": 10}]),
        item("\tB. Nguồn vốn ", [{"year": 2019, "value": 20}, {"year": 2021, "value": float("nan")}]),
        item("- Giá gốc ", [{"year": 2019, "value": 2}]),
        item("Không có trong mẫu", [{"year": 2022, "value": 5}]),
        item("C. Dòng trống", [{"year": 2019, "value": 7}]),
    ])
    older = json.dumps([item("A. Tài sản", [{"year": 2019, "value": 99}])])
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    payloads = spark.createDataFrame(
        [(2, "AAA", 1, t1, data), (2, "AAA", 1, t1, data), (1, "AAA", 1, t0, older), (3, "AAA", 1, t1, "null")],
        REPORT_PAYLOADS)
    rows, chosen = balance_rows_from_payloads(payloads, templates)
    assert [r.request_id for r in chosen.collect()] == [2]
    assert rows_of(rows) == [
        ("AAA", "balance", 2019, "a", 1, 10.0),
        ("AAA", "balance", 2019, "b", 4, 15.0),
        ("AAA", "balance", 2019, "c0", 2, 1.0),
        ("AAA", "balance", 2019, "c1", 3, 2.0),
        ("AAA", "balance", 2019, None, 5, 7.0),
    ]


def test_failed_tickers_are_those_without_a_usable_reply(spark):
    from tickerforge.plans.statements import choose_replies, failed_tickers
    t = dt.datetime(2025, 1, 1)
    # Made-up replies: an error object, truncated text, an empty array and one good reply.
    payloads = spark.createDataFrame(
        [(1, "BAD", 1, t, '{"error":"Too Many Requests"}'), (2, "BAD", 1, t, '[{"id":1'),
         (3, "EMPTY", 1, t, "[]"), (4, "OK", 1, t, json.dumps([item("A. Tài sản", [])]))],
        REPORT_PAYLOADS)
    chosen = choose_replies(payloads)
    got = sorted((r.ticker, r.error) for r in failed_tickers(payloads, chosen, "balance").collect())
    assert got == [("BAD", "no usable reply"), ("EMPTY", "no usable reply")]
