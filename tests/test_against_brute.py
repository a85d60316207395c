"""The Spark loaders against the row-by-row versions in ``brute``, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import json
import math
import os

import pytest

import brute
from tickerforge.plans import prices, quarterly, statements, universe


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.01"), os.path.join(root, "odd")]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def assert_rows(got, want):
    key = lambda t: tuple((x is None, repr(x)) for x in t[:5])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("folder", folders())
def test_company_universe(spark, folder):
    got = {r.ticker: (r.company_name, r.industry_name)
           for r in universe.run_company_universe(spark, folder).collect()}
    assert got == brute.universe(folder)


@pytest.mark.parametrize("folder", folders())
def test_balance_sheet_load(spark, folder):
    got = [tuple(r) for r in statements.run_balance_sheet_load(spark, folder).collect()]
    assert_rows(got, brute.balance_sheet(folder))


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("method", ["indirect", "direct"])
def test_cash_flow_load(spark, folder, method):
    fn = statements.run_cash_flow_indirect_load if method == "indirect" else statements.run_cash_flow_direct_load
    got = [tuple(r) for r in fn(spark, folder).collect()]
    assert_rows(got, brute.cash_flow(folder, method))


@pytest.mark.parametrize("folder", folders())
def test_income_statement_load(spark, folder):
    got = [tuple(r) for r in statements.run_income_statement_load(spark, folder).collect()]
    assert_rows(got, brute.income_statement(folder))


@pytest.mark.parametrize("folder", folders())
def test_price_backfill(spark, folder):
    got = {(r.ticker, r.date): [r.open, r.high, r.low, r.close, r.volume]
           for r in prices.run_price_backfill(spark, folder).collect()}
    assert got == brute.price_backfill(folder)


@pytest.mark.parametrize("folder", folders())
def test_price_catchup(spark, folder):
    got = {(r.ticker, r.date): [r.open, r.high, r.low, r.close, r.volume]
           for r in prices.run_price_catchup(spark, folder).collect()}
    assert got == brute.price_catchup(folder)


@pytest.mark.parametrize("folder", folders())
def test_quarterly_reports_load(spark, folder):
    def canon(text):
        return json.dumps(json.loads(text), sort_keys=True)

    got = {(r.ticker, r.year, r.quarter): canon(r.data)
           for r in quarterly.run_quarterly_reports_load(spark, folder).collect()}
    want = {k: canon(v) for k, v in brute.quarterly_reports(folder).items()}
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_ratios(spark, folder):
    from tickerforge.plans import ratios
    ctx = statements.Context(spark, folder)
    got = {(r.ticker, r.year): r.asDict() for r in ratios.ratios(ratios.RatioInputs(ctx)).collect()}
    want = brute.ratios(folder)
    assert got.keys() == want.keys()
    for k, w in want.items():
        for name, v in w.items():
            g = got[k][name]
            assert (g is None and v is None) or (g is not None and v is not None and same(float(g), float(v))), \
                (k, name, g, v)


@pytest.mark.parametrize("folder", folders())
def test_report_queries(spark, folder):
    got = {(r.ticker, r.year): r.close_vnd for r in prices.run_year_end_close(spark, folder).collect()}
    assert got == pytest.approx(brute.year_end_close(folder))
    got = {r.ticker: (r.missing_days, r.first_missing) for r in prices.run_price_gap_report(spark, folder).collect()}
    assert got == brute.price_gap_report(folder)
    got = {(r.ticker, r.date): [r.open, r.high, r.low, r.close, r.volume]
           for r in prices.run_upsert_prices_today(spark, folder).collect()}
    assert got == brute.upsert_prices_today(folder)
    got = {tuple(r) for r in quarterly.run_missing_quarters(spark, folder).collect()}
    assert got == brute.missing_quarters(folder)
    got = {tuple(r) for r in universe.run_listing_snapshot_changes(spark, folder).collect()}
    assert got == brute.listing_snapshot_changes(folder)


@pytest.mark.parametrize("folder", folders() + [os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")])
def test_restated_statement_lines(spark, folder):
    got = {(r.ticker, r.year, r.label): (r.old_value, r.new_value)
           for r in statements.run_restated_statement_lines(spark, folder).collect()}
    want = brute.restated_statement_lines(folder)
    assert got.keys() == want.keys()
    for k, (a, b) in want.items():
        ga, gb = got[k]
        assert (ga is None) == (a is None) and (gb is None) == (b is None)
        assert (a is None or same(ga, a)) and (b is None or same(gb, b)), k
