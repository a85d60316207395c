"""Adjusted prices, returns, indexes, histories and valuations: against row-by-row versions
on the regular tables and on the copy with nulls and repeats, and on small cases by hand."""

import datetime as dt
import math
import os

import pytest

import brute_valuation as brute
from tickerforge.plans import quarterly, returns, statements, valuation
from tickerforge.sources import schemas

QUERIES = {
    "price_adjustments": (returns.run_price_adjustments, 2),
    "total_return_by_year": (returns.run_total_return_by_year, 2),
    "industry_price_index": (returns.run_industry_price_index, 2),
    "balance_sheet_history": (statements.run_balance_sheet_history, 4),
    "income_reconciliation": (quarterly.run_income_reconciliation, 3),
    "quarterly_ratios": (valuation.run_quarterly_ratios, 3),
    "ratio_backtest": (returns.run_ratio_backtest, 3),
    "point_in_time_valuation": (valuation.run_point_in_time_valuation, 2),
}


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None) == (b is None) and (a is None or a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(spark, data_root, name, folder):
    folder = os.path.join(data_root, folder)
    run, keys = QUERIES[name]
    rows = run(spark, folder).collect()
    got, want = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}, getattr(brute, name)(folder)
    assert len(got) == len(rows) > 0
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert len(values) == len(got[key]) and all(map(same, got[key], values)), (key, got[key], values)


D = dt.date
NOW = dt.datetime(2025, 1, 1)


def adjusted(spark, bars, actions):
    """``bars`` are (day of January 2024, close); ``actions`` (id, received, ex-day, split, dividend). Both are made up."""
    prices = spark.createDataFrame([("AAA", D(2024, 1, d), c, c, c, c, 100) for d, c in bars], schemas.DAILY_PRICES)
    rows = [(i, " aaa\t", NOW + dt.timedelta(days=r), D(2024, 1, d), s, c) for i, r, d, s, c in actions]
    announced = spark.createDataFrame(rows, schemas.CORPORATE_ACTIONS)
    return {r.date.day: r for r in returns.adjust_prices(prices, returns.effective_actions(announced)).collect()}


def test_split_and_dividend_on_one_day(spark):
    got = adjusted(spark, [(2, 20.0), (3, float("nan")), (5, 10.0)], [(1, 0, 4, 2.0, 1000.0)])
    assert got[2].price_factor == pytest.approx(0.475) and got[2].close == pytest.approx(9.5) and got[2].volume == 200.0
    assert got[5].price_factor == 1.0 and got[5].close == 10.0


def test_later_announcement_withdraws_an_action(spark):
    got = adjusted(spark, [(2, 20.0), (5, 10.0)], [(1, 0, 4, 2.0, None), (2, 1, 4, None, None), (3, 0, 5, 4.0, None)])
    assert got[2].price_factor == 0.25 and got[5].price_factor == 1.0


def test_actions_without_a_usable_price_or_ratio_change_nothing(spark):
    got = adjusted(spark, [(3, None), (4, 5.0)], [(1, 0, 3, None, 900.0), (2, 0, 4, -1.0, 900.0), (3, 0, 5, float("nan"), 5000.0)])
    assert {r.price_factor for r in got.values()} == {1.0} and got[3].close is None


def test_missing_quarter_gives_no_trailing_sum(spark):
    """Made-up quarters: the third of 2023 is missing."""
    quarters = [("AAA", 2022, 4), ("AAA", 2023, 1), ("AAA", 2023, 2), ("AAA", 2023, 4), ("AAA", 2024, 1), ("AAA", 2024, 2), ("AAA", 2024, 3)]
    lines = spark.createDataFrame([(*q, "parent_income", 10.0) for q in quarters], "ticker string, year int, quarter int, item string, value double")
    balance = spark.createDataFrame([("AAA", "balance", 2021, "capital", 70, 20_000.0)], schemas.STATEMENT_LINES)
    prices = spark.createDataFrame([], schemas.DAILY_PRICES)
    got = {(r.year, r.quarter): (r.ttm_income, r.eps) for r in valuation.quarterly_ratios(lines.drop("item", "value"), lines, balance, prices).collect()}
    assert got == {q[1:]: (40.0, 20.0) if q[1:] == (2024, 3) else (None, None) for q in quarters}


def test_three_quarters_do_not_make_a_year(spark):
    """Made-up lines: 2023 has four quarters, 2024 three."""
    yearly = spark.createDataFrame([("AAA", "income", y, "revenue", 3, 50.0) for y in (2022, 2023, 2024)], schemas.STATEMENT_LINES)
    lines = spark.createDataFrame([("AAA", y, q, "revenue", 10.0) for y, q in ((2023, 1), (2023, 2), (2023, 3), (2023, 4), (2024, 1), (2024, 2), (2024, 3))],
                                  "ticker string, year int, quarter int, item string, value double")
    got = {r.year: tuple(r)[4:] for r in quarterly.income_reconciliation(yearly, lines).collect()}
    assert got == {2022: (0, None, None), 2023: (4, 40.0, 10.0), 2024: (3, None, None)}


def test_fifths_of_many_companies(spark):
    """Made-up ratios with many equal ones, ranked over more ranges than one."""
    import random
    rng = random.Random(1)
    rows = [(f"T{i}", 2020, float(rng.choice([0, 1, rng.randint(2, 3000)]))) for i in range(2000)]
    clean = spark.createDataFrame([(t, y, *[v] * len(schemas.RATIO_COLUMNS)) for t, y, v in rows], schemas.FINANCIAL_RATIO)
    later = spark.createDataFrame([(t, y, v * 2) for t, y, v in rows], "ticker string, year int, holding_return double")
    want = {}
    for _, _, value in rows:
        want.setdefault(1 + 5 * sum(v < value for _, _, v in rows) // len(rows), []).append(value * 2)
    got = {r.bucket: (r.companies, r.mean_return) for r in returns.ratio_backtest(clean, later).where("ratio = 'pe'").collect()}
    assert got == {b: (len(v), pytest.approx(sum(v) / len(v))) for b, v in want.items()}
