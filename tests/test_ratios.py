"""The ratio formulas on a hand-computed two-year case, then cleaning."""

import datetime as dt

import pytest

from tickerforge.plans import ratios
from tickerforge.sources.schemas import STATEMENT_LINES

BAL = {"capital": (1e6, 1e6), "equity": (2e6, 3e6), "total_equity": (2e6, 3e6), "assets": (4e6, 6e6),
       "cur_liab": (1e6, 1e6), "payables": (2e5, 4e5)}
INC = {"revenue": (4e6, 5e6), "cogs": (-2.4e6, -3e6), "pretax": (5e5, 7e5), "interest": (-1e5, -1e5),
       "net_income": (4e5, 5e5), "parent_income": (4e5, 5e5)}

EXPECTED = {
    2019: dict(eps=4000, bvps=20000, pe=10, pb=2, ps=1, ebit_margin=15, interest_coverage_ratio=6,
               revenue_growth=0, net_income_growth=0, roaa=0, roea=0, roce=0,
               payable_turnover=0, days_payable_outstanding=0),
    2020: dict(eps=5000, bvps=30000, pe=12, pb=2, ps=1.2, ebit_margin=16, interest_coverage_ratio=8,
               revenue_growth=25, net_income_growth=25, roaa=10, roea=20, roce=20,
               payable_turnover=10, days_payable_outstanding=36.5),
}


def _long(spark, statement, values):
    rows = [("AAA", statement, 2019 + i, item, n, v[i]) for n, (item, v) in enumerate(values.items()) for i in (0, 1)]
    return spark.createDataFrame(rows, STATEMENT_LINES)


@pytest.fixture(scope="module")
def computed(spark):
    prices = spark.createDataFrame(
        [("AAA", dt.date(2019, 12, 31), 40.0), ("AAA", dt.date(2020, 12, 30), 60.0),
         ("AAA", dt.date(2020, 12, 31), None), ("AAA", dt.date(2021, 3, 1), 70.0)],
        "ticker string, date date, close double")
    vendor_cols = ", ".join(f"{i} double" for i, _ in ratios.VENDOR_RATIOS)
    vendor = spark.createDataFrame([("AAA", y, *[None] * 9) for y in (2019, 2020)],
                                   f"ticker string, year int, {vendor_cols}")
    inputs = ratios.RatioInputs(None, balance=_long(spark, "balance", BAL), income=_long(spark, "income", INC),
                                cash_flow=spark.createDataFrame([], STATEMENT_LINES), prices=prices, vendor=vendor)
    return {r.year: r.asDict() for r in ratios.ratios(inputs).collect()}


@pytest.mark.parametrize("year", [2019, 2020])
def test_hand_case(computed, year):
    got = computed[year]
    for name, want in EXPECTED[year].items():
        assert got[name] == pytest.approx(want, abs=1e-9), name


def test_cash_conversion_cycle_null_without_inventory_days(computed):
    assert computed[2019]["cash_conversion_cycle"] is None


def test_cleaning_nulls_base_year_zeros(spark, computed):
    df = spark.createDataFrame([tuple(computed[y][c] for c in ["ticker", "year", *ratios.RATIO_COLUMNS])
                                for y in (2019, 2020)],
                               "ticker string, year int, " + ", ".join(f"{c} double" for c in ratios.RATIO_COLUMNS))
    clean = {r.year: r.asDict() for r in ratios.clean_ratio_values(df).collect()}
    for name in ["roaa", "roea", "roce", "revenue_growth", "payable_turnover"]:
        assert clean[2019][name] is None
        assert clean[2020][name] == computed[2020][name]
    again = {r.year: r.asDict() for r in ratios.clean_ratio_values(ratios.clean_ratio_values(df)).collect()}
    assert again == clean


def test_cleaning_classes(spark):
    inf = float("inf")
    cols = ["ticker", "year", "eps", "roaa", "debt_to_assets_ratio"]
    df = spark.createDataFrame([("A", 2019, 0.0, 0.0, 0.0), ("A", 2020, 0.0, 0.0, inf), ("A", 2021, inf, -inf, 3.0),
                                ("A", 2022, float("nan"), 5.0, float("nan"))],
                               "ticker string, year int, eps double, roaa double, debt_to_assets_ratio double")
    got = [tuple(r) for r in ratios.clean_ratio_values(df).orderBy("year").select(*cols).collect()]
    assert got == [("A", 2019, None, None, 0.0), ("A", 2020, None, 0.0, None), ("A", 2021, None, None, 3.0),
                   ("A", 2022, None, 5.0, None)]
