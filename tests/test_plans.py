"""Plan checks: no Python evaluation, pushed-down filters, partition-independent results."""

import pytest

from conftest import rows_of
from tickerforge.plans import prices, ratios, statements


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [statements.run_balance_sheet_load, prices.run_price_catchup,
                                ratios.run_valuation_ratios])
def test_no_python_udfs(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_catchup_date_filter_reaches_the_scan(spark, sf001):
    ctx = statements.Context(spark, sf001)
    import datetime as dt
    bars = prices.catchup_bars(ctx.landing.price_updates, ctx.universe_tickers(), dt.date(2025, 10, 1),
                               dt.date(2025, 12, 31))
    text = plan_text(bars)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-10-01)" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(statements.run_balance_sheet_load(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(statements.run_balance_sheet_load(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
