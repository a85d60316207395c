"""Warehouse jobs: writes, reruns, refresh and cascade deletes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tickerforge.plans import prices, quarterly, ratios, statements, universe
from tickerforge.plans.maintenance import CascadeDeleteJob, QuarantineJob, run_quarantine_failed_payloads
from tickerforge.sources import schemas
from tickerforge.sources.landing import Landing
from tickerforge.sources.warehouse import Warehouse, with_run, with_year


def files(wh, name):
    """The data files of a partitioned table."""
    return {os.path.join(folder, f) for folder, _, names in os.walk(wh.table_path(name))
            for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_company_universe_job_is_idempotent(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    job = universe.CompanyUniverseJob(spark, Landing(spark, small), wh)
    first = rows_of(job.run())
    second = rows_of(job.run())
    assert first == second == rows_of(universe.run_company_universe(spark, small))
    assert wh.exists("listing_staging")


def test_statement_job_skips_loaded_tickers_unless_refresh(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    ctx = statements.Context(spark, small)
    expected = rows_of(statements.run_balance_sheet_load(spark, small))
    assert rows_of(statements.StatementLoadJob(ctx, wh, "balance").run()) == expected
    before = files(wh, "balance_sheet")
    assert rows_of(statements.StatementLoadJob(ctx, wh, "balance").run()) == expected
    assert files(wh, "balance_sheet") == before
    assert rows_of(statements.StatementLoadJob(ctx, wh, "balance", refresh=True).run()) == expected
    assert not files(wh, "balance_sheet") & before


def test_price_jobs_write_only_touched_years(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    ctx = statements.Context(spark, small)
    jobs = prices.PriceJobs(ctx, wh)
    jobs.backfill()
    assert rows_of(jobs.stored()) == rows_of(prices.run_price_backfill(spark, small))
    jobs.backfill()
    assert rows_of(jobs.stored()) == rows_of(prices.run_price_backfill(spark, small))
    jobs.catchup()
    assert rows_of(jobs.stored()) == rows_of(prices.run_price_catchup(spark, small))
    staged = jobs.stage_quotes()
    assert staged.count() == prices.run_quote_staging_upsert(spark, small).count()


def test_catchup_on_empty_table_changes_nothing(spark, small):
    ctx = statements.Context(spark, small)
    empty = spark.createDataFrame([], schemas.DAILY_PRICES)
    assert prices.price_catchup(ctx, empty).count() == 0


def test_quarterly_job_and_cascade_delete(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    ctx = statements.Context(spark, small)
    stored = quarterly.QuarterlyReportsJob(ctx, wh).run()
    assert stored.count() == quarterly.run_quarterly_reports_load(spark, small).count()
    some = stored.select("ticker").distinct().limit(1)
    gone = [r.ticker for r in some.collect()]
    CascadeDeleteJob(wh, {"quarterly_reports": schemas.QUARTERLY_REPORTS, "companies": schemas.COMPANIES}).run(
        spark.createDataFrame([(t,) for t in gone], "ticker string"))
    left = wh.read("quarterly_reports", schemas.QUARTERLY_REPORTS)
    assert left.where(left.ticker.isin(gone)).count() == 0


def test_cash_flow_jobs_share_pending_and_record_failures(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    wh = Warehouse(spark, scratch)
    ctx = statements.Context(spark, folder)
    indirect = statements.StatementLoadJob(ctx, wh, "cash_flow_indirect").run()
    direct = statements.StatementLoadJob(ctx, wh, "cash_flow_direct").run()
    assert rows_of(indirect) == rows_of(statements.run_cash_flow_indirect_load(spark, folder))
    assert rows_of(direct) == rows_of(statements.run_cash_flow_direct_load(spark, folder))
    both = {r.ticker for r in indirect.select("ticker").distinct().collect()}
    assert not both & {r.ticker for r in direct.select("ticker").distinct().collect()}
    assert wh.exists("load_failures")
    statements.StatementLoadJob(ctx, wh, "income").run()
    assert wh.read("income_statement", schemas.STATEMENT_LINES).count() == \
        statements.run_income_statement_load(spark, folder).count()


def test_cascade_delete_reaches_prices(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    ctx = statements.Context(spark, small)
    jobs = prices.PriceJobs(ctx, wh)
    jobs.backfill()
    before = jobs.stored()
    victim = before.select("ticker").orderBy("ticker").first().ticker
    expected = before.where(before.ticker != victim).count()
    CascadeDeleteJob(wh, {"companies": schemas.COMPANIES}).run(spark.createDataFrame([(victim,)], "ticker string"))
    after = jobs.stored()
    assert after.where(after.ticker == victim).count() == 0
    assert after.count() == expected


def test_refresh_moves_tickers_that_changed_cash_flow_method(spark, small, scratch):
    """The stored rows are made up for the test: each method's rows lie in the other's table."""
    wh, ctx = Warehouse(spark, scratch), statements.Context(spark, small)
    indirect = statements.run_cash_flow_indirect_load(spark, small)
    wh.replace("cash_flow_direct", indirect)
    statements.StatementLoadJob(ctx, wh, "cash_flow_indirect", refresh=True).run()
    assert wh.read("cash_flow_direct", statements.STATEMENT_LINES).count() == 0
    assert rows_of(wh.read("cash_flow_indirect", statements.STATEMENT_LINES)) == rows_of(indirect)


def test_one_new_ticker_leaves_other_buckets_alone(spark, small, scratch):
    wh, ctx = Warehouse(spark, scratch), statements.Context(spark, small)
    full = statements.run_balance_sheet_load(spark, small)
    ticker = full.select("ticker").orderBy("ticker").first().ticker
    wh.replace("balance_sheet", full.where(F.col("ticker") != ticker))
    before = files(wh, "balance_sheet")
    assert rows_of(statements.StatementLoadJob(ctx, wh, "balance").run()) == rows_of(full)
    changed = {os.path.dirname(f) for f in files(wh, "balance_sheet") ^ before}
    assert len(changed) == 1


def test_loaded_ticker_without_new_rows_loses_its_old_ones(spark, scratch):
    """Made-up rows: AAA was loaded again and gave nothing."""
    wh = Warehouse(spark, scratch)
    old = [("AAA", "balance", 2020, "assets", 65, 1.0), ("BBB", "balance", 2020, "assets", 65, 2.0)]
    wh.replace("balance_sheet", spark.createDataFrame(old, schemas.STATEMENT_LINES))
    wh.replace_tickers("balance_sheet", schemas.STATEMENT_LINES, spark.createDataFrame([], schemas.STATEMENT_LINES),
                       spark.createDataFrame([("AAA",)], "ticker string"))
    assert rows_of(wh.read("balance_sheet", schemas.STATEMENT_LINES)) == old[1:]


def test_cascade_delete_empties_a_year(spark, scratch):
    """Made-up prices: AAA is the only ticker of 2020."""
    wh = Warehouse(spark, scratch)
    rows = [("AAA", dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1), ("BBB", dt.date(2021, 1, 4), 2.0, 2.0, 2.0, 2.0, 2)]
    prices_ = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    wh.write_partitioned("daily_prices", prices_.withColumn("year", F.year("date")), "year")
    CascadeDeleteJob(wh, {}).run(spark.createDataFrame([("AAA",)], "ticker string"))
    assert rows_of(wh.read("daily_prices", with_year(schemas.DAILY_PRICES)).drop("year")) == rows[1:]


def test_running_jobs_twice_changes_nothing(spark, small, scratch):
    wh, ctx = Warehouse(spark, scratch), statements.Context(spark, small)
    names = ["quarantine", "quarterly_violations", "load_failures", "quote_staging", "financial_ratio"]

    def run():
        jobs = prices.PriceJobs(ctx, wh)
        jobs.backfill()
        jobs.stage_quotes()
        QuarantineJob(ctx, wh).run()
        quarterly.QuarterlyReportsJob(ctx, wh).run()
        statements.StatementLoadJob(ctx, wh, "balance").run()
        ratios.FinancialRatioJob(ctx, wh).run()
        found = {}
        for name in names:
            path = wh.current_path(name) or f"{wh.table_path(name)}/data"
            found[name] = rows_of(spark.read.parquet(path))
        return found

    first = run()
    assert first == run()
    assert first["quote_staging"] == rows_of(prices.run_quote_staging_upsert(spark, small))
    assert {r[:2] for r in rows_of(run_quarantine_failed_payloads(spark, small))} <= {r[:2] for r in first["quarantine"]}


def test_ratios_from_stored_tables_equal_those_from_landed_replies(spark, small, scratch):
    wh, ctx = Warehouse(spark, scratch), statements.Context(spark, small)
    for statement in statements.StatementLoadJob.TABLES:
        statements.StatementLoadJob(ctx, wh, statement).run()
    jobs = prices.PriceJobs(ctx, wh)
    jobs.backfill()
    jobs.catchup()
    want = ratios.ratios(ratios.RatioInputs(ctx)).select(*schemas.FINANCIAL_RATIO.names)
    assert rows_of(ratios.FinancialRatioJob(ctx, wh).run()) == rows_of(want)


def test_same_day_update_changes_only_close_and_volume(spark, small, scratch):
    wh, ctx = Warehouse(spark, scratch), statements.Context(spark, small)
    jobs, day = prices.PriceJobs(ctx, wh), dt.date(2025, 8, 1)
    jobs.backfill()
    before = {(r.ticker, r.date): r for r in jobs.stored().collect()}
    jobs.update_today(day)
    after = {(r.ticker, r.date): r for r in jobs.stored().collect()}
    assert all((r.open, r.high, r.low) == (after[k].open, after[k].high, after[k].low) for k, r in before.items())
    assert all(after[k] == r for k, r in before.items() if k[1] != day)
    assert rows_of(jobs.stored()) == rows_of(prices.upsert_prices_today(ctx, prices.price_backfill(ctx), day))


def test_later_ratio_loads_add_only_tickers_without_rows(spark, data_root, scratch):
    folder, day = os.path.join(data_root, "sf0.01"), dt.date(2025, 8, 31)
    wh, ratio = Warehouse(spark, scratch), with_run(schemas.FINANCIAL_RATIO)
    early, late = statements.Context(spark, folder, day), statements.Context(spark, folder)
    job = lambda ctx, run: ratios.FinancialRatioJob(ctx, wh, as_of=day if run == 1 else prices.DEFAULT_AS_OF, run=run)
    job(early, 1).run()
    first = rows_of(wh.read("financial_ratio", ratio))
    seen = ratios.ratios(ratios.RatioInputs(early, prices=prices.catchup_prices(early, day)))
    assert [r[:-1] for r in first] == rows_of(seen.select(*schemas.FINANCIAL_RATIO.names)) and {r[-1] for r in first} == {1}
    job(late, 2).run()
    second = rows_of(wh.read("financial_ratio", ratio))
    held = {r[0] for r in first}
    now = ratios.ratios(ratios.RatioInputs(late)).select(*schemas.FINANCIAL_RATIO.names)
    assert second == rows_of(spark.createDataFrame(first, ratio).unionByName(
        now.where(~F.col("ticker").isin(list(held))).withColumn("loaded_run", F.lit(2))))
    before = files(wh, "financial_ratio")
    job(late, 3).run()
    assert files(wh, "financial_ratio") == before


def test_backlog_fills_only_missing_quarters(spark, scratch, data_root):
    """The row-by-row version walks the replies of ``sf0.01`` as both runs see them."""
    import brute
    folder, day = os.path.join(data_root, "sf0.01"), dt.date(2025, 6, 30)
    wh = Warehouse(spark, scratch)
    quarterly.QuarterlyReportsJob(statements.Context(spark, folder, day), wh, run=1).run()
    job = quarterly.QuarterlyReportsJob(statements.Context(spark, folder), wh, backlog=True, run=2)
    job.run()
    companies, want = brute.universe(folder), {}
    replies = [r for r in brute.load(folder, "quarter_payloads") if brute.tick(r["ticker"]) in companies and brute.parse_json_array(r["data"]) != []]
    key = lambda r: (brute.tick(r["ticker"]), r["year"], r["quarter"])
    for k, r in brute.latest([r for r in replies if r["fetched_at"].date() <= day and r["year"] <= 2026 and 1 <= r["quarter"] <= 4], key).items():
        want[k] = (r["request_id"], 1)
    for k, r in brute.latest([r for r in replies if 2020 <= r["year"] <= 2025 and 1 <= r["quarter"] <= 4], key).items():
        want.setdefault(k, (r["request_id"], 2))
    found = wh.read("quarterly_reports", with_run(job.STORED)).collect()
    assert {(r.ticker, r.year, r.quarter): (r.request_id, r.loaded_run) for r in found} == want
    assert {r.loaded_run for r in found} == {1, 2}
    before = files(wh, "quarterly_reports")
    job.run()
    assert files(wh, "quarterly_reports") == before
