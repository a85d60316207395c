"""Table creation, collapsing helpers, label order, warehouse cleaning and validation."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from tickerforge.operators.choose import first_non_null
from tickerforge.operators.reshape import natural_label_order
from tickerforge.plans.maintenance import CleanWarehouseJob, ValidateWarehouseJob, constraint_violations
from tickerforge.sources import schemas
from tickerforge.sources.warehouse import TICKER_BUCKETS, Warehouse, with_run

SCHEMAS = {"companies": schemas.COMPANIES, "balance_sheet": schemas.STATEMENT_LINES,
           "financial_ratio": schemas.FINANCIAL_RATIO, "quarterly_reports": schemas.QUARTERLY_REPORTS}


def test_init_tables_is_idempotent(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert sorted(wh.init_tables(SCHEMAS)) == sorted(SCHEMAS)
    assert wh.init_tables(SCHEMAS) == []
    assert wh.read("companies", schemas.COMPANIES).count() == 0


def test_first_non_null(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5.0), ("a", 3, 7.0), ("b", 1, None)],
                               "k string, pos int, v double")
    assert rows_of(first_non_null(df, ["k"], "v", ["pos"])) == [("a", 5.0), ("b", None)]


def test_natural_label_order(spark):
    df = spark.createDataFrame([("x_10",), ("x_2",), ("x",), ("a_1",)], "label string")
    assert [r.label for r in natural_label_order(df).collect()] == ["a_1", "x", "x_2", "x_10"]


def test_clean_job_normalizes_dedups_and_scrubs(spark, scratch):
    wh = Warehouse(spark, scratch)
    # Made-up dirty rows: padded tickers, a repeated key, a future and a missing year.
    wh.replace("companies", spark.createDataFrame(
        [(" aaa ", " Công Ty A ", "THÉP"), ("AAA", "công ty a", "thép")], schemas.COMPANIES))
    wh.replace("balance_sheet", spark.createDataFrame(
        [("aaa ", "balance", 2019, "assets", 65, 1.0), ("AAA", "balance", 2019, "assets", 65, 1.0),
         ("AAA", "balance", 2031, "assets", 65, 2.0), ("AAA", "balance", None, "assets", 65, 3.0)],
        schemas.STATEMENT_LINES))
    ratio_row = ["AAA", 2019] + [0.0] * 30
    wh.replace("financial_ratio", spark.createDataFrame([tuple(ratio_row)], schemas.FINANCIAL_RATIO))
    job = CleanWarehouseJob(wh, SCHEMAS)
    job.run()
    assert rows_of(wh.read("companies", schemas.COMPANIES)) == [("AAA", "công ty a", "thép")]
    assert rows_of(wh.read("balance_sheet", schemas.STATEMENT_LINES)) == [("AAA", "balance", 2019, "assets", 65, 1.0)]
    r = wh.read("financial_ratio", schemas.FINANCIAL_RATIO).first().asDict()
    assert r["eps"] is None and r["roaa"] is None and r["debt_to_assets_ratio"] == 0.0
    before = {n: rows_of(wh.read(n, s)) for n, s in SCHEMAS.items() if wh.exists(n)}
    job.run()
    assert {n: rows_of(wh.read(n, s)) for n, s in SCHEMAS.items() if wh.exists(n)} == before


def test_validate_job_reports_violations(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("companies", spark.createDataFrame([("AAA", "a", "b"), ("AAA", "a", "b")], schemas.COMPANIES))
    wh.replace("quarterly_reports", spark.createDataFrame(
        [("ZZZ", 2020, 5, "[]", dt.datetime(2026, 1, 1))], schemas.QUARTERLY_REPORTS))
    got = {(r.table_name, r.rule, r.ticker) for r in ValidateWarehouseJob(wh, SCHEMAS).run().collect()}
    assert ("companies", "primary_key", "AAA") in got
    assert ("quarterly_reports", "foreign_key", "ZZZ") in got
    assert ("quarterly_reports", "quarter_range", "ZZZ") in got


def test_clean_job_keeps_the_last_stored_row(spark, scratch):
    """Made-up rows: one key twice, the smaller value stored last."""
    wh = Warehouse(spark, scratch)
    rows = [("AAA", "first", "steel"), ("AAA", "a later name", "steel")]
    wh.replace("companies", spark.createDataFrame(rows, schemas.COMPANIES).coalesce(1))
    CleanWarehouseJob(wh, SCHEMAS).run()
    assert rows_of(wh.read("companies", schemas.COMPANIES)) == rows[1:]


def test_cleaning_keeps_the_later_load_over_several_files(spark, scratch):
    """Made-up lines: two loads store one company and year, and a third company's bucket is rewritten in between."""
    wh = Warehouse(spark, scratch)
    line = lambda ticker, item, value: (ticker, "balance", 2020, item, 1, value)
    frame = lambda rows: spark.createDataFrame(rows, schemas.STATEMENT_LINES).repartition(3)
    wh.append_load("balance_sheet", schemas.STATEMENT_LINES, frame([line(t, i, 9.0) for t in ("AAA", "BBB", "CCC") for i in ("assets", "capital", "equity")]), 1)
    wh.append_load("balance_sheet", schemas.STATEMENT_LINES, frame([line("aaa ", "assets", 1.0), line("aaa ", "capital", None)]), 2)
    wh.append_load("balance_sheet", schemas.STATEMENT_LINES, frame([line("AAA", "assets", 5.0)]), 2)  # already stored
    for ticker in ("BBB", "AAA"):
        rows = wh.read("balance_sheet", with_run(schemas.STATEMENT_LINES)).where(F.col("ticker") == ticker)
        wh.replace_tickers("balance_sheet", schemas.STATEMENT_LINES, rows, rows, run=1)
    CleanWarehouseJob(wh, SCHEMAS).run()
    found = {(r.ticker, r["item"], r.value, r.loaded_run) for r in wh.read("balance_sheet", with_run(schemas.STATEMENT_LINES)).collect()}
    assert found == {("AAA", "assets", 1.0, 2), ("AAA", "capital", None, 2)} | {(t, i, 9.0, 1) for t in ("BBB", "CCC") for i in ("assets", "capital", "equity")}


def test_constraint_violations(spark):
    """Made-up rows: what two loads stored, before cleaning."""
    rows = [("balance_sheet", "AAA", 2020, "assets", 1.0, 1), ("balance_sheet", "AAA", 2020, "equity", 1.0, 1), ("balance_sheet", "AAA", 2020, "assets", 1.0, 2),
            ("balance_sheet", "ZZZ", 2018, "assets", 1.0, 2), ("financial_ratio", "AAA", None, "pe", 1.0, 2), ("financial_ratio", "AAA", 2021, "pe", 1.0, 2)]
    values = spark.createDataFrame(rows, "table_name string, ticker string, year int, item string, value double, loaded_run int")
    found = rows_of(constraint_violations(values, spark.createDataFrame([("AAA",)], "ticker string")))
    assert found == sorted([("balance_sheet", "AAA", 2020, "primary_key", 2), ("balance_sheet", "ZZZ", 2018, "foreign_key", 1),
                            ("balance_sheet", "ZZZ", 2018, "year", 1), ("financial_ratio", "AAA", None, "primary_key", 1)], key=repr)


def test_appended_load_writes_one_file_per_bucket(spark, tmp_path):
    """However many tasks write it: many small files would slow down every later read."""
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.range(2000).select(
        F.concat(F.lit("T"), F.col("id")).alias("ticker"), F.lit("balance").alias("statement"), F.lit(2020).alias("year"),
        F.lit("assets").alias("item"), F.lit(1).alias("position"), F.col("id").cast("double").alias("value"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        wh.append_load("balance_sheet", schemas.STATEMENT_LINES, rows, 1)
    finally:
        spark.conf.set(name, before)
    buckets = list((tmp_path / "balance_sheet" / "data").glob("bucket=*"))
    assert len(buckets) == TICKER_BUCKETS and all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)
    assert wh.read("balance_sheet", schemas.STATEMENT_LINES).agg(F.sum("value")).first()[0] == 1999 * 1000
