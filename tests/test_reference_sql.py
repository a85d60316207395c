"""Queries against their reference SQL, run by DuckDB over the same files."""

import glob
import math
import os

import duckdb
import pytest

from tickerforge.plans import maintenance, prices, quarterly, universe, vendor

CASES = [
    ("company_universe", universe.run_company_universe, universe.COMPANY_UNIVERSE_SQL),
    ("exchange_tickers", universe.run_exchange_tickers, universe.EXCHANGE_TICKERS_SQL),
    ("normalize_companies", universe.run_normalize_companies, universe.NORMALIZE_COMPANIES_SQL),
    ("vendor_income_long", vendor.run_vendor_income_long, vendor.VENDOR_INCOME_LONG_SQL),
    ("drop_invalid_years", vendor.run_drop_invalid_years, vendor.DROP_INVALID_YEARS_SQL),
    ("dedup_stored_rows", vendor.run_dedup_stored_rows, vendor.DEDUP_STORED_ROWS_SQL),
    ("check_ranges", quarterly.run_check_ranges, quarterly.CHECK_RANGES_SQL),
    ("price_revision_audit", prices.run_price_revision_audit, prices.PRICE_REVISION_AUDIT_SQL),
    ("vendor_ratios_long", vendor.run_vendor_ratios_long, vendor.VENDOR_RATIOS_LONG_SQL),
    ("check_primary_key", maintenance.run_check_primary_key, maintenance.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", maintenance.run_check_foreign_key, maintenance.CHECK_FOREIGN_KEY_SQL),
    ("check_columns", maintenance.run_check_columns, maintenance.CHECK_COLUMNS_SQL),
]


def duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(rows):
    def cell(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else round(x, 6)
        return x
    return sorted((tuple(cell(x) for x in r) for r in rows), key=lambda t: tuple((v is None, repr(v)) for v in t))


@pytest.mark.parametrize("sub", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, sub, name, fn, sql):
    folder = os.path.join(data_root, sub)
    got = fn(spark, folder)
    want = duck(folder).sql(sql)
    assert [c.lower() for c in want.columns] == [c.lower() for c in got.columns]
    assert canon(map(tuple, got.collect())) == canon(want.fetchall())
