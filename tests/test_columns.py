import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerforge.functions import columns as C
from tickerforge.sources.templates import fold

INF = float("inf")


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_norm_ticker_strips_tabs_and_spaces(spark):
    got = one(spark, C.norm_ticker("t"), "t string", [(" abc\t",), ("\tX y ",), (None,)])
    assert got == ["ABC", "X Y", None]


def test_trim_spaces_keeps_tabs(spark):
    assert one(spark, C.trim_spaces("t"), "t string", [(" \ta\t ",)]) == ["\ta\t"]


def test_float_divide_rules(spark):
    rows = [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, None), (6.0, 3.0), (INF, INF)]
    got = one(spark, C.float_divide("n", "d"), "n double, d double", rows)
    assert got == [INF, -INF, None, None, None, 2.0, None]


def test_round_even_matches_numpy(spark):
    vals = np.random.default_rng(7).normal(0, 1000, 3000).round(5).tolist() + [1.015, 0.125, 2.5, -2.5, 0.005]
    got = one(spark, C.round_even("x", 2), "x double", [(v,) for v in vals])
    assert got == [float(np.round(v, 2)) for v in vals]
    got0 = one(spark, C.round_even("x", 0), "x double", [(v,) for v in vals])
    assert got0 == [float(np.round(v, 0)) for v in vals]


def test_round_even_keeps_infinity(spark):
    assert one(spark, C.round_even("x", 2), "x double", [(INF,), (None,)]) == [INF, None]


def test_zero_if_null(spark):
    got = one(spark, C.zero_if_null("x"), "x double", [(None,), (float("nan"),), (INF,), (2.0,)])
    assert got == [0.0, 0.0, INF, 2.0]


def test_round_half_away(spark):
    got = one(spark, C.round_half_away_long("x"), "x double",
              [(10.5,), (-10.5,), (2.4,), (None,), (float("nan"),), (1e30,)])
    assert got == [11, -11, 2, None, None, None]


def test_number_mask(spark):
    got = one(spark, C.pg_number_mask("x"), "x long",
              [(16148,), (0,), (-16148,), (999999999,), (1000000000,), (None,)])
    assert got == ["      16,148", "           0", "     -16,148", " 999,999,999", " ###,###,###", None]


def test_json_array_classification(spark):
    # Made-up reply texts: broken, object, JSON null, empty and normal arrays.
    rows = [("[]",), ("null",), ('{"error":"x"}',), ('[{"a":1}',), ('[{"v":NaN}]',), ("junk",), ("[1,2]",)]
    assert one(spark, C.json_array_size("d"), "d string", rows) == [0, None, None, None, 1, None, 2]


def test_parse_values_python_literal(spark):
    rows = [("[{'year': 2019, 'value': None}, {'year': 2020, 'value': 5}]",),
            ('[{"year":2021,"value":NaN}]',), ("[{'year': 2022, 'value': nan}]",), ("not a list",), (None,)]
    got = one(spark, C.parse_values(F.col("v")), "v string", rows)
    assert [(e.year, e.value) for e in got[0]] == [(2019, None), (2020, 5.0)]
    assert got[1][0].year == 2021 and math.isnan(got[1][0].value)
    assert got[2][0].year == 2022 and math.isnan(got[2][0].value)
    assert got[3] is None and got[4] is None


def test_date10(spark):
    got = one(spark, C.date10("d"), "d string", [("2024-12-05T00:00:00",), ("2024-12-06",), (None,), (" 2024-1",)])
    assert [str(x) if x else None for x in got] == ["2024-12-05", "2024-12-06", None, None]


@pytest.mark.parametrize("text,expected", [
    ("Doanh thu thuần bán hàng và dịch vụ", "doanh_thu_thuan_ban_hang_va_dich_vu"),
    ("DT thuần", "dt_thuan"),
    ("Đầu tư (%)", "dau_tu"),
    ("Nợ vay/VCSH", "no_vay_vcsh"),
    ("  --EV/EBITDA--  ", "ev_ebitda"),
])
def test_fold(text, expected):
    assert fold(text) == expected
