"""Column expressions shared by every job. All are ``Column -> Column`` and stay
inside whole-stage code generation (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


_CONSTANTS: dict = {}


def _constant(key: str, make) -> Column:
    """A literal Column built once per Spark context and reused; Columns are
    immutable expressions, so sharing them between plans is safe."""
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    ctx = (id(sc), sc.applicationId if sc is not None else None)
    if _CONSTANTS.get("__ctx") != ctx:
        _CONSTANTS.clear()
        _CONSTANTS["__ctx"] = ctx
    if key not in _CONSTANTS:
        _CONSTANTS[key] = make()
    return _CONSTANTS[key]


def _null_double() -> Column:
    return _constant("null_double", lambda: F.lit(None).cast("double"))


def _inf(sign: int = 1) -> Column:
    return _constant(f"inf{sign}", lambda: F.lit(float("inf") * sign))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_ticker(c) -> Column:
    """Ticker key: surrounding white space removed, upper-cased."""
    return F.upper(strip_ws(c))


def trim_spaces(c) -> Column:
    """SQL ``trim``: only the space character is removed; tabs stay."""
    return F.trim(_col(c))


def nan_to_null(c) -> Column:
    """NaN is a missing value, as in pandas."""
    return F.nanvl(_col(c), _null_double())


def is_finite(c) -> Column:
    """Whether a value is a number: not NULL, NaN or an infinity."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def float_divide(n, d) -> Column:
    """Division with floating-point rules: x/0 is a signed infinity, 0/0 and any
    NULL input give NULL, and a NaN result (inf/inf) is NULL."""
    n, d = _col(n), _col(d)
    return (
        F.when(n.isNull() | d.isNull(), _null_double())
        .when(d == 0, F.when(n > 0, _inf(1))
              .when(n < 0, _inf(-1))
              .otherwise(_null_double()))
        .otherwise(nan_to_null(n.cast("double") / d))
    )


def round_even(c, places: int) -> Column:
    """Round half to even at ``places`` decimals the way NumPy does:
    scale, round to the nearest even integer, unscale. Infinities stay."""
    c = _col(c)
    if places == 0:
        return nan_to_null(F.rint(c))
    scale = float(10 ** places)
    return nan_to_null(F.rint(c * F.lit(scale)) / F.lit(scale))


def zero_if_null(c) -> Column:
    """pandas ``fillna(0)``: missing (NULL or NaN) becomes 0; infinities stay."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def round_half_away_long(c) -> Column:
    """Round half away from zero to a whole number (NUMERIC then BIGINT).
    NaN and values beyond the BIGINT range give NULL instead of failing."""
    c = _col(c)
    ok = ~F.isnan(c) & (F.abs(c) < F.lit(9.2e18))
    return F.when(ok, F.round(c, 0).cast("long"))


def date10(c) -> Column:
    """Date from text whose first 10 characters are ``yyyy-MM-dd``; text that
    is not a date gives NULL instead of failing the job."""
    return F.call_function("try_to_date", F.substring(_col(c), 1, 10), F.lit("yyyy-MM-dd"))


def array_text(c) -> Column:
    """``c`` where it starts with ``[`` and ends with ``]`` but for white space, else
    NULL: the JSON reader itself ignores text that follows a complete array."""
    c = _col(c)
    return F.when(F.trim(c, F.lit(" \t\r\n")).like("[%]"), c)


def json_elements(c) -> Column:
    """The elements of a JSON array as raw JSON text; NULL when the text is not
    a JSON array (objects, scalars, ``null``, truncated or non-JSON text, or an
    array with other text after it)."""
    return F.from_json(array_text(c), T.ArrayType(T.StringType()))


def json_array_size(c) -> Column:
    """Number of elements of a JSON array; NULL when the text is not one."""
    arr = json_elements(c)
    return F.when(arr.isNotNull(), F.size(arr))


YEAR_VALUE = T.ArrayType(T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
]))

YEAR_QUARTER_VALUE = T.ArrayType(T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
]))


def parse_values(c, schema=YEAR_VALUE) -> Column:
    """Parse an item's ``values`` given as JSON text or as a Python literal
    (single quotes, ``None``, ``nan``). The JSON reader accepts single quotes;
    ``None`` and ``nan`` are rewritten to their JSON spellings first."""
    text = F.regexp_replace(_col(c), r"\bNone\b", "null")
    text = F.regexp_replace(text, r"\bnan\b", "NaN")
    return F.from_json(text, schema)


def pg_number_mask(c) -> Column:
    """Text of a whole number in a ``999,999,999`` mask: comma thousands,
    right-aligned in 12 characters (one sign position plus 11); a magnitude
    over 999,999,999 shows as ``' ###,###,###'``."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.abs(c) > 999999999, F.lit(" ###,###,###"))
        .otherwise(F.lpad(F.format_number(c.cast("double"), 0), 12, " "))
    )
