"""Nested vendor statement replies: parsing, unnesting and template conforming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.columns import array_text, json_array_size, nan_to_null, parse_values, strip_ws
from tickerforge.sources.templates import Templates

REPORT_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("parentID", T.LongType()),
    T.StructField("expanded", T.BooleanType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("field", T.StringType()),
    # ``values`` is read as raw text: a JSON array, or that array written as a
    # Python literal string. parse_values handles both.
    T.StructField("values", T.StringType()),
])
REPORT_ITEMS = T.ArrayType(REPORT_ITEM)


def parse_items(data: Column) -> Column:
    """Items of a reply; NULL unless the text is a JSON array of objects."""
    return F.from_json(array_text(data), REPORT_ITEMS)


def usable(data: Column) -> Column:
    """A reply is usable when its text is a JSON array with at least one item."""
    return F.coalesce(json_array_size(data) >= 1, F.lit(False))


def reply_status(payloads: DataFrame) -> DataFrame:
    """Reply metadata with a usability flag; only this light frame is shuffled
    when choosing replies, never the payload text."""
    return payloads.select("ticker", "report_type", "request_id", "fetched_at",
                           usable(F.col("data")).alias("usable"))


def explode_items(df: DataFrame, data_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per item of each reply: ``item_index`` (0-based array order),
    ``name`` as given and the raw ``values`` text. The JSON is parsed once per
    reply, as the generator's input."""
    return (df.select(*keep, F.posexplode(parse_items(F.col(data_col))).alias("item_index", "it"))
            .select(*keep, "item_index", F.col("it.name").alias("name"), F.col("it.values").alias("values")))


def number_repeats(items: DataFrame, reply_keys: Sequence[str], repeated: Sequence[str]) -> DataFrame:
    """Trimmed ``label`` per item; the k-th occurrence (0-based, array order)
    of each label in ``repeated`` within a reply becomes ``label_k``.

    The frame is hash-partitioned by ticker first, which both this window and
    the later per-ticker aggregations reuse, so numbering adds no shuffle."""
    df = items.withColumn("label", strip_ws(F.col("name"))).repartition("ticker")
    if not repeated:
        return df
    # dense_rank: identical copies of one reply share item positions and so
    # get the same number, without a shuffle to drop the copies first.
    w = Window.partitionBy(*reply_keys, "label").orderBy("item_index")
    k = F.dense_rank().over(w) - 1
    return df.withColumn("label", F.when(F.col("label").isin(list(repeated)),
                                         F.concat(F.col("label"), F.lit("_"), k.cast("string")))
                         .otherwise(F.col("label")))


def explode_values(items: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per item and ``values`` element: ``value_index`` (NULL for an
    item with no parseable values), ``year``, ``value`` (NaN as NULL)."""
    cols = [c for c in items.columns if c not in ("values", "it")]
    two = items.select(*cols, F.posexplode_outer(parse_values(F.col("values"))).alias("value_index", "v"))
    return two.select(*cols, "value_index", F.col("v.year").alias("year"),
                      nan_to_null(F.col("v.value")).alias("value"))


def conform(long_df: DataFrame, templates: Templates, statement: str | dict[str, str],
            keep_years: str = "all", items: Sequence[str] | None = None,
            statement_col: str = "method") -> DataFrame:
    """Conform ``(ticker, year, line, value)`` rows to a template, where
    ``line`` is the template position the label matched.

    ``statement`` names the template, or maps values of ``statement_col`` to
    templates when each ticker's rows follow one of several (the two
    cash-flow methods), so both are conformed in one pass.

    Repeated cells are averaged over non-NULL values; rows with a NULL line
    (labels not in the template) only contribute their year. ``keep_years`` is
    ``"all"`` (every year seen) or ``"with_values"`` (years with a non-NULL
    value on a template line). Output: one row per kept (ticker, year) and
    template line (only lines of ``items`` when given), in template order,
    value NULL when absent.

    Callers hash-partition the rows by ticker once (see ``number_repeats``);
    both aggregations and the template explode then run without another
    shuffle.
    """
    routed = isinstance(statement, dict)
    keys = ["ticker", statement_col] if routed else ["ticker"]
    per_cell = (long_df.where(F.col("year").isNotNull())
                .groupBy(*keys, "year", "line").agg(F.avg("value").alias("value")))
    per_year = per_cell.groupBy(*keys, "year").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("line").isNotNull(), F.struct("line", "value")))).alias("m"),
        F.max(F.when(F.col("line").isNotNull(), F.col("value").isNotNull())).alias("has_value"),
    )
    if keep_years == "with_values":
        per_year = per_year.where(F.col("has_value"))
    if routed:
        lines, name = None, None
        for value, stmt in statement.items():
            hit = F.col(statement_col) == value
            lines = (F.when(hit, templates.lines_array(stmt, items)) if lines is None
                     else lines.when(hit, templates.lines_array(stmt, items)))
            name = F.when(hit, F.lit(stmt)) if name is None else name.when(hit, F.lit(stmt))
    else:
        lines, name = templates.lines_array(statement, items), F.lit(statement)
    exploded = per_year.select("ticker", "year", "m", name.alias("statement"), F.explode(lines).alias("l"))
    return exploded.select(
        "ticker", "statement", F.col("year").cast("int").alias("year"),
        F.col("l.item").alias("item"), F.col("l.position").alias("position"),
        F.try_element_at(F.col("m"), F.col("l.position")).cast("double").alias("value"),
    )
