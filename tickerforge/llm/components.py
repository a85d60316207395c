"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; a component is named by its smallest id.

    Each round points all larger neighbours of an id at its smallest one, and then
    the smaller ones too, which at least halves a chain. Rounds end when no link
    changes. Only a count and a checksum are read by the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = tables.keep(links, "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
