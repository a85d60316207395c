"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate between 0 and ``CAP`` copies, as close to one copy
each (in entropy) as the sources' word targets allow. The optimum tilts the odds
of a document exponentially: rate / (CAP - rate) = exp(multiplier * pull), with one
multiplier a source. A document's pull rises with its length but stays below 1, so
long ones give way first without vanishing. The multipliers solve a convex dual:
each Newton step is one distributed sum over the counts of documents by source
and size.

Rates are then rounded to whole copies, from a source's longest documents to its
shortest. Each size gets as many copies as bring the words taken so far nearest to
what the rates ask, so short documents make up for long ones and a source misses
its target by about half a short document. Among documents of one size, the hash
of the id decides who gets one copy more, so reruns agree.

A null text has no words and takes none. Null is a source like any other, last in
order. Repeated rows count and draw alike. Empty tables give empty results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.llm import tables

WEIGHTS = (5, 2, 1)
SHARE = 1.5
CAP = 2.0
STEPS = 8
WORD = r"[^\x20\x09-\x0D]+"
# Parts into which documents of one source and size are dealt to be numbered.
PARTS = 1024


def size(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """``source, source_size, mean_size, target`` from ``source, size, documents`` counts.

    Weights repeat over the sources in code point order. What a source cannot
    hold below ``cap`` times its size is shared among the others by weight.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents"))
    # One row a source: these windows see the list of sources, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = Window.orderBy("room", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (per_source.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * cap)
            .withColumn("room", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "level"))).over(everyone)["level"])
            .select("source", "source_size", (F.col("source_size") / F.col("documents")).alias("mean_size"),
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def _pull(size: Column, mean: Column) -> Column:
    return F.when(size > 0, size / (size + mean)).otherwise(0.0)


def _rate(multiplier: Column, size: Column, mean: Column, cap: float) -> Column:
    return cap / (1 + F.exp(-F.least(F.greatest(multiplier * _pull(size, mean), F.lit(-700.0)), F.lit(700.0))))


def multipliers(sizes: DataFrame, goals: DataFrame, cap: float = CAP, steps: int = STEPS) -> DataFrame:
    """``goals`` with the ``multiplier`` of each source, by Newton steps on the dual."""
    left = F.greatest(F.col("source_size") * cap - F.col("target"), F.col("source_size") * 1e-9)
    state = goals.withColumn("multiplier", F.when(F.col("source_size") > 0, F.log(F.greatest("target", F.lit(1e-9)) / left)).otherwise(0.0))
    for _ in range(steps):
        state = tables.keep(state, "mixing-multipliers")
        each = sizes.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("mean_size"), cap)
        words = F.col("size") * F.col("documents")
        sums = each.groupBy("of").agg(
            F.sum(words * rate).alias("taken"),
            F.sum(words * _pull(F.col("size"), F.col("mean_size")) * rate * (1 - rate / cap)).alias("slope"))
        sums = sums.withColumnRenamed("of", "summed")
        step = (F.col("target") - F.col("taken")) / F.greatest("slope", F.lit(1e-9))
        state = (state.join(sums, F.col("source").eqNullSafe(F.col("summed")))
                 .withColumn("multiplier", F.col("multiplier") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step)))
                 .select(*goals.columns, "multiplier"))
    return tables.keep(state, "mixing-multipliers")


def whole_copies(counts: pd.DataFrame, cap: float = CAP) -> pd.DataFrame:
    """Copies for each size of one source; the rows are its distinct sizes, not its documents."""
    counts = counts.sort_values("size", ascending=False)
    asked, taken, copies = 0.0, 0, []
    for size, documents, rate in zip(counts["size"], counts["documents"], counts["rate"]):
        asked += size * documents * rate
        n = round((asked - taken) / size) if size else documents
        copies.append(min(max(n, 0), int(cap * documents)))
        taken += copies[-1] * size
    return counts.assign(copies=copies)[["source", "size", "documents", "copies"]]


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """Per row of ``doc_id, source, text``: ``doc_id, source, size, source_size, target, copies``."""
    sized = tables.keep(documents.select("doc_id", "source", size(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("draw"))
                        .withColumn("part", F.pmod("draw", F.lit(PARTS))), "document-sizes")
    sizes = tables.keep(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "size-counts")
    goals = multipliers(sizes, targets(sizes, weights, share, cap), cap).withColumnRenamed("source", "of")
    rate = F.when(F.col("target") >= F.col("source_size") * cap * (1 - 1e-9), F.lit(cap)).otherwise(
        _rate(F.col("multiplier"), F.col("size"), F.col("mean_size"), cap))
    kind = documents.schema["source"].dataType.simpleString()
    copies = (sizes.join(goals, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "documents", rate.alias("rate"))
              .groupBy("source").applyInPandas(lambda counts: whole_copies(counts, cap),
                                               f"source {kind}, size long, documents long, copies long"))
    # A document's number among those of its source and size: those in earlier parts, and its place in its own part.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")).withColumn("before", before)
    parts = (parts.join(copies.withColumnsRenamed({"source": "s", "size": "z"}), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
             .join(goals, F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), "before", "documents", "copies", "source_size", "target"))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    return (sized.withColumn("place", place)
            .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
            .withColumn("more", F.when(F.col("before") + F.col("place") <= F.col("copies") % F.col("documents"), 1).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.floor(F.col("copies") / F.col("documents")) + F.col("more")).cast("int").alias("copies")))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return (mix(tables.read(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
