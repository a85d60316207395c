"""The corpus pipeline: five stages from raw documents to a weighted mix.

Each stage takes (spark, docs, folder) and returns the rows it keeps; ``run``
writes every stage's result as Parquet and hands the next one what it reads back.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import decontaminate, mixing, ngram_join, passages, quality, tables


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than even odds."""
    model = quality.fit(docs, tables.read(spark, folder, "labels"))
    # Numbered names, so that no column of the documents can meet the score's.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    scored = quality.score(docs.toDF(*names), model, names, text=names[docs.columns.index("text")])
    return scored.where("score >= 0.5").drop("score").toDF(*docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat an id, keep the one with the longest text, then with the greatest columns, text first.

    Rows without an id stay. Only rows whose ids repeat are compared.
    """
    repeated = tables.keep(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    row = F.struct(F.length("text").alias("length"), F.struct("text", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("columns"))
    chosen = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(row).alias("row")).select("doc_id", "row.columns.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(tables.keep(chosen.select(docs.columns), "chosen-rows"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group whose sets of five-word runs agree to eight tenths.

    Rows without an id stay; of rows that repeat an id, one is chosen before texts are compared.
    """
    docs = one_row_per_id(docs)
    found = ngram_join.near_duplicates(docs, n=5, percent=80)
    gone = tables.keep(found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; documents left without a word go."""
    return passages.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a ten-word passage of a benchmark item; rows that share an id, or have none, are judged each by its text."""
    found = decontaminate.contamination(docs, tables.read(spark, folder, "benchmark"))
    gone = tables.keep(found.where("n_hit > 0").select(F.col("doc_id").alias("id"), "text_key").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(gone["id"]) & (F.xxhash64(docs["text"]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its share of the words.

    The added column ``copy`` numbers a document's copies from 1, and replaces one of that
    name. Documents without an id are told apart by source and text.
    """
    own_id = F.coalesce(docs["doc_id"], F.xxhash64(docs["source"], docs["text"]).cast(docs.schema["doc_id"].dataType))
    found = mixing.mix(docs.select(own_id.alias("doc_id"), "source", "text")).where("copies > 0")
    found = found.groupBy(F.col("doc_id").alias("own_id")).agg(F.max("copies").alias("copies"))
    return docs.join(found, own_id == found["own_id"]).select(
        *[docs[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), found["copies"])).alias("copy"))


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
