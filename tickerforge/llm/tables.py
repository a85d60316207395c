"""Reading corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.session import work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the folder all executors share and read it again.

    This cuts the lineage, survives lost executors, and tells the planner the
    table's real size, by which it decides whether a join may broadcast it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Keeps tables as ``keep`` does, and deletes those it made once its block ends.

    For large steps between two kept tables: nothing may read them after the block.
    """

    def __enter__(self) -> Scratch:
        self.made: list[tuple[SparkSession, str]] = []
        return self

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        path = work_dir(df.sparkSession, purpose)
        self.made.append((df.sparkSession, path))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        for spark, path in self.made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fold(column: str, parts: int, part: int) -> Column:
    """Whether a row's id falls into one of several parts by its checksum; false for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, keep_id: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, chosen before any text is read, with their texts: ``text, label``.

    Ids are taken in the order of their hashes among those that ``keep_id``
    admits, so a rerun finds the same. Only the chosen ids are broadcast, and
    they are bounded by ``rows``; no text is shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & keep_id)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", "label"))
