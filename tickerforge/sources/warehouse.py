"""Stored warehouse tables on Parquet, without a table-format jar.

Each table is a folder of versions ``{root}/{name}/v=000001/...``. A job builds
the new contents from the current version and writes them to the next version
folder; the version counts once Spark's committer has written ``_SUCCESS``.
A reader never sees a half-written table, and a job never overwrites the path
it is reading. Large tables that change in a known range are rewritten partition
by partition instead: daily prices by year, the tables of ``TICKER_TABLES`` by a
hash bucket of the ticker. Append-only tables (quarantine, violations) only ever
gain files, and only for rows they do not hold yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.operators.merge import delete_keys

# Tables loaded a few tickers at a time, stored in hash buckets of the ticker.
TICKER_TABLES = frozenset(["balance_sheet", "income_statement", "cash_flow_indirect", "cash_flow_direct",
                           "quarterly_reports", "financial_ratio"])
TICKER_BUCKETS = 64


def ticker_bucket(n_buckets: int = TICKER_BUCKETS) -> Column:
    """A stable hash bucket of the ticker, the partition column of tables that
    are rewritten a few tickers at a time."""
    return F.pmod(F.xxhash64("ticker"), F.lit(n_buckets)).cast("int")


def with_bucket(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``bucket`` partition column (a new object)."""
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])


def with_run(schema: T.StructType) -> T.StructType:
    """``schema`` plus ``loaded_run``, the number of the load that wrote a row (NULL
    if it was given none). Every table of ``TICKER_TABLES`` may carry it."""
    return T.StructType(list(schema.fields) + [T.StructField("loaded_run", T.IntegerType())])


def with_year(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``year`` partition column (a new object)."""
    return T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType())])


def _spread(df: DataFrame, partition_col: str) -> list[str]:
    """Shuffle keys for a partitioned write: the partition column plus the
    ticker, so one year of prices is written by many tasks, not one."""
    return [partition_col, "ticker"] if "ticker" in df.columns else [partition_col]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # Paths and versions ------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        p = self._Path(self.table_path(name))
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("v=") and n[2:].isdigit():
                if self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.append(int(n[2:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.table_path(name)}/v={v[-1]:06d}" if v else None

    def exists(self, name: str) -> bool:
        """A committed version, or a partitioned or append-only data folder
        (dynamic partition overwrites leave no ``_SUCCESS`` at its root)."""
        return self.current_path(name) is not None or self._fs.exists(
            self._Path(f"{self.table_path(name)}/data"))

    # Reads -------------------------------------------------------------------

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Current contents; a table that does not exist yet reads as empty."""
        path = self.current_path(name)
        if path is None:
            data = f"{self.table_path(name)}/data"
            if self._fs.exists(self._Path(data)):
                return self.spark.read.schema(schema).parquet(data).select(*schema.names)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_in_stored_order(self, name: str, schema: T.StructType) -> DataFrame:
        """Current contents with ``loaded_run``, plus ``stored_order``, which tells rows of one
        load apart by file time, then file, then row of the file. Rewrites mix the rows of
        several loads in new files, so only ``loaded_run`` says which load came later."""
        path = self.current_path(name) or f"{self.table_path(name)}/data"
        return self.spark.read.schema(with_run(schema)).parquet(path).select(
            *schema.names, "loaded_run", F.struct("_metadata.file_modification_time", "_metadata.file_name",
                                                  "_metadata.row_index").alias("stored_order"))

    # Writes ------------------------------------------------------------------

    def init_tables(self, specs: dict[str, T.StructType]) -> list[str]:
        """Create each missing table as an empty typed first version; tables
        that exist are left alone, so running it twice changes nothing.
        Returns the names created."""
        made = []
        for name, schema in specs.items():
            if not self.exists(name):
                self.replace(name, self.spark.createDataFrame([], schema))
                made.append(name)
        return made

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path. A
        table of ``TICKER_TABLES`` is rewritten in all its buckets instead."""
        if name in TICKER_TABLES:
            self.overwrite_partitions(name, df.withColumn("bucket", ticker_bucket()), "bucket", range(TICKER_BUCKETS))
            return f"{self.table_path(name)}/data"
        v = self._versions(name)
        nxt = (v[-1] + 1) if v else 1
        path = f"{self.table_path(name)}/v={nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, keys: Sequence[str]) -> str:
        """Append rows to an append-only table (quarantine, violations, load
        failures) under ``{name}/data``, one per ``keys`` and only where these are
        not stored yet: running a job again, or replaying a file, adds nothing.
        NULL keys count as equal."""
        path = f"{self.table_path(name)}/data"
        new = df.dropDuplicates(list(keys))
        if self._fs.exists(self._Path(path)):
            held = self.spark.read.schema(df.schema).parquet(path).select(*[F.col(k).alias(f"held_{k}") for k in keys])
            new = new.join(held, [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys], "left_anti")
        new.write.mode("append").parquet(path)
        return path

    def append_load(self, name: str, schema: T.StructType, rows: DataFrame, run: int) -> None:
        """Add the rows of one load to a table of ``TICKER_TABLES``, leaving all stored rows as
        they are. A load that is already stored adds nothing. Each bucket gets one file, or
        several where it is large, however many tasks there are."""
        if self.exists(name) and not self.read(name, with_run(schema)).where(F.col("loaded_run") == run).isEmpty():
            return
        rows = rows.select(*schema.names, F.lit(run).alias("loaded_run"), ticker_bucket().alias("bucket"))
        rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{self.table_path(name)}/data")

    def replace_tickers(self, name: str, schema: T.StructType, rows: DataFrame | None, loaded: DataFrame,
                        keys: Sequence[str] = ("ticker",), run: int | None = None) -> None:
        """In a table of ``TICKER_TABLES``, delete the stored rows whose ``keys`` occur
        in ``loaded`` and add ``rows``, whose keys ``loaded`` must cover, as written by load
        ``run``. Only the buckets of the loaded tickers are read and rewritten."""
        # At most TICKER_BUCKETS small integers.
        buckets = [r[0] for r in loaded.select(ticker_bucket()).distinct().collect()]
        if not buckets:
            return
        stored = with_run(schema)
        new = delete_keys(self.read(name, with_bucket(stored)).where(F.col("bucket").isin(buckets)), loaded, keys)
        if rows is not None:
            new = new.unionByName(rows.select(*schema.names, F.lit(run).cast("int").alias("loaded_run"), ticker_bucket().alias("bucket")))
        self.overwrite_partitions(name, new.select(*stored.names, "bucket"), "bucket", buckets)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_col: str,
                             touched: Iterable = ()) -> None:
        """Rewrite only the partitions present in ``df``, and those of ``touched``, of
        a partitioned table stored under ``{name}/data``. ``df`` usually reads the
        same partitions, so it is first written to a staging folder and read back
        from there. A touched partition without a row in ``df`` becomes empty."""
        data = f"{self.table_path(name)}/data"
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(staging)
        staged = self.spark.read.schema(df.schema).parquet(staging)
        self._fs.mkdirs(self._Path(data))
        (staged.repartition(*_spread(staged, partition_col)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(data))
        touched = set(touched)
        if touched:
            # A dynamic overwrite leaves partitions without new rows as they were.
            touched -= {r[0] for r in staged.select(partition_col).distinct().collect()}
            nothing = self.spark.createDataFrame([], staged.drop(partition_col).schema)
            for value in sorted(touched):
                folder = f"{data}/{partition_col}={value}"
                if self._fs.exists(self._Path(folder)):
                    nothing.write.mode("overwrite").parquet(folder)
        self._fs.delete(self._Path(staging), True)

    def write_partitioned(self, name: str, df: DataFrame, partition_col: str) -> None:
        """First full write of a partitioned table under ``{name}/data``."""
        (df.repartition(*_spread(df, partition_col)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(f"{self.table_path(name)}/data"))
