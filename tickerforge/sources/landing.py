"""Readers for the landing zone: one Parquet dataset per landed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.sources.schemas import LANDED


class Landing:
    """Landed tables under one folder, each read with its declared schema.

    ``Landing(spark, root).table("listing")`` reads ``{root}/listing.parquet``.
    Reads are lazy, so column pruning and filters reach the Parquet scan. With
    ``landed_by``, only rows that had arrived by the end of that day are seen
    (tables without an arrival time are seen whole). ``tables`` gives frames to
    use in place of landed tables.
    """

    def __init__(self, spark: SparkSession, root: str, landed_by: dt.date | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_by, self.tables = landed_by, dict(tables or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        schema = LANDED.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(self.path(name))
        arrival = next((c for c in ("fetched_at", "received_at") if c in rows.columns), None)
        if self.landed_by is not None and arrival:
            rows = rows.where(F.col(arrival) < F.lit(self.landed_by + dt.timedelta(days=1)).cast("timestamp_ntz"))
        return rows

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return self.table(name)
        raise AttributeError(name)
