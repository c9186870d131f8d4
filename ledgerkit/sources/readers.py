"""Readers for the source extracts.

Every load starts by scanning a whole source: a Parquet extract by path, or
a relational view over JDBC split into parallel range reads. The declared
schema is passed to the reader, so no inference pass runs and only the
columns a plan selects are read (Parquet column pruning and filter pushdown
apply as usual).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources.schemas import source_schema


def table_path(base_dir: str, name: str) -> str:
    """Location of extract ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan Parquet extract ``name`` with its declared schema."""
    return spark.read.schema(source_schema(name)).parquet(table_path(base_dir, name))


def read_stored_ledger(spark: SparkSession, path: str, first_date: dt.date | None = None,
                       last_date: dt.date | None = None) -> DataFrame:
    """Read the stored ledger, keeping postings dated within ``[first_date, last_date]``.

    The ledger is stored partitioned by posting year, so the year bounds
    prune whole partitions at planning time and the date bounds are pushed
    to the Parquet scan; rows without a date are outside any range. With no
    bounds the whole ledger is read.
    """
    df = spark.read.parquet(path)
    if first_date is not None:
        df = df.filter((F.col("posting_year") >= first_date.year) & (F.col("posting_date") >= F.lit(first_date)))
    if last_date is not None:
        df = df.filter((F.col("posting_year") <= last_date.year) & (F.col("posting_date") <= F.lit(last_date)))
    return df


def scan_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a relational table or view over JDBC.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel; without
    them the whole table comes through one connection, which is only right
    for small dimension views.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
