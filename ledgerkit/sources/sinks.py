"""Sinks: stored tables that are replaced as a whole.

A stored table keeps two copies of its data. A refresh writes the copy that is
not in use, and only when that is complete does an empty file with the next
number make it the current one. Creating a file is atomic on local disks, HDFS
and object stores alike, so readers find either the old copy or the new one, and
a refresh that stops midway leaves the old one as it was. A job that still reads
the old copy can finish; the refresh after that writes over it.

Tasks that are lost with their executor are re-run by the scheduler, and Spark's
commit protocol discards their half-written attempts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows per written file, so a large year does not end up in
# one huge file per task.
MAX_RECORDS_PER_FILE = 5_000_000


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of stored table ``name``: under the session's warehouse, which all executors must share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _versions(spark: SparkSession, name: str):
    """The file system and folder of the empty files that number the refreshes of a table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, name)}/_versions")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def current_version(spark: SparkSession, name: str) -> int:
    """Number of the last complete refresh of ``name``; 0 before the first."""
    files, folder = _versions(spark, name)
    return max((int(f.getPath().getName()) for f in files.listStatus(folder)), default=0) if files.exists(folder) else 0


def stored_copy(spark: SparkSession, name: str) -> str:
    """Where the current copy of stored table ``name`` lies."""
    version = current_version(spark, name)
    if not version:
        raise ValueError(f"table {name!r} has not been stored yet")
    return f"{table_location(spark, name)}/copy-{version % 2}"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet, in place of what an earlier write left there."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    # The whole copy is replaced, also where the session overwrites single partitions by default.
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def refresh_snapshot(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and return the stored copy.

    The returned DataFrame reads the written files, so later steps start from
    the stored table rather than recomputing the lineage of ``df``, which may
    itself read the table's current copy. Rows that executors wrote to folders of
    their own are missing there; such a copy never becomes the current one.
    """
    spark = df.sparkSession
    version = current_version(spark, name) + 1
    path, written = f"{table_location(spark, name)}/copy-{version % 2}", Observation()
    replace_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by)
    stored = spark.read.schema(df.schema).parquet(path)
    if (found := stored.count()) != written.get["rows"]:
        raise RuntimeError(f"{found} of {written.get['rows']} rows of {name!r} are in its folder; "
                           "set spark.sql.warehouse.dir to a folder that all executors share")
    files, folder = _versions(spark, name)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{version:010d}")
    files.mkdirs(folder)
    if not files.createNewFile(mark):
        raise RuntimeError(f"another refresh of {name!r} finished in the meantime")
    return stored.select(*(columns or df.columns))
