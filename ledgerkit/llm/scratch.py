"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: a job that loses an executor rereads it
instead of recomputing everything before it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``; a temporary folder of this machine only in local mode."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"file://{tempfile.gettempdir()}/ledgerkit-scratch"


class Scratch:
    """Tables written by one job. ``drop`` removes one early; the rest goes when Spark's JVM ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
        self.count = 0

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        if not self.count:
            folder, fs = self._hadoop(self.folder)
            fs.deleteOnExit(folder)
        self.count += 1
        table = self.spark.read.schema(df.schema).parquet(path)
        table.scratch_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object saved and nothing reads any more."""
        for table in tables:
            if not table.scratch_path.startswith(self.folder):
                raise ValueError("not a table of this job")
            path, fs = self._hadoop(table.scratch_path)
            fs.delete(path, True)
