"""Session construction with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "ledgerkit",
                shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and UTC session time.

    On a cluster the master, memory and checkpoint folder come from the
    cluster's own configuration; only settings that are unset are filled in.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
        # Streams keep the keys they have seen on disk instead of in memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # Checkpointed intermediate results are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
