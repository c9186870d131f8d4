"""Check of the links between the extracts: keys that are missing or lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.conform import whole_to_long


def link_key(df: DataFrame, column: str) -> Column:
    """A key as text; doubles that hold whole numbers read like whole numbers."""
    key = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        return F.coalesce(whole_to_long(key).cast("string"), key.cast("string"))
    return key.cast("string")


def key_counts(df: DataFrame, table_name: str, links: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Rows per link and key of one table, from one scan.

    ``links`` maps a column to the kind of member it points to and its key
    as text. Each link also has a row that counts nothing, so that links of
    empty tables are reported.
    """
    def rows(keys: Mapping[str, Column]) -> Column:
        return F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.lit(links[c][0]).alias("kind"), key.alias("key")) for c, key in keys.items()])

    counted = (df.select(F.inline(rows({c: key for c, (_, key) in links.items()})))
               .groupBy("table_name", "column_name", "kind", "key").agg(F.count(F.lit(1)).alias("n")))
    nothing = {c: F.lit(None).cast("string") for c in links}
    return counted.unionByName(df.sparkSession.range(1).select(F.inline(rows(nothing))).withColumn("n", F.lit(0)))


def link_faults(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows without a key and rows whose key has no target, per link.

    ``targets`` lists every member as ``kind`` and ``key``.
    """
    known = targets.filter(F.col("key").isNotNull()).distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    return (counts.join(known, ["kind", "key"], "left").groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("rows_checked"),
                 F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("rows_null"),
                 F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("rows_orphan"),
                 F.count(F.when(orphan, F.lit(1))).alias("orphan_keys")))


__all__ = ["key_counts", "link_faults", "link_key"]
