"""Postings loaded as they arrive, each voucher line once.

A posting extract repeats lines, within a file and in later ones. The stream keeps
the keys of the lines it has seen as state, so a line is stored when it first
arrives and never again. Dated lines go to the stored ledger, by posting year;
undated ones wait in a quarantine table. Both tables and the log of arrivals commit
each batch as a whole together with the stream's progress, so a load that stops
goes on where it was, neither losing nor repeating a line.

The state grows with the number of lines; sessions from ``ledgerkit.session`` keep it on the
executors' disks rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.ledger import ACTUAL, tag_scenario, to_ledger_schema
from ledgerkit.sources.conform import TOTAL
from ledgerkit.sources.schemas import source_schema

#: What makes rows copies of one voucher line.
LINE_KEY = ("voucher_no", "seq_no")
LEDGER, QUARANTINE, ARRIVALS = "ledger", "quarantine", "arrivals"


def _append(rows: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Load what has arrived since the last time into a table, and return the table."""
    writer = (rows.writeStream.format("parquet").option("path", f"{folder}/{name}")
              .option("checkpointLocation", f"{folder}/_progress/{name}").trigger(availableNow=True))
    query = (writer.partitionBy(*partition_by) if partition_by else writer).start()
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def load_arrivals(spark: SparkSession, source: str, folder: str, files_per_batch: int = 1000) -> dict[str, DataFrame]:
    """Load the postings that have arrived at ``source`` into the tables in ``folder``.

    Returns the tables: ``ledger`` and ``quarantine`` have the ledger's columns with ``seq_no``, ``created_ts`` and
    ``month``; ``arrivals`` has the month of every row that came in, copies included.
    """
    rows = (spark.readStream.schema(source_schema("ledger_postings")).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))
    date = F.to_date("posting_ts")

    def lines(having: str) -> DataFrame:
        # Copies of a line share its date, so each key is state of one table only.
        once = rows.filter(having).withColumn("posting_date", date).dropDuplicates([*LINE_KEY])
        return to_ledger_schema(tag_scenario(once, ACTUAL), extra=("seq_no", "created_ts")).withColumns({
            "month": F.trunc("posting_date", "month"), "posting_year": F.year("posting_date")})

    return {
        LEDGER: _append(lines("posting_ts is not null"), folder, LEDGER, ("posting_year",)),
        QUARANTINE: _append(lines("posting_ts is null"), folder, QUARANTINE),
        ARRIVALS: _append(rows.select(F.trunc(date, "month").alias("month")), folder, ARRIVALS),
    }


def monthly_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines, further copies, amount and latest entry of each posting month, and of the undated lines."""
    lines = tables[LEDGER].unionByName(tables[QUARANTINE]).select("month", "actual", "created_ts", F.lit(1).alias("lines"))
    both = lines.unionByName(tables[ARRIVALS].withColumn("rows", F.lit(1)), allowMissingColumns=True)
    return both.groupBy("month").agg(
        F.sum("lines").cast("bigint").alias("lines"), (F.sum("rows") - F.sum("lines")).cast("bigint").alias("copies"),
        F.sum("actual").cast(TOTAL).alias("actual"), F.max("created_ts").alias("last_created"))


__all__ = ["load_arrivals", "monthly_arrivals"]
