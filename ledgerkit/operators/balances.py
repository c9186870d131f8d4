"""Monthly balances of balance-sheet accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.conform import TOTAL


def balance_changes(postings: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Opening balance and movement per account and month; opening balances count in January of their year.

    Both inputs carry ``account_sk``, ``amount`` and ``posting_date``.
    """
    opened = opening_balances.select("account_sk", F.trunc("posting_date", "year").alias("month"),
                                     F.col("amount").alias("opening"))
    moved = postings.select("account_sk", F.trunc("posting_date", "month").alias("month"),
                            F.col("amount").alias("movement"))
    return (opened.unionByName(moved, allowMissingColumns=True).filter(F.col("month").isNotNull())
            .groupBy("account_sk", "month").agg(F.sum("opening").alias("opening"), F.sum("movement").alias("movement")))


def monthly_balances(changes: DataFrame) -> DataFrame:
    """Every month's opening balance, movement and closing balance per account, from :func:`balance_changes`.

    An account's months run from its first year to the last year of any
    account. ``opening_gap`` is what a year's opening balance differs by from
    the balance that the year before closed with.
    """
    last = changes.select(F.max(F.add_months(F.trunc("month", "year"), 11))).scalar()
    months = (changes.groupBy("account_sk").agg(F.trunc(F.min("month"), "year").alias("first"))
              .select("account_sk", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month")))
    year = Window.partitionBy("account_sk", F.year("month"))
    history = Window.partitionBy("account_sk").orderBy("month")
    filled = months.join(changes, ["account_sk", "month"], "left").fillna(0, ["opening", "movement"])
    out = filled.withColumn("opening_balance", F.sum("opening").over(year)).withColumn(
        "closing_balance", F.col("opening_balance") + F.sum("movement").over(year.orderBy("month")))
    gap = F.when(F.month("month") == 1, F.col("opening_balance") - F.lag("closing_balance").over(history))
    return out.select("account_sk", "month", *(F.col(c).cast(TOTAL).alias(c) for c in
                                               ("opening_balance", "movement", "closing_balance")),
                      gap.cast("decimal(29,2)").alias("opening_gap"))


__all__ = ["balance_changes", "monthly_balances"]
