"""Integrity checks of the posting extract.

Two checks a ledger team runs after every load:

* every voucher balances: its lines sum to zero in ``actual`` once repeated
  copies of a line are removed (a line is identified by voucher and line
  number);
* postings arrive on time: the load's creation time is not long after the
  posting date, and the posting period agrees with the posting date's month.

Both are grouped aggregates. The balance check first collapses copies per
(voucher, line), which spreads even a very large voucher over its lines, and
then sums per voucher with a map-side partial aggregate, so a hot voucher
never sits in one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.conform import TOTAL


def voucher_balances(postings: DataFrame) -> DataFrame:
    """Per voucher: its month (earliest line), line count and the sum of its distinct lines.

    ``postings`` carries ``voucher_no``, ``seq_no``, ``amount`` and
    ``month``. Copies of a line (same voucher and line number) count once;
    among disagreeing copies the largest amount is kept, which only happens
    when the copies are not true repeats.
    """
    lines = (postings.groupBy("voucher_no", "seq_no")
             .agg(F.max("amount").alias("amount"), F.min("month").alias("month")))
    return (lines.groupBy("voucher_no")
            .agg(F.min("month").alias("month"), F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").alias("balance")))


def voucher_balance_check(postings: DataFrame) -> DataFrame:
    """Per voucher month: vouchers, unbalanced vouchers and their total imbalance.

    A voucher is unbalanced when its distinct lines do not sum to zero; a
    voucher with no amounts at all is not counted as unbalanced.
    """
    v = voucher_balances(postings)
    off = F.col("balance").isNotNull() & (F.col("balance") != 0)
    return (v.groupBy("month")
            .agg(F.count(F.lit(1)).alias("vouchers"),
                 F.count(F.when(off, F.lit(1))).alias("unbalanced_vouchers"),
                 F.sum(F.when(off, F.col("balance"))).cast(TOTAL).alias("imbalance")))


def late_postings(postings: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Per posting month: postings created more than ``late_after_days`` after their date, and period mismatches.

    ``postings`` carries ``posting_date``, ``month``, ``created_ts``,
    ``posting_period`` and ``amount``. A period mismatch is a posting whose
    ``posting_period`` (``yyyyMM``) is not its date's month.
    """
    lag = F.datediff(F.to_date("created_ts"), F.col("posting_date"))
    late = lag > late_after_days
    period_of_date = F.year("posting_date") * 100 + F.month("posting_date")
    mismatch = F.col("posting_period").isNotNull() & (F.col("posting_period") != period_of_date)
    return (postings.filter(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count(F.when(late, F.lit(1))).alias("late_postings"),
                 F.sum(F.when(late, F.col("amount"))).cast(TOTAL).alias("late_amount"),
                 F.max(lag).alias("max_delay_days"),
                 F.count(F.when(mismatch, F.lit(1))).alias("period_mismatches")))


__all__ = ["late_postings", "voucher_balance_check", "voucher_balances"]
