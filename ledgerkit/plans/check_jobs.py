"""Load integrity jobs: voucher balance and posting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import checks as C
from ledgerkit.plans.common import read_postings

# A posting loaded more than this many days after its posting date is late.
LATE_AFTER_DAYS = 31


def voucher_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: vouchers whose distinct lines do not sum to zero, and their total imbalance."""
    p = read_postings(spark, base_dir, extra=["voucher_no", "seq_no"])
    return C.voucher_balance_check(p).select("month", "vouchers", "unbalanced_vouchers", "imbalance")


def late_postings(spark: SparkSession, base_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per posting month: postings loaded late and postings whose period disagrees with their date."""
    p = read_postings(spark, base_dir, extra=["created_ts", "posting_period"])
    return C.late_postings(p, late_after_days).select("month", "postings", "late_postings", "late_amount",
                                                      "max_delay_days", "period_mismatches")


# Reference SQL (DuckDB).
VOUCHER_BALANCE_CHECK_SQL = """
WITH lines AS (
  SELECT voucher_no, seq_no, max(CAST(actual AS DECIMAL(18,2))) AS amount,
         min(CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE)) AS month
  FROM ledger_postings GROUP BY voucher_no, seq_no),
v AS (SELECT voucher_no, min(month) AS month, SUM(amount) AS balance FROM lines GROUP BY voucher_no)
SELECT month, count(*) AS vouchers, count_if(balance IS NOT NULL AND balance <> 0) AS unbalanced_vouchers,
       CAST(SUM(CASE WHEN balance <> 0 THEN balance END) AS DECIMAL(28,2)) AS imbalance
FROM v GROUP BY month
"""

LATE_POSTINGS_SQL = f"""
WITH p AS (SELECT CAST(posting_ts AS DATE) AS d, CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
                  CAST(actual AS DECIMAL(18,2)) AS amount, posting_period,
                  date_diff('day', CAST(posting_ts AS DATE), CAST(created_ts AS DATE)) AS lag
           FROM ledger_postings WHERE posting_ts IS NOT NULL)
SELECT month, count(*) AS postings, count_if(lag > {LATE_AFTER_DAYS}) AS late_postings,
       CAST(SUM(CASE WHEN lag > {LATE_AFTER_DAYS} THEN amount END) AS DECIMAL(28,2)) AS late_amount,
       max(lag) AS max_delay_days,
       count_if(posting_period IS NOT NULL AND posting_period <> year(d) * 100 + month(d)) AS period_mismatches
FROM p GROUP BY month
"""
