"""Lookup jobs: the enriched ledger, property costs, and postings matched to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import dimensions as dims
from ledgerkit.operators import joins as J
from ledgerkit.plans.common import attributed_postings, read_postings
from ledgerkit.sources.readers import read_table

# Account class whose postings select orders: accounts 4000-4999.
ORDER_ACCOUNT_CLASS = (4000, 4999)


def star_join_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posting with account, cost-centre, project, activity, voucher-type and counterparty attributes."""
    keys = ["account_sk", "cost_centre_sk", "project_sk", "activity_sk", "voucher_type_sk", "counterparty_sk"]
    attrs = ["account_no", "account_name", "cost_centre_code", "project_code", "activity_code",
             "voucher_type_code", "counterparty_code"]
    p = attributed_postings(spark, base_dir, keys, attrs, extra=["voucher_no", "seq_no"])
    return p.select("voucher_no", "seq_no", F.col("amount").alias("actual"), *attrs)


def cost_by_property(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals per current property and posting year, through cost centre to property."""
    p = read_postings(spark, base_dir, keys=["cost_centre_sk"])
    members = read_table(spark, base_dir, "dim_members")
    props = dims.current_rows(read_table(spark, base_dir, "properties"))
    return J.cost_by_property(p, dims.members(members, "cost_centre"), props)


def ledger_for_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals of postings that cite an order's case number, per order status and in total.

    Postings without a posting date are left out, as in every dated report.
    """
    p = read_postings(spark, base_dir, extra=["voucher_text"]).filter(F.col("month").isNotNull())
    orders = read_table(spark, base_dir, "order_cases").select("case_no", "status")
    return J.ledger_for_orders(p, orders).select("status", "value", "postings")


def orders_for_ledger(spark: SparkSession, base_dir: str, account_class: tuple[int, int] = ORDER_ACCOUNT_CLASS
                      ) -> DataFrame:
    """Order rows cited by some posting on an account of the selected class."""
    lo, hi = account_class
    accounts = (read_table(spark, base_dir, "accounts")
                .filter(F.col("account_no").between(lo, hi)).select("account_sk"))
    (accounts,) = dims.checked_broadcasts([accounts])
    p = read_postings(spark, base_dir, keys=["account_sk"], extra=["voucher_text"])
    selected = p.join(accounts, "account_sk", "left_semi")
    return J.orders_for_ledger(read_table(spark, base_dir, "order_cases"), selected)


# Reference SQL (DuckDB).
STAR_JOIN_LEDGER_SQL = """
SELECT l.voucher_no, l.seq_no, CAST(l.actual AS DECIMAL(18,2)) AS actual, a.account_no, a.account_name,
       cc.code, pr.code, act.code, vt.code, cp.code
FROM ledger_postings l
LEFT JOIN accounts a ON a.account_sk = l.account_sk
LEFT JOIN dim_members cc ON cc.dimension = 'cost_centre' AND cc.member_sk = l.cost_centre_sk
LEFT JOIN dim_members pr ON pr.dimension = 'project' AND pr.member_sk = l.project_sk
LEFT JOIN dim_members act ON act.dimension = 'activity' AND act.member_sk = l.activity_sk
LEFT JOIN dim_members vt ON vt.dimension = 'voucher_type' AND vt.member_sk = l.voucher_type_sk
LEFT JOIN dim_members cp ON cp.dimension = 'counterparty' AND cp.member_sk = l.counterparty_sk
"""

COST_BY_PROPERTY_SQL = """
WITH p AS (SELECT l.cost_centre_sk, year(CAST(l.posting_ts AS DATE)) AS year, CAST(l.actual AS DECIMAL(18,2)) AS amount
           FROM ledger_postings l WHERE l.posting_ts IS NOT NULL),
cur AS (SELECT property_no, arg_min(property_name, property_sk) AS property_name FROM properties
        WHERE current_row = 1 GROUP BY property_no)
SELECT cur.property_no, max(cur.property_name) AS property_name, CAST(p.year AS INTEGER) AS year,
       CAST(SUM(p.amount) AS DECIMAL(28,2)) AS value
FROM p LEFT JOIN dim_members cc ON cc.dimension = 'cost_centre' AND cc.member_sk = p.cost_centre_sk
LEFT JOIN cur ON cur.property_no = cc.property_no
GROUP BY cur.property_no, p.year
"""

LEDGER_FOR_ORDERS_SQL = """
WITH p AS (SELECT lower(voucher_text) AS k, CAST(actual AS DECIMAL(18,2)) AS amount
           FROM ledger_postings WHERE posting_ts IS NOT NULL),
o AS (SELECT DISTINCT lower(case_no) AS k, status FROM order_cases),
per_status AS (SELECT o.status, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS value, count(*) AS postings
               FROM p JOIN o ON o.k = p.k GROUP BY o.status),
total AS (SELECT NULL AS status, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS value, count(*) AS postings
          FROM p WHERE p.k IN (SELECT k FROM o) HAVING count(*) > 0)
SELECT * FROM per_status UNION ALL SELECT * FROM total
"""

ORDERS_FOR_LEDGER_SQL = """
SELECT o.case_no, o.registered_ts, o.status, o.order_amount FROM order_cases o
WHERE lower(o.case_no) IN (SELECT lower(l.voucher_text) FROM ledger_postings l JOIN accounts a
                           ON a.account_sk = l.account_sk WHERE a.account_no BETWEEN 4000 AND 4999)
"""
