"""Statement jobs: accrued investments, result items, the income statement and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import aggregates as A
from ledgerkit.operators import statements as ST
from ledgerkit.operators.dimensions import Dimensions
from ledgerkit.plans.common import ATTRIBUTED_POSTINGS_SQL, attributed_postings, read_postings
from ledgerkit.sources.readers import read_table

_INVESTMENT_LINES = {line.name: line for line in ST.INVESTMENT_LINES}
_RESULT_LINES = {line.name: line for line in ST.RESULT_LINES}


def investment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sums of the accrued-investment terms, from one scan."""
    p = attributed_postings(spark, base_dir, ST.INVESTMENT_KEYS, ST.INVESTMENT_ATTRIBUTES)
    return ST.monthly_terms(p, ST.INVESTMENT_TERMS)


def result_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sums of the result-item terms, from one scan."""
    p = attributed_postings(spark, base_dir, ST.RESULT_KEYS, ST.RESULT_ATTRIBUTES)
    return ST.monthly_terms(p, ST.RESULT_TERMS)


def investment_line(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return ST.statement_line(investment_terms(spark, base_dir), _INVESTMENT_LINES[name])


def result_line(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return ST.statement_line(result_terms(spark, base_dir), _RESULT_LINES[name])


def investments(spark, base_dir):
    """Accrued investments: regular actuals less parking buy-outs, abortive design and land."""
    return investment_line(spark, base_dir, "investments")


def investment_vat(spark, base_dir):
    """Investment VAT (activity 7510)."""
    return investment_line(spark, base_dir, "investment_vat")


def investment_subsidy(spark, base_dir):
    """Investment subsidy (activity 7120, regular vouchers)."""
    return investment_line(spark, base_dir, "investment_subsidy")


def investments_gross(spark, base_dir):
    """Gross investments: investments plus subsidy plus VAT."""
    return investment_line(spark, base_dir, "investments_gross")


def land_and_shares(spark, base_dir):
    """Land and shares (activities 1110, 1115)."""
    return investment_line(spark, base_dir, "land_and_shares")


def parking_buyout(spark, base_dir):
    """Parking buy-out fees (activity 4410)."""
    return investment_line(spark, base_dir, "parking_buyout")


def abortive_design(spark, base_dir):
    """Abortive design cost (accounts 4921, 6399, 7998 with follow-up 907)."""
    return investment_line(spark, base_dir, "abortive_design")


def investments_net(spark, base_dir):
    """Net investments: gross plus land and shares, parking buy-outs and abortive design."""
    return investment_line(spark, base_dir, "investments_net")


def investment_statement(spark, base_dir):
    """The eight-line accrued-investment statement by month, total lines flagged."""
    return ST.statement(investment_terms(spark, base_dir), ST.INVESTMENT_LINES)


def staff_cost(spark, base_dir):
    """Total staff cost: personnel cost accounts with function NYP."""
    return result_line(spark, base_dir, "staff_cost")


def capitalised_project_management(spark, base_dir):
    """Capitalised project management (account 3871), sign kept."""
    return result_line(spark, base_dir, "capitalised_project_management")


def other_admin_cost(spark, base_dir):
    """Other administrative costs: accounts under other external operating costs."""
    return result_line(spark, base_dir, "other_admin_cost")


def abortive_design_expense(spark, base_dir):
    """Abortive design cost as a line of the result-items statement."""
    return result_line(spark, base_dir, "abortive_design_expense")


def result_items_total(spark, base_dir):
    """Total of the result items, never blank for a month with postings."""
    return result_line(spark, base_dir, "result_items_total")


def result_items_statement(spark, base_dir):
    """The five-line result-items statement by month, total line flagged."""
    return ST.statement(result_terms(spark, base_dir), ST.RESULT_LINES)


def pnl_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered income statement per year with running subtotals."""
    p = attributed_postings(spark, base_dir, ["account_sk"], ["pnl_row_index"])
    return A.pnl_statement(A.pnl_detail(p), read_table(spark, base_dir, "pnl_rows"))


def account_hierarchy_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals at every level of the account hierarchy per year, with subtotals."""
    p = read_postings(spark, base_dir, keys=["account_sk"]).filter(F.col("posting_date").isNotNull())
    per_account = (p.groupBy("account_sk", F.year("posting_date").alias("year"))
                   .agg(F.sum("amount").alias("amount")))
    dims = Dimensions.read(spark, base_dir, with_pnl=False)
    named = dims.attach(per_account, ["account_rr_lev1_name", "account_rr_lev2_name", "account_rr_lev3_name"])
    named = named.select("year", F.col("account_rr_lev1_name").alias("rr_lev1_name"),
                         F.col("account_rr_lev2_name").alias("rr_lev2_name"),
                         F.col("account_rr_lev3_name").alias("rr_lev3_name"), "amount")
    return A.hierarchy_rollup(named, ["year"], ["rr_lev1_name", "rr_lev2_name", "rr_lev3_name"])


def activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actuals per main activity and activity per year, with main-activity subtotals."""
    p = read_postings(spark, base_dir, keys=["activity_sk"]).filter(F.col("posting_date").isNotNull())
    per_activity = (p.groupBy("activity_sk", F.year("posting_date").alias("year"))
                    .agg(F.sum("amount").alias("amount")))
    dims = Dimensions.read(spark, base_dir, with_pnl=False)
    named = dims.attach(per_activity, ["activity_code", "activity_parent_code"])
    named = named.select("year", F.col("activity_parent_code").alias("main_activity"),
                         F.col("activity_code").alias("activity"), "amount")
    return A.hierarchy_rollup(named, ["year"], ["main_activity", "activity"], min_level=1)


def count_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null account level ids per account type."""
    accounts = read_table(spark, base_dir, "accounts")
    return A.count_values(accounts, ["rr_lev1_id", "rr_lev2_id", "rr_lev3_id"], ["account_type"],
                          total_name="accounts").select("account_type", "accounts", "rr_lev1_id", "rr_lev2_id",
                                                        "rr_lev3_id")


# Reference SQL (DuckDB).
_REGULAR_SQL = "coalesce(lower(vt_code), '') NOT IN ('am', 'at', 'ye', 'yem')"
_ABORTIVE_SQL = "coalesce(account_no, 0) IN (4921, 6399, 7998) AND coalesce(lower(f_code), '') = '907'"
_INVESTMENT_TERMS_SQL = f"""
terms AS (
  SELECT month,
    SUM(CASE WHEN {_REGULAR_SQL} THEN amount END) AS regular,
    SUM(CASE WHEN coalesce(lower(act_code), '') = '4410' THEN amount END) AS parking,
    SUM(CASE WHEN {_ABORTIVE_SQL} THEN amount END) AS abortive,
    SUM(CASE WHEN coalesce(lower(act_code), '') IN ('1110', '1115') THEN amount END) AS land,
    SUM(CASE WHEN coalesce(lower(act_code), '') = '7120' AND {_REGULAR_SQL} THEN amount END) AS subsidy,
    SUM(CASE WHEN coalesce(lower(act_code), '') = '7510' THEN amount END) AS vat
  FROM ap GROUP BY month)"""
_RESULT_TERMS_SQL = f"""
terms AS (
  SELECT month,
    SUM(CASE WHEN coalesce(lower(rr_lev1_name), '') = lower('Utgifter/kostnader för personal')
             AND coalesce(lower(fn_code), '') = 'nyp' THEN amount END) AS staff,
    SUM(CASE WHEN coalesce(account_no, 0) = 3871 THEN amount END) AS capitalised_pm,
    SUM(CASE WHEN coalesce(lower(rr_lev1_name), '') = lower('Övriga externa rörelseutgifter/kostnader')
             THEN amount END) AS other_admin,
    SUM(CASE WHEN {_ABORTIVE_SQL} THEN amount END) AS abortive_expense
  FROM ap GROUP BY month)"""


def _blank_sum_sql(terms: list[tuple[str, int]]) -> str:
    present = " OR ".join(f"{t} IS NOT NULL" for t, _ in terms)
    total = " ".join(f"{'+' if s > 0 else '-'} coalesce({t}, 0)" for t, s in terms)
    return f"CASE WHEN {present} THEN 0 {total} END"


def _line_sql(line) -> str:
    value = _blank_sum_sql(list(line.terms))
    if line.never_blank:
        value = f"coalesce({value}, 0)"
    return f"CAST({value} AS DECIMAL(28,2))"


def _statement_sql(terms_sql: str, lines) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT month, {ln.line_no} AS line_no, '{ln.name}' AS line, {_line_sql(ln)} AS value, "
        f"{'1' if ln.is_total else 'CAST(NULL AS INTEGER)'} AS is_total FROM terms" for ln in lines)
    return f"WITH {ATTRIBUTED_POSTINGS_SQL}, {terms_sql}\nSELECT * FROM ({parts}) WHERE value IS NOT NULL"


def _line_only_sql(terms_sql: str, line) -> str:
    return (f"WITH {ATTRIBUTED_POSTINGS_SQL}, {terms_sql}\n"
            f"SELECT month, value FROM (SELECT month, {_line_sql(line)} AS value FROM terms) WHERE value IS NOT NULL")


INVESTMENT_STATEMENT_SQL = _statement_sql(_INVESTMENT_TERMS_SQL, ST.INVESTMENT_LINES)
RESULT_ITEMS_STATEMENT_SQL = _statement_sql(_RESULT_TERMS_SQL, ST.RESULT_LINES)
INVESTMENT_LINE_SQL = {ln.name: _line_only_sql(_INVESTMENT_TERMS_SQL, ln) for ln in ST.INVESTMENT_LINES}
RESULT_LINE_SQL = {ln.name: _line_only_sql(_RESULT_TERMS_SQL, ln) for ln in ST.RESULT_LINES}

PNL_STATEMENT_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL},
detail AS (SELECT year(posting_date) AS year, row_index, SUM(amount) AS amount
           FROM ap WHERE row_index IS NOT NULL GROUP BY 1, 2),
years AS (SELECT DISTINCT year(posting_date) AS year FROM ap),
layout AS (SELECT row_index, pnl_descr, is_subtotal FROM pnl_rows WHERE row_index IS NOT NULL)
SELECT y.year, l.row_index, l.pnl_descr, l.is_subtotal,
  CAST(CASE WHEN l.is_subtotal = 1 THEN
         (SELECT SUM(d.amount) FROM detail d JOIN layout dl ON dl.row_index = d.row_index AND dl.is_subtotal <> 1
          WHERE d.year = y.year AND d.row_index < l.row_index)
       ELSE (SELECT SUM(d.amount) FROM detail d WHERE d.year = y.year AND d.row_index = l.row_index) END
       AS DECIMAL(28,2)) AS value
FROM years y, layout l
"""

ACCOUNT_HIERARCHY_ROLLUP_SQL = """
WITH p AS (SELECT year(CAST(l.posting_ts AS DATE)) AS year, a.rr_lev1_name, a.rr_lev2_name, a.rr_lev3_name,
                  CAST(l.actual AS DECIMAL(18,2)) AS amount
           FROM ledger_postings l LEFT JOIN accounts a ON a.account_sk = l.account_sk
           WHERE l.posting_ts IS NOT NULL)
SELECT year, CAST(3 - (grouping(rr_lev1_name) + grouping(rr_lev2_name) + grouping(rr_lev3_name)) AS INTEGER) AS level,
       rr_lev1_name, rr_lev2_name, rr_lev3_name, CAST(SUM(amount) AS DECIMAL(28,2)) AS value
FROM p GROUP BY GROUPING SETS ((year), (year, rr_lev1_name), (year, rr_lev1_name, rr_lev2_name),
                               (year, rr_lev1_name, rr_lev2_name, rr_lev3_name))
"""

ACTIVITY_ROLLUP_SQL = """
WITH p AS (SELECT year(CAST(l.posting_ts AS DATE)) AS year, d.parent_code AS main_activity, d.code AS activity,
                  CAST(l.actual AS DECIMAL(18,2)) AS amount
           FROM ledger_postings l LEFT JOIN dim_members d ON d.dimension = 'activity' AND d.member_sk = l.activity_sk
           WHERE l.posting_ts IS NOT NULL)
SELECT year, CAST(2 - grouping(activity) AS INTEGER) AS level, main_activity, activity,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS value
FROM p GROUP BY GROUPING SETS ((year, main_activity), (year, main_activity, activity))
"""

COUNT_VALUES_SQL = """
SELECT account_type, count(*) AS accounts, count(rr_lev1_id), count(rr_lev2_id), count(rr_lev3_id)
FROM accounts GROUP BY account_type
"""
