"""Reporting-segment jobs: monthly actuals of each segment, side by side and to date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import segments as S
from ledgerkit.operators.periods import monthly_totals, period_items
from ledgerkit.plans.common import (ATTRIBUTED_POSTINGS_SQL, CALENDAR_MONTHS_SQL, DEFAULT_AS_OF, attributed_postings,
                                    bounded_calendar_months, ledger_date_key, materialize)


def segment_postings(spark: SparkSession, base_dir: str, segments: Sequence[S.Segment],
                     extra_attributes: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Postings with every attribute the given segment rules read."""
    attrs = S.segment_attributes(segments) + [a for a in extra_attributes]
    return attributed_postings(spark, base_dir, S.SEGMENT_KEYS, attrs, extra=extra)


def segment_month(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Monthly actuals of one named segment."""
    seg = S.SEGMENTS_BY_NAME[name]
    return S.segment_by_month(segment_postings(spark, base_dir, [seg]), seg).select("month", "value")


def segment_income_statement(spark, base_dir):
    """Income-statement segment: P&L rows above row 7, accounts without a P&L row included."""
    return segment_month(spark, base_dir, "segment_income_statement")


def segment_management(spark, base_dir):
    """Total property-management segment by month."""
    return segment_month(spark, base_dir, "segment_management")


def segment_cost_center_2998(spark, base_dir):
    """Cost-centre 2998 segment by month."""
    return segment_month(spark, base_dir, "segment_cost_center_2998")


def segment_management_external(spark, base_dir):
    """External property-management segment by month."""
    return segment_month(spark, base_dir, "segment_management_external")


def segment_au(spark, base_dir):
    """AU segment by month."""
    return segment_month(spark, base_dir, "segment_au")


def segment_operations(spark, base_dir):
    """Operations segment by month."""
    return segment_month(spark, base_dir, "segment_operations")


def segment_lth(spark, base_dir):
    """LTH segment (secondary account 4513) by month."""
    return segment_month(spark, base_dir, "segment_lth")


def segment_administration(spark, base_dir):
    """Administrative cost-centre segment by month."""
    return segment_month(spark, base_dir, "segment_administration")


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight segments side by side by month, from one scan."""
    return S.segment_summary(segment_postings(spark, base_dir, S.SEGMENTS))


def income_statement_ytd_by_row(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                                ) -> DataFrame:
    """Monthly actuals and year to date of the income-statement segment, by P&L row."""
    seg = S.SEGMENTS_BY_NAME["segment_income_statement"]
    p = segment_postings(spark, base_dir, [seg], ["pnl_descr"], extra=["time_sk"])
    # The rule goes into the sum rather than a filter, so the same aggregate
    # also gives the calendar's bounds over every posting (one scan).
    p = p.withColumn("amount", F.when(seg.rule(), F.col("amount")))
    by = ["pnl_row_index", "pnl_descr"]
    monthly = materialize(monthly_totals(p, by, bound_date=ledger_date_key()))
    items = period_items(monthly, by, ["period_value", "year_to_date"],
                         bounded_calendar_months(spark, base_dir, monthly), as_of)
    return (items.filter(F.col("period_value").isNotNull() | F.col("year_to_date").isNotNull())
            .select(F.col("pnl_row_index").alias("row_index"), "pnl_descr", "month",
                    F.col("period_value").alias("value"), F.col("year_to_date").alias("ytd")))


def operations_ytd_thousands(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Year-to-date actuals of the operations segment by month, in thousands."""
    seg = S.SEGMENTS_BY_NAME["segment_operations"]
    p = segment_postings(spark, base_dir, [seg], extra=["time_sk"])
    p = p.withColumn("amount", F.when(seg.rule(), F.col("amount")))
    monthly = materialize(monthly_totals(p, [], bound_date=ledger_date_key()))
    items = period_items(monthly, [], ["year_to_date"], bounded_calendar_months(spark, base_dir, monthly), as_of)
    ytd = F.col("year_to_date")
    return (items.filter(ytd.isNotNull())
            .select("month", ytd.alias("ytd"), (ytd * F.lit(Decimal("0.001"))).cast("decimal(38,6)").alias("value")))


# Reference SQL (DuckDB). Blank attributes compare as 0 or '', text ignores case.
SEGMENT_RULES_SQL = {
    "segment_income_statement": "coalesce(row_index, 0) < 7",
    "segment_management": (
        "coalesce(a_mgmt, 0) <> 2 AND coalesce(cc_mgmt, 0) = 1 AND coalesce(pr_mgmt, 0) = 1 "
        "AND coalesce(f_mgmt, 0) = 1 AND coalesce(lower(f_code2), '') <> '917' "
        "AND coalesce(account_no, 0) NOT IN (3541, 4798) AND coalesce(cp_no, 0) NOT IN (6009, 6010, 999, 9999) "
        "AND coalesce(row_index, 0) < 7 AND coalesce(row_index, 0) <> 5"),
    "segment_cost_center_2998": (
        "coalesce(a_2998, 0) <> 2 AND coalesce(cp_2998, 0) <> 2 AND coalesce(f_2998, 0) = 1 "
        "AND coalesce(lower(f_code2), '') <> '917' AND coalesce(lower(cc_code), '') = '2998' "
        "AND coalesce(row_index, 0) < 5"),
    "segment_management_external": (
        "coalesce(a_ext, 0) <> 2 AND coalesce(cc_ext, 0) = 1 AND coalesce(f_ext, 0) = 1 "
        "AND coalesce(pr_ext, 0) = 1 AND coalesce(cp_ext, 0) = 1"),
    "segment_au": (
        "coalesce(a_au, 0) <> 2 AND coalesce(f_au, 0) = 1 AND coalesce(lower(f_code2), '') <> '917' "
        "AND coalesce(lower(cc_code), '') IN ('2990') AND coalesce(account_no, 0) < 7700 "
        "AND coalesce(row_index, 0) < 7"),
    "segment_operations": (
        "coalesce(f_ops, 0) = 1 AND coalesce(lower(f_code2), '') <> '917' "
        "AND left(coalesce(lower(cc_code), ''), 1) = '2'"),
    "segment_lth": "coalesce(account2_no, 0) = 4513",
    "segment_administration": (
        "coalesce(lower(cc_adm), '') = '10' AND coalesce(lower(f_code2), '') <> '917' "
        "AND left(coalesce(lower(cc_label), ''), 1) = '1'"),
}


def _segment_month_sql(rule: str) -> str:
    return (f"WITH {ATTRIBUTED_POSTINGS_SQL}\n"
            f"SELECT month, CAST(SUM(amount) AS DECIMAL(28,2)) AS value FROM ap WHERE {rule} GROUP BY month")


SEGMENT_MONTH_SQL = {name: _segment_month_sql(rule) for name, rule in SEGMENT_RULES_SQL.items()}

SEGMENT_SUMMARY_SQL = f"WITH {ATTRIBUTED_POSTINGS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS segment, month, CAST(SUM(amount) AS DECIMAL(28,2)) AS value FROM ap WHERE {rule} "
    f"GROUP BY month" for name, rule in SEGMENT_RULES_SQL.items())

INCOME_STATEMENT_YTD_BY_ROW_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL}, {CALENDAR_MONTHS_SQL},
f AS (SELECT * FROM ap WHERE coalesce(row_index, 0) < 7 AND amount IS NOT NULL),
grid AS (SELECT g.row_index, g.pnl_descr, m.m FROM (SELECT DISTINCT row_index, pnl_descr FROM f) g, cal_months m)
SELECT g.row_index, g.pnl_descr, g.m AS month,
       CAST(SUM(CASE WHEN f.posting_date >= g.m THEN f.amount END) AS DECIMAL(28,2)) AS value,
       CAST(SUM(f.amount) AS DECIMAL(28,2)) AS ytd
FROM grid g JOIN f ON coalesce(f.row_index, -1) = coalesce(g.row_index, -1)
  AND f.posting_date BETWEEN make_date(year(g.m), 1, 1) AND last_day(g.m)
GROUP BY g.row_index, g.pnl_descr, g.m
"""

OPERATIONS_YTD_THOUSANDS_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL}, {CALENDAR_MONTHS_SQL},
f AS (SELECT * FROM ap WHERE {SEGMENT_RULES_SQL["segment_operations"]} AND amount IS NOT NULL)
SELECT m.m AS month, CAST(SUM(f.amount) AS DECIMAL(28,2)) AS ytd,
       CAST(SUM(f.amount) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(38,6)) AS value
FROM cal_months m JOIN f ON f.posting_date BETWEEN make_date(year(m.m), 1, 1) AND last_day(m.m)
GROUP BY m.m
"""
