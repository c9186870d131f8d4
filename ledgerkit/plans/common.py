"""Shared inputs of the report jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.calendar import calendar_bounds, calendar_dates, calendar_months, valid_dates
from ledgerkit.operators.dimensions import Dimensions
from ledgerkit.operators.ledger import postings
from ledgerkit.sources.conform import date_from_number_key, date_from_text_key
from ledgerkit.sources.readers import read_table

# Report date of the standard job run. Every job takes ``as_of`` explicitly
# and nothing reads the clock, so any period can be re-run.
DEFAULT_AS_OF = dt.date(2026, 10, 15)


def read_postings(spark: SparkSession, base_dir: str, keys: Sequence[str] = (),
                  extra: Sequence[str] = ()) -> DataFrame:
    """Actual postings with the given keys (as long), amount, date and month."""
    return postings(read_table(spark, base_dir, "ledger_postings"), keys, extra)


def attributed_postings(spark: SparkSession, base_dir: str, keys: Sequence[str], attributes: Sequence[str],
                        extra: Sequence[str] = ()) -> DataFrame:
    """Postings with dimension attributes attached by key (orphans keep null attributes)."""
    dims = Dimensions.read(spark, base_dir)
    return dims.attach(read_postings(spark, base_dir, keys, extra), attributes)


def calendar_dates_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar date: whole years spanning the ledger's and budget's valid date keys."""
    ledger = read_table(spark, base_dir, "ledger_postings")
    budget = read_table(spark, base_dir, "budget_lines")
    return calendar_dates(calendar_bounds(valid_dates(ledger, budget)))


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the session's checkpoint folder and read it back.

    Used where one aggregate of the fact feeds two branches of a plan (the
    calendar's bounds and the period items): the fact is scanned once, the
    aggregate is stored in the shared folder the cluster names in
    ``spark.checkpoint.dir`` (so it survives the loss of an executor) and
    both branches read it. Without a checkpoint folder the aggregate is left
    to be recomputed by each branch: the result is the same, the fact is
    read twice.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)


def bounded_calendar_months(spark: SparkSession, base_dir: str, monthly: DataFrame,
                            with_budget: bool = True) -> DataFrame:
    """Calendar months, with the ledger's date-key bounds taken from ``monthly``.

    ``monthly`` comes from ``monthly_totals(..., bound_date=ledger_date_key())``
    over the whole posting extract and is materialized (see
    :func:`materialize`), so the bounds and the period items read the same
    stored aggregate and the fact is scanned once. Only the budget's date
    keys are scanned separately, unless ``monthly`` already covers the
    budget rows (``with_budget=False``).
    """
    dates = monthly.select(F.explode(F.array("_lo", "_hi")).alias("date"))
    if with_budget:
        budget = read_table(spark, base_dir, "budget_lines")
        dates = dates.unionByName(budget.select(date_from_number_key(F.col("time_sk")).alias("date")))
    return calendar_months(calendar_bounds(dates))


def ledger_date_key() -> F.Column:
    """The posting extract's date key as a date (null when it is not a valid ``yyyyMMdd``)."""
    return date_from_text_key(F.col("time_sk"))


# Reference SQL (DuckDB) shared by the jobs' reference queries. Tables are
# views named after the source extracts.

# Calendar months: whole years spanning the valid date keys.
CALENDAR_MONTHS_SQL = """
cal_bounds AS (
  SELECT make_date(year(min(d)), 1, 1) AS s, make_date(year(max(d)), 12, 31) AS e
  FROM (SELECT CAST(try_strptime(time_sk, '%Y%m%d') AS DATE) AS d FROM ledger_postings
        UNION ALL
        SELECT CAST(try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') AS DATE) FROM budget_lines)),
cal_months AS (
  SELECT CAST(g.generate_series AS DATE) AS m
  FROM cal_bounds, generate_series(CAST(cal_bounds.s AS TIMESTAMP), CAST(cal_bounds.e AS TIMESTAMP),
                                   INTERVAL 1 MONTH) AS g)"""

# Postings with every attribute the segment, investment and result rules read.
ATTRIBUTED_POSTINGS_SQL = """
ap AS (
  SELECT CAST(l.actual AS DECIMAL(18,2)) AS amount,
         CAST(l.posting_ts AS DATE) AS posting_date,
         CAST(date_trunc('month', CAST(l.posting_ts AS DATE)) AS DATE) AS month,
         a.account_no, a.account2_no, a.rr_lev1_name, a.bas_mgmt AS a_mgmt, a.bas_mgmt_ext AS a_ext,
         a.bas_2998 AS a_2998, a.bas_au AS a_au, r.row_index, r.pnl_descr,
         cc.code AS cc_code, cc.label AS cc_label, cc.adm_op_id AS cc_adm, cc.bas_mgmt AS cc_mgmt,
         cc.bas_mgmt_ext AS cc_ext,
         f.code AS f_code, f.code2 AS f_code2, f.bas_mgmt AS f_mgmt, f.bas_mgmt_ext AS f_ext, f.bas_2998 AS f_2998,
         f.bas_au AS f_au, f.bas_ops AS f_ops,
         pr.bas_mgmt AS pr_mgmt, pr.bas_mgmt_ext AS pr_ext,
         TRY_CAST(trim(cp.code) AS BIGINT) AS cp_no, cp.bas_mgmt_ext AS cp_ext, cp.bas_2998 AS cp_2998,
         vt.code AS vt_code, act.code AS act_code, fn.code AS fn_code
  FROM ledger_postings l
  LEFT JOIN accounts a ON a.account_sk = l.account_sk
  LEFT JOIN (SELECT * FROM pnl_rows QUALIFY row_number() OVER (PARTITION BY lower(pnl_descr) ORDER BY row_index) = 1) r
    ON lower(r.pnl_descr) = lower(a.pnl_group)
  LEFT JOIN dim_members cc ON cc.dimension = 'cost_centre' AND cc.member_sk = l.cost_centre_sk
  LEFT JOIN dim_members f ON f.dimension = 'followup'
    AND f.member_sk = CASE WHEN l.followup_sk = round(l.followup_sk) THEN TRY_CAST(l.followup_sk AS BIGINT) END
  LEFT JOIN dim_members pr ON pr.dimension = 'project' AND pr.member_sk = l.project_sk
  LEFT JOIN dim_members cp ON cp.dimension = 'counterparty' AND cp.member_sk = l.counterparty_sk
  LEFT JOIN dim_members vt ON vt.dimension = 'voucher_type' AND vt.member_sk = l.voucher_type_sk
  LEFT JOIN dim_members act ON act.dimension = 'activity' AND act.member_sk = l.activity_sk
  LEFT JOIN dim_members fn ON fn.dimension = 'function'
    AND fn.member_sk = CASE WHEN l.function_sk = round(l.function_sk) THEN TRY_CAST(l.function_sk AS BIGINT) END
  WHERE l.posting_ts IS NOT NULL)"""
