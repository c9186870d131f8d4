"""Period comparisons per account and month, and monthly fact comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import aggregates as A
from ledgerkit.operators import joins as J
from ledgerkit.operators.daily_periods import daily_period_items
from ledgerkit.operators.periods import monthly_totals, period_report
from ledgerkit.operators.selected_dates import selected_period_items
from ledgerkit.plans.common import (CALENDAR_MONTHS_SQL, DEFAULT_AS_OF, bounded_calendar_months, ledger_date_key,
                                    materialize, read_postings)
from ledgerkit.sources.readers import read_table


def account_period_item(spark: SparkSession, base_dir: str, item: str, as_of: dt.date = DEFAULT_AS_OF,
                        key: str = "account_sk") -> DataFrame:
    """One time item per account (or other ``key``) and calendar month (non-blank values only)."""
    p = read_postings(spark, base_dir, keys=[key], extra=["time_sk"])
    monthly = materialize(monthly_totals(p, [key], daily_counts=item == "rolling_12_daily_average",
                                         bound_date=ledger_date_key()))
    return period_report(monthly, [key], item, bounded_calendar_months(spark, base_dir, monthly), as_of)


def period_value(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Actual amount per account and month."""
    return account_period_item(spark, base_dir, "period_value", as_of)


def month_to_date(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Month to date per account and month; blank for months not yet ended."""
    return account_period_item(spark, base_dir, "month_to_date", as_of)


def year_to_date(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Year to date per account and month, through December of each year with postings."""
    return account_period_item(spark, base_dir, "year_to_date", as_of)


def previous_month(spark, base_dir, as_of=DEFAULT_AS_OF):
    """The previous month's amount per account, shown on each month."""
    return account_period_item(spark, base_dir, "previous_month", as_of)


def previous_year(spark, base_dir, as_of=DEFAULT_AS_OF):
    """The same month one year earlier, per account."""
    return account_period_item(spark, base_dir, "previous_year", as_of)


def yoy_difference(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Current minus prior-year amount, when both are above zero."""
    return account_period_item(spark, base_dir, "yoy_difference", as_of)


def yoy_percent(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Year-over-year growth as a fraction of the prior year, when both are above zero."""
    return account_period_item(spark, base_dir, "yoy_percent", as_of)


def previous_year_to_date(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Year to date of the same month one year earlier."""
    return account_period_item(spark, base_dir, "previous_year_to_date", as_of)


def ytd_yoy_percent(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Year-to-date growth divided by the current year to date; a blank prior year counts as zero."""
    return account_period_item(spark, base_dir, "ytd_yoy_percent", as_of)


def rolling_12_daily_average(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Mean of the non-blank daily amounts in the twelve months ending with each month."""
    return account_period_item(spark, base_dir, "rolling_12_daily_average", as_of)


def ltm_total(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Sum of the monthly amounts in the twelve months ending with each month."""
    return account_period_item(spark, base_dir, "ltm_total", as_of)


def ltm_average(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Mean of the non-blank monthly amounts in the twelve months ending with each month."""
    return account_period_item(spark, base_dir, "ltm_average", as_of)


def weekly_account_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account and ISO week: the week's actual, year to date at its end, and the same dates a year earlier.

    Weeks run Monday to Sunday and are clipped to the calendar; a row per
    account and week where any of the three values is non-blank.
    """
    p = read_postings(spark, base_dir, keys=["account_sk"], extra=["time_sk"])
    daily = materialize(p.groupBy("account_sk", "posting_date")
                        .agg(F.sum("amount").alias("amount"), F.min(ledger_date_key()).alias("_lo"),
                             F.max(ledger_date_key()).alias("_hi")))
    items = ["period_value", "year_to_date", "previous_year"]
    # The calendar months feed several branches of the plan; stored once, the
    # budget's date keys are read once.
    months = materialize(bounded_calendar_months(spark, base_dir, daily))
    # A week more than two years after an account's last posting has no value, year to date or prior year.
    out = daily_period_items(daily, ["account_sk"], items, months, as_of, grain="week")
    return (out.filter(F.col("period_value").isNotNull() | F.col("year_to_date").isNotNull()
                       | F.col("previous_year").isNotNull())
            .select("account_sk", F.col("period_start").alias("week_start"), F.col("period_end").alias("week_end"),
                    F.col("period_value").alias("value"), F.col("year_to_date").alias("ytd"),
                    F.col("previous_year").alias("previous_year")))


#: Date ranges that follow no calendar period.
SELECTIONS = {
    "spring": (dt.date(2025, 3, 10), dt.date(2025, 4, 20)), "leap": (dt.date(2024, 2, 15), dt.date(2024, 2, 29)),
    "winter": (dt.date(2024, 11, 15), dt.date(2025, 2, 28)), "half": (dt.date(2023, 1, 1), dt.date(2023, 6, 30)),
}


def selected_dates_report(spark: SparkSession, base_dir: str,
                          selections: Mapping[str, tuple[dt.date, dt.date]] = SELECTIONS) -> DataFrame:
    """The time comparisons of every account for freely chosen date ranges."""
    items = ["period_value", "month_to_date", "year_to_date", "previous_month", "previous_year", "previous_year_to_date",
             "ltm_total", "ltm_average"]
    found = selected_period_items(read_postings(spark, base_dir, keys=["account_sk"]), ["account_sk"], selections, items)
    return found.withColumnRenamed("period_value", "value")


def average_over_cost_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the mean of the non-blank monthly cost-centre totals."""
    p = read_postings(spark, base_dir, keys=["cost_centre_sk"]).filter(F.col("month").isNotNull())
    return A.mean_over_members(p, ["month"], "cost_centre_sk").select("month", "members", "value")


def average_year_to_date(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per month, the mean of the cost centres' years to date.

    A cost centre without postings in a month still counts with what the year
    has brought it so far; one without any posting in the year does not count.
    """
    each = account_period_item(spark, base_dir, "year_to_date", as_of, "cost_centre_sk")
    return A.over_members(each, ["month"], "value").select("month", "members", "value")


def actual_vs_budget_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against budget per cost centre and month, all budget versions summed."""
    p = read_postings(spark, base_dir, keys=["cost_centre_sk"])
    budget = read_table(spark, base_dir, "budget_lines").select("cost_centre_sk", "posting_ts", "budget_t0")
    return J.actual_vs_budget(p, budget).select("cost_centre_sk", "month", "actual", "budget", "diff")


def drill_across_floor_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger actuals and floor area per cost centre and month, lined up."""
    p = read_postings(spark, base_dir, keys=["cost_centre_sk"])
    areas = read_table(spark, base_dir, "floor_areas").select("cost_centre_sk", "time_sk", "area_sqm")
    return J.drill_across_floor_area(p, areas).select("cost_centre_sk", "month", "actual", "area_sqm")


def cost_per_square_metre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual per square metre of floor area by cost centre, for each month and for the year to date."""
    return J.cost_per_area(drill_across_floor_area(spark, base_dir))


def budget_version_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against each budget and forecast version on its own, per cost centre and month."""
    return J.budget_versions(read_postings(spark, base_dir, keys=["cost_centre_sk"]),
                             read_table(spark, base_dir, "budget_lines"))


# Reference SQL (DuckDB): each item as a date-range join from a group x month
# grid to the postings, independent of the bridge the jobs use.
_ACCOUNT_GRID_SQL = f"""
{CALENDAR_MONTHS_SQL},
p AS (SELECT coalesce(account_sk, -1) AS k, account_sk, CAST(actual AS DECIMAL(18,2)) AS amount,
             CAST(posting_ts AS DATE) AS d
      FROM ledger_postings WHERE posting_ts IS NOT NULL AND actual IS NOT NULL),
grid AS (SELECT g.k, g.account_sk, m.m FROM (SELECT DISTINCT k, account_sk FROM p) g, cal_months m)"""


def _range_sum_sql(lo: str, hi: str, name: str) -> str:
    return (f"{name} AS (SELECT g.k, g.m, SUM(p.amount) AS v FROM grid g JOIN p ON p.k = g.k "
            f"AND p.d BETWEEN {lo} AND {hi} GROUP BY 1, 2)")


_CUR = _range_sum_sql("g.m", "last_day(g.m)", "cur")
_PREV_MONTH = _range_sum_sql("g.m - INTERVAL 1 MONTH", "g.m - INTERVAL 1 DAY", "pm")
_PREV_YEAR = _range_sum_sql("g.m - INTERVAL 12 MONTH", "last_day(g.m - INTERVAL 12 MONTH)", "py")
_YTD = _range_sum_sql("make_date(year(g.m), 1, 1)", "last_day(g.m)", "ytd")
_PYTD = _range_sum_sql("make_date(year(g.m) - 1, 1, 1)", "last_day(g.m - INTERVAL 12 MONTH)", "pytd")
_WIN = _range_sum_sql("g.m - INTERVAL 11 MONTH", "last_day(g.m)", "win")


def _item_sql(ctes: list[str], value: str, as_of: str = "DATE '2026-10-15'") -> str:
    joins = " ".join(f"LEFT JOIN {c.split(' AS ')[0]} USING (k, m)" for c in ctes)
    return (f"WITH {_ACCOUNT_GRID_SQL}, {', '.join(ctes)}\n"
            f"SELECT * FROM (SELECT account_sk, m AS month, {value} AS value FROM grid {joins}) "
            f"WHERE value IS NOT NULL")


ACCOUNT_ITEM_SQL = {
    "period_value": _item_sql([_CUR], "CAST(cur.v AS DECIMAL(28,2))"),
    "month_to_date": _item_sql([_CUR], "CAST(CASE WHEN last_day(m) <= DATE '2026-10-15' THEN cur.v END AS DECIMAL(28,2))"),
    "year_to_date": _item_sql([_YTD], "CAST(ytd.v AS DECIMAL(28,2))"),
    "previous_month": _item_sql([_PREV_MONTH], "CAST(pm.v AS DECIMAL(28,2))"),
    "previous_year": _item_sql([_PREV_YEAR], "CAST(py.v AS DECIMAL(28,2))"),
    "yoy_difference": _item_sql([_CUR, _PREV_YEAR],
                                "CAST(CASE WHEN cur.v > 0 AND py.v > 0 THEN cur.v - py.v END AS DECIMAL(28,2))"),
    "yoy_percent": _item_sql([_CUR, _PREV_YEAR],
                             "CASE WHEN cur.v > 0 AND py.v > 0 THEN CAST(cur.v - py.v AS DOUBLE) / CAST(py.v AS DOUBLE) END"),
    "previous_year_to_date": _item_sql([_PYTD], "CAST(pytd.v AS DECIMAL(28,2))"),
    "ytd_yoy_percent": _item_sql([_YTD, _PYTD],
                                 "CASE WHEN ytd.v <> 0 THEN CAST(ytd.v - coalesce(pytd.v, 0) AS DOUBLE) / "
                                 "CAST(ytd.v AS DOUBLE) END"),
    "ltm_total": _item_sql([_WIN], "CAST(CASE WHEN m - INTERVAL 11 MONTH <= DATE '2026-09-30' THEN win.v END "
                                   "AS DECIMAL(28,2))"),
}
ACCOUNT_ITEM_SQL["rolling_12_daily_average"] = f"""
WITH {_ACCOUNT_GRID_SQL},
daily AS (SELECT k, account_sk, d, SUM(amount) AS v FROM p GROUP BY 1, 2, 3)
SELECT g.account_sk, g.m AS month, CAST(SUM(daily.v) AS DOUBLE) / COUNT(daily.v) AS value
FROM grid g JOIN daily ON daily.k = g.k AND daily.d BETWEEN g.m - INTERVAL 11 MONTH AND last_day(g.m)
WHERE g.m - INTERVAL 11 MONTH <= DATE '2026-09-30'
GROUP BY 1, 2
"""
ACCOUNT_ITEM_SQL["ltm_average"] = f"""
WITH {_ACCOUNT_GRID_SQL},
monthly AS (SELECT k, account_sk, CAST(date_trunc('month', d) AS DATE) AS mm, SUM(amount) AS v FROM p GROUP BY 1, 2, 3)
SELECT g.account_sk, g.m AS month, CAST(SUM(monthly.v) AS DOUBLE) / COUNT(monthly.v) AS value
FROM grid g JOIN monthly ON monthly.k = g.k AND monthly.mm BETWEEN g.m - INTERVAL 11 MONTH AND g.m
WHERE g.m - INTERVAL 11 MONTH <= DATE '2026-09-30'
GROUP BY 1, 2
"""

AVERAGE_OVER_COST_CENTRES_SQL = """
WITH per_cc AS (SELECT CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month, cost_centre_sk,
                       SUM(CAST(actual AS DECIMAL(18,2))) AS v
                FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1, 2)
SELECT month, count(v) AS members, avg(CAST(v AS DOUBLE)) AS value FROM per_cc GROUP BY month
"""

AVERAGE_YEAR_TO_DATE_SQL = f"""
WITH {CALENDAR_MONTHS_SQL},
p AS (SELECT coalesce(cost_centre_sk, -1) AS k, CAST(posting_ts AS DATE) AS d, CAST(actual AS DECIMAL(18,2)) AS amount
      FROM ledger_postings WHERE posting_ts IS NOT NULL AND actual IS NOT NULL),
each_one AS (SELECT m.m AS month, p.k, SUM(p.amount) AS v
             FROM cal_months m JOIN p ON p.d BETWEEN date_trunc('year', m.m) AND last_day(m.m) GROUP BY 1, 2)
SELECT month, count(*) AS members, avg(CAST(v AS DOUBLE)) AS value FROM each_one GROUP BY month
"""

ACTUAL_VS_BUDGET_MONTHLY_SQL = """
WITH a AS (SELECT cost_centre_sk, CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
                  SUM(CAST(actual AS DECIMAL(18,2))) AS actual
           FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1, 2),
b AS (SELECT cost_centre_sk, CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
             SUM(CAST(budget_t0 AS DECIMAL(18,2))) AS budget
      FROM budget_lines WHERE posting_ts IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.cost_centre_sk, b.cost_centre_sk) AS cost_centre_sk, coalesce(a.month, b.month) AS month,
       CAST(a.actual AS DECIMAL(28,2)) AS actual, CAST(b.budget AS DECIMAL(28,2)) AS budget,
       CAST(a.actual - b.budget AS DECIMAL(29,2)) AS diff
FROM a FULL OUTER JOIN b ON a.cost_centre_sk IS NOT DISTINCT FROM b.cost_centre_sk AND a.month = b.month
"""

DRILL_ACROSS_FLOOR_AREA_SQL = """
WITH a AS (SELECT cost_centre_sk, CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
                  SUM(CAST(actual AS DECIMAL(18,2))) AS actual
           FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1, 2),
f AS (SELECT cost_centre_sk,
             CAST(date_trunc('month', CAST(try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month,
             SUM(area_sqm) AS area_sqm
      FROM floor_areas WHERE try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.cost_centre_sk, f.cost_centre_sk) AS cost_centre_sk, coalesce(a.month, f.month) AS month,
       CAST(a.actual AS DECIMAL(28,2)) AS actual, f.area_sqm
FROM a FULL OUTER JOIN f ON a.cost_centre_sk IS NOT DISTINCT FROM f.cost_centre_sk AND a.month = f.month
"""

WEEKLY_ACCOUNT_REPORT_SQL = f"""
WITH {CALENDAR_MONTHS_SQL},
p AS (SELECT coalesce(account_sk, -1) AS k, account_sk, CAST(actual AS DECIMAL(18,2)) AS amount,
             CAST(posting_ts AS DATE) AS d
      FROM ledger_postings WHERE posting_ts IS NOT NULL AND actual IS NOT NULL),
cal AS (SELECT min(m) AS cs, last_day(max(m)) AS ce FROM cal_months),
mondays AS (SELECT CAST(g.generate_series AS DATE) AS mon
            FROM cal, generate_series(CAST(cal.cs - CAST(isodow(cal.cs) - 1 AS INTEGER) AS TIMESTAMP),
                                      CAST(cal.ce AS TIMESTAMP), INTERVAL 7 DAY) AS g),
weeks AS (SELECT greatest(mon, cs) AS s, least(mon + 6, ce) AS e FROM mondays, cal),
grid AS (SELECT g.k, g.account_sk, w.s, w.e,
                CASE WHEN w.e = last_day(w.e) THEN last_day(w.e - INTERVAL 12 MONTH)
                     ELSE CAST(w.e - INTERVAL 12 MONTH AS DATE) END AS py_e
         FROM (SELECT DISTINCT k, account_sk FROM p) g, weeks w),
sums AS (
  SELECT g.account_sk, g.s, g.e,
    SUM(CASE WHEN p.d BETWEEN g.s AND g.e THEN p.amount END) AS value,
    SUM(CASE WHEN p.d BETWEEN make_date(year(g.e), 1, 1) AND g.e THEN p.amount END) AS ytd,
    SUM(CASE WHEN p.d BETWEEN CAST(g.s - INTERVAL 12 MONTH AS DATE) AND g.py_e THEN p.amount END) AS py
  FROM grid g JOIN p ON p.k = g.k AND p.d BETWEEN CAST(g.s - INTERVAL 13 MONTH AS DATE) AND g.e
  GROUP BY 1, 2, 3)
SELECT account_sk, s AS week_start, e AS week_end, CAST(value AS DECIMAL(28,2)) AS value,
       CAST(ytd AS DECIMAL(28,2)) AS ytd, CAST(py AS DECIMAL(28,2)) AS previous_year
FROM sums WHERE value IS NOT NULL OR ytd IS NOT NULL OR py IS NOT NULL
"""

COST_PER_SQUARE_METRE_SQL = f"""
WITH d AS ({DRILL_ACROSS_FLOOR_AREA_SQL}),
y AS (SELECT d.*, (SELECT SUM(e.actual) FROM d e WHERE e.cost_centre_sk IS NOT DISTINCT FROM d.cost_centre_sk
                   AND year(e.month) = year(d.month) AND e.month <= d.month) AS ytd_actual,
             (SELECT AVG(e.area_sqm) FROM d e WHERE e.cost_centre_sk IS NOT DISTINCT FROM d.cost_centre_sk
              AND year(e.month) = year(d.month) AND e.month <= d.month) AS ytd_area_sqm FROM d)
SELECT cost_centre_sk, month, actual, area_sqm, CAST(actual AS DOUBLE) / nullif(area_sqm, 0), CAST(ytd_actual AS DECIMAL(28,2)),
       ytd_area_sqm, CAST(ytd_actual AS DOUBLE) / nullif(ytd_area_sqm, 0)
FROM y
"""

BUDGET_VERSION_COMPARISON_SQL = """
WITH a AS (SELECT cost_centre_sk AS cc, CAST(date_trunc('month', posting_ts) AS DATE) AS month,
                  SUM(CAST(actual AS DECIMAL(18,2))) AS actual FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1, 2),
b AS (SELECT version, cost_centre_sk AS cc, CAST(date_trunc('month', posting_ts) AS DATE) AS month,
             SUM(CAST(budget_t0 AS DECIMAL(18,2))) AS budget FROM budget_lines WHERE posting_ts IS NOT NULL GROUP BY 1, 2, 3),
keys AS (SELECT version, cc, month FROM b
         UNION SELECT v.version, a.cc, a.month FROM a JOIN (SELECT DISTINCT version, month FROM b) v ON v.month = a.month)
SELECT k.version, k.cc, k.month, CAST(a.actual AS DECIMAL(28,2)), CAST(b.budget AS DECIMAL(28,2)),
       CASE WHEN coalesce(a.actual, b.budget) IS NOT NULL
            THEN CAST(coalesce(a.actual, 0) - coalesce(b.budget, 0) AS DECIMAL(29,2)) END
FROM keys k LEFT JOIN a ON a.cc IS NOT DISTINCT FROM k.cc AND a.month = k.month
LEFT JOIN b ON b.version IS NOT DISTINCT FROM k.version AND b.cc IS NOT DISTINCT FROM k.cc AND b.month = k.month
"""

# The ranges are written out, as a reader of the calendar would list them.
SELECTED_DATES_REPORT_SQL = """
WITH ranges(selection, item, lo, hi) AS (VALUES
  ('spring', 'value', DATE '2025-03-10', DATE '2025-04-20'), ('spring', 'mtd', DATE '2025-04-01', DATE '2025-04-20'),
  ('spring', 'ytd', DATE '2025-01-01', DATE '2025-04-20'), ('spring', 'pm', DATE '2025-02-10', DATE '2025-03-20'),
  ('spring', 'py', DATE '2024-03-10', DATE '2024-04-20'), ('spring', 'pytd', DATE '2024-01-01', DATE '2024-04-20'),
  ('spring', 'ltm', DATE '2024-04-21', DATE '2025-04-20'),
  ('leap', 'value', DATE '2024-02-15', DATE '2024-02-29'), ('leap', 'mtd', DATE '2024-02-01', DATE '2024-02-29'),
  ('leap', 'ytd', DATE '2024-01-01', DATE '2024-02-29'), ('leap', 'pm', DATE '2024-01-15', DATE '2024-01-31'),
  ('leap', 'py', DATE '2023-02-15', DATE '2023-02-28'), ('leap', 'pytd', DATE '2023-01-01', DATE '2023-02-28'),
  ('leap', 'ltm', DATE '2023-03-01', DATE '2024-02-29'),
  ('winter', 'value', DATE '2024-11-15', DATE '2025-02-28'), ('winter', 'mtd', DATE '2025-02-01', DATE '2025-02-28'),
  ('winter', 'ytd', DATE '2025-01-01', DATE '2025-02-28'), ('winter', 'pm', DATE '2024-10-15', DATE '2025-01-31'),
  ('winter', 'py', DATE '2023-11-15', DATE '2024-02-29'), ('winter', 'pytd', DATE '2024-01-01', DATE '2024-02-29'),
  ('winter', 'ltm', DATE '2024-03-01', DATE '2025-02-28'),
  ('half', 'value', DATE '2023-01-01', DATE '2023-06-30'), ('half', 'mtd', DATE '2023-06-01', DATE '2023-06-30'),
  ('half', 'ytd', DATE '2023-01-01', DATE '2023-06-30'), ('half', 'pm', DATE '2022-12-01', DATE '2023-05-31'),
  ('half', 'py', DATE '2022-01-01', DATE '2022-06-30'), ('half', 'pytd', DATE '2022-01-01', DATE '2022-06-30'),
  ('half', 'ltm', DATE '2022-07-01', DATE '2023-06-30')),
found AS (SELECT r.selection, r.item, l.account_sk, CAST(l.posting_ts AS DATE) AS day, CAST(l.actual AS DECIMAL(18,2)) AS amount
          FROM ledger_postings l JOIN ranges r ON CAST(l.posting_ts AS DATE) BETWEEN r.lo AND r.hi WHERE l.actual IS NOT NULL)
SELECT selection, account_sk, SUM(amount) FILTER (item = 'value'), SUM(amount) FILTER (item = 'mtd'),
  SUM(amount) FILTER (item = 'ytd'), SUM(amount) FILTER (item = 'pm'), SUM(amount) FILTER (item = 'py'),
  SUM(amount) FILTER (item = 'pytd'), SUM(amount) FILTER (item = 'ltm'),
  CAST(SUM(amount) FILTER (item = 'ltm') AS DOUBLE) / COUNT(DISTINCT date_trunc('month', day)) FILTER (item = 'ltm')
FROM found GROUP BY ALL
"""
