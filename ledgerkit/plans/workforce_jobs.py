"""Workforce jobs: monthly contract periods and the FTE fact with its periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import workforce as W
from ledgerkit.plans.common import DEFAULT_AS_OF
from ledgerkit.sources.readers import read_table
from ledgerkit.sources.sinks import refresh_snapshot


def employee_month_periods(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One contract period per employee and month."""
    return W.employee_month_periods(read_table(spark, base_dir, "work_times"),
                                    read_table(spark, base_dir, "employments"), W.SPINE_START, as_of)


def fte_with_contract_periods(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              table: str = "fte_with_contract_periods") -> DataFrame:
    """Every monthly FTE fact row with its employee's contract period and rate, stored."""
    periods = employee_month_periods(spark, base_dir, as_of)
    out = W.fte_with_contract_periods(read_table(spark, base_dir, "fte_facts"), periods)
    return refresh_snapshot(out, table)


def join_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every working-time period paired with every employment of the same employee."""
    pairs = W.join_employment(read_table(spark, base_dir, "work_times"), read_table(spark, base_dir, "employments"))
    return pairs.select("employee_no", "work_from", "work_to", "employment_rate", "hire_date", "leave_date")


def expand_to_months(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per working-time period and month it overlaps."""
    return W.expand_to_months(read_table(spark, base_dir, "work_times"), W.SPINE_START, as_of)


def intersect_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later start and earlier end of each working-time period and its employment."""
    pairs = W.join_employment(read_table(spark, base_dir, "work_times"), read_table(spark, base_dir, "employments"))
    return W.intersect_intervals(pairs)


def contract_fte_check(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Full-time equivalents that payroll reports per cost centre and month, beside those the contracts give."""
    return W.contract_fte_check(read_table(spark, base_dir, "fte_facts"), employee_month_periods(spark, base_dir, as_of),
                                W.SPINE_START, as_of)


# Reference SQL (DuckDB). It lists the days on which both periods of a pair hold; a month counts from two days on. A
# pair without a hire date is open at its start.
_COVERED_MONTHS_SQL = """
days AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-11-01', INTERVAL 1 DAY)),
held AS (SELECT DISTINCT w.*, e.hire_date, e.leave_date, d.day
         FROM work_times w JOIN employments e USING (employee_no)
         JOIN days d ON w.work_from <= last_day(d.day) AND (e.hire_date IS NULL OR d.day >= greatest(w.work_from, e.hire_date))
         WHERE (d.day <= w.work_to OR w.work_to IS NULL) AND (d.day <= e.leave_date OR e.leave_date IS NULL)),
spells AS (SELECT * EXCLUDE day, CAST(date_trunc('month', day) AS DATE) AS month, min(day) AS first_day, max(day) AS final_day
           FROM held GROUP BY ALL HAVING count(*) >= 2),
covered AS (SELECT employee_no, month, min(first_day) AS period_start, max(final_day) AS period_end,
                   max(employment_rate) AS employment_rate
            FROM spells GROUP BY employee_no, month)"""

EMPLOYEE_MONTH_PERIODS_SQL = f"WITH {_COVERED_MONTHS_SQL}\nFROM covered"

FTE_WITH_CONTRACT_PERIODS_SQL = f"""
WITH {_COVERED_MONTHS_SQL}
SELECT f.employee_sk, f.employee_no, f.fact_date, f.cost_centre, f.fte, f.contract_from, f.contract_to,
       f.employment_form, f.source, c.period_start, c.period_end, c.employment_rate
FROM fte_facts f LEFT JOIN covered c ON c.employee_no = f.employee_no AND c.month = date_trunc('month', f.fact_date)
"""

JOIN_EMPLOYMENT_SQL = """
SELECT w.employee_no, w.work_from, w.work_to, w.employment_rate, e.hire_date, e.leave_date
FROM work_times w JOIN employments e ON e.employee_no = w.employee_no
"""

EXPAND_TO_MONTHS_SQL = """
WITH months AS (SELECT CAST(g.generate_series AS DATE) AS m
                FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH) AS g)
SELECT w.employee_no, w.work_from, w.work_to, m.m AS month
FROM work_times w JOIN months m ON w.work_from <= last_day(m.m) AND coalesce(w.work_to, DATE '9999-12-31') >= m.m
"""

INTERSECT_INTERVALS_SQL = """
SELECT w.employee_no, w.work_from, e.hire_date,
       CASE WHEN w.work_from > e.hire_date THEN w.work_from ELSE e.hire_date END AS start,
       least(coalesce(w.work_to, DATE '9999-12-31'), coalesce(e.leave_date, DATE '9999-12-31')) AS end_date
FROM work_times w JOIN employments e ON e.employee_no = w.employee_no
"""

CONTRACT_FTE_CHECK_SQL = f"""
WITH {_COVERED_MONTHS_SQL},
facts AS (SELECT cost_centre, CAST(date_trunc('month', fact_date) AS DATE) AS month, employee_no, fte FROM fte_facts
          WHERE fact_date >= DATE '2020-01-01' AND fact_date < DATE '2026-11-01'),
people AS (SELECT f.cost_centre, f.month, c.employment_rate / 100
                    * (date_diff('day', c.period_start, c.period_end) + 1) / day(last_day(f.month)) AS contract
           FROM (SELECT DISTINCT cost_centre, month, employee_no FROM facts) f LEFT JOIN covered c USING (employee_no, month))
SELECT r.cost_centre, r.month, p.employees, p.without_contract, r.reported, p.contract
FROM (SELECT cost_centre, month, SUM(fte) AS reported FROM facts GROUP BY ALL) r
JOIN (SELECT cost_centre, month, COUNT(*) AS employees, COUNT(*) - COUNT(contract) AS without_contract, SUM(contract) AS contract
      FROM people GROUP BY ALL) p ON p.month = r.month AND p.cost_centre IS NOT DISTINCT FROM r.cost_centre
"""
