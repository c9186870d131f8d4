"""Calendar jobs: the stored calendar, its periods, labels and the month spine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import calendar as C
from ledgerkit.operators.workforce import SPINE_START
from ledgerkit.plans.common import CALENDAR_MONTHS_SQL, DEFAULT_AS_OF, calendar_dates_of
from ledgerkit.sources.sinks import refresh_snapshot

# Report dates on each side of the month-closing day.
CLOSING_CHECK_DATES = (dt.date(2026, 10, 10), dt.date(2026, 10, 11))


def build_calendar(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   table: str = "calendar") -> DataFrame:
    """Build and store the daily calendar for report date ``as_of``."""
    cal = C.build_calendar(calendar_dates_of(spark, base_dir), as_of)
    return refresh_snapshot(cal, table)


def closed_month_labels(spark: SparkSession, base_dir: str,
                        as_ofs: Sequence[dt.date] = CLOSING_CHECK_DATES) -> DataFrame:
    """Closed/future month label of every calendar date for each report date."""
    return C.closed_month_labels(calendar_dates_of(spark, base_dir), as_ofs)


def period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last calendar date of each week, month, quarter, tertial and year."""
    return C.period_bounds(calendar_dates_of(spark, base_dir))


def month_spine(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Month axis of the contract-period job: every month start from its first month to ``as_of``'s."""
    return C.month_spine(spark, SPINE_START, as_of)


def sort_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month and weekday labels of the calendar with their sort positions."""
    return C.calendar_labels(calendar_dates_of(spark, base_dir)).select("kind", "label", "position")


def calendar_weeks(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ISO week of every calendar date, with a label that sorts in time order and the offset from the report date's week."""
    monday, own = F.trunc("date", "week"), as_of - dt.timedelta(days=as_of.weekday())
    iso_year, iso_week = F.year(F.date_add(monday, 3)), F.weekofyear("date")
    return calendar_dates_of(spark, base_dir).select(
        "date", monday.alias("week_start"), iso_year.alias("iso_year"), iso_week.alias("iso_week"),
        F.format_string("%04d-W%02d", iso_year, iso_week).alias("year_week"),
        (F.datediff(monday, F.lit(own)) / 7).cast("int").alias("rel_week"))


# Reference SQL (DuckDB).
_DATES_SQL = """
bounds AS (
  SELECT make_date(year(min(d)), 1, 1) AS s, make_date(year(max(d)), 12, 31) AS e
  FROM (SELECT CAST(try_strptime(time_sk, '%Y%m%d') AS DATE) AS d FROM ledger_postings
        UNION ALL SELECT CAST(try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') AS DATE) FROM budget_lines)),
dates AS (SELECT CAST(g.generate_series AS DATE) AS date
          FROM bounds, generate_series(CAST(bounds.s AS TIMESTAMP), CAST(bounds.e AS TIMESTAMP), INTERVAL 1 DAY) AS g)"""

CLOSED_MONTH_LABELS_SQL = f"""
WITH {_DATES_SQL},
as_ofs AS (SELECT DATE '2026-10-10' AS as_of, DATE '2026-08-31' AS last_closed
           UNION ALL SELECT DATE '2026-10-11', DATE '2026-09-30')
SELECT a.as_of, d.date, a.last_closed AS last_closed_date,
       CASE WHEN d.date <= a.last_closed THEN 'Stängd månad' ELSE 'Framtida månad' END AS label
FROM as_ofs a, dates d
"""

PERIOD_BOUNDS_SQL = f"""
WITH {_DATES_SQL},
tagged AS (
  SELECT 'week' AS grain, date - CAST(isodow(date) - 1 AS INTEGER) AS period, date FROM dates
  UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), date FROM dates
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', date) AS DATE), date FROM dates
  UNION ALL SELECT 'tertial', make_date(year(date), CAST((month(date) - 1) // 4 * 4 + 1 AS INTEGER), 1), date FROM dates
  UNION ALL SELECT 'year', CAST(date_trunc('year', date) AS DATE), date FROM dates)
SELECT grain, min(date) AS period_key, min(date) AS period_start, max(date) AS period_end
FROM tagged GROUP BY grain, period
"""

MONTH_SPINE_SQL = """
SELECT CAST(g.generate_series AS DATE) AS month_start
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH) AS g
"""

SORT_BY_COLUMN_SQL = f"""
WITH {_DATES_SQL}
SELECT DISTINCT 'month' AS kind,
  ['januari', 'februari', 'mars', 'april', 'maj', 'juni', 'juli', 'augusti', 'september', 'oktober', 'november',
   'december'][month(date)] AS label, CAST(month(date) AS INTEGER) AS position FROM dates
UNION
SELECT DISTINCT 'weekday', ['måndag', 'tisdag', 'onsdag', 'torsdag', 'fredag', 'lördag', 'söndag'][isodow(date)],
  CAST(isodow(date) AS INTEGER) FROM dates
"""

BUILD_CALENDAR_SQL = f"""
WITH {_DATES_SQL}
SELECT date, strftime(date, '%Y%m%d') AS time_sk, CAST(day(date) AS INTEGER) AS day,
  CAST(isodow(date) AS INTEGER) AS weekday_no, CAST(weekofyear(date) AS INTEGER) AS iso_week,
  CAST(month(date) AS INTEGER) AS month_no, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST((month(date) - 1) // 4 + 1 AS INTEGER) AS tertial, CAST(year(date) AS INTEGER) AS year,
  CAST(date_trunc('month', date) AS DATE) AS month_start,
  make_date(year(date), CAST((month(date) - 1) // 4 * 4 + 1 AS INTEGER), 1) AS tertial_start,
  CAST(day(date) = 1 AS INTEGER) AS is_first_day, CAST(date = last_day(date) AS INTEGER) AS is_last_day,
  CASE WHEN date > DATE '2026-10-15' THEN 'Framtida datum' ELSE 'Passerat datum' END AS is_future,
  CAST(date - DATE '2026-10-15' AS INTEGER) AS rel_day,
  CAST((year(date) * 12 + month(date)) - (2026 * 12 + 10) AS INTEGER) AS rel_month,
  CAST((year(date) * 4 + quarter(date)) - (2026 * 4 + 4) AS INTEGER) AS rel_quarter,
  CAST(year(date) - 2026 AS INTEGER) AS rel_year,
  CASE WHEN date <= DATE '2026-09-30' THEN 'Stängd månad' ELSE 'Framtida månad' END AS closed_month
FROM dates
"""

CALENDAR_WEEKS_SQL = f"""
WITH {CALENDAR_MONTHS_SQL},
days AS (SELECT CAST(unnest(range(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
         FROM cal_bounds)
SELECT d, CAST(date_trunc('week', d) AS DATE), isoyear(d), week(d), strftime(d, '%G-W%V'),
       date_diff('week', DATE '2026-10-12', CAST(date_trunc('week', d) AS DATE))
FROM days
"""
