"""Report jobs: scaling, sign, formatting, measure selection and the composed ledger report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum
from ledgerkit.operators import presentation as PR
from ledgerkit.operators import report as R
from ledgerkit.operators import statements as ST
from ledgerkit.operators.dimensions import Dimensions
from ledgerkit.operators.periods import item_column, monthly_totals, period_items
from ledgerkit.operators.segments import SEGMENTS_BY_NAME, segment_attributes
from ledgerkit.operators.ledger import ACTUAL, BUDGET
from ledgerkit.plans.common import (CALENDAR_MONTHS_SQL, DEFAULT_AS_OF, bounded_calendar_months, ledger_date_key,
                                    materialize, read_postings)
from ledgerkit.sources.conform import TOTAL, date_from_text_key
from ledgerkit.plans.ledger_jobs import build_stacked_ledger

# Measure names the display transforms are shown on: an amount, a percentage,
# a per-unit ratio, a rate, two differences and a prior-year amount.
DISPLAY_MEASURES = ("Utfall", "Marginal %", "Kr/kvm", "Vakansgrad", "diff budget", "Utfall - Budget",
                    "Utfall fg år-1")

# The report's comparison menu: each choice and the measures it shows.
MEASURE_SELECTORS = {
    "Utfall mot budget": ("Utfall", "Budget", "Utfall - Budget"),
    "Utfall mot fg år": ("Utfall", "Utfall fg år-1", "Diff mot fg år-1"),
    "Utfall mot fg år %": ("Utfall", "Utfall fg år-1", "Diff mot fg år-1 %"),
    "Ackumulerat": ("Utfall ÅTD", "Utfall fg år-1 ÅTD"),
}

# What each measure of the menu shows: a ledger amount and a time item, or the difference of two.
MEASURE_ITEMS = {
    "Utfall": [("actual", "period_value")],
    "Budget": [("budget_t0", "period_value")],
    "Utfall - Budget": [("actual", "period_value"), ("budget_t0", "period_value")],
    "Utfall fg år-1": [("actual", "previous_year")],
    "Diff mot fg år-1": [("actual", "yoy_difference")],
    "Diff mot fg år-1 %": [("actual", "yoy_percent")],
    "Utfall ÅTD": [("actual", "year_to_date")],
    "Utfall fg år-1 ÅTD": [("actual", "previous_year_to_date")],
}


def monthly_actual_totals(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Actual per calendar month over all accounts (months with a non-blank total)."""
    p = read_postings(spark, base_dir, extra=["time_sk"])
    monthly = materialize(monthly_totals(p, [], bound_date=ledger_date_key()))
    items = period_items(monthly, [], ["period_value"], bounded_calendar_months(spark, base_dir, monthly), as_of)
    return items.filter(F.col("period_value").isNotNull()).select("month", F.col("period_value").alias("value"))


def scale_report_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per display measure in units, thousands and millions."""
    totals = PR.with_measures(monthly_actual_totals(spark, base_dir), DISPLAY_MEASURES)
    return PR.scale_values(totals).select("month", "measure", "scale", "value")


def positive_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per display measure with the sign removed unless a difference or ratio."""
    totals = PR.with_measures(monthly_actual_totals(spark, base_dir), DISPLAY_MEASURES)
    return PR.positive_sign(totals).select("month", "measure", "value")


def format_values(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly actual totals, growth and load times rendered in the report's display formats."""
    p = read_postings(spark, base_dir, extra=["created_ts", "time_sk"])
    monthly = materialize(p.withColumn("_key", ledger_date_key()).groupBy("month").agg(
        F.sum("amount").alias("amount"), F.min("_key").alias("_lo"), F.max("_key").alias("_hi"),
        F.max("created_ts").alias("latest_import"), F.count(F.lit(1)).alias("postings")))
    stats = monthly.filter(F.col("month").isNotNull()).select("month", "latest_import", "postings")
    items = period_items(monthly, [], ["period_value", "yoy_percent"],
                         bounded_calendar_months(spark, base_dir, monthly), as_of)
    joined = stats.join(items, "month", "left")
    v, r = F.col("period_value"), F.col("yoy_percent")
    return joined.select(
        "month",
        PR.format_month(F.col("month")).alias("month_text"),
        PR.format_date(F.last_day("month")).alias("month_end_text"),
        PR.format_plain(F.col("postings")).alias("postings_text"),
        PR.format_grouped(v, 0).alias("value_text"),
        PR.format_grouped(v, 2).alias("value_text_2"),
        PR.format_percent(r).alias("yoy_percent_text"),
        PR.format_timestamp(F.col("latest_import")).alias("latest_import_text"),
        PR.format_flag(F.col("month") <= F.lit(as_of)).alias("is_past_text"),
    )


def _actual_or_budget_date_key():
    """Date key of actual and budget rows of the stacked ledger: the calendar spans these."""
    return F.when(F.col("typ").isin(ACTUAL, BUDGET), date_from_text_key(F.col("time_sk")))


def _report_ledger(spark: SparkSession, base_dir: str, segment_names):
    ledger = build_stacked_ledger(spark, base_dir, with_orders=False)
    segments = [SEGMENTS_BY_NAME[n] for n in segment_names]
    attributes = dict.fromkeys([*segment_attributes(segments), *ST.INVESTMENT_ATTRIBUTES, *ST.RESULT_ATTRIBUTES])
    # The order list's own follow-up code makes way for that of the posting's follow-up member.
    return Dimensions.read(spark, base_dir).attach(ledger.drop("followup_code"), list(attributes)), segments


def ledger_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Actual and budget by month: total, operations and management segments; value, year to date,
    prior year and growth, with the lines of the investment statement; in thousands with positive signs."""
    ledger, segments = _report_ledger(spark, base_dir, ["segment_operations", "segment_management"])
    return R.ledger_report(
        ledger, {"Utfall": "actual", "Budget": "budget_t0"}, [None, *segments],
        ["period_value", "year_to_date", "previous_year", "yoy_percent"],
        None, as_of, scale=1000, positive=True, bound_date=_actual_or_budget_date_key(),
        lines=ST.INVESTMENT_LINES, terms=ST.INVESTMENT_TERMS)


def statement_follow_up(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Both statements for actuals and for budget: month, year to date, and the same a year earlier."""
    figures = {"value": "period_value", "ytd": "year_to_date", "previous_year": "previous_year",
               "previous_ytd": "previous_year_to_date"}
    statements = {"investment": ST.INVESTMENT_LINES, "result_items": ST.RESULT_LINES}
    ledger, _ = _report_ledger(spark, base_dir, [])
    long = R.ledger_report(ledger, {"actual": "actual", "budget": "budget_t0"}, [], list(figures.values()), None, as_of,
                           bound_date=_actual_or_budget_date_key(), terms=ST.INVESTMENT_TERMS | ST.RESULT_TERMS,
                           lines=[line for lines in statements.values() for line in lines])
    about = F.create_map(*[x for statement, lines in statements.items() for line in lines for x in (
        F.lit(line.name), F.struct(F.lit(statement).alias("statement"), F.lit(line.line_no).alias("line_no"),
                                   F.lit(1 if line.is_total else None).cast("int").alias("is_total")))])
    wide = long.groupBy("measure", F.col("segment").alias("line"), "month").agg(
        *[F.max(F.when(F.col("item") == item, F.col("value"))).cast(TOTAL).alias(name) for name, item in figures.items()])
    return wide.withColumn("about", about[F.col("line")]).select(
        "measure", "about.statement", "about.line_no", "line", "month", *figures, "about.is_total")


def select_measures(spark: SparkSession, base_dir: str, choice: str = "Utfall mot budget",
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The monthly measures one comparison choice of the report menu shows; only their items are computed."""
    ledger = build_stacked_ledger(spark, base_dir, with_orders=False)
    shown = MEASURE_SELECTORS[choice]
    items = list(dict.fromkeys(item for name in shown for _, item in MEASURE_ITEMS[name]))
    values = list(dict.fromkeys(value for name in shown for value, _ in MEASURE_ITEMS[name]))
    monthly = materialize(monthly_totals(ledger, [], values, bound_date=_actual_or_budget_date_key()))
    months = bounded_calendar_months(spark, base_dir, monthly, with_budget=False)
    report = period_items(monthly, [], items, months, as_of, values=values)

    def value_of(name: str):
        parts = [F.col(item_column(item, value)) for value, item in MEASURE_ITEMS[name]]
        return blank_sum(*parts, signs=[1, -1]) if len(parts) > 1 else parts[0]

    rows = F.array(*[F.struct(F.lit(name).alias("measure"), value_of(name).cast("decimal(38,6)").alias("value"))
                     for name in shown])
    return (report.select(F.lit(choice).alias("choice"), "month", F.inline(rows)).filter(F.col("value").isNotNull())
            .select("choice", "month", "measure", "value"))


# Reference SQL (DuckDB).
_MONTHLY_TOTALS_SQL = f"""
{CALENDAR_MONTHS_SQL},
totals AS (SELECT CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
                  CAST(SUM(CAST(actual AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total
           FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1
           HAVING SUM(CAST(actual AS DECIMAL(18,2))) IS NOT NULL),
names AS (SELECT unnest([{", ".join(repr(n) for n in DISPLAY_MEASURES)}]) AS measure),
cells AS (SELECT t.month, n.measure, t.total FROM totals t, names n WHERE t.month IN (SELECT m FROM cal_months))"""

SCALE_REPORT_VALUES_SQL = f"""
WITH {_MONTHLY_TOTALS_SQL},
scales AS (SELECT unnest([1, 1000, 1000000]) AS scale)
SELECT c.month, c.measure, CAST(s.scale AS INTEGER) AS scale,
  CAST(CASE WHEN lower(c.measure) LIKE '%\\%' ESCAPE '\\' OR contains(c.measure, '/') OR contains(lower(c.measure), 'grad')
            THEN c.total ELSE c.total * CAST(1.0 / s.scale AS DECIMAL(18,6)) END AS DECIMAL(38,6)) AS value
FROM cells c, scales s
"""

POSITIVE_SIGN_SQL = f"""
WITH {_MONTHLY_TOTALS_SQL}
SELECT month, measure,
  CAST(CASE WHEN contains(lower(measure), '/') OR contains(lower(measure), 'diff')
                 OR (contains(measure, '-') AND NOT contains(lower(measure), 'år-'))
            THEN total ELSE abs(total) END AS DECIMAL(28,2)) AS value
FROM cells
"""
