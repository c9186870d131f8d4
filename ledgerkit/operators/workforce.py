"""Monthly contract periods of the workforce, attached to the FTE fact.

For every employee and month the job finds the part of the month covered by
both a working-time period and an employment, bridges gaps inside the month
(earliest start, latest end) and keeps the highest employment rate; then it
attaches that period to each monthly FTE fact row.

The range join of periods to months is an ``explode`` of each period's own
month sequence, capped at the report month, so it costs one row per month a
period actually covers and never compares every period with every month.
The monthly periods never pair working times with employments: the days that
each side covers in a month are the bits of a whole number, and what both
cover is their bitwise and. Only ``join_employment`` and
``intersect_intervals`` return the pairs themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import OPEN_END

# First month of the contract-period history.
SPINE_START = dt.date(2020, 1, 1)


def join_employment(work_times: DataFrame, employments: DataFrame) -> DataFrame:
    """Every working-time period paired with every employment of the same employee (exact text)."""
    w = work_times.select("employee_no", "work_from", "work_to", "employment_rate")
    e = employments.select("employee_no", "hire_date", "leave_date")
    return w.join(e, "employee_no", "inner")


def _open(c: Column) -> Column:
    return F.coalesce(c, F.lit(OPEN_END))


def contract_start(work_from: Column, hire_date: Column) -> Column:
    """The later of work start and hire date; a null on either side gives the hire date."""
    return F.when(work_from > hire_date, work_from).otherwise(hire_date)


def contract_end(work_to: Column, leave_date: Column) -> Column:
    """The earlier of work end and leave date, open ends read as the last calendar day."""
    return F.least(_open(work_to), _open(leave_date))


def intersect_intervals(pairs: DataFrame) -> DataFrame:
    """Start and end of the overlap of each working-time period and its employment."""
    return pairs.select(
        "employee_no", "work_from", "hire_date",
        contract_start(F.col("work_from"), F.col("hire_date")).alias("start"),
        contract_end(F.col("work_to"), F.col("leave_date")).alias("end_date"),
    )


def months_covered(work_from: Column, work_to: Column, start: dt.date, as_of: dt.date) -> Column:
    """First days of the spine months a period meets, as an array.

    A period meets month M when it starts on or before M's last day and ends
    (open end: never) on or after M's first day. A null start meets nothing.
    The sequence is bounded by the spine, so an open period yields at most
    the spine's length.
    """
    first = F.greatest(F.trunc(work_from, "month"), F.lit(start.replace(day=1)))
    last = F.least(F.trunc(_open(work_to), "month"), F.lit(as_of.replace(day=1)))
    return F.when(work_from.isNotNull() & (first <= last),
                  F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def expand_to_months(work_times: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """One row per working-time period and spine month it overlaps."""
    return work_times.select(
        "employee_no", "work_from", "work_to",
        F.explode(months_covered(F.col("work_from"), F.col("work_to"), start, as_of)).alias("month"))


def clip_to_month(start: Column, end: Column, month: Column) -> tuple[Column, Column]:
    """Clip an interval to its month; a null start becomes the month's first day."""
    period_start = F.when(start > month, start).otherwise(month)
    month_end = F.last_day(month)
    period_end = F.when(end < month_end, end).otherwise(month_end)
    return period_start, period_end


def employment_months(hire_date: Column, leave_date: Column, start: dt.date, as_of: dt.date) -> Column:
    """Spine months an employment can contribute to: from its hire month (or the spine's start when the
    hire date is unknown) through its leave month (open: the report month)."""
    first = F.greatest(F.trunc(F.coalesce(hire_date, F.lit(start)), "month"), F.lit(start.replace(day=1)))
    last = F.least(F.trunc(_open(leave_date), "month"), F.lit(as_of.replace(day=1)))
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def days_covered(start: Column | str, end: Column | str) -> Column:
    """Days of ``month`` from ``start`` up to the day before ``end`` (null: open), as the bits of a whole number.

    Bit 0 is the first of the month. A period whose start is not before its end has no bits.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    period_start, period_end = clip_to_month(start, _open(end), F.col("month"))
    first, last = F.datediff(period_start, "month"), F.datediff(period_end, "month")
    bits = F.call_function("shiftleft", F.lit(1), last) - F.call_function("shiftleft", F.lit(1), first)
    return F.when(first < last, bits).otherwise(0)


def employee_month_periods(work_times: DataFrame, employments: DataFrame, start: dt.date = SPINE_START,
                           as_of: dt.date | None = None) -> DataFrame:
    """One contract period per employee and month.

    Work time is intersected with employment, clipped to the month, empty or
    one-day-or-less periods (start not before end) dropped, and what remains
    collapsed per employee and month: earliest start, latest end, highest
    non-null rate. An employment without a hire date opens every month it
    reaches on the first, whenever the working time starts.

    The employments of an employee and month are first combined into the set
    of days they cover, one bit a day, so each working time meets one row,
    however many periods overlap.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    keys = ["employee_no", "month"]
    w = work_times.select("employee_no", "work_from", "work_to", "employment_rate", F.explode(
        months_covered(F.col("work_from"), F.col("work_to"), start, as_of)).alias("month"))
    works = (w.select(*keys, "employment_rate", days_covered("work_from", "work_to").alias("_days"),
                      days_covered("month", "work_to").alias("_until"))
             .groupBy(*keys, "_days", "_until").agg(F.max("employment_rate").alias("employment_rate")))
    e = employments.select("hire_date", "leave_date", "employee_no", F.explode(
        employment_months(F.col("hire_date"), F.col("leave_date"), start, as_of)).alias("month"))
    days = days_covered(F.coalesce("hire_date", "month"), "leave_date")
    employed = e.groupBy(*keys).agg(
        F.coalesce(F.bit_or(F.when(F.col("hire_date").isNotNull(), days)), F.lit(0)).alias("_hired"),
        F.coalesce(F.bit_or(F.when(F.col("hire_date").isNull(), days)), F.lit(0)).alias("_undated"))
    both = (F.col("_days").bitwiseAND(F.col("_hired"))).bitwiseOR(F.col("_until").bitwiseAND(F.col("_undated")))
    covered = (works.join(employed, keys).select(*keys, "employment_rate", both.alias("_both")).filter("_both != 0")
               .groupBy(*keys).agg(F.bit_or("_both").alias("_both"), F.max("employment_rate").alias("employment_rate")))
    # The lowest bit is the first day; the highest is the last but one, as a period's end is its last day.
    lowest = F.bit_count(F.expr("(_both & -_both) - 1"))
    return covered.select(*keys, F.date_add("month", lowest.cast("int")).alias("period_start"),
                          F.date_add("month", F.length(F.bin("_both"))).alias("period_end"), "employment_rate")


FTE_COLUMNS = ("employee_sk", "employee_no", "fact_date", "cost_centre", "fte", "contract_from", "contract_to",
               "employment_form", "source")


def contract_fte_check(fte_facts: DataFrame, periods: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Reported full-time equivalents per cost centre and month, and those of the employees' contracts.

    An employee counts once in each cost centre and month, with the share of the month's days that the contract period
    covers, times the employment rate. Repeated fact rows add to what is reported.
    """
    keys = ["cost_centre", "month"]
    facts = (fte_facts.select("cost_centre", F.trunc("fact_date", "month").alias("month"), "employee_no", "fte")
             .filter(F.col("month").between(F.lit(start.replace(day=1)), F.lit(as_of.replace(day=1)))))
    people = facts.groupBy(*keys, "employee_no").agg(F.sum("fte").alias("fte"))
    days = F.datediff("period_end", "period_start") + 1
    contract = periods.select("employee_no", "month", (
        F.col("employment_rate") / 100 * days / F.dayofmonth(F.last_day("month"))).alias("contract"))
    return people.join(contract, ["employee_no", "month"], "left").groupBy(*keys).agg(
        F.count("*").alias("employees"), F.count_if(F.col("contract").isNull()).alias("without_contract"),
        F.sum("fte").alias("reported_fte"), F.sum("contract").alias("contract_fte"))


def fte_with_contract_periods(fte_facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Every FTE fact row with the contract period of its employee and month.

    A left equi-join on employee number and month (the period's end always
    lies in its month), so every fact row stays, once; months without a
    period get nulls. The FTE value passes through unchanged.
    """
    facts = fte_facts.select(*FTE_COLUMNS, F.trunc("fact_date", "month").alias("_month"))
    p = periods.select(F.col("employee_no").alias("_emp"), F.col("month").alias("_pmonth"),
                       "period_start", "period_end", "employment_rate")
    joined = facts.join(p, (facts["employee_no"] == p["_emp"]) & (facts["_month"] == p["_pmonth"]), "left")
    return joined.select(*FTE_COLUMNS, "period_start", "period_end", "employment_rate")


__all__ = [
    "FTE_COLUMNS", "SPINE_START", "clip_to_month", "contract_end", "contract_start", "days_covered",
    "employee_month_periods", "employment_months", "expand_to_months", "fte_with_contract_periods", "intersect_intervals",
    "join_employment", "months_covered",
]
