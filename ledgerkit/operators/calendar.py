"""The daily calendar, its periods and the closed-month label.

The calendar spans whole years: from 1 January of the earliest to 31
December of the latest valid posting date among the ledger's and the
budget's date keys. Its bounds come from one aggregate over the (pruned)
date-key columns; the dates themselves are generated with ``sequence``, so
the calendar never passes through the driver. It holds one row per day
(about 365 per year), so it is broadcast wherever it is joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions import dates as D
from ledgerkit.sources.conform import date_from_number_key, date_from_text_key, date_to_text_key

GRAINS: tuple[str, ...] = ("week", "month", "quarter", "tertial", "year")


def valid_dates(ledger_postings: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Valid posting dates from the ledger's text keys and the budget's number keys."""
    a = ledger_postings.select(date_from_text_key(F.col("time_sk")).alias("date"))
    b = budget_lines.select(date_from_number_key(F.col("time_sk")).alias("date"))
    return a.unionByName(b)


def calendar_bounds(dates: DataFrame) -> DataFrame:
    """One row: first day of the earliest year and last day of the latest year."""
    agg = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return agg.select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("end_date"),
    )


def calendar_dates(bounds: DataFrame) -> DataFrame:
    """Every date between the bounds (none when the bounds are null)."""
    return bounds.select(F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("date"))


def calendar_months(bounds: DataFrame) -> DataFrame:
    """The first day of every month between the bounds, with the calendar's first and last month.

    Carrying the bounds on every row lets a join check both an output month
    (equality) and a source month (range) against one broadcast table.
    """
    return bounds.select(
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("start_date").alias("first_month"), F.trunc("end_date", "month").alias("last_month"))


def build_calendar(dates: DataFrame, as_of: dt.date, close_day: int = 11) -> DataFrame:
    """The daily calendar with date parts, period starts, flags and offsets from ``as_of``.

    ``dates`` has one column ``date``. ``rel_*`` count days, calendar
    months, quarters and years from ``as_of``'s (0 for the same, negative
    before). ``closed_month`` labels dates up to the last closed date.
    """
    d = F.col("date")
    a = F.lit(as_of)
    last_closed = D.last_closed_date(as_of, close_day)
    return dates.select(
        d,
        date_to_text_key(d).alias("time_sk"),
        F.dayofmonth(d).alias("day"),
        D.weekday_no(d).cast("int").alias("weekday_no"),
        F.weekofyear(d).alias("iso_week"),
        F.month(d).alias("month_no"),
        F.quarter(d).alias("quarter"),
        D.tertial(d).cast("int").alias("tertial"),
        F.year(d).alias("year"),
        F.trunc(d, "month").alias("month_start"),
        D.tertial_start(d).alias("tertial_start"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_first_day"),
        (d == F.last_day(d)).cast("int").alias("is_last_day"),
        F.when(d > a, F.lit("Framtida datum")).otherwise(F.lit("Passerat datum")).alias("is_future"),
        F.datediff(d, a).alias("rel_day"),
        (D.month_index(d) - (as_of.year * 12 + as_of.month - 1)).cast("int").alias("rel_month"),
        ((F.year(d) * 4 + F.quarter(d)) - (as_of.year * 4 + (as_of.month - 1) // 3 + 1)).cast("int")
        .alias("rel_quarter"),
        (F.year(d) - as_of.year).cast("int").alias("rel_year"),
        D.closed_month_label(d, F.lit(last_closed)).alias("closed_month"),
    )


def closed_month_labels(dates: DataFrame, as_ofs: Sequence[dt.date], close_day: int = 11) -> DataFrame:
    """Closed/future label of every calendar date for each report date in ``as_ofs``.

    The report dates are a short literal list, exploded per calendar date,
    so the calendar is computed once for all of them.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("as_of"), F.lit(D.last_closed_date(a, close_day))
                               .alias("last_closed_date")) for a in as_ofs])
    return (dates.select("date", F.inline(pairs))
            .select("as_of", "date", "last_closed_date",
                    D.closed_month_label(F.col("date"), F.col("last_closed_date")).alias("label")))


def period_start_of(grain: str, d):
    """First day of ``d``'s period at ``grain``; ISO weeks start on Monday."""
    if grain == "week":
        return F.date_sub(d, (D.weekday_no(d) - 1).cast("int"))
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "quarter":
        return F.trunc(d, "quarter")
    if grain == "tertial":
        return D.tertial_start(d)
    if grain == "year":
        return F.trunc(d, "year")
    raise ValueError(f"unknown grain {grain!r}")


def period_bounds(dates: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """First and last calendar date of each period at each grain.

    Taken from the calendar, so periods at its edges are clipped to it; an
    ISO week that crosses a year boundary is one period. The key of a period
    is its first calendar date.
    """
    d = F.col("date")
    parts = F.array(*[F.struct(F.lit(g).alias("grain"), period_start_of(g, d).alias("period")) for g in grains])
    tagged = dates.select(d, F.inline(parts))
    bounds = tagged.groupBy("grain", "period").agg(F.min("date").alias("period_start"),
                                                  F.max("date").alias("period_end"))
    return bounds.select("grain", F.col("period_start").alias("period_key"), "period_start", "period_end")


def month_spine(spark: SparkSession, start: dt.date, as_of: dt.date) -> DataFrame:
    """One row per first day of month from ``start`` through ``as_of``'s month, with no row limit.

    A report date before ``start`` gives no rows.
    """
    last = as_of.replace(day=1)
    if last < start.replace(day=1):
        return spark.range(0).select(F.lit(None).cast("date").alias("month_start"))
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(last),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month_start")))


def calendar_labels(dates: DataFrame) -> DataFrame:
    """Month and weekday names of the calendar with their sort positions."""
    months = F.array(*[F.lit(n) for n in D.MONTH_NAMES])
    days = F.array(*[F.lit(n) for n in D.WEEKDAY_NAMES])
    d = F.col("date")
    pairs = F.array(
        F.struct(F.lit("month").alias("kind"), F.element_at(months, F.month(d)).alias("label"),
                 F.month(d).cast("int").alias("position")),
        F.struct(F.lit("weekday").alias("kind"), F.element_at(days, D.weekday_no(d).cast("int")).alias("label"),
                 D.weekday_no(d).cast("int").alias("position")),
    )
    return dates.select(F.inline(pairs)).distinct()


__all__ = [
    "GRAINS", "build_calendar", "calendar_bounds", "calendar_dates", "calendar_labels", "calendar_months",
    "closed_month_labels", "month_spine", "period_bounds", "period_start_of",
    "valid_dates",
]
