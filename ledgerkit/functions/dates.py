"""Date parts and month arithmetic used by the calendar and period logic.

Every function takes the report date ``as_of`` explicitly; nothing reads the
clock, so a report can be re-run for any date.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last day of a calendar, used as the end of an open interval.
OPEN_END = dt.date(9999, 12, 31)

# Swedish month and weekday names, in calendar order (January first; Monday first).
MONTH_NAMES = ("januari", "februari", "mars", "april", "maj", "juni", "juli", "augusti", "september",
               "oktober", "november", "december")
WEEKDAY_NAMES = ("måndag", "tisdag", "onsdag", "torsdag", "fredag", "lördag", "söndag")

# Labels of the closed-month flag: a date in a closed month, a date after it.
CLOSED_MONTH_LABEL = "Stängd månad"
FUTURE_MONTH_LABEL = "Framtida månad"


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def month_index(c: Column) -> Column:
    """Months since year 0, for month distances: ``year * 12 + month - 1``."""
    return F.year(c) * 12 + F.month(c) - 1


def weekday_no(c: Column) -> Column:
    """ISO weekday: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(c) + 5) % 7) + 1


def tertial(c: Column) -> Column:
    """Four-month period: 1 for January-April, 2 May-August, 3 September-December."""
    return ((F.month(c) - 1) / 4).cast("int") + 1


def tertial_start(c: Column) -> Column:
    return F.make_date(F.year(c), (tertial(c) - 1) * 4 + 1, F.lit(1))


def add_months_py(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day."""
    index = d.year * 12 + d.month - 1 + months
    year, month = divmod(index, 12)
    last = _calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(d.day, last))


def last_day_py(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, _calendar.monthrange(d.year, d.month)[1])


def last_closed_date(as_of: dt.date, close_day: int = 11) -> dt.date:
    """Last day of the latest closed month.

    From the ``close_day``-th of a month the previous month is closed; before
    that, only the month before it.
    """
    back = 1 if as_of.day >= close_day else 2
    return last_day_py(add_months_py(as_of.replace(day=1), -back))


def closed_month_label(date: Column, last_closed: Column) -> Column:
    return F.when(date <= last_closed, F.lit(CLOSED_MONTH_LABEL)).otherwise(F.lit(FUTURE_MONTH_LABEL))
