"""Time comparisons for freely chosen date ranges.

A range need not follow weeks or months. The dates that each comparison of a
range reads (its own, those of a month or a year earlier, the year so far, ...)
form a bridge table of range, date and one flag for each role the date plays.
Postings are summed by group and day, meet the bridge on the date, and one grouped
aggregate gives every item of every range. The bridge has at most about three
years of dates for each range, however large the ledger is.

Ranges that are shifted back keep the day of the month, but an end on the last
day of its month stays on the last day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.dimensions import checked_broadcasts
from ledgerkit.operators.periods import ITEMS, RATIO_ITEMS
from ledgerkit.sources.conform import TOTAL


def _back(end: Column, months: int) -> Column:
    """A range's end, shifted back."""
    shifted = F.add_months(end, -months)
    return F.when(end == F.last_day(end), F.last_day(shifted)).otherwise(shifted)


def _role_ranges() -> dict[str, tuple[Column, Column]]:
    """First and last date of each role for a selection from ``first`` to ``last``."""
    first, last = F.col("first"), F.col("last")
    return {
        "own": (first, last),
        "month": (F.trunc(last, "month"), last),
        "year": (F.trunc(last, "year"), last),
        "month_before": (F.add_months(first, -1), _back(last, 1)),
        "year_before": (F.add_months(first, -12), _back(last, 12)),
        "to_date_before": (F.add_months(F.trunc(last, "year"), -12), _back(last, 12)),
        "twelve_months": (F.date_add(_back(last, 12), 1), last),
    }


def date_bridge(spark: SparkSession, selections: Mapping[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """One row per selection and contributing date, with a boolean column for each role."""
    backwards = [name for name, (first, last) in selections.items() if first > last]
    if backwards:
        raise ValueError(f"selections end before they start: {backwards}")
    chosen = spark.createDataFrame([(name, *dates) for name, dates in selections.items()],
                                   "selection string, first date, last date")
    roles = _role_ranges()
    dates = F.array_union(*[F.sequence(*roles[r]) for r in ("own", "twelve_months")])
    for role in ("year", "month_before", "year_before", "to_date_before"):
        dates = F.array_union(dates, F.sequence(*roles[role]))
    listed = chosen.select("*", F.explode(dates).alias("date"))
    return listed.select("selection", "date", *[F.col("date").between(*r).alias(role) for role, r in roles.items()])


def selected_period_items(postings: DataFrame, by: Sequence[str], selections: Mapping[str, tuple[dt.date, dt.date]],
                          items: Sequence[str] = ITEMS, amount: str = "amount", date: str = "posting_date") -> DataFrame:
    """The time ``items`` of every group for each selected range of dates.

    ``selections`` maps a name to its first and last date. Returns ``selection``, ``by`` and a column for each item, for
    groups with a non-blank one. The items are those of ``ledgerkit.operators.periods``, without its guards
    for periods that haven't ended: to-date values and the twelve months end with the range's last date, the
    comparisons of growth read the range itself and the one a year earlier.
    """
    unknown = [i for i in items if i not in ITEMS]
    if unknown:
        raise ValueError(f"unknown period items {unknown}")
    by = list(by)
    (bridge,) = checked_broadcasts([date_bridge(postings.sparkSession, selections)])
    daily = (postings.filter(F.col(date).isNotNull()).groupBy(*by, F.col(date).alias("date"))
             .agg(F.sum(amount).alias("amount")).filter("amount is not null"))
    roles = list(_role_ranges())
    # By month first, so that the months of the twelve can be counted.
    monthly = (daily.join(bridge, "date").groupBy("selection", *by, F.trunc("date", "month").alias("_month"))
               .agg(*[F.sum(F.when(F.col(r), F.col("amount"))).alias(r) for r in roles],
                    F.count_if("twelve_months").alias("days")))
    v = monthly.groupBy("selection", *by).agg(
        *[F.sum(r).cast(TOTAL).alias(r) for r in roles], F.sum("days").alias("days"),
        F.count("twelve_months").alias("months"))
    own, before, year, earlier = (F.col(c) for c in ("own", "year_before", "year", "to_date_before"))
    year_total, both = F.col("twelve_months").cast("double"), (own > 0) & (before > 0)
    values = {
        "period_value": own, "month_to_date": F.col("month"), "year_to_date": year, "previous_month": F.col("month_before"),
        "previous_year": before, "yoy_difference": F.when(both, own - before),
        "yoy_percent": F.when(both, (own - before).cast("double") / before.cast("double")),
        "previous_year_to_date": earlier,
        "ytd_yoy_percent": F.try_divide((year - F.coalesce(earlier, F.lit(0))).cast("double"), year.cast("double")),
        "rolling_12_daily_average": F.try_divide(year_total, "days"), "ltm_total": F.col("twelve_months"),
        "ltm_average": F.try_divide(year_total, "months"),
    }
    out = v.select("selection", *by, *[values[i].cast("double" if i in RATIO_ITEMS else TOTAL).alias(i) for i in items])
    return out.filter(F.coalesce(*[F.col(i).cast("double") for i in items]).isNotNull())


__all__ = ["date_bridge", "selected_period_items"]
