"""Time intelligence: period values, to-date totals, prior periods and rolling windows.

Every item gives one value per group and calendar month M. They are computed
with a *bridge* rather than a dense window grid:

1. Postings are aggregated to monthly totals per group (a map-side partial
   aggregate, then one shuffle of the small result).
2. Each monthly total is exploded to the output months it contributes to,
   tagged by offset ``k`` (months after its own month): ``k = 0`` is the
   month itself, ``k <= 11`` in the same year feeds year to date, ``k = 1``
   the next month's previous month, ``k = 12`` next year's same month,
   ``12 <= k <= 23`` in the next year the previous year to date, and
   ``k <= 11`` the twelve-month windows.
3. One grouped aggregate with conditional sums gives every item at once.

No group x month grid is built and nothing is cross-joined: months that
receive no contribution simply have no row, which is exactly where every
item is blank. Only offsets that some requested item needs are exploded.
Output months are restricted to the calendar with a semi join against the
calendar's months (a table bounded by the calendar span, broadcast).

Blank rules: a sum over no non-null amounts is blank (null); ratios are
blank when a divisor is zero or blank.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.conform import TOTAL

ITEMS: tuple[str, ...] = (
    "period_value", "month_to_date", "year_to_date", "previous_month", "previous_year", "yoy_difference",
    "yoy_percent", "previous_year_to_date", "ytd_yoy_percent", "rolling_12_daily_average", "ltm_total",
    "ltm_average",
)

# Items whose value is a ratio (double) rather than an amount.
RATIO_ITEMS = frozenset({"yoy_percent", "ytd_yoy_percent", "rolling_12_daily_average", "ltm_average"})

# Partial aggregates ("roles") that each item is computed from.
_ROLES: dict[str, tuple[str, ...]] = {
    "period_value": ("cur",), "month_to_date": ("mtd",), "year_to_date": ("ytd",),
    "previous_month": ("pm",), "previous_year": ("py",), "yoy_difference": ("cur", "py"),
    "yoy_percent": ("cur", "py"), "previous_year_to_date": ("pytd",), "ytd_yoy_percent": ("ytd", "pytd"),
    "rolling_12_daily_average": ("win", "win_days"), "ltm_total": ("win",), "ltm_average": ("win", "win_months"),
}


def monthly_totals(df: DataFrame, by: Sequence[str], values: Sequence[str] = ("amount",),
                   date_col: str = "posting_date", daily_counts: bool = False,
                   bound_date: Column | None = None) -> DataFrame:
    """Monthly sums of ``values`` per group, plus non-blank day counts if asked.

    Rows with a null date fall outside every period. With ``daily_counts``
    the first aggregate is per day, and ``days__<value>`` counts the days of
    the month whose daily total is not blank (the divisor of the rolling
    daily average).

    With ``bound_date`` every row is kept (a null date lands in a null
    month) and ``_lo`` / ``_hi`` carry the smallest and largest
    ``bound_date`` of each bucket, so the calendar's bounds can be taken from
    this aggregate instead of a second scan of the fact.
    """
    by = list(by)
    rows = df if bound_date is not None else df.filter(F.col(date_col).isNotNull())
    bounds = []
    if bound_date is not None:
        rows = rows.withColumn("_bound", bound_date)
        bounds = [F.min("_bound").alias("_lo"), F.max("_bound").alias("_hi")]
    if not daily_counts:
        return (rows.groupBy(*by, F.trunc(F.col(date_col), "month").alias("month"))
                .agg(*[F.sum(v).alias(v) for v in values], *bounds))
    daily = (rows.groupBy(*by, F.col(date_col).alias("_day"))
             .agg(*[F.sum(v).alias(v) for v in values], *bounds))
    rebound = [F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")] if bounds else []
    return (daily.groupBy(*by, F.trunc("_day", "month").alias("month"))
            .agg(*[F.sum(v).alias(v) for v in values],
                 *[F.count(v).alias(f"days__{v}") for v in values], *rebound))


def _roles_for(items: Iterable[str]) -> set[str]:
    roles: set[str] = set()
    for item in items:
        if item not in _ROLES:
            raise ValueError(f"unknown period item {item!r}")
        roles.update(_ROLES[item])
    return roles


# Length in months of each supported grain; periods are aligned to the year.
GRAIN_MONTHS: dict[str, int] = {"month": 1, "quarter": 3, "tertial": 4, "year": 12}


def _offsets(roles: set[str], length: int = 1) -> list[int]:
    """Offsets ``k`` (months from a bucket to the last month of an output period) that feed ``roles``."""
    ks: set[int] = set()
    if "mtd" in roles:
        ks.add(0)
    if "cur" in roles:
        ks.update(range(0, length))
    if "pm" in roles:
        ks.update(range(1, length + 1))
    if "py" in roles:
        ks.update(range(12, length + 12))
    if roles & {"ytd", "win", "win_days", "win_months"}:
        ks.update(range(0, 12))
    if "pytd" in roles:
        ks.update(range(12, 24))
    return sorted(ks)


def _conditions(roles: set[str], length: int = 1) -> dict[str, Column]:
    """Role membership of a (bucket, output period) pair; ``_end`` is the period's last month."""
    k = F.col("_k")
    same_year = F.year("_end") == F.year("month")
    conds = {
        # The period's own months.
        "cur": k <= length - 1,
        # Its dates shifted back one month.
        "pm": (k >= 1) & (k <= length),
        # Its dates shifted back one year.
        "py": (k >= 12) & (k <= length + 11),
        "ytd": (k <= 11) & same_year,
        "pytd": (k >= 12) & (k <= 23) & (F.year("_end") == F.year("month") + 1),
        # The twelve months ending with the period.
        "win": k <= 11,
        # The last month of the period (month to date of its end).
        "mtd": k == 0,
    }
    conds["win_days"] = conds["win"]
    conds["win_months"] = conds["win"]
    return {r: c for r, c in conds.items() if r in roles}


def _item(item: str, v: dict[str, Column], as_of: dt.date, length: int = 1) -> Column:
    cur, py = v.get("cur"), v.get("py")
    ytd, pytd = v.get("ytd"), v.get("pytd")
    end_month = F.add_months(F.col("month"), length - 1)
    window_open = F.add_months(end_month, -11) <= F.lit(as_of.replace(day=1) - dt.timedelta(days=1))
    if item == "period_value":
        return cur
    if item == "month_to_date":
        return F.when(F.last_day(end_month) <= F.lit(as_of), v["mtd"])
    if item == "year_to_date":
        return ytd
    if item == "previous_month":
        return v["pm"]
    if item == "previous_year":
        return py
    if item == "yoy_difference":
        return F.when((cur > 0) & (py > 0), cur - py)
    if item == "yoy_percent":
        return F.when((cur > 0) & (py > 0), F.try_divide((cur - py).cast("double"), py.cast("double")))
    if item == "previous_year_to_date":
        return pytd
    if item == "ytd_yoy_percent":
        return F.try_divide((ytd - F.coalesce(pytd, F.lit(0))).cast("double"), ytd.cast("double"))
    if item == "rolling_12_daily_average":
        return F.when(window_open, F.try_divide(v["win"].cast("double"), v["win_days"].cast("double")))
    if item == "ltm_total":
        return F.when(window_open, v["win"])
    if item == "ltm_average":
        return F.when(window_open, F.try_divide(v["win"].cast("double"), v["win_months"].cast("double")))
    raise ValueError(item)


def look_back_months(items: Iterable[str], grain: str = "month") -> int:
    """How many months before the last month of an output period the requested items read."""
    offsets = _offsets(_roles_for(items), GRAIN_MONTHS[grain])
    return max(offsets) if offsets else 0


def source_range(items: Iterable[str], first_month: dt.date, last_month: dt.date,
                 grain: str = "month") -> tuple[dt.date, dt.date]:
    """The posting dates that output periods ``first_month..last_month`` of ``items`` depend on.

    ``last_month`` is the last month of the last period.

    Reading only this range (see ``ledgerkit.sources.readers.read_stored_ledger``)
    prunes the stored ledger's year partitions without changing any value in
    the requested months.
    """
    back = look_back_months(items, grain) + GRAIN_MONTHS[grain] - 1
    index = first_month.year * 12 + first_month.month - 1 - back
    start = dt.date(index // 12, index % 12 + 1, 1)
    end_index = last_month.year * 12 + last_month.month
    end = dt.date(end_index // 12, end_index % 12 + 1, 1) - dt.timedelta(days=1)
    return start, end


def item_column(item: str, value: str = "amount") -> str:
    """Output column of ``item`` for monthly value column ``value``."""
    return item if value == "amount" else f"{value}__{item}"


def period_items(monthly: DataFrame, by: Sequence[str], items: Sequence[str], calendar_months: DataFrame,
                 as_of: dt.date, values: Sequence[str] = ("amount",), grain: str = "month") -> DataFrame:
    """All requested ``items`` for each group and calendar period.

    ``monthly`` comes from :func:`monthly_totals` (with ``daily_counts`` when
    ``rolling_12_daily_average`` is requested). ``calendar_months`` has a
    column ``month`` with the first day of every calendar month, and
    optionally ``first_month`` / ``last_month`` (see
    ``ledgerkit.operators.calendar.calendar_months``). ``grain`` is month,
    quarter, tertial or year; the output column ``month`` holds the first
    day of each period. Returns ``by + [month] + item columns``; amounts are
    decimal(28,2), ratios double. A row appears when at least one
    contribution reaches the period; callers filter the item they show for
    non-blank values.

    At a coarser grain, month to date covers the period's last month,
    previous month is the period's dates shifted back one month, and the
    rolling items use the twelve months ending with the period.
    """
    by = list(by)
    if grain not in GRAIN_MONTHS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_MONTHS)}, not {grain!r}")
    length = GRAIN_MONTHS[grain]
    roles = _roles_for(items)
    offsets = _offsets(roles, length)
    conds = _conditions(roles, length)
    bounded = {"first_month", "last_month"} <= set(calendar_months.columns)
    cal = calendar_months.select(F.col("month").alias("_cal_month"),
                                 *([F.col("first_month").alias("_cal_first"), F.col("last_month").alias("_cal_last")]
                                   if bounded else []))
    # The calendar has one row per month of its span (twelve per year between
    # the earliest and latest valid date), a bound that does not grow with
    # the number of postings, so it is broadcast without a count.
    months = F.broadcast(cal)

    base = monthly
    if not bounded:
        base = base.join(months, base["month"] == months["_cal_month"], "left_semi")
    if offsets == [0]:
        exploded = base.withColumn("_k", F.lit(0))
    else:
        exploded = base.withColumn("_k", F.explode(F.array(*[F.lit(k) for k in offsets])))
    # _end is the last month of the output period the bucket feeds; only
    # period ends of the grain are kept, and the period is keyed by its start.
    exploded = exploded.withColumn("_end", F.add_months(F.col("month"), F.col("_k")))
    keep = None
    for c in conds.values():
        keep = c if keep is None else keep | c
    if length > 1:
        keep = keep & (F.month("_end") % length == 0)
    exploded = (exploded.filter(keep)
                .withColumn("_target", F.add_months(F.col("_end"), -(length - 1))))
    # Output period in the calendar (equi-join key); with the bounds at hand,
    # the source month's range check rides on the same broadcast join.
    on = exploded["_target"] == months["_cal_month"]
    if bounded:
        on = on & (exploded["month"] >= months["_cal_first"]) & (exploded["month"] <= months["_cal_last"])
    exploded = exploded.join(months, on, "left_semi")

    aggs = []
    for value in values:
        for role, cond in conds.items():
            if role == "win_days":
                aggs.append(F.sum(F.when(cond, F.col(f"days__{value}"))).alias(f"{value}__win_days"))
            elif role == "win_months":
                aggs.append(F.count(F.when(cond & F.col(value).isNotNull(), F.lit(1))).alias(f"{value}__win_months"))
            else:
                aggs.append(F.sum(F.when(cond, F.col(value))).alias(f"{value}__{role}"))
    summed = exploded.groupBy(*by, F.col("_target").alias("month")).agg(*aggs)

    outs = []
    for value in values:
        parts = {role: F.col(f"{value}__{role}") for role in conds}
        for role in ("cur", "mtd", "pm", "py", "ytd", "pytd", "win"):
            if role in parts:
                parts[role] = parts[role].cast(TOTAL)
        for item in items:
            col = _item(item, parts, as_of, length)
            col = col.cast("double") if item in RATIO_ITEMS else col.cast(TOTAL)
            outs.append(col.alias(item_column(item, value)))
    return summed.select(*by, "month", *outs)


def period_report(monthly: DataFrame, by: Sequence[str], item: str, calendar_months: DataFrame,
                  as_of: dt.date, grain: str = "month") -> DataFrame:
    """One item as ``by + [month, value]``, non-blank rows only."""
    out = period_items(monthly, by, [item], calendar_months, as_of, grain=grain)
    return out.select(*by, "month", F.col(item).alias("value")).filter(F.col("value").isNotNull())


__all__ = ["GRAIN_MONTHS", "ITEMS", "RATIO_ITEMS", "item_column", "look_back_months", "monthly_totals", "period_items",
           "period_report", "source_range"]
