"""Time items at day and week grain.

Weeks and days do not line up with months, so these grains do not use the
monthly bridge of ``ledgerkit.operators.periods``. Every item is a sum over
a date range, and a range sum is a difference of two cumulative sums. Per
group, the job keeps a running total and a running count of posting days
(days with a non-blank total), and looks both up "as of" the few boundary
dates each output period needs. The lookups are rows unioned into the
group's daily totals and read with one window ordered by date; a group's
window holds at most one row per calendar day plus its lookups, however
many postings the group has.

Ranges follow the report model: the previous month and previous year are the
period's dates shifted back one or twelve months, and a range that ends on a
month's last day ends on the target month's last day too. The rolling window
is the twelve months ending with the period: whole months when the period
ends on a month's last day, otherwise from the day after the same date twelve
months back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.periods import ITEMS, RATIO_ITEMS, item_column
from ledgerkit.sources.conform import TOTAL

DAILY_GRAINS = ("day", "week")

# Boundary dates looked up per output period; a range [a, b] is C(b) - C(a - 1).
_LOOKUPS = ("E", "S1", "FOM1", "JAN1", "PM_A", "PM_B", "PY_A", "PY_B", "PYTD_A", "WS1", "WSEND", "MC_LO", "MC_HI")

# The boundary dates each item reads; only those of the requested items are looked up.
_ITEM_LOOKUPS: dict[str, tuple[str, ...]] = {
    "period_value": ("S1", "E"),
    "month_to_date": ("FOM1", "E"),
    "year_to_date": ("JAN1", "E"),
    "previous_month": ("PM_A", "PM_B"),
    "previous_year": ("PY_A", "PY_B"),
    "yoy_difference": ("S1", "E", "PY_A", "PY_B"),
    "yoy_percent": ("S1", "E", "PY_A", "PY_B"),
    "previous_year_to_date": ("PYTD_A", "PY_B"),
    "ytd_yoy_percent": ("JAN1", "E", "PYTD_A", "PY_B"),
    "rolling_12_daily_average": ("WS1", "E"),
    "ltm_total": ("WS1", "E"),
    "ltm_average": ("WS1", "E", "WSEND", "FOM1", "MC_LO", "MC_HI"),
}


def _shift_end(end: Column, months: int) -> Column:
    """``end`` shifted by ``months``; a month's last day stays a month's last day."""
    shifted = F.add_months(end, months)
    return F.when(end == F.last_day(end), F.last_day(shifted)).otherwise(shifted)


def _window_start(end: Column) -> Column:
    """First date of the twelve months ending with ``end``."""
    whole = F.add_months(F.trunc(end, "month"), -11)
    return F.when(end == F.last_day(end), whole).otherwise(F.date_add(F.add_months(end, -12), 1))


def daily_period_items(postings: DataFrame, by: Sequence[str], items: Sequence[str], calendar_months: DataFrame,
                       as_of: dt.date, grain: str = "day", date_col: str = "posting_date",
                       values: Sequence[str] = ("amount",)) -> DataFrame:
    """All requested ``items`` per group and day or ISO week (Monday to Sunday).

    ``postings`` carries ``by``, the posting date and the ``values``
    columns (raw postings or daily totals: sums of sums are the same);
    ``calendar_months`` is the calendar's months with ``first_month`` and
    ``last_month`` (see ``ledgerkit.operators.calendar.calendar_months``).
    Weeks at the calendar's edges are clipped to it. Returns ``by +
    [period_start, period_end] + item columns`` (named as in
    ``ledgerkit.operators.periods.item_column``); a row per group with
    postings and calendar period. Periods that end before a group's first
    posting or start after the last one that some item can still read are not
    generated: every item is blank there.
    """
    if grain not in DAILY_GRAINS:
        raise ValueError(f"grain must be one of {DAILY_GRAINS}, not {grain!r}")
    unknown = [i for i in items if i not in ITEMS]
    if unknown:
        raise ValueError(f"unknown period items {unknown}")
    by = list(by)
    values = list(values)
    cal = F.broadcast(calendar_months.select(F.col("month").alias("_m"), F.col("first_month").alias("_first"),
                                             F.col("last_month").alias("_last")))
    dated = postings.filter(F.col(date_col).isNotNull())
    daily = dated.groupBy(*by, F.col(date_col).alias("_d")).agg(*[F.sum(v).alias(f"_v{i}")
                                                                   for i, v in enumerate(values)])
    # Calendar bounds ride on each day through an equi-join on its month;
    # days outside the calendar drop out.
    daily = daily.join(cal, F.trunc("_d", "month") == cal["_m"], "inner").drop("_m")
    tags = [t for t in _LOOKUPS if any(t in _ITEM_LOOKUPS[i] for i in items)]
    # Month flags (first posting day of a month) only feed the average over months.
    with_flags = "ltm_average" in items
    in_month = Window.partitionBy(*by, F.trunc("_d", "month"))
    for i in range(len(values)):
        present = F.col(f"_v{i}").isNotNull()
        daily = daily.withColumn(f"_k{i}", present.cast("int"))
        if with_flags:
            first_day = F.min(F.when(present, F.col("_d"))).over(in_month)
            daily = daily.withColumn(f"_f{i}", (present & (F.col("_d") == first_day)).cast("int"))

    # Output periods per group: every calendar day or week.
    any_value = None
    for i in range(len(values)):
        present = F.col(f"_v{i}").isNotNull()
        any_value = present if any_value is None else any_value | present
    span = daily.groupBy(*by).agg(F.min("_first").alias("_cs"), F.last_day(F.max("_last")).alias("_ce"),
                                  F.min(F.when(any_value, F.col("_d"))).alias("_fd"),
                                  F.max(F.when(any_value, F.col("_d"))).alias("_ld"))
    # Last year's January is read until December, everything else within a year and the length of a period.
    reach = 24 if "PYTD_A" in tags else 13
    span = (span.filter(F.col("_fd").isNotNull()).withColumn("_gs", F.greatest("_cs", "_fd"))
            .withColumn("_ge", F.least("_ce", F.add_months("_ld", reach))))
    if grain == "day":
        periods = span.select(*by, F.explode(F.when(F.col("_gs") <= F.col("_ge"), F.sequence("_gs", "_ge")))
                              .alias("_S"))
        periods = periods.withColumn("_E", F.col("_S"))
    else:
        monday = F.date_sub("_gs", (((F.dayofweek("_gs") + 5) % 7)).cast("int"))
        periods = span.select(*by, "_cs", "_ce",
                              F.explode(F.when(monday <= F.col("_ge"),
                                               F.sequence(monday, "_ge", F.expr("INTERVAL 7 DAY")))).alias("_mon"))
        periods = periods.select(*by, F.greatest("_mon", "_cs").alias("_S"),
                                 F.least(F.date_add("_mon", 6), "_ce").alias("_E"))
    S, E = F.col("_S"), F.col("_E")
    ws = _window_start(E)
    ws_first = ws == F.trunc(ws, "month")
    e_last = E == F.last_day(E)
    bounds = {
        "E": E,
        "S1": F.date_sub(S, 1),
        "FOM1": F.date_sub(F.trunc(E, "month"), 1),
        "JAN1": F.date_sub(F.trunc(E, "year"), 1),
        "PM_A": F.date_sub(F.add_months(S, -1), 1),
        "PM_B": _shift_end(E, -1),
        "PY_A": F.date_sub(F.add_months(S, -12), 1),
        "PY_B": _shift_end(E, -12),
        "PYTD_A": F.date_sub(F.add_months(F.trunc(E, "year"), -12), 1),
        "WS1": F.date_sub(ws, 1),
        "WSEND": F.last_day(ws),
        "MC_LO": F.when(ws_first, F.date_sub(ws, 1)).otherwise(F.last_day(ws)),
        "MC_HI": F.when(e_last, E).otherwise(F.date_sub(F.trunc(E, "month"), 1)),
    }
    lookups = periods.select(
        *by, S.alias("_key"), E.alias("_end"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("_tag"), bounds[t].alias("_d")) for t in tags]))
        .alias("_l")).select(*by, "_key", "_end", "_l._tag", "_l._d")

    n = len(values)
    kinds = [f"_{kind}{i}" for i in range(n) for kind in (("v", "k", "f") if with_flags else ("v", "k"))]
    day_rows = daily.select(*by, "_d", *kinds, F.lit(0).alias("_is_lookup"),
                            F.lit(None).cast("date").alias("_key"), F.lit(None).cast("date").alias("_end"),
                            F.lit(None).cast("string").alias("_tag"))
    zeros = [F.lit(0).cast(daily.schema[c].dataType).alias(c) for c in kinds]
    rows = day_rows.unionByName(lookups.select(*by, "_d", *zeros, F.lit(1).alias("_is_lookup"), "_key", "_end",
                                               "_tag"))
    running = Window.partitionBy(*by).orderBy("_d", "_is_lookup").rowsBetween(Window.unboundedPreceding, 0)
    looked = (rows.select(*by, "_key", "_end", "_tag", "_is_lookup",
                          *[F.sum(c).over(running).alias(c) for c in kinds])
              .filter(F.col("_is_lookup") == 1))
    # Each period's lookups come back together; its end date rides along.
    joined = looked.groupBy(*by, "_key", "_end").agg(
        *[F.max(F.when(F.col("_tag") == t, F.col(c))).alias(f"{c}_{t}") for t in tags for c in kinds])

    end = F.col("_end")
    ws_c = _window_start(end)
    is_open = ws_c <= F.lit(as_of.replace(day=1) - dt.timedelta(days=1))
    outs = []
    for i, value in enumerate(values):
        def rng(a: str, b: str, i=i) -> tuple[Column, Column]:
            total = F.col(f"_v{i}_{b}") - F.col(f"_v{i}_{a}")
            days = F.col(f"_k{i}_{b}") - F.col(f"_k{i}_{a}")
            return F.when(days > 0, total), days

        cur, _ = rng("S1", "E")
        mtd, _ = rng("FOM1", "E")
        ytd, _ = rng("JAN1", "E")
        pm, _ = rng("PM_A", "PM_B")
        py, _ = rng("PY_A", "PY_B")
        pytd, _ = rng("PYTD_A", "PY_B")
        win, win_days = rng("WS1", "E")
        _, first_part = rng("WS1", "WSEND")
        _, last_part = rng("FOM1", "E")
        months = ((F.when(~(ws_c == F.trunc(ws_c, "month")) & (first_part > 0), 1).otherwise(0))
                  + (F.col(f"_f{i}_MC_HI") - F.col(f"_f{i}_MC_LO"))
                  + F.when(~(end == F.last_day(end)) & (last_part > 0), 1).otherwise(0))
        item_values = {
            "period_value": cur,
            "month_to_date": F.when(end <= F.lit(as_of), mtd),
            "year_to_date": ytd,
            "previous_month": pm,
            "previous_year": py,
            "yoy_difference": F.when((cur > 0) & (py > 0), cur - py),
            "yoy_percent": F.when((cur > 0) & (py > 0), F.try_divide((cur - py).cast("double"), py.cast("double"))),
            "previous_year_to_date": pytd,
            "ytd_yoy_percent": F.try_divide((ytd - F.coalesce(pytd, F.lit(0))).cast("double"), ytd.cast("double")),
            "rolling_12_daily_average": F.when(is_open, F.try_divide(win.cast("double"), win_days.cast("double"))),
            "ltm_total": F.when(is_open, win),
            "ltm_average": F.when(is_open, F.try_divide(win.cast("double"), months.cast("double"))),
        }
        for item in items:
            col = item_values[item]
            col = col.cast("double") if item in RATIO_ITEMS else col.cast(TOTAL)
            outs.append(col.alias(item_column(item, value)))
    return joined.select(*by, F.col("_key").alias("period_start"), end.alias("period_end"), *outs)


__all__ = ["DAILY_GRAINS", "daily_period_items"]
