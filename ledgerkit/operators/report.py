"""Composable ledger reports: any measures, segments, time items, scale and sign.

Items nest in a fixed precedence, innermost first: scale, time, segment,
sign. Segment rules and measures become conditional amount columns of one
projection, so every (measure, segment) cell comes out of a single scan and a
single monthly aggregate; the time items then run once over all cells
together (see ``ledgerkit.operators.periods``). Sign is applied last, to the
finished aggregate, and tests the base measure's name, so it also removes the
sign of differences and ratios of a measure that is not exempt.

A rule may test a column that the report is grouped by. It then replaces that
grouping: its cell is summed without the column, and the result stands on every
member of it. All such cells come from the one stored aggregate at the finest
grouping, summed again for each set of keys that some cell keeps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import all_of, blank_sum
from ledgerkit.operators.calendar import calendar_bounds
from ledgerkit.operators.calendar import calendar_months as months_between_bounds
from ledgerkit.operators.daily_periods import DAILY_GRAINS, daily_period_items
from ledgerkit.operators.periods import item_column, monthly_totals, period_items
from ledgerkit.operators.presentation import scale_exempt, sign_exempt
from ledgerkit.operators.segments import Segment
from ledgerkit.operators.statements import Line, Term, override_filters


def _cell(i: int, j: int) -> str:
    return f"c{i}_{j}"


def _term_cell(i: int, name: str, term: Term) -> str:
    """Column of a term under measure ``i``; pinned terms are the same under every measure."""
    return f"pinned_{name}" if term.pinned else f"c{i}_{name}"


def _on_every_member(values: DataFrame, groups: DataFrame, by: Sequence[str], kept: Sequence[str]) -> DataFrame:
    """Repeat values of the ``kept`` keys on all of ``groups``, the report's distinct ``by`` keys.

    The members of the other keys, short code lists, reach the values as one array for each kept key.
    """
    members = F.collect_set(F.struct(*(k for k in by if k not in kept)))
    if not kept:
        return values.withColumn("_members", groups.select(members).scalar()).select("*", F.inline("_members")).drop("_members")
    listed = groups.groupBy(*(F.col(k).alias(f"_{k}") for k in kept)).agg(members.alias("_members"))
    same = [values[k].eqNullSafe(listed[f"_{k}"]) for k in kept]
    return values.join(listed, same).select(*values.columns, F.inline("_members"))


def ledger_report(ledger: DataFrame, measures: Mapping[str, str], segments: Sequence[Segment | None],
                  items: Sequence[str], calendar_months: DataFrame | None, as_of: dt.date, by: Sequence[str] = (),
                  scale: int = 1, positive: bool = False, date_col: str = "posting_date",
                  bound_date: Column | None = None, grain: str = "month",
                  filters: Mapping[str, Column] | None = None, lines: Sequence[Line] = (),
                  terms: Mapping[str, Term] | None = None) -> DataFrame:
    """Long report: one row per group, month, measure, segment and item with a non-blank value.

    ``measures`` maps a display name to an amount column of ``ledger``;
    ``segments`` lists segment rules (``None`` is the unsegmented total).
    ``ledger`` must carry the attributes the segment rules read. Values are
    decimal(38,6); ratio items are not scaled. Without ``calendar_months``
    the calendar spans the whole years of ``bound_date`` over all ledger
    rows, taken from the same monthly aggregate, which is then checkpointed
    (one scan of the fact). ``grain`` is day, week, month, quarter, tertial
    or year; ``month`` in the output is the period's first day.

    ``filters`` maps attribute columns to the caller's predicates. They are
    never applied as a global filter: each cell applies them inside its own
    conditional sum, and a segment's rule replaces the caller's filter on
    every column the segment reads, as the report model's filter override
    does. Grouping keys are replaced likewise: grouped by a column that a segment
    or term tests itself, its value is the same on every member that the ledger has.

    ``lines`` are statement lines made of ``terms``; they appear under their
    name in the column ``segment``. Time items are evaluated inside each term
    and the terms are added then, so the year to date of a line is the sum of
    its terms' years to date. Pinned terms read the column ``actual``. At month
    grain without groups, a line that is never blank has a row in every
    calendar month.
    """
    by = list(by)
    names = list(measures)
    filters = dict(filters or {})
    used = list(dict.fromkeys(term for line in lines for term, _ in line.terms))
    cells: dict[str, Column] = {}
    levels: dict[tuple[str, ...], list[str]] = {}  # the grouping keys that cells keep

    def add(cell: str, amount: Column, replaced: Collection[str]) -> None:
        if cell not in cells:
            cells[cell] = amount
            levels.setdefault(tuple(k for k in by if k not in replaced), []).append(cell)

    for i, name in enumerate(names):
        for j, seg in enumerate(segments):
            amount = F.col(measures[name])
            overridden = set(seg.attributes) if seg is not None else set()
            kept = [pred for column, pred in filters.items() if column not in overridden]
            cond = all_of(*([seg.rule()] if seg is not None else []), *kept)
            add(_cell(i, j), F.when(cond, amount) if (seg is not None or kept) else amount, overridden)
        for term in used:
            amount = F.col("actual" if terms[term].pinned else measures[name])
            add(_term_cell(i, term, terms[term]),
                F.when(override_filters(terms[term].rule(), terms[term].overrides, filters), amount), terms[term].overrides)
    projected = ledger.select(*by, F.col(date_col).alias("posting_date"),
                              *([bound_date.alias("_key_date")] if bound_date is not None else []),
                              *[c.alias(n) for n, c in cells.items()])
    values = list(cells)
    if calendar_months is None and bound_date is None:
        raise ValueError("ledger_report needs calendar_months or bound_date")

    def with_calendar(aggregated: DataFrame):
        # One aggregate feeds the calendar's bounds and the items of every set of keys:
        # store it once in the checkpoint folder so the fact is scanned once.
        if calendar_months is not None and len(levels) == 1:
            return aggregated, calendar_months
        if aggregated.sparkSession.sparkContext.getCheckpointDir():
            aggregated = aggregated.checkpoint(eager=True)
        if calendar_months is not None:
            return aggregated, calendar_months
        dates = aggregated.select(F.explode(F.array("_lo", "_hi")).alias("date"))
        return aggregated, months_between_bounds(calendar_bounds(dates))

    bounds = ([F.min("_key_date").alias("_lo"), F.max("_key_date").alias("_hi")]
              if calendar_months is None else [])
    rolling = "rolling_12_daily_average" in items
    if list(levels) != [tuple(by)]:
        date = F.col("posting_date") if rolling or grain in DAILY_GRAINS else F.trunc("posting_date", "month")
        totals, months = with_calendar(projected.groupBy(*by, date.alias("posting_date"))
                                       .agg(*[F.sum(v).alias(v) for v in values], *bounds))
        groups, parts = totals.select(*by).distinct(), []
        for kept, own in levels.items():
            if grain in DAILY_GRAINS:
                part = (daily_period_items(totals, kept, items, months, as_of, grain, values=own)
                        .withColumnRenamed("period_start", "month").drop("period_end"))
            else:
                part = period_items(monthly_totals(totals, kept, own, daily_counts=rolling), kept, items, months, as_of,
                                    values=own, grain=grain)
            parts.append(part if len(kept) == len(by) else _on_every_member(part, groups, by, kept))
        # Every cell comes from one part, so its maximum is its value.
        figures = [item_column(item, v) for v in values for item in items]
        result = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
                  .groupBy(*by, "month").agg(*[F.max(c).alias(c) for c in figures]))
    elif grain in DAILY_GRAINS:
        # Daily cell totals (rows without a date kept for the bounds only).
        daily = projected.groupBy(*by, "posting_date").agg(*[F.sum(v).alias(v) for v in values], *bounds)
        daily, months = with_calendar(daily)
        result = daily_period_items(daily, by, items, months, as_of, grain, values=values)
        result = result.withColumnRenamed("period_start", "month").drop("period_end")
    else:
        monthly = monthly_totals(projected, by, values, daily_counts=rolling,
                                 bound_date=F.col("_key_date") if calendar_months is None else None)
        monthly, months = with_calendar(monthly)
        result = period_items(monthly, by, items, months, as_of, values=values, grain=grain)
        if grain == "month" and not by and any(line.never_blank for line in lines):
            result = months.select("month").join(result, "month", "left")

    entries = []
    for i, name in enumerate(names):
        for j, seg in enumerate(segments):
            for item in items:
                entries.append(F.struct(
                    F.lit(name).alias("measure"), F.lit(seg.name if seg else "total").alias("segment"),
                    F.lit(item).alias("item"),
                    F.col(item_column(item, _cell(i, j))).cast("decimal(38,6)").alias("value")))
        for line in lines:
            for item in items:
                parts = [F.col(item_column(item, _term_cell(i, term, terms[term]))) for term, _ in line.terms]
                value = blank_sum(*parts, signs=[sign for _, sign in line.terms])
                value = F.coalesce(value, F.lit(0)) if line.never_blank else value
                entries.append(F.struct(F.lit(name).alias("measure"), F.lit(line.name).alias("segment"),
                                        F.lit(item).alias("item"), value.cast("decimal(38,6)").alias("value")))
    long = result.select(*by, "month", F.inline(F.array(*entries)))
    measure, value = F.col("measure"), F.col("value")
    if scale != 1:
        ratio = F.col("item").isin("yoy_percent", "ytd_yoy_percent")
        value = F.when(scale_exempt(measure) | ratio, value).otherwise(value / F.lit(scale))
    if positive:
        value = F.when(sign_exempt(measure), value).otherwise(F.abs(value))
    return (long.withColumn("value", value.cast("decimal(38,6)"))
            .filter(F.col("value").isNotNull())
            .select(*by, "month", "measure", "segment", "item", "value"))


__all__ = ["ledger_report"]
