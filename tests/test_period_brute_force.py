"""The period engine against a direct evaluation of every item's definition on random postings."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.periods import GRAIN_MONTHS, ITEMS, monthly_totals, period_items

CAL_START, CAL_END = dt.date(2021, 1, 1), dt.date(2024, 12, 31)
AS_OF = dt.date(2023, 7, 20)


def _shift(d: dt.date, months: int) -> dt.date:
    i = d.year * 12 + d.month - 1 + months
    return dt.date(i // 12, i % 12 + 1, 1)


def _last(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def _random_postings(seed: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        day = CAL_START + dt.timedelta(days=rnd.randrange((CAL_END - CAL_START).days + 1))
        if rnd.random() < 0.05:
            day = None
        if rnd.random() < 0.03:
            day = dt.date(2024, 2, 29)
        account = rnd.choice([1, 2, 3, None])
        amount = None if rnd.random() < 0.1 else Decimal(rnd.randrange(-50000, 90000)) / 100
        rows.append((account, day, amount))
    return rows


def _expected(rows, grain: str):
    """Every item for every group and period, straight from the definitions."""
    length = GRAIN_MONTHS[grain]
    dated = [(a, d, v) for a, d, v in rows if d is not None and v is not None]
    groups = {a for a, _, _ in rows}
    closed = AS_OF.replace(day=1) - dt.timedelta(days=1)

    def total(group, lo, hi):
        vals = [v for a, d, v in dated if a == group and lo <= d <= hi]
        return sum(vals) if vals else None

    def days(group, lo, hi):
        return len({d for a, d, v in dated if a == group and lo <= d <= hi})

    out = {}
    m = CAL_START
    while m <= CAL_END:
        if (m.month - 1) % length == 0:
            end_month = _shift(m, length - 1)
            end = _last(end_month)
            for g in groups:
                cur = total(g, m, end)
                py = total(g, _shift(m, -12), _last(_shift(end_month, -12)))
                ytd = total(g, dt.date(m.year, 1, 1), end)
                pytd = total(g, dt.date(m.year - 1, 1, 1), _last(_shift(end_month, -12)))
                win_lo = _shift(end_month, -11)
                is_open = win_lo <= closed
                win = total(g, win_lo, end)
                monthly = [total(g, _shift(end_month, -k), _last(_shift(end_month, -k))) for k in range(12)]
                monthly = [x for x in monthly if x is not None]
                n_days = days(g, win_lo, end)
                values = {
                    "period_value": cur,
                    "month_to_date": total(g, end_month, end) if end <= AS_OF else None,
                    "year_to_date": ytd,
                    "previous_month": total(g, _shift(m, -1), _last(_shift(end_month, -1))),
                    "previous_year": py,
                    "yoy_difference": cur - py if cur is not None and py is not None and cur > 0 and py > 0 else None,
                    "yoy_percent": float(cur - py) / float(py) if cur is not None and py is not None and cur > 0
                    and py > 0 else None,
                    "previous_year_to_date": pytd,
                    "ytd_yoy_percent": float(ytd - (pytd or 0)) / float(ytd) if ytd else None,
                    "rolling_12_daily_average": float(win) / n_days if is_open and win is not None and n_days
                    else None,
                    "ltm_total": win if is_open else None,
                    "ltm_average": float(sum(monthly)) / len(monthly) if is_open and monthly else None,
                }
                out[(g, m)] = values
        m = _shift(m, 1)
    return out


@pytest.mark.parametrize("seed, grain", [(1, "month"), (2, "month"), (3, "quarter"), (4, "tertial"), (5, "year")])
def test_period_items_match_definitions(spark, seed, grain):
    rows = _random_postings(seed)
    df = spark.createDataFrame(rows, "account_sk bigint, posting_date date, amount decimal(18,2)")
    monthly = monthly_totals(df, ["account_sk"], daily_counts=True)
    months = spark.range(1).select(F.explode(F.sequence(F.lit(CAL_START), F.lit(CAL_END.replace(day=1)),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    got = {(r["account_sk"], r["month"]): r.asDict()
           for r in period_items(monthly, ["account_sk"], list(ITEMS), months, AS_OF, grain=grain).collect()}
    expected = _expected(rows, grain)
    for key, values in expected.items():
        row = got.get(key, {})
        for item in ITEMS:
            want, have = values[item], row.get(item)
            if want is None:
                assert have is None, (key, item, have)
            else:
                assert have is not None and float(have) == pytest.approx(float(want), rel=1e-9, abs=1e-6), \
                    (key, item, have, want)
    # No output outside the definitions' non-blank cells.
    for key, row in got.items():
        for item in ITEMS:
            if row[item] is not None:
                assert expected.get(key, {}).get(item) is not None, (key, item, row[item])


def _add_months(d: dt.date, months: int) -> dt.date:
    i = d.year * 12 + d.month - 1 + months
    y, m = i // 12, i % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def _shift_end(d: dt.date, months: int) -> dt.date:
    shifted = _add_months(d, months)
    return _last(shifted) if d == _last(d) else shifted


def _window_start(e: dt.date) -> dt.date:
    if e == _last(e):
        return _shift(e.replace(day=1), -11)
    return _add_months(e, -12) + dt.timedelta(days=1)


def _expected_daily(rows, grain: str, cal_start: dt.date, cal_end: dt.date):
    dated = [(a, d, v) for a, d, v in rows if d is not None and v is not None]
    groups = {a for a, _, _ in dated}
    closed = AS_OF.replace(day=1) - dt.timedelta(days=1)
    by_group = {g: sorted((d, v) for a, d, v in dated if a == g) for g in groups}

    def total(g, lo, hi):
        vals = [v for d, v in by_group[g] if lo <= d <= hi]
        return sum(vals) if vals else None

    def days(g, lo, hi):
        return len({d for d, v in by_group[g] if lo <= d <= hi})

    periods = []
    d = cal_start
    while d <= cal_end:
        if grain == "day":
            periods.append((d, d))
        elif d == cal_start or d.weekday() == 0:
            monday = d - dt.timedelta(days=d.weekday())
            periods.append((max(monday, cal_start), min(monday + dt.timedelta(days=6), cal_end)))
        d += dt.timedelta(days=1)
    out = {}
    for g in groups:
        for s, e in periods:
            cur = total(g, s, e)
            py = total(g, _add_months(s, -12), _shift_end(e, -12))
            ytd = total(g, dt.date(e.year, 1, 1), e)
            pytd = total(g, dt.date(e.year - 1, 1, 1), _shift_end(e, -12))
            ws = _window_start(e)
            is_open = ws <= closed
            win = total(g, ws, e)
            months, m = 0, ws.replace(day=1)
            while m <= e:
                if total(g, max(m, ws), min(_last(m), e)) is not None:
                    months += 1
                m = _shift(m, 1)
            n_days = days(g, ws, e)
            out[(g, s)] = {
                "period_value": cur,
                "month_to_date": total(g, e.replace(day=1), e) if e <= AS_OF else None,
                "year_to_date": ytd,
                "previous_month": total(g, _add_months(s, -1), _shift_end(e, -1)),
                "previous_year": py,
                "yoy_difference": cur - py if cur is not None and py is not None and cur > 0 and py > 0 else None,
                "yoy_percent": float(cur - py) / float(py) if cur is not None and py is not None and cur > 0
                and py > 0 else None,
                "previous_year_to_date": pytd,
                "ytd_yoy_percent": float(ytd - (pytd or 0)) / float(ytd) if ytd else None,
                "rolling_12_daily_average": float(win) / n_days if is_open and win is not None else None,
                "ltm_total": win if is_open else None,
                "ltm_average": float(win) / months if is_open and win is not None and months else None,
            }
    return out


@pytest.mark.parametrize("seed, grain", [(21, "day"), (22, "week")])
def test_daily_period_items_match_definitions(spark, seed, grain):
    from ledgerkit.operators.calendar import calendar_months
    from ledgerkit.operators.daily_periods import daily_period_items

    cal_start, cal_end = dt.date(2022, 1, 1), dt.date(2024, 12, 31)
    rows = [(a, d, v) for a, d, v in _random_postings(seed) if d is None or cal_start <= d <= cal_end]
    df = spark.createDataFrame(rows, "account_sk bigint, posting_date date, amount decimal(18,2)")
    bounds = spark.createDataFrame([(cal_start, cal_end)], "start_date date, end_date date")
    out = daily_period_items(df, ["account_sk"], list(ITEMS), calendar_months(bounds), AS_OF, grain=grain)
    got = {(r["account_sk"], r["period_start"]): r.asDict() for r in out.collect()}
    expected = _expected_daily(rows, grain, cal_start, cal_end)
    assert set(got) <= set(expected)
    # Nothing is generated before a group's first posting, and a period that is left out is blank in every item.
    first = {g: min(d for a, d, v in rows if a == g and d and v is not None) for g, _ in got}
    assert all(start > first[g] - dt.timedelta(days=7) for g, start in got)
    for key, values in expected.items():
        row = got.get(key, dict.fromkeys(ITEMS))
        for item in ITEMS:
            want, have = values[item], row[item]
            if want is None:
                assert have is None, (key, item, have)
            else:
                assert have is not None and float(have) == pytest.approx(float(want), rel=1e-9, abs=1e-6), \
                    (key, item, have, want)


def test_daily_period_items_without_groups_and_plan(spark):
    import contextlib
    import io

    from ledgerkit.operators.calendar import calendar_months
    from ledgerkit.operators.daily_periods import daily_period_items

    rows = [(dt.date(2024, 2, 29), Decimal("60")), (dt.date(2024, 1, 10), Decimal("120")), (None, Decimal("5"))]
    df = spark.createDataFrame(rows, "posting_date date, amount decimal(18,2)")
    bounds = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2025, 12, 31))], "start_date date, end_date date")
    out = daily_period_items(df, [], ["period_value", "previous_year", "year_to_date"], calendar_months(bounds),
                             dt.date(2024, 3, 5), grain="day")
    got = {r["period_start"]: r for r in out.collect()}
    assert got[dt.date(2024, 2, 29)]["period_value"] == Decimal("60.00")
    assert got[dt.date(2024, 2, 29)]["year_to_date"] == Decimal("180.00")
    # The leap day's month end shifts to the next year's month end.
    assert got[dt.date(2025, 2, 28)]["previous_year"] == Decimal("60.00")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    text = buf.getvalue()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text
