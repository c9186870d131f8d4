"""Composed reports grouped by a column that some of their rules test themselves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators import statements as ST
from ledgerkit.operators.report import ledger_report
from ledgerkit.operators.segments import SEGMENTS
from ledgerkit.plans import follow_up_jobs
from ledgerkit.plans.common import calendar_dates_of
from ledgerkit.plans.segment_jobs import segment_postings
from tests.conftest import data_dir

AS_OF = dt.date(2026, 10, 15)


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_a_rule_on_the_cost_centre_stands_on_every_cost_centre(spark, folder):
    base = data_dir(folder)
    ledger = segment_postings(spark, base, SEGMENTS, ["cost_centre_code"]).withColumnRenamed("amount", "actual")
    months = (calendar_dates_of(spark, base).groupBy(F.trunc("date", "month").alias("month")).count().select("month"))
    rows = ledger_report(ledger, {"Utfall": "actual"}, SEGMENTS, ["period_value"], months, AS_OF, by=["cost_centre_code"],
                         grain="year").collect()
    got = {(r.segment, r.month.year, r.cost_centre_code): r.value for r in rows}
    groups = {r.cost_centre_code for r in ledger.select("cost_centre_code").distinct().collect()}
    want = {(r.segment, r.year, r.cost_centre_code): r.value
            for r in follow_up_jobs.segments_by_cost_centre(spark, base).where("value is not null").collect()
            if r.cost_centre_code in groups}
    assert got == want
    own = defaultdict(set)
    for (segment, year, _), value in got.items():
        own[segment, year].add(value)
    assert all(len(values) == 1 for (segment, _), values in own.items() if segment == "segment_cost_center_2998")


@pytest.mark.parametrize("grain, items", [("month", ["period_value", "year_to_date"]), ("week", ["period_value"]),
                                          ("quarter", ["rolling_12_daily_average"])])
def test_lines_add_terms_that_replace_different_keys(spark, grain, items):
    # Postings made up for the test: activity 7510 is VAT, 4410 a parking buy-out; the last two are other activities.
    rows = [("7510", "AR", 1, 10), ("7510", "YE", 1, 5), ("4410", "YE", 2, 7), ("1", "AR", 2, 100), (None, "AR", 1, 1)]
    ledger = spark.createDataFrame(
        [(dt.date(2025, 3, 3), a, v, p, 1, "1", Decimal(x)) for a, v, p, x in rows],
        "posting_date date, activity_code string, voucher_type_code string, place int, account_no long, followup_code string, "
        "actual decimal(18,2)")
    months = spark.sql("select explode(sequence(date'2025-01-01', date'2025-12-01', interval 1 month)) month") \
        .withColumns({"first_month": F.lit(dt.date(2025, 1, 1)), "last_month": F.lit(dt.date(2025, 12, 1))})
    lines = [line for line in ST.INVESTMENT_LINES if line.name in ("investments", "investment_vat")]
    found = ledger_report(ledger, {"Utfall": "actual"}, [None], items, months, AS_OF, by=["place", "activity_code"], grain=grain,
                          lines=lines, terms=ST.INVESTMENT_TERMS).where("month <= '2025-03-03' and month >= '2025-01-01'")
    got = {(r.place, r.activity_code, r.segment): int(r.value) for r in found.collect()
           if r.item == items[0] and (grain != "month" or r.month.month == 3)}
    # VAT and parking don't depend on the activity; regular postings do.
    want = {(1, "7510", "total"): 15, (1, None, "total"): 1, (2, "4410", "total"): 7, (2, "1", "total"): 100,
            (1, "7510", "investment_vat"): 15, (1, None, "investment_vat"): 15,
            (1, "7510", "investments"): 10, (1, None, "investments"): 1, (2, "4410", "investments"): -7, (2, "1", "investments"): 93}
    assert got == want
