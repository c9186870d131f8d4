"""Hand-computed cases of balances, order follow-up and link checks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerkit.operators.balances import balance_changes, monthly_balances
from ledgerkit.operators.joins import order_balances
from ledgerkit.operators.links import key_counts, link_faults, link_key

AMOUNTS = "account_sk long, amount decimal(18,2), posting_date date"


def test_year_that_opens_with_another_balance_shows_the_gap(spark):
    opened = spark.createDataFrame([(1, Decimal(100), dt.date(2024, 1, 1)), (1, Decimal(130), dt.date(2025, 1, 1))], AMOUNTS)
    moved = spark.createDataFrame([(1, Decimal(20), dt.date(2024, 3, 5)), (1, None, dt.date(2025, 2, 1)),
                                   (1, Decimal(9), None)], AMOUNTS)
    rows = {r.month: r for r in monthly_balances(balance_changes(moved, opened)).collect()}
    assert len(rows) == 24
    assert [rows[dt.date(2024, m, 1)].closing_balance for m in (2, 3, 12)] == [100, 120, 120]
    assert rows[dt.date(2024, 1, 1)].opening_gap is None
    assert rows[dt.date(2025, 1, 1)].opening_gap == 10


def test_order_balances_are_the_same_with_and_without_a_broadcast(spark):
    cases = spark.createDataFrame([("a1", 1, "open", 50.0), ("A1", 2, "done", None), ("b2", 1, "open", None)],
                                  "case_no string, registered_ts long, status string, order_amount double")
    posted = spark.createDataFrame([("A1", Decimal(20), None), ("a1", Decimal(5), dt.date(2024, 5, 1)), ("a1 ", Decimal(7), None)],
                                   "voucher_text string, amount decimal(18,2), posting_date date")
    expected = [("A1", "done", 50, 25, 25, 2, dt.date(2024, 5, 1)), ("B2", "open", None, None, None, 0, None)]
    for limit in (100, 0):
        found = order_balances(cases, posted, limit).orderBy("case_no").collect()
        assert [tuple(r) for r in found] == expected


def test_link_faults_compare_double_keys_by_value_and_report_empty_tables(spark):
    rows = spark.createDataFrame([(1.0,), (1.5,), (7.0,), (7.0,), (None,)], "thing_sk double")
    targets = spark.createDataFrame([("thing", "1"), ("other", "7")], "kind string, key string")
    links = {"thing_sk": ("thing", link_key(rows, "thing_sk"))}
    counts = key_counts(rows, "full", links).unionByName(key_counts(rows.filter(F.lit(False)), "empty", links))
    found = link_faults(counts, targets).orderBy("table_name").collect()
    assert [tuple(r) for r in found] == [("empty", "thing_sk", 0, 0, 0, 0), ("full", "thing_sk", 5, 1, 3, 2)]
