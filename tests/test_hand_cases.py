"""Hand-computed cases for the model's blank, time, investment, workforce and display rules.

The rows are small and made up for each test; expected values are worked out
by hand from the rules, not produced by the code under test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum, eq, is_in, lt, ne, not_in, starts_with
from ledgerkit.functions.dates import last_closed_date
from ledgerkit.operators import presentation as PR
from ledgerkit.operators import statements as ST
from ledgerkit.operators import workforce as W
from ledgerkit.operators.periods import ITEMS, monthly_totals, period_items

D = dt.date


def _months(spark, start: dt.date, end: dt.date):
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
                                 .alias("month"))


def test_blank_comparisons(spark):
    df = spark.createDataFrame([(None, None), (2, "917"), (1, " 917"), (0, "")], "n bigint, t string")
    got = df.select(ne("n", 2).alias("ne2"), eq("n", 1).alias("eq1"), lt("n", 7).alias("lt7"),
                    not_in("n", [1, 2]).alias("notin"), is_in("n", [1]).alias("isin"),
                    ne("t", "917").alias("ne917"), starts_with("t", "9").alias("sw9")).collect()
    assert [tuple(r) for r in got] == [
        (True, False, True, True, False, True, False),
        (False, False, True, False, False, False, True),
        (True, True, True, False, True, True, False),
        (True, False, True, True, False, True, False),
    ]


def test_blank_sum(spark):
    df = spark.createDataFrame([(None, None), (None, Decimal("5")), (Decimal("3"), Decimal("5"))],
                               "a decimal(10,2), b decimal(10,2)")
    got = [r[0] for r in df.select(blank_sum(F.col("a"), F.col("b"), signs=[1, -1])).collect()]
    assert got == [None, Decimal("-5.00"), Decimal("-2.00")]


def test_time_items_hand_case(spark):
    rows = [(D(2023, 1, 10), "100"), (D(2023, 2, 10), "50"), (D(2024, 1, 10), "120"), (D(2024, 1, 20), "30"),
            (D(2024, 2, 29), "60")]
    df = spark.createDataFrame([(d, Decimal(v)) for d, v in rows], "posting_date date, amount decimal(18,2)")
    monthly = monthly_totals(df, [], daily_counts=True)
    out = period_items(monthly, [], list(ITEMS), _months(spark, D(2022, 1, 1), D(2025, 12, 1)), D(2024, 3, 5))
    got = {r["month"]: r.asDict() for r in out.collect()}
    n = None
    expected = {
        # month: T1 T2 T3 T4 T5 T6 T7 T8 T9 T10 T11 T12
        D(2023, 1, 1): (100, 100, 100, n, n, n, n, n, 1.0, 100.0, 100, 100.0),
        D(2024, 2, 1): (60, 60, 210, 150, 50, 10, 0.2, 150, 0.285714, 70.0, 210, 105.0),
        D(2024, 3, 1): (n, n, 210, 60, n, n, n, 150, 0.285714, 70.0, 210, 105.0),
        D(2025, 1, 1): (n, n, n, n, 150, n, n, 150, n, 60.0, 60, 60.0),
        D(2025, 2, 1): (n, n, n, n, 60, n, n, 210, n, n, n, n),
    }
    for month, values in expected.items():
        row = got.get(month, {})
        for item, want in zip(ITEMS, values):
            have = row.get(item)
            if want is None:
                assert have is None, (month, item, have)
            else:
                assert have is not None and float(have) == pytest.approx(want, abs=1e-6), (month, item, have)


INVESTMENT_ROWS = [
    # activity, voucher type, account, follow-up, actual
    ("2000", "LF", 1930, "100", "1000"),
    ("2000", "AM", 1930, "100", "500"),
    ("4410", "LF", 1930, "100", "40"),
    ("1110", "LF", 1930, "100", "200"),
    ("2000", "LF", 4921, "907", "30"),
    ("7120", "LF", 1930, "100", "-100"),
    ("7510", "LF", 1930, "100", "25"),
]


@pytest.mark.parametrize("caller_filter, expected", [
    (None, {"investments": 925, "investment_vat": 25, "investment_subsidy": -100, "investments_gross": 850,
            "land_and_shares": 200, "parking_buyout": 40, "abortive_design": 30, "investments_net": 1120}),
    ("exclude", {"investments": 1000, "investment_vat": 25, "investment_subsidy": -100, "investments_gross": 925,
                 "land_and_shares": 200, "parking_buyout": 40, "abortive_design": 30, "investments_net": 1195}),
])
def test_investment_statement_hand_case(spark, caller_filter, expected):
    df = spark.createDataFrame(
        [(a, v, acc, f, Decimal(x), D(2024, 1, 1)) for a, v, acc, f, x in INVESTMENT_ROWS],
        "activity_code string, voucher_type_code string, account_no bigint, followup_code string, "
        "amount decimal(18,2), month date")
    filters = None if caller_filter is None else {"activity_code": not_in("activity_code", ["7120", "7510"])}
    monthly = ST.monthly_terms(df, ST.INVESTMENT_TERMS, filters)
    got = {r["line"]: (r["value"], r["is_total"]) for r in ST.statement(monthly, ST.INVESTMENT_LINES).collect()}
    assert {k: float(v) for k, (v, _) in got.items()} == {k: float(v) for k, v in expected.items()}
    assert {k for k, (_, t) in got.items() if t == 1} == {"investments_gross", "investments_net"}


def test_result_items_total_is_never_blank(spark):
    df = spark.createDataFrame([(None, "ADM", 1930, "100", None, D(2024, 1, 1))],
                               "account_rr_lev1_name string, function_code string, account_no bigint, "
                               "followup_code string, amount decimal(18,2), month date")
    monthly = ST.monthly_terms(df, ST.RESULT_TERMS)
    got = [(r["line"], r["value"]) for r in ST.statement(monthly, ST.RESULT_LINES).collect()]
    assert got == [("result_items_total", Decimal("0.00"))]


def test_fte_hand_cases(spark):
    # Made-up payroll rows, one employee per case.
    work = [("open", D(2024, 1, 15), None, 100.0), ("oneday", D(2024, 1, 31), D(2024, 2, 1), 80.0),
            ("gap", D(2024, 1, 1), D(2024, 1, 10), 50.0), ("gap", D(2024, 1, 20), D(2024, 1, 31), 75.0),
            ("nohire", D(2024, 1, 15), D(2024, 1, 31), 60.0), ("nostart", None, D(2024, 1, 31), 60.0)]
    emp = [("open", D(2023, 6, 1), D(2024, 3, 10)), ("oneday", D(2020, 1, 1), None), ("gap", D(2020, 1, 1), None),
           ("nohire", None, None), ("nostart", D(2020, 1, 1), None)]
    wt = spark.createDataFrame(work, "employee_no string, work_from date, work_to date, employment_rate double")
    em = spark.createDataFrame(emp, "employee_no string, hire_date date, leave_date date")
    periods = W.employee_month_periods(wt, em, D(2020, 1, 1), D(2024, 4, 15))
    got = sorted((r["employee_no"], r["period_start"], r["period_end"], r["employment_rate"])
                 for r in periods.collect())
    assert got == sorted([
        ("open", D(2024, 1, 15), D(2024, 1, 31), 100.0), ("open", D(2024, 2, 1), D(2024, 2, 29), 100.0),
        ("open", D(2024, 3, 1), D(2024, 3, 10), 100.0),
        ("gap", D(2024, 1, 1), D(2024, 1, 31), 75.0),
        ("nohire", D(2024, 1, 1), D(2024, 1, 31), 60.0),
    ])
    facts = spark.createDataFrame(
        [(1, "open", D(2024, 2, 29), "1010", 1.0, None, None, "T", "payroll"),
         (1, "open", D(2024, 2, 29), "1010", 1.0, None, None, "T", "payroll"),
         (2, "gap", D(2024, 5, 31), "1010", 0.5, None, None, "T", "payroll")],
        "employee_sk bigint, employee_no string, fact_date date, cost_centre string, fte double, "
        "contract_from date, contract_to date, employment_form string, source string")
    out = W.fte_with_contract_periods(facts, periods).collect()
    assert len(out) == 3
    assert sorted((r["employee_no"], r["period_start"]) for r in out) == [
        ("gap", None), ("open", D(2024, 2, 1)), ("open", D(2024, 2, 1))]


@pytest.mark.parametrize("name, thousands, positive", [
    ("Utfall", "-2.5", "2500"), ("Marginal %", "-2500", "2500"), ("Kr/kvm", "-2500", "-2500"),
    ("Vakansgrad", "-2500", "2500"), ("diff budget", "-2.5", "-2500"), ("Utfall - Budget", "-2.5", "-2500"),
    ("Utfall fg år-1", "-2.5", "2500"),
])
def test_scale_and_sign(spark, name, thousands, positive):
    df = spark.createDataFrame([(name, Decimal("-2500"))], "measure string, value decimal(28,2)")
    scaled = PR.scale_values(df, scales=[1000]).collect()[0]["value"]
    signed = PR.positive_sign(df).collect()[0]["value"]
    assert scaled == Decimal(thousands) and signed == Decimal(positive)


def test_closed_month_boundary():
    assert last_closed_date(D(2024, 3, 10)) == D(2024, 1, 31)
    assert last_closed_date(D(2024, 3, 11)) == D(2024, 2, 29)


def test_sort_positions_follow_the_key(spark):
    df = spark.createDataFrame([("mars", 3), ("januari", 1), ("mars", 3), ("februari", 2)], "label string, no int")
    got = sorted((r["label"], r["position"]) for r in PR.sort_positions(df, "label", "no").collect())
    assert got == [("februari", 2), ("januari", 1), ("mars", 3), ("mars", 3)]


def test_aggregate_over_values_sums_and_averages_non_blank_members(spark):
    from ledgerkit.operators.aggregates import aggregate_over_values
    df = spark.createDataFrame([("a", Decimal("10")), ("a", Decimal("20")), ("b", None), ("c", Decimal("-6"))],
                               "member string, amount decimal(18,2)").withColumn("g", F.lit(1))
    avg = aggregate_over_values(df, ["g"], "member", how="avg").collect()[0]
    total = aggregate_over_values(df, ["g"], "member", how="sum").collect()[0]
    assert (avg["members"], avg["value"]) == (2, 12.0)
    assert total["value"] == Decimal("24.00")


@pytest.mark.parametrize("grain, period, values", [
    # period start: T1 T2 T3 T4 T5 T6 T7 T8 T9 T10 T11 T12
    ("year", D(2024, 1, 1), (210, None, 210, 210, 150, 60, 0.4, 150, 0.285714, 70.0, 210, 105.0)),
    ("year", D(2023, 1, 1), (150, None, 150, 150, None, None, None, None, 1.0, 75.0, 150, 75.0)),
    ("year", D(2025, 1, 1), (None, None, None, None, 210, None, None, 210, None, None, None, None)),
    ("quarter", D(2024, 1, 1), (210, None, 210, 210, 150, 60, 0.4, 150, 0.285714, 70.0, 210, 105.0)),
    ("quarter", D(2023, 10, 1), (None, None, 150, None, None, None, None, None, 1.0, 75.0, 150, 75.0)),
])
def test_time_items_at_coarser_grains(spark, grain, period, values):
    rows = [(D(2023, 1, 10), "100"), (D(2023, 2, 10), "50"), (D(2024, 1, 10), "120"), (D(2024, 1, 20), "30"),
            (D(2024, 2, 29), "60")]
    df = spark.createDataFrame([(d, Decimal(v)) for d, v in rows], "posting_date date, amount decimal(18,2)")
    monthly = monthly_totals(df, [], daily_counts=True)
    out = period_items(monthly, [], list(ITEMS), _months(spark, D(2022, 1, 1), D(2025, 12, 1)), D(2024, 3, 5),
                       grain=grain)
    row = {r["month"]: r.asDict() for r in out.collect()}.get(period, {})
    for item, want in zip(ITEMS, values):
        have = row.get(item)
        if want is None:
            assert have is None, (item, have)
        else:
            assert have is not None and float(have) == pytest.approx(want, abs=1e-6), (item, have)


def test_month_spine_before_its_start_is_empty(spark):
    from ledgerkit.operators.calendar import month_spine
    assert month_spine(spark, D(2020, 1, 1), D(2019, 6, 1)).count() == 0
    assert month_spine(spark, D(2020, 1, 1), D(2026, 10, 15)).count() == 82


def test_income_statement_rows_without_postings_are_blank(spark):
    from ledgerkit.operators.aggregates import pnl_statement
    detail = spark.createDataFrame([(2024, 1, Decimal("100")), (2024, None, Decimal("7"))],
                                   "year int, row_index bigint, amount decimal(18,2)")
    kind = "row_index bigint, pnl_descr string, is_subtotal bigint"
    layout = spark.createDataFrame([(1, "Intäkter", 0), (2, "Kostnader", 0), (3, "Netto", 1)], kind)
    got = {r["row_index"]: r["value"] for r in pnl_statement(detail, layout).collect()}
    assert got == {1: Decimal("100.00"), 2: None, 3: Decimal("100.00")}
    assert pnl_statement(detail, layout.limit(0)).count() == 0
    long = spark.createDataFrame([(i, f"Rad {i}", int(i == 1500)) for i in range(1, 1501)], kind)
    rows = pnl_statement(detail, long).collect()
    assert len(rows) == 1500 and {r["row_index"] for r in rows if r["value"] is not None} == {1, 1500}


def test_date_keys_that_are_no_dates_load_as_null(spark):
    from ledgerkit.operators.ledger import to_ledger_schema
    rows = spark.createDataFrame([("20240131",), ("20241345",), (None,)], "time_sk string")
    assert [r["time_sk"] for r in to_ledger_schema(rows).collect()] == ["20240131", None, None]


def test_voucher_balance_counts_copies_once(spark):
    from ledgerkit.operators.checks import voucher_balance_check
    rows = [
        # voucher 1 balances; its second line is repeated
        (1, 1, "100", D(2024, 1, 1)), (1, 2, "-100", D(2024, 1, 1)), (1, 2, "-100", D(2024, 1, 1)),
        # voucher 2 is off by 5
        (2, 1, "50", D(2024, 1, 1)), (2, 2, "-45", D(2024, 1, 1)),
        # voucher 3 has no amounts
        (3, 1, None, D(2024, 2, 1)),
    ]
    df = spark.createDataFrame([(v, s, Decimal(a) if a else None, m) for v, s, a, m in rows],
                               "voucher_no bigint, seq_no bigint, amount decimal(18,2), month date")
    got = {r["month"]: (r["vouchers"], r["unbalanced_vouchers"], r["imbalance"])
           for r in voucher_balance_check(df).collect()}
    assert got == {D(2024, 1, 1): (2, 1, Decimal("5.00")), D(2024, 2, 1): (1, 0, None)}


def test_terms_that_override_a_group_key_repeat_per_member(spark):
    df = spark.createDataFrame(
        [(a, v, acc, f, Decimal(x), D(2024, 1, 1)) for a, v, acc, f, x in INVESTMENT_ROWS],
        "activity_code string, voucher_type_code string, account_no bigint, followup_code string, "
        "amount decimal(18,2), month date")
    monthly = ST.monthly_terms(df, ST.INVESTMENT_TERMS, by=["activity_code"])
    got = {r["activity_code"]: r.asDict() for r in monthly.collect()}
    assert set(got) == {"2000", "4410", "1110", "7120", "7510"}
    for row in got.values():
        # Parking, land, subsidy and VAT set the activity themselves.
        assert (row["parking"], row["land"], row["subsidy"], row["vat"]) == (
            Decimal("40.00"), Decimal("200.00"), Decimal("-100.00"), Decimal("25.00"))
    # Regular and abortive design keep the group's activity.
    assert got["2000"]["regular"] == Decimal("1030.00") and got["2000"]["abortive"] == Decimal("30.00")
    assert got["4410"]["regular"] == Decimal("40.00") and got["4410"]["abortive"] is None
    lines = {(r["activity_code"], r["line"]): r["value"]
             for r in ST.statement(monthly, ST.INVESTMENT_LINES, by=["activity_code"]).collect()}
    # 1030 - 40 - 30 - 200 for the activity with regular postings of its own.
    assert lines[("2000", "investments")] == Decimal("760.00")
    assert lines[("7510", "investment_vat")] == Decimal("25.00")


def test_conform_schema_keeps_rows_and_nulls_what_does_not_convert(spark):
    from ledgerkit.sources.conform import conform_schema
    # Made-up extract rows with values that do not convert.
    df = spark.createDataFrame([("12", "2.5", "x"), ("abc", None, "y"), (" 7 ", "1e400", None)],
                               "key string, amount string, text string")
    out = conform_schema(df, {"key": "bigint", "amount": "decimal(18,2)", "missing": "date", "text": "string"})
    assert out.columns == ["key", "amount", "missing", "text"]
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 3
    assert rows[0] == (12, Decimal("2.50"), None, "x")
    assert rows[1][:3] == (None, None, None)
    assert rows[2][1] is None and rows[2][2] is None
