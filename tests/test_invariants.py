"""Laws the jobs must keep: nothing lost, nothing multiplied, totals that reconcile."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.ledger import ACTUAL, BUDGET, OPENING_BALANCE, ORDER_LIST
from ledgerkit.plans import ledger_jobs, lookup_jobs, period_jobs, statement_jobs, workforce_jobs
from ledgerkit.sources.readers import read_table
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


def _money_sum(df, col):
    return df.select(F.sum(F.col(col).try_cast("decimal(18,2)")).alias("s")).collect()[0]["s"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_ledger_keeps_every_row_and_amount(spark, folder):
    base = data_dir(folder)
    ledger = ledger_jobs.refresh_ledger(spark, base, table=f"ledger_{folder.replace('.', '_')}")
    counts = {r["typ"]: r["n"] for r in ledger.groupBy("typ").agg(F.count(F.lit(1)).alias("n")).collect()}
    sources = {ACTUAL: "ledger_postings", BUDGET: "budget_lines", OPENING_BALANCE: "opening_balances",
               ORDER_LIST: "order_cases"}
    for typ, table in sources.items():
        assert counts[typ] == read_table(spark, base, table).count()
    assert ledger.filter(F.col("version").isNotNull()).count() == 0
    checks = [(ACTUAL, "actual", "ledger_postings", "actual"), (BUDGET, "budget_t1", "budget_lines", "budget_t1"),
              (OPENING_BALANCE, "opening_balance", "opening_balances", "opening_balance"),
              (ORDER_LIST, "order_amount", "order_cases", "order_amount")]
    for typ, col, table, src in checks:
        assert _money_sum(ledger.filter(F.col("typ") == typ), col) == _money_sum(read_table(spark, base, table), src)


@pytest.mark.parametrize("folder", FOLDERS)
def test_star_join_keeps_rows_and_total(spark, folder):
    base = data_dir(folder)
    joined = star = lookup_jobs.star_join_ledger(spark, base)
    source = read_table(spark, base, "ledger_postings")
    assert star.count() == source.count()
    assert _money_sum(joined, "actual") == _money_sum(source, "actual")


@pytest.mark.parametrize("folder", FOLDERS)
def test_fte_keeps_fact_rows(spark, folder):
    base = data_dir(folder)
    out = workforce_jobs.fte_with_contract_periods(spark, base, table=f"fte_{folder.replace('.', '_')}")
    assert out.count() == read_table(spark, base, "fte_facts").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_december_year_to_date_is_the_year_total(spark, folder):
    base = data_dir(folder)
    ytd = period_jobs.year_to_date(spark, base).filter(F.month("month") == 12)
    pv = period_jobs.period_value(spark, base)
    yearly = {(r["account_sk"], r["y"]): r["v"] for r in
              pv.groupBy("account_sk", F.year("month").alias("y")).agg(F.sum("value").alias("v")).collect()}
    for r in ytd.collect():
        assert r["value"] == yearly[(r["account_sk"], r["month"].year)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_net_investments_equal_regular_plus_subsidy_plus_vat(spark, folder):
    base = data_dir(folder)
    terms = statement_jobs.investment_terms(spark, base)
    net = {r["month"]: r["value"] for r in statement_jobs.investments_net(spark, base).collect()}
    for r in terms.collect():
        parts = [r["regular"], r["subsidy"], r["vat"]]
        if all(x is None for x in [r["regular"], r["parking"], r["abortive"], r["land"], r["subsidy"], r["vat"]]):
            assert r["month"] not in net
        else:
            assert net[r["month"]] == sum((x or Decimal(0)) for x in parts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_costs_add_up_to_year_totals(spark, folder):
    base = data_dir(folder)
    by_prop = lookup_jobs.cost_by_property(spark, base)
    totals = {r["year"]: r["v"] for r in by_prop.groupBy("year").agg(F.sum("value").alias("v")).collect()}
    p = read_table(spark, base, "ledger_postings").filter(F.col("posting_ts").isNotNull())
    direct = {r["y"]: r["v"] for r in p.groupBy(F.year(F.to_date("posting_ts")).alias("y"))
              .agg(F.sum(F.col("actual").try_cast("decimal(18,2)")).alias("v")).collect()}
    assert totals == direct


def test_stored_ledger_range_read_prunes_years_and_keeps_values(spark):
    import contextlib
    import datetime as dt
    import io

    from ledgerkit.operators.periods import monthly_totals, period_items, source_range
    from ledgerkit.sources.readers import read_stored_ledger
    from ledgerkit.sources.sinks import stored_copy

    base = data_dir("sf0.01")
    ledger_jobs.refresh_ledger(spark, base, table="ledger_pruning")
    path = stored_copy(spark, "ledger_pruning")
    items = ["period_value", "year_to_date", "previous_year", "previous_year_to_date"]
    first, last = dt.date(2024, 1, 1), dt.date(2024, 12, 1)
    start, end = source_range(items, first, last)
    assert (start, end) == (dt.date(2022, 2, 1), dt.date(2024, 12, 31))

    months = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def report(df):
        actual = df.filter(F.col("typ") == ACTUAL).select("account_sk", "posting_date",
                                                          F.col("actual").alias("amount"))
        return period_items(monthly_totals(actual, ["account_sk"]), ["account_sk"], items, months,
                            dt.date(2026, 10, 15))

    pruned = read_stored_ledger(spark, path, start, end)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        pruned.explain()
    assert "PartitionFilters: [isnotnull(posting_year" in buf.getvalue()
    whole = sorted((tuple(r) for r in report(read_stored_ledger(spark, path)).collect()), key=repr)
    part = sorted((tuple(r) for r in report(pruned).collect()), key=repr)
    assert part == whole and part


def test_property_filter_reaches_floor_area_through_cost_centre(spark):
    from ledgerkit.operators import joins as J
    from ledgerkit.operators.dimensions import members
    from ledgerkit.plans.common import read_postings

    base = data_dir("sf0.01")
    cc = members(read_table(spark, base, "dim_members"), "cost_centre")
    some = cc.filter(F.col("property_no").isNotNull()).select("property_no").distinct().limit(5)
    keep = J.cost_centres_of_properties(cc, some)
    keys = {r["cost_centre_sk"] for r in keep.collect()}
    assert keys
    postings = read_postings(spark, base, keys=["cost_centre_sk"])
    areas = read_table(spark, base, "floor_areas")
    whole = {(r["cost_centre_sk"], r["month"]): (r["actual"], r["area_sqm"])
             for r in J.drill_across_floor_area(postings, areas).collect()}
    part = {(r["cost_centre_sk"], r["month"]): (r["actual"], r["area_sqm"])
            for r in J.drill_across_floor_area(postings, areas, keep).collect()}
    assert part == {k: v for k, v in whole.items() if k[0] in keys}
