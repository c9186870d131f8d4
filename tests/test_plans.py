"""Physical-plan checks: built-in expressions only, no fact-sized products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerkit.plans import (lookup_jobs, period_jobs, report_jobs, segment_jobs, statement_jobs,
                             workforce_jobs)
from tests.conftest import data_dir

JOBS = {
    "segment_summary": segment_jobs.segment_summary,
    "investment_statement": statement_jobs.investment_statement,
    "result_items_statement": statement_jobs.result_items_statement,
    "rolling_12_daily_average": period_jobs.rolling_12_daily_average,
    "ytd_yoy_percent": period_jobs.ytd_yoy_percent,
    "ledger_for_orders": lookup_jobs.ledger_for_orders,
    "orders_for_ledger": lookup_jobs.orders_for_ledger,
    "cost_by_property": lookup_jobs.cost_by_property,
    "employee_month_periods": workforce_jobs.employee_month_periods,
    "ledger_report": report_jobs.ledger_report,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_products(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for node in PYTHON_NODES + PRODUCT_NODES:
        assert node not in text, f"{name} plan contains {node}"


def test_segment_scan_reads_only_needed_columns(spark):
    text = plan_text(segment_jobs.segment_summary(spark, data_dir("sf0.001")))
    ledger_schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")
                      and "voucher_text" in line]
    assert not ledger_schemas, "the segment job should not read voucher texts"
    assert text.count("ledger_postings.parquet") == 1, "one scan of the ledger per statement"


def test_segment_lookups_are_broadcast(spark):
    text = plan_text(segment_jobs.segment_summary(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
