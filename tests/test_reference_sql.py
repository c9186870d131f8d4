"""Each report job against its reference SQL, on the sf0.01 tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from ledgerkit.plans import (calendar_jobs, check_jobs, closing_jobs, follow_up_jobs, ledger_jobs, lookup_jobs,
                             period_jobs, report_jobs, segment_jobs, statement_jobs, workforce_jobs)
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")

CASES = {
    **{name: (getattr(segment_jobs, name), sql) for name, sql in segment_jobs.SEGMENT_MONTH_SQL.items()},
    "segment_summary": (segment_jobs.segment_summary, segment_jobs.SEGMENT_SUMMARY_SQL),
    "income_statement_ytd_by_row": (segment_jobs.income_statement_ytd_by_row,
                                    segment_jobs.INCOME_STATEMENT_YTD_BY_ROW_SQL),
    "operations_ytd_thousands": (segment_jobs.operations_ytd_thousands, segment_jobs.OPERATIONS_YTD_THOUSANDS_SQL),
    **{name: (getattr(statement_jobs, name), sql) for name, sql in statement_jobs.INVESTMENT_LINE_SQL.items()},
    **{name: (getattr(statement_jobs, name), sql) for name, sql in statement_jobs.RESULT_LINE_SQL.items()},
    "investment_statement": (statement_jobs.investment_statement, statement_jobs.INVESTMENT_STATEMENT_SQL),
    "result_items_statement": (statement_jobs.result_items_statement, statement_jobs.RESULT_ITEMS_STATEMENT_SQL),
    "pnl_statement": (statement_jobs.pnl_statement, statement_jobs.PNL_STATEMENT_SQL),
    "account_hierarchy_rollup": (statement_jobs.account_hierarchy_rollup,
                                 statement_jobs.ACCOUNT_HIERARCHY_ROLLUP_SQL),
    "activity_rollup": (statement_jobs.activity_rollup, statement_jobs.ACTIVITY_ROLLUP_SQL),
    "count_values": (statement_jobs.count_values, statement_jobs.COUNT_VALUES_SQL),
    **{name: (getattr(period_jobs, name), sql) for name, sql in period_jobs.ACCOUNT_ITEM_SQL.items()},
    "average_over_cost_centres": (period_jobs.average_over_cost_centres, period_jobs.AVERAGE_OVER_COST_CENTRES_SQL),
    "average_year_to_date": (period_jobs.average_year_to_date, period_jobs.AVERAGE_YEAR_TO_DATE_SQL),
    "actual_vs_budget_monthly": (period_jobs.actual_vs_budget_monthly, period_jobs.ACTUAL_VS_BUDGET_MONTHLY_SQL),
    "drill_across_floor_area": (period_jobs.drill_across_floor_area, period_jobs.DRILL_ACROSS_FLOOR_AREA_SQL),
    "cost_per_square_metre": (period_jobs.cost_per_square_metre, period_jobs.COST_PER_SQUARE_METRE_SQL),
    "budget_version_comparison": (period_jobs.budget_version_comparison, period_jobs.BUDGET_VERSION_COMPARISON_SQL),
    "employee_month_periods": (workforce_jobs.employee_month_periods, workforce_jobs.EMPLOYEE_MONTH_PERIODS_SQL),
    "fte_with_contract_periods": (workforce_jobs.fte_with_contract_periods,
                                  workforce_jobs.FTE_WITH_CONTRACT_PERIODS_SQL),
    "join_employment": (workforce_jobs.join_employment, workforce_jobs.JOIN_EMPLOYMENT_SQL),
    "expand_to_months": (workforce_jobs.expand_to_months, workforce_jobs.EXPAND_TO_MONTHS_SQL),
    "intersect_intervals": (workforce_jobs.intersect_intervals, workforce_jobs.INTERSECT_INTERVALS_SQL),
    "closed_month_labels": (calendar_jobs.closed_month_labels, calendar_jobs.CLOSED_MONTH_LABELS_SQL),
    "period_bounds": (calendar_jobs.period_bounds, calendar_jobs.PERIOD_BOUNDS_SQL),
    "calendar_weeks": (calendar_jobs.calendar_weeks, calendar_jobs.CALENDAR_WEEKS_SQL),
    "month_spine": (calendar_jobs.month_spine, calendar_jobs.MONTH_SPINE_SQL),
    "sort_by_column": (calendar_jobs.sort_by_column, calendar_jobs.SORT_BY_COLUMN_SQL),
    "build_calendar": (calendar_jobs.build_calendar, calendar_jobs.BUILD_CALENDAR_SQL),
    "refresh_ledger": (ledger_jobs.refresh_ledger, ledger_jobs.REFRESH_LEDGER_SQL),
    "incremental_ledger_load": (ledger_jobs.incremental_ledger_load, ledger_jobs.INCREMENTAL_LEDGER_LOAD_SQL),
    "stage_budget": (ledger_jobs.stage_budget, ledger_jobs.STAGE_BUDGET_SQL),
    "ledger_amount_totals": (ledger_jobs.ledger_amount_totals, ledger_jobs.LEDGER_AMOUNT_TOTALS_SQL),
    "load_error_report": (ledger_jobs.load_error_report, ledger_jobs.LOAD_ERROR_REPORT_SQL),
    "load_freshness": (ledger_jobs.load_freshness, ledger_jobs.LOAD_FRESHNESS_SQL),
    "load_counterparties": (ledger_jobs.load_counterparties, ledger_jobs.LOAD_COUNTERPARTIES_SQL),
    "load_current_properties": (ledger_jobs.load_current_properties, ledger_jobs.LOAD_CURRENT_PROPERTIES_SQL),
    "load_customers": (ledger_jobs.load_customers, ledger_jobs.LOAD_CUSTOMERS_SQL),
    "account_pnl_mapping": (ledger_jobs.account_pnl_mapping, ledger_jobs.ACCOUNT_PNL_MAPPING_SQL),
    "reconcile_source_amounts": (ledger_jobs.reconcile_source_amounts, ledger_jobs.RECONCILE_SOURCE_AMOUNTS_SQL),
    "ledger_row_counts": (ledger_jobs.ledger_row_counts, ledger_jobs.LEDGER_ROW_COUNTS_SQL),
    "star_join_ledger": (lookup_jobs.star_join_ledger, lookup_jobs.STAR_JOIN_LEDGER_SQL),
    "cost_by_property": (lookup_jobs.cost_by_property, lookup_jobs.COST_BY_PROPERTY_SQL),
    "ledger_for_orders": (lookup_jobs.ledger_for_orders, lookup_jobs.LEDGER_FOR_ORDERS_SQL),
    "orders_for_ledger": (lookup_jobs.orders_for_ledger, lookup_jobs.ORDERS_FOR_LEDGER_SQL),
    "scale_report_values": (report_jobs.scale_report_values, report_jobs.SCALE_REPORT_VALUES_SQL),
    "positive_sign": (report_jobs.positive_sign, report_jobs.POSITIVE_SIGN_SQL),
    "voucher_balance_check": (check_jobs.voucher_balance_check, check_jobs.VOUCHER_BALANCE_CHECK_SQL),
    "late_postings": (check_jobs.late_postings, check_jobs.LATE_POSTINGS_SQL),
    "weekly_account_report": (period_jobs.weekly_account_report, period_jobs.WEEKLY_ACCOUNT_REPORT_SQL),
    "selected_dates_report": (period_jobs.selected_dates_report, period_jobs.SELECTED_DATES_REPORT_SQL),
    "contract_fte_check": (workforce_jobs.contract_fte_check, workforce_jobs.CONTRACT_FTE_CHECK_SQL),
    "income_statement_as_reported": (closing_jobs.income_statement_as_reported,
                                     closing_jobs.INCOME_STATEMENT_AS_REPORTED_SQL),
    "full_year_outlook": (closing_jobs.full_year_outlook, closing_jobs.FULL_YEAR_OUTLOOK_SQL),
    "general_ledger_listing": (closing_jobs.general_ledger_listing, closing_jobs.GENERAL_LEDGER_LISTING_SQL),
    "ledger_hierarchies": (closing_jobs.ledger_hierarchies, closing_jobs.LEDGER_HIERARCHIES_SQL),
    "property_benchmark": (closing_jobs.property_benchmark, closing_jobs.PROPERTY_BENCHMARK_SQL),
    "balance_sheet_monthly": (follow_up_jobs.balance_sheet_monthly, follow_up_jobs.BALANCE_SHEET_MONTHLY_SQL),
    "interim_report": (follow_up_jobs.interim_report, follow_up_jobs.INTERIM_REPORT_SQL),
    "investments_by_project": (follow_up_jobs.investments_by_project, follow_up_jobs.INVESTMENTS_BY_PROJECT_SQL),
    "order_follow_up": (follow_up_jobs.order_follow_up, follow_up_jobs.ORDER_FOLLOW_UP_SQL),
    "relationship_check": (follow_up_jobs.relationship_check, follow_up_jobs.RELATIONSHIP_CHECK_SQL),
    "segments_by_cost_centre": (follow_up_jobs.segments_by_cost_centre, follow_up_jobs.SEGMENTS_BY_COST_CENTRE_SQL),
    "staff_cost_per_fte": (follow_up_jobs.staff_cost_per_fte, follow_up_jobs.STAFF_COST_PER_FTE_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_by_folder, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    df = job(spark, base)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_by_folder(base).execute(sql).fetchall()
    assert_same_rows(actual, expected, df.columns)
