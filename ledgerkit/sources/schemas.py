"""Declared schemas of the source extracts, as the load jobs receive them.

Types are the source's own; conversion to the ledger's types happens in
``ledgerkit.sources.conform`` so that a value that does not convert becomes
null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DIMENSION_KEYS_LONG = (
    "account_sk BIGINT, cost_centre_sk BIGINT, company_sk BIGINT, kind_sk BIGINT, counterparty_sk BIGINT, "
    "segment_sk BIGINT, project_sk BIGINT, vat_code_sk BIGINT, vat_system_sk BIGINT, voucher_type_sk BIGINT, "
    "supplier_sk BIGINT, customer_sk BIGINT, followup_sk BIGINT, activity_sk BIGINT, function_sk BIGINT"
)

SOURCE_DDL: dict[str, str] = {
    "ledger_postings": (
        "voucher_no BIGINT, seq_no BIGINT, time_sk STRING, posting_ts TIMESTAMP_NTZ, posting_period BIGINT, "
        "transaction_ts TIMESTAMP_NTZ, created_ts TIMESTAMP_NTZ, account_sk BIGINT, cost_centre_sk BIGINT, "
        "company_sk DOUBLE, kind_sk BIGINT, counterparty_sk BIGINT, segment_sk BIGINT, project_sk BIGINT, "
        "vat_code_sk BIGINT, vat_system_sk BIGINT, voucher_type_sk BIGINT, supplier_sk BIGINT, activity_sk BIGINT, "
        "customer_sk BIGINT, followup_sk DOUBLE, function_sk DOUBLE, actual DOUBLE, amount_t0 DOUBLE, "
        "amount_t1 DOUBLE, amount_t2 DOUBLE, amount_proj_orig DOUBLE, amount_proj_run DOUBLE, match_dw DOUBLE, "
        "match_dw_ubw DOUBLE, amount_orig DOUBLE, voucher_text STRING, web_url STRING, code_part_lg STRING, "
        "followup_code STRING"
    ),
    "budget_lines": (
        "time_sk BIGINT, posting_ts TIMESTAMP_NTZ, account_sk BIGINT, cost_centre_sk BIGINT, company_sk BIGINT, "
        "kind_sk BIGINT, counterparty_sk BIGINT, segment_sk BIGINT, project_sk BIGINT, vat_code_sk BIGINT, "
        "vat_system_sk BIGINT, voucher_type_sk BIGINT, supplier_sk BIGINT, customer_sk BIGINT, followup_sk BIGINT, "
        "activity_sk BIGINT, function_sk BIGINT, budget DOUBLE, budget_t0 DOUBLE, budget_t1 DOUBLE, "
        "budget_t2 DOUBLE, budget_proj_orig DOUBLE, budget_proj_run DOUBLE, version STRING, voucher_text STRING, "
        "code_part_lg STRING, voucher_no BIGINT, seq_no BIGINT, transaction_ts TIMESTAMP_NTZ, "
        "created_ts TIMESTAMP_NTZ"
    ),
    "opening_balances": (
        "time_sk BIGINT, posting_ts TIMESTAMP_NTZ, account_sk BIGINT, cost_centre_sk BIGINT, company_sk BIGINT, "
        "project_sk BIGINT, counterparty_sk BIGINT, followup_sk BIGINT, opening_balance DOUBLE, "
        "voucher_text STRING"
    ),
    "order_cases": (
        "case_no STRING, registered_ts TIMESTAMP_NTZ, time_sk STRING, cost_centre_sk BIGINT, account_sk BIGINT, "
        "project_sk BIGINT, property_no STRING, status STRING, orderer_code STRING, description STRING, "
        "order_amount DOUBLE"
    ),
    "accounts": (
        "account_sk BIGINT, account_no BIGINT, account_name STRING, account_label STRING, account2_no BIGINT, "
        "account_type STRING, rr_lev1_id BIGINT, rr_lev1_name STRING, rr_lev2_id BIGINT, rr_lev2_name STRING, "
        "rr_lev3_id BIGINT, rr_lev3_name STRING, br_lev1_name STRING, pnl_group STRING, cost_type STRING, "
        "bas_mgmt BIGINT, bas_mgmt_ext BIGINT, bas_2998 BIGINT, bas_au BIGINT, bas_ops BIGINT, bas_lth BIGINT, "
        "bas_adm BIGINT"
    ),
    "pnl_rows": "pnl_descr STRING, row_index BIGINT, is_subtotal BIGINT",
    "dim_members": (
        "member_sk BIGINT, dimension STRING, code STRING, code2 STRING, name STRING, label STRING, "
        "parent_code STRING, adm_op_id STRING, property_no STRING, elimination_level BIGINT, bas_mgmt BIGINT, "
        "bas_mgmt_ext BIGINT, bas_2998 BIGINT, bas_au BIGINT, bas_ops BIGINT, status STRING, "
        "created_ts TIMESTAMP_NTZ, modified_ts TIMESTAMP_NTZ"
    ),
    "properties": (
        "property_sk BIGINT, property_no STRING, property_name STRING, address STRING, postal_code STRING, "
        "city STRING, district STRING, category STRING, latitude DOUBLE, longitude DOUBLE, "
        "coords_approved BOOLEAN, tax_value BIGINT, company_no BIGINT, current_row BIGINT, "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "floor_areas": (
        "time_sk BIGINT, cost_centre_sk BIGINT, segment_sk BIGINT, area_type STRING, area_sqm DOUBLE"
    ),
    "employments": (
        "employee_no STRING, hire_date DATE, leave_date DATE, employment_form STRING, changed_ts TIMESTAMP_NTZ"
    ),
    "work_times": (
        "employee_no STRING, work_from DATE, work_to DATE, employment_rate DOUBLE, weekly_hours DOUBLE, "
        "schedule_code STRING, changed_ts TIMESTAMP_NTZ"
    ),
    "fte_facts": (
        "employee_sk BIGINT, employee_no STRING, fact_date DATE, cost_centre STRING, fte DOUBLE, "
        "contract_from DATE, contract_to DATE, employment_form STRING, source STRING"
    ),
}

# The fifteen dimension keys every scenario of the ledger carries.
DIMENSION_KEYS: tuple[str, ...] = (
    "account_sk", "cost_centre_sk", "company_sk", "kind_sk", "counterparty_sk", "segment_sk", "project_sk",
    "vat_code_sk", "vat_system_sk", "voucher_type_sk", "supplier_sk", "activity_sk", "customer_sk",
    "followup_sk", "function_sk",
)


def source_schema(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(SOURCE_DDL[name])
