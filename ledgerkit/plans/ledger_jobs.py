"""Load jobs: the multi-scenario ledger, dimension loads and load checks."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import aggregates as A
from ledgerkit.operators import dimensions as dims
from ledgerkit.operators import ledger as L
from ledgerkit.plans.common import read_postings
from ledgerkit.sources.conform import to_money
from ledgerkit.sources.readers import read_table, table_path
from ledgerkit.sources.sinks import refresh_snapshot, table_location
from ledgerkit.streaming.arrivals import load_arrivals, monthly_arrivals


def build_stacked_ledger(spark: SparkSession, base_dir: str, with_orders: bool = True) -> DataFrame:
    """Actuals, budget, opening balances (and the order list) as one ledger."""
    return L.build_ledger(
        read_table(spark, base_dir, "ledger_postings"),
        read_table(spark, base_dir, "budget_lines"),
        read_table(spark, base_dir, "opening_balances"),
        read_table(spark, base_dir, "order_cases") if with_orders else None,
    )


def refresh_ledger(spark: SparkSession, base_dir: str, table: str = "ledger") -> DataFrame:
    """Rebuild the stored ledger from its four sources, partitioned by posting year.

    The write replaces the previous copy; the returned DataFrame reads the
    stored table. Rows of a year are brought together first, so that not every
    task writes a file for every year; adaptive execution splits large years.
    """
    ledger = build_stacked_ledger(spark, base_dir).withColumn("posting_year", F.year("posting_date"))
    ledger = ledger.hint("rebalance", F.col("posting_year"))
    return refresh_snapshot(ledger, table, partition_by=["posting_year"], columns=list(L.LEDGER_COLUMNS))


def incremental_ledger_load(spark: SparkSession, base_dir: str, table: str = "arriving_ledger") -> DataFrame:
    """Load the postings that have arrived since the last run, each voucher line once, and total them by month.

    Every source folder has its own tables under ``table``, so that loads of different sources don't mix.
    """
    folder = table_location(spark, f"{table}/{zlib.crc32(base_dir.rstrip('/').encode()):08x}")
    # A stream reads a folder or a pattern; an extract may be a single file, which only a pattern names.
    parent, name = table_path(base_dir, "ledger_postings").rsplit("/", 1)
    return monthly_arrivals(load_arrivals(spark, f"{parent}/{{{name}}}", folder))


def stage_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget rows staged for the ledger, versions kept."""
    return L.stage_budget(read_table(spark, base_dir, "budget_lines"))


def ledger_amount_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every amount of the stacked ledger summed per scenario and posting year."""
    ledger = build_stacked_ledger(spark, base_dir, with_orders=False)
    amounts = ["actual", "amount_t0", "budget_t0", "budget_t1", "budget_t2", "opening_balance"]
    out = A.sum_amounts(ledger.withColumn("year", F.year("posting_date")), amounts, ["typ", "year"])
    return out.select("typ", "year", *amounts, "row_count")


def load_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per converted source column, how many non-null values fail conversion and load as null."""
    ledger = read_table(spark, base_dir, "ledger_postings")
    parts = [
        A.conversion_failures(ledger, "ledger_postings", {
            "time_sk": "text_date", "company_sk": "whole_number", "followup_sk": "whole_number",
            "function_sk": "whole_number"}),
        A.conversion_failures(read_table(spark, base_dir, "order_cases"), "order_cases", {"time_sk": "text_date"}),
        A.conversion_failures(read_table(spark, base_dir, "budget_lines"), "budget_lines",
                              {"time_sk": "number_date"}),
        A.conversion_failures(read_table(spark, base_dir, "opening_balances"), "opening_balances",
                              {"time_sk": "number_date"}),
        A.conversion_failures(dims.members(read_table(spark, base_dir, "dim_members"), "counterparty"),
                              "dim_members", {"code": "text_long"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest import time of the posting source and its row count."""
    return A.load_freshness(read_table(spark, base_dir, "ledger_postings"))


def load_counterparties(spark: SparkSession, base_dir: str, table: str = "counterparty") -> DataFrame:
    """Counterparty dimension with numeric counterparty numbers, stored."""
    out = dims.load_counterparties(read_table(spark, base_dir, "dim_members"))
    return refresh_snapshot(out, table)


def load_current_properties(spark: SparkSession, base_dir: str, table: str = "property") -> DataFrame:
    """Current version of each property, stored."""
    return refresh_snapshot(dims.current_rows(read_table(spark, base_dir, "properties")), table)


def load_customers(spark: SparkSession, base_dir: str, table: str = "customer") -> DataFrame:
    """Customer dimension without empty customer numbers, stored."""
    return refresh_snapshot(dims.load_customers(read_table(spark, base_dir, "dim_members")), table)


def account_pnl_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account with its P&L row through its P&L group."""
    mapped = dims.account_pnl_mapping(read_table(spark, base_dir, "accounts"),
                                      read_table(spark, base_dir, "pnl_rows"))
    return mapped.select("account_sk", "account_no", "pnl_group", "pnl_descr", "row_index", "is_subtotal")


def reconcile_source_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual vs the warehouse match columns per posting month."""
    p = read_postings(spark, base_dir, extra=[to_money(F.col("match_dw")).alias("match_dw"),
                                              to_money(F.col("match_dw_ubw")).alias("match_dw_ubw")])
    return A.reconcile_source_amounts(p)


def ledger_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count measures: ledger rows per posting month; account, project and customer counts."""
    ledger = read_postings(spark, base_dir)
    per_month = A.count_rows(ledger, ["month"]).select(F.lit("ledger").alias("measure"), "month", "row_count")
    members = read_table(spark, base_dir, "dim_members")

    def total(df: DataFrame, name: str) -> DataFrame:
        return (A.count_rows(df).filter(F.col("row_count") > 0)
                .select(F.lit(name).alias("measure"), F.lit(None).cast("date").alias("month"), "row_count"))

    return (per_month
            .unionByName(total(read_table(spark, base_dir, "accounts"), "accounts"))
            .unionByName(total(dims.members(members, "project"), "projects"))
            .unionByName(total(dims.members(members, "customer"), "customers")))


# Reference SQL (DuckDB).
def _key_sql(col: str, double: bool = False) -> str:
    if double:
        return f"CASE WHEN {col} = round({col}) THEN TRY_CAST({col} AS BIGINT) END"
    return f"CAST({col} AS BIGINT)"


def _ledger_select_sql(source: str, typ: str, present: dict[str, str]) -> str:
    cols = []
    for name, dtype in L.LEDGER_TYPES.items():
        if name == "typ":
            cols.append(f"'{typ}' AS typ")
        elif name in present:
            cols.append(f"{present[name]} AS {name}")
        else:
            sql_type = {"string": "VARCHAR", "date": "DATE", "bigint": "BIGINT"}.get(dtype, "DECIMAL(18,2)")
            cols.append(f"CAST(NULL AS {sql_type}) AS {name}")
    return f"SELECT {', '.join(cols)} FROM {source}"


_KEYS = list(L.DIMENSION_KEYS)
_ACTUAL_COLS = {
    "posting_date": "CAST(posting_ts AS DATE)", "time_sk": "time_sk", "posting_period": "posting_period",
    "voucher_no": "voucher_no",
    **{k: _key_sql(k, k in ("company_sk", "followup_sk", "function_sk")) for k in _KEYS},
    **{a: f"TRY_CAST({a} AS DECIMAL(18,2))" for a in ("actual", "amount_t0", "amount_t1", "amount_t2",
                                                      "amount_proj_orig", "amount_proj_run", "match_dw",
                                                      "match_dw_ubw", "amount_orig")},
    "voucher_text": "voucher_text", "web_url": "web_url", "code_part_lg": "code_part_lg",
    "followup_code": "followup_code",
}
_BUDGET_COLS = {
    "posting_date": "CAST(posting_ts AS DATE)", "time_sk": "CAST(time_sk AS VARCHAR)",
    **{k: _key_sql(k) for k in _KEYS},
    **{a: f"TRY_CAST({a} AS DECIMAL(18,2))" for a in ("budget_t0", "budget_t1", "budget_t2")},
    "voucher_text": "voucher_text", "code_part_lg": "code_part_lg",
}
_OPENING_COLS = {
    "posting_date": "CAST(posting_ts AS DATE)", "time_sk": "CAST(time_sk AS VARCHAR)",
    **{k: _key_sql(k) for k in ("account_sk", "cost_centre_sk", "company_sk", "project_sk", "counterparty_sk",
                                "followup_sk")},
    "opening_balance": "TRY_CAST(opening_balance AS DECIMAL(18,2))", "voucher_text": "voucher_text",
}
_ORDER_COLS = {
    "posting_date": "CAST(registered_ts AS DATE)", "time_sk": "time_sk",
    **{k: _key_sql(k) for k in ("cost_centre_sk", "account_sk", "project_sk")},
    "order_amount": "TRY_CAST(order_amount AS DECIMAL(18,2))", "voucher_text": "case_no",
}

REFRESH_LEDGER_SQL = "\nUNION ALL\n".join([
    _ledger_select_sql("ledger_postings", L.ACTUAL, _ACTUAL_COLS),
    _ledger_select_sql("budget_lines", L.BUDGET, _BUDGET_COLS),
    _ledger_select_sql("opening_balances", L.OPENING_BALANCE, _OPENING_COLS),
    _ledger_select_sql("order_cases", L.ORDER_LIST, _ORDER_COLS),
])

STAGE_BUDGET_SQL = (
    "SELECT 'Budget' AS typ, time_sk, CAST(posting_ts AS DATE) AS posting_date, "
    + ", ".join(f"{k}" for k in _KEYS)
    + ", TRY_CAST(budget_t0 AS DECIMAL(18,2)) AS budget_t0, TRY_CAST(budget_t1 AS DECIMAL(18,2)) AS budget_t1, "
      "TRY_CAST(budget_t2 AS DECIMAL(18,2)) AS budget_t2, version, voucher_text, code_part_lg FROM budget_lines")

INCREMENTAL_LEDGER_LOAD_SQL = """
SELECT month, COUNT(*) AS lines, SUM(n) - COUNT(*) AS copies, SUM(actual) AS actual, MAX(created_ts) AS last_created
FROM (SELECT CAST(date_trunc('month', any_value(posting_ts)) AS DATE) AS month, COUNT(*) AS n,
             CAST(any_value(actual) AS DECIMAL(18,2)) AS actual, any_value(created_ts) AS created_ts
      FROM ledger_postings GROUP BY voucher_no, seq_no)
GROUP BY month
"""

LEDGER_AMOUNT_TOTALS_SQL = f"""
WITH l AS ({_ledger_select_sql("ledger_postings", L.ACTUAL, _ACTUAL_COLS)}
           UNION ALL {_ledger_select_sql("budget_lines", L.BUDGET, _BUDGET_COLS)}
           UNION ALL {_ledger_select_sql("opening_balances", L.OPENING_BALANCE, _OPENING_COLS)})
SELECT typ, CAST(year(posting_date) AS INTEGER) AS year,
  CAST(SUM(actual) AS DECIMAL(28,2)), CAST(SUM(amount_t0) AS DECIMAL(28,2)), CAST(SUM(budget_t0) AS DECIMAL(28,2)),
  CAST(SUM(budget_t1) AS DECIMAL(28,2)), CAST(SUM(budget_t2) AS DECIMAL(28,2)),
  CAST(SUM(opening_balance) AS DECIMAL(28,2)), count(*) AS row_count
FROM l GROUP BY 1, 2
"""

LOAD_ERROR_REPORT_SQL = """
SELECT 'ledger_postings' AS table_name, 'time_sk' AS column_name, count(time_sk) AS values_checked,
       count_if(time_sk IS NOT NULL AND try_strptime(time_sk, '%Y%m%d') IS NULL) AS values_failed FROM ledger_postings
UNION ALL SELECT 'ledger_postings', 'company_sk', count(company_sk),
       count_if(company_sk IS NOT NULL AND (company_sk <> round(company_sk) OR TRY_CAST(company_sk AS BIGINT) IS NULL))
  FROM ledger_postings
UNION ALL SELECT 'ledger_postings', 'followup_sk', count(followup_sk),
       count_if(followup_sk IS NOT NULL AND (followup_sk <> round(followup_sk) OR TRY_CAST(followup_sk AS BIGINT) IS NULL))
  FROM ledger_postings
UNION ALL SELECT 'ledger_postings', 'function_sk', count(function_sk),
       count_if(function_sk IS NOT NULL AND (function_sk <> round(function_sk) OR TRY_CAST(function_sk AS BIGINT) IS NULL))
  FROM ledger_postings
UNION ALL SELECT 'order_cases', 'time_sk', count(time_sk),
       count_if(time_sk IS NOT NULL AND try_strptime(time_sk, '%Y%m%d') IS NULL) FROM order_cases
UNION ALL SELECT 'budget_lines', 'time_sk', count(time_sk),
       count_if(time_sk IS NOT NULL AND try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') IS NULL) FROM budget_lines
UNION ALL SELECT 'opening_balances', 'time_sk', count(time_sk),
       count_if(time_sk IS NOT NULL AND try_strptime(CAST(time_sk AS VARCHAR), '%Y%m%d') IS NULL) FROM opening_balances
UNION ALL SELECT 'dim_members', 'code', count(code),
       count_if(code IS NOT NULL AND TRY_CAST(trim(code) AS BIGINT) IS NULL) FROM dim_members
  WHERE dimension = 'counterparty'
"""

LOAD_FRESHNESS_SQL = "SELECT max(created_ts) AS latest_import, count(*) AS rows_loaded FROM ledger_postings"

LOAD_COUNTERPARTIES_SQL = """
SELECT member_sk AS counterparty_sk, TRY_CAST(trim(code) AS BIGINT) AS counterparty_no, name AS counterparty_name,
       label AS counterparty_label, elimination_level, bas_mgmt, bas_mgmt_ext, bas_2998, bas_au, bas_ops
FROM dim_members WHERE dimension = 'counterparty'
"""

LOAD_CURRENT_PROPERTIES_SQL = "SELECT * FROM properties WHERE current_row = 1"

LOAD_CUSTOMERS_SQL = """
SELECT member_sk AS customer_sk, code AS customer_no, name AS customer_name, label AS customer_label, created_ts,
       modified_ts
FROM dim_members WHERE dimension = 'customer' AND (code IS NULL OR code <> '')
"""

ACCOUNT_PNL_MAPPING_SQL = """
SELECT a.account_sk, a.account_no, a.pnl_group, r.pnl_descr, r.row_index, r.is_subtotal
FROM accounts a LEFT JOIN pnl_rows r ON lower(r.pnl_descr) = lower(a.pnl_group)
"""

RECONCILE_SOURCE_AMOUNTS_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month,
                  CAST(actual AS DECIMAL(18,2)) AS a, CAST(match_dw AS DECIMAL(18,2)) AS m1,
                  CAST(match_dw_ubw AS DECIMAL(18,2)) AS m2
           FROM ledger_postings WHERE posting_ts IS NOT NULL),
s AS (SELECT month, SUM(a) AS a, SUM(m1) AS m1, SUM(m2) AS m2,
             count_if(m1 IS NULL OR m1 <> a) AS unmatched FROM p GROUP BY month)
SELECT month, CAST(a AS DECIMAL(28,2)), CAST(m1 AS DECIMAL(28,2)), CAST(m2 AS DECIMAL(28,2)),
       CAST(a - m1 AS DECIMAL(29,2)), CAST(a - m2 AS DECIMAL(29,2)), unmatched
FROM s
"""

LEDGER_ROW_COUNTS_SQL = """
SELECT 'ledger' AS measure, CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE) AS month, count(*) AS row_count
FROM ledger_postings GROUP BY 2
UNION ALL SELECT 'accounts', NULL, count(*) FROM accounts HAVING count(*) > 0
UNION ALL SELECT 'projects', NULL, count(*) FROM dim_members WHERE dimension = 'project' HAVING count(*) > 0
UNION ALL SELECT 'customers', NULL, count(*) FROM dim_members WHERE dimension = 'customer' HAVING count(*) > 0
"""
