"""Month-end and year-end jobs: reported statement, outlook, listed ledger, parallel hierarchies, property comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum
from ledgerkit.operators import closing as C
from ledgerkit.operators.aggregates import parallel_hierarchies
from ledgerkit.operators.dimensions import Dimensions, current_rows, members
from ledgerkit.operators.joins import drill_across_floor_area
from ledgerkit.plans.common import ATTRIBUTED_POSTINGS_SQL, attributed_postings, read_postings
from ledgerkit.sources.conform import TOTAL, to_money
from ledgerkit.sources.readers import read_table

FIRST_MONTH, LAST_CLOSED_MONTH = dt.date(2019, 1, 1), dt.date(2026, 9, 1)
#: The forecast that holds after a month, by the month's number, and the yearly budget.
FORECASTS, BUDGET = {1: "Budget", 4: "Prognos T1", 8: "Prognos T2"}, "Budget"
#: Levels of the hierarchies that add up the same ledger.
HIERARCHIES = {
    "income_statement": ("account_rr_lev1_name", "account_rr_lev2_name", "account_rr_lev3_name"),
    "balance_sheet": ("account_br_lev1_name", "account2_no"),
    "cost_type": ("account_cost_type", "account_no"),
    "project": ("main_project", "project_code"),
}
PROPERTY_COST_GROUPS = ("driftkostnader", "underhållskostnader")


def _statement_postings(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    p = attributed_postings(spark, base_dir, ["account_sk"], ["pnl_row_index"], extra)
    return p.filter(F.col("month").isNotNull() & F.col("pnl_row_index").isNotNull()).withColumnRenamed("pnl_row_index", "row_index")


def income_statement_as_reported(spark: SparkSession, base_dir: str, first: dt.date = FIRST_MONTH,
                                 last: dt.date = LAST_CLOSED_MONTH) -> DataFrame:
    """The year-to-date income statement as it stood when each month closed, and what later postings changed."""
    return C.statement_as_reported(_statement_postings(spark, base_dir, ("created_ts",)),
                                   read_table(spark, base_dir, "pnl_rows"), first, last)


def full_year_outlook(spark: SparkSession, base_dir: str, first: dt.date = FIRST_MONTH,
                      last: dt.date = LAST_CLOSED_MONTH) -> DataFrame:
    """After every closed month: actuals so far and the current forecast for the rest, beside budget and last year."""
    plans = read_table(spark, base_dir, "budget_lines").select(
        "version", F.col("account_sk").cast("bigint").alias("account_sk"), F.trunc(F.to_date("posting_ts"), "month").alias("month"),
        to_money(F.col("budget_t0")).alias("amount"))
    plans = Dimensions.read(spark, base_dir).attach(plans, ["pnl_row_index"]).withColumnRenamed("pnl_row_index", "row_index")
    return C.full_year_outlook(_statement_postings(spark, base_dir), plans.filter("month is not null and row_index is not null"),
                               read_table(spark, base_dir, "pnl_rows"), FORECASTS, BUDGET, first, last)


def _opening_amounts(spark: SparkSession, base_dir: str, *keys: str) -> DataFrame:
    return read_table(spark, base_dir, "opening_balances").select(
        *[F.col(k).cast("bigint").alias(k) for k in keys], F.to_date("posting_ts").alias("posting_date"),
        to_money(F.col("opening_balance")).alias("amount"))


def general_ledger_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posting by account and date with the account's running balance from the year's opening balance."""
    p = read_postings(spark, base_dir, ["account_sk"], ["voucher_no", "seq_no", "voucher_text"])
    listed = C.ledger_listing(p.drop("month"), _opening_amounts(spark, base_dir, "account_sk"))
    named = Dimensions.read(spark, base_dir, with_pnl=False).attach(listed, ["account_no"])
    return named.select("account_sk", "year", F.col("line_no").cast("bigint").alias("line_no"), "account_no", "posting_date",
                        "voucher_no", "seq_no", "voucher_text", F.col("amount").alias("actual"), "opening_balance",
                        "running_balance")


def ledger_hierarchies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening balance, movement and balance per year along all account and project hierarchies."""
    keys = ["account_sk", "project_sk"]
    moved = read_postings(spark, base_dir, keys).select(*keys, "posting_date", F.col("amount").alias("movement"))
    opened = _opening_amounts(spark, base_dir, *keys).withColumnRenamed("amount", "opening_balance")
    values = ["opening_balance", "movement"]
    # Summed by key and year before the names are looked up.
    sums = (moved.unionByName(opened, allowMissingColumns=True).filter("posting_date is not null")
            .groupBy(*keys, F.year("posting_date").alias("year")).agg(*[F.sum(v).alias(v) for v in values]))
    names = dict.fromkeys(c for levels in HIERARCHIES.values() for c in levels if c != "main_project")
    named = Dimensions.read(spark, base_dir, with_pnl=False).attach(sums, [*names, "project_parent_code"])
    named = named.withColumn("main_project", F.coalesce("project_parent_code", "project_code"))
    out = parallel_hierarchies(named, HIERARCHIES, ["year"], values)
    balance = blank_sum(*[F.col(v) for v in values])
    return out.select("hierarchy", "year", "level", "member1", "member2", "member3", *[F.col(v).cast(TOTAL).alias(v) for v in values],
                      balance.cast("decimal(29,2)").alias("balance"))


def property_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each property's yearly operating and maintenance cost per square metre beside its district's average."""
    owned = members(read_table(spark, base_dir, "dim_members"), "cost_centre").select(
        F.col("member_sk").alias("cost_centre_sk"), "property_no")
    own = (current_rows(read_table(spark, base_dir, "properties")).groupBy("property_no")
           .agg(F.max_by(F.struct("property_name", "district"), "property_sk").alias("about")))
    p = attributed_postings(spark, base_dir, ["account_sk", "cost_centre_sk"], ["account_pnl_group"])
    cost = p.filter(F.lower("account_pnl_group").isin(*PROPERTY_COST_GROUPS)).select("cost_centre_sk", "month", "amount")
    monthly = drill_across_floor_area(cost, read_table(spark, base_dir, "floor_areas"))
    # The area of a year is the mean of the months that have one.
    yearly = (monthly.join(owned, "cost_centre_sk").groupBy("property_no", "month")
              .agg(F.sum("actual").alias("cost"), F.sum("area_sqm").alias("area_sqm"))
              .groupBy("property_no", F.year("month").alias("year"))
              .agg(F.sum("cost").cast(TOTAL).alias("cost"), F.avg("area_sqm").alias("area_sqm"))
              .filter("cost is not null or area_sqm is not null"))
    found = yearly.join(own, "property_no").select(
        "property_no", "year", "about.property_name", "about.district", "cost", "area_sqm",
        F.try_divide(F.col("cost").cast("double"), "area_sqm").alias("cost_per_sqm"))
    district = Window.partitionBy("district", "year")
    place = F.rank().over(district.orderBy(F.col("cost_per_sqm").desc_nulls_last()))
    return found.select("*", F.avg("cost_per_sqm").over(district).alias("district_average"),
                        F.count("cost_per_sqm").over(district).alias("members"),
                        F.when(F.col("cost_per_sqm").isNotNull(), place).alias("district_rank"))


# Reference SQL (DuckDB).
_STATEMENT_GRID_SQL = """
months AS (SELECT CAST(g.generate_series AS DATE) AS month
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS g),
grid AS (SELECT month, row_index, pnl_descr, is_subtotal FROM months, pnl_rows WHERE row_index IS NOT NULL),
covers AS (SELECT g.month, g.row_index, d.row_index AS detail
           FROM grid g JOIN pnl_rows d ON CASE WHEN g.is_subtotal = 1 THEN d.row_index < g.row_index AND d.is_subtotal <> 1
                                               ELSE d.row_index = g.row_index END)"""

INCOME_STATEMENT_AS_REPORTED_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL.replace("AS posting_date,", "AS posting_date, l.created_ts,", 1)}, {_STATEMENT_GRID_SQL},
sums AS (SELECT c.month, c.row_index, SUM(p.amount) AS current,
                SUM(p.amount) FILTER (p.created_ts < c.month + INTERVAL 1 MONTH + INTERVAL 10 DAY) AS reported,
                COUNT(*) FILTER (NOT p.created_ts < c.month + INTERVAL 1 MONTH + INTERVAL 10 DAY) AS late_rows
         FROM covers c JOIN ap p ON p.row_index = c.detail AND p.posting_date BETWEEN date_trunc('year', c.month) AND last_day(c.month)
         GROUP BY ALL)
SELECT g.month, g.row_index, g.pnl_descr, g.is_subtotal, reported, current,
       CASE WHEN reported IS NOT NULL OR current IS NOT NULL THEN coalesce(current, 0) - coalesce(reported, 0) END AS restated,
       coalesce(late_rows, 0) AS late_rows
FROM grid g LEFT JOIN sums USING (month, row_index)
"""

FULL_YEAR_OUTLOOK_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL}, {_STATEMENT_GRID_SQL},
plan AS (SELECT b.version, CAST(date_trunc('month', b.posting_ts) AS DATE) AS month, r.row_index,
                CAST(b.budget_t0 AS DECIMAL(18,2)) AS amount
         FROM budget_lines b JOIN accounts a USING (account_sk) JOIN pnl_rows r ON lower(r.pnl_descr) = lower(a.pnl_group)),
moved AS (SELECT month, row_index, SUM(amount) AS amount FROM ap GROUP BY ALL),
actual AS (SELECT c.month, c.row_index, SUM(m.amount) FILTER (year(m.month) = year(c.month) AND m.month <= c.month) AS closed,
                  SUM(m.amount) FILTER (year(m.month) = year(c.month) - 1) AS previous_year
           FROM covers c JOIN moved m ON m.row_index = c.detail GROUP BY ALL),
planned AS (SELECT c.month, c.row_index,
                   SUM(p.amount) FILTER (p.month > c.month AND p.version = CASE WHEN month(c.month) < 4 THEN 'Budget '
                     WHEN month(c.month) < 8 THEN 'Prognos T1 ' ELSE 'Prognos T2 ' END || year(c.month)) AS remaining,
                   SUM(p.amount) FILTER (p.version = 'Budget ' || year(c.month)) AS budget
            FROM covers c JOIN (SELECT version, month, row_index, SUM(amount) AS amount FROM plan GROUP BY ALL) p
              ON p.row_index = c.detail AND year(p.month) = year(c.month) GROUP BY ALL)
SELECT month, row_index, pnl_descr, is_subtotal, closed, remaining,
       CASE WHEN coalesce(closed, remaining) IS NOT NULL THEN coalesce(closed, 0) + coalesce(remaining, 0) END AS full_year, budget,
       CASE WHEN coalesce(closed, remaining, budget) IS NOT NULL
            THEN coalesce(closed, 0) + coalesce(remaining, 0) - coalesce(budget, 0) END AS diff, previous_year
FROM grid LEFT JOIN actual USING (month, row_index) LEFT JOIN planned USING (month, row_index)
"""

GENERAL_LEDGER_LISTING_SQL = """
WITH opened AS (SELECT account_sk, year(posting_ts) AS year, SUM(CAST(opening_balance AS DECIMAL(18,2))) AS amount
                FROM opening_balances GROUP BY ALL),
p AS (SELECT *, year(posting_ts) AS year, CAST(posting_ts AS DATE) AS day, CAST(actual AS DECIMAL(18,2)) AS amount
      FROM ledger_postings WHERE posting_ts IS NOT NULL)
SELECT p.account_sk, p.year, row_number() OVER w AS line_no, a.account_no, day, voucher_no, seq_no, voucher_text, p.amount,
       coalesce(o.amount, 0) AS opening_balance,
       coalesce(o.amount, 0) + SUM(coalesce(p.amount, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS running_balance
FROM p LEFT JOIN accounts a ON a.account_sk = p.account_sk
  LEFT JOIN opened o ON o.account_sk IS NOT DISTINCT FROM p.account_sk AND o.year = p.year
WINDOW w AS (PARTITION BY p.account_sk, p.year ORDER BY day, voucher_no, seq_no)
"""

LEDGER_HIERARCHIES_SQL = "WITH rows AS (" + " UNION ALL ".join(f"""
  SELECT l.account_sk, l.project_sk, year(l.posting_ts) AS year, {columns}
  FROM {table} l WHERE l.posting_ts IS NOT NULL""" for table, columns in (
    ("ledger_postings", "CAST(NULL AS DECIMAL(18,2)) AS opened, CAST(l.actual AS DECIMAL(18,2)) AS moved"),
    ("opening_balances", "CAST(l.opening_balance AS DECIMAL(18,2)), NULL"))) + """),
named AS (SELECT r.*, a.rr_lev1_name, a.rr_lev2_name, a.rr_lev3_name, a.br_lev1_name, CAST(a.account2_no AS VARCHAR) AS account2,
                 a.cost_type, CAST(a.account_no AS VARCHAR) AS account, coalesce(m.parent_code, m.code) AS main_project, m.code
          FROM rows r LEFT JOIN accounts a ON a.account_sk = r.account_sk
            LEFT JOIN dim_members m ON m.dimension = 'project' AND m.member_sk = r.project_sk)
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS hierarchy, year, {level} AS level, {', '.join([*columns[:level], *['NULL'] * (3 - level)])},
       SUM(opened) AS opening_balance, SUM(moved) AS movement, CASE WHEN coalesce(SUM(opened), SUM(moved)) IS NOT NULL
       THEN coalesce(SUM(opened), 0) + coalesce(SUM(moved), 0) END AS balance
FROM named GROUP BY {', '.join(['year', *columns[:level]])}""" for name, columns in (
    ("income_statement", ["rr_lev1_name", "rr_lev2_name", "rr_lev3_name"]), ("balance_sheet", ["br_lev1_name", "account2"]),
    ("cost_type", ["cost_type", "account"]), ("project", ["main_project", "code"])) for level in range(len(columns) + 1))

PROPERTY_BENCHMARK_SQL = """
WITH own AS (SELECT * FROM properties WHERE current_row = 1
             QUALIFY row_number() OVER (PARTITION BY property_no ORDER BY property_sk DESC) = 1),
centre AS (SELECT member_sk, property_no FROM dim_members WHERE dimension = 'cost_centre'),
cost AS (SELECT c.property_no, year(l.posting_ts) AS year, SUM(CAST(l.actual AS DECIMAL(18,2))) AS cost
         FROM ledger_postings l JOIN accounts a USING (account_sk) JOIN centre c ON c.member_sk = l.cost_centre_sk
         WHERE lower(a.pnl_group) IN ('driftkostnader', 'underhållskostnader') AND l.posting_ts IS NOT NULL GROUP BY ALL),
area AS (SELECT property_no, year, AVG(area) AS area_sqm
         FROM (SELECT c.property_no, f.time_sk // 10000 AS year, f.time_sk // 100 AS month, SUM(f.area_sqm) AS area
               FROM floor_areas f JOIN centre c ON c.member_sk = f.cost_centre_sk GROUP BY ALL) GROUP BY ALL),
found AS (SELECT o.property_no, year, o.property_name, o.district, cost, area_sqm,
                 CAST(cost AS DOUBLE) / nullif(area_sqm, 0) AS cost_per_sqm
          FROM (FROM cost FULL JOIN area USING (property_no, year)) JOIN own o USING (property_no)
          WHERE cost IS NOT NULL OR area_sqm IS NOT NULL)
SELECT *, (SELECT AVG(g.cost_per_sqm) FROM found g WHERE g.district IS NOT DISTINCT FROM f.district AND g.year = f.year),
  (SELECT COUNT(g.cost_per_sqm) FROM found g WHERE g.district IS NOT DISTINCT FROM f.district AND g.year = f.year),
  CASE WHEN cost_per_sqm IS NOT NULL THEN 1 + (SELECT COUNT(*) FROM found g WHERE g.district IS NOT DISTINCT FROM f.district
    AND g.year = f.year AND g.cost_per_sqm > f.cost_per_sqm) END
FROM found f
"""
