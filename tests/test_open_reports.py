"""Reports without a fixed output, checked against brute-force results, and the JDBC source."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators import statements as ST
from ledgerkit.plans import report_jobs, statement_jobs
from ledgerkit.plans.common import ATTRIBUTED_POSTINGS_SQL, CALENDAR_MONTHS_SQL
from ledgerkit.plans.segment_jobs import SEGMENT_RULES_SQL
from ledgerkit.sources.readers import scan_jdbc
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ("sf0.01", "odd")


def _stacked_attributed_sql() -> str:
    """The segment attribute query, applied to actual and budget rows alike."""
    body = ATTRIBUTED_POSTINGS_SQL.split("ap AS (", 1)[1].rsplit(")", 1)[0]
    body = body.replace("SELECT CAST(l.actual AS DECIMAL(18,2)) AS amount,",
                        "SELECT l.measure, l.amount,")
    body = body.replace("FROM ledger_postings l", "FROM stacked l")
    stacked = """
stacked AS (
  SELECT 'Utfall' AS measure, CAST(actual AS DECIMAL(18,2)) AS amount, posting_ts, account_sk, cost_centre_sk,
         followup_sk, project_sk, counterparty_sk, voucher_type_sk, activity_sk, function_sk FROM ledger_postings
  UNION ALL
  SELECT 'Budget', CAST(budget_t0 AS DECIMAL(18,2)), posting_ts, account_sk, cost_centre_sk,
         CAST(followup_sk AS DOUBLE), project_sk, counterparty_sk, voucher_type_sk, activity_sk,
         CAST(function_sk AS DOUBLE) FROM budget_lines)"""
    return f"{stacked}, ap AS ({body})"


def ledger_report_sql() -> str:
    ops, mgmt = SEGMENT_RULES_SQL["segment_operations"], SEGMENT_RULES_SQL["segment_management"]
    return f"""
WITH {CALENDAR_MONTHS_SQL}, {_stacked_attributed_sql()},
tagged AS (SELECT measure, 'total' AS segment, amount, posting_date AS d FROM ap
           UNION ALL SELECT measure, 'segment_operations', amount, posting_date FROM ap WHERE {ops}
           UNION ALL SELECT measure, 'segment_management', amount, posting_date FROM ap WHERE {mgmt}),
grid AS (SELECT c.measure, c.segment, m.m FROM (SELECT DISTINCT measure, segment FROM tagged) c, cal_months m),
sums AS (
  SELECT g.measure, g.segment, g.m,
    SUM(CASE WHEN t.d BETWEEN g.m AND last_day(g.m) THEN t.amount END) AS cur,
    SUM(CASE WHEN t.d BETWEEN make_date(year(g.m), 1, 1) AND last_day(g.m) THEN t.amount END) AS ytd,
    SUM(CASE WHEN t.d BETWEEN g.m - INTERVAL 12 MONTH AND last_day(g.m - INTERVAL 12 MONTH) THEN t.amount END) AS py
  FROM grid g JOIN tagged t ON t.measure = g.measure AND t.segment = g.segment
    AND t.d BETWEEN make_date(year(g.m) - 1, 1, 1) AND last_day(g.m)
  GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT m, measure, segment, 'period_value' AS item, abs(cur) / 1000 AS value FROM sums
  UNION ALL SELECT m, measure, segment, 'year_to_date', abs(ytd) / 1000 FROM sums
  UNION ALL SELECT m, measure, segment, 'previous_year', abs(py) / 1000 FROM sums
  UNION ALL SELECT m, measure, segment, 'yoy_percent',
    CASE WHEN cur > 0 AND py > 0 THEN abs(CAST(cur - py AS DOUBLE) / CAST(py AS DOUBLE)) END FROM sums)
WHERE value IS NOT NULL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_report_matches_brute_force(spark, duck_by_folder, folder):
    base = data_dir(folder)
    df = report_jobs.ledger_report(spark, base)
    rows = [tuple(r) for r in df.select("month", "measure", "segment", "item", "value").collect()]
    actual = [r for r in rows if r[2] == "total" or r[2].startswith("segment_")]
    follow_up = report_jobs.statement_follow_up(spark, base).where("statement = 'investment' and ytd is not null").collect()
    names = {"actual": "Utfall", "budget": "Budget"}
    assert_same_rows([r for r in rows if r not in actual and r[3] == "year_to_date"],
                     [(r["month"], names[r["measure"]], r["line"], "year_to_date", abs(r["ytd"]) / 1000) for r in follow_up])
    expected = duck_by_folder(base).execute(ledger_report_sql()).fetchall()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_lines_add_terms_after_time(spark, duck_by_folder, folder):
    """Monthly sums of every term, added over months and then over terms in plain Python."""
    base, con, terms = data_dir(folder), duck_by_folder(data_dir(folder)), {}
    for sql in (statement_jobs._INVESTMENT_TERMS_SQL, statement_jobs._RESULT_TERMS_SQL):
        sql = sql.replace("SELECT month", "SELECT measure, month").replace("GROUP BY month", "GROUP BY measure, month")
        found = con.execute(f"WITH {_stacked_attributed_sql()}, {sql} SELECT * FROM terms WHERE month IS NOT NULL")
        names = [c[0] for c in found.description]
        for measure, month, *values in found.fetchall():
            terms.update({(measure, name, month.year * 12 + month.month - 1): v for name, v in zip(names[2:], values)})
    months = [r[0] for r in con.execute(f"WITH {CALENDAR_MONTHS_SQL} SELECT m FROM cal_months").fetchall()]
    pinned = {"regular", "abortive", "capitalised_pm", "abortive_expense"}

    def figure(measure, line, first, last):
        total = Decimal(0) if line.never_blank else None
        for term, sign in line.terms:
            source = "Utfall" if measure == "actual" or term in pinned else "Budget"
            parts = [v for m in range(first, last + 1) if (v := terms.get((source, term, m))) is not None]
            if parts:
                total = (total or 0) + sign * sum(parts)
        return total

    want = []
    for measure in ("actual", "budget"):
        for statement, lines in (("investment", ST.INVESTMENT_LINES), ("result_items", ST.RESULT_LINES)):
            for line in lines:
                for month in months:
                    m, january = month.year * 12 + month.month - 1, month.year * 12
                    figures = [figure(measure, line, *span)
                               for span in ((m, m), (january, m), (m - 12, m - 12), (january - 12, m - 12))]
                    if any(x is not None for x in figures):
                        want.append((measure, statement, line.line_no, line.name, month, *figures, 1 if line.is_total else None))
    assert_same_rows([tuple(r) for r in report_jobs.statement_follow_up(spark, base).collect()], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_measures_shows_only_the_chosen_measures(spark, duck_by_folder, folder):
    base = data_dir(folder)
    df = report_jobs.select_measures(spark, base, choice="Utfall mot budget")
    rows = df.collect()
    assert {r["measure"] for r in rows} <= {"Utfall", "Budget", "Utfall - Budget"}
    assert {r["choice"] for r in rows} == {"Utfall mot budget"}
    sql = f"""
    WITH {CALENDAR_MONTHS_SQL},
    s AS (SELECT CAST(posting_ts AS DATE) AS d, CAST(actual AS DECIMAL(18,2)) AS a, CAST(NULL AS DECIMAL(18,2)) AS b
          FROM ledger_postings
          UNION ALL SELECT CAST(posting_ts AS DATE), NULL, CAST(budget_t0 AS DECIMAL(18,2)) FROM budget_lines
          UNION ALL SELECT CAST(posting_ts AS DATE), NULL, NULL FROM opening_balances),
    m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, SUM(a) AS a, SUM(b) AS b,
                 CASE WHEN count(a) + count(b) > 0 THEN coalesce(SUM(a), 0) - coalesce(SUM(b), 0) END AS diff
          FROM s WHERE d IS NOT NULL GROUP BY 1)
    SELECT * FROM (
      SELECT month, 'Utfall' AS measure, a AS value FROM m
      UNION ALL SELECT month, 'Budget', b FROM m
      UNION ALL SELECT month, 'Utfall - Budget', diff FROM m)
    WHERE value IS NOT NULL AND month IN (SELECT m FROM cal_months)
    """
    expected = duck_by_folder(base).execute(sql).fetchall()
    assert_same_rows([(r["month"], r["measure"], r["value"]) for r in rows], expected)


def _swedish(value: Decimal, decimals: int) -> str:
    text = f"{value:,.{decimals}f}"
    return text.replace(",", "\u00a0").replace(".", ",")


def test_format_values_renders_swedish_numbers(spark, duck_by_folder):
    base = data_dir("sf0.01")
    rows = {r["month"]: r for r in report_jobs.format_values(spark, base).collect()}
    totals = duck_by_folder(base).execute(
        "SELECT CAST(date_trunc('month', CAST(posting_ts AS DATE)) AS DATE), "
        "SUM(CAST(actual AS DECIMAL(18,2))) FROM ledger_postings WHERE posting_ts IS NOT NULL GROUP BY 1").fetchall()
    assert totals
    for month, total in totals:
        row = rows[month]
        if total is None:
            assert row["value_text"] is None
            continue
        assert row["value_text"] == _swedish(total, 0)
        assert row["value_text_2"] == _swedish(total, 2)
        assert row["month_text"] == month.strftime("%Y-%m")


def test_scan_jdbc_reads_in_parallel_ranges(spark):
    # An in-process embedded database: no server and no port.
    url = "jdbc:derby:memory:ledgerkit_scan;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    source = spark.range(0, 1000).select(F.col("id").alias("VOUCHER_NO"), (F.col("id") * 2).alias("AMOUNT"))
    source.write.jdbc(url, "POSTINGS", mode="overwrite", properties=props)
    back = scan_jdbc(spark, url, "POSTINGS", partition_column="VOUCHER_NO", lower_bound=0, upper_bound=1000,
                     num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 1000
    assert back.agg(F.sum("AMOUNT")).collect()[0][0] == 999 * 1000


def test_segment_rule_replaces_the_callers_filter_on_its_columns(spark):
    import datetime as dt

    from ledgerkit.functions.blanks import eq
    from ledgerkit.operators import report as R
    from ledgerkit.operators.dimensions import Dimensions
    from ledgerkit.operators.segments import SEGMENTS_BY_NAME, segment_attributes
    from ledgerkit.plans.ledger_jobs import build_stacked_ledger

    base = data_dir("sf0.001")
    ops = SEGMENTS_BY_NAME["segment_operations"]
    ledger = Dimensions.read(spark, base).attach(build_stacked_ledger(spark, base, with_orders=False),
                                                 segment_attributes([ops]))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(dt.date(2019, 1, 1)), F.lit(dt.date(2027, 12, 1)),
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def run(filters):
        out = R.ledger_report(ledger, {"Utfall": "actual"}, [None, ops], ["period_value"], months,
                              dt.date(2026, 10, 15), filters=filters)
        return {(r["segment"], r["month"]): r["value"] for r in out.collect()}

    plain = run(None)
    # The caller keeps one cost centre; the operations rule sets the cost centre itself.
    filtered = run({"cost_centre_code": eq("cost_centre_code", "2010")})
    seg = {k: v for k, v in plain.items() if k[0] == "segment_operations"}
    assert seg and seg == {k: v for k, v in filtered.items() if k[0] == "segment_operations"}
    totals = {k: v for k, v in filtered.items() if k[0] == "total"}
    assert totals != {k: v for k, v in plain.items() if k[0] == "total"}


def test_ledger_report_at_week_grain_agrees_with_the_daily_engine(spark):
    import datetime as dt

    from ledgerkit.operators import report as R
    from ledgerkit.operators.calendar import calendar_bounds, calendar_months, valid_dates
    from ledgerkit.operators.daily_periods import daily_period_items
    from ledgerkit.operators.ledger import ACTUAL
    from ledgerkit.plans.ledger_jobs import build_stacked_ledger
    from ledgerkit.sources.readers import read_table

    base = data_dir("sf0.001")
    as_of = dt.date(2026, 10, 15)
    months = calendar_months(calendar_bounds(valid_dates(read_table(spark, base, "ledger_postings"),
                                                         read_table(spark, base, "budget_lines"))))
    ledger = build_stacked_ledger(spark, base, with_orders=False)
    items = ["period_value", "year_to_date", "previous_year"]
    report = R.ledger_report(ledger, {"Utfall": "actual"}, [None], items, months, as_of, grain="week")
    got = {(r["month"], r["item"]): r["value"] for r in report.collect()}
    actuals = ledger.filter(F.col("typ") == ACTUAL).select("posting_date", F.col("actual").alias("amount"))
    direct = daily_period_items(actuals, [], items, months, as_of, grain="week")
    want = {(r["period_start"], i): r[i] for r in direct.collect() for i in items if r[i] is not None}
    assert got and got == {k: Decimal(v).quantize(Decimal("0.000001")) for k, v in want.items()}
