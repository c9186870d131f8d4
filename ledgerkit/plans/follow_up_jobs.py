"""Follow-up jobs: balances, interim reports, projects, orders, segments and staff by cost centre, and link checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import eq
from ledgerkit.operators import segments as S
from ledgerkit.operators import statements as ST
from ledgerkit.operators.balances import balance_changes, monthly_balances
from ledgerkit.operators.dimensions import checked_broadcasts, current_rows, members
from ledgerkit.operators.interim import interim_statement
from ledgerkit.operators.joins import order_balances
from ledgerkit.operators.links import key_counts, link_faults, link_key
from ledgerkit.plans.common import (ATTRIBUTED_POSTINGS_SQL, DEFAULT_AS_OF, attributed_postings, materialize,
                                    read_postings)
from ledgerkit.plans.segment_jobs import SEGMENT_RULES_SQL, segment_postings
from ledgerkit.sources.conform import TOTAL, to_money
from ledgerkit.sources.readers import read_table

BALANCE_SHEET = "br"
LINKED_TABLES = ("ledger_postings", "budget_lines", "opening_balances", "order_cases", "floor_areas")


def balance_sheet_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening balance, movement and closing balance of every balance account and month.

    A year that does not open where the last one closed shows the gap in January.
    """
    accounts = (read_table(spark, base_dir, "accounts").filter(F.lower("account_type") == BALANCE_SHEET)
                .select("account_sk", "account_no"))
    (own,) = checked_broadcasts([accounts.select("account_sk")])
    opening = read_table(spark, base_dir, "opening_balances").select(
        "account_sk", to_money(F.col("opening_balance")).alias("amount"), F.to_date("posting_ts").alias("posting_date"))
    moved = read_postings(spark, base_dir, keys=["account_sk"])
    changes = materialize(balance_changes(moved.join(own, "account_sk", "left_semi"),
                                          opening.join(own, "account_sk", "left_semi")))
    return monthly_balances(changes).join(accounts, "account_sk").select(
        "account_sk", "account_no", "month", "opening_balance", "movement", "closing_balance", "opening_gap")


def interim_report(spark: SparkSession, base_dir: str, first_year: int = 2019, last_year: int = 2027) -> DataFrame:
    """Quarterly, four-monthly and yearly income statement with year to date, a year earlier and growth."""
    p = attributed_postings(spark, base_dir, ["account_sk"], ["pnl_row_index"])
    monthly = (p.filter(F.col("month").isNotNull() & F.col("pnl_row_index").isNotNull())
               .groupBy("month", F.col("pnl_row_index").alias("row_index")).agg(F.sum("amount").alias("amount")))
    return interim_statement(monthly, read_table(spark, base_dir, "pnl_rows"), first_year, last_year)


def investments_by_project(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accrued investments up to the report date per project, per main project and in total."""
    p = attributed_postings(spark, base_dir, [*ST.INVESTMENT_KEYS, "project_sk"],
                            [*ST.INVESTMENT_ATTRIBUTES, "project_code", "project_parent_code", "project_status"])
    this_year = F.col("posting_date") >= F.lit(as_of.replace(month=1, day=1))
    sums = {n: F.when(t.rule(), F.col("amount")) for n, t in ST.INVESTMENT_TERMS.items()}
    sums |= {f"{n}_this_year": F.when(this_year, x) for n, x in sums.items()}
    # Members always have a status, so its absence marks a key without a member.
    project = F.when(F.col("project_status").isNotNull(), F.col("project_sk"))
    per_project = (p.filter(F.col("posting_date") <= F.lit(as_of))
                   .groupBy(project.alias("project_sk"), "project_code", "project_parent_code")
                   .agg(*[F.sum(x).alias(n) for n, x in sums.items()]))
    main, none = F.coalesce("project_parent_code", "project_code"), F.lit(None)
    levels = F.array(*[F.struct(F.lit(name).alias("level"), a.cast("string").alias("main_project_code"),
                                b.cast("bigint").alias("own_sk"), c.cast("string").alias("own_code"))
                       for name, a, b, c in (("project", main, F.col("project_sk"), F.col("project_code")),
                                             ("main_project", main, none, none), ("total", none, none, none))])
    keys = ["level", "main_project_code", "own_sk", "own_code"]
    totals = (per_project.select(*sums, F.inline(levels)).groupBy(*keys)
              .agg(*[F.sum(n).alias(n) for n in sums]))
    lines = {line.name: line for line in ST.INVESTMENT_LINES}
    net = lines["investments_net"]
    shown = {n: lines[n] for n in ("investments", "investments_gross", "investments_net")}
    shown["net_this_year"] = ST.Line(net.line_no, net.name, tuple((f"{t}_this_year", sign) for t, sign in net.terms))
    out = totals.select("level", "main_project_code", F.col("own_sk").alias("project_sk"),
                        F.col("own_code").alias("project_code"), *[ST.line_value(x).alias(n) for n, x in shown.items()])
    return out.filter(F.coalesce(*shown).isNotNull())


def order_follow_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order case with its latest status, ordered amount, amount posted against it and what remains."""
    return order_balances(read_table(spark, base_dir, "order_cases"),
                          read_postings(spark, base_dir, extra=["voucher_text"]))


def relationship_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a key and rows that point to a missing member, for every link between the extracts."""
    dim_members, accounts = read_table(spark, base_dir, "dim_members"), read_table(spark, base_dir, "accounts")
    layout, properties = read_table(spark, base_dir, "pnl_rows"), read_table(spark, base_dir, "properties")
    counts = key_counts(accounts, "accounts", {"pnl_group": ("pnl row", F.lower("pnl_group"))}).unionByName(
        key_counts(members(dim_members, "cost_centre"), "dim_members", {"property_no": ("property", F.col("property_no"))}))
    for name in LINKED_TABLES:
        table = read_table(spark, base_dir, name)
        keys = [c for c in table.columns if c.endswith("_sk") and c != "time_sk"]
        counts = counts.unionByName(key_counts(table, name, {c: (c.removesuffix("_sk"), link_key(table, c)) for c in keys}))
    targets = (dim_members.select(F.col("dimension").alias("kind"), F.col("member_sk").cast("string").alias("key"))
               .filter("kind != 'account'")
               .unionByName(accounts.select(F.lit("account").alias("kind"), F.col("account_sk").cast("string").alias("key")))
               .unionByName(layout.select(F.lit("pnl row").alias("kind"), F.lower("pnl_descr").alias("key")))
               .unionByName(current_rows(properties).select(F.lit("property").alias("kind"), F.col("property_no").alias("key"))))
    return link_faults(counts, targets)


def segments_by_cost_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting segments by cost centre and year.

    A segment whose rule tests the cost centre's code replaces the grouping
    by that code, so its value for the year stands on every code.
    """
    p = segment_postings(spark, base_dir, S.SEGMENTS, ["cost_centre_code"]).filter(F.col("month").isNotNull())
    figures = F.array(*[F.struct(F.lit(s.name).alias("segment"), F.col(f"v{i}").alias("value"), F.col(f"n{i}").alias("n"))
                        for i, s in enumerate(S.SEGMENTS)])
    groups = materialize(p.groupBy(F.year("month").alias("year"), "cost_centre_code").agg(*[
        f(F.when(s.rule(), x)).alias(f"{n}{i}") for i, s in enumerate(S.SEGMENTS)
        for f, x, n in ((F.sum, F.col("amount"), "v"), (F.count, F.lit(1), "n"))]))
    replacing = [s.name for s in S.SEGMENTS if "cost_centre_code" in s.attributes]
    found = groups.select("year", "cost_centre_code", F.inline(figures)).filter("n > 0")
    own = found.filter(~F.col("segment").isin(replacing)).select("segment", "year", "cost_centre_code", "value")
    # A few segments and years: they reach the codes as one array.
    whole = (found.filter(F.col("segment").isin(replacing)).groupBy("segment", "year").agg(F.sum("value").alias("value"))
             .select(F.collect_list(F.struct("segment", "year", "value"))).scalar())
    codes = (members(read_table(spark, base_dir, "dim_members"), "cost_centre").select(F.col("code").alias("cost_centre_code"))
             .filter("cost_centre_code is not null")
             .unionByName(groups.select("cost_centre_code").filter("cost_centre_code is null")).distinct())
    repeated = codes.withColumn("_whole", whole).select("cost_centre_code", F.inline("_whole"))
    return own.unionByName(repeated).withColumn("value", F.col("value").cast(TOTAL))


def staff_cost_per_fte(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff cost per full-time equivalent by cost centre and month."""
    p = attributed_postings(spark, base_dir, ["account_sk", "cost_centre_sk"], ["account_rr_lev1_name", "cost_centre_code"])
    keys = ["cost_centre_code", "month"]
    staff = p.filter(eq("account_rr_lev1_name", ST.STAFF_COST_GROUP) & F.col("month").isNotNull()).select(*keys, "amount")
    time = read_table(spark, base_dir, "fte_facts").select(
        F.col("cost_centre").alias("cost_centre_code"), F.trunc("fact_date", "month").alias("month"), "fte")
    out = (staff.unionByName(time.filter(F.col("month").isNotNull()), allowMissingColumns=True).groupBy(*keys)
           .agg(F.sum("amount").cast(TOTAL).alias("staff_cost"), F.sum("fte").alias("fte")))
    return out.withColumn("cost_per_fte", F.try_divide(F.col("staff_cost").cast("double"), "fte"))


# Reference SQL (DuckDB).
BALANCE_SHEET_MONTHLY_SQL = """
WITH br AS (SELECT account_sk, account_no FROM accounts WHERE lower(account_type) = 'br'),
o AS (SELECT account_sk, year(posting_ts) AS y, CAST(opening_balance AS DECIMAL(18,2)) AS v
      FROM opening_balances JOIN br USING (account_sk) WHERE posting_ts IS NOT NULL),
p AS (SELECT account_sk, CAST(posting_ts AS DATE) AS d, CAST(actual AS DECIMAL(18,2)) AS v
      FROM ledger_postings JOIN br USING (account_sk) WHERE posting_ts IS NOT NULL),
seen AS (SELECT account_sk, y FROM o UNION SELECT account_sk, year(d) FROM p),
grid AS (SELECT s.account_sk, s.y0, y.range AS y, make_date(CAST(y.range AS INTEGER), CAST(m.range AS INTEGER), 1) AS month
         FROM (SELECT account_sk, min(y) AS y0 FROM seen GROUP BY 1) s,
              range((SELECT min(y) FROM seen), (SELECT max(y) + 1 FROM seen)) y, range(1, 13) m WHERE y.range >= s.y0),
opened AS (SELECT account_sk, y, SUM(v) AS v FROM o GROUP BY 1, 2),
moved AS (SELECT account_sk, CAST(date_trunc('month', d) AS DATE) AS month, SUM(v) AS v FROM p GROUP BY 1, 2),
totals AS (SELECT account_sk, year(d) AS y, SUM(v) AS v FROM p GROUP BY 1, 2)
SELECT g.account_sk, br.account_no, g.month, coalesce(o1.v, 0), coalesce(m1.v, 0),
       coalesce(o1.v, 0) + coalesce((SELECT SUM(m2.v) FROM moved m2 WHERE m2.account_sk = g.account_sk
                                     AND year(m2.month) = g.y AND m2.month <= g.month), 0),
       CASE WHEN month(g.month) = 1 AND g.y > g.y0
            THEN coalesce(o1.v, 0) - coalesce(o0.v, 0) - coalesce(t0.v, 0) END
FROM grid g JOIN br USING (account_sk)
LEFT JOIN opened o1 ON o1.account_sk = g.account_sk AND o1.y = g.y
LEFT JOIN opened o0 ON o0.account_sk = g.account_sk AND o0.y = g.y - 1
LEFT JOIN totals t0 ON t0.account_sk = g.account_sk AND t0.y = g.y - 1
LEFT JOIN moved m1 ON m1.account_sk = g.account_sk AND m1.month = g.month
"""

INTERIM_REPORT_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL},
periods AS (SELECT grain, make_date(CAST(y.range AS INTEGER), CAST(m.range AS INTEGER), 1) AS s, n
            FROM (VALUES ('quarter', 3), ('tertial', 4), ('year', 12)) g(grain, n), range(2019, 2028) y, range(1, 13) m
            WHERE (m.range - 1) % n = 0),
spans AS (SELECT grain, s, CAST(s + to_months(n) AS DATE) AS e, make_date(year(s), 1, 1) AS y FROM periods),
sums AS (
  SELECT grain, s, r.row_index, r.pnl_descr, r.is_subtotal,
    SUM(amount) FILTER (posting_date >= s AND posting_date < e) AS a,
    SUM(amount) FILTER (posting_date >= y AND posting_date < e) AS b,
    SUM(amount) FILTER (posting_date >= s - INTERVAL 1 YEAR AND posting_date < e - INTERVAL 1 YEAR) AS c,
    SUM(amount) FILTER (posting_date >= y - INTERVAL 1 YEAR AND posting_date < e - INTERVAL 1 YEAR) AS d
  FROM spans, pnl_rows r
  LEFT JOIN (SELECT ap.posting_date, ap.amount, q.row_index AS own, q.is_subtotal AS own_subtotal
             FROM ap JOIN pnl_rows q ON q.row_index = ap.row_index) p
    ON CASE WHEN r.is_subtotal = 1 THEN own < r.row_index AND own_subtotal <> 1 ELSE own = r.row_index END
  GROUP BY ALL)
SELECT grain, s, row_index, pnl_descr, is_subtotal, a, b, c, d,
       CASE WHEN a > 0 AND c > 0 THEN CAST(a - c AS DOUBLE) / CAST(c AS DOUBLE) END FROM sums
"""

ORDER_FOLLOW_UP_SQL = """
WITH o AS (SELECT upper(case_no) AS case_no, CAST(order_amount AS DECIMAL(18,2)) AS amount, status,
                  row_number() OVER (PARTITION BY lower(case_no) ORDER BY registered_ts DESC, status DESC) AS nth
           FROM order_cases),
c AS (SELECT case_no, SUM(amount) AS ordered, max(status) FILTER (nth = 1) AS status FROM o GROUP BY 1),
p AS (SELECT upper(voucher_text) AS case_no, SUM(CAST(actual AS DECIMAL(18,2))) AS posted, count(*) AS n,
             CAST(max(posting_ts) AS DATE) AS last FROM ledger_postings GROUP BY 1)
SELECT case_no, status, ordered, posted,
       CASE WHEN coalesce(ordered, posted) IS NOT NULL THEN coalesce(ordered, 0) - coalesce(posted, 0) END,
       coalesce(n, 0), last
FROM c LEFT JOIN p USING (case_no)
"""

STAFF_COST_PER_FTE_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL},
s AS (SELECT cc_code AS code, month, SUM(amount) AS cost FROM ap
      WHERE lower(rr_lev1_name) = lower('{ST.STAFF_COST_GROUP}') GROUP BY 1, 2),
f AS (SELECT cost_centre AS code, CAST(date_trunc('month', fact_date) AS DATE) AS month, SUM(fte) AS fte
      FROM fte_facts GROUP BY 1, 2)
SELECT coalesce(s.code, f.code), coalesce(s.month, f.month), cost, fte, CAST(cost AS DOUBLE) / nullif(fte, 0)
FROM s FULL JOIN f ON s.code = f.code AND s.month = f.month
"""

_REPLACING = ("segment_cost_center_2998", "segment_au", "segment_operations")
SEGMENTS_BY_COST_CENTRE_SQL = f"""
WITH {ATTRIBUTED_POSTINGS_SQL},
codes AS (SELECT code FROM dim_members WHERE dimension = 'cost_centre' AND code IS NOT NULL
          UNION SELECT cc_code FROM ap WHERE cc_code IS NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS segment, y, code, v FROM codes, (SELECT year(month) AS y, SUM(amount) AS v FROM ap WHERE {rule} GROUP BY 1)"
    if name in _REPLACING else
    f"SELECT '{name}', year(month), cc_code, SUM(amount) FROM ap WHERE {rule} GROUP BY 2, 3"
    for name, rule in SEGMENT_RULES_SQL.items())

_REGULAR = "coalesce(lower(vt), '') NOT IN ('am', 'at', 'ye', 'yem')"
_ABORTIVE = "coalesce(account_no, 0) IN (4921, 6399, 7998) AND coalesce(lower(fu), '') = '907'"
INVESTMENTS_BY_PROJECT_SQL = f"""
WITH p AS (
  SELECT CAST(l.actual AS DECIMAL(18,2)) AS x, l.posting_ts >= '2026-01-01' AS now, pr.member_sk AS sk, pr.code,
         coalesce(pr.parent_code, pr.code) AS main, a.account_no, vt.code AS vt, ac.code AS act, fu.code AS fu
  FROM ledger_postings l LEFT JOIN accounts a USING (account_sk)
  LEFT JOIN dim_members pr ON pr.dimension = 'project' AND pr.member_sk = l.project_sk
  LEFT JOIN dim_members vt ON vt.dimension = 'voucher_type' AND vt.member_sk = l.voucher_type_sk
  LEFT JOIN dim_members ac ON ac.dimension = 'activity' AND ac.member_sk = l.activity_sk
  LEFT JOIN dim_members fu ON fu.dimension = 'followup' AND fu.member_sk = l.followup_sk
  WHERE l.posting_ts < '2026-10-16'),
signed AS (  -- each posting once for every term it belongs to: its part of the investments, of gross and of net
  SELECT *, x AS i, x AS g, x AS n FROM p WHERE {_REGULAR}
  UNION ALL SELECT *, -x, -x, 0 * x FROM p WHERE act = '4410'
  UNION ALL SELECT *, -x, -x, 0 * x FROM p WHERE {_ABORTIVE}
  UNION ALL SELECT *, -x, -x, 0 * x FROM p WHERE act IN ('1110', '1115')
  UNION ALL SELECT *, NULL, x, x FROM p WHERE act = '7120' AND {_REGULAR}
  UNION ALL SELECT *, NULL, x, x FROM p WHERE act = '7510'),
levels AS (SELECT 'project' AS level, main, sk, code, i, g, n, now FROM signed
           UNION ALL SELECT 'main_project', main, NULL, NULL, i, g, n, now FROM signed
           UNION ALL SELECT 'total', NULL, NULL, NULL, i, g, n, now FROM signed)
SELECT level, main, sk, code, SUM(i), SUM(g), SUM(n), SUM(n) FILTER (now) FROM levels
GROUP BY ALL HAVING coalesce(SUM(i), SUM(g), SUM(n)) IS NOT NULL
"""

# Linked keys of each table; all but those of accounts lead to the dimension of the same name.
_MEMBERS = "cost_centre company project counterparty followup"
_ALL_MEMBERS = f"{_MEMBERS} kind segment vat_code vat_system voucher_type supplier activity customer function"
_KEYS = {"ledger_postings": _ALL_MEMBERS, "budget_lines": _ALL_MEMBERS, "opening_balances": _MEMBERS,
         "order_cases": "cost_centre project", "floor_areas": "cost_centre segment"}


def _link_sql(table: str, column: str, key: str, targets: str) -> str:
    missing = f"{key} IS NOT NULL AND {key} NOT IN ({targets})"
    return (f"SELECT '{table.split()[0]}', '{column}', count(*), count(*) - count({key}), count(*) FILTER ({missing}), "
            f"count(DISTINCT {key}) FILTER ({missing}) FROM {table}")


RELATIONSHIP_CHECK_SQL = "\nUNION ALL\n".join([
    *(_link_sql(t, f"{d}_sk", f"{d}_sk", f"SELECT member_sk FROM dim_members WHERE dimension = '{d}'")
      for t, dims in _KEYS.items() for d in dims.split()),
    *(_link_sql(t, "account_sk", "account_sk", "SELECT account_sk FROM accounts") for t in _KEYS if t != "floor_areas"),
    _link_sql("accounts", "pnl_group", "lower(pnl_group)", "SELECT lower(pnl_descr) FROM pnl_rows"),
    _link_sql("dim_members WHERE dimension = 'cost_centre'", "property_no", "property_no",
              "SELECT property_no FROM properties WHERE current_row = 1")])
