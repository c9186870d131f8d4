"""Large lookups with hot keys, averages of finished measures, and many overlapping contract periods; rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerkit.operators.aggregates import over_members
from ledgerkit.operators.dimensions import Dimensions
from ledgerkit.operators.periods import monthly_totals, period_items
from ledgerkit.operators.workforce import employee_month_periods

D = dt.date


def test_a_hot_account_is_looked_up_by_several_tasks(spark):
    # Half of the postings are on account 7, a quarter on none, and some on an account that does not exist.
    keys = [7] * 1000 + [None] * 500 + [*range(100, 590)] + [999] * 10
    postings = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "account_sk long, line long")
    accounts = spark.range(600).select(F.col("id").alias("account_sk"), (F.col("id") * 10).alias("account_no"))
    lookup = Dimensions(accounts, spark.createDataFrame([], "dimension string, member_sk long"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = (lookup.attach(postings, ["account_no"], max_rows=100)
                .select("account_sk", "line", "account_no", F.spark_partition_id().alias("task")).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.line, r.account_sk, r.account_no) for r in rows) == [
        (i, k, None if k in (None, 999) else k * 10) for i, k in enumerate(keys)]
    for key, count in ((7, 1000), (None, 500)):
        tasks = Counter(r.task for r in rows if r.account_sk == key)
        assert len(tasks) > 4 and max(tasks.values()) < count / 2
    small = lookup.attach(postings, ["account_no"]).select("account_sk", "line", "account_no").collect()
    assert sorted(r.line for r in small) == [*range(len(keys))]
    assert {(r.line, r.account_no) for r in small} == {(r.line, r.account_no) for r in rows}


def test_average_of_each_members_year_to_date(spark):
    # Centre 3 has no amount in 2024: it is blank there and counts neither in the average nor among the members.
    rows = [(1, D(2024, 1, 5), Decimal(100)), (1, D(2024, 3, 5), Decimal(20)), (2, D(2024, 2, 5), Decimal(50)),
            (3, D(2024, 1, 5), None), (3, D(2025, 1, 5), Decimal(9))]
    postings = spark.createDataFrame(rows, "centre int, posting_date date, amount decimal(18,2)")
    months = spark.createDataFrame([(D(2024, m, 1),) for m in (1, 2, 3)], "month date")
    each = period_items(monthly_totals(postings, ["centre"]), ["centre"], ["year_to_date"], months, D(2024, 12, 31))
    found = {r.month.month: (r.members, r.value) for r in over_members(each, ["month"], "year_to_date").collect()}
    assert found == {1: (1, 100.0), 2: (2, 75.0), 3: (2, 85.0)}
    total = {r.month.month: r.value for r in over_members(each, ["month"], "year_to_date", "sum").collect()}
    assert total == {1: Decimal(100), 2: Decimal(150), 3: Decimal(170)}


def test_many_overlapping_periods_match_all_pairs(spark):
    dice = random.Random(3)

    def day(none=0.0):
        return None if dice.random() < none else D(2024, 1, 1) + dt.timedelta(dice.randrange(120))

    works = [("busy", day(0.05), day(0.1), dice.choice([None, 25.0, 50.0, 100.0])) for _ in range(1000)]
    jobs = [("busy", day(0.1), day(0.1)) for _ in range(40)]
    for n in range(150):  # few periods each, so that gaps and one-day overlaps show
        works += [(f"e{n}", day(0.1), day(0.2), dice.choice([None, 40.0, 80.0])) for _ in range(2)]
        jobs += [(f"e{n}", day(0.2), day(0.2)) for _ in range(dice.randrange(3))]
    want = {}
    for month in (D(2024, m, 1) for m in range(1, 6)):
        last = D(2024, month.month + 1, 1) - dt.timedelta(1)
        for who, start, end, rate in works:
            if start is None or start > last or (end or last) < month:
                continue
            for other, hired, left in jobs:
                if who == other and (hired or month) <= last and (left or last) >= month:
                    a = max(start, hired, month) if hired else month
                    b = min(end or last, left or last, last)
                    if a < b:
                        old = want.get((who, month), (a, b, None))
                        want[who, month] = min(old[0], a), max(old[1], b), max((r for r in (old[2], rate) if r), default=None)
    found = employee_month_periods(
        spark.createDataFrame(works, "employee_no string, work_from date, work_to date, employment_rate double"),
        spark.createDataFrame(jobs, "employee_no string, hire_date date, leave_date date"), D(2024, 1, 1), D(2024, 5, 20))
    assert {(r.employee_no, r.month): (r.period_start, r.period_end, r.employment_rate) for r in found.collect()} == want
