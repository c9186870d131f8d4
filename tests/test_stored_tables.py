"""Stored tables survive loads that stop midway, and arriving postings are stored once."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.periods import ITEMS
from ledgerkit.operators.selected_dates import selected_period_items
from ledgerkit.plans import calendar_jobs, ledger_jobs, workforce_jobs
from ledgerkit.sources import sinks
from ledgerkit.sources.readers import read_table
from ledgerkit.sources.schemas import source_schema
from ledgerkit.sources.sinks import current_version, refresh_snapshot, stored_copy
from ledgerkit.streaming.arrivals import load_arrivals, monthly_arrivals
from tests.conftest import data_dir


def test_a_stopped_refresh_leaves_the_old_copy(spark):
    def numbers():
        return sorted(r.id for r in spark.read.parquet(stored_copy(spark, "stopped")).collect())

    refresh_snapshot(spark.range(5), "stopped")
    for broken in (spark.range(100, 200, 1, 8).withColumn("id", F.when(F.col("id") == 190, F.raise_error(F.lit("lost")).cast("long"))
                                                          .otherwise(F.col("id"))),) * 2:
        with pytest.raises(Exception, match="lost"):
            refresh_snapshot(broken, "stopped")
        assert numbers() == [0, 1, 2, 3, 4]
    # A refresh may read the copy that it replaces.
    for size in (6, 7):
        old = spark.read.parquet(stored_copy(spark, "stopped"))
        refresh_snapshot(old.union(spark.range(size - 1, size)), "stopped")
        assert numbers() == [*range(size)]
    assert current_version(spark, "stopped") == 3


def test_a_copy_that_lacks_rows_is_never_current(spark, monkeypatch):
    replace = sinks.replace_table

    def elsewhere(df, path, partition_by=()):
        df.write.format("noop").mode("overwrite").save()
        replace(spark.range(3), path, partition_by)

    refresh_snapshot(spark.range(5), "elsewhere")
    monkeypatch.setattr(sinks, "replace_table", elsewhere)
    with pytest.raises(RuntimeError, match="3 of 9 rows"):
        refresh_snapshot(spark.range(9), "elsewhere")
    assert spark.read.parquet(stored_copy(spark, "elsewhere")).count() == 5


DAY = dt.datetime(2024, 1, 5)
#: Extracts of a row or two, made up for the test; columns without a value are null.
EXTRACTS = {
    "ledger_postings": [{"voucher_no": 1, "seq_no": 1, "time_sk": "20240105", "posting_ts": DAY, "actual": 5.0}] * 2,
    "budget_lines": [{"voucher_no": 1, "seq_no": 1, "time_sk": 20240105, "posting_ts": DAY, "budget_t0": 4.0}],
    "opening_balances": [{"time_sk": 20240101, "posting_ts": DAY, "opening_balance": 3.0}],
    "order_cases": [{"case_no": "A1", "time_sk": "20240105", "registered_ts": DAY}],
    "fte_facts": [{"employee_no": "7", "fact_date": DAY.date(), "fte": 1.0}],
    "work_times": [{"employee_no": "7", "work_from": DAY.date(), "employment_rate": 100.0}],
    "employments": [{"employee_no": "7", "hire_date": DAY.date()}],
    "dim_members": [{"member_sk": 1, "dimension": "customer", "code": "8"}, {"member_sk": 2, "dimension": "customer", "code": ""},
                    {"member_sk": 3, "dimension": "counterparty", "code": "9"}],
    "properties": [{"property_sk": 1, "current_row": 1}, {"property_sk": 2, "current_row": 0}],
}


@pytest.mark.parametrize("job, sources, rows", [
    (calendar_jobs.build_calendar, ["ledger_postings", "budget_lines"], 366),
    (workforce_jobs.fte_with_contract_periods, ["fte_facts", "work_times", "employments"], 1),
    (ledger_jobs.incremental_ledger_load, ["ledger_postings"], 1),
    (ledger_jobs.load_counterparties, ["dim_members"], 1),
    (ledger_jobs.load_current_properties, ["properties"], 1),
    (ledger_jobs.load_customers, ["dim_members"], 1),
    (ledger_jobs.refresh_ledger, ["ledger_postings", "budget_lines", "opening_balances", "order_cases"], 5),
])
def test_tables_are_stored_in_a_shared_warehouse_of_any_name(spark, monkeypatch, tmp_path, job, sources, rows):
    """Spark calls the warehouse ``spark-warehouse`` unless told otherwise, on clusters too."""
    for name in sources:
        spark.createDataFrame(EXTRACTS[name], source_schema(name)).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: (
        f"file:{tmp_path}/spark-warehouse" if key == "spark.sql.warehouse.dir" else get(conf, key, *default)))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert job(spark, str(tmp_path)).count() == rows
    assert list((tmp_path / "spark-warehouse").iterdir())


def test_arriving_lines_are_stored_once_however_they_come(spark):
    source, target = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="arrived-")
    rows = read_table(spark, data_dir("odd"), "ledger_postings")
    part = F.pmod(F.hash("voucher_no"), F.lit(3))
    late = rows.filter(part == 2)
    for batch in (rows.filter(part == 0), rows.filter(part < 2), late.filter("posting_ts is null or actual > 0"), late):
        batch.coalesce(2).write.mode("append").parquet(source)
        tables = load_arrivals(spark, source, target, files_per_batch=1)
    keys = rows.select("voucher_no", "seq_no").distinct()
    stored = tables["ledger"].unionByName(tables["quarantine"])
    assert stored.count() == stored.select("voucher_no", "seq_no").distinct().count() == keys.count()
    assert tables["quarantine"].filter("posting_date is not null").count() == 0 < tables["quarantine"].count()
    months = monthly_arrivals(tables).collect()
    assert sum(r.lines + r.copies for r in months) == spark.read.parquet(source).count()
    once = rows.dropDuplicates(["voucher_no", "seq_no"]).groupBy(F.trunc("posting_ts", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.col("actual").cast("decimal(18,2)")).alias("v"))
    assert {(r.month, r.lines, r.actual) for r in months} == {tuple(r) for r in once.collect()}


def test_a_load_remembers_each_line_for_one_table_only(spark, tmp_path):
    # Lines made up for the test: 30 dated ones and 10 without a date, all of them twice.
    rows = [{"voucher_no": i, "seq_no": 1, "posting_ts": DAY if i < 30 else None} for i in range(40)] * 2
    spark.createDataFrame(rows, source_schema("ledger_postings")).write.parquet(f"{tmp_path}/source")
    tables = load_arrivals(spark, f"{tmp_path}/source", f"{tmp_path}/stored")
    for name, lines in (("ledger", 30), ("quarantine", 10)):
        assert tables[name].count() == lines
        assert spark.read.format("statestore").load(f"{tmp_path}/stored/_progress/{name}").count() == lines


def test_items_of_random_selections_match_brute_force(spark):
    rng = random.Random(8)
    start = dt.date(2022, 1, 1)
    rows = [(rng.choice([1, 2, None]), start + dt.timedelta(rng.randrange(1500)), rng.choice([None, *range(-5, 20)]))
            for _ in range(700)]
    selections = {}
    for k in range(25):
        first = start + dt.timedelta(rng.randrange(1300))
        selections[f"s{k}"] = (first, first + dt.timedelta(rng.randrange(120)))
    selections["month ends"] = (dt.date(2024, 1, 31), dt.date(2024, 2, 29))

    def end_of(day):
        return (day.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)

    def back(day, months, is_end):
        number = day.year * 12 + day.month - 1 - months
        last = end_of(dt.date(number // 12, number % 12 + 1, 1))
        return last if is_end and day == end_of(day) else last.replace(day=min(day.day, last.day))

    def values(group, first, last):
        def amounts(a, b):
            return [(d, v) for g, d, v in rows if g == group and a <= d <= b and v is not None]

        def total(a, b):
            found = amounts(a, b)
            return sum(v for _, v in found) if found else None

        own, before = total(first, last), total(back(first, 12, False), back(last, 12, True))
        year = total(last.replace(month=1, day=1), last)
        earlier = total(dt.date(last.year - 1, 1, 1), back(last, 12, True))
        window = (back(last, 12, True) + dt.timedelta(1), last)
        twelve, found = total(*window), amounts(*window)
        grown = own is not None and before is not None and own > 0 and before > 0
        return (own, total(last.replace(day=1), last), year, total(back(first, 1, False), back(last, 1, True)), before,
                own - before if grown else None, (own - before) / before if grown else None, earlier,
                (year - (earlier or 0)) / year if year else None, twelve / len({d for d, _ in found}) if found else None, twelve,
                twelve / len({(d.year, d.month) for d, _ in found}) if found else None)

    table = spark.createDataFrame(rows, "account_sk long, posting_date date, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    got = {(r.selection, r.account_sk): tuple(None if r[i] is None else round(float(r[i]), 6) for i in ITEMS)
           for r in selected_period_items(table, ["account_sk"], selections).collect()}
    want = {(name, group): tuple(None if v is None else round(float(v), 6) for v in values(group, *dates))
            for name, dates in selections.items() for group in (1, 2, None)}
    assert got == {k: v for k, v in want.items() if any(x is not None for x in v)}
    with pytest.raises(ValueError, match="end before"):
        selected_period_items(table, [], {"x": (dt.date(2024, 2, 1), dt.date(2024, 1, 1))})
