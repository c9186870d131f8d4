"""Month-end closing: the income statement as it stood, the outlook for the year, and the listed general ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum
from ledgerkit.sources.conform import TOTAL

#: A month closes on this day of the next one, at midnight.
CLOSE_DAY = 11


def _through_december(month: Column) -> Column:
    """A month and those after it in its year."""
    return F.sequence(month, F.add_months(F.trunc(month, "year"), 11), F.expr("interval 1 month"))


def _whole_year(first: Column) -> Column:
    return F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month"))


def statement_months(sums: DataFrame, layout: DataFrame, columns: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Every row of the income statement in every month, with subtotals of each column.

    ``sums`` has ``month``, ``row_index`` and the columns. A subtotal adds the detail rows above it; it is blank when they all
    are.
    """
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    rows = layout.filter("row_index is not null").select("row_index", "pnl_descr", "is_subtotal", months.alias("month"))
    subtotal = F.coalesce(F.col("is_subtotal") == 1, F.lit(False))
    above = Window.partitionBy("month").orderBy("row_index").rangeBetween(Window.unboundedPreceding, -1)
    return rows.join(sums, ["month", "row_index"], "left").select(
        "month", "row_index", "pnl_descr", "is_subtotal",
        *[F.when(subtotal, F.sum(F.when(~subtotal, F.col(c))).over(above)).otherwise(F.col(c)).alias(c) for c in columns])


def statement_as_reported(postings: DataFrame, layout: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The year-to-date income statement as each month closed, as it is now, and what late postings changed.

    ``postings`` has ``month``, ``row_index``, ``amount`` and ``created_ts``. Postings are summed by their month and the first
    month that closed after they were entered; only these sums are spread over the months of the year.
    """
    known_from = F.trunc(F.date_sub(F.to_date("created_ts"), CLOSE_DAY - 1), "month")
    entered = (postings.groupBy("row_index", "month", known_from.alias("known_from"))
               .agg(F.sum("amount").alias("amount"), F.count("*").alias("rows")))
    spread = entered.select("row_index", "known_from", "amount", "rows", F.explode(_through_december(F.col("month"))).alias("month"))
    in_time = F.coalesce(F.col("month") >= F.col("known_from"), F.lit(False))
    sums = spread.groupBy("month", "row_index").agg(
        F.sum(F.when(in_time, F.col("amount"))).alias("reported"), F.sum("amount").alias("current"),
        F.sum(F.when(~in_time, F.col("rows"))).alias("late_rows"))
    out = statement_months(sums, layout, ["reported", "current", "late_rows"], first, last)
    restated = blank_sum(F.col("current"), F.col("reported"), signs=[1, -1])
    return out.select("month", "row_index", "pnl_descr", "is_subtotal", F.col("reported").cast(TOTAL).alias("reported"),
                      F.col("current").cast(TOTAL).alias("current"), restated.cast("decimal(29,2)").alias("restated"),
                      F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


def full_year_outlook(actuals: DataFrame, plans: DataFrame, layout: DataFrame, forecasts: Mapping[int, str], budget: str,
                      first: dt.date, last: dt.date) -> DataFrame:
    """After every closed month: actuals so far plus the plan for the rest of the year, beside budget and last year.

    ``actuals`` has ``month``, ``row_index`` and ``amount``; ``plans`` has ``version`` too. ``forecasts`` names the version
    that applies after a month from that month's number on, and ``budget`` the yearly one, both without the year that follows.
    """
    due = F.lit(None).cast("string")
    for number, name in sorted(forecasts.items()):
        due = F.when(F.month("month") >= number, F.concat_ws(" ", F.lit(name), F.year("month"))).otherwise(due)
    moved = actuals.groupBy("month", "row_index").agg(F.sum("amount").alias("amount"))
    planned = plans.groupBy("version", F.col("month").alias("planned"), "row_index").agg(F.sum("amount").alias("amount"))
    year = F.trunc("planned", "year")
    planned = planned.select("*", F.explode(_whole_year(year)).alias("month"))
    parts = [
        moved.select("row_index", F.explode(_through_december(F.col("month"))).alias("month"), F.col("amount").alias("closed")),
        moved.select("row_index", F.explode(_whole_year(F.add_months(F.trunc("month", "year"), 12))).alias("month"),
                     F.col("amount").alias("previous_year")),
        planned.select("row_index", "month",
                       F.when((F.col("planned") > F.col("month")) & (F.col("version") == due), F.col("amount")).alias("remaining"),
                       F.when(F.col("version") == F.concat_ws(" ", F.lit(budget), F.year("month")), F.col("amount"))
                       .alias("budget"))]
    columns = ["closed", "remaining", "budget", "previous_year"]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = both.groupBy("month", "row_index").agg(*[F.sum(c).alias(c) for c in columns])
    out = statement_months(sums, layout, columns, first, last)
    full_year = blank_sum(F.col("closed"), F.col("remaining"))
    diff = blank_sum(full_year, F.col("budget"), signs=[1, -1])
    money = {c: F.col(c).cast(TOTAL).alias(c) for c in columns}
    return out.select("month", "row_index", "pnl_descr", "is_subtotal", money["closed"], money["remaining"],
                      full_year.cast("decimal(29,2)").alias("full_year"), money["budget"],
                      diff.cast("decimal(30,2)").alias("diff"), money["previous_year"])


def ledger_listing(postings: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Every dated posting with its line number and running balance within its account and year.

    ``postings`` has ``account_sk``, ``posting_date``, ``voucher_no``, ``seq_no`` and ``amount``, and keeps its other columns;
    ``opening_balances`` has ``account_sk``, ``posting_date`` and ``amount``. An account that holds much of the ledger is
    numbered and summed day by day; the totals of earlier days, a row a day, are added then.
    """
    dated = postings.filter("posting_date is not null").withColumn("_amount", F.coalesce("amount", F.lit(0)))
    day = ["account_sk", "posting_date"]
    order = Window.partitionBy(*day).orderBy("voucher_no", "seq_no")
    within = dated.select("*", F.row_number().over(order).alias("_line"),
                          F.sum("_amount").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"))
    opened = (opening_balances.groupBy("account_sk", F.year("posting_date").alias("_year"))
              .agg(F.sum("amount").alias("opening")))
    days = dated.groupBy(*day).agg(F.count("*").alias("n"), F.sum("_amount").alias("moved")).withColumn(
        "_year", F.year("posting_date"))
    before = Window.partitionBy("account_sk", "_year").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("account_sk").alias("_account"), F.col("posting_date").alias("_date"), "_year",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_lines"),
                       F.coalesce(F.sum("moved").over(before), F.lit(0)).alias("_moved"))
    opened = opened.withColumnRenamed("account_sk", "_opened").withColumnRenamed("_year", "_opened_year")
    days = days.join(opened, F.col("_account").eqNullSafe(F.col("_opened")) & (F.col("_year") == F.col("_opened_year")), "left")
    found = within.join(days, within["account_sk"].eqNullSafe(days["_account"]) & (within["posting_date"] == days["_date"]))
    opening = F.coalesce("opening", F.lit(0))
    return found.select(*postings.columns, F.col("_year").alias("year"), (F.col("_lines") + F.col("_line")).alias("line_no"),
                        opening.cast(TOTAL).alias("opening_balance"),
                        (opening + F.col("_moved") + F.col("_running")).cast(TOTAL).alias("running_balance"))


__all__ = ["full_year_outlook", "ledger_listing", "statement_as_reported", "statement_months"]
