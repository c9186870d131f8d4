"""The income statement of quarters, tertials and years, with comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.conform import TOTAL

# Months in a period of each grain.
GRAINS = {"quarter": 3, "tertial": 4, "year": 12}
FIGURES = ("actual", "ytd", "previous_year", "previous_ytd")


def period_figures(monthly: DataFrame) -> DataFrame:
    """Each period's sum, year to date and both a year earlier, per P&L row and grain.

    ``monthly`` has ``month``, ``row_index`` and ``amount``. A month counts in
    its own period and in the year to date of that and later periods of the
    year, and again one year on.
    """
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.lit(n).alias("size")) for g, n in GRAINS.items()])
    own = F.floor((F.month("month") - 1) / F.col("size")).cast("int")
    spread = (monthly.select("*", F.inline(grains)).withColumn("own", own)
              .withColumn("period", F.explode(F.sequence("own", (F.lit(12) / F.col("size")).cast("int") - 1)))
              .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))))
    start = F.make_date(F.year("month") + F.col("later"), F.col("period") * F.col("size") + 1, F.lit(1))
    within = {"actual": (0, True), "ytd": (0, False), "previous_year": (1, True), "previous_ytd": (1, False)}
    return spread.groupBy("grain", start.alias("period_start"), "row_index").agg(*[
        F.sum(F.when((F.col("later") == later) & ((F.col("period") == F.col("own")) | F.lit(not only_own)),
                     F.col("amount"))).alias(name) for name, (later, only_own) in within.items()])


def interim_statement(monthly: DataFrame, layout: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The statement's rows for every period of the years given; subtotal rows add up the detail rows above."""
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), F.make_date(F.lit(y), F.lit(m), F.lit(1)).alias("period_start"))
                       for g, n in GRAINS.items() for y in range(first_year, last_year + 1) for m in range(1, 13, n)])
    rows = layout.select("row_index", "pnl_descr", "is_subtotal", F.inline(starts))
    found = rows.join(period_figures(monthly), ["grain", "period_start", "row_index"], "left")
    subtotal = F.coalesce(F.col("is_subtotal") == 1, F.lit(False))
    above = (Window.partitionBy("grain", "period_start").orderBy("row_index")
             .rangeBetween(Window.unboundedPreceding, -1))
    out = found.select("grain", "period_start", "row_index", "pnl_descr", "is_subtotal", *[
        F.when(subtotal, F.sum(F.when(~subtotal, F.col(c))).over(above)).otherwise(F.col(c)).cast(TOTAL).alias(c)
        for c in FIGURES])
    now, before = F.col("actual"), F.col("previous_year")
    growth = F.when((now > 0) & (before > 0), (now - before).cast("double") / before.cast("double"))
    return out.withColumn("yoy_percent", growth)


__all__ = ["FIGURES", "GRAINS", "interim_statement", "period_figures"]
