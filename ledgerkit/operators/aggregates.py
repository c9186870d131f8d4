"""Aggregations: row counts, amount totals, hierarchy rollups, the income statement.

Facts are always aggregated before they meet a dimension when the
dimension only supplies grouping attributes: the partial aggregate runs
map-side, one shuffle moves the small result, and lookups run on that.
Rollups use grouping sets over the pre-aggregated rows, with ``grouping_id``
telling a subtotal from an unknown (null) member.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.conform import TOTAL, date_from_number_key, date_from_text_key, whole_to_long


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count per group; a group with no rows is absent rather than zero."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def sum_amounts(df: DataFrame, amounts: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Sum of each amount per group (all-null gives null), with the row count."""
    return (df.groupBy(*by)
            .agg(*[F.sum(a).cast(TOTAL).alias(a) for a in amounts], F.count(F.lit(1)).alias("row_count")))


def count_values(df: DataFrame, columns: Sequence[str], by: Sequence[str], total_name: str = "rows") -> DataFrame:
    """Count of all rows and of non-null values of each column, per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(total_name), *[F.count(c).alias(c) for c in columns])


def hierarchy_rollup(df: DataFrame, fixed: Sequence[str], levels: Sequence[str], value: str = "amount",
                     min_level: int = 0) -> DataFrame:
    """Totals at every prefix of ``levels`` within each ``fixed`` group.

    ``level`` is the number of hierarchy columns grouped (0 is the total of
    the fixed group). It comes from ``grouping_id``, so a null name at a
    grouped level is the unknown member, not a subtotal. ``min_level`` drops
    the coarser totals. The fixed columns are in every grouping set, so the
    bits of ``grouping_id()`` count exactly the levels aggregated away. Run
    it on pre-aggregated rows: grouping sets expand each input row once per
    set.
    """
    fixed, levels = list(fixed), list(levels)
    sets = [[*fixed, *levels[:k]] for k in range(min_level, len(levels) + 1)]
    n = len(levels)
    out = (df.groupingSets(sets, *fixed, *levels)
           .agg(F.sum(value).cast(TOTAL).alias("value"),
                (F.lit(n) - F.bit_count(F.grouping_id())).cast("int").alias("level")))
    return out.select(*fixed, "level", *levels, "value")


def pnl_detail(postings: DataFrame) -> DataFrame:
    """Amounts per posting year and P&L row.

    Postings with no P&L row form a null row: they do not reach any
    statement line, but their year still gets a statement.
    """
    return (postings.filter(F.col("posting_date").isNotNull())
            .groupBy(F.year("posting_date").alias("year"), F.col("pnl_row_index").alias("row_index"))
            .agg(F.sum("amount").alias("amount")))


def parallel_hierarchies(df: DataFrame, hierarchies: Mapping[str, Sequence[str]], by: Sequence[str],
                         values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` at every level of several hierarchies over the same rows, from one scan.

    ``hierarchies`` names the columns of each one's levels, the top first. Returns ``hierarchy``, ``by``, ``level`` (0 is the
    total), ``member1`` and so on (null beyond the level), and the sums. Rows are summed by the lowest members first, so only
    those sums are repeated for the levels above.
    """
    depth = max(map(len, hierarchies.values()))
    members = [f"member{k}" for k in range(1, depth + 1)]

    def named(columns: Sequence[str]) -> list[Column]:
        return [(F.col(columns[k]) if k < len(columns) else F.lit(None)).cast("string").alias(m) for k, m in enumerate(members)]

    leaves = F.array(*[F.struct(F.lit(name).alias("hierarchy"), F.lit(len(columns)).alias("depth"), *named(columns))
                       for name, columns in hierarchies.items()])
    lowest = (df.select(*by, *values, F.inline(leaves)).groupBy("hierarchy", "depth", *by, *members)
              .agg(*[F.sum(v).alias(v) for v in values]))
    levels = lowest.withColumn("level", F.explode(F.sequence(F.lit(0), "depth")))
    upper = [F.when(F.col("level") > k, F.col(m)).alias(m) for k, m in enumerate(members)]
    return (levels.select("hierarchy", *by, "level", *upper, *values).groupBy("hierarchy", *by, "level", *members)
            .agg(*[F.sum(v).alias(v) for v in values]))


def pnl_statement(detail: DataFrame, layout: DataFrame) -> DataFrame:
    """Ordered income statement per year.

    ``layout`` has the statement's rows (``row_index``, ``pnl_descr``,
    ``is_subtotal``); every year in ``detail`` gets all of them. A detail
    row's value is the sum of its postings (null if none); a subtotal row's
    value is the running sum of the detail values above it in that year,
    nulls as zero, null only when all are null. The distinct years reach the
    layout as one array, so the result's own rows are the largest thing made.
    """
    years = detail.select(F.collect_set("year").alias("years"))
    rows = (layout.filter(F.col("row_index").isNotNull()).select("row_index", "pnl_descr", "is_subtotal")
            .withColumn("_years", years.scalar()).withColumn("year", F.explode("_years")))
    subtotal = F.coalesce(F.col("is_subtotal") == 1, F.lit(False))
    above = Window.partitionBy("year").orderBy("row_index").rangeBetween(Window.unboundedPreceding, -1)
    value = F.when(subtotal, F.sum(F.when(~subtotal, F.col("amount"))).over(above)).otherwise(F.col("amount"))
    return (rows.join(detail, ["year", "row_index"], "left")
            .select("year", "row_index", "pnl_descr", "is_subtotal", value.cast(TOTAL).alias("value")))


def aggregate_over_values(df: DataFrame, by: Sequence[str], member: str, value: str = "amount",
                          how: str = "avg") -> DataFrame:
    """Evaluate the measure per distinct member, then sum or average the non-blank results per group.

    ``members`` is the number of non-blank member values; ``how`` is "sum"
    (blank when all are blank) or "avg" (as double). Two aggregates: the
    first is per (group, member), so a hot member is combined map-side.
    """
    return over_members(df.groupBy(*by, member).agg(F.sum(value).alias("_v")), by, "_v", how)


def over_members(per_member: DataFrame, by: Sequence[str], value: str, how: str = "avg") -> DataFrame:
    """Sum or average of a finished measure over the members of each group.

    ``per_member`` has one row per group and member, with the measure already
    evaluated inside the member (a year to date, a growth, a ratio). Blank
    members count neither in ``members`` nor in the average.
    """
    if how == "avg":
        result = F.avg(F.col(value).cast("double"))
    elif how == "sum":
        result = F.sum(value).cast(TOTAL)
    else:
        raise ValueError(f"how must be 'sum' or 'avg', not {how!r}")
    return per_member.groupBy(*by).agg(F.count(value).alias("members"), result.alias("value"))


def mean_over_members(df: DataFrame, by: Sequence[str], member: str, value: str = "amount") -> DataFrame:
    """Average over members of the per-member sums (non-blank members only)."""
    return aggregate_over_values(df, by, member, value, "avg")


def reconcile_source_amounts(postings: DataFrame) -> DataFrame:
    """Actual vs the two warehouse match columns per posting month.

    A posting is unmatched when its match value is missing or differs from
    its actual; a posting without an actual is compared as unknown, so it
    counts only when its match value is missing too.
    """
    dated = postings.filter(F.col("month").isNotNull())
    unmatched = F.col("match_dw").isNull() | (F.col("match_dw") != F.col("amount"))
    out = dated.groupBy("month").agg(
        F.sum("amount").cast(TOTAL).alias("actual_total"),
        F.sum("match_dw").cast(TOTAL).alias("match_dw_total"),
        F.sum("match_dw_ubw").cast(TOTAL).alias("match_dw_ubw_total"),
        F.count(F.when(F.coalesce(unmatched, F.lit(False)), F.lit(1))).alias("rows_unmatched"),
    )
    return out.select(
        "month", "actual_total", "match_dw_total", "match_dw_ubw_total",
        (F.col("actual_total") - F.col("match_dw_total")).cast("decimal(29,2)").alias("diff_dw"),
        (F.col("actual_total") - F.col("match_dw_ubw_total")).cast("decimal(29,2)").alias("diff_dw_ubw"),
        "rows_unmatched",
    )


def load_freshness(postings: DataFrame, ts: str = "created_ts") -> DataFrame:
    """Latest import time of a source and the number of rows it holds."""
    return postings.agg(F.max(ts).alias("latest_import"), F.count(F.lit(1)).alias("rows_loaded"))


def conversion_failures(df: DataFrame, table_name: str, checks: dict[str, str]) -> DataFrame:
    """Per checked column: non-null values and those that fail the load's conversion.

    ``checks`` maps a column to its conversion: ``text_date`` (``yyyyMMdd``
    text), ``number_date`` (``yyyyMMdd`` whole number), ``whole_number``
    (double to long) or ``text_long`` (text to long, blanks trimmed).
    """
    def converted(c: str, kind: str):
        col = F.col(c)
        if kind == "text_date":
            return date_from_text_key(col)
        if kind == "number_date":
            return date_from_number_key(col)
        if kind == "whole_number":
            return whole_to_long(col)
        if kind == "text_long":
            return F.trim(col).try_cast("bigint")
        raise ValueError(kind)

    aggs = []
    for c, kind in checks.items():
        aggs.append(F.count(c).alias(f"{c}__checked"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & converted(c, kind).isNull(), F.lit(1)))
                    .alias(f"{c}__failed"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"{c}__checked").alias("values_checked"),
                              F.col(f"{c}__failed").alias("values_failed")) for c in checks])
    return wide.select(F.inline(rows))


__all__ = [
    "aggregate_over_values", "conversion_failures", "count_rows", "count_values", "hierarchy_rollup", "load_freshness",
    "mean_over_members", "over_members", "parallel_hierarchies", "pnl_detail", "pnl_statement", "reconcile_source_amounts", "sum_amounts",
]
