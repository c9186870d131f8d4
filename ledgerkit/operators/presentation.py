"""Presentation transforms applied to aggregated report values.

Scaling, sign display and formatting act on aggregates, never on single
postings (the absolute value of a sum is not the sum of absolute values).
Exemptions depend only on the measure's name, so they are resolved per
measure row with plain string predicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALES: tuple[int, ...] = (1, 1000, 1000000)

# A non-breaking space groups thousands in the report's (Swedish) number formats.
GROUP_SEPARATOR = "\u00a0"


def scale_exempt(measure: Column) -> Column:
    """Percentages, per-unit ratios and rates keep their value when scaled."""
    name = F.lower(measure)
    return name.endswith("%") | name.contains("/") | name.contains("grad")


def sign_exempt(measure: Column) -> Column:
    """Differences and ratios keep their sign; a "-" in a prior-year name ("år-") does not count."""
    name = F.lower(measure)
    return name.contains("/") | name.contains("diff") | (name.contains("-") & ~name.contains("år-"))


def scaled(value: Column, measure: Column, scale: int) -> Column:
    """``value / scale`` as exact decimal(38,6), unless the measure is exempt."""
    factor = F.lit(Decimal(1) / Decimal(scale))
    return (F.when(scale_exempt(measure), value).otherwise(value * factor)).cast("decimal(38,6)")


def scale_values(df: DataFrame, value: str = "value", measure: str = "measure",
                 scales: Sequence[int] = SCALES) -> DataFrame:
    """One row per input row and scale, with the scaled value."""
    rows = F.array(*[F.struct(F.lit(s).cast("int").alias("scale"),
                              scaled(F.col(value), F.col(measure), s).alias("_scaled")) for s in scales])
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.inline(rows)).withColumnRenamed("_scaled", value)


def positive_sign(df: DataFrame, value: str = "value", measure: str = "measure") -> DataFrame:
    """Absolute value of each aggregate unless its measure is a difference or ratio."""
    v = F.col(value)
    return df.withColumn(value, F.when(sign_exempt(F.col(measure)), v).otherwise(F.abs(v)))


def with_measures(df: DataFrame, names: Sequence[str], measure: str = "measure") -> DataFrame:
    """Repeat each row once per measure name (a small literal list)."""
    return df.select("*", F.explode(F.array(*[F.lit(n) for n in names])).alias(measure))


def sort_positions(df: DataFrame, label: str, key: str, position: str = "position") -> DataFrame:
    """Attach each label's position in the order of its companion key.

    Labels such as month names, weekdays, account levels or statement lines
    sort by a key column rather than alphabetically. The position is a dense
    rank of the distinct (key, label) pairs, computed on that small distinct
    set and joined back, so the input is never sorted as a whole.
    """
    pairs = df.select(key, label).distinct()
    ranked = pairs.select(key, label, F.dense_rank().over(Window.orderBy(key)).alias(position))
    return df.join(ranked, [key, label], "left")


def format_grouped(value: Column, decimals: int) -> Column:
    """``#,0`` / ``#,0.00``: grouped thousands, decimal comma."""
    return F.translate(F.format_number(value, decimals), ",.", GROUP_SEPARATOR + ",")


def format_plain(value: Column) -> Column:
    """``0``: whole number, no grouping."""
    return F.translate(F.format_number(value, 0), ",", "")


def format_percent(ratio: Column) -> Column:
    """``0.0 %``: one decimal, decimal comma."""
    return F.concat(F.translate(F.format_number(ratio * 100, 1), ",.", GROUP_SEPARATOR + ","), F.lit(" %"))


def format_date(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd")


def format_month(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM")


def format_timestamp(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss")


def format_flag(value: Column) -> Column:
    return F.when(value, F.lit("TRUE")).when(~value, F.lit("FALSE"))


__all__ = [
    "SCALES", "format_date", "format_flag", "format_grouped", "format_month", "format_percent", "format_plain",
    "format_timestamp", "positive_sign", "scale_exempt", "scale_values", "scaled", "sign_exempt", "sort_positions",
    "with_measures",
]
