"""Type coercion of source columns.

Sources disagree on types: the ledger stores three keys as doubles and its
date key as text, the budget stores the date key as a number. The ledger
normalises keys to long, money to decimal(18,2) (so totals do not depend on
the order of summation) and date keys to ``yyyyMMdd`` text. Every conversion
is a ``try_`` expression: a value that does not convert becomes null and the
row stays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
DATE_KEY_FORMAT = "yyyyMMdd"


def to_money(c: Column) -> Column:
    """Amount as decimal(18,2), rounded half up; null when it does not fit."""
    return c.try_cast(MONEY)


def whole_to_long(c: Column) -> Column:
    """A double key as long when it holds a whole number, otherwise null."""
    return F.when(c == F.rint(c), c.try_cast("bigint"))


def text_to_long(c: Column) -> Column:
    """Text as long, ignoring surrounding blanks; null when it is not a number."""
    return F.trim(c).try_cast("bigint")


def date_from_text_key(c: Column) -> Column:
    """``yyyyMMdd`` text as a date; null when it is not a valid date."""
    return F.try_to_date(c, DATE_KEY_FORMAT)


def date_from_number_key(c: Column) -> Column:
    """A ``yyyyMMdd`` whole number as a date; null when it is not a valid date."""
    return F.try_to_date(c.cast("string"), DATE_KEY_FORMAT)


def date_to_text_key(c: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(c, DATE_KEY_FORMAT)


def conform_schema(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Keep the declared columns, coerced to the declared types.

    Columns the input lacks become typed nulls, so sources with different
    column sets can be appended by name afterwards.
    """
    cols = []
    for name, dtype in types.items():
        if name in df.columns:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
