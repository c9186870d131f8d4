"""Comparisons and arithmetic with the report model's blank rules.

In the report model a missing value ("blank") is not SQL's unknown:

* it compares as ``0`` (numbers) or ``""`` (text), so it passes ``<> 2``,
  ``< 7`` and ``NOT IN`` but fails ``= 1`` and ``IN``;
* text comparison ignores case but not surrounding blanks;
* in a sum, blank terms count as zero, and the result is blank only when
  every term is blank.

Every predicate here is total (never null), so it can be negated and used
inside ``sum(when(...))`` without three-valued surprises.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_number(c: ColumnOrName) -> Column:
    """A number with blank read as 0."""
    return F.coalesce(_col(c), F.lit(0))


def blank_text(c: ColumnOrName) -> Column:
    """Lower-cased text with blank read as the empty string."""
    return F.coalesce(F.lower(_col(c)), F.lit(""))


def _operand(c: ColumnOrName, value) -> tuple[Column, Column]:
    if isinstance(value, str):
        return blank_text(c), F.lit(value.lower())
    return blank_number(c), F.lit(value)


def eq(c: ColumnOrName, value) -> Column:
    """``c = value``; blank equals only 0 or ""."""
    left, right = _operand(c, value)
    return left == right


def ne(c: ColumnOrName, value) -> Column:
    """``c <> value``; blank passes unless value is 0 or ""."""
    return ~eq(c, value)


def lt(c: ColumnOrName, value) -> Column:
    left, right = _operand(c, value)
    return left < right


def le(c: ColumnOrName, value) -> Column:
    left, right = _operand(c, value)
    return left <= right


def gt(c: ColumnOrName, value) -> Column:
    left, right = _operand(c, value)
    return left > right


def ge(c: ColumnOrName, value) -> Column:
    left, right = _operand(c, value)
    return left >= right


def is_in(c: ColumnOrName, values: Iterable) -> Column:
    """``c IN (values)``; blank fails unless 0 or "" is listed."""
    values = list(values)
    if values and all(isinstance(v, str) for v in values):
        return blank_text(c).isin([v.lower() for v in values])
    return blank_number(c).isin(values)


def not_in(c: ColumnOrName, values: Iterable) -> Column:
    """``NOT c IN (values)``; blank passes unless 0 or "" is listed."""
    return ~is_in(c, values)


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """The text's first characters equal ``prefix`` (ignoring case); blank fails."""
    return F.startswith(blank_text(c), F.lit(prefix.lower())) if prefix else F.lit(True)


def all_of(*predicates: Column) -> Column:
    """AND of predicates; the empty rule matches everything."""
    out = F.lit(True)
    for p in predicates:
        out = out & p
    return out


def blank_sum(*terms: Column, signs: Iterable[int] | None = None) -> Column:
    """Signed sum with blank terms as zero; blank only when every term is blank.

    ``blank_sum(a, b, signs=[1, -1])`` is the model's ``a - b``:
    ``blank - x = -x`` and ``blank - blank = blank``.
    """
    signs = list(signs) if signs is not None else [1] * len(terms)
    if len(signs) != len(terms):
        raise ValueError("one sign per term")
    total = None
    for sign, term in zip(signs, terms):
        part = F.coalesce(term, F.lit(0))
        if total is None:
            total = part if sign >= 0 else -part
        else:
            total = total + part if sign >= 0 else total - part
    return F.when(F.coalesce(*terms).isNotNull(), total)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Division that gives blank (null) for a zero or blank denominator."""
    return F.try_divide(_col(numerator), _col(denominator))


def conditional(cond: Column, value: ColumnOrName, otherwise: ColumnOrName | None = None) -> Column:
    """``IF(cond, value, otherwise)``; a missing ``otherwise`` is blank."""
    out = F.when(cond, _col(value))
    return out if otherwise is None else out.otherwise(_col(otherwise))
