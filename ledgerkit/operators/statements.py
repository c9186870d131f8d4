"""Investment and result-item statements.

A statement line is a signed list of conditional sums ("terms"). All terms
of a statement are computed in one aggregate over one scan of the postings;
lines are then formed with blank arithmetic (a blank term counts as zero,
and a line is blank only when all its terms are) and unpivoted into a long
statement with its total lines flagged.

The statements here sum actuals. A report of another measure (see
``ledgerkit.operators.report``) keeps the pinned terms on actuals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import all_of, blank_sum, eq, is_in, not_in
from ledgerkit.sources.conform import TOTAL

# Voucher types that are not regular postings (depreciation, accrual, year-end runs).
IRREGULAR_VOUCHER_TYPES = ("AM", "AT", "YE", "YEM")
PARKING_BUYOUT_ACTIVITY = "4410"
LAND_AND_SHARES_ACTIVITIES = ("1110", "1115")
SUBSIDY_ACTIVITY = "7120"
VAT_ACTIVITY = "7510"
ABORTIVE_DESIGN_ACCOUNTS = (4921, 6399, 7998)
ABORTIVE_DESIGN_FOLLOWUP = "907"
STAFF_COST_GROUP = "Utgifter/kostnader för personal"
STAFF_FUNCTION = "NYP"
CAPITALISED_PM_ACCOUNT = 3871
OTHER_ADMIN_GROUP = "Övriga externa rörelseutgifter/kostnader"


def _regular() -> Column:
    return not_in("voucher_type_code", IRREGULAR_VOUCHER_TYPES)


def _abortive_design() -> Column:
    return all_of(is_in("account_no", ABORTIVE_DESIGN_ACCOUNTS), eq("followup_code", ABORTIVE_DESIGN_FOLLOWUP))


@dataclass(frozen=True)
class Term:
    """A conditional sum: its rule and the attribute columns whose caller filters the rule replaces.

    A ``pinned`` term sums actuals whatever measure a report shows.
    """

    rule: Callable[[], Column]
    overrides: frozenset[str] = field(default_factory=frozenset)
    pinned: bool = False


# Terms of the accrued-investment statement.
INVESTMENT_TERMS: dict[str, Term] = {
    "regular": Term(_regular, frozenset({"voucher_type_code"}), pinned=True),
    "parking": Term(lambda: eq("activity_code", PARKING_BUYOUT_ACTIVITY), frozenset({"activity_code"})),
    "abortive": Term(_abortive_design, frozenset({"account_no", "followup_code"}), pinned=True),
    "land": Term(lambda: is_in("activity_code", LAND_AND_SHARES_ACTIVITIES), frozenset({"activity_code"})),
    "subsidy": Term(lambda: all_of(eq("activity_code", SUBSIDY_ACTIVITY), _regular()),
              frozenset({"activity_code", "voucher_type_code"})),
    "vat": Term(lambda: eq("activity_code", VAT_ACTIVITY), frozenset({"activity_code"})),
}
INVESTMENT_ATTRIBUTES = ("voucher_type_code", "activity_code", "account_no", "followup_code")
INVESTMENT_KEYS = ("account_sk", "voucher_type_sk", "activity_sk", "followup_sk")

# Terms of the result-item statement.
RESULT_TERMS: dict[str, Term] = {
    "staff": Term(lambda: all_of(eq("account_rr_lev1_name", STAFF_COST_GROUP), eq("function_code", STAFF_FUNCTION)),
               frozenset({"account_rr_lev1_name", "function_code"})),
    "capitalised_pm": Term(lambda: eq("account_no", CAPITALISED_PM_ACCOUNT), frozenset({"account_no"}), pinned=True),
    "other_admin": Term(lambda: eq("account_rr_lev1_name", OTHER_ADMIN_GROUP), frozenset({"account_rr_lev1_name"})),
    "abortive_expense": Term(_abortive_design, frozenset({"account_no", "followup_code"}), pinned=True),
}
RESULT_ATTRIBUTES = ("account_no", "account_rr_lev1_name", "function_code", "followup_code")
RESULT_KEYS = ("account_sk", "function_sk", "followup_sk")


@dataclass(frozen=True)
class Line:
    """A statement line: number, name, signed terms, total flag, never-blank flag."""

    line_no: int
    name: str
    terms: tuple[tuple[str, int], ...]
    is_total: bool = False
    never_blank: bool = False


INVESTMENT_LINES: tuple[Line, ...] = (
    Line(1, "investments", (("regular", 1), ("parking", -1), ("abortive", -1), ("land", -1))),
    Line(2, "investment_vat", (("vat", 1),)),
    Line(3, "investment_subsidy", (("subsidy", 1),)),
    Line(4, "investments_gross", (("regular", 1), ("parking", -1), ("abortive", -1), ("land", -1), ("subsidy", 1),
                                  ("vat", 1)), is_total=True),
    Line(5, "land_and_shares", (("land", 1),)),
    Line(6, "parking_buyout", (("parking", 1),)),
    Line(7, "abortive_design", (("abortive", 1),)),
    # Gross plus land and shares, parking buy-outs and abortive design; those
    # cancel numerically (the value is regular + subsidy + vat) but still make
    # the line non-blank.
    Line(8, "investments_net", (("regular", 1), ("parking", -1), ("abortive", -1), ("land", -1), ("subsidy", 1),
                                ("vat", 1), ("land", 1), ("parking", 1), ("abortive", 1)), is_total=True),
)

RESULT_LINES: tuple[Line, ...] = (
    Line(1, "staff_cost", (("staff", 1),)),
    Line(2, "capitalised_project_management", (("capitalised_pm", 1),)),
    Line(3, "other_admin_cost", (("other_admin", 1),)),
    Line(4, "abortive_design_expense", (("abortive_expense", 1),)),
    Line(5, "result_items_total", (("staff", 1), ("capitalised_pm", 1), ("other_admin", 1), ("abortive_expense", 1)),
         is_total=True, never_blank=True),
)


def override_filters(rule: Column, overrides: frozenset[str], filters: Mapping[str, Column]) -> Column:
    """A term's condition under the caller's filters.

    The caller's filter on a column the term sets itself is replaced by the
    term's rule; filters on other columns still apply. That is why a global
    ``filter`` before the aggregate would be wrong: it would drop rows that
    an overriding term brings back.
    """
    kept = [pred for column, pred in filters.items() if column not in overrides]
    return all_of(rule, *kept)


def monthly_terms(postings: DataFrame, terms: Mapping[str, Term],
                  filters: Mapping[str, Column] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Monthly conditional sums of every term per group, plus the group's posting count.

    ``filters`` maps an attribute column to the caller's predicate on it;
    ``by`` are grouping attribute columns. A term that sets a column which
    is also a grouping key replaces that key's filter too: its value is the
    same for every member of the key. Such terms are summed without the
    overridden keys (one aggregate per distinct set of remaining keys) and
    joined back to the groups on the remaining keys; the joins run on
    aggregated rows only.
    """
    filters = dict(filters or {})
    by = list(by)
    dated = postings.filter(F.col("month").isNotNull())

    def term_sum(name: str, t: Term):
        return F.sum(F.when(override_filters(t.rule(), t.overrides, filters), F.col("amount"))).alias(name)

    plain = {n: t for n, t in terms.items() if not (t.overrides & set(by))}
    main = dated.groupBy(*by, "month").agg(*[term_sum(n, t) for n, t in plain.items()],
                                           F.count(F.lit(1)).alias("postings"))
    by_keys: dict[tuple[str, ...], dict[str, Term]] = {}
    for n, t in terms.items():
        if n not in plain:
            kept = tuple(k for k in by if k not in t.overrides)
            by_keys.setdefault(kept, {})[n] = t
    for kept, group in by_keys.items():
        side = dated.groupBy(*kept, "month").agg(*[term_sum(n, t) for n, t in group.items()])
        # Null keys must match too: the unknown member is a group of its own.
        cond = [main["month"] == side["month"]] + [main[k].eqNullSafe(side[k]) for k in kept]
        main = main.join(side, cond, "left").drop(*[side[k] for k in kept], side["month"])
    return main.select(*by, "month", *terms, "postings")


def line_value(line: Line) -> Column:
    cols = [F.col(t) for t, _ in line.terms]
    value = blank_sum(*cols, signs=[s for _, s in line.terms])
    if line.never_blank:
        value = F.coalesce(value, F.lit(0))
    return value.cast(TOTAL)


def statement(monthly: DataFrame, lines: Sequence[Line], by: Sequence[str] = ()) -> DataFrame:
    """The long statement: one row per group, month and line with a non-blank value."""
    rows = F.array(*[
        F.struct(F.lit(line.line_no).alias("line_no"), F.lit(line.name).alias("line"),
                 line_value(line).alias("value"),
                 (F.lit(1) if line.is_total else F.lit(None)).cast("int").alias("is_total"))
        for line in lines])
    return (monthly.select(*by, "month", F.inline(rows))
            .filter(F.col("value").isNotNull())
            .select(*by, "month", "line_no", "line", "value", "is_total"))


def statement_line(monthly: DataFrame, line: Line, by: Sequence[str] = ()) -> DataFrame:
    """One line as ``by + [month, value]``, non-blank months only."""
    return (monthly.select(*by, "month", line_value(line).alias("value"))
            .filter(F.col("value").isNotNull()))


__all__ = [
    "INVESTMENT_ATTRIBUTES", "INVESTMENT_KEYS", "INVESTMENT_LINES", "INVESTMENT_TERMS", "Line",
    "RESULT_ATTRIBUTES", "RESULT_KEYS", "RESULT_LINES", "RESULT_TERMS", "Term", "line_value", "monthly_terms",
    "override_filters", "statement", "statement_line",
]
