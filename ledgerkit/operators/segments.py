"""Rule-based reporting segments.

A segment is a named rule over posting attributes: a conjunction of
blank-aware predicates on account, P&L row, cost centre, follow-up code,
project and counterparty. Segments overlap, so a posting can belong to
several; they are therefore evaluated as separate conditional sums over one
scan, never as a single ``CASE`` label.

A segment's predicates replace the caller's filters on the same columns
(the report model's filter override), so rules are applied to the raw
postings, and callers add their own filters only on other columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import all_of, eq, is_in, lt, ne, not_in, starts_with
from ledgerkit.sources.conform import TOTAL


@dataclass(frozen=True)
class Segment:
    """A reporting segment: its name, its rule and the attributes the rule reads."""

    name: str
    rule: Callable[[], Column]
    attributes: tuple[str, ...]


# Codes the segment rules test, as the chart of accounts and code lists define them.
EXCLUDED_FOLLOWUP2 = "917"                       # follow-up group kept out of the segments
MANAGEMENT_EXCLUDED_ACCOUNTS = (3541, 4798)
MANAGEMENT_EXCLUDED_COUNTERPARTIES = (6009, 6010, 999, 9999)
COST_CENTRE_2998 = "2998"
AU_COST_CENTRES = ("2990",)
AU_ACCOUNT_LIMIT = 7700
LTH_SECONDARY_ACCOUNT = 4513
ADMIN_OP_ID = "10"

SEGMENTS: tuple[Segment, ...] = (
    Segment("segment_income_statement",
            lambda: lt("pnl_row_index", 7),
            ("pnl_row_index",)),
    Segment("segment_management",
            lambda: all_of(ne("account_bas_mgmt", 2), eq("cost_centre_bas_mgmt", 1), eq("project_bas_mgmt", 1),
                           eq("followup_bas_mgmt", 1), ne("followup_code2", EXCLUDED_FOLLOWUP2),
                           not_in("account_no", MANAGEMENT_EXCLUDED_ACCOUNTS),
                           not_in("counterparty_no", MANAGEMENT_EXCLUDED_COUNTERPARTIES),
                           lt("pnl_row_index", 7), ne("pnl_row_index", 5)),
            ("account_bas_mgmt", "cost_centre_bas_mgmt", "project_bas_mgmt", "followup_bas_mgmt", "followup_code2",
             "account_no", "counterparty_no", "pnl_row_index")),
    Segment("segment_cost_center_2998",
            lambda: all_of(ne("account_bas_2998", 2), ne("counterparty_bas_2998", 2), eq("followup_bas_2998", 1),
                           ne("followup_code2", EXCLUDED_FOLLOWUP2), eq("cost_centre_code", COST_CENTRE_2998),
                           lt("pnl_row_index", 5)),
            ("account_bas_2998", "counterparty_bas_2998", "followup_bas_2998", "followup_code2", "cost_centre_code",
             "pnl_row_index")),
    Segment("segment_management_external",
            lambda: all_of(ne("account_bas_mgmt_ext", 2), eq("cost_centre_bas_mgmt_ext", 1),
                           eq("followup_bas_mgmt_ext", 1), eq("project_bas_mgmt_ext", 1),
                           eq("counterparty_bas_mgmt_ext", 1)),
            ("account_bas_mgmt_ext", "cost_centre_bas_mgmt_ext", "followup_bas_mgmt_ext", "project_bas_mgmt_ext",
             "counterparty_bas_mgmt_ext")),
    Segment("segment_au",
            lambda: all_of(ne("account_bas_au", 2), eq("followup_bas_au", 1), ne("followup_code2", EXCLUDED_FOLLOWUP2),
                           is_in("cost_centre_code", AU_COST_CENTRES), lt("account_no", AU_ACCOUNT_LIMIT),
                           lt("pnl_row_index", 7)),
            ("account_bas_au", "followup_bas_au", "followup_code2", "cost_centre_code", "account_no",
             "pnl_row_index")),
    Segment("segment_operations",
            lambda: all_of(eq("followup_bas_ops", 1), ne("followup_code2", EXCLUDED_FOLLOWUP2),
                           starts_with("cost_centre_code", "2")),
            ("followup_bas_ops", "followup_code2", "cost_centre_code")),
    Segment("segment_lth",
            lambda: eq("account2_no", LTH_SECONDARY_ACCOUNT),
            ("account2_no",)),
    Segment("segment_administration",
            lambda: all_of(eq("cost_centre_adm_op_id", ADMIN_OP_ID), ne("followup_code2", EXCLUDED_FOLLOWUP2),
                           starts_with("cost_centre_label", "1")),
            ("cost_centre_adm_op_id", "followup_code2", "cost_centre_label")),
)

SEGMENTS_BY_NAME: dict[str, Segment] = {s.name: s for s in SEGMENTS}

# Ledger keys the segment attributes are looked up by.
SEGMENT_KEYS: tuple[str, ...] = ("account_sk", "cost_centre_sk", "followup_sk", "project_sk", "counterparty_sk")


def segment_attributes(segments: Sequence[Segment]) -> list[str]:
    out: list[str] = []
    for s in segments:
        out.extend(a for a in s.attributes if a not in out)
    return out


def segment_by_month(postings: DataFrame, segment: Segment) -> DataFrame:
    """Monthly sum of one segment: one row per month with a matching posting.

    The rule is applied before the aggregate, so only matching postings are
    shuffled. A month whose matching postings all lack an amount keeps its
    row with a null value.
    """
    matched = postings.filter(F.col("month").isNotNull() & segment.rule())
    return (matched.groupBy("month")
            .agg(F.sum("amount").cast(TOTAL).alias("value")))


def segment_summary(postings: DataFrame, segments: Sequence[Segment] = SEGMENTS) -> DataFrame:
    """Every segment side by side, by month, from one scan and one shuffle.

    Each posting adds to every segment it matches. Returns one row per
    segment and month with at least one matching posting.
    """
    aggs = []
    for i, s in enumerate(segments):
        rule = s.rule()
        aggs.append(F.sum(F.when(rule, F.col("amount"))).cast(TOTAL).alias(f"v{i}"))
        aggs.append(F.count(F.when(rule, F.lit(1))).alias(f"n{i}"))
    wide = postings.filter(F.col("month").isNotNull()).groupBy("month").agg(*aggs)
    long = F.array(*[F.struct(F.lit(s.name).alias("segment"), F.col(f"v{i}").alias("value"),
                              F.col(f"n{i}").alias("n")) for i, s in enumerate(segments)])
    return (wide.select("month", F.inline(long))
            .filter(F.col("n") > 0)
            .select("segment", "month", "value"))


__all__ = ["SEGMENTS", "SEGMENTS_BY_NAME", "SEGMENT_KEYS", "Segment", "segment_attributes", "segment_by_month",
           "segment_summary"]
