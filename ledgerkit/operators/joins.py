"""Joins across facts: orders to postings, drill-across and actual vs budget.

Two facts that share dimensions are lined up without a full outer join:
each side is projected to the shared keys with its own measure column (the
other side's measure null), the two are unioned and one grouped aggregate
folds them. That is one shuffle of pre-aggregated rows; a key present on one
side only keeps a null for the other. Null keys group together, as null-safe
matching requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum
from ledgerkit.operators.dimensions import BROADCAST_MAX_ROWS, checked_broadcasts, count_rows_of
from ledgerkit.operators.membership import possible_matches
from ledgerkit.sources.conform import TOTAL, date_from_number_key


def _case_key(c):
    """Case-insensitive match key of a case number or voucher text (blanks count)."""
    return F.lower(c)


def _citing(texts: DataFrame, keys: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Rows of ``texts`` that cite one of ``keys`` (distinct, both in ``_case``).

    A short list of keys is broadcast, which settles the matter. With a long one some rows that cite none remain, but
    nearly all of them are left out before anything is shuffled.
    """
    count = count_rows_of([keys])[0]
    if count <= max_broadcast_rows:
        return texts.join(F.broadcast(keys), "_case", "left_semi")
    return possible_matches(texts, "_case", keys, count)


def ledger_for_orders(postings: DataFrame, order_cases: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
                      ) -> DataFrame:
    """Actuals of postings whose voucher text is an order's case number, per order status.

    A posting counts once per status among its matching order rows and once
    in the total (status null), however many order rows share its case
    number. Order rows are reduced to one row per case with its set of
    statuses. When that case list passes the broadcast size check, postings
    are matched map-side and only matching postings reach the (tiny)
    aggregate by status; otherwise postings that can't match are filtered
    out in their scan task, the others are summed per voucher text (a
    map-side combine, so a heavily repeated text costs one row per task) and
    joined on distinct texts through a shuffle.
    """
    cases = (order_cases.filter(F.col("case_no").isNotNull())
             .groupBy(_case_key(F.col("case_no")).alias("_case"))
             .agg(F.collect_set("status").alias("statuses")))
    (checked,) = checked_broadcasts([cases], max_broadcast_rows)
    texts = postings.filter(F.col("voucher_text").isNotNull()).select(
        _case_key(F.col("voucher_text")).alias("_case"), "amount", F.lit(1).alias("postings"))
    if checked is not cases:
        matched = texts.join(checked, "_case", "inner")
    else:
        per_text = _citing(texts, cases.select("_case"), max_broadcast_rows).groupBy("_case").agg(F.sum("amount").alias("amount"),
                                              F.count(F.lit(1)).alias("postings"))
        matched = per_text.join(cases, "_case", "inner")
    # Each match once per status, plus once for the total (a null status).
    fanned = matched.select(
        F.explode(F.concat(F.col("statuses"), F.array(F.lit(None).cast("string")))).alias("status"),
        "amount", "postings")
    return (fanned.groupBy("status")
            .agg(F.sum("amount").cast(TOTAL).alias("value"), F.sum("postings").cast("bigint").alias("postings")))


def orders_for_ledger(order_cases: DataFrame, selected_postings: DataFrame,
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Order rows cited by at least one selected posting (case-insensitive), each once.

    A left semi join: order rows are neither multiplied by the number of
    citing postings nor deduplicated among themselves. Postings are reduced
    to the keys they cite map-side first, so only cited keys are shuffled.
    """
    keys = (order_cases.filter(F.col("case_no").isNotNull())
            .select(_case_key(F.col("case_no")).alias("_case")).distinct())
    texts = (selected_postings.filter(F.col("voucher_text").isNotNull())
             .select(_case_key(F.col("voucher_text")).alias("_case")))
    cited = _citing(texts, keys, max_broadcast_rows).distinct()
    return (order_cases.join(cited, _case_key(order_cases["case_no"]) == cited["_case"], "left_semi")
            .select("case_no", "registered_ts", "status", "order_amount"))


def order_balances(order_cases: DataFrame, postings: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
                   ) -> DataFrame:
    """Each order case with its latest status, ordered amount, amount posted against it and what remains.

    Case numbers are equal ignoring case; a posting cites the case in its
    voucher text. Postings that cite no case are dropped before the shuffle,
    and the others are summed per text before they meet the cases.
    """
    cases = (order_cases.groupBy(_case_key(F.col("case_no")).alias("_case"))
             .agg(F.max(F.upper("case_no")).alias("case_no"),
                  F.max(F.struct("registered_ts", "status")).alias("latest"),
                  F.sum(F.col("order_amount").try_cast("decimal(18,2)")).cast(TOTAL).alias("ordered_amount")))
    texts = postings.withColumn("_case", _case_key(F.col("voucher_text"))).filter(F.col("_case").isNotNull())
    posted = _citing(texts, cases.select("_case"), max_broadcast_rows).groupBy("_case").agg(F.sum("amount").cast(TOTAL).alias("posted_amount"),
                                        F.count(F.lit(1)).alias("postings"), F.max("posting_date").alias("last_posting"))
    remaining = blank_sum(F.col("ordered_amount"), F.col("posted_amount"), signs=[1, -1]).cast("decimal(29,2)")
    return cases.join(posted, "_case", "left").select(
        "case_no", F.col("latest.status").alias("status"), "ordered_amount", "posted_amount",
        remaining.alias("remaining"), F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"), "last_posting")


def cost_centres_of_properties(cost_centres: DataFrame, property_nos: DataFrame) -> DataFrame:
    """Cost-centre keys whose property is one of ``property_nos`` (column ``property_no``)."""
    return (cost_centres.join(property_nos.select("property_no").distinct(), "property_no", "left_semi")
            .select(F.col("member_sk").alias("cost_centre_sk")))


def _only_cost_centres(df: DataFrame, keep: DataFrame | None) -> DataFrame:
    if keep is None:
        return df
    (checked,) = checked_broadcasts([keep.select("cost_centre_sk").distinct()])
    return df.join(checked, "cost_centre_sk", "left_semi")


def drill_across_floor_area(postings: DataFrame, floor_areas: DataFrame,
                            cost_centres: DataFrame | None = None) -> DataFrame:
    """Ledger actuals and floor area per cost centre and month, on either side.

    Floor-area snapshots are dated by their ``yyyyMMdd`` key; repeated
    snapshots add up, as the area fact is summed per month. ``cost_centres``
    (column ``cost_centre_sk``) restricts both facts: a property filter
    reaches the area fact only through the cost centre (see
    :func:`cost_centres_of_properties`); other ledger filters do not reach
    it.
    """
    postings = _only_cost_centres(postings, cost_centres)
    floor_areas = _only_cost_centres(floor_areas, cost_centres)
    ledger = postings.filter(F.col("month").isNotNull()).select(
        "cost_centre_sk", "month", F.col("amount").alias("_actual"), F.lit(None).cast("double").alias("_area"),
        F.lit(1).alias("_l"), F.lit(0).alias("_a"))
    area_month = F.trunc(date_from_number_key(F.col("time_sk")), "month")
    area = floor_areas.select(
        F.col("cost_centre_sk").cast("bigint").alias("cost_centre_sk"), area_month.alias("month"),
        F.lit(None).cast("decimal(18,2)").alias("_actual"), F.col("area_sqm").alias("_area"),
        F.lit(0).alias("_l"), F.lit(1).alias("_a")).filter(F.col("month").isNotNull())
    both = ledger.unionByName(area)
    return (both.groupBy("cost_centre_sk", "month")
            .agg(F.sum("_actual").cast(TOTAL).alias("actual"), F.sum("_area").alias("area_sqm")))


def actual_vs_budget(postings: DataFrame, budget: DataFrame) -> DataFrame:
    """Actual against budget per cost centre and month; all budget versions add up."""
    actual = postings.filter(F.col("month").isNotNull()).select(
        "cost_centre_sk", "month", F.col("amount").alias("_actual"),
        F.lit(None).cast("decimal(18,2)").alias("_budget"))
    planned = budget.select(
        F.col("cost_centre_sk").cast("bigint").alias("cost_centre_sk"),
        F.trunc(F.to_date("posting_ts"), "month").alias("month"),
        F.lit(None).cast("decimal(18,2)").alias("_actual"),
        F.col("budget_t0").try_cast("decimal(18,2)").alias("_budget")).filter(F.col("month").isNotNull())
    folded = (actual.unionByName(planned)
              .groupBy("cost_centre_sk", "month")
              .agg(F.sum("_actual").cast(TOTAL).alias("actual"), F.sum("_budget").cast(TOTAL).alias("budget")))
    return folded.withColumn("diff", (F.col("actual") - F.col("budget")).cast("decimal(29,2)"))


def cost_per_area(monthly: DataFrame) -> DataFrame:
    """Amount per square metre for each month and the year to date, from :func:`drill_across_floor_area`.

    Amounts add up over the year, while the area is the mean of the months
    that have one. A missing or zero area gives no ratio.
    """
    so_far = (Window.partitionBy("cost_centre_sk", F.year("month")).orderBy("month")
              .rowsBetween(Window.unboundedPreceding, 0))
    out = monthly.select("*", F.sum("actual").over(so_far).cast(TOTAL).alias("ytd_actual"),
                         F.avg("area_sqm").over(so_far).alias("ytd_area_sqm"))
    return out.select("cost_centre_sk", "month", "actual", "area_sqm",
                      F.try_divide(F.col("actual").cast("double"), "area_sqm").alias("cost_per_sqm"),
                      "ytd_actual", "ytd_area_sqm",
                      F.try_divide(F.col("ytd_actual").cast("double"), "ytd_area_sqm").alias("ytd_cost_per_sqm"))


def budget_versions(postings: DataFrame, budget: DataFrame) -> DataFrame:
    """Actual against every budget version by itself, per cost centre and month.

    A version covers the months in which it has a line; each covered month
    shows all cost centres with a posting or a line. Both facts are summed
    before they meet, and only the sums are repeated for each version.
    """
    keys = ["version", "cost_centre_sk", "month"]
    planned = (budget.select("version", F.col("cost_centre_sk").cast("bigint").alias("cost_centre_sk"),
                             F.trunc(F.to_date("posting_ts"), "month").alias("month"),
                             F.col("budget_t0").try_cast("decimal(18,2)").alias("budget"))
               .filter(F.col("month").isNotNull()).groupBy(*keys).agg(F.sum("budget").alias("budget")))
    actual = (postings.filter(F.col("month").isNotNull()).groupBy("cost_centre_sk", "month")
              .agg(F.sum("amount").alias("actual")))
    covered = actual.join(planned.select("version", "month").distinct(), "month")
    both = (planned.unionByName(covered, allowMissingColumns=True).groupBy(*keys)
            .agg(F.sum("actual").cast(TOTAL).alias("actual"), F.sum("budget").cast(TOTAL).alias("budget")))
    diff = blank_sum(F.col("actual"), F.col("budget"), signs=[1, -1]).cast("decimal(29,2)")
    return both.select(*keys, "actual", "budget", diff.alias("diff"))


def cost_by_property(postings: DataFrame, cost_centres: DataFrame, current_properties: DataFrame) -> DataFrame:
    """Actuals per current property and posting year, through cost centre to property.

    The ledger is aggregated to cost centre and year first; the two-hop
    lookup then runs on that small result, so the fact is never joined. A
    posting with no current property lands in the null group, so each year's
    groups add up to the year's total.
    """
    per_cc = (postings.filter(F.col("posting_date").isNotNull())
              .groupBy("cost_centre_sk", F.year("posting_date").alias("year"))
              .agg(F.sum("amount").alias("amount")))
    cc = cost_centres.select(F.col("member_sk").alias("_cc"), F.col("property_no").alias("_cc_property"))
    # One row per property number; should two current versions share one,
    # the name of the lowest version key is shown.
    props = (current_properties.groupBy(F.col("property_no").alias("_pno"))
             .agg(F.min_by("property_name", "property_sk").alias("property_name")))
    # Both lookups run on the aggregated rows; the planner broadcasts the
    # code lists when their estimated size is under the broadcast threshold.
    linked = (per_cc.join(cc, per_cc["cost_centre_sk"] == cc["_cc"], "left")
              .join(props, F.col("_cc_property") == F.col("_pno"), "left"))
    return (linked.groupBy(F.col("_pno").alias("property_no"), "year")
            .agg(F.max("property_name").alias("property_name"),
                 F.sum("amount").cast(TOTAL).alias("value"))
            .select("property_no", "property_name", "year", "value"))


__all__ = ["actual_vs_budget", "budget_versions", "cost_by_property", "cost_per_area", "cost_centres_of_properties",
           "drill_across_floor_area", "ledger_for_orders", "order_balances", "orders_for_ledger"]
