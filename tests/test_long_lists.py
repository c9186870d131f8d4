"""Order matching and lookups give the same rows when a list is too long to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators import joins as J
from ledgerkit.operators.membership import possible_matches
from ledgerkit.plans.common import read_postings
from ledgerkit.sources.readers import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_order_matching_is_the_same_with_and_without_broadcast(spark, folder):
    postings = read_postings(spark, data_dir(folder), extra=["voucher_text"])
    orders = read_table(spark, data_dir(folder), "order_cases")
    for job in (lambda n: J.ledger_for_orders(postings, orders, n), lambda n: J.orders_for_ledger(orders, postings, n),
                lambda n: J.order_balances(orders, postings, n)):
        rows = [tuple(r) for r in job(0).collect()]
        assert rows
        assert_same_rows(rows, [tuple(r) for r in job(2_000_000).collect()])


def test_texts_that_match_no_key_stay_behind(spark):
    keys = spark.range(0, 5000).select(F.concat(F.lit("case "), "id").alias("k"))
    rows = spark.range(0, 200_000).select(F.concat(F.lit("case "), "id").alias("k"), "id").union(
        spark.createDataFrame([(None, -1)], "k string, id long"))
    kept = {r.id for r in possible_matches(rows, "k", keys, 5000).collect()}
    assert kept >= {*range(5000)}
    assert len(kept) < 5000 + 195_000 * 0.08 and -1 not in kept
    assert possible_matches(rows, "k", keys.limit(0), 0).count() == 0
