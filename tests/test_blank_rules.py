"""Blank-aware comparisons and sums against a plain Python statement of the rules, on random values."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerkit.functions.blanks import blank_sum, eq, is_in, lt, ne, not_in, starts_with


def _num(v):
    return 0 if v is None else v


def _txt(v):
    return "" if v is None else v.lower()


def test_comparisons_follow_the_blank_rules(spark):
    rnd = random.Random(7)
    texts = [None, "", "917", "2998", " 2998", "AM", "am", "Am ", "1x", " 1x"]
    rows = [(rnd.choice([None, 0, 1, 2, 5, 7, 9]), rnd.choice(texts)) for _ in range(300)]
    df = spark.createDataFrame(rows, "n bigint, t string")
    got = df.select("n", "t", eq("n", 1).alias("eq1"), ne("n", 2).alias("ne2"), lt("n", 7).alias("lt7"),
                    is_in("n", [1, 5]).alias("in15"), not_in("n", [0, 9]).alias("notin09"),
                    eq("t", "AM").alias("eqam"), ne("t", "917").alias("ne917"),
                    is_in("t", ["2998"]).alias("in2998"), starts_with("t", "1").alias("sw1")).collect()
    for r in got:
        n, t = r["n"], r["t"]
        assert r["eq1"] == (_num(n) == 1)
        assert r["ne2"] == (_num(n) != 2)
        assert r["lt7"] == (_num(n) < 7)
        assert r["in15"] == (_num(n) in (1, 5))
        assert r["notin09"] == (_num(n) not in (0, 9))
        assert r["eqam"] == (_txt(t) == "am")
        assert r["ne917"] == (_txt(t) != "917")
        assert r["in2998"] == (_txt(t) == "2998")
        assert r["sw1"] == _txt(t).startswith("1")


def test_blank_sum_is_blank_only_when_every_term_is(spark):
    rnd = random.Random(11)
    values = [None, Decimal("0"), Decimal("2.50"), Decimal("-7.25"), Decimal("100")]
    rows = [tuple(rnd.choice(values) for _ in range(3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2), c decimal(18,2)")
    got = df.select("a", "b", "c", blank_sum(F.col("a"), F.col("b"), F.col("c"), signs=[1, -1, -1]).alias("s"))
    for r in got.collect():
        terms = (r["a"], r["b"], r["c"])
        if all(t is None for t in terms):
            assert r["s"] is None
        else:
            assert r["s"] == (r["a"] or 0) - (r["b"] or 0) - (r["c"] or 0)
