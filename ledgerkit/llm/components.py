"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.scratch import Scratch


def _hook(edges: DataFrame, scratch: Scratch, smaller_only: bool) -> tuple[DataFrame, DataFrame]:
    """Connect neighbours of each node to the smallest of them (itself included)."""
    if smaller_only:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = scratch.save(sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    near = sides.join(least, "a")
    out = near.where("b != least" if smaller_only else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller_only:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct(), least


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; returns ``node`` and ``root``.
    Alternates the large-star and small-star steps (Kiveris et al., 2014),
    which need a number of steps that grows with the logarithm of the longest
    path. Each node's minimum is combined before the shuffle and joined back,
    so a node with very many edges is a skewed join that Spark splits.
    """
    current = scratch.save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct())
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = mark
        large, used = _hook(current, scratch, smaller_only=False)
        middle = scratch.save(large)
        scratch.drop(used, current)
        small, used = _hook(middle, scratch, smaller_only=True)
        current = scratch.save(small)
        scratch.drop(used, middle)
