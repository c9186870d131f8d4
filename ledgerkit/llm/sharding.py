"""Uniform shuffle of documents into shards of exactly equal row counts.

A uniform permutation cut into shards sends a random number of rows from each
block of the input to each shard; these numbers form a matrix with fixed row and
column sums whose law is hypergeometric. So the matrix is drawn first, exactly,
and then rows move only once:

1. rows are dealt into blocks by a hash of their id, and counted;
2. the matrix is drawn by halving: the places of all shards are split between
   the first and the second half of the blocks, and so on down to one block;
3. each block permutes its rows and deals them out by its line of the matrix;
4. each shard permutes what it has received.

Only built-in expressions are used. Draws come from hashes of the seed, so a
task that runs again repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerkit.llm.scratch import Scratch

#: Rows of a block, about; blocks are permuted in one task each.
BLOCK_ROWS = 100_000


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on nothing but ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(1 << 52)


def hypergeometric(total: Column, marked: Column, drawn: Column, *seed: Column) -> Column:
    """How many of ``drawn`` balls are marked, out of ``total`` balls of which ``marked`` are.

    Starts at the likeliest count and walks away from it on both sides, nine
    standard deviations and some steps more. Each count's weight follows from its
    neighbour's; the draw is the count that a weighted reservoir of size one holds at the end.
    """
    n, k, m = (x.cast("double") for x in (total, marked, drawn))
    low, high = F.greatest(F.lit(0.0), m + k - n), F.least(m, k)
    mode = F.least(high, F.greatest(low, F.floor((m + 1) * (k + 1) / (n + 2)).cast("double")))
    spread = F.sqrt(m * (k / F.greatest(n, F.lit(1.0))) * (1 - m / F.greatest(n, F.lit(1.0))))
    steps = F.least(F.greatest(high - mode, mode - low), F.ceil(9 * spread) + 30).cast("int")

    def step(state: Column, i: Column) -> Column:
        up, down = mode + i, mode - i
        above = F.when(up > high, 0.0).otherwise(
            state.above * (k - up + 1) * (m - up + 1) / (up * F.greatest(n - k - m + up, F.lit(1.0))))
        below = F.when(down < low, 0.0).otherwise(
            state.below * (down + 1) * (n - k - m + down + 1) / ((k - down) * (m - down)))
        sum_up = state.sum + above
        sum_down = sum_up + below
        first = F.when(uniform(*seed, i, F.lit(1)) * sum_up < above, up).otherwise(state.held)
        return F.struct(above.alias("above"), below.alias("below"), sum_down.alias("sum"),
                        F.when(uniform(*seed, i, F.lit(2)) * sum_down < below, down).otherwise(first).alias("held"))

    start = F.struct(F.lit(1.0).alias("above"), F.lit(1.0).alias("below"), F.lit(1.0).alias("sum"), mode.alias("held"))
    walk = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(walk, start, step, lambda s: s.held.cast("long"))


def split_places(places: Column, rows: Column, *seed: Column) -> Column:
    """Deal ``rows`` rows onto shards with ``places`` free places each: one line of the matrix."""
    def deal(state: Column, free: Column) -> Column:
        own = hypergeometric(state.free, free, state.rows, *seed, F.size(state.line))
        return F.struct((state.free - free).alias("free"), (state.rows - own).alias("rows"),
                        F.concat(state.line, F.array(own)).alias("line"))

    everything = F.aggregate(places, F.lit(0).cast("long"), lambda a, x: a + x)
    start = F.struct(everything.alias("free"), rows.cast("long").alias("rows"), F.array().cast("array<long>").alias("line"))
    return F.aggregate(places, start, deal, lambda s: s.line)


def communication_matrix(counts: DataFrame, blocks: int, places: list[int], seed: int, scratch: Scratch) -> DataFrame:
    """For each of ``blocks`` blocks, the rows that go to each shard.

    ``counts`` has ``block`` and ``n``. The counts of a range of blocks travel as an
    array that is cut in two at every level. Returns ``block`` and ``line``.
    """
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("block", "n"))), lambda x: x.n)
    level = counts.agg(ordered.alias("sizes")).select(
        F.lit(0).alias("begin"), "sizes", F.array(*[F.lit(p).cast("long") for p in places]).alias("line"))
    width = blocks
    while width > 1:
        half = (F.size("sizes") / 2).cast("int")
        first = F.slice("sizes", F.lit(1), half)
        rows = F.aggregate(first, F.lit(0).cast("long"), lambda a, x: a + x)
        parted = level.select("begin", "sizes", "line", half.alias("half"), F.when(
            F.size("sizes") > 1, split_places(F.col("line"), rows, F.lit(seed), F.col("begin"), F.lit(width))).alias("left"))
        rest = F.zip_with("line", "left", lambda a, b: a - b)
        halves = F.when(F.col("left").isNull(), F.array(F.struct("begin", "sizes", "line"))).otherwise(F.array(
            F.struct("begin", F.slice("sizes", F.lit(1), F.col("half")).alias("sizes"), F.col("left").alias("line")),
            F.struct((F.col("begin") + F.col("half")).alias("begin"),
                     F.slice("sizes", F.col("half") + 1, F.size("sizes")).alias("sizes"), rest.alias("line"))))
        # Each level is stored: its draws are read twice.
        level = scratch.save(parted.select(F.inline(halves)))
        width = -(-width // 2)
    return level.select(F.col("begin").alias("block"), "line")


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Give every document a shard and a slot in it, uniformly at random; shard sizes differ by one row at most.

    Returns ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0, without gaps). A null text counts as
    an empty one. Repeated rows and rows without an id are dealt like others.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark)
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    total = docs.select("doc_id").count()
    blocks = max(1, round(total / BLOCK_ROWS), min(total, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # Rows of one id, or without any, may be many: what else they hold spreads them.
    rows = scratch.save(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size", F.when(
        F.col("doc_id").isNull(), F.monotonically_increasing_id())), F.lit(blocks)).cast("int")))
    counts = (rows.groupBy("block").agg(F.count("*").alias("n"))
              .union(spark.range(blocks).select(F.col("id").cast("int"), F.lit(0).cast("long")))
              .groupBy("block").agg(F.sum("n").alias("n")))
    places = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(counts, blocks, places, seed, scratch)

    def order(turn: int) -> list[Column]:
        return [F.xxhash64("doc_id", "text_crc32", F.lit(seed), F.lit(turn)), F.col("doc_id"), F.col("text_crc32"), F.col("size")]

    placed = rows.withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy(*order(1))) - 1)
    # The shard is the first one whose running total in the block's line exceeds the rank.
    upto = F.aggregate("line", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("shard")), lambda a, x: F.struct(
        (a.sum + x).alias("sum"), (a.shard + F.when(a.sum + x <= F.col("rank"), 1).otherwise(0)).alias("shard")), lambda a: a.shard)
    dealt = scratch.save(placed.join(matrix, "block").select("doc_id", "size", "text_crc32", upto.alias("shard"))
                         .withColumn("part", F.pmod(order(2)[0], F.lit(blocks)).cast("int")))
    # A shard is permuted in parts, each in one task: rows fall into parts at random, and parts follow each other.
    sizes = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = scratch.save(sizes.select("shard", "part", F.coalesce(before, F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order(3))) - 1
    return dealt.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    return shuffled_shards(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
