"""A small filter for rows that may match a long list of keys.

When a key list is too long to broadcast, most rows of a fact that match none of
its keys would still be shuffled to find that out. A Bloom filter with one hash
function keeps them out: every key sets one bit, at least 16 bits are kept for a
key, and rows whose bit isn't set stay behind in their scan task. About one in 17 of the rest passes
by chance, so the exact join still follows. The bits are broadcast in rows of 4 kB; their
number is bounded, beyond which only more rows pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter: 128 MB.
MAX_BITS = 1 << 30
#: Bits of one row of the filter.
ROW_BITS = 32768


def _place(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def possible_matches(rows: DataFrame, column: str, keys: DataFrame, count: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` is in no row of ``keys``; none that matches is lost.

    ``keys`` has the same column, and about ``count`` rows. Rows with a null there match nothing.
    """
    bits = min(MAX_BITS, max(ROW_BITS, 1 << (16 * max(1, count) - 1).bit_length()))
    place = _place(F.col(column), bits)
    stored = (keys.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_row"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    found = rows.join(F.broadcast(stored), F.bitmap_bucket_number(place) == F.col("_row"))
    return found.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


__all__ = ["MAX_BITS", "possible_matches"]
