"""Blocked Bloom filters as small tables.

A filter is a table of 64-bit words, each of which holds the bits of the values that fall in its
block, so a lookup is one equality join with a broadcast table.  It has at most ``MAX_BLOCKS``
words however many values it holds; when there are too many it lets more through, and whoever
needs an exact answer joins what has passed with the values themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize

#: 2 ** 20 words of 64 bits: 8 MB, about 16 MB as rows.
MAX_BLOCKS = 2**20
BITS_PER_VALUE = 16
PROBES = 4


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def _second_hash(value: Column) -> Column:
    return F.xxhash64(value, F.lit(1))


def _bits(second_hash: Column) -> Column:
    """The word with a value's bits set: six bits of its second hash choose each."""
    places = [F.shiftrightunsigned(second_hash, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(PROBES)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), at) for at in places])


def with_possible(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` with the boolean ``possible``: false only if ``values``, distinct in their one column, lack the row's ``column``."""
    (name,) = values.columns
    wanted = max(1, values.count() * BITS_PER_VALUE // 64)
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    words = values.groupBy(_block(F.col(name), blocks).alias("_block")).agg(F.bit_or(_bits(_second_hash(F.col(name)))).alias("_word"))
    # Hashed below the join, once for each row.
    rows = rows.withColumn("_bits", _bits(_second_hash(F.col(column))))
    bits = F.col("_bits")
    hit = F.col(column).isNotNull() & (F.coalesce("_word", F.lit(0).cast("long")).bitwiseAND(bits) == bits)
    joined = rows.join(F.broadcast(materialize(words, "bloom")), _block(F.col(column), blocks) == F.col("_block"), "left")
    return joined.withColumn("possible", hit).drop("_block", "_word", "_bits")
