"""Bloom filters as small tables, built and tested with SQL functions only.

A filter has BLOCKS blocks of 32,768 bits. A hash picks one block and two bits in it. The
filter is a table of (block, bits) with one row per block that has any bit set, so it can
never exceed BLOCKS * 4 KB (8 MB) and is safe to broadcast whatever it was built from. More
keys than it has room for only let more rows through; they never lose one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BLOCKS = 2048
BLOCK_BITS = 32_768


def _block(key: Column) -> Column:
    return F.pmod(key, F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> list[Column]:
    """Two bit positions, from parts of the hash that the block doesn't use."""
    return [F.shiftrightunsigned(key, by).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("long") for by in (15, 40)]


def _table(slots: DataFrame) -> DataFrame:
    return slots.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _slots(hashes: DataFrame) -> DataFrame:
    """One row per hash and bit; `hashes` has one long column, `key`, of evenly spread values."""
    return hashes.where("key is not null").select(_block(F.col("key")).alias("block"), F.explode(F.array(*_bits(F.col("key")))).alias("bit"))


def filter_of(hashes: DataFrame) -> DataFrame:
    """The filter of all values of column `key`."""
    return _table(_slots(hashes))


def filter_of_repeated(hashes: DataFrame) -> DataFrame:
    """The filter of all values of `key` that may occur more than once.

    Only bits that two or more rows have set remain. A value that occurs twice has set both
    of its bits twice, so it always passes; a value that occurs once passes only when other
    values share both of its bits.
    """
    hits = _slots(hashes).groupBy("block", "bit").agg(F.count("*").alias("hits"))
    return _table(hits.where("hits > 1"))


def maybe_in(df: DataFrame, key: str, table: DataFrame, flag: str) -> DataFrame:
    """`df` with the boolean `flag`: false where the hash in column `key` is certainly not in the filter."""
    block, bits = f"{flag}_block", f"{flag}_bits"
    known = F.broadcast(table.select(F.col("block").alias(block), F.col("bits").alias(bits)))

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col(bits), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    first, second = _bits(F.col(key))
    return (
        df.join(known, _block(F.col(key)) == F.col(block), "left")
        .withColumn(flag, F.when(F.col(bits).isNull(), False).otherwise(is_set(first) & is_set(second)))
        .drop(block, bits)
    )
