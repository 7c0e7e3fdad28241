"""Hashes of many strings at once, and a filter of fixed size over 64-bit hashes.

The filter tells which hashes may belong to a set. It never denies a member, so it only saves work.
A set of any size fits: a crowded filter lets more through. Its size bounds what the driver
gathers and what is broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
ROW_BITS = 32_768  # bits in one bitmap of Spark's bitmap functions

# The hash of a string is the sum of its symbols times powers of BASE, which makes the hash of any
# part a difference of two sums.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2 to the 64."""
    out = np.full(count, base)
    out[:1] = 1
    return np.cumprod(out)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with all bits spread out."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter, as bytes, of the members in the only column of ``hashes`` (bigint, no nulls)."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(1 << BITS))
    rows = (hashes.select(F.floor(bit / ROW_BITS).alias("row"), (bit % ROW_BITS).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = row["row"] * ROW_BITS // 8
        table[start:start + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (uint64) may be a member."""
    bit = hashes & np.uint64((1 << BITS) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
