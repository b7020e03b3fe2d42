"""A bitmap of hashed words that tasks use to leave out words of no interest.

Its size is fixed, so it can be sent to every executor at any scale.  It may
let through words that are not in the set, never the reverse; whoever uses it
joins exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in a bitmap; 16 MB.
BITS = 1 << 27


def build_bitmap(values: DataFrame, number: Column) -> np.ndarray:
    """One bit for each ``number`` (0 or more) modulo ``BITS``, as bytes with
    the lowest bit first.  Spark sets the bits in parts of 4 KB."""
    part = 1 << 15
    parts = (values.select((number % BITS).alias("place")).groupBy(F.expr(f"place div {part}").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % part).alias("bits")))
    out = np.zeros(BITS // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        start = row["part"] * part // 8
        out[start:start + part // 8] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return out


def in_bitmap(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers % numbers.dtype.type(8 * len(bits))
    return (bits[place >> numbers.dtype.type(3)] >> (place & numbers.dtype.type(7)).astype(np.uint8)) & 1 == 1
