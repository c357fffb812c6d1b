"""Bitmaps of 64-bit hashes: small enough to send everywhere, whatever the number of rows.

A bitmap never misses a hash that it was built from; it lets some others through, which a
later join or check must sort out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap(grams: DataFrame, bits: int = 24) -> np.ndarray:
    """A bitmap of ``2**bits`` bits of column gram (long)."""
    slot = F.shiftrightunsigned("gram", 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - bits}) & 63 as int))")
    rows = grams.select(F.shiftright(slot, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def likely(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be in the bitmap."""
    slot = hashes >> np.uint64(64 - (len(bits).bit_length() + 5))
    return np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
