"""A set of 64-bit keys as a bitmap of fixed size, small enough for every task at any scale.

A bitmap never misses a key. The fuller it is, the more other keys it lets pass,
so whatever uses it must still compare the keys that pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGS = 1 << 18
_SLOT = f"shiftrightunsigned(key, 6) & {LONGS - 1}"
_BIT = "shiftleft(1L, cast(key & 63 as int))"


def _bitmap_rows(keys: DataFrame) -> DataFrame:
    """The bitmap of a ``key`` column in at most ``LONGS`` rows."""
    return keys.groupBy(F.expr(_SLOT).alias("slot")).agg(F.bit_or(F.expr(_BIT)).alias("bits"))


def likely_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, so that later steps move fewer of them.

    Only the bitmap is broadcast, which has the same size for any number of keys.
    """
    found = rows.withColumn("slot", F.expr(_SLOT)).join(F.broadcast(_bitmap_rows(keys)), "slot")
    return found.where(F.expr(f"(bits & {_BIT}) != 0")).select(rows.columns)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of a ``key`` column, gathered as at most ``LONGS`` rows."""
    rows = _bitmap_rows(keys).toArrow()
    bitmap = np.zeros(LONGS, np.int64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned key may be in the set."""
    bits = bitmap[(keys >> np.uint64(6)) & np.uint64(LONGS - 1)] >> (keys & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)
