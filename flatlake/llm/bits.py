"""A filter of hashed keys with a fixed size, for every task to hold.

It never misses a key. The more keys it holds, the more strangers it lets through,
so it saves work but decides nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_filter(keys: DataFrame, bits: int) -> Broadcast:
    """The ``key`` column of ``keys`` as ``2 ** bits`` bits, of which at most that many reach the driver."""
    slot = F.shiftrightunsigned("key", 64 - bits)
    words = keys.select(slot.alias("slot")).selectExpr("shiftright(slot, 6) AS word", "shiftleft(1L, CAST(slot & 63 AS INT)) AS bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit key, whether the filter may hold it."""
    bits = len(table).bit_length() + 5
    slot = keys >> np.uint64(64 - bits)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
