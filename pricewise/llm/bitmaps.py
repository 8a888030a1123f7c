"""Fixed-size bitmaps of hashed keys, built by Spark and tested inside tasks.

A bitmap lets a task drop most rows that cannot match before they are shuffled.  Its size is a
constant (16 MB for 2^27 bits), whatever the number of keys: with more keys fewer rows are
dropped, and the join that follows decides in any case.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def key_bitmap(keys: DataFrame, column: str, bits: int = BITS):
    """Broadcast the bitmap of a long column's low ``bits`` bits (nulls are left out)."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    rows = (keys.where(F.col(column).isNotNull())
            .groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("mask")))
    table = rows.toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[table.column("word").to_numpy()] = table.column("mask").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are surely not in the bitmap."""
    low = keys.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    words = bitmap[(low >> np.uint64(6)).astype(np.int64)].view(np.uint64)
    return (words >> (low & np.uint64(63))) & np.uint64(1) != 0
