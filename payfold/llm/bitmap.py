"""A set of 64-bit hashes as a bitmap of fixed size, to filter rows before a shuffle.

Every task can hold the bitmap, whatever the number of hashes, so a filter needs no join. It
lets all marked hashes pass, and others that share their leading bits; callers must allow for
those. A fuller bitmap filters less but never loses a row.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bitmap_of(hashes: DataFrame) -> Broadcast:
    """The bitmap of the one bigint column of ``hashes``, sent to all executors."""
    # Spark's buckets of 32,768 bits begin at the positions 1, 32769 and so on.
    spot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS) + 1
    parts = (hashes.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")))
    whole = np.zeros((1 << BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        whole[at:at + 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(whole)


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the set."""
    spot = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    byte = bitmap[(spot >> np.uint64(3)).astype(np.int64)]
    return (byte >> (spot & np.uint64(7)).astype(np.uint8)) & 1 > 0
