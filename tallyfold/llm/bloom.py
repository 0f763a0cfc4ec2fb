"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# 2^22 64-bit slots take 32 MB. Overfilling adds false positives, but never false negatives.
_MAX_SLOT_BITS = 22
_MIN_SLOT_BITS = 16
# A hash's high bits select a slot, and the six bits at each offset select a bit in that slot.
_PROBE_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of 64-bit hashes. Lookups may return false positives."""

    slots: np.ndarray
    shift: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        slots = self.slots[(hashes >> self.shift).view(np.int64)]
        indices = np.flatnonzero(slots)
        for offset in _PROBE_SHIFTS:
            indices = indices[
                (slots[indices] >> ((hashes[indices] >> offset) & 63)) & 1 == 1
            ]
        return indices


def broadcast_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Build and broadcast a `BloomFilter` from a single-column DataFrame of well-mixed hashes."""
    hashes_df = hashes_df.toDF("hash")
    slot_bits = min(
        max((4 * hashes_df.count()).bit_length(), _MIN_SLOT_BITS), _MAX_SLOT_BITS
    )
    masks = (
        expr(f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))")
        for offset in _PROBE_SHIFTS
    )
    slot_table = (
        hashes_df.groupBy(shiftrightunsigned("hash", 64 - slot_bits).alias("slot"))
        .agg(bit_or(reduce(Column.bitwiseOR, masks)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(2**slot_bits, np.uint64)
    slots[slot_table["slot"].to_numpy()] = slot_table["bits"].to_numpy().view(np.uint64)
    return hashes_df.sparkSession.sparkContext.broadcast(
        BloomFilter(slots, 64 - slot_bits)
    )
