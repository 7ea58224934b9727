"""A size-bounded Bloom filter that lets most rows skip the shuffle in a selective join."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Each key sets four bits in one 64-bit slot. Its low 24 bits select the bits; higher bits, the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, with no false negatives and few false positives.

    Its size is capped at ``max_slots`` slots. Above about four keys per slot the false positive
    rate rises, which costs time but does not affect the result of the subsequent exact join.
    """

    def __init__(self, keys_df: DataFrame, key: Column, max_slots: int = 1 << 20):
        self._slots = min(1 << (keys_df.count() // 2).bit_length(), max_slots)
        self._table = keys_df.groupBy(self._slot(key).alias("_slot")).agg(
            bit_or(_bit_mask(key)).alias("_bits")
        )

    def passed(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return self._join(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return self._join(df, key, "left_anti")

    def array_probe(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build an executor-side probe that returns the indices of uint64 hashes that may match."""
        populated_slots = self._table.toArrow()
        bitset = np.zeros(self._slots, np.uint64)
        bitset[populated_slots["_slot"].to_numpy()] = (
            populated_slots["_bits"].to_numpy().view(np.uint64)
        )

        def probe(hashes: np.ndarray) -> np.ndarray:
            slots = bitset[(hashes >> _SLOT_SHIFT).view(np.int64) & (len(bitset) - 1)]
            candidates = np.flatnonzero((slots >> (hashes & 63)) & 1)
            for shift in _BIT_SHIFTS[1:]:
                candidates = candidates[
                    (slots[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 > 0
                ]
            return candidates

        return probe

    def _slot(self, key: Column) -> Column:
        return shiftrightunsigned(key, _SLOT_SHIFT).bitwiseAND(self._slots - 1)

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        probe_key = col("_probe")
        all_bits_set = col("_bits").bitwiseAND(_bit_mask(probe_key)) == _bit_mask(
            probe_key
        )
        join_condition = (self._slot(probe_key) == col("_slot")) & all_bits_set
        filtered_df = df.withColumn("_probe", key).join(
            broadcast(self._table), join_condition, how
        )
        return filtered_df.drop("_probe")


def _bit_mask(key: Column) -> Column:
    positions = (
        shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
