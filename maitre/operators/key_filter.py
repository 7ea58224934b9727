"""A bounded-size Bloom filter that removes most unmatched rows before a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
)
from pyspark.sql.types import IntegralType, StringType

from maitre.runtime.limits import MAX_FILTER_SLOTS
from maitre.runtime.sizes import get_broadcast_threshold, is_broadcastable


def should_split(table: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether ``table`` is large, broadcasts are enabled and equal keys hash identically."""
    type_pairs = [
        (key.dataType, table.select(key.name).schema[0].dataType)
        for key in keys_df.schema
    ]
    return (
        all(
            a == b and (isinstance(a, IntegralType) or a == StringType())
            for a, b in type_pairs
        )
        and get_broadcast_threshold(table.sparkSession) >= 0
        and not is_broadcastable(table)
    )


def split_by_keys(table: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``keys_df`` and rows that definitely do not.

    ``table`` is not shuffled. The false positive rate climbs beyond about ten keys per slot, which
    costs time but does not affect the result of the exact join that follows.
    """
    is_id = len(keys_df.columns) == 1 and isinstance(
        keys_df.schema[0].dataType, IntegralType
    )
    key_hash, bitmask = (
        _id_bits(*keys_df.columns) if is_id else _key_bits(keys_df.columns)
    )
    slot = shiftrightunsigned(key_hash, 18) % MAX_FILTER_SLOTS.of(table.sparkSession)
    bloom_df = broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bitmask).alias("_bits"))
    )
    may_match = (slot == col("_slot")) & (bitwise_not("_bits").bitwiseAND(bitmask) == 0)
    return table.join(bloom_df, may_match, "left_semi"), table.join(
        bloom_df, may_match, "left_anti"
    )


def _id_bits(key: str) -> tuple[Column, Column]:
    """Return a hash shared by 64 consecutive ids and a one-bit mask, so dense ids use few slots."""
    hash_expr = f"xxhash64(shiftright(bigint({key}), 6))"
    return expr(hash_expr), expr(
        f"shiftleft(1L, int(({hash_expr} ^ bigint({key})) & 63))"
    )


def _key_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the hash of an arbitrary key and a three-bit mask derived from its lowest 18 bits."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return expr(hash_expr), expr(" | ".join(bits))
