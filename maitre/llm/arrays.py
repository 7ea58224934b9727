"""NumPy helpers for ragged arrays, stored as flat values plus group offsets."""

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers for two independent polynomial hashes.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

# Number of powers of each base to cache for reuse across slices.
_NUM_CACHED_POWERS = 1_200_000


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets, where group ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group id of each value, given the group sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = sizes_to_bounds(sizes)
    values = np.repeat(starts - offsets[:-1], sizes)
    values += np.arange(offsets[-1])
    return values


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses each input bit across all 64 output bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = FIRST_BASE
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each ``values[start:end]``, in constant time per span."""
    count = len(values)
    powers = (
        _get_cached_powers(base)
        if count < _NUM_CACHED_POWERS
        else _compute_powers(base, count + 1)
    )
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.multiply(values, powers[:count], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[ends] - prefix_sums[starts]
    hashes *= powers[count - starts]
    hashes *= np.uint64(pow(base, 1 - count, 1 << 64))
    hashes += (ends - starts).astype(np.uint64)
    return mix64(hashes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    fields: Mapping[str, object], group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build one Arrow list of structs per group from flat ``fields`` sorted by ``group_ids``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(group_ids, np.arange(num_groups + 1)))


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _NUM_CACHED_POWERS)
