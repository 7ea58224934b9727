"""Simple-8b word-aligned integer coding (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a 64-bit word select how many equal-width values its 60-bit payload holds,
least significant first. Selector 0 is an escape: the word holds only the top four bits of a value
wider than 60 bits, and the remaining bits are in the next word. Every word is self-describing, so
all words with the same selector can be unpacked in one vectorized operation.

Values are encoded in word-aligned blocks, so block offsets allow random access.
"""

import numpy as np

from maitre.llm.arrays import sizes_to_bounds, concat_ranges

BLOCK_VALUES = 256

# Values per word, indexed by selector. The last selector encodes a run of zeros with no payload.
VALUES_PER_SELECTOR = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])

_ESCAPE = 0
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64((1 << _PAYLOAD_BITS) - 1)


def split_into_blocks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of values into blocks. Return value bounds per block and block bounds per group."""
    counts = -(-np.diff(bounds) // BLOCK_VALUES)
    starts = np.repeat(bounds[:-1], counts) + BLOCK_VALUES * concat_ranges(
        np.zeros_like(counts), counts
    )
    return np.append(starts, bounds[-1]), sizes_to_bounds(counts)


def encode(
    values: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack unsigned ``values`` into words. Return the words and block offsets."""
    best_selectors = _choose_selectors(values, block_bounds)
    # Find the first value of each word, advancing all blocks by one word per iteration.
    is_word_start = np.zeros(len(values), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + VALUES_PER_SELECTOR[best_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        count = int(VALUES_PER_SELECTOR[selector])
        starts = word_starts[word_indices]
        packed = values[starts] & _PAYLOAD_MASK | np.uint64(selector << _PAYLOAD_BITS)
        for slot in range(1, count):
            packed |= values[slot:][starts] << np.uint64(
                slot * (_PAYLOAD_BITS // count)
            )
        words[word_indices] = packed

    single_value_indices = np.flatnonzero(selectors == 1)
    high_bits = values[word_starts[single_value_indices]] >> np.uint64(_PAYLOAD_BITS)
    escape_indices = single_value_indices[high_bits > 0]
    offsets = np.searchsorted(word_starts, block_bounds)
    return np.insert(
        words, escape_indices, high_bits[high_bits > 0]
    ), offsets + np.searchsorted(escape_indices, offsets)


def decode(words: np.ndarray, dtype: type = np.uint64) -> np.ndarray:
    """Decode any sequence of complete blocks."""
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    word_bounds = sizes_to_bounds(VALUES_PER_SELECTOR[selectors])
    values = np.zeros(word_bounds[-1], dtype)
    for selector, word_indices in reversed(_group_by_selector(selectors)):
        count = int(VALUES_PER_SELECTOR[selector])
        starts = word_bounds[word_indices]
        payloads = words[word_indices]
        if selector == _ESCAPE:
            values[starts] |= (payloads << np.uint64(_PAYLOAD_BITS)).astype(
                dtype, casting="safe"
            )
            continue
        width = _PAYLOAD_BITS // count
        for slot in range(count if width else 0):
            values[slot:][starts] = payloads & np.uint64((1 << width) - 1)
            payloads >>= np.uint64(width)
    return values


def decode_range(
    words: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode values ``start:end`` of one group, unpacking only the blocks that contain them."""
    bounds = np.append(offsets, len(words))
    start_block, end_block = np.minimum(
        [start // BLOCK_VALUES, -(-end // BLOCK_VALUES)], len(offsets)
    )
    skipped = start_block * BLOCK_VALUES
    return decode(words[bounds[start_block] : bounds[end_block]])[
        start - skipped : end - skipped
    ]


def _choose_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    continues_block = np.ones(len(values) + 1, bool)
    continues_block[block_bounds] = False
    best_selectors = np.ones(len(values), np.uint8)
    fits = np.ones(len(values), bool)
    window_max = values
    count = 1
    for target_count in VALUES_PER_SELECTOR[2:].tolist():
        while count < target_count:
            window_max = np.maximum(window_max[:-1], values[count:])
            fits = fits[:-1] & continues_block[count:-1]
            count += 1
        fits &= window_max < 1 << (_PAYLOAD_BITS // count)
        if not fits.any():
            break
        best_selectors[: len(fits)] += fits.view(np.uint8)
    return best_selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in distinct_selectors
    ]
