"""b-bit MinHash over word shingles (Li and König, "b-bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maitre.llm.arrays import FIRST_BASE, sizes_to_bounds, mix64
from maitre.llm.words import NON_SPACE, Words


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets, and shingle sets to LSH band keys and packed signatures.

    With the defaults, a pair with Jaccard similarity 0.8 has a 3 in a million chance of sharing no
    band, and a signature takes 64 bytes.
    """

    shingle_words: int = 5
    permutations: int = 256
    rows_per_band: int = 6
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Minima keep 1, 2, 4 or 8 bits, which must fill whole 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the per-text bounds."""
        words = Words(pc.ascii_lower(texts), NON_SPACE)
        word_starts, word_ends = words.runs(self.shingle_words, short_texts=True)
        hashes = words.run_hashes(word_starts, word_ends)
        bounds = np.searchsorted(word_starts, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return hashes[is_first[:-1]], sizes_to_bounds(is_first)[bounds]

    def minima(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash per permutation, rehashed so all bits are uniform."""
        is_nonempty = np.diff(bounds) > 0
        starts = bounds[:-1][is_nonempty]
        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        values = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        raw_minima = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, raw_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(is_nonempty), self.permutations), np.uint64)
        minima[is_nonempty] = mix64(raw_minima.T + seeds)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each LSH band of full-width minima. Sets that share a key are candidate pairs."""
        n_bands = self.permutations // self.rows_per_band
        bands = minima[:, : n_bands * self.rows_per_band].reshape(
            -1, n_bands, self.rows_per_band
        )
        return mix64(bands.sum(axis=2) * np.uint64(FIRST_BASE))

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & ((1 << self.bits) - 1)).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(fields << shifts, axis=2)

    def similarity(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random collisions."""
        diff_bits = signature ^ other_signatures
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        n_mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return self._corrected(1 - n_mismatches / self.permutations)

    def lowest_estimate(
        self, similarity: float, miss_probability: float = 1e-7
    ) -> float:
        """Return a lower bound on the estimate for a pair with the given true ``similarity``.

        The estimate falls below the bound with probability at most ``miss_probability``.
        """
        n = self.permutations
        p_collision = 2.0**-self.bits
        p_match = min(p_collision + (1 - p_collision) * similarity, 1 - 1e-12)
        log_pmf = (
            math.log(math.comb(n, k))
            + k * math.log(p_match)
            + (n - k) * math.log1p(-p_match)
            for k in range(n + 1)
        )
        min_matches = sum(
            cdf <= miss_probability for cdf in accumulate(map(math.exp, log_pmf))
        )
        return self._corrected((min_matches - 0.5) / n)

    def _corrected(self, match_rate: float | np.ndarray) -> float | np.ndarray:
        p_collision = 2.0**-self.bits
        return (match_rate - p_collision) / (1 - p_collision)
