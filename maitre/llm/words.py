"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

import re
import sys
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maitre.llm.arrays import FIRST_BASE, concat_ranges, span_hashes

# Maps UTF-8 bytes to a boolean mask of the bytes that belong to words. Must exclude newlines.
Alphabet = Callable[[np.ndarray], np.ndarray]


def byte_class(pattern: bytes) -> Alphabet:
    """Build an alphabet from the bytes that match a regex character class."""
    lookup_table = bytes(
        bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)
    )
    return lambda data: np.frombuffer(bytearray(data).translate(lookup_table), bool)


def with_unicode_letters(ascii_class: bytes) -> Alphabet:
    """Build an alphabet from an ASCII character class plus all Unicode letters."""
    ascii_alphabet = byte_class(ascii_class)

    def build_word_mask(data: np.ndarray) -> np.ndarray:
        mask = ascii_alphabet(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        mask[non_ascii] = _build_letter_table()[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return mask

    return build_word_mask


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_OR_NON_ASCII = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS = with_unicode_letters(rb"[A-Za-z]")
LETTERS_AND_DIGITS = with_unicode_letters(rb"[0-9A-Za-z]")


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]``, is followed
    by a newline and contains the words ``bounds[t]:bounds[t + 1]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        terminated_texts = pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        self.data, self.offsets = text_bytes(terminated_texts)
        self._edges = np.flatnonzero(np.diff(alphabet(self.data), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.offsets) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def runs(
        self, size: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each text's n-grams of ``size`` words.

        With ``short_texts``, a text with at least one word but fewer than ``size`` is one n-gram.
        """
        counts = np.maximum(self.counts - size + 1, (self.counts > 0) & short_texts)
        starts = concat_ranges(self.bounds[:-1], counts)
        return starts, starts + np.repeat(np.minimum(self.counts, size), counts)

    def run_hashes(
        self, starts: np.ndarray, ends: np.ndarray, base: int = FIRST_BASE
    ) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram, ignoring separators."""
        return span_hashes(self.hashes, starts, ends, base)

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the given words (all by default) as Arrow strings."""
        if not len(self):
            return pa.array([], pa.string())
        words_and_gaps = byte_strings(self.data, self._edges)
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substring between each pair of byte offsets."""
        sizes = ends - starts
        return byte_strings(
            self.data[concat_ranges(starts, sizes)], np.append(0, np.cumsum(sizes))
        )

    def char_offsets(self, byte_offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of their ``texts``."""
        text_starts = self.offsets[texts]
        continuation_counts = np.searchsorted(
            self._continuations, [text_starts, byte_offsets]
        )
        return (
            byte_offsets
            - text_starts
            - (continuation_counts[1] - continuation_counts[0])
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of an Arrow string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes into Arrow strings at the given bounds, without copying the bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


@cache
def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
