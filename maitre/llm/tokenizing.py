"""Encodes batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from functools import lru_cache
from itertools import chain, product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from maitre.llm.arrays import sizes_to_bounds, to_list_array
from maitre.llm.words import NON_SPACE, Words, byte_class, byte_strings, text_bytes

# Maximum number of words in a worker's token id cache, which takes tens of megabytes when full.
MAX_REMEMBERED_WORDS = 1_200_000
_MAX_CACHED_WORD_BYTES = 64

_PIECES_PER_BATCH = 256
_WORDS_PER_TEXT = 32

# ASCII punctuation, excluding characters used in contractions and special token names.
_PUNCTUATION = '.,;:!?"()#$%&*+=@'
_IS_MARK = byte_class(f"[{_PUNCTUATION}]".encode())
_IS_LETTER = byte_class(rb"[A-Za-z]")


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, truncation or padding.

    A tokenizer that discards whitespace encodes each word independently of its context, so ids are
    cached per word and only cache misses are tokenized. If it is also case-insensitive and splits
    punctuation from letters, "Word," reuses the entries for "word" and ",". If it has an
    end-of-word suffix, many uncached words are joined into one text, which halves their cost.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added = [token["content"] for token in config["added_tokens"]]
        self.works_by_word = not config["model"].get(
            "dropout"
        ) and self._discards_spaces(added)
        self.takes_bare_words = self.works_by_word and self._ignores_case_and_marks(
            added
        )
        self._ends_word = self._word_ends(
            config["model"].get("end_of_word_suffix"), added
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Nulls are treated as empty."""
        if self.works_by_word:
            words = Words(
                _normalize_texts(texts) if self.takes_bare_words else texts, NON_SPACE
            )
            vocabulary, codes = words.vocabulary()
            id_lists = self._recall(vocabulary).take(codes)
            bounds = words.bounds
        else:
            id_lists = self._tokenize(texts.fill_null(""))
            bounds = np.arange(len(texts) + 1)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, using and updating the cache."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_ids = self._tokenize_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(match_indices.is_valid()), new_ids])

        # Frequent words are cached early, so evict the newer half when the cache is full.
        is_full = len(self._words) + len(new_words) > MAX_REMEMBERED_WORDS
        n_retained = MAX_REMEMBERED_WORDS // 2 if is_full else len(self._words)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
        )
        self._words, self._ids = (
            pa.concat_arrays(
                [self._words[:n_retained], new_words.filter(is_cacheable)]
            ),
            pa.concat_arrays([self._ids[:n_retained], new_ids.filter(is_cacheable)]),
        )
        return ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_new))))

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Alphabetic ASCII words are joined, encoded, then split."""
        if self._ends_word is None:
            return self._tokenize(words)
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        groups = to_list_array(
            alpha_words,
            np.append(
                np.arange(0, len(alpha_words), _WORDS_PER_TEXT), len(alpha_words)
            ),
        )
        ids = self._tokenize(pc.binary_join(groups, " ")).values.to_numpy()
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(alpha_words):
            return self._tokenize(words)
        parts = [
            to_list_array(ids, np.append(0, ends)),
            self._tokenize(words.filter(~is_alpha)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        sizes, ids = [], [np.zeros(0, np.uint32)]
        for batch_start in range(0, len(texts), _PIECES_PER_BATCH):
            batch = texts[batch_start : batch_start + _PIECES_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            sizes += map(len, batch_ids)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        return to_list_array(
            np.concatenate(ids), sizes_to_bounds(np.array(sizes, np.int64))
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces the model encodes independently."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _word_ends(self, suffix: str | None, added: list[str]) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None if an alphabetic word might lack one."""
        if not suffix or any(token.isalpha() for token in added):
            return None
        vocabulary = self._tokenizer.get_vocab()
        is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        letter_ids = self._tokenize(pa.array(list(ascii_letters))).to_pylist()
        return is_end if all(ids and is_end[ids[-1]] for ids in letter_ids) else None

    def _discards_spaces(self, added: list[str]) -> bool:
        if not self._tokenizer.pre_tokenizer or any(
            token.split() != [token] for token in added
        ):
            return False
        words = ["One", "it's", "2.5", "...", "é"]
        expected = [piece for word in words for piece in self._pieces(word)]
        separators = [*" \t\n\v\f\r", "  "]
        return all(
            self._pieces(sep + sep.join(words) + sep) == expected for sep in separators
        )

    def _ignores_case_and_marks(self, added: list[str]) -> bool:
        if any(
            token[0] in ascii_letters or set(token) & set(_PUNCTUATION)
            for token in added
        ):
            return False
        return all(
            self._pieces(2 * letter + punct)
            == self._pieces(f"{letter.lower()}{letter} {punct}")
            for letter, punct in product(ascii_letters, _PUNCTUATION)
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and insert a space before punctuation that follows a letter."""
    data, bounds = text_bytes(texts.fill_null(""))
    split_points = np.flatnonzero(_IS_LETTER(data[:-1]) & _IS_MARK(data[1:])) + 1
    data = np.insert(data, split_points, ord(" "))
    upper_indices = np.flatnonzero((data[1:] >= ord("A")) & (data[1:] <= ord("Z"))) + 1
    # A combining mark may compose with a lowercase letter but not its uppercase form, as in "ǰ".
    upper_indices = upper_indices[data.take(upper_indices + 1, mode="clip") < 0x80]
    data[upper_indices[~NON_SPACE(data[upper_indices - 1])]] += ord("a") - ord("A")
    return byte_strings(data, bounds + np.searchsorted(split_points, bounds))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, which is reused across tasks along with its word cache."""
    return Encoder(definition)
