"""Detect license texts and notices anywhere in a document using Dice similarity of word bigrams.

A passage of ``n`` bigrams that shares ``s`` with a template of ``m`` bigrams has Dice coefficient
``2s / (n + m)``. Reaching threshold ``t`` requires ``s >= m * t / (2 - t)`` and
``n <= m * (2 - t) / t``. These bounds prune nearly all (position, template) pairs before scoring,
with no false negatives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    get,
    lit,
    sort_array,
)

from maitre.llm.arrays import to_struct_list_array
from maitre.llm.documents import ID_ONLY, pack_columns, unpack_columns
from maitre.llm.license_templates import CATEGORIES, Template, build_standard_templates
from maitre.llm.tasks import Columns, map_texts
from maitre.llm.words import LETTERS_AND_DIGITS, Words

_EPSILON = 1e-9


class _Match(NamedTuple):
    """A passage that matches a template. Sorts best first, by differing minus shared bigrams."""

    demerit: int
    template: int
    first_word: int
    last_word: int
    dice: float


class _TemplateIndex:
    """Index of bigram counts per template, over the combined vocabulary of all templates."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        words = _split(pa.array([template.text for template in templates], pa.string()))
        if not templates or words.counts.min() < 2:
            raise ValueError("There must be templates, each of at least two words")
        starts, ends = words.runs(2)
        self._bigrams, bigram_ids = np.unique(
            words.run_hashes(starts, ends), return_inverse=True
        )
        self._counts = np.zeros((len(templates), len(self._bigrams)), np.int16)
        np.add.at(self._counts, (words.text_of(starts), bigram_ids), 1)
        self._threshold = threshold - _EPSILON
        self._sizes = words.counts - 1
        self._fewest = np.ceil(
            self._sizes * self._threshold / (2 - self._threshold)
        ).astype(int)
        self._longest = np.floor(
            self._sizes * (2 - self._threshold) / self._threshold
        ).astype(int)
        phrases = _split(
            pa.array([template.key_phrase for template in templates], pa.string())
        )
        self._phrase_sizes = phrases.counts
        self._phrase_hashes = phrases.run_hashes(
            phrases.bounds[:-1], phrases.bounds[1:]
        )

    def best_matches(self, words: Words) -> list[_Match]:
        """Greedily select the best non-overlapping matches and return them sorted by position."""
        starts, ends = words.runs(2)
        bigram_ids = pc.index_in(
            pa.array(words.run_hashes(starts, ends)), pa.array(self._bigrams)
        )
        offsets = starts[bigram_ids.is_valid().to_numpy(zero_copy_only=False)]
        text_ends = words.bounds[words.text_of(offsets) + 1]
        bigram_ids = bigram_ids.drop_null().to_numpy()
        matches = []
        for template_id, counts in enumerate(self._counts):
            hits = np.flatnonzero((counts > 0).take(bigram_ids))
            if candidates := list(
                self._matches(
                    template_id, offsets[hits], bigram_ids[hits], text_ends[hits]
                )
            ):
                matches += self._with_key_phrase(template_id, candidates, words)

        is_covered = np.zeros(len(words), bool)
        selected = []
        for match in sorted(matches):
            if not (span := is_covered[match.first_word : match.last_word + 1]).any():
                span[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)

    def _with_key_phrase(
        self, template_id: int, matches: list[_Match], words: Words
    ) -> list[_Match]:
        """Filter to matches that contain the template's key phrase, if it defines one."""
        if not (size := self._phrase_sizes[template_id]):
            return matches
        starts, ends = words.runs(size)
        offsets = starts[
            words.run_hashes(starts, ends) == self._phrase_hashes[template_id]
        ]
        return [
            match
            for match in matches
            if (
                (match.first_word <= offsets) & (offsets + size - 1 <= match.last_word)
            ).any()
        ]

    def _matches(
        self,
        template_id: int,
        offsets: np.ndarray,
        bigram_ids: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield the best match, if any, starting at each offset where a template bigram occurs."""
        template_size = self._sizes[template_id]
        min_overlap = self._fewest[template_id]
        max_ends = np.minimum(offsets + self._longest[template_id], text_ends)
        min_ends = offsets[min_overlap - 1 :]
        candidate_starts = np.flatnonzero(min_ends < max_ends[: len(min_ends)])
        if not len(candidate_starts):
            return
        # Multiset intersection: a bigram counts at most as often as it occurs in the template.
        prev_occurrences = _find_previous_occurrences(
            bigram_ids, self._counts[template_id, bigram_ids]
        )
        for start in candidate_starts:
            window = slice(start, np.searchsorted(offsets, max_ends[start]))
            overlap = np.cumsum(prev_occurrences[window] < start)
            total_size = offsets[window] - offsets[start] + 1 + template_size
            best = np.argmax(dice := 2 * overlap / total_size)
            if dice[best] >= self._threshold:
                cost = total_size[best] - 3 * overlap[best]
                yield _Match(
                    cost,
                    template_id,
                    offsets[start],
                    offsets[start + best] + 1,
                    dice[best],
                )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.9,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Add license ``matches``, the distinct ``licenses`` and an overall ``category`` to each row.

    Texts and templates are tokenized into lowercase alphanumeric words. A match is a passage with a
    Dice coefficient of at least ``threshold``, reported as (``license``, ``category``, ``dice``,
    ``start``, ``end``) with zero-based, end-exclusive code point offsets. Overlapping passages are
    ranked by shared minus differing bigrams, with ties broken by template order. ``category`` is
    the most restrictive one found. The templates are an in-memory list that is sent to every task.

    Null, empty and unmatched texts get empty lists and a null category. Rows are scanned
    independently, so ids may be null or duplicated.
    """
    templates = build_standard_templates() if templates is None else templates
    template_index = _TemplateIndex(templates, threshold)
    licenses, categories, *_ = map(pa.array, zip(*templates))

    def scan_batch(texts: pa.Array) -> Columns:
        words = _split(texts)
        matches = np.array(template_index.best_matches(words)).reshape(
            -1, len(_Match._fields)
        )
        _, template_ids, first_words, last_words = matches[:, :-1].T.astype(np.int64)
        text_indices = words.text_of(first_words)
        fields = {
            "license": licenses.take(template_ids),
            "category": categories.take(template_ids),
            "dice": matches[:, -1],
            "start": words.char_offsets(words.starts[first_words], text_indices),
            "end": words.char_offsets(words.ends[last_words], text_indices),
        }
        return {"matches": to_struct_list_array(fields, text_indices, len(texts))}

    match_schema = (
        "license: string, category: string, dice: double, start: bigint, end: bigint"
    )
    scanned = map_texts(
        pack_columns(docs, keep), scan_batch, f"matches array<struct<{match_schema}>>"
    )
    category_order = [
        *CATEGORIES,
        *sorted({template.category for template in templates} - {*CATEGORIES}),
    ]
    matched_categories = array_intersect(
        lit(category_order[::-1]), col("matches.category")
    )
    summary_cols = {
        "licenses": sort_array(array_distinct("matches.license")),
        "category": get(matched_categories, 0),
    }
    return unpack_columns(scanned.withColumns(summary_cols))


def _split(texts: pa.Array) -> Words:
    normalized = pc.replace_substring(pc.utf8_lower(texts), "licenc", "licens")
    return Words(normalized, LETTERS_AND_DIGITS)


def _find_previous_occurrences(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the index of the ``lags[i]``-th previous occurrence of each ``values[i]``, or -1."""
    order = np.argsort(values, kind="stable")
    lag_ranks = np.arange(len(values)) - lags[order]
    previous = order[lag_ranks.clip(0)]
    indices = np.empty(len(values), np.int64)
    indices[order] = np.where(
        (lag_ranks >= 0) & (values[previous] == values[order]), previous, -1
    )
    return indices
