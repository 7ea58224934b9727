"""Deduplicates text across a corpus by hashing lines or paragraphs.

Text units are normalised, hashed and grouped by digest across the corpus. The first occurrence of
each is kept and the rest are removed from their documents. Only digests, offsets and the texts that
contain duplicates are shuffled. Each full text is also a unit, so duplicate documents are caught
regardless of length.

A passage inserted mid-line changes that line's digest, so texts also produce *passage* units: the
window with the minimum hash in each run of consecutive word windows (winnowing; Schleimer,
Wilkerson and Aiken, 2003). All copies of a sufficiently long passage select the same windows. These
may miss a few words at either end, so a second pass compares the windows at each boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from maitre.llm.arrays import SECOND_BASE, sizes_to_group_ids
from maitre.llm.bloom import BloomFilter
from maitre.llm.documents import ID_ONLY, pack_columns, split_candidates, unpack_columns
from maitre.llm.tasks import Columns, explode_texts
from maitre.llm.words import LETTERS_AND_DIGITS, NON_SPACE, Words
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize

Runs = tuple[np.ndarray, np.ndarray]

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_UNIT_SCHEMA = (
    "high bigint, low bigint, start int, end int, kind tinyint, min_count int"
)

# Unit kinds. A block is a line or a paragraph.
_BLOCK, _WINDOW, _SHORT_BLOCK, _WHOLE_TEXT = range(4)


@dataclass(frozen=True)
class Units:
    """Defines the units to deduplicate: lines or blank-line-delimited ``paragraphs``, and passages.

    Every non-blank line or paragraph is counted. Duplicates shorter than ``min_words`` are reported
    separately as *boilerplate*. Very short ones also repeat by chance, so ``min_counts`` sets the
    number of occurrences required to remove a unit of 1, 2, ... words. Longer units need only two
    occurrences, and a symbol-only unit counts as one word.

    Duplicate passages of at least ``passage_words`` are detected at any position, using overlapping
    windows of ``window_words``, and the span matching the first occurrence is removed. Set
    ``passage_words`` to None to disable this.
    """

    paragraphs: bool = False
    min_words: int = 20
    passage_words: int | None = 50
    window_words: int = 36
    min_counts: tuple[int, ...] = (20, 6, 4, 3)

    def __post_init__(self):
        if self.min_words < 1 or not 1 <= self.window_words <= (
            self.passage_words or np.inf
        ):
            raise ValueError(
                "Units need at least one word, and windows must fit into passages"
            )
        if any(count < 2 for count in self.min_counts):
            raise ValueError("A repeat needs at least two occurrences")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Extract each text's units with their 128-bit digests (``high``, ``low``) and offsets."""
        words = _split(texts)
        starts, ends = self._blocks(words)
        word_starts, word_ends = np.searchsorted(words.starts, [starts, ends])
        kinds = np.where(word_ends - word_starts < self.min_words, _SHORT_BLOCK, _BLOCK)
        units = np.hstack(
            [
                np.stack([word_starts, word_ends, starts, ends, kinds]),
                _build_document_units(words),
            ]
        )
        if self.passage_words:
            units = np.hstack([units, self._windows(words, self._winnowed(words))])
        return self._describe(words, units)

    def beside(
        self, texts: pa.Array, boundaries: pa.Array
    ) -> tuple[np.ndarray, Columns]:
        """Extract windows next to each text's ``boundaries`` that winnowing may have skipped.

        A boundary is a window's ``start`` and a ``step``: -1 to search backward, 1 for forward.
        """
        words = _split(texts)
        word_starts, _ = words.runs(self.window_words)
        text_ids = words.text_of(word_starts)
        window_keys = text_ids << 32 | words.char_offsets(
            words.starts[word_starts], text_ids
        )
        boundary_text_ids = sizes_to_group_ids(
            pc.list_value_length(boundaries).to_numpy()
        )
        starts, steps = (field.to_numpy() for field in boundaries.flatten().flatten())
        distances = np.arange(1, self.passage_words - self.window_words + 1)
        neighbours = np.searchsorted(
            window_keys, boundary_text_ids << 32 | starts
        ) + np.outer(distances, steps)
        neighbours = neighbours.clip(0, len(word_starts) - 1)
        selected = word_starts[
            np.unique(neighbours[text_ids[neighbours] == boundary_text_ids])
        ]
        return self._describe(words, self._windows(words, selected))

    def _describe(self, words: Words, units: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Return the text index and output columns for each unit.

        ``units`` has five rows: word start, word end, byte start, byte end and kind.
        """
        word_starts, word_ends, starts, ends, kinds = units[
            :, np.argsort(units[2], kind="stable")
        ]
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        digests = _compute_digests(words, word_starts, word_ends)
        word_counts = word_ends - word_starts

        wordless = np.flatnonzero(word_counts == 0)
        if len(wordless):
            symbols = Words(words.excerpts(starts[wordless], ends[wordless]), NON_SPACE)
            digests[:, wordless] = _compute_digests(
                symbols, symbols.bounds[:-1], symbols.bounds[1:]
            )
            word_counts[wordless] = symbols.counts > 0
        # Short blocks and whole texts only match units of the same kind.
        digests ^= np.where(np.isin(kinds, [_SHORT_BLOCK, _WHOLE_TEXT]), kinds, 0)
        min_counts = np.take([*self.min_counts, 2], word_counts - 1, mode="clip")
        columns = {
            "high": digests[0],
            "low": digests[1],
            "start": words.char_offsets(starts, text_ids),
            "end": words.char_offsets(
                np.minimum(ends, words.offsets[text_ids + 1] - 1), text_ids
            ),
            "kind": kinds,
            "min_count": np.where(kinds == _SHORT_BLOCK, min_counts, 2),
        }
        is_nonempty = word_counts > 0
        return text_ids[is_nonempty], {
            name: values[is_nonempty] for name, values in columns.items()
        }

    def _windows(self, words: Words, word_starts: np.ndarray) -> np.ndarray:
        word_ends = word_starts + self.window_words
        offsets = words.starts[word_starts], words.ends[word_ends - 1]
        return np.stack(
            [word_starts, word_ends, *offsets, np.full_like(word_starts, _WINDOW)]
        )

    def _blocks(self, words: Words) -> Runs:
        """Return the byte ranges of lines or paragraphs, including trailing line breaks."""
        ends = np.flatnonzero(words.data == ord("\n")) + 1
        if self.paragraphs:
            has_content = np.logical_or.reduceat(
                NON_SPACE(words.data), np.append(0, ends[:-1])
            )
            ends = np.union1d(ends[~has_content], words.offsets[1:])
        return np.append(0, ends[:-1]), ends

    def _winnowed(self, words: Words) -> np.ndarray:
        """Return the starting word index of each window that has the minimum hash in a passage."""
        word_starts, word_ends = words.runs(self.window_words)
        windows_per_passage = self.passage_words - self.window_words + 1
        # Pack the window index into each hash, then double the rolling minimum's width each step.
        min_hashes = words.run_hashes(word_starts, word_ends) << 32 | np.arange(
            len(word_starts), dtype=np.uint64
        )
        width = 1
        while step := min(width, windows_per_passage - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        text_ids = words.text_of(word_starts)
        min_hashes = min_hashes[
            text_ids[: len(min_hashes)] == text_ids[windows_per_passage - 1 :]
        ]
        selected = (min_hashes & 0xFFFFFFFF).astype(np.int64)
        return word_starts[selected[np.diff(selected, prepend=-1) > 0]]


def remove_repeats(
    docs: DataFrame, units: Units = Units(), keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Remove units that occur earlier in the corpus from each row's ``text``.

    Units match if they have the same sequence of alphanumeric words, ignoring case. Units with no
    such words are compared by their symbols. Occurrences are ordered by ``doc_id`` and then by
    position, so duplicates within a document are also removed.

    Adds two arrays of disjoint (``start``, ``end``) spans removed from the original text, as
    zero-based, end-exclusive code point offsets: ``removed`` for passages, long lines and whole
    texts, and ``removed_boilerplate`` for short lines. A short line within a passage can appear in
    both, but ``n_removed_chars`` counts it once. ``has_repeats`` and ``has_boilerplate`` are the
    corresponding flags. Each is also true for the document that keeps the first occurrence of such
    a unit.

    No rows are dropped: null text stays null, and fully removed text becomes empty. Null ids sort
    last, and different texts with the same id are ordered by text hash. Duplicate rows count as one
    document and get the same result.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    hashed_units = materialize(explode_texts(texts, units.of, _UNIT_SCHEMA))
    occurrences = materialize(
        _find_duplicate_occurrences(_filter_duplicate_candidates(hashed_units))
    )
    if units.passage_words:
        boundary_windows = materialize(_get_boundary_windows(docs, occurrences, units))
        occurrences = occurrences.unionByName(
            _find_duplicate_occurrences(boundary_windows)
        )
    removal_spans = materialize(_build_removal_spans(occurrences))

    candidates, non_candidates = split_candidates(
        pack_columns(docs, keep, "doc_id", "text"), removal_spans
    )
    all_spans = sort_array(concat("removed", "removed_boilerplate"))
    deduped = skew_join(candidates, removal_spans, "identity").withColumn(
        "text", _remove_spans("text", all_spans)
    )
    return unpack_columns(
        deduped.unionByName(non_candidates, allowMissingColumns=True).select(
            "kept",
            "text",
            coalesce("removed", array()).alias("removed"),
            coalesce("has_repeats", lit(False)).alias("has_repeats"),
            zeroifnull(_covered_length(all_spans)).alias("n_removed_chars"),
            coalesce("removed_boilerplate", array()).alias("removed_boilerplate"),
            coalesce("has_boilerplate", lit(False)).alias("has_boilerplate"),
        )
    )


def _split(texts: pa.Array) -> Words:
    # utf8_lower maps code points one-to-one, so offsets remain valid for the original text.
    return Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _build_document_units(words: Words) -> np.ndarray:
    bounds = words.bounds
    offsets = words.offsets
    kinds = np.full_like(words.counts, _WHOLE_TEXT)
    return np.stack([bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], kinds])


def _compute_digests(
    words: Words, word_starts: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    digest_halves = words.run_hashes(word_starts, word_ends), words.run_hashes(
        word_starts, word_ends, SECOND_BASE
    )
    return np.stack(digest_halves).view(np.int64)


def _filter_duplicate_candidates(units: DataFrame) -> DataFrame:
    """Return all units with a duplicate digest, plus a few false positives.

    Most digests are unique. Counting only their high 64 bits is cheap, and a Bloom filter of the
    duplicates then keeps unique units out of the shuffles that rank occurrences.
    """
    duplicate_hashes = materialize(units.groupBy("high").count().filter("count > 1"))
    return materialize(
        BloomFilter(duplicate_hashes, col("high")).passed(units, col("high"))
    )


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return occurrences of digests meeting ``min_count``; ``is_later`` flags all but the first."""
    sort_key = struct(isnull("doc_id").alias("no_id"), *_DOCUMENT_KEY, "start")
    earliest = F.min(sort_key).alias("earliest")
    # Duplicate rows count once. A distinct count adds a shuffle, so skip it when min_count is 2.
    has_duplicate = (F.min(sort_key) < F.max(sort_key)).alias("is_enough")
    meets_min_count = (count_distinct(sort_key) >= F.max("min_count")).alias(
        "is_enough"
    )
    low_threshold_digests = (
        units.filter("min_count = 2")
        .groupBy("high", "low")
        .agg(earliest, has_duplicate)
    )
    high_threshold_digests = (
        units.filter("min_count > 2")
        .groupBy("high", "low")
        .agg(earliest, meets_min_count)
    )
    duplicate_digests = (
        low_threshold_digests.union(high_threshold_digests)
        .filter("is_enough")
        .drop("is_enough")
    )
    is_later = (sort_key > col("earliest")).alias("is_later")
    occurrences = skew_join(units, duplicate_digests, ["high", "low"], "inner")
    return occurrences.select(
        *_DOCUMENT_KEY, "start", "end", "kind", "earliest", is_later
    )


def _get_boundary_windows(
    docs: DataFrame, occurrences: DataFrame, units: Units
) -> DataFrame:
    """Return the windows adjacent to both ends of each duplicate span and its first occurrence."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    steps = array(
        when(lag("end").over(window_spec) >= col("start"), None).otherwise(-1),
        when(lead("start").over(window_spec) <= col("end"), None).otherwise(1),
    )
    occurrence_pair = array(
        struct(*_DOCUMENT_KEY, "start"), col("earliest").dropFields("no_id")
    )
    boundaries = materialize(
        occurrences.filter(f"is_later AND kind = {_WINDOW}")
        .select(occurrence_pair.alias("both"), steps.alias("steps"))
        .select("both", explode(array_compact("steps")).alias("step"))
        .select("step", inline("both"))
        .groupBy(struct(*_DOCUMENT_KEY).alias("identity"))
        .agg(collect_set(struct("start", "step")).alias("edges"))
    )
    candidates, _ = split_candidates(docs.select("doc_id", "text"), boundaries)
    texts = skew_join(candidates, boundaries, "identity", "inner").select(
        "identity.*", "text", "edges"
    )
    return explode_texts(texts, units.beside, _UNIT_SCHEMA, ["edges"])


def _build_removal_spans(occurrences: DataFrame) -> DataFrame:
    """Collect the spans to remove per ``identity``, with boilerplate in a separate array.

    Overlapping or adjacent spans within each array are merged.
    """
    group_keys = [*_DOCUMENT_KEY, "is_later", "is_short"]
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_short = col("is_short")

    def collect_spans(condition: Column) -> Column:
        return sort_array(collect_list(when(col("is_later") & condition, col("cut"))))

    return (
        occurrences.repartition(*_DOCUMENT_KEY)
        .withColumn("is_short", col("kind") == _SHORT_BLOCK)
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("stretch", count_if("is_apart").over(window_spec))
        .groupBy(*group_keys, "stretch")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "cut"
            )
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            collect_spans(~is_short).alias("removed"),
            bool_or(~is_short).alias("has_repeats"),
            collect_spans(is_short).alias("removed_boilerplate"),
            bool_or(is_short).alias("has_boilerplate"),
        )
        .withColumn("identity", struct(*_DOCUMENT_KEY))
        .drop(*_DOCUMENT_KEY)
    )


def _covered_length(spans: Column) -> Column:
    """Return the total length covered by sorted spans, counting overlaps once."""

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        total = acc.total + end - greatest(acc.end, span.start)
        return struct(total.alias("total"), end.alias("end"))

    return aggregate(spans, expr("struct(0L AS total, 0 AS end)"), add_span).total


def _remove_spans(text_col: str, spans_col: Column) -> Column:
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def remove_from_text(text: str | None, spans: list[dict] | None) -> str | None:
            if not spans:
                return text
            starts = accumulate((span["end"] for span in spans), max, initial=0)
            ends = [*(span["start"] for span in spans), len(text)]
            return "".join(text[start:end] for start, end in zip(starts, ends))

        results = (
            remove_from_text(text.as_py(), spans.as_py())
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(results, pa.string(), size=len(texts))

    return arrow_udf(remove_from_batch, "string")(make_valid_utf8(text_col), spans_col)
