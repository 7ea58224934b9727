"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span
that contains enough of them must contain one of the window's rarest shingles, called its prefix.
Only prefix shingles are joined with the corpus, so common phrases do not generate candidates.
Length and position filters then identify the only span that can match, which is verified against
the window's words. Full texts are never shuffled, and neither dataset has to fit in memory.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    zip_with,
)

from maitre.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    to_struct_list_array,
)
from maitre.llm.bloom import BloomFilter
from maitre.llm.documents import ID_ONLY, pack_columns, unpack_columns
from maitre.llm.tasks import Columns, explode_texts, map_texts
from maitre.llm.words import ALPHANUMERIC_OR_NON_ASCII, Words
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize

# Caps the Bloom filter sent to every task at 64 MB (8 bytes per slot).
_MAX_FILTER_SLOTS = 1 << 23

Probe = Callable[[np.ndarray], np.ndarray]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    min_containment: float = 1.0,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Find the words in each row of ``docs`` that match a window of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window_words`` consecutive words of an item (``item_id``, ``text``), or the entire item
    if it is shorter. It matches any document span of the same length that contains at least
    ``min_containment`` of its shingles at the same offsets. Values below 1 allow substituted words.

    Adds ``n_words``, ``n_hit`` (number of matched words), ``hit_spans`` (their positions as
    zero-based, end-exclusive ranges) and the sorted ``item_ids`` of the matching windows.

    Null and empty texts in either input have no words. Rows are evaluated independently, so ids may
    be null or duplicated. Duplicate items count once. Items with a null id still match words but
    are omitted from ``item_ids``.
    """
    if not 1 <= shingle_words <= window_words or not 0 < min_containment <= 1:
        raise ValueError(
            "Shingles must fit into windows, and min_containment must be in (0, 1]"
        )
    windows = materialize(_windows(benchmark, window_words, shingle_words))
    sizes, max_words = windows.agg(
        collect_set("shingle_words"), F.max(F.size("words"))
    ).first()
    # Context words needed on each side, by shingle size. Short items are a single shingle.
    reaches = dict.fromkeys(sizes, 0) | {
        shingle_words: max((max_words or 0) - shingle_words, 0)
    }

    min_overlap = ceil(F.size("shingles") * lit(min_containment).cast("decimal(7,6)"))
    windows = windows.withColumn("needed", min_overlap)
    prefixes = materialize(
        _select_prefix_shingles(
            windows, _count_corpus_shingles(docs, windows, list(reaches))
        )
    )

    scanned = map_texts(
        pack_columns(docs, keep),
        partial(_find_candidates, probe=_probe(prefixes), reaches=reaches),
        "n_words bigint, candidates "
        "array<struct<shingle: bigint, position: int, lead: int, context: array<string>>>",
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    matches = _aggregate_matches(_occurrences(scanned, prefixes))
    return unpack_columns(
        scanned.join(matches, "row", "left").select(
            "kept",
            "n_words",
            expr("CAST(coalesce(array_size(positions), 0) AS BIGINT) AS n_hit"),
            coalesce(_positions_to_spans(col("positions")), array()).alias("hit_spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _split(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC_OR_NON_ASCII)


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return one row per benchmark window, with its ``words`` and hashed ``shingles``."""

    def extract_windows(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        words = _split(texts)
        starts, ends = words.runs(window_words, short_texts=True)
        lengths = ends - starts
        shingle_sizes = np.minimum(lengths, shingle_words)
        counts = lengths - shingle_sizes + 1
        shingle_starts = concat_ranges(starts, counts)
        hashes = words.run_hashes(
            shingle_starts, shingle_starts + np.repeat(shingle_sizes, counts)
        )
        return words.text_of(starts), {
            "words": to_list_array(
                words.strings(concat_ranges(starts, lengths)), sizes_to_bounds(lengths)
            ),
            "shingles": to_list_array(hashes.view(np.int64), sizes_to_bounds(counts)),
            "shingle_words": shingle_sizes,
        }

    items = benchmark.select("item_id", "text")
    schema = "words array<string>, shingles array<bigint>, shingle_words int"
    return explode_texts(items, extract_windows, schema).distinct()


def _probe(shingles: DataFrame) -> Probe:
    return BloomFilter(shingles, col("shingle"), _MAX_FILTER_SLOTS).array_probe()


def _filter_shingles(
    words: Words, probe: Probe, shingle_sizes: Sequence[int]
) -> np.ndarray:
    """Return the shingles that pass ``probe``, sorted by position.

    The result has three rows: start word index, size and hash.
    """
    candidates = []
    for size in shingle_sizes:
        starts, ends = words.runs(size)
        hashes = words.run_hashes(starts, ends)
        hits = probe(hashes)
        candidates.append(
            [starts[hits], np.full(len(hits), size), hashes[hits].view(np.int64)]
        )
    candidates = np.hstack(candidates)
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _count_corpus_shingles(
    docs: DataFrame, windows: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    probe = _probe(windows.select(explode("shingles").alias("shingle")))

    def count_batch(texts: pa.Array) -> Columns:
        shingles, counts = np.unique(
            _filter_shingles(_split(texts), probe, sizes)[2], return_counts=True
        )
        return {"shingle": shingles, "frequency": counts}

    counts = map_texts(
        docs.select("text"), count_batch, "shingle bigint, frequency bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where a match may be missing at most k."""
    shingles = windows.select(
        *windows.drop("shingles").columns,
        expr("size(shingles) - needed + 1 AS prefix_size"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    rank_window = Window.partitionBy("item_id", "words").orderBy(
        "frequency", "shingle", "offset"
    )
    with_frequency = skew_join(shingles, counts, "shingle")
    ranked = with_frequency.withColumn("rank", row_number().over(rank_window))
    return ranked.filter("rank <= prefix_size").drop("rank", "prefix_size", "frequency")


def _find_candidates(texts: pa.Array, probe: Probe, reaches: dict[int, int]) -> Columns:
    """Find candidate prefix shingles in each text, with the context needed to verify a match."""
    words = _split(texts)
    shingle_starts, sizes, hashes = _filter_shingles(words, probe, list(reaches))
    text_indices = words.text_of(shingle_starts)
    padding = np.select([sizes == size for size in reaches], list(reaches.values()))
    starts = np.maximum(shingle_starts - padding, words.bounds[text_indices])
    lengths = (
        np.minimum(shingle_starts + sizes + padding, words.bounds[text_indices + 1])
        - starts
    )
    fields = {
        "shingle": hashes,
        "position": shingle_starts - words.bounds[text_indices],
        "lead": shingle_starts - starts,
        "context": to_list_array(
            words.strings(concat_ranges(starts, lengths)), sizes_to_bounds(lengths)
        ),
    }
    return {
        "n_words": words.counts,
        "candidates": to_struct_list_array(fields, text_indices, len(texts)),
    }


def _occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``row``, ``item_id``, ``start`` and ``length`` of each verified window match."""
    candidates = scanned.select("row", "n_words", inline("candidates"))
    length_filter = "n_words >= size(words)"
    position_filter = (
        "position >= offset AND position - offset + size(words) <= n_words"
    )
    overlap_expr = """size(filter(
        sequence(1, size(words) - shingle_words + 1),
        i -> slice(words, i, shingle_words)
            = slice(context, greatest(lead - offset, 0) + i, shingle_words)
    ))"""
    return (
        skew_join(
            candidates,
            prefixes,
            "shingle",
            "inner",
            f"{length_filter} AND {position_filter}",
        )
        .filter(f"{overlap_expr} >= needed")
        .selectExpr(
            "row", "item_id", "position - offset AS start", "size(words) AS length"
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    positions_expr = (
        "flatten(transform(found, it -> sequence(it.start, it.start + it.length - 1)))"
    )
    return (
        matches.groupBy("row")
        .agg(
            collect_set(struct("start", "length")).alias("found"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .selectExpr(
            "row",
            "item_ids",
            f"sort_array(array_distinct({positions_expr})) AS positions",
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
