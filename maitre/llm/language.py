"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each. An out-of-vocabulary
word is scored by the mean over its longest known n-grams, using shorter ones only if none is known
(Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method", 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    split,
    xxhash64,
)

from maitre.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    sizes_to_group_ids,
    concat_ranges,
    span_hashes,
)
from maitre.llm.documents import (
    ID_ONLY,
    pack_columns,
    sample_per_label,
    repartition_small_input,
    unpack_columns,
)
from maitre.llm.tasks import Columns, map_texts
from maitre.llm.words import LETTERS, Words, text_bytes
from maitre.runtime.scratch import materialize

UNDETERMINED = "und"

# Sentinel order for whole-word features. An n-gram's order is its length in characters.
_WORD_ORDER = 0
# Smoothing pseudocount for unseen features, relative to the largest language's total count.
_UNSEEN_COUNT = 0.1


class FeatureTable:
    """Per-language gains (log frequency above the unseen baseline) for features of one order."""

    def __init__(self, entries: pa.Table, languages: Sequence[str]):
        data, bounds = text_bytes(entries["feature"].combine_chunks().cast(pa.string()))
        hashes = span_hashes(data, bounds[:-1], bounds[1:])
        sort_order = np.argsort(hashes)
        self._hashes, sizes = np.unique(hashes, return_counts=True)
        self._bounds = sizes_to_bounds(sizes).astype(np.int32)
        self._language = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()[
            sort_order
        ]
        self._gain = entries["gain"].to_numpy()[sort_order].astype(np.float32)
        self._languages = len(languages)

    def mean_gains(
        self, hashes: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean gain of each word's known features, per language.

        Also returns a mask of the words that have at least one known feature.
        """
        feature_ids = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        is_known = self._hashes[feature_ids] == hashes
        feature_ids = feature_ids[is_known]
        word_ids = word_ids[is_known]
        sizes = self._bounds[feature_ids + 1] - self._bounds[feature_ids]
        entry_indices = concat_ranges(self._bounds[feature_ids], sizes)
        flat_indices = (
            np.repeat(word_ids, sizes) * self._languages + self._language[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self._gain[entry_indices], num_words * self._languages
        )
        counts = np.bincount(word_ids, minlength=num_words)
        return (
            sums.reshape(num_words, self._languages).T / np.maximum(counts, 1),
            counts > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and their feature tables in backoff order."""

    languages: Sequence[str]
    tables: dict[int, FeatureTable]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Score lowercase words, returning a gain matrix of shape (languages, words)."""
        data, bounds = text_bytes(pc.binary_join_element_wise("", words, "", " "))
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_bounds = np.searchsorted(byte_offsets, bounds)
        gains = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        for order, table in self.tables.items():
            if order == _WORD_ORDER:
                counts = np.ones(len(pending), np.int64)
                starts = bounds[pending] + 1
                ends = bounds[pending + 1] - 1
            else:
                counts = np.maximum(np.diff(char_bounds)[pending] - order + 1, 0)
                ngram_starts = concat_ranges(char_bounds[pending], counts)
                starts = byte_offsets[ngram_starts]
                ends = byte_offsets[ngram_starts + order]
            hashes = span_hashes(data, starts, ends)
            gains[:, pending], is_known = table.mean_gains(
                hashes, sizes_to_group_ids(counts), len(pending)
            )
            pending = pending[~is_known]
            if not len(pending):
                break
        return gains


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 1_000_000,
    longest_ngram: int = 4,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``documents_per_language`` rows per language.

    The model is sent to every task and stores at most ``max_entries`` frequencies, split evenly
    across languages and orders. Rows with a null ``lang`` or no letters contribute no features.
    Rows are not deduplicated.
    """
    labeled_docs = repartition_small_input(docs.select("doc_id", "text", "lang"))
    sample = sample_per_label(labeled_docs, "lang", documents_per_language)
    word = explode(regexp_extract_all("text", lit(r"\p{L}+"), 0)).alias("feature")
    cased_counts = sample.select("lang", word).groupBy("lang", "feature").count()
    words = materialize(
        cased_counts.groupBy("lang", lower("feature").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .withColumn("order", lit(_WORD_ORDER))
    )
    orders = [_WORD_ORDER, *range(longest_ngram, 0, -1)]
    top_k = max_entries // (
        max(words.select("lang").distinct().count(), 1) * len(orders)
    )
    words = materialize(_select_top_features(words, top_k))
    features = words.unionByName(
        _select_top_features(_count_ngrams(words, longest_ngram), top_k)
    )

    entries = features.toArrow()
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    tables = {}
    for order in orders:
        if order_entries := entries.filter(pc.field("order") == order):
            counts = order_entries["count"].to_numpy()
            totals = order_entries["total"].to_numpy()
            gain = np.log(counts / totals * totals.max() / _UNSEEN_COUNT)
            tables[order] = FeatureTable(
                order_entries.append_column("gain", [gain]), languages
            )
    return LanguageModel(languages, tables)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and ``n_words`` to each row.

    Only the text is used, so ids may be null or duplicated. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model is empty. Ties between languages are
    broken alphabetically.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> Columns:
        words = Words(texts, LETTERS)
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages and len(words):
            vocabulary, word_ids = words.vocabulary()
            gains = model.word_gains(pc.utf8_lower(vocabulary))
            totals = np.stack(
                [group_sums(gain[word_ids], words.bounds) for gain in gains]
            )
            has_words = words.counts > 0
            # Words are not independent, so scale the logits to grow with sqrt(word count).
            logits = totals[:, has_words] / np.sqrt(words.counts[has_words])
            label_ids[has_words] = logits.argmax(axis=0)
            scores[has_words] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": labels.take(label_ids),
            "score": scores,
            "n_words": words.counts,
        }

    schema = "lang_pred string, score double, n_words bigint"
    return unpack_columns(map_texts(pack_columns(docs, keep), predict_batch, schema))


def _count_ngrams(words: DataFrame, max_order: int) -> DataFrame:
    return (
        words.selectExpr("lang", "count", "concat(' ', feature, ' ') AS padded")
        .withColumn(
            "order", expr(f"explode(sequence(1, least({max_order}, length(padded))))")
        )
        .withColumn("letters", split("padded", ""))
        .withColumn("start", expr("explode(sequence(1, size(letters) - order + 1))"))
        .groupBy(
            "lang",
            "order",
            expr("concat_ws('', slice(letters, start, order)) AS feature"),
        )
        .agg(F.sum("count").alias("count"))
    )


def _select_top_features(features: DataFrame, top_k: int) -> DataFrame:
    window = Window.partitionBy("lang", "order")
    ranked = features.withColumns(
        {
            "total": F.sum("count").over(window),
            "rank": row_number().over(
                window.orderBy(desc("count"), xxhash64("feature"))
            ),
        }
    )
    return ranked.filter(col("rank") <= top_k).drop("rank")
