"""Tests language identification on held-out texts and against a reference per-word scorer."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from maitre.llm.language import identify_languages, train_language_model
from tests.llm.corpus import EDGE_CASE_DOCS, SYLLABLES, Doc, generate_text
from tests.support.tables import bag, collect_rows

TRAINING_DOCS = [
    Doc(n, generate_text(n, 40, lang).title(), lang)
    for n, lang in enumerate([*SYLLABLES] * 6)
]


@pytest.fixture(scope="module")
def model(documents):
    invalid_docs = [Doc(90, None), Doc(None, "unlabelled", None)]
    return train_language_model(documents(TRAINING_DOCS + invalid_docs))


def get_char_ngrams(word: str, order: int) -> list[str]:
    if not order:
        return [word]
    return [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]


def compute_expected_gains(word: str) -> list[float]:
    for order in (0, 4, 3, 2, 1):
        counts_by_lang = defaultdict(Counter)
        for doc in TRAINING_DOCS:
            for token in doc.text.lower().split():
                counts_by_lang[doc.lang].update(get_char_ngrams(token, order))
        p_unseen = 0.1 / max(counts.total() for counts in counts_by_lang.values())
        if features := [
            f
            for f in get_char_ngrams(word, order)
            if any(f in counts for counts in counts_by_lang.values())
        ]:
            return [
                sum(
                    math.log((counts[f] / counts.total() or p_unseen) / p_unseen)
                    for f in features
                )
                / len(features)
                for _, counts in sorted(counts_by_lang.items())
            ]


def test_word_gains_back_off_to_longest_known_ngrams(model):
    known_word = TRAINING_DOCS[0].text.lower().split()[0]
    words = [known_word, "kakakakakaka", "xxquixx", "wжиw", "ñ", "www"]
    gains = model.word_gains(pa.array(words)).T
    for word, word_gains in zip(words, gains):
        assert word_gains == pytest.approx(compute_expected_gains(word), rel=1e-5), word


def test_identifies_held_out_three_word_texts(documents, model):
    docs = [
        Doc(n, generate_text(f"new {n}", 3, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows = collect_rows(identify_languages(documents(docs), model, keep=["lang"]))
    assert (
        sum(row["lang"] == row["lang_pred"] and row["score"] > 0.9 for row in rows)
        >= 118
    )


def test_handles_edge_cases(documents, model):
    docs = [*EDGE_CASE_DOCS, Doc(1, "日本語")]
    rows = collect_rows(identify_languages(documents(docs), model))
    expected = [(doc.doc_id, not any(map(str.isalpha, doc.text or ""))) for doc in docs]
    assert bag((row["doc_id"], row["lang_pred"] == "und") for row in rows) == bag(
        expected
    )
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in rows)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert rows_by_id[1]["score"] < 0.5
    assert (rows_by_id[9007]["lang_pred"], rows_by_id[9007]["n_words"]) == (
        "north",
        160_000,
    )


def test_breaks_language_ties_alphabetically(documents):
    docs_df = documents([Doc(1, "same words", "b"), Doc(2, "same words", "a")])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert bag(predictions_df, "lang_pred", "score") == bag([("a", 0.5)] * 2)


def test_handles_empty_inputs(documents, model):
    assert identify_languages(documents([]), model).isEmpty()
    predictions_df = identify_languages(
        documents(TRAINING_DOCS[:1]), train_language_model(documents([]))
    )
    assert bag(predictions_df) == bag([(0, "und", 0.0, 40)])
