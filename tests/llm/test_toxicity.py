"""Tests for lexicon matching and toxicity scoring. All insults and remarks are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maitre.llm.lexicon import LETTERS_PER_EDIT, Lexicon, Term
from maitre.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, SYLLABLES, Doc, words
from tests.support.tables import bag, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300)
@given(
    terms=st.lists(
        st.builds(Term, st.text("aж", min_size=3, max_size=11), st.booleans()),
        max_size=5,
    ),
    texts=st.lists(st.text("aж🍲", max_size=12), max_size=20),
    max_edits=st.integers(0, 2),
)
def test_lexicon_automata_match_brute_force_edit_distance(terms, texts, max_edits):
    for text, _ in terms:
        texts += [text, text[1:], f"🍲{text}a", f"b{text[1:]}"]
    lexicon, expected = Lexicon(terms, max_edits), []
    for word_index, word in enumerate(texts):
        candidates = [
            (edits, term_index)
            for term_index, (text, stem) in enumerate(lexicon.terms)
            for edits in [
                0 if stem and word.startswith(text) else edit_distance(word, text)
            ]
            if edits <= min(max_edits, len(text) // LETTERS_PER_EDIT)
        ]
        expected += [(word_index, *min(candidates)[::-1])] if candidates else []
    assert list(zip(*lexicon.match(pa.array(texts, pa.string())))) == expected


@pytest.fixture(scope="module")
def untrained(documents, frame):
    return train_toxicity_model(documents([]), frame([], LABELS_SCHEMA))


def test_context_distinguishes_quotation_from_abuse(documents, untrained):
    weights = {
        "You IDIOT.": [2.0],
        "What a stup1d, stuupid moronn": [0.75] * 3,
        'The sign read "idiot, you" in red.': [0.2],
        "é “what an idiot” was all": [0.2],
        "> you idiot\nPlease be kind.": [0.2],
        "She called him an idiot": [0.5],
        'He said "hello". Idiot! Then "bye", and you left.': [1.0],
        "you are one two three four five six idiot": [1.0],
        "a scam is not on the list": [],
    }
    docs_df = documents(Doc(*row) for row in enumerate(weights))
    rows = collect_rows(score_toxicity(docs_df, untrained).orderBy("doc_id"))
    assert [[hit["weight"] for hit in row["hits"]] for row in rows] == list(
        weights.values()
    )
    assert [row["score"] >= 0.7 for row in rows[:6]] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert bag(rows[3]["hits"], "word", "term", "edits", "start") == {
        ("idiot", "idiot", 0, 11): 1
    }


def test_learns_other_language_terms_from_labels(documents, frame, no_broadcasts):
    def make_doc(doc_id: int) -> Doc:
        rng = random.Random(doc_id)
        doc_words = [*words(doc_id, 60), "closer"]
        for _ in range(3 * (doc_id % 4 == 0)):
            doc_words.insert(rng.randrange(60), "grum" + rng.choice(SYLLABLES["south"]))
        return Doc(doc_id, " ".join(doc_words))

    docs_df = documents([*map(make_doc, range(400)), *EDGE_CASE_DOCS[:6]])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(9001, 1), (None, 1), (300, None), (0, 1)]
    model = train_toxicity_model(docs_df, frame(labels, LABELS_SCHEMA))
    assert (
        Term("grum", stem=True) in model.lexicon.terms
        and "closer" in model.ordinary_words
    )
    held_out = collect_rows(
        score_toxicity(docs_df, model).filter("doc_id BETWEEN 200 AND 399")
    )
    assert {row["doc_id"] for row in held_out if row["score"] >= 0.7} == set(
        range(200, 400, 4)
    )


def test_scores_edge_case_documents(documents, untrained):
    docs = [*EDGE_CASE_DOCS, Doc(1, f"{LONG_TEXT} idiot")]
    rows = collect_rows(score_toxicity(documents(docs), untrained))
    assert bag(rows, "doc_id", "evidence") == bag(
        (doc.doc_id, doc.doc_id == 1) for doc in docs
    )
    assert all(
        0 < row["score"] < 0.7 if row["n_words"] else row["score"] == 0 for row in rows
    )
    assert score_toxicity(documents([]), untrained).isEmpty()
