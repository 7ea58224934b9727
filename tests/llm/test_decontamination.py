"""Tests the set-similarity join against a brute-force comparison of every window at every offset."""

from maitre.llm import decontamination
from maitre.llm.decontamination import find_benchmark_overlap
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    replace_random_words,
    generate_text,
    words,
)
from tests.support.tables import bag

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_WORDS = words("question", 25)
BENCHMARK = [
    (1, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:20])),
    *[(2, "Only Five Words in All")] * 2,
    (3, "Éa x"),
    (4, LONG_TEXT[-150:]),
    (None, generate_text("no id", 70)),
    (5, None),
    (6, "?!"),
]
DOCS = [
    Doc(
        1,
        f"{generate_text(1, 30)} {' -- '.join(QUESTION_WORDS).upper()}. {generate_text(2, 5)}",
    ),
    Doc(2, " ".join(QUESTION_WORDS[:9])),
    Doc(3, " ".join(QUESTION_WORDS[:10] + ["gap"] + QUESTION_WORDS[-10:])),
    Doc(4, "only five words in all; ONLY five words in all"),
    Doc(5, "only five words in"),
    Doc(6, "éa x, but ÉA X"),
    Doc(7, replace_random_words(QUESTION_WORDS, 7, 1)),
]


def test_exact_overlap_matches_brute_force_with_edge_cases(
    documents, frame, no_broadcasts
):
    overlap_df = find_benchmark_overlap(
        documents(DOCS + EDGE_CASE_DOCS), frame(BENCHMARK, ITEMS_SCHEMA)
    )
    expected = list(find_benchmark_hits(DOCS + EDGE_CASE_DOCS, BENCHMARK))
    assert [row[2] for row in expected[:6]] == [25, 0, 20, 10, 0, 2]
    assert bag(overlap_df) == bag(expected)


def test_fuzzy_matches_whole_item_with_replaced_word(documents, frame):
    overlap_df = find_benchmark_overlap(
        documents(DOCS), frame(BENCHMARK, ITEMS_SCHEMA), 100, 2, 0.75
    )
    expected = list(find_benchmark_hits(DOCS, BENCHMARK, 100, 2, 0.75))
    assert expected[6][2] == 25 and expected[2][2] == 0
    assert bag(overlap_df) == bag(expected)


def test_prefix_filter_excludes_common_phrase_from_join(documents, frame, monkeypatch):
    joined_offsets = []
    original_occurrences = decontamination._occurrences

    def occurrences_spy(scanned, prefixes):
        joined_offsets.extend(row.offset for row in prefixes.collect())
        return original_occurrences(scanned, prefixes)

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    docs = [Doc(n, " ".join([*QUESTION_WORDS[:9], *words(n, 5)])) for n in range(20)]
    find_benchmark_overlap(
        documents(docs), frame([(1, " ".join(QUESTION_WORDS[:10]))], ITEMS_SCHEMA)
    )
    assert joined_offsets == [6]


def test_handles_empty_inputs(documents, frame):
    assert find_benchmark_overlap(
        documents([]), frame(BENCHMARK, ITEMS_SCHEMA)
    ).isEmpty()
    overlap_df = find_benchmark_overlap(documents(DOCS), frame([], ITEMS_SCHEMA))
    assert bag(overlap_df) == bag(find_benchmark_hits(DOCS, []))
