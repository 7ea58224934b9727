"""Tests that repeat removal matches a sequential scan keeping each unit's first occurrence."""

import pytest
import regex

from maitre.llm.repeats import Units, remove_repeats
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, generate_text
from tests.support.tables import bag, collect_rows

DOCS = [
    Doc(2, "Él  says: HELLO there!\nok\nown line of two\nown line of two"),
    Doc(1, "ok\nél says hello there\n \nsecond part\nof one\n"),
    Doc(3, "🍲 new first line\n\nsecond part of one\n\nél says hello there"),
    Doc(None, "own line of two\nrest"),
    *(
        Doc(10 + n, f"{generate_text(n, 5)}\n\na footer on every page\n")
        for n in range(30)
    ),
]


def deduplicate_brute_force(docs, by_paragraph: bool):
    seen, results = set(), {}
    for doc in sorted(
        dict.fromkeys(docs), key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)
    ):
        text, spans, start = doc.text or "", [], 0
        for line in regex.finditer(r"[^\n]*\n|[^\n]+", text):
            if by_paragraph and line[0].strip(" \t\r\n\v\f") and line.end() < len(text):
                continue
            unit = tuple(regex.findall(r"[\pL0-9]+", text[start : line.end()].lower()))
            if len(unit) >= 3 and unit in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] == start else start,
                        line.end(),
                    )
                )
            seen.add(unit)
            start = line.end()
        for span_start, span_end in reversed(spans):
            text = text[:span_start] + text[span_end:]
        n_removed_chars = sum(span_end - span_start for span_start, span_end in spans)
        results[doc] = (doc.doc_id, doc.text and text, spans, n_removed_chars)
    return [results[doc] for doc in docs]


@pytest.mark.parametrize("paragraphs", [False, True])
def test_line_and_paragraph_deduplication_matches_brute_force(
    documents, configure, paragraphs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m" if paragraphs else -1})
    cleaned_df = remove_repeats(
        documents(DOCS + EDGE_CASE_DOCS), Units(paragraphs, 3, passage_words=None)
    )
    expected = deduplicate_brute_force(DOCS + EDGE_CASE_DOCS, paragraphs)
    assert expected[0][1] == (DOCS[0].text if paragraphs else "ok\nown line of two\n")
    assert bag(cleaned_df.drop("has_repeats")) == bag(
        (*row, [], False) for row in expected
    )


def test_detects_duplicate_passages_mid_line(documents):
    passages = [generate_text(f"passage {n}", 50 + n) for n in range(40)]
    passage_docs = [
        Doc(
            100 * copy + n,
            f"{generate_text((n, copy), n * copy, 'east')} {passage} {generate_text((copy, n), 9)}",
        )
        for copy in range(3)
        for n, passage in enumerate(passages)
    ]
    shared_suffix = f"{generate_text('idiom', 30)}\nA short footer."
    clean_docs = [
        Doc(500 + n, f"{generate_text(n, 60)} {shared_suffix}") for n in range(20)
    ]
    rows = collect_rows(
        remove_repeats(documents([*passage_docs, *clean_docs, *EDGE_CASE_DOCS]))
    )
    assert {row["doc_id"] for row in rows if row["has_repeats"]} == {
        doc.doc_id for doc in passage_docs
    }
    changed = {row["doc_id"]: row for row in rows if row["removed"]}
    assert changed.keys() == {doc.doc_id for doc in passage_docs[40:]}
    for doc in passage_docs[40:]:
        ((start, end),) = (span.values() for span in changed[doc.doc_id]["removed"])
        assert doc.text[start:end] == passages[doc.doc_id % 100]
        assert changed[doc.doc_id]["text"] == doc.text[:start] + doc.text[end:]


def test_removes_whole_passage_at_text_boundaries_and_within_document(
    documents, no_broadcasts
):
    passage = generate_text("passage", 64, "east")
    docs = [
        Doc(1, f"🍲 one {passage} two {passage} three"),
        Doc(2, f"{passage} four"),
        *[Doc(None, f"cinq é {passage.upper()}")] * 2,
    ]
    expected = [
        (1, f"🍲 one {passage} two  three"),
        (2, " four"),
        *[(None, "cinq é ")] * 2,
    ]
    assert bag(remove_repeats(documents(docs)), "doc_id", "text") == bag(expected)


def test_short_line_frequency_threshold_depends_on_length(documents, no_broadcasts):
    at_threshold = {
        "Menu": 20,
        "* * *": 20,
        "a b": 6,
        "a b c": 4,
        "a b c d": 3,
        "a b c d é": 2,
    }
    retained = {"Yes": 19, "---": 19, "x y": 5, "x y z": 3, "w x y z": 2, " ": 30}
    lines = [
        (line, n)
        for line, count in (at_threshold | retained).items()
        for n in range(count)
    ]
    docs, expected = [], []
    for doc_id, (line, n) in enumerate(lines):
        before = f"🍲 before {doc_id}\n"
        after = f"after {doc_id}"
        docs.append(Doc(doc_id, f"{before}{line}\n{after}"))
        if line in at_threshold and n:
            span = (len(before), len(before) + len(line) + 1)
            expected.append(
                (doc_id, before + after, [], False, len(line) + 1, [span], True)
            )
        else:
            expected.append(
                (doc_id, docs[-1].text, [], False, 0, [], line in at_threshold)
            )
    assert bag(remove_repeats(documents(docs * 2))) == bag(expected * 2)


def test_empties_duplicate_documents_regardless_of_length(documents):
    texts = ["Hello.", "Two short\nlines, é", "?! 🍲"]
    docs = [Doc(*row) for row in enumerate([*texts, *texts, "Two short", " \n", " \n"])]
    expected = [
        (doc_id, "" if 3 <= doc_id < 6 else text, doc_id < 6)
        for doc_id, text, *_ in docs
    ]
    assert bag(remove_repeats(documents(docs)), "doc_id", "text", "has_repeats") == bag(
        expected
    )


def test_short_lines_within_passage_are_counted_once(documents):
    passage = "\n".join(
        [
            generate_text("a", 30),
            generate_text("b", 6),
            generate_text("c", 30),
            generate_text("d", 6) + ".",
        ]
    )
    docs = [Doc(1, f"one {passage}\ntwo"), Doc(2, f"three {passage}\nfour")]
    cleaned_df = remove_repeats(documents(docs))
    expected = [(docs[0].text, 0), ("three four", len(passage) + 1)]
    assert bag(cleaned_df, "text", "n_removed_chars") == bag(expected)


def test_empty_input(documents):
    assert remove_repeats(documents([])).isEmpty()
