"""Tests license detection, including that length-based pruning misses no brute-force matches."""

import random
from collections import Counter
from importlib.resources import files
from itertools import pairwise

import pytest

from maitre.llm.license_templates import Template, build_standard_templates
from maitre.llm.licenses import find_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, Doc, generate_text
from tests.support.tables import bag, collect_rows


def best_dice_score(text: str, template: str) -> float:
    bigrams = list(pairwise(text.split()))
    template_counts = Counter(pairwise(template.split()))
    span_counts = (
        Counter(bigrams[start:end])
        for end in range(len(bigrams) + 1)
        for start in range(end)
    )
    return max(
        2 * (counts & template_counts).total() / (counts + template_counts).total()
        for counts in span_counts
    )


def read_license_text(license_id: str) -> str:
    return (files("maitre.llm") / "license_texts" / f"{license_id}.txt").read_text(
        encoding="utf-8"
    )


def test_matches_equal_brute_force(documents):
    rng = random.Random(0)
    template = "a b c a b d e a"
    texts = [
        " ".join(rng.choices(["a b", "c a", "d", "e a", "b", "x"], k=14))
        for _ in range(300)
    ]
    docs_df = documents(Doc(*row) for row in enumerate(texts))
    rows = collect_rows(
        find_licenses(docs_df, [Template("T", "own", template)], 0.7).orderBy("doc_id")
    )
    should_match = [best_dice_score(text, template) >= 0.7 for text in texts]
    assert [row["category"] == "own" for row in rows] == should_match and 20 < sum(
        should_match
    ) < 280
    for text, row in zip(texts, rows):
        for match in row["matches"]:
            assert match["dice"] <= best_dice_score(
                text[match["start"] : match["end"]], template
            )


def test_each_template_matches_only_its_own_license(documents):
    templates = build_standard_templates()
    texts = (
        f"{generate_text('before', 9)} {template.text} {generate_text('after', 9)}"
        for template in templates
    )
    docs_df = documents(Doc(*row) for row in enumerate(texts))
    rows = collect_rows(find_licenses(docs_df).orderBy("doc_id"))
    assert [row["licenses"] for row in rows] == [
        [template.license] for template in templates
    ]


def test_detects_notices_with_edge_cases(documents):
    reworded_license = (
        build_standard_templates()[0].text.replace("any person", "anybody").upper()
    )
    category_by_text = {
        "🍲 Released under the MIT licence. ALL RIGHTS\nRESERVED": "proprietary",
        reworded_license: "permissive",
        f"{LONG_TEXT} Licensed under CC BY-NC 4.0.": "restricted",
        "We met under the MIT dome; all rights were discussed under the": None,
        "MIT License": None,
    }
    docs = [*(Doc(*row) for row in enumerate(category_by_text)), *EDGE_CASE_DOCS]
    rows = collect_rows(
        find_licenses(documents(docs).coalesce(1).sortWithinPartitions("doc_id"))
    )
    expected = [(doc.doc_id, category_by_text.get(doc.text)) for doc in docs]
    assert bag(rows, "doc_id", "category") == bag(expected)
    notice_matches, reworded_matches = (
        next(row for row in rows if row["doc_id"] == n)["matches"] for n in (0, 1)
    )
    assert [(match["start"], match["end"]) for match in notice_matches] == [
        (11, 32),
        (34, 53),
    ]
    assert [(m["license"], m["dice"]) for m in reworded_matches] == [
        ("MIT", pytest.approx(0.97, abs=0.01))
    ]


def test_detects_license_terms_without_notice(documents):
    license_ids = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "EPL-2.0",
        "Zlib",
        "CC-BY-SA-4.0",
    ]
    terms = [
        read_license_text(name).split("END OF TERMS")[0].replace(" the ", " a ", 1)
        for name in license_ids
    ]
    docs_df = documents(
        Doc(doc_id, f"{generate_text(doc_id, 9)} {text}")
        for doc_id, text in enumerate(terms)
    )
    rows = collect_rows(find_licenses(docs_df).orderBy("doc_id"))
    assert [row["licenses"] for row in rows] == [[name] for name in license_ids]
    for row, text in zip(rows, terms):
        assert row["matches"][0]["end"] - row["matches"][0]["start"] > 0.95 * len(text)


def test_distinguishes_stricter_variant_from_base_license(documents):
    # Synthetic test data: approximate each variant by renaming the license in the base text.
    cc_nc_text = read_license_text("CC-BY-4.0").replace(
        "Attribution 4.0", "Attribution-NonCommercial 4.0"
    )
    agpl_text = read_license_text("GPL-3.0").replace(
        "GNU General", "GNU Affero General"
    )
    agpl_text = agpl_text.replace("GNU GENERAL", "GNU AFFERO GENERAL")
    rows = collect_rows(
        find_licenses(documents([Doc(0, cc_nc_text), Doc(1, agpl_text)])).orderBy(
            "doc_id"
        )
    )
    assert (
        "CC-BY-4.0" not in rows[0]["licenses"] and rows[0]["category"] == "restricted"
    )
    assert "GPL-3.0" not in rows[1]["licenses"] and "AGPL-3.0" in rows[1]["licenses"]


def test_handles_empty_input(documents):
    assert find_licenses(documents([])).isEmpty()
