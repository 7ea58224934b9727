"""Tests for quality metrics, and for the policies and ablations derived from the failure bitmask."""

import re

import pytest

from maitre.llm.quality import (
    RULE_BITS,
    POLICIES,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
)
from maitre.runtime.scratch import materialize
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, generate_text, words
from tests.support.tables import bag, collect_rows

PLAIN_WORDS = words("plain", 60)
# Synthetic low-quality texts, each mapped to the rules it fails.
SAMPLES = {
    " ".join(PLAIN_WORDS[:50]): [],
    " ".join(PLAIN_WORDS[:49]): ["too_short"],
    " ".join(PLAIN_WORDS[:45] + PLAIN_WORDS[:15]): [],
    " ".join(PLAIN_WORDS[:44] + PLAIN_WORDS[:16]): ["repeated_phrases"],
    " ".join(PLAIN_WORDS) + "#$%&|<>": ["symbols"],
    "\n".join(f"{word} x\nmenu" + "_item" * 3 for word in PLAIN_WORDS): [
        "repeated_lines"
    ],
    " ".join(map(chr, range(0x4E00, 0x4E40))): ["short_words"],
    " ".join(word * 4 for word in PLAIN_WORDS): ["long_words"],
    " ".join(map(str, range(1_000, 1_060))): ["few_letters"],
    generate_text("loud", 60, "east").upper(): ["shouting"],
    "\n".join(f"• {word}" for word in PLAIN_WORDS): ["bullet_list"],
    "\n".join(f"{word}… " for word in PLAIN_WORDS): ["teasers"],
    " ".join(PLAIN_WORDS) + "�" * 9: ["damaged_encoding"],
    "BUY NOW": ["too_short", "shouting"],
}
DOCS = [Doc(*row) for row in enumerate(SAMPLES)]
DOCS += [Doc(99, "a a a a\n\n \na\n \na\na\r"), *EDGE_CASE_DOCS]


@pytest.fixture(scope="module")
def ledger(documents):
    return materialize(compute_quality_metrics(documents(DOCS)))


def test_metrics_match_brute_force(ledger):
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert bag(ledger, *columns) == bag(
        (doc.doc_id, *compute_text_metrics(doc.text)) for doc in DOCS
    )
    assert set(bag(ledger.filter("n_words = 0"), "failures")) == {
        (RULE_BITS["too_short"],)
    }


@pytest.mark.parametrize("version", POLICIES)
def test_policy_enforces_only_its_rules(ledger, version):
    result_df = apply_policy(ledger.filter("doc_id BETWEEN 0 AND 98"), version).orderBy(
        "doc_id"
    )
    expected = [
        [rule for rule in rules if rule in POLICIES[version]]
        for rules in SAMPLES.values()
    ]
    actual = [(row["failed_rules"], row["kept"]) for row in collect_rows(result_df)]
    assert actual == [(rules, not rules) for rules in expected]


@pytest.mark.parametrize("version", POLICIES)
def test_ablations_match_toggling_each_rule(ledger, version):
    doc_failures = [
        (
            {rule for rule, bit in RULE_BITS.items() if row["failures"] & bit},
            row["n_words"],
        )
        for row in collect_rows(ledger)
    ]
    policy, expected = set(POLICIES[version]), []
    for rule in RULE_BITS:
        toggled = policy ^ {rule}
        flipped = [
            n
            for rules, n in doc_failures
            if bool(rules & policy) != bool(rules & toggled)
        ]
        n_failing = sum(rule in rules for rules, _ in doc_failures)
        expected.append((rule, rule in policy, n_failing, len(flipped), sum(flipped)))
    assert bag(ablate_rules(ledger, version)) == bag(expected)


def test_metrics_plan_has_no_shuffle_and_splits_text_once(documents, capsys):
    compute_quality_metrics(documents(DOCS[:1])).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("array_remove(split(") == plan.count("sort_array(") == 1


def test_empty_input(documents):
    empty_df = compute_quality_metrics(documents([]))
    assert apply_policy(empty_df).isEmpty() and ablate_rules(empty_df).isEmpty()
