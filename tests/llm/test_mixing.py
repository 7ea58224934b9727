"""Tests that mixture plans meet their targets and that sampling fills each source's quota."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from maitre.llm.mixing import MixtureTarget, mix_sources, plan_mixture
from maitre.runtime.limits import MIN_SLICE_ROWS
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, generate_text
from tests.support.tables import bag, collect_rows

SOURCE_SIZES = [("hot", 9_000), ("a", 400), ("b", 400), (None, 200), ("void", 0)]
SOURCES = ["hot"] * 500 + ["small"] * 60 + [None] * 40
DOCS = [
    Doc(n, generate_text(n, 5 + n % 11), source=source)
    for n, source in enumerate(SOURCES)
]


@pytest.fixture
def plan(frame):
    sizes_df = frame(SOURCE_SIZES, "source string, tokens bigint")
    return lambda target: collect_rows(plan_mixture(sizes_df, target))


def test_exponent_meets_target_entropy(plan):
    rows = plan(MixtureTarget(evenness=0.8, max_epochs=100))
    assert -sum(
        row["weight"] * math.log(row["weight"], 4) for row in rows
    ) == pytest.approx(0.8)
    assert rows[0]["weight"] / rows[1]["weight"] == pytest.approx(
        22.5 ** rows[0]["exponent"]
    )
    assert sum(row["quota"] for row in rows) == pytest.approx(10_000, abs=2)


def test_max_epochs_takes_precedence(plan):
    assert (
        max(
            row["quota"] / row["tokens"]
            for row in plan(MixtureTarget(1.0, 3, budget=20_000))
        )
        == 3
    )
    with pytest.raises(ValueError, match="more than 3 epochs"):
        plan(MixtureTarget(1.0, 3, budget=30_001))


def test_mixture_is_unchanged_when_evenness_target_is_met(plan):
    assert all(
        row["quota"] == row["tokens"] for row in plan(MixtureTarget(evenness=0.1))
    )


def test_sampling_fills_each_quota_epoch_by_epoch(documents, configure, no_broadcasts):
    samples = collect_rows(
        mix_sources(documents(DOCS), block_tokens=100).orderBy("position")
    )
    budget = sum(len(doc.text.split()) for doc in DOCS)
    sampled_tokens = Counter()
    first_half_tokens = Counter()
    epochs_by_doc = defaultdict(list)
    for sample in samples:
        sampled_tokens[sample["source"], sample["weight"]] += sample["n_tokens"]
        first_half_tokens[sample["source"], sample["weight"]] += sample["n_tokens"] * (
            sample["position"] < 0.5
        )
        epochs_by_doc[sample["doc_id"]].append(sample["epoch"])
    for (source, weight), n_tokens in sampled_tokens.items():
        assert n_tokens == pytest.approx(weight * budget, abs=8)
        assert first_half_tokens[source, weight] == pytest.approx(
            weight * budget / 2, abs=8
        )
        epoch_counts = {
            len(epochs_by_doc[doc.doc_id]) for doc in DOCS if doc.source == source
        }
        assert max(epoch_counts) - min(epoch_counts) <= 1 and (
            min(epoch_counts) == 0
        ) == (source == "hot")
    assert all(epochs == list(range(len(epochs))) for epochs in epochs_by_doc.values())

    configure({MIN_SLICE_ROWS.setting: 1})
    assert bag(mix_sources(documents(DOCS[::-1]), block_tokens=100)) == bag(samples)
    reseeded_df = mix_sources(documents(DOCS), block_tokens=100, seed=1)
    assert bag(reseeded_df, "doc_id") != bag(samples, "doc_id")


def test_distributes_duplicate_rows_across_blocks(documents, configure):
    docs = [*DOCS[500:], *[Doc(None, generate_text("again", 10), source=None)] * 60]
    samples = collect_rows(
        mix_sources(documents(docs), MixtureTarget(0), block_tokens=50).orderBy(
            "position"
        )
    )
    assert bag(samples, "doc_id") == bag((doc.doc_id,) for doc in docs)
    ordered_ids = [sample["doc_id"] for sample in samples if sample["source"] is None]
    assert max(len(list(run)) for _, run in groupby(ordered_ids)) < 20

    configure({MIN_SLICE_ROWS.setting: 1})
    assert bag(
        mix_sources(documents(docs[::-1]), MixtureTarget(0), block_tokens=50)
    ) == bag(samples)


def test_handles_edge_cases(documents):
    sampled_df = mix_sources(documents(EDGE_CASE_DOCS), MixtureTarget(evenness=0))
    non_blank_docs = [doc for doc in EDGE_CASE_DOCS if doc.text and doc.text.strip()]
    assert bag(sampled_df, "doc_id", "source", "epoch") == bag(
        (d.doc_id, d.source, 0) for d in non_blank_docs
    )


def test_returns_empty_result_when_input_has_no_tokens(documents):
    assert mix_sources(documents([])).isEmpty()
    assert mix_sources(documents(DOCS), tokens=col("n_chars")).isEmpty()
