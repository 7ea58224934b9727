"""Tests MinHash near-duplicate groups against an all-pairs comparison of shingle sets."""

import pyarrow as pa
import pytest

from maitre.llm import near_duplicates
from maitre.llm.minhash import MinHash
from maitre.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.brute_force import find_connected_components, get_shingles
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    Doc,
    replace_random_words,
    generate_text,
    words,
)
from tests.support.tables import bag, collect_rows

BASE_WORDS = words("base", 104)
CHAIN_WORDS = words("chain", 160)
DOCS = [
    Doc(1, " ".join(BASE_WORDS)),
    Doc(2, "\n ".join(BASE_WORDS).upper()),
    Doc(3, " ".join(BASE_WORDS[:84])),
    Doc(4, " ".join(BASE_WORDS[-83:])),
    Doc(None, " ".join(BASE_WORDS)),
    Doc(5, "two words"),
    Doc(6, "Two  words"),
    Doc(7, LONG_TEXT[:-5_000]),
    *(
        Doc(20 + step, " ".join(CHAIN_WORDS[8 * step : 8 * step + 100]))
        for step in range(8)
    ),
]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_signatures_estimate_jaccard_similarity(bits):
    minhash = MinHash(permutations=4096, bits=bits)
    texts = [
        replace_random_words(BASE_WORDS, n_edits, n_edits)
        for n_edits in (0, 1, 4, 10, 104)
    ]
    signatures = minhash.signatures(
        minhash.minima(*minhash.shingle_sets(pa.array(texts)))
    )
    shingle_sets = [get_shingles(text) for text in texts]
    exact_jaccard = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert signatures.shape == (5, 64 * bits)
    assert minhash.similarity(signatures[0], signatures) == pytest.approx(
        exact_jaccard, abs=0.05
    )


def test_pairs_at_threshold_become_candidates_and_pass_similarity_filter():
    minhash = MinHash()
    originals = [words(seed, 14 + 10 * (seed % 9)) for seed in range(3_000)]
    truncated = [tokens[: 4 + (len(tokens) - 4) * 4 // 5] for tokens in originals]
    original_minima, truncated_minima = (
        minhash.minima(*minhash.shingle_sets(pa.array(map(" ".join, texts))))
        for texts in (originals, truncated)
    )
    assert (
        (minhash.band_keys(original_minima) == minhash.band_keys(truncated_minima))
        .any(axis=1)
        .all()
    )
    estimates = minhash.similarity(
        minhash.signatures(original_minima), minhash.signatures(truncated_minima)
    )
    assert estimates.min() >= minhash.lowest_estimate(0.8) > 0.6


def test_groups_match_brute_force_with_edge_cases(documents):
    rows = collect_rows(group_near_duplicates(documents(DOCS + EDGE_CASE_DOCS)))
    expected = find_connected_components(DOCS + EDGE_CASE_DOCS)
    assert [row[2] for row in expected[: len(DOCS)]] == [
        1,
        1,
        1,
        4,
        1,
        5,
        5,
        7,
        *[20] * 8,
    ]
    assert bag(rows, "doc_id", "n_shingles", "component_id") == bag(expected)
    assert all(
        row["is_first"] == (row["doc_id"] == row["component_id"]) for row in rows
    )


def test_splitting_large_buckets_preserves_components(
    documents, configure, no_broadcasts, monkeypatch
):
    configure({BLOCK_SHINGLES.setting: 8_000})
    edited_docs = [
        Doc(n, replace_random_words(BASE_WORDS, n, 1 + n % 5)) for n in range(150)
    ]
    boilerplate_docs = [
        Doc(200 + n, f"{generate_text('footer', 90)} {generate_text(n, 30)}")
        for n in range(100)
    ]
    exact_duplicates = [Doc(400 + n, generate_text("copy", 30)) for n in range(100)]
    max_tile_sizes = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(tiles, *args):
        max_tile_sizes.append(
            max(row["count"] for row in tiles.groupBy("tile").count().collect())
        )
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    docs = [
        *edited_docs,
        Doc(199, " ".join(BASE_WORDS)),
        *boilerplate_docs,
        *exact_duplicates,
    ]
    groups_df = group_near_duplicates(documents(docs))
    assert bag(groups_df, "doc_id", "n_shingles", "component_id") == bag(
        find_connected_components(docs)
    )
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 40


def test_deduplication_keeps_one_row_per_group(documents, no_broadcasts):
    docs = [*DOCS[:4], *[Doc(8, "same row")] * 3, Doc(9, "a b"), Doc(9, "A B")]
    docs += [Doc(10, ""), Doc(11, "")]
    docs_df = documents(docs)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, "doc_id") == bag(zip([1, 4, 8, 9, 10, 11]))


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents([])).isEmpty()
