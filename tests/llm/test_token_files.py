"""Tests that token ids round-trip through Simple-8b encoding and token files."""

from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from maitre.llm import simple8b, tokenizing
from maitre.llm.arrays import sizes_to_bounds
from maitre.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    BYTE_BPE_PATH,
    WORD_BPE_PATH,
    EDGE_CASE_DOCS,
    Doc,
    generate_corrupted_text,
    generate_text,
)
from tests.support.tables import bag, collect_rows

RUNS = st.tuples(st.integers(0, 64), st.sampled_from([1, 2, 3, 7, 61, 130, 300]))
FRAGMENTS = [
    *"aZ7.,'!<|Σİé́ \n\t\x1c\x85 🍲",
    "'s",
    "it",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=150)
@given(
    groups=st.lists(st.lists(RUNS, max_size=5), max_size=4), start=st.integers(0, 700)
)
def test_simple8b_round_trip(groups, start):
    rng = np.random.default_rng(0)
    groups = [
        [
            value
            for bits, count in runs
            for value in rng.integers(0, 2**bits, count, np.uint64)
        ]
        for runs in groups
    ]
    values = np.array([value for group in groups for value in group], np.uint64)
    blocks, group_block_bounds = simple8b.split_into_blocks(
        sizes_to_bounds(np.array([*map(len, groups)], np.int64))
    )
    words, offsets = simple8b.encode(values, blocks)
    assert simple8b.decode(words).tolist() == values.tolist()
    for group, (first, last) in zip(groups, pairwise(group_block_bounds)):
        encoded = (
            words[offsets[first] : offsets[last]],
            offsets[first:last] - offsets[first],
        )
        assert (
            simple8b.decode_range(*encoded, start, start + 300).tolist()
            == group[start:][:300]
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 40_000], [3 << 60 | 40_000 << 40 | 2 << 20 | 1]),
        ([1] * 61, [14 << 60 | 2**60 - 1, 1 << 60 | 1]),
        ([0] * 120, [15 << 60]),
        ([2**63 + 5], [8, 1 << 60 | 5]),
    ],
)
def test_simple8b_bit_layout(values, expected):
    words, _ = simple8b.encode(np.array(values, np.uint64), np.array([0, len(values)]))
    assert words.tolist() == expected


@pytest.mark.parametrize(
    ("file", "by_word"), [(WORD_BPE_PATH, True), (BYTE_BPE_PATH, False)]
)
def test_word_cache_preserves_token_ids(file, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokenizing.Encoder(file.read_text())
    tokenizer = Tokenizer.from_file(str(file))
    assert encoder.works_by_word == encoder.takes_bare_words == by_word

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    assert_matches_tokenizer()


def test_encoder_matches_tokenizer_on_uppercase_with_combining_marks():
    texts = [
        "a J\u030c H\u0331o T\u0308",
        *(generate_corrupted_text(seed, seed % 9) for seed in range(20_000)),
    ]
    ids, bounds = tokenizing.Encoder(WORD_BPE_PATH.read_text()).encode(pa.array(texts))
    encodings = Tokenizer.from_file(str(WORD_BPE_PATH)).encode_batch(
        texts, add_special_tokens=False
    )
    for text, encoding, (start, end) in zip(
        texts, encodings, pairwise(bounds), strict=True
    ):
        assert ids[start:end].tolist() == encoding.ids, ascii(text)


def test_encoder_matches_tokenizer_on_words_split_by_added_tokens():
    tokenizer = Tokenizer.from_file(str(WORD_BPE_PATH))
    tokenizer.add_tokens(["house"])
    texts = ["greenhouses", "house", "plain words"]
    ids, bounds = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, documents, configure, output_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [
        *(Doc(500 - n, generate_text(n, 10 * n, "south")) for n in range(40)),
        *EDGE_CASE_DOCS,
    ]
    write_token_files(documents(docs), output_dir, str(WORD_BPE_PATH), end_id=2)

    rows = collect_rows(read_token_files(spark, output_dir).orderBy("start"))
    encodings = Tokenizer.from_file(str(WORD_BPE_PATH)).encode_batch(
        [doc.text or "" for doc in docs]
    )
    ids = [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]
    expected = zip((doc.doc_id for doc in docs), ids)
    assert bag(rows, "doc_id", "ids") == bag(expected)
    ends = list(accumulate(len(row["ids"]) // 4 for row in rows))
    assert [row["start"] for row in rows] == [0, *ends[:-1]]

    sorted_doc_ids = [
        None,
        None,
        *sorted(doc.doc_id for doc in docs if doc.doc_id is not None),
    ]
    shards = [
        pq.read_table(file)
        for file in sorted(Path(output_dir, "shards").glob("part-*"))
    ]
    assert (
        len(shards) > 1
        and pa.concat_tables(shards)["doc_id"].to_pylist() == sorted_doc_ids
    )
    assert [row["doc_id"] for row in rows] == sorted_doc_ids


def test_heavily_duplicated_row_spans_shards(spark, documents, configure, output_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [Doc(1, "first"), *[Doc(2, "again")] * 600, Doc(3, "last")]
    write_token_files(documents(docs), output_dir, str(WORD_BPE_PATH), end_id=2)
    shards = Path(output_dir, "shards").glob("part-*")
    assert max(pq.read_metadata(file).num_rows for file in shards) < 300
    expected = [(doc.doc_id, 2 * index) for index, doc in enumerate(docs)]
    assert bag(read_token_files(spark, output_dir), "doc_id", "start") == bag(expected)


def test_empty_corpus_is_readable_and_not_overwritten(spark, documents, output_dir):
    write_token_files(documents([]), output_dir, str(WORD_BPE_PATH), end_id=2)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents([]), output_dir, str(WORD_BPE_PATH), end_id=2)
