"""Tests for the array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from maitre.llm.bloom import BloomFilter
from maitre.llm.documents import pack_columns, unpack_columns
from maitre.llm.tasks import map_texts, slice_batches
from maitre.llm.words import LETTERS, NON_SPACE, Words
from tests.llm.corpus import Doc

TEXTS = st.lists(
    st.none() | st.text("ab É\n\t🍲ж.\0 ", max_size=30), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [(NON_SPACE, re.compile(r"\S+", re.A)), (LETTERS, regex.compile(r"\pL+"))],
)
@settings(max_examples=100)
@given(texts=TEXTS)
def test_words_and_offsets_match_regex(alphabet, pattern, texts):
    words = Words(pa.array(["skipped", *texts])[1:], alphabet)
    text_indices = words.text_of(np.arange(len(words)))
    actual = zip(
        text_indices,
        words.char_offsets(words.starts, text_indices),
        words.strings().to_pylist(),
    )
    expected = [
        (text_index, match.start(), match[0])
        for text_index, text in enumerate(texts)
        for match in pattern.finditer(text or "")
    ]
    assert list(actual) == expected


def test_ngram_hash_is_position_independent():
    def hash_bigrams(*texts: str) -> list[int]:
        words = Words(pa.array(texts), NON_SPACE)
        return words.run_hashes(*words.runs(2)).tolist()

    assert hash_bigrams("a b") == hash_bigrams("x" * 999, "y a \n b")[1:]
    assert len(set(hash_bigrams("a b", "b a", "ab c", "a bc", "a b\0"))) == 5


def test_batch_slices_are_bounded_and_preserve_all_rows():
    texts = ["aaa", None, "bbbb", "c" * 50, "", "d"]
    batch = pa.record_batch({"text": texts})
    parts = [part["text"].to_pylist() for part in slice_batches([batch], "text", 5)]
    assert parts == [["aaa", None, "bbbb"], ["c" * 50], ["", "d"]]


def test_invalid_utf8_does_not_fail_task(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = map_texts(
        invalid_df, lambda texts: {"n": Words(texts, LETTERS).counts}, "n bigint"
    )
    assert counts_df.first().n == 2


def test_result_columns_override_packed_columns_with_same_name(documents):
    df = pack_columns(documents([Doc(1, "a")]), ["doc_id", "a.b", "Score"])
    df = df.withColumn("score", lit(2))
    assert unpack_columns(df).first().asDict() == {
        "doc_id": 1,
        "a.b": "extra",
        "text": "a",
        "score": 2,
    }


@pytest.mark.parametrize(("max_slots", "most_passed"), [(1 << 20, 1_100), (4, 20_000)])
def test_bloom_filter_has_no_false_negatives(spark, max_slots, most_passed):
    df = spark.range(20_000).withColumn("key", xxhash64("id"))
    bloom = BloomFilter(df.filter("id < 1000"), col("key"), max_slots)
    passed_ids = {row.id for row in bloom.passed(df, col("key")).collect()}
    assert passed_ids >= set(range(1_000)) and len(passed_ids) <= most_passed
    assert bloom.stopped(df, col("key")).count() == 20_000 - len(passed_ids)
    assert (
        set(bloom.array_probe()(df.toArrow()["key"].to_numpy().view(np.uint64)))
        == passed_ids
    )
