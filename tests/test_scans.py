"""Tests that range-sliced cumulative aggregations match unsliced results and split hot keys."""

import statistics
from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from maitre.operators.scans import (
    SliceBoundaries,
    compute_exact_median,
    hot_slices,
    find_missing_ranges,
    add_row_numbers,
    add_rank,
    scan,
)
from maitre.runtime.limits import MIN_SLICE_ROWS
from tests.support.tables import bag

KEYS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
KEYED_NUMBERS = st.lists(
    st.tuples(KEYS.filter(bool), st.integers(-3, 25)), min_size=20, max_size=80
)
NUMBERS_SCHEMA = "key string, number bigint"


@pytest.fixture(autouse=True)
def tiny_slices(configure):
    configure({MIN_SLICE_ROWS.setting: 1})


def group_by_key(rows):
    groups = defaultdict(list)
    for key, number in rows:
        groups[key].append(number)
    return groups


@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1),
        st.tuples(KEYS, st.none() | st.integers(-9, 9)),
        min_size=30,
        max_size=80,
    )
)
@example({})
@example({2**62 + offset: (None, 1) for offset in range(40)})
def test_scan_aggregates_preceding_and_following_rows(frame, entries):
    rows = [(key, position, value) for position, (key, value) in entries.items()]
    expected = []
    for key, position, value in rows:
        group_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in group_rows if p < position]
        following = [v for p, v in group_rows if p > position]
        total = sum(preceding) if preceding else None
        expected.append((key, position, value, total, min(following, default=None)))
    actual_df = scan(
        frame(rows, "key string, place bigint, value bigint"),
        ["key"],
        "place",
        before={"total": (F.sum, col("value"))},
        after={"lowest": (F.min, col("value"))},
    )
    assert bag(actual_df) == bag(expected)


@pytest.mark.parametrize("slices", [SliceBoundaries(), SliceBoundaries([2.5, 3, 100])])
def test_excluded_rows_do_not_increment_row_number(frame, slices):
    df = frame([("k", number) for number in range(1, 7)], NUMBERS_SCHEMA)
    numbered_df = add_row_numbers(
        df, ["key"], "number", "nth", "number NOT IN (2, 3)", slices
    )
    assert bag(numbered_df, "number", "nth") == bag(
        zip(range(1, 7), [1, 2, 2, 2, 3, 4])
    )


@given(KEYED_NUMBERS)
def test_ties_share_a_rank(frame, rows):
    groups = group_by_key(rows)
    expected = [
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in rows
    ]
    assert bag(add_rank(frame(rows, NUMBERS_SCHEMA), ["key"], "number", "rank")) == bag(
        expected
    )


@given(KEYED_NUMBERS)
def test_exact_median(frame, rows):
    expected = [
        (key, statistics.median(numbers)) for key, numbers in group_by_key(rows).items()
    ]
    assert bag(
        compute_exact_median(frame(rows, NUMBERS_SCHEMA), ["key"], "number")
    ) == bag(expected)


def test_find_missing_ranges_handles_large_gaps(frame):
    rows = [("a", number) for number in (0, 3, 3, 4, 6, 9_000_000_000, None)] + [
        ("b", 1)
    ]
    gaps_df = find_missing_ranges(frame(rows, NUMBERS_SCHEMA), ["key"], "number")
    assert bag(gaps_df) == bag([("a", 1, 2), ("a", 5, 5), ("a", 7, 8_999_999_999)])


def test_only_hot_keys_are_split(spark):
    uniform_df = spark.range(30_000).withColumn("key", col("id") % 1_000)
    assert hot_slices(uniform_df, ["key"], "id") == SliceBoundaries()
    skewed_df = uniform_df.withColumn("key", expr("IF(id % 3 = 0, -1, key)"))
    slices = hot_slices(skewed_df, ["key"], "id")
    assert len(slices.hot_keys) == 1
    boundaries = [0, *slices.cuts, 30_000]
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:])) < 30_000 / 8
    )
