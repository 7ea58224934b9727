"""Tests that frequent pair counts match a brute-force enumeration of each basket's pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from maitre.operators.baskets import find_frequent_pairs
from tests.support.tables import bag


@pytest.mark.parametrize(("support", "small_basket"), [(5, 64), (5, 4), (3, 1), (1, 4)])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    frame, support, small_basket
):
    rng = random.Random(support)
    sizes = [30, 30, 25, 20, 20, 18, 12, 9] + [rng.randint(1, 6) for _ in range(120)]
    baskets = [sorted(rng.sample(range(-5, 25), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= support
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        frame(rows, "basket bigint, item bigint"), support, small_basket
    )
    assert bag(pairs_df) == bag(expected)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    # Enumerating the pairs in these four baskets would produce 20 billion rows.
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 4 AS basket", "id DIV 4 AS item"
    )
    small_basket_df = spark.range(3).selectExpr("9L AS basket", "id AS item")
    pairs_df = find_frequent_pairs(large_baskets_df.union(small_basket_df), support=5)
    assert bag(pairs_df) == bag([(0, 1, 5), (0, 2, 5), (1, 2, 5)])
