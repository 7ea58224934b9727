"""Tests that top-k Jaccard similarity search matches a brute-force pairwise comparison."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from maitre.operators import similar_sets
from tests.support.tables import bag


def assert_most_similar_sets(spark, sets: list[set], top_k: int) -> None:
    expected = []
    for query_id, query_set in enumerate(sets):
        ranked = sorted(
            (-overlap / len(query_set | candidate_set), candidate_id, overlap)
            for candidate_id, candidate_set in enumerate(sets)
            if candidate_id != query_id and (overlap := len(query_set & candidate_set))
        )
        for rank, (neg_similarity, candidate_id, overlap) in enumerate(
            ranked[:top_k], 1
        ):
            expected.append((query_id, rank, candidate_id, overlap, -neg_similarity))
    schema = pa.schema({"id": pa.int64(), "elements": pa.list_(pa.int64())})
    sets_df = spark.createDataFrame(
        pa.table([range(len(sets)), [*map(list, sets)]], schema=schema)
    )
    assert bag(similar_sets.find_most_similar_sets(sets_df, top_k)) == bag(expected)


@pytest.mark.parametrize(("count", "top"), [(300, 3), (40, 1), (0, 3)])
def test_random_sets_with_skewed_elements_match_brute_force(spark, count, top):
    rng = random.Random(count)
    sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 8))}
        for _ in range(count)
    ]
    assert_most_similar_sets(spark, sets, top)


def test_large_near_duplicate_sets_are_split_only_once(spark, monkeypatch):
    split_spy = Mock(wraps=similar_sets._split)
    monkeypatch.setattr(similar_sets, "_split", split_spy)
    assert_most_similar_sets(
        spark, [{*range(30), *range(100 * n, 100 * n + n % 3)} for n in range(1, 50)], 3
    )
    assert [call.args[0].count() for call in split_spy.call_args_list] == [49, 49 * 30]
