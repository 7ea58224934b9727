"""Tests for null and duplicate handling in table modifications."""

import pytest
from pyspark.sql.functions import col

from maitre.operators.changes import WorkingCopy, add_column_if_absent, update_where
from maitre.operators.inserts import with_key_owner
from maitre.operators.joins import filter_to_batch_range
from tests.support.tables import bag

SCHEMA = "id bigint, name string"
ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None)]


@pytest.fixture
def tables(frame) -> WorkingCopy:
    return WorkingCopy({"things": frame(ROWS, SCHEMA)})


def test_update_where_uses_original_values_and_skips_null_conditions(tables):
    assignments = {"id": col("id") * 10, "name": col("id").cast("string")}
    updated_df = update_where(tables["things"], col("name") != "b", assignments)
    assert bag(updated_df) == bag([(10, "1"), (20, "2"), *ROWS[2:]])


def test_update_by_key_modifies_all_matching_rows(tables, frame):
    tables.update("things", frame([(None, "a"), (9, None)], SCHEMA), "name")
    assert bag(tables["things"]) == bag([(None, "a"), (None, "a"), *ROWS[2:]])


def test_insert_missing_keeps_duplicate_keys_within_batch(tables, frame):
    new_rows = [(6, "c"), (7, "c"), (8, None)]
    tables.insert_missing("things", frame([(5, "a"), *new_rows], SCHEMA), ["name"])
    assert bag(tables["things"]) == bag(ROWS + new_rows)


@pytest.mark.parametrize(("names", "taken"), [(["a", "a", None], 2), ([], 0)])
def test_take_removes_and_returns_matching_rows(tables, frame, names, taken):
    assert bag(tables.take("things", frame(zip(names), "name string"))) == bag(
        ROWS[:taken]
    )
    assert bag(tables["things"]) == bag(ROWS[taken:])


def test_creating_existing_table_or_column_is_noop(tables, frame):
    tables.put_if_absent("things", frame([], SCHEMA))
    assert bag(add_column_if_absent(tables["things"], "name", "string")) == bag(ROWS)
    assert not tables.changes


def test_batch_range_filter_includes_bounds_and_margin(tables, frame):
    filtered_df = filter_to_batch_range(
        tables["things"], frame([(2, "x")], SCHEMA), "id", margin=1
    )
    assert bag(filtered_df) == bag(ROWS[:3])


def test_key_is_assigned_to_first_eligible_candidate(tables, frame):
    names = ["a", "new", "new", "new", None, None]
    candidates_df = frame(enumerate(names), "place bigint, name string")
    result_df = with_key_owner(
        candidates_df, tables["things"], ["name"], "place", eligible="place != 1"
    )
    expected_taken = [True, False, False, True, False, False]
    assert bag(result_df.select("place", "taken")) == bag(enumerate(expected_taken))
