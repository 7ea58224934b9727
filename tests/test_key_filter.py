"""Tests that key filters reduce large-table shuffles when the key set is too big to broadcast."""

import pytest

from maitre.loads import stages
from maitre.loads.loader import apply_feed
from maitre.operators.changes import WorkingCopy
from maitre.operators.joins import look_up, deduplicate_by_key, filter_by_keys
from maitre.operators.key_filter import should_split, split_by_keys
from maitre.runtime.limits import MAX_FILTER_SLOTS
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from tests.support.plans import count_shuffled_rows
from tests.support.tables import bag, write_tables

ROWS = 10_000


@pytest.fixture
def table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    return materialize(
        spark.range(ROWS).selectExpr("id", "md5(string(id)) AS code", "0 AS size")
    )


def test_updates_and_deletes_shuffle_only_candidate_rows(table):
    tables = WorkingCopy({"rows": table})
    tables.update(
        "rows", table.filter("id % 100 = 0").selectExpr("id", "1 AS size"), "id"
    )
    tables.delete("rows", table.filter("id % 250 = 0").select("code"))
    updated_df = tables.changes["rows"].replacing(table)
    assert bag(updated_df, "id", "size") == bag(
        (n, int(n % 100 == 0)) for n in range(ROWS) if n % 250
    )
    assert count_shuffled_rows(updated_df) < ROWS / 10


def test_lookups_shuffle_only_candidate_rows(table):
    requests_df = materialize(table.filter("id % 100 = 0").select("code"))
    joined_df = look_up(requests_df, code=deduplicate_by_key(table, "code", id="id"))
    for df in (joined_df, filter_by_keys(table, requests_df)):
        assert bag(df, "id") == bag(zip(range(0, ROWS, 100)))
        assert count_shuffled_rows(df) < ROWS / 10


@pytest.mark.parametrize("slots", [1, 1_000])
@pytest.mark.parametrize("columns", [["id"], ["code"], ["id", "code"]])
def test_saturated_filter_does_not_drop_or_duplicate_rows(
    frame, configure, slots, columns
):
    configure({MAX_FILTER_SLOTS.setting: slots})
    matching_rows = [(n, str(n)) for n in (-(2**63), 2**63 - 1, *range(-90, 90, 3))]
    unmatched_rows = [
        (None, None),
        (None, ""),
        (1, None),
        *((n, str(n)) for n in range(100, 200)),
    ]
    input_df = frame(2 * (matching_rows + unmatched_rows), "id bigint, code string")
    keys_df = frame([*matching_rows, (None, None)], "id bigint, code string").select(
        *columns
    )
    candidates, excluded = map(bag, split_by_keys(input_df, keys_df))
    assert candidates + excluded == bag(input_df)
    assert candidates >= bag(2 * matching_rows)


def test_filter_is_skipped_when_equal_keys_may_hash_differently(table):
    case_insensitive_df = table.selectExpr("collate(code, 'UTF8_LCASE') AS code")
    assert should_split(table, table.select("id", "code"))
    assert not should_split(table, table.selectExpr("int(id) AS id", "code"))
    assert not should_split(case_insensitive_df, case_insensitive_df)


def test_opening_orders_avoids_shuffling_existing_orders(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    base_line = {"kind": "open_order", "client_code": "ada", "waiter_name": "Bo"}
    source_tables = {
        "restaurant_client": [(1, "ada")],
        "waiter": [(1, "Bo")],
        "restaurant_order": [{"id": n, "order_number": str(n)} for n in range(ROWS)],
        "load_feed": [
            {**base_line, "line_id": n, "order_number": str(n)} for n in (7, ROWS)
        ],
    }
    shuffled_row_counts = []

    def record_shuffle_and_materialize(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(stages, "materialize", record_shuffle_and_materialize)
    tables = WorkingCopy(
        open_tables(spark, write_tables(tmp_path / "source", source_tables))
    )
    outcomes_df = apply_feed(tables, tables["load_feed"], ["open_order"])
    assert bag(outcomes_df, "line_id", "outcome") == bag([(7, "EXISTS"), (ROWS, "OK")])
    assert max(shuffled_row_counts) < ROWS / 10
