"""Tests that loads are idempotent and match applying the feed sequentially."""

from collections import Counter
from pathlib import Path

import pytest

from maitre import jobs
from maitre.access.jobs import REFUSED_LINES
from maitre.dates import RUN_TIME
from maitre.loads.feed import KEY_FIELDS, REJECTED_LINES
from maitre.loads.jobs import VALID_LINES
from maitre.schemas import BUSINESS_KEYS, SCHEMAS
from maitre.sources.warehouse import open_tables
from tests.support.sequential import SequentialDatabase
from tests.support.tables import (
    assert_same_tables,
    bag,
    read_tables,
    collect_rows,
    with_consecutive_new_ids,
    write_tables,
)

SEEDED_TABLES = [
    *BUSINESS_KEYS.keys() - {"reservation"},
    "menu_ingredient",
    "order_items",
]


def read_published_rows(spark, output_dir, table_names):
    tables = open_tables(spark, output_dir)
    return {name: collect_rows(tables[name]) for name in table_names}


def test_seed_load_matches_sequential_reference(spark, source_dir, output_dir):
    source_tables = read_tables(source_dir)
    reference_db = SequentialDatabase(source_tables)
    expected_outcomes = reference_db.load(RUN_TIME)

    outcomes_df = jobs.seed_load(spark, source_dir, output_dir)
    assert bag(outcomes_df) == bag(expected_outcomes, *outcomes_df.columns)
    loaded_tables = with_consecutive_new_ids(
        read_published_rows(spark, output_dir, SEEDED_TABLES), source_tables
    )
    for name, rows in loaded_tables.items():
        assert bag(rows) == bag(reference_db.tables[name], *rows[0]), name

    rejected_lines = [
        line
        for line in expected_outcomes
        if line["outcome"] in ("REJECTED", "AMBIGUOUS")
    ]
    raw_columns = list(source_tables["load_feed"][0])
    quarantined_df = open_tables(spark, output_dir)[REJECTED_LINES]
    assert bag(quarantined_df, *raw_columns) == bag(rejected_lines, *raw_columns)


def test_unauthorized_lines_are_quarantined_and_not_applied(
    spark, awkward_dir, output_dir
):
    def get_denial_reason(line: dict) -> str | None:
        if line["role_name"] not in (
            "restaurant_admin",
            "restaurant_manager",
            "restaurant_waiter",
        ):
            return "UNKNOWN_ROLE"
        if line["kind"] not in KEY_FIELDS:
            return "UNKNOWN_ACTION"
        is_manager_table_load = (line["role_name"], line["kind"]) == (
            "restaurant_manager",
            "dining_table",
        )
        return (
            None
            if is_manager_table_load or line["role_name"] == "restaurant_admin"
            else "DENIED"
        )

    source_tables = read_tables(awkward_dir)
    denied_lines = [
        line | {"outcome": reason}
        for line in source_tables["load_feed"]
        if (reason := get_denial_reason(line))
    ]
    allowed_lines = [
        line for line in source_tables["load_feed"] if not get_denial_reason(line)
    ]
    reference_db = SequentialDatabase(source_tables | {"load_feed": allowed_lines})
    outcomes_df = jobs.load_authorized_feed(spark, awkward_dir, output_dir)
    assert bag(outcomes_df) == bag(
        reference_db.load(RUN_TIME) + denied_lines, *outcomes_df.columns
    )

    jobs.load_authorized_feed(spark, awkward_dir, output_dir)
    loaded_tables = with_consecutive_new_ids(
        read_published_rows(spark, output_dir, SEEDED_TABLES), source_tables
    )
    for name, rows in loaded_tables.items():
        assert bag(rows) == bag(reference_db.tables[name], *rows[0]), name
    quarantined_df = open_tables(spark, output_dir)[REFUSED_LINES]
    line_columns = ["line_id", "role_name"]
    assert bag(quarantined_df, *line_columns, "decision") == bag(
        denied_lines, *line_columns, "outcome"
    )


def test_seed_load_is_idempotent(spark, awkward_dir, output_dir):
    table_names = [*SEEDED_TABLES, REJECTED_LINES]
    jobs.seed_load(spark, awkward_dir, output_dir)
    first_run_tables = read_published_rows(spark, output_dir, table_names)
    rerun_outcomes_df = jobs.seed_load(spark, awkward_dir, output_dir)
    assert rerun_outcomes_df.filter(
        "outcome = 'OK' AND kind != 'order_reset'"
    ).isEmpty()
    assert_same_tables(open_tables(spark, output_dir), first_run_tables, table_names)


def test_load_clients_reports_row_matching_each_client_code(
    spark, source_dir, output_dir
):
    lines = SequentialDatabase(read_tables(source_dir)).load(RUN_TIME)
    outcomes_df = jobs.load_clients(spark, source_dir, output_dir)
    loaded_db = SequentialDatabase(
        read_published_rows(spark, output_dir, ["restaurant_client"])
    )
    expected = []
    for line in (line for line in lines if line["kind"] == "client"):
        code = None if line["outcome"] == "REJECTED" else line["client_code"]
        client = loaded_db.find("restaurant_client", code) or {
            "id": None,
            "full_name": None,
        }
        expected.append(
            (line["line_id"], line["outcome"], client["id"], client["full_name"])
        )
    assert bag(outcomes_df) == bag(expected)


@pytest.mark.parametrize(
    "line_ids", [(10, 20, 30, 40, 50), (-(2**63), -1, 0, 2**62, 2**63 - 1)]
)
def test_new_waiter_ids_are_assigned_in_feed_order(
    spark, tmp_path, output_dir, line_ids
):
    name_by_line_id = dict(zip(line_ids, ["Ada", "Bo", "Bo", None, ""]))
    feed = [
        {"line_id": line_id, "kind": "waiter", "waiter_name": name}
        for line_id, name in name_by_line_id.items()
    ]
    input_dir = write_tables(
        tmp_path / "source", {"waiter": [(7, "Ada")], "load_feed": feed}
    )
    lines = collect_rows(
        jobs.load_waiters(spark, input_dir, output_dir).orderBy("line_id")
    )
    assert [line["outcome"] for line in lines] == [
        "EXISTS",
        "OK",
        "OK",
        "REJECTED",
        "OK",
    ]
    inserted_rows = [
        (line["waiter_id"], line["waiter_name"]) for line in lines if line["waiter_id"]
    ]
    assert inserted_rows == [(9, "Bo"), (10, "Bo"), (12, "")]
    assert bag(open_tables(spark, output_dir)["waiter"]) == bag(
        [(7, "Ada"), *inserted_rows]
    )


def test_id_overflow_fails_without_publishing(spark, tmp_path, output_dir):
    tables = {"waiter": [(2**63 - 1, "Ada")]}
    tables["load_feed"] = [{"line_id": 1, "kind": "waiter", "waiter_name": "Bo"}]
    with pytest.raises(Exception, match="No 64-bit id is left"):
        jobs.load_waiters(spark, write_tables(tmp_path / "source", tables), output_dir)
    assert "waiter" not in open_tables(spark, output_dir)


def test_new_order_skips_ids_referenced_by_orphaned_items(spark, tmp_path, output_dir):
    line = {"order_number": "new", "client_code": "anna", "waiter_name": "Bo"}
    tables = {name: [] for name in SCHEMAS} | {
        "restaurant_client": [(1, "anna")],
        "waiter": [(1, "Bo")],
        "order_items": [(1, 1, 1)],
        "load_feed": [{"line_id": 1, "kind": "open_order", **line}],
    }
    jobs.open_orders(spark, write_tables(tmp_path / "source", tables), output_dir)
    assert bag(open_tables(spark, output_dir)["restaurant_order"], "id") == bag([(2,)])


def test_dish_delete_cascades_only_to_ingredient_links(spark, awkward_dir, output_dir):
    source_tables = read_tables(awkward_dir)
    deleted_dishes = collect_rows(
        jobs.dish_cascade_delete(spark, awkward_dir, output_dir)
    )
    deleted_ids = {dish["menu_id"] for dish in deleted_dishes}
    expected = source_tables | {
        "menu": [
            dish for dish in source_tables["menu"] if dish["id"] not in deleted_ids
        ],
        "menu_ingredient": [
            row
            for row in source_tables["menu_ingredient"]
            if row["menu_id"] not in deleted_ids
        ],
    }
    table_names = ["menu", "menu_ingredient", "ingredient", "order_items"]
    assert_same_tables(open_tables(spark, output_dir), expected, table_names)


def test_validation_splits_feed_into_valid_and_rejected_tables(
    spark, awkward_dir, output_dir
):
    validation_results = collect_rows(
        jobs.validate_load_feed(spark, awkward_dir, output_dir)
    )
    tables = open_tables(spark, output_dir)
    published_lines = bag(tables[VALID_LINES], "line_id", "reason")
    published_lines += bag(tables[REJECTED_LINES], "line_id", "reason")
    assert published_lines == bag(validation_results, "line_id", "problem")
    partition_dirs = Counter(
        path.name for path in Path(output_dir, VALID_LINES).glob("*/kind=*")
    )
    assert partition_dirs == Counter(f"kind={kind}" for kind in KEY_FIELDS)
