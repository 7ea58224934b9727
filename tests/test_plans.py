"""Tests for the schema migration and the end-to-end deployment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from maitre import jobs
from maitre.access.privileges import PRIVILEGES
from maitre.dates import RUN_TIME
from maitre.loads.feed import REJECTED_LINES
from maitre.plans import deployment
from maitre.plans.migration import KEY_CONFLICTS, KEY_CONSTRAINTS
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.schemas import BUSINESS_KEYS, STORED_TABLES
from maitre.sources.warehouse import open_tables
from tests.support.sequential import SequentialDatabase
from tests.support.tables import (
    to_arrow_table,
    assert_same_tables,
    bag,
    read_tables,
    collect_rows,
    with_consecutive_new_ids,
    write_tables,
)

MIGRATED_TABLES = ["restaurant_client", "restaurant_order"]


def test_migration_backfills_only_null_keys_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    reference_db = SequentialDatabase(read_tables(awkward_dir))
    reference_db.migrate()
    jobs.migrate_schema(spark, awkward_dir, output_dir)
    assert (
        jobs.migrate_schema(spark, awkward_dir, output_dir)
        .filter("backfilled")
        .isEmpty()
    )
    table_names = [*MIGRATED_TABLES, "ingredient", "menu_ingredient"]
    assert_same_tables(open_tables(spark, output_dir), reference_db.tables, table_names)


def test_migration_adds_missing_key_columns_and_recipe_tables(
    spark, tmp_path, output_dir
):
    ids_by_table = {
        "restaurant_client": [1, 2, 30],
        "restaurant_order": [7, 1234567890, 1234567891],
    }
    for name, ids in ids_by_table.items():
        pq.write_table(
            to_arrow_table(zip(ids), "id bigint"), tmp_path / f"{name}.parquet"
        )
    keys_df = jobs.migrate_schema(spark, str(tmp_path), output_dir)

    client_keys = [("IvanovII", False), ("PetrovAA", False), ("Client_30", False)]
    order_keys = [
        ("ЗКЗ-000000007-23", False),
        ("ЗКЗ-123456789-23", True),
        ("ЗКЗ-123456789-23", True),
    ]
    assert bag(keys_df, "business_key", "clashes") == bag(client_keys + order_keys)
    tables = open_tables(spark, output_dir)
    assert bag(tables[KEY_CONFLICTS], "business_key", "row_count") == bag(
        [("ЗКЗ-123456789-23", 2)]
    )
    constraints = [(name, "NOT NULL") for name in MIGRATED_TABLES] + [
        ("restaurant_client", "UNIQUE")
    ]
    assert bag(tables[KEY_CONSTRAINTS], "table_name", "rule") == bag(constraints)
    assert tables["ingredient"].columns == ["id", "name"]
    assert tables["ingredient"].isEmpty() and tables["menu_ingredient"].isEmpty()


def test_repaired_keys_are_recorded_as_unique(spark, awkward_dir, output_dir):
    assert not jobs.repair_key_clashes(spark, awkward_dir, output_dir).isEmpty()
    constraints = [
        (name, rule) for name in MIGRATED_TABLES for rule in ("NOT NULL", "UNIQUE")
    ]
    assert bag(
        open_tables(spark, output_dir)[KEY_CONSTRAINTS], "table_name", "rule"
    ) == bag(constraints)
    duplicates_df = jobs.check_unique_keys(spark, output_dir)
    assert duplicates_df.filter(
        duplicates_df.table_name.isin(MIGRATED_TABLES)
    ).isEmpty()


def test_repaired_keys_do_not_collide_with_existing_keys(spark, tmp_path, output_dir):
    clients = [(3, "x"), (5, "x"), (6, "x"), (9, "DUP-5"), (10, "D01-5")]
    tables = {"restaurant_client": clients, "restaurant_order": []}
    input_dir = write_tables(tmp_path / "source", tables)
    repaired_df = jobs.repair_key_clashes(spark, input_dir, output_dir)
    assert bag(repaired_df, "id", "new_key") == bag([(5, "D02-5"), (6, "DUP-6")])
    assert (
        len(bag(open_tables(spark, output_dir)["restaurant_client"], "client_code"))
        == 5
    )


def test_deployment_resumes_after_interruption(
    spark, awkward_dir, sample_dir, output_dir, monkeypatch
):
    source_tables = read_tables(awkward_dir)
    reference_db = SequentialDatabase(source_tables)
    report_counts = Counter(
        ("migrate", name, "BACKFILLED" if row[BUSINESS_KEYS[name]] is None else "KEPT")
        for name in MIGRATED_TABLES
        for row in source_tables[name]
    )
    reference_db.migrate()
    report_counts.update(
        ("load", line["kind"], line["outcome"]) for line in reference_db.load(RUN_TIME)
    )
    report_counts.update(
        ("calls", call["op"], call["outcome"]) for call in reference_db.replay()
    )
    report_counts.update(
        {
            ("tables", name, "ROWS"): len(reference_db.tables[name])
            for name in STORED_TABLES
        }
    )
    expected_report = bag((*key, count) for key, count in report_counts.items())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deployment, "apply_calls", raise_interrupted)
        jobs.deploy_database(spark, awkward_dir, output_dir)
    assert "restaurant_client" not in open_tables(spark, output_dir)

    for input_dir, run_time in (
        (sample_dir, RUN_TIME),
        (awkward_dir, RUN_TIME.replace(year=2030)),
    ):
        with pytest.raises(ValueError, match="holds another deployment"):
            jobs.deploy_database(spark, input_dir, output_dir, run_time)

    monkeypatch.setattr(deployment, "migrate", raise_interrupted)
    monkeypatch.setattr(deployment, "seed", raise_interrupted)
    assert bag(jobs.deploy_database(spark, awkward_dir, output_dir)) == expected_report
    monkeypatch.setattr(deployment, "apply_calls", raise_interrupted)
    assert bag(jobs.deploy_database(spark, awkward_dir, output_dir)) == expected_report

    tables = open_tables(spark, output_dir)
    actual_tables = {name: collect_rows(tables[name]) for name in STORED_TABLES}
    expected_tables = with_consecutive_new_ids(reference_db.tables, source_tables)
    for name, rows in with_consecutive_new_ids(actual_tables, source_tables).items():
        assert bag(rows) == bag(expected_tables[name], *rows[0]), name
    report_names = [KEY_CONFLICTS, REJECTED_LINES, OUTCOME_LOG, PRIVILEGES]
    assert all(tables.holds_all_of(name) for name in [*STORED_TABLES, *report_names])
