"""Tests for row-level reconciliation between two versions of the tables."""

from collections import Counter

import pyarrow.parquet as pq

from maitre import jobs
from maitre.dates import RUN_TIME
from maitre.plans.deployment import RUN_REPORT
from maitre.runtime.files import get_input_files
from maitre.schemas import SCHEMAS, STORED_TABLES
from maitre.sources.warehouse import open_tables
from tests.support.plans import count_scanned_rows
from tests.support.sequential import SequentialDatabase
from tests.support.tables import bag, read_tables, write_tables


def test_reconciles_two_snapshots(spark, tmp_path, output_dir):
    before = {
        "menu": [(1, "soup"), (2, None), (3, "tea"), (4, "pie")],
        "reservation_tables": [(1, None)] * 3 + [(2, 2)],
    }
    after = {
        "menu": [(1, "Soup"), (2, None), (4, None), (5, "tea")],
        "reservation_tables": [(1, None), (2, 2), (2, 2)],
        "waiter": [(1, "Ada")],
    }
    input_dirs = write_tables(tmp_path / "before", before), write_tables(
        tmp_path / "after", after
    )
    assert bag(
        jobs.reconcile_deployment(spark, input_dirs[0], output_dir, input_dirs[1])
    ) == bag(
        [
            ("menu", "unchanged", "*", 1),
            ("menu", "updated", "*", 2),
            ("menu", "updated", "name", 2),
            ("menu", "deleted", "*", 1),
            ("menu", "inserted", "*", 1),
            ("reservation_tables", "unchanged", "*", 2),
            ("reservation_tables", "deleted", "*", 2),
            ("reservation_tables", "inserted", "*", 1),
            ("waiter", "inserted", "*", 1),
        ]
    )
    assert bag(
        open_tables(spark, output_dir)["menu_differences"], "before", "after"
    ) == bag(
        [
            ((1, "soup", None), (1, "Soup", None)),
            ((4, "pie", None), (4, None, None)),
            ((3, "tea", None), None),
            (None, (5, "tea", None)),
        ]
    )


def test_reconciles_dry_run_deployment(spark, sample_dir):
    source_tables = read_tables(sample_dir)
    reference_db = SequentialDatabase(source_tables)
    reference_db.migrate()
    reference_db.load(RUN_TIME)
    reference_db.replay()
    expected = Counter()
    for name, schema in STORED_TABLES.items():
        key_columns = ["id"] if schema.startswith("id ") else []
        old, new = (
            bag(tables[name], *key_columns)
            for tables in (source_tables, reference_db.tables)
        )
        changes = {"unchanged": old & new, "deleted": old - new, "inserted": new - old}
        for change_type, rows in changes.items():
            expected[name, change_type, "*"] = rows.total()
        final_by_id = {
            row["id"]: row for row in reference_db.tables[name] if key_columns
        }
        for row in source_tables[name]:
            if changed_columns := [
                column
                for column in row
                if row[column] != final_by_id.get(row.get("id"), row)[column]
            ]:
                expected.update(
                    (name, "updated", column) for column in ["*", *changed_columns]
                )
                expected[name, "unchanged", "*"] -= 1
    counts_df = jobs.reconcile_deployment(spark, sample_dir)
    assert bag(counts_df) == bag(
        (*key, count) for key, count in expected.items() if count
    )


def test_deployment_and_diff_tables_use_zstd_compression(spark, sample_dir, tmp_path):
    deployed_dir = str(tmp_path / "deployed")
    report_dir = str(tmp_path / "report")
    assert jobs.deploy_database(spark, sample_dir, deployed_dir).sparkSession is spark
    assert (
        jobs.reconcile_deployment(
            spark, sample_dir, report_dir, deployed_dir
        ).sparkSession
        is spark
    )
    for directory, name in (
        (deployed_dir, "order_items"),
        (report_dir, "order_items_differences"),
    ):
        files = get_input_files(open_tables(spark, directory)[name])
        footers = [pq.read_metadata(file.removeprefix("file:")) for file in files]
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}


def test_change_counts_scan_diffs_once_without_rescanning_tables(
    spark, frame, tmp_path, output_dir
):
    before = {
        "reservation_tables": [(n, None) for n in range(100)] + [(None, None)] * 1_000
    }
    after = {"reservation_tables": [(None, None)] * 990, "menu": [(1, None)]}
    before |= {"waiter": [(1, "Ada"), (1, None), (2, None)], "ingredient": []}
    after |= {"waiter": [(1, "Ada"), (2, None)]}
    input_dirs = write_tables(tmp_path / "before", before), write_tables(
        tmp_path / "after", after
    )
    frame([], SCHEMAS["menu"]).write.parquet(f"{input_dirs[0]}/menu.parquet")
    counts_df = jobs.reconcile_deployment(
        spark, input_dirs[0], output_dir, input_dirs[1]
    )
    assert bag(counts_df) == bag(
        [
            ("reservation_tables", "unchanged", "*", 990),
            ("reservation_tables", "deleted", "*", 110),
            ("waiter", "unchanged", "*", 2),
            ("waiter", "updated", "*", 1),
            ("waiter", "updated", "full_name", 1),
            ("menu", "inserted", "*", 1),
        ]
    )
    assert count_scanned_rows(counts_df) < 150


def test_run_report_does_not_scan_output_tables(spark, tmp_path, scanned_for):
    source_tables = {name: [] for name in SCHEMAS} | {
        "order_items": [(None, None)] * 1_000
    }
    source_tables |= {"call_log": [(1, "unheard_of")], "load_feed": [(1, "unheard_of")]}
    scanned_row_counts = scanned_for(RUN_REPORT)
    report_df = jobs.deploy_database(
        spark, write_tables(tmp_path / "source", source_tables)
    )
    assert bag(report_df) == bag(
        [
            ("load", "unheard_of", "IGNORED", 1),
            ("calls", "unheard_of", "UNKNOWN_OP", 1),
            *(
                ("tables", name, "ROWS", len(source_tables[name]))
                for name in STORED_TABLES
            ),
        ]
    )
    assert 0 < sum(scanned_row_counts) < 100
