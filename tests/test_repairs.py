"""Tests that each repair job resolves the data quality violations it targets."""

from maitre import jobs
from maitre.quality.duplicates import MERGED_CLIENTS
from maitre.sources.warehouse import open_tables
from tests.support.tables import assert_same_tables, bag, read_tables

CLEANED_TABLES = [
    "restaurant_order",
    "order_items",
    "reservation",
    "reservation_tables",
]


def test_quarantines_all_orphans_without_data_loss(spark, awkward_dir, output_dir):
    jobs.quarantine_orphans(spark, awkward_dir, output_dir)
    source_tables = read_tables(awkward_dir)
    output_tables = open_tables(spark, output_dir)
    for name in CLEANED_TABLES:
        quarantined_df = output_tables[f"{name}_quarantine"].drop("verdict")
        assert bag(output_tables[name]) + bag(quarantined_df) == bag(
            source_tables[name]
        )
    orphans_df = jobs.check_foreign_keys(spark, output_dir)
    assert orphans_df.filter(orphans_df.table_name.isin(CLEANED_TABLES)).isEmpty()


def test_rebuilt_totals_are_current(spark, awkward_dir, output_dir):
    jobs.rebuild_order_totals(spark, awkward_dir, output_dir)
    rerun_df = jobs.rebuild_order_totals(spark, awkward_dir, output_dir)
    assert set(bag(rerun_df, "verdict")) == {("CURRENT",), ("OVERFLOW",)}
    without_total_df = open_tables(spark, output_dir)["restaurant_order"].drop(
        "total_price"
    )
    assert bag(without_total_df) == bag(
        read_tables(awkward_dir)["restaurant_order"], *without_total_df.columns
    )


def test_client_merge_remaps_foreign_keys_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    first_result = bag(jobs.merge_duplicate_clients(spark, awkward_dir, output_dir))
    assert (
        bag(jobs.merge_duplicate_clients(spark, awkward_dir, output_dir))
        == first_result
    )

    expected_tables = read_tables(awkward_dir)
    output_tables = open_tables(spark, output_dir)
    canonical_ids, duplicates = {}, []
    for client in sorted(
        expected_tables["restaurant_client"], key=lambda client: client["id"]
    ):
        passport = (client["passport"] or "").strip(" ")
        if (
            passport
            and canonical_ids.setdefault(passport, client["id"]) != client["id"]
        ):
            duplicates.append(
                (client["id"], client["client_code"], canonical_ids[passport])
            )
    assert duplicates and bag(output_tables[MERGED_CLIENTS]) == bag(duplicates)
    id_mapping = {old_id: new_id for old_id, _, new_id in duplicates}
    for row in expected_tables["restaurant_order"] + expected_tables["reservation"]:
        row["client_id"] = id_mapping.get(row["client_id"], row["client_id"])
    assert_same_tables(
        output_tables, expected_tables, ["restaurant_order", "reservation"]
    )
