"""Publishing is atomic, never overwrites existing files, and writes only the affected data."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from maitre.runtime.files import get_input_files
from maitre.schemas import SCHEMAS
from maitre.sources.warehouse import WriteLayout, Warehouse, open_tables
from tests.support.tables import bag, write_tables

SCHEMA = "id bigint, full_name string"
STORED_ROWS = [(1, "Ada"), (2, "Bo"), (3, "Bo"), (4, None)]


@pytest.fixture
def source(tmp_path) -> str:
    return write_tables(
        tmp_path / "source", {"waiter": STORED_ROWS, "ingredient": [(1, "salt")]}
    )


@pytest.fixture
def warehouse(spark, source, output_dir) -> Warehouse:
    return Warehouse(spark, source, output_dir)


def edits(make_df):
    """Yield successive edits to the waiter table, each paired with the rows expected after it."""
    ids_df = make_df([(1,), (None,)], "id bigint")
    yield lambda tables: tables.insert("waiter", make_df([(5, "Cy")], SCHEMA)), [
        *STORED_ROWS,
        (5, "Cy"),
    ]
    yield lambda tables: tables.delete("waiter", ids_df), [*STORED_ROWS[1:], (5, "Cy")]
    yield (
        lambda tables: tables.update(
            "waiter", make_df([(5, None), (4, "Di"), (9, "Ed")], SCHEMA), "id"
        ),
        [(2, "Bo"), (3, "Bo"), (4, "Di"), (5, None)],
    )
    yield (
        lambda tables: tables.upsert(
            "waiter", make_df([(1, "Bo")], SCHEMA), ["full_name"]
        ),
        [(1, "Bo"), (4, "Di"), (5, None)],
    )


@pytest.fixture(params=["small", "large"])
def any_size(request, configure) -> None:
    """Run a test with default settings, then with a partition size that makes tables too large for one task."""
    if request.param == "large":
        configure({"spark.sql.files.maxPartitionBytes": 500})


def test_one_version_per_edit(spark, frame, warehouse, output_dir, any_size):
    for edit, expected in edits(frame):
        with warehouse.editing() as tables:
            edit(tables)
        assert bag(open_tables(spark, output_dir)["waiter"]) == bag(expected)


def test_several_edits_in_one_version(frame, warehouse, any_size):
    with warehouse.editing() as tables:
        for edit, expected in edits(frame):
            edit(tables)
            assert bag(tables["waiter"]) == bag(expected)
    assert bag(warehouse["waiter"]) == bag(expected)


def test_append_does_not_copy_or_rewrite_existing_rows(
    spark, frame, tmp_path, output_dir
):
    source_dir = write_tables(tmp_path / "lines", {"order_items": [(0, 1, 1)] * 1_000})
    warehouse = Warehouse(spark, source_dir, output_dir)
    order_item_df = frame([(1, 1, 1)], SCHEMAS["order_items"])
    for _ in range(70):
        with warehouse.editing() as tables:
            tables.insert("order_items", order_item_df)
    written_files = Path(output_dir, "order_items").glob("*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 70
    assert warehouse["order_items"].count() == 1_070


def test_update_rewrites_only_files_with_matching_keys(
    spark, frame, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 2_000})
    source_dir = tmp_path / "a source, 100%"
    waiters_df = spark.range(0, 400, 1, 4).selectExpr("id", "'old' AS full_name")
    waiters_df.write.parquet(str(source_dir / "waiter.parquet"))
    warehouse = Warehouse(spark, str(source_dir), str(tmp_path / "output"))
    original_files = get_input_files(warehouse["waiter"])
    for key, unchanged_indices in ((150, [0, 2, 3]), (399, [0, 2]), (151, [0, 2])):
        with warehouse.editing() as tables:
            tables.update("waiter", frame([(key, "new")], SCHEMA), "id")
        assert set(get_input_files(warehouse["waiter"])) & set(original_files) == {
            original_files[i] for i in unchanged_indices
        }
    assert bag(warehouse["waiter"], "full_name") == {("old",): 397, ("new",): 3}


def test_empty_upsert_adds_no_files(frame, warehouse, any_size):
    original_files = get_input_files(warehouse["waiter"])
    with warehouse.editing() as tables:
        tables.upsert("waiter", frame([], SCHEMA), ["id"])
    assert get_input_files(warehouse["waiter"]) == original_files


def test_edits_preserve_partition_layout(spark, frame, warehouse, output_dir, tmp_path):
    layouts = {"waiter": WriteLayout(partition_by=["full_name"])}
    warehouse.publish({"waiter": warehouse["waiter"]}, layouts)
    for edit, expected in edits(frame):
        with warehouse.editing() as tables:
            edit(tables)
        assert bag(warehouse["waiter"]) == bag(expected)
    copy_dir = shutil.copytree(output_dir, tmp_path / "copy")
    files = get_input_files(open_tables(spark, copy_dir)["waiter"])
    assert all("/copy/" in file and "/full_name=" in file for file in files)


def test_insert_casts_rows_to_table_schema(frame, warehouse):
    warehouse.publish({"counts": frame([(1,)], "size int")})
    with warehouse.editing() as tables:
        tables.insert("counts", frame([(2,)], "size bigint"))
    assert bag(warehouse["counts"]) == bag([(1,), (2,)])


def test_failed_write_publishes_nothing(spark, frame, warehouse, output_dir):
    warehouse.publish({"waiter": frame([(1, "first")], SCHEMA)}, progress={"step": 1})
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("name")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            {"waiter": frame([], SCHEMA), "other": failing_df}, progress={"step": 2}
        )
    reopened = open_tables(spark, output_dir)
    assert bag(reopened["waiter"]) == bag([(1, "first")])
    assert reopened.progress == {"step": 1}
    assert "other" not in reopened


def test_publish_rejects_stale_writer(spark, frame, source, warehouse, output_dir):
    Warehouse(spark, source, output_dir).publish(
        {"waiter": frame([(1, "won")], SCHEMA)}
    )
    with pytest.raises(FileExistsError):
        warehouse.publish({"waiter": frame([(1, "lost")], SCHEMA)})
    assert bag(open_tables(spark, output_dir)["waiter"]) == bag([(1, "won")])


def test_drafts_are_hidden_until_next_published_version(
    spark, frame, source, warehouse, output_dir
):
    warehouse.publish({})
    warehouse.publish({"waiter": frame([], SCHEMA)}, draft=True)
    assert bag(open_tables(spark, output_dir)["waiter"]) == bag(STORED_ROWS)
    Warehouse(spark, source, output_dir, drafts=True).publish({})
    assert open_tables(spark, output_dir)["waiter"].isEmpty()


def test_source_is_unmodified_and_serves_unpublished_tables(
    spark, frame, source, warehouse
):
    original_contents = {path: path.read_bytes() for path in Path(source).iterdir()}
    warehouse.publish({"waiter": frame([], SCHEMA)})
    assert {
        path: path.read_bytes() for path in Path(source).iterdir()
    } == original_contents
    assert bag(open_tables(spark, warehouse.folder)["ingredient"]) == bag([(1, "salt")])


def test_output_can_be_source_of_downstream_warehouse(
    spark, frame, warehouse, tmp_path
):
    warehouse.publish({"waiter": frame([(1, "new")], SCHEMA)})
    downstream = Warehouse(spark, warehouse.folder, str(tmp_path / "next"))
    assert bag(downstream["waiter"]) == bag([(1, "new")])
    assert bag(downstream["ingredient"]) == bag([(1, "salt")])
