"""Row-level change data feed of accepted calls, for auditing and downstream replication."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from maitre.operators.changes import Tables
from maitre.operators.joins import skew_join, union_all
from maitre.procedures import catalog
from maitre.procedures.catalog import filter_accepted
from maitre.procedures.replay import validate_calls
from maitre.sources.warehouse import WriteLayout, Warehouse

CHANGE_FEED = "change_feed"


class _ChangeSpec(NamedTuple):
    op: str
    change_type: str
    table_name: str
    row_id: str
    other_id: str = "NULL"


_CHANGE_SPECS = (
    _ChangeSpec(catalog.ADD_TABLE, "insert", "restaurant_table", "table_id"),
    _ChangeSpec(catalog.BOOK_RESERVATION, "insert", "reservation", "reservation_id"),
    _ChangeSpec(
        catalog.BOOK_RESERVATION,
        "insert",
        "reservation_tables",
        "reservation_id",
        "table_id",
    ),
    _ChangeSpec(catalog.DELETE_INGREDIENT, "delete", "ingredient", "ingredient_id"),
    _ChangeSpec(
        catalog.LINK_INGREDIENT, "insert", "menu_ingredient", "menu_id", "ingredient_id"
    ),
    _ChangeSpec(catalog.ADD_ORDER_LINE, "insert", "order_items", "order_id", "menu_id"),
    _ChangeSpec(catalog.ADD_ORDER_LINE, "update", "restaurant_order", "order_id"),
    _ChangeSpec(catalog.CANCEL_RESERVATION, "update", "reservation", "reservation_id"),
    _ChangeSpec(
        catalog.ADD_PREORDER, "insert", "reservation_items", "reservation_id", "menu_id"
    ),
)


def build_change_feed(tables: Tables, calls: DataFrame) -> DataFrame:
    """Return one change record for each row that an accepted call inserts, updates or deletes.

    ``row_id`` is the row's id. For a table without ids it is the first column, and ``other_id`` is
    the second. A cancellation updates every reservation with a matching reservation number.
    """
    accepted = {
        op: filter_accepted(validated)
        for op, validated in validate_calls(tables, calls).items()
    }
    existing = tables["reservation"].selectExpr(
        "id AS reservation_id", "reservation_number"
    )
    reservations = existing.unionByName(
        accepted[catalog.BOOK_RESERVATION].select(*existing.columns)
    )
    cancellations = accepted[catalog.CANCEL_RESERVATION].select(
        "cmd_seq", "reservation_number"
    )
    accepted[catalog.CANCEL_RESERVATION] = skew_join(
        cancellations, reservations, "reservation_number", "inner"
    )
    return union_all(
        accepted[spec.op].selectExpr(
            "cmd_seq",
            f"'{spec.table_name}' AS table_name",
            f"{spec.row_id} AS row_id",
            f"'{spec.change_type}' AS change_type",
            f"CAST({spec.other_id} AS BIGINT) AS other_id",
        )
        for spec in _CHANGE_SPECS
    )


def replay_change_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the call log's changes to the source tables, partitioned by table name."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    changes = build_change_feed(warehouse.source, warehouse.source["call_log"])
    warehouse.publish(
        {CHANGE_FEED: changes}, {CHANGE_FEED: WriteLayout(partition_by=["table_name"])}
    )
    return warehouse[CHANGE_FEED]
