"""Exports orders as nested receipts in JSON Lines format, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, sort_array, struct
from pyspark.sql.types import StructType

from maitre.functions.money import line_amount, money_sum, coalesce_zero
from maitre.operators.changes import Tables
from maitre.operators.joins import skew_join
from maitre.sources.warehouse import WriteLayout, Warehouse

RECEIPTS = "receipts"
RECEIPT_SCHEMA = (
    "order_id bigint, month string, order_number string, client_code string, waiter_name string, "
    "lines array<struct<menu_id bigint, name string, item_price decimal(10,2), quantity bigint>>, "
    "total decimal(38,2)"
)


def build_receipts(tables: Tables) -> DataFrame:
    """Build one receipt per order, exposing the client's code but never passport or card details.

    Lines are first aggregated by menu item and price, so receipt size scales with the menu rather
    than with the number of order lines.
    """
    line_items = (
        tables["order_items"]
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", "menu_id", "item_price")
        .agg(expr("coalesce(sum(quantity), 0) AS quantity"))
    )
    line_struct = struct("menu_id", "name", "item_price", "quantity")
    order_details = (
        skew_join(
            line_items, tables["menu"].selectExpr("id AS menu_id", "name"), "menu_id"
        )
        .groupBy("order_id")
        .agg(
            sort_array(collect_list(line_struct)).alias("lines"),
            money_sum(line_amount()).alias("total"),
        )
    )
    clients = tables["restaurant_client"].selectExpr("id AS client_id", "client_code")
    waiters = tables["waiter"].selectExpr("id AS waiter_id", "full_name AS waiter_name")
    orders = tables["restaurant_order"].withColumnRenamed("id", "order_id")
    return (
        skew_join(skew_join(orders, clients, "client_id"), waiters, "waiter_id")
        .join(order_details, "order_id", "left")
        .select(
            "order_id",
            expr(
                "coalesce(date_format(to_date(order_time), 'yyyy-MM'), 'unknown') AS month"
            ),
            "order_number",
            "client_code",
            "waiter_name",
            expr("coalesce(lines, array()) AS lines"),
            coalesce_zero("total").alias("total"),
        )
        .to(StructType.fromDDL(RECEIPT_SCHEMA))
    )


def export_order_receipts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every order's receipt and return the export, read back with its declared schema.

    A rerun replaces the entire export, or writes nothing if no receipt has changed.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    receipts = build_receipts(warehouse)
    if RECEIPTS not in warehouse or _has_changes(receipts, warehouse[RECEIPTS]):
        warehouse.publish(
            {RECEIPTS: receipts}, {RECEIPTS: WriteLayout("json", ["month"])}
        )
    return warehouse[RECEIPTS]


def _has_changes(new_df: DataFrame, old_df: DataFrame) -> bool:
    joined_df = new_df.selectExpr("order_id", "struct(*) AS new").join(
        old_df.selectExpr("order_id", "struct(*) AS old"), "order_id", "full"
    )
    return not joined_df.filter("new IS DISTINCT FROM old").isEmpty()
