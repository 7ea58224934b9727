"""Add order lines and recompute order totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, zeroifnull

from maitre.functions.money import MONEY_TYPE, MONEY_LIMIT, line_amount, coalesce_zero
from maitre.operators.bounded_totals import compute_bounded_totals
from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.joins import look_up, union_all
from maitre.operators.scans import hot_slices
from maitre.procedures.catalog import filter_accepted, build_outcome_column
from maitre.runtime.scratch import materialize
from maitre.views import dishes_by_name, line_totals, orders_by_number

_ORDER_LINE_COLUMNS = ["order_id", "menu_id", "quantity", "item_price"]


def validate_order_lines(tables: Tables, calls: DataFrame) -> DataFrame:
    """Validate order lines, price them from the current menu and compute running order totals.

    Totals are computed from the order's lines, ignoring the stored total. A line that would
    overflow the money range gets ERR_TOTAL_OVERFLOW and is excluded from the running total, so
    later lines may still be accepted.
    """
    rules = {
        "ORDER_NOT_FOUND": "order_id IS NULL",
        "DISH_NOT_FOUND": "menu_id IS NULL",
        "QUANTITY_BELOW_ONE": "quantity < 1",
    }
    resolved_df = look_up(
        calls, order_number=orders_by_number(tables), menu_name=dishes_by_name(tables)
    ).withColumnRenamed("menu_price", "item_price")
    validated_df = materialize(
        resolved_df.select(
            "cmd_seq",
            build_outcome_column(rules).alias("outcome"),
            *_ORDER_LINE_COLUMNS,
        )
    )

    lines_df = filter_accepted(validated_df).drop("outcome")
    amounts_df = look_up(lines_df, order_id=line_totals(tables["order_items"])).select(
        *lines_df.columns,
        zeroifnull(line_amount()).alias("amount"),
        coalesce_zero("total").alias("opening"),
    )
    slices = hot_slices(lines_df, ["order_id"], "cmd_seq")
    running_totals_df = compute_bounded_totals(
        amounts_df, "order_id", "cmd_seq", MONEY_LIMIT, slices
    ).selectExpr(
        "cmd_seq",
        "IF(total IS NULL, 'ERR_TOTAL_OVERFLOW', 'OK') AS outcome",
        *_ORDER_LINE_COLUMNS,
        f"try_cast(total AS {MONEY_TYPE}) AS total_price",
    )
    rejected_df = validated_df.filter("outcome != 'OK'").select(
        "cmd_seq", "outcome", "order_id"
    )
    return union_all([running_totals_df, rejected_df])


def record_order_lines(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Insert the accepted lines and update each affected order with its latest total."""
    lines_df = filter_accepted(verdicts)
    latest_totals_df = lines_df.groupBy(col("order_id").alias("id")).agg(
        max_by("total_price", "cmd_seq").alias("total_price")
    )
    tables.insert("order_items", lines_df.select(*_ORDER_LINE_COLUMNS))
    # Materialize the totals: they are read several times to find and rewrite the affected files.
    tables.update("restaurant_order", materialize(latest_totals_df), "id")
