"""Jobs that apply the call log to the stored tables, either in full or filtered by procedure.

Each job publishes the modified tables together with the outcome log and returns the results. Keys
match exactly, null keys never match, and duplicate keys resolve to the lowest id.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from maitre.operators.joins import skew_join
from maitre.procedures import catalog
from maitre.procedures.catalog import filter_accepted
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.procedures.replay import (
    RECIPE_PROCEDURES,
    RESERVATION_PROCEDURES,
    apply_calls,
)
from maitre.sources.warehouse import Warehouse
from maitre.views import ingredient_usage


def replay_calls(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the full call log; return each outcome with any reservation number or order total.

    Each call sees the effects of all earlier accepted calls across procedures, and of no later
    calls. Roles and send times are ignored. Calls to an unknown procedure get UNKNOWN_OP.
    """
    return read_call_results(_run_procedures(spark, source_dir, output_dir, None))


def restaurant_table_insert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert dining tables; return each call's new id and the stored seat count for its number.

    Only the first call for a table number is accepted, and existing rows are never updated. New ids
    continue from the maximum existing id.
    """
    return _run_procedure(spark, source_dir, output_dir, catalog.ADD_TABLE)


def reservation_insert_auto(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create reservations; return the reservation id and number assigned to each accepted call.

    A booking requires an existing client, an existing table with enough seats and a visit time no
    earlier than its creation time. Numbers are sequential within the creation year, and rejected
    calls do not consume one.
    """
    return _run_procedure(spark, source_dir, output_dir, catalog.BOOK_RESERVATION)


def ingredient_delete(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete unused ingredients; return each call's matched ingredient and its dish count.

    Deletes of ingredients referenced by a recipe are rejected, so recipes stay intact.
    """
    warehouse = _run_procedures(
        spark, source_dir, output_dir, [catalog.DELETE_INGREDIENT]
    )
    outcomes_df = _read_outcomes(warehouse, catalog.DELETE_INGREDIENT)
    link_counts_df = _count_by_key(
        warehouse["menu_ingredient"], "ingredient_id", "links"
    )
    return skew_join(outcomes_df, link_counts_df, "ingredient_id").selectExpr(
        *outcomes_df.columns,
        "nvl2(ingredient_id, coalesce(links, 0), NULL) AS dish_count",
    )


def menu_ingredient_insert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link ingredients to dishes by name; return the resolved id pair for each call.

    Unknown names are rejected, as are pairs that already exist or were added by an earlier call.
    """
    return _run_procedure(spark, source_dir, output_dir, catalog.LINK_INGREDIENT)


def order_add_item_recalc(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add order lines at current menu prices; return the order total after each accepted call.

    The price is copied into the line, and the total is recomputed from all of the order's lines.
    A line that would overflow the total is rejected.
    """
    return _run_procedure(spark, source_dir, output_dir, catalog.ADD_ORDER_LINE).drop(
        "order_id"
    )


def reservation_cancel(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cancel reservations; ``is_final`` flags the call whose cancellation time is persisted.

    At least 24 hours must remain before the visit. Table links and pre-orders are retained.
    """
    outcomes_df = _run_procedure(
        spark, source_dir, output_dir, catalog.CANCEL_RESERVATION
    )
    latest_df = (
        filter_accepted(outcomes_df)
        .groupBy("reservation_id")
        .agg(F.max("cmd_seq").alias("cmd_seq"))
    )
    final_flags_df = latest_df.selectExpr("cmd_seq", "true AS is_final")
    return outcomes_df.join(final_flags_df, "cmd_seq", "left").fillna(
        {"is_final": False}
    )


def reservation_item_insert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pre-order dishes for reservations; return the row inserted by each accepted call.

    The serve time must not precede the visit's time of day. The pre-order table is created if it
    does not exist.
    """
    return _run_procedure(spark, source_dir, output_dir, catalog.ADD_PREORDER)


def orders_after_calls(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add order lines; return every order with its resulting line counts and total.

    Orders with no accepted calls keep their stored total, even if it is stale.
    """
    warehouse = _run_procedures(spark, source_dir, output_dir, [catalog.ADD_ORDER_LINE])
    return _with_child_counts(
        warehouse["restaurant_order"].withColumnRenamed("id", "order_id"),
        "order_id",
        lines_added=filter_accepted(_read_outcomes(warehouse, catalog.ADD_ORDER_LINE)),
        line_count=warehouse["order_items"],
    ).select("order_id", "order_number", "lines_added", "line_count", "total_price")


def reservations_after_replay(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new dining tables, bookings, cancellations and pre-orders; return all reservations.

    Each reservation includes its table link count and pre-order count.
    """
    warehouse = _run_procedures(spark, source_dir, output_dir, RESERVATION_PROCEDURES)
    return _with_child_counts(
        warehouse["reservation"].withColumnRenamed("id", "reservation_id"),
        "reservation_id",
        table_links=warehouse["reservation_tables"],
        preorders=warehouse["reservation_items"],
    ).withColumnRenamed("reservation_id", "id")


def recipes_after_replay(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ingredient deletes and links; return the remaining ingredients and their usage.

    Conflicts over an unused ingredient are resolved in call order: an earlier link blocks the
    delete, and an earlier delete removes the ingredient permanently.
    """
    warehouse = _run_procedures(spark, source_dir, output_dir, RECIPE_PROCEDURES)
    added_links_df = filter_accepted(_read_outcomes(warehouse, catalog.LINK_INGREDIENT))
    return _with_child_counts(
        ingredient_usage(warehouse), "ingredient_id", links_added=added_links_df
    )


def read_call_results(warehouse: Warehouse) -> DataFrame:
    """Read each call's published outcome with its reservation number or order total, if any."""
    columns = ["cmd_seq", "op", "outcome", "reservation_number", "total_price"]
    return warehouse[OUTCOME_LOG].select(*columns)


def _run_procedures(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    procedures: Collection[str] | None,
) -> Warehouse:
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        apply_calls(tables, warehouse["call_log"], procedures)
    return warehouse


def _run_procedure(
    spark: SparkSession, source_dir: str, output_dir: str | None, op: str
) -> DataFrame:
    return _read_outcomes(_run_procedures(spark, source_dir, output_dir, [op]), op)


def _read_outcomes(warehouse: Warehouse, op: str) -> DataFrame:
    outcomes_df = warehouse[OUTCOME_LOG].filter(f"op = '{op}'")
    return outcomes_df.select("cmd_seq", "outcome", *catalog.PROCEDURES[op].results)


def _count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_column))


def _with_child_counts(
    parent_df: DataFrame, join_key: str, **child_dfs: DataFrame
) -> DataFrame:
    """Add a per-parent row count column for each child DataFrame, named after its keyword."""
    for count_column, child_df in child_dfs.items():
        parent_df = parent_df.join(
            _count_by_key(child_df, join_key, count_column), join_key, "left"
        )
    return parent_df.withColumns(
        {count_column: zeroifnull(count_column) for count_column in child_dfs}
    )
