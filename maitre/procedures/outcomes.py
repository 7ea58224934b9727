"""The outcome log: one row per call, with its outcome, message and result values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr

from maitre.operators.joins import union_all
from maitre.procedures.catalog import PROCEDURES
from maitre.sources.tables import create_empty_df

OUTCOME_LOG = "call_outcomes"

_SCHEMA = (
    "cmd_seq bigint, op string, outcome string, reservation_number string, "
    "total_price decimal(10,2), table_id bigint, stored_seats int, reservation_id bigint, "
    "order_id bigint, menu_id bigint, ingredient_id bigint, quantity int, serve_time bigint"
)

REJECTION_MESSAGES = {
    "TABLE_EXISTS": "A table with this number already exists",
    "CLIENT_NOT_FOUND": "No client has this code",
    "TABLE_NOT_FOUND": "No table has this number",
    "GUESTS_BELOW_ONE": "A reservation needs at least one guest",
    "OVER_CAPACITY": "The table does not seat that many guests",
    "VISIT_BEFORE_CREATION": "The visit lies before the time of booking",
    "ERR_BAD_SEQUENCE": "No further reservation number can be issued for this year",
    "INGREDIENT_NOT_FOUND": "No ingredient has this name",
    "INGREDIENT_IN_USE": "A dish still uses this ingredient",
    "DISH_NOT_FOUND": "No dish has this name",
    "LINK_EXISTS": "The dish already has this ingredient",
    "ORDER_NOT_FOUND": "No order has this number",
    "QUANTITY_BELOW_ONE": "The quantity must be at least one",
    "ERR_TOTAL_OVERFLOW": "The order total would be too large to store",
    "RESERVATION_NOT_FOUND": "No reservation has this number",
    "CANCEL_TOO_LATE": "Less than a day remains before the visit",
    "SERVE_BEFORE_VISIT": "The dish would be served before the guests arrive",
    "UNKNOWN_OP": "No procedure has this name",
    "EXECUTE_DENIED": "The role may not execute this procedure",
    "SELECT_DENIED": "The role may not read a table that this procedure uses",
    "INSERT_DENIED": "The role may not insert into a table that this procedure uses",
    "UPDATE_DENIED": "The role may not update a table that this procedure uses",
    "DELETE_DENIED": "The role may not delete from a table that this procedure uses",
}


def build_outcome_log(
    results_by_procedure: Mapping[str, DataFrame], skipped_df: DataFrame
) -> DataFrame:
    """Union the per-procedure validation results and skipped calls into a single outcome log."""
    outcome_dfs = [
        df.selectExpr("cmd_seq", f"'{op}' AS op", "outcome", *PROCEDURES[op].results)
        for op, df in results_by_procedure.items()
    ]
    empty_log_df = create_empty_df(skipped_df.sparkSession, _SCHEMA)
    return union_all([empty_log_df, *outcome_dfs, skipped_df]).withColumn(
        "message", _build_message_column()
    )


def _build_message_column() -> Column:
    confirmations = {op: procedure.confirmation for op, procedure in PROCEDURES.items()}
    message = coalesce(
        _map_values("outcome", REJECTION_MESSAGES), _map_values("op", confirmations)
    )
    return concat_ws(
        ": ", message, "reservation_number", col("total_price").cast("string")
    )


def _map_values(column: str, messages: Mapping[str, str]) -> Column:
    map_entries = ", ".join(
        f"'{code}', '{message}'" for code, message in messages.items()
    )
    return expr(f"try_element_at(map({map_entries}), {column})")
