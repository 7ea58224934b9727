"""Procedure arguments and results, and the validation rules shared with audits."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from maitre.functions.rules import Rules, first_violation

ADD_TABLE = "restaurant_table_insert"
BOOK_RESERVATION = "reservation_insert_auto"
DELETE_INGREDIENT = "ingredient_delete"
LINK_INGREDIENT = "menu_ingredient_insert"
ADD_ORDER_LINE = "order_add_item_recalc"
CANCEL_RESERVATION = "reservation_cancel"
ADD_PREORDER = "reservation_item_insert"


class ProcedureSpec(NamedTuple):
    """A procedure's argument columns, logged result columns and success message."""

    arguments: tuple[str, ...]
    results: tuple[str, ...]
    confirmation: str


PROCEDURES = {
    ADD_TABLE: ProcedureSpec(
        ("table_number", "seats_count"), ("table_id", "stored_seats"), "Table added"
    ),
    BOOK_RESERVATION: ProcedureSpec(
        (
            "created_at",
            "table_number",
            "client_code",
            "planned_visit_at",
            "guests_count",
        ),
        ("reservation_id", "reservation_number"),
        "Reservation made",
    ),
    DELETE_INGREDIENT: ProcedureSpec(
        ("ingredient_name",), ("ingredient_id",), "Ingredient deleted"
    ),
    LINK_INGREDIENT: ProcedureSpec(
        ("menu_name", "ingredient_name"),
        ("menu_id", "ingredient_id"),
        "Recipe extended",
    ),
    ADD_ORDER_LINE: ProcedureSpec(
        ("order_number", "menu_name", "quantity"),
        ("order_id", "total_price"),
        "New order total",
    ),
    CANCEL_RESERVATION: ProcedureSpec(
        ("reservation_number", "cancelled_at"),
        ("reservation_id",),
        "Reservation cancelled",
    ),
    ADD_PREORDER: ProcedureSpec(
        ("reservation_number", "menu_name", "quantity", "serve_time"),
        ("reservation_id", "menu_id", "quantity", "serve_time"),
        "Dish pre-ordered",
    ),
}

# Predicates that detect reservation rule violations. Boundary values are valid.
GUESTS_BELOW_ONE = "guests_count < 1"
OVER_CAPACITY = "guests_count > capacity"
VISIT_BEFORE_CREATION = "planned_visit_at < created_at"
CANCEL_TOO_LATE = "cancelled_at > planned_visit_at - INTERVAL 24 HOURS"


def get_argument_columns(procedures: Collection[str]) -> dict[str, Column]:
    """Return the argument columns of ``procedures``, each null for calls that do not use it."""
    ops_by_argument: dict[str, list[str]] = {}
    for op in procedures:
        for argument in PROCEDURES[op].arguments:
            ops_by_argument.setdefault(argument, []).append(op)
    return {
        name: when(col("op").isin(ops), col(name))
        for name, ops in ops_by_argument.items()
    }


def build_outcome_column(rules: Rules) -> Column:
    """Return a call's first rule violation, falling back to its permission ``denial``, then OK."""
    return first_violation(rules, otherwise=expr("coalesce(denial, 'OK')"))


def filter_accepted(validated_calls: DataFrame) -> DataFrame:
    """Return the calls whose outcome is OK."""
    return validated_calls.filter("outcome = 'OK'")


def nullify_unless(condition: str, *columns: str) -> dict[str, Column]:
    """Return expressions that set ``columns`` to null unless ``condition`` is true."""
    return {name: expr(f"IF({condition}, {name}, NULL)") for name in columns}
