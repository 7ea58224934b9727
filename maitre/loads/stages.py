"""Load stages, one per kind of feed line.

A stage takes the parsed lines of its kind with their id offsets, modifies the working copy and
returns ``line_id``, ``kind`` and ``outcome`` for each line, along with the line's resolved values.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from maitre.functions.money import MONEY_TYPE
from maitre.functions.rules import first_violation
from maitre.functions.times import timestamp_literal
from maitre.loads.feed import KEY_FIELDS
from maitre.operators.changes import WorkingCopy
from maitre.operators.inserts import max_id, new_id, with_key_owner
from maitre.operators.joins import look_up, filter_to_requested_keys
from maitre.procedures.catalog import filter_accepted, nullify_unless
from maitre.runtime.scratch import materialize
from maitre.schemas import BUSINESS_KEYS, LINK_KEYS
from maitre.views import (
    clients_by_code,
    dishes_by_name,
    orders_by_number,
    with_recipe_ids,
)

_LINE_COLUMNS = ["line_id", "kind", "outcome"]
_IS_REJECTED = "problem IS NOT NULL"


class KeyedKindSpec(NamedTuple):
    """A kind's target table, non-key fields, and aliases for the fields reported in its outcome."""

    table: str
    fields: tuple[str, ...]
    shown: dict[str, str]


KEYED_KINDS = {
    "client": KeyedKindSpec(
        "restaurant_client",
        ("full_name", "passport", "card_number"),
        {"full_name": "kept_name"},
    ),
    "dining_table": KeyedKindSpec(
        "restaurant_table", ("seats_count",), {"seats_count": "seats_count"}
    ),
    "dish": KeyedKindSpec("menu", ("price",), {"price": "price"}),
    "ingredient": KeyedKindSpec("ingredient", (), {}),
}


def merge_by_key(tables: WorkingCopy, lines: DataFrame, kind: str) -> DataFrame:
    """Insert the first valid line for each new key. Existing rows are never updated.

    Each line that is not rejected reports the ``row_id`` and values of the row matching its key.
    """
    table, fields, output_aliases = KEYED_KINDS[kind]
    key = BUSINESS_KEYS[table]
    existing = tables[table]
    incoming = lines.withColumnRenamed(*KEY_FIELDS[kind], key)
    generated_id = new_id("holder.rank", max_id(existing))
    outcomes = materialize(
        with_key_owner(
            incoming,
            existing,
            [key],
            "id_offset",
            "problem IS NULL",
            list(output_aliases),
        )
        .withColumn(
            "outcome",
            first_violation({"REJECTED": _IS_REJECTED, "EXISTS": "taken"}, "OK"),
        )
        .withColumns(nullify_unless("problem IS NULL", "holder"))
        .withColumn(
            "id", when(col("holder.is_new"), generated_id).otherwise(col("holder.rank"))
        )
        .select(*_LINE_COLUMNS, "holder", "id", key, *fields)
    )
    tables.insert(table, filter_accepted(outcomes).select("id", key, *fields))
    output_exprs = [
        f"holder.{field} AS {alias}" for field, alias in output_aliases.items()
    ]
    return outcomes.selectExpr(*_LINE_COLUMNS, "id AS row_id", *output_exprs)


def add_waiters(tables: WorkingCopy, lines: DataFrame) -> DataFrame:
    """Insert a waiter per valid line with a new name. Names are not a unique key and may repeat."""
    existing = tables["waiter"]
    existing_names = existing.selectExpr(
        "full_name AS waiter_name", "true AS is_stored"
    ).distinct()
    outcome = first_violation({"REJECTED": _IS_REJECTED, "EXISTS": "is_stored"}, "OK")
    outcomes = materialize(
        look_up(lines, waiter_name=existing_names)
        .withColumn("outcome", outcome)
        .withColumn("waiter_id", new_id("id_offset", max_id(existing)))
        .withColumns(nullify_unless("outcome = 'OK'", "waiter_id"))
        .select(*_LINE_COLUMNS, "waiter_name", "waiter_id")
    )
    new_waiters = filter_accepted(outcomes).selectExpr(
        "waiter_id AS id", "waiter_name AS full_name"
    )
    tables.insert("waiter", new_waiters)
    return outcomes


def link_recipes(tables: WorkingCopy, lines: DataFrame) -> DataFrame:
    """Insert new links between known dishes and known ingredients, skipping duplicates."""
    link_keys = LINK_KEYS["menu_ingredient"]
    resolved = with_recipe_ids(tables, lines)
    rules = {"NO_MATCH": "menu_id IS NULL OR ingredient_id IS NULL", "EXISTS": "taken"}
    outcomes = materialize(
        with_key_owner(resolved, tables["menu_ingredient"], link_keys, "line_id")
        .withColumn("outcome", first_violation(rules, "OK"))
        .withColumns(nullify_unless("outcome != 'NO_MATCH'", *link_keys))
        .select(*_LINE_COLUMNS, *link_keys)
    )
    tables.insert("menu_ingredient", filter_accepted(outcomes).select(*link_keys))
    return outcomes


def open_new_orders(
    tables: WorkingCopy, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Open an empty order per new order number, from its first line matching one client and waiter.

    A name that matches multiple waiters is AMBIGUOUS, because opening an order for each would
    duplicate the order number.
    """
    existing = tables["restaurant_order"]
    waiters = (
        tables["waiter"]
        .groupBy(col("full_name").alias("waiter_name"))
        .agg(F.min("id").alias("waiter_id"), count("*").alias("namesakes"))
    )
    resolved = look_up(lines, client_code=clients_by_code(tables), waiter_name=waiters)
    can_open = "problem IS NULL AND client_id IS NOT NULL AND namesakes = 1"
    rules = {
        "REJECTED": _IS_REJECTED,
        "EXISTS": "taken",
        "NO_MATCH": "client_id IS NULL OR waiter_id IS NULL",
        "AMBIGUOUS": "namesakes > 1",
    }
    last_id = max_id(existing)
    if "order_items" in tables:
        # A new order must not reuse an id that orphaned order lines still reference.
        # Ids in [0, last_id] cannot raise the maximum, so Parquet statistics may skip those rows.
        orphaned_items = tables["order_items"].filter(
            ~col("order_id").between(0, last_id)
        )
        last_id = greatest(last_id, max_id(orphaned_items, "order_id"))
    order_columns = ["client_id", "waiter_id", "order_time", "total_price"]
    # Filter by the input lines: unlike the resolved ones, they have a known size and rescan cheaply.
    conflicting_orders = filter_to_requested_keys(existing, lines, ["order_number"])
    outcomes = materialize(
        with_key_owner(
            resolved, conflicting_orders, ["order_number"], "line_id", can_open
        )
        .withColumns(
            {
                "outcome": first_violation(rules, "OK"),
                "id": new_id("id_offset", last_id),
                "order_time": timestamp_literal(run_time),
                "total_price": lit(0).cast(MONEY_TYPE),
            }
        )
        .withColumns(nullify_unless("outcome = 'OK'", "id", *order_columns))
        .select(*_LINE_COLUMNS, "id", *order_columns, "order_number")
    )
    tables.insert("restaurant_order", filter_accepted(outcomes).drop(*_LINE_COLUMNS))
    return outcomes.selectExpr(*_LINE_COLUMNS, "id AS order_id", *order_columns)


def reset_orders(tables: WorkingCopy, lines: DataFrame) -> DataFrame:
    """Delete all order lines of the requested orders and set their totals to zero."""
    outcomes = _look_up_row_ids(
        lines, orders_by_number(tables), "order_number", "order_id"
    )
    order_ids = filter_accepted(outcomes).select("order_id").distinct()
    tables.delete("order_items", order_ids)
    zero_totals = order_ids.selectExpr(
        "order_id AS id", f"CAST(0 AS {MONEY_TYPE}) AS total_price"
    )
    tables.update("restaurant_order", zero_totals, "id")
    return outcomes


def delete_dishes(tables: WorkingCopy, lines: DataFrame) -> DataFrame:
    """Delete the requested dishes and their recipe links. Order lines are retained."""
    outcomes = _look_up_row_ids(lines, dishes_by_name(tables), "menu_name", "menu_id")
    menu_ids = filter_accepted(outcomes).select("menu_id").distinct()
    tables.delete("menu_ingredient", menu_ids)
    tables.delete("menu", menu_ids.selectExpr("menu_id AS id"))
    return outcomes


def _look_up_row_ids(
    lines: DataFrame, id_lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    outcome = first_violation({"NO_MATCH": f"{row_id} IS NULL"}, "OK")
    resolved = look_up(lines, **{key: id_lookup}).withColumn("outcome", outcome)
    return materialize(resolved.select(*_LINE_COLUMNS, row_id))
