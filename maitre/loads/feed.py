"""Parses the raw feed into typed lines and quarantines the lines that fail validation."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from maitre.functions.keys import key_length
from maitre.functions.parsing import read_count, read_price, read_timestamp
from maitre.functions.rules import first_violation
from maitre.operators.changes import WorkingCopy
from maitre.schemas import MAX_KEY_LENGTHS

REJECTED_LINES = "rejected_lines"

# Required key fields for each kind of line.
KEY_FIELDS = {
    "client": ("client_code",),
    "waiter": ("waiter_name",),
    "dining_table": ("table_number",),
    "dish": ("menu_name",),
    "dish_delete": ("menu_name",),
    "ingredient": ("ingredient_name",),
    "recipe_link": ("menu_name", "ingredient_name"),
    "open_order": ("order_number",),
    "order_reset": ("order_number",),
}

# Kinds whose target table enforces a maximum key length.
_LENGTH_CHECKED = {
    "client": "restaurant_client",
    "open_order": "restaurant_order",
    "ingredient": "ingredient",
}

# Maps a kind to its numeric field and that field's parser.
NUMBER_FIELDS = {
    "dining_table": ("seats_count", read_count),
    "dish": ("price", read_price),
}


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Add each line's validation ``problem``; parse numbers and timestamps (null if invalid)."""
    parsed = {field: parse(field) for field, parse in NUMBER_FIELDS.values()}
    return feed.withColumns(
        {"problem": _rejection_reason(), "sent_at": read_timestamp("sent_at"), **parsed}
    )


def get_invalid_lines(
    feed: DataFrame, kinds: Collection[str] | None = None
) -> DataFrame:
    """Return invalid raw lines with their rejection ``reason``, optionally limited to ``kinds``."""
    if kinds is not None:
        feed = feed.filter(col("kind").isin(*kinds))
    return feed.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def quarantine(tables: WorkingCopy, lines: DataFrame) -> None:
    """Store raw lines and their ``reason`` for manual correction. Each line is stored only once."""
    tables.insert_missing(REJECTED_LINES, lines, ["line_id"])


def _rejection_reason() -> Column:
    missing_key = {
        kind: expr(" OR ".join(f"{field} IS NULL" for field in fields))
        for kind, fields in KEY_FIELDS.items()
    }
    key_too_long = {
        kind: key_length(*KEY_FIELDS[kind]) > MAX_KEY_LENGTHS[table]
        for kind, table in _LENGTH_CHECKED.items()
    }
    invalid_number = {
        kind: isnotnull(field) & isnull(parse(field))
        for kind, (field, parse) in NUMBER_FIELDS.items()
    }
    return first_violation(
        {
            "UNKNOWN_KIND": ~col("kind").isin(*KEY_FIELDS),
            "MISSING_KEY": _condition_by_kind(missing_key),
            "TOO_LONG": _condition_by_kind(key_too_long),
            "BAD_NUMBER": _condition_by_kind(invalid_number),
        }
    )


def _condition_by_kind(conditions: dict[str, Column]) -> Column:
    (first_kind, first_condition), *remaining = conditions.items()
    case_expr = when(expr(f"kind = '{first_kind}'"), first_condition)
    for kind, condition in remaining:
        case_expr = case_expr.when(expr(f"kind = '{kind}'"), condition)
    return case_expr
