"""Table schemas, keys and relationships for the restaurant database.

Timestamps have no time zone, monetary amounts are ``decimal(10,2)`` and a time of day is stored as
microseconds since midnight.
"""

from typing import NamedTuple

STORED_TABLES = {
    "restaurant_client": (
        "id bigint, client_code string, full_name string, passport string, card_number string"
    ),
    "waiter": "id bigint, full_name string",
    "restaurant_table": "id bigint, table_number string, seats_count int",
    "menu": "id bigint, name string, price decimal(10,2)",
    "ingredient": "id bigint, name string",
    "menu_ingredient": "menu_id bigint, ingredient_id bigint",
    "restaurant_order": (
        "id bigint, client_id bigint, waiter_id bigint, order_time timestamp_ntz, "
        "total_price decimal(10,2), order_number string"
    ),
    "order_items": "order_id bigint, menu_id bigint, quantity int, item_price decimal(10,2)",
    "reservation": (
        "id bigint, reservation_number string, client_id bigint, created_at timestamp_ntz, "
        "planned_visit_at timestamp_ntz, guests_count int, status string, "
        "cancelled_at timestamp_ntz"
    ),
    "reservation_tables": "reservation_id bigint, table_id bigint",
    "reservation_items": "reservation_id bigint, menu_id bigint, quantity int, serve_time bigint",
}

# Pending input: procedure calls are applied in cmd_seq order, back-office lines in line_id order.
INPUT_TABLES = {
    "call_log": (
        "cmd_seq bigint, op string, role_name string, sent_at timestamp_ntz, "
        "table_number string, seats_count int, created_at timestamp_ntz, client_code string, "
        "planned_visit_at timestamp_ntz, guests_count int, ingredient_name string, "
        "menu_name string, order_number string, quantity int, reservation_number string, "
        "cancelled_at timestamp_ntz, serve_time bigint"
    ),
    "load_feed": (
        "line_id bigint, kind string, role_name string, sent_at string, client_code string, "
        "full_name string, passport string, card_number string, waiter_name string, "
        "table_number string, seats_count string, menu_name string, price string, "
        "ingredient_name string, order_number string"
    ),
}

SCHEMAS = STORED_TABLES | INPUT_TABLES

# Every job assumes that these columns are unique and non-null.
PRIMARY_KEYS = {
    **{name: "id" for name, ddl in STORED_TABLES.items() if ddl.startswith("id ")},
    "call_log": "cmd_seq",
    "load_feed": "line_id",
}

# The natural key that callers use to look up a row.
BUSINESS_KEYS = {
    "restaurant_client": "client_code",
    "restaurant_order": "order_number",
    "reservation": "reservation_number",
    "restaurant_table": "table_number",
    "menu": "name",
    "ingredient": "name",
    "waiter": "full_name",
}

# The declared length of a table's business key, in characters.
MAX_KEY_LENGTHS = {
    "restaurant_table": 10,
    "restaurant_client": 20,
    "restaurant_order": 20,
    "reservation": 20,
    "menu": 100,
    "ingredient": 100,
}

# The composite key of each link table.
LINK_KEYS = {
    "menu_ingredient": ("menu_id", "ingredient_id"),
    "reservation_tables": ("reservation_id", "table_id"),
}


class ForeignKey(NamedTuple):
    """A foreign key from ``child.column`` to ``parent.id``."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("restaurant_order", "client_id", "restaurant_client"),
    ForeignKey("restaurant_order", "waiter_id", "waiter"),
    ForeignKey("order_items", "order_id", "restaurant_order"),
    ForeignKey("order_items", "menu_id", "menu"),
    ForeignKey("menu_ingredient", "menu_id", "menu"),
    ForeignKey("menu_ingredient", "ingredient_id", "ingredient"),
    ForeignKey("reservation", "client_id", "restaurant_client"),
    ForeignKey("reservation_tables", "reservation_id", "reservation"),
    ForeignKey("reservation_tables", "table_id", "restaurant_table"),
)
