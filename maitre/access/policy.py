"""Access policy definitions: role grants and the privileges each action requires."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from maitre.procedures import catalog
from maitre.schemas import STORED_TABLES

# Wildcard that matches every object of a grant's object type.
ALL = ("*",)

ADMIN = "restaurant_admin"
MANAGER = "restaurant_manager"
WAITER = "restaurant_waiter"


class Grant(NamedTuple):
    """A grant of all ``privileges`` on all ``objects`` to each role in ``roles``."""

    roles: Sequence[str]
    privileges: Sequence[str]
    object_type: str
    objects: Sequence[str]


# Maps action -> privilege -> tables on which the action requires that privilege.
RequiredPrivileges = Mapping[str, Mapping[str, Sequence[str]]]


class Policy(NamedTuple):
    """Grants, database objects by type, and the privileges procedures and feed lines require."""

    grants: Sequence[Grant]
    objects: Mapping[str, Sequence[str]]
    call_needs: RequiredPrivileges
    feed_needs: RequiredPrivileges


OBJECTS = {
    "schema": ["public"],
    "table": list(STORED_TABLES),
    "sequence": ["ingredient_id_seq"],
    "procedure": list(catalog.PROCEDURES),
}

# Operational tables that managers can write and waiters can read.
_SERVICE_TABLES = [
    "restaurant_table",
    "reservation",
    "reservation_tables",
    "reservation_items",
    "restaurant_order",
    "order_items",
]
_MANAGER_PROCEDURES = [
    op for op in catalog.PROCEDURES if op != catalog.DELETE_INGREDIENT
]

# Grants for the three staff roles.
GRANTS = (
    Grant([ADMIN, MANAGER, WAITER], ["USAGE"], "schema", ["public"]),
    Grant([ADMIN], ["SELECT", "INSERT", "UPDATE", "DELETE"], "table", ALL),
    Grant([MANAGER], ["SELECT", "INSERT", "UPDATE"], "table", _SERVICE_TABLES),
    Grant([MANAGER, WAITER], ["SELECT"], "table", ["restaurant_client", "menu"]),
    Grant([MANAGER], ["SELECT"], "table", ["ingredient", "menu_ingredient"]),
    Grant([WAITER], ["SELECT"], "table", _SERVICE_TABLES),
    Grant([ADMIN, MANAGER], ["USAGE", "SELECT"], "sequence", ALL),
    Grant([ADMIN], ["EXECUTE"], "procedure", ALL),
    Grant([MANAGER], ["EXECUTE"], "procedure", _MANAGER_PROCEDURES),
)

# Procedures run with invoker rights, so the caller needs these privileges in addition to EXECUTE.
CALL_REQUIRED_PRIVILEGES = {
    catalog.ADD_TABLE: {"SELECT": ["restaurant_table"], "INSERT": ["restaurant_table"]},
    catalog.BOOK_RESERVATION: {
        "SELECT": ["restaurant_client", "restaurant_table", "reservation"],
        "INSERT": ["reservation", "reservation_tables"],
    },
    catalog.DELETE_INGREDIENT: {
        "SELECT": ["ingredient", "menu_ingredient"],
        "DELETE": ["ingredient"],
    },
    catalog.LINK_INGREDIENT: {
        "SELECT": ["menu", "ingredient", "menu_ingredient"],
        "INSERT": ["menu_ingredient"],
    },
    catalog.ADD_ORDER_LINE: {
        "SELECT": ["restaurant_order", "menu", "order_items"],
        "INSERT": ["order_items"],
        "UPDATE": ["restaurant_order"],
    },
    catalog.CANCEL_RESERVATION: {"SELECT": ["reservation"], "UPDATE": ["reservation"]},
    catalog.ADD_PREORDER: {
        "SELECT": ["reservation", "menu"],
        "INSERT": ["reservation_items"],
    },
}

FEED_REQUIRED_PRIVILEGES = {
    "client": {"SELECT": ["restaurant_client"], "INSERT": ["restaurant_client"]},
    "waiter": {"SELECT": ["waiter"], "INSERT": ["waiter"]},
    "dining_table": {"SELECT": ["restaurant_table"], "INSERT": ["restaurant_table"]},
    "dish": {"SELECT": ["menu"], "INSERT": ["menu"]},
    "dish_delete": {"SELECT": ["menu"], "DELETE": ["menu", "menu_ingredient"]},
    "ingredient": {"SELECT": ["ingredient"], "INSERT": ["ingredient"]},
    "recipe_link": CALL_REQUIRED_PRIVILEGES[catalog.LINK_INGREDIENT],
    "open_order": {
        "SELECT": ["restaurant_client", "waiter", "restaurant_order"],
        "INSERT": ["restaurant_order"],
    },
    "order_reset": {
        "SELECT": ["restaurant_order", "order_items"],
        "UPDATE": ["restaurant_order"],
        "DELETE": ["order_items"],
    },
}

RESTAURANT_POLICY = Policy(
    GRANTS, OBJECTS, CALL_REQUIRED_PRIVILEGES, FEED_REQUIRED_PRIVILEGES
)
