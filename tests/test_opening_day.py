"""End-to-end deployment test: load seed data into empty tables and replay five procedure calls."""

from datetime import datetime
from decimal import Decimal

from maitre import jobs
from maitre.dates import RUN_TIME
from maitre.procedures import catalog
from maitre.procedures.jobs import read_call_results
from maitre.schemas import STORED_TABLES
from maitre.sources.warehouse import open_tables
from tests.support.tables import bag, write_tables

# Dish names and order number from the seed data. The waiter's name is made up for the test.
SOUP = "Суп мечты"
MAIN_COURSE = "Как бы здоровое питание"
ORDER = "ЗКЗ-000000001-23"
CREATED = datetime(2024, 3, 1, 10, 10, 10)
VISIT = datetime(2024, 3, 2, 11, 11)

FEED = [
    {"kind": "client", "client_code": "IvanovII"},
    {"kind": "client", "client_code": "PetrovAA"},
    {"kind": "waiter", "waiter_name": "Bo"},
    {"kind": "dining_table", "table_number": "Д2", "seats_count": "4"},
    {"kind": "dining_table", "table_number": "ОБ2", "seats_count": "4"},
    {"kind": "dish", "menu_name": SOUP, "price": "8.50"},
    {"kind": "dish", "menu_name": MAIN_COURSE, "price": "3990.00"},
    {"kind": "ingredient", "ingredient_name": "Перец"},
    {"kind": "ingredient", "ingredient_name": "Огурцы"},
    {"kind": "recipe_link", "menu_name": SOUP, "ingredient_name": "Перец"},
    {"kind": "recipe_link", "menu_name": SOUP, "ingredient_name": "Огурцы"},
    {
        "kind": "open_order",
        "order_number": ORDER,
        "client_code": "IvanovII",
        "waiter_name": "Bo",
    },
    {"kind": "order_reset", "order_number": ORDER},
]

CALLS = [
    {"op": catalog.ADD_TABLE, "table_number": "Д2", "seats_count": 4},
    {
        "op": catalog.BOOK_RESERVATION,
        "created_at": CREATED,
        "table_number": "ОБ2",
        "client_code": "IvanovII",
        "planned_visit_at": VISIT,
        "guests_count": 1,
    },
    {"op": catalog.DELETE_INGREDIENT, "ingredient_name": "Перец"},
    {"op": catalog.LINK_INGREDIENT, "menu_name": SOUP, "ingredient_name": "Огурцы"},
    {
        "op": catalog.ADD_ORDER_LINE,
        "order_number": ORDER,
        "menu_name": MAIN_COURSE,
        "quantity": 1,
    },
]


def test_deploy_database_from_empty_tables(spark, tmp_path, output_dir):
    tables_created_on_deploy = {"ingredient", "menu_ingredient", "reservation_items"}
    source_tables = dict.fromkeys(
        STORED_TABLES.keys() - tables_created_on_deploy, ()
    ) | {
        "load_feed": [
            {"line_id": line_id, **line} for line_id, line in enumerate(FEED)
        ],
        "call_log": [
            {"cmd_seq": cmd_seq, **call} for cmd_seq, call in enumerate(CALLS)
        ],
    }
    jobs.deploy_database(
        spark, write_tables(tmp_path / "source", source_tables), output_dir
    )

    tables = open_tables(spark, output_dir)
    reservation_number = "БР/24/0000000001"
    order_total = Decimal("3990.00")
    assert bag(read_call_results(tables).drop("op")) == bag(
        [
            (0, "TABLE_EXISTS", None, None),
            (1, "OK", reservation_number, None),
            (2, "INGREDIENT_IN_USE", None, None),
            (3, "LINK_EXISTS", None, None),
            (4, "OK", None, order_total),
        ]
    )
    expected = {
        "restaurant_table": [(1, "Д2", 4), (2, "ОБ2", 4)],
        "menu_ingredient": [(1, 1), (1, 2)],
        "reservation": [(1, reservation_number, 1, CREATED, VISIT, 1, "active", None)],
        "reservation_tables": [(1, 2)],
        "reservation_items": [],
        "restaurant_order": [(1, 1, 1, RUN_TIME, order_total, ORDER)],
        "order_items": [(1, 2, 1, order_total)],
    }
    for name, rows in expected.items():
        assert bag(tables[name]) == bag(rows), name
