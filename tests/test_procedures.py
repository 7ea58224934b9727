"""Tests for the procedures' business rules, using a small dataset with hand-computed outcomes."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from maitre.functions.times import HOUR, MINUTE
from maitre.operators.changes import WorkingCopy
from maitre.procedures import catalog
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.procedures.replay import apply_calls
from maitre.schemas import SCHEMAS
from tests.support.tables import bag, collect_rows

CREATED_AT = datetime(2024, 5, 1, 9, 30)
VISIT_AT = datetime(2024, 5, 4, 19, 15)
CANCEL_DEADLINE = VISIT_AT - timedelta(days=1)
ARRIVAL_TIME = 19 * HOUR + 15 * MINUTE
ONE_MICROSECOND = timedelta(microseconds=1)
FIRST = "БР/24/0000000001"
SECOND = "БР/24/0000000002"

INITIAL_TABLES = {
    "restaurant_client": [(1, "anna")],
    "restaurant_table": [(1, "window", 4)],
    "menu": [(1, "soup", Decimal("8.50")), (2, "feast", Decimal("3990.00"))],
    "ingredient": [(1, "pepper"), (2, "dill"), (3, "mint"), (4, "sage")],
    "menu_ingredient": [(1, 1)],
    "restaurant_order": [
        {"id": 1, "order_number": "tab", "total_price": Decimal(777)},
        {"id": 2, "order_number": "idle", "total_price": Decimal(555)},
    ],
    "order_items": [],
    "reservation": [(5, "БР/22/abc"), (6, "БР/21/2147483646")],
    "reservation_tables": [],
}


def make_add_table_call(number, seats):
    return {"op": catalog.ADD_TABLE, "table_number": number, "seats_count": seats}


def make_booking_call(
    guests=2, table="window", client="anna", created=CREATED_AT, visit=VISIT_AT
):
    timestamps = {"created_at": created, "planned_visit_at": visit}
    booking_fields = {
        "guests_count": guests,
        "table_number": table,
        "client_code": client,
    }
    return {"op": catalog.BOOK_RESERVATION, **timestamps, **booking_fields}


def delete(ingredient):
    return {"op": catalog.DELETE_INGREDIENT, "ingredient_name": ingredient}


def make_link_call(dish, ingredient):
    return {
        "op": catalog.LINK_INGREDIENT,
        "menu_name": dish,
        "ingredient_name": ingredient,
    }


def make_add_line_call(dish, quantity, order="tab"):
    line_fields = {"order_number": order, "menu_name": dish, "quantity": quantity}
    return {"op": catalog.ADD_ORDER_LINE, **line_fields}


def make_cancel_call(number, cancelled_at):
    return {
        "op": catalog.CANCEL_RESERVATION,
        "reservation_number": number,
        "cancelled_at": cancelled_at,
    }


def make_preorder_call(serve_time, number=FIRST, dish="soup", quantity=1):
    item_fields = {"menu_name": dish, "quantity": quantity, "serve_time": serve_time}
    return {"op": catalog.ADD_PREORDER, "reservation_number": number, **item_fields}


# Steps in execution order: (call, expected outcome, optional reservation number or order total).
SCENARIO_STEPS = {
    "a stored table is not added again": (
        make_add_table_call("window", 9),
        "TABLE_EXISTS",
    ),
    "a table cannot be booked before it is added": (
        make_booking_call(table="patio"),
        "TABLE_NOT_FOUND",
    ),
    "a new table is added": (make_add_table_call("patio", 2), "OK"),
    "the first call for a number wins": (
        make_add_table_call("patio", 6),
        "TABLE_EXISTS",
    ),
    "a table without a number is added": (make_add_table_call(None, 1), "OK"),
    "a missing number never exists": (make_add_table_call(None, 1), "OK"),
    "the client is checked first": (
        make_booking_call(client="nobody", table="none"),
        "CLIENT_NOT_FOUND",
    ),
    "keys are case-sensitive": (make_booking_call(client="Anna"), "CLIENT_NOT_FOUND"),
    "a booking needs a guest": (make_booking_call(guests=0), "GUESTS_BELOW_ONE"),
    "a number cannot be cancelled before it is issued": (
        make_cancel_call(FIRST, CREATED_AT),
        "RESERVATION_NOT_FOUND",
    ),
    "a full table is fine and refusals use no number": (
        make_booking_call(guests=4),
        "OK",
        FIRST,
    ),
    "the seats of the first call count": (
        make_booking_call(guests=3, table="patio"),
        "OVER_CAPACITY",
    ),
    "an unknown party size passes": (make_booking_call(guests=None), "OK", SECOND),
    "a visit may start at once": (
        make_booking_call(visit=CREATED_AT),
        "OK",
        "БР/24/0000000003",
    ),
    "a visit cannot lie in the past": (
        make_booking_call(visit=CREATED_AT - ONE_MICROSECOND),
        "VISIT_BEFORE_CREATION",
    ),
    "centuries share a counter": (
        make_booking_call(created=datetime(1924, 1, 1)),
        "OK",
        "БР/24/0000000004",
    ),
    "each year counts from one": (
        make_booking_call(created=datetime(2023, 1, 1)),
        "OK",
        "БР/23/0000000001",
    ),
    "a bad counter closes its year": (
        make_booking_call(created=datetime(2022, 1, 1)),
        "ERR_BAD_SEQUENCE",
    ),
    "the last counter is issued": (
        make_booking_call(created=datetime(2021, 1, 1)),
        "OK",
        "БР/21/2147483647",
    ),
    "then the year is used up": (
        make_booking_call(created=datetime(2021, 1, 1)),
        "ERR_BAD_SEQUENCE",
    ),
    "no creation time means no number": (make_booking_call(created=None), "OK"),
    "a used ingredient stays": (delete("pepper"), "INGREDIENT_IN_USE"),
    "an unused ingredient goes": (delete("dill"), "OK"),
    "it goes only once": (delete("dill"), "INGREDIENT_NOT_FOUND"),
    "a deleted ingredient cannot be linked": (
        make_link_call("soup", "dill"),
        "INGREDIENT_NOT_FOUND",
    ),
    "a stored link is not repeated": (make_link_call("soup", "pepper"), "LINK_EXISTS"),
    "a new link is added": (make_link_call("feast", "mint"), "OK"),
    "a new link is not repeated": (make_link_call("feast", "mint"), "LINK_EXISTS"),
    "a new link protects its ingredient": (delete("mint"), "INGREDIENT_IN_USE"),
    "a link needs a dish": (make_link_call("none", "sage"), "DISH_NOT_FOUND"),
    "a refused link protects nothing": (delete("sage"), "OK"),
    "a line needs an order": (
        make_add_line_call("none", 0, order="none"),
        "ORDER_NOT_FOUND",
    ),
    "a stale total is replaced": (
        make_add_line_call("feast", 1),
        "OK",
        Decimal("3990.00"),
    ),
    "lines add up": (make_add_line_call("soup", 2), "OK", Decimal("4007.00")),
    "a line needs a quantity": (make_add_line_call("soup", 0), "QUANTITY_BELOW_ONE"),
    "an unknown quantity adds nothing": (
        make_add_line_call("soup", None),
        "OK",
        Decimal("4007.00"),
    ),
    "a total must fit": (make_add_line_call("feast", 30_000), "ERR_TOTAL_OVERFLOW"),
    "a later line may still fit": (
        make_add_line_call("soup", 1),
        "OK",
        Decimal("4015.50"),
    ),
    "a day's notice is enough": (make_cancel_call(FIRST, CANCEL_DEADLINE), "OK"),
    "an instant later it is not": (
        make_cancel_call(FIRST, CANCEL_DEADLINE + ONE_MICROSECOND),
        "CANCEL_TOO_LATE",
    ),
    "cancelling again overwrites the time": (make_cancel_call(FIRST, CREATED_AT), "OK"),
    "another reservation is cancelled": (make_cancel_call(SECOND, CREATED_AT), "OK"),
    "an unknown time passes and overwrites": (make_cancel_call(SECOND, None), "OK"),
    "no visit time means not found": (
        make_cancel_call("БР/22/abc", CREATED_AT),
        "RESERVATION_NOT_FOUND",
    ),
    "a cancelled visit takes pre-orders from its start": (
        make_preorder_call(ARRIVAL_TIME),
        "OK",
    ),
    "but not before it": (make_preorder_call(ARRIVAL_TIME - 1), "SERVE_BEFORE_VISIT"),
    "only the time of day counts": (
        make_preorder_call(30 * MINUTE),
        "SERVE_BEFORE_VISIT",
    ),
    "a pre-order needs a quantity": (
        make_preorder_call(0, quantity=0),
        "QUANTITY_BELOW_ONE",
    ),
    "a pre-order needs a dish": (make_preorder_call(0, dish="none"), "DISH_NOT_FOUND"),
    "no visit time lets any serving time pass": (
        make_preorder_call(0, number="БР/22/abc"),
        "OK",
    ),
}


@pytest.fixture(scope="module")
def tables(frame) -> WorkingCopy:
    working_copy = WorkingCopy(
        {name: frame(rows, SCHEMAS[name]) for name, rows in INITIAL_TABLES.items()}
    )
    calls = [
        {"cmd_seq": seq, **call}
        for seq, (call, *_) in enumerate(SCENARIO_STEPS.values())
    ]
    apply_calls(working_copy, frame(reversed(calls), SCHEMAS["call_log"]))
    return working_copy


@pytest.fixture(scope="module")
def log(tables) -> dict[str, dict]:
    rows = sorted(collect_rows(tables[OUTCOME_LOG]), key=lambda row: row["cmd_seq"])
    return dict(zip(SCENARIO_STEPS, rows, strict=True))


@pytest.mark.parametrize("step", SCENARIO_STEPS)
def test_call_logs_expected_outcome(log, step):
    _, expected_outcome, *expected_values = SCENARIO_STEPS[step]
    values = [log[step][column] for column in ("reservation_number", "total_price")]
    assert log[step]["outcome"] == expected_outcome
    assert [value for value in values if value is not None] == expected_values


def test_messages_include_reservation_number_total_or_rejection_reason(log):
    assert (
        log["an unknown party size passes"]["message"] == f"Reservation made: {SECOND}"
    )
    assert log["lines add up"]["message"] == "New order total: 4007.00"
    assert log["a link needs a dish"]["message"] == "No dish has this name"


def test_new_tables_get_consecutive_ids(tables):
    expected = [(1, "window", 4), (2, "patio", 2), (3, None, 1), (4, None, 1)]
    assert bag(tables["restaurant_table"]) == bag(expected)


def test_totals_are_recomputed_only_for_modified_orders(tables):
    totals = bag(tables["restaurant_order"], "order_number", "total_price")
    assert totals == bag([("tab", Decimal("4015.50")), ("idle", Decimal(555))])


def test_last_cancellation_overwrites_cancelled_at(tables):
    cancelled_df = tables["reservation"].filter("status = 'cancelled'")
    assert bag(cancelled_df, "id", "cancelled_at") == bag([(7, CREATED_AT), (8, None)])


def test_preorder_table_is_created(tables):
    assert bag(tables["reservation_items"]) == bag(
        [(7, 1, 1, ARRIVAL_TIME), (5, 1, 1, 0)]
    )
