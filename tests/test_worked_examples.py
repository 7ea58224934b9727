"""Test data quality checks and reports on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from maitre import jobs
from maitre.functions.times import HOUR, MINUTE
from maitre.schemas import SCHEMAS
from tests.support.tables import bag, write_tables

BASE_TIME = datetime(2024, 5, 1, 20)


def time_at_offset(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables, with all other tables empty."""
    empty_tables = dict.fromkeys(SCHEMAS, ())
    return lambda job, **tables: bag(
        job(spark, write_tables(tmp_path, empty_tables | tables))
    )


def visit(key: int, time: datetime | None = BASE_TIME, **values) -> dict:
    return {
        "id": key,
        "planned_visit_at": time,
        "status": "active",
        "client_id": key,
    } | values


def test_show_ups_break_ties_by_time_and_then_by_id(run):
    orders = [
        (10, 1, None, time_at_offset(minutes=30)),
        (12, 1, None, time_at_offset(minutes=-30)),
        (11, 1, None, time_at_offset(minutes=-30)),
        (20, 2, None, time_at_offset(hours=-1)),
        (30, 3, None, time_at_offset(hours=2)),
        (31, 3, None, time_at_offset(hours=-1, microseconds=-1)),
        (40, 4, None, time_at_offset(hours=2, microseconds=1)),
        (50, None, None, BASE_TIME),
    ]
    reservations = [
        *map(visit, (1, 2, 3, 4)),
        visit(5, client_id=None),
        visit(6, status="ACTIVE"),
    ]
    reservations += [visit(7, None), visit(8, time_at_offset(minutes=1), client_id=1)]
    assert run(
        jobs.reservation_show_ups, reservation=reservations, restaurant_order=orders
    ) == bag(
        [
            (1, True, 11, -30 * MINUTE),
            (2, True, 20, -HOUR),
            (3, True, 30, 2 * HOUR),
            (4, False, None, None),
            (5, False, None, None),
            (8, True, 10, 29 * MINUTE),
        ]
    )


def test_peak_guests_includes_reservations_spanning_midnight(run):
    reservations = [
        visit(1, BASE_TIME, guests_count=5),
        visit(2, time_at_offset(hours=2), guests_count=2),
        visit(3, time_at_offset(hours=3), guests_count=3),
        visit(4, time_at_offset(hours=4), guests_count=1),
        visit(5, time_at_offset(hours=4), guests_count=1),
        visit(6, time_at_offset(hours=5), guests_count=2),
        visit(7, time_at_offset(hours=4), guests_count=0),
        visit(8, time_at_offset(hours=4), guests_count=9, status="cancelled"),
        visit(9, time_at_offset(hours=27), guests_count=1),
    ]
    assert run(jobs.peak_booked_guests, reservation=reservations) == bag(
        [
            (date(2024, 5, 1), 3, 10, 5, BASE_TIME),
            (date(2024, 5, 2), 4, 5, 5, time_at_offset(hours=4)),
        ]
    )


def test_price_history_intervals_span_days_without_sales(run):
    prices_by_day = {1: [5, 5, 7], 3: [5], 4: [5, 7], 5: [0, -9], 6: [7], 9: [5]}
    history = run(
        jobs.dish_price_history,
        menu=[(1, "soup", Decimal(7)), (2, "tea", None)],
        restaurant_order=[
            (day, None, None, datetime(2024, 5, day)) for day in prices_by_day
        ],
        order_items=[
            (day, 1, 1, Decimal(price))
            for day, prices in prices_by_day.items()
            for price in prices
        ]
        + [(1, 2, None, Decimal(3)), (1, 99, 1, Decimal(3))],
    )
    assert history == bag(
        [
            (1, date(2024, 5, 1), date(2024, 5, 4), 5, False),
            (1, date(2024, 5, 4), date(2024, 5, 9), 7, True),
            (1, date(2024, 5, 9), None, 5, False),
            (2, date(2024, 5, 1), None, 3, False),
        ]
    )


def test_reservation_rule_boundaries_are_inclusive(run):
    boundary_values = {
        "reservation_number": "БР/24/0000000001",
        "created_at": BASE_TIME,
        "guests_count": 6,
        "status": "cancelled",
        "cancelled_at": time_at_offset(hours=-24),
    }
    overrides_by_id = {
        1: {},
        2: {"guests_count": 7},
        3: {"guests_count": 0},
        4: {"created_at": time_at_offset(microseconds=1)},
        5: {"cancelled_at": time_at_offset(hours=-24, microseconds=1)},
        6: {"status": "Cancelled", "cancelled_at": BASE_TIME},
        7: {"reservation_number": "БР/23/0000000001"},
        8: {"reservation_number": "БР/23/1"},
        9: {"guests_count": 99},
        10: {"guests_count": 99},
    }
    violations = run(
        jobs.check_reservation_rules,
        reservation=[
            visit(key, **boundary_values | overrides)
            for key, overrides in overrides_by_id.items()
        ],
        restaurant_table=[(1, "a", 2), (2, "b", 4), (3, "c", None)],
        reservation_tables=[
            (key, table_id) for key in range(1, 10) for table_id in (1, 2, 2)
        ]
        + [(9, 3), (10, 99)],
    )
    assert violations == bag(
        [
            (2, "OVER_CAPACITY"),
            (3, "GUESTS_BELOW_ONE"),
            (4, "VISIT_BEFORE_CREATION"),
            (5, "CANCEL_TOO_LATE"),
            (6, "BAD_STATUS"),
            (7, "WRONG_YEAR"),
            (8, "BAD_NUMBER"),
            (10, "NO_TABLE"),
        ]
    )


def test_rollup_sums_revenue_and_counts_distinct_clients(run):
    rollup = run(
        jobs.revenue_rollup,
        restaurant_order=[
            (1, 7, None, BASE_TIME, Decimal(1)),
            (2, 7, None, BASE_TIME, None),
            (3, 7, None, time_at_offset(days=1), Decimal(2)),
            (4, 8, None, None, Decimal(4)),
        ],
        order_items=[(1, 1, 2, Decimal(5))] * 2
        + [(3, 1, -1, Decimal(3)), (9, 1, 1, Decimal(99))],
    )
    assert rollup == bag(
        [
            ("day", "2024-05-01", 2, 1, 20, 1),
            ("day", "2024-05-02", 1, 1, -3, 2),
            ("month", "2024-05", 3, 1, 17, 3),
            ("year", "2024", 3, 1, 17, 3),
            ("all", "all", 4, 2, 17, 7),
        ]
    )


def test_order_total_is_rebuilt_unless_it_overflows(run):
    max_amount = Decimal("99999999.99")
    stored_totals = [Decimal(1), Decimal(1), None, max_amount]
    rebuilt_totals = run(
        jobs.rebuild_order_totals,
        restaurant_order=[
            {"id": order_id, "total_price": total}
            for order_id, total in enumerate(stored_totals)
        ],
        order_items=[
            (0, 1, 2, max_amount),
            (1, 1, None, max_amount),
            (3, 1, 1, max_amount),
        ],
    )
    assert rebuilt_totals == bag(
        [
            (0, 1, 2 * max_amount, "OVERFLOW", 1),
            (1, 1, 0, "STALE", 0),
            (2, None, 0, "MISSING", 0),
            (3, max_amount, max_amount, "CURRENT", max_amount),
        ]
    )


def test_next_reservation_number_increments_max_without_filling_gaps(run):
    reservation_numbers = [
        "БР/24/0000000002",
        "БР/24/9",
        "БР/22/1",
        "БР/22/x",
        "БР/21/2147483647",
        "бр/20/1",
    ]
    counters = run(
        jobs.next_reservation_number,
        reservation=enumerate(reservation_numbers),
        call_log=[
            {"op": "reservation_insert_auto", "created_at": datetime(1925, 1, 1)}
        ],
    )
    assert counters == bag(
        [
            ("24", 2, 0, 9, "БР/24/0000000010"),
            ("22", 2, 1, 1, None),
            ("21", 1, 0, 2_147_483_647, None),
            ("25", 0, 0, 0, "БР/25/0000000001"),
        ]
    )


def test_reservations_two_hours_apart_are_not_double_booked(run):
    reservations = [
        visit(1),
        visit(2, time_at_offset(hours=2)),
        visit(3, time_at_offset(hours=4, microseconds=-1)),
        visit(4),
    ]
    table_assignments = [(1, 7), (2, 7), (2, 7), (3, 7), (4, None), (1, None)]
    assert run(
        jobs.double_bookings,
        reservation=reservations,
        reservation_tables=table_assignments,
    ) == bag(
        [
            (7, 2, time_at_offset(hours=2), 1, 3),
            (7, 3, time_at_offset(hours=4, microseconds=-1), 1, 2),
        ]
    )
