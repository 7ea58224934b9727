"""Tests that each request is allocated the smallest available resource that fits, if one exists."""

import math
import random
from datetime import timedelta

from maitre import jobs
from maitre.operators.best_fit import allocate_best_fit
from tests.support.tables import bag, read_tables, collect_rows

SPAN = 10
REQUESTS_SCHEMA = "request bigint, at bigint, need bigint"


def assert_best_fits(
    allocations: dict, requests: dict, sizes: dict, bookings: list, span
) -> None:
    for request_id, (request_start, min_size) in requests.items():
        other_allocations = [
            (allocations[other_id], requests[other_id][0])
            for other_id in allocations.keys() - {request_id}
        ]
        occupied = {
            resource
            for resource, start in bookings + other_allocations
            if abs(start - request_start) < span
        }
        available = {
            key: size
            for key, size in sizes.items()
            if size >= min_size and key not in occupied
        }
        best_fits = {
            key for key, size in available.items() if size == min(available.values())
        }
        assert allocations.get(request_id) in (best_fits or {None})


def test_competing_requests_fall_back_to_other_pools(frame):
    rng = random.Random(0)
    sizes = {key: (2, 4, 5)[key % 3] for key in range(14)}
    requests = {
        n: (rng.choice([0, rng.randrange(-40, 40)]), rng.randint(1, 6))
        for n in range(70)
    }
    bookings = [(rng.randrange(16), rng.randrange(-40, 40)) for _ in range(30)]

    def run_allocation(step: int) -> dict:
        input_dfs = (
            frame(
                [(key, *request) for key, request in requests.items()][::step],
                REQUESTS_SCHEMA,
            ),
            frame([*sizes.items()][::step], "resource bigint, size bigint"),
            frame(bookings[::step], "resource bigint, at bigint"),
        )
        return dict(
            allocate_best_fit(
                *input_dfs, SPAN, pool_size=3, requests_per_pass=12
            ).collect()
        )

    allocations = run_allocation(1)
    assert_best_fits(allocations, requests, sizes, bookings, SPAN)
    assert run_allocation(-1) == allocations


def test_displaced_reservations_get_best_fit_tables(spark, source_dir):
    tables = read_tables(source_dir)
    decisions = collect_rows(jobs.resolve_table_conflicts(spark, source_dir))
    retained_ids = {row["reservation_id"] for row in decisions if row["kept"]}
    visit_times = {row["id"]: row["planned_visit_at"] for row in tables["reservation"]}
    links = [
        link
        for link in tables["reservation_tables"]
        if link["reservation_id"] in retained_ids
    ]
    bookings = [
        (link["table_id"], visit_times[link["reservation_id"]]) for link in links
    ]
    seats_by_table = {
        row["id"]: row["seats_count"] for row in tables["restaurant_table"]
    }

    rows = collect_rows(jobs.reseat_displaced_reservations(spark, source_dir))
    displaced_ids = {row["reservation_id"] for row in decisions} - retained_ids
    assert bag(rows, "reservation_id") == bag(zip(displaced_ids))
    assert all(
        row["seats_count"] == seats_by_table.get(row["table_id"]) for row in rows
    )
    allocations = {
        row["reservation_id"]: row["table_id"]
        for row in rows
        if row["table_id"] is not None
    }
    requests = {
        row["reservation_id"]: (
            row["planned_visit_at"],
            row["guests_count"] or -math.inf,
        )
        for row in rows
        if row["guests_count"] is None or row["guests_count"] >= 1
    }
    assert allocations and allocations.keys() <= requests.keys()
    sizes = {
        key: math.inf if size is None else size for key, size in seats_by_table.items()
    }
    assert_best_fits(allocations, requests, sizes, bookings, timedelta(hours=2))
