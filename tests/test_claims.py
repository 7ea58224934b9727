"""Tests that overlap counts and first-come, first-served results match a pairwise comparison."""

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from maitre import jobs
from maitre.operators import claims as module
from maitre.operators.claims import count_overlaps, first_come_first_served
from maitre.runtime.limits import MIN_SLICE_ROWS, MAX_TASK_ROWS
from tests.support.tables import bag, read_tables

SPAN = 10
SCHEMA = "claim bigint, resource bigint, at bigint"


def generate_random_claims(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    start_times = {
        claim_id: rng.choice([0, rng.randrange(-60, 60)]) for claim_id in range(150)
    }
    return [
        (claim_id, resource, start)
        for claim_id, start in start_times.items()
        for resource in {
            rng.choice([0, rng.randrange(8)]) for _ in range(rng.choice([1, 1, 2]))
        }
    ]


def find_conflicting_claims(claims, resource, start, span) -> set:
    return {
        claim_id
        for claim_id, other_resource, other_start in claims
        if other_resource == resource and abs(other_start - start) < span
    }


def resolve_claims_sequentially(claims, span) -> dict:
    granted, winner_by_claim = [], {}
    for claim_id in sorted({row[0] for row in claims}):
        claim_rows = [row for row in claims if row[0] == claim_id]
        conflicts = set().union(
            *(
                find_conflicting_claims(granted, resource, start, span)
                for _, resource, start in claim_rows
            )
        )
        winner_by_claim[claim_id] = min(conflicts, default=claim_id)
        granted += [] if conflicts else claim_rows
    return winner_by_claim


@pytest.mark.parametrize("slice_rows", [MIN_SLICE_ROWS.default, 1])
def test_count_overlaps(frame, configure, slice_rows):
    configure({MIN_SLICE_ROWS.setting: slice_rows})
    claims = generate_random_claims(slice_rows)
    expected = []
    for claim_id, resource, start in claims:
        conflicts = find_conflicting_claims(claims, resource, start, SPAN) - {claim_id}
        expected.append(
            (claim_id, resource, start, len(conflicts), min(conflicts, default=None))
        )
    assert bag(count_overlaps(frame(claims, SCHEMA), SPAN)) == bag(expected)


@pytest.mark.parametrize(
    ("claims", "task_rows"),
    [
        pytest.param(generate_random_claims(1), MAX_TASK_ROWS.default, id="random"),
        pytest.param(generate_random_claims(2), 12, id="random in oversized clusters"),
        pytest.param(
            [(n, 0, 6 * n) for n in range(3_000)],
            MAX_TASK_ROWS.default,
            id="long chain",
        ),
        pytest.param(
            [(n, n + offset, 0) for n in range(60) for offset in (0, 1)],
            51,
            id="chain across resources",
        ),
        pytest.param(
            [(1, resource, 0) for resource in range(9)] + [(2, 0, 9), (3, 0, 10)],
            4,
            id="one claim larger than a task",
        ),
        pytest.param([], 1, id="no claims"),
    ],
)
def test_first_come_first_served(frame, configure, claims, task_rows):
    configure({MAX_TASK_ROWS.setting: task_rows})
    resolved_df = first_come_first_served(frame(claims, SCHEMA), SPAN)
    assert bag(resolved_df) == bag(resolve_claims_sequentially(claims, SPAN).items())


def test_only_conflicting_claims_are_resolved_sequentially(frame, monkeypatch):
    grant_spy = Mock(wraps=module._grant_in_turn)
    monkeypatch.setattr(module, "_grant_in_turn", grant_spy)
    claims = [(1, 1, 0), (1, 2, 0), (2, 1, 10), (3, 1, 30), (4, 1, 39), (4, 3, 39)]
    resolved_df = first_come_first_served(frame(claims, SCHEMA), SPAN)
    assert bag(resolved_df) == bag([(1, 1), (2, 2), (3, 3), (4, 3)])
    assert bag(grant_spy.call_args.args[0], "claim", "resource", "at") == bag(
        claims[3:]
    )


def test_resolve_table_conflicts(spark, source_dir):
    tables = read_tables(source_dir)
    visit_times: dict[int, datetime] = {
        row["id"]: row["planned_visit_at"]
        for row in tables["reservation"]
        if row["status"] == "active" and row["planned_visit_at"]
    }
    claims = [
        (link["reservation_id"], link["table_id"], visit_times[link["reservation_id"]])
        for link in tables["reservation_tables"]
        if link["reservation_id"] in visit_times and link["table_id"] is not None
    ]
    winner_by_claim = {key: key for key in visit_times} | resolve_claims_sequentially(
        claims, timedelta(hours=2)
    )
    expected = [
        (key, winner == key, None if winner == key else winner)
        for key, winner in winner_by_claim.items()
    ]
    assert bag(jobs.resolve_table_conflicts(spark, source_dir)) == bag(expected)
