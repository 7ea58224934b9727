"""Tests that bounded running totals match a sequential reference implementation."""

import math
import random
from decimal import Decimal
from unittest.mock import Mock

import pytest

from maitre.operators import bounded_totals as module
from maitre.operators.bounded_totals import compute_bounded_totals
from maitre.runtime.limits import MAX_FOLD_ROWS, MIN_SLICE_ROWS
from tests.support.tables import bag

LIMIT = Decimal(100)
SCHEMA = "account bigint, place bigint, amount decimal(38,2), opening decimal(38,2)"


def assert_bounded_totals(frame, accounts: list[tuple[int, list[int]]]) -> None:
    rows, expected = [], []
    for account, (opening_balance, amounts) in enumerate(accounts):
        balance = opening_balance
        for position, amount in enumerate(amounts):
            within_limit = abs(balance + amount) <= LIMIT
            balance += amount if within_limit else 0
            rows.append((account, position, Decimal(amount), Decimal(opening_balance)))
            expected.append(
                (account, position, amount, balance if within_limit else None)
            )
    assert bag(
        compute_bounded_totals(frame(rows, SCHEMA), "account", "place", LIMIT)
    ) == bag(expected)


def test_boundary_values_and_out_of_range_opening_balances(frame):
    at_limit = (0, [100, 0, 1, -200, -1])
    resumes_after_rejection = (0, [60, 60, 40, -1, 2, 1])
    assert_bounded_totals(
        frame,
        [
            at_limit,
            resumes_after_rejection,
            (150, [0, 1, -49, -50, 1]),
            (-500, [399, 601, 400]),
            (0, []),
        ],
    )


def test_empty_input(frame):
    assert_bounded_totals(frame, [])


@pytest.mark.parametrize("lowest_amount", [0, -90])
def test_large_account_totals_across_multiple_passes(frame, configure, lowest_amount):
    configure({MAX_FOLD_ROWS.setting: 25, MIN_SLICE_ROWS.setting: 1})
    rng = random.Random(lowest_amount)
    lengths = [100, *(rng.randrange(1, 12) for _ in range(20))]
    amounts = [
        [rng.randint(lowest_amount, 90) for _ in range(length)] for length in lengths
    ]
    assert_bounded_totals(
        frame, [(rng.randint(-120, 120), series) for series in amounts]
    )


def test_long_sequences_of_mixed_sign_amounts(frame):
    rng = random.Random(1)
    assert_bounded_totals(
        frame,
        [
            (0, [rng.randint(-90, 90) for _ in range(size)])
            for size in (256, 257, 5_000)
        ],
    )


def test_pass_count_is_logarithmic_in_limit(frame, configure, monkeypatch):
    configure({MAX_FOLD_ROWS.setting: 1})
    scan_spy = Mock(wraps=module.scan)
    monkeypatch.setattr(module, "scan", scan_spy)
    # Every second amount overshoots the limit by one, forcing a naive running sum to restart.
    assert_bounded_totals(
        frame,
        [(0, [amount for headroom in range(100, 0, -1) for amount in (1, headroom)])],
    )
    assert scan_spy.call_count <= math.log2(LIMIT) + 1


def test_later_passes_use_bounded_lookahead(frame, configure, monkeypatch):
    configure({MAX_FOLD_ROWS.setting: 100})
    scan_spy = Mock(wraps=module.scan)
    monkeypatch.setattr(module, "scan", scan_spy)
    assert_bounded_totals(
        frame, [(0, [90, 90, -90, -90, -90] * 160), (0, [90, -90] * 120)]
    )
    first_count, *later_counts = (
        call.args[0].filter("account = 0").count() for call in scan_spy.call_args_list
    )
    assert first_count == 800 and len(later_counts) == 7 and max(later_counts) < 4 * 100
