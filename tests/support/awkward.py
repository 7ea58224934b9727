"""Generates a small random database covering the edge cases that the schemas allow.

Keys are null, blank, duplicated or skewed; ids are negative or exceed 32 bits; prices are negative
or at the limit; and timestamps fall on rule boundaries, before 1970 or in a daylight-saving gap.
All names, passport numbers and card numbers are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from maitre.loads.feed import KEY_FIELDS
from maitre.procedures.catalog import ADD_ORDER_LINE, BOOK_RESERVATION, PROCEDURES
from maitre.runtime.limits import MAX_FOLD_ROWS, MIN_SLICE_ROWS
from tests.support.tables import Rows

# Thresholds low enough for this small dataset to exercise the hot-key code paths.
LOW_LIMITS = {MIN_SLICE_ROWS.setting: 1, MAX_FOLD_ROWS.setting: 40}

_EVENINGS = [
    datetime(2024, 3, 9, 21),
    datetime(2024, 3, 10, 21),
    datetime(2024, 3, 31, 21),
    datetime(2024, 12, 31, 21),
    datetime(2021, 6, 1, 21),
    datetime(2022, 6, 1, 21),
    datetime(1969, 12, 31, 21),
    datetime(1924, 3, 9, 21),
]
_PRICES = [
    "8.50",
    "8.50",
    "120.00",
    "0.00",
    "-3.25",
    "30000000.00",
    "-45000000.00",
    "99999999.99",
]
_ROLES = (
    ["restaurant_admin"] * 4
    + ["restaurant_manager"] * 3
    + ["restaurant_waiter", "ADMIN"]
)


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = random.Random(seed)

    def pick(values, null_rate=0.06):
        """Return a random value or null, skewed toward the first value."""
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def sample_ids(count):
        return rng.sample([*range(-3, count), *range(2**40, 2**40 + count // 2)], count)

    def make_names(prefix, count):
        edge_cases = [
            "",
            f"{prefix}1 ",
            f"{prefix}1".upper(),
            f"{prefix}1\n",
            f'{prefix}"ё🍲',
            prefix * 60,
        ]
        return (
            [f"{prefix}{number}" for number in range(count)]
            + edge_cases
            + [prefix + " " * 120]
        )

    def pick_timestamp(null_rate=0.06):
        evening = pick(_EVENINGS, null_rate)
        offset = timedelta(
            minutes=15 * rng.randrange(28), microseconds=rng.choice([0, 0, 0, 1])
        )
        return evening and evening + offset

    def pick_price():
        return (text := pick(_PRICES)) and Decimal(text)

    def pick_count():
        return pick([1, 2, 2, 3, 4, 4, 0, -1, 2**31 - 1])

    client_ids = sample_ids(40)
    waiter_ids = sample_ids(12)
    table_ids = sample_ids(12)
    dish_ids = sample_ids(24)
    ingredient_ids = sample_ids(24)
    order_ids = sample_ids(120)
    reservation_ids = sample_ids(160)
    client_codes = [*make_names("код", 30), "IvanovII", "Client_5"]
    full_names = make_names("имя", 8)
    table_numbers = make_names("д", 14)
    dish_names = make_names("суп", 16)
    ingredient_names = make_names("лук", 21)
    order_numbers = [*make_names("зкз", 30), "ЗКЗ-000000007-23", "ЗКЗ-109951162-23"]
    stored_numbers = [f"БР/24/{counter:010d}" for counter in range(0, 60, 2)]
    stored_numbers += [
        "БР/21/2147483644",
        "БР/22/тел",
        "БР/22/",
        "БР/24/7",
        "БР/24/0000000009 x",
    ]
    stored_numbers += [
        "бр/24/0000000099",
        "БР/2x/1",
        "",
        "БР/24/0000000012\n",
        "БР/20/9999999999",
    ]
    requested_numbers = stored_numbers + [
        f"БР/24/{counter:010d}" for counter in range(55, 80)
    ]
    document_numbers = [f"X{number}" for number in range(40)] + [" X1 ", "x1", " ", ""]
    unknown_id = [-99]

    return {
        "restaurant_client": [
            (
                key,
                pick(client_codes, 0.2),
                pick(full_names),
                rng.choice(document_numbers),
                pick(document_numbers, 0.5),
            )
            for key in client_ids
        ],
        "waiter": [(key, pick(full_names)) for key in waiter_ids],
        "restaurant_table": [
            (key, pick(table_numbers), pick([4, 2, 0])) for key in table_ids
        ],
        "menu": [(key, pick(dish_names), pick_price()) for key in dish_ids],
        "ingredient": list(
            zip(ingredient_ids, rng.sample(ingredient_names, len(ingredient_ids)))
        )
        + list(zip([*range(-60, -30), *range(100, 130)], ingredient_names[:12] * 5)),
        "menu_ingredient": [
            (pick(dish_ids + unknown_id, 0), pick(ingredient_ids[:10], 0))
            for _ in range(40)
        ],
        "restaurant_order": [
            (
                key,
                pick(client_ids + unknown_id),
                pick(waiter_ids + unknown_id),
                pick_timestamp(),
                pick_price(),
                pick(order_numbers, 0.2),
            )
            for key in order_ids
        ],
        "order_items": [
            (
                pick(order_ids + unknown_id),
                pick(dish_ids[:9] + unknown_id),
                pick_count(),
                pick_price(),
            )
            for _ in range(120)
        ]
        + [
            (pick(order_ids), pick(dish_ids[:9]), 1, Decimal("8.50"))
            for _ in range(400)
        ],
        "reservation": [
            (
                key,
                pick(stored_numbers),
                pick(client_ids + unknown_id),
                pick_timestamp(),
                pick_timestamp(),
                pick_count(),
                pick(["active", "cancelled", "cancelled", "ACTIVE"]),
                pick_timestamp(),
            )
            for key in reservation_ids
        ],
        "reservation_tables": [
            (
                pick(reservation_ids + [max(reservation_ids) + 1]),
                pick(table_ids[:5] + unknown_id),
            )
            for _ in range(320)
        ],
        # Calls and feed lines populate every column, including those their op or kind does not use.
        "call_log": [
            {
                "cmd_seq": cmd_seq,
                "op": pick(
                    [
                        ADD_ORDER_LINE,
                        BOOK_RESERVATION,
                        BOOK_RESERVATION,
                        *PROCEDURES,
                        "order_close",
                    ],
                    0,
                ),
                "role_name": pick(_ROLES),
                "sent_at": pick_timestamp(),
                "table_number": pick(table_numbers),
                "seats_count": pick_count(),
                "created_at": pick_timestamp(),
                "client_code": pick(client_codes),
                "planned_visit_at": pick_timestamp(),
                "guests_count": pick_count(),
                "ingredient_name": pick(ingredient_names),
                "menu_name": pick(dish_names),
                "order_number": pick(order_numbers),
                "quantity": pick_count(),
                "reservation_number": pick(requested_numbers),
                "cancelled_at": pick_timestamp(),
                "serve_time": pick([hour * 3_600_000_000 for hour in (23, 0, 2, 21)]),
            }
            for cmd_seq in sample_ids(1500)
        ],
        "load_feed": [
            {
                "line_id": line_id,
                "kind": rng.choice([*KEY_FIELDS, "open_order", "Client"]),
                "role_name": pick(_ROLES),
                "sent_at": pick(
                    ["2024-03-10 02:30:00", " 2024-03-10T02:30:00.25", "2024-02-30"]
                ),
                "client_code": pick(client_codes),
                "full_name": pick(full_names),
                "passport": pick(document_numbers),
                "card_number": pick(document_numbers),
                "waiter_name": pick(full_names[::-1]),
                "table_number": pick(table_numbers),
                "seats_count": pick(
                    ["4", " +02 ", "-1", "2.5", "４", "", "2147483648", "4\n"]
                ),
                "menu_name": pick(dish_names),
                "price": pick(
                    ["8.5", "8.495", "-0.005", "99999999.994", "99999999.995", "1e2"]
                ),
                "ingredient_name": pick(ingredient_names),
                "order_number": pick(order_numbers + make_names("новый", 20)),
            }
            for line_id in sample_ids(400)
        ],
    }
