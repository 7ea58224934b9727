"""Edge case tests for string parsing, key formats and time arithmetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from maitre.functions.keys import (
    is_well_formed,
    key_length,
    number_counter,
    number_year,
)
from maitre.functions.parsing import read_count, read_price, read_timestamp
from maitre.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_micros,
    time_bucket,
    time_of_day,
    year_code,
)
from tests.support.tables import bag

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
LAST_MICROSECOND_BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_999)

CASES = {
    read_count: (
        "string",
        {" +07 ": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
        | dict.fromkeys(["2147483648", "2.0", "４", "4\n", "\t4", " 4", "+", "", None]),
    ),
    read_price: (
        "string",
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "0." + "0" * 60 + "9": 0}
        | {"99999999.994": Decimal("99999999.99")}
        | dict.fromkeys(["99999999.995", "9" * 60, "1e3", ".5", "5.", "4,50", "NaN"]),
    ),
    read_timestamp: (
        "string",
        {
            " 2024-03-10T02:30:00 ": DST_GAP_TIME,
            "1969-12-31 23:59:59.999999": LAST_MICROSECOND_BEFORE_EPOCH,
        }
        | dict.fromkeys(
            ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
        )
        | dict.fromkeys(
            ["2024-01-01", "2024-01-01 10:00:00Z", "2024-01-01 10:00:00.1234567"]
        ),
    ),
    number_year: (
        "string",
        {"БР/24/x": "24"} | dict.fromkeys(["бр/24/1", "БР/2x/1", " БР/24/1"]),
    ),
    number_counter: (
        "string",
        {"БР/24/7": 7, "БР/24/9999999999 note": 9_999_999_999}
        | dict.fromkeys(["БР/24/", "БР/24/+7", "БР/24/7 ", "БР/24/7\n", "БР/24/７"]),
    ),
    is_well_formed: ("string", {"БР/24/0000000001": True, "БР/24/0000000001\n": False}),
    key_length: ("string", {" ab  ": 3, "ab ": 3, "ё🍲": 3, "   ": 0, None: None}),
    epoch_micros: (
        "timestamp_ntz",
        {LAST_MICROSECOND_BEFORE_EPOCH: -1, DST_GAP_TIME: 1_710_037_800_000_000},
    ),
    time_of_day: (
        "timestamp_ntz",
        {LAST_MICROSECOND_BEFORE_EPOCH: DAY - 1, DST_GAP_TIME: 2 * HOUR + 30 * MINUTE},
    ),
    year_code: (
        "timestamp_ntz",
        {datetime(2005, 1, 1): "05", datetime(1924, 12, 31): "24"},
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(frame, function):
    data_type, expected = CASES[function]
    input_df = frame(zip(expected), f"given {data_type}")
    assert bag(input_df.select("given", function("given").alias("result"))) == bag(
        expected.items()
    )


def test_time_buckets_have_equal_width_across_zero(frame):
    expected_buckets = {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1}
    times_df = frame(zip(expected_buckets), "at bigint")
    assert bag(times_df.withColumn("slot", time_bucket("at", 10))) == bag(
        expected_buckets.items()
    )
