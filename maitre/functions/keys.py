"""Business key formats: client codes, order numbers and reservation numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    rtrim,
    substring,
    when,
)

# Client codes: two ids have fixed codes; all others use the prefix followed by the id.
FIXED_CLIENT_CODES = {1: "IvanovII", 2: "PetrovAA"}
CLIENT_CODE_PREFIX = "Client_"

# Order numbers: prefix, zero-padded id and a constant suffix, which is not the order's year.
ORDER_PREFIX = "ЗКЗ-"
ORDER_DIGITS = 9
ORDER_SUFFIX = "-23"

# Reservation numbers: prefix, two-digit year, a slash and a zero-padded 32-bit counter.
RESERVATION_PREFIX = "БР/"
COUNTER_DIGITS = 10
COUNTER_LIMIT = 2_147_483_647

_YEAR_PATTERN = f"^{RESERVATION_PREFIX}([0-9]{{2}})/"
_COUNTER_START = len(f"{RESERVATION_PREFIX}YY/") + 1


def default_client_code(client_id: str) -> Column:
    """Build the default code for a client registered without one."""
    code = concat(lit(CLIENT_CODE_PREFIX), col(client_id).cast("string"))
    for fixed_id, fixed_code in FIXED_CLIENT_CODES.items():
        code = when(col(client_id) == fixed_id, fixed_code).otherwise(code)
    return code


def default_order_number(order_id: str) -> Column:
    """Build the number for an order stored without one. Long ids are truncated and may collide."""
    digits = lpad(col(order_id).cast("string"), ORDER_DIGITS, "0")
    return concat(lit(ORDER_PREFIX), digits, lit(ORDER_SUFFIX))


def reservation_number(year_code: str, counter: Column) -> Column:
    """Build a reservation number from a year code and a counter, or null if either is null."""
    digits = lpad(counter.cast("string"), COUNTER_DIGITS, "0")
    return concat(lit(RESERVATION_PREFIX), year_code, lit("/"), digits)


def number_year(number: str) -> Column:
    """Extract the year code from a reservation number, or null if the prefix does not match."""
    return nullif(regexp_extract(number, _YEAR_PATTERN, 1), lit(""))


def number_counter(number: str) -> Column:
    """Extract the counter from a reservation number, or null if that segment is not all digits."""
    digits = substring(number, _COUNTER_START, COUNTER_DIGITS)
    return when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def is_well_formed(number: str) -> Column:
    """Check whether a reservation number exactly matches the format generated at booking."""
    return col(number).rlike(rf"{_YEAR_PATTERN}[0-9]{{{COUNTER_DIGITS}}}\z")


def key_length(key: str) -> Column:
    """Return the length used for column length constraints, which excludes trailing spaces."""
    return length(rtrim(key))
