"""Strict parsers for raw strings. They trim surrounding spaces and return null for invalid input.

A plain cast would also accept formats such as ``1e3``, ``.5`` or a date without a time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from maitre.functions.money import MONEY_TYPE

_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def read_count(column: str) -> Column:
    """Parse an optionally signed integer that fits in an int."""
    return _read(column, _INTEGER, "int")


def read_price(column: str) -> Column:
    """Parse a plain decimal that fits in ``MONEY_TYPE`` after rounding half away from zero."""
    return _read(column, rf"{_INTEGER}(\.[0-9]+)?", MONEY_TYPE)


def read_timestamp(column: str) -> Column:
    """Parse a valid date and time separated by a space or ``T``, with up to six fractional digits."""
    return _read(column, f"{_DATE}[ T]{_TIME}", "timestamp_ntz")


def _read(column: str, pattern: str, data_type: str) -> Column:
    trimmed = trim(column)
    return when(trimmed.rlike(rf"^{pattern}\z"), trimmed.try_cast(data_type))
