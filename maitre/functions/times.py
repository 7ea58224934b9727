"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, to_date, trunc

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_micros(column: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01.

    ``timestampdiff`` would shift timestamps that fall in a DST gap of the session time zone.
    """
    seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    return expr(f"CAST({seconds} * {SECOND} AS BIGINT)")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in microseconds."""
    return epoch_micros(end_col) - epoch_micros(start_col)


def time_of_day(column: str) -> Column:
    """Return microseconds since midnight."""
    return pmod(epoch_micros(column), lit(DAY))


def time_bucket(micros_col: str, width: int) -> Column:
    """Return the index of a timestamp's ``width``-microsecond bucket. Supports pre-1970 values."""
    return expr(f"({micros_col} - pmod({micros_col}, {width})) DIV {width}")


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_date(column), "month")


def year_code(column: str) -> Column:
    """Return the last two digits of a timestamp's year, so 1924 and 2024 share a code."""
    return expr(f"lpad(CAST(pmod(year({column}), 100) AS STRING), 2, '0')")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` literal, regardless of the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
