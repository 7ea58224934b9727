"""Reports on the per-year sequences of reservation numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from maitre.functions.keys import COUNTER_LIMIT, reservation_number
from maitre.functions.times import year_code
from maitre.operators.scans import find_missing_ranges
from maitre.procedures.catalog import BOOK_RESERVATION
from maitre.sources.warehouse import open_tables
from maitre.views import reservation_counters, year_counters


def next_reservation_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last counter and next reservation number for each stored or requested year.

    The next number is null if the year has an unparseable counter or its sequence is exhausted.
    """
    tables = open_tables(spark, source_dir)
    requested_years = (
        tables["call_log"]
        .filter(f"op = '{BOOK_RESERVATION}' AND created_at IS NOT NULL")
        .select(year_code("created_at").alias("year_code"))
        .distinct()
    )
    has_next_number = expr(f"bad_numbers = 0 AND last_counter < {COUNTER_LIMIT}")
    next_number = reservation_number("year_code", col("last_counter") + 1)
    return (
        year_counters(tables["reservation"])
        .join(requested_years, "year_code", "full")
        .fillna(0)
        .withColumn("next_number", when(has_next_number, next_number))
    )


def reservation_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ranges of missing counters below each year's maximum.

    Booking never skips or backfills a counter, so a gap indicates a lost or modified reservation.
    """
    counters = reservation_counters(open_tables(spark, source_dir)["reservation"])
    gaps = find_missing_ranges(counters, ["year_code"], "counter")
    return gaps.withColumn("missing", expr("gap_end - gap_start + 1"))
