"""Validate and apply bookings, cancellations and pre-orders.

A dining table or reservation created within the current batch has the creating call's ``cmd_seq``
in ``made_by`` and is not visible to earlier calls. For existing rows, ``made_by`` is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, max_by, when

from maitre.functions.keys import COUNTER_LIMIT, reservation_number
from maitre.functions.rules import first_violation
from maitre.functions.times import time_of_day, year_code
from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.inserts import max_id
from maitre.operators.joins import look_up, deduplicate_by_key, union_all
from maitre.operators.scans import plan_even_slices, add_row_numbers
from maitre.procedures import catalog
from maitre.procedures.catalog import (
    filter_accepted,
    nullify_unless,
    build_outcome_column,
)
from maitre.runtime.scratch import materialize
from maitre.views import clients_by_code, dishes_by_name, year_counters

_BOOKING_COLUMNS = [
    "cmd_seq",
    "client_id",
    "table_id",
    "created_at",
    "planned_visit_at",
    "guests_count",
]


def validate_bookings(
    tables: Tables, calls: DataFrame, new_tables_df: DataFrame | None
) -> DataFrame:
    """Validate booking calls and assign sequential ids and per-year numbers to accepted ones.

    Each year's counter continues from its highest stored number. Bookings for a year fail with
    ERR_BAD_SEQUENCE if a stored counter cannot be parsed or the sequence is exhausted. A call with
    a null creation time has no year and gets no number. Double bookings are not checked.
    """
    slices = plan_even_slices(calls, "cmd_seq")
    prechecked_df = slices.prepare(_precheck_bookings(tables, calls, new_tables_df))
    counter = expr("coalesce(last_counter, 0) + nth_of_year")
    is_exhausted = col("year_code").isNotNull() & (counter > COUNTER_LIMIT)
    validated_df = add_row_numbers(
        prechecked_df,
        ["year_code"],
        "cmd_seq",
        into="nth_of_year",
        counted="refusal IS NULL AND denial IS NULL",
        slices=slices,
    ).withColumn(
        "outcome",
        coalesce("refusal", build_outcome_column({"ERR_BAD_SEQUENCE": is_exhausted})),
    )

    is_ok = expr("outcome = 'OK'")
    return materialize(
        add_row_numbers(
            validated_df, ["outcome"], "cmd_seq", into="nth", slices=slices
        ).select(
            *_BOOKING_COLUMNS,
            "outcome",
            when(is_ok, max_id(tables["reservation"]) + col("nth")).alias(
                "reservation_id"
            ),
            when(is_ok, reservation_number("year_code", counter)).alias(
                "reservation_number"
            ),
        )
    )


def record_bookings(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Insert each accepted booking as an active reservation linked to its dining table."""
    accepted_df = filter_accepted(verdicts)
    reservations_df = accepted_df.selectExpr(
        "reservation_id AS id",
        "reservation_number",
        "client_id",
        "created_at",
        "planned_visit_at",
        "guests_count",
        "'active' AS status",
        "CAST(NULL AS TIMESTAMP_NTZ) AS cancelled_at",
    )
    tables.insert("reservation", reservations_df)
    tables.insert(
        "reservation_tables", accepted_df.select("reservation_id", "table_id")
    )


def judge_cancellations(
    tables: Tables, calls: DataFrame, bookings: DataFrame | None
) -> DataFrame:
    """Accept cancellations made at least 24 hours before the visit, regardless of status.

    A reservation with a null visit time is treated as not found.
    """
    rules = {
        "RESERVATION_NOT_FOUND": "planned_visit_at IS NULL OR made_by > cmd_seq",
        "CANCEL_TOO_LATE": catalog.CANCEL_TOO_LATE,
    }
    return materialize(
        look_up(calls, reservation_number=_reservations_by_number(tables, bookings))
        .withColumn("outcome", build_outcome_column(rules))
        .withColumns(
            nullify_unless("outcome != 'RESERVATION_NOT_FOUND'", "reservation_id")
        )
        .select(
            "cmd_seq", "outcome", "reservation_id", "reservation_number", "cancelled_at"
        )
    )


def record_cancellations(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Cancel all rows matching an accepted number, using the latest call's time even if null."""
    updates_df = (
        filter_accepted(verdicts)
        .groupBy("reservation_number")
        .agg(max_by("cancelled_at", "cmd_seq").alias("cancelled_at"))
        .withColumn("status", lit("cancelled"))
    )
    tables.update("reservation", updates_df, "reservation_number")


def judge_preorders(
    tables: Tables, calls: DataFrame, bookings: DataFrame | None
) -> DataFrame:
    """Accept pre-orders served at or after the visit's time of day, even for cancelled bookings."""
    rules = {
        "RESERVATION_NOT_FOUND": "reservation_id IS NULL OR made_by > cmd_seq",
        "DISH_NOT_FOUND": "menu_id IS NULL",
        "QUANTITY_BELOW_ONE": "quantity < 1",
        "SERVE_BEFORE_VISIT": col("serve_time") < time_of_day("planned_visit_at"),
    }
    result_columns = catalog.PROCEDURES[catalog.ADD_PREORDER].results
    reservations_df = _reservations_by_number(tables, bookings)
    return materialize(
        look_up(
            calls, reservation_number=reservations_df, menu_name=dishes_by_name(tables)
        )
        .select(
            "cmd_seq", build_outcome_column(rules).alias("outcome"), *result_columns
        )
        .withColumns(nullify_unless("outcome = 'OK'", *result_columns))
    )


def record_preorders(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Insert the accepted pre-orders into ``reservation_items``."""
    tables.insert(
        "reservation_items", filter_accepted(verdicts).drop("cmd_seq", "outcome")
    )


def _precheck_bookings(
    tables: Tables, calls: DataFrame, new_tables_df: DataFrame | None
) -> DataFrame:
    """Add each call's stored year counter and any ``refusal`` that is independent of numbering."""
    rules = {
        "CLIENT_NOT_FOUND": "client_id IS NULL",
        "TABLE_NOT_FOUND": "table_id IS NULL OR made_by > cmd_seq",
        "GUESTS_BELOW_ONE": catalog.GUESTS_BELOW_ONE,
        "OVER_CAPACITY": catalog.OVER_CAPACITY,
        "VISIT_BEFORE_CREATION": catalog.VISIT_BEFORE_CREATION,
        "ERR_BAD_SEQUENCE": "bad_numbers > 0",
    }
    dining_tables_df = _tables_by_number(tables, new_tables_df)
    return (
        look_up(
            calls, client_code=clients_by_code(tables), table_number=dining_tables_df
        )
        .withColumn("year_code", year_code("created_at"))
        # Safe to broadcast: there are at most 100 year codes.
        .join(broadcast(year_counters(tables["reservation"])), "year_code", "left")
        .withColumn("refusal", first_violation(rules))
        .select(*_BOOKING_COLUMNS, "denial", "year_code", "last_counter", "refusal")
    )


def _tables_by_number(tables: Tables, new_tables_df: DataFrame | None) -> DataFrame:
    existing_df = deduplicate_by_key(
        tables["restaurant_table"],
        "table_number",
        table_id="id",
        stored_seats="seats_count",
    )
    return _union_accepted_rows(existing_df, new_tables_df).withColumnRenamed(
        "stored_seats", "capacity"
    )


def _reservations_by_number(tables: Tables, bookings: DataFrame | None) -> DataFrame:
    existing_df = deduplicate_by_key(
        tables["reservation"],
        "reservation_number",
        reservation_id="id",
        planned_visit_at="planned_visit_at",
    )
    return _union_accepted_rows(existing_df, bookings)


def _union_accepted_rows(
    existing_df: DataFrame, verdicts: DataFrame | None
) -> DataFrame:
    """Union existing and accepted rows. Keys stay unique because accepted calls never reuse one."""
    if verdicts is None:
        return existing_df.withColumn("made_by", lit(None).cast("bigint"))
    return union_all(
        [
            existing_df,
            filter_accepted(verdicts).selectExpr(
                *existing_df.columns, "cmd_seq AS made_by"
            ),
        ]
    )
