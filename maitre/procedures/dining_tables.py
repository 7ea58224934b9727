"""Validate and insert new dining tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.inserts import max_id, with_key_owner
from maitre.operators.scans import plan_even_slices, add_row_numbers
from maitre.procedures.catalog import filter_accepted, build_outcome_column
from maitre.runtime.scratch import materialize


def judge_new_tables(tables: Tables, calls: DataFrame) -> DataFrame:
    """Accept the first call for each new table number and assign it the next sequential id.

    Null table numbers are never treated as duplicates. The seat count is not validated.
    """
    existing_df = tables["restaurant_table"]
    matched_df = with_key_owner(
        calls,
        existing_df,
        ["table_number"],
        "cmd_seq",
        "denial IS NULL",
        ["seats_count"],
    )
    slices = plan_even_slices(calls, "cmd_seq")
    validated_df = slices.prepare(
        matched_df.withColumn(
            "outcome", build_outcome_column({"TABLE_EXISTS": "taken"})
        )
    )
    return materialize(
        add_row_numbers(
            validated_df, ["outcome"], "cmd_seq", into="nth", slices=slices
        ).select(
            "cmd_seq",
            "outcome",
            "table_number",
            when(expr("outcome = 'OK'"), max_id(existing_df) + col("nth")).alias(
                "table_id"
            ),
            expr(
                "CASE WHEN taken THEN holder.seats_count WHEN outcome = 'OK' THEN seats_count END"
            ).alias("stored_seats"),
        )
    )


def record_new_tables(tables: WorkingCopy, verdicts: DataFrame) -> None:
    """Insert the accepted dining tables into ``restaurant_table``."""
    columns = ["table_id AS id", "table_number", "stored_seats AS seats_count"]
    tables.insert("restaurant_table", filter_accepted(verdicts).selectExpr(*columns))
