"""Reports on the call log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from maitre.functions.money import line_amount, money_sum
from maitre.functions.times import SECOND, epoch_micros
from maitre.operators.changes import WorkingCopy
from maitre.operators.scans import scan
from maitre.procedures.catalog import (
    ADD_ORDER_LINE,
    BOOK_RESERVATION,
    ADD_PREORDER,
    filter_accepted,
    get_argument_columns,
)
from maitre.procedures.outcomes import OUTCOME_LOG
from maitre.procedures.replay import apply_calls, validate_calls
from maitre.sources.warehouse import open_tables

# Procedures that insert duplicate rows when retried.
NON_IDEMPOTENT_PROCEDURES = (BOOK_RESERVATION, ADD_ORDER_LINE, ADD_PREORDER)
RETRY_WINDOW = 120 * SECOND


def repeated_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely retries: calls sent within two minutes of the previous identical call."""
    return _find_retries(
        open_tables(spark, source_dir)["call_log"], NON_IDEMPOTENT_PROCEDURES
    )


def retry_overcharges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order's overcharge from accepted retries, for refunds. Nothing is published."""
    tables = open_tables(spark, source_dir)
    calls = tables["call_log"]
    accepted_lines = filter_accepted(
        validate_calls(tables, calls, [ADD_ORDER_LINE])[ADD_ORDER_LINE]
    )
    return (
        accepted_lines.join(
            _find_retries(calls, [ADD_ORDER_LINE]), "cmd_seq", "left_semi"
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("retried_lines"),
            money_sum(line_amount()).alias("overcharge"),
        )
    )


def daily_call_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute outcome counts and shares per procedure and sent date. Nothing is published."""
    tables = WorkingCopy(open_tables(spark, source_dir))
    calls = tables["call_log"]
    apply_calls(tables, calls)
    daily_total = F.sum("calls").over(Window.partitionBy("sent_date", "op"))
    return (
        calls.selectExpr("cmd_seq", "to_date(sent_at) AS sent_date")
        .join(tables[OUTCOME_LOG], "cmd_seq")
        .groupBy("sent_date", "op", "outcome")
        .agg(count("*").alias("calls"))
        .withColumn("share", col("calls") / daily_total)
    )


def _find_retries(calls: DataFrame, procedures: Collection[str]) -> DataFrame:
    argument_columns = get_argument_columns(procedures)
    procedure_calls = calls.filter(col("op").isin(*procedures)).withColumns(
        {**argument_columns, "sent": epoch_micros("sent_at")}
    )
    previous_call_agg = {"previous": (F.max, struct("cmd_seq", "sent"))}
    return (
        scan(
            procedure_calls,
            ["op", *argument_columns],
            "cmd_seq",
            before=previous_call_agg,
        )
        .withColumn("gap_micros", expr("sent - previous.sent"))
        .filter(f"abs(gap_micros) <= {RETRY_WINDOW}")
        .selectExpr("cmd_seq", "op", "previous.cmd_seq AS previous_seq", "gap_micros")
    )
