"""Warns the kitchen when a cancellation is requested soon after a pre-order.

Calls may arrive out of order and arbitrarily late, so none can be evicted. They are stored in a
table rather than in stream-stream join state, which lets each micro-batch use a skew-aware batch join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from maitre.functions.times import DAY, epoch_micros, time_bucket
from maitre.operators.changes import WorkingCopy
from maitre.operators.joins import skew_join, filter_to_batch_range
from maitre.procedures.catalog import CANCEL_RESERVATION, ADD_PREORDER
from maitre.sources.warehouse import Warehouse
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream

WARNINGS = "preorder_warnings"
WATCHED_CALLS = "preorder_watched_calls"
WARNING_WINDOW = 7 * DAY


def build_preorder_warnings_stream(
    calls: DataFrame, warehouse: Warehouse
) -> PublishingStream:
    """Append a warning per pre-order and cancellation of its reservation sent up to 7 days later."""
    watched_calls = (
        calls.filter(f"op IN ('{ADD_PREORDER}', '{CANCEL_RESERVATION}')")
        .filter("reservation_number != '' AND sent_at IS NOT NULL")
        .withColumn("sent", epoch_micros("sent_at"))
        .select("cmd_seq", "op", "reservation_number", "sent", "menu_name", "quantity")
    )
    return PublishingStream(WARNINGS, watched_calls, warehouse, _append_warnings)


def stream_cancelled_preorders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Match available pre-orders to cancellations in the warning window; return all warnings."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    for calls in iter_stream_sources(warehouse, "call_log", arrivals_dir):
        build_preorder_warnings_stream(calls, warehouse).catch_up()
    return warehouse[WARNINGS]


def _append_warnings(tables: WorkingCopy, new: DataFrame) -> None:
    """Emit each warning in the micro-batch where the second of its two calls arrives."""
    history = new.limit(0)
    if WATCHED_CALLS in tables:
        history = filter_to_batch_range(
            tables[WATCHED_CALLS], new, "sent", margin=WARNING_WINDOW
        )
    tables.insert(
        WARNINGS,
        _join_preorders_to_cancellations(history, new).unionByName(
            _join_preorders_to_cancellations(new, history.unionByName(new))
        ),
    )
    tables.insert(WATCHED_CALLS, new)


def _join_preorders_to_cancellations(
    preorder_source: DataFrame, cancellation_source: DataFrame
) -> DataFrame:
    bucket = time_bucket("sent", WARNING_WINDOW)
    preorders = preorder_source.filter(f"op = '{ADD_PREORDER}'").withColumn(
        "slot", bucket
    )
    cancellations = cancellation_source.filter(f"op = '{CANCEL_RESERVATION}'").select(
        col("cmd_seq").alias("cancel_seq"),
        "reservation_number",
        col("sent").alias("cancel_sent"),
        explode(array(bucket - 1, bucket)).alias("slot"),
    )
    return (
        skew_join(preorders, cancellations, ["reservation_number", "slot"], "inner")
        .filter(f"cancel_sent - sent BETWEEN 0 AND {WARNING_WINDOW}")
        .selectExpr(
            "cmd_seq AS preorder_seq",
            "cancel_seq",
            "reservation_number",
            "menu_name",
            "quantity",
        )
    )
