"""Sessionizes each order's add-item calls as they arrive.

Built-in session windows need a watermark, which would drop late calls. The sessions table serves as
the state instead: each micro-batch is merged with the stored sessions of its orders, so a late call
can merge two existing sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from maitre.operators.changes import WorkingCopy, partition_by_range
from maitre.procedures.catalog import ADD_ORDER_LINE
from maitre.sources.warehouse import Warehouse
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream

ORDER_SESSIONS = "order_sessions"
# An inactivity gap longer than this starts a new session.
SESSION_GAP = "15 minutes"


def build_order_sessions_stream(
    calls: DataFrame, warehouse: Warehouse
) -> PublishingStream:
    """Maintain ``order_sessions``, including open sessions. Calls may arrive in any order."""
    add_item_calls = calls.filter(
        f"op = '{ADD_ORDER_LINE}' AND order_number IS NOT NULL AND sent_at IS NOT NULL"
    ).select("order_number", "sent_at", "quantity")
    return PublishingStream(
        ORDER_SESSIONS, add_item_calls, warehouse, _merge_batch, condense=_pieces
    )


def stream_order_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Sessionize available add-item calls; return session time ranges and call and portion counts."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    for calls in iter_stream_sources(warehouse, "call_log", arrivals_dir):
        build_order_sessions_stream(calls, warehouse).catch_up()
    return warehouse[ORDER_SESSIONS]


def _pieces(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls into partial sessions using tumbling windows of ``SESSION_GAP``.

    Calls in the same window always share a session, so even a hot key produces few rows.
    """
    return (
        calls.groupBy("order_number", window("sent_at", SESSION_GAP))
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("calls"),
            expr("sum(IF(quantity >= 1, quantity, 0)) AS portions"),
        )
        .drop("window")
    )


def _merge_batch(tables: WorkingCopy, pieces: DataFrame) -> None:
    if ORDER_SESSIONS not in tables:
        tables.put(
            ORDER_SESSIONS,
            _merge_partial_sessions(partition_by_range(pieces, "order_number")),
        )
        return
    existing_sessions = tables.take(
        ORDER_SESSIONS, pieces.select("order_number").distinct()
    )
    tables.insert(
        ORDER_SESSIONS, _merge_partial_sessions(pieces.unionByName(existing_sessions))
    )


def _merge_partial_sessions(pieces: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_number").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") > max_previous_end + expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        pieces.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(order_window))
        .groupBy("order_number", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("portions").alias("portions"),
        )
        .drop("session")
    )
