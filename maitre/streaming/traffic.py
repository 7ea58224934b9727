"""Monitors calls per procedure in sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr, lit, window

from maitre.access.policy import RESTAURANT_POLICY, Policy
from maitre.access.privileges import get_executable_procedures, expand_grants
from maitre.operators.changes import WorkingCopy
from maitre.runtime.session import clone_session
from maitre.sources.warehouse import Warehouse, open_tables
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream

CALL_TRAFFIC = "call_traffic"
WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"
# The state grows by only four rows per procedure per hour, regardless of call volume.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def build_call_traffic_stream(
    calls: DataFrame, warehouse: Warehouse, policy: Policy = RESTAURANT_POLICY
) -> PublishingStream:
    """Count total and denied (no execute grant) calls per ``sent_at`` window and procedure."""
    execute_grants = get_executable_procedures(
        expand_grants(warehouse.spark, policy)
    ).withColumn("may", lit(True))
    counts = (
        calls.filter("sent_at IS NOT NULL")
        # Safe to broadcast: at most one row per role and procedure in the policy.
        .join(broadcast(execute_grants), ["role_name", "op"], "left")
        .groupBy(window("sent_at", WINDOW_DURATION, SLIDE_DURATION), "op")
        .agg(count("*").alias("calls"), expr("count_if(may IS NULL) AS denied"))
        .selectExpr("window.start AS window_start", "op", "calls", "denied")
    )
    return PublishingStream(CALL_TRAFFIC, counts, warehouse, _upsert_counts)


def stream_call_traffic(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Count available calls in one-hour windows sliding every 15 minutes and return all windows."""
    warehouse = Warehouse(
        clone_session(spark, _STATE_PARTITION_SETTINGS), source_dir, output_dir
    )
    for calls in iter_stream_sources(warehouse, "call_log", arrivals_dir):
        build_call_traffic_stream(calls, warehouse).catch_up()
    return open_tables(spark, warehouse.folder)[CALL_TRAFFIC]


def _upsert_counts(tables: WorkingCopy, counts: DataFrame) -> None:
    tables.upsert(CALL_TRAFFIC, counts, ["window_start", "op"])
