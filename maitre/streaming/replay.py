"""Applies procedure calls as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from maitre.procedures.jobs import read_call_results
from maitre.procedures.replay import apply_calls, partition_by_procedure
from maitre.sources.warehouse import Warehouse
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream


def build_call_replay_stream(
    calls: DataFrame, warehouse: Warehouse
) -> PublishingStream:
    """Apply each micro-batch of calls on top of the previous one and log the results.

    Micro-batches must arrive in ``cmd_seq`` order, but rows within one may be unordered. Counters
    and totals are read from the tables, so the stream itself is stateless.
    """
    return PublishingStream(
        "call_replay",
        calls,
        warehouse,
        apply_calls,
        save=_materialize_deduplicated_calls,
    )


def stream_replay_calls(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Apply available calls in micro-batches and return the same results as a batch replay."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    for calls in iter_stream_sources(warehouse, "call_log", arrivals_dir, "cmd_seq"):
        build_call_replay_stream(calls, warehouse).catch_up()
    return read_call_results(warehouse)


def _materialize_deduplicated_calls(batch: DataFrame, spark: SparkSession) -> DataFrame:
    calls = partition_by_procedure(batch, spark)
    # A file uploaded twice can cause duplicates within a micro-batch. Checking cmd_seq is enough.
    if not calls.groupBy("cmd_seq").count().filter("count > 1").isEmpty():
        calls = partition_by_procedure(batch.dropDuplicates(["cmd_seq"]), spark)
    return calls
