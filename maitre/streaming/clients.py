"""Registers clients as feed lines arrive."""

from pyspark.sql import DataFrame, SparkSession

from maitre.loads.loader import apply_feed
from maitre.operators.changes import WorkingCopy
from maitre.procedures.catalog import filter_accepted
from maitre.sources.warehouse import Warehouse
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream

REGISTRATIONS = "client_registrations"


def build_client_load_stream(feed: DataFrame, warehouse: Warehouse) -> PublishingStream:
    """Insert each new client code once and record its source line in ``client_registrations``.

    Micro-batches must arrive in ``line_id`` order. Codes are deduplicated against the client table.
    """
    lines = feed.filter("kind = 'client'")
    return PublishingStream(
        "client_load", lines, warehouse, _register_clients, condense=_deduplicate_lines
    )


def stream_load_clients(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Register clients from available feed lines; return those inserted, with their ``line_id``."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    for feed in iter_stream_sources(warehouse, "load_feed", arrivals_dir, "line_id"):
        build_client_load_stream(feed, warehouse).catch_up()
    new_clients = warehouse["restaurant_client"].join(warehouse[REGISTRATIONS], "id")
    return new_clients.select(
        "client_code", "line_id", "full_name", "passport", "card_number"
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"])


def _register_clients(tables: WorkingCopy, lines: DataFrame) -> None:
    inserted = filter_accepted(apply_feed(tables, lines, ["client"]))
    tables.insert(REGISTRATIONS, inserted.selectExpr("row_id AS id", "line_id"))
