"""Incrementally updates a table of order totals as order lines arrive.

Orders never close, so streaming state would grow without bound. The totals table serves as the
state instead. It is range-partitioned by order, so a micro-batch reads and rewrites only the
affected ranges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitre.operators.changes import WorkingCopy, partition_by_range
from maitre.sources.warehouse import Warehouse
from maitre.streaming.arrivals import iter_stream_sources
from maitre.streaming.sink import PublishingStream
from maitre.views import line_totals

ORDER_TOTALS = "order_totals"


def build_order_totals_stream(
    lines: DataFrame, warehouse: Warehouse
) -> PublishingStream:
    """Upsert the totals affected by each micro-batch. Lines may arrive in any order."""
    amounts = lines.select("order_id", "quantity", "item_price")
    return PublishingStream(
        ORDER_TOTALS, amounts, warehouse, _merge_batch_totals, condense=line_totals
    )


def stream_order_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Process available order lines and return each order's line count and total."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    for lines in iter_stream_sources(warehouse, "order_items", arrivals_dir):
        build_order_totals_stream(lines, warehouse).catch_up()
    return warehouse[ORDER_TOTALS]


def _merge_batch_totals(tables: WorkingCopy, totals: DataFrame) -> None:
    if ORDER_TOTALS not in tables:
        tables.put(ORDER_TOTALS, partition_by_range(totals, "order_id"))
        return
    combined_totals = totals.unionByName(
        tables.take(ORDER_TOTALS, totals.select("order_id"))
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("line_count", "total"))
    tables.insert(ORDER_TOTALS, combined_totals.groupBy("order_id").agg(*agg_exprs))
