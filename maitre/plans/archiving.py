"""Move old orders and reservations from the live tables to an archive partitioned by month."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from maitre.dates import ARCHIVE_CUTOFF
from maitre.functions.keys import number_counter, number_year
from maitre.functions.times import month_start, timestamp_literal
from maitre.operators.changes import WorkingCopy
from maitre.operators.constraints import count_children
from maitre.operators.joins import skew_join, union_all
from maitre.runtime.scratch import materialize
from maitre.schemas import ForeignKey
from maitre.sources.warehouse import WriteLayout, Warehouse
from maitre.views import year_counters

# Maps each parent-child relationship that is archived together to the parent's timestamp column.
_ARCHIVE_DATE_COLUMNS = {
    ForeignKey("order_items", "order_id", "restaurant_order"): "order_time",
    ForeignKey(
        "reservation_tables", "reservation_id", "reservation"
    ): "planned_visit_at",
}


def archive_name(table: str) -> str:
    """Return the name of the archive table, which has the columns of ``table`` plus ``month``."""
    return f"{table}_archive"


def archive_tables(tables: WorkingCopy, cutoff: datetime) -> None:
    """Archive orders and reservations dated before ``cutoff``, along with their child rows."""
    for (child, column, parent), date_column in _ARCHIVE_DATE_COLUMNS.items():
        to_archive = tables[parent].filter(col(date_column) < timestamp_literal(cutoff))
        if parent == "reservation":
            to_archive = _exclude_highest_counters(to_archive, tables[parent])
        to_archive = to_archive.withColumn("month", month_start(date_column))
        parent_months = materialize(to_archive.selectExpr(f"id AS {column}", "month"))
        rows_by_table = {
            parent: to_archive,
            child: skew_join(tables[child], parent_months, column, "inner"),
        }
        for name, rows in rows_by_table.items():
            tables.insert(archive_name(name), rows.hint("rebalance", "month"))
        tables.delete(child, parent_months.select(column))
        tables.delete(parent, parent_months.selectExpr(f"{column} AS id"))


def archive_past_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive orders and reservations dated before ``cutoff`` and list the full archive contents.

    Order lines and table links are partitioned by their parent's month. Rows with a null timestamp
    and orphaned rows stay live, as does the reservation with each year's highest counter, because
    new bookings continue from it. Rerunning with the same or a later cutoff archives only rows that
    are still live.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    table_names = [
        name for fk in _ARCHIVE_DATE_COLUMNS for name in (fk.parent, fk.child)
    ]
    layouts = dict.fromkeys(
        map(archive_name, table_names), WriteLayout(partition_by=["month"])
    )
    with warehouse.editing(layouts=layouts) as tables:
        archive_tables(tables, cutoff)
    return union_all(
        warehouse[archive_name(parent)]
        .join(count_children(warehouse[archive_name(child)], column), "id", "left")
        .selectExpr(
            f"'{parent}' AS table_name",
            "id AS row_id",
            "month",
            "nvl(row_count, 0) AS child_rows",
        )
        for child, column, parent in _ARCHIVE_DATE_COLUMNS
    )


def _exclude_highest_counters(
    candidates: DataFrame, reservations: DataFrame
) -> DataFrame:
    has_max_counter = [
        number_year("reservation_number") == col("year_code"),
        number_counter("reservation_number") == col("last_counter"),
    ]
    # Safe to broadcast: there are at most 100 year codes.
    return candidates.join(
        broadcast(materialize(year_counters(reservations))),
        has_max_counter,
        "left_anti",
    )
