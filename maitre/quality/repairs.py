"""Data repair jobs that publish a corrected copy of the stored tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from maitre.functions.money import MONEY_TYPE, is_in_money_range
from maitre.functions.rules import first_violation
from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.constraints import find_foreign_key_violations
from maitre.operators.joins import skew_join, union_all
from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.scratch import materialize
from maitre.schemas import FOREIGN_KEYS
from maitre.sources.warehouse import Warehouse
from maitre.views import orders_with_totals

# Maps each parent table that is checked for orphans to its child table.
_CHILD_TABLES = {"restaurant_order": "order_items", "reservation": "reservation_tables"}

_MISSING_PARENT_REASONS = {
    "restaurant_client": "NO_CLIENT",
    "waiter": "NO_WAITER",
    "restaurant_order": "NO_ORDER",
    "menu": "NO_DISH",
    "reservation": "NO_RESERVATION",
    "restaurant_table": "NO_TABLE",
}


class OrphanSplit(NamedTuple):
    """A table split into valid rows (``kept``) and orphaned rows (``removed``)."""

    kept: DataFrame
    removed: DataFrame


def rebuild_order_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each order's total from its lines and report the status of the stored total.

    The ``verdict`` is CURRENT, STALE, MISSING or OVERFLOW. OVERFLOW means the sum does not fit the
    money type, so the stored total is left unchanged.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    rules = {
        "OVERFLOW": ~is_in_money_range("value"),
        "MISSING": "total_price IS NULL",
        "STALE": "total_price != value",
    }
    report = materialize(
        orders_with_totals(warehouse).select(
            "order_id",
            col("total_price").alias("stored_total"),
            col("value").alias("line_total"),
            first_violation(rules, "CURRENT").alias("verdict"),
            coalesce(col("value").try_cast(MONEY_TYPE), "total_price").alias(
                "total_price"
            ),
        )
    )
    updates = report.filter("verdict IN ('MISSING', 'STALE')")
    with warehouse.editing() as tables:
        tables.update(
            "restaurant_order",
            updates.selectExpr("order_id AS id", "total_price"),
            "id",
        )
    return report


def quarantine_orphans(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphaned rows in the order and reservation tables, cascading to child rows.

    Removed rows are written to ``<table>_quarantine`` with their ``verdict``. Returns row counts
    per table and verdict, including KEPT.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with warehouse.editing() as tables:
        run_concurrently(
            spark,
            {
                parent: partial(_quarantine_orphans, tables, parent)
                for parent in _CHILD_TABLES
            },
        )
    verdicts = union_all(
        warehouse[table].selectExpr(
            f"'{name}' AS table_name", f"{verdict_expr} AS verdict"
        )
        for name in (*_CHILD_TABLES, *_CHILD_TABLES.values())
        for table, verdict_expr in ((name, "'KEPT'"), (f"{name}_quarantine", "verdict"))
    )
    return verdicts.groupBy("table_name", "verdict").agg(count("*").alias("row_count"))


def _quarantine_orphans(tables: WorkingCopy, head: str) -> None:
    # Child rows are validated against the original parent table, so split both before editing it.
    splits = {head: split_orphans(tables, head, {})}
    splits[_CHILD_TABLES[head]] = split_orphans(
        tables, _CHILD_TABLES[head], {head: splits[head].removed}
    )
    for table_name, (valid_rows, orphaned_rows) in splits.items():
        tables.put(table_name, valid_rows)
        tables.insert(f"{table_name}_quarantine", orphaned_rows)


def split_orphans(
    tables: Tables, table_name: str, removed_parents: dict[str, DataFrame]
) -> OrphanSplit:
    """Split a table into valid rows and orphans tagged with their first foreign key violation.

    Invalid ids are computed first. There are usually few, in which case the table is not shuffled.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == table_name]
    invalid_ids = []
    for _, column, parent in foreign_keys:
        violations = {
            _MISSING_PARENT_REASONS[parent]: find_foreign_key_violations(
                tables[table_name], column, tables[parent]
            )
        }
        if parent in removed_parents:
            violations["PARENT_REMOVED"] = removed_parents[parent]
        invalid_ids += [
            ids.selectExpr(f"'{column}' AS column_name", "id", f"'{reason}' AS fault")
            for reason, ids in violations.items()
        ]
    invalid_ids = materialize(union_all(invalid_ids))

    validated = tables[table_name]
    columns = tables[table_name].columns
    for _, column, _ in foreign_keys:
        column_violations = invalid_ids.filter(f"column_name = '{column}'").select(
            "id", "fault"
        )
        validated = skew_join(
            validated, column_violations.toDF(column, f"{column}_fault"), column
        )
    verdict = coalesce(*(f"{fk.column}_fault" for fk in foreign_keys))
    validated = validated.select(*columns, verdict.alias("verdict"))
    valid_rows = validated.filter("verdict IS NULL").drop("verdict")
    return OrphanSplit(valid_rows, materialize(validated.filter("verdict IS NOT NULL")))
