"""Finds orphaned pre-orders that reference a missing reservation or dish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from maitre.loads.loader import apply_feed
from maitre.operators.changes import WorkingCopy
from maitre.operators.joins import skew_join
from maitre.procedures.replay import RESERVATION_PROCEDURES, apply_calls
from maitre.quality.repairs import split_orphans
from maitre.sources.warehouse import open_tables


def find_orphaned_preorders(
    items: DataFrame, reservations: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return pre-order totals for each (reservation, dish) in ``items`` with a missing parent."""
    preorder_totals = items.groupBy("reservation_id", "menu_id").agg(
        count("*").alias("row_count"), expr("coalesce(sum(quantity), 0) AS portions")
    )
    parent_tables = {"reservation_id": reservations, "menu_id": menu}
    for foreign_key, parent in parent_tables.items():
        parent_ids = parent.selectExpr(
            f"id AS {foreign_key}", f"id AS {foreign_key}_found"
        )
        preorder_totals = skew_join(preorder_totals, parent_ids, foreign_key)
    return preorder_totals.selectExpr(
        *parent_tables,
        "reservation_id IS DISTINCT FROM reservation_id_found AS reservation_missing",
        "menu_id IS DISTINCT FROM menu_id_found AS dish_missing",
        "row_count",
        "portions",
    ).filter("reservation_missing OR dish_missing")


def check_preorder_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned pre-orders after replaying calls, deleting dishes and quarantining orphans.

    The last two steps do not cascade to pre-orders, so this previews their impact. Nothing is
    published.
    """
    tables = WorkingCopy(open_tables(spark, source_dir))
    apply_calls(tables, tables["call_log"], only=RESERVATION_PROCEDURES)
    apply_feed(tables, tables["load_feed"], ["dish_delete"])
    valid_reservations = split_orphans(tables, "reservation", {}).kept
    return find_orphaned_preorders(
        tables["reservation_items"], valid_reservations, tables["menu"]
    )
