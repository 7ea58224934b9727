"""Jobs that each load one part of the feed.

Each job publishes the tables it modifies together with its outcomes and quarantined lines.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from maitre.dates import RUN_TIME
from maitre.functions.money import MONEY_TYPE
from maitre.loads.feed import get_invalid_lines, quarantine, parse_feed_lines
from maitre.loads.loader import LOAD_OUTCOMES, apply_feed
from maitre.operators.joins import skew_join
from maitre.procedures.catalog import filter_accepted
from maitre.sources.warehouse import WriteLayout, Warehouse

VALID_LINES = "valid_lines"


def validate_load_feed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feed, publish valid lines partitioned by kind and quarantine the rest as raw text.

    A line's ``problem`` is the first that applies of UNKNOWN_KIND, MISSING_KEY, TOO_LONG and
    BAD_NUMBER. Malformed values never fail the job.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    feed = warehouse["load_feed"]
    lines = parse_feed_lines(feed)
    with warehouse.editing(
        layouts={VALID_LINES: WriteLayout(partition_by=["kind"])}
    ) as tables:
        tables.put(VALID_LINES, lines.filter("problem IS NULL").drop("problem"))
        quarantine(tables, get_invalid_lines(feed))
    return lines.select("line_id", "kind", "problem", "seats_count", "price", "sent_at")


def load_clients(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert clients with new codes; return the id and name stored for each line's code.

    A code that is null or longer than twenty characters is rejected. Existing clients are never
    updated; ``load_conflict_report`` lists the discarded values.
    """
    outcomes = _load(Warehouse(spark, source_dir, output_dir), ["client"])
    return outcomes.selectExpr("line_id", "outcome", "row_id AS client_id", "kept_name")


def load_waiters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert waiters with new names; return each line's outcome and new id.

    Names are not a unique key, so a new name that appears twice in one feed creates two waiters.
    """
    outcomes = _load(Warehouse(spark, source_dir, output_dir), ["waiter"])
    return outcomes.select("line_id", "waiter_name", "outcome", "waiter_id")


def load_catalog(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new dining tables, dishes and ingredients; return the values stored for each key.

    Lines with a missing key, an overlong ingredient name or an unparseable number are rejected.
    """
    kinds = ["dining_table", "dish", "ingredient"]
    outcomes = _load(Warehouse(spark, source_dir, output_dir), kinds)
    return outcomes.select("line_id", "kind", "outcome", "seats_count", "price")


def load_recipe_links(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link dishes and ingredients by name, skipping unknown names and existing pairs."""
    return _load(Warehouse(spark, source_dir, output_dir), ["recipe_link"]).drop("kind")


def open_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Open an empty order at ``run_time`` for each new order number with a known client and waiter.

    A line whose waiter name matches multiple waiters is quarantined as ambiguous.
    """
    outcomes = _load(Warehouse(spark, source_dir, output_dir), ["open_order"], run_time)
    return outcomes.drop("kind", "order_id")


def order_reset(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the requested orders; return each with its deleted line count and previous total.

    The order rows are retained with a total of zero. Unknown order numbers are ignored.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    old_orders = warehouse["restaurant_order"].withColumnRenamed("id", "order_id")
    old_line_counts = warehouse["order_items"].groupBy("order_id").count()
    reset_ids = (
        filter_accepted(_load(warehouse, ["order_reset"])).select("order_id").distinct()
    )
    return (
        reset_ids.join(old_orders, "order_id")
        .join(
            old_line_counts.join(reset_ids, "order_id", "left_semi"), "order_id", "left"
        )
        .selectExpr(
            "order_id",
            "order_number",
            "coalesce(count, 0) AS lines_deleted",
            "total_price AS old_total",
            f"CAST(0 AS {MONEY_TYPE}) AS total_price",
        )
    )


def dish_cascade_delete(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested dishes; return each one's deleted link and orphaned ingredient counts.

    The delete cascades to recipe links. Order lines neither block the delete nor are removed;
    run ``check_delete_restrict`` first to see which dishes they reference.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    old_menu = warehouse["menu"].selectExpr("id AS menu_id", "name")
    old_links = warehouse["menu_ingredient"]
    deleted_ids = (
        filter_accepted(_load(warehouse, ["dish_delete"])).select("menu_id").distinct()
    )
    still_used = (
        warehouse["menu_ingredient"]
        .selectExpr("ingredient_id", "true AS used")
        .distinct()
    )
    cascade_counts = (
        skew_join(
            skew_join(old_links, deleted_ids, "menu_id", "left_semi"),
            still_used,
            "ingredient_id",
        )
        .groupBy("menu_id")
        .agg(
            expr("count(*) AS links"),
            expr("count(DISTINCT IF(used, NULL, ingredient_id)) AS freed"),
        )
    )
    return (
        deleted_ids.join(old_menu, "menu_id")
        .join(cascade_counts, "menu_id", "left")
        .selectExpr(
            "menu_id",
            "name",
            "coalesce(links, 0) AS links_deleted",
            "coalesce(freed, 0) AS ingredients_freed",
        )
    )


def _load(
    warehouse: Warehouse, kinds: Collection[str], run_time: datetime = RUN_TIME
) -> DataFrame:
    with warehouse.editing() as tables:
        tables.put(
            LOAD_OUTCOMES, apply_feed(tables, warehouse["load_feed"], kinds, run_time)
        )
    return warehouse[LOAD_OUTCOMES]
