"""Reports on reservation attendance, cancellations and pre-orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr

from maitre.functions.rules import first_violation
from maitre.functions.times import DAY, HOUR, epoch_micros, micros_between, month_start
from maitre.operators.changes import Tables, WorkingCopy
from maitre.operators.joins import skew_join, union_all
from maitre.operators.scans import compute_exact_median, hot_slices, scan
from maitre.procedures.replay import (
    RECIPE_PROCEDURES,
    RESERVATION_PROCEDURES,
    apply_calls,
)
from maitre.sources.warehouse import open_tables
from maitre.views import active_reservations

# How long before and after the booked time an order still counts as showing up.
EARLY_ARRIVAL_TOLERANCE = HOUR
LATE_ARRIVAL_TOLERANCE = 2 * HOUR

# Exclusive upper bounds. A lead time is assigned to the first bucket that matches.
LEAD_TIME_BUCKETS = {"day": DAY, "week": 7 * DAY, "month": 30 * DAY}


def reservation_show_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each active reservation to its client's nearest order within tolerance, if any.

    Ties are broken by the earlier order, then the lower id. Visits and orders are unioned into one
    timeline per client, which avoids a many-to-many join for high-volume clients.
    """
    tables = open_tables(spark, source_dir)
    visits = active_reservations(tables).select(
        "reservation_id", "client_id", epoch_micros("planned_visit_at").alias("at")
    )
    orders = tables["restaurant_order"].select(
        "id", "client_id", epoch_micros("order_time").alias("at")
    )
    events = union_all([visits, orders]).filter(
        "client_id IS NOT NULL AND at IS NOT NULL"
    )
    timeline = events.groupBy("client_id", "at").agg(
        F.min("id").alias("id"), count("reservation_id").alias("visits")
    )
    order_struct = expr("IF(id IS NULL, NULL, struct(at, id))")
    adjacent_orders = scan(
        timeline,
        ["client_id"],
        "at",
        before={"earlier": (F.max, order_struct)},
        after={"later": (F.min, order_struct)},
        slices=hot_slices(events, ["client_id"], "at"),
    )
    matches = (
        adjacent_orders.filter("visits > 0")
        .withColumns(
            {
                "earlier": expr(
                    f"IF(at - earlier.at <= {EARLY_ARRIVAL_TOLERANCE}, earlier, NULL)"
                ),
                "later": expr(
                    f"IF(later.at - at <= {LATE_ARRIVAL_TOLERANCE}, later, NULL)"
                ),
            }
        )
        .withColumn(
            "nearer", expr("IF(later.at - at < at - earlier.at, later, earlier)")
        )
        .select(
            "client_id",
            "at",
            coalesce(order_struct, "nearer", "later").alias("nearest"),
        )
        .filter("nearest IS NOT NULL")
    )
    return skew_join(visits, matches, ["client_id", "at"]).selectExpr(
        "reservation_id",
        "nearest IS NOT NULL AS showed_up",
        "nearest.id AS order_id",
        "nearest.at - at AS delay_micros",
    )


def cancellation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cancellation rate and exact median notice by booking month and lead time bucket."""
    lead_time = micros_between("created_at", "planned_visit_at")
    bucket_rules = {"unknown": lead_time.isNull() | (lead_time < 0)}
    bucket_rules |= {
        bucket: lead_time < bound for bucket, bound in LEAD_TIME_BUCKETS.items()
    }
    reservations = (
        open_tables(spark, source_dir)["reservation"]
        .filter("created_at IS NOT NULL")
        .select(
            month_start("created_at").alias("month"),
            first_violation(bucket_rules, "longer").alias("lead_band"),
            expr("status = 'cancelled' AS is_cancelled"),
            micros_between("cancelled_at", "planned_visit_at").alias("notice"),
        )
    )
    group_keys = ["month", "lead_band"]
    return (
        reservations.groupBy(*group_keys)
        .agg(
            count("*").alias("reservations"),
            count_if("is_cancelled").alias("cancelled"),
        )
        .join(
            compute_exact_median(
                reservations.filter("is_cancelled"), group_keys, "notice"
            ),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys,
            "reservations",
            "cancelled",
            "cancelled / reservations AS cancel_rate",
            f"median / {HOUR} AS median_notice_hours",
        )
    )


def preorder_kitchen_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate pre-orders by visit date and dish after applying the call log.

    Cancelling a reservation does not delete its pre-orders, so those of inactive reservations are
    reported separately as ``void_portions``. Nothing is published.
    """
    tables = WorkingCopy(open_tables(spark, source_dir))
    apply_calls(tables, tables["call_log"], RESERVATION_PROCEDURES)
    return (
        _get_dated_preorders(tables)
        .groupBy("visit_date", "menu_id")
        .agg(
            expr("coalesce(sum(IF(live, quantity, 0)), 0) AS portions"),
            expr("coalesce(sum(IF(live, 0, quantity)), 0) AS void_portions"),
            expr("count(DISTINCT IF(live, reservation_id, NULL)) AS reservations"),
            expr("min(IF(live, serve_time, NULL)) AS first_serve_time"),
        )
    )


def preorder_ingredient_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily pre-ordered portions per ingredient for active reservations.

    Pre-order, cancellation and recipe changes in the call log are applied first. Nothing is
    published.
    """
    tables = WorkingCopy(open_tables(spark, source_dir))
    apply_calls(
        tables, tables["call_log"], (*RESERVATION_PROCEDURES, *RECIPE_PROCEDURES)
    )
    dish_totals = (
        _get_dated_preorders(tables)
        .filter("live AND quantity IS NOT NULL")
        .groupBy("visit_date", "menu_id")
        .agg(F.sum("quantity").alias("portions"))
    )
    return (
        skew_join(dish_totals, tables["menu_ingredient"].distinct(), "menu_id", "inner")
        .groupBy("visit_date", "ingredient_id")
        .agg(F.sum("portions").alias("portions"), count("*").alias("dish_count"))
    )


def _get_dated_preorders(tables: Tables) -> DataFrame:
    """Return pre-orders with a ``visit_date``, flagged ``live`` if their reservation is active."""
    visits = (
        tables["reservation"]
        .filter("planned_visit_at IS NOT NULL")
        .selectExpr(
            "id AS reservation_id",
            "to_date(planned_visit_at) AS visit_date",
            "status <=> 'active' AS live",
        )
    )
    return skew_join(tables["reservation_items"], visits, "reservation_id", "inner")
