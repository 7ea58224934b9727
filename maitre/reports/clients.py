"""Reports on clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, to_date, zeroifnull

from maitre.functions.money import money_sum, coalesce_zero
from maitre.functions.sketches import distinct_estimate, distinct_sketch, merged_sketch
from maitre.operators.components import connected_components
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from maitre.views import orders_with_totals


def client_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each client's orders, spend (from order lines), reservations and cancellations."""
    tables = open_tables(spark, source_dir)
    order_stats = (
        orders_with_totals(tables)
        .groupBy("client_id")
        .agg(
            count("*").alias("order_count"),
            money_sum(col("value")).alias("spend"),
            F.max("order_time").alias("last_order_at"),
        )
    )
    reservation_stats = (
        tables["reservation"]
        .groupBy("client_id")
        .agg(
            count("*").alias("reservations"),
            expr("count_if(status = 'cancelled') AS cancelled"),
        )
    )
    counts = {
        name: zeroifnull(name) for name in ("order_count", "reservations", "cancelled")
    }
    return (
        tables["restaurant_client"]
        .selectExpr("id AS client_id")
        .join(order_stats, "client_id", "left")
        .join(reservation_stats, "client_id", "left")
        .withColumns({**counts, "spend": coalesce_zero("spend")})
    )


def client_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve client identities by grouping records transitively linked by a passport or card.

    Values are trimmed before matching and blanks are ignored. Each group is identified by its
    lowest client id.
    """
    clients = open_tables(spark, source_dir)["restaurant_client"]
    identifiers = clients.selectExpr(
        "id",
        "stack(2, 'passport', trim(passport), 'card', trim(card_number)) AS (kind, number)",
    ).filter("number != ''")
    # Link each client to the lowest id sharing the identifier, so each needs only one edge for it.
    shared_identifiers = (
        identifiers.groupBy("kind", "number")
        .agg(F.min("id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(identifiers, shared_identifiers, ["kind", "number"], "inner")
    components = connected_components(edges.selectExpr("first_holder AS a", "id AS b"))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    client_groups = skew_join(
        components, materialize(component_stats), "component"
    ).withColumnRenamed("node", "id")
    return clients.join(client_groups, "id", "left").selectExpr(
        "id AS client_id",
        "coalesce(lowest, id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def approx_active_clients(
    spark: SparkSession, source_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct ordering clients over a trailing ``days``-day window for each order date.

    Orders are scanned once to build daily sketches; only the sketches are replicated per window.
    """
    daily_sketches = (
        open_tables(spark, source_dir)["restaurant_order"]
        .filter("order_time IS NOT NULL AND client_id IS NOT NULL")
        .groupBy(to_date("order_time").alias("day"))
        .agg(count("*").alias("orders"), distinct_sketch("client_id").alias("clients"))
    )
    return (
        daily_sketches.withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(date_add("day", "age").alias("order_date"))
        .agg(
            F.sum("orders").alias("order_count"),
            distinct_estimate(merged_sketch("clients")).alias("active_clients"),
            F.min("age").alias("days_since_order"),
        )
        .filter("days_since_order = 0")
        .drop("days_since_order")
    )
