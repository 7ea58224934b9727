"""Derived views over the stored tables, shared by procedures, checks and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, zeroifnull

from maitre.functions.keys import number_counter, number_year
from maitre.functions.money import line_amount, money_sum, coalesce_zero
from maitre.operators.changes import Tables
from maitre.operators.joins import look_up, deduplicate_by_key, skew_join


def clients_by_code(tables: Tables) -> DataFrame:
    """Map ``client_code`` to ``client_id``, keeping the lowest ID per code."""
    return deduplicate_by_key(
        tables["restaurant_client"], "client_code", client_id="id"
    )


def orders_by_number(tables: Tables) -> DataFrame:
    """Map ``order_number`` to ``order_id``, keeping the lowest ID per number."""
    return deduplicate_by_key(tables["restaurant_order"], "order_number", order_id="id")


def dishes_by_name(tables: Tables) -> DataFrame:
    """Map ``menu_name`` to ``menu_id`` and current ``menu_price``, keeping the lowest ID per name."""
    dishes = tables["menu"].withColumnRenamed("name", "menu_name")
    return deduplicate_by_key(dishes, "menu_name", menu_id="id", menu_price="price")


def ingredients_by_name(tables: Tables) -> DataFrame:
    """Map ``ingredient_name`` to ``ingredient_id``, keeping the lowest ID per name."""
    ingredients = tables["ingredient"].withColumnRenamed("name", "ingredient_name")
    return deduplicate_by_key(ingredients, "ingredient_name", ingredient_id="id")


def with_recipe_ids(tables: Tables, requests: DataFrame) -> DataFrame:
    """Look up each request's ``menu_id`` and ``ingredient_id`` by name; null if unmatched."""
    dishes = dishes_by_name(tables)
    ingredients = ingredients_by_name(tables)
    return look_up(requests, menu_name=dishes, ingredient_name=ingredients)


def ingredient_usage(tables: Tables) -> DataFrame:
    """Return every ``ingredient_id`` and ``name`` with its ``dish_count`` (0 if unused)."""
    dish_counts = tables["menu_ingredient"].groupBy("ingredient_id").count()
    return (
        tables["ingredient"]
        .withColumnRenamed("id", "ingredient_id")
        .join(dish_counts, "ingredient_id", "left")
        .selectExpr("ingredient_id", "name", "coalesce(count, 0) AS dish_count")
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming order lines into ``line_count`` and ``total`` per ``order_id``."""
    return (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), money_sum(line_amount()).alias("total"))
    )


def orders_with_totals(tables: Tables) -> DataFrame:
    """Return every order, keyed by ``order_id``, with its ``line_count`` and total ``value``."""
    return (
        tables["restaurant_order"]
        .withColumnRenamed("id", "order_id")
        .join(line_totals(tables["order_items"]), "order_id", "left")
        .withColumns(
            {"line_count": zeroifnull("line_count"), "value": coalesce_zero("total")}
        )
        .drop("total")
    )


def lines_with_orders(tables: Tables) -> DataFrame:
    """Inner join order lines to their orders, adding ``client_id`` and ``order_time``."""
    orders = tables["restaurant_order"].selectExpr(
        "id AS order_id", "client_id", "order_time"
    )
    return skew_join(tables["order_items"], orders, "order_id", "inner")


def reservation_counters(reservations: DataFrame) -> DataFrame:
    """Parse reservation numbers into ``year_code`` and ``counter``.

    Numbers without a year are dropped, and a malformed counter becomes null.
    """
    return reservations.select(
        number_year("reservation_number").alias("year_code"),
        number_counter("reservation_number").alias("counter"),
    ).filter("year_code IS NOT NULL")


def year_counters(reservations: DataFrame) -> DataFrame:
    """Count total and malformed reservation numbers and find the max counter per ``year_code``."""
    return (
        reservation_counters(reservations)
        .groupBy("year_code")
        .agg(
            expr("count(*) AS numbers"),
            expr("count_if(counter IS NULL) AS bad_numbers"),
            expr("coalesce(max(counter), 0) AS last_counter"),
        )
    )


def active_reservations(tables: Tables) -> DataFrame:
    """Return active reservations that have a planned visit time, keyed by ``reservation_id``."""
    return (
        tables["reservation"]
        .filter("status = 'active' AND planned_visit_at IS NOT NULL")
        .withColumnRenamed("id", "reservation_id")
    )
