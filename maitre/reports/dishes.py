"""Reports on dishes and their ingredients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    to_date,
)

from maitre.functions.sketches import distinct_estimate, distinct_sketch
from maitre.functions.times import month_start
from maitre.operators.baskets import find_frequent_pairs
from maitre.operators.joins import skew_join, union_all
from maitre.operators.similar_sets import find_most_similar_sets
from maitre.runtime.scratch import materialize
from maitre.sources.warehouse import open_tables
from maitre.views import ingredient_usage, lines_with_orders

# Above this many ingredients, orders are pre-aggregated before the recipe join to limit fan-out.
LONG_RECIPE = 64


def ingredient_usage_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the dishes that use each ingredient and flag unused ingredients as ``deletable``."""
    usage = ingredient_usage(open_tables(spark, source_dir))
    return usage.withColumn("deletable", expr("dish_count = 0"))


def ingredient_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order lines into monthly portion, dish and order counts per ingredient."""
    tables = open_tables(spark, source_dir)
    recipes = tables["menu_ingredient"].distinct()
    order_months = (
        tables["restaurant_order"]
        .filter("order_time IS NOT NULL")
        .select(col("id").alias("order_id"), month_start("order_time").alias("month"))
    )
    order_dishes = (
        tables["order_items"]
        .filter("quantity >= 1")
        .groupBy("order_id", "menu_id")
        .agg(F.sum("quantity").alias("portions"))
    )
    order_dishes = materialize(
        skew_join(order_dishes, order_months, "order_id", "inner")
    )

    dish_totals = order_dishes.groupBy("month", "menu_id").agg(
        F.sum("portions").alias("portions")
    )
    return (
        skew_join(dish_totals, recipes, "menu_id", "inner")
        .groupBy("month", "ingredient_id")
        .agg(F.sum("portions").alias("portions"), count("*").alias("dish_count"))
        .join(
            _count_orders_per_ingredient(order_dishes, recipes),
            ["month", "ingredient_id"],
        )
    )


def dish_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each dish's price history (SCD Type 2) from the prices recorded on order lines.

    The daily price is the most frequent one, with ties broken by the higher price. ``valid_to`` is
    exclusive and equals the next period's ``valid_from``.
    """
    tables = open_tables(spark, source_dir)
    # The input to this window is already aggregated to one row per dish and calendar day.
    dish_window = Window.partitionBy("menu_id").orderBy("valid_from")
    return (
        lines_with_orders(tables)
        .filter("order_time IS NOT NULL AND item_price > 0")
        .groupBy("menu_id", to_date("order_time").alias("valid_from"), "item_price")
        .count()
        .groupBy("menu_id", "valid_from")
        .agg(expr("max(struct(count, item_price)).item_price AS price"))
        .withColumn("price_before", lag("price").over(dish_window))
        .filter("price IS DISTINCT FROM price_before")
        .withColumn("valid_to", lead("valid_from").over(dish_window))
        .join(tables["menu"].selectExpr("id AS menu_id", "price AS today"), "menu_id")
        .selectExpr(
            "menu_id",
            "valid_from",
            "valid_to",
            "price",
            "price <=> today AS matches_menu",
        )
    )


def dishes_ordered_together(
    spark: SparkSession, source_dir: str, support: int = 5
) -> DataFrame:
    """Find dish pairs that co-occur in at least ``support`` orders and compute their lift."""
    basket_items = materialize(
        open_tables(spark, source_dir)["order_items"]
        .filter("order_id IS NOT NULL AND menu_id IS NOT NULL AND quantity >= 1")
        .selectExpr("order_id AS basket", "menu_id AS item")
        .distinct()
    )
    pairs = find_frequent_pairs(basket_items, support)
    item_support = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = skew_join(pairs, item_support.toDF(side, f"with_{side}"), side)
    basket_count = basket_items.selectExpr("count(DISTINCT basket)").scalar()
    return pairs.withColumn("baskets", basket_count).selectExpr(
        "a AS menu_id_a",
        "b AS menu_id_b",
        "together",
        "double(together) * baskets / (double(with_a) * with_b) AS lift",
    )


def approx_dish_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct clients who have ordered each dish."""
    tables = open_tables(spark, source_dir)
    reach = (
        lines_with_orders(tables)
        .filter("quantity >= 1 AND client_id IS NOT NULL")
        .groupBy("menu_id")
        .agg(
            count("*").alias("line_count"),
            distinct_estimate(distinct_sketch("client_id")).alias("client_count"),
        )
    )
    return (
        tables["menu"]
        .selectExpr("id AS menu_id")
        .join(reach, "menu_id", "left")
        .fillna(0)
    )


def _count_orders_per_ingredient(
    order_dishes: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Compute the exact ``order_count`` per month and ingredient from each order's distinct dishes.

    A popular dish with a very long recipe would fan out to one row per order and ingredient. To
    avoid this, orders with a long recipe are pre-aggregated by their longest one (``lead``) before
    joining its ingredients. Their other dishes contribute only ingredients not in that recipe.
    """
    group_keys = ["month", "ingredient_id"]
    distinct_orders = count_distinct("order_id").alias("order_count")
    long_recipes = recipes.groupBy("menu_id").count().filter(f"count > {LONG_RECIPE}")
    if long_recipes.isEmpty():
        return (
            skew_join(order_dishes, recipes, "menu_id", "inner")
            .groupBy(*group_keys)
            .agg(distinct_orders)
        )

    lead_dishes = materialize(
        skew_join(order_dishes, long_recipes, "menu_id", "inner")
        .groupBy("order_id", "month")
        .agg(expr("max_by(menu_id, struct(count, menu_id)) AS lead"))
    )
    lead_recipes = recipes.withColumnRenamed("menu_id", "lead")
    lead_order_counts = lead_dishes.groupBy("month", "lead").agg(
        count("*").alias("order_count")
    )
    lead_ingredient_counts = skew_join(lead_order_counts, lead_recipes, "lead", "inner")

    other_dishes = skew_join(
        order_dishes, lead_dishes.drop("month"), "order_id"
    ).filter("NOT menu_id <=> lead")
    other_ingredients = skew_join(other_dishes, recipes, "menu_id", "inner")
    uncounted_ingredients = skew_join(
        other_ingredients, lead_recipes, ["lead", "ingredient_id"], "left_anti"
    )
    partial_counts = union_all(
        [
            lead_ingredient_counts,
            uncounted_ingredients.groupBy(*group_keys).agg(distinct_orders),
        ]
    )
    return partial_counts.groupBy(*group_keys).agg(
        F.sum("order_count").alias("order_count")
    )


def dish_substitutes(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Find each dish's ``top`` substitutes by recipe similarity, to offer when it is sold out.

    Uses the Jaccard similarity of the ingredient sets. Ties are broken by the lower id.
    """
    tables = open_tables(spark, source_dir)
    ingredient_sets = (
        tables["menu_ingredient"]
        .groupBy(col("menu_id").alias("id"))
        .agg(collect_set("ingredient_id").alias("elements"))
        .join(tables["menu"], "id", "left_semi")
    )
    columns = [
        "menu_id",
        "position",
        "substitute_id",
        "shared_ingredients",
        "similarity",
    ]
    return find_most_similar_sets(ingredient_sets, top).toDF(*columns)
