"""Recommends dishes to each client based on their popularity in the client's taste cluster.

Label propagation alternately assigns clients and dishes to the cluster where their order count most
exceeds the expected count (Barber and Clark, "Detecting network communities by propagating labels
under constraints", 2009). Each step is one pass over the full order history and generates no dish
pairs. When a cluster has too few candidates, the most popular untried dishes fill the list.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    least,
    lit,
    max_by,
    row_number,
    struct,
)

from maitre.dates import RECOMMENDATION_CUTOFF
from maitre.operators.changes import Tables
from maitre.operators.joins import skew_join, union_all
from maitre.operators.scans import find_missing_ranges, add_row_numbers, add_rank
from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.scratch import materialize, scratch_scope
from maitre.sources.warehouse import Warehouse
from maitre.views import lines_with_orders

SUGGESTIONS = "dish_suggestions"
QUALITY = "suggestion_quality"

_CLUSTERING_ITERATIONS = 3
_CLIENT_DISH_KEY = ["client_id", "rank"]


def recommend_dishes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = RECOMMENDATION_CUTOFF,
    top: int = 5,
) -> DataFrame:
    """Suggest ``top`` untried dishes to every client who ordered before ``cutoff``.

    The model uses only earlier orders. ``suggestion_quality`` counts how many suggestions were
    ordered later, compared with a baseline that suggests the most popular untried dishes.
    """
    warehouse = Warehouse(spark, source_dir, output_dir)
    with scratch_scope(spark):
        warehouse.publish(recommend(warehouse, cutoff, top))
    return warehouse[SUGGESTIONS]


def recommend(tables: Tables, cutoff: date, top: int) -> dict[str, DataFrame]:
    """Return the suggestions and their quality report, keyed by table name."""
    interactions = materialize(_build_order_history(tables, cutoff))
    ranking = materialize(
        _rank_by_popularity(interactions.filter("times > 0"), tables["menu"])
    )
    # From here on, dishes are keyed by popularity rank instead of menu_id.
    interactions = materialize(
        skew_join(interactions, ranking, "menu_id", "inner").drop("menu_id")
    )
    history = interactions.filter("times > 0")

    recs_by_method = run_concurrently(
        history.sparkSession,
        {
            "model": lambda: materialize(_recommend_by_cluster(history, ranking, top)),
            "popularity": lambda: materialize(
                _recommend_by_popularity(history, ranking, top)
            ),
        },
    )
    candidates = (
        union_all(recs_by_method.values())
        .groupBy(*_CLIENT_DISH_KEY)
        .agg(F.max("score").alias("score"))
    )
    order_by = desc_nulls_last("score"), col("rank")
    top_recs = recs_by_method["model"] = materialize(
        _select_top_n_per_client(candidates, top, *order_by)
    )

    suggestions = skew_join(top_recs, ranking, "rank").select(
        "client_id", "position", "menu_id"
    )
    quality = (
        union_all(
            df.withColumn("method", lit(method))
            for method, df in recs_by_method.items()
        )
        .join(interactions.filter("times = 0"), _CLIENT_DISH_KEY, "left")
        .groupBy("method")
        .agg(count("*").alias("suggestions"), count("times").alias("hits"))
    )
    return {SUGGESTIONS: suggestions, QUALITY: quality}


def _build_order_history(tables: Tables, cutoff: date) -> DataFrame:
    """Count the ``times`` each client ordered each dish before the cutoff (0 if only later)."""
    return (
        lines_with_orders(tables)
        .filter("quantity >= 1 AND client_id IS NOT NULL AND order_time IS NOT NULL")
        .groupBy("client_id", "menu_id")
        .agg(expr(f"count_if(order_time < TIMESTAMP_NTZ '{cutoff}') AS times"))
    )


def _rank_by_popularity(history: DataFrame, menu: DataFrame) -> DataFrame:
    """Assign each ordered dish on the menu a 1-based ``rank``: most clients first, then by id."""
    dishes = history.groupBy("menu_id").agg(count("*").alias("clients"))
    dishes = materialize(
        dishes.join(menu.selectExpr("id AS menu_id"), "menu_id", "left_semi")
    )
    tiebreakers = add_row_numbers(dishes, ["clients"], "menu_id", into="nth").drop(
        "clients"
    )
    # Only the distinct counts are sorted, and n rows of history yield at most sqrt(2n) of them.
    ranked = add_rank(dishes, [], "clients", into="shared_rank").join(
        tiebreakers, "menu_id"
    )
    return ranked.selectExpr("menu_id", "shared_rank + nth - 1 AS rank")


def _cluster_clients(history: DataFrame) -> DataFrame:
    """Assign each ``client_id`` to a ``taste`` cluster, starting with one cluster per dish."""
    (total,) = history.agg(F.sum("times")).first()
    client_clusters = _assign_clusters(
        history.withColumn("taste", col("rank")), "client_id", total
    )
    for _ in range(_CLUSTERING_ITERATIONS - 1):
        dish_clusters = _assign_clusters(
            skew_join(history, client_clusters, "client_id"), "rank", total
        )
        client_clusters = _assign_clusters(
            skew_join(history, dish_clusters, "rank"), "client_id", total
        )
    return client_clusters


def _assign_clusters(orders: DataFrame, node_key: str, total: int | None) -> DataFrame:
    """Assign each client or dish to the cluster where its orders most exceed the expected count."""
    weights = materialize(
        orders.groupBy(node_key, "taste").agg(F.sum("times").alias("times"))
    )
    with_totals = weights
    for key in (node_key, "taste"):
        with_totals = skew_join(
            with_totals,
            weights.groupBy(key).agg(F.sum("times").alias(f"of_{key}")),
            key,
        )
    modularity_gain = col("times") - col(f"of_{node_key}") * (
        col("of_taste") / lit(total)
    )
    best_cluster = max_by("taste", struct(modularity_gain, -col("taste"))).alias(
        "taste"
    )
    return materialize(with_totals.groupBy(node_key).agg(best_cluster))


def _recommend_by_cluster(
    history: DataFrame, ranking: DataFrame, top: int
) -> DataFrame:
    """Return each client's top untried dishes, scored by how many cluster members ordered them."""
    history = materialize(skew_join(history, _cluster_clients(history), "client_id"))
    # Sort by score descending, breaking ties by overall popularity.
    sort_key = col("rank") - col("score").cast("decimal(19)") * (ranking.count() + 1)
    scores = history.groupBy("taste", "rank").agg(count("*").alias("score"))
    cluster_ranks = materialize(
        add_row_numbers(scores.withColumn("key", sort_key), ["taste"], "key", "place")
    )
    dish_counts = cluster_ranks.groupBy("taste").agg(F.max("place").alias("places"))
    tried = skew_join(
        skew_join(history, cluster_ranks, ["taste", "rank"]), dish_counts, "taste"
    )
    untried = _find_first_untried_ranks(tried, ["client_id", "taste"], top)
    return skew_join(untried, cluster_ranks, ["taste", "place"]).select(
        *_CLIENT_DISH_KEY, "score"
    )


def _recommend_by_popularity(
    history: DataFrame, ranking: DataFrame, top: int
) -> DataFrame:
    """Return the most popular dishes that each client has not tried."""
    tried = history.selectExpr(
        "client_id", "rank AS place", f"{ranking.count()}L AS places"
    )
    return _find_first_untried_ranks(tried, ["client_id"], top).withColumnRenamed(
        "place", "rank"
    )


def _find_first_untried_ranks(
    tried: DataFrame, client_keys: list[str], top: int
) -> DataFrame:
    """Return each client's first ``top`` untried ranks (``place``) between 1 and ``places``."""
    tried = materialize(tried.select(*client_keys, "place", "places"))
    # With n dishes tried, enough untried ranks lie below n + top + 1, unless the ranking ends first.
    upper_bound = least(count("*") + top, F.max("places")) + 1
    bounds = tried.groupBy(*client_keys).agg(upper_bound.alias("end"))
    in_bounds = skew_join(tried, bounds, client_keys, "left_semi", "place < end").drop(
        "places"
    )
    gaps = find_missing_ranges(
        materialize(in_bounds.union(bounds)), client_keys, "place"
    )
    untried = _select_top_n_per_client(gaps, top, col("gap_start")).selectExpr(
        *client_keys,
        f"explode(sequence(gap_start, least(gap_end, gap_start + {top - 1}))) AS place",
    )
    return _select_top_n_per_client(untried, top, col("place")).drop("position")


def _select_top_n_per_client(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return each client's top ``n`` rows with their ``position``.

    Each task applies the limit locally before the shuffle.
    """
    position = row_number().over(Window.partitionBy("client_id").orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")
