"""Exact frequent item pair counts, without enumerating every pair in the largest baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    explode,
    expr,
    row_number,
    sort_array,
)

from maitre.operators.joins import skew_join, union_all
from maitre.runtime.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64


def find_frequent_pairs(
    items: DataFrame, support: int, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` found in at least ``support`` baskets, counted in ``together``.

    ``items`` must have distinct, non-null (``basket``, ``item``) rows and is read several times.

    Baskets of up to ``size_threshold`` items are expanded directly, at a bounded cost per item.
    Larger baskets use prefix filtering: each item skips its ``support - 1`` largest baskets. A
    frequent pair is still generated by the smallest basket containing it, and the skipped baskets
    are then probed for the candidate pairs, so a few very large baskets add only linear cost. The
    remaining items of large baskets are split into tiles that are counted by separate tasks.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(f"size > {size_threshold}"))
    if large_baskets.isEmpty():
        return _count_pairs(_generate_basket_pairs(items)).filter(
            f"together >= {support}"
        )

    small_basket_items = skew_join(items, large_baskets, "basket", "left_anti")
    large_basket_items = materialize(skew_join(items, large_baskets, "basket", "inner"))
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    skipped = materialize(
        large_basket_items.withColumn("place", row_number().over(size_window)).filter(
            f"place < {support}"
        )
    )
    remaining = large_basket_items.join(skipped, ["basket", "item"], "left_anti")
    pair_dfs = [
        _generate_basket_pairs(small_basket_items),
        _generate_tiled_pairs(remaining, size_threshold),
    ]
    pair_counts = materialize(_count_pairs(union_all(pair_dfs)))
    return (
        pair_counts.unionByName(
            _count_pairs(
                _recover_skipped_pairs(pair_counts, skipped, large_basket_items)
            )
        )
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
        .filter(f"together >= {support}")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _generate_basket_pairs(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("content"))
        .selectExpr("content", "posexplode(content) AS (place, b)")
        .selectExpr("explode(slice(content, 1, place)) AS a", "b")
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    tiles = (
        items.withColumn("tiles", expr(f"size DIV {tile_size} + 1"))
        .groupBy("basket", "tiles", expr("pmod(xxhash64(item), tiles) AS tile"))
        .agg(collect_list("item").alias("content"))
    )
    replicated_tiles = tiles.selectExpr(
        "basket",
        "tile AS home",
        "content AS guests",
        "explode(sequence(tile, tiles - 1)) AS tile",
    )
    return (
        replicated_tiles.join(tiles.hint("shuffle_hash"), ["basket", "tile"])
        .withColumn("guest", explode("guests"))
        .withColumn("item", explode("content"))
        .filter("home < tile OR guest < item")
        .selectExpr("least(guest, item) AS a", "greatest(guest, item) AS b")
    )


def _recover_skipped_pairs(
    pairs: DataFrame, skipped: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per pair and basket for the co-occurrences that the prefix filter skipped."""
    probes = union_all(
        skew_join(
            pairs,
            skipped.selectExpr(f"item AS {join_key}", "basket"),
            join_key,
            "inner",
        ).selectExpr("a", "b", "basket", f"{probe_key} AS item")
        for join_key, probe_key in (("a", "b"), ("b", "a"))
    )
    matches = skew_join(probes, items, ["basket", "item"], "left_semi")
    return matches.select("a", "b", "basket").distinct()
