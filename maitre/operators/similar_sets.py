"""Exact top-k Jaccard similarity search without an all-pairs comparison.

If ``y`` is among the ``top`` neighbours of ``x``, then ``y`` is one of the ``top + 1`` smallest
sets containing their intersection: a smaller one would be more similar to ``x``. It is therefore
enough to enumerate groups of sets with common elements and pair each member only with its group's
``top + 1`` smallest sets. A group is split on another shared element only while it has more members
than that, and is visited once however many paths reach it (Uno, Kiyomi and Arimura, "LCM", 2004).
Even an element that occurs in a third of the sets thus costs only a few rows per set.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, expr

from maitre.operators.joins import skew_join, union_all
from maitre.runtime.scratch import materialize


def find_most_similar_sets(sets: DataFrame, top: int) -> DataFrame:
    """Find the ``top`` most similar overlapping sets for each ``id``, breaking ties by lowest id.

    ``sets`` has a unique ``id`` and an array of distinct bigint ``elements``. Returns ``id``, the
    1-based ``position``, ``other_id``, the number of ``shared`` elements and the ``similarity``.
    """
    sets = materialize(sets)
    # A group is identified by its path: the elements it was split on, in ascending order.
    members = sets.selectExpr(
        "CAST(array() AS ARRAY<BIGINT>) AS path",
        "id",
        "size(elements) AS size",
        "elements AS open",
    )
    candidates = []
    while not candidates or not members.isEmpty():
        members = materialize(_split(members))
        smallest = _top_n_per_key(
            members.select("path", "size", "id"), "path", top + 1, "size", "id"
        )
        candidate_ids = smallest.selectExpr("path", "id AS other_id")
        candidates.append(
            skew_join(members.select("path", "id"), candidate_ids, "path", "inner")
        )
        members = members.filter(col("holders") > top + 1).drop("holders")

    pairs = (
        union_all(candidates)
        .filter("id != other_id")
        .select("id", "other_id")
        .distinct()
    )
    other_sets = sets.selectExpr("id AS other_id", "elements AS other_elements")
    scored = (
        skew_join(skew_join(pairs, sets, "id"), other_sets, "other_id")
        .withColumn(
            "shared", expr("bigint(size(array_intersect(elements, other_elements)))")
        )
        .withColumn("in_either", expr("size(elements) + size(other_elements) - shared"))
        .withColumn("similarity", expr("shared / in_either"))
    )
    top_matches = _top_n_per_key(scored, "id", top, desc("similarity"), "other_id")
    return top_matches.select("id", "position", "other_id", "shared", "similarity")


def _split(members: DataFrame) -> DataFrame:
    """Split each group into subgroups and return their members, with the support in ``holders``.

    ``open`` holds a member's elements, excluding those known to be common to its whole group. If an
    element common to all members precedes the last element of the group's path, the group is a
    duplicate of one reached by another path and is pruned.
    """
    group_sizes = members.groupBy("path").agg(count("*").alias("members"))
    exploded = members.withColumn("element", explode("open"))
    counts = (
        exploded.groupBy("path", "element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    counts = materialize(skew_join(counts, group_sizes, "path"))

    is_common = expr("holders = members AND size(path) > 0")
    common = (
        counts.filter(is_common)
        .groupBy("path")
        .agg(collect_list("element").alias("common"))
    )
    preserves_prefix = (
        "coalesce(least(element, array_min(common)) > try_element_at(path, -1), true)"
    )
    splits = skew_join(counts.filter(~is_common), common, "path").filter(
        preserves_prefix
    )
    return skew_join(exploded, splits, ["path", "element"], "inner").selectExpr(
        "array_append(path, element) AS path",
        "id",
        "size",
        "array_except(open, array_append(coalesce(common, array()), element)) AS open",
        "holders",
    )


def _top_n_per_key(rows: DataFrame, key: str, n: int, *order) -> DataFrame:
    """Return the top ``n`` rows per key with their ``position``. Tasks limit rows pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("position", row_number).filter(col("position") <= n)
