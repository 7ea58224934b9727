"""Connected components for graphs of any diameter and node degree."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from maitre.operators.joins import skew_join
from maitre.runtime.limits import MAX_TASK_ROWS
from maitre.runtime.scratch import materialize

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    ``edges`` has the non-null bigint columns ``a`` and ``b``. The graph is contracted until it fits
    in one task: each node merges into the first member of its neighbourhood in a pseudo-random
    order. Each round removes a constant fraction of the nodes regardless of diameter (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    max_task_rows = MAX_TASK_ROWS.of(edges.sparkSession)
    edges = materialize(_normalize_edges(edges))
    levels = []
    while (edge_count := edges.count()) > max_task_rows:
        log.info("Contracting a graph of %d edges", edge_count)
        leaders = materialize(_choose_leaders(edges, len(levels)))
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_edges(edges))
        levels.append(leaders)

    labels = materialize(_label_in_one_task(edges))
    for leaders in reversed(levels):
        propagated = skew_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(propagated.select("node", component))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, level: int) -> DataFrame:
    # Input edges usually form stars around their lowest node, which id order collapses in one round.
    sort_key = f"xxhash64(neighbour, {level})" if level else "neighbour"
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, {sort_key}) AS leader"))
    )


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches):
        import numpy as np
        import pyarrow as pa

        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        a, b = indexes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
