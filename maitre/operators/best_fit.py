"""Best-fit allocation: assign each timed request the smallest free resource that is large enough.

Resources of each size are partitioned into pools. Each pool is processed by one task per pass, so
tasks never allocate the same resource and a request is compared with only one pool at a time.
Requests are first hash-distributed across the pools of the smallest size that fits. An unallocated
request retries the next pool of that size in the next pass, and moves to a larger size only after
trying them all. Allocations are never revoked, so a pool it has already tried stays unavailable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from maitre.operators.joins import skew_join, union_all
from maitre.operators.scans import add_row_numbers, scan
from maitre.runtime.scratch import materialize

_POOL_KEY = ["size", "pool"]
_REQUEST_COLUMNS = ["request", "at", "need", "tried"]


def allocate_best_fit(
    requests: DataFrame,
    resources: DataFrame,
    reservations: DataFrame,
    span: int,
    pool_size: int = 512,
    requests_per_pass: int = 1_000_000,
) -> DataFrame:
    """Return each ``request`` that can be satisfied, with its allocated ``resource``.

    ``requests`` has (``request``, ``at``, ``need``), ``resources`` has (``resource``, ``size``) and
    ``reservations`` has (``resource``, ``at``), all non-null bigints. A resource is free for a
    request unless it is reserved or allocated less than ``span`` before or after it. The result
    does not depend on input row order.
    """
    numbered = add_row_numbers(resources, ["size"], "resource", into="nth")
    pool_expr = f"(nth - 1) DIV {pool_size} AS pool"
    pooled_resources = materialize(numbered.selectExpr("resource", "size", pool_expr))
    best_fit_sizes = materialize(
        _find_smallest_fitting_sizes(requests, pooled_resources)
    )
    reservation_dfs = [
        materialize(skew_join(reservations, pooled_resources, "resource", "inner"))
    ]

    allocation_dfs = []
    pending = requests.withColumn("tried", lit(0).cast("bigint"))
    while not allocation_dfs or not pending.isEmpty():
        target_pool = expr("pmod(pmod(xxhash64(request), pools) + tried, pools)")
        routed = skew_join(pending, best_fit_sizes, "need", "inner").withColumn(
            "pool", target_pool
        )
        routed = materialize(add_row_numbers(routed, _POOL_KEY, "request", into="turn"))
        # Cap the requests per task; the overflow stays in the same pool for the next pass.
        in_batch = col("turn") <= requests_per_pass
        active_pools = routed.select(*_POOL_KEY).distinct()
        pool_state = skew_join(
            union_all([pooled_resources, *reservation_dfs]),
            active_pools,
            _POOL_KEY,
            "left_semi",
        )
        allocations = materialize(
            _allocate_within_pools(
                union_all([routed.filter(in_batch), pool_state]), span
            )
        )
        allocation_dfs.append(allocations.select("request", "resource"))
        reservation_dfs.append(allocations.drop("request"))

        is_exhausted = expr("tried = pools")
        pending = materialize(
            routed.join(allocations, "request", "left_anti")
            .withColumn("tried", col("tried") + in_batch.cast("int"))
            .withColumn(
                "need", when(is_exhausted, col("size") + 1).otherwise(col("need"))
            )
            .withColumn("tried", expr("tried % pools"))
            .select(*_REQUEST_COLUMNS)
        )
    return union_all(allocation_dfs)


def _find_smallest_fitting_sizes(
    requests: DataFrame, pooled_resources: DataFrame
) -> DataFrame:
    """Map each possible ``need`` to its smallest fitting ``size``, if any, and its pool count."""
    sizes = pooled_resources.groupBy("size").agg(expr("max(pool) + 1 AS pools"))
    required_sizes = (
        requests.select("need").union(sizes.selectExpr("size + 1")).distinct()
    )
    combined = union_all([required_sizes, sizes]).withColumn(
        "place", expr("coalesce(2 * need, 2 * size + 1)")
    )
    candidate = expr("IF(size IS NULL, NULL, struct(size, pools))")
    scanned = scan(
        materialize(combined), [], "place", after={"fit": (F.min, candidate)}
    )
    return scanned.filter("need IS NOT NULL AND fit IS NOT NULL").select(
        "need", "fit.*"
    )


def _allocate_within_pools(rows: DataFrame, span: int) -> DataFrame:
    """Allocate each pool's resources to its requests in time order, respecting reservations."""

    def allocate_pool(pool):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        is_request = pc.field("request").is_valid()
        has_time = pc.field("at").is_valid()
        requests = pool.filter(is_request).sort_by(
            [("at", "ascending"), ("request", "ascending")]
        )
        reservations = pool.filter(~is_request & has_time).sort_by("at")
        resources = np.sort(pool.filter(~has_time)["resource"].to_numpy())
        reserved_indexes = np.searchsorted(
            resources, reservations["resource"].to_numpy()
        )
        times = requests["at"].to_numpy()
        starts, ends = np.searchsorted(
            reservations["at"].to_numpy(), [times - span + 1, times + span]
        )

        free_from = np.full(len(resources), np.iinfo(np.int64).min)
        assignments = np.full(len(times), -1)
        for request_index, (at, start, end) in enumerate(zip(times, starts, ends)):
            is_free = free_from <= at
            is_free[reserved_indexes[start:end]] = False
            if is_free[first_free := is_free.argmax()]:
                assignments[request_index], free_from[first_free] = (
                    first_free,
                    at + span,
                )
        allocated = requests.filter(assignments >= 0).drop_columns("resource")
        return allocated.append_column(
            "resource", pa.array(resources[assignments[assignments >= 0]])
        )

    columns = [*_POOL_KEY, "request", "at", "resource"]
    schema = ", ".join(f"{name} bigint" for name in columns)
    return rows.select(*columns).groupBy(*_POOL_KEY).applyInArrow(allocate_pool, schema)
