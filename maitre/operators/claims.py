"""Overlap detection and conflict resolution for fixed-duration claims on resources.

``claims`` has distinct, non-null bigint rows (``claim``, ``resource``, ``at``). A claim may hold
several resources. Two claims overlap if they share a resource and start less than ``span`` apart.
Time is bucketed into slots of that length, so all claims in a slot overlap, and any other overlap
is with one of the two adjacent slots. Overlapping pairs are never enumerated.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, last, row_number, when

from maitre.functions.times import time_bucket
from maitre.operators.components import connected_components
from maitre.operators.joins import skew_join, union_all
from maitre.operators.scans import hot_slices, add_row_numbers, scan
from maitre.runtime.limits import MAX_TASK_ROWS
from maitre.runtime.scratch import materialize

log = logging.getLogger(__name__)

_INSTANT_KEY = ["resource", "at"]
_SLOT_KEY = ["resource", "slot"]
_SLOTTED_COLUMNS = ["claim", "resource", "at", "slot"]


def count_overlaps(claims: DataFrame, span: int) -> DataFrame:
    """Add the count (``overlaps``) and lowest id (``first_other``) of the overlapping claims."""
    instant_window = Window.partitionBy(*_INSTANT_KEY).orderBy("claim")
    second_lowest = (
        claims.withColumn("place", row_number().over(instant_window))
        .filter("place = 2")
        .selectExpr(*_INSTANT_KEY, "claim AS second")
    )
    instant_stats = _with_neighbour_stats(claims, span).join(
        second_lowest, _INSTANT_KEY, "left"
    )
    return skew_join(claims, instant_stats, _INSTANT_KEY).selectExpr(
        *claims.columns,
        "size - 1 + nearby AS overlaps",
        "least(IF(claim = lowest, second, lowest), lowest_nearby) AS first_other",
    )


def first_come_first_served(claims: DataFrame, span: int) -> DataFrame:
    """Grant non-overlapping claims in ascending id order, each with all its resources or none.

    Returns each ``claim`` with its ``winner``: the lowest granted claim that overlaps it. A claim
    is its own winner if and only if it was granted.

    Independent clusters of claims are resolved in parallel. A cluster too large for one task is
    reduced iteratively: one task resolves its lowest ids, claims with no lower-id conflict are
    granted directly, claims that overlap a winner are dropped, and the rest are reclustered.
    """
    max_task_rows = MAX_TASK_ROWS.of(claims.sparkSession)
    claims = claims.withColumn("slot", time_bucket("at", span)).select(
        *_SLOTTED_COLUMNS
    )
    winner_dfs = []
    clustered = _with_cluster(claims, span)
    while not (
        oversized := _find_oversized_clusters(clustered, max_task_rows)
    ).isEmpty():
        log.info(
            "Wearing down oversized clusters of claims: pass %d", len(winner_dfs) + 1
        )
        oversized_rows = materialize(
            skew_join(clustered, materialize(oversized), "cluster", "left_semi")
        )
        cutoffs = (
            add_row_numbers(oversized_rows, ["cluster"], "claim", into="place")
            .filter(f"place > {max_task_rows}")
            .groupBy("cluster")
            .agg(F.min("claim").alias("cutoff"))
        )
        with_cutoff = skew_join(clustered, materialize(cutoffs), "cluster")
        granted = _resolve_clusters(
            with_cutoff.filter("cutoff IS NULL OR claim < cutoff"), span
        )
        winners = materialize(
            granted.unionByName(_find_local_winners(oversized_rows)).distinct()
        )
        winner_dfs.append(winners)

        pending = with_cutoff.filter("claim >= cutoff").select(*_SLOTTED_COLUMNS)
        pending = skew_join(
            pending,
            _find_lowest_overlapping_winners(pending, winners, span),
            "claim",
            "left_anti",
        )
        clustered = _with_cluster(materialize(pending), span)
    winner_dfs.append(materialize(_resolve_clusters(clustered, span)))
    return _find_lowest_overlapping_winners(claims, union_all(winner_dfs), span)


def _replicate_to_adjacent_slots(rows: DataFrame) -> DataFrame:
    """Replicate each row to its own and both adjacent slots. ``side`` is the source slot offset."""
    replicated = rows.withColumn("side", expr("explode(array(-1, 0, 1))"))
    return replicated.withColumn("slot", expr("slot - side"))


def _with_neighbour_stats(claims: DataFrame, span: int) -> DataFrame:
    """Return the claim count and lowest id per resource and instant, and for overlapping instants.

    When adjacent slots are merged and ordered by offset within the slot, an instant overlaps the
    preceding rows from its own and the next slot, and the following rows from its own and the
    previous slot.
    """

    def interleave_slots(rows: DataFrame) -> DataFrame:
        replicated = _replicate_to_adjacent_slots(
            rows.withColumn("slot", time_bucket("at", span))
        )
        return replicated.withColumn("place", expr(f"3 * pmod(at, {span}) + side"))

    def build_overlap_aggs(suffix: str, condition: str) -> dict:
        return {
            f"size_{suffix}": (F.sum, expr(f"IF({condition}, size, 0)")),
            f"lowest_{suffix}": (F.min, expr(f"IF({condition}, lowest, NULL)")),
        }

    instant_stats = claims.groupBy(*_INSTANT_KEY).agg(
        count("*").alias("size"), F.min("claim").alias("lowest")
    )
    scanned = scan(
        interleave_slots(instant_stats),
        _SLOT_KEY,
        "place",
        before=build_overlap_aggs("before", "side >= 0"),
        after=build_overlap_aggs("after", "side <= 0"),
        slices=hot_slices(interleave_slots(claims), _SLOT_KEY, "place"),
    )
    return scanned.filter("side = 0").selectExpr(
        *instant_stats.columns,
        "coalesce(size_before, 0) + coalesce(size_after, 0) AS nearby",
        "least(lowest_before, lowest_after) AS lowest_nearby",
    )


def _with_cluster(claims: DataFrame, span: int) -> DataFrame:
    """Add ``cluster``: runs of overlapping claims per resource, merged when they share a claim."""
    slot_window = Window.partitionBy("resource").orderBy("slot")
    overlaps_previous = col("first") - lag("last").over(slot_window) < span
    runs = (
        claims.groupBy(*_SLOT_KEY)
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min("claim").alias("lowest"),
        )
        .withColumn("opener", when(overlaps_previous, None).otherwise(col("lowest")))
        .select(
            *_SLOT_KEY, last("opener", ignorenulls=True).over(slot_window).alias("node")
        )
    )
    claim_runs = materialize(skew_join(claims, runs, _SLOT_KEY))
    multi_run_claims = (
        claim_runs.groupBy("claim")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .filter("low < high")
    )
    edges = skew_join(claim_runs, multi_run_claims, "claim", "inner").selectExpr(
        "low AS a", "node AS b"
    )
    labelled = skew_join(claim_runs, connected_components(edges), "node")
    return labelled.selectExpr(
        *_SLOTTED_COLUMNS, "coalesce(component, node) AS cluster"
    )


def _find_oversized_clusters(clustered: DataFrame, max_task_rows: int) -> DataFrame:
    return clustered.groupBy("cluster").count().filter(f"count > {max_task_rows}")


def _resolve_clusters(clustered: DataFrame, span: int) -> DataFrame:
    """Return the granted claims' rows. Most are in single-claim clusters and cannot conflict."""
    contested_clusters = materialize(
        clustered.groupBy("cluster")
        .agg(expr("min(claim) < max(claim) AS is_contested"))
        .filter("is_contested")
    )
    uncontested = skew_join(
        clustered, contested_clusters, "cluster", "left_anti"
    ).select(*_SLOTTED_COLUMNS)
    contested = skew_join(clustered, contested_clusters, "cluster", "left_semi")
    return uncontested.unionByName(_grant_in_turn(contested, span))


def _grant_in_turn(clustered: DataFrame, span: int) -> DataFrame:
    """Grant claims in id order and return their rows. Each cluster must fit in a task's memory."""
    columns = _SLOTTED_COLUMNS

    def resolve_partition(batches):
        from itertools import groupby, islice

        import pyarrow as pa

        def iter_granted_rows(rows):
            for _, cluster in groupby(rows, key=lambda row: row[0]):
                reserved = {}
                for _, claim in groupby(cluster, key=lambda row: row[1]):
                    requested = [row[1:] for row in claim]
                    if not any(
                        abs(reserved.get((resource, nearby_slot), at + span) - at)
                        < span
                        for _, resource, at, slot in requested
                        for nearby_slot in (slot - 1, slot, slot + 1)
                    ):
                        reserved.update(
                            {
                                (resource, slot): at
                                for _, resource, at, slot in requested
                            }
                        )
                        yield from requested

        granted = iter_granted_rows(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(granted, 10_000)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)], columns
            )

    return (
        clustered.select("cluster", *columns)
        .repartition("cluster")
        .sortWithinPartitions("cluster", "claim")
        .mapInArrow(resolve_partition, ", ".join(f"{name} bigint" for name in columns))
    )


def _find_local_winners(claims: DataFrame) -> DataFrame:
    """Return the rows of claims with the lowest id within one slot on each of their resources."""
    slot_mins = claims.groupBy(*_SLOT_KEY).agg(F.min("claim").alias("rival"))
    nearby_mins = (
        _replicate_to_adjacent_slots(slot_mins)
        .groupBy(*_SLOT_KEY)
        .agg(F.min("rival").alias("rival"))
    )
    outranked = skew_join(
        claims, materialize(nearby_mins), _SLOT_KEY, "left_semi", "rival < claim"
    )
    return skew_join(
        claims, outranked.select("claim").distinct(), "claim", "anti"
    ).select(*_SLOTTED_COLUMNS)


def _find_lowest_overlapping_winners(
    claims: DataFrame, winners: DataFrame, span: int
) -> DataFrame:
    """Return each claim's lowest overlapping winner, if any. A slot has at most one winner."""
    nearby_winners = _replicate_to_adjacent_slots(winners).selectExpr(
        *_SLOT_KEY, "claim AS winner", "at AS won_at"
    )
    return (
        skew_join(claims, nearby_winners, _SLOT_KEY, "inner")
        .filter(f"abs(at - won_at) < {span}")
        .groupBy("claim")
        .agg(F.min("winner").alias("winner"))
    )
